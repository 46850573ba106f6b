"""Throttle events to one per key per cooldown period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoorwatch.functions.names import quoted
from spoorwatch.functions.times import Duration, to_millis
from spoorwatch.operators.joins import SaltedJoin
from spoorwatch.operators.stretches import compute_window_ranges
from spoorwatch.sources.storage import materialize


def apply_cooldown(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cooldown: Duration,
    end_time_col: str | None = None,
) -> DataFrame:
    """Keep each key's first event, then each next event at least `cooldown` after the last kept.

    The first `order` column must be the time in epoch milliseconds. Kept rows get `n_suppressed`,
    the number of events dropped after them. For events with a duration, the cooldown is measured
    from `end_time_col`; such events must end in the same order as they start.

    Each event points to the one that would be kept after it. An event outside all earlier cooldown
    windows is always kept, and any other event is kept if it is reachable from such an event.
    Pointer jumping resolves a chain of n kept events in log n iterations, so no task has to scan
    an entire key.
    """
    duration_sql = (
        f"{quoted(end_time_col)} - {quoted(order[0])}" if end_time_col else "0"
    )
    window_sql = f"({duration_sql} + {to_millis(cooldown)})"
    ranges = compute_window_ranges(
        events, keys, order, window_sql, min_count=1
    ).with_columns(
        target="reach + 1",
        n_suppressed="reach - position",
        is_kept="covered_to < position",
    )
    helper_cols = ["position", "target", "n_suppressed", "is_kept"]
    ranges = materialize(ranges.rows.select(*events.columns, *helper_cols), "cooldown")
    id_cols = [*keys, "position"]
    kept_events = ranges.where("is_kept")
    reached_ids = kept_events.select(*id_cols).limit(0)
    pointers = ranges.where("NOT is_kept OR n_suppressed > 0").select(
        *id_cols, "target", "is_kept"
    )
    while True:
        targets = pointers.groupBy(*keys, F.col("target").alias("position")).agg(
            F.bool_or("is_kept").alias("is_kept")
        )
        # The inner join prunes undecided events with no incoming pointer, which can never be kept.
        candidates = (
            pointers.where("NOT is_kept").drop("is_kept").join(targets, id_cols)
        )
        candidates = materialize(candidates, "cooldown")
        if candidates.where("is_kept").isEmpty():
            break
        reached_ids = reached_ids.unionByName(
            candidates.where("is_kept").select(*id_cols)
        )
        next_hops = candidates.select(
            *keys, F.col("position").alias("target"), F.col("target").alias("beyond")
        )
        next_pointers = (
            SaltedJoin(
                pointers.where("is_kept").unionByName(candidates), [*keys, "target"]
            )
            .join(next_hops, "left")
            .where("beyond IS NOT NULL OR NOT is_kept")
            .select(*id_cols, F.coalesce("beyond", "target").alias("target"), "is_kept")
        )
        pointers = materialize(next_pointers, "cooldown")
    kept_events = kept_events.unionByName(
        ranges.join(reached_ids, id_cols, "left_semi")
    )
    return kept_events.select(*events.columns, "n_suppressed")
