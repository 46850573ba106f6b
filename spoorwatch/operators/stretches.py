"""Ranges of consecutive events that fit within a time bound.

A high-volume key has quadratically many ranges, but two numbers per event describe them all: its
position in the key's order and the last position within the bound. Jobs that only need counts use
those numbers directly; `expand_ranges` enumerates the ranges for jobs that need their contents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spoorwatch.functions.names import join_identifiers, quoted
from spoorwatch.functions.times import MAX_TIMESTAMP
from spoorwatch.operators.hot_keys import repartition_by
from spoorwatch.operators.sequences import Sequences, running_count, preceding_max

_BLOCK_SIZE = 64


def window_end_sql(time: str, bound: str | int) -> str:
    """Return SQL for the last timestamp before `time + bound`. A null bound means unbounded."""
    return f"coalesce(try_add({quoted(time)}, {bound} - 1), {MAX_TIMESTAMP})"


def build_window_boundaries(
    events_df: DataFrame, keys: Sequence[str], order: Sequence[str], bound: str | int
) -> Sequences:
    """Emit two rows per event: one at its event time and one at the inclusive end of its window.

    `order` starts with the time column, and `bound` is a number or a SQL expression. Each row has
    `is_deadline` and the key's running counts `arrived` and `expired`. Windows end in the order of
    their events, so an event's position is `arrived` on its start row and `expired` on its end
    row.
    """
    boundary_time = (
        f"if(is_deadline, {window_end_sql(order[0], bound)}, {quoted(order[0])})"
    )
    boundaries_df = events_df.selectExpr(
        "*", "explode(array(false, true)) AS is_deadline"
    )
    boundaries_df = boundaries_df.selectExpr("*", f"{boundary_time} AS _moment")
    return Sequences.of(
        boundaries_df, keys, ["_moment", "is_deadline", *order]
    ).running(
        arrived=running_count("NOT is_deadline"), expired=running_count("is_deadline")
    )


def compute_window_ranges(
    events_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bound: str | int,
    min_count: int,
) -> Sequences:
    """Summarize all ranges of at least `min_count` events within the bound, in one row per event.

    Adds `position` (1-based); `reach`, the position of the last event in this event's window;
    `n_stretches`, the number of ranges that start at this event; and `covered_to`, the highest
    position in any range that starts earlier, or 0.
    """
    return (
        build_window_boundaries(events_df, keys, order, bound)
        .where("is_deadline")
        .with_columns(
            position="expired",
            reach="arrived",
            n_stretches=f"greatest(arrived - expired + 2 - {min_count}, 0)",
        )
        .running(_covered_to=preceding_max("if(n_stretches > 0, reach, NULL)"))
        .with_columns(covered_to="coalesce(_covered_to, 0)")
    )


def expand_ranges(
    df: DataFrame,
    keys: Sequence[str],
    *,
    position: str,
    member: str,
    first: str,
    last: str,
    n_tasks: int | None = None,
) -> DataFrame:
    """Range-join each row to the rows of its key whose `position` is between `first` and `last`.

    `position`, `member`, `first` and `last` are SQL expressions. Each output row gets the matched
    row's `member` and `member_position`. Positions are positive and unique per key, or null for
    non-members; rows without a range produce no output. Members are bucketed into blocks of 64
    positions and a range is replicated only to the blocks it overlaps, so the cost scales with the
    output size and a long range is distributed across many tasks.
    """
    range_blocks = f"if(_first <= _last, sequence(_first DIV {_BLOCK_SIZE}, _last DIV {_BLOCK_SIZE}), array())"
    member_marker = "if(_position IS NULL, array(), array(NULL))"
    member_struct = f"if(_visit IS NULL, struct(_position AS member_position, {member} AS member), NULL)"
    block_window = f"OVER (PARTITION BY {join_identifiers([*keys, '_block'])})"
    exploded_df = (
        df.selectExpr(
            "*", f"{position} AS _position", f"{first} AS _first", f"{last} AS _last"
        )
        .selectExpr("*", f"explode(concat({range_blocks}, {member_marker})) AS _visit")
        .selectExpr("*", f"coalesce(_visit, _position DIV {_BLOCK_SIZE}) AS _block")
    )
    return (
        repartition_by(exploded_df, [*keys, "_block"], n_tasks)
        .selectExpr("*", f"collect_list({member_struct}) {block_window} AS _members")
        .where("_visit IS NOT NULL")
        .selectExpr(*map(quoted, df.columns), "_first", "_last", "inline(_members)")
        .where("member_position BETWEEN _first AND _last")
        .drop("_first", "_last")
    )
