"""Incrementally update tables from daily deliveries that contain late and duplicate logins."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoorwatch.functions.times import (
    DAY_MS,
    Duration,
    day_partition,
    floor_div,
    to_millis,
)
from spoorwatch.logins.rules import (
    CONSECUTIVE_FAILURES_WINDOW,
    LOGIN_TIME_COL,
    consecutive_failures_pattern,
    match_logins,
)
from spoorwatch.logins.streams import WATERMARK_DELAY
from spoorwatch.operators.hot_keys import known_input_size
from spoorwatch.operators.joins import SaltedJoin
from spoorwatch.operators.sequences import Sequences, preceding_max
from spoorwatch.sources.sinks import append_step, append_partitioned_step
from spoorwatch.sources.storage import Folder, materialize
from spoorwatch.sources.upserts import UpsertTable

_ATTEMPT_KEYS = ["user_id", "status", LOGIN_TIME_COL, "ip"]
_ALERT_KEYS = ["user_id", "first_seq", "second_seq", "third_seq", "start_time"]
# Maximum number of new logins whose time buckets are broadcast. Days that would push the total
# over this limit use a shuffle join.
_BROADCAST_LOGINS = 500_000


def merge_attempts(logins: DataFrame, path: str) -> DataFrame:
    """Upsert unprocessed deliveries into the history table at `path` and return the table.

    The table is deduplicated to one row per attempt, with its lowest `seq`, its number of copies
    and the last delivery that contained it. Only the day partitions affected by a delivery are
    rewritten.
    """
    table = UpsertTable(
        logins.sparkSession,
        path,
        "first_seq bigint, user_id string, status string, timestamp_ms bigint, ip string, "
        "n_copies bigint, last_delivery_no int",
        day_partition(F.col(LOGIN_TIME_COL)),
    )

    def merge_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*_ATTEMPT_KEYS).agg(
            F.min("first_seq").alias("first_seq"),
            F.sum("n_copies").alias("n_copies"),
            F.max("last_delivery_no").alias("last_delivery_no"),
        )

    for delivery in _list_deliveries(logins):
        changes = logins.where(F.col("delivery_no") == delivery).selectExpr(
            "seq AS first_seq",
            *_ATTEMPT_KEYS,
            "1L AS n_copies",
            "delivery_no AS last_delivery_no",
        )
        table.upsert(delivery, changes, merge_duplicates)
    return table.read()


def merge_alerts(
    logins: DataFrame, path: str, within: Duration = CONSECUTIVE_FAILURES_WINDOW
) -> DataFrame:
    """Apply unprocessed deliveries to the `alerts` table under `path` and return the table.

    A late failure can complete a failure run and any late login can break one, so each alert
    records the delivery it was `added_in` and, if retracted, the one it was `withdrawn_in`. Login
    history is stored in the `logins` table, partitioned by day. Each delivery reads only the
    affected partitions and reruns matching only around its own logins. Added and retracted alerts
    are also appended to the `changes` table.
    """
    table = UpsertTable(
        logins.sparkSession,
        f"{path}/alerts",
        "user_id string, first_seq bigint, second_seq bigint, third_seq bigint, "
        "start_time bigint, added_in int, withdrawn_in int",
        day_partition(F.col("start_time")),
    )

    def merge_changes(df: DataFrame) -> DataFrame:
        return df.groupBy(*_ALERT_KEYS).agg(
            F.min("added_in").alias("added_in"),
            F.min("withdrawn_in").alias("withdrawn_in"),
        )

    for delivery in _list_deliveries(logins):
        if table.has(delivery):
            continue
        new_logins = (
            logins.where(F.col("delivery_no") == delivery)
            .dropna(subset="user_id")
            .drop("ip")
        )
        logins_with_context = _store_delivery_and_load_context(
            new_logins, delivery, f"{path}/logins", within
        )
        with known_input_size(logins_with_context.count()):
            alerts = compare_alerts(
                logins_with_context, F.col("delivery_no") < delivery, within
            )
            changes = alerts.where("in_all != in_subset").select(
                *_ALERT_KEYS,
                F.when(F.col("in_all"), delivery).alias("added_in"),
                F.when(F.col("in_subset"), delivery).alias("withdrawn_in"),
            )
            changes = append_step(changes, f"{path}/changes", delivery)
        table.upsert(delivery, changes, merge_changes)
    return table.read()


def reconcile_late_data(
    logins: DataFrame, delay: Duration = WATERMARK_DELAY
) -> DataFrame:
    """Reconcile alerts from a streaming monitor, which drops late logins, with the full history.

    An alert is 'confirmed' if both produce it, 'missed' if only the history does, and 'spurious' if
    it exists only because a login that breaks the failure run was dropped.
    """
    deliveries = logins.groupBy("delivery_no").agg(
        F.max(LOGIN_TIME_COL).alias("latest")
    )
    watermarks = Sequences.of(
        materialize(deliveries, "deliveries"), [], ["delivery_no"]
    ).running(watermark=preceding_max(f"try_subtract(latest, {to_millis(delay)})"))
    logins_with_watermark = SaltedJoin(logins, ["delivery_no"]).join(
        watermarks.rows["delivery_no", "watermark"]
    )
    is_on_time = F.col("watermark").isNull() | (
        F.col(LOGIN_TIME_COL) > F.col("watermark")
    )
    verdict = (
        F.when(~F.col("in_subset"), "missed")
        .when(~F.col("in_all"), "spurious")
        .otherwise("confirmed")
    )
    return compare_alerts(logins_with_watermark, is_on_time).select(
        *_ALERT_KEYS, verdict.alias("verdict")
    )


def compare_alerts(
    logins: DataFrame, subset: Column, within: Duration = CONSECUTIVE_FAILURES_WINDOW
) -> DataFrame:
    """Find failure runs in all logins and in a subset, flagged with `in_all` and `in_subset`."""
    subset_flags = F.when(subset, F.lit([False, True])).otherwise(F.lit([False]))
    runs = match_logins(
        logins.withColumn("is_subset", F.explode(subset_flags)),
        consecutive_failures_pattern(within),
        key=["user_id", "is_subset"],
    )
    seq_cols = {
        f"{stage}_seq": F.col(f"{stage}.seq") for stage in ("first", "second", "third")
    }
    return (
        runs.withColumns(seq_cols)
        .groupBy(*_ALERT_KEYS)
        .agg(
            F.expr("any(NOT is_subset) AS in_all"),
            F.expr("any(is_subset) AS in_subset"),
        )
    )


def _list_deliveries(logins: DataFrame) -> list[int]:
    """Return the distinct delivery numbers in ascending order."""
    return sorted(
        delivery for (delivery,) in logins.select("delivery_no").distinct().collect()
    )


def _store_delivery_and_load_context(
    new_logins: DataFrame, delivery: int, path: str, within: Duration
) -> DataFrame:
    """Store a delivery's logins and return them with earlier logins that could be in the same run.

    Any run that the delivery adds or breaks falls within the time window around one of its logins,
    where the context is complete. Outside those windows it may have gaps, but they affect matching
    identically with and without the delivery.

    Most existing day partitions are affected by only a few late logins. Their time buckets are
    broadcast so that the history is filtered on read instead of reshuffled for every delivery.
    """
    spark = new_logins.sparkSession
    schema = new_logins.schema
    window_ms = to_millis(within)
    event_time = F.col(LOGIN_TIME_COL)
    bucket = floor_div(F.col(LOGIN_TIME_COL), window_ms)
    history_dir = Folder(spark, path)
    existing_partitions = set(history_dir.names("day=*"))
    append_partitioned_step(
        new_logins.withColumn("day", day_partition(event_time)), path, delivery, "day"
    )
    if not history_dir.names(f"day=*/step={delivery}"):
        return new_logins
    new_logins = spark.read.schema(schema).parquet(f"{path}/day=*/step={delivery}")
    shifted_times = [
        F.try_add(event_time, F.lit(offset))
        for offset in (*range(-window_ms, window_ms, DAY_MS), window_ms)
    ]
    affected_days = F.array_distinct(F.array(*map(day_partition, shifted_times)))
    logins_by_day = new_logins.withColumn("day", F.explode(affected_days))

    def load_context(days: list[int], use_broadcast: bool) -> DataFrame:
        partition_paths = [f"{path}/day={day}" for day in days]
        history = spark.read.schema(schema).parquet(
            *partition_paths, recursiveFileLookup=True
        )
        history = history.where(F.col("delivery_no") < delivery)
        # Hash collisions on the join key are harmless: they only add extra context rows.
        history = history.withColumn("place", F.xxhash64("user_id", bucket))
        neighbor_buckets = F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot")
        user_buckets = logins_by_day.where(F.col("day").isin(days)).select(
            "user_id", neighbor_buckets
        )
        join_keys = user_buckets.select(
            F.xxhash64("user_id", "slot").alias("place")
        ).distinct()
        if use_broadcast:
            return history.join(F.broadcast(join_keys), "place", "left_semi").drop(
                "place"
            )
        return SaltedJoin(history, ["place"]).join(join_keys, "left_semi").drop("place")

    days_by_join_strategy = defaultdict(list)
    cumulative_count = 0
    for count, day in sorted(
        logins_by_day.groupBy("day").count().select("count", "day").collect()
    ):
        if f"day={day}" in existing_partitions:
            cumulative_count += count
            days_by_join_strategy[cumulative_count <= _BROADCAST_LOGINS].append(day)
    if not days_by_join_strategy:
        return new_logins
    context_dfs = [
        load_context(days, use_broadcast)
        for use_broadcast, days in days_by_join_strategy.items()
    ]
    return new_logins.unionByName(
        materialize(reduce(DataFrame.union, context_dfs), "earlier-logins")
    )
