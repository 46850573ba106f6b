"""Streaming jobs for login events, which may arrive a few seconds out of order.

Each `*_job` function takes a streaming DataFrame and an output directory, and returns an unstarted
job. The job stores its checkpoint in that directory and resumes from it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoorwatch.functions.times import Duration, day_partition, hour_start, period_start
from spoorwatch.logins.rules import (
    LOGIN_TIME_COL,
    failed,
    consecutive_failures_pattern,
    failure_runs,
    match_logins,
    deduplicate_logins,
)
from spoorwatch.operators.hot_keys import cache_if_sampled
from spoorwatch.operators.matching import spans
from spoorwatch.plans.pattern import Pattern
from spoorwatch.sources.sinks import append_step
from spoorwatch.sources.upserts import MergeOnReadTable, UpsertTable
from spoorwatch.streaming.event_stream import EventStream, Step, retention_for

WATERMARK_DELAY = timedelta(seconds=5)


def create_login_job(
    logins: DataFrame,
    on_step: Callable[[Step], object],
    patterns: Iterable[Pattern],
    output: str,
    delay: Duration = WATERMARK_DELAY,
) -> EventStream:
    """Create an event-time login job that retains enough history for the given patterns."""
    return EventStream(
        logins,
        on_step,
        time=LOGIN_TIME_COL,
        delay=delay,
        retention=retention_for(patterns),
        checkpoint=f"{output}/checkpoint",
    )


def create_rule_job(
    logins: DataFrame,
    rule: Callable[[DataFrame], DataFrame],
    pattern: Pattern,
    output: str,
    delay: Duration = WATERMARK_DELAY,
) -> EventStream:
    """Append the output of `rule` to the `matches` table. The rule must match on `pattern`."""

    def on_step(step: Step) -> None:
        append_step(step.new_matches(rule), f"{output}/matches", step.number)

    return create_login_job(logins, on_step, [pattern], output, delay)


def resend_free_alert_job(
    logins: DataFrame, output: str, delay: Duration = WATERMARK_DELAY
) -> EventStream:
    """Deduplicate resent logins and append failure runs to the `matches` table.

    Duplicates share an event time, so they are finalized in the same step regardless of arrival.
    """

    def on_step(step: Step) -> None:
        with cache_if_sampled(deduplicate_logins(step.settled)) as unique_logins:
            alerts = failure_runs(unique_logins).where(step.is_new("end_time"))
            append_step(alerts, f"{output}/matches", step.number)

    return create_login_job(
        logins, on_step, [consecutive_failures_pattern()], output, delay
    )


def lateness_job(
    logins: DataFrame, output: str, delay: Duration = WATERMARK_DELAY
) -> EventStream:
    """Route logins to the `timely` and `late` tables so that none are silently dropped.

    Late rows also record the watermark they missed and how late they were.
    """

    def on_step(step: Step) -> None:
        is_on_time = step.is_new(LOGIN_TIME_COL)
        watermark = F.lit(step.previous_watermark).cast("long")
        late_logins = step.arrivals.where(~is_on_time).withColumns(
            {
                "watermark_ms": watermark,
                "late_by_ms": F.try_subtract(watermark, LOGIN_TIME_COL),
            }
        )
        append_step(late_logins, f"{output}/late", step.number)
        append_step(step.arrivals.where(is_on_time), f"{output}/timely", step.number)

    return create_login_job(logins, on_step, [], output, delay)


def lock_list(
    spark: SparkSession, output: str, n_buckets: int = 64
) -> MergeOnReadTable:
    """Return the table of accounts recommended for locking.

    `n_buckets` must not change once the table exists.
    """
    schema = (
        "user_id string, n_alerts bigint, first_alert_time bigint, last_alert_time bigint, "
        "last_seq bigint, last_ip string"
    )

    def merge(df: DataFrame) -> DataFrame:
        merged = df.groupBy("user_id").agg(
            F.sum("n_alerts").alias("n_alerts"),
            F.min("first_alert_time").alias("first_alert_time"),
            F.max(F.struct("last_alert_time", "last_seq", "last_ip")).alias("latest"),
        )
        return merged.select("user_id", "n_alerts", "first_alert_time", "latest.*")

    return MergeOnReadTable(
        spark, f"{output}/locks", schema, F.pmod(F.hash("user_id"), n_buckets), merge
    )


def lock_list_job(
    logins: DataFrame,
    output: str,
    delay: Duration = WATERMARK_DELAY,
    n_buckets: int = 64,
) -> EventStream:
    """Upsert one row per alerted account into `lock_list`, with its alert count and latest IP."""
    table = lock_list(logins.sparkSession, output, n_buckets)
    pattern = consecutive_failures_pattern()

    def on_step(step: Step) -> None:
        matches = step.new_matches(lambda df: match_logins(df, pattern, carry=["ip"]))
        updates = spans(matches, "third.ip AS last_ip").selectExpr(
            "user_id",
            "1L AS n_alerts",
            "end_time AS first_alert_time",
            "end_time AS last_alert_time",
            "last_seq",
            "last_ip",
        )
        table.upsert(step.number, updates)

    return create_login_job(logins, on_step, [pattern], output, delay)


def hourly_alert_counts(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of lock alert and alerted account counts per UTC hour."""
    schema = "hour_start bigint, n_alerts bigint, n_accounts bigint"
    return UpsertTable(
        spark, f"{output}/hours", schema, day_partition(F.col("hour_start"))
    )


def alert_rate_job(
    logins: DataFrame, output: str, delay: Duration = WATERMARK_DELAY
) -> EventStream:
    """Incrementally update `hourly_alert_counts`, including the current partial hour.

    Distinct account counts are not additive across steps, so alerts are first merged by hour and
    account, and the affected day partitions are recomputed from that table.
    """
    spark = logins.sparkSession
    hourly_table = hourly_alert_counts(spark, output)
    account_hourly_table = UpsertTable(
        spark,
        f"{output}/account_hours",
        "hour_start bigint, user_id string, n_alerts bigint",
        day_partition(F.col("hour_start")),
    )
    n_alerts = F.sum("n_alerts").alias("n_alerts")

    def on_step(step: Step) -> None:
        alerts = append_step(
            step.new_matches(failure_runs), f"{output}/alerts", step.number
        )
        updates = alerts.select(
            hour_start(F.col("end_time")).alias("hour_start"),
            "user_id",
            F.expr("1L AS n_alerts"),
        )
        account_hourly_table.upsert(
            step.number,
            updates,
            lambda df: df.groupBy("hour_start", "user_id").agg(n_alerts),
        )
        days = account_hourly_table.last_touched()
        by_hour = account_hourly_table.read(days).groupBy("hour_start")
        hourly_table.replace(
            step.number, by_hour.agg(n_alerts, F.count("*").alias("n_accounts")), days
        )

    return create_login_job(
        logins, on_step, [consecutive_failures_pattern()], output, delay
    )


def failure_rate_job(
    logins: DataFrame, output: str, period: Duration = timedelta(minutes=5)
) -> EventStream:
    """Update the counts used by `read_failure_rates`, including the current partial period.

    A rising failure rate reveals password spraying that stays below every rule's threshold. Counts
    are order-independent, so every login is added to its period no matter how late it arrives.
    """
    table = _get_period_counts_table(logins.sparkSession, output)

    def on_step(step: Step) -> None:
        updates = step.arrivals.select(
            period_start(F.col(LOGIN_TIME_COL), period).alias("period_start"),
            F.expr("1L AS n_logins"),
            F.when(failed(), 1).otherwise(0).alias("n_failures"),
        )
        table.upsert(step.number, updates)

    return create_login_job(logins, on_step, [], output)


def read_failure_rates(spark: SparkSession, output: str) -> DataFrame:
    """Return the login count, failure count and `failure_share` for each period so far."""
    counts = _get_period_counts_table(spark, output).read()
    return counts.selectExpr("*", "n_failures / n_logins AS failure_share")


def _get_period_counts_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    sum_exprs = [F.sum(name).alias(name) for name in ("n_logins", "n_failures")]
    return MergeOnReadTable(
        spark,
        f"{output}/periods",
        "period_start bigint, n_logins bigint, n_failures bigint",
        day_partition(F.col("period_start")),
        lambda df: df.groupBy("period_start").agg(*sum_exprs),
    )
