"""Apply the login and transaction rules directly to a stream of raw broker messages.

Logins are matched by event time and transactions by recorded arrival time. The two watermarks
advance independently, so each topic has its own job. Both jobs append to the `matches` table,
partitioned by rule, and write invalid messages to `quarantine`.

Deduplication needs no lookup, however late a redelivery arrives. It has the same timestamp as the
original, so it is either dropped as late or finalized in the same step and deduplicated there.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from spoorwatch.feeds.ingest import QUARANTINE_COLUMNS, parse_for_rules
from spoorwatch.functions.times import Duration
from spoorwatch.logins.rules import consecutive_failures_pattern
from spoorwatch.logins.streams import WATERMARK_DELAY
from spoorwatch.operators.hot_keys import cache_if_sampled
from spoorwatch.operators.matching import match_all, spans
from spoorwatch.plans.pattern import Pattern
from spoorwatch.sources.readers import stream_records
from spoorwatch.sources.schemas import FEED_MESSAGE
from spoorwatch.sources.sinks import append_partitioned_step, append_deduplicated
from spoorwatch.streaming.event_stream import (
    IN_ORDER,
    EventStream,
    PerEventWatermarkStream,
    Step,
    retention_for,
)
from spoorwatch.transactions.rules import standard_patterns

_MATCH_SCHEMA = (
    "user_id string, first_seq bigint, last_seq bigint, start_time bigint, end_time bigint, "
    "n_events bigint, rule_name string, step int"
)


def build_monitor_jobs(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: str = "parquet",
    delay: Duration = WATERMARK_DELAY,
) -> list[EventStream]:
    """Build the login and transaction streaming jobs for a directory of message files.

    Arrival order is `received_ms`, then `seq`. A login is late if its event time is at least
    `delay` behind that of any login received earlier.
    """
    feed = stream_records(spark, source, FEED_MESSAGE, file_format)
    bad_topic_df = feed.where("(topic IN ('login', 'transaction')) IS NOT TRUE")
    transactions = parse_for_rules(feed, "transaction").unionByName(
        bad_topic_df.drop("topic").selectExpr("*", "'bad_topic' AS verdict"),
        allowMissingColumns=True,
    )

    def build_job_options(
        job_name: str, time: str, patterns: Mapping[str, Pattern]
    ) -> dict:
        return {
            "on_step": _make_step_writer(time, patterns, output, job_name),
            "time": time,
            "retention": retention_for(patterns.values()),
            "checkpoint": f"{output}/checkpoint/{job_name}",
        }

    return [
        PerEventWatermarkStream(
            parse_for_rules(feed, "login"),
            arrival_order=["received_ms", "seq"],
            delay=delay,
            **build_job_options(
                "logins", "event_ms", {"failure_run": consecutive_failures_pattern()}
            ),
        ),
        EventStream(
            transactions,
            delay=IN_ORDER,
            **build_job_options("payments", "received_ms", standard_patterns()),
        ),
    ]


def read_matches(spark: SparkSession, output: str) -> DataFrame:
    """Read the matches written by the monitor jobs."""
    matches = spark.read.schema(_MATCH_SCHEMA).parquet(f"{output}/matches")
    return matches.select("rule_name", *matches.drop("rule_name", "step").columns)


def _make_step_writer(
    time: str, patterns: Mapping[str, Pattern], output: str, job_name: str
) -> Callable[[Step], None]:
    def write_step(step: Step) -> None:
        invalid_df = step.arrivals.where("verdict != 'ok'").select(QUARANTINE_COLUMNS)
        append_deduplicated(invalid_df, f"{output}/quarantine/job={job_name}", "seq")
        with cache_if_sampled(step.settled.dropDuplicates(["seq"])) as events:
            matches = match_all(
                events, patterns, key="user_id", time=time, carry=["seq"]
            )
            matches = spans(matches.where(step.is_new("end_time")), "n_events")
            matches = matches.withColumnRenamed("pattern", "rule_name")
            append_partitioned_step(
                matches, f"{output}/matches", step.number, "rule_name"
            )

    return write_step
