"""Queries that run the feed jobs with default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spoorwatch.feeds import ingest, monitor
from spoorwatch.sources.readers import load_table
from spoorwatch.sources.sinks import run_concurrently
from spoorwatch.sources.storage import new_work_dir
from spoorwatch.streaming.replay import Replay, replay_batches


def login_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw login messages and return each one's typed fields or quarantine reason."""
    output = new_work_dir(spark, "login-ingest")
    ingest.store_messages(ingest.parse_logins(_load_feed(spark, data_dir)), output)
    stored_df = ingest.read_stored_messages(spark, output)
    return stored_df.select("seq", "verdict", "user_id", "status", "timestamp_ms", "ip")


def transaction_feed_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay raw transaction messages as a stream and return typed rows with ingestion times."""
    replay = Replay.in_order_of(_load_feed(spark, data_dir), "received_ms")
    feed = replay.stream()
    output = new_work_dir(spark, "transaction-ingest")

    def process_available() -> None:
        ingest.start_transaction_ingest(
            feed, output, availableNow=True
        ).awaitTermination()

    replay_batches(process_available, replay)
    return ingest.read_stored_messages(spark, output).select(
        "seq",
        "verdict",
        "user_id",
        "amount",
        "transaction_type",
        "system_timestamp",
        "ingested_ms",
    )


def feed_login_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three consecutive login failures in the raw feed, by event time and arrival time."""
    return ingest.compare_alerts_by_time_basis(
        _load_feed(spark, data_dir), new_work_dir(spark, "feed-alerts")
    )


def raw_feed_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay raw messages through the login and transaction monitors and return the matches."""
    replay = Replay.in_order_of(_load_feed(spark, data_dir), "received_ms")
    output = new_work_dir(spark, "feed-monitor")
    jobs = monitor.build_monitor_jobs(spark, replay.location, output)
    replay_batches(
        lambda: run_concurrently(spark, *[job.drain for job in jobs]), replay
    )
    run_concurrently(spark, *[job.settle for job in jobs])
    return monitor.read_matches(spark, output)


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_event_feed")
