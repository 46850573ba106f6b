"""Entry points that run the transaction jobs with default settings on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoorwatch.sources.readers import load_table, table_path
from spoorwatch.sources.sinks import read_monitor_output, read_steps, write_table
from spoorwatch.sources.storage import new_work_dir
from spoorwatch.streaming.replay import Replay, replay_to_completion
from spoorwatch.transactions import monitor, rules, tuning
from spoorwatch.transactions.rules import TRANSACTION_TIME_COL

# Default cutoff for historical data: 2025-03-07 00:00 UTC.
HISTORY_END_MS = 1_741_305_600_000


def large_transaction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert records for three transactions above 10000 within five minutes."""
    return rules.large_transaction_alerts(_load_transactions(spark, data_dir))


def quick_transaction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of transactions above 5000 on the same account within one minute."""
    return rules.quick_pairs(_load_transactions(spark, data_dir))


def high_frequency_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every run of five or more transactions above 1000 within thirty minutes."""
    return rules.high_frequency(_load_transactions(spark, data_dir))


def deposit_cash_out_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large deposit, transfer and withdrawal sequences per account within thirty minutes."""
    return rules.detect_cash_outs(_load_transactions(spark, data_dir))


def transaction_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transaction monitor on historical data and return its alert and audit lines."""
    output = new_work_dir(spark, "transaction-monitor")
    monitor.run_monitor(spark, table_path(data_dir, "transaction_events"), output)
    return read_monitor_output(spark, output).select(
        "tag", "first_seq", "last_seq", "line"
    )


def transaction_monitor_local_clock(
    spark: SparkSession,
    data_dir: str,
    time_zone: str = "America/New_York",
    template: str = "[{clock}] {user_id} x{count}",
) -> DataFrame:
    """Run the transaction monitor with a custom time zone and line template."""
    source = table_path(data_dir, "transaction_events")
    output = new_work_dir(spark, "local-clock")
    style = monitor.LineStyle(
        time_zone, dict.fromkeys(monitor.LINE_TEMPLATES, template)
    )
    monitor.run_monitor(spark, source, output, style=style)
    return read_monitor_output(spark, output).select(
        "tag", "first_seq", "last_seq", "line"
    )


def transaction_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transaction monitor on a stream replayed in event-time order."""
    replay = Replay.in_order_of(
        _load_transactions(spark, data_dir), TRANSACTION_TIME_COL
    )
    output = new_work_dir(spark, "transaction-monitor")
    replay_to_completion(
        monitor.create_monitor_job(spark, replay.location, output), replay
    )
    return read_monitor_output(spark, output).select(
        "tag", "first_seq", "last_seq", "line"
    )


def transaction_monitor_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transaction monitor in processing time, replaying records in `seq` order.

    `start_time` and `end_time` are arrival times, so they vary between runs. A replay is much
    faster than the original traffic, so many high-frequency matches may end at one transaction.
    Only the longest is emitted, with the number of matches in `n_matches`.
    """
    replay = Replay.in_order_of(_load_transactions(spark, data_dir), "seq")
    output = new_work_dir(spark, "transaction-monitor")
    replay_to_completion(
        monitor.create_processing_time_job(spark, replay.location, output), replay
    )
    is_high_freq = F.col("tag") == "HIGH_FREQUENCY"
    n_matches = F.when(
        is_high_freq, F.col("n_events") - rules.HIGH_FREQUENCY_MIN_COUNT + 1
    ).otherwise(1)
    return read_monitor_output(spark, output).withColumn("n_matches", n_matches)


def large_transaction_handover_stream(
    spark: SparkSession, data_dir: str, cutover_ms: int = HISTORY_END_MS
) -> DataFrame:
    """Backfill large-transaction alerts from history, then cut over to streaming."""
    transactions = _load_transactions(spark, data_dir)
    live = transactions.where(F.col(TRANSACTION_TIME_COL) >= cutover_ms)
    replay = Replay.in_order_of(live, TRANSACTION_TIME_COL)
    output = new_work_dir(spark, "handover")
    job = monitor.backfill_and_create_alert_job(
        transactions, replay.stream(), cutover_ms, output
    )
    replay_to_completion(job, replay)
    return read_steps(spark, f"{output}/alerts").drop("start_time", "end_time")


def high_frequency_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-frequency rule matches across alternative thresholds and time windows."""
    return tuning.sweep_thresholds(_load_transactions(spark, data_dir))


def approx_amount_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per transaction type."""
    return tuning.estimate_amount_percentiles(_load_transactions(spark, data_dir))


def adaptive_threshold_alerts(
    spark: SparkSession, data_dir: str, history_end_ms: int = HISTORY_END_MS
) -> DataFrame:
    """Return alerts for three large transactions using per-account thresholds fitted on history."""
    transactions = _load_transactions(spark, data_dir)
    is_history = F.col(TRANSACTION_TIME_COL) < history_end_ms
    thresholds = tuning.fit_thresholds(transactions.where(is_history))
    stored_thresholds = write_table(thresholds, new_work_dir(spark, "thresholds"))
    alerts = tuning.generate_adaptive_alerts(
        transactions.where(~is_history), stored_thresholds
    )
    return alerts.drop("start_time", "end_time")


def _load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "transaction_events")
