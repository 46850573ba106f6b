"""Entry points that run the archive jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spoorwatch.archive.records import export_events, export_tracking_log
from spoorwatch.sources.readers import load_table, table_path
from spoorwatch.sources.storage import new_work_dir


def event_record_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all logins and transactions as text to a single tagged audit archive."""
    logins = load_table(spark, data_dir, "login_events")
    transactions = load_table(spark, data_dir, "transaction_events")
    return export_events(logins, transactions, new_work_dir(spark, "event-archive"))


def tracking_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all tracking records as text."""
    source_path = table_path(data_dir, "tracking_events")
    return export_tracking_log(
        spark, source_path, new_work_dir(spark, "tracking-archive")
    )
