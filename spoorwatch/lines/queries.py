"""Queries that run the line jobs with default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spoorwatch.lines import monitor, parsing
from spoorwatch.sources.readers import load_table
from spoorwatch.sources.sinks import write_lines
from spoorwatch.sources.storage import new_work_dir
from spoorwatch.streaming.replay import Replay, replay_batches


def line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's key and integer value, or the reason it is malformed."""
    stored_df = parsing.validate_lines(
        _lines(spark, data_dir), new_work_dir(spark, "line-validation")
    )
    return stored_df.select("seq", "verdict", "line_key", "line_value")


def line_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the line monitor on the feed as text files and return its ECHO and MATCH lines."""
    work_dir = new_work_dir(spark, "line-monitor")
    write_lines(_lines(spark, data_dir).select("line"), f"{work_dir}/feed")
    monitor.run_monitor(spark, f"{work_dir}/feed", work_dir)
    return monitor.read_reported_lines(spark, work_dir)


def line_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as a text stream and return the line monitor's ECHO and MATCH lines."""
    lines = _lines(spark, data_dir)
    output = new_work_dir(spark, "line-monitor")
    replay = Replay.in_order_of(
        lines, "received_ms", file_format="text", columns=["line"]
    )

    def process_available() -> None:
        monitor.start_monitor(
            spark, replay.location, output, availableNow=True
        ).awaitTermination()

    replay_batches(process_available, replay)
    return monitor.read_reported_lines(spark, output)


def unkeyed_even_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three consecutive even values within 20 seconds, treating the feed as one sequence."""
    return monitor.find_even_runs(_lines(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "text_lines")
