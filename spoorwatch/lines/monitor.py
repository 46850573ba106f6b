"""Line monitor that echoes every parsed line and reports even values.

The text output is partitioned by tag: ECHO, MATCH, and MALFORMED for quarantined lines.
"""

from __future__ import annotations

from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spoorwatch.functions.conditions import is_even
from spoorwatch.functions.text import render_template
from spoorwatch.functions.times import Duration
from spoorwatch.lines.parsing import parse_lines
from spoorwatch.operators.matching import match, spans
from spoorwatch.plans.pattern import Pattern
from spoorwatch.sources.readers import read_lines, stream_lines
from spoorwatch.sources.sinks import read_tagged_text, write_tagged_text

# Output templates for a parsed key-value pair and for a match.
ECHO_TEMPLATE = "({line_key},{line_value})"
MATCH_TEMPLATE = "Start: [({line_key},{line_value})]"

QUARANTINE_TAG = "MALFORMED"


def build_monitor_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Build the monitor's `tag` and `line` output from a batch or streaming DataFrame of lines.

    A single-stage pattern is just a filter, so this is stateless and needs no shuffle.
    """
    tags = (
        F.when(F.col("verdict") != "ok", F.lit([QUARANTINE_TAG]))
        .when(is_even(F.col("line_value")), F.lit(["ECHO", "MATCH"]))
        .otherwise(F.lit(["ECHO"]))
    )
    line = (
        F.when(F.col("tag") == "ECHO", render_template(ECHO_TEMPLATE))
        .when(F.col("tag") == "MATCH", render_template(MATCH_TEMPLATE))
        .otherwise(F.col("line"))
    )
    tagged_df = parse_lines(lines, strict).withColumn("tag", F.explode(tags))
    return tagged_df.select("tag", line.alias("line"))


def run_monitor(
    spark: SparkSession,
    source: str,
    output: str,
    strict: bool = False,
    delimiter: str = "\n",
) -> None:
    """Run the monitor as a batch job over text files, overwriting any previous output."""
    lines = read_lines(spark, source, delimiter)
    write_tagged_text(build_monitor_lines(lines, strict), f"{output}/text")


def start_monitor(
    spark: SparkSession,
    source: str,
    output: str,
    strict: bool = False,
    delimiter: str = "\n",
    **trigger: Any,
) -> StreamingQuery:
    """Start or resume the streaming monitor on a directory of text files."""
    writer = build_monitor_lines(
        stream_lines(spark, source, delimiter), strict
    ).writeStream
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(
        f"{output}/text",
        "text",
        partitionBy="tag",
        checkpointLocation=f"{output}/checkpoint",
    )


def read_reported_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the ECHO and MATCH lines written by the monitor."""
    return read_tagged_text(spark, f"{output}/text").where(
        F.col("tag") != QUARANTINE_TAG
    )


def find_even_runs(
    lines: DataFrame, within: Duration = timedelta(seconds=20)
) -> DataFrame:
    """Find and sum each run of three consecutive even values in the feed, regardless of key."""
    even = is_even(F.col("line_value"))
    pattern = (
        Pattern.begin("first", even)
        .next("second", even)
        .next("third", even)
        .within(within)
    )
    valid_df = parse_lines(lines).where("line_value IS NOT NULL")
    return spans(
        match(valid_df, pattern, time="received_ms", carry=["seq", "line_value"]),
        "bigint(first.line_value) + second.line_value + third.line_value AS value_sum",
    )
