"""Apply the login rule patterns to the generic `events` table in a data directory."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoorwatch.functions.times import Duration
from spoorwatch.operators.matching import match
from spoorwatch.plans.pattern import Pattern
from spoorwatch.sources.readers import load_table


def event_error_runs(
    spark: SparkSession, data_dir: str, within: Duration = timedelta(days=1)
) -> DataFrame:
    """Find runs of three consecutive errors per user, with their span in microseconds.

    Each run must fit in the `within` window, which defaults to one day.
    """
    is_error = F.col("event_type").eqNullSafe("error")
    runs = match(
        load_table(spark, data_dir, "events").withColumn(
            "row_no", F.col("_metadata.row_index")
        ),
        Pattern.run_of(3, is_error, strict=True).within(within),
        key="user_id",
        time="ts",
        # Event IDs are not unique. The file row index only breaks ties between duplicates, so they
        # can be split across partitions.
        tiebreak=["event_id", ~is_error, "row_no"],
        carry=["event_id"],
    )
    return runs.selectExpr(
        "user_id",
        "first_event.event_id AS first_event_id",
        "last_event.event_id AS last_event_id",
        "end_time - start_time AS span_us",
    )
