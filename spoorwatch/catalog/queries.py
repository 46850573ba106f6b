"""Entry points that run the catalog jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spoorwatch.catalog.definitions import (
    build_catalog_job,
    load_patterns,
    run_catalog,
    compute_stage_funnel,
    build_validation_report,
)
from spoorwatch.logins.rules import LOGIN_TIME_COL
from spoorwatch.sources.readers import load_table
from spoorwatch.sources.sinks import read_steps
from spoorwatch.sources.storage import new_work_dir
from spoorwatch.streaming.event_stream import IN_ORDER
from spoorwatch.streaming.replay import Replay, replay_to_completion


def pattern_catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pattern definition and count the logins that match its first stage."""
    return build_validation_report(*_load_inputs(spark, data_dir))


def pattern_catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every valid catalog pattern against the login history."""
    matches = run_catalog(
        *_load_inputs(spark, data_dir), new_work_dir(spark, "catalog")
    )
    return matches.drop("start_time", "end_time")


def pattern_catalog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every valid catalog pattern against logins replayed in event-time order."""
    definitions, logins = _load_inputs(spark, data_dir)
    replay = Replay.in_order_of(logins, LOGIN_TIME_COL)
    output_dir = new_work_dir(spark, "catalog")
    replay_to_completion(
        build_catalog_job(definitions, replay.stream(), output_dir, IN_ORDER), replay
    )
    return read_steps(spark, f"{output_dir}/matches").drop("start_time", "end_time")


def pattern_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the partial matches that reach each stage of a catalog pattern within its window."""
    definitions, logins = _load_inputs(spark, data_dir)
    return compute_stage_funnel(logins, load_patterns(definitions))


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    definitions = load_table(spark, data_dir, "pattern_catalog")
    return definitions, load_table(spark, data_dir, "login_events")
