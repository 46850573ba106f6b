"""Validate pattern catalog definitions and run the valid ones against logins."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoorwatch.functions.conditions import all_of
from spoorwatch.functions.times import Duration
from spoorwatch.logins.rules import LOGIN_TIME_COL
from spoorwatch.logins.streams import WATERMARK_DELAY, create_login_job
from spoorwatch.operators.matching import match_all, spans
from spoorwatch.operators.reports import build_summary_rows
from spoorwatch.plans.pattern import Pattern, Stage
from spoorwatch.sources.readers import empty_table
from spoorwatch.sources.sinks import append_step, write_table
from spoorwatch.streaming.event_stream import EventStream, Step

KEY_FIELDS = ("user_id", "ip")
# Maximum patterns matched per pass. Each pattern widens the rows that are shuffled and sorted.
PATTERNS_PER_PASS = 50

# Maps key field -> pattern name -> pattern.
Catalog = dict[str, dict[str, Pattern]]

_MATCH_SCHEMA = (
    "pattern_name string, key_value string, first_seq bigint, last_seq bigint, "
    "start_time bigint, end_time bigint, n_events bigint"
)


def validate_definitions(definitions: DataFrame) -> DataFrame:
    """Add a `verdict` column containing 'ok' or the definition's first validation error."""
    stage_names = F.col("stages.stage_name")
    min_counts = F.array_compact("stages.min_count")
    has_bad_count = (F.array_min(min_counts) < 1) | (
        (F.size(min_counts) > 0) & (F.size("stages") > 1)
    )
    error_conditions = {
        "bad_key": F.col("key_field").isNull() | ~F.col("key_field").isin(*KEY_FIELDS),
        "bad_bound": F.col("within_ms").isNull() | (F.col("within_ms") <= 0),
        "no_stages": F.col("stages").isNull() | (F.size("stages") == 0),
        "bad_name": F.size(F.array_distinct(F.array_compact(stage_names)))
        < F.size("stages"),
        "bad_repetition": has_bad_count,
    }
    verdicts = [
        F.when(condition, error) for error, condition in error_conditions.items()
    ]
    return definitions.withColumn("verdict", F.coalesce(*verdicts, F.lit("ok")))


def load_patterns(definitions: DataFrame) -> Catalog:
    """Build patterns from the valid definitions. Stages with equal predicates share a condition."""
    get_condition = cache(_build_stage_condition)
    catalog: Catalog = {}
    for row in validate_definitions(definitions).where("verdict = 'ok'").collect():
        # Name stages by index: analysts' names may differ only in case and would collide as columns.
        stages = tuple(
            Stage(
                f"stage_{index}",
                get_condition(stage.status, stage.ip_prefix),
                bool(stage.is_strict),
            )
            for index, stage in enumerate(row.stages)
        )
        pattern = Pattern(stages, row.within_ms, row.stages[0].min_count)
        catalog.setdefault(row.key_field, {})[row.pattern_name] = pattern
    return catalog


def build_validation_report(definitions: DataFrame, logins: DataFrame) -> DataFrame:
    """Report each definition's `verdict` and, if valid, how many logins match its first stage."""
    count_dfs = [
        empty_table(logins.sparkSession, "pattern_name string, n_starts bigint")
    ]
    for key_field, patterns in _batch_patterns(load_patterns(definitions)):
        counts = [
            {"pattern_name": name, "n_starts": F.count_if(pattern.stages[0].condition)}
            for name, pattern in patterns.items()
        ]
        count_dfs.append(build_summary_rows(logins.dropna(subset=key_field), counts))
    verdicts = validate_definitions(definitions).select("pattern_name", "verdict")
    return verdicts.join(reduce(DataFrame.union, count_dfs), "pattern_name", "left")


def find_catalog_matches(logins: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the matches of all catalog patterns, batching patterns that share a key field."""
    match_dfs = [empty_table(logins.sparkSession, _MATCH_SCHEMA)]
    for key_field, patterns in _batch_patterns(catalog):
        key = F.col(key_field).alias("key_value")
        matches = match_all(
            logins, patterns, key=key, time=LOGIN_TIME_COL, carry=["seq"]
        )
        match_dfs.append(
            spans(matches, "n_events").withColumnRenamed("pattern", "pattern_name")
        )
    return reduce(DataFrame.unionByName, match_dfs)


def compute_stage_funnel(logins: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the partial matches that reach each stage within the pattern's time window.

    Shows analysts where the drop-off is when a pattern has too few matches. Repeated patterns are
    excluded.
    """
    prefixes: Catalog = {}
    stage_rows = []
    for key_field, patterns in catalog.items():
        for name, pattern in patterns.items():
            for stage_no in range(
                1, 1 if pattern.is_repeated else len(pattern.stages) + 1
            ):
                label = str(len(stage_rows))
                prefix = replace(pattern, stages=pattern.stages[:stage_no])
                prefixes.setdefault(key_field, {})[label] = prefix
                stage_rows.append(
                    {"label": label, "pattern_name": name, "stage_no": stage_no}
                )
    if not stage_rows:
        return empty_table(
            logins.sparkSession, "pattern_name string, stage_no int, n_reached long"
        )
    matches_by_stage = find_catalog_matches(logins, prefixes).groupBy(
        F.col("pattern_name").alias("label")
    )
    stages = logins.sparkSession.createDataFrame(pa.Table.from_pylist(stage_rows))
    return stages.join(matches_by_stage.count(), "label", "left").selectExpr(
        "pattern_name", "int(stage_no)", "nvl(count, 0) AS n_reached"
    )


def run_catalog(
    definitions: DataFrame, logins: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return the valid patterns' `matches`; write rejected definitions to `invalid`."""
    _write_invalid_definitions(definitions, output_dir)
    matches = find_catalog_matches(logins, load_patterns(definitions))
    return write_table(matches, f"{output_dir}/matches", separate_by="pattern_name")


def build_catalog_job(
    definitions: DataFrame,
    logins: DataFrame,
    output_dir: str,
    delay: Duration = WATERMARK_DELAY,
) -> EventStream:
    """Build the streaming equivalent of `run_catalog` as a single job over a login stream."""
    _write_invalid_definitions(definitions, output_dir)
    catalog = load_patterns(definitions)

    def on_step(step: Step) -> None:
        matches = step.new_matches(lambda events: find_catalog_matches(events, catalog))
        append_step(matches, f"{output_dir}/matches", step.number)

    patterns = [pattern for by_name in catalog.values() for pattern in by_name.values()]
    return create_login_job(logins, on_step, patterns, output_dir, delay)


def _batch_patterns(catalog: Catalog) -> Iterator[tuple[str, dict[str, Pattern]]]:
    """Yield batches of at most `PATTERNS_PER_PASS` patterns that share a key field."""
    for key_field, patterns in catalog.items():
        items = list(patterns.items())
        for start in range(0, len(items), PATTERNS_PER_PASS):
            yield key_field, dict(items[start : start + PATTERNS_PER_PASS])


def _build_stage_condition(status: str | None, ip_prefix: str | None) -> Column:
    predicates = []
    if status is not None:
        predicates.append(F.col("status") == status)
    if ip_prefix is not None:
        predicates.append(F.col("ip").startswith(ip_prefix))
    return all_of(predicates)


def _write_invalid_definitions(definitions: DataFrame, output_dir: str) -> None:
    write_table(
        validate_definitions(definitions).where("verdict != 'ok'"),
        f"{output_dir}/invalid",
    )
