"""Parse and validate `key,value` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoorwatch.sources.sinks import write_table


def parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each `line`, adding a `verdict` and, for valid rows, `line_key` and `line_value`.

    Lines are split on commas with no quoting or trimming, and fields after the second are ignored.
    The value must be ASCII digits with an optional sign. The verdict is 'no_value' if the value is
    missing or empty, 'not_integer' if it has any other format, and 'out_of_range' if it does not
    fit in 32 bits. In strict mode, a malformed line fails the job.
    """
    key_value = F.substring_index("line", ",", 2)
    raw_value = F.when(
        F.col("line").contains(","), F.substring_index(key_value, ",", -1)
    )
    is_integer = raw_value.rlike(r"\A[+-]?[0-9]+\z")
    error_code = (
        F.when(raw_value.isNull() | (raw_value == ""), "no_value")
        .when(~is_integer, "not_integer")
        .otherwise("out_of_range")
    )
    value = F.when(is_integer, raw_value.try_cast("int"))
    if strict:
        error_message = F.format_string("malformed line (%s): %s", error_code, "line")
        value = F.coalesce(value, F.raise_error(error_message))
    is_valid = F.col("line_value").isNotNull()
    return lines.withColumn("line_value", value).select(
        *lines.columns,
        F.when(is_valid, "ok").otherwise(error_code).alias("verdict"),
        F.when(is_valid, F.substring_index("line", ",", 1)).alias("line_key"),
        "line_value",
    )


def validate_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write valid lines to the typed `pairs` table and the rest to `quarantine`; return both."""
    parsed_df = parse_lines(lines)
    valid_df = parsed_df.where("verdict = 'ok'").drop("line", "verdict")
    invalid_df = parsed_df.where("verdict != 'ok'").drop("line_key", "line_value")
    valid_df = write_table(valid_df, f"{output}/pairs").withColumn(
        "verdict", F.lit("ok")
    )
    invalid_df = write_table(invalid_df, f"{output}/quarantine")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)
