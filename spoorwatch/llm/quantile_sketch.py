"""Mergeable quantile sketches for non-negative values, stored as plain DataFrames.

A sketch counts values in buckets of geometrically growing width (Masson et al., "DDSketch", 2019).
It has a few hundred rows regardless of input size, and sketches are merged by summing counts.
Unlike with sampling-based sketches, the result does not depend on how the data is partitioned, so
a document's quality result is deterministic across runs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
# Smaller values are clamped to this minimum.
MIN_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build one sketch per key, as rows of the key, `bucket` and `count`. Null values are ignored."""
    bucket = F.ceil(
        F.ln(F.greatest(value_column, F.lit(MIN_VALUE)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        df.where(F.isnotnull(value_column))
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same keys, with no additional loss of accuracy."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def bucket_value() -> Column:
    """Return the representative value of a `bucket`."""
    return (
        F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") * 2 / (1 + _BUCKET_GROWTH_FACTOR)
    )


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float | Column
) -> DataFrame:
    """Return `n_values` and one column per quantile for each key, accurate to RELATIVE_ERROR."""
    key_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(key_window.orderBy("bucket")) / F.sum(
        "count"
    ).over(key_window)
    estimate = bucket_value()
    quantile_exprs = [
        F.min(F.when(F.col("share") >= q, estimate)).alias(name)
        for name, q in probabilities.items()
    ]
    grouped = sketches.withColumn("share", cumulative_fraction).groupBy(*keys)
    return grouped.agg(F.sum("count").alias("n_values"), *quantile_exprs)
