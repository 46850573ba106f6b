"""Summary reports with a fixed set of rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_summary_rows(
    df: DataFrame, specs: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build one row per spec in a single pass over `df`.

    Each spec maps column names to literals or aggregates. Unlike with `groupBy`, every row is
    returned even if no input contributes to it.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in spec.items()])
        for spec in specs
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))
