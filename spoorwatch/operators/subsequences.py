"""Sequential pattern mining for short subsequences that occur in many groups."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoorwatch.operators.joins import SaltedJoin
from spoorwatch.operators.sequences import Sequences, running_count
from spoorwatch.sources.storage import materialize

STEPS = ["step_1", "step_2", "step_3", "step_4"]


def find_frequent_subsequences(
    events_df: DataFrame,
    group_col: str,
    order: Sequence[str],
    item_col: str,
    min_share: float,
) -> DataFrame:
    """Find sequences of two to four items, gaps allowed, in at least `min_share` of the groups.

    Returns the STEPS columns, null beyond a sequence's length, and `support`, the number of groups
    that contain the sequence.

    MLlib's PrefixSpan needs each group as one array, which is not feasible for unbounded groups.
    Instead, each group is reduced to the earliest end and latest start of each item pair, a summary
    whose size depends on the number of frequent items rather than the group's length. A group
    contains a, b, c, d if and only if the earliest end of a, b precedes the latest start of c, d.
    Only frequent sequences are extended.
    """
    sequences = Sequences.of(events_df, [group_col], order).running(
        position=running_count()
    )
    events_df = sequences.rows.select(
        group_col, "position", F.col(item_col).alias("item")
    )
    events_df = materialize(events_df, "items")
    min_support = math.ceil(
        Fraction(str(min_share)) * events_df.where("position = 1").count()
    )

    def find_frequent(occurrences_df: DataFrame, step_cols: Sequence[str]) -> DataFrame:
        support_df = occurrences_df.groupBy(*step_cols).agg(
            F.count("*").alias("support")
        )
        return support_df.where(F.col("support") >= min_support)

    bounds_df = events_df.groupBy(group_col, "item").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    freq_items_df = materialize(find_frequent(bounds_df, ["item"]), "frequent-items")
    bounds_df = bounds_df.join(freq_items_df, "item", "left_semi").withColumnRenamed(
        "item", "other"
    )
    pairs_df = materialize(
        SaltedJoin(events_df.join(freq_items_df, "item", "left_semi"), [group_col])
        .join(bounds_df)
        .groupBy(group_col, "item", "other")
        .agg(
            F.expr(
                "min(position) FILTER (WHERE position > first) AS first_after_other"
            ),
            F.expr("max(position) FILTER (WHERE position < last) AS last_before_other"),
            F.expr("max(position) AS last"),
        ),
        "item-pairs",
    )

    prefixes_df = pairs_df.selectExpr(
        group_col, "other AS step_1", "item AS step_2", "first_after_other AS end"
    )
    prefixes_df = prefixes_df.where("end IS NOT NULL")
    freq_pairs_df = materialize(find_frequent(prefixes_df, STEPS[:2]), "frequent-pairs")
    pair_suffixes_df = pairs_df.selectExpr(
        group_col, "item AS step_3", "other AS step_4", "last_before_other AS start"
    ).join(
        freq_pairs_df.selectExpr("step_1 AS step_3", "step_2 AS step_4"),
        STEPS[2:],
        "left_semi",
    )
    item_suffixes_df = pairs_df.where("item = other").selectExpr(
        group_col, "item AS step_3", "last AS start"
    )
    triples_df = SaltedJoin(
        prefixes_df.join(freq_pairs_df, STEPS[:2], "left_semi"), [group_col]
    ).join(item_suffixes_df)
    triples_df = triples_df.where("end < start").drop("start")
    freq_triples_df = materialize(
        find_frequent(triples_df, STEPS[:3]), "frequent-triples"
    )
    triples_df = materialize(
        triples_df.join(freq_triples_df, STEPS[:3], "left_semi"), "item-triples"
    )
    quadruples_df = (
        SaltedJoin(triples_df, [group_col, "step_3"])
        .join(pair_suffixes_df)
        .where("end < start")
    )
    result_df = find_frequent(quadruples_df, STEPS).unionByName(
        freq_triples_df, allowMissingColumns=True
    )
    return result_df.unionByName(freq_pairs_df, allowMissingColumns=True)
