"""Global and per-account threshold tuning for the transaction rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoorwatch.functions.conditions import above, is_positive_finite
from spoorwatch.functions.times import DAY_MS, HOUR_MS
from spoorwatch.operators.joins import SaltedJoin
from spoorwatch.operators.sequences import Sequences, total_count, running_count
from spoorwatch.operators.stretches import compute_window_ranges
from spoorwatch.transactions.rules import (
    HIGH_FREQUENCY_MIN_COUNT,
    LARGE_TRANSACTION_THRESHOLD,
    TRANSACTION_TIME_COL,
    large_transactions,
)

THRESHOLDS = (1_000, 5_000, 10_000)
WINDOWS_MS = (300_000, 1_800_000, HOUR_MS, DAY_MS)


def sweep_thresholds(
    transactions: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
    windows_ms: Sequence[int] = WINDOWS_MS,
    min_count: int = HIGH_FREQUENCY_MIN_COUNT,
) -> DataFrame:
    """Summarize high-frequency rule matches for each combination of threshold and time window.

    Matches are counted from row positions without being materialized, so a combination with
    billions of matches costs no more than any other.
    """
    param_cols = ["threshold", "within_ms"]

    def explode_param_grid(df: DataFrame) -> DataFrame:
        df = df.withColumn("threshold", F.explode(F.lit(list(thresholds))))
        return df.withColumn(
            "within_ms", F.explode(F.lit(list(windows_ms)).cast("array<long>"))
        )

    amount = F.col("amount")
    events = transactions.where(above(amount, min(thresholds))).dropna(subset="user_id")
    window_ranges = compute_window_ranges(
        explode_param_grid(events).where(amount > F.col("threshold")),
        ["user_id", *param_cols],
        [TRANSACTION_TIME_COL, "seq"],
        "within_ms",
        min_count,
    )
    account_stats = (
        window_ranges.rows.where("n_stretches > 0")
        .groupBy("user_id", *param_cols)
        .agg(
            F.expr("sum(n_stretches) AS n_matches"),
            F.expr("sum(reach - greatest(position - 1, covered_to)) AS n_transactions"),
            F.expr("max(reach - position + 1) AS longest_run"),
        )
    )
    # Placeholder rows with a null user_id keep combinations with no matches in the report.
    param_grid = explode_param_grid(transactions.sparkSession.range(1, numPartitions=1))
    return (
        account_stats.unionByName(param_grid, allowMissingColumns=True)
        .groupBy(*param_cols)
        .agg(
            F.sum("n_matches").alias("n_matches"),
            F.count("user_id").alias("n_accounts"),
            F.sum("n_transactions").alias("n_transactions"),
            F.max("longest_run").alias("longest_run"),
        )
        .fillna(0)
    )


def estimate_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per transaction type, within 0.01% of the true rank."""
    quantiles = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy=10_000)
    return (
        transactions.where(is_positive_finite(F.col("amount")))
        .dropna(subset="transaction_type")
        .groupBy("transaction_type")
        .agg(
            F.count("*").alias("n_transactions"),
            F.count_if(F.col("amount") > LARGE_TRANSACTION_THRESHOLD).alias("n_large"),
            *[quantiles[index].alias(f"p{p}") for index, p in enumerate((50, 90, 99))],
        )
    )


def fit_thresholds(
    history: DataFrame, percentile: int = 90, min_history: int = 10
) -> DataFrame:
    """Compute each account's `threshold` as the exact nearest-rank percentile of its amounts.

    Accounts with fewer than `min_history` positive, finite amounts are omitted.
    """
    valid_history = history.where(is_positive_finite(F.col("amount"))).dropna(
        subset="user_id"
    )
    ordered_by_amount = Sequences.of(valid_history, ["user_id"], ["amount", "seq"])
    ranked = ordered_by_amount.running(rank=running_count(), size=total_count())
    return (
        ranked.rows.where(F.col("size") >= min_history)
        .where(f"rank = (size * {percentile} + 99) DIV 100")
        .selectExpr("user_id", "amount AS threshold")
    )


def generate_adaptive_alerts(
    transactions: DataFrame,
    thresholds: DataFrame,
    default: float = LARGE_TRANSACTION_THRESHOLD,
) -> DataFrame:
    """Run `large_transactions` with per-account thresholds, falling back to `default`."""
    events = transactions.dropna(subset="user_id").drop("transaction_type")
    events = (
        SaltedJoin(events, ["user_id"])
        .join(thresholds, "left")
        .fillna({"threshold": default})
    )
    return large_transactions(
        events, key=["user_id", "threshold"], threshold=F.col("threshold")
    )
