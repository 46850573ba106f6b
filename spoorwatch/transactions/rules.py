"""Detection rules for transactions.

Each rule takes a DataFrame of transactions and returns one row per match. Transactions are ordered
by `system_timestamp`, then `seq`. All stages use relaxed contiguity, so other transactions may
occur between the matched ones. Thresholds and time bounds are exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoorwatch.functions.conditions import above
from spoorwatch.functions.times import Duration
from spoorwatch.operators.matching import Expressions, match, spans
from spoorwatch.plans.pattern import Pattern

TRANSACTION_TIME_COL = "system_timestamp"

# Default amount thresholds, minimum counts and time windows for the rules.
LARGE_TRANSACTION_THRESHOLD = 10_000
LARGE_TRANSACTION_WINDOW = timedelta(minutes=5)
QUICK_PAIR_THRESHOLD = 5_000
QUICK_PAIR_WINDOW = timedelta(minutes=1)
HIGH_FREQUENCY_THRESHOLD = 1_000
HIGH_FREQUENCY_MIN_COUNT = 5
HIGH_FREQUENCY_WINDOW = timedelta(minutes=30)
CASH_OUT_THRESHOLD = 5_000
CASH_OUT_WINDOW = timedelta(minutes=30)

# Alert labels in Chinese: "consecutive large transactions" and "detected in processing time".
ALERT_TYPE = "连续大额交易警告"
DETECTION_METHOD = "基于处理时间检测"


def large_transactions_pattern(
    threshold: Column | float = LARGE_TRANSACTION_THRESHOLD,
    within: Duration = LARGE_TRANSACTION_WINDOW,
) -> Pattern:
    """Build a pattern that matches three transactions above the threshold."""
    is_large = above(F.col("amount"), threshold)
    pattern = (
        Pattern.begin("first", is_large)
        .followed_by("second", is_large)
        .followed_by("third", is_large)
    )
    return pattern.within(within)


def quick_pair_pattern(
    threshold: float = QUICK_PAIR_THRESHOLD, within: Duration = QUICK_PAIR_WINDOW
) -> Pattern:
    """Build a pattern that matches two transactions above the threshold."""
    return Pattern.run_of(2, above(F.col("amount"), threshold), strict=False).within(
        within
    )


def high_frequency_pattern(
    threshold: float = HIGH_FREQUENCY_THRESHOLD,
    min_count: int = HIGH_FREQUENCY_MIN_COUNT,
    within: Duration = HIGH_FREQUENCY_WINDOW,
) -> Pattern:
    """Build a pattern that matches `min_count` or more transactions above the threshold."""
    pattern = Pattern.begin("transactions", above(F.col("amount"), threshold))
    return pattern.times_or_more(min_count).within(within)


def cash_out_pattern(
    threshold: float = CASH_OUT_THRESHOLD, within: Duration = CASH_OUT_WINDOW
) -> Pattern:
    """Build a pattern for a deposit above the threshold, then a transfer, then a withdrawal."""
    transaction_type = F.col("transaction_type")
    return (
        Pattern.begin(
            "deposit",
            (transaction_type == "DEPOSIT") & above(F.col("amount"), threshold),
        )
        .followed_by("transfer", transaction_type == "TRANSFER")
        .followed_by("withdrawal", transaction_type == "WITHDRAW")
        .within(within)
    )


def standard_patterns() -> dict[str, Pattern]:
    """Return the three standard patterns, keyed by rule name."""
    return {
        "large_transactions": large_transactions_pattern(),
        "quick_pair": quick_pair_pattern(),
        "high_frequency": high_frequency_pattern(),
    }


def match_transactions(
    transactions: DataFrame,
    pattern: Pattern,
    key: Expressions = "user_id",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Run `match` in transaction order, keeping `seq` and the `carry` columns on matched events."""
    return match(
        transactions, pattern, key=key, time=TRANSACTION_TIME_COL, carry=["seq", *carry]
    )


def large_transactions(
    transactions: DataFrame,
    key: Expressions = "user_id",
    threshold: Column | float = LARGE_TRANSACTION_THRESHOLD,
    within: Duration = LARGE_TRANSACTION_WINDOW,
) -> DataFrame:
    """Detect three large transactions within the time window and return their `total_amount`."""
    pattern = large_transactions_pattern(threshold, within)
    return spans(
        match_transactions(transactions, pattern, key, ["amount"]),
        "first.amount + second.amount + third.amount AS total_amount",
    )


def large_transaction_alerts(
    transactions: DataFrame,
    key: Expressions = "user_id",
    threshold: float = LARGE_TRANSACTION_THRESHOLD,
    within: Duration = LARGE_TRANSACTION_WINDOW,
    now: Column | None = None,
) -> DataFrame:
    """Return an alert record for each `large_transactions` match.

    `alert_time` is set to `now`, for example `wall_clock_ms()`. It defaults to the timestamp of the
    third transaction, which is when a real-time monitor would have raised the alert.
    """
    matches = large_transactions(transactions, key, threshold, within)
    return matches.select(
        *matches.columns[: matches.columns.index("first_seq")],
        F.lit(ALERT_TYPE).alias("alert_type"),
        "total_amount",
        F.lit(3).alias("transaction_count"),
        (F.col("end_time") if now is None else now).alias("alert_time"),
        F.lit(DETECTION_METHOD).alias("detection_method"),
        "first_seq",
        "last_seq",
    )


def quick_pairs(
    transactions: DataFrame,
    key: Expressions = "user_id",
    threshold: float = QUICK_PAIR_THRESHOLD,
    within: Duration = QUICK_PAIR_WINDOW,
) -> DataFrame:
    """Detect two transactions above the threshold within the window and return their amounts."""
    return spans(
        match_transactions(
            transactions, quick_pair_pattern(threshold, within), key, ["amount"]
        ),
        "first_event.amount AS first_amount",
        "last_event.amount AS last_amount",
    )


def high_frequency(
    transactions: DataFrame,
    key: Expressions = "user_id",
    threshold: float = HIGH_FREQUENCY_THRESHOLD,
    min_count: int = HIGH_FREQUENCY_MIN_COUNT,
    within: Duration = HIGH_FREQUENCY_WINDOW,
) -> DataFrame:
    """Detect runs of `min_count` or more transactions above `threshold`, including nested runs."""
    pattern = high_frequency_pattern(threshold, min_count, within)
    return spans(match_transactions(transactions, pattern, key), "n_events")


def detect_cash_outs(
    transactions: DataFrame,
    threshold: float = CASH_OUT_THRESHOLD,
    within: Duration = CASH_OUT_WINDOW,
) -> DataFrame:
    """Detect a large deposit followed by a transfer and a withdrawal within the time window."""
    pattern = cash_out_pattern(threshold, within)
    return match_transactions(transactions, pattern, carry=["amount"]).selectExpr(
        "user_id",
        "deposit.seq AS deposit_seq",
        "transfer.seq AS transfer_seq",
        "withdrawal.seq AS withdraw_seq",
        "deposit.amount AS deposit_amount",
        "end_time - start_time AS span_ms",
    )
