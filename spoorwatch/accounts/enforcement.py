"""Simulate the impact of enforcing the recommended account locks."""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoorwatch.functions.conditions import is_positive_finite
from spoorwatch.functions.times import Duration, is_within, to_millis
from spoorwatch.logins.rules import LOGIN_TIME_COL, failure_runs, is_success
from spoorwatch.operators.cooldown import apply_cooldown
from spoorwatch.operators.sequences import Sequences, running_max
from spoorwatch.sources.storage import materialize
from spoorwatch.transactions.rules import TRANSACTION_TIME_COL

LOCK_DURATION = timedelta(minutes=30)


def get_enforced_locks(
    logins: DataFrame, duration: Duration = LOCK_DURATION
) -> DataFrame:
    """Return the failure runs that trigger an account lock.

    Blocked logins are ignored, so the next lock is triggered by the first run that starts once the
    previous lock has expired.
    """
    runs = materialize(failure_runs(logins), "alerts")
    return apply_cooldown(
        runs, ["user_id"], ["start_time", "first_seq"], duration, "end_time"
    )


def compute_lock_impact(
    logins: DataFrame,
    transactions: DataFrame,
    reviews: DataFrame,
    duration: Duration = LOCK_DURATION,
) -> DataFrame:
    """Aggregate the blocked logins, transactions and amount per lock, with the account's verdict.

    Each lock is inserted into its account's timeline right after the triggering login and before
    any transactions with the same timestamp. Each event then only needs the latest preceding lock.
    """
    event_dfs = [
        get_enforced_locks(logins, duration).selectExpr(
            "user_id", "end_time AS time", "last_seq AS seq", "'lock' AS kind"
        ),
        logins.selectExpr(
            "user_id", f"{LOGIN_TIME_COL} AS time", "seq", "'login' AS kind", "status"
        ),
        transactions.selectExpr(
            "user_id",
            f"{TRANSACTION_TIME_COL} AS time",
            "seq",
            "'payment' AS kind",
            "amount",
        ),
    ]
    events = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), event_dfs)
    events = events.where("user_id IS NOT NULL").selectExpr(
        "*", "kind = 'payment' AS is_payment", "kind = 'lock' AS is_lock"
    )
    timeline = Sequences.of(
        events, ["user_id"], ["time", "is_payment", "seq", "is_lock"]
    ).running(
        lock=running_max(
            "if(is_lock, struct(time AS lock_time, seq AS lock_seq), NULL)"
        )
    )
    valid_amount = F.when(
        is_positive_finite(F.col("amount")), F.col("amount")
    ).otherwise(0)
    impact = (
        timeline.rows.where(
            is_within(F.col("lock.lock_time"), F.col("time"), to_millis(duration))
        )
        .groupBy("user_id", "lock.lock_seq", "lock.lock_time")
        .agg(
            F.count_if(F.col("kind") == "login").alias("n_logins"),
            F.count_if(is_success()).alias("n_successes"),
            F.count_if("is_payment").alias("n_transactions"),
            F.sum(valid_amount).alias("blocked_amount"),
        )
    )
    return impact.join(reviews.select("user_id", "compromised"), "user_id", "left")
