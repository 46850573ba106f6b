"""Correlate logins with transactions, and link accounts through shared IP addresses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoorwatch.functions.conditions import above
from spoorwatch.functions.times import Duration, to_millis
from spoorwatch.logins.rules import (
    CONSECUTIVE_FAILURES_WINDOW,
    LOGIN_TIME_COL,
    failed,
    failure_runs,
    is_success,
)
from spoorwatch.logins.streams import WATERMARK_DELAY
from spoorwatch.operators.graph import find_nearest_sources
from spoorwatch.operators.joins import SaltedJoin, interval_join
from spoorwatch.operators.sequences import Sequences, running_count, running_max
from spoorwatch.sources.sinks import append_step
from spoorwatch.sources.storage import materialize
from spoorwatch.streaming.event_stream import EventStream, Feed, Retention, Step
from spoorwatch.transactions.rules import (
    LARGE_TRANSACTION_THRESHOLD,
    TRANSACTION_TIME_COL,
    large_transactions,
)

PAYOUT_WINDOW = timedelta(minutes=30)


def alerts_with_login_context(
    transactions: DataFrame, logins: DataFrame, lookback: Duration = timedelta(hours=1)
) -> DataFrame:
    """Enrich large-transaction alerts with the last successful login and recent failure count.

    Each alert adds two probe rows to its account's login timeline, one at its start time and one
    `lookback` earlier. Reading running aggregates at those rows avoids a range join with logins.
    """
    alerts = large_transactions(transactions).select(
        "user_id", "first_seq", "start_time"
    )
    alerts = materialize(alerts, "large-alerts")
    probes = alerts.selectExpr(
        "*",
        "first_seq AS seq",
        "true AS is_probe",
        f"stack(2, 1, start_time, -1, try_subtract(start_time, {to_millis(lookback)})) "
        f"AS (sign, {LOGIN_TIME_COL})",
    )
    attempts = SaltedJoin(logins.where(failed() | is_success()), ["user_id"])
    login_history = attempts.join(alerts.select("user_id").distinct(), "left_semi")
    events = login_history.withColumn("is_probe", F.lit(False)).unionByName(
        probes.dropna(subset=LOGIN_TIME_COL), allowMissingColumns=True
    )
    timeline = Sequences.of(
        events, ["user_id"], [LOGIN_TIME_COL, "is_probe", "seq"]
    ).running(
        failures=running_count("status = 'FAIL'"),
        success=running_max(
            f"if(status = 'SUCCESS', struct({LOGIN_TIME_COL}, seq, ip), NULL)"
        ),
    )
    return (
        timeline.rows.where("is_probe")
        .groupBy(*alerts.columns)
        .agg(
            F.max("success").alias("success"),
            F.expr("sum(sign * failures) AS recent_failures"),
        )
        .selectExpr(
            *alerts.columns,
            "success.seq AS login_seq",
            "success.ip AS login_ip",
            f"try_subtract(start_time, success.{LOGIN_TIME_COL}) AS login_age_ms",
            "recent_failures",
        )
    )


def find_payouts_after_alerts(
    alerts: DataFrame,
    transactions: DataFrame,
    threshold: float = LARGE_TRANSACTION_THRESHOLD,
    within: Duration = PAYOUT_WINDOW,
) -> DataFrame:
    """Interval-join `failure_runs` alerts to the same account's subsequent large transactions."""
    large_payments = transactions.where(above(F.col("amount"), threshold))
    joined = interval_join(
        alerts.selectExpr("user_id", "end_time AS time", "last_seq AS seq"),
        large_payments.selectExpr(
            "user_id", f"{TRANSACTION_TIME_COL} AS time", "seq", "amount"
        ),
        ["user_id"],
        time="time",
        tiebreak="seq",
        within=within,
    )
    return joined.selectExpr(
        "user_id",
        "cause.seq AS alert_seq",
        "effect.seq AS transaction_seq",
        "effect.amount",
        "effect.time - cause.time AS gap_ms",
        "effect.time AS end_time",
    )


def build_payout_job(
    logins: DataFrame,
    transactions: DataFrame,
    output_dir: str,
    delay: Duration = WATERMARK_DELAY,
    threshold: float = LARGE_TRANSACTION_THRESHOLD,
    within: Duration = PAYOUT_WINDOW,
) -> EventStream:
    """Build a streaming job that appends `find_payouts_after_alerts` rows to the `matches` table.

    A transaction is evaluated once both streams' watermarks have passed its event time, regardless
    of which stream is ahead. Logins are reduced to alerts without waiting for the transaction
    stream, so only alerts accumulate in state while that stream is idle.
    """
    events = logins.selectExpr(
        "'login' AS kind", f"{LOGIN_TIME_COL} AS time", "user_id", "seq", "status"
    ).unionByName(
        transactions.selectExpr(
            "'payment' AS kind",
            f"{TRANSACTION_TIME_COL} AS time",
            "user_id",
            "seq",
            "amount",
        ),
        allowMissingColumns=True,
    )
    is_login, is_alert, is_payment = (
        F.col("kind") == k for k in ("login", "alert", "payment")
    )

    def detect_alerts(finalized_logins: DataFrame) -> DataFrame:
        runs = failure_runs(finalized_logins.withColumnRenamed("time", LOGIN_TIME_COL))
        return runs.selectExpr(
            "'alert' AS kind", "end_time AS time", "user_id", "last_seq AS seq"
        )

    def on_step(step: Step) -> None:
        alerts = step.settled.where(is_alert).selectExpr(
            "*", "time AS end_time", "seq AS last_seq"
        )
        payments = step.settled.where(is_payment & step.is_new("time"))
        payments = payments.withColumnRenamed("time", TRANSACTION_TIME_COL)
        payouts = find_payouts_after_alerts(alerts, payments, threshold, within)
        append_step(payouts, f"{output_dir}/matches", step.number)

    return EventStream(
        events,
        on_step,
        time="time",
        delay=delay,
        retention=[
            Retention(is_login, CONSECUTIVE_FAILURES_WINDOW),
            Retention(is_alert, within),
            Retention(above(F.col("amount"), threshold), 0),
        ],
        checkpoint=f"{output_dir}/checkpoint",
        feeds=[
            Feed(is_login, detect_alerts, CONSECUTIVE_FAILURES_WINDOW),
            Feed(is_payment),
        ],
    )


def compute_exposure_hops(logins: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each account's distance in shared-IP `hops` to the nearest compromised account.

    Two accounts are linked if both have logged in successfully from the same IP address. Accounts
    that are unreachable from any confirmed takeover are omitted.
    """
    edges = (
        logins.where(is_success()).selectExpr("user_id AS node", "ip AS link").dropna()
    )
    takeovers = reviews.where("compromised").selectExpr("user_id AS node")
    distances = find_nearest_sources(edges, takeovers)
    return distances.selectExpr("node AS user_id", "hops", "source AS nearest_source")
