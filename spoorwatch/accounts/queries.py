"""Entry points that run the account jobs with default settings on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spoorwatch.accounts import cases, correlation, enforcement, profiles, scoring
from spoorwatch.logins.rules import LOGIN_TIME_COL
from spoorwatch.sources.readers import load_table
from spoorwatch.sources.sinks import read_steps, write_table
from spoorwatch.sources.storage import new_work_dir
from spoorwatch.streaming.event_stream import IN_ORDER
from spoorwatch.streaming.replay import Replay, replay_to_completion
from spoorwatch.transactions.rules import TRANSACTION_TIME_COL


def account_alert_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a risk profile per account, with activity counts and hit counts for four rules."""
    return profiles.build_alert_profile(*_load_activity(spark, data_dir))


def account_alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the matches of all seven rules into per-account cases and write them to a table."""
    return write_table(
        cases.build_alert_cases(*_load_activity(spark, data_dir)),
        new_work_dir(spark, "cases"),
    )


def lock_enforcement_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the logins and amounts that a 30-minute lock after each alert would have blocked."""
    return enforcement.compute_lock_impact(
        *_load_activity(spark, data_dir), _load_reviews(spark, data_dir)
    )


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of four rules against the fraud review verdicts."""
    hits = profiles.find_rule_hits(
        *_load_activity(spark, data_dir), profiles.BACKTESTED_RULES
    )
    return profiles.backtest(
        hits, _load_reviews(spark, data_dir), profiles.BACKTESTED_RULES
    )


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts flagged by each exact combination of the four backtested rules."""
    hits = profiles.find_rule_hits(
        *_load_activity(spark, data_dir), profiles.BACKTESTED_RULES
    )
    return profiles.rule_overlap(hits)


def compromised_account_scores(
    spark: SparkSession, data_dir: str, holdout_start: date = date(2025, 3, 20)
) -> DataFrame:
    """Score each account's takeover risk with a model trained on verdicts before `holdout_start`.

    If the training set does not contain both classes, training is skipped and all scores are 0.5.
    """
    work_dir = new_work_dir(spark, "account-scores")
    features = scoring.build_account_features(
        *_load_activity(spark, data_dir), _load_reviews(spark, data_dir), holdout_start
    )
    accounts = write_table(features, f"{work_dir}/features")
    if not scoring.can_train(accounts):
        return accounts.selectExpr("user_id", "cohort", "0.5D AS score")
    scoring.train_model(accounts, f"{work_dir}/model")
    return scoring.score_accounts(accounts, f"{work_dir}/model")


def large_alert_login_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich large-transaction alerts with the last successful login and prior hour's failures."""
    logins, transactions = _load_activity(spark, data_dir)
    return correlation.alerts_with_login_context(transactions, logins)


def alert_then_large_transaction_stream(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Replay both streams to find large transactions within 30 minutes after a lock alert."""
    logins, transactions = _load_activity(spark, data_dir)
    replays = [
        Replay.in_order_of(logins, LOGIN_TIME_COL),
        Replay.in_order_of(transactions, TRANSACTION_TIME_COL),
    ]
    output_dir = new_work_dir(spark, "payouts")
    job = correlation.build_payout_job(
        *[replay.stream() for replay in replays], output_dir, IN_ORDER
    )
    replay_to_completion(job, *replays)
    return read_steps(spark, f"{output_dir}/matches").drop("end_time")


def compromise_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts linked to a confirmed takeover by shared IPs, with their hop counts."""
    logins = load_table(spark, data_dir, "login_events")
    return correlation.compute_exposure_hops(logins, _load_reviews(spark, data_dir))


def _load_activity(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    logins = load_table(spark, data_dir, "login_events")
    return logins, load_table(spark, data_dir, "transaction_events")


def _load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "account_reviews")
