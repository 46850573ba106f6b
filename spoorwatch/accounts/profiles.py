"""Count rule hits per account and backtest the rules against confirmed takeovers."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoorwatch.logins import rules as login_rules
from spoorwatch.operators.matching import match_all
from spoorwatch.operators.reports import build_summary_rows
from spoorwatch.plans.pattern import Pattern
from spoorwatch.sources.readers import empty_table
from spoorwatch.transactions import rules as transaction_rules

BACKTESTED_RULES = ("failure_run", "brute_force", "large_transactions", "quick_pair")


def get_login_patterns() -> dict[str, Pattern]:
    """Return the login patterns by rule name. Brute force is limited to its shortest matches."""
    min_failures = login_rules.BRUTE_FORCE_MIN_FAILURES
    brute_force = Pattern.run_of(min_failures, login_rules.failed(), strict=False)
    return {
        "failure_run": login_rules.consecutive_failures_pattern(),
        "brute_force": brute_force.within(login_rules.BRUTE_FORCE_WINDOW),
        "suspicious_activity": login_rules.suspicious_activity_pattern(),
        "ip_switch": login_rules.account_sharing_pattern(),
        "takeover": login_rules.takeover_pattern(),
    }


def get_transaction_patterns() -> dict[str, Pattern]:
    """Return the transaction patterns by rule name."""
    return {
        "large_transactions": transaction_rules.large_transactions_pattern(),
        "quick_pair": transaction_rules.quick_pair_pattern(),
        "cash_out": transaction_rules.cash_out_pattern(),
    }


def find_rule_hits(
    logins: DataFrame, transactions: DataFrame, rules: Collection[str]
) -> DataFrame:
    """Return the `user_id` and `rule_name` of every match of the given rules.

    Each input is shuffled once, regardless of how many of its rules are requested.
    """
    login_patterns = {
        name: p for name, p in get_login_patterns().items() if name in rules
    }
    transaction_patterns = {
        name: p for name, p in get_transaction_patterns().items() if name in rules
    }
    if unknown := set(rules) - login_patterns.keys() - transaction_patterns.keys():
        raise ValueError(f"unknown rules: {sorted(unknown)}")
    columns = ("user_id", "pattern AS rule_name")
    hits = empty_table(logins.sparkSession, "user_id string, rule_name string")
    if login_patterns:
        event_cols = ["ip"] if "ip_switch" in rules else ["seq"]
        matches = match_all(
            logins,
            login_patterns,
            key="user_id",
            time=login_rules.LOGIN_TIME_COL,
            carry=event_cols,
        )
        if "ip_switch" in rules:
            matches = matches.where(
                "pattern != 'ip_switch' OR first_event.ip != last_event.ip"
            )
        hits = hits.union(matches.selectExpr(*columns))
    if transaction_patterns:
        time_col = transaction_rules.TRANSACTION_TIME_COL
        matches = match_all(
            transactions,
            transaction_patterns,
            key="user_id",
            time=time_col,
            carry=["seq"],
        )
        hits = hits.union(matches.selectExpr(*columns))
    return hits


def build_alert_profile(logins: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count each account's logins, transactions and hits for four rules."""
    hit_columns = {
        "failure_run": "failure_alerts",
        "ip_switch": "ip_switches",
        "large_transactions": "large_alerts",
        "quick_pair": "quick_pairs",
    }
    facts = (
        logins.selectExpr("user_id", "'login' AS fact")
        .union(transactions.selectExpr("user_id", "'transaction'"))
        .union(
            find_rule_hits(logins, transactions, hit_columns).select(
                "user_id", "rule_name"
            )
        )
    )
    columns = {"login": "n_logins", "transaction": "n_transactions", **hit_columns}
    counts = [
        F.count_if(F.col("fact") == fact).alias(name) for fact, name in columns.items()
    ]
    return facts.where("user_id IS NOT NULL").groupBy("user_id").agg(*counts)


def rule_overlap(hits: DataFrame) -> DataFrame:
    """Count the accounts flagged by each combination of rules, to identify redundant rules."""
    combination = F.array_join("rules", "+").alias("rule_names")
    return (
        _collect_rules_by_account(hits)
        .groupBy(combination)
        .agg(F.count("*").alias("n_accounts"))
    )


def backtest(hits: DataFrame, reviews: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall over accounts with a verdict."""
    labels = reviews.where("compromised IS NOT NULL")
    labelled_accounts = labels.join(_collect_rules_by_account(hits), "user_id", "left")

    def build_metrics(rule: str) -> dict:
        flagged = F.coalesce(F.array_contains("rules", rule), F.lit(False))
        compromised = F.col("compromised")
        true_positives = F.count_if(flagged & compromised)
        return {
            "rule_name": rule,
            "true_positives": true_positives,
            "false_positives": F.count_if(flagged & ~compromised),
            "false_negatives": F.count_if(~flagged & compromised),
            "true_negatives": F.count_if(~flagged & ~compromised),
            "rule_precision": F.try_divide(true_positives, F.count_if(flagged)),
            "rule_recall": F.try_divide(true_positives, F.count_if(compromised)),
        }

    return build_summary_rows(labelled_accounts, map(build_metrics, rules))


def _collect_rules_by_account(hits: DataFrame) -> DataFrame:
    return hits.groupBy("user_id").agg(
        F.sort_array(F.collect_set("rule_name")).alias("rules")
    )
