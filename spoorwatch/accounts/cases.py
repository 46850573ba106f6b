"""Sessionize each account's rule matches into cases for analyst review."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoorwatch.functions.times import Duration, to_millis
from spoorwatch.logins import rules as login_rules
from spoorwatch.operators.matching import match_all
from spoorwatch.operators.sequences import Sequences, running_count, preceding_max
from spoorwatch.plans.pattern import Pattern
from spoorwatch.sources.storage import materialize
from spoorwatch.transactions import rules as transaction_rules

CASE_GAP = timedelta(minutes=30)


def build_alert_cases(
    logins: DataFrame, transactions: DataFrame, gap: Duration = CASE_GAP
) -> DataFrame:
    """Merge an account's matches that overlap or are less than `gap` apart into one row per case.

    Each case has a start and end time, the `rule_names` that matched, and distinct counts of the
    matched logins and transactions.
    """
    login_events = _explode_matched_events(
        logins, login_rules.standard_patterns(), login_rules.LOGIN_TIME_COL
    )
    transaction_events = _explode_matched_events(
        transactions,
        transaction_rules.standard_patterns(),
        transaction_rules.TRANSACTION_TIME_COL,
    )
    events = (
        login_events.withColumn("is_login", F.lit(True))
        .union(transaction_events.withColumn("is_login", F.lit(False)))
        .groupBy("user_id", "time", "is_login", "seq")
        .agg(
            F.max("end_time").alias("end_time"), F.collect_set("pattern").alias("rules")
        )
    )
    events = materialize(events, "matched-events")
    is_same_case = f"try_subtract(time, covered_until) < {to_millis(gap)}"
    sessionized = (
        Sequences.of(events, ["user_id"], ["time", "is_login", "seq"])
        .running(covered_until=preceding_max("end_time"))
        .running(case_no=running_count(f"({is_same_case}) IS NOT TRUE"))
    )
    rules = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set(F.sort_array("rules"))))
    )
    cases = sessionized.rows.groupBy("user_id", "case_no").agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.array_join(rules, ",").alias("rule_names"),
        F.count_if("is_login").alias("n_logins"),
        F.count_if(~F.col("is_login")).alias("n_transactions"),
    )
    return cases.drop("case_no")


def _explode_matched_events(
    events: DataFrame, patterns: Mapping[str, Pattern], time: str
) -> DataFrame:
    shortest_patterns = {
        name: _to_shortest_match_pattern(pattern) for name, pattern in patterns.items()
    }
    matches = match_all(
        events,
        shortest_patterns,
        key="user_id",
        time=time,
        carry=["seq", time],
        with_events=True,
    )
    return matches.selectExpr(
        "user_id", "pattern", "end_time", "inline(events) AS (seq, time)"
    )


def _to_shortest_match_pattern(pattern: Pattern) -> Pattern:
    """Restrict a repeated pattern to its shortest matches.

    These cover the same events as the full set of matches, but their count grows only linearly.
    """
    if not pattern.is_repeated:
        return pattern
    run_pattern = Pattern.run_of(
        pattern.min_count, pattern.stages[0].condition, strict=False
    )
    return run_pattern.within(pattern.bound)
