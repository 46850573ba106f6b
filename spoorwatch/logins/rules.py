"""Detection rules for logins.

Each rule takes a DataFrame of logins and returns one row per match. Logins are ordered by
`timestamp_ms`, then `seq`. Matches can overlap, and the end of a time window is exclusive.
`logins.streams` runs the same functions on a stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoorwatch.functions.conditions import extract_subnet
from spoorwatch.functions.times import Duration
from spoorwatch.operators.matching import Expressions, match, match_all, spans
from spoorwatch.plans.pattern import Pattern

LOGIN_TIME_COL = "timestamp_ms"

# Default time windows and thresholds, and the prefix that identifies internal IPs.
CONSECUTIVE_FAILURES_WINDOW = timedelta(minutes=5)
SUSPICIOUS_ACTIVITY_WINDOW = timedelta(minutes=2)
BRUTE_FORCE_WINDOW = timedelta(minutes=3)
BRUTE_FORCE_MIN_FAILURES = 5
ACCOUNT_SHARING_WINDOW = timedelta(seconds=30)
TAKEOVER_WINDOW = timedelta(minutes=5)
INTERNAL_IP_PREFIX = "10."

# Lock alert text. In English: "3 failed logins in a row" and "may be under attack, lock advised".
ALERT_MESSAGE = "连续3次登录失败"
ALERT_SUGGESTION = "账户可能被恶意攻击，建议锁定"


def failed() -> Column:
    return F.col("status") == "FAIL"


def is_success() -> Column:
    return F.col("status") == "SUCCESS"


def is_internal_ip() -> Column:
    return F.col("ip").startswith(INTERNAL_IP_PREFIX)


def consecutive_failures_pattern(
    within: Duration = CONSECUTIVE_FAILURES_WINDOW,
) -> Pattern:
    """Build a pattern for three strictly consecutive failures."""
    is_failure = failed()
    pattern = (
        Pattern.begin("first", is_failure)
        .next("second", is_failure)
        .next("third", is_failure)
    )
    return pattern.within(within)


def suspicious_activity_pattern(
    within: Duration = SUSPICIOUS_ACTIVITY_WINDOW,
) -> Pattern:
    """Build a pattern for a success and the next attempt from an internal IP, of any status."""
    return (
        Pattern.begin("login", is_success())
        .followed_by("inside", is_internal_ip())
        .within(within)
    )


def brute_force_pattern(
    min_count: int = BRUTE_FORCE_MIN_FAILURES,
    within: Duration = BRUTE_FORCE_WINDOW,
    varying: Column | None = None,
) -> Pattern:
    """Build a pattern for `min_count` or more failures, not necessarily consecutive."""
    pattern = Pattern.begin("failures", failed()).times_or_more(
        min_count, varying=varying
    )
    return pattern.within(within)


def account_sharing_pattern(within: Duration = ACCOUNT_SHARING_WINDOW) -> Pattern:
    """Build a pattern that pairs each successful login with the next successful one."""
    is_successful = is_success()
    return (
        Pattern.begin("earlier", is_successful)
        .followed_by("later", is_successful)
        .within(within)
    )


def takeover_pattern(within: Duration = TAKEOVER_WINDOW) -> Pattern:
    """Build the account takeover pattern.

    It matches two consecutive failures, the next success, and an attempt from an internal IP
    immediately after that success.
    """
    is_failure = failed()
    return (
        Pattern.begin("first", is_failure)
        .next("second", is_failure)
        .followed_by("success", is_success())
        .next("inside", is_internal_ip())
        .within(within)
    )


def standard_patterns() -> dict[str, Pattern]:
    """Return the four standard patterns, keyed by rule name."""
    return {
        "failure_run": consecutive_failures_pattern(),
        "suspicious_activity": suspicious_activity_pattern(),
        "brute_force": brute_force_pattern(),
        "account_sharing": account_sharing_pattern(),
    }


def match_logins(
    logins: DataFrame,
    pattern: Pattern,
    key: Expressions = "user_id",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Run `match` on logins in event-time order. Events include `seq` and the `carry` columns."""
    return match(logins, pattern, key=key, time=LOGIN_TIME_COL, carry=["seq", *carry])


def failure_runs(
    logins: DataFrame,
    key: Expressions = "user_id",
    within: Duration = CONSECUTIVE_FAILURES_WINDOW,
) -> DataFrame:
    """Find runs of three consecutive failures. Any other status, including null, breaks a run."""
    return spans(match_logins(logins, consecutive_failures_pattern(within), key))


def failure_alerts(
    logins: DataFrame,
    key: Expressions = "user_id",
    within: Duration = CONSECUTIVE_FAILURES_WINDOW,
    message: str = ALERT_MESSAGE,
    suggestion: str = ALERT_SUGGESTION,
) -> DataFrame:
    """Build a lock alert for each run of three consecutive failures."""
    runs = failure_runs(logins, key, within)
    span_cols = ["start_time", "end_time", "first_seq", "last_seq"]
    return runs.select(
        *runs.drop(*span_cols).columns,
        F.lit(message).alias("message"),
        F.lit(suggestion).alias("suggestion"),
        *span_cols,
    )


def subnet_failure_runs(
    logins: DataFrame, within: Duration = CONSECUTIVE_FAILURES_WINDOW
) -> DataFrame:
    """Find failure runs per account and subnet.

    The account owner's logins from other subnets cannot break these runs.
    """
    return failure_runs(
        logins, ["user_id", extract_subnet(F.col("ip")).alias("subnet")], within
    )


def suspicious_activity(
    logins: DataFrame,
    key: Expressions = "user_id",
    within: Duration = SUSPICIOUS_ACTIVITY_WINDOW,
) -> DataFrame:
    """Find successful logins followed by activity from an internal IP within the time window."""
    return _summarize_matches_with_ips(
        match_logins(logins, suspicious_activity_pattern(within), key, ["ip"])
    )


def brute_force(
    logins: DataFrame,
    key: Expressions = "user_id",
    min_count: int = BRUTE_FORCE_MIN_FAILURES,
    within: Duration = BRUTE_FORCE_WINDOW,
) -> DataFrame:
    """Find every sequence of `min_count` or more failures, including nested sequences."""
    return spans(
        match_logins(logins, brute_force_pattern(min_count, within), key), "n_events"
    )


def ip_brute_force(
    logins: DataFrame,
    min_count: int = BRUTE_FORCE_MIN_FAILURES,
    within: Duration = BRUTE_FORCE_WINDOW,
) -> DataFrame:
    """Find sequences of failures from one IP that target at least two accounts."""
    pattern = brute_force_pattern(min_count, within, varying=F.col("user_id"))
    return spans(match_logins(logins, pattern, "ip"), "n_events")


def account_sharing(
    logins: DataFrame,
    key: Expressions = "user_id",
    within: Duration = ACCOUNT_SHARING_WINDOW,
) -> DataFrame:
    """Find pairs of successful logins in quick succession, regardless of IP."""
    return _summarize_matches_with_ips(
        match_logins(logins, account_sharing_pattern(within), key, ["ip"])
    )


def ip_switches(
    logins: DataFrame,
    key: Expressions = "user_id",
    within: Duration = ACCOUNT_SHARING_WINDOW,
) -> DataFrame:
    """Return the `account_sharing` pairs whose IPs are both non-null and differ."""
    return account_sharing(logins, key, within).where("first_ip != last_ip")


def takeovers(
    logins: DataFrame, key: Expressions = "user_id", within: Duration = TAKEOVER_WINDOW
) -> DataFrame:
    """Find suspected account takeovers, as defined by `takeover_pattern`."""
    matches = match_logins(logins, takeover_pattern(within), key)
    return spans(matches, "second.seq AS second_seq", "success.seq AS success_seq")


def match_all_rules(logins: DataFrame, key: Expressions = "user_id") -> DataFrame:
    """Return the matches of the four standard rules, labeled by `rule_name`."""
    matches = match_all(
        logins, standard_patterns(), key=key, time=LOGIN_TIME_COL, carry=["seq"]
    )
    match_spans = spans(matches, "n_events")
    return match_spans.select(
        F.col("pattern").alias("rule_name"), *match_spans.drop("pattern").columns
    )


def deduplicate_logins(logins: DataFrame) -> DataFrame:
    """Deduplicate login attempts, keeping the `seq` of the first copy to arrive."""
    first_seq = F.min_by("seq", F.struct("delivery_no", "seq")).alias("seq")
    return logins.groupBy("user_id", "status", LOGIN_TIME_COL, "ip").agg(first_seq)


def _summarize_matches_with_ips(matches: DataFrame) -> DataFrame:
    return spans(matches, "first_event.ip AS first_ip", "last_event.ip AS last_ip")
