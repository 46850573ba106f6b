"""Aggregate raw login matches into incidents, evidence and reports for security investigations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spoorwatch.functions.times import Duration, is_within, to_millis, utc_date
from spoorwatch.logins.rules import (
    BRUTE_FORCE_WINDOW,
    BRUTE_FORCE_MIN_FAILURES,
    CONSECUTIVE_FAILURES_WINDOW,
    LOGIN_TIME_COL,
    brute_force_pattern,
    failed,
    consecutive_failures_pattern,
    failure_runs,
    match_logins,
    is_success,
)
from spoorwatch.logins.streams import WATERMARK_DELAY
from spoorwatch.operators.cooldown import apply_cooldown
from spoorwatch.operators.graph import connected_components
from spoorwatch.operators.joins import SaltedJoin
from spoorwatch.operators.matching import match_events
from spoorwatch.operators.sequences import NEXT_ROW, Sequences, running_max
from spoorwatch.operators.stretches import compute_window_ranges
from spoorwatch.plans.pattern import Pattern
from spoorwatch.sources.storage import materialize


def brute_force_incidents(
    logins: DataFrame,
    min_count: int = BRUTE_FORCE_MIN_FAILURES,
    within: Duration = BRUTE_FORCE_WINDOW,
) -> DataFrame:
    """Merge brute-force matches that share a failure, directly or transitively, into incidents.

    Matches are counted from row positions rather than enumerated, so the cost of a long attack
    depends only on its number of failures.
    """
    failures = logins.where(failed()).dropna(subset="user_id")
    incident_failures = (
        compute_window_ranges(
            failures, ["user_id"], [LOGIN_TIME_COL, "seq"], to_millis(within), min_count
        )
        .where("n_stretches > 0 OR position <= covered_to")
        .running(incident=running_max("if(position > covered_to, position, NULL)"))
    )
    incidents = incident_failures.rows.groupBy("user_id", "incident").agg(
        F.min_by("seq", "position").alias("first_seq"),
        F.max_by("seq", "position").alias("last_seq"),
        F.min(LOGIN_TIME_COL).alias("start_time"),
        F.max(LOGIN_TIME_COL).alias("end_time"),
        F.count("*").alias("n_failures"),
        F.sum("n_stretches").alias("n_matches"),
        F.count_distinct("ip").alias("n_ips"),
    )
    return incidents.drop("incident")


def build_evidence_records(
    logins: DataFrame,
    min_count: int = BRUTE_FORCE_MIN_FAILURES,
    within: Duration = BRUTE_FORCE_WINDOW,
    events_per_record: int | None = None,
) -> DataFrame:
    """Build a record of ordered `events` for each brute-force match not contained in another.

    Matches longer than `events_per_record`, if set, are split into records numbered by `part`.
    """
    pattern = brute_force_pattern(min_count, within)
    return _collect_evidence(logins, pattern, "user_id", "ip", events_per_record)


def build_ip_evidence_records(
    logins: DataFrame,
    min_count: int = BRUTE_FORCE_MIN_FAILURES,
    within: Duration = BRUTE_FORCE_WINDOW,
) -> DataFrame:
    """Like `build_evidence_records`, but keyed by IP. `n_accounts` counts the targeted accounts."""
    pattern = brute_force_pattern(min_count, within, varying=F.col("user_id"))
    n_accounts = F.size(F.array_distinct(F.array_compact("events.user_id"))).cast(
        "long"
    )
    return _collect_evidence(logins, pattern, "ip", "user_id").withColumn(
        "n_accounts", n_accounts
    )


def find_successful_attacks(
    logins: DataFrame,
    min_count: int = BRUTE_FORCE_MIN_FAILURES,
    within: Duration = BRUTE_FORCE_WINDOW,
) -> DataFrame:
    """Find the first successful login after `min_count` or more recent failures.

    `same_ip` is true if any of those failures came from the same IP as the success.
    """
    pattern = (
        Pattern.begin("failure", failed())
        .followed_by("success", is_success())
        .within(within)
    )
    return (
        match_logins(logins, pattern, carry=["ip"])
        .groupBy(
            "user_id",
            F.col("success.seq").alias("success_seq"),
            F.col("end_time").alias("success_time"),
        )
        .agg(
            F.min(F.struct("start_time", "failure.seq"))["seq"].alias("first_seq"),
            F.count("*").alias("n_failures"),
            (F.count_if(F.expr("failure.ip = success.ip")) > 0).alias("same_ip"),
        )
        .where(F.col("n_failures") >= min_count)
    )


def build_throttled_notifications(
    logins: DataFrame, cooldown: Duration = timedelta(minutes=5)
) -> DataFrame:
    """Throttle lock alerts to one per account per cooldown period and count the suppressed ones."""
    alerts = materialize(
        failure_runs(logins).select("user_id", "last_seq", "end_time"), "alerts"
    )
    return apply_cooldown(alerts, ["user_id"], ["end_time", "last_seq"], cooldown)


def classify_candidate_outcomes(
    logins: DataFrame,
    within: Duration = CONSECUTIVE_FAILURES_WINDOW,
    delay: Duration = WATERMARK_DELAY,
) -> DataFrame:
    """Return the outcome and failure count of the candidate run starting at each failure.

    A candidate is 'broken' by another status, 'matched', 'expired' once the watermark has passed
    the end of its time window, or otherwise still 'open'.
    """
    window_ms = to_millis(within)
    max_event_time = F.lit(logins.agg(F.max(LOGIN_TIME_COL)).first()[0]).cast("long")
    events = logins.dropna(subset="user_id").select(
        "user_id",
        "seq",
        LOGIN_TIME_COL,
        F.coalesce(failed(), F.lit(False)).alias("failed"),
    )
    events_with_lookahead = Sequences.of(
        events, ["user_id"], [LOGIN_TIME_COL, "seq"]
    ).look_ahead({"following": (NEXT_ROW, NEXT_ROW)}, [LOGIN_TIME_COL, "failed"])
    start_time = F.col(LOGIN_TIME_COL)
    # Whether each of the next two logins failed; null if it is missing or outside the time window.
    second_failed, third_failed = (
        F.when(is_within(start_time, event[LOGIN_TIME_COL], window_ms), event["failed"])
        for event in (F.col("following")[0], F.col("following")[1])
    )
    outcome = (
        F.when(~second_failed | ~third_failed, "broken")
        .when(third_failed, "matched")
        .when(
            is_within(start_time, max_event_time, window_ms + to_millis(delay)), "open"
        )
        .otherwise("expired")
    )
    return events_with_lookahead.where("failed").select(
        "user_id",
        F.col("seq").alias("first_seq"),
        outcome.alias("outcome"),
        F.when(second_failed & third_failed, 3)
        .when(second_failed, 2)
        .otherwise(1)
        .alias("n_failures"),
    )


def get_top_attacking_ips(logins: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` IPs per UTC day that triggered lock alerts on the most accounts."""
    rank_window = Window.partitionBy("alert_day").orderBy(
        F.desc("n_accounts"), F.desc("n_alerts"), "ip"
    )
    # Spark applies the row_number limit before the shuffle, so no task processes a whole day.
    return (
        match_logins(logins, consecutive_failures_pattern(), carry=["ip"])
        .where("third.ip IS NOT NULL")
        .groupBy(utc_date(F.col("end_time")).alias("alert_day"), "third.ip")
        .agg(
            F.count_distinct("user_id").alias("n_accounts"),
            F.count("*").alias("n_alerts"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("alert_day", "place", "ip", "n_accounts", "n_alerts")
    )


def find_attack_campaigns(logins: DataFrame) -> DataFrame:
    """Group alerted accounts into campaigns: connected components linked by shared alert IPs.

    Each campaign is identified by its smallest `user_id` and includes its account and IP counts.
    """
    alerts = match_logins(logins, consecutive_failures_pattern(), carry=["ip"])
    edges = alerts.selectExpr(
        "user_id", "explode(array(first.ip, second.ip, third.ip))"
    )
    edges = materialize(edges.toDF("node", "link").distinct(), "alert-addresses")
    components = connected_components(edges.dropna(subset="link"))
    campaign_edges = SaltedJoin(edges, ["node"]).join(components, "left")
    campaign_edges = materialize(
        campaign_edges.selectExpr(
            "node AS user_id", "link", "coalesce(component, node) AS campaign_id"
        ),
        "campaigns",
    )
    campaign_sizes = campaign_edges.groupBy("campaign_id").agg(
        F.count_distinct("user_id").alias("n_accounts"),
        F.count_distinct("link").alias("n_ips"),
    )
    members = SaltedJoin(campaign_edges, ["campaign_id"]).join(campaign_sizes)
    return members.select("user_id", "campaign_id", "n_accounts", "n_ips").distinct()


def build_failure_sketches(logins: DataFrame) -> DataFrame:
    """Count failures and build a HyperLogLog sketch of targeted accounts per IP and delivery.

    Sketches are mergeable, take at most 16 KB each, and have a relative error of about 1%.
    """
    # Hash first because the sketch would skip the empty string, which is a valid user ID.
    accounts_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), 14)
    return (
        logins.where(failed())
        .dropna(subset=["ip", "user_id"])
        .groupBy("ip", "delivery_no")
        .agg(F.count("*").alias("n_failures"), accounts_sketch.alias("accounts"))
    )


def estimate_accounts_per_ip(sketches: DataFrame) -> DataFrame:
    """Merge `build_failure_sketches` output to estimate the distinct accounts targeted per IP."""
    return sketches.groupBy("ip").agg(
        F.sum("n_failures").alias("n_failures"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("approx_accounts"),
    )


def _collect_evidence(
    logins: DataFrame,
    pattern: Pattern,
    key: str,
    detail_col: str,
    events_per_record: int | None = None,
) -> DataFrame:
    event_cols = ["seq", LOGIN_TIME_COL, detail_col]
    matched_events = match_events(
        logins,
        pattern,
        key=key,
        time=LOGIN_TIME_COL,
        carry=event_cols,
        longest_only=True,
    )
    part_cols = (
        [F.ceil(F.col("event_no") / events_per_record).alias("part")]
        if events_per_record
        else []
    )
    grouped = matched_events.groupBy(
        key, F.col("first_event.seq").alias("first_seq"), "n_events", *part_cols
    )
    sorted_events = F.sort_array(F.collect_list(F.struct("event_no", "event.*")))
    return grouped.agg(sorted_events.alias("events"))
