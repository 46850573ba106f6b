"""Entry points that run the login jobs with default settings on the tables in a data directory.

Jobs that persist results write to a new working directory and return the written data. Streaming
jobs replay the logins one daily delivery at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoorwatch.functions.conditions import is_private_address
from spoorwatch.functions.text import render_template
from spoorwatch.logins import history, investigation, monitor, rules, streams, tuning
from spoorwatch.operators.matching import match
from spoorwatch.plans.pattern import Pattern
from spoorwatch.sources.readers import load_table, table_path
from spoorwatch.sources.sinks import read_monitor_output, read_steps, write_table
from spoorwatch.sources.storage import new_work_dir
from spoorwatch.streaming.event_stream import EventStream
from spoorwatch.streaming.replay import Replay, replay_to_completion


def login_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for three consecutive failed logins within five minutes."""
    return rules.failure_alerts(_load_logins(spark, data_dir))


def suspicious_activity_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins followed within two minutes by activity from an internal IP."""
    return rules.suspicious_activity(_load_logins(spark, data_dir))


def brute_force_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every sequence of five or more failures on one account within three minutes."""
    return rules.brute_force(_load_logins(spark, data_dir))


def ip_brute_force_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five or more failures from one IP across multiple accounts within three minutes."""
    return rules.ip_brute_force(_load_logins(spark, data_dir))


def account_sharing_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of successful logins on one account within 30 seconds."""
    return rules.account_sharing(_load_logins(spark, data_dir))


def account_sharing_ip_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of successful logins on one account from different IPs within 30 seconds."""
    return rules.ip_switches(_load_logins(spark, data_dir))


def account_subnet_failure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three consecutive failures per account and subnet."""
    return rules.subnet_failure_runs(_load_logins(spark, data_dir))


def takeover_mixed_step_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two consecutive failures, a later success, then immediately an internal IP attempt."""
    return rules.takeovers(_load_logins(spark, data_dir)).select(
        "user_id",
        "first_seq",
        "second_seq",
        "success_seq",
        "last_seq",
        "start_time",
        "end_time",
    )


def login_rules_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the matches of the four standard login rules, partitioned by rule."""
    matches = rules.match_all_rules(_load_logins(spark, data_dir))
    return write_table(
        matches, new_work_dir(spark, "login-rules"), separate_by="rule_name"
    )


def custom_condition_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful external logins followed by private network activity within two minutes.

    This shows how to write a custom rule: the conditions, key, event time and output projection
    are all ordinary column expressions.
    """
    is_private = is_private_address(F.col("ip"))
    pattern = (
        Pattern.begin("outside", rules.is_success() & ~is_private)
        .followed_by("private", is_private)
        .within(rules.SUSPICIOUS_ACTIVITY_WINDOW)
    )
    matches = match(
        _load_logins(spark, data_dir),
        pattern,
        key=F.col("user_id"),
        time=F.col("timestamp_ms"),
        carry=["seq", "ip"],
    )
    return matches.select(
        "user_id",
        F.col("outside.seq").alias("first_seq"),
        F.col("private.seq").alias("last_seq"),
        render_template("{outside.ip} -> {private.ip}").alias("line"),
    )


def login_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the login monitor in batch mode and return its alert and success lines."""
    output_dir = new_work_dir(spark, "login-monitor")
    monitor.run_monitor(spark, table_path(data_dir, "login_events"), output_dir)
    return read_monitor_output(spark, output_dir)


def login_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming login monitor with a five-second watermark delay and return its lines."""
    replay = _create_login_replay(spark, data_dir)
    output_dir = new_work_dir(spark, "login-monitor")
    replay_to_completion(
        monitor.build_monitor_job(spark, replay.location, output_dir), replay
    )
    return read_monitor_output(spark, output_dir)


def suspicious_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins followed by activity from an internal IP, in streaming mode."""

    def apply_rule(logins: DataFrame) -> DataFrame:
        return rules.suspicious_activity(logins).drop("first_ip", "last_ip")

    return _run_streaming_rule(
        spark, data_dir, apply_rule, rules.suspicious_activity_pattern()
    )


def brute_force_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of five or more failures on one account, in streaming mode."""
    return _run_streaming_rule(
        spark, data_dir, rules.brute_force, rules.brute_force_pattern()
    )


def ip_brute_force_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of failures from one IP across multiple accounts, in streaming mode."""
    return _run_streaming_rule(
        spark, data_dir, rules.ip_brute_force, rules.brute_force_pattern()
    )


def account_sharing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of successes in quick succession and flag IP changes, in streaming mode."""

    def apply_rule(logins: DataFrame) -> DataFrame:
        ip_changed = F.expr("coalesce(first_ip != last_ip, false)")
        pairs = rules.account_sharing(logins).withColumn("ip_changed", ip_changed)
        return pairs.drop("first_ip", "last_ip")

    return _run_streaming_rule(
        spark, data_dir, apply_rule, rules.account_sharing_pattern()
    )


def login_alerts_without_resends_stream(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Find failure runs in the deduplicated stream, so that resent logins cause no lockouts."""
    output_dir = _run_replay(spark, data_dir, streams.resend_free_alert_job)
    return read_steps(spark, f"{output_dir}/matches")


def late_logins_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logins that arrived too late for matching, with the watermark at arrival."""
    output_dir = _run_replay(spark, data_dir, streams.lateness_job)
    return read_steps(spark, f"{output_dir}/late").drop("ip")


def account_lock_list_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts recommended for locking, updated incrementally from the stream."""
    output_dir = _run_replay(spark, data_dir, streams.lock_list_job)
    return streams.lock_list(spark, output_dir).read().drop("last_seq")


def login_alert_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lock alerts and alerted accounts per hour, updated incrementally from the stream."""
    output_dir = _run_replay(spark, data_dir, streams.alert_rate_job)
    return streams.hourly_alert_counts(spark, output_dir).read()


def login_failure_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate per five-minute window, updated incrementally from the stream."""
    return streams.read_failure_rates(
        spark, _run_replay(spark, data_dir, streams.failure_rate_job)
    )


def login_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated login history by upserting one delivery at a time."""
    return history.merge_attempts(
        _load_logins(spark, data_dir), new_work_dir(spark, "login-history")
    )


def login_alerts_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alert raised, with the delivery that added it and any that retracted it."""
    alerts = history.merge_alerts(
        _load_logins(spark, data_dir), new_work_dir(spark, "alert-history")
    )
    return alerts.drop("start_time")


def late_data_alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify alerts as confirmed, missed or spurious when late logins are dropped."""
    return history.reconcile_late_data(_load_logins(spark, data_dir)).drop("start_time")


def brute_force_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping brute-force matches into one incident per attack."""
    return investigation.brute_force_incidents(_load_logins(spark, data_dir))


def brute_force_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered events of each maximal brute-force match."""
    records = investigation.build_evidence_records(_load_logins(spark, data_dir))
    stored_records = write_table(records, new_work_dir(spark, "evidence"))
    return stored_records.select("user_id", "first_seq", "n_events", F.inline("events"))


def ip_brute_force_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events and targeted accounts of each maximal brute-force match by IP."""
    records = investigation.build_ip_evidence_records(_load_logins(spark, data_dir))
    stored_records = write_table(records, new_work_dir(spark, "evidence"))
    return stored_records.select(
        "ip", "first_seq", "n_events", "n_accounts", F.inline("events")
    )


def brute_force_then_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful attacks: five or more failures, then a success, within three minutes."""
    return investigation.find_successful_attacks(_load_logins(spark, data_dir))


def login_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle lock alerts to one notification per account every five minutes."""
    return investigation.build_throttled_notifications(_load_logins(spark, data_dir))


def login_candidate_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each candidate failure run as matched, broken, expired or open."""
    return investigation.classify_candidate_outcomes(_load_logins(spark, data_dir))


def top_attacking_ips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten IPs per day that triggered lock alerts on the most accounts."""
    return investigation.get_top_attacking_ips(_load_logins(spark, data_dir))


def attack_campaign_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerted accounts into campaigns by shared attacker IPs."""
    return investigation.find_attack_campaigns(_load_logins(spark, data_dir))


def approx_accounts_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct accounts with failed logins per IP to detect slow password spraying."""
    sketches = investigation.build_failure_sketches(_load_logins(spark, data_dir))
    return investigation.estimate_accounts_per_ip(
        write_table(sketches, new_work_dir(spark, "ip-sketches"))
    )


def login_bound_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consecutive-failure alerts for a range of run lengths and time windows."""
    return tuning.sweep_time_windows(_load_logins(spark, data_dir))


def approx_failure_span_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quantiles for runs of three, four and five consecutive failures."""
    return tuning.estimate_failure_duration_quantiles(_load_logins(spark, data_dir))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logins that would be dropped at each candidate watermark delay."""
    return tuning.sweep_watermark_delays(_load_logins(spark, data_dir))


def _load_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "login_events")


def _create_login_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(_load_logins(spark, data_dir), piece=F.col("delivery_no"))


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[[DataFrame, str], EventStream],
) -> str:
    """Replay the deliveries through a streaming job and return its output directory."""
    replay = _create_login_replay(spark, data_dir)
    output_dir = new_work_dir(spark, "login-stream")
    replay_to_completion(job_factory(replay.stream(), output_dir), replay)
    return output_dir


def _run_streaming_rule(
    spark: SparkSession,
    data_dir: str,
    rule: Callable[[DataFrame], DataFrame],
    pattern: Pattern,
) -> DataFrame:
    output_dir = _run_replay(
        spark,
        data_dir,
        lambda logins, job_dir: streams.create_rule_job(logins, rule, pattern, job_dir),
    )
    return read_steps(spark, f"{output_dir}/matches")
