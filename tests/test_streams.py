"""Tests for late data, restarts and state eviction. Each run creates a new job on the same checkpoint."""

import json
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spoorwatch import ArrivalTimeStream, Pattern, match, retention_for
from spoorwatch.accounts.correlation import build_payout_job
from spoorwatch.cli import main
from spoorwatch.feeds.monitor import read_matches
from spoorwatch.logins import monitor as login_monitor
from spoorwatch.logins import rules, streams
from spoorwatch.sources.readers import stream_records
from spoorwatch.sources.schemas import FEED_MESSAGE, LOGIN, TRANSACTION
from spoorwatch.sources.sinks import read_monitor_output, read_steps, read_tagged_text
from spoorwatch.sources.storage import ProgressCheckpoint
from spoorwatch.transactions.monitor import (
    backfill_and_create_alert_job,
    create_monitor_job,
    create_processing_time_job,
)
from tests.events import StreamInputFolder, transaction_rows, values


@pytest.fixture
def inbox(tmp_path):
    return StreamInputFolder(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def alert_job(spark, inbox, output):
    def build_job():
        logins = stream_records(spark, inbox.path, LOGIN)
        return streams.create_rule_job(
            logins, rules.failure_runs, rules.consecutive_failures_pattern(), output
        )

    return build_job


@pytest.fixture
def alerts(spark, output):
    return lambda: values(
        read_steps(spark, f"{output}/matches"), "start_time", "end_time"
    )


@pytest.fixture
def drain_and_die(monkeypatch):
    """Drain a job and simulate a crash once output is written, just before or after the step is checkpointed."""

    def drain_with_failure(job, after_saving):
        original_save = ProgressCheckpoint.save

        def failing_save(checkpoint, progress):
            if after_saving or "step" not in progress:
                original_save(checkpoint, progress)
            if "step" in progress:
                raise OSError("the job dies here")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(ProgressCheckpoint, "save", failing_save)
            job.drain()

    return drain_with_failure


def test_events_at_or_before_the_watermark_are_late(inbox, alert_job, alerts):
    for events in ("F@100 F@98", "F@94 F@95 F@96"):
        inbox.add_logins(events)
        alert_job().drain()
    assert alerts() == []
    for _ in range(2):
        alert_job().finish()
    assert alerts() == [(96_000, 100_000)]


def test_match_is_not_emitted_until_watermark_passes(inbox, alert_job, alerts):
    for events in ("F@1 F@2 F@3 F@96 F@100", "S@97 other:S@200"):
        inbox.add_logins(events)
        alert_job().drain()
    assert alerts() == [(1000, 3000), (2000, 96_000)]


def test_job_can_resume_after_finish(inbox, alert_job, alerts):
    for events in ("F@1 F@2", "F@3"):
        inbox.add_logins(events)
        alert_job().drain()
        alert_job().finish()
    assert alerts() == [(1000, 3000)]


def test_running_job_evicts_idle_keys(spark, inbox, output):
    users_per_step = []
    job = streams.create_login_job(
        stream_records(spark, inbox.path, LOGIN),
        lambda step: users_per_step.append(
            {row.user_id for row in step.settled.collect()}
        ),
        [rules.brute_force_pattern()],
        output,
    )
    query = job.start()
    try:
        for events in ("idle:F@20 recent:F@21 clock:S@205", "clock:S@206"):
            inbox.add_logins(events)
            query.processAllAvailable()
    finally:
        query.stop()
    assert users_per_step == [{"idle", "recent"}, {"recent"}]


@pytest.mark.parametrize("after_saving", [False, True])
def test_crash_recovery_does_not_duplicate_output(
    spark, inbox, output, drain_and_die, after_saving
):
    inbox.add_logins("S@0 F@1 F@2")
    login_monitor.build_monitor_job(spark, inbox.path, output).drain()
    inbox.add_logins("F@3 S@60")
    drain_and_die(
        login_monitor.build_monitor_job(spark, inbox.path, output), after_saving
    )
    inbox.add_logins("S@2")
    login_monitor.build_monitor_job(spark, inbox.path, output).drain()

    records = read_monitor_output(spark, output)
    assert values(records, "tag", "seq") == [("ALERT", 4)] + [
        ("SUCCESS", n) for n in (1, 5, 6)
    ]
    assert values(read_tagged_text(spark, f"{output}/text"), "*") == values(
        records, "tag", "line"
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.lock_list_job, streams.lock_list),
        (streams.alert_rate_job, streams.hourly_alert_counts),
    ],
)
def test_crash_recovery_does_not_double_count_alerts(
    spark, inbox, output, drain_and_die, job, table
):
    logins = stream_records(spark, inbox.path, LOGIN)
    inbox.add_logins("F@1 F@2 F@3 F@60")
    drain_and_die(job(logins, output), after_saving=False)
    job(logins, output).drain()
    job(logins, output).finish()
    assert values(table(spark, output).read(), "n_alerts") == [(2,)]


def test_monitor_does_not_modify_session_config(spark, inbox, output):
    original_conf = spark.conf.getAll
    inbox.add_logins("F@1 F@2 F@3 S@4")
    login_monitor.build_monitor_job(spark, inbox.path, output).finish()
    assert values(read_monitor_output(spark, output), "tag") == [
        ("ALERT",),
        ("SUCCESS",),
    ]
    assert spark.conf.getAll == original_conf


def test_interrupted_finish_is_replayed_before_new_input(spark, inbox, output):
    written_steps = []

    def on_step(step):
        written_steps.append(
            (step.number, values(step.new_matches(rules.failure_runs), "last_seq"))
        )
        if len(written_steps) == 2:
            raise OSError("the job dies here")

    def build_job():
        logins = stream_records(spark, inbox.path, LOGIN)
        return streams.create_login_job(
            logins, on_step, [rules.consecutive_failures_pattern()], output
        )

    inbox.add_logins("F@1 F@2 F@3")
    with pytest.raises(OSError):
        build_job().finish()
    inbox.add_logins("F@4 other:S@60")
    build_job().drain()
    assert written_steps == [(0, []), (1, [(3,)]), (1, [(3,)]), (2, [(4,)])]


def test_correlation_waits_for_lagging_stream(spark, tmp_path, inbox, output):
    payment_inbox = StreamInputFolder(tmp_path / "payments")
    logins = stream_records(spark, inbox.path, LOGIN)
    transactions = stream_records(spark, payment_inbox.path, TRANSACTION)
    payment_inbox.add_transactions("20000@3 20000@100 20000@1803 1@90000")
    build_payout_job(logins, transactions, output).drain()
    inbox.add_logins("F@1 F@2 F@3 other:S@5000")
    build_payout_job(logins, transactions, output).drain()
    assert values(read_steps(spark, f"{output}/matches"), "alert_seq", "gap_ms") == [
        (3, 97_000)
    ]


def test_state_keeps_only_alerts_and_recent_logins_while_payments_are_idle(
    spark, tmp_path, inbox, output
):
    payment_inbox = StreamInputFolder(tmp_path / "payments")
    logins = stream_records(spark, inbox.path, LOGIN)
    input_streams = logins, stream_records(spark, payment_inbox.path, TRANSACTION)
    inbox.add_logins("F@1 F@2 F@3")
    state_row_counts = []
    for day in range(3):
        inbox.add_logins(
            " ".join(f"u{n}:S@{86_400 * day + 80 * n}" for n in range(2, 1002))
        )
        build_payout_job(*input_streams, output).drain()
        state_row_counts.append(
            spark.read.parquet(f"{output}/checkpoint/carried-{day % 2}").count()
        )
    # State holds the alert and the four logins from the last five minutes.
    assert state_row_counts == [5, 5, 5]
    payment_inbox.add_transactions("20000@100 1@200")
    build_payout_job(*input_streams, output).drain()
    assert values(read_steps(spark, f"{output}/matches"), "alert_seq", "gap_ms") == [
        (3, 97_000)
    ]


def test_feed_monitor_deduplicates_redeliveries_regardless_of_lateness(
    spark, inbox, output
):
    # Synthetic messages; the last two are intentionally invalid.
    def make_message(seq, topic, **fields):
        return seq, topic, 1000 * seq, json.dumps({"userId": "u", **fields})

    rows = [
        make_message(n, "login", status="FAIL", timestamp=9000 + n) for n in (1, 2, 4)
    ]
    rows += [make_message(3, "login", status="SUCCESS", timestamp=4002)]
    rows += [make_message(n, "transaction", amount=6000) for n in (5, 6)]
    rows += [make_message(7, "login", timestamp="soon"), make_message(8, "heartbeat")]
    for batch in (rows[:5], rows, [make_message(9, "login", timestamp=10**9)], rows):
        inbox.add(FEED_MESSAGE, batch)
        main(["feed-monitor", inbox.path, output, "--mode", "catch-up"])
    matches = values(read_matches(spark, output), "rule_name", "first_seq", "last_seq")
    assert matches == [("failure_run", 1, 4), ("quick_pair", 5, 6)]
    quarantined = values(
        spark.read.parquet(f"{output}/quarantine"), "seq", "verdict", "payload"
    )
    assert quarantined == [(7, "bad_time", rows[6][3]), (8, "bad_topic", rows[7][3])]


def test_stream_completes_partial_matches_from_backfill(spark, inbox, output):
    history_rows = transaction_rows("20000@1 20000@2 20000@3", first_seq=101)
    history_df = spark.createDataFrame(history_rows, TRANSACTION)
    stream_df = stream_records(spark, inbox.path, TRANSACTION)
    inbox.add_transactions("20000@10 20000@11 20000@12")
    backfill_and_create_alert_job(history_df, stream_df, 10_000, output).drain()
    backfill_and_create_alert_job(history_df, stream_df, 10_000, output).finish()
    assert values(read_steps(spark, f"{output}/alerts"), "first_seq", "phase") == [
        (1, "live"),
        (101, "backfill"),
        (102, "bridge"),
        (103, "bridge"),
    ]


def test_ordered_stream_handles_equal_timestamps_across_batches(spark, inbox, output):
    for events in ("2000@0 2000@1 2000@9", "2000@9", "2000@9 2000@1800"):
        inbox.add_transactions(events)
        create_monitor_job(spark, inbox.path, output).drain()
    create_monitor_job(spark, inbox.path, output).finish()
    alerts = read_monitor_output(spark, output).where("tag != 'TRANSACTION'")
    assert values(alerts, "first_seq", "last_seq") == [(1, 5), (2, 6)]


def test_processing_time_monitor_ignores_event_time(spark, inbox, output):
    start_time = time.time()
    for events in ("20000@900000 20000@0", "20000@500000"):
        inbox.add_transactions(events)
        create_processing_time_job(spark, inbox.path, output).drain()
    records = read_monitor_output(spark, output)
    assert values(
        records.where("tag != 'TRANSACTION'"), "tag", "first_seq", "last_seq"
    ) == [
        ("ALERT", 1, 3),
        ("QUICK_PATTERN", 1, 2),
        ("QUICK_PATTERN", 2, 3),
    ]
    seconds = range(int(start_time), int(time.time()) + 1)
    valid_timestamps = [
        time.strftime("[%H:%M:%S]", time.gmtime(second)) for second in seconds
    ]
    assert all(
        any(timestamp in row.line for timestamp in valid_timestamps)
        for row in records.collect()
    )


def test_arrival_time_window_expires_between_batches(spark, inbox, output):
    pattern = Pattern.run_of(2, F.lit(True), strict=True).within(1)
    matched_seqs = []

    def on_step(step):
        matches = step.new_matches(
            lambda events: match(events, pattern, time="arrival_ms")
        )
        matched_seqs.extend(values(matches, "first_event.seq", "last_event.seq"))

    events = stream_records(spark, inbox.path, LOGIN)
    for _ in range(2):
        inbox.add_logins("F@0 F@0")
        retention = retention_for([pattern])
        ArrivalTimeStream(
            events, on_step, retention=retention, checkpoint=output
        ).drain()
    assert matched_seqs == [(1, 2), (3, 4)]
