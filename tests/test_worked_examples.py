"""Test queries against hand-computed expected results. All events and messages are synthetic."""

import math
from datetime import date

import pytest

from spoorwatch.logins.streams import lateness_job
from spoorwatch.queries import all_queries
from spoorwatch.sources.readers import stream_records
from spoorwatch.sources.schemas import LOGIN, TABLE_SCHEMAS
from spoorwatch.sources.sinks import read_steps
from tests.awkward_tables import write_parquet
from tests.events import StreamInputFolder, login_rows, transaction_rows, values


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        for table, rows in tables.items():
            write_parquet(tmp_path / f"{table}.parquet", TABLE_SCHEMAS[table], rows)
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def tracking_rows(**events_by_visit):
    """Build tracking rows from each visit's space-separated `name@minute` events."""
    events = [
        (v, *event.split("@"))
        for v, spec in events_by_visit.items()
        for event in spec.split()
    ]
    return [
        (seq, f"{int(minute) * 60_000:013}", visit, name, *[None] * 9)
        for seq, (visit, name, minute) in enumerate(events, 1)
    ]


def review_rows(**verdicts):
    return [(user, date(2025, 3, 10), verdict) for user, verdict in verdicts.items()]


# Users a and b have three consecutive login failures, c has five non-consecutive; b and d match quick_pair.
FLAGGED_ACCOUNT_TABLES = {
    "login_events": login_rows(
        "a:F@1 a:F@2 a:F@3 b:F@1 b:F@2 b:F@3 c:F@1 c:F@2 c:S@3 c:F@4 c:F@5 c:S@6 c:F@7 e:S@1"
    ),
    "transaction_events": transaction_rows(
        "b:6000@1 b:6000@2 d:6000@1 d:6000@60 e:6000@1"
    ),
}


def test_rule_overlap(run):
    assert values(run("rule_overlap", **FLAGGED_ACCOUNT_TABLES), "*") == [
        ("brute_force", 1),
        ("failure_run", 1),
        ("failure_run+quick_pair", 1),
        ("quick_pair", 1),
    ]


def test_rule_backtest(run):
    reviews = review_rows(a=True, b=False, c=True, d=None, e=False)
    assert values(
        run("rule_backtest", **FLAGGED_ACCOUNT_TABLES, account_reviews=reviews), "*"
    ) == [
        ("brute_force", 1, 0, 1, 2, 1.0, 0.5),
        ("failure_run", 1, 1, 1, 1, 0.5, 0.5),
        ("large_transactions", 0, 0, 2, 2, None, 0.0),
        ("quick_pair", 0, 1, 2, 1, 0.0, 0.0),
    ]


def test_cases_close_after_thirty_minutes_without_alerts(run):
    cases = run(
        "account_alert_cases",
        login_events=login_rows("F@1 F@2 F@3 F@4 S@3604 S@3605"),
        transaction_events=transaction_rows("6000@1803 6000@1804 1@2000"),
    )
    assert values(cases, "*") == [
        ("u1", 1000, 1_804_000, "failure_run,quick_pair", 4, 2),
        ("u1", 3_604_000, 3_605_000, "account_sharing", 2, 0),
    ]


def test_blocked_logins_do_not_count_towards_the_next_lock(run):
    locks = run(
        "lock_enforcement_replay",
        login_events=login_rows("F@1 F@2 F@3 S@3 F@1801 F@1802 F@1803 F@1804 F@1805"),
        transaction_events=transaction_rows("7@2 10@3 nan@4 -5@5 2.5@1802 99@1803"),
        account_reviews=review_rows(u1=True),
    )
    assert values(locks, "*") == [
        ("u1", 3, 3000, 3, 1, 4, 12.5, True),
        ("u1", 9, 1_805_000, 0, 0, 0, 0.0, True),
    ]


def test_pattern_stage_funnel(run):
    stages = [("a", "FAIL", None, None, None), ("b", "SUCCESS", None, True, None)]
    stages.append(("c", None, "10.", None, None))
    funnel = run(
        "pattern_stage_funnel",
        login_events=login_rows("F@1 F@2 S@3 F@20 S@21 S@30/x"),
        pattern_catalog=[("in", "user_id", 10_000, stages)],
    )
    assert values(funnel, "*") == [("in", 1, 3), ("in", 2, 2), ("in", 3, 0)]


def test_candidate_outcomes(run):
    logins = login_rows("a:F@1 a:F@2 a:F@3 a:S@4 b:F@1 b:F@300 c:F@600 c:F@605")
    result_df = run("login_candidate_outcomes", login_events=logins)
    assert values(result_df, "first_seq", "outcome", "n_failures") == [
        (1, "matched", 3),
        (2, "broken", 2),
        (3, "broken", 1),
        (5, "expired", 2),
        (6, "expired", 1),
        (7, "open", 2),
        (8, "open", 1),
    ]


def test_late_data_reconciliation(run):
    logins = login_rows("a:F@1 a:F@2 a:F@3 b:F@1 b:F@2 c:F@1 c:F@2 c:F@4 d:S@100")
    logins += login_rows("b:F@3 c:S@3", first_seq=10, delivery=2)
    result_df = run("late_data_alert_reconciliation", login_events=logins)
    assert values(result_df, "user_id", "third_seq", "verdict") == [
        ("a", 3, "confirmed"),
        ("b", 10, "missed"),
        ("c", 8, "spurious"),
    ]


def test_every_login_is_routed_to_timely_or_late_output(spark, tmp_path):
    inbox = StreamInputFolder(tmp_path / "inbox")
    output = str(tmp_path / "output")
    for events in ("F@100 S@1", "F@95 S@95.001 F@2"):
        inbox.add_logins(events)
        lateness_job(stream_records(spark, inbox.path, LOGIN), output).drain()
    assert values(read_steps(spark, f"{output}/timely"), "seq") == [(1,), (2,), (4,)]
    late_rows = values(
        read_steps(spark, f"{output}/late"), "seq", "watermark_ms", "late_by_ms"
    )
    assert late_rows == [(3, 95_000, 0), (5, 95_000, 93_000)]


def test_failure_rates_include_final_window_and_late_logins(run):
    logins = login_rows("F@1 S@299 F@300 N@301") + login_rows(
        "F@2 F@3", first_seq=5, delivery=2
    )
    logins.append((7, "u1", "FAIL", -1, None, 2))
    assert values(run("login_failure_rate_stream", login_events=logins), "*") == [
        (-300_000, 1, 1, 1.0),
        (0, 4, 3, 0.75),
        (300_000, 2, 1, 0.5),
    ]


def test_abandoned_carts(run):
    rows = tracking_rows(
        paid="add_to_cart@0 pay@29", slow="add_to_cart@1 pay@31", open="add_to_cart@2"
    )
    result_df = run("tracking_abandoned_carts", tracking_events=rows)
    assert values(result_df, "*") == [("slow", 3, 60_000)]


def test_visit_surprise(run):
    # Transition counts: a -> b twice, a -> a once, b -> a once. There are two distinct event names.
    result_df = run(
        "tracking_visit_surprise",
        tracking_events=tracking_rows(v="a@1 b@2", w="a@1 b@2 a@3 a@4"),
    )
    assert values(result_df, "*") == [
        ("v", 1, pytest.approx(-math.log(3 / 5))),
        ("w", 3, pytest.approx(-math.log(3 / 5 * 2 / 3 * 2 / 5) / 3)),
    ]


def test_json_object_status_breaks_consecutive_failures(run):
    statuses = ['"FAIL"', '"FAIL"', '{"a":1,"a":2}', '"FAIL"']
    payloads = [
        f'{{"userId":"u","timestamp":{n},"status":{s}}}' for n, s in enumerate(statuses)
    ]
    feed = [(n, "login", n, payload) for n, payload in enumerate(payloads)]
    assert run("feed_login_alerts", raw_event_feed=feed).collect() == []
    assert values(run("login_feed_ingest").where("seq = 2"), "verdict") == [
        ("bad_field",)
    ]


def test_negative_zero_is_stored_unchanged(run):
    feed = [(1, "transaction", 0, '{"amount":-0.0,"systemTimestamp":1}')] * 2
    (stored_row,) = run("transaction_feed_ingest_stream", raw_event_feed=feed).collect()
    assert repr(stored_row.amount) == "-0.0"


@pytest.mark.parametrize("name", ["line_monitor", "line_monitor_stream"])
def test_leading_byte_order_mark_in_key_is_preserved(run, name):
    lines = [(n, n, "\ufeffk,1") for n in range(5)]
    assert values(run(name, text_lines=lines), "*") == [("ECHO", "(\ufeffk,1)")] * 5
