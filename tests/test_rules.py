"""Test detection rules against hand-computed matches, expressed as (first_seq, last_seq) pairs."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from spoorwatch.logins import rules as logins
from spoorwatch.sources.schemas import LOGIN, TRANSACTION
from spoorwatch.transactions import rules as transactions
from tests.events import login_rows, transaction_rows, values


@pytest.mark.parametrize(
    ("rule", "events", "expected"),
    [
        (logins.failure_runs, "F@0 F@10 F@20 F@30", [(1, 3), (2, 4)]),
        (logins.failure_runs, "F@0 F@10 S@15 F@20", []),
        (logins.failure_runs, "F@0 N@5 F@10 F@20", []),
        (logins.failure_runs, "F@0 u2:S@5 F@10 F@20", [(1, 4)]),
        (logins.failure_runs, "F@0 F@10 F@300", []),
        (logins.failure_runs, "F@0 F@10 F@299.999", [(1, 3)]),
        (logins.failure_runs, "F@20 F@0 F@10", [(2, 1)]),
        (logins.failure_runs, "F@0 F@0 F@0", [(1, 3)]),
        (logins.suspicious_activity, "S@0 F@10 F@20/x S@30/x", [(1, 3)]),
        (logins.suspicious_activity, "S@0 S@10 S@20/x", [(1, 3), (2, 3)]),
        (logins.suspicious_activity, "S@0/x", []),
        (logins.suspicious_activity, "S@0 F@120/x", []),
        (logins.brute_force, "F@0 F@10 F@20 F@30", []),
        (logins.brute_force, "F@0 F@10 S@15 F@20 F@30 F@40", [(1, 6)]),
        (logins.brute_force, "F@0 F@0 F@0 F@0 F@0 F@0", [(1, 5), (1, 6), (2, 6)]),
        (logins.brute_force, "F@0 F@40 F@80 F@120 F@160 F@180", [(1, 5), (2, 6)]),
        (logins.ip_brute_force, "F@0 F@10 F@20 F@30 F@40 u2:F@50", [(1, 6), (2, 6)]),
        (logins.account_sharing, "S@0 S@10 S@20/b", [(1, 2), (2, 3)]),
        (logins.ip_switches, "S@0 S@10 S@20/b", [(2, 3)]),
        (logins.takeovers, "F@0 F@1 N@2 S@3 F@4/x", [(1, 5)]),
        (logins.takeovers, "F@0 F@1 S@2 S@3 F@4/x", []),
        (logins.subnet_failure_runs, "F@0 F@1/b S@2/x F@3", [(1, 4)]),
    ],
)
def test_login_rules(spark, rule, events, expected):
    matches = rule(spark.createDataFrame(login_rows(events), LOGIN))
    assert values(matches, "first_seq", "last_seq") == expected


@pytest.mark.parametrize(
    ("rule", "events", "expected"),
    [
        (
            transactions.large_transactions,
            "11000@0 12000@10 13000@20 14000@30",
            [(1, 3), (2, 4)],
        ),
        (transactions.quick_pairs, "6000@0 5000@10 7000@59 8000@119", [(1, 3)]),
        (transactions.quick_pairs, "6000@0 NaN@10", []),
        (
            transactions.high_frequency,
            "1001@0 1001@60 1000@90 1001@120 1001@180 1001@240 1001@300",
            [(1, 6), (1, 7), (2, 7)],
        ),
    ],
)
def test_transaction_rules(spark, rule, events, expected):
    matches = rule(spark.createDataFrame(transaction_rows(events), TRANSACTION))
    assert values(matches, "first_seq", "last_seq") == expected


def test_large_transaction_alert_record(spark):
    rows = transaction_rows("10001@0 500@10 20000@20 10000@30 15000@40")
    alerts = transactions.large_transaction_alerts(
        spark.createDataFrame(rows, TRANSACTION), now=F.lit(77)
    )
    assert alerts.collect() == [
        ("u1", "连续大额交易警告", 45001.0, 3, 77, "基于处理时间检测", 1, 5)
    ]


def test_alert_key_time_bound_and_text_are_configurable(spark):
    events = spark.createDataFrame(login_rows("a:F@0 b:F@1000 c:F@2000"), LOGIN)
    alerts = logins.failure_alerts(
        events, "ip", timedelta(hours=1), "spraying", "block"
    )
    assert alerts.collect() == [
        ("192.168.1.100", "spraying", "block", 0, 2_000_000, 1, 3)
    ]
