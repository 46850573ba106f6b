"""Check approximate aggregates against exact values and takeover scores against holdout labels."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest

from spoorwatch.accounts.queries import compromised_account_scores
from spoorwatch.accounts.scoring import build_account_features
from spoorwatch.logins.queries import (
    approx_accounts_per_ip,
    approx_failure_span_quantiles,
)
from spoorwatch.sources.readers import load_table
from spoorwatch.sources.schemas import ACCOUNT_REVIEW, LOGIN
from spoorwatch.transactions.queries import approx_amount_thresholds
from tests.awkward_tables import write_awkward_tables, write_parquet
from tests.compare import connect_duckdb
from tests.events import values


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, spark, data_root, tmp_path):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    write_awkward_tables(tmp_path)
    return str(tmp_path)


def assert_quantiles(estimates, data):
    data, tolerance = sorted(data), 0.001 * len(data) + 1
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        min_rank = bisect_left(data, estimate) + 1
        max_rank = bisect_right(data, estimate)
        assert estimate in data
        assert min_rank - tolerance <= quantile * len(data) <= max_rank + tolerance


def test_amount_percentiles(spark, data_dir):
    amounts = defaultdict(list)
    sql = "SELECT transaction_type, amount FROM transaction_events"
    for txn_type, amount in connect_duckdb(data_dir).execute(sql).fetchall():
        if txn_type is not None and 0 < amount < float("inf"):
            amounts[txn_type].append(amount)
    actual = approx_amount_thresholds(spark, data_dir).collect()
    assert len(actual) == len(amounts)
    for txn_type, count, n_large, *estimates in actual:
        assert (count, n_large) == (
            len(amounts[txn_type]),
            sum(a > 10_000 for a in amounts[txn_type]),
        )
        assert_quantiles(estimates, amounts[txn_type])


def test_failure_span_quantiles(spark, data_dir):
    sql = """SELECT user_id, status, timestamp_ms FROM login_events
             WHERE user_id IS NOT NULL ORDER BY user_id, timestamp_ms, seq"""
    logins = connect_duckdb(data_dir).execute(sql).fetchall()
    actual = approx_failure_span_quantiles(spark, data_dir).collect()
    assert sorted(row.run_length for row in actual) == [3, 4, 5]
    for run_length, count, *estimates in actual:
        runs = zip(*[logins[offset:] for offset in range(run_length)])
        spans = [
            min(run[-1][2] - run[0][2], 2**63 - 1)
            for run in runs
            if all(login[:2] == (run[0][0], "FAIL") for login in run)
        ]
        assert count == len(spans)
        assert_quantiles(estimates, spans)


def test_approx_accounts_per_ip(spark, tmp_path):
    cardinalities = {"lonely": 1, "few": 7, "hundreds": 900, "sprayer": 40_000}
    attempts = [
        ("" if i == 0 else f"user{i}", "FAIL", 0, ip, delivery)
        for ip, n_accounts in cardinalities.items()
        for i in range(n_accounts)
        for delivery in (i % 3, 3)
    ]
    attempts += [
        (None, "FAIL", 0, "few", 1),
        ("x", "FAIL", 0, None, 1),
        ("x", None, 0, "few", 1),
    ]
    rows = [(seq, *attempt) for seq, attempt in enumerate(attempts)]
    write_parquet(tmp_path / "login_events.parquet", LOGIN, rows)
    actual = approx_accounts_per_ip(spark, str(tmp_path)).collect()
    assert {row.ip: row.n_failures for row in actual} == {
        ip: 2 * n for ip, n in cardinalities.items()
    }
    assert {row.ip: row.approx_accounts for row in actual} == pytest.approx(
        cardinalities, rel=0.03
    )


def test_takeover_scores_meet_minimum_holdout_auc(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scores = compromised_account_scores(spark, data_dir).collect()
    assert all(0 <= row.score <= 1 for row in scores)
    reviews = load_table(spark, data_dir, "account_reviews")
    labels = dict(reviews.select("user_id", "compromised").collect())
    holdout = [row for row in scores if row.cohort == "holdout"]
    pos_scores = [row.score for row in holdout if labels[row.user_id]]
    neg_scores = [row.score for row in holdout if not labels[row.user_id]]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
    )
    assert u_statistic / (len(pos_scores) * len(neg_scores)) >= 0.75


def test_holdout_labels_are_masked_and_single_class_gives_constant_scores(
    spark, tmp_path
):
    write_awkward_tables(tmp_path)
    train_date = date(2025, 3, 19)
    holdout_date = date(2025, 3, 20)
    reviews = [
        ("hot", train_date, True),
        ("Hot", holdout_date, False),
        ("absent", train_date, None),
    ]
    write_parquet(tmp_path / "account_reviews.parquet", ACCOUNT_REVIEW, reviews)
    tables = ("login_events", "transaction_events", "account_reviews")
    accounts = build_account_features(
        *[load_table(spark, str(tmp_path), name) for name in tables], holdout_date
    )
    reviewed = accounts.where("user_id IN ('hot', 'Hot', 'absent')")
    assert values(reviewed, "user_id", "cohort", "label") == [
        ("Hot", "holdout", None),
        ("absent", "unlabelled", None),
        ("hot", "train", 1.0),
    ]
    scores = compromised_account_scores(spark, str(tmp_path))
    assert values(scores, "score") == [(0.5,)] * accounts.count()
