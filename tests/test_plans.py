"""Tests for physical plan structure, which determines query cost on a cluster."""

import pytest
from pyspark.sql import functions as F

from spoorwatch import Pattern, match
from spoorwatch.queries import all_queries


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def run(spark, data_root):
    return lambda name: all_queries()[name](spark, str(data_root / "sf0.001"))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("login_failure_alerts", 1),
        ("suspicious_activity_matches", 1),
        ("takeover_mixed_step_matches", 1),
        ("custom_condition_matches", 1),
        ("deposit_cash_out_matches", 1),
        ("brute_force_incidents", 1),
        ("brute_force_matches", 2),
        ("ip_brute_force_matches", 2),
    ],
)
def test_rules_scan_once_without_joins_or_python_udfs(run, plan_of, name, shuffles):
    plan = plan_of(run(name))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == plan.count("Sort [") == shuffles
    assert "Join" not in plan and "Python" not in plan


def test_predicate_pushdown_and_column_pruning(run, plan_of):
    plan = plan_of(run("quick_transaction_pairs"), "formatted")
    assert "GreaterThan(amount,5000.0)" in plan
    assert "transaction_type" not in plan


def test_single_stage_pattern_filters_without_shuffle(spark, plan_of):
    pattern = Pattern.begin("start", F.col("id") % 2 == 0).within(20_000)
    matches = match(spark.range(5), pattern, time="id", tiebreak="id")
    assert "Exchange" not in plan_of(matches)
    assert [row.start.id for row in matches.collect()] == [0, 2, 4]


@pytest.mark.parametrize("name", ["ip_brute_force_matches", "brute_force_incidents"])
def test_hot_key_splitting_does_not_duplicate_source_scans(
    run, plan_of, split_keys_above, name
):
    split_keys_above(20)
    plan = plan_of(run(name), "formatted")
    # One additional scan, outside this plan, has already materialized the hot-key rows.
    assert "hot-keys-" in plan and plan.count("login_events.parquet") == 1
