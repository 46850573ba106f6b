"""Test that skew handling distributes hot keys evenly without changing results."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from spoorwatch.logins.rules import account_sharing, brute_force
from spoorwatch.operators import hot_keys
from spoorwatch.operators.hot_keys import (
    SEGMENT_COL,
    find_split_points,
    known_input_size,
)
from spoorwatch.operators.joins import SaltedJoin
from spoorwatch.operators.sequences import (
    Sequences,
    total_count,
    running_count,
    preceding_max,
    running_min,
)
from tests.events import values

N_ROWS = 900_000


def create_skewed_df(spark, time="id"):
    """Create a DataFrame in which one third of the rows have the hot key -1."""
    return spark.range(N_ROWS).selectExpr(
        "id AS seq", "if(id % 3 = 0, -1, id % 5000) AS key", f"{time} AS time"
    )


@pytest.mark.parametrize(
    "time", ["id", "0"], ids=["spread_over_time", "all_at_one_time"]
)
@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "unkeyed"])
def test_hot_key_splitting_limits_segment_size(spark, keys, time):
    sequences = Sequences.of(create_skewed_df(spark, time), keys, ["time", "seq"])
    max_rows = (
        sequences.rows.groupBy(*keys, SEGMENT_COL)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_rows < N_ROWS / 16


# A successful login adds one row to the sort; a failed login adds two (arrival and expiry).
@pytest.mark.parametrize(
    "rule, n_sorted", [(account_sharing, 10_000), (brute_force, 20_000)]
)
def test_task_count_scales_with_row_count(spark, split_keys_above, rule, n_sorted):
    split_keys_above(640)
    logins = spark.range(20_000).selectExpr(
        "id AS seq",
        "string(if(id % 3 = 0, -1, id DIV 100)) AS user_id",
        "if(id % 2 = 0, 'FAIL', 'SUCCESS') AS status",
        "id * 4000 AS timestamp_ms",
        "'a' AS ip",
    )
    checksum = F.count("*"), F.sum(F.hash("first_seq", "last_seq"))
    expected = rule(logins).agg(*checksum).first()
    spark.conf.set("spoorwatch.taskRows", 500)
    try:
        matches = rule(logins)
    finally:
        spark.conf.unset("spoorwatch.taskRows")
    *actual, n_tasks = (
        matches.withColumn("task", F.spark_partition_id())
        .agg(*checksum, F.max("task") + 1)
        .first()
    )
    assert tuple(actual) == expected
    assert n_tasks == pytest.approx(n_sorted / 500, rel=0.15)


def test_non_skewed_keys_are_not_split(spark):
    assert not Sequences.of(
        create_skewed_df(spark).where("key >= 0"), ["key"], ["seq"]
    ).is_split


def test_collected_sample_is_downsampled_to_limit(spark, split_keys_above, monkeypatch):
    split_keys_above(64)
    monkeypatch.setattr(hot_keys, "_MAX_SAMPLES", 3000)
    (split_points,) = find_split_points(
        create_skewed_df(spark), ["key"], ["seq"]
    ).values()
    assert 40 < len(split_points) < 90
    assert split_points[-1][0] > 0.9 * N_ROWS


def test_small_input_is_not_sampled(spark):
    unreadable_df = spark.range(1).where("raise_error('read') IS NULL")
    with known_input_size(1):
        assert find_split_points(unreadable_df, ["id"], []) == {}


@pytest.mark.usefixtures("key_layout")
def test_running_aggregates(spark):
    rng = random.Random(0)
    rows = sorted(
        (
            rng.choice(["hot"] * 9 + [f"k{seq % 7}"]),
            seq,
            rng.choice([None, rng.randrange(999)]),
        )
        for seq in range(200)
    )
    expected = []
    for key, group in groupby(rows, lambda row: row[0]):
        group = list(group)
        for index, (_, seq, value) in enumerate(group):
            preceding = [row[2] for row in group[:index] if row[2] is not None]
            cumulative = preceding + [value] * (value is not None)
            min_value = min(cumulative, default=None)
            max_value = max(preceding, default=None)
            expected.append(
                (key, seq, len(cumulative), len(group), min_value, max_value)
            )

    df = spark.createDataFrame(rows, "key string, seq int, value int")
    actual = Sequences.of(df, ["key"], ["seq"]).running(
        a=running_count("value IS NOT NULL"),
        b=total_count(),
        c=running_min("value"),
        d=preceding_max("value"),
    )
    assert values(actual.rows, "key", "seq", *"abcd") == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, split_keys_above, how):
    split_keys_above(8)
    large_df = spark.range(300).selectExpr("if(id < 200, id % 2, id) AS key", "id")
    small_df = spark.range(0, 600, 3).selectExpr("id DIV 4 * 2 AS key", "id AS other")
    actual = SaltedJoin(large_df, ["key"]).join(small_df, how)
    assert values(actual, "*") == values(large_df.join(small_df, "key", how), "*")
