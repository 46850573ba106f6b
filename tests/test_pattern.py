from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spoorwatch import InvalidPattern, Pattern, match, retention_for


@pytest.fixture
def anything(spark):
    return F.lit(True)


@pytest.mark.parametrize(
    "build",
    [
        lambda p, c: Pattern(()),
        lambda p, c: p.next("a", c),
        lambda p, c: p.followed_by("A", c),
        lambda p, c: p.next("", c),
        lambda p, c: p.within(0),
        lambda p, c: p.within(timedelta(seconds=-1)),
        lambda p, c: p.times_or_more(0),
        lambda p, c: p.times_or_more(2).next("b", c),
        lambda p, c: retention_for([p]),
    ],
)
def test_invalid_patterns_are_rejected(anything, build):
    with pytest.raises(InvalidPattern):
        build(Pattern.begin("a", anything), anything)


def test_builder_methods_do_not_mutate_pattern(anything):
    pattern = Pattern.begin("a", anything)
    pattern.next("b", anything).within(5)
    assert (len(pattern.stages), pattern.bound) == (1, None)


def test_stage_name_cannot_collide_with_output_column(spark, anything):
    with pytest.raises(InvalidPattern, match="end_time"):
        match(
            spark.range(1),
            Pattern.begin("End_Time", anything),
            time="id",
            tiebreak="id",
        )


def test_string_time_column_is_rejected(spark, anything):
    with pytest.raises(TypeError):
        match(
            spark.range(1), Pattern.begin("a", anything), time=F.lit("1"), tiebreak="id"
        )


def test_arbitrary_column_and_stage_names_are_supported(spark, anything):
    events = spark.range(2).selectExpr(
        "id AS `a.b`", "id AS `_input0`", "'k' AS `the``key`"
    )
    pattern = Pattern.begin("one two", anything).next("x.`y", anything)
    (row,) = match(
        events, pattern, key="`the``key`", time="`a.b`", tiebreak="_input0"
    ).collect()
    assert (row["the`key"], row["one two"]["a.b"], row["x.`y"]["_input0"]) == (
        "k",
        0,
        1,
    )


def test_timestamps_are_compared_in_microseconds(spark, anything):
    start = datetime(2025, 3, 9, tzinfo=timezone.utc)
    rows = [
        (n, start + timedelta(microseconds=us)) for n, us in enumerate([0, 1499, 2999])
    ]
    pattern = Pattern.run_of(2, anything, strict=True).within(
        timedelta(microseconds=1500)
    )
    actual = match(
        spark.createDataFrame(rows, "seq long, at timestamp"), pattern, time="at"
    )
    assert [row.end_time - row.start_time for row in actual.collect()] == [1499]


def test_match_supports_python_and_pandas_udfs(spark):
    @F.pandas_udf("boolean")
    def is_square(values: pd.Series) -> pd.Series:
        return values**0.5 % 1 == 0

    parity = F.udf(lambda number: number % 2, "int")
    to_millis = F.udf(lambda number: number * 1000, "long")
    describe = F.udf(lambda first, second: f"{first.seq}-{second.seq}")
    condition = is_square("seq")
    actual = match(
        spark.range(20).toDF("seq"),
        Pattern.begin("a", condition)
        .followed_by("b", condition)
        .within(timedelta(seconds=9)),
        key=parity("seq").alias("parity"),
        time=to_millis("seq"),
    )
    assert sorted(actual.select("parity", describe("a", "b")).collect()) == [
        (0, "0-4"),
        (1, "1-9"),
    ]
