import json
import random
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from spoorwatch.functions import json_members
from spoorwatch.functions.conditions import is_private_address
from spoorwatch.functions.text import money, render_template
from spoorwatch.functions.times import (
    MIN_TIMESTAMP,
    clock_text,
    floor_div,
    parse_log_time,
    utc_date,
)
from spoorwatch.lines.parsing import parse_lines


def assert_column_mapping(spark, column_fn, data_type, cases):
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    assert [row[0] for row in df.select(column_fn(F.col("value"))).collect()] == [
        *cases.values()
    ]


def test_money_formats_two_decimal_places(spark):
    cases = {
        2.675: "2.68",
        0.125: "0.13",
        -1.005: "-1.01",
        12000.0: "12000.00",
        None: None,
    }
    cases |= {
        1e15: "1000000000000000.00",
        float("nan"): "NaN",
        float("-inf"): "-Infinity",
    }
    cases |= {
        cents / 100: f"{cents // 100}.{cents % 100:02}"
        for cents in range(0, 10**6, 997)
    }
    assert_column_mapping(spark, money, "double", cases)


def test_money_uses_shortest_repr_for_large_amounts(spark):
    rng = random.Random(0)
    amounts = [
        1e23,
        2e23,
        -2e23,
        2.82879384806159e17,
        1e16,
        2.0**63,
        1e100,
        1.7976931348623157e308,
    ]
    amounts += [
        float(f"{10 ** rng.uniform(15, 37):.{rng.randrange(18)}e}") for _ in range(3000)
    ]
    amounts += [rng.choice([-1, 1]) * 10 ** rng.uniform(37, 308) for _ in range(3000)]
    assert_column_mapping(
        spark, money, "double", {x: f"{Decimal(repr(x)):.2f}" for x in amounts}
    )


def test_render_template_preserves_special_characters_and_renders_null(spark):
    cases = {"%s'{a}": "{%s'{a}} 100%", None: "{null} 100%"}
    assert_column_mapping(
        spark, lambda _: render_template("{{{value}}} 100%"), "string", cases
    )


def test_time_of_day_formatting(spark):
    assert_column_mapping(
        spark, clock_text, "long", {1_741_305_661_999: "00:01:01", -1: "23:59:59"}
    )
    assert_column_mapping(
        spark, lambda ts: clock_text(ts, "Asia/Shanghai"), "long", {0: "08:00:00"}
    )


def test_dates_and_time_buckets_before_epoch(spark):
    assert_column_mapping(
        spark, utc_date, "long", {-1: date(1969, 12, 31), MIN_TIMESTAMP: None}
    )
    buckets = {value: value // 7 for value in (MIN_TIMESTAMP, -8, -7, -1, 0, 6, 7)}
    assert_column_mapping(spark, lambda value: floor_div(value, 7), "long", buckets)


def test_parse_log_time(spark):
    invalid = [
        "2025-02-30 10:15:00.000",
        "2025-03-07 24:00:00.000",
        "2025-03-07 00:00:60.000",
    ]
    invalid += [
        "2025-03-07 00:00:00.000\n",
        "2025-03-07T00:00:00.000",
        "1741305600",
        "",
        None,
    ]
    cases = {"2025-03-07 00:00:00.001": 1_741_305_600_001, "0000000000012": 12}
    assert_column_mapping(
        spark, parse_log_time, "string", cases | dict.fromkeys(invalid)
    )


def test_is_private_address(spark):
    private = ["10.0.0.0", "010.255.000.1", "172.16.0.1", "172.031.9.9", "192.168.0.1"]
    other = [
        "10.0.0.256",
        "10.0.0",
        "10.0.0.1\n",
        "172.15.0.1",
        "172.32.0.1",
        "100.0.0.1",
        "",
    ]
    cases = dict.fromkeys(private, True) | dict.fromkeys(other, False) | {None: None}
    assert_column_mapping(spark, is_private_address, "string", cases)


def test_parse_lines_reports_validation_status(spark):
    valid = {"a,2": ("a", 2), "f,2,x": ("f", 2), ",-06": ("", -6), "g,+8": ("g", 8)}
    invalid = {
        "no_value": ["", "j", "i,", "i,,2"],
        "not_integer": ["h, 2", "k,2.0", '"m,n",2', "n,٢", "o,2\n", "p,-"],
        "out_of_range": ["l,2147483648", "l,-" + "9" * 40],
    }
    expected = [(line, "ok", *pair) for line, pair in valid.items()]
    expected += [
        (line, status, None, None)
        for status, lines in invalid.items()
        for line in lines
    ]
    lines = spark.createDataFrame([row[:1] for row in expected], "line string")
    assert parse_lines(lines).collect() == expected


def test_json_fields_match_stdlib_parser(spark):
    # Synthetic payloads, fuzzed by randomly inserting and deleting characters.
    rng = random.Random(0)
    texts = [
        '{"a":1}],"items":[{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":"x","a":5}',
        '{"a":NaN}',
    ]
    texts += [
        '{"a":9223372036854775807}',
        '{"a":9223372036854775808}',
        '{"a":1e2}',
        '{"a":1.0}',
    ]
    texts += [
        '{"a":{"b":1,"b":2}}',
        '{"_guard":{"b":1,"b":2},"guard":7,"a":3}',
        '{"sa":1}',
        "null",
    ]
    for _ in range(3000):
        text = rng.choice(
            ['{"a": -120, "b": [1, {"a": "x"}]}', '{"b":null,"a":"q\\"\\u00e9"}']
        )
        text = rng.choice([text, '{"a": {"c": [true, "d"]}, "b": 1}'])
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *"{}[]\",:0.e\\' \n"])
            text = text[:pos] + inserted + text[pos + rng.randint(0, 1) :]
        texts.append(text)

    def build_expected_row(text):
        try:
            parsed = json.loads(text, parse_constant=int)
        except ValueError:
            parsed = None
        if not isinstance(parsed, dict):
            return (text, False, None, None)
        value = parsed.get("a")
        is_integer = type(value) is int and -(2**63) <= value < 2**63
        return (
            text,
            True,
            value if is_integer else None,
            value if type(value) is str else None,
        )

    df = spark.createDataFrame([(text,) for text in texts], "text string")
    field = F.col("json.a")
    actual = json_members.with_json_fields(df, "text", ["a"], "json").select(
        "text",
        F.col("json").isNotNull(),
        json_members.as_integer(field),
        json_members.as_string(field),
    )
    assert [
        row for row in actual.collect() if row != build_expected_row(row.text)
    ] == []


def test_json_numbers_match_stdlib_parser(spark):
    numbers = [
        "-0.0",
        "-0",
        "12",
        "0.1",
        "1E-7",
        "2e23",
        "1e999",
        "-1e999",
        "9" * 60,
        "1e-999",
    ]
    non_numbers = ['"1"', '"NaN"', "true", "null", "[1]", '{"b":1,"b":2}']
    df = spark.createDataFrame(
        [(f'{{"a":{text}}}',) for text in numbers + non_numbers], "text string"
    )
    parsed = json_members.with_json_fields(df, "text", ["a"], "json")
    actual = [
        repr(x)
        for (x,) in parsed.select(json_members.as_number(F.col("json.a"))).collect()
    ]
    assert actual == [repr(float(json.loads(text))) for text in numbers] + [
        "None"
    ] * len(non_numbers)
