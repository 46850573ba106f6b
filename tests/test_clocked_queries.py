"""Test the two wall-clock queries, which are deterministic given the timestamps they report."""

import json
import time

import pyarrow.parquet as pq
import pytest

from spoorwatch.feeds.queries import transaction_feed_ingest_stream
from spoorwatch.queries import get_equivalent_sql
from spoorwatch.sources.schemas import TRANSACTION
from spoorwatch.transactions.queries import (
    transaction_monitor,
    transaction_monitor_wall_clock,
)
from tests.awkward_tables import write_awkward_tables, write_empty_tables, write_parquet
from tests.compare import assert_equals_sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, spark, data_root, tmp_path):
    if request.param == "sample":
        return data_root / "sf0.001"
    (write_awkward_tables if request.param == "awkward" else write_empty_tables)(
        tmp_path
    )
    return tmp_path


def expected_record(payload):
    try:
        parsed = json.loads(payload)
    except (TypeError, ValueError):
        parsed = None
    if not isinstance(parsed, dict):
        return ("not_json", None, None, None, None)
    field_names = ("userId", "amount", "transactionType", "systemTimestamp")
    user_id, amount, txn_type, timestamp = map(parsed.get, field_names)
    checks = {
        "bad_time": type(timestamp) is int and -(2**63) <= timestamp < 2**63,
        "bad_amount": type(amount) in (int, float),
        "bad_field": all(
            value is None or type(value) is str for value in (user_id, txn_type)
        ),
    }
    errors = [error for error, is_valid in checks.items() if not is_valid]
    if errors:
        return (errors[0], None, None, None, None)
    return ("ok", user_id, float(amount), txn_type, timestamp)


def test_transaction_feed_matches_stdlib_json_parser(spark, data_dir):
    started_ms = time.time() * 1000
    actual = transaction_feed_ingest_stream(spark, str(data_dir)).collect()
    assert all(started_ms <= row.ingested_ms <= time.time() * 1000 for row in actual)
    expected = {
        (message["seq"], *expected_record(message["payload"]))
        for message in pq.read_table(data_dir / "raw_event_feed.parquet").to_pylist()
        if message["topic"] == "transaction"
    }
    assert sorted(row[:-1] for row in actual) == sorted(expected)


def test_wall_clock_monitor_matches_event_time_monitor_on_arrival_times(
    spark, data_dir, tmp_path
):
    started_ms = time.time() * 1000
    lines = transaction_monitor_wall_clock(spark, str(data_dir))
    arrival_times = dict(
        lines.where("tag = 'TRANSACTION'").select("last_seq", "end_time").collect()
    )
    assert all(
        started_ms <= arrival <= time.time() * 1000
        for arrival in arrival_times.values()
    )

    arrival_time_rows = [
        (row | {"system_timestamp": arrival_times[row["seq"]]}).values()
        for row in pq.read_table(data_dir / "transaction_events.parquet").to_pylist()
    ]
    write_parquet(
        tmp_path / "restamped" / "transaction_events.parquet",
        TRANSACTION,
        arrival_time_rows,
    )
    actual = lines.select("tag", "first_seq", "last_seq", "line", "n_matches")
    longest_match_sql = f"""
        SELECT tag, min(first_seq) AS first_seq, last_seq, arg_min(line, first_seq) AS line,
               count(*) AS n_matches
        FROM ({get_equivalent_sql(transaction_monitor)}) GROUP BY tag, last_seq"""
    assert_equals_sql(actual, longest_match_sql, tmp_path / "restamped")
