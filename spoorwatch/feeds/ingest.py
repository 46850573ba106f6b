"""Validate and store broker messages.

Each message is assigned the first `verdict` that applies: 'not_json' if the payload is not a single
JSON object, 'bad_time' if the timestamp is not a 64-bit JSON integer, 'bad_amount' if a transaction
amount is not a JSON number, 'bad_field' if a text field is neither a string nor null, and 'ok'
otherwise. The broker may redeliver an identical message with the same `seq`; these redeliveries are
deduplicated.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spoorwatch.functions.conditions import all_of
from spoorwatch.functions.json_members import (
    as_integer,
    as_number,
    as_string,
    is_optional_string,
    with_json_fields,
)
from spoorwatch.functions.times import wall_clock_ms
from spoorwatch.logins.rules import failure_runs
from spoorwatch.sources.readers import empty_table
from spoorwatch.sources.sinks import append_deduplicated, run_concurrently, write_table
from spoorwatch.sources.storage import Folder, cached, materialize

QUARANTINE_COLUMNS = ["seq", "received_ms", "payload", "verdict"]


def parse_logins(feed: DataFrame) -> DataFrame:
    """Parse login messages, adding a `verdict` and, for valid rows, the typed fields."""
    messages = _parse_topic_messages(
        feed, "login", "userId", "status", "timestamp", "ip"
    )
    fields = {
        "user_id": as_string(F.col("json.userId")),
        "status": as_string(F.col("json.status")),
        "timestamp_ms": as_integer(F.col("json.timestamp")),
        "ip": as_string(F.col("json.ip")),
    }
    checks = {
        "bad_time": fields["timestamp_ms"].isNotNull(),
        "bad_field": _are_optional_strings("userId", "status", "ip"),
    }
    return _validate_messages(messages, fields, checks)


def parse_transactions(feed: DataFrame) -> DataFrame:
    """Parse transaction messages, adding a `verdict` and, for valid rows, the typed fields."""
    json_keys = ("userId", "amount", "transactionType", "systemTimestamp")
    fields = {
        "user_id": as_string(F.col("json.userId")),
        "amount": as_number(F.col("json.amount")),
        "transaction_type": as_string(F.col("json.transactionType")),
        "system_timestamp": as_integer(F.col("json.systemTimestamp")),
    }
    checks = {
        "bad_time": fields["system_timestamp"].isNotNull(),
        "bad_amount": fields["amount"].isNotNull(),
        "bad_field": _are_optional_strings("userId", "transactionType"),
    }
    return _validate_messages(
        _parse_topic_messages(feed, "transaction", *json_keys), fields, checks
    )


def parse_for_rules(feed: DataFrame, topic: str) -> DataFrame:
    """Parse 'login' or 'transaction' messages, validating only the fields detection rules need.

    Every message needs a user ID, or its `verdict` is 'no_user'. Logins also need `event_ms`, and
    transactions need `amount`. A login's `status` is null unless it is a string.
    """
    messages = _parse_topic_messages(
        feed, topic, "userId", "status", "timestamp", "amount"
    )
    fields = {"user_id": as_string(F.col("json.userId"))}
    if topic == "login":
        fields["status"] = as_string(F.col("json.status"))
        fields["event_ms"] = as_integer(F.col("json.timestamp"))
        checks = {"bad_time": fields["event_ms"].isNotNull()}
    else:
        fields["amount"] = as_number(F.col("json.amount"))
        checks = {"bad_amount": fields["amount"].isNotNull()}
    return _validate_messages(
        messages, fields, checks | {"no_user": fields["user_id"].isNotNull()}
    )


def store_messages(parsed_df: DataFrame, output: str) -> None:
    """Append valid messages to the typed `events` table and invalid ones to `quarantine`.

    Messages already stored are skipped, so redeliveries, reruns and retries are idempotent.
    """
    with cached(parsed_df):
        valid_df = parsed_df.where("verdict = 'ok'").drop("verdict", "payload")
        invalid_df = parsed_df.where("verdict != 'ok'")
        run_concurrently(
            parsed_df.sparkSession,
            lambda: append_deduplicated(valid_df, f"{output}/events", "seq"),
            lambda: append_deduplicated(invalid_df, f"{output}/quarantine", "seq"),
        )


def read_stored_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read both the valid and the quarantined messages written by `store_messages`."""
    valid_df = spark.read.parquet(f"{output}/events").withColumn("verdict", F.lit("ok"))
    invalid_df = spark.read.parquet(f"{output}/quarantine")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True).drop("range")


def start_transaction_ingest(
    feed: DataFrame, output: str, **trigger: Any
) -> StreamingQuery:
    """Start or resume streaming ingestion of transactions, adding an `ingested_ms` timestamp.

    Redeliveries can arrive arbitrarily late, so messages are deduplicated against the stored
    tables. Streaming state would grow without bound because no `seq` could ever be evicted.
    """
    parsed_df = parse_transactions(feed).withColumn("ingested_ms", wall_clock_ms())
    if not Folder(feed.sparkSession, output).exists("quarantine"):
        store_messages(empty_table(feed.sparkSession, parsed_df.schema), output)
    writer = parsed_df.writeStream.foreachBatch(
        lambda batch, _: store_messages(batch, output)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(checkpointLocation=f"{output}/checkpoint")


def compare_alerts_by_time_basis(feed: DataFrame, output: str) -> DataFrame:
    """Write and return consecutive-failure alerts for each `time_basis`: 'event' and 'arrival'.

    Where the two differ, an account lockout depends on client clock skew or delivery latency. Only
    a user ID and a timestamp are required; messages without them go to `quarantine`.
    """
    messages = materialize(parse_for_rules(feed, "login").distinct(), "feed-logins")
    write_table(
        messages.where("verdict != 'ok'").select(QUARANTINE_COLUMNS),
        f"{output}/quarantine",
    )
    logins = messages.where("verdict = 'ok'").selectExpr(
        "seq",
        "user_id",
        "status",
        "stack(2, 'event', event_ms, 'arrival', received_ms) AS (time_basis, timestamp_ms)",
    )
    return write_table(
        failure_runs(logins, key=["time_basis", "user_id"]), f"{output}/alerts"
    )


def _parse_topic_messages(feed: DataFrame, topic: str, *json_keys: str) -> DataFrame:
    topic_df = feed.where(F.col("topic") == topic).drop("topic")
    return with_json_fields(topic_df, "payload", json_keys, "json")


def _are_optional_strings(*json_keys: str) -> Column:
    return all_of(is_optional_string(F.col(f"json.{key}")) for key in json_keys)


def _validate_messages(
    messages: DataFrame, fields: Mapping[str, Column], checks: Mapping[str, Column]
) -> DataFrame:
    """Set `verdict` to the first failed check, or 'ok' if all pass.

    Typed fields are populated only for valid rows, and `payload` only for invalid rows.
    """
    verdict = F.when(F.col("json").isNull(), "not_json")
    for error_code, condition in checks.items():
        verdict = verdict.when(~condition, error_code)
    is_valid = F.col("verdict") == "ok"
    return (
        messages.withColumn("verdict", verdict.otherwise("ok"))
        .withColumns({name: F.when(is_valid, value) for name, value in fields.items()})
        .withColumn("payload", F.when(~is_valid, F.col("payload")))
        .drop("json")
    )
