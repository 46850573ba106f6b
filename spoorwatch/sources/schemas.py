"""Declared schemas for all inputs.

BIGINT timestamps are epoch milliseconds. `seq` is the sequence number a source assigns on arrival;
it identifies an event and breaks ties between events with the same timestamp.
"""

from __future__ import annotations

LOGIN = "seq bigint, user_id string, status string, timestamp_ms bigint, ip string, delivery_no int"

TRANSACTION = "seq bigint, user_id string, amount double, transaction_type string, system_timestamp bigint"

TEXT_LINE = "seq bigint, received_ms bigint, line string"

TRACKING = (
    "seq bigint, log_time string, entryid string, event_name string, project string, "
    "log_type string, track_sign string, operation_nname string, location_type string, "
    "is_login string, platform_name string, product_code string, position_full_name string"
)

FEED_MESSAGE = "seq bigint, topic string, received_ms bigint, payload string"

ACCOUNT_REVIEW = "user_id string, reviewed_on date, compromised boolean"

PATTERN_DEFINITION = (
    "pattern_name string, key_field string, within_ms bigint, stages array<struct<"
    "stage_name: string, status: string, ip_prefix: string, is_strict: boolean, min_count: int>>"
)

TABLE_SCHEMAS = {
    "login_events": LOGIN,
    "transaction_events": TRANSACTION,
    "text_lines": TEXT_LINE,
    "tracking_events": TRACKING,
    "raw_event_feed": FEED_MESSAGE,
    "account_reviews": ACCOUNT_REVIEW,
    "pattern_catalog": PATTERN_DEFINITION,
}
