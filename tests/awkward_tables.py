"""Small edge-case tables covering ties, nulls, boundary conditions and extreme values.

All accounts, IP addresses, payments and malformed strings are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spoorwatch.functions.times import MIN_TIMESTAMP, MAX_TIMESTAMP
from spoorwatch.sources.schemas import TABLE_SCHEMAS
from spoorwatch.transactions.queries import HISTORY_END_MS

USERS = ["hot"] * 9 + [
    "Hot",
    "hot ",
    "",
    "zoé",
    "zoé",
    "o'%s,\"{x}",
    "会员🙂",
    "￮",
    None,
]
IP_ADDRESSES = [
    "10.0.0.1",
    "10.0.0.2",
    "010.0.0.1",
    "10.0.0.256",
    "10.x",
    "172.016.0.9",
    "172.32.0.1",
]
IP_ADDRESSES += [
    "192.168.1.1",
    "192.168.1.1 ",
    "240.1.1.1",
    "240.1.1.2",
    "2001:db8::1",
    "",
    None,
]
AMOUNTS = [
    1000.0,
    1000.005,
    2.675,
    0.125,
    5000.0,
    5000.01,
    7e3,
    1e4,
    10000.01,
    12345.678,
    2e4,
    3e9,
]
AMOUNTS += [15000.1, 0.0, -0.001, -20000.0, float("nan"), float("inf"), float("-inf")]
VALUES = [
    "2",
    "3",
    "-4",
    "-0",
    "+8",
    "0" * 30 + "6",
    "2,x",
    "2147483646",
    "-2147483648",
] * 3
VALUES += ["", " 2", "2 ", "2\r", "2.0", "+", "2147483648", "9" * 30, "٢", ",2"]
PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    "{}",
    '{"userId": "cut',
    "{'timestamp': 1}",
]
PAYLOADS += ['{"timestamp": 1, "systemTimestamp": 1} x', '[{"timestamp": 1}]', "{} {}"]
INVALID_FIELD_VALUES = [None, "1", 1.0, 1.5, 7, 2**63, True, [], {"userId": "nested"}]
EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"


def write_parquet(path, schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_empty_tables(data_dir):
    for name, schema in {**TABLE_SCHEMAS, "events": EVENT_SCHEMA}.items():
        write_parquet(data_dir / f"{name}.parquet", schema, [])


def write_awkward_tables(data_dir, seed=0):
    rng = random.Random(seed)
    tables = {
        "login_events": _generate_logins(rng),
        "transaction_events": _generate_transactions(rng),
        "text_lines": _lines(rng),
        "tracking_events": _generate_tracking_events(rng),
        "raw_event_feed": _generate_feed_messages(rng),
        "account_reviews": _generate_account_reviews(rng),
        "pattern_catalog": _build_pattern_catalog(),
        "events": _events(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_parquet(
            data_dir / f"{name}.parquet", TABLE_SCHEMAS.get(name, EVENT_SCHEMA), rows
        )


def _generate_seqs(rng, count):
    return rng.sample(range(-count, 10 * count), count)


def _time(rng, low=-60, high=60):
    """Return a timestamp on or near a 30-second grid, so spans often equal a time bound exactly."""
    return (
        HISTORY_END_MS
        + rng.randrange(low, high) * 30_000
        + rng.choice([0, 0, 0, -1, 1, -5000])
    )


def _generate_logins(rng):
    statuses = ["FAIL"] * 12 + ["SUCCESS"] * 5 + ["fail", None]
    rows = []
    for seq in _generate_seqs(rng, 900):
        delivery, low, high = rng.choice([(-1, -60, -18), (2, -22, 22), (10, 18, 60)])
        timestamp = _time(rng, low, high)
        user = rng.choice(USERS)
        ip = rng.choice(IP_ADDRESSES)
        if rng.random() < 0.02:
            timestamp = rng.choice(
                [0, MIN_TIMESTAMP, MAX_TIMESTAMP if delivery == 10 else -1]
            )
        rows.append((seq, user, rng.choice(statuses), timestamp, ip, delivery))
    for chain_index in range(6):
        for n, status in enumerate(["FAIL"] * 3 + ["SUCCESS"] * 2):
            chain_ip = f"241.0.0.{chain_index + n % 2}"
            rows.append(
                (
                    10**6 + 5 * chain_index + n,
                    f"chain{chain_index * 5 % 7}",
                    status,
                    n,
                    chain_ip,
                    -1,
                )
            )
    return rows


def _generate_transactions(rng):
    transaction_types = ["DEPOSIT", "TRANSFER", "WITHDRAW"] * 3 + [
        "PAYMENT",
        "transfer",
        "",
        None,
    ]
    timestamps = [MIN_TIMESTAMP, MAX_TIMESTAMP, 0] + [
        _time(rng, -150, 150) for _ in range(597)
    ]
    return [
        (
            seq,
            rng.choice([*USERS, "payer"]),
            rng.choice(AMOUNTS),
            rng.choice(transaction_types),
            timestamp,
        )
        for seq, timestamp in zip(_generate_seqs(rng, 600), timestamps)
    ]


def _lines(rng):
    keys = ["a,", "a,", ",", " é🙂%d,", "x" * 3000 + ",", '"m,n",', "", "\ufeffa,"]
    return [
        (seq, rng.randrange(60) * 10_000, rng.choice(keys) + rng.choice(VALUES))
        for seq in _generate_seqs(rng, 300)
    ]


def _generate_tracking_events(rng):
    event_names = ["product_view", "add_to_cart", "pay"] * 5 + [
        "search",
        "pay ",
        "",
        None,
    ]
    invalid_times = [
        None,
        "",
        "2025-02-30 10:15:00.000",
        "2025-03-07 00:00:00",
        "174130560000",
    ]
    rows = []
    for seq in _generate_seqs(rng, 400):
        timestamp = _time(rng, -90, 90)
        iso_time = (datetime(1970, 1, 1) + timedelta(milliseconds=timestamp)).isoformat(
            " ", "milliseconds"
        )
        log_time = rng.choice([iso_time] * 30 + [str(timestamp)] * 10 + invalid_times)
        visit_id = rng.choice(
            ["endless"] * 4 + [f"v{rng.randrange(50)}"] * 7 + ["", None]
        )
        rows.append(
            (seq, log_time, visit_id, rng.choice(event_names), *rng.choices(USERS, k=9))
        )
    return rows + rows[:30]


def _generate_feed_messages(rng):
    rows = []
    for seq in _generate_seqs(rng, 500):
        fields = {
            "userId": rng.choice(USERS),
            "status": rng.choice(["FAIL"] * 5 + ["SUCCESS"]),
            "timestamp": _time(rng),
            "ip": rng.choice(IP_ADDRESSES),
            "amount": rng.choice([12, 0.1, 1e22, -3.5, 6000, 20000.5]),
            "transactionType": "PAYMENT",
            "systemTimestamp": _time(rng),
        }
        if rng.random() < 0.3:
            fields[rng.choice(list(fields))] = rng.choice(INVALID_FIELD_VALUES)
        if rng.random() < 0.1:
            field_name = rng.choice(list(fields))
            fields[field_name.upper()] = fields.pop(field_name)
        payload = json.dumps(
            fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        payload = rng.choice(PAYLOADS) if rng.random() < 0.15 else payload
        topic = rng.choice(["login"] * 5 + ["transaction"] * 3 + ["Login"])
        rows.append((seq, topic, _time(rng), payload))
    return rows + rows[:30]


def _generate_account_reviews(rng):
    users = [user for user in dict.fromkeys(USERS) if user is not None]
    labels = [(user, rng.choice([True, False, False, None])) for user in users]
    labels += [("chain0", True), ("absent", True)]
    return [(user, date(2025, 3, rng.randint(10, 24)), label) for user, label in labels]


def _build_pattern_catalog():
    def make_stage(name, status=None, ip_prefix=None, is_strict=None, min_count=None):
        return (name, status, ip_prefix, is_strict, min_count)

    any_next_event = make_stage("c", is_strict=True)
    return [
        (
            "",
            "user_id",
            60_000,
            [make_stage("a", "FAIL"), make_stage("A", "SUCCESS", is_strict=True)],
        ),
        (
            "007",
            "ip",
            MAX_TIMESTAMP,
            [make_stage("", "fail"), make_stage("b", None, "10."), any_next_event],
        ),
        ("a/b=é'" * 60, "ip", 90_000, [make_stage("run", "FAIL", "", min_count=3)]),
        ("each", "user_id", 1, [make_stage("run", "fail", min_count=1)]),
        ("never", "user_id", 1, [make_stage("run", min_count=2**31 - 1)]),
        ("lone", "user_id", 1, [make_stage("one", None, "1_.%", is_strict=True)]),
        ("no_key", None, 0, None),
        ("no_bound", "ip", None, [make_stage("a")]),
        ("no_stages", "ip", 1, []),
        ("null_stage", "ip", 1, [make_stage("a"), None]),
        ("same_name", "ip", 1, [make_stage("a"), make_stage("a", min_count=0)]),
        ("zero_count", "ip", 1, [make_stage("a", min_count=0)]),
        ("late_count", "ip", 1, [make_stage("a"), make_stage("b", min_count=2)]),
    ]


def _events(rng):
    # These timestamps span the spring DST transition in the test session's time zone.
    start = datetime(2025, 3, 8, 2, 30)
    timestamps = [
        start + timedelta(hours=12 * n, microseconds=-(n % 3 == 0)) for n in range(25)
    ]
    event_types = ["error"] * 5 + ["click", None]
    rows = [
        (
            rng.randrange(4),
            rng.choice([*timestamps, None]),
            rng.choice([1, 1, 2, 3, None]),
            event_type,
        )
        for event_type in rng.choices(event_types, k=200)
    ]
    return rows + rows[:20] + [(1, start, 1, "error")] * 15
