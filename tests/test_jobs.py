"""Tests for job outputs and rerun behavior."""

import json
import time

import pytest
from pyspark.sql import functions as F

from spoorwatch.archive.records import export_tracking_log
from spoorwatch.catalog.definitions import run_catalog
from spoorwatch.cli import main
from spoorwatch.feeds import ingest
from spoorwatch.logins import history
from spoorwatch.logins.history import merge_alerts, merge_attempts
from spoorwatch.logins.investigation import build_evidence_records
from spoorwatch.queries import all_queries
from spoorwatch.sources.readers import stream_records
from spoorwatch.sources.schemas import FEED_MESSAGE, LOGIN, PATTERN_DEFINITION
from tests.costs import shuffled
from tests.events import StreamInputFolder, login_rows, values

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def inbox(tmp_path):
    return StreamInputFolder(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def read_output_lines(output, folder):
    files = (output / "text" / folder).rglob("*.txt")
    return sorted(
        line for file in files for line in file.read_text("utf-8").splitlines()
    )


def test_login_monitor_rerun_overwrites_output(inbox, output):
    inbox.add_logins("F@1 F@2 F@4")
    main(["login-monitor", inbox.path, str(output)])
    assert read_output_lines(output, "tag=ALERT") == [
        "🚨 安全告警: 用户[u1] 连续3次登录失败，时间范围：1000 - 4000，建议：账户可能被恶意攻击，建议锁定"
    ]
    inbox.add_logins("S@3")
    main(["login-monitor", inbox.path, str(output)])
    assert read_output_lines(output, "tag=ALERT") == []
    assert read_output_lines(output, "tag=SUCCESS") == [
        "✅ 正常登录: 用户[u1] 在 3000 成功登录"
    ]


@pytest.mark.parametrize("mode", ["batch", "finish"])
def test_transaction_monitor_partitions_output_by_tag(inbox, output, mode):
    inbox.add_transactions("6000@0 7000.005@59")
    main(["transaction-monitor", inbox.path, str(output), "--mode", mode])
    assert read_output_lines(output, "tag=QUICK_PATTERN") == [
        "QUICK_PATTERN> ⚡ [00:00:59] 快速交易模式: 用户在1分钟内进行了2笔大额交易"
    ]
    assert read_output_lines(output, "tag=TRANSACTION")[1] == (
        "TRANSACTION> 💰 [00:00:59] 交易事件: 用户[u1] 金额:7000.01 类型:PAYMENT"
    )


@pytest.mark.parametrize("mode", ["batch", "finish"])
def test_transaction_monitor_applies_time_zone_and_templates(inbox, output, mode):
    # One second apart, across the start of daylight saving time in New York.
    inbox.add_transactions("6000@1741503599 6000@1741503600")
    flags = [
        "--time-zone",
        "America/New_York",
        "--template",
        "TRANSACTION",
        "{clock} x{count}",
    ]
    main(["transaction-monitor", inbox.path, str(output), "--mode", mode, *flags])
    local_times = ["01:59:59", "03:00:00"]
    assert read_output_lines(output, "tag=TRANSACTION") == [
        f"TRANSACTION> {t} x1" for t in local_times
    ]
    assert f"[{local_times[1]}]" in read_output_lines(output, "tag=QUICK_PATTERN")[0]


@pytest.mark.parametrize("mode", ["batch", "catch-up"])
def test_line_monitor_quarantines_malformed_lines_unless_strict(inbox, output, mode):
    for name, text in (("1.txt", "a,2\nbroken\n"), ("2.txt", "b,3\n")):
        (inbox.folder / name).write_text(text)
        main(["line-monitor", inbox.path, str(output), "--mode", mode])
    assert read_output_lines(output, "tag=ECHO") == ["(a,2)", "(b,3)"]
    assert read_output_lines(output, "tag=MATCH") == ["Start: [(a,2)]"]
    assert read_output_lines(output, "tag=MALFORMED") == ["broken"]
    with pytest.raises(Exception, match=r"malformed line \(no_value\): broken"):
        main(
            [
                "line-monitor",
                inbox.path,
                str(output / "strict"),
                "--mode",
                mode,
                "--strict",
            ]
        )


def test_cli_lists_queries_and_runs_them_by_name(spark, data_root, output, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    main(
        [
            "query",
            "watermark_delay_sweep",
            str(data_root / "sf0.001"),
            "--output",
            str(output),
        ]
    )
    assert spark.read.parquet(str(output)).count() == 6


def test_tracking_records_are_exported_from_json(spark, inbox, output):
    (inbox.folder / "log.json").write_text(json.dumps({"seq": 1, "entryid": "aaa"}))
    export_tracking_log(spark, inbox.path, str(output), "json")
    (line,) = read_output_lines(output, ".")
    assert line.startswith("EventLog{time='null', entryid='aaa', event='null', ")


def test_reingestion_appends_only_new_messages(spark, output):
    # Synthetic messages; the second payload is deliberately truncated.
    messages = [(1, "login", 0, '{"timestamp": 5}'), (2, "login", 0, '{"time')]
    for rows in (
        messages * 2,
        messages,
        [*messages, (3, "login", 0, '{"timestamp": 6}')],
    ):
        feed = spark.createDataFrame(rows, FEED_MESSAGE)
        ingest.store_messages(ingest.parse_logins(feed), str(output))
    assert values(spark.read.parquet(f"{output}/events"), "seq", "timestamp_ms") == [
        (1, 5),
        (3, 6),
    ]
    quarantine = spark.read.parquet(f"{output}/quarantine")
    assert values(quarantine, "seq", "payload", "verdict") == [
        (2, '{"time', "not_json")
    ]


def test_transaction_ingest_validates_timestamps_and_deduplicates_messages(
    spark, inbox, output
):
    # Synthetic messages, most with a field of the wrong type.
    valid = {"userId": "é", "amount": 12, "transactionType": None, "systemTimestamp": 7}
    overrides = [
        {},
        {"systemTimestamp": 7.5, "amount": "1"},
        {"amount": "1"},
        {"userId": 1},
    ]
    rows = [
        (n, "transaction", 0, json.dumps(valid | fields))
        for n, fields in enumerate(overrides)
    ]
    rows += [(4, "transaction", 0, "[]"), (5, "login", 0, json.dumps(valid))]
    started_ms = time.time() * 1000
    for delivery in (rows[:2], rows[2:], rows):
        inbox.add(FEED_MESSAGE, delivery)
        feed = stream_records(spark, inbox.path, FEED_MESSAGE)
        ingest.start_transaction_ingest(
            feed, str(output), availableNow=True
        ).awaitTermination()

    stored = ingest.read_stored_messages(spark, str(output))
    ingested = stored.where(
        F.col("ingested_ms").between(started_ms, time.time() * 1000)
    )
    assert values(
        ingested, "seq", "verdict", "user_id", "amount", "system_timestamp"
    ) == [
        (0, "ok", "é", 12.0, 7),
        (1, "bad_time", None, None, None),
        (2, "bad_amount", None, None, None),
        (3, "bad_field", None, None, None),
        (4, "not_json", None, None, None),
    ]


@pytest.mark.parametrize(
    ("merge", "columns", "expected"),
    [
        (merge_attempts, ["first_seq", "n_copies"], [(1, 2), (2, 1), (3, 1), (5, 1)]),
        (
            merge_alerts,
            ["added_in", "third_seq", "withdrawn_in"],
            [(1, 3, 2), (2, 2, None)],
        ),
    ],
)
def test_merges_are_incremental_and_idempotent(spark, output, merge, columns, expected):
    first_delivery = login_rows("F@1 F@2 F@4")
    both_deliveries = first_delivery + login_rows("F@1 S@3", first_seq=4, delivery=2)
    for rows in (first_delivery, both_deliveries, both_deliveries):
        table = merge(spark.createDataFrame(rows, LOGIN), str(output))
    assert values(table, *columns) == expected


def test_merge_does_not_read_or_rewrite_unaffected_day_partitions(spark, output):
    initial_rows = login_rows(
        "F@1741000000 F@1741000001 F@1741000002 F@1741305598 F@1741305599"
    )
    merge_alerts(spark.createDataFrame(initial_rows, LOGIN), str(output))
    # Corrupt the files so that any attempt to read them fails.
    old_files = list(output.glob("*/*=20150/*/*.parquet"))
    for file in old_files:
        file.write_bytes(b"damaged")
    after_midnight = login_rows("F@1741305601", first_seq=6, delivery=2)
    merge_alerts(spark.createDataFrame(after_midnight, LOGIN), str(output))
    assert len(old_files) > 1 and all(
        file.read_bytes() == b"damaged" for file in old_files
    )
    assert values(spark.read.parquet(f"{output}/changes/step=2"), "first_seq") == [(4,)]


@pytest.mark.parametrize(
    "is_few", [True, False], ids=["few_late_logins", "many_late_logins"]
)
def test_history_is_shuffled_only_above_broadcast_threshold(
    spark, output, monkeypatch, is_few
):
    if not is_few:
        monkeypatch.setattr(history, "_BROADCAST_LOGINS", 1)
    filler = spark.range(100, 20_100).selectExpr(
        "id", "string(id)", "'SUCCESS'", "id", "'a'", "1"
    )
    rows = login_rows("F@1 F@2 F@4 u2:F@299 u2:F@302")
    rows += login_rows("S@3 u2:F@301", first_seq=6, delivery=2)
    logins = spark.createDataFrame(rows, LOGIN).union(filler)
    merge_alerts(logins.where("delivery_no = 1"), str(output))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with shuffled(spark) as shuffle_metrics:
            table = merge_alerts(logins, str(output))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert values(table, "second_seq", "added_in", "withdrawn_in") == [
        (2, 1, 2),
        (7, 2, None),
    ]
    assert (shuffle_metrics["rows"] < 1000) == is_few


def test_catalog_reports_invalid_definitions_and_runs_valid_ones(spark, output):
    stages = [("miss", "FAIL", None, None, None)]
    rows = [("misses", "ip", 1, stages), ("draft", "device", 1, stages)]
    definitions = spark.createDataFrame(rows, PATTERN_DEFINITION)
    run_catalog(
        definitions, spark.createDataFrame(login_rows("S@1 F@2"), LOGIN), str(output)
    )
    invalid = spark.read.parquet(f"{output}/invalid")
    assert values(invalid, "pattern_name", "verdict") == [("draft", "bad_key")]
    assert values(
        spark.read.parquet(f"{output}/matches/group=misses"), "first_seq"
    ) == [(2,)]


def test_evidence_is_chunked_by_events_per_record(spark):
    logins = spark.createDataFrame(login_rows("F@5 F@4 F@3 F@2 F@1"), LOGIN)
    records = build_evidence_records(logins, events_per_record=3)
    assert values(records, "part", "events.seq") == [(1, [5, 4, 3]), (2, [2, 1])]


def test_evidence_is_not_chunked_by_default(spark):
    logins = spark.range(100_500).selectExpr(
        "id AS seq",
        "'u' AS user_id",
        "'FAIL' AS status",
        "id AS timestamp_ms",
        "'a' AS ip",
    )
    assert values(build_evidence_records(logins), F.size("events")) == [(100_500,)]
