import json
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spoorwatch.logins.monitor import build_monitor_job
from spoorwatch.sources.readers import (
    SchemaMismatch,
    read_lines,
    read_records,
    stream_records,
)
from spoorwatch.sources.schemas import LOGIN
from spoorwatch.sources.sinks import (
    append_step,
    append_deduplicated,
    read_steps,
    write_table,
)
from spoorwatch.sources.storage import (
    CHECKPOINT_DIR_CONF,
    ProgressCheckpoint,
    materialize,
    new_work_dir,
)
from spoorwatch.sources.upserts import MergeOnReadTable, UpsertTable
from tests.awkward_tables import write_parquet
from tests.events import login_rows, values

JSON_LOGIN = {"seq": 1, "timestamp_ms": 5, "delivery_no": 2}


@pytest.mark.parametrize("read", [read_records, stream_records])
@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        (LOGIN.replace(" ip string,", ""), "ip is missing"),
        (
            LOGIN.replace("timestamp_ms bigint", "timestamp_ms string"),
            "timestamp_ms is string",
        ),
        (LOGIN + ", device string", "device is string"),
    ],
)
def test_mismatched_schemas_are_rejected(spark, tmp_path, read, schema, complaint):
    write_parquet(tmp_path / "logins.parquet", schema, [])
    with pytest.raises(SchemaMismatch, match=complaint):
        read(spark, str(tmp_path), LOGIN)


def test_json_reader_allows_omitted_fields_but_rejects_wrong_types(spark, tmp_path):
    (tmp_path / "good.json").write_text(json.dumps(JSON_LOGIN))
    (tmp_path / "bad.json").write_text(json.dumps({"seq": "first"}))
    valid_df = read_records(spark, str(tmp_path / "good.json"), LOGIN, "json")
    assert valid_df.collect() == [(1, None, None, 5, None, 2)]
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_records(spark, str(tmp_path / "bad.json"), LOGIN, "json").collect()


@pytest.mark.parametrize("column", [1, 3])
def test_missing_columns_are_detected_per_file(spark, tmp_path, column):
    row = [1, None, None, 5, None, 1]
    fields = LOGIN.split(", ")
    write_parquet(tmp_path / "good.parquet", LOGIN, [row])
    assert read_records(spark, str(tmp_path), LOGIN).collect() == [tuple(row)]
    del row[column]
    name = fields.pop(column).split()[0]
    write_parquet(tmp_path / "lacking.parquet", ", ".join(fields), [row])
    with pytest.raises(SchemaMismatch, match=f"lacking.parquet: {name} is missing"):
        read_records(spark, str(tmp_path), LOGIN)


def test_json_reader_requires_numeric_fields(spark, tmp_path):
    (tmp_path / "bare.json").write_text(json.dumps({"seq": 1}))
    with pytest.raises(SchemaMismatch, match="timestamp_ms is missing"):
        read_records(spark, str(tmp_path), LOGIN, "json")


@pytest.mark.parametrize(
    ("file_format", "complaint"),
    [("parquet", "status is missing"), ("json", "state is not")],
)
def test_renamed_column_fails_running_monitor(spark, tmp_path, file_format, complaint):
    def ingest_file(column):
        if file_format == "json":
            (tmp_path / "incoming").write_text(
                json.dumps(JSON_LOGIN | {column: "FAIL"}) + "\n\n"
            )
        else:
            write_parquet(
                tmp_path / "incoming",
                LOGIN.replace("status", column),
                login_rows("F@1"),
            )
        (tmp_path / "incoming").rename(input_dir / column)
        query.processAllAvailable()

    (input_dir := tmp_path / "inbox").mkdir()
    query = build_monitor_job(
        spark, str(input_dir), str(tmp_path / "output"), file_format
    ).start()
    try:
        ingest_file("status")
        with pytest.raises(StreamingQueryException, match=f"inbox/state: {complaint}"):
            ingest_file("state")
    finally:
        query.stop()


def test_empty_steps_create_no_partition_after_first_write(spark, tmp_path):
    for step, n_rows in enumerate([0, 0, 2, 0]):
        assert (
            append_step(spark.range(n_rows), f"{tmp_path}/table", step).count()
            == n_rows
        )
    assert sorted(path.name for path in tmp_path.glob("table/step=*")) == [
        "step=0",
        "step=2",
    ]
    assert values(read_steps(spark, f"{tmp_path}/table"), "*") == [(0,), (1,)]


def test_deduplication_reads_only_affected_range_partitions(spark, tmp_path):
    def append(*seqs):
        append_deduplicated(
            spark.createDataFrame([(n,) for n in seqs], "seq long"),
            str(tmp_path),
            "seq",
        )

    append(1, 5 << 20, 9 << 20)
    # Corrupt the file so that any attempt to read it fails.
    (unaffected_file,) = tmp_path.glob("range=5/*.parquet")
    unaffected_file.write_bytes(b"damaged")
    append(1, 9 << 20, (9 << 20) + 1)
    stored = spark.read.schema("seq long").parquet(str(tmp_path)).where("range != 5")
    assert values(stored, "seq") == [(1,), (9 << 20,), ((9 << 20) + 1,)]


def test_merge_on_read_table_writes_base_files_only_on_compaction(spark, tmp_path):
    def merge(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    base_files = []
    for version in (0, 1, 1, 2, 2, 3, 0):
        table = MergeOnReadTable(
            spark, str(tmp_path), "key long, n long", F.col("key") % 2, merge, 3
        )
        table.upsert(version, spark.range(2).selectExpr("id AS key", "1L AS n"))
        base_files.append(set(tmp_path.glob("base/**/*.parquet")))
    assert values(table.read(), "*") == [(0, 4), (1, 4)]
    assert base_files[3] and base_files == [set()] * 3 + base_files[3:4] * 4


def test_read_lines_splits_only_on_delimiter(spark, tmp_path):
    (tmp_path / "feed.txt").write_bytes(b"a,1\r\nb,2|c,3")
    assert values(read_lines(spark, str(tmp_path)), "line") == [
        ("a,1\r",),
        ("b,2|c,3",),
    ]
    assert values(read_lines(spark, str(tmp_path), "|"), "line") == [
        ("a,1\r\nb,2",),
        ("c,3",),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "numbers").inputFiles()
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert shared_dir.removeprefix("file:") in file


def test_new_work_dir_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        new_work_dir(session, "numbers")


def test_torn_write_falls_back_to_previous_checkpoint(spark, tmp_path):
    checkpoint = ProgressCheckpoint(spark, str(tmp_path))
    assert checkpoint.load() is None
    for step in range(3):
        checkpoint.save({"step": step})
    assert ProgressCheckpoint(spark, str(tmp_path)).load() == {"step": 2}
    (tmp_path / "1.json").write_bytes(b"")
    assert ProgressCheckpoint(spark, str(tmp_path)).load() == {"step": 1}


class TestUpsertTable:
    @pytest.fixture
    def open_table(self, spark, tmp_path):
        return lambda: UpsertTable(
            spark, str(tmp_path), "key long, n long", F.col("key") % 2
        )

    @staticmethod
    def add(spark, table, version, *keys):
        changes = spark.createDataFrame([(key, 1) for key in keys], "key long, n long")
        table.upsert(
            version, changes, lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
        )

    def test_upsert_is_idempotent_per_version(self, spark, open_table):
        for version, keys in [
            (1, (1, 2)),
            (1, (1, 2)),
            (2, ()),
            (3, (2, 4)),
            (4, (2,)),
            (3, (2,)),
        ]:
            self.add(spark, open_table(), version, *keys)
        assert values(open_table().read(), "*") == [(1, 1), (2, 3), (4, 1)]

    def test_unaffected_partitions_are_not_rewritten(self, spark, open_table):
        table = open_table()
        self.add(spark, table, 1, 1, 2)
        odd_files = table.read([1]).inputFiles()
        self.add(spark, table, 2, 2)
        assert table.read([1]).inputFiles() == odd_files

    def test_crash_before_commit_leaves_table_unchanged(
        self, spark, open_table, monkeypatch
    ):
        self.add(spark, open_table(), 1, 2)
        with monkeypatch.context() as patch:
            patch.setattr(ProgressCheckpoint, "save", lambda *_: None)
            self.add(spark, open_table(), 2, 2)
        assert values(open_table().read(), "*") == [(2, 1)]
        self.add(spark, open_table(), 2, 2)
        assert values(open_table().read(), "*") == [(2, 2)]


def test_write_table_partitions_output_without_sorting(spark, tmp_path):
    df = spark.range(6).selectExpr("id", "if(id % 2 = 0, 'even', 'odd') AS kind")
    original_conf = spark.conf.getAll
    table = write_table(df, str(tmp_path / "table"), separate_by="kind")
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert values(table, "id", "kind") == values(df, "id", "kind")
    assert values(spark.read.parquet(f"{tmp_path}/table/group=odd"), "id") == [
        (1,),
        (3,),
        (5,),
    ]
    assert spark.conf.getAll == original_conf
