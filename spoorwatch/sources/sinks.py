"""Idempotent sinks: retrying a batch run or a streaming step never duplicates rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from spoorwatch.functions.conditions import any_of
from spoorwatch.functions.times import floor_div
from spoorwatch.sources.readers import empty_table, read_lines
from spoorwatch.sources.storage import Folder

# `append_deduplicated` partitions by ID range, cycling through a fixed number of partitions.
_RANGE_WIDTH, _RANGE_FOLDERS = 1 << 20, 256

# A task that writes to several partitions buffers one Parquet row group for each open file.
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES, _ROW_GROUP_BYTES = 64, 8 << 20

_BYTE_ORDER_MARK = "\ufeff"


def run_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run independent writes concurrently, waiting for all of them before returning or raising."""
    first_write, *other_writes = writes
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write))
            for write in other_writes
        ]
        first_write()
    for future in futures:
        future.result()


@contextmanager
def unsorted_writer(df: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a writer whose tasks write each row directly to its partition's open file.

    By default a task first sorts its output by partition, which buffers all of it. With concurrent
    file writers, it sorts only the rows that remain once it reaches the open file limit. A limit
    already set on the session is respected.
    """
    conf = df.sparkSession.conf
    is_unset = conf.get(_MAX_FILE_WRITERS_CONF, None) is None
    if is_unset:
        conf.set(_MAX_FILE_WRITERS_CONF, _OPEN_FILES)
    try:
        yield df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    finally:
        if is_unset:
            conf.unset(_MAX_FILE_WRITERS_CONF)


def write_table(df: DataFrame, path: str, separate_by: str | None = None) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back.

    With `separate_by`, the table is partitioned by that string column as `group=<value>`. Values
    that are not safe directory names are hashed in the path; the column itself is unchanged.
    """
    if separate_by is None:
        df.write.parquet(path, mode="overwrite")
    else:
        value = F.col(separate_by)
        partition_value = F.when(
            value.rlike(r"\A[a-z][a-z0-9_]{0,63}\z"), value
        ).otherwise(F.sha1(value))
        with unsorted_writer(df.withColumn("group", partition_value)) as writer:
            writer = writer.option("partitionOverwriteMode", "static")
            writer.parquet(path, mode="overwrite", partitionBy="group")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def append_step(df: DataFrame, path: str, step: int) -> DataFrame:
    """Append one step's rows to a table, overwriting any earlier attempt at that step.

    An empty step creates no partition, except for the first, whose empty file stores the schema.
    """
    spark = df.sparkSession
    folder = Folder(spark, path)
    step_partition = f"step={step}"
    if step == 0 or not folder.exists():
        return write_table(df, f"{path}/{step_partition}")
    append_partitioned_step(df, path, step)
    if not folder.exists(step_partition):
        return empty_table(spark, df.schema)
    return spark.read.schema(df.schema).parquet(f"{path}/{step_partition}")


def append_partitioned_step(
    df: DataFrame,
    path: str,
    step: int,
    *partition_cols: str,
    file_format: str = "parquet",
) -> None:
    """Append a step like `append_step`, partitioning by `partition_cols` and then by step."""
    writer = df.withColumn("step", F.lit(step)).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.save(
        path, file_format, mode="overwrite", partitionBy=[*partition_cols, "step"]
    )


def read_steps(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows that `append_step` has written to a table."""
    return spark.read.parquet(path).drop("step")


def append_deduplicated(df: DataFrame, path: str, id_col: str) -> None:
    """Deduplicate rows by `id_col` and append those that are not already in the table.

    Rows with the same ID must be identical. IDs are integers that increase over time, so the table
    is partitioned by ID `range`, and only the ranges present in the input are scanned.
    """
    spark = df.sparkSession
    folder = Folder(df.sparkSession, path)
    range_bucket = F.pmod(floor_div(F.col(id_col), _RANGE_WIDTH), _RANGE_FOLDERS).alias(
        "range"
    )
    # Avoid `distinct`, which would normalize -0.0 to 0.0.
    new_df = df.dropDuplicates([id_col])
    if not folder.exists("range=0/_SUCCESS"):
        # Write an empty file so that readers can infer the schema while the table has no rows.
        empty_table(spark, df.schema).write.parquet(f"{path}/range=0", mode="append")
    range_stats = df.groupBy(range_bucket).agg(F.min(id_col), F.max(id_col)).collect()
    if existing_ranges := [
        stats for stats in range_stats if folder.exists(f"range={stats.range}")
    ]:
        partition_paths = [f"{path}/range={stats.range}" for stats in existing_ranges]
        in_id_bounds = any_of(
            F.col(id_col).between(low, high) for _, low, high in existing_ranges
        )
        existing_df = (
            spark.read.schema(df.schema).parquet(*partition_paths).where(in_id_bounds)
        )
        new_df = new_df.join(existing_df, id_col, "left_anti")
    new_df.select(*df.columns, range_bucket).write.parquet(
        path, mode="append", partitionBy="range"
    )


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as text files that round-trip through `read_lines`.

    Readers strip a byte-order mark (BOM) at the start of a file, so an extra one is prepended when
    the first line starts with a BOM.
    """
    # The low 33 bits of the ID are the row index within the partition.
    is_first = F.monotonically_increasing_id() % 2**33 == 0
    needs_bom = F.col("is_first") & F.col("line").startswith(_BYTE_ORDER_MARK)
    escaped_line = F.concat_ws("", F.when(needs_bom, _BYTE_ORDER_MARK), "line")
    lines_df = (
        lines_df.toDF("line").withColumn("is_first", is_first).select(escaped_line)
    )
    lines_df.write.option("maxRecordsPerFile", 0).text(path)


def write_tagged_text(lines_df: DataFrame, path: str, step: int | None = None) -> None:
    """Write `line` as text partitioned by `tag`, overwriting all output or only the given step."""
    lines_df = lines_df.select("tag", "line")
    if step is None:
        writer = lines_df.write.partitionBy("tag").option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").text(path)
    else:
        append_partitioned_step(lines_df, path, step, "tag", file_format="text")


def read_tagged_text(spark: SparkSession, path: str) -> DataFrame:
    """Read `tag` and `line` from text files partitioned by tag."""
    lines_df = read_lines(spark, path)
    if "tag" not in lines_df.columns:
        return empty_table(spark, "tag string, line string")
    return lines_df.select("tag", "line")


def write_monitor_output(
    find_alerts: Callable[[], DataFrame],
    audit_df: DataFrame,
    output_dir: str,
    step: int | None = None,
) -> None:
    """Write a monitor's lines as text under `text`, and as a table under `records`.

    The text is for people and log shippers. The table keeps the other columns, which identify the
    events each line refers to. Alert and audit lines have the same columns and different tags.

    Alerts and the audit log are written concurrently: the audit write starts while the rules are
    still being planned, and streaming alerts are not blocked by the much larger log.
    """

    def write_output(kind: str, lines_df: DataFrame) -> None:
        records_path = f"{output_dir}/records/kind={kind}"
        if step is None:
            write_table(lines_df, records_path)
        else:
            write_tagged_text(
                append_step(lines_df, records_path, step), f"{output_dir}/text", step
            )

    spark = audit_df.sparkSession
    run_concurrently(
        spark,
        lambda: write_output("alert", find_alerts()),
        lambda: write_output("audit", audit_df),
    )
    if step is None:
        write_tagged_text(read_monitor_output(spark, output_dir), f"{output_dir}/text")


def read_monitor_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table written by `write_monitor_output`."""
    return read_steps(spark, f"{output_dir}/records").drop("kind")
