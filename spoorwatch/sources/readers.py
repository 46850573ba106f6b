"""Batch and streaming file readers for records and text lines."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from spoorwatch.functions.conditions import any_of
from spoorwatch.functions.names import quoted
from spoorwatch.sources.schemas import TABLE_SCHEMAS

RECORD_FORMATS = ("parquet", "json")

_EMPTY_INPUT_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

# Default value for a string column that is missing from a Parquet file. It sorts after any real
# string, so a filter on it skips every valid file using the file's footer statistics.
_MISSING_COLUMN_SENTINEL = "\U0010ffff\U0010ffff absent column"


class SchemaMismatch(ValueError):
    """Raised when the input's columns or types differ from the declared schema."""


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load `<name>.parquet` from a data directory, using its declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_records(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read records from Parquet or JSON Lines files, rejecting files that do not match the schema.

    By default Spark fills a missing or renamed column with nulls, so a monitor would silently stop
    alerting instead of failing. Each file is therefore validated individually on the executors.
    Only string columns may be null or omitted from a JSON record.
    """
    _validate_files(spark, path, schema, file_format)
    return spark.read.load(path, file_format, schema, mode="FAILFAST")


def stream_records(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream records from files as they arrive in a directory.

    Existing files are validated immediately, as in `read_records`. A later file with a missing or
    renamed column or an incompatible type fails its micro-batch.
    """
    try:
        _validate_files(spark, path, schema, file_format)
    except AnalysisException as error:
        if error.getCondition() not in _EMPTY_INPUT_ERRORS:
            raise
    missing_checks = _build_missing_column_checks(schema)
    if file_format == "parquet":
        df = spark.readStream.load(
            path, file_format, _with_missing_column_defaults(schema), **options
        )
    else:
        lines_df = stream_lines(spark, path, **options).where(
            F.col("line").rlike(r"\S")
        )
        record = F.from_json("line", schema, {"mode": "FAILFAST"})
        unknown_keys = F.array_except(
            F.json_object_keys("line"), F.lit(list(missing_checks))
        ).alias("_unknown")
        df = lines_df.select(F.inline(F.array(record)), unknown_keys, "_metadata")
    errors = [
        F.when(is_missing, f"{name} is missing")
        for name, is_missing in missing_checks.items()
    ]
    if file_format == "json":
        errors.append(F.concat(F.get("_unknown", 0), F.lit(" is not expected")))
    error_message = F.concat("_metadata.file_path", F.lit(": "), F.coalesce(*errors))
    is_valid = F.when(error_message.isNull(), True).otherwise(
        F.raise_error(error_message)
    )
    return df.where(is_valid).select(*map(quoted, missing_checks))


def read_lines(spark: SparkSession, path: str, delimiter: str = "\n") -> DataFrame:
    """Read one row per `line`, splitting only on the delimiter and preserving carriage returns."""
    return spark.read.text(path, lineSep=delimiter).withColumnRenamed("value", "line")


def stream_lines(
    spark: SparkSession, path: str, delimiter: str = "\n", **options: str
) -> DataFrame:
    """Stream lines from text files as they arrive in a directory."""
    lines_df = spark.readStream.options(**options).text(path, lineSep=delimiter)
    return lines_df.withColumnRenamed("value", "line")


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
    )


def _validate_files(
    spark: SparkSession, path: str, schema: str, file_format: str
) -> None:
    _validate_merged_schema(spark, path, schema, file_format)
    read_schema = (
        _with_missing_column_defaults(schema) if file_format == "parquet" else schema
    )
    missing_checks = _build_missing_column_checks(schema)
    missing_col = F.coalesce(
        *[F.when(is_missing, name) for name, is_missing in missing_checks.items()]
    )
    df = spark.read.load(path, file_format, read_schema, mode="FAILFAST")
    # Sort so that `take` scans all files in one job instead of in progressively larger ones.
    invalid_df = (
        df.where(any_of(missing_checks.values()))
        .select("_metadata.file_path", missing_col)
        .orderBy(1)
    )
    for file_path, name in invalid_df.take(1):
        raise SchemaMismatch(f"{file_path}: {name} is missing")


def _with_missing_column_defaults(schema: str) -> StructType:
    read_schema = StructType()
    for field in StructType.fromDDL(schema):
        metadata = (
            {"EXISTS_DEFAULT": f"'{_MISSING_COLUMN_SENTINEL}'"}
            if field.dataType == StringType()
            else None
        )
        read_schema.add(field.name, field.dataType, metadata=metadata)
    return read_schema


def _build_missing_column_checks(schema: str) -> dict[str, Column]:
    """Map each column name to a predicate that is true when a row is missing that column."""
    checks = {}
    for field in StructType.fromDDL(schema):
        value = F.col(quoted(field.name))
        checks[field.name] = (
            value == _MISSING_COLUMN_SENTINEL
            if field.dataType == StringType()
            else value.isNull()
        )
    return checks


def _validate_merged_schema(
    spark: SparkSession, path: str, schema: str, file_format: str
) -> None:
    if file_format not in RECORD_FORMATS:
        raise ValueError(f"records are read from {RECORD_FORMATS}, not {file_format!r}")
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    actual = dict(spark.read.load(path, file_format, mergeSchema=True).dtypes)
    if file_format == "json":
        # JSON writers omit null fields, and type mismatches fail when the rows are read.
        mismatched_cols = actual.keys() - expected.keys()
    else:
        mismatched_cols = {name for name, _ in actual.items() ^ expected.items()}
    if mismatched_cols:
        details = [
            f"{name} is {actual.get(name, 'missing')}, expected {expected.get(name, 'none')}"
            for name in sorted(mismatched_cols)
        ]
        raise SchemaMismatch(f"{path}: {'; '.join(details)}")
