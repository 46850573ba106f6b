"""Helpers for comparing Spark results against DuckDB."""

import math
from collections import Counter
from pathlib import Path

import duckdb

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir):
    """Open a DuckDB connection and register each Parquet table in `data_dir` as a view."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def to_row_multiset(rows, digits=None):
    """Convert rows to a multiset where NaNs compare equal, rounding floats to `digits` if given."""

    def normalize_value(value):
        if not isinstance(value, float):
            return value
        return (
            "NaN"
            if math.isnan(value)
            else value if digits is None else round(value, digits)
        )

    return Counter(tuple(map(normalize_value, row)) for row in rows)


def assert_equals_sql(df, sql, data_dir, digits=None):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types)), (
            df.dtypes,
            expected_types,
        )
        expected_rows = to_row_multiset(expected.fetchall(), digits)
    actual_rows = to_row_multiset(df.collect(), digits)
    missing = list(expected_rows - actual_rows)
    extra = list(actual_rows - expected_rows)
    assert (
        not missing and not extra
    ), f"{len(missing)} rows missing, such as {missing[:3]}; {len(extra)} extra: {extra[:3]}"
    return sum(actual_rows.values())
