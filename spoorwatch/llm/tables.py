"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spoorwatch.functions.names import quoted
from spoorwatch.operators.joins import SaltedJoin
from spoorwatch.sources.storage import materialize

# Operators nest their input columns in this struct to avoid name collisions with internal columns.
ROW_COLUMN = "row"

BROADCAST_BYTES = 16 << 20

_BATCH_ROWS, _BATCH_BYTES = 1000, 4 << 20


def pack_row(rows: DataFrame, exclude: Iterable[str] = ()) -> Column:
    """Pack all columns except those in `exclude` into the ROW_COLUMN struct."""
    return F.struct(*map(quoted, _exclude_columns(rows.columns, exclude))).alias(
        ROW_COLUMN
    )


def unpack_row(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Select the fields of ROW_COLUMN, then `result_columns`, which replace same-named fields."""
    passthrough_columns = _exclude_columns(
        rows.schema[ROW_COLUMN].dataType.names, result_columns
    )
    return rows.select(
        *[f"{ROW_COLUMN}.{quoted(name)}" for name in passthrough_columns],
        *result_columns,
    )


def join_lookup(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join `rows`, whose join key may be skewed, to a lookup table with one row per key.

    The lookup table is materialized and broadcast if small enough. Otherwise hot keys are salted.
    """
    lookup_df = materialize(lookup_df, "lookup")
    size_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), key, "left")
    return SaltedJoin(rows, [key]).join(lookup_df, "left")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it explicitly prevents AQE coalescing."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def map_rows(
    rows: DataFrame,
    function: Callable[[Iterator[tuple]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Stream each partition through a generator of tuples, in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                yield from zip(*batch[start : start + _BATCH_ROWS].to_pydict().values())

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in function(iter_rows(batches)):
            buffer.append(row)
            buffer_bytes += sum(
                len(value) if isinstance(value, (str, bytes)) else 8 for value in row
            )
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def _exclude_columns(names: Iterable[str], exclude: Iterable[str]) -> list[str]:
    exclude = {name.lower() for name in exclude}
    return [name for name in names if name.lower() not in exclude]
