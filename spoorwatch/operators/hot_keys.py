"""Split the ordered rows of hot keys into segments that can be processed in parallel.

Split points are chosen from a sample by row count rather than by time, so they also work for a key
whose rows arrive in one burst or share a timestamp. Downstream results do not depend on the split
points; the sample only affects load balancing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import ContextVar
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from spoorwatch.functions.names import join_identifiers, quoted
from spoorwatch.sources.storage import cached, materialize

# Session config: row count above which a key is split. By default a key is split when it exceeds
# both the average shuffle partition size and MIN_HOT_KEY_ROWS.
HOT_KEY_ROWS_CONF = "spoorwatch.hotKeyRows"
MIN_HOT_KEY_ROWS = 65_536
# Session config: target number of rows sorted per task. Larger inputs get more tasks.
ROWS_PER_TASK_CONF = "spoorwatch.taskRows"
DEFAULT_ROWS_PER_TASK = 500_000

SEGMENT_COL = "_segment"
IS_HOT_COL = "_is_hot"

_SAMPLES_PER_HOT_KEY = 64
_SEGMENTS_PER_HOT_KEY = 4
# Caps the collected sample, which in turn limits the split points and all per-segment state.
_MAX_SAMPLES = 400_000

_input_rows: ContextVar[float] = ContextVar("input_rows", default=float("inf"))


class PartitionPlan(NamedTuple):
    """Split points (see `find_split_points`) and the task count, or None for Spark's default."""

    cuts: dict[int, list[tuple]]
    n_tasks: int | None


@contextmanager
def known_input_size(rows: int) -> Iterator[None]:
    """Declare that operator input in this context is cached or materialized, with `rows` rows.

    Operators then skip materializing it again, and skip sampling if it is too small for a hot key.
    """
    token = _input_rows.set(rows)
    try:
        yield
    finally:
        _input_rows.reset(token)


def cache_if_sampled(rows: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache an expensive operator input if sampling and splitting would recompute it."""
    return nullcontext(rows) if _input_rows.get() <= MIN_HOT_KEY_ROWS else cached(rows)


def key_hash(keys: Sequence[str]) -> str:
    """Return the SQL hash expression that identifies a key in `find_split_points`."""
    return f"xxhash64({join_identifiers(keys) or 0})"


def find_split_points(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> dict[int, list[tuple]]:
    """Map each hot key's hash to the `order` values at which a new segment begins."""
    return plan_partitions(rows, keys, order).cuts


def plan_partitions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> PartitionPlan:
    """Plan partitioning from a sample so that rows per task stay bounded as the input grows."""
    conf = rows.sparkSession.conf
    configured_threshold = conf.get(HOT_KEY_ROWS_CONF, None)
    row_threshold = int(configured_threshold or MIN_HOT_KEY_ROWS)
    if _input_rows.get() <= row_threshold:
        return PartitionPlan({}, None)
    keys_df = rows.selectExpr(key_hash(keys), *map(quoted, order))
    sample, n_rows = _collect_bounded_sample(
        keys_df, min(1.0, _SAMPLES_PER_HOT_KEY / row_threshold)
    )

    # Spark never adds shuffle partitions, and coalesces them based on their compressed size.
    min_tasks = math.ceil(
        n_rows / int(conf.get(ROWS_PER_TASK_CONF, None) or DEFAULT_ROWS_PER_TASK)
    )
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    is_large = min_tasks > min(
        n_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    n_partitions = max(n_partitions, min_tasks)

    # Without keys the whole table is a single group, which is split regardless of size.
    sample_threshold = min(row_threshold, _SAMPLES_PER_HOT_KEY) if keys else 1
    if not configured_threshold:
        sample_threshold = max(sample_threshold, len(sample) / n_partitions)
    stride = max(1, int(sample_threshold / _SEGMENTS_PER_HOT_KEY))

    samples_by_key = defaultdict(list)
    for hash_value, *sort_key in sample:
        if None not in sort_key:
            samples_by_key[hash_value].append(tuple(sort_key))
    split_points = {
        hash_value: sorted(key_samples)[stride::stride]
        for hash_value, key_samples in samples_by_key.items()
        if len(key_samples) > sample_threshold
    }
    return PartitionPlan(split_points, n_partitions if is_large else None)


def repartition_by(
    rows: DataFrame, columns: Sequence[str], n_tasks: int | None
) -> DataFrame:
    """Hash-partition by `columns` into `n_tasks` partitions, or Spark's default number if None."""
    if not columns:
        return rows.repartition(1)
    return (
        rows.repartition(n_tasks, *columns) if n_tasks else rows.repartition(*columns)
    )


def with_segments(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    split_points: dict[int, list[tuple]],
) -> DataFrame:
    """Add IS_HOT_COL and SEGMENT_COL, the number of the key's split points at or before the row.

    Merging segments takes extra passes over the hot keys' rows. Those rows are materialized here
    so that the input is scanned for them only once, however many operations follow.
    """
    is_hot = f"{key_hash(keys)} IN ({', '.join(map(str, split_points))})"
    hot_df = _assign_segments(rows.where(is_hot), keys, order, split_points)
    if _input_rows.get() == float("inf"):
        hot_df = materialize(hot_df, "hot-keys")
    non_hot_df = rows.where(f"NOT {is_hot}").selectExpr(
        "*", f"false AS {IS_HOT_COL}", f"0 AS {SEGMENT_COL}"
    )
    return non_hot_df.unionByName(hot_df.withColumn(IS_HOT_COL, F.lit(True)))


def _assign_segments(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    split_points: dict[int, list[tuple]],
) -> DataFrame:
    sort_key_type = StructType(
        [StructField(name, rows.schema[name].dataType) for name in order]
    )
    split_structs = [
        [dict(zip(order, point)) for point in points]
        for points in split_points.values()
    ]
    splits_df = rows.sparkSession.createDataFrame(
        pa.table({"_key_hash": list(split_points), "_cuts": split_structs}),
        StructType()
        .add("_key_hash", LongType())
        .add("_cuts", ArrayType(sort_key_type)),
    ).withColumn("_cuts", F.sort_array("_cuts"))

    rows = rows.join(
        F.broadcast(splits_df), F.expr(f"{key_hash(keys)} = _key_hash"), "left"
    )
    sort_key_sql = f"struct({join_identifiers(order)}) AS _place"
    rows = rows.selectExpr("*", sort_key_sql, f"0 AS {SEGMENT_COL}")
    # Unroll the binary search into one projection per step to stay in whole-stage codegen.
    for bit in reversed(range(max(map(len, split_points.values())).bit_length())):
        is_past_split = f"get(_cuts, {SEGMENT_COL} + {2**bit - 1}) <= _place"
        rows = rows.withColumn(
            SEGMENT_COL, F.expr(f"{SEGMENT_COL} + if({is_past_split}, {2**bit}, 0)")
        )
    return rows.drop("_key_hash", "_cuts", "_place")


def _collect_bounded_sample(
    rows: DataFrame, fraction: float
) -> tuple[list[Row], float]:
    """Return a uniform sample and an estimate of the total row count.

    Samples at `fraction`, or at a lower fraction if the result would be too large.
    """
    sample = rows.sample(fraction, seed=1)
    # Small inputs need only this job; on large inputs it stops after a few partitions.
    probe_limit = _MAX_SAMPLES // 10
    probe_rows = sample.take(probe_limit)
    if len(probe_rows) < probe_limit:
        return probe_rows, len(probe_rows) / fraction
    sample.persist()
    try:
        size = sample.count()
        return (
            sample.sample(min(_MAX_SAMPLES / size, 1.0), seed=2).collect(),
            size / fraction,
        )
    finally:
        sample.unpersist()
