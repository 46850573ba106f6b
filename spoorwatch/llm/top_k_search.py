"""Exact top-k search by integer inner product, over blocks of a bit-sliced index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spoorwatch.llm.bit_slices import BitSlicedBlock, pack_bitmaps
from spoorwatch.llm.tables import get_shuffle_partitions
from spoorwatch.sources.storage import materialize

_BLOCK_SCHEMA = "vec_ids array<long>, least array<long>, n_bits long, slices binary"
_HIT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "variant", "vec_id", "score")]
)
# A tile pairs one hash bucket of index blocks (`lane`) with one group of queries.
_TILE_KEYS = ("lane", "group")
# Tiles are hash-partitioned, which only balances the load if each task gets several.
_TILES_PER_TASK = 4

# Number of query-row pairs scored per batch, small enough to fit in the CPU cache.
_PAIRS_PER_BATCH = 1 << 15


class VectorIndex(NamedTuple):
    """A materialized table with one row per block of vectors, and their quantisation scale."""

    blocks: DataFrame
    scale: float


def build_index(
    vectors: DataFrame, scale: float = 256, block_rows: int = 10_000
) -> VectorIndex:
    """Index every `embedding` by `vec_id`, quantised to the integers `floor(scale * x)`.

    A row is skipped if its ID or vector is null, if a component is null or not finite, or if the
    vector is large enough that a score could overflow 64 bits. Shorter vectors, including empty
    ones, are zero-padded. Duplicate rows are each indexed. Other columns are ignored.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                rows = batch[start : start + block_rows].sort_by("vec_id")
                min_values, slices = BitSlicedBlock.of(_to_matrix(rows["vector"]))
                block = [
                    rows["vec_id"].to_numpy(),
                    min_values,
                    len(slices),
                    slices.tobytes(),
                ]
                names = ["vec_ids", "least", "n_bits", "slices"]
                yield pa.record_batch([[value] for value in block], names)

    blocks_df = _quantise_vectors(vectors, scale).mapInArrow(
        encode_blocks, _BLOCK_SCHEMA
    )
    return VectorIndex(materialize(blocks_df, "bit-slices"), scale)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    block_queries: int = 4096,
    fan_out: int = 64,
) -> DataFrame:
    """Return the top `k` hits per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Every query block is scored against every index block in a task that emits only its top `k` rows
    per query. Ties are broken by ascending `vec_id`, and rows with the query's own ID are excluded.
    Queries use the same format as `build_index`. Identical queries are deduplicated, and different
    vectors with the same ID are ranked separately. The result is empty if either input is empty.

    Neither side is broadcast. Blocks are replicated through shuffles, each of which copies a block
    at most `fan_out` times, so no single task has to replicate a few queries across a large index.
    """
    if fan_out < 2:
        raise ValueError(f"fan_out must be at least 2, not {fan_out}")
    unique_queries = materialize(
        _quantise_vectors(queries, index.scale).distinct(), "queries"
    )
    n_queries = unique_queries.count()
    n_lanes = max(1, index.blocks.count())
    groups_for_balance = math.ceil(
        _TILES_PER_TASK * get_shuffle_partitions(unique_queries) / n_lanes
    )
    n_groups = max(
        1, math.ceil(n_queries / block_queries), min(n_queries, groups_for_balance)
    )
    query_struct = F.struct("vec_id", F.xxhash64("vector").alias("variant"), "vector")
    group_key = F.expr(f"pmod(xxhash64(vec_id, vector), {n_groups}) AS group")
    groups_df = unique_queries.groupBy(group_key).agg(
        F.collect_list(query_struct).alias("queries")
    )
    blocks_df = index.blocks.selectExpr(
        "*", f"pmod(xxhash64(vec_ids, slices), {n_lanes}) AS lane"
    )

    def search_tile(blocks: pa.Table, groups: pa.Table) -> pa.Table:
        if len(blocks) == 0 or len(groups) == 0:
            return _HIT_SCHEMA.empty_table()
        tile_queries = groups["queries"][0].values
        hit_batches = [
            _search_block_top_k(block, tile_queries, k)
            for block in blocks.to_struct_array()
        ]
        return pa.Table.from_batches(hit_batches)

    hits = (
        _replicate_rows(blocks_df, "group", n_groups, fan_out)
        .groupBy(*_TILE_KEYS)
        .cogroup(
            _replicate_rows(groups_df, "lane", n_lanes, fan_out).groupBy(*_TILE_KEYS)
        )
        .applyInArrow(search_tile, from_arrow_schema(_HIT_SCHEMA))
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        F.desc("score"), "vec_id"
    )
    top_hits = hits.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _quantise_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    scaled = F.transform("embedding", lambda x: x.cast("double") * float(scale))
    # The larger squared norm bounds an inner product. Null, NaN and infinity all fail the filter.
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    valid_df = vectors.where(F.isnotnull("vec_id") & (squared_norm < 2.0**63))
    vector = F.transform(scaled, lambda x: F.floor(x)).alias("vector")
    return valid_df.select(F.col("vec_id").cast("long"), vector)


def _replicate_rows(
    df: DataFrame, column: str, n_replicas: int, fan_out: int
) -> DataFrame:
    """Copy each row `n_replicas` times, numbered from 0 in `column`, and repartition by tile."""
    if n_replicas > fan_out:
        df = _replicate_rows(df, column, math.ceil(n_replicas / fan_out), fan_out)
    start = f"{column} * {fan_out}" if n_replicas > fan_out else "0L"
    replica_ids = F.expr(
        f"explode(sequence({start}, least({start} + {fan_out}, {n_replicas}) - 1))"
    )
    return df.withColumn(column, replica_ids).repartition(
        get_shuffle_partitions(df), *_TILE_KEYS
    )


def _search_block_top_k(
    block_row: pa.StructScalar, queries: pa.StructArray, k: int
) -> pa.RecordBatch:
    vec_ids = block_row["vec_ids"].values.to_numpy()
    min_values = block_row["least"].values.to_numpy()
    slices = np.frombuffer(block_row["slices"].as_py(), "<u8")
    block = BitSlicedBlock(
        min_values, slices.reshape(block_row["n_bits"].as_py(), len(min_values), -1)
    )
    query_ids, variants, vectors = queries.flatten()
    weights = _to_matrix(vectors, len(min_values))[:, : len(min_values)]
    excluded_ids = query_ids.to_numpy()

    hit_batches = []
    batch_size = max(1, _PAIRS_PER_BATCH // max(len(vec_ids), 64))
    for start in range(0, len(weights), batch_size):
        candidate_mask = pack_bitmaps(
            vec_ids != excluded_ids[start : start + batch_size, None]
        )
        hits = block.top(weights[start : start + batch_size], candidate_mask, k)
        hit_batches.append(hits._replace(queries=hits.queries + start))
    query_indices, row_indices, scores = map(np.concatenate, zip(*hit_batches))
    columns = [
        query_ids.take(query_indices),
        variants.take(query_indices),
        vec_ids[row_indices],
        scores,
    ]
    return pa.record_batch(columns, _HIT_SCHEMA)


def _to_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
