"""Partition a corpus into small groups that can be searched independently for duplicate windows.

A global text index would require shuffling every suffix with its context. Instead, each window of
symbols (bytes or words) gets an *anchor*: the minimum hash of its shorter substrings, as in
winnowing (Schleimer et al., 2003). Equal windows have equal anchors, so no duplicate is missed when

1. windows whose anchor occurs in only one document are not shuffled, and
2. all other windows are shuffled by their anchor's partition key (`home`) and indexed per group.

The partition key is derived from the anchor's first occurrence. The anchors of a copied passage
therefore share a key, and the passage is shuffled as a unit rather than window by window. Hashes
are only used for partitioning; duplicates are confirmed by comparing the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spoorwatch.llm import arrays
from spoorwatch.llm.arrays import StringArray
from spoorwatch.llm.shards import (
    FAN_OUT,
    SHARD_BYTES,
    ShardedDataset,
    KeyCounts,
    unpack_count_responses,
    hashes_to_count_keys,
    estimate_shard_count,
)
from spoorwatch.llm.tables import ROW_COLUMN, pack_row, unpack_row
from spoorwatch.llm.words import WordSequences

Ranges = tuple[np.ndarray, np.ndarray]

# A chunk with null text marks a range that is already known to be a duplicate.
_PASSAGE_SCHEMA = "home long, is_hot boolean, shard long, start long, length long, doc_id long, text binary"
_EDIT_SCHEMA = "n_removed long, spans array<struct<start:long,end:long>>, kept binary"

# Sentinel values that the global anchor count returns instead of a partition key.
_UNSHARED, _HOT = 0, 1
_ANCHORS_PER_BUCKET = 64
_SHARDS_PER_COLLECTION = 3
# Windows hashed per batch; small enough to fit in the CPU cache.
_HASH_STEP = 1 << 15


class ByteSequences(NamedTuple):
    """Texts represented as sequences of byte symbols, with the same interface as `WordSequences`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: StringArray) -> ByteSequences:
        return cls(*texts)

    def values(self) -> np.ndarray:
        return self.data

    def byte_ranges(self, starts: np.ndarray, ends: np.ndarray) -> Ranges:
        return starts, ends


class PartitionConfig(NamedTuple):
    """Partitioning and skew settings. These do not affect results.

    An anchor in more than `busy_documents` documents gets its own partition key. Above
    `hot_documents` it is treated as a hot key and its windows are partitioned individually. This
    bounds the amount of data per partition key.
    """

    shard_bytes: int = SHARD_BYTES
    busy_documents: int = 1 << 11
    hot_documents: int = 1 << 17
    fan_out: int = FAN_OUT


@dataclass(frozen=True)
class PassageDeduplicator:
    """Removes windows of symbols that also occur in a document with a smaller id.

    Attributes:
        alphabet: `ByteSequences` or `WordSequences`.
        window: the window length, in symbols.
        find: the duplicate search function. Takes a group of chunks and each chunk's document id,
            and returns the ranges to remove as symbol offsets into the concatenated chunks.
        anchors_per_piece: the average number of anchors per chunk when splitting a passage.
        whole_characters: whether to keep UTF-8 characters that are only partly covered.
    """

    alphabet: type[ByteSequences] | type[WordSequences]
    window: int
    find: Callable[[StringArray, np.ndarray], Ranges]
    anchors_per_piece: int
    layout: PartitionConfig
    whole_characters: bool = False

    def apply(self, docs: DataFrame, length_column: str) -> DataFrame:
        """Deduplicate `text`, replacing it with its length, `n_removed`, `spans` and `kept`."""
        if self.window < 1:
            raise ValueError(f"a window holds at least one symbol, not {self.window}")
        rows = docs.select(
            F.col("doc_id").cast("long"),
            F.col("text").cast("binary"),
            pack_row(docs, ["text"]),
        )
        n_shards = estimate_shard_count(docs, self.layout.shard_bytes)
        shards = ShardedDataset.of(
            rows, ["doc_id", "text"], n_shards, self.layout.fan_out
        )
        partition_keys = shards.census(
            lambda rows: _Shard(rows, self).report(n_shards), self._homes
        )
        chunks = shards.visit(
            partition_keys,
            lambda rows, messages: _Shard(rows, self).pieces(messages, n_shards),
            _PASSAGE_SCHEMA,
        )
        # Tree-reduce hot windows: each round covers more shards and forwards only non-duplicates.
        for hop in shards.hops():
            shard_group = F.expr(f"if(is_hot, shard DIV {hop.n_shards}, 0)")
            group_key = F.pmod(
                F.xxhash64("home", shard_group), -(-n_shards // _SHARDS_PER_COLLECTION)
            )
            grouped = chunks.withColumn("collection", group_key).groupBy("collection")
            chunks = grouped.applyInArrow(
                lambda group: self._searched(group), _PASSAGE_SCHEMA
            )
        duplicates = chunks.where("text IS NULL").selectExpr(
            "shard", "start", "start + length AS end"
        )
        result_schema = StructType.fromDDL(f"{length_column} long, {_EDIT_SCHEMA}")
        deduplicated = shards.visit(
            duplicates,
            lambda rows, messages: _Shard(rows, self).edited(messages, length_column),
            StructType([rows.schema[ROW_COLUMN], *result_schema]),
        )
        return unpack_row(deduplicated, *result_schema.names)

    def _homes(self, anchor_counts: KeyCounts) -> np.ndarray:
        keys, n_documents, first_positions = anchor_counts
        is_frequent = n_documents > self.layout.busy_documents
        partition_keys = (
            arrays.mix64(np.where(is_frequent, keys, first_positions)) >> 32
        )
        partition_keys = np.where(
            n_documents > self.layout.hot_documents,
            _HOT,
            np.maximum(partition_keys, _HOT + 1),
        )
        return np.where(n_documents > 1, partition_keys, _UNSHARED)

    def _searched(self, group: pa.Table) -> pa.Table:
        """Index a group of chunks and return its duplicate ranges and unmatched hot windows."""
        group = group.drop_columns("collection")
        has_text = pc.is_valid(group["text"])
        chunks = group.filter(has_text)
        known_duplicates = group.filter(pc.invert(has_text))
        if len(chunks) == 0:
            return known_duplicates
        offsets = arrays.lengths_to_offsets(chunks["length"].to_numpy())
        ranges = self.find(StringArray.of(chunks["text"]), chunks["doc_id"].to_numpy())
        chunk_idx, starts, ends = _merge_ranges_by_segment(offsets, *ranges)
        shard_ids = chunks["shard"].take(chunk_idx)
        shard_starts = (
            chunks["start"].to_numpy()[chunk_idx] + starts - offsets[chunk_idx]
        )
        new_duplicates = pa.table(
            {
                "home": shard_ids,
                "shard": shard_ids,
                "start": shard_starts,
                "length": ends - starts,
            }
        )
        forward_mask = np.array(chunks["is_hot"])
        forward_mask[chunk_idx] = False
        return pa.concat_tables(
            [known_duplicates, new_duplicates, chunks.filter(forward_mask)],
            promote_options="default",
        )


class _Shard:
    """A shard's documents, sorted deterministically so symbol offsets match across passes."""

    def __init__(self, rows: pa.Table, deduplicator: PassageDeduplicator) -> None:
        self.search = deduplicator
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = StringArray.of(self.rows["text"])
        self.symbols = deduplicator.alphabet.of(self.texts)
        # Documents with null ids sort last and are excluded from deduplication.
        self.doc_ids = self.rows["doc_id"].drop_null().to_numpy()

    def report(self, n_buckets: int) -> KeyCounts:
        """Return each anchor's key, document frequency and approximate first position."""
        _, _, doc_idx, anchors = self._stretches()
        keys = hashes_to_count_keys(anchors, n_buckets)
        order = np.argsort(keys)
        starts, lengths = arrays.find_runs(keys[order])
        first_idx = np.minimum.reduceat(order, starts)
        last_idx = np.maximum.reduceat(order, starts)
        # An upper bound in general, but exact for a single document, which is the case that matters.
        n_documents = np.minimum(lengths, doc_idx[last_idx] - doc_idx[first_idx] + 1)
        return KeyCounts(keys[first_idx], n_documents, first_idx // _ANCHORS_PER_BUCKET)

    def pieces(self, messages: pa.Table, n_buckets: int) -> pa.Table:
        """Split candidate duplicate passages into chunks and assign their partition keys.

        Among identical chunks, only those from the earliest document in the shard keep their text.
        The rest are known duplicates and are distributed evenly, so a partition receives a hot
        passage once per shard.
        """
        starts, ends, partition_keys, is_hot = self._piece_ranges(
            unpack_count_responses(messages), n_buckets
        )
        doc_ids = self.doc_ids[
            np.searchsorted(self.symbols.offsets, starts, "right") - 1
        ]
        text_idx, unique_texts = self.texts.cut(
            *self.symbols.byte_ranges(starts, ends)
        ).distinct()
        first_idx = np.unique(text_idx, return_index=True)[1]
        is_duplicate = doc_ids > doc_ids[first_idx][text_idx]
        shard_id = self.rows["shard"][0].as_py()
        return pa.table(
            {
                "home": np.where(
                    is_duplicate, shard_id, partition_keys.astype(np.int64)
                ),
                "is_hot": is_hot,
                "shard": np.full(len(starts), shard_id),
                "start": starts,
                "length": ends - starts,
                "doc_id": doc_ids,
                "text": unique_texts.take(pa.array(text_idx, mask=is_duplicate)),
            }
        )

    def edited(self, duplicates: pa.Table, length_column: str) -> pa.Table:
        """Remove the given symbol ranges from each document."""
        offsets, (data, byte_offsets) = self.symbols.offsets, self.texts
        ranges = duplicates["start"].to_numpy(), duplicates["end"].to_numpy()
        doc_idx, starts, ends = _merge_ranges_by_segment(offsets, *ranges)
        if self.search.whole_characters:
            is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
            for _ in range(3):
                starts, ends = (
                    starts + is_continuation_byte[starts],
                    ends - is_continuation_byte[ends],
                )
            doc_idx, starts, ends = (
                arr[starts < ends] for arr in (doc_idx, starts, ends)
            )
        span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
        n_removed = np.diff(arrays.lengths_to_offsets(ends - starts)[span_offsets])

        starts, ends = self.symbols.byte_ranges(starts, ends)
        retained_bytes = np.delete(data, arrays.concat_ranges(starts, ends - starts))
        retained_offsets = (
            byte_offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
        )
        spans = [starts - byte_offsets[doc_idx], ends - byte_offsets[doc_idx]]
        spans = pa.StructArray.from_arrays(spans, ["start", "end"])
        return pa.table(
            {
                ROW_COLUMN: self.rows[ROW_COLUMN],
                length_column: np.diff(offsets),
                "n_removed": n_removed,
                "spans": arrays.lists(span_offsets, spans),
                "kept": StringArray(retained_bytes, retained_offsets).to_arrow(),
            }
        )

    def _stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end, document index and anchor of each run of same-anchor windows."""
        window = self.search.window
        values = self.symbols.values()
        # Shorter k-grams would give fewer anchors, but more chance matches.
        kgram_size = (window + 1) // 2
        run_starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for start in range(0, len(values) - window + 1, _HASH_STEP):
            hashes = arrays.window_hashes(
                values[start : start + _HASH_STEP + window - 1], kgram_size
            )
            min_hashes = arrays.rolling_extreme(
                np.minimum, hashes, window - kgram_size + 1
            )
            change_idx = np.flatnonzero(arrays.run_start_mask(min_hashes))
            run_starts.append(start + change_idx)
            anchors.append(min_hashes[change_idx])
        run_starts = np.concatenate(run_starts)
        anchors = np.concatenate(anchors)

        offsets = self.symbols.offsets[: len(self.doc_ids) + 1]
        windows_end = offsets[1:] - window + 1
        first_run = np.searchsorted(run_starts, offsets[:-1], "right") - 1
        counts = np.where(
            windows_end > offsets[:-1],
            np.searchsorted(run_starts, windows_end) - first_run,
            0,
        )
        run_idx = arrays.concat_ranges(first_run, counts)
        doc_idx = arrays.get_segment_ids(counts)
        starts = np.maximum(run_starts[run_idx], offsets[doc_idx])
        ends = np.minimum(
            np.append(run_starts, len(values))[run_idx + 1], windows_end[doc_idx]
        )
        return starts, ends, doc_idx, anchors[run_idx]

    def _piece_ranges(
        self, responses: np.ndarray, n_buckets: int
    ) -> tuple[np.ndarray, ...]:
        """Chunk windows with shared anchors; return starts, ends, partition keys and hot flags."""
        starts, ends, doc_idx, anchors = self._stretches()
        keys = hashes_to_count_keys(anchors, n_buckets)
        partition_keys = responses[np.unique(keys, return_inverse=True)[1]]
        # Use content-defined chunking so copies of a passage split into identical chunks.
        is_chunk_start = keys % self.search.anchors_per_piece == 0
        is_chunk_start |= arrays.run_start_mask(partition_keys) | arrays.run_start_mask(
            doc_idx
        )
        is_shared = partition_keys != _UNSHARED
        ends = ends[np.roll(is_chunk_start, -1) & is_shared]
        starts = starts[is_chunk_start & is_shared]
        partition_keys = partition_keys[is_chunk_start & is_shared]

        window = self.search.window
        max_windows = np.where(
            partition_keys == _HOT, 1, window * self.search.anchors_per_piece // 2
        )
        counts = -((starts - ends) // max_windows)
        parent_idx = arrays.get_segment_ids(counts)
        starts = (
            starts[parent_idx]
            + arrays.concat_ranges(np.zeros_like(counts), counts)
            * max_windows[parent_idx]
        )
        ends = (
            np.minimum(starts + max_windows[parent_idx], ends[parent_idx]) + window - 1
        )
        partition_keys = partition_keys[parent_idx]
        if (is_hot := partition_keys == _HOT).any():
            hashes = arrays.window_hashes(self.symbols.values(), window)[starts[is_hot]]
            partition_keys[is_hot] = arrays.mix64(hashes) >> 32
        return starts, ends, partition_keys, is_hot


def _merge_ranges_by_segment(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge ranges within each concatenated segment; return segment indices, starts and ends."""
    # Insert a gap after each segment so ranges in adjacent segments are not merged.
    segment_idx = np.searchsorted(offsets, starts, "right") - 1
    starts, ends = arrays.merge_ranges(starts + segment_idx, ends + segment_idx)
    segment_idx = (
        np.searchsorted(offsets + np.arange(len(offsets)), starts, "right") - 1
    )
    return segment_idx, starts - segment_idx, ends - segment_idx
