"""Word shingle sets for each distinct text, sorted rarest first for adaptive prefix filtering."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoorwatch.llm import arrays
from spoorwatch.llm.arrays import StringArray
from spoorwatch.llm.shards import (
    ShardedDataset,
    KeyCounts,
    unpack_count_responses,
    hashes_to_count_keys,
    estimate_shard_count,
)
from spoorwatch.llm.words import WordSequences

MAX_MATCHES = 8

_TEXT_SCHEMA = "digest binary, doc_id long, n_copies long, text binary"
_SHINGLE_SET_SCHEMA = (
    "node long, digest binary, doc_id long, n_copies long, "
    "size long, matches long, n_posted long, shared array<long>"
)


def text_digest(text_column: str = "text") -> Column:
    """Return a 128-bit digest of a text column, treating null as the empty string."""
    return F.substring(
        F.unhex(F.sha2(F.coalesce(text_column, F.lit("")), 256)), 1, 16
    ).alias("digest")


def shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, shard_bytes: int, fan_out: int
) -> DataFrame:
    """Return one row per distinct text, with shingles sorted by corpus-wide frequency.

    Returns:
        `node`, a unique ID; `digest`; the minimum `doc_id` of the text's `n_copies` rows; `size`,
        its shingle count; `shared`, the 64-bit hashes of shingles that may occur in other texts;
        `n_posted`, how many of these are in its prefix; and `matches`, how many prefix shingles a
        similar text must contain. `shared` is empty if no text can be similar.
    """
    texts = docs.select(
        text_digest(),
        F.col("doc_id").cast("long"),
        F.lit(1).cast("long").alias("n_copies"),
        F.col("text").cast("binary"),
    )
    n_shards = estimate_shard_count(docs, shard_bytes)
    shards = ShardedDataset.of(
        texts.mapInArrow(_deduplicate_batches, _TEXT_SCHEMA),
        ["digest"],
        n_shards,
        fan_out,
    )
    frequencies = shards.census(
        lambda rows: _ShingleShard(rows, width, n_shards).report(),
        lambda key_counts: key_counts.counts,
    )
    return shards.visit(
        frequencies,
        lambda rows, messages: _ShingleShard(rows, width, n_shards).sets(
            messages, threshold
        ),
        _SHINGLE_SET_SCHEMA,
    )


def choose_prefix_match_counts(
    frequencies: np.ndarray, sizes: np.ndarray, min_overlap: np.ndarray
) -> np.ndarray:
    """Choose the required number of prefix matches that minimises each set's estimated cost.

    A prefix extended by `m - 1` shingles shares `m` with the prefix of any similar set (Wang, Li
    and Feng, "Can We Beat the Prefix Filtering?", 2012). It has more posting list entries to scan,
    but at most one in `m` yields a candidate, and verifying a candidate costs a pass over two sets.
    `frequencies` concatenates each set's shingle frequencies, sorted ascending within the set.
    """
    cumulative_postings = arrays.lengths_to_offsets(frequencies - 1)
    starts = arrays.lengths_to_offsets(sizes)[:-1]
    matches = np.minimum(np.arange(1, MAX_MATCHES + 1)[:, None], min_overlap)
    n_postings = (
        cumulative_postings[starts + sizes - min_overlap + matches]
        - cumulative_postings[starts]
    )
    return 1 + np.argmin(n_postings + n_postings // matches * 2 * sizes, axis=0)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _deduplicate_texts(pa.table(batch)).to_batches()


def _deduplicate_texts(rows: pa.Table) -> pa.Table:
    indexed_rows = rows.append_column("row", pa.array(np.arange(len(rows))))
    aggregations = [("doc_id", "min"), ("n_copies", "sum"), ("row", "min")]
    texts = (
        indexed_rows.group_by("digest", use_threads=False)
        .aggregate(aggregations)
        .sort_by("digest")
    )
    columns = texts.select(["digest", "doc_id_min", "n_copies_sum"]).columns
    names = ["digest", "doc_id", "n_copies", "text"]
    return pa.table([*columns, rows["text"].take(texts["row_min"])], names)


class _ShingleShard:
    """The shingle sets of the distinct texts in one shard."""

    def __init__(self, rows: pa.Table, width: int, n_buckets: int) -> None:
        self.number = rows["shard"][0].as_py()
        self.texts = _deduplicate_texts(rows)
        hashes, text_indices = _hash_shingles(StringArray.of(self.texts["text"]), width)
        self.hashes, shingle_indices = np.unique(hashes, return_inverse=True)
        pairs = np.sort(text_indices << 32 | shingle_indices)
        pairs = pairs[arrays.run_start_mask(pairs)]
        self.holder = pairs >> 32
        self.shingle = pairs & 0xFFFFFFFF
        self.keys, key_indices = np.unique(
            hashes_to_count_keys(self.hashes, n_buckets), return_inverse=True
        )
        self.key = key_indices[self.shingle]

    def report(self) -> KeyCounts:
        return KeyCounts(self.keys, np.bincount(self.key, minlength=len(self.keys)))

    def sets(self, messages: pa.Table, threshold: Fraction) -> pa.Table:
        n_texts = len(self.texts)
        frequency = unpack_count_responses(messages)[self.key].astype(np.int64)
        sizes = np.bincount(self.holder, minlength=n_texts)
        n_shared = np.bincount(self.holder[frequency > 1], minlength=n_texts)
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        is_candidate = n_shared >= np.maximum(min_overlap, 1)

        # Frequency ties stay in hash order, so the ordering is consistent across shards.
        pair_indices = np.flatnonzero(is_candidate[self.holder])
        pair_indices = pair_indices[
            np.lexsort((frequency[pair_indices], self.holder[pair_indices]))
        ]
        matches = np.zeros(n_texts, np.int64)
        matches[is_candidate] = choose_prefix_match_counts(
            frequency[pair_indices], sizes[is_candidate], min_overlap[is_candidate]
        )
        shared_hashes = self.hashes[
            self.shingle[pair_indices[frequency[pair_indices] > 1]]
        ].view(np.int64)
        return pa.table(
            {
                "node": self.number << 32 | np.arange(n_texts),
                **{name: self.texts[name] for name in ("digest", "doc_id", "n_copies")},
                "size": sizes,
                "matches": matches,
                "n_posted": (n_shared - min_overlap + matches) * is_candidate,
                "shared": arrays.lists(
                    arrays.lengths_to_offsets(n_shared * is_candidate), shared_hashes
                ),
            }
        )


def _hash_shingles(texts: StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle and the index of its source text."""
    lowercased = np.frombuffer(texts.data.tobytes().lower(), np.uint8)
    words = WordSequences.of(StringArray(lowercased, texts.offsets))
    n_words = np.diff(words.offsets)
    # Right-pad each text so that one with fewer than `width` words still yields a shingle.
    starts = arrays.lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.concat_ranges(starts[:-1], n_words)] = words.values()
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    hashes = arrays.window_hashes(padded, width)[
        arrays.concat_ranges(starts[:-1], n_shingles)
    ]
    return hashes, arrays.get_segment_ids(n_shingles)
