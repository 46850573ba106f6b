"""Byte-level substring deduplication across documents, using suffix arrays."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from spoorwatch.llm import arrays
from spoorwatch.llm.arrays import StringArray
from spoorwatch.llm.bwt import build_suffix_array
from spoorwatch.llm.files import scratch_folder
from spoorwatch.llm.passages import (
    ByteSequences,
    PartitionConfig,
    Ranges,
    PassageDeduplicator,
)
from spoorwatch.sources.storage import new_work_dir

# Suffix array construction takes one iteration per byte of the longest string, while each split
# duplicates one window of bytes. The two costs balance at passages of about two windows.
_ANCHORS_PER_PASSAGE = 3


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every sequence of at least `min_bytes` bytes that also occurs under a smaller `doc_id`.

    Spark partitions candidate duplicate passages into collections (see `passages`). For each, a task
    builds the Burrows-Wheeler transform and LCP array column by column, using sequential files in
    the shared folder (see `bwt`). Adjacent suffixes with a common prefix of `min_bytes` are
    occurrences of the same substring, which only the document with the smallest ID keeps.

    Texts are processed as UTF-8 bytes and never truncated; null is treated as empty. Matches never
    cross document boundaries and are evaluated on the original input. Each input row produces one
    output row. Rows with equal IDs are not deduplicated against each other, and a row with a null
    ID is left unchanged and causes no removals from other rows.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        whole_characters: keep partially matched characters so that `kept` is valid UTF-8.

    Returns:
        The input columns except `text`, followed by these, which replace any of the same name:
        `n_bytes`; `n_removed`; `spans`, the maximal removed ranges as byte offsets (`start`,
        `end`); and `kept`, the remaining bytes.
    """
    scratch = new_work_dir(docs.sparkSession, "transforms")
    find_repeats = partial(_find_repeated_windows, min_bytes=min_bytes, scratch=scratch)
    deduplicator = PassageDeduplicator(
        ByteSequences,
        min_bytes,
        find_repeats,
        _ANCHORS_PER_PASSAGE,
        layout,
        whole_characters,
    )
    return deduplicator.apply(docs, "n_bytes")


def _find_repeated_windows(
    passages: StringArray, doc_ids: np.ndarray, min_bytes: int, scratch: str
) -> Ranges:
    # Deduplicate identical passages before indexing, assigning each to its earliest document.
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1].astype(np.int32)
    inverse_indices, unique_passages = passages.distinct()
    strings = StringArray.of(unique_passages)
    passage_min_ranks = np.full(len(unique_passages), len(doc_ranks), np.int32)
    np.minimum.at(passage_min_ranks, inverse_indices, doc_ranks)
    with scratch_folder(scratch) as folder:
        suffix_array = build_suffix_array(strings, folder)

    # For each position, find the earliest document containing the window that starts there.
    position_min_ranks = np.repeat(passage_min_ranks, strings.lengths)
    matches_previous = suffix_array.lcp >= min_bytes
    suffix_indices = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    group_starts = np.flatnonzero(~matches_previous[suffix_indices])
    positions = suffix_array.positions[suffix_indices]
    group_min_ranks = np.minimum.reduceat(position_min_ranks[positions], group_starts)
    position_min_ranks[positions] = np.repeat(
        group_min_ranks, np.diff(group_starts, append=len(suffix_indices))
    )

    n_windows = passages.lengths - min_bytes + 1
    window_min_ranks = position_min_ranks[
        arrays.concat_ranges(strings.offsets[inverse_indices], n_windows)
    ]
    is_duplicate = window_min_ranks < np.repeat(doc_ranks, n_windows)
    starts = arrays.concat_ranges(passages.offsets[:-1], n_windows)[is_duplicate]
    return starts, starts + min_bytes
