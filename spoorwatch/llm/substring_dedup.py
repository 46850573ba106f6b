"""Word-level substring deduplication across documents, using suffix trees.

The full tree for a collection is never built. As in Mansour et al., "ERA: Efficient Serial and
Parallel Suffix Tree Construction for Very Long Strings" (2011), variable-length prefixes partition
the suffixes into groups that fit in memory, and each group's subtree is built independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoorwatch.llm import arrays
from spoorwatch.llm.arrays import StringArray
from spoorwatch.llm.passages import PartitionConfig, Ranges, PassageDeduplicator
from spoorwatch.llm.words import WordSequences

MAX_SUBTREE_LEAVES = 1 << 16

_ANCHORS_PER_PASSAGE = 8


class Repeats(NamedTuple):
    """Occurrences of maximal repeats of one length, with each repeat's minimum document ID."""

    length: int
    starts: np.ndarray
    first_documents: np.ndarray


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 13,
    subtree_leaves: int = MAX_SUBTREE_LEAVES,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every sequence of at least `min_words` words that also occurs under a smaller `doc_id`.

    Spark partitions candidate duplicate passages into collections (see `passages`). Each
    collection's suffixes are split by prefix into subtrees, whose internal nodes at depth
    `min_words` or more give the maximal repeats. Only the document with the smallest ID below such
    a node keeps the repeat.

    Words are compared exactly, ignoring the whitespace between them. Texts are never truncated, and
    null has no words. Matches never cross document boundaries and are evaluated on the original
    input. Each input row produces one output row. Rows with equal IDs are not deduplicated against
    each other, and a row with a null ID is left unchanged and causes no removals from other rows.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        subtree_leaves: the suffix count above which a group is split by extending its prefix.

    Returns:
        The input columns except `text`, followed by these, which replace any of the same name:
        `n_words`; `n_removed`; `spans`, the maximal removed ranges as byte offsets (`start`,
        `end`); and `kept`, the remaining text with its whitespace preserved.
    """
    find_repeats = partial(
        _find_repeated_runs, min_words=min_words, subtree_leaves=subtree_leaves
    )
    deduplicator = PassageDeduplicator(
        WordSequences, min_words, find_repeats, _ANCHORS_PER_PASSAGE, layout
    )
    return deduplicator.apply(docs, "n_words").withColumn(
        "kept", F.col("kept").cast("string")
    )


def group_suffixes_by_prefix(
    text: np.ndarray, suffixes: np.ndarray, max_leaves: int, max_depth: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield groups of suffixes that form complete subtrees, each with its common prefix length.

    A prefix with too many suffixes is extended by one symbol, and rare extensions are batched
    together. Extension stops at `max_depth` because deeper nodes must not be split across groups.
    """
    stack = [(suffixes, 0)]
    while stack:
        suffixes, depth = stack.pop()
        if len(suffixes) <= max_leaves or depth == max_depth:
            yield suffixes, depth
            continue
        suffixes = suffixes[arrays.stable_argsort(text[suffixes + depth])]
        _, sizes = arrays.find_runs(text[suffixes + depth])
        offsets = arrays.lengths_to_offsets(sizes)
        for prefixes in arrays.split_by_size(sizes, max_leaves):
            is_single_prefix = prefixes.stop - prefixes.start == 1
            group = suffixes[offsets[prefixes.start] : offsets[prefixes.stop]]
            stack.append((group, depth + is_single_prefix))


def find_maximal_repeats(
    text: np.ndarray,
    doc_ids: np.ndarray,
    leaves: np.ndarray,
    depth: int,
    min_length: int,
) -> Iterator[Repeats]:
    """Build a subtree level by level, yielding cross-document repeats of at least `min_length`.

    A node is a point where the suffixes on a path branch, so its repeat is right-maximal. A path is
    pruned once all its leaves have the same preceding symbol or belong to the same document,
    because no cross-document maximal repeat can exist below it.
    """
    path_ids = np.zeros(len(leaves), np.int64)
    while len(leaves):
        starts, sizes = arrays.find_runs(path_ids)
        min_doc_id, max_doc_id = _segment_min_max(doc_ids[leaves], starts)
        min_prev_symbol, max_prev_symbol = _segment_min_max(text[leaves - 1], starts)
        is_active = (min_doc_id < max_doc_id) & (min_prev_symbol < max_prev_symbol)
        leaves = leaves[np.repeat(is_active, sizes)]
        sizes = sizes[is_active]

        path_ids = arrays.get_segment_ids(sizes)
        next_symbols = text[leaves + depth]
        if depth >= min_length:
            is_branching = np.not_equal(
                *_segment_min_max(next_symbols, arrays.lengths_to_offsets(sizes)[:-1])
            )[path_ids]
            yield Repeats(
                depth,
                leaves[is_branching],
                min_doc_id[is_active][path_ids[is_branching]],
            )

        path_ids = path_ids << 32 | next_symbols
        order = np.argsort(path_ids)
        leaves = leaves[order]
        path_ids = path_ids[order]
        depth = depth + 1


def _find_repeated_runs(
    passages: StringArray, doc_ids: np.ndarray, min_words: int, subtree_leaves: int
) -> Ranges:
    words = WordSequences.of(passages)
    word_ids, vocabulary = words.strings.distinct()
    # End each passage with a unique sentinel so that repeats cannot cross passage boundaries.
    n_words = np.diff(words.offsets)
    passage_ids = np.arange(len(doc_ids))
    text = np.insert(word_ids, words.offsets[1:], len(vocabulary) + passage_ids)
    symbol_passage_ids = arrays.get_segment_ids(n_words + 1)
    symbol_doc_ids = doc_ids[symbol_passage_ids]
    suffixes = arrays.concat_ranges(
        words.offsets[:-1] + passage_ids, n_words - min_words + 1
    )

    removal_lengths = np.zeros(len(text), np.int32)
    for leaves, depth in group_suffixes_by_prefix(
        text, suffixes, subtree_leaves, min_words
    ):
        for repeats in find_maximal_repeats(
            text, symbol_doc_ids, leaves, depth, min_words
        ):
            is_duplicate = symbol_doc_ids[repeats.starts] > repeats.first_documents
            removal_lengths[repeats.starts[is_duplicate]] = repeats.length
    positions = np.flatnonzero(removal_lengths)
    starts = positions - symbol_passage_ids[positions]
    return starts, starts + removal_lengths[positions]


def _segment_min_max(
    values: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)
