"""Tokenize text into words by splitting on ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from spoorwatch.llm.arrays import StringArray, lengths_to_offsets

WORD_REGEX = r"[^\x20\x09-\x0D]+"


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Null input yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_REGEX), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words in the text, or 0 for null input."""
    return F.size(split_words(text)).cast("long")


class WordSequences(NamedTuple):
    """A batch of texts tokenized within a task. Text `i` has words `offsets[i]:offsets[i + 1]`."""

    strings: StringArray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: StringArray) -> WordSequences:
        # uint8 subtraction wraps around, so one comparison excludes bytes 9 to 13.
        is_word_byte = (texts.data != 0x20) & (texts.data - np.uint8(9) > 4)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        words = StringArray(texts.data[is_word_byte], lengths_to_offsets(ends - starts))
        return cls(words, starts, np.searchsorted(starts, texts.offsets))

    def values(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        word_ids, vocabulary = self.strings.distinct()
        hashes = map(
            xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(vocabulary))[word_ids]

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word index ranges to start and end byte offsets in the original texts."""
        return (
            self.starts[starts],
            self.starts[ends - 1] + self.strings.lengths[ends - 1],
        )
