"""Bit-sliced index over integer vectors, with top-k inner product search using bitmap arithmetic.

Based on Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001). Slice `b` of an attribute
is a bitmap of the rows whose value has bit `b` set, so each word operation processes 64 rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class TopKHits(NamedTuple):
    """Top-k results as parallel arrays of query indices, row indices and scores."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray


class BitSlicedBlock(NamedTuple):
    """Rows encoded as `slices[bit, attribute, word]`, relative to the attribute minima `least`."""

    least: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> BitSlicedBlock:
        minima = vectors.min(axis=0)
        deltas = np.ascontiguousarray((vectors - minima).T)
        n_bits = max(int(deltas.max()).bit_length(), 1)
        return cls(
            minima,
            np.stack([pack_bitmaps(deltas >> bit & 1 > 0) for bit in range(n_bits)]),
        )

    def top(self, weights: np.ndarray, allowed: np.ndarray, k: int) -> TopKHits:
        """Return each query's top `k` rows in its `allowed` bitmap, breaking ties by row order."""
        sums = self._weighted_sums(weights)
        # Scan from the most significant slice. `selected` rows are in the top k, and `tied` rows
        # still tie with the k-th. Select the tied rows with this bit set if they all fit;
        # otherwise narrow the tie to those rows.
        selected, tied = np.zeros_like(allowed), allowed
        for bit_slice in sums[::-1]:
            candidates = selected | tied & bit_slice
            all_fit = _popcount(candidates) <= k
            selected = np.where(all_fit, candidates, selected)
            tied = tied & np.where(all_fit, ~bit_slice, bit_slice)

        # Rows tied in every slice have exactly the cutoff score and fill the remaining slots.
        at_cutoff = _unpack_bitmaps(tied)
        within_limit = np.cumsum(at_cutoff, axis=1, dtype=np.int32) <= k - _popcount(
            selected
        )
        queries, rows = np.nonzero(_unpack_bitmaps(selected) | at_cutoff & within_limit)

        # Intermediate sums and offsets may overflow, but the final score fits and is still exact.
        bits = sums[:64, queries, rows // 64].view(np.int64) >> rows % 64 & 1
        totals = (bits << np.arange(len(bits))[:, None]).sum(axis=0)
        complements = np.minimum(weights, 0).sum(axis=1) * (2 ** len(self.slices) - 1)
        return TopKHits(
            queries, rows, totals + (weights @ self.least + complements)[queries]
        )

    def _weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute row scores as `[bit, query, word]` slices, up to a constant offset per query.

        Each set bit of a weight adds the attribute's slices, shifted by that bit. A negative weight
        adds their complement, which differs from subtracting them by a constant.
        """
        n_bits, n_attributes, n_words = self.slices.shape
        padding = np.zeros((n_bits, 1, n_words), np.uint64)
        addends = np.concatenate([self.slices, ~self.slices, padding], axis=1)
        addend_indices = np.arange(n_attributes) + n_attributes * (weights < 0)
        by_shift = []
        for shift in range(int(np.abs(weights).max()).bit_length()):
            is_set = np.abs(weights) >> shift & 1 > 0
            selected = np.sort(
                np.where(is_set, addend_indices, 2 * n_attributes), axis=1
            )
            by_shift.append(selected[:, : is_set.sum(axis=1).max()].T)

        sums, carries = [], []
        zero = np.zeros((1, len(weights), n_words), np.uint64)
        while carries or len(sums) < n_bits + len(by_shift):
            bits = enumerate(range(len(sums), len(sums) - len(by_shift), -1))
            terms = [
                addends[bit][by_shift[shift]]
                for shift, bit in bits
                if 0 <= bit < n_bits
            ]
            stack = np.concatenate([zero[:0], *carries, *terms])
            total, carries = _add_bitmaps(stack if len(stack) else zero)
            sums.append(total)
        return np.stack(sums)


def pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean matrix into 64-bit words."""
    packed = np.packbits(flags, axis=1, bitorder="little")
    return np.pad(packed, [(0, 0), (0, -packed.shape[1] % 8)]).view("<u8")


def _add_bitmaps(stack: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal significance with full adders, returning the sum and carry stacks."""
    carries = []
    while len(stack) > 2:
        n = len(stack) // 3
        first = stack[:n]
        second = stack[n : 2 * n]
        third = stack[2 * n : 3 * n]
        carry = first & second
        first ^= second
        carry |= first & third
        third ^= first
        carries.append(carry)
        stack = stack[2 * n :]
    if len(stack) == 2:
        carries.append(stack[:1] & stack[1:])
    return np.bitwise_xor.reduce(stack), carries


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=1, keepdims=True, dtype=np.int64)


def _unpack_bitmaps(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), axis=1, bitorder="little").view(bool)
