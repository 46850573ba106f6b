"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of many strings.

Follows Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation
Sequencing Datasets" (2012). Each round inserts one symbol of every string, from the last column to
the first. The partial BWT and its longest common prefix (LCP) lengths are stored in one file. Each
round reads and rewrites that file sequentially, keeping only a few integers per string in memory.

Strings are left-aligned, so shorter strings start in later rounds and all finish in the same round.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyarrow import fs

from spoorwatch.llm.arrays import StringArray, run_start_mask, lengths_to_offsets

# Number of rows held in memory at a time.
CHUNK_ROWS = 1 << 17


class SuffixArray(NamedTuple):
    """The sorted non-empty suffixes of all strings, as byte offsets into the collection.

    `lcp[i]` is the length of the longest common prefix of suffixes `i` and `i - 1`.
    """

    positions: np.ndarray
    lcp: np.ndarray


class _SparseEntries(NamedTuple):
    """Values for a subset of the partial BWT's rows, sorted by row index."""

    rows: np.ndarray
    values: np.ndarray

    def within(self, start: int, end: int) -> _SparseEntries:
        lo, hi = np.searchsorted(self.rows, [start, end])
        return _SparseEntries(self.rows[lo:hi] - start, self.values[lo:hi])


def build_suffix_array(
    strings: StringArray, folder: fs.FileSystem, chunk_rows: int = CHUNK_ROWS
) -> SuffixArray:
    """Build the BWT in `folder`, which must be empty, and derive the suffix array from it."""
    by_length = np.argsort(-strings.lengths, kind="stable")
    starts = strings.offsets[by_length]
    lengths = strings.lengths[by_length]
    max_length = int(lengths.max(initial=0))
    # Number of strings with a suffix at each column, including the empty suffix.
    n_active = np.searchsorted(-lengths, -np.arange(max_length + 2), "right")
    store = _PartialBwtStore(folder, np.min_scalar_type(max_length + 1))

    # The suffixes to insert, as byte offsets, and the LCP updates they cause.
    suffixes = lcp_updates = _SparseEntries(starts[:0], starts[:0])
    for column in range(max_length, -1, -1):
        # Empty suffixes sort first, in the order of their strings.
        n_empty = n_active[column]
        newly_active = np.arange(n_active[column + 1], n_empty)
        inserted = _SparseEntries(
            np.append(newly_active, suffixes.rows + n_empty),
            np.append(starts[newly_active] + column, suffixes.values),
        )
        lcp_updates = _SparseEntries(lcp_updates.rows + n_empty, lcp_updates.values)
        scanner = _InsertionScanner(store.lcp_type) if column else None
        store.insert(strings.data, inserted, lcp_updates, scanner, chunk_rows)
        if scanner:
            suffixes, lcp_updates = scanner.next_round()

    symbols, lcp = store.read()
    positions = _recover_suffix_positions(symbols, inserted, len(starts))
    return SuffixArray(positions[len(starts) :], lcp[len(starts) :])


class _PartialBwtStore:
    """Stores the partial BWT in one file per round, with rows packed as `lcp << 8 | symbol`."""

    def __init__(self, folder: fs.FileSystem, lcp_type: np.dtype) -> None:
        self.folder, self.lcp_type = folder, lcp_type
        self.row_type = np.dtype(f"u{2 * lcp_type.itemsize}")
        self.round = self.n_rows = 0
        folder.open_output_stream(self._name()).close()

    def insert(
        self,
        data: np.ndarray,
        suffixes: _SparseEntries,
        lcp_updates: _SparseEntries,
        scanner: _InsertionScanner | None,
        chunk_rows: int,
    ) -> None:
        """Rewrite the file, inserting each suffix's preceding symbol and applying LCP updates."""
        old_name = self._name()
        self.round += 1
        self.n_rows += len(suffixes.rows)
        with (
            self.folder.open_input_stream(old_name) as source,
            self.folder.open_output_stream(self._name()) as sink,
        ):
            for start in range(0, self.n_rows, chunk_rows):
                end = min(start + chunk_rows, self.n_rows)
                inserts, updates = suffixes.within(start, end), lcp_updates.within(
                    start, end
                )
                is_old = np.ones(end - start, bool)
                is_old[inserts.rows] = False
                n_old = end - start - len(inserts.rows)

                rows = np.zeros(end - start, self.row_type)
                rows[is_old] = np.frombuffer(
                    source.read(n_old * rows.itemsize), rows.dtype
                )
                new_lcp = updates.values.astype(rows.dtype)
                rows[updates.rows] = new_lcp << 8 | rows.take(updates.rows) & 0xFF
                # The last round inserts the full strings, which have no preceding symbol.
                if scanner:
                    rows[inserts.rows] = rows.take(inserts.rows) | data.take(
                        inserts.values - 1
                    )
                    scanner.read(*self._split(rows), is_old, inserts)
                sink.write(rows)
        self.folder.delete_file(old_name)

    def read(self) -> tuple[np.ndarray, np.ndarray]:
        with self.folder.open_input_stream(self._name()) as file:
            return self._split(np.frombuffer(file.read(), self.row_type))

    def _split(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows.astype(np.uint8), (rows >> 8).astype(self.lcp_type)

    def _name(self) -> str:
        return f"{self.round}.bwt"


class _InsertionScanner:
    """Computes the next round's insertions while the current round's file is streamed.

    By the LF mapping, the k-th row with symbol c maps to the k-th suffix starting with c. That
    suffix's LCP is one plus the minimum LCP since the previous row with c.
    """

    def __init__(self, lcp_type: np.dtype) -> None:
        self.unbounded = np.iinfo(lcp_type).max
        self.seen = np.zeros(256, np.int64)
        self.least_since = np.full(256, -1)
        self.suffixes: list[tuple] = []
        self.prefixes: list[tuple] = []

    def read(
        self,
        symbols: np.ndarray,
        lcp: np.ndarray,
        is_old: np.ndarray,
        inserts: _SparseEntries,
    ) -> None:
        # A stable sort of bytes is a single counting sort pass, so it is just as fast without SIMD.
        rows = np.argsort(symbols, kind="stable")
        starts = np.searchsorted(symbols, np.arange(256, dtype=np.uint8), sorter=rows)
        counts = np.diff(starts, append=len(rows))
        present = np.flatnonzero(counts)
        rank_shift = self.seen - starts

        new_slots = np.flatnonzero(~is_old.take(rows, mode="wrap"))
        new_symbols = symbols.take(inserts.rows)
        order = np.argsort(new_symbols, kind="stable")
        new_symbols = new_symbols.take(order)
        ranks = new_slots + rank_shift.take(new_symbols)
        self.suffixes.append((new_symbols, ranks, inserts.values.take(order) - 1))

        # An insertion also changes its successor's LCP. That successor may be the first
        # occurrence of the symbol in a later chunk.
        slots = np.sort(
            np.concatenate([new_slots, new_slots + 1, starts[present]]), kind="stable"
        )
        slots = slots[run_start_mask(slots) & (slots < len(rows))]
        first_indices = np.searchsorted(slots, starts[present])
        slot_rows = rows.take(slots)
        range_starts = rows.take(slots - 1) + 1
        range_starts[first_indices] = 0
        lcp = np.append(lcp, lcp.dtype.type([self.unbounded] * 2))
        min_lcp = _range_minima(lcp, range_starts, slot_rows + 1).astype(np.int32)
        min_lcp[first_indices] = np.minimum(
            min_lcp[first_indices], self.least_since[present]
        )
        slot_symbols = symbols.take(slot_rows)
        self.prefixes.append(
            (slot_symbols, slots + rank_shift.take(slot_symbols), min_lcp + 1)
        )

        tail_starts = rows[starts[present] + counts[present] - 1] + 1
        self.least_since = np.minimum(self.least_since, lcp.min())
        self.least_since[present] = _range_minima(lcp, tail_starts, len(rows) + 1)
        self.seen += counts

    def next_round(self) -> list[_SparseEntries]:
        """Return the next suffixes and LCP updates, indexed from the first non-empty suffix."""
        symbol_offsets = lengths_to_offsets(self.seen)
        entries = []
        for chunks in (self.suffixes, self.prefixes):
            symbols, ranks, values = map(np.concatenate, zip(*chunks))
            order = np.argsort(symbols, kind="stable")
            entries.append(
                _SparseEntries(
                    (symbol_offsets.take(symbols) + ranks)[order], values[order]
                )
            )
        return entries


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray | int
) -> np.ndarray:
    # reduceat also reduces the gaps between ranges; reversing the range order avoids that work.
    bounds = np.empty((len(starts), 2), np.int64)
    bounds[::-1, 0], bounds[::-1, 1] = starts, ends
    return np.minimum.reduceat(values, bounds.ravel())[-2::-2]


def _recover_suffix_positions(
    symbols: np.ndarray, full_strings: _SparseEntries, n_strings: int
) -> np.ndarray:
    """Recover suffix positions by following the inverse LF mapping from each full string's row."""
    # Full-string rows hold the end-of-string sentinel, which sorts before every byte.
    with_sentinels = symbols.astype(np.int16)
    with_sentinels[full_strings.rows] = -1
    inverse_lf = np.argsort(with_sentinels, kind="stable")
    suffix_positions = np.zeros(len(symbols), np.min_scalar_type(-len(symbols)))
    rows, positions = full_strings
    while len(rows):
        suffix_positions[rows] = positions
        has_next = rows >= n_strings
        rows = inverse_lf[rows[has_next]]
        positions = positions[has_next] + 1
    return suffix_positions
