"""Small NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class StringArray(NamedTuple):
    """Byte strings laid end to end: string `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> StringArray:
        """The values of a text or binary column, with nulls as empty strings."""
        values = pc.fill_null(column.cast(pa.large_binary()), b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if len(values) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        large = pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
        return large.cast(pa.binary())

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> StringArray:
        """New strings, each a range of `data`."""
        return StringArray(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def distinct(self) -> tuple[np.ndarray, pa.Array]:
        """Each string's number, and the different strings by number."""
        return dictionary_encode(self.to_arrow())


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each value's number in order of first appearance, and the different values by number."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """An Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def compressed(values: np.ndarray) -> bytes:
    """Integers in as few bytes as Zstandard needs for them."""
    # All first bytes, then all second ones and so on, which turns small numbers into runs of zeros.
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(values).to_bytes(4) + pa.compress(planes, "zstd", asbytes=True)


def decompress_array(packed: bytes, kind: type) -> np.ndarray:
    """The integers of this type that were `compressed`."""
    shape = np.dtype(kind).itemsize, n_values(packed)
    planes = pa.decompress(packed[4:], shape[0] * shape[1], "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(shape).T.ravel().view(kind)


def n_values(packed: bytes) -> int:
    """How many integers were `compressed`."""
    return int.from_bytes(packed[:4])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths begin when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def get_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of items laid end to end, the number of its item."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return is_first


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open ranges, as ascending ranges that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """A stable argsort of values below 2**32, as one plain sort, which is several times faster."""
    keys = values.astype(np.uint64) << 32
    keys |= np.arange(len(values), dtype=np.uint64)
    keys.sort()
    keys &= 0xFFFFFFFF
    return keys.view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values under which every bit looks random."""
    values = values.astype(np.uint64) + _GOLDEN
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit polynomial hash of every `width` neighbouring values, built by doubling."""
    single = values.astype(np.uint64) * _MIX_1
    hashes, covered = single, 1
    for bit in f"{width:b}"[1:]:
        hashes = hashes[:-covered] * pow(_GOLDEN, covered, 2**64) + hashes[covered:]
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * _GOLDEN + single[covered:]
            covered += 1
    return hashes


def rolling_extreme(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """`np.minimum` or `np.maximum` over every `width` neighbouring values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = extreme(values[:-step], values[step:])
        covered += step
    return values


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into stretches whose sizes add up to at most `limit`; a larger item is alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int, row_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded size, counting a column's bytes and `row_bytes` a row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy() + row_bytes
        for rows in split_by_size(sizes, max_bytes):
            yield batch[rows]
        # Workers outlive their tasks, and would each keep their most memory ever.
        pa.default_memory_pool().release_unused()
