"""A corpus dealt into memory-sized shards, and corpus-wide counts of the hashes found in them.

Deduplication looks at every text several times: to list its hashes, to act on what the rest of the
corpus says about them, and to edit it. With shards the texts are shuffled once for all passes, and
hashes travel as packed arrays, counted per shard first, at a few bytes each instead of a row each.

If every shard wrote to every bucket of hashes, the arrays would shrink to single hashes as the
corpus grows, and a hash that is everywhere would bring its bucket a report from every shard. So a
sender writes to at most FAN_OUT receivers, which merge what they get and pass it on. One such hop
serves a thousand shards, and three serve a billion.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spoorwatch.llm.arrays import (
    StringArray,
    compressed,
    decompress_array,
    n_values,
    lengths_to_offsets,
    get_segment_ids,
    find_runs,
    mix64,
    stable_argsort,
)

SHARD_BYTES = 2 << 20
FAN_OUT = 1024

_REPORT_SCHEMA = "receiver long, sender long, keys binary, counts binary, places binary"
_RESPONSE_SCHEMA = "shard long, receiver long, answers binary"


class KeyCounts(NamedTuple):
    """Ascending distinct keys, a count of each, and optionally the least place where it occurs.

    A shard reports places of 16 bits. Merged tallies have the shard's number above those.
    """

    keys: np.ndarray
    counts: np.ndarray
    places: np.ndarray | None = None


class ShardedDataset(NamedTuple):
    """Rows with a `shard` number below `count`, which depends on the row's content alone.

    The keys of their census have a bucket number below `count`, followed by `tag_bits` bits. A
    `compact` census compresses its messages, which pays where a shard's keys lie close together.
    """

    rows: DataFrame
    count: int
    fan_out: int
    tag_bits: int = 32
    compact: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, by: Sequence[str], count: int, fan_out: int = FAN_OUT
    ) -> ShardedDataset:
        return cls(
            rows.withColumn("shard", F.pmod(F.xxhash64(*by), F.lit(count))),
            count,
            fan_out,
        )

    def hops(self) -> list[ShuffleStage]:
        """The fewest hops, of even fan-out, after which all shards have been heard."""
        n_hops = next(n for n in range(1, 64) if self.fan_out**n >= self.count)
        radix = next(r for r in range(1, self.fan_out + 1) if r**n_hops >= self.count)
        return [
            ShuffleStage(
                n == 1, radix**n, radix ** (n_hops - n), self.tag_bits, self.compact
            )
            for n in range(1, n_hops + 1)
        ]

    def census(
        self,
        report: Callable[..., KeyCounts],
        conclude: Callable[[KeyCounts], np.ndarray],
        messages: DataFrame | None = None,
    ) -> DataFrame:
        """Merge what all shards know about each key, and tell each of them the conclusion.

        Args:
            report: gives the tally of a shard's `census_keys`.
            conclude: gives a 32-bit number for each key of a tally over the whole corpus.
            messages: if given, `report` gets those to its shard after the rows, as in `visit`.

        Returns:
            Messages for `visit`, from which `census_answers` reads the numbers.
        """
        hops = self.hops()

        def ask(shard: tuple, rows: pa.Table) -> pa.Table:
            return hops[0].send(shard[0].as_py(), report(rows))

        def ask_informed(rows: pa.Table, told: pa.Table) -> pa.Table:
            if not len(rows):
                return hops[0].send(
                    0, KeyCounts(np.zeros(0, np.uint64), np.zeros(0, np.int64))
                )
            return hops[0].send(rows["shard"][0].as_py(), report(rows, told))

        def answered(
            reports: DataFrame, hop: ShuffleStage, *further: ShuffleStage
        ) -> DataFrame:
            def pass_on(receiver: tuple, got: pa.Table) -> pa.Table:
                return further[0].send(receiver[0].as_py(), hop.merge(got)[0])

            def pass_back(got: pa.Table, told: pa.Table) -> pa.Table:
                return hop.answer(
                    got, lambda _: unpack_count_responses(told, hop.compact)
                )

            received = reports.groupBy("receiver")
            if not further:
                return received.applyInArrow(
                    lambda got: hop.answer(got, conclude), _RESPONSE_SCHEMA
                )
            answers = answered(received.applyInArrow(pass_on, _REPORT_SCHEMA), *further)
            return received.cogroup(answers.groupBy("shard")).applyInArrow(
                pass_back, _RESPONSE_SCHEMA
            )

        if messages is not None:
            return answered(self.visit(messages, ask_informed, _REPORT_SCHEMA), *hops)
        return answered(
            self.rows.groupBy("shard").applyInArrow(ask, _REPORT_SCHEMA), *hops
        )

    def visit(
        self,
        messages: DataFrame,
        function: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply a function to each shard's rows and the messages addressed to that shard."""
        together = self.rows.groupBy("shard").cogroup(messages.groupBy("shard"))
        return together.applyInArrow(function, schema)


class ShuffleStage(NamedTuple):
    """A step after which a receiver knows what `n_shards` shards say about `n_buckets` buckets."""

    is_first: bool
    n_shards: int
    n_buckets: int
    tag_bits: int = 32
    compact: bool = False

    def send(self, sender: int, tally: KeyCounts) -> pa.Table:
        """Divide a tally among the receivers."""
        digits = (tally.keys >> self.tag_bits).astype(np.int64) // self.n_buckets
        starts, _ = find_runs(digits)
        offsets = np.append(starts, len(digits))
        if self.compact:
            gaps = np.diff(tally.keys, prepend=tally.keys[:1])
            gaps[starts] = tally.keys[starts]
            tally = tally._replace(keys=gaps)
        packed = {
            name: (
                pa.nulls(len(starts), pa.binary())
                if values is None
                else _pack_segments(values.astype(kind), offsets, self.compact)
            )
            for name, values, kind in zip(KeyCounts._fields, tally, self._types())
        }
        receivers = sender // self.n_shards * self.n_shards + digits[starts]
        return pa.table(
            {"receiver": receivers, "sender": np.full(len(starts), sender), **packed}
        )

    def merge(self, reports: pa.Table) -> tuple[KeyCounts, np.ndarray]:
        """A receiver's tally, and where in it each reported key lies."""
        parts = zip(KeyCounts._fields, self._types())
        keys, counts, places = (
            _values(reports[name], kind, self.compact) for name, kind in parts
        )
        if self.compact:
            for gaps in np.split(keys, np.cumsum(self._n_keys(reports))):
                np.cumsum(gaps, out=gaps)
        order = stable_argsort(keys) if keys.itemsize == 4 else np.argsort(keys)
        starts, lengths = find_runs(keys[order])
        found_at = np.empty(len(keys), np.int64)
        found_at[order] = get_segment_ids(lengths)
        totals = np.minimum(
            np.add.reduceat(counts[order], starts, dtype=np.int64), 2**32 - 1
        )
        if len(places) and self.is_first:
            places = (
                np.repeat(reports["sender"].to_numpy(), self._n_keys(reports)) << 16
                | places
            )
        least = np.minimum.reduceat(places[order], starts) if len(places) else None
        return KeyCounts(keys[order[starts]], totals, least), found_at

    def answer(
        self, reports: pa.Table, conclude: Callable[[KeyCounts], np.ndarray]
    ) -> pa.Table:
        """Tell each sender the conclusions about its keys."""
        tally, found_at = self.merge(reports)
        offsets = lengths_to_offsets(self._n_keys(reports))
        answers = _pack_segments(
            conclude(tally).astype(np.uint32)[found_at], offsets, self.compact
        )
        senders = reports.select(["sender", "receiver"]).rename_columns(
            ["shard", "receiver"]
        )
        return senders.append_column("answers", answers)

    def _n_keys(self, reports: pa.Table) -> np.ndarray:
        if self.compact:
            return np.array(
                [n_values(message) for message in reports["counts"].to_pylist()], int
            )
        return pc.binary_length(reports["counts"]).to_numpy() // 4

    def _types(self) -> tuple[type, type, type]:
        # On the last hop the receiver is the bucket, which leaves only the tag of a key to send.
        keys = np.uint32 if self.n_buckets == 1 and self.tag_bits <= 32 else np.uint64
        return keys, np.uint32, np.uint16 if self.is_first else np.int64


def estimate_shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """How many shards of about this size the texts make. Runs a job over the column `text`."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 32
    total = docs.agg(F.sum(size)).first()[0] or 0
    return max(
        math.ceil(total / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def hashes_to_count_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Shorten hashes to a bucket number and a 32-bit tag.

    Buckets grow in number with the corpus, so at any size about one hash in ten thousand shares its
    key with another and is counted with it. Callers must be right regardless.
    """
    hashes = mix64(hashes)
    return ((hashes >> 32) * n_buckets >> 32 << 32) | (hashes & 0xFFFFFFFF)


def unpack_count_responses(messages: pa.Table, compact: bool = False) -> np.ndarray:
    """The conclusions about a shard's keys, in the order in which it reported them."""
    return _values(messages.sort_by("receiver")["answers"], np.uint32, compact)


def _pack_segments(values: np.ndarray, offsets: np.ndarray, compact: bool) -> pa.Array:
    if compact:
        return pa.array(
            [compressed(values[a:b]) for a, b in pairwise(offsets)], pa.binary()
        )
    return StringArray(values.view(np.uint8), offsets * values.itemsize).to_arrow()


def _values(messages: pa.ChunkedArray, kind: type, compact: bool) -> np.ndarray:
    if compact:
        parts = [
            decompress_array(message, kind)
            for message in messages.drop_null().to_pylist()
        ]
        return np.concatenate([np.zeros(0, kind), *parts])
    return StringArray.of(messages).data.view(kind)
