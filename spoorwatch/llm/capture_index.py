"""A two-level sorted index of text lines: compressed blocks plus a sparse block index.

Lines of the form `<key> <entry>` are range-partitioned into shards. Each shard has a data file with
one gzip member per block, and an index file with each block's first key and byte range. A lookup
binary-searches the block index, range-reads one block and binary-searches that block.
"""

from __future__ import annotations

import gzip
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoorwatch.llm.files import make_folder, open_folder
from spoorwatch.llm.tables import map_rows, get_shuffle_partitions

BLOCK_LINES = 1000

_SHARD_SCHEMA = "first_key string, last_key string, shard string"


def write_index(
    entries_df: DataFrame, location: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of `key` and `entry` rows to `location`.

    Keys must not contain whitespace, and entries must not contain line breaks.

    Each shuffle partition produces one shard, and a hot key can span several shards. Spark commits
    the `shards` manifest last. It lists the files of successful tasks, and only those are read.
    """

    def write_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        if not (block := list(islice(rows, block_lines))):
            return
        folder = make_folder(location)
        shard_id = uuid.uuid4().hex
        first_key = block[0][0]
        with (
            folder.open_output_stream(
                f"{shard_id}.cdx.gz", compression=None
            ) as data_file,
            folder.open_output_stream(f"{shard_id}.idx") as index_file,
        ):
            while block:
                lines = "".join(f"{key} {entry}\n" for key, entry in block)
                member = gzip.compress(lines.encode(), 6, mtime=0)
                index_file.write(
                    f"{block[0][0]} {data_file.tell()} {len(member)}\n".encode()
                )
                data_file.write(member)
                last_key, block = block[-1][0], list(islice(rows, block_lines))
        yield first_key, last_key, shard_id

    index_df = entries_df.select("key", "entry")
    index_df = index_df.repartitionByRange(
        get_shuffle_partitions(entries_df), "key", "entry"
    )
    shards_df = map_rows(
        index_df.sortWithinPartitions("key", "entry"), write_shard, _SHARD_SCHEMA
    )
    shards_df.write.parquet(f"{location}/shards")


def find_entries(keys_df: DataFrame, location: str) -> DataFrame:
    """Return all indexed `key` and `entry` rows for the distinct `key` values in `keys_df`."""
    spark = keys_df.sparkSession
    # Safe to collect: there is one row per partition of the job that wrote the index.
    manifest = spark.read.schema(_SHARD_SCHEMA).parquet(f"{location}/shards").collect()
    manifest_broadcast = spark.sparkContext.broadcast(sorted(map(tuple, manifest)))

    def route_to_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        ranges = manifest_broadcast.value
        for (key,) in rows:
            start = bisect_left(ranges, key, key=itemgetter(1))
            for _, _, shard_id in ranges[
                start : bisect_right(ranges, key, key=itemgetter(0))
            ]:
                yield shard_id, key

    def lookup_keys(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard_id, shard_rows in groupby(rows, itemgetter(0)):
            folder = open_folder(location)
            with (
                folder.open_input_file(f"{shard_id}.idx") as index_file,
                folder.open_input_file(f"{shard_id}.cdx.gz") as data_file,
            ):
                reader = _ShardReader(index_file.read(), data_file)
                for _, key in shard_rows:
                    yield from reader.find(key)

    distinct_keys_df = keys_df.select("key").where(F.isnotnull("key")).distinct()
    routed_df = map_rows(distinct_keys_df, route_to_shards, "shard string, key string")
    routed_df = routed_df.repartition(get_shuffle_partitions(keys_df), "shard")
    return map_rows(
        routed_df.sortWithinPartitions("shard", "key"),
        lookup_keys,
        "key string, entry string",
    )


class _ShardReader:
    """Reads one shard, caching the last block so that ascending lookups read each block once."""

    def __init__(self, block_index: bytes, data_file: pa.NativeFile) -> None:
        self._directory = _split_lines(block_index)
        self._blocks = data_file
        self._place, self._lines = None, []

    def find(self, key: str) -> Iterator[list[str]]:
        # Matching lines may begin in the block before the first one that starts with this key.
        start, end = _equal_range(self._directory, key)
        for _, byte_range in self._directory[max(start - 1, 0) : end]:
            if byte_range != self._place:
                offset, length = map(int, byte_range.split())
                block = gzip.decompress(self._blocks.read_at(length, offset))
                self._place, self._lines = byte_range, _split_lines(block)
            yield from self._lines[slice(*_equal_range(self._lines, key))]


def _split_lines(content: bytes) -> list[list[str]]:
    return [line.split(" ", 1) for line in content.decode().split("\n")[:-1]]


def _equal_range(lines: list[list[str]], key: str) -> tuple[int, int]:
    return bisect_left(lines, key, key=itemgetter(0)), bisect_right(
        lines, key, key=itemgetter(0)
    )
