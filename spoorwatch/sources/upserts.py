"""Upserts into a partitioned Parquet table."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession

from spoorwatch.sources.readers import empty_table
from spoorwatch.sources.sinks import write_table
from spoorwatch.sources.storage import ProgressCheckpoint


class UpsertTable:
    """A copy-on-write table that applies each versioned batch of changes exactly once.

    An upsert rewrites only the affected partitions. It writes each one to an inactive directory,
    then commits the version and the new active directories in a single checkpoint write. A run that
    fails before the commit leaves the table unchanged.

    `partition` is an integer expression with bounded cardinality. It must evaluate to the same
    value for all rows that share a merge key.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition: Column
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition = partition
        self._record = ProgressCheckpoint(spark, f"{path}/_progress")

    def has(self, version: int) -> bool:
        """Return whether this version or a later one has been committed."""
        last_commit = self._record.load()
        return last_commit is not None and version <= last_commit["version"]

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        paths = [
            f"{self._path}/part={part}/copy={copy}"
            for part, copy in self._current_copies().items()
            if partitions is None or part in partitions
        ]
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def upsert(
        self, version: int, changes: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge `changes` into the table, unless the version is already committed.

        `changes` is evaluated twice, so it should be cheap to read. `merge` reduces the union of
        existing rows and changes to one row per key.
        """
        if not self.has(version):
            affected = {
                part for (part,) in changes.select(self._partition).distinct().collect()
            }
            self.replace(
                version, merge(self.read(affected).unionByName(changes)), affected
            )

    def replace(
        self, version: int, rows: DataFrame, partitions: Collection[int]
    ) -> None:
        """Overwrite `partitions` with `rows`, which must span exactly those partitions."""
        if self.has(version):
            return
        copies = self._current_copies()
        copies.update({part: 1 - copies.get(part, 1) for part in partitions})
        if partitions:
            copy = self._partition.isin(
                [part for part in partitions if copies[part]]
            ).cast("int")
            writer = rows.withColumns({"part": self._partition, "copy": copy}).write
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self._path, mode="overwrite", partitionBy=["part", "copy"]
            )
        self._record.save(
            {
                "version": version,
                "copies": list(copies.items()),
                "touched": list(partitions),
            }
        )

    def last_touched(self) -> list[int]:
        """Return the partitions rewritten by the latest version."""
        return (self._record.load() or {}).get("touched", [])

    def _current_copies(self) -> dict[int, int]:
        return dict((self._record.load() or {}).get("copies", []))


class MergeOnReadTable:
    """An `UpsertTable` wrapper that avoids rewriting most partitions on frequent small upserts.

    Changes are stored as separate deltas and merged at read time. Every `compact_every` versions,
    the deltas are compacted into the base table and their directories are reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 50,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._compact_every = compact_every
        self._base = UpsertTable(spark, f"{path}/base", schema, partition)
        self._record = ProgressCheckpoint(spark, f"{path}/_progress")

    def read(self) -> DataFrame:
        """Read the base table merged with any pending changes."""
        return self._merge(
            self._base.read().unionByName(self._changes(self._pending()))
        )

    def upsert(self, version: int, changes: DataFrame) -> None:
        """Apply `changes`, unless this version or a later one is already committed."""
        pending = self._pending()
        if self._base.has(version) or (pending and version <= pending[-1]):
            return
        write_table(self._merge(changes), f"{self._path}/changes/{len(pending)}")
        pending.append(version)
        self._record.save({"versions": pending})
        if len(pending) >= self._compact_every:
            self._base.upsert(version, self._changes(pending), self._merge)

    def _pending(self) -> list[int]:
        versions = (self._record.load() or {}).get("versions", [])
        return [] if versions and self._base.has(versions[-1]) else versions

    def _changes(self, pending: list[int]) -> DataFrame:
        if not pending:
            return empty_table(self._spark, self._schema)
        paths = [f"{self._path}/changes/{slot}" for slot in range(len(pending))]
        return self._spark.read.schema(self._schema).parquet(*paths)
