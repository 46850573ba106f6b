"""Working directories and small metadata files on the cluster's shared storage."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory, which survives executor loss."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or _get_fallback_checkpoint_dir(
        spark
    )
    return f"{root.rstrip('/')}/spoorwatch/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a working directory and read it back, truncating its lineage."""
    path = new_work_dir(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


class Folder:
    """A directory on any Hadoop-compatible file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str = ".") -> bool:
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._files.globStatus(self._child(pattern))
        ]

    def move(self, name: str, new_name: str) -> None:
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._child(name), target):
            raise OSError(f"could not move {name} to {target}")

    def read(self, name: str) -> bytes:
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, name: str, content: bytes) -> None:
        with closing(self._files.create(self._child(name), True)) as stream:
            stream.write(content)

    def _child(self, name: str) -> Any:
        return self._new_path(self._root, name)


class ProgressCheckpoint:
    """A small JSON checkpoint of a job's progress. Supports one writer at a time.

    Saves alternate between two files, so an interrupted save leaves the previous state readable,
    even on object stores, which lack atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def load(self) -> dict | None:
        """Return the most recently saved state, or None if there is none."""
        return self._latest()[1]

    def save(self, state: dict) -> None:
        version = self._latest()[0] + 1
        self._folder.write(f"{version % 2}.json", json.dumps([version, state]).encode())

    def _latest(self) -> list:
        checkpoints = [[0, None]]
        for name in self._folder.names("[01].json"):
            with suppress(json.JSONDecodeError):
                checkpoints.append(json.loads(self._folder.read(name)))
        return max(checkpoints)


def _get_fallback_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spoorwatch-"))
    return sc.getCheckpointDir()
