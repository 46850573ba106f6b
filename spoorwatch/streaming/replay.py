"""Replay stored tables through streaming jobs to simulate their live output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoorwatch.sources.sinks import run_concurrently, write_lines
from spoorwatch.sources.storage import Folder, new_work_dir
from spoorwatch.streaming.event_stream import EventStream


class Replay:
    """A file source that delivers a table's rows, unchanged, one numbered batch at a time.

    `piece` assigns each row its batch ID. All batches are staged up front, and each is delivered by
    moving its directory to the source location.
    """

    def __init__(
        self,
        rows: DataFrame,
        piece: Column,
        file_format: str = "parquet",
        columns: list[str] | None = None,
    ) -> None:
        self._spark = rows.sparkSession
        self._format = file_format
        root = new_work_dir(self._spark, "replay")
        batched_df = rows.select(*columns or rows.columns, piece.alias("piece"))
        if file_format == "text":
            _write_text_batches(batched_df, f"{root}/waiting")
        else:
            batched_df.write.save(f"{root}/waiting", file_format, partitionBy="piece")
        self._schema = batched_df.drop("piece").schema
        self._folder = Folder(self._spark, root)
        partition_dirs = self._folder.names("waiting/piece=*")
        self.pieces = sorted(
            int(name.removeprefix("piece=")) for name in partition_dirs
        )
        self.location = f"{root}/arrived/*"

    @classmethod
    def in_order_of(
        cls,
        rows: DataFrame,
        column: str,
        n_batches: int = 3,
        file_format: str = "parquet",
        columns: list[str] | None = None,
    ) -> Replay:
        """Create a replay of similarly sized batches, range-partitioned by a numeric column."""
        bounds = rows.approxQuantile(
            column, [n / n_batches for n in range(1, n_batches)], 0.01
        )
        batch_id = sum(
            [(F.col(column) > bound).cast("int") for bound in bounds], F.lit(0)
        )
        return cls(rows, batch_id, file_format, columns)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the delivered batches."""
        return self._spark.readStream.load(self.location, self._format, self._schema)

    def deliver(self, piece: int) -> None:
        self._folder.move(f"waiting/piece={piece}", f"arrived/{piece}")


def replay_batches(drain: Callable[[], object], *replays: Replay) -> None:
    """Deliver one batch from each replay per round, calling `drain` after each round.

    The job is stopped during delivery, so it never reads a partial batch. It resumes from its
    checkpoint each round, like a scheduled job.
    """
    for batch_ids in zip_longest(*[replay.pieces or [None] for replay in replays]):
        for replay, batch_id in zip(replays, batch_ids):
            if batch_id is not None:
                replay.deliver(batch_id)
        drain()


def replay_to_completion(job: EventStream, *replays: Replay) -> None:
    """Run a job over all replay batches, then flush its buffered events."""
    replay_batches(job.drain, *replays)
    job.settle()


def _write_text_batches(df: DataFrame, path: str) -> None:
    def write_batch(piece: int) -> None:
        lines = df.where(F.col("piece") == piece).drop("piece")
        write_lines(lines, f"{path}/piece={piece}")

    if batch_ids := df.select("piece").distinct().collect():
        run_concurrently(
            df.sparkSession, *[partial(write_batch, piece) for (piece,) in batch_ids]
        )
