"""Run batch rules on a stream, producing the same matches as a batch run.

Each micro-batch is processed as a step. A step drops late events, advances the watermark, and
passes the finalized events to the rules: those at or before the watermark, whose order can no
longer change. Events that are not yet finalized, or are recent enough to be part of a future match,
are saved for the next step in a state table inside the checkpoint. Older events are evicted, which
also removes idle keys.

Keyed state functions would assign each key to a single Python task, cannot emit late rows and
cannot be flushed when the input ends. A state table avoids these limitations: matching stays in the
JVM, hot keys are split as in batch, and any number of rules share one query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spoorwatch.functions.conditions import any_of
from spoorwatch.functions.names import quoted
from spoorwatch.functions.times import MIN_TIMESTAMP, Duration, to_millis, wall_clock_ms
from spoorwatch.operators.hot_keys import known_input_size
from spoorwatch.operators.sequences import Sequences, preceding_max
from spoorwatch.plans.pattern import InvalidPattern, Pattern
from spoorwatch.sources.readers import empty_table
from spoorwatch.sources.sinks import run_concurrently
from spoorwatch.sources.storage import ProgressCheckpoint, cached

# Watermark delay for time-ordered input, where more events with the latest timestamp may arrive.
IN_ORDER = 1

ARRIVAL_TIME_COL = "arrival_ms"

# Flags for whether an event arrived in this step, and whether it is on time and needed by a rule.
_FLAG_COLS = ("_is_arrival", "_is_known")


class Retention(NamedTuple):
    """A policy retaining events that match `condition` until `duration` behind the watermark."""

    condition: Column
    duration: Duration


class Feed(NamedTuple):
    """One input of a multi-input stream, selected by `condition`, with its own watermark.

    Rules wait for the slowest feed. To limit state growth in the meantime, `digest` can
    pre-aggregate the feed's own finalized events into the rows the rules need. Those rows must use
    the stream's columns, match no feed's condition, and depend only on events less than `lookback`
    before their timestamp.
    """

    condition: Column
    digest: Callable[[DataFrame], DataFrame] | None = None
    lookback: Duration = 0


def retention_for(patterns: Iterable[Pattern]) -> list[Retention]:
    """Return the retention policies a stream needs to find every match of the patterns."""
    retention = [Retention(pattern.relevant, pattern.bound) for pattern in patterns]
    if any(duration is None for _, duration in retention):
        raise InvalidPattern("on a stream, a pattern needs a time bound")
    return retention


@dataclass(frozen=True)
class Step:
    """The rule input for one step. Steps may be retried, so key writes by `number` for idempotency.

    Attributes:
        arrivals: all events received in this step, including late ones.
        settled: the retained events up to the new watermark, including events from earlier steps
            that could start a new match.
        previous_watermark: the watermark at the start of this step, or None if not yet set.
    """

    number: int
    arrivals: DataFrame
    settled: DataFrame
    previous_watermark: int | None

    def is_new(self, time: str) -> Column:
        """Return whether `time` is after the previous watermark. False for late arrivals."""
        return F.expr(_is_after(time, self.previous_watermark))

    def new_matches(self, rule: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply `rule` to finalized events, keeping matches ending after the previous watermark."""
        return rule(self.settled).where(self.is_new("end_time"))


@dataclass(frozen=True)
class _Progress:
    step: int = -1
    batch_id: int = -1
    watermark: int | None = None
    latest: Sequence[int | None] = ()
    is_finishing: bool = False


class EventStream:
    """A resumable job that calls `on_step` as the events of a streaming DataFrame are finalized.

    Args:
        time: the event-time column, in epoch milliseconds.
        delay: the watermark delay. The watermark is the maximum event time of earlier micro-batches
            minus the delay, and an event at or before it is late.
        retention: which events the rules need, and for how long.
        checkpoint: a directory on shared storage, used only by this job.
        feeds: the inputs that make up `events` if it is a union. Any feed may run ahead.
    """

    def __init__(
        self,
        events: DataFrame,
        on_step: Callable[[Step], Any],
        *,
        time: str,
        delay: Duration,
        retention: Sequence[Retention],
        checkpoint: str,
        feeds: Sequence[Feed] = (),
    ) -> None:
        self._events = events
        self._on_step = on_step
        self._checkpoint = checkpoint
        self._time = time
        self._delay_ms = to_millis(delay)
        self._retention = retention
        self._is_needed = any_of(condition for condition, _ in retention)
        self._feeds = feeds or [Feed(F.lit(True))]
        self._latest_times = [
            F.max(F.when(feed.condition, F.col(time))) for feed in self._feeds
        ]
        self._record = ProgressCheckpoint(events.sparkSession, f"{checkpoint}/progress")

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the job, passing any keyword arguments to `DataStreamWriter.trigger`."""
        if self._progress().is_finishing:
            self.settle()
        writer = self._events.writeStream.foreachBatch(self._on_batch)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self._checkpoint}/query")

    def drain(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def finish(self) -> None:
        """Drain the job and flush its buffered events at the end of the input."""
        self.drain()
        self.settle()

    def settle(self) -> None:
        """Flush a stopped job's buffered events by advancing the watermark to the latest event.

        The job can be resumed afterwards, but events at or before that time are then late.
        """
        progress = self._progress()
        final_watermark = _max_timestamp(progress.watermark, *progress.latest)
        if progress.step < 0 or (
            self._retention and final_watermark != progress.watermark
        ):
            # Save the flag first so recovery retries this step before a batch can reuse its number.
            self._record.save(asdict(replace(progress, is_finishing=True)))
            empty_df = empty_table(self._events.sparkSession, self._events.schema)
            self._run_step(empty_df, progress, settle_until=final_watermark)

    def backfill(self, history: DataFrame, until: int) -> None:
        """Process historical events before `until` as the first step, if no step has run yet."""
        progress = self._progress()
        if progress.step < 0:
            history = history.where(F.col(self._time) < until).select(
                *self._events.columns
            )
            self._run_step(history, progress, settle_until=until - 1)

    def _progress(self) -> _Progress:
        return _Progress(
            **self._record.load() or {"latest": [None] * len(self._latest_times)}
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        progress = self._progress()
        if batch_id < progress.batch_id:
            raise RuntimeError(f"{self._checkpoint} has lost part of its content")
        # Spark replays a batch if the job failed between saving the step and committing the batch.
        if batch_id > progress.batch_id:
            # Affects only the stream's cloned session, whose caches are too short-lived to benefit
            # from compression.
            batch.sparkSession.conf.set(
                "spark.sql.inMemoryColumnarStorage.compressed", False
            )
            self._run_step(batch, replace(progress, batch_id=batch_id))

    def _run_step(
        self, arrivals: DataFrame, previous: _Progress, settle_until: int | None = None
    ) -> None:
        spark = arrivals.sparkSession
        step_number = previous.step + 1
        with ExitStack() as caches:
            events = caches.enter_context(
                cached(self._with_carried(arrivals, previous))
            )
            n_valid, *times = events.agg(
                F.count_if("_is_known"), *self._latest_times
            ).collect()[0]
            latest = list(map(_max_timestamp, previous.latest, times))
            candidate = (
                None
                if None in latest
                else _subtract_millis(min(latest), self._delay_ms)
            )
            watermark = _max_timestamp(previous.watermark, candidate, settle_until)
            progress = _Progress(step_number, previous.batch_id, watermark, latest)

            arrivals, valid_df = (
                events.where(flag).drop(*_FLAG_COLS) for flag in _FLAG_COLS
            )
            feed_watermarks = map(self._feed_watermarks, (previous, progress))
            for feed, start_ms, end_ms in zip(self._feeds, *feed_watermarks):
                if feed.digest:
                    with known_input_size(n_valid):
                        compacted_df = self._digested(valid_df, feed, start_ms, end_ms)
                    valid_df = caches.enter_context(cached(compacted_df))

            def emit() -> None:
                finalized_df = valid_df.where(~self._is_after(watermark))
                with known_input_size(n_valid):
                    self._on_step(
                        Step(step_number, arrivals, finalized_df, previous.watermark)
                    )

            run_concurrently(
                spark, emit, lambda: self._carry(valid_df, watermark, step_number)
            )
        self._record.save(asdict(progress))

    def _with_carried(self, arrivals: DataFrame, previous: _Progress) -> DataFrame:
        """Union new events with the previous step's state and add `_FLAG_COLS`."""
        feed_watermarks = zip(self._feeds, self._feed_watermarks(previous))
        is_on_time = any_of(
            feed.condition & self._is_after(wm) for feed, wm in feed_watermarks
        )
        df = arrivals.withColumns(
            dict(zip(_FLAG_COLS, [F.lit(True), self._is_needed & is_on_time]))
        )
        if not self._retention or previous.step < 0:
            return df
        reader = arrivals.sparkSession.read.schema(self._events.schema)
        state_df = reader.parquet(self._carried_after(previous.step))
        return df.union(state_df.selectExpr("*", "false", "true"))

    def _feed_watermarks(self, progress: _Progress) -> list[int | None]:
        feed_watermarks = [
            _subtract_millis(latest, self._delay_ms) for latest in progress.latest
        ]
        return [
            _max_timestamp(progress.watermark, watermark)
            for watermark in feed_watermarks
        ]

    def _digested(
        self, events: DataFrame, feed: Feed, start_ms: int | None, end_ms: int | None
    ) -> DataFrame:
        """Add a feed's pre-aggregated rows between two watermarks and evict its expired events."""
        aggregated_df = feed.digest(
            events.where(feed.condition & ~self._is_after(end_ms))
        )
        is_recent = self._is_after(_subtract_millis(end_ms, to_millis(feed.lookback)))
        return events.where(~feed.condition | is_recent).unionByName(
            aggregated_df.where(self._is_after(start_ms)), allowMissingColumns=True
        )

    def _is_after(self, time_ms: int | None) -> Column:
        return F.expr(_is_after(self._time, time_ms))

    def _carry(self, events: DataFrame, watermark: int | None, step: int) -> None:
        if self._retention:
            should_retain = any_of(
                condition
                & self._is_after(_subtract_millis(watermark, to_millis(duration)))
                for condition, duration in self._retention
            )
            events.where(should_retain).write.parquet(
                self._carried_after(step), mode="overwrite"
            )

    def _carried_after(self, step: int) -> str:
        """Return a step's state path. Two paths alternate so a failed step's input stays intact."""
        return f"{self._checkpoint}/carried-{step % 2}"


class ArrivalTimeStream(EventStream):
    """A processing-time `EventStream` that stamps events with the wall-clock time in `arrival_ms`.

    Events are never late and never wait for the watermark. Events in a micro-batch share one
    timestamp, so the rules' tiebreaker determines their order.
    """

    def __init__(
        self,
        events: DataFrame,
        on_step: Callable[[Step], Any],
        *,
        retention: Sequence[Retention],
        checkpoint: str,
    ) -> None:
        df = events.withColumn(ARRIVAL_TIME_COL, wall_clock_ms())
        super().__init__(
            df,
            on_step,
            time=ARRIVAL_TIME_COL,
            delay=0,
            retention=retention,
            checkpoint=checkpoint,
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        watermark = self._progress().watermark
        if watermark is not None:
            # Clamp the timestamp so a backward clock adjustment cannot make events late.
            batch = batch.withColumn(
                ARRIVAL_TIME_COL, F.greatest(ARRIVAL_TIME_COL, F.lit(watermark + 1))
            )
        super()._on_batch(batch, batch_id)


class PerEventWatermarkStream(EventStream):
    """An `EventStream` that advances the watermark after each event, ordered by `arrival_order`.

    This makes lateness independent of micro-batch boundaries. Events that are late within their own
    batch appear in `Step.arrivals` with a null event time.
    """

    def __init__(
        self,
        events: DataFrame,
        on_step: Callable[[Step], Any],
        *,
        arrival_order: Sequence[str],
        **kwargs: Any,
    ) -> None:
        super().__init__(events, on_step, **kwargs)
        self._arrival_order = arrival_order

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        time_col = quoted(self._time)
        with cached(batch):
            with known_input_size(batch.count()):
                ordered_events = Sequences.of(batch, [], self._arrival_order)
            watermark = preceding_max(f"try_subtract({time_col}, {self._delay_ms})")
            watermarked_df = ordered_events.running(
                _watermark=watermark
            ).rows.withColumn(
                self._time, F.expr(f"if({time_col} <= _watermark, NULL, {time_col})")
            )
            super()._on_batch(
                watermarked_df.select(*map(quoted, batch.columns)), batch_id
            )


def _is_after(time: str, time_ms: int | None) -> str:
    """Build the SQL predicate `time > time_ms`, treating None as earlier than any timestamp."""
    if time_ms is None:
        return f"{quoted(time)} IS NOT NULL"
    # Compare arrays: Spark inlines scalar literals in generated code, forcing a recompile per step.
    return f"array(bigint({quoted(time)})) > array({time_ms}L)"


def _subtract_millis(time_ms: int | None, millis: int) -> int | None:
    return (
        None
        if time_ms is None or time_ms - millis < MIN_TIMESTAMP
        else time_ms - millis
    )


def _max_timestamp(*timestamps: int | None) -> int | None:
    return max((ts for ts in timestamps if ts is not None), default=None)
