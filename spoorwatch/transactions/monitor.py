"""Transaction monitor that writes three rules' alerts and an audit log as tagged text outputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoorwatch.functions.text import money, render_template, prefix_with_tag
from spoorwatch.functions.times import Duration, clock_text
from spoorwatch.operators.matching import match_all
from spoorwatch.plans.pattern import Pattern
from spoorwatch.sources.readers import read_records, stream_records
from spoorwatch.sources.schemas import TRANSACTION
from spoorwatch.sources.sinks import append_step, write_monitor_output
from spoorwatch.streaming.event_stream import (
    ARRIVAL_TIME_COL,
    IN_ORDER,
    ArrivalTimeStream,
    EventStream,
    Step,
    retention_for,
)
from spoorwatch.transactions import rules
from spoorwatch.transactions.rules import TRANSACTION_TIME_COL

# The monitor's output format for each tag.
LINE_TEMPLATES = {
    "ALERT": (
        "🚨 [{clock}] 可疑交易告警: 用户[{user_id}] {alert_type}，总金额:{total}，交易次数:{n_events}，检测方式:{method}"
    ),
    "TRANSACTION": "💰 [{clock}] 交易事件: 用户[{user_id}] 金额:{amount} 类型:{transaction_type}",
    "QUICK_PATTERN": "⚡ [{clock}] 快速交易模式: 用户在1分钟内进行了2笔大额交易",
    "HIGH_FREQUENCY": "📊 [{clock}] 高频交易模式: 用户在30分钟内进行了{n_events}笔交易",
}


class LineStyle(NamedTuple):
    """Output formatting options: the display time zone and overrides for `LINE_TEMPLATES`.

    Any template may reference `clock`, `user_id` and `count` (the number of events for the line).
    """

    time_zone: str = "UTC"
    templates: Mapping[str, str] = LINE_TEMPLATES


def monitor_patterns() -> dict[str, Pattern]:
    """Return the monitor's patterns, keyed by output tag."""
    return {
        "ALERT": rules.large_transactions_pattern(),
        "QUICK_PATTERN": rules.quick_pair_pattern(),
        "HIGH_FREQUENCY": rules.high_frequency_pattern(),
    }


def monitor_matches(
    transactions: DataFrame,
    time: str = TRANSACTION_TIME_COL,
    longest_per_end: bool = False,
) -> DataFrame:
    """Find matches for all monitor rules, using `time` as the timestamp column."""
    return match_all(
        transactions,
        monitor_patterns(),
        key="user_id",
        time=time,
        carry=["seq", "amount"],
        with_events=True,
        longest_per_end=longest_per_end,
    )


class LineFormatter:
    """Formats matches and transactions as rows with a `tag`, a `line` and source event metadata.

    A streaming job creates one instance and reuses it across steps.
    """

    _COLUMNS = (
        "tag user_id first_seq last_seq start_time end_time n_events line".split()
    )

    def __init__(
        self, time: str = TRANSACTION_TIME_COL, style: LineStyle = LineStyle()
    ) -> None:
        if unknown_tags := style.templates.keys() - LINE_TEMPLATES.keys():
            raise ValueError(f"there are no lines tagged {sorted(unknown_tags)}")
        templates = {**LINE_TEMPLATES, **style.templates}
        values = {
            "clock": clock_text(F.col("end_time"), style.time_zone),
            "count": F.col("n_events"),
            "alert_type": F.lit(rules.ALERT_TYPE),
            "total": money(
                F.expr("events[0].amount + events[1].amount + events[2].amount")
            ),
            "method": F.lit(rules.DETECTION_METHOD),
        }
        line_exprs = [
            F.when(
                F.col("pattern") == tag,
                prefix_with_tag(tag, render_template(template, **values)),
            )
            for tag, template in templates.items()
            if tag != "TRANSACTION"
        ]
        match_cols = [
            "user_id",
            "first_event.seq",
            "last_event.seq",
            "start_time",
            "end_time",
        ]
        self._alert = [
            "pattern",
            *match_cols,
            "n_events",
            F.coalesce(*line_exprs).alias("line"),
        ]
        audit_message = render_template(
            templates["TRANSACTION"],
            clock=clock_text(F.col(time), style.time_zone),
            count=F.lit(1),
            amount=money(F.col("amount")),
        )
        audit_cols = ["user_id", "seq", "seq", time, time, F.lit(1).cast("long")]
        line = prefix_with_tag("TRANSACTION", audit_message).alias("line")
        self._audit = [F.lit("TRANSACTION"), *audit_cols, line]

    def alert_lines(self, matches: DataFrame) -> DataFrame:
        return matches.select(self._alert).toDF(*self._COLUMNS)

    def audit_lines(self, transactions: DataFrame) -> DataFrame:
        return transactions.select(self._audit).toDF(*self._COLUMNS)


def run_monitor(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: str = "parquet",
    style: LineStyle = LineStyle(),
) -> None:
    """Run the monitor in batch mode over stored transactions, overwriting any previous output."""
    transactions = read_records(spark, source, TRANSACTION, file_format)
    formatter = LineFormatter(style=style)
    write_monitor_output(
        lambda: formatter.alert_lines(monitor_matches(transactions)),
        formatter.audit_lines(transactions),
        output,
    )


def create_monitor_job(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: str = "parquet",
    delay: Duration = IN_ORDER,
    style: LineStyle = LineStyle(),
) -> EventStream:
    """Create a streaming monitor over a source directory, using `system_timestamp` as event time.

    The output matches `run_monitor` as long as records arrive in event-time order, or at most
    `delay` out of order.
    """
    return EventStream(
        stream_records(spark, source, TRANSACTION, file_format),
        _create_step_writer(TRANSACTION_TIME_COL, output, style),
        time=TRANSACTION_TIME_COL,
        delay=delay,
        retention=retention_for(monitor_patterns().values()),
        checkpoint=f"{output}/checkpoint",
    )


def create_processing_time_job(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: str = "parquet",
    style: LineStyle = LineStyle(),
    longest_per_end: bool = True,
) -> EventStream:
    """Create a streaming monitor that uses processing time for ordering, windows and timestamps.

    A backlog arrives all at once, so every run of transactions in an account's history would match.
    To limit output, only the longest match ending at each transaction is emitted by default.
    """
    return ArrivalTimeStream(
        stream_records(spark, source, TRANSACTION, file_format),
        _create_step_writer(ARRIVAL_TIME_COL, output, style, longest_per_end),
        retention=retention_for(monitor_patterns().values()),
        checkpoint=f"{output}/checkpoint",
    )


def backfill_and_create_alert_job(
    history: DataFrame,
    live: DataFrame,
    cutover_ms: int,
    output: str,
    delay: Duration = IN_ORDER,
) -> EventStream:
    """Backfill large-transaction alerts before `cutover_ms` and return the live streaming job.

    Both write to the `alerts` table. The last minutes of history seed the stream's state, so alerts
    spanning the cutover are also detected. `phase` is 'backfill', 'bridge' or 'live'.
    """
    phase = (
        F.when(F.col("end_time") < cutover_ms, "backfill")
        .when(F.col("start_time") < cutover_ms, "bridge")
        .otherwise("live")
    )

    def on_step(step: Step) -> None:
        alerts = step.new_matches(rules.large_transactions).withColumn("phase", phase)
        append_step(alerts, f"{output}/alerts", step.number)

    job = EventStream(
        live,
        on_step,
        time=TRANSACTION_TIME_COL,
        delay=delay,
        retention=retention_for([rules.large_transactions_pattern()]),
        checkpoint=f"{output}/checkpoint",
    )
    job.backfill(history, until=cutover_ms)
    return job


def _create_step_writer(
    time: str, output: str, style: LineStyle, longest_per_end: bool = False
) -> Callable[[Step], None]:
    formatter = LineFormatter(time, style)
    rule = partial(monitor_matches, time=time, longest_per_end=longest_per_end)

    def on_step(step: Step) -> None:
        write_monitor_output(
            lambda: formatter.alert_lines(step.new_matches(rule)),
            formatter.audit_lines(step.arrivals),
            output,
            step.number,
        )

    return on_step
