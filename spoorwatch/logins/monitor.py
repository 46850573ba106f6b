"""Login monitor that logs an alert for three consecutive failures and a line for each success."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoorwatch.functions.text import render_template
from spoorwatch.functions.times import Duration
from spoorwatch.logins.rules import (
    failure_alerts,
    consecutive_failures_pattern,
    is_success,
)
from spoorwatch.logins.streams import WATERMARK_DELAY, create_login_job
from spoorwatch.sources.readers import read_records, stream_records
from spoorwatch.sources.schemas import LOGIN
from spoorwatch.sources.sinks import write_monitor_output
from spoorwatch.streaming.event_stream import EventStream, Step

# Output templates for security alerts and successful logins.
ALERT_TEMPLATE = "🚨 安全告警: 用户[{user_id}] {message}，时间范围：{start_time} - {end_time}，建议：{suggestion}"
SUCCESS_TEMPLATE = "✅ 正常登录: 用户[{user_id}] 在 {timestamp_ms} 成功登录"

_COLUMNS = ("tag", "seq", "line")


def alert_lines(alerts: DataFrame, template: str = ALERT_TEMPLATE) -> DataFrame:
    """Format each alert as a row of `tag`, `seq` and `line`."""
    return alerts.select(F.lit("ALERT"), "last_seq", render_template(template)).toDF(
        *_COLUMNS
    )


def format_success_lines(
    logins: DataFrame, template: str = SUCCESS_TEMPLATE
) -> DataFrame:
    """Format each successful login as a row of `tag`, `seq` and `line`."""
    successes = logins.where(is_success())
    return successes.select(F.lit("SUCCESS"), "seq", render_template(template)).toDF(
        *_COLUMNS
    )


def run_monitor(
    spark: SparkSession, source_path: str, output_dir: str, file_format: str = "parquet"
) -> None:
    """Run the monitor in batch mode, overwriting any previous output."""
    logins = read_records(spark, source_path, LOGIN, file_format)
    write_monitor_output(
        lambda: alert_lines(failure_alerts(logins)),
        format_success_lines(logins),
        output_dir,
    )


def build_monitor_job(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    file_format: str = "parquet",
    delay: Duration = WATERMARK_DELAY,
) -> EventStream:
    """Build a streaming monitor job over a file source.

    Late logins raise no alerts, but late successes are still logged.
    """

    def on_step(step: Step) -> None:
        write_monitor_output(
            lambda: alert_lines(step.new_matches(failure_alerts)),
            format_success_lines(step.arrivals),
            output_dir,
            step.number,
        )

    logins = stream_records(spark, source_path, LOGIN, file_format)
    return create_login_job(
        logins, on_step, [consecutive_failures_pattern()], output_dir, delay
    )
