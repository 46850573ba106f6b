"""Metrics for tuning the run length, time window and watermark delay of the login rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoorwatch.functions.times import DAY_MS, HOUR_MS, MAX_TIMESTAMP
from spoorwatch.logins.rules import LOGIN_TIME_COL, failed
from spoorwatch.operators.matching import match_all
from spoorwatch.operators.reports import build_summary_rows
from spoorwatch.operators.sequences import Sequences, preceding_max
from spoorwatch.plans.pattern import Pattern

RUN_LENGTHS = (3, 4, 5)
WINDOWS_MS = (30_000, 300_000, HOUR_MS, DAY_MS)
WATERMARK_DELAYS_MS = (1000, 5000, 30_000, 300_000, HOUR_MS, DAY_MS)


def compute_failure_run_durations(
    logins: DataFrame, lengths: Sequence[int] = RUN_LENGTHS
) -> DataFrame:
    """Return `user_id`, `run_length` and `span_ms` for consecutive-failure runs of any duration."""
    is_failure = failed()
    patterns = {
        str(length): Pattern.run_of(length, is_failure, strict=True)
        for length in lengths
    }
    return match_all(
        logins, patterns, key="user_id", time=LOGIN_TIME_COL, carry=["seq"]
    ).select(
        "user_id",
        F.col("n_events").cast("int").alias("run_length"),
        F.coalesce(
            F.try_subtract("end_time", "start_time"), F.lit(MAX_TIMESTAMP)
        ).alias("span_ms"),
    )


def sweep_time_windows(
    logins: DataFrame,
    lengths: Sequence[int] = RUN_LENGTHS,
    windows_ms: Sequence[int] = WINDOWS_MS,
) -> DataFrame:
    """Count the alerts and alerted accounts that each run length and time window would produce."""
    per_account = (
        compute_failure_run_durations(logins, lengths)
        .groupBy("user_id", "run_length")
        .agg(
            *[
                F.count_if(F.col("span_ms") < window).alias(f"under_{window}")
                for window in windows_ms
            ]
        )
    )

    def build_row(length: int, window: int) -> dict:
        n_matches = F.when(F.col("run_length") == length, F.col(f"under_{window}"))
        return {
            "run_length": length,
            "within_ms": F.lit(window).cast("long"),
            "n_matches": F.coalesce(F.sum(n_matches), F.lit(0)),
            "n_accounts": F.count_if(n_matches > 0),
        }

    return build_summary_rows(
        per_account, [build_row(n, window) for n in lengths for window in windows_ms]
    )


def estimate_failure_duration_quantiles(
    logins: DataFrame, lengths: Sequence[int] = RUN_LENGTHS
) -> DataFrame:
    """Estimate the p50, p90 and p99 run durations, with a rank error of at most 0.01%."""
    quantiles = F.percentile_approx("span_ms", [0.5, 0.9, 0.99], accuracy=10_000)
    return (
        compute_failure_run_durations(logins, lengths)
        .groupBy("run_length")
        .agg(
            F.count("*").alias("n_runs"),
            *[
                quantiles[index].alias(f"p{p}_ms")
                for index, p in enumerate((50, 90, 99))
            ],
        )
    )


def sweep_watermark_delays(
    logins: DataFrame, delays_ms: Sequence[int] = WATERMARK_DELAYS_MS
) -> DataFrame:
    """Count the logins each delay would drop if the watermark advanced after every event."""
    events = logins.select("seq", LOGIN_TIME_COL, failed().alias("failed"))
    events = (
        Sequences.of(events, [], ["seq"])
        .running(latest=preceding_max(LOGIN_TIME_COL))
        .rows
    )

    def build_row(delay: int) -> dict:
        is_late = F.col(LOGIN_TIME_COL) <= F.try_subtract("latest", F.lit(delay))
        return {
            "delay_ms": F.lit(delay).cast("long"),
            "n_late": F.count_if(is_late),
            "n_late_failures": F.count_if(is_late & F.col("failed")),
            "late_share": F.try_divide(F.count_if(is_late), F.count("*")),
        }

    return build_summary_rows(events, map(build_row, delays_ms))
