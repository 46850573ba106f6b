"""Time arithmetic on epoch numbers.

Event times come from clients and may hold any 64-bit value, so nothing here overflows, and nothing
depends on the session's time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# A length of time: a timedelta, or a number of milliseconds.
Duration = timedelta | int

MIN_TIMESTAMP = -(2**63)
MAX_TIMESTAMP = 2**63 - 1

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
# The calendar repeats after 400 years, weekdays included.
_CALENDAR_CYCLE_MS = 146_097 * DAY_MS


def to_micros(duration: Duration) -> int:
    """The duration in microseconds."""
    if isinstance(duration, timedelta):
        return duration // timedelta(microseconds=1)
    return duration * 1000


def to_millis(duration: Duration) -> int:
    """The duration in milliseconds; a fraction counts as a whole one."""
    return -(-to_micros(duration) // 1000)


def is_within(start: Column, end: Column, bound: Column | int) -> Column:
    """Whether `end`, which is not before `start`, lies strictly less than `bound` after it."""
    return F.try_subtract(end, start) < bound


def floor_div(value: Column, width: int) -> Column:
    """The number of the `width`-long slot that holds `value`, exact for negative values too."""
    return F.call_function("div", value, F.lit(width)) - (value % width < 0).cast(
        "long"
    )


def utc_date(epoch_ms: Column) -> Column:
    """The UTC date of a time; null if no date can express it."""
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).try_cast("int"))


def period_start(epoch_ms: Column, period: Duration) -> Column:
    """The start of the period that holds a time, or the earliest time if it starts before that."""
    start = F.try_subtract(epoch_ms, F.pmod(epoch_ms, F.lit(to_millis(period))))
    return F.when(epoch_ms.isNotNull(), F.nvl(start, F.lit(MIN_TIMESTAMP)))


def hour_start(epoch_ms: Column) -> Column:
    """The start of the UTC hour that holds a time, in epoch milliseconds."""
    return F.try_subtract(epoch_ms, F.pmod(epoch_ms, F.lit(HOUR_MS)))


def day_partition(epoch_ms: Column) -> Column:
    """The day number under which to store a time.

    Times outside the years 2000 to 2099 share day 0, so that broken clocks cannot create any
    number of folders.
    """
    day = floor_div(epoch_ms, DAY_MS)
    return F.when(day.between(10_957, 47_481), day).otherwise(0).cast("int")


def clock_text(epoch_ms: Column, time_zone: str = "UTC") -> Column:
    """The time of day in a zone as HH:mm:ss, daylight saving included."""
    if time_zone != "UTC":
        # A time that no timestamp can hold is moved by whole cycles, staying on its side of today.
        nearer = (
            epoch_ms % _CALENDAR_CYCLE_MS
            + F.sign(epoch_ms).cast("long") * _CALENDAR_CYCLE_MS
        )
        is_near = epoch_ms.between(-_CALENDAR_CYCLE_MS, _CALENDAR_CYCLE_MS)
        epoch_ms = F.when(is_near, epoch_ms).otherwise(nearer)
        epoch_ms = F.unix_millis(
            F.from_utc_timestamp(F.timestamp_millis(epoch_ms), time_zone)
        )
    parts = [
        F.floor(F.pmod(epoch_ms, F.lit(period)) / unit)
        for period, unit in ((DAY_MS, HOUR_MS), (HOUR_MS, 60_000), (60_000, 1000))
    ]
    return F.concat_ws(":", *[F.lpad(part.cast("string"), 2, "0") for part in parts])


def ntz_to_epoch_micros(timestamp: Column) -> Column:
    """Epoch microseconds of a TIMESTAMP_NTZ that is read as UTC."""
    since_epoch = timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (since_epoch.cast("decimal(19, 6)") * 1_000_000).cast("long")


def parse_log_time(text: Column) -> Column:
    """Epoch milliseconds of a UTC 'yyyy-MM-dd HH:mm:ss.SSS' or of 13 digits; otherwise null."""
    is_calendar_time = text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\z")
    calendar_time = F.unix_millis(F.concat(text, F.lit("Z")).try_cast("timestamp"))
    return F.when(is_calendar_time, calendar_time).when(
        text.rlike(r"\A\d{13}\z"), text.try_cast("long")
    )


def wall_clock_ms() -> Column:
    """The current time. On a stream it is the micro-batch's, which a retry of the batch keeps."""
    return F.unix_millis(F.current_timestamp())
