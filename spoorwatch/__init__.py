"""Event sequence pattern matching for batch and streaming Spark DataFrames."""

from spoorwatch.operators.matching import match, match_all, match_events, spans
from spoorwatch.plans.pattern import InvalidPattern, Pattern
from spoorwatch.streaming.event_stream import (
    ArrivalTimeStream,
    EventStream,
    Step,
    retention_for,
)

__all__ = [
    "ArrivalTimeStream",
    "EventStream",
    "InvalidPattern",
    "Pattern",
    "Step",
    "match",
    "match_all",
    "match_events",
    "retention_for",
    "spans",
]
