"""Event patterns, defined by ordered, named stages and a time bound."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from spoorwatch.functions.conditions import any_of
from spoorwatch.functions.times import Duration, to_micros


class InvalidPattern(ValueError):
    """Raised when a pattern definition is invalid."""


@dataclass(frozen=True, eq=False)
class Stage:
    """One step of a pattern. An event for which `condition` is null does not match."""

    name: str
    condition: Column
    strict: bool = False


@dataclass(frozen=True, eq=False)
class Pattern:
    """A sequence of events to match. Every builder method returns a new pattern.

    >>> failed = F.col("status") == "FAIL"
    >>> Pattern.begin("first", failed).next("second", failed).within(timedelta(minutes=5))

    Every event that matches the first stage starts its own partial match, so matches can overlap.
    Passing the same Column object to several stages lets it be evaluated once.
    """

    stages: tuple[Stage, ...]
    bound: Duration | None = None
    min_count: int | None = None
    varying: Column | None = None

    def __post_init__(self) -> None:
        if not self.stages:
            raise InvalidPattern("a pattern needs at least one stage")
        names = {stage.name.lower() for stage in self.stages if stage.name}
        if len(names) < len(self.stages):
            raise InvalidPattern("stages need names that differ by more than case")
        if self.bound is not None and to_micros(self.bound) <= 0:
            raise InvalidPattern("the time bound must be positive")
        if self.min_count is not None and (self.min_count < 1 or len(self.stages) > 1):
            raise InvalidPattern(
                "repetition needs a positive count and a pattern of one stage"
            )

    @classmethod
    def begin(cls, name: str, condition: Column) -> Pattern:
        """Create a pattern with a single stage."""
        return cls((Stage(name, condition),))

    @classmethod
    def run_of(cls, count: int, condition: Column, *, strict: bool) -> Pattern:
        """Create a pattern of `count` stages with one condition, named `event_1`, `event_2`, etc."""
        return cls(
            tuple(Stage(f"event_{n}", condition, strict) for n in range(1, count + 1))
        )

    def next(self, name: str, condition: Column) -> Pattern:
        """Add a strict stage: the key's next event must match, or the partial match is dropped."""
        return replace(self, stages=(*self.stages, Stage(name, condition, strict=True)))

    def followed_by(self, name: str, condition: Column) -> Pattern:
        """Add a relaxed stage, which selects only the key's first subsequent matching event."""
        return replace(self, stages=(*self.stages, Stage(name, condition)))

    def times_or_more(self, count: int, *, varying: Column | None = None) -> Pattern:
        """Match every range of at least `count` consecutive events among those matching the stage.

        Nested ranges all match: six events and a count of five give three matches. With `varying`,
        a range must also contain at least two distinct non-null values of that expression.
        """
        return replace(self, min_count=count, varying=varying)

    def within(self, bound: Duration) -> Pattern:
        """Require a match's last event to occur strictly less than `bound` after its first."""
        return replace(self, bound=bound)

    @property
    def is_repeated(self) -> bool:
        return self.min_count is not None

    @property
    def has_strict_step(self) -> bool:
        return any(stage.strict for stage in self.stages[1:])

    @property
    def relevant(self) -> Column:
        """A predicate for the events that can affect a match. Any event can fail a strict stage."""
        if self.has_strict_step:
            return F.lit(True)
        return any_of(stage.condition for stage in self.stages)
