"""Pattern matching over event DataFrames, using only built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, TimestampNTZType, TimestampType

from spoorwatch.functions.names import join_identifiers, quoted
from spoorwatch.functions.times import (
    MAX_TIMESTAMP,
    to_micros,
    to_millis,
    ntz_to_epoch_micros,
)
from spoorwatch.operators.sequences import (
    NEXT_ROW,
    Hop,
    Sequences,
    preceding_max,
    running_max,
)
from spoorwatch.operators.stretches import (
    expand_ranges,
    build_window_boundaries,
    compute_window_ranges,
)
from spoorwatch.plans.pattern import InvalidPattern, Pattern, Stage

Expression = Column | str
Expressions = Expression | Sequence[Expression]

# Spark's constraint propagation duplicates a filter for every subset of its aliased terms. Filters
# that are only an optimization are therefore skipped when they have more OR branches than this.
_MAX_ALTERNATIVES = 6


def match(
    events: DataFrame,
    pattern: Pattern,
    *,
    key: Expressions = (),
    time: Expression,
    tiebreak: Expressions = "seq",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per match of the pattern.

    Args:
        key: columns or aliased expressions; each key is matched independently. Without a key, all
            events form one sequence.
        time: epoch milliseconds, or a timestamp, which is compared in microseconds. Events with a
            null key or time are ignored.
        tiebreak: orders events with the same time.
        carry: the columns to return for matched events, all by default. Only these are shuffled.

    Returns:
        The key; `start_time` and `end_time` as epoch values in the unit of comparison;
        `n_events`; the structs `first_event` and `last_event`; and, unless the pattern repeats,
        one struct per stage, named after it. Use `match_events` to list a repeated stage's events.
    """
    matches = _PatternMatcher(
        events, {"": pattern}, key, time, tiebreak, carry
    ).matches(with_events=True)
    stage_names = (
        [] if pattern.is_repeated else [stage.name for stage in pattern.stages]
    )
    columns = [name for name in matches.columns if name not in ("pattern", "events")]
    if collisions := {name.lower() for name in stage_names} & {
        name.lower() for name in columns
    }:
        raise InvalidPattern(
            f"stages are named like result columns: {sorted(collisions)}"
        )
    stage_exprs = [
        f"events[{index}] AS {quoted(name)}" for index, name in enumerate(stage_names)
    ]
    return matches.selectExpr(*map(quoted, columns), *stage_exprs)


def match_all(
    events: DataFrame,
    patterns: Mapping[str, Pattern],
    *,
    key: Expressions = (),
    time: Expression,
    tiebreak: Expressions = "seq",
    carry: Sequence[str] | None = None,
    with_events: bool = False,
    longest_per_end: bool = False,
) -> DataFrame:
    """Match independent patterns together so that they share scans, shuffles and sorts.

    Like `match`, but with the pattern's name in `pattern` and without stage columns. `with_events`
    adds the stages' events as the `events` array, which is null for a repeated pattern. With
    `longest_per_end`, a repeated pattern returns only the longest match ending at each event, so
    the result never has more rows than the input.
    """
    if not patterns:
        raise InvalidPattern("there is no pattern to match")
    matcher = _PatternMatcher(events, patterns, key, time, tiebreak, carry)
    return matcher.matches(with_events, longest_per_end)


def match_events(
    events: DataFrame,
    pattern: Pattern,
    *,
    key: Expressions = (),
    time: Expression,
    tiebreak: Expressions = "seq",
    carry: Sequence[str] | None = None,
    longest_only: bool = False,
) -> DataFrame:
    """Expand the matches of a repeated pattern into one row per match and event.

    Returns the key, the match's `first_event` and `n_events`, and `event` with its 1-based
    `event_no`. `longest_only` excludes matches that are fully contained in another match.
    """
    if not pattern.is_repeated:
        raise InvalidPattern("only a repeated pattern is listed event by event")
    return _PatternMatcher(events, {"": pattern}, key, time, tiebreak, carry).events(
        pattern, longest_only
    )


def spans(matches: DataFrame, *extra_exprs: str) -> DataFrame:
    """Flatten matches to key, `first_seq`, `last_seq`, `start_time`, `end_time` and extra SQL."""
    columns = matches.columns
    return matches.selectExpr(
        *map(quoted, columns[: columns.index("start_time")]),
        "first_event.seq AS first_seq",
        "last_event.seq AS last_seq",
        "start_time",
        "end_time",
        *extra_exprs,
    )


class _PatternMatcher:
    """Builds the query plans that match a set of patterns against an event DataFrame.

    All caller-supplied expressions are evaluated in one projection, under internal aliases that
    prevent name collisions. The rest of the plan refers only to those aliases.
    """

    def __init__(
        self,
        events: DataFrame,
        patterns: Mapping[str, Pattern],
        key: Expressions,
        time: Expression,
        tiebreak: Expressions,
        carry: Sequence[str] | None,
    ) -> None:
        if events.isStreaming:
            raise ValueError("run rules on a stream with spoorwatch.EventStream")
        self.names = list(patterns)
        self.patterns = list(patterns.values())
        inputs: list[Expression] = []

        def add_input(expression: Expression) -> str:
            inputs.append(expression)
            return f"_input{len(inputs) - 1}"

        self.time = add_input(time)
        self.keys = [add_input(expr) for expr in _as_list(key)]
        carry_cols = events.columns if carry is None else carry
        self.fields = {name: add_input(quoted(name)) for name in carry_cols}
        self.order = [self.time] + [
            (
                self.fields[expr]
                if isinstance(expr, str) and expr in self.fields
                else add_input(expr)
            )
            for expr in _as_list(tiebreak)
        ]
        conditions = {
            id(s.condition): s.condition for p in self.patterns for s in p.stages
        }
        self.flags = {
            cond_id: add_input(condition) for cond_id, condition in conditions.items()
        }
        self.varying = {
            p: add_input(p.varying) for p in self.patterns if p.varying is not None
        }

        projected = events.select(*inputs)
        time_field, *other_fields = projected.schema
        self.public_keys = [
            f"{k} AS {quoted(f.name)}" for k, f in zip(self.keys, other_fields)
        ]
        self.own_row = f"struct({join_identifiers([self.time, *self.fields.values()])})"
        self.in_millis = isinstance(time_field.dataType, IntegralType)
        self.rows = projected.toDF(
            *[f"_input{index}" for index in range(len(inputs))]
        ).withColumn(self.time, _to_epoch(self.time, time_field.dataType))

    def matches(self, with_events: bool, longest_per_end: bool = False) -> DataFrame:
        staged = {n: p for n, p in enumerate(self.patterns) if not p.is_repeated}
        repeated = {n: p for n, p in enumerate(self.patterns) if p.is_repeated}
        match_dfs = [self._match_staged(staged, with_events)] if staged else []
        match_dfs += (
            [self._match_repeated(repeated, longest_per_end)] if repeated else []
        )
        pattern_name = F.get(F.lit(self.names), "pattern")
        matches = reduce(DataFrame.union, match_dfs).withColumn("pattern", pattern_name)
        return matches if with_events else matches.drop("events")

    def events(self, pattern: Pattern, longest_only: bool) -> DataFrame:
        candidates = self._relevant_to([pattern])
        window_sql = self._bound(pattern)
        ranges = compute_window_ranges(
            candidates, self.keys, self.order, window_sql, pattern.min_count
        )
        df = ranges.rows
        min_end = f"position + {pattern.min_count - 1}"
        if pattern.varying is not None:
            df = _with_earliest_distinct_end(
                ranges.with_columns(_value=f"string({self.varying[pattern]})")
            )
            min_end = f"greatest({min_end}, nvl(_varied_end, reach + 1))"
        if longest_only:
            end_positions = (
                f"if({min_end} <= reach AND reach > covered_to, array(reach), NULL)"
            )
        else:
            end_positions = f"if({min_end} <= reach, sequence({min_end}, reach), NULL)"
        df = df.where("n_stretches > 0 OR position <= covered_to")
        return expand_ranges(
            df.selectExpr("*", f"explode_outer({end_positions}) AS _end"),
            self.keys,
            position="if(coalesce(_end, reach) = reach, position, NULL)",
            member=self._event(self.own_row),
            first="position",
            last="_end",
            n_tasks=ranges.n_tasks,
        ).selectExpr(
            *self.public_keys,
            f"{self._event(self.own_row)} AS first_event",
            "_end - position + 1 AS n_events",
            "member_position - position + 1 AS event_no",
            "member AS event",
        )

    def _match_staged(
        self, patterns: Mapping[int, Pattern], with_events: bool
    ) -> DataFrame:
        """Look ahead from each event through the pattern's stages and keep complete matches."""
        df = self._relevant_to(patterns.values())
        flags = {
            self._flag(stage)
            for pattern in patterns.values()
            for stage in pattern.stages
        }
        # After filtering on a single condition, the next matching row is simply the next row.
        all_rows_match = len(flags) == 1 and not any(
            p.has_strict_step for p in patterns.values()
        )
        paths = {
            f"_path{pattern_id}": tuple(
                NEXT_ROW if all_rows_match else Hop(self._flag(stage), stage.strict)
                for stage in pattern.stages[1:]
            )
            for pattern_id, pattern in patterns.items()
            if len(pattern.stages) > 1
        }
        if paths:
            df = Sequences.of(df, self.keys, self.order).look_ahead(
                paths, [self.time, *self.fields.values()], ends_only=not with_events
            )

        is_match, outputs = {}, {}
        for pattern_id, pattern in patterns.items():
            next_rows = [
                f"_path{pattern_id}[{hop}]" for hop in range(len(pattern.stages) - 1)
            ]
            matched = [self.own_row, *(next_rows if with_events else next_rows[:1])]
            predicates = [self._flag(pattern.stages[0]), f"{matched[-1]} IS NOT NULL"]
            if pattern.bound is not None:
                duration = f"try_subtract({matched[-1]}.{self.time}, {self.time})"
                predicates.append(f"{duration} < {self._bound(pattern)}")
            events = f"array({', '.join(map(self._event, matched))})"
            is_match[pattern_id] = " AND ".join(predicates)
            outputs[pattern_id] = self._report(
                pattern_id, matched[0], matched[-1], len(pattern.stages), events
            )

        if len(is_match) <= _MAX_ALTERNATIVES:
            df = df.where(" OR ".join(is_match.values()))
        if len(outputs) == 1:
            return df.selectExpr(*self.public_keys, *outputs.popitem()[1])
        match_structs = [
            f"if({is_match[n]}, struct({', '.join(outputs[n])}), NULL)" for n in outputs
        ]
        df = df.selectExpr(
            *self.public_keys, f"inline(array({', '.join(match_structs)}))"
        )
        return df.where("pattern IS NOT NULL")

    def _match_repeated(
        self, patterns: Mapping[int, Pattern], longest_per_end: bool
    ) -> DataFrame:
        """Pair each end event with every unexpired start that satisfies the minimum count."""

        def build_case_sql(value_fn: Callable[[Pattern], object]) -> str:
            cases = [
                f"WHEN {pattern_id} THEN {value_fn(p)}"
                for pattern_id, p in patterns.items()
            ]
            return f"CASE _pattern {' '.join(cases)} END"

        keys = [*self.keys, "_pattern"]
        df = (
            self._relevant_to(patterns.values())
            .selectExpr(
                "*", f"explode(array({', '.join(map(str, patterns))})) AS _pattern"
            )
            .where(build_case_sql(lambda pattern: self._flag(pattern.stages[0])))
        )
        boundaries = build_window_boundaries(
            df, keys, self.order, build_case_sql(self._bound)
        )
        latest_start = min_count_start = (
            f"arrived - {build_case_sql(lambda p: p.min_count)} + 1"
        )
        if self.varying:
            value = build_case_sql(
                lambda pattern: f"string({self.varying.get(pattern, 'NULL')})"
            )
            boundaries = _with_latest_distinct_start(
                boundaries.with_columns(_value=value)
            )
            distinct_start = build_case_sql(
                lambda p: "nvl(_varied_start, 0)" if p in self.varying else "NULL"
            )
            latest_start = f"least({min_count_start}, {distinct_start})"

        if longest_per_end:
            # The earliest unexpired start is the next one to expire.
            next_deadline = {"_start": (Hop("is_deadline", strict=False),)}
            matches = (
                boundaries.look_ahead(next_deadline, [self.time, *self.fields.values()])
                .where(f"NOT is_deadline AND expired < {latest_start}")
                .selectExpr(
                    "*", "_start[0] AS member", "expired + 1 AS member_position"
                )
            )
        else:
            matches = expand_ranges(
                boundaries.rows,
                keys,
                position=f"if(is_deadline AND expired <= {min_count_start}, expired, NULL)",
                member=self.own_row,
                first="if(is_deadline, NULL, expired + 1)",
                last=latest_start,
                n_tasks=boundaries.n_tasks,
            )
        n_events = "arrived - member_position + 1"
        null_events = f"if(false, array({self._event(self.own_row)}), NULL)"
        output_exprs = self._report(
            "_pattern", "member", self.own_row, n_events, null_events
        )
        return matches.selectExpr(*self.public_keys, *output_exprs)

    def _relevant_to(self, patterns: Collection[Pattern]) -> DataFrame:
        predicates = [f"{name} IS NOT NULL" for name in (*self.keys, self.time)]
        flags = dict.fromkeys(self._flag(stage) for p in patterns for stage in p.stages)
        if len(flags) <= _MAX_ALTERNATIVES and not any(
            p.has_strict_step for p in patterns
        ):
            predicates.append(f"({' OR '.join(flags)})")
        return self.rows.where(" AND ".join(predicates))

    def _flag(self, stage: Stage) -> str:
        return self.flags[id(stage.condition)]

    def _bound(self, pattern: Pattern) -> str:
        if pattern.bound is None:
            return "bigint(NULL)"
        return str(
            min(
                (to_millis if self.in_millis else to_micros)(pattern.bound),
                MAX_TIMESTAMP,
            )
        )

    def _event(self, row: str) -> str:
        fields = [
            f"{row}.{alias} AS {quoted(name)}" for name, alias in self.fields.items()
        ]
        return f"struct({', '.join(fields)})"

    def _report(
        self,
        pattern_id: int | str,
        first_row: str,
        last_row: str,
        n_events: int | str,
        events: str,
    ) -> list[str]:
        return [
            f"{pattern_id} AS pattern",
            f"{first_row}.{self.time} AS start_time",
            f"{last_row}.{self.time} AS end_time",
            f"bigint({n_events}) AS n_events",
            f"{self._event(first_row)} AS first_event",
            f"{self._event(last_row)} AS last_event",
            f"{events} AS events",
        ]


def _with_latest_distinct_start(boundaries: Sequences) -> Sequences:
    """Add `_varied_start`: the latest start with two distinct `_value`s up to the current row."""
    has_value = "NOT is_deadline AND _value IS NOT NULL"
    has_changed = "NOT is_deadline AND _value != _previous._value"
    return boundaries.running(
        _previous=preceding_max(f"if({has_value}, struct(arrived, _value), NULL)")
    ).running(_varied_start=running_max(f"if({has_changed}, _previous.arrived, NULL)"))


def _with_earliest_distinct_end(events: Sequences) -> DataFrame:
    """Add `_varied_end`: the earliest end with two distinct `_value`s from the current row."""
    value_hop = Hop("_value IS NOT NULL", strict=False)
    change_hop = Hop("_changes", strict=False)
    lagged = events.running(
        _previous=preceding_max(value_hop.if_passing("struct(position, _value)"))
    )
    lookahead_df = lagged.with_columns(
        _changes="_value != _previous._value"
    ).look_ahead(
        {"_from_own": (change_hop,), "_from_next": (value_hop, change_hop)},
        ["position"],
        ends_only=True,
    )
    end_sql = "if(_value IS NULL, _from_next, _from_own)[0].position AS _varied_end"
    return lookahead_df.selectExpr(*map(quoted, events.rows.columns), end_sql)


def _to_epoch(time: str, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return F.expr(f"bigint({time})")
    if isinstance(data_type, TimestampType):
        return F.unix_micros(time)
    if isinstance(data_type, TimestampNTZType):
        return ntz_to_epoch_micros(F.col(time))
    raise TypeError(f"time must be epoch milliseconds or a timestamp, not {data_type}")


def _as_list(expressions: Expressions) -> Sequence[Expression]:
    return [expressions] if isinstance(expressions, (str, Column)) else expressions
