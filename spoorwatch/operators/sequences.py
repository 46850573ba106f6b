"""Skew-resistant window operations over each key's ordered rows.

`Window.partitionBy(key)` sends all rows of a key to one task. `Sequences` gives the same results
with hot keys split into segments: windows run per segment, and the few rows or aggregates that a
segment needs from other segments are supplied separately. Without hot keys, the plan is a plain
window.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoorwatch.functions.names import join_identifiers, quoted
from spoorwatch.operators.hot_keys import (
    IS_HOT_COL,
    SEGMENT_COL,
    repartition_by,
    plan_partitions,
    with_segments,
)


class Hop(NamedTuple):
    """A transition to a later row that matches a SQL condition.

    A strict hop advances to the immediately following row and fails unless that row matches. A
    relaxed hop advances to the first later row that matches.
    """

    condition: str
    strict: bool

    def if_passing(self, value: str) -> str:
        return f"if({self.condition}, {value}, NULL)"


NEXT_ROW = Hop("true", strict=True)
Path = tuple[Hop, ...]


class RunningAggregate(NamedTuple):
    """A SQL window aggregate whose frame runs from a key's first row to `until`.

    For a split key, `combine` merges `{own}`, the result within the row's segment, with `{across}`,
    the aggregate of the key's per-segment totals up to `segments_until`.
    """

    function: str
    value: str
    combine: str
    until: str = "CURRENT ROW"
    segments_until: str = "1 PRECEDING"


def running_count(condition: str = "true") -> RunningAggregate:
    """Build a count of the rows that match the condition, up to and including the current row."""
    return RunningAggregate(
        "sum", f"if({condition}, 1, 0)", "{own} + coalesce({across}, 0)"
    )


def total_count() -> RunningAggregate:
    """Build a count of all the key's rows, regardless of the current row's position."""
    frame_end = "UNBOUNDED FOLLOWING"
    return RunningAggregate(
        "sum", "1", "coalesce({across}, {own})", frame_end, frame_end
    )


def running_min(value: str) -> RunningAggregate:
    """Build a minimum of the non-null values, up to and including the current row."""
    return RunningAggregate("min", value, "least({own}, {across})")


def running_max(value: str) -> RunningAggregate:
    """Build a maximum of the non-null values, up to and including the current row."""
    return RunningAggregate("max", value, "greatest({own}, {across})")


def preceding_max(value: str) -> RunningAggregate:
    """Build a maximum of the non-null values before the current row."""
    return running_max(value)._replace(until="1 PRECEDING")


@dataclass(frozen=True)
class Sequences:
    """A DataFrame treated as one ordered sequence of rows per key.

    The input must be deterministic. Rows of one key that tie on `order` must be interchangeable.
    Large inputs are sorted in `n_tasks` tasks, which scales with the input size.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_split: bool
    n_tasks: int | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Sequences:
        """Create sequences from a DataFrame, splitting any hot keys into segments.

        Sampling for hot keys triggers a Spark job. With no keys, all rows form a single sequence.
        """
        split_points, n_tasks = plan_partitions(df, keys, order)
        if split_points:
            df = with_segments(df, keys, order, split_points)
        return cls(
            df, tuple(keys), tuple(order), is_split=bool(split_points), n_tasks=n_tasks
        )

    def where(self, condition: str) -> Sequences:
        """Filter rows by a SQL condition, preserving their segment assignments."""
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **expressions: str) -> Sequences:
        """Add a column for each SQL expression."""
        new_columns = [
            f"{expression} AS {name}" for name, expression in expressions.items()
        ]
        return replace(self, rows=self.rows.selectExpr("*", *new_columns))

    def running(self, **aggregates: RunningAggregate) -> Sequences:
        """Add a column for each running aggregate."""
        window_exprs = {
            name: f"{spec.function}({spec.value}) {_build_over_clause(self._partition, self.order, spec.until)}"
            for name, spec in aggregates.items()
        }
        df = self._dealt(self.rows) if self.n_tasks else self.rows
        if not self.is_split:
            return replace(self, rows=df).with_columns(**window_exprs)
        df = df.selectExpr(
            "*", *[f"{window_exprs[name]} AS _own_{name}" for name in window_exprs]
        )
        # Safe to broadcast: one row per segment, and find_split_points caps the number of segments.
        df = df.join(
            F.broadcast(self._across_segments(aggregates)), self._partition, "left"
        )
        combined_exprs = [
            f"{spec.combine.format(own=f'_own_{name}', across=f'_across_{name}')} AS {name}"
            for name, spec in aggregates.items()
        ]
        return replace(
            self, rows=df.selectExpr(*map(quoted, self.rows.columns), *combined_exprs)
        )

    def look_ahead(
        self, paths: Mapping[str, Path], fields: Sequence[str], ends_only: bool = False
    ) -> DataFrame:
        """Evaluate each path from every row and add its matches as a column named after the path.

        Each new column is an array with one struct of `fields` per hop. Elements are null starting
        at the first hop that fails or finds no row. With `ends_only`, the array holds only the last
        element, which is much cheaper for long paths.
        """
        df = self.rows
        if self.is_split:
            overlap_df = self._borrowed_rows(paths.values()).selectExpr(
                "*", "false AS _is_own"
            )
            df = df.selectExpr("*", "true AS _is_own").unionByName(overlap_df)
        # Sort first so that the structs are built after the shuffle instead of being shuffled.
        df = self._dealt(df).sortWithinPartitions(*self._partition, *self.order)
        window = _build_over_clause(self._partition, self.order)
        df, resolved = _resolve_paths(df, window, paths.values(), fields, ends_only)
        if self.is_split:
            df = df.where("_is_own")
        arrays = [
            f"array({', '.join(resolved[path])}) AS {name}"
            for name, path in paths.items()
        ]
        return df.selectExpr(*map(quoted, self.rows.columns), *arrays)

    @property
    def _partition(self) -> list[str]:
        # The key determines IS_HOT_COL. Including it lets Spark push filters on it below windows.
        return (
            [*self.keys, IS_HOT_COL, SEGMENT_COL] if self.is_split else list(self.keys)
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return repartition_by(df, list(map(quoted, self._partition)), self.n_tasks)

    def _across_segments(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        agg_exprs, cross_segment_exprs = [], []
        for name, spec in aggregates.items():
            agg_exprs.append(F.expr(f"{spec.function}({spec.value}) AS {name}"))
            window = _build_over_clause(self.keys, [SEGMENT_COL], spec.segments_until)
            cross_segment_exprs.append(
                f"{spec.function}({name}) {window} AS _across_{name}"
            )
        segment_totals_df = (
            self.rows.where(IS_HOT_COL).groupBy(*self._partition).agg(*agg_exprs)
        )
        return segment_totals_df.selectExpr(
            *map(quoted, self._partition), *cross_segment_exprs
        )

    def _borrowed_rows(self, paths: Collection[Path]) -> DataFrame:
        """Return, for each segment, copies of the rows in later segments that its paths can reach.

        Few rows are copied, because paths that leave a segment with the same remaining hops reach
        the same rows. The first pass finds each segment's entry rows, those reachable by an
        incoming path. The second evaluates the paths over only a key's entry rows, which lets them
        skip any number of segments without a match.
        """
        hop_paths = [
            tuple(NEXT_ROW if hop.strict else hop for hop in path) for path in paths
        ]
        fields = [name for name in self.rows.columns if name not in self._partition] + [
            "_nth"
        ]
        row_id_cols = [*self.order, "_nth"]
        window = _build_over_clause(self.keys, row_id_cols)
        entry_df, resolved = _resolve_paths(
            self._entry_rows(hop_paths), window, hop_paths, fields
        )
        match_exprs = dict.fromkeys(
            expr for exprs in resolved.values() for expr in exprs
        )
        return (
            entry_df.selectExpr(
                "*", f"lead({SEGMENT_COL}) {window} != {SEGMENT_COL} AS _is_exit"
            )
            .where("_is_exit")
            .selectExpr(
                *map(quoted, self._partition),
                f"inline(array({', '.join(match_exprs)}))",
            )
            .where("_nth IS NOT NULL")
            .dropDuplicates([*self._partition, *row_id_cols])
            .drop("_nth")
        )

    def _entry_rows(self, paths: Collection[Path]) -> DataFrame:
        """Return the rows any subpath can reach from before their segment, numbered by `_nth`."""
        row_number_expr = (
            f"row_number() {_build_over_clause(self._partition, self.order)} AS _nth"
        )
        df = self.rows.where(IS_HOT_COL).selectExpr("*", row_number_expr)
        max_hops = max(map(len, paths))
        if all(hop.strict for path in paths for hop in path):
            # Spark applies this limit before the shuffle.
            return df.where(f"_nth <= {max_hops}")

        running_window = _build_over_clause(self._partition, self.order, "CURRENT ROW")
        end_positions: dict[Path, str] = {(): "0"}
        for length in range(1, max_hops + 1):
            subpaths = [
                path[i : i + length]
                for path in paths
                for i in range(len(path) - length + 1)
            ]
            columns = []
            for subpath in dict.fromkeys(subpaths):
                hop, prefix_end = subpath[-1], end_positions[subpath[:-1]]
                first_match = f"min(if(_nth > {prefix_end}, {hop.if_passing('_nth')}, NULL)) {running_window}"
                end_expr = f"{prefix_end} + 1" if hop.strict else first_match
                end_positions[subpath] = f"_end{len(end_positions)}"
                columns.append(f"{end_expr} AS {end_positions[subpath]}")
            df = df.selectExpr("*", *columns)
        # Always keep the first row, so a segment with no matches still gets rows from later ones.
        return df.where(f"_nth IN (1, {', '.join(end_positions.values())})")


def _build_over_clause(
    partition_cols: Sequence[str], order: Sequence[str], frame_end: str | None = None
) -> str:
    partition_by = (
        f"PARTITION BY {join_identifiers(partition_cols)} " if partition_cols else ""
    )
    frame = f" ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}" if frame_end else ""
    return f"OVER ({partition_by}ORDER BY {join_identifiers(order)}{frame})"


def _resolve_paths(
    df: DataFrame,
    window: str,
    paths: Collection[Path],
    fields: Sequence[str],
    ends_only: bool = False,
) -> tuple[DataFrame, dict[Path, list[str]]]:
    """Return `df` with window columns that evaluate the paths, and SQL for each suffix's matches.

    Path suffixes are resolved from shortest to longest: a hop fetches its row together with the
    rows that the remaining hops match from there. Common suffixes are computed once, and all
    windows share one sort.
    """
    field_names = list(map(quoted, fields))
    row_struct = f"struct({join_identifiers(fields)})"
    suffixes = list(
        dict.fromkeys(path[start:] for path in paths for start in range(len(path)))
    )
    resolved: dict[Path, list[str]] = {(): []}
    lead_aliases: dict[str, str] = {}

    def register_lead(lead: str) -> str:
        return lead_aliases.setdefault(lead, f"_lead{len(lead_aliases)}")

    def resolve_strict_suffix(suffix: Path) -> list[str]:
        conditions, match_exprs = [], []
        for offset, hop in enumerate(suffix, start=1):
            conditions.append(register_lead(f"lead({hop.condition}, {offset})"))
            values = [
                register_lead(f"lead({name}, {offset})") + f" AS {name}"
                for name in field_names
            ]
            match_exprs.append(
                f"if({' AND '.join(conditions)}, struct({', '.join(values)}), NULL)"
            )
        return match_exprs[-1:] if ends_only else match_exprs

    def resolve_suffix(suffix: Path) -> list[str]:
        if all(hop.strict for hop in suffix):
            return resolve_strict_suffix(suffix)
        hop = suffix[0]
        remaining_exprs = resolved[suffix[1:]]
        null_treatment = "" if hop.strict else " IGNORE NULLS"
        if not remaining_exprs:
            return [
                register_lead(f"lead({hop.if_passing(row_struct)}){null_treatment}")
            ]
        # Wrap in a struct so that a relaxed hop stops at its first match even if later hops fail.
        match_exprs = remaining_exprs if ends_only else [row_struct, *remaining_exprs]
        match_struct = f"struct({', '.join(f'{expr} AS r{i}' for i, expr in enumerate(match_exprs))})"
        column = register_lead(f"lead({hop.if_passing(match_struct)}){null_treatment}")
        return [f"{column}.r{i}" for i in range(len(match_exprs))]

    while suffixes:
        n_existing = len(lead_aliases)
        ready = [
            suffix
            for suffix in suffixes
            if suffix[1:] in resolved or all(hop.strict for hop in suffix)
        ]
        resolved.update({suffix: resolve_suffix(suffix) for suffix in ready})
        suffixes = [suffix for suffix in suffixes if suffix not in resolved]
        new_leads = list(lead_aliases.items())[n_existing:]
        df = df.selectExpr(
            "*", *[f"{lead} {window} AS {name}" for lead, name in new_leads]
        )
    return df, resolved
