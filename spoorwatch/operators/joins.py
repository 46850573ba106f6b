"""Joins that stay balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoorwatch.functions.names import join_identifiers, quoted
from spoorwatch.functions.times import Duration, to_millis
from spoorwatch.operators.hot_keys import find_split_points, key_hash
from spoorwatch.operators.sequences import Sequences, running_count
from spoorwatch.operators.stretches import expand_ranges, window_end_sql


class SaltedJoin:
    """The large side of a join, with hot keys salted to spread their rows across tasks.

    The input is sampled once and can then be joined any number of times. Only hot-key rows are
    replicated on the other side; without hot keys this is a plain join.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._rows, self._keys = rows, list(keys)
        self._cuts = find_split_points(rows, keys, order=())

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join with `other`. Join key types must match."""
        if not self._cuts:
            return self._rows.join(other, self._keys, how)
        is_hot = F.expr(key_hash(self._keys)).isin(list(self._cuts))
        n_salts = F.when(is_hot, 1 + max(map(len, self._cuts.values()))).otherwise(1)
        # Map and variant columns must be cast to string before hashing.
        hash_inputs = [
            (
                f"string({quoted(name)})"
                if "map<" in dtype or "variant" in dtype
                else quoted(name)
            )
            for name, dtype in self._rows.dtypes
        ]
        salted = self._rows.withColumn(
            "_salt", F.pmod(F.hash(*map(F.expr, hash_inputs)), n_salts)
        )
        replicated = other.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")


def interval_join(
    causes: DataFrame,
    effects: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    tiebreak: str,
    within: Duration,
) -> DataFrame:
    """Join each cause to the effects with the same key that follow it by less than `within`.

    Both sides need the key, `time` and `tiebreak` columns. Returns the key and the `cause` and
    `effect` structs. Cause intervals open and close in the same order, so those open at an effect
    form a contiguous range of positions, and non-matching pairs are never compared.
    """
    # Sort order at equal timestamps: effects, then interval starts, then interval ends.
    effect_kind, open_kind, close_kind = 0, 1, 2

    def build_entries(rows: DataFrame, struct_name: str, kinds: str) -> DataFrame:
        payload_cols = join_identifiers(
            name for name in rows.columns if name not in keys
        )
        return rows.dropna(subset=[*keys, time]).selectExpr(
            *map(quoted, (*keys, time, tiebreak)),
            f"struct({payload_cols}) AS {struct_name}",
            f"explode(array({kinds})) AS _kind",
        )

    entries = build_entries(causes, "cause", f"{open_kind}, {close_kind}").unionByName(
        build_entries(effects, "effect", f"{effect_kind}"), allowMissingColumns=True
    )
    sort_time = f"if(_kind = {close_kind}, {window_end_sql(time, to_millis(within))}, {quoted(time)})"
    with_counts = Sequences.of(
        entries.selectExpr("*", f"{sort_time} AS _moment"),
        keys,
        ["_moment", "_kind", time, tiebreak],
    ).running(
        _opened=running_count(f"_kind = {open_kind}"),
        _closed=running_count(f"_kind = {close_kind}"),
    )
    pairs = expand_ranges(
        with_counts.rows,
        keys,
        position=f"if(_kind = {open_kind}, _opened, NULL)",
        member="cause",
        first=f"if(_kind = {effect_kind}, _closed + 1, NULL)",
        last="_opened",
        n_tasks=with_counts.n_tasks,
    )
    return pairs.selectExpr(*map(quoted, keys), "member AS cause", "effect")
