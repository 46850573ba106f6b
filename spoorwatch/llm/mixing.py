"""Weighted mixing of data sources, with a cap on the number of epochs per source."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spoorwatch.llm.tables import (
    ROW_COLUMN,
    map_rows,
    pack_row,
    unpack_row,
    join_lookup,
)
from spoorwatch.llm.words import WORD_REGEX, word_count
from spoorwatch.operators.sequences import Sequences, running_count
from spoorwatch.sources.storage import materialize

# Adds a `weight` column to a DataFrame with `source` and `source_size` columns.
WeightFunction = Callable[[DataFrame], DataFrame]

# Number of leading bits of the sampling hash (`ticket`) used to bucket rows for pre-aggregation.
_BUCKET_BITS = 8


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up weights by source name."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        rows = sources.selectExpr(
            "*", "source IS NULL AS is_last", "nvl(source, '') AS name"
        )
        ranked = (
            Sequences.of(rows, [], ["is_last", "name"])
            .running(place=running_count())
            .rows
        )
        weight = F.lit(list(map(float, weights)))[(F.col("place") - 1) % len(weights)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def build_mix_plan(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix.

    `water_fill` allocates a budget of `share` times the total word count across the sources. Each
    document is included once per full epoch of its source, and a seeded random sample is included
    once more to reach the source's target. Documents too long for the remaining quota are skipped
    until the target is met or none fits. The sample depends only on the row contents, not on their
    order or partitioning.

    Size is the word count of the full text. Documents of size 0, such as null texts, get no copies.
    A null source is treated like any other source. Duplicate rows are each counted, and rows with
    the same id and text get the same number of copies. Empty input produces an empty plan.

    Args:
        docs: DataFrame with `doc_id`, `text` and `source` columns.

    Returns:
        All input columns, followed by `size`, the source's `source_size` and `target`, `copies`,
        and `taken` (the word count across all copies). These replace existing columns of the same
        name.
    """
    plan = _with_copy_counts(docs, weight_fn, share, max_epochs, seed)
    plan = plan.withColumn("taken", F.col("copies") * F.col("size"))
    return unpack_row(plan, "size", "source_size", "target", "copies", "taken")


def mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed dataset, repeating each row unchanged as specified by `build_mix_plan`."""
    copies = F.array_repeat(ROW_COLUMN, F.col("copies").cast("int"))
    return _with_copy_counts(docs, weight_fn, share, max_epochs, seed).select(
        F.inline(copies)
    )


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's `target` to a DataFrame with `source_size` and `weight` columns.

    Targets are proportional to the weights, capped at `max_epochs` times the source size. The
    excess from clamped sources is redistributed to the others by weight until no target exceeds its
    cap. If every source is clamped, the mix is smaller than requested.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.greatest("weight", F.lit(0.0))
    level, n_clamped = 0.0, None
    while True:
        is_clamped = weight * level > cap
        totals = sources.agg(
            F.count_if(is_clamped).alias("n_clamped"),
            F.sum("source_size").alias("size"),
            F.sum(F.when(is_clamped, F.col("source_size")).otherwise(0)).alias(
                "clamped_size"
            ),
            F.sum(F.when(~is_clamped, weight)).alias("free_weight"),
        ).first()
        if totals.n_clamped == n_clamped or not totals.free_weight:
            return sources.withColumn("target", F.least(cap, weight * level))
        remaining_budget = share * totals["size"] - max_epochs * totals.clamped_size
        level = max(level, remaining_budget / totals.free_weight)
        n_clamped = totals.n_clamped


def _with_copy_counts(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs cannot be negative")
    rows = docs.select(
        pack_row(docs),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct("source").alias("key"),
        word_count("text").alias("size"),
        F.col("text").rlike(WORD_REGEX).alias("has_words"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("ticket"),
    )
    doc_hashes = materialize(rows.select("key", "ticket", "size"), "tickets")
    sources = weight_fn(
        doc_hashes.groupBy("key.source").agg(F.sum("size").alias("source_size"))
    )
    sources = (
        water_fill(materialize(sources, "sources"), share, max_epochs)
        .selectExpr("struct(source) AS key", "source_size", "target")
        .withColumn("epochs", F.expr("floor(target / greatest(source_size, 1))"))
    )
    quotas = sources.selectExpr("key", "target - epochs * source_size AS quota")
    doc_hashes = doc_hashes.where("size > 0")
    cutoffs = materialize(_compute_cutoffs(doc_hashes, quotas), "cutoffs")
    rows = join_lookup(rows, sources.join(cutoffs, "key", "left"), "key")
    rows = rows.withColumn(
        "draw", F.struct(F.xxhash64("key").alias("key_hash"), "ticket")
    )
    is_sampled = "ticket < cutoff OR tops_up"
    copies = F.expr(f"if(has_words, epochs + if({is_sampled}, 1, 0), 0)")
    return join_lookup(rows, _select_top_ups(doc_hashes, cutoffs), "draw").withColumn(
        "copies", copies
    )


def _compute_cutoffs(doc_hashes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Compute each source's sampling `cutoff` and the unfilled quota before it (`gap`).

    The cutoff is the first sampling hash at which the cumulative size exceeds `quota`. Bernoulli
    sampling would miss the quota by the size of a few long documents. Only the bucket that contains
    the cutoff needs to be sorted.
    """
    doc_hashes = doc_hashes.withColumn(
        "bucket", F.shiftright("ticket", 64 - _BUCKET_BITS)
    )
    boundary_buckets = (
        doc_hashes.groupBy("key", "bucket")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "filled", F.sum("size").over(Window.partitionBy("key").orderBy("bucket"))
        )
        .join(quotas, "key")
        .where("filled > quota AND filled - size <= quota AND quota > 0")
        .selectExpr("key", "bucket AS last", "quota - filled + size AS quota")
    )
    boundary_rows = join_lookup(doc_hashes, boundary_buckets, "key").where(
        "bucket = last"
    )
    boundary_rows = boundary_rows.groupBy("key", "quota", "ticket").agg(
        F.sum("size").alias("size")
    )
    ordered = Sequences.of(materialize(boundary_rows, "tickets"), ["key"], ["ticket"])
    cumulative_size = running_count()._replace(value="size")
    over_quota = ordered.running(filled=cumulative_size).rows.where("filled > quota")
    return over_quota.groupBy("key").agg(
        F.min("ticket").alias("cutoff"), F.expr("max(quota - filled + size) AS gap")
    )


def _select_top_ups(doc_hashes: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Select documents at or after the cutoff to fill each source's remaining quota.

    Returns the join key `draw` (source hash and sampling hash) and a `tops_up` flag.
    """
    eligible = join_lookup(doc_hashes, cutoffs, "key").where(
        "ticket >= cutoff AND size <= 2 * gap"
    )
    eligible = eligible.groupBy("key", "gap", "ticket").agg(F.sum("size").alias("size"))
    by_size = Sequences.of(
        materialize(eligible, "tickets"), ["key", "size"], ["ticket"]
    )
    # For each size, only the first gap / size documents can fit, plus one that can overshoot. This
    # bounds a task's input by the gap, regardless of the size of the source.
    candidates = (
        by_size.running(place=running_count())
        .rows.where("(place - 1) * size <= gap")
        .selectExpr("xxhash64(key) AS key_hash", "gap", "ticket", "size")
        .repartition("key_hash")
        .sortWithinPartitions("key_hash", "ticket")
    )
    selected = map_rows(candidates, _fill_remaining_quota, "key_hash long, ticket long")
    return selected.selectExpr("struct(key_hash, ticket) AS draw", "true AS tops_up")


def _fill_remaining_quota(candidates: Iterator[tuple]) -> Iterator[tuple]:
    """Greedily select documents that fit, then one that overshoots by at most the remaining quota."""
    for (key_hash, remaining), source_rows in groupby(candidates, lambda row: row[:2]):
        first_skipped_by_size = {}
        for *_, doc_hash, size in source_rows:
            if size <= remaining:
                remaining -= size
                yield key_hash, doc_hash
            else:
                first_skipped_by_size.setdefault(size, doc_hash)
        if within_tolerance := [
            doc_hash
            for size, doc_hash in first_skipped_by_size.items()
            if size <= 2 * remaining
        ]:
            yield key_hash, min(within_tolerance)
