"""Quality filters with adaptive thresholds per language and source. No Python runs on executors.

Typical values vary: German words are long, and programming forums are full of symbols. After two
base rules, each document is therefore compared with its peer group rather than with fixed cutoffs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spoorwatch.llm import quantile_sketch
from spoorwatch.llm.tables import pack_row, unpack_row, join_lookup
from spoorwatch.llm.words import WORD_REGEX, split_words
from spoorwatch.sources.storage import materialize


class QualitySignal(NamedTuple):
    """A SQL ratio over `text_counts` fields, checked against a lower bound, an upper bound or both.

    Low-quality documents can dominate a group's tail and must not loosen their own thresholds. Tails
    are therefore measured within a wide initial outlier fence, whose spread is at least
    `junk_spread`. A tail cannot push a threshold beyond that fence. `least_spread` is the minimum
    spread, for groups with near-identical values; the default suits a proportion.
    """

    name: str
    ratio: str
    junk_spread: float
    rejects_low: bool = False
    rejects_high: bool = True
    least_spread: float = 0.01


SIGNALS = (
    QualitySignal(
        "word_length", "word_chars / n_words", 0.6, rejects_low=True, least_spread=0.6
    ),
    QualitySignal("symbols", "n_symbols / n_words", 0.05),
    QualitySignal(
        "letters", "n_letters / word_chars", 0.09, rejects_low=True, rejects_high=False
    ),
    QualitySignal("capitals", "n_capitals / word_chars", 0.1),
    QualitySignal("repeated_lines", "n_dup_lines / n_lines", 0.17),
    QualitySignal("repeated_words", "n_repeat_words / n_words", 0.15),
)


class QualityConfig(NamedTuple):
    """Quality filter settings.

    Attributes:
        min_words, max_repeat_percent: the base rules. Documents that fail them are excluded when
            computing thresholds.
        fence: how many spreads a signal may lie beyond its peer group's quartile. The spread is the
            tail width on that side or the interquartile range, whichever is larger.
        min_peers: the minimum peer group size. Smaller (language, source) groups fall back to the
            language, then to the whole corpus. If that is also too small, only base rules apply.
        tail: the tail fraction. Tail width is measured from the quartile to the point beyond which
            this fraction of the group, and at least one document, remains. Groups smaller than
            `min_tail_peers` use the tail width of the language or corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    min_peers: int = 30
    signals: Sequence[QualitySignal] = SIGNALS
    tail: float = 0.01
    min_tail_peers: int = 300


def evaluate_quality(
    docs: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return `doc_id`, the `text_counts` fields, `base_failed`, `kept` and `failed_signals` per row.

    Texts are never truncated; a null or empty text has no words and fails the base rules. A null
    `lang` or `source` is a regular grouping value. Duplicate rows are each counted and evaluated,
    and a signal equal to a threshold passes. Other columns are ignored.
    """
    return _apply_quality_rules(docs, config).drop("identity")


def filter_by_quality(
    docs: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns."""
    rejected_df = (
        _apply_quality_rules(docs, config)
        .where("NOT kept")
        .select("identity", "kept")
        .distinct()
    )
    joined_df = join_lookup(
        docs.select(pack_row(docs), _build_document_key()), rejected_df, "identity"
    )
    return unpack_row(joined_df.where("kept IS NULL"))


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules, all 0 for null text.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_lines` (lines
    containing a word), `n_dup_lines` (those that duplicate an earlier line), `n_repeat_words` (words
    in trigrams that occur more than once), `n_letters` (including Unicode marks) and `n_capitals`.
    """
    text = F.coalesce(text, F.lit(""))

    def build_counts(words: Column, joined_words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": F.size(words),
            "word_chars": F.length(joined_words),
            "n_symbols": F.regexp_count(joined_words, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": F.length(joined_words)
            - F.regexp_count(joined_words, F.lit(r"[^\p{L}\p{M}]")),
            "n_capitals": F.regexp_count(joined_words, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in count_exprs.items()]
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_REGEX))
    return _bind_once(
        split_words(text),
        lambda words: _bind_once(
            F.concat_ws("", words),
            lambda joined_words: _bind_once(
                lines, lambda word_lines: build_counts(words, joined_words, word_lines)
            ),
        ),
    )


def thresholds(
    signals_df: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Compute the `low` and `high` thresholds for each `lang`, `source` and `signal`.

    The input must have the columns `lang`, `source` and `signals`.
    """
    values_df = signals_df.select(
        "lang", "source", F.explode("signals").alias("signal", "value")
    )
    group_keys = ["lang", "source", "signal"]
    sketches = materialize(
        quantile_sketch.build_sketches(values_df, group_keys, "value"), "sketches"
    )

    groups_df = sketches.select(group_keys).distinct()
    stats_by_level = []
    for keys in (group_keys, ["lang", "signal"], ["signal"]):
        stats_df = _summarize_distributions(
            quantile_sketch.merge(sketches, keys), keys, config
        )
        stats_by_level.append(F.col(name := f"by_{len(keys)}_keys"))
        stats_df = stats_df.withColumnRenamed("shape", name)
        groups_df = groups_df.withColumn("key", F.struct(keys)).join(
            stats_df, "key", "left"
        )

    peer_stats = F.coalesce(*stats_by_level)
    tail_candidates = [
        F.when(stats["n_peers"] >= config.min_tail_peers, stats)
        for stats in stats_by_level
    ]
    tail_stats = F.coalesce(*tail_candidates, stats_by_level[-1])
    resolution = 2 * quantile_sketch.RELATIVE_ERROR * peer_stats["third"]
    min_spread = F.greatest(
        peer_stats["third"] - peer_stats["first"],
        resolution,
        _get_signal_setting(config, "least_spread"),
    )
    lower_margin, upper_margin = (
        config.fence
        * F.greatest(
            F.least(tail_stats[side], _get_signal_setting(config, "junk_spread")),
            min_spread,
        )
        for side in ("below", "above")
    )
    return groups_df.select(
        *group_keys,
        F.when(
            _get_signal_setting(config, "rejects_low"),
            peer_stats["first"] - lower_margin,
        ).alias("low"),
        F.when(
            _get_signal_setting(config, "rejects_high"),
            peer_stats["third"] + upper_margin,
        ).alias("high"),
    )


def _summarize_distributions(
    sketches: DataFrame, keys: Sequence[str], config: QualityConfig
) -> DataFrame:
    """Return a `shape` struct of quartiles and tail widths for each `key` with enough documents."""
    sketches = sketches.select(F.struct(keys).alias("key"), "signal", "bucket", "count")
    quartiles_df = quantile_sketch.estimate_quantiles(
        sketches, ["key"], first=0.25, third=0.75
    )
    quartiles_df = quartiles_df.withColumnRenamed("n_values", "n_peers")
    q1, q3 = F.col("first"), F.col("third")
    margin = config.fence * F.greatest(
        q3 - q1, _get_signal_setting(config, "junk_spread")
    )
    inliers_df = (
        sketches.join(quartiles_df.where(F.col("n_peers") >= config.min_peers), "key")
        .where(quantile_sketch.bucket_value().between(q1 - margin, q3 + margin))
        .withColumn("n_plausible", F.sum("count").over(Window.partitionBy("key")))
    )
    tail_fraction = F.greatest(F.lit(config.tail), 1.5 / F.col("n_plausible"))
    tails_df = quantile_sketch.estimate_quantiles(
        inliers_df, quartiles_df.columns, bottom=tail_fraction, top=1 - tail_fraction
    )
    return tails_df.selectExpr(
        "key",
        "struct(n_peers, first, third, first - bottom AS below, top - third AS above) shape",
    )


def _get_signal_setting(config: QualityConfig, field: str) -> Column:
    cases = [
        F.when(F.col("signal") == s.name, getattr(s, field)) for s in config.signals
    ]
    return F.coalesce(*cases)


def _apply_quality_rules(docs: DataFrame, config: QualityConfig) -> DataFrame:
    counts_df = docs.select(
        _build_document_key(), text_counts(F.col("text")).alias("counts")
    )
    count_columns = counts_df.schema["counts"].dataType.names
    too_repetitive = 100 * F.col("n_repeat_words") > config.max_repeat_percent * F.col(
        "n_words"
    )
    signals = [
        F.create_map(F.lit(s.name), F.expr(s.ratio).cast("double"))
        for s in config.signals
    ]
    signals_df = (
        materialize(counts_df, "text-counts")
        .select("identity", "identity.*", "counts.*")
        .withColumn(
            "base_failed", (F.col("n_words") < config.min_words) | too_repetitive
        )
        .withColumn(
            "signals", F.when(F.col("n_words") > 0, reduce(F.map_concat, signals))
        )
    )

    group_key = F.struct("lang", "source").alias("peers")
    limits = F.sort_array(F.collect_list(F.struct("signal", "low", "high"))).alias(
        "limits"
    )
    limits = (
        thresholds(signals_df.where("NOT base_failed"), config)
        .groupBy(group_key)
        .agg(limits)
    )
    violations = F.expr(
        "filter(limits, l -> signals[l.signal] < l.low OR signals[l.signal] > l.high)"
    )
    failed_signals = F.coalesce(violations["signal"], F.array())
    return join_lookup(signals_df.select("*", group_key), limits, "peers").select(
        "identity",
        "doc_id",
        *count_columns,
        "base_failed",
        (~F.col("base_failed") & (F.size(failed_signals) == 0)).alias("kept"),
        failed_signals.alias("failed_signals"),
    )


def _build_document_key() -> Column:
    text_hash = F.xxhash64("text").alias("text_hash")
    return F.struct("doc_id", "lang", "source", text_hash).alias("identity")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorts trigrams by hash first, which is cheap, then sorts only those with matching hashes by
    their words.
    """
    position_mask = 2**31 - 1

    def pack_hash_and_position(word: Column, pos: Column) -> Column:
        trigram_hash = F.xxhash64(word, words[pos + 1], words[pos + 2])
        return trigram_hash.bitwiseAND(~position_mask).bitwiseOR(pos)

    def get_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(position_mask).cast("int")
        return F.struct(F.slice(words, pos + 1, 3).alias("words"), pos.alias("place"))

    keys = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        pack_hash_and_position,
    )
    candidates = _filter_shared_prefixes(
        keys, lambda key: key.bitwiseAND(~position_mask)
    )
    positions = _filter_shared_prefixes(
        F.transform(candidates, get_trigram), lambda trigram: trigram["words"]
    )["place"]
    covered_positions = F.flatten(
        F.transform(positions, lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return F.size(F.array_distinct(covered_positions))


def _filter_shared_prefixes(
    items: Column, prefix_fn: Callable[[Column], Column]
) -> Column:
    """Return the items that share their sort key prefix with at least one other item."""

    def filter_adjacent_matches(sorted_items: Column) -> Column:
        def matches_neighbor(item: Column, pos: Column) -> Column:
            neighbor_prefixes = [
                prefix_fn(F.get(sorted_items, pos + offset)) for offset in (-1, 1)
            ]
            return prefix_fn(item).isin(neighbor_prefixes)

        return F.filter(sorted_items, matches_neighbor)

    return _bind_once(F.sort_array(items), filter_adjacent_matches)


def _bind_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `fn`.

    An expression referenced directly inside a lambda would be recomputed for every element.
    """
    return F.transform(F.array(value), fn)[0]
