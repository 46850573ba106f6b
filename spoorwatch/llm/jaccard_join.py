"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

The join uses adaptive prefix filtering. Each distinct text is indexed by a prefix of its rarest
shingles, extended for as long as that lowers its estimated cost (see `shingles`). Two texts are
compared only if their prefixes share the number of shingles required by the less extended prefix.
The join strategy depends on the length of a shingle's posting list:

* Texts in a *short list* are paired in Spark, which counts prefix matches and verifies candidates.
* Texts in a long list form a *hot group* (the `crowd` column), typically a cluster of near
  duplicates. It is joined in memory, block by block, skipping texts that are already connected and
  without materializing pairs.

A pair that shares a long list is handled in that hot group, and every other pair has all its matches
counted in short lists, so no link is missed. To count links, every pair of blocks in a hot group
forms a *tile*, which sums links per text. A pair of texts is counted in the first hot group it
shares, or through its short lists if it shares none.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spoorwatch.llm import arrays
from spoorwatch.llm.shards import FAN_OUT, SHARD_BYTES
from spoorwatch.llm.shingles import shingle_sets, text_digest
from spoorwatch.llm.tables import ROW_COLUMN, pack_row, unpack_row, join_lookup
from spoorwatch.operators.graph import connected_components
from spoorwatch.sources.storage import materialize

# Per-text overhead added to the shingle count when sizing blocks; also bounds the texts per block.
_TEXT_WEIGHT = 256


class JoinConfig(NamedTuple):
    """Tuning parameters for partitioning the join. None of them affects the result."""

    shard_bytes: int = SHARD_BYTES
    short_list: int = 8
    block_shingles: int = 1 << 21
    fan_out: int = FAN_OUT


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    config: JoinConfig = JoinConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    `component_id` is the smallest id in the row's connected component, and `n_links` is the number
    of other rows directly linked to it, including exact duplicates.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least `threshold`,
    treated as an exact decimal fraction. Shingles are taken from the full text with A-Z lowercased
    and compared by 64-bit hash; a text with too few words yields a single shingle. Texts that are
    null or contain no words are never linked. Rows are counted separately regardless of their ids,
    and `component_id` is null only if all ids in the group are null. Columns other than `doc_id`
    and `text` are ignored.
    """
    groups = _cluster_texts(docs, shingle_words, threshold, config, count_links=True)
    groups = groups.select("digest", "size", "least_id", "n_links")
    return join_lookup(
        docs.select("doc_id", text_digest()), groups, "digest"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size = 0, doc_id, least_id) AS component_id",
        "n_links",
    )


def drop_near_duplicate_docs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    config: JoinConfig = JoinConfig(),
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, preserving all columns.

    The row with the smallest `doc_id` is kept, with ties broken by a hash of the row's content.
    Rows with no words are always kept.
    """
    groups = _cluster_texts(docs, shingle_words, threshold, config)
    duplicates = groups.where("size > 0 AND (n_copies > 1 OR NOT leads)").select(
        "digest", "leads"
    )
    rows = join_lookup(
        docs.select(pack_row(docs), "doc_id", text_digest()), duplicates, "digest"
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64(F.to_json(ROW_COLUMN)))
    canonical_rows = (
        rows.where("leads")
        .groupBy("digest")
        .agg(F.min_by(ROW_COLUMN, sort_key).alias(ROW_COLUMN))
    )
    return unpack_row(rows.where("leads IS NULL")).union(unpack_row(canonical_rows))


def _cluster_texts(
    docs: DataFrame,
    shingle_size: int,
    min_similarity: float,
    config: JoinConfig,
    count_links: bool = False,
) -> DataFrame:
    """Cluster the distinct texts and return one row for each.

    `least_id` is the smallest id in the cluster, and `leads` flags its canonical text. `n_links` is
    included only if `count_links` is set.
    """
    if shingle_size < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold must lie in (0, 1]"
        )
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    sets = shingle_sets(
        docs, shingle_size, threshold, config.shard_bytes, config.fan_out
    )
    sets = materialize(sets, "shingle-sets")
    texts = sets.select("node", "digest", "doc_id", "n_copies", "size")
    sets = sets.where("n_posted > 0").drop("digest", "doc_id")
    pairs, members = _find_pairs_and_hot_groups(sets, threshold, config)
    texts = texts.join(
        _find_components(pairs, members, sets, threshold, config), "node", "left"
    )
    count_exprs = []
    if count_links:
        link_counts = materialize(
            _count_neighbors(pairs, members, sets, threshold), "link-counts"
        )
        texts = texts.join(link_counts, "node", "left")
        count_exprs = ["if(size = 0, 0, n_copies - 1 + nvl(n_links, 0)) AS n_links"]
    texts = texts.withColumn("component", F.coalesce("component", "node"))
    min_doc = F.min(F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "digest"))
    canonical_texts = texts.groupBy("component").agg(
        min_doc.alias("leader"), F.count("*").alias("n_texts")
    )
    return join_lookup(
        texts, canonical_texts.where("n_texts > 1"), "component"
    ).selectExpr(
        "digest",
        "n_copies",
        "size",
        "coalesce(leader.doc_id, doc_id) AS least_id",
        "coalesce(leader.digest = digest, true) AS leads",
        *count_exprs,
    )


def _find_pairs_and_hot_groups(
    sets: DataFrame, threshold: Fraction, config: JoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs from short posting lists and the members of each hot group."""
    postings = sets.selectExpr(
        "node", "size", "matches", "explode(slice(shared, 1, n_posted)) AS shingle"
    )
    # `short_list + 1` entries are enough to detect a long list. Spark applies this limit before
    # the shuffle; long lists are re-read in full to build their hot groups.
    row_number = F.row_number().over(Window.partitionBy("shingle").orderBy("node"))
    top_postings = postings.withColumn("place", row_number).where(
        F.col("place") <= config.short_list + 1
    )
    entries = F.sort_array(F.collect_list(F.struct("node", "size", "matches"))).alias(
        "entries"
    )
    posting_lists = materialize(
        top_postings.groupBy("shingle").agg(entries).where("size(entries) > 1"), "lists"
    )
    is_short = F.size("entries") <= config.short_list
    pairs = materialize(
        _find_short_list_pairs(posting_lists.where(is_short), sets, threshold), "pairs"
    )

    # Long lists that start with the same text overlap heavily, so merge them into one hot group.
    long_lists = posting_lists.where(~is_short).selectExpr(
        "shingle", "entries[0].node AS crowd"
    )
    members = join_lookup(postings, long_lists, "shingle").where("crowd IS NOT NULL")
    members = members.selectExpr(
        "crowd", "node", f"size + {_TEXT_WEIGHT} AS weight"
    ).distinct()
    members = materialize(members, "crowds")
    n_blocks = F.ceil(F.sum("weight") / config.block_shingles).alias("n_blocks")
    large_groups = members.groupBy("crowd").agg(n_blocks).where("n_blocks > 1")
    return pairs, join_lookup(members, large_groups, "crowd")


def _find_components(
    pairs: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    config: JoinConfig,
) -> DataFrame:
    links = pairs.selectExpr("explode(array(node_a, node_b)) AS node", "node_a AS link")
    # Hash-partition large hot groups twice, with different salts, so clusters connect across blocks.
    salted = members.withColumn(
        "deal", F.expr("explode(sequence(1, if(n_blocks > 1, 2, 1)))")
    )
    block_expr = "xxhash64(crowd, deal, pmod(xxhash64(node, deal), n_blocks)) AS block"
    salted = salted.selectExpr("node", "node AS component", block_expr)
    components = connected_components(
        materialize(links.union(_find_block_links(salted, sets, threshold)), "links")
    )
    if members.where("n_blocks > 1").isEmpty():
        return components
    tiles = _build_unresolved_tiles(
        members.where("n_blocks > 1"), components, config.block_shingles
    )
    known_links = components.selectExpr(
        "explode(array(node, component)) AS node", "component AS link"
    )
    return connected_components(
        materialize(
            known_links.union(_find_block_links(tiles, sets, threshold)), "links"
        )
    )


def _count_neighbors(
    pairs: DataFrame, members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Count the rows of other similar texts as `n_links`, for each `node` that has neighbors."""
    hot_groups = members.groupBy("node").agg(F.collect_list("crowd").alias("crowds"))
    for side in "ab":
        pairs = pairs.join(
            hot_groups.toDF(f"node_{side}", f"crowds_{side}"), f"node_{side}", "left"
        )
    short_list_pairs = pairs.where("NOT nvl(arrays_overlap(crowds_a, crowds_b), false)")
    short_list_counts = short_list_pairs.selectExpr(
        "stack(2, node_a, copies_b, node_b, copies_a) AS (node, n_links)"
    )

    tiles = members.join(hot_groups, "node").join(sets, "node")
    tiles = tiles.selectExpr(
        *("crowd", "node", "n_copies", "size", "shared"),
        "filter(crowds, c -> c < crowd) AS earlier_crowds",
        "pmod(xxhash64(node), nvl(n_blocks, 1)) AS own",
        "explode(sequence(0, nvl(n_blocks, 1) - 1)) AS other",
    ).selectExpr("*", "least(own, other) AS low", "greatest(own, other) AS high")
    tile_counts = tiles.groupBy("crowd", "low", "high").applyInArrow(
        lambda rows: _count_tile_links(rows, threshold), "node long, n_links long"
    )
    return (
        short_list_counts.union(tile_counts)
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _count_tile_links(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Count links between two blocks, or within one, skipping pairs in an earlier hot group."""
    rows = rows.sort_by("own")
    own_block, other_block, sizes, n_copies = (
        rows[name].to_numpy() for name in ("own", "other", "size", "n_copies")
    )
    shingle_overlaps = _OverlapIndex(rows["shared"])
    group_overlaps = _OverlapIndex(rows["earlier_crowds"])
    # Compare each text only with the texts of the other block that precede it.
    n_candidates = np.minimum(
        np.searchsorted(own_block, other_block, "right"), np.arange(len(rows))
    ) * (other_block <= own_block)
    n_links = np.zeros(len(rows), np.int64)
    for idx in np.flatnonzero(n_candidates):
        candidates = slice(n_candidates[idx])
        is_linked = _is_similar(
            shingle_overlaps.of(idx)[candidates],
            sizes[candidates] + sizes[idx],
            threshold,
        )
        is_linked &= group_overlaps.of(idx)[candidates] == 0
        n_links[candidates] += is_linked * n_copies[idx]
        n_links[idx] += n_copies[candidates] @ is_linked
    return pa.table({"node": rows["node"], "n_links": n_links}).filter(n_links > 0)


class _OverlapIndex:
    """Inverted index for computing pairwise set intersection sizes.

    Each set is indexed by its symmetric difference from the core, the items present in a majority
    of the sets. For near duplicates this difference is small regardless of set size.
    """

    def __init__(self, sets: pa.ChunkedArray) -> None:
        sets = sets.combine_chunks()
        items, _ = arrays.dictionary_encode(sets.flatten())
        set_ids = arrays.get_segment_ids(sets.value_lengths().to_numpy())
        is_core = 2 * np.bincount(items) > len(sets)
        core = np.flatnonzero(is_core)
        in_core = is_core[items]
        is_missing = np.ones((len(sets), len(core)), bool)
        is_missing[set_ids[in_core], np.searchsorted(core, items[in_core])] = False
        self.n_core = len(core)
        self.n_lacking = is_missing.sum(axis=1)

        incomplete_set_ids, missing_core_idx = np.nonzero(is_missing)
        set_ids = np.append(set_ids[~in_core], incomplete_set_ids)
        items = np.append(items[~in_core], core[missing_core_idx])
        self.differences = items[arrays.stable_argsort(set_ids)]
        self.starts = arrays.lengths_to_offsets(
            np.bincount(set_ids, minlength=len(sets))
        )
        self.entries = set_ids[arrays.stable_argsort(items)]
        self.list_sizes = np.bincount(items)
        self.list_starts = arrays.lengths_to_offsets(self.list_sizes)

    def of(self, idx: int) -> np.ndarray:
        items = self.differences[self.starts[idx] : self.starts[idx + 1]]
        postings = self.entries[
            arrays.concat_ranges(self.list_starts[items], self.list_sizes[items])
        ]
        n_shared_diffs = np.bincount(postings, minlength=len(self.n_lacking))
        return self.n_core - self.n_lacking[idx] - self.n_lacking + n_shared_diffs


def _find_short_list_pairs(
    posting_lists: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return nodes and duplicate counts for similar pairs with enough matches in short lists."""
    pairs = (
        posting_lists.selectExpr("entries", "posexplode(entries) AS (place, a)")
        .selectExpr("a", "explode(slice(entries, place + 2, size(entries))) AS b")
        .where(
            _is_similar(
                F.least("a.size", "b.size"), F.expr("a.size + b.size"), threshold
            )
        )
    )
    candidates = (
        pairs.groupBy("a", "b").count().where("count >= least(a.matches, b.matches)")
    )
    for side in "ab":
        side_sets = sets.selectExpr(
            f"node AS node_{side}",
            f"shared AS shared_{side}",
            f"n_copies AS copies_{side}",
        )
        candidates = candidates.join(side_sets, F.expr(f"{side}.node = node_{side}"))
    overlap = F.size(F.array_intersect("shared_a", "shared_b")).cast("long")
    similar_pairs = candidates.where(
        _is_similar(overlap, F.expr("a.size + b.size"), threshold)
    )
    return similar_pairs.select("node_a", "node_b", "copies_a", "copies_b")


def _build_unresolved_tiles(
    members: DataFrame, components: DataFrame, block_shingles: int
) -> DataFrame:
    """Build blocks that pair texts outside a hot group's largest component with the whole group."""
    members = members.join(components, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    weights = members.groupBy("crowd", "component").agg(F.sum("weight").alias("weight"))
    block_counts = weights.groupBy("crowd").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil(F.max("weight") / block_shingles).alias("n_inside"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias("n_outside"),
    )
    members = join_lookup(members, block_counts, "crowd").where("n_outside > 0")
    inside_bucket, outside_bucket = (
        f"pmod(xxhash64(node), {count_col})" for count_col in ("n_inside", "n_outside")
    )
    return members.selectExpr(
        "*",
        f"if(component = largest, n_outside + {inside_bucket}, {outside_bucket}) AS own",
        "explode(sequence(0, n_outside - 1 + if(component = largest, 0, n_inside))) AS other",
    ).selectExpr(
        "node",
        "component",
        "xxhash64(crowd, least(own, other), greatest(own, other)) AS block",
    )


def _find_block_links(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    blocks = members.join(sets, "node").groupBy("block")
    return blocks.applyInArrow(
        lambda rows: _PrefixJoinBlock(rows, threshold).links(), "node long, link long"
    )


class _PrefixJoinBlock:
    """In-memory similarity self-join of a block of sets, using an inverted index of prefixes."""

    def __init__(self, rows: pa.Table, threshold: Fraction) -> None:
        self.threshold = threshold
        self.nodes, self.sizes, self.matches, prefix_lengths = (
            rows[name].to_numpy() for name in ("node", "size", "matches", "n_posted")
        )
        self.labels = rows["component"].to_numpy().copy()
        shared = rows["shared"].combine_chunks()
        self.lengths = shared.value_lengths().to_numpy()
        self.starts = arrays.lengths_to_offsets(self.lengths)
        self.shingles, distinct_shingles = arrays.dictionary_encode(shared.flatten())
        self.is_held = np.zeros(len(distinct_shingles), bool)

        prefix_shingles = self.shingles[
            arrays.concat_ranges(self.starts[:-1], prefix_lengths)
        ]
        order = arrays.stable_argsort(prefix_shingles)
        self.entries = arrays.get_segment_ids(prefix_lengths)[order]
        self.prefixes = arrays.lengths_to_offsets(prefix_lengths)
        self.list_starts = np.searchsorted(prefix_shingles[order], prefix_shingles)
        self.n_earlier = np.argsort(order) - self.list_starts

    def links(self) -> pa.Table:
        """Return each set's `node`, with its connected component label as `link`."""
        for idx in range(len(self.nodes)):
            shingles = self.shingles[self.starts[idx] : self.starts[idx + 1]]
            self.is_held[shingles] = True
            self._connect(idx, self._candidates(idx))
            self.is_held[shingles] = False
        return pa.table({"node": self.nodes, "link": self.labels})

    def _candidates(self, idx: int) -> np.ndarray:
        prefix = slice(self.prefixes[idx], self.prefixes[idx + 1])
        postings = self.entries[
            arrays.concat_ranges(self.list_starts[prefix], self.n_earlier[prefix])
        ]
        min_matches = np.minimum(self.matches[:idx], self.matches[idx])
        candidates = np.flatnonzero(np.bincount(postings, minlength=idx) >= min_matches)
        sizes = self.sizes[candidates]
        size = self.sizes[idx]
        return candidates[
            _is_similar(np.minimum(sizes, size), sizes + size, self.threshold)
        ]

    def _connect(self, idx: int, candidates: np.ndarray) -> None:
        """Verify candidates in exponentially growing batches and merge matching components.

        Among near duplicates, the first match eliminates most of the remaining candidates.
        """
        labels, batch_size = self.labels, 1
        while len(candidates := candidates[labels[candidates] != labels[idx]]):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            lengths = self.lengths[batch]
            is_common = self.is_held[
                self.shingles[arrays.concat_ranges(self.starts[batch], lengths)]
            ]
            overlaps = np.add.reduceat(
                is_common, arrays.lengths_to_offsets(lengths)[:-1], dtype=np.int64
            )
            is_match = _is_similar(
                overlaps, self.sizes[batch] + self.sizes[idx], self.threshold
            )
            if is_match.any():
                labels_to_merge = np.append(labels[batch[is_match]], labels[idx])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()


def _is_similar(overlap, size_sum, threshold: Fraction):
    """Check the Jaccard threshold in integer arithmetic, on Spark Columns or NumPy arrays."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator
