"""Extracting the main text of web pages by finding what the pages of a host have in common."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import cached_property
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spoorwatch.llm import arrays
from spoorwatch.llm.arrays import StringArray
from spoorwatch.llm.html_blocks import IN_ARTICLE, Block, Page, parse_page
from spoorwatch.llm.shards import (
    FAN_OUT,
    ShardedDataset,
    KeyCounts,
    unpack_count_responses,
)
from spoorwatch.llm.shingles import text_digest
from spoorwatch.llm.tables import ROW_COLUMN, pack_row, unpack_row, join_lookup
from spoorwatch.llm.urls import extract_host
from spoorwatch.llm.words import WordSequences
from spoorwatch.operators.sequences import Sequences, running_count
from spoorwatch.sources.storage import materialize

_BATCH_BYTES = 2 << 20
# A host's counters lie in this many stretches of neighbouring keys, scattered over the buckets.
_COUNTER_RANGES = 2048
# The totals from which a counter can be high. Its key names one in the byte above its low bits.
_HIGH_COUNT_THRESHOLDS = np.unique(np.geomspace(1, 2**31, 256).astype(np.int64))
_COUNTER_BITS = 24
_PARSED_SCHEMA = "blocks binary, is_content binary, zone byte"
_WEIGHT_SCHEMA = "host string, shard long, excess long, support array<long>"
_RESULT_SCHEMA = "text string, n_chars long, n_repeated_chars long, n_marked_chars long"


class BoilerplateConfig(NamedTuple):
    """What counts as repeated.

    A block's *support* is the number of the host's pages that share, for `coverage` of its tokens,
    substrings of `min_tokens` or more. It is boilerplate with a support of two pages and `share` of
    them all. Articles quote and copy each other, so inside <article> it takes `sitewide_pages`
    and `sitewide_share`, and on a page without one, also twice the support of its own text.
    """

    min_tokens: int = 6
    coverage: float = 0.8
    share: float = 0.005
    sitewide_pages: int = 5
    sitewide_share: float = 0.8

    def rare_support(self, n_pages: int) -> int:
        """The support up to which its exact value changes no verdict on a host of `n_pages`."""
        sitewide = max(self.sitewide_pages, self.sitewide_share * n_pages)
        return min(int(max(2, self.share * n_pages) / 2), math.ceil(sitewide) - 1)


def extract_main_text(
    pages: DataFrame,
    rules: BoilerplateConfig = BoilerplateConfig(),
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """The article of each page, without what surrounds it.

    The token streams of a host's pages, words and block tags, are concatenated into one suffix
    array, and blocks covered by long substrings that different pages repeat are removed. Of the
    unique runs that stay, those that the markup names as furniture or puts outside the article go
    too: reader comments, rotating adverts and a host's only page repeat nothing.

    A host with more than `part_bytes` of pages is dealt at random into parts with a suffix array
    each. Their page counts are summed by 64-bit hashes, for all substrings that may be frequent
    enough to matter. Blocks are judged against the whole host, so `part_bytes` changes no result.

    Pages are read whole at any length, and null or empty `html` gives an empty text. Character
    references are decoded, white space becomes single spaces, and blocks are joined by one. Equal
    pages count as one and each get their row. Pages whose `url` has no host are not compared.

    Returns:
        The columns other than `html`, then these, which replace any of the same name: `text`; its
        `n_chars`; and `n_repeated_chars` and `n_marked_chars`, removed by the two steps.
    """
    rows = pages.select(
        pack_row(pages, ["html"]),
        extract_host("url").alias("host"),
        text_digest("html"),
        F.col("html").cast("binary"),
    )
    rows = rows.withColumn("ticket", F.xxhash64(F.to_json(ROW_COLUMN), "digest"))
    rows = rows.withColumn("page", F.struct("host", "digest"))
    schema = StructType([rows.schema[ROW_COLUMN], *StructType.fromDDL(_RESULT_SCHEMA)])

    hosts, copied = _find_large_hosts(rows, part_bytes)
    rows = join_lookup(rows, hosts, "host")
    # Pages without a host are not compared, so any groups will do for them.
    whole = _parse_pages(
        rows.where("n_parts IS NULL OR nvl(host, '') = ''"), _assign_shard()
    )
    texts = whole.groupBy("host", "shard").applyInArrow(
        lambda own: _extract_host_text(own, rules), schema
    )
    if n_shards := hosts.where("host != ''").agg(F.max("end_shard")).first()[0]:
        dealt = join_lookup(rows.where("n_parts > 1 AND host != ''"), copied, "page")
        texts = texts.union(_extract_sharded_hosts(dealt, n_shards, rules, schema))
    return unpack_row(texts, *schema.names[1:])


def compute_page_support(
    tokens: np.ndarray, pages: np.ndarray, length: int
) -> np.ndarray:
    """For each token, the most pages that share a substring of `length` tokens which covers it.

    `pages` has each token's page, ascending, and each page ends in a token of its own.
    """
    return _max_covering_counts(
        _count_pages_per_window(tokens, pages, length, np.ones(len(tokens), bool)),
        length,
    )


def _count_pages_per_window(
    tokens: np.ndarray, pages: np.ndarray, length: int, is_counted: np.ndarray
) -> np.ndarray:
    """For each token, how many counted pages hold the `length` tokens that begin with it.

    Suffixes are sorted by prefix doubling as deep as `length`; those that tie are a substring's
    occurrences.
    """
    ranks, depth = tokens.astype(np.int64), 1
    while depth < length:
        step = min(depth, length - depth)
        following = np.zeros_like(ranks)
        following[:-step] = ranks[step:] + 1
        ranks = np.unique(ranks << 32 | following, return_inverse=True)[1]
        depth = depth + step
    suffixes = arrays.stable_argsort(ranks)

    starts, sizes = arrays.find_runs(ranks[suffixes])
    is_new_page = arrays.run_start_mask(pages[suffixes])
    is_new_page[starts] = True
    counts = np.zeros(len(tokens), np.int64)
    counts[suffixes] = np.repeat(
        np.add.reduceat(is_new_page & is_counted[suffixes], starts), sizes
    )
    return counts


def _max_covering_counts(counts: np.ndarray, length: int) -> np.ndarray:
    """For each token, the greatest count among the substrings that cover it."""
    return arrays.rolling_extreme(np.maximum, np.pad(counts, (length - 1, 0)), length)


def _find_large_hosts(rows: DataFrame, part_bytes: int) -> tuple[DataFrame, DataFrame]:
    """The hosts that need several parts, and those of their pages that may lie in more than one.

    Such a host has `n_bytes`, `n_pages` different pages and the `n_parts` shards below `end_shard`.
    Such a page is counted where the row with its `first_ticket` is.
    """
    size = F.sum(F.coalesce(F.length("html"), F.lit(0)) + 256).alias("size")
    tickets = F.min("ticket").alias("first_ticket"), F.max("ticket").alias(
        "last_ticket"
    )
    pages = materialize(rows.groupBy("host", "digest").agg(size, *tickets), "pages")
    n_parts = F.ceil(F.sum("size") / part_bytes).alias("n_parts")
    totals = F.count("*").alias("n_pages"), F.sum("size").alias("n_bytes")
    hosts = materialize(
        pages.groupBy("host").agg(n_parts, *totals).where("n_parts > 1"), "hosts"
    )
    copied = pages.where("first_ticket < last_ticket").join(hosts, "host", "semi")

    named = hosts.selectExpr("*", "host IS NULL AS is_last", "nvl(host, '') AS name")
    parts_so_far = running_count()._replace(value="n_parts")
    numbered = (
        Sequences.of(named, [], ["is_last", "name"])
        .running(end_shard=parts_so_far)
        .rows
    )
    return (
        numbered.select(*hosts.columns, "end_shard"),
        copied.select(F.struct("host", "digest").alias("page"), "first_ticket"),
    )


def _assign_shard() -> Column:
    return F.expr("end_shard - 1 - pmod(ticket, n_parts)").alias("shard")


def _parse_pages(rows: DataFrame, *carried: Column | str) -> DataFrame:
    """Replace `html` by its `blocks` as compressed lines, their `is_content`, and its `zone`."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "html", _BATCH_BYTES):
            numbers, sources = StringArray.of(batch["html"]).distinct()
            pages = [
                parse_page(source.decode(errors="replace"))
                for source in sources.to_pylist()
            ]
            blocks = [
                "".join(f"<{b.tag}> {b.text}\n" for b in page.blocks) for page in pages
            ]
            blocks = [
                arrays.compressed(np.frombuffer(own.encode(), np.uint8))
                for own in blocks
            ]
            is_content = [
                bytes(_is_content(b, page) for b in page.blocks) for page in pages
            ]
            yield (
                batch.drop_columns("html")
                .append_column("blocks", pa.array(blocks, pa.binary()).take(numbers))
                .append_column(
                    "is_content", pa.array(is_content, pa.binary()).take(numbers)
                )
                .append_column(
                    "zone", pa.array([p.zone for p in pages], pa.int8()).take(numbers)
                )
            )

    rows = rows.select(ROW_COLUMN, "host", "digest", "html", *carried)
    schema = StructType(
        [*rows.drop("html").schema, *StructType.fromDDL(_PARSED_SCHEMA)]
    )
    return rows.mapInArrow(parse, schema)


def _extract_host_text(rows: pa.Table, rules: BoilerplateConfig) -> pa.Table:
    part = _HostPartition(rows, rules)
    if not part.host or not part.blocks:
        return part.texts(np.zeros(len(part.blocks), bool))
    support = part.own_support()
    n_pages = len(part.n_blocks)
    holds_copies = part.sitewide_excess(support, n_pages) >= 0
    return part.texts(part.boilerplate(support, n_pages, holds_copies))


def _extract_sharded_hosts(
    rows: DataFrame, n_shards: int, rules: BoilerplateConfig, schema: StructType
) -> DataFrame:
    """`_extract` for hosts in several shards, each of its counts summed over the whole host.

    Most windows are rare, and their hashes would outweigh the text. So all windows are first added
    to counters that several of them share, at a few bits each (Park, Chen and Yu, 1995). A counter
    is never below the count of one of its windows, and only those of high ones are counted exactly.
    """
    is_counted = F.expr("nvl(ticket = first_ticket, true)").alias("is_counted")
    tag_bits = 64 - n_shards.bit_length()
    parsed = _parse_pages(rows, _assign_shard(), "n_pages", "n_bytes", is_counted)
    shards = ShardedDataset(parsed, n_shards, FAN_OUT, tag_bits)
    weights_schema = StructType.fromDDL(_WEIGHT_SCHEMA)

    def keys(hashes: np.ndarray) -> np.ndarray:
        # Nothing compares the text again, so a key keeps all the bits that its bucket leaves.
        return (arrays.mix64(hashes) % n_shards) << tag_bits | hashes >> (64 - tag_bits)

    def rare_support(part: _HostPartition) -> int:
        return rules.rare_support(part.rows["n_pages"][0].as_py())

    def counters(part: _HostPartition) -> np.ndarray:
        # A window takes several bytes, so the mean counter stays well below the rare support.
        n_counters = part.rows["n_bytes"][0].as_py() // max(rare_support(part), 1)
        width = min(n_counters // _COUNTER_RANGES + 1, 2**_COUNTER_BITS)
        firsts = (
            keys(part.with_host(np.arange(_COUNTER_RANGES, dtype=np.uint64)))
            >> 32
            << 32
        )
        firsts |= (
            bisect_right(_HIGH_COUNT_THRESHOLDS, rare_support(part) + 1, lo=1) - 1
        ) << _COUNTER_BITS
        hashes = part.window_hashes
        return firsts[hashes % _COUNTER_RANGES] | (hashes >> 32) * width >> 32

    def estimate(own: pa.Table) -> KeyCounts:
        return KeyCounts(
            *np.unique(counters(_HostPartition(own, rules)), return_counts=True)
        )

    def is_high(totals: KeyCounts) -> np.ndarray:
        return (
            totals.counts >= _HIGH_COUNT_THRESHOLDS[totals.keys >> _COUNTER_BITS & 0xFF]
        )

    def may_matter(part: _HostPartition, told: pa.Table) -> np.ndarray:
        flags = told.select(["receiver", "is_high"]).rename_columns(
            ["receiver", "answers"]
        )
        numbers = np.unique(counters(part), return_inverse=True)[1]
        return unpack_count_responses(flags, compact=True)[numbers] > 0

    def report(own: pa.Table, told: pa.Table) -> KeyCounts:
        part = _HostPartition(own, rules)
        chosen = may_matter(part, told)
        distinct, first = np.unique(keys(part.window_hashes[chosen]), return_index=True)
        return KeyCounts(distinct, part.window_counts()[chosen][first])

    def weigh(own: pa.Table, told: pa.Table) -> pa.Table:
        if not len(own):
            return to_arrow_schema(weights_schema).empty_table()
        part = _HostPartition(own, rules)
        chosen = may_matter(part, told)
        counts = np.ones(len(part.windows), np.int64)
        numbers = np.unique(keys(part.window_hashes[chosen]), return_inverse=True)[1]
        counts[chosen] = unpack_count_responses(told)[numbers]
        support = part.support(counts)
        excess = part.sitewide_excess(support, own["n_pages"][0].as_py())
        place = own.select(["host", "shard"])[:1].append_column(
            "excess", pa.array([excess])
        )
        return place.append_column("support", arrays.lists([0, len(support)], support))

    def judge(own: pa.Table, told: pa.Table) -> pa.Table:
        if not len(own):
            return to_arrow_schema(schema).empty_table()
        part = _HostPartition(own, rules)
        n_pages = own["n_pages"][0].as_py()
        support = told["support"].drop_null()[0].values.to_numpy()
        holds_copies = told["holds_copies"].drop_null()[0].as_py()
        return part.texts(part.boilerplate(support, n_pages, holds_copies))

    # Results with two readers end in a shuffle of their own, from which both take them.
    high = shards._replace(compact=True).census(estimate, is_high)
    high = high.withColumnRenamed("answers", "is_high").repartition("shard")
    counts = shards.census(report, lambda windows: windows.counts, high)
    known = counts.unionByName(high, allowMissingColumns=True)
    weights = shards.visit(known, weigh, weights_schema).repartition("shard")
    # The test keeps `support` in this reader's shuffle too, without which the two would differ.
    excess = "sum(if(support IS NULL, 0, excess)) OVER (PARTITION BY host)"
    verdicts = weights.selectExpr("shard", f"{excess} >= 0 AS holds_copies")
    return shards.visit(
        weights.unionByName(verdicts, allowMissingColumns=True), judge, schema
    )


class _HostPartition:
    """The blocks and tokens of the different pages among some rows of one host."""

    def __init__(self, rows: pa.Table, rules: BoilerplateConfig) -> None:
        self.rows = rows
        self.rules = rules
        self.host = rows["host"][0].as_py()
        self.numbers, _ = StringArray.of(rows["digest"]).distinct()
        first_rows = np.unique(self.numbers, return_index=True)[1]
        pages = rows.select(["blocks", "is_content", "zone"]).take(first_rows)
        lines = [
            arrays.decompress_array(own, np.uint8)
            for own in pages["blocks"].to_pylist()
        ]
        self.blocks = b"".join(lines).split(b"\n")[:-1]
        flags = StringArray.of(pages["is_content"])
        self.is_content = flags.data.astype(bool)
        self.n_blocks = flags.lengths
        self.page_of = arrays.get_segment_ids(self.n_blocks)
        # <main> often wraps more than the article, so it vouches for none of its blocks.
        self.is_unmarked = (pages["zone"].to_numpy() != IN_ARTICLE)[self.page_of]

        self.words = WordSequences.of(
            StringArray.of(pa.array(self.blocks, pa.binary()))
        )
        self.sizes = np.diff(self.words.offsets)
        self.page_offsets = self.words.offsets[flags.offsets]
        # Where the substrings of `min_tokens` begin that lie within one page.
        n_windows = np.maximum(np.diff(self.page_offsets) - rules.min_tokens + 1, 0)
        self.windows = arrays.concat_ranges(self.page_offsets[:-1], n_windows)

    def own_support(self) -> np.ndarray:
        """Each block's support among these pages."""
        tokens, pages, ends = self._stream()
        return self._by_block(
            np.delete(compute_page_support(tokens, pages, self.rules.min_tokens), ends)
        )

    @cached_property
    def window_hashes(self) -> np.ndarray:
        """A 64-bit hash of each window and the host."""
        values = np.pad(self.words.values(), (0, self.rules.min_tokens))
        hashes = arrays.window_hashes(values, self.rules.min_tokens)[self.windows]
        return self.with_host(hashes)

    def with_host(self, values: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each value and the host."""
        return arrays.mix64(values ^ xxhash.xxh3_64_intdigest(self.host.encode()))

    def window_counts(self) -> np.ndarray:
        """For each window, how many of the pages that are counted in this part hold it."""
        tokens, pages, ends = self._stream()
        is_counted = np.bincount(self.numbers, self.rows["is_counted"].to_numpy()) > 0
        counts = _count_pages_per_window(
            tokens, pages, self.rules.min_tokens, is_counted[pages]
        )
        return np.delete(counts, ends)[self.windows]

    def support(self, window_counts: np.ndarray) -> np.ndarray:
        """Each block's support, given how many pages of the host hold each window."""
        counts = np.ones(self.page_offsets[-1], np.int64)
        counts[self.windows] = window_counts
        return self._by_block(_max_covering_counts(counts, self.rules.min_tokens))

    def sitewide_excess(self, support: np.ndarray, n_pages: int) -> int:
        """By how many thirds of a token the site-wide content exceeds two thirds of all content.

        A host that repeats that much of its content everywhere holds copies of one article.
        """
        sizes = self.sizes * self.is_content
        return int(
            3 * sizes[self._is_sitewide(support, n_pages)].sum() - 2 * sizes.sum()
        )

    def boilerplate(
        self, support: np.ndarray, n_pages: int, holds_copies: bool
    ) -> np.ndarray:
        """Whether each block is repeated too often for a host of `n_pages` different pages."""
        is_sitewide = self._is_sitewide(support, n_pages) & (not holds_copies)
        own_sizes = self.sizes * (self.is_content & ~is_sitewide)
        n_own = np.bincount(self.page_of, own_sizes, len(self.n_blocks)).astype(
            np.int64
        )
        n_copies = _grouped_quantiles(np.repeat(support, own_sizes), n_own, 0.25)[
            self.page_of
        ]
        is_shared = support >= max(2, self.rules.share * n_pages)
        is_foreign = ~self.is_content | self.is_unmarked & (support >= 2 * n_copies)
        return is_sitewide | is_shared & is_foreign

    def texts(self, is_repeated: np.ndarray) -> pa.Table:
        """The result for each row."""
        blocks = [block.partition(b" ")[2].decode() for block in self.blocks]
        sizes = np.array([len(block) for block in blocks], int)

        def chars(chosen: np.ndarray) -> np.ndarray:
            return np.bincount(self.page_of, sizes * chosen, len(self.n_blocks)).astype(
                np.int64
            )

        is_kept = self.is_content & ~is_repeated
        texts = [
            " ".join(compress(blocks[first:end], is_kept[first:end]))
            for first, end in pairwise(arrays.lengths_to_offsets(self.n_blocks))
        ]
        return pa.table(
            {
                ROW_COLUMN: self.rows[ROW_COLUMN],
                "text": pa.array(texts, pa.string()).take(self.numbers),
                "n_chars": np.array([len(text) for text in texts])[self.numbers],
                "n_repeated_chars": chars(is_repeated)[self.numbers],
                "n_marked_chars": chars(~is_repeated & ~self.is_content)[self.numbers],
            }
        )

    def _stream(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The tokens with one of its own after each page, their pages, and where the pages end."""
        numbers, vocabulary = self.words.strings.distinct()
        pages = np.arange(len(self.n_blocks))
        ends = self.page_offsets[1:]
        tokens = np.insert(numbers, ends, len(vocabulary) + pages)
        return (
            tokens,
            arrays.get_segment_ids(np.diff(self.page_offsets) + 1),
            ends + pages,
        )

    def _by_block(self, by_token: np.ndarray) -> np.ndarray:
        return _grouped_quantiles(by_token, self.sizes, 1 - self.rules.coverage)

    def _is_sitewide(self, support: np.ndarray, n_pages: int) -> np.ndarray:
        return support >= max(
            self.rules.sitewide_pages, self.rules.sitewide_share * n_pages
        )


def _grouped_quantiles(
    values: np.ndarray, sizes: np.ndarray, share: float
) -> np.ndarray:
    """A quantile of each group of values laid end to end; 0 for an empty group."""
    ordered = np.append(
        np.sort(arrays.get_segment_ids(sizes) << 32 | values) & 0xFFFFFFFF, 0
    )
    places = arrays.lengths_to_offsets(sizes)[:-1] + (share * sizes).astype(np.int64)
    return ordered[np.where(sizes > 0, places, -1)]


def _is_content(block: Block, page: Page) -> bool:
    is_menu = block.is_links and page.zone != IN_ARTICLE
    return block.zone == page.zone and not block.is_furniture and not is_menu
