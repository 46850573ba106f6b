"""Compare byte- and word-level substring deduplication with a brute-force n-gram lookup."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from spoorwatch.llm.arrays import StringArray
from spoorwatch.llm.bwt import build_suffix_array
from spoorwatch.llm.files import scratch_folder
from spoorwatch.llm.passages import PartitionConfig
from spoorwatch.llm.substring_dedup import (
    find_maximal_repeats,
    group_suffixes_by_prefix,
    remove_repeated_words,
)
from spoorwatch.llm.suffix_array_dedup import remove_repeated_bytes
from tests.llm.corpora import generate_overlapping_documents, words

SCHEMA = "doc_id long, text string"
LAYOUTS = [
    PartitionConfig(),
    PartitionConfig(shard_bytes=20_000, busy_documents=3, hot_documents=8, fan_out=3),
]
OPERATORS = [remove_repeated_bytes, remove_repeated_words]


def compute_duplicate_masks(documents, window):
    """Yield (doc_id, n_symbols, n_removed, n_spans, retained symbols) for each document.

    A symbol is removed if it lies in a window that also occurs in a document with a lower ID.
    """
    min_doc_ids = {}
    for doc_id, symbols in sorted(row for row in documents if row[0] is not None):
        for start in range(len(symbols) - window + 1):
            min_doc_ids.setdefault(symbols[start : start + window], doc_id)
    for doc_id, symbols in documents:
        mask = [False] * len(symbols)
        for start in range(len(symbols) - window + 1):
            if (
                doc_id is not None
                and min_doc_ids[symbols[start : start + window]] < doc_id
            ):
                mask[start : start + window] = [True] * window
        retained = tuple(symbol for symbol, flag in zip(symbols, mask) if not flag)
        yield doc_id, len(symbols), sum(mask), sum(
            flag for flag, _ in groupby(mask)
        ), retained


@pytest.mark.parametrize(
    "seed, chunk_rows, longest", [(1, 7, 12), (2, 1000, 40), (3, 500, 300)]
)
def test_build_suffix_array_sorts_all_suffixes(tmp_path, seed, chunk_rows, longest):
    rng = random.Random(seed)
    texts = [
        bytes(rng.choices(b"\0ab\xff", k=rng.randint(0, longest))) for _ in range(20)
    ]
    texts += [texts[0], b"a" * longest, b"a" * longest]
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    with scratch_folder(str(tmp_path)) as scratch_dir:
        index = build_suffix_array(
            StringArray.of(pa.array(texts)), scratch_dir, chunk_rows
        )

    expected = sorted(suffixes)
    assert sorted(index.positions) == list(range(len(suffixes)))
    assert [suffixes[position] for position in index.positions] == expected
    assert list(index.lcp) == [
        len(commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]
    assert not list(tmp_path.iterdir())


def test_build_suffix_array_writes_one_file_per_iteration(tmp_path):
    with scratch_folder(str(tmp_path)) as scratch_dir:
        spy = Mock(wraps=scratch_dir)
        index = build_suffix_array(StringArray.of(pa.array([b"banana"])), spy)
    assert list(index.positions) == [5, 3, 1, 0, 4, 2]
    assert list(index.lcp) == [0, 1, 3, 0, 0, 2]
    # One initial empty file, plus one iteration per suffix (including the empty suffix).
    assert spy.open_output_stream.call_count == 1 + 7


def test_frequent_prefixes_are_extended_until_groups_fit_size_limit():
    text = np.random.default_rng(1).choice(4, 3000, p=[0.7, 0.1, 0.1, 0.1])
    groups = list(
        group_suffixes_by_prefix(text, np.arange(2900), max_leaves=100, max_depth=50)
    )
    assert sorted(np.concatenate([leaves for leaves, _ in groups])) == list(range(2900))
    assert len({depth for _, depth in groups}) > 3
    for leaves, depth in groups:
        assert len(leaves) <= 100
        assert len({tuple(text[leaf : leaf + depth]) for leaf in leaves}) == 1


def test_only_maximal_repeats_are_reported():
    text = np.frombuffer(b"xabcde1yabcde2abcz3", np.uint8)
    doc_ids = np.repeat([5, 7, 6], [7, 7, 5])
    actual = find_maximal_repeats(
        text, doc_ids, np.arange(len(text)), depth=0, min_length=2
    )
    occurrences = {
        (repeats.length, start) for repeats in actual for start in repeats.starts
    }
    assert occurrences == {(3, 1), (3, 8), (3, 14), (5, 1), (5, 8)}


@pytest.mark.parametrize("layout, window", [*zip(LAYOUTS, [50, 50]), (LAYOUTS[0], 7)])
def test_byte_dedup_matches_brute_force(spark, layout, window):
    rows = generate_overlapping_documents(window)
    result = remove_repeated_bytes(
        spark.createDataFrame(rows, SCHEMA), window, layout=layout
    )
    actual = [(*row[:3], len(row.spans), tuple(row.kept)) for row in result.collect()]
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(actual) == Counter(compute_duplicate_masks(encoded, window))


@pytest.mark.parametrize("layout, window", [*zip(LAYOUTS, [13, 13]), (LAYOUTS[0], 1)])
def test_word_dedup_matches_brute_force(spark, layout, window):
    rows = generate_overlapping_documents(window)
    result = remove_repeated_words(
        spark.createDataFrame(rows, SCHEMA), window, 200, layout
    )
    actual = [
        (*row[:3], len(row.spans), tuple(words(row.kept))) for row in result.collect()
    ]
    tokenized = [(doc_id, tuple(words(text))) for doc_id, text in rows]
    assert Counter(actual) == Counter(compute_duplicate_masks(tokenized, window))


def test_whole_characters_preserves_partially_matched_characters(spark):
    docs = spark.createDataFrame([(1, "ɩ shared è"), (2, "é shared é")], SCHEMA)
    unaligned = remove_repeated_bytes(docs, 5).where("doc_id = 2").first()
    aligned = (
        remove_repeated_bytes(docs, 5, whole_characters=True)
        .where("doc_id = 2")
        .first()
    )
    assert (unaligned.spans, unaligned.kept) == ([(1, 11)], b"\xc3\xa9")
    assert (aligned.spans, aligned.kept.decode(), aligned.n_removed) == (
        [(2, 10)],
        "éé",
        8,
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_empty_input_and_null_text(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
    assert operator(spark.createDataFrame([(None, None)], SCHEMA)).first()[:4] == (
        None,
        0,
        0,
        [],
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_extra_columns_pass_through_unless_names_collide_with_output(spark, operator):
    schema = f"{SCHEMA}, shard string, row int, `a.b` int, KEPT int, n_symbols int"
    result = operator(
        spark.createDataFrame([(1, "one", "s", 2, None, 4, 5)], schema)
    ).first()
    assert result[:5] == (1, "s", 2, None, 5)
    assert len(result) == 9 and len(result.kept) == 3


@pytest.mark.parametrize("operator", OPERATORS)
def test_texts_are_shuffled_once(spark, data_root, operator):
    result = operator(
        spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    )
    result.collect()
    plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1
