"""Test the prefix-filtered Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from spoorwatch.llm.jaccard_join import (
    JoinConfig,
    drop_near_duplicate_docs,
    find_near_duplicate_groups,
)
from spoorwatch.llm.queries import jaccard_components
from spoorwatch.llm.shingles import MAX_MATCHES, choose_prefix_match_counts
from tests.llm.corpora import generate_text, load_sample_rows, words

SCHEMA = "doc_id long, text string"


def brute_force(rows, width, threshold):
    shingle_sets = []
    for _, text in rows:
        tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        shingle_sets.append(
            {" ".join(tokens[start : start + width]) for start in starts}
        )
    labels, min_similarity = list(range(len(rows))), Fraction(str(threshold))
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= min_similarity * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
            degrees.update((a, b))
    min_doc_ids = {}
    for doc_id, label in sorted(
        (r[0], n) for r, n in zip(rows, labels) if r[0] is not None
    ):
        min_doc_ids.setdefault(label, doc_id)
    return Counter(
        (row[0], len(shingle_sets[n]), min_doc_ids.get(labels[n]), degrees[n])
        for n, row in enumerate(rows)
    )


def generate_near_duplicates(seed):
    """Generate near-duplicate rows, many close to the similarity threshold, plus edge cases."""
    rng = random.Random(seed)

    def apply_random_edits(text, n_edits):
        tokens = text.split()
        for _ in range(n_edits):
            index = rng.randrange(len(tokens))
            tokens[index : index + rng.randint(0, 1)] = generate_text(
                rng, rng.randint(0, 2), 30
            ).split()
        return " ".join(tokens)

    texts = []
    for group_size in (2, 2, 3, 5, 9, 70):
        base_text = generate_text(rng, rng.randint(60, 140))
        texts += [
            apply_random_edits(base_text, rng.randint(0, 4)) for _ in range(group_size)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 1))
    texts += [generate_text(rng, rng.randint(1, 40), 2) for _ in range(40)]
    long_text = generate_text(rng, 30_000)
    texts += [
        None,
        "",
        " \n",
        " \n",
        "One Two",
        "one\ttwo",
        "É",
        "é",
        long_text,
        long_text[900:],
    ]
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    return (
        rows
        + rows[:3]
        + [(None, texts[0]), (None, "alone"), (rows[0][0], "the same id")]
    )


@pytest.mark.parametrize(
    "width, threshold, layout",
    [
        (4, 0.85, JoinConfig()),
        (5, 0.8, JoinConfig(shard_bytes=50_000, short_list=1000, fan_out=4)),
        (4, 0.85, JoinConfig(short_list=2, block_shingles=3000)),
    ],
    ids=["usual", "short_lists_only", "crowds_in_many_blocks"],
)
def test_groups_match_brute_force(spark, width, threshold, layout):
    rows = generate_near_duplicates(layout.short_list)
    actual = find_near_duplicate_groups(
        spark.createDataFrame(rows, SCHEMA), width, threshold, layout
    )
    assert Counter(map(tuple, actual.collect())) == brute_force(rows, width, threshold)


@pytest.mark.parametrize("short_list", [8, 1], ids=["short_lists", "crowds"])
def test_link_count_excludes_transitive_matches(spark, short_list):
    texts = ["a b c d", "a b c d e", "a b c d e", "a b c d e f", "x y", None, None]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    actual = sorted(
        find_near_duplicate_groups(
            docs, 1, 0.8, JoinConfig(short_list=short_list)
        ).collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 0, 0, 4, 5, 6]
    assert [row.n_links for row in actual] == [2, 3, 3, 2, 0, 0, 0]


def test_groups_match_brute_force_on_sample_documents(spark, data_root):
    actual = jaccard_components(spark, str(data_root / "sf0.001"))
    rows = load_sample_rows(data_root, "documents", "doc_id", "text")
    assert Counter(map(tuple, actual.collect())) == brute_force(rows, 4, 0.85)


def test_prefix_extension_is_limited_by_posting_list_cost():
    uniform_freqs = [3] * 40
    skewed_freqs = [3] * 9 + [100_000] * 31
    match_counts = choose_prefix_match_counts(
        np.array(uniform_freqs + skewed_freqs), np.array([40, 40]), np.array([34, 34])
    )
    assert 3 < match_counts[0] <= MAX_MATCHES and match_counts[1] == 3


def test_deduplication_keeps_one_row_per_group(spark):
    # A Jaccard similarity of 4/5 is exactly at the threshold; 3/4 is below it.
    rows = [
        (5, "a b c d e"),
        (3, "a b c d"),
        (3, "a b c d"),
        (None, "A B C D"),
        (7, "x y z"),
    ]
    rows += [(8, "w x y z"), (9, None), (9, None), (None, "alone"), (None, "alone")]
    schema = f"{SCHEMA}, digest int, leads map<int,int>"
    docs = spark.createDataFrame([(*row, 1, None) for row in rows], schema)
    deduplicated = drop_near_duplicate_docs(docs, shingle_words=1)
    assert deduplicated.columns == docs.columns
    expected = [rows[index] for index in (1, 4, 5, 6, 7, 8)]
    assert Counter(map(tuple, deduplicated.collect())) == Counter(
        (*row, 1, None) for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []
