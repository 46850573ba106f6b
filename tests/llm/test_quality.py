import random
import re
from collections import Counter

import numpy as np
import pytest

from spoorwatch.llm import quantile_sketch, tables
from spoorwatch.llm.quality import filter_by_quality, evaluate_quality
from spoorwatch.llm.queries import quality_report
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    generate_overlapping_documents,
    load_sample_rows,
    words,
)


def counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    freqs = Counter(trigrams)
    repeated = {
        i + offset
        for i, t in enumerate(trigrams)
        if freqs[t] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(tokens) < 50 or 2 * len(repeated) > len(tokens),
    )


def letters(rng, word_length, suffix=""):
    """Generate a synthetic text of 60 random words."""
    return " ".join(
        "".join(rng.choices("abcdefghijé", k=word_length)) + suffix for _ in range(60)
    )


def test_counts_match_python_reference(spark):
    rows = generate_overlapping_documents(3) + [
        (1000, "a\r\na\na\n \n \n<b> #1\x0b😀 a b"),
        (1001, "a a a a"),
    ]
    docs = spark.createDataFrame([(*row, None, None) for row in rows], DOCUMENT_SCHEMA)
    actual = [(*row[:6], row.base_failed) for row in evaluate_quality(docs).collect()]
    assert Counter(actual) == Counter((doc_id, *counts(text)) for doc_id, text in rows)


def test_merged_sketches_stay_within_error_bound(spark):
    values = np.random.default_rng(0).lognormal(size=3000)
    df = spark.createDataFrame(
        [(0, n % 7, float(x)) for n, x in enumerate(values)], list("abx")
    )
    merged = quantile_sketch.merge(
        quantile_sketch.build_sketches(df, ["a", "b"], "x"), ["a"]
    )
    actual = quantile_sketch.estimate_quantiles(
        merged, ["a"], low=0.05, middle=0.5, top=1.0
    ).first()
    exact = np.quantile(values, [0.05, 0.5, 1], method="inverted_cdf")
    assert actual[1:] == pytest.approx(
        [3000, *exact], rel=quantile_sketch.RELATIVE_ERROR
    )


def test_thresholds_depend_on_language_and_source(spark):
    rng = random.Random(0)
    baselines = [("en", "web", 4, ""), ("de", "web", 9, ""), ("en", None, 4, "#")]
    rows = [
        (0, letters(rng, length, suffix), lang, source)
        for (lang, source, length, suffix), size in zip(baselines, (150, 40, 40))
        for _ in range(size)
    ]
    cases = [
        ("en", "web", 9, "", ["word_length"]),
        ("de", "web", 4, "", ["word_length"]),
        ("en", "web", 4, "#", ["symbols"]),
        ("en", None, 4, "#", []),
        ("de", "too small to judge by", 4, "", ["word_length"]),
        ("de", "too small to judge by", 9, "", []),
        (None, "web", 4, "#", ["symbols"]),
    ]
    rows += [
        (doc_id, letters(rng, *case[2:4]), *case[:2])
        for doc_id, case in enumerate(cases, 1)
    ]
    results = evaluate_quality(spark.createDataFrame(rows, DOCUMENT_SCHEMA)).collect()
    assert all(row.kept == (not row.failed_signals) for row in results)
    assert all(row.kept for row in results if row.doc_id == 0)
    actual = {row.doc_id: row.failed_signals for row in results if row.doc_id}
    assert actual == {doc_id: case[4] for doc_id, case in enumerate(cases, 1)}


def test_outlier_thresholds_scale_with_group_distribution_tails(spark):
    rng = random.Random(1)

    def generate_defective_text(signal, n_defects):
        """Generate a 60-word text with `n_defects` defects for the given quality signal."""
        tokens = letters(rng, 8).split()
        if signal == "symbols":
            return " ".join(
                ["#" * (i < n_defects) + word for i, word in enumerate(tokens)]
            )
        if signal == "repeated_lines":
            return "\n".join(tokens[: 60 - n_defects] + tokens[:n_defects][::-1])
        return " ".join(tokens[: 60 - n_defects // 2] + tokens[: n_defects // 2])

    baselines = {"symbols": 1, "repeated_lines": 12, "repeated_words": 12}
    cases = {"symbols": 2, "repeated_lines": 29, "repeated_words": 26}
    rows = [
        (0, letters(rng, 8), "en", source)
        for source in ("tidy", "loose")
        for _ in range(300)
    ]
    rows += [
        (0, generate_defective_text(*defect), "en", "loose")
        for defect in baselines.items()
        for _ in range(20)
    ]
    for doc_id, source in enumerate(("tidy", "loose"), 1):
        rows += [
            (doc_id, generate_defective_text(*defect), "en", source)
            for defect in cases.items()
        ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    rejected = (
        evaluate_quality(docs).where("NOT kept").select("doc_id", "failed_signals")
    )
    assert sorted(rejected.collect()) == [(1, [signal]) for signal in sorted(cases)]


def test_quality_report_matches_sample_labels(spark, data_root):
    report = (
        quality_report(spark, str(data_root / "sf0.01"))
        .where("NOT base_failed")
        .collect()
    )
    labels = dict(
        load_sample_rows(data_root, "labels", "doc_id", "quality", scale="sf0.01")
    )
    matches = [row.kept == labels[row.doc_id] for row in report if row.doc_id in labels]
    assert len(matches) > 100 and np.mean(matches) > 0.99


def test_filter_preserves_rows_when_lookups_exceed_broadcast_threshold(
    spark, monkeypatch, split_keys_above
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    split_keys_above(8)
    valid = (1, letters(random.Random(0), 5), None, None, "x", {1: 2})
    rows = [valid] * 20 + [
        (None, *valid[1:]),
        (1, None, *valid[2:]),
        (2, "", "en", "web", "y", None),
    ]
    docs = spark.createDataFrame(
        rows, f"{DOCUMENT_SCHEMA}, kept string, identity map<int,int>"
    )
    assert sorted(map(tuple, filter_by_quality(docs).collect()), key=str) == rows[:21]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []
