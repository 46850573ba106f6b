"""Test the pipeline stages on synthetic documents with injected defects."""

import random
from collections import Counter
from hashlib import sha256
from string import ascii_lowercase

import pytest

import corpus_pipeline
from spoorwatch.llm.pieces import decode
from tests.awkward_tables import write_parquet
from tests.llm.corpora import DOCUMENT_SCHEMA

SCHEMA = f"{DOCUMENT_SCHEMA}, n_chars long"


def text(rng, n_words=100):
    return " ".join("".join(rng.choices(ascii_lowercase, k=5)) for _ in range(n_words))


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(0)
    texts = {doc_id: text(rng) for doc_id in range(40)}
    unique_text = text(rng) + "!"
    defective_texts = {
        40: "too short",
        41: text(rng).replace(" ", "### "),
        42: texts[1],
        43: texts[2] + " with an afterthought",
        44: unique_text + texts[3][:400],
        45: None,
    }
    rows = [
        (n, t, "en", "web", len(t or "")) for n, t in (texts | defective_texts).items()
    ]
    write_parquet(tmp_path / "documents.parquet", SCHEMA, rows)

    result = decode(corpus_pipeline.run(spark, str(tmp_path))).collect()
    assert {row.doc_id: row.text for row in result} == texts | {44: unique_text}
    assert all(row.n_chars == len(row.text) == row.ends[-1] for row in result)
    assert all(
        row.decoded_sha256 == sha256(row.text.encode()).hexdigest() for row in result
    )
    assert set(Counter(row.doc_id for row in result).values()) == {1, 2}
    assert len(result) in (61, 62)


@pytest.mark.parametrize(
    "stage, kept_ids",
    [
        (corpus_pipeline.filter_quality, [3, 3, 4]),
        (corpus_pipeline.drop_near_duplicates, [None, 2, 3]),
        (corpus_pipeline.cut_repeated_passages, [None, 2, 3, 3]),
        (corpus_pipeline.mix_sources, [3, 3, 3, 3, 4]),
        (corpus_pipeline.encode_pieces, [None, 2, 3, 3, 4]),
    ],
)
def test_stages_handle_edge_cases_and_empty_input(spark, stage, kept_ids):
    long_text = text(random.Random(1), 30_000)
    rows = [
        (None, None, None),
        (2, "", "a"),
        *[(3, long_text, "a")] * 2,
        (4, long_text, None),
    ]
    extra_cols = ", ".join(
        f"{name} int" for name in ("row", "kept", "size", "shard", "n_removed")
    )
    rows = [
        (doc_id, doc_text, None, source, None, *range(5))
        for doc_id, doc_text, source in rows
    ]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, {extra_cols}")

    result = stage(spark, docs, "")
    actual = result.collect()
    assert Counter(row.doc_id for row in actual) == Counter(kept_ids)
    if stage is not corpus_pipeline.encode_pieces:
        assert result.dtypes == docs.dtypes and set(map(tuple, actual)) <= set(rows)
    assert stage(spark, docs.limit(0), "").collect() == []
