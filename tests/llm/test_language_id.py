import re

import numpy as np
import pyarrow as pa
import pytest

from spoorwatch.llm.language_id import (
    EmbeddingSpace,
    identify_languages,
    fit_language_prototypes,
)
from spoorwatch.llm.queries import language_predictions
from tests.llm.corpora import load_sample_rows

# Synthetic test data.
TRAINING_SAMPLES = [
    ("en", "the weather is fine and they are walking through the woods"),
    ("de", "das Wetter ist schön und sie gehen durch den schönen Wald"),
    ("ja", "今日は天気がいいので森を歩いています"),
    ("ja-copy", "今日は天気がいいので森を歩いています"),
    ("digits", "12 34"),
    ("nothing", None),
    (None, "unlabelled"),
]


@pytest.mark.parametrize("ngram", [1, 3, 5])
def test_profiles_equal_sum_of_ngram_vectors(ngram):
    space = EmbeddingSpace(100, ngram, seed=7)
    texts = ["Ab, ab!  ÉA 1", "", "x", "語 b" * 50]

    def encode_letter(letter, position):
        return np.roll(
            1 - 2 * space.letter_bits(np.array([ord(letter)]))[0].astype(int), position
        )

    expected = np.zeros((len(texts), 100))
    for profile, text in zip(expected, texts):
        letters = (
            re.sub(r"[\W\d]+", " ", f" {text.lower()} ").ljust(ngram) if text else ""
        )
        for start in range(len(letters) - ngram + 1):
            profile += np.prod(
                [encode_letter(letters[start + n], n) for n in range(ngram)], axis=0
            )
    actual = space.profiles(
        pa.array([text.encode() for text in texts]), np.arange(len(texts))
    )
    assert (actual == expected).all()


def test_predictions_for_edge_cases(spark):
    prototypes = fit_language_prototypes(
        spark.createDataFrame(TRAINING_SAMPLES, "lang string, text string")
    )
    assert prototypes.languages == ["de", "en", "ja", "ja-copy"]
    cases = [
        ("THE WOODS", "en"),
        ("schönes Wetter", "de"),
        ("天気がいい", "ja"),
        ("天気がいい", "ja"),
    ]
    cases += [(None, "und"), ("", "und"), ("1 + 2 😀", "und")]
    cases += [("the woods " * 1000 + "durch den Wald " * 100_000, "de")]
    schema = "text string, expected string, score string"
    docs = spark.createDataFrame([(*case, "x") for case in cases], schema)
    predictions = identify_languages(docs, prototypes).collect()
    assert [row.lang_pred for row in predictions] == [
        row.expected for row in predictions
    ]
    assert all(
        row.score == 0 if row.expected == "und" else 0 < row.score <= 1
        for row in predictions
    )


def test_predicts_undetermined_without_training_data(spark):
    docs = spark.createDataFrame(TRAINING_SAMPLES[:1], "lang string, text string")
    prototypes = fit_language_prototypes(docs.limit(0))
    assert identify_languages(docs, prototypes).collect() == [("en", "und", 0.0)]
    assert identify_languages(docs.limit(0), prototypes).collect() == []


def test_held_out_accuracy_on_sample_documents(spark, data_root):
    true_labels = dict(
        load_sample_rows(data_root, "documents", "doc_id", "lang", scale="sf0.01")
    )
    predictions = (
        language_predictions(spark, str(data_root / "sf0.01"))
        .where("held_out")
        .collect()
    )
    assert len(predictions) > 250
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in predictions])
        > 0.97
    )
