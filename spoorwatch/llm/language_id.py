"""Language identification with hyperdimensional vectors.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter
maps to a random vector of +1 and -1. An n-gram is encoded by *binding*: its letter vectors are
rotated by position and multiplied element-wise. N-gram vectors are *bundled* (summed) into a text
profile, and text profiles into a language prototype. Each text is assigned the language whose
prototype has the highest cosine similarity.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spoorwatch.llm import arrays
from spoorwatch.llm.tables import ROW_COLUMN, pack_row, unpack_row

UNDETERMINED = "und"

# Exceeds the number of real languages. Caps the size of the model broadcast to every executor.
MAX_LANGUAGES = 10_000

# Together these limit each task's matrices to 256 texts by _NGRAMS_AT_ONCE n-grams.
_BATCH_BYTES = 1 << 20
_ROW_BYTES = 1 << 12
_NGRAMS_AT_ONCE = 1 << 10


class EmbeddingSpace(NamedTuple):
    """Letter embeddings derived from the seed, so no lookup table is needed."""

    dimensions: int = 2048
    ngram: int = 3
    seed: int = 0

    def letter_bits(self, code_points: np.ndarray) -> np.ndarray:
        """Return a row of pseudorandom bits per code point, where 1 encodes -1 and 0 encodes +1."""
        seeds = arrays.mix64(code_points.astype(np.int64) + (self.seed << 21))
        counters = seeds[:, None] + np.arange(
            -(-self.dimensions // 64), dtype=np.uint64
        )
        random_bytes = arrays.mix64(counters).astype("<u8").view(np.uint8)
        return np.unpackbits(random_bytes, axis=1, count=self.dimensions)

    def profiles(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Sum the n-gram vectors of UTF-8 texts by zero-based group id.

        Each distinct n-gram is bound once, and bundling is a multiplication by the count matrix.
        """
        alphabet, letter_ids, offsets = _encode_letters(texts, self.ngram)
        bits = self.letter_bits(alphabet)
        counts = np.maximum(np.diff(offsets) - self.ngram + 1, 0)
        rotated = [
            np.packbits(np.roll(bits, pos, axis=1), axis=1) for pos in range(self.ngram)
        ]
        starts = arrays.concat_ranges(offsets[:-1], counts)
        hashes = arrays.window_hashes(letter_ids, self.ngram)[starts]
        ngram_ids, distinct_hashes = arrays.dictionary_encode(pa.array(hashes))
        ngram_starts = np.empty(len(distinct_hashes), np.int64)
        ngram_starts[ngram_ids] = starts

        n_groups = int(group_ids.max()) + 1
        flat_indices = np.sort(
            ngram_ids.astype(np.int64) * n_groups + np.repeat(group_ids, counts)
        )
        sums = np.zeros((n_groups, self.dimensions))
        for first_id in range(0, len(ngram_starts), _NGRAMS_AT_ONCE):
            chunk = ngram_starts[first_id : first_id + _NGRAMS_AT_ONCE]
            letter_vectors = [
                vectors[letter_ids[chunk + pos]] for pos, vectors in enumerate(rotated)
            ]
            ngram_bits = np.unpackbits(
                np.bitwise_xor.reduce(letter_vectors), axis=1, count=self.dimensions
            )
            base = first_id * n_groups
            size = len(chunk) * n_groups
            chunk_indices = (
                flat_indices[slice(*np.searchsorted(flat_indices, [base, base + size]))]
                - base
            )
            weights = (
                np.bincount(chunk_indices, minlength=size)
                .reshape(-1, n_groups)
                .astype(np.float32)
            )
            sums += weights.T @ (1 - 2 * ngram_bits.view(np.int8)).astype(np.float32)
        return sums


class LanguagePrototypes(NamedTuple):
    """Fitted model with one unit vector per language, sorted by language name."""

    space: EmbeddingSpace
    languages: list[str]
    vectors: np.ndarray


def fit_language_prototypes(
    labelled_docs: DataFrame, space: EmbeddingSpace = EmbeddingSpace()
) -> LanguagePrototypes:
    """Fit one prototype per `lang` from the full `text` of its rows.

    Rows with no label or no letters contribute nothing, and duplicate rows are each counted. Sums
    are integers, so the model is independent of partitioning. Other columns are ignored.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in arrays.split_batches(
            batches, "text", _BATCH_BYTES, _ROW_BYTES // 8
        ):
            group_ids, languages = arrays.dictionary_encode(batch["lang"])
            for lang, profile in zip(
                languages.to_pylist(), space.profiles(batch["text"], group_ids)
            ):
                sums[lang] = sums.get(lang, 0) + profile.astype(np.int64)
        if sums := {lang: total for lang, total in sums.items() if total.any()}:
            yield pa.record_batch({"lang": list(sums), "profile": list(sums.values())})

    rows = labelled_docs.select(
        F.col("lang").cast("string"), F.col("text").cast("binary")
    ).dropna()
    profile_rows = (
        rows.mapInArrow(compute_partial_sums, "lang string, profile array<long>")
        .selectExpr("lang", "posexplode(profile) AS (dimension, value)")
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(dimension, value))).value AS profile"
            )
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it cannot name languages"
        )
    vectors = np.array([row.profile for row in profile_rows], float).reshape(
        -1, space.dimensions
    )
    return LanguagePrototypes(
        space, [row.lang for row in profile_rows], _l2_normalize(vectors)
    )


def identify_languages(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Predict each row's language from its full `text` alone, without a shuffle.

    A text that is null or has no letters gets UNDETERMINED with score 0, as does every text if the
    model has no languages. Ties go to the language whose name sorts first. Each input row produces
    one output row.

    Returns:
        All columns except `text`, followed by `lang_pred` and `score`, which replace existing
        columns of the same name. `score` is the cosine similarity to the predicted language's
        prototype, with negative values clipped to 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (prototypes.languages, prototypes.vectors)
    )
    space = prototypes.space

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, vectors = broadcast_model.value
        labels = pa.array([*languages, UNDETERMINED])
        for batch in arrays.split_batches(batches, "text", _BATCH_BYTES, _ROW_BYTES):
            profiles = space.profiles(batch["text"], np.arange(len(batch)))
            similarities = _l2_normalize(profiles) @ vectors.T
            undetermined_scores = np.where(profiles.any(axis=1), -np.inf, np.inf)
            label_ids = np.column_stack([similarities, undetermined_scores]).argmax(
                axis=1
            )
            scores = similarities.max(axis=1, initial=0).round(9)
            yield pa.record_batch(
                {
                    ROW_COLUMN: batch[ROW_COLUMN],
                    "lang_pred": labels.take(label_ids),
                    "score": scores,
                }
            )

    rows = docs.select(pack_row(docs, ["text"]), F.col("text").cast("binary"))
    schema = StructType(
        [rows.schema[ROW_COLUMN], *StructType.fromDDL("lang_pred string, score double")]
    )
    return unpack_row(rows.mapInArrow(predict_batches, schema), "lang_pred", "score")


def _encode_letters(
    texts: pa.Array, ngram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet of code points, the texts as indices into it, and the text offsets.

    Texts are lowercased and padded with spaces, and each run of characters other than letters and
    marks collapses to one space. A text with no letters is encoded as empty.
    """
    lowercased = [
        (text or b"").decode(errors="replace").lower() for text in texts.to_pylist()
    ]
    padded = [f" {text} " if any(map(str.isalpha, text)) else "" for text in lowercased]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    offsets = arrays.lengths_to_offsets(np.fromiter(map(len, padded), np.int64))

    frequencies = np.bincount(code_points)
    alphabet = [ord(" ")]
    alphabet += [
        cp
        for cp in np.flatnonzero(frequencies)
        if unicodedata.category(chr(cp))[0] in "LM"
    ]
    code_point_to_id = np.zeros(len(frequencies), np.int32)
    code_point_to_id[alphabet[1:]] = np.arange(1, len(alphabet))
    letter_ids = code_point_to_id[code_points]

    is_extra_space = np.zeros(len(letter_ids) + 1, bool)
    is_extra_space[1:-1] = (letter_ids[1:] == 0) & (letter_ids[:-1] == 0)
    is_extra_space[offsets] = False
    offsets -= np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    # Right-pad short, non-empty texts with spaces to the length of one n-gram.
    lengths = np.diff(offsets)
    pad_lengths = np.where(lengths > 0, np.maximum(ngram - lengths, 0), 0)
    letter_ids = np.insert(
        letter_ids[~is_extra_space[:-1]], np.repeat(offsets[1:], pad_lengths), 0
    )
    return (
        np.array(alphabet),
        letter_ids,
        offsets + arrays.lengths_to_offsets(pad_lengths),
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
