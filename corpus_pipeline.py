"""Turn raw documents into token ids: filter, deduplicate twice, mix, tokenize and decode.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes the SparkSession, the previous stage's output and the data directory. Its result is
materialized as Parquet in shared storage, so losing an executor never forces a completed stage to
be recomputed. Every stage except the last preserves the document columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoorwatch.functions.names import quoted
from spoorwatch.llm import pieces
from spoorwatch.llm.jaccard_join import drop_near_duplicate_docs
from spoorwatch.llm.mixing import round_robin_weights, mix
from spoorwatch.llm.quality import filter_by_quality
from spoorwatch.llm.suffix_array_dedup import remove_repeated_bytes
from spoorwatch.llm.tables import ROW_COLUMN, pack_row, unpack_row
from spoorwatch.llm.words import WORD_REGEX
from spoorwatch.sources.readers import load_table
from spoorwatch.sources.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop outliers and documents that fail the base quality rules, such as null or empty text."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicate_docs(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more found in an earlier document, and update `n_chars`.

    Multi-byte characters are never split. Documents that lose all their words are dropped.
    Unmodified documents are kept as is, even if their text is null or empty.
    """
    has_text = F.isnotnull("text").alias("has_text")
    packed = docs.select("doc_id", "text", has_text, pack_row(docs, ["text"]))
    deduped = remove_repeated_bytes(packed, min_bytes=50, whole_characters=True)
    text = F.col("kept").cast("string")
    is_unchanged = F.col("n_removed") == 0
    deduped = deduped.where(is_unchanged | text.rlike(WORD_REGEX)).select(
        ROW_COLUMN,
        F.when(F.col("has_text"), text).alias("text"),
        F.when(is_unchanged, F.col(ROW_COLUMN)["n_chars"])
        .otherwise(F.length(text))
        .alias("n_chars"),
    )
    return unpack_row(deduped, "text", "n_chars").select(*map(quoted, docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to 150% of the word count by source weight, using each document at most twice."""
    return mix(docs, round_robin_weights([3, 1, 2]), share=1.5, max_epochs=2)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with its token `ids`, byte spans and `n_tokens`; nulls yield no tokens.

    `decoded_sha256` is the digest of the text obtained by decoding the ids.
    """
    derived_columns = {
        "n_tokens": F.size("ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        pieces.encode(docs, round_trip=True)
        .withColumns(derived_columns)
        .drop("decoded")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data_dir", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder")
    options = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), options.data_dir).write.parquet(
        options.output
    )
