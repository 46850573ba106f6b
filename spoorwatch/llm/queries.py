"""Queries that run the corpus operators with standard settings on the tables in a data directory.

Most return digests and counts instead of full texts, so that runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoorwatch.llm import pieces, top_k_search, warc
from spoorwatch.llm.html_extraction import extract_main_text
from spoorwatch.llm.jaccard_join import find_near_duplicate_groups
from spoorwatch.llm.language_id import identify_languages, fit_language_prototypes
from spoorwatch.llm.mixing import round_robin_weights, build_mix_plan
from spoorwatch.llm.quality import evaluate_quality
from spoorwatch.llm.substring_dedup import remove_repeated_words
from spoorwatch.llm.suffix_array_dedup import remove_repeated_bytes
from spoorwatch.llm.tables import join_lookup
from spoorwatch.llm.words import split_words
from spoorwatch.sources.readers import load_table
from spoorwatch.sources.storage import materialize, new_work_dir


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and summarize each document's result."""
    return remove_repeated_bytes(_load_documents(spark, data_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a 150% mix, capped at two epochs per source."""
    docs = _load_documents(spark, data_dir, "source")
    plan = build_mix_plan(docs, round_robin_weights([3, 1, 2]), share=1.5, max_epochs=2)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count, digests and bytes spanned."""
    return pieces.encode(_load_documents(spark, data_dir), round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(nvl(try_element_at(ends, -1) - get(starts, 0), 0)) AS spanned_bytes",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    return find_near_duplicate_groups(
        _load_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents held out from training."""
    held_out = F.expr("crc32(binary(string(doc_id))) % 3 <=> 1").alias("held_out")
    docs = _load_documents(spark, data_dir, "lang").select("*", held_out)
    return identify_languages(
        docs.drop("lang"), fit_language_prototypes(docs.where("NOT held_out"))
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five matches among all vectors for each vector whose id is divisible by 50."""
    vectors = load_table(spark, data_dir, "embeddings")
    index = top_k_search.build_index(vectors, scale=256)
    return top_k_search.search(index, vectors.where("vec_id % 50 = 0"), k=5)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences found in earlier documents and summarize each document's result."""
    digest = F.sha2(F.concat_ws(" ", split_words("kept")), 256).alias("kept_sha256")
    deduplicated = remove_repeated_words(_load_documents(spark, data_dir), min_words=13)
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(
        load_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and quality result relative to its language and source."""
    return evaluate_quality(_load_documents(spark, data_dir, "lang", "source")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_signals", ",").alias("failed_signals"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read back and summarize each record via the index."""
    pages = load_table(spark, data_dir, "pages")
    archive_dir = new_work_dir(spark, "web-archive")
    warc.write_archive(pages, archive_dir, revisit_from_bytes=0)
    records = warc.read_records(pages, archive_dir).withColumn(
        "n_bytes", F.length("payload")
    )
    records = materialize(records.drop("url", "payload"), "records")
    payload_stats = records.groupBy("payload_digest").agg(
        F.max("n_bytes").alias("original_bytes"),
        F.expr("any(n_bytes IS NULL) AS is_revisited"),
    )
    return join_lookup(
        records, payload_stats.where("is_revisited"), "payload_digest"
    ).selectExpr(
        "page_id",
        "bigint(coalesce(n_bytes, original_bytes)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def _load_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text", *columns)
