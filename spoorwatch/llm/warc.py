"""Read and write pages as WARC files, with an index for URL lookups without a full scan."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spoorwatch.llm.capture_index import BLOCK_LINES, find_entries, write_index
from spoorwatch.llm.files import make_folder, open_folder
from spoorwatch.llm.tables import map_rows, get_shuffle_partitions, join_lookup
from spoorwatch.llm.urls import url_key
from spoorwatch.llm.warc_records import (
    Capture,
    format_file_info,
    format_record,
    parse_record,
)
from spoorwatch.sources.storage import Folder, materialize

# Schema of an index entry. For a revisit, `original_key` is the URL key of the original response.
_CAPTURE_SCHEMA = "file string, offset long, length long, page_id long, url string, original_key string"
_RECORD_SCHEMA = (
    "page_id long, url string, original_key string, "
    "record_type string, payload_digest string, refers_to long, payload binary"
)

# Nearby records are fetched with a single range read.
_READ_BYTES, _GAP_BYTES = 2 << 20, 64 << 10


def write_archive(
    pages: DataFrame,
    location: str,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    block_lines: int = BLOCK_LINES,
    gzip_level: int = 3,
) -> None:
    """Write a WARC record for each row of `page_id`, `url` and `html`, indexed by `url_key`.

    The payload is the full page in UTF-8, or empty for null. Identical payloads of at least
    `revisit_from_bytes` are deduplicated: the row with the smallest `page_id` becomes a response
    record and the others become revisit records. Null IDs sort last, and rows tied for the smallest
    ID all become responses. A null URL is archived and looked up like an empty one. Empty input
    produces an empty archive. Other columns are ignored.

    Each task attempt writes uniquely named files. The index is written last and references only
    files from successful attempts, so executor loss cannot corrupt or duplicate a record.

    Args:
        location: a new folder on shared storage, in which `warc` and `index` folders are created.
        captured_at: the capture timestamp for all records. Defaults to the current time.
    """
    if Folder(pages.sparkSession, location).exists("index"):
        raise FileExistsError(f"{location} already holds an archive")
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    url = F.make_valid_utf8("url").alias("url")
    rows = pages.select(F.col("page_id").cast("long"), url, payload)
    rows = rows.withColumn("content", F.sha2("payload", 256))

    first_page = F.min(
        F.struct(F.isnull("page_id").alias("has_no_id"), "page_id", "url")
    )
    originals = (
        rows.where(F.length("payload") >= revisit_from_bytes)
        .groupBy("content")
        .agg(first_page.alias("original"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    is_revisit = F.expr(
        "original.page_id IS NOT NULL AND NOT page_id <=> original.page_id"
    )
    rows = join_lookup(rows, originals, "content").select(
        "page_id",
        "url",
        "payload",
        F.when(is_revisit, url_key("original.url")).alias("original_key"),
        F.col("original.page_id").alias("original_id"),
        F.col("original.url").alias("original_url"),
    )

    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    write_partition = partial(
        _write_files, f"{location}/warc", date, file_bytes, gzip_level
    )
    captures = map_rows(rows, write_partition, _CAPTURE_SCHEMA)
    entries = captures.select(
        url_key("url").alias("key"), F.to_json(F.struct("*")).alias("entry")
    )
    write_index(materialize(entries, "captures"), f"{location}/index", block_lines)


def read_records(urls: DataFrame, location: str) -> DataFrame:
    """Return each record whose URL key matches that of a value in the `url` column, exactly once.

    Returns:
        `page_id`, `url`, `record_type`, `payload_digest`, and either the verified `payload` of a
        response or, for a revisit, the original page's ID in `refers_to`.
    """
    captures = _lookup_captures(urls.select(url_key("url").alias("key")), location)
    return _fetch_records(captures, location).drop("original_key")


def read_pages(urls: DataFrame, location: str) -> DataFrame:
    """Like `read_records`, but resolve revisit records and return `page_id`, `url` and `html`."""
    captures = _lookup_captures(urls.select(url_key("url").alias("key")), location)
    records = materialize(_fetch_records(captures, location), "records")
    revisit_targets = (
        records.selectExpr("original_key AS key", "refers_to AS page_id")
        .dropna()
        .distinct()
    )
    originals = _fetch_records(
        _lookup_captures(revisit_targets, location).join(
            revisit_targets, "page_id", "semi"
        ),
        location,
    )
    originals = originals.where("payload IS NOT NULL").selectExpr(
        "struct(page_id, payload_digest) AS source", "payload AS original"
    )
    records = records.selectExpr(
        "*", "struct(refers_to AS page_id, payload_digest) AS source"
    )
    pages = join_lookup(records, originals.dropDuplicates(["source"]), "source")
    return pages.selectExpr(
        "page_id", "url", "string(coalesce(payload, original)) AS html"
    )


def _write_files(
    location: str, date: str, file_bytes: int, gzip_level: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for first_row in rows:
        folder = make_folder(location)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        with folder.open_output_stream(f"{filename}.open", buffer_size=1 << 20) as file:
            offset = file.write(format_file_info(filename, date))
            for page_id, url, payload, original_key, *original in chain(
                [first_row], rows
            ):
                original = Capture(*original) if original_key else None
                record = format_record(
                    Capture(page_id, url), payload, original, date, gzip_level
                )
                yield filename, offset, file.write(record), page_id, url, original_key
                offset += len(record)
                if offset >= file_bytes:
                    break
        folder.move(f"{filename}.open", filename)


def _lookup_captures(keys: DataFrame, location: str) -> DataFrame:
    entries = find_entries(keys, f"{location}/index")
    return entries.select(
        F.from_json("entry", _CAPTURE_SCHEMA).alias("capture")
    ).select("capture.*")


def _fetch_records(captures: DataFrame, location: str) -> DataFrame:
    def fetch_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for filename, file_captures in groupby(rows, itemgetter(0)):
            with open_folder(f"{location}/warc").open_input_file(filename) as file:
                for start, end, range_captures in _coalesce_read_ranges(file_captures):
                    buffer = file.read_at(end - start, start)
                    for _, offset, length, *metadata in range_captures:
                        buffer_offset = offset - start
                        yield *metadata, *parse_record(
                            buffer[buffer_offset : buffer_offset + length]
                        )

    offset_bucket = F.floor(F.col("offset") / _READ_BYTES)
    captures = captures.select(StructType.fromDDL(_CAPTURE_SCHEMA).names)
    partitioned_df = captures.repartition(
        get_shuffle_partitions(captures), "file", offset_bucket
    )
    return map_rows(
        partitioned_df.sortWithinPartitions("file", "offset"),
        fetch_partition,
        _RECORD_SCHEMA,
    )


def _coalesce_read_ranges(
    captures: Iterable[tuple],
) -> Iterator[tuple[int, int, list[tuple]]]:
    """Coalesce a file's captures into byte ranges, one per read. Input must be sorted by offset."""
    start, end, range_captures = 0, 0, []
    for capture in captures:
        _, offset, length, *_ = capture
        if range_captures and (
            offset - end > _GAP_BYTES or offset - start > _READ_BYTES
        ):
            yield start, end, range_captures
            range_captures = []
        start = start if range_captures else offset
        end = offset + length
        range_captures.append(capture)
    yield start, end, range_captures
