"""Test WARC reading, writing and indexing. All pages and URLs are synthetic."""

import gzip
import hashlib
from base64 import b32encode
from collections import Counter

import pytest

from spoorwatch.llm.capture_index import find_entries, write_index
from spoorwatch.llm.queries import warc_round_trip
from spoorwatch.llm.urls import url_key
from spoorwatch.llm.warc import read_pages, read_records, write_archive
from spoorwatch.llm.warc_records import Capture, format_record, parse_record
from tests.awkward_tables import write_parquet

SCHEMA = "page_id long, url string, html string"
PAGES = [
    (n, f"http://site{n % 7}.org/{n % 40}", f"<p>page {n % 50}") for n in range(120)
] + [
    (200, None, None),
    (201, "", ""),
    (202, "http://a.org/é b\r\nWARC-Type: x ", "WARC/1.1\r\n\r\n\0😀\r\n\r\n"),
    (203, "no url", "long " * 1_000_000),
    (203, "http://a.org/twice", "twice"),
    (203, "http://a.org/twice", "twice"),
    (None, "http://a.org/no-id", "twice"),
    (None, "http://a.org/no-id", "only without an id"),
]


def create_url_df(spark, *urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_url_keys(spark):
    cases = {
        "HTTPS://user@WWW.Example.org:443/A/b?z=1&a=2#top": "org,example)/a/b?a=2&z=1",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "//[::1]/a b": "[::1])/a%20b",
        "no url": ")/no%20url",
        None: ")/",
    }
    actual = create_url_df(spark, *cases).select(url_key("url")).collect()
    assert [key for (key,) in actual] == list(cases.values())


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd_rows", "empty"])
def test_round_trip(spark, tmp_path, pages):
    rows = [(*page, 1) for page in pages]
    write_parquet(tmp_path / "pages.parquet", f"{SCHEMA}, payload int", rows)
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, _, other in pages
            if (other or "") == (html or "") and n is not None
        ]
        original_id = min(matching_ids, default=None)
        type_and_ref = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert Counter(
        map(tuple, warc_round_trip(spark, str(tmp_path)).collect())
    ) == Counter(expected)


def test_archive_splits_files_and_resolves_lookups_and_revisits(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    archive_dir = str(tmp_path)
    write_archive(
        pages, archive_dir, revisit_from_bytes=10, file_bytes=9000, block_lines=2
    )
    files = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("warc/*.warc.gz")
    ]
    assert len(files) > 4
    assert all(
        file.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") for file in files
    )
    assert sum(file.count(b"\r\nWARC-Type: re") for file in files) == len(PAGES)

    urls = create_url_df(
        spark, "https://www.SITE4.org/20#x", "http://site2.org/11", "http://absent.org"
    )
    records = read_records(urls, archive_dir).select(
        "page_id", "record_type", "refers_to"
    )
    assert sorted(records.collect()) == [(51, "response", None), (60, "revisit", 10)]
    assert sorted(read_pages(urls, archive_dir).collect()) == [PAGES[51], PAGES[60]]
    with pytest.raises(FileExistsError):
        write_archive(pages, archive_dir)


def test_hot_key_lookup_spans_shards_and_skips_unrelated_blocks(spark, tmp_path):
    key_expr = "if(id % 3 = 0, 'hot', concat('k', id)) AS key"
    write_index(
        spark.range(900).selectExpr(key_expr, "string(id) AS entry"), str(tmp_path), 7
    )
    index_paths = list(tmp_path.glob("*.idx"))
    assert sum(path.read_text().startswith("hot ") for path in index_paths) > 1

    for index_path in index_paths:
        cdx_path = index_path.with_suffix(".cdx.gz")
        content = bytearray(cdx_path.read_bytes())
        for first_key, offset, length in map(
            str.split, index_path.read_text().splitlines()
        ):
            if first_key != "hot":
                content[int(offset) : int(offset) + int(length)] = bytes(int(length))
        cdx_path.write_bytes(content)
    actual = find_entries(
        create_url_df(spark, "hot", "hot", "a", None).toDF("key"), str(tmp_path)
    )
    assert sorted(int(row.entry) for row in actual.collect()) == list(range(0, 900, 3))


def test_parse_record_rejects_corrupt_payload():
    record = format_record(
        Capture(1, "http://a.org"), b"right", None, "2025-01-01T00:00:00Z", 1
    )
    assert parse_record(record).payload == b"right"
    with pytest.raises(ValueError, match="damaged"):
        parse_record(gzip.compress(gzip.decompress(record).replace(b"right", b"wrong")))
