"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import gzip
import hashlib
import string
import uuid
from base64 import b32encode
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """The ID and URL of a captured page."""

    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no payload and references the original page instead."""

    record_type: str
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest as upper-case base32."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    capture: Capture,
    payload: bytes,
    original: Capture | None,
    date: str,
    compression_level: int,
) -> bytes:
    """Serialize a response record, or a revisit record with no payload if `original` is given."""
    digest = payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(capture.url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Refers-To-Target-URI": _encode_uri(original.url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    fields["Content-Type"] = "application/http; msgtype=response"
    return _build_gzip_member(fields, block, compression_level)


def format_file_info(filename: str, date: str) -> bytes:
    """Serialize the `warcinfo` record that starts a WARC file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: spoorwatch\r\nformat: WARC File Format 1.1\r\n", 1
    )


def parse_record(gzip_member: bytes) -> Record:
    """Parse a response or revisit record and validate its length and payload digest."""
    header, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    length = int(fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].split(":")[1]
    payload = (
        body[:length].partition(_BLANK_LINE)[2]
        if fields["WARC-Type"] == RESPONSE
        else None
    )
    if (
        body[length:] != _BLANK_LINE
        or payload is not None
        and payload_digest(payload) != digest
    ):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    refers_to = fields.get("Refers-To-Page-ID")
    return Record(fields["WARC-Type"], digest, refers_to and int(refers_to), payload)


def _build_gzip_member(fields: dict, block: bytes, compression_level: int) -> bytes:
    header = _format_headers("WARC/1.1", fields | {"Content-Length": len(block)})
    return gzip.compress(header + block + _BLANK_LINE, compression_level, mtime=0)


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _encode_uri(url: str | None) -> str:
    return quote(url or _PLACEHOLDER_URL, safe=string.punctuation)
