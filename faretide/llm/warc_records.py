"""Serialize and parse WARC 1.1 response and revisit records."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

from faretide.errors import DataQualityError

RESPONSE, REVISIT = "response", "revisit"
# An extension field, which standard readers ignore.
PAGE_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in the WARC header format, `sha1:<base32>`."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def format_record(
    record_id: str,
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: str | None,
) -> bytes:
    """Serialize a response record or, if `refers_to` is set, a revisit record without the payload.

    Spaces, control characters and non-ASCII characters in the URL are percent-encoded so they cannot
    corrupt the header. A missing URL defaults to `about:blank`.
    """
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": REVISIT if refers_to else RESPONSE,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Profile": refers_to and _REVISIT_PROFILE,
        "WARC-Refers-To": refers_to,
        "WARC-Payload-Digest": labelled_digest(payload),
        "WARC-Block-Digest": labelled_digest(block),
        PAGE_FIELD: page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n"


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from a decompressed archive. Raise if a record is truncated or corrupt."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise DataQualityError(f"a record begins with {version[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if stream.read(4) != b"\r\n\r\n" or fields.get("warc-block-digest") not in (
            None,
            labelled_digest(block),
        ):
            raise DataQualityError(
                f"the record {fields.get('warc-record-id')} is damaged"
            )
        if (record_type := fields["warc-type"]) in (RESPONSE, REVISIT):
            page_id = fields.get(PAGE_FIELD.lower())
            digest = fields.get("warc-payload-digest")
            yield {
                "page_id": page_id and int(page_id),
                "url": fields["warc-target-uri"],
                "record_id": fields["warc-record-id"],
                "record_type": record_type,
                "refers_to": fields.get("warc-refers-to"),
                "payload_digest": digest
                and base64.b32decode(digest.partition(":")[2]).hex(),
                "payload": (
                    block.partition(b"\r\n\r\n")[2] if record_type == RESPONSE else None
                ),
            }
