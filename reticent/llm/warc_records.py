"""Serialize and parse web pages as gzipped WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from urllib.parse import quote

# Standard WARC profile for a revisit record whose payload is stored in another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode `url` so that a line break in it cannot terminate the header."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def format_record(page: dict, date: str) -> bytes:
    """Serialize `page` as a response, or as a revisit with no payload if `refers_to` is set."""
    digest = page["payload_digest"]
    is_revisit = page["refers_to"] is not None
    block = (
        _HTTP_HEADER_TEMPLATE % page["payload_bytes"] + _BLANK_LINE + page["payload"]
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["refers_to"], digest),
            "Refers-To-Page-ID": page["refers_to"],
        }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    raw_headers = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        raw_headers + _BLANK_LINE + block + _BLANK_LINE, compresslevel=1, mtime=0
    )


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )


def parse_record(gzip_member: bytes) -> dict:
    """Parse a gzipped record into page fields, verifying a response's length and digest."""
    headers, body = _split_headers_and_body(gzip.decompress(gzip_member))
    http_headers, payload = _split_headers_and_body(
        body[: int(headers["Content-Length"])]
    )
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    size = int(http_headers["Content-Length"])
    is_response = headers["WARC-Type"] == "response"
    if is_response and (len(payload), hashlib.sha1(payload).digest()) != (size, digest):
        raise ValueError(
            f"the payload of record {headers['WARC-Record-ID']} is damaged"
        )
    page_id = headers.get("Page-ID")
    refers_to = headers.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "payload_bytes": size,
        "payload_digest": digest.hex(),
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload": payload if is_response else None,
    }
