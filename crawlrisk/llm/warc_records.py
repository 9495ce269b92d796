"""Serialize and parse individual WARC 1.1 response and revisit records."""

import base64
import hashlib
import re
import uuid
from urllib.parse import quote

# Schema of a parsed record. `payload_bytes` and `payload_digest` describe the full payload, even for revisits.
RECORD_SCHEMA = (
    "record_id string, page_id bigint, url string, record_type string, payload binary, payload_bytes bigint, "
    "payload_digest string, refers_to bigint, refers_to_record string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Response records require a target URI, so null URLs are written as this placeholder.
_MISSING_URL_PLACEHOLDER = "about:invalid#no-url"
# Whitespace and control characters would break a header line.
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7F]")
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"


def format_record(page: dict, date: str) -> tuple[str, bytes]:
    """Return the record ID and serialized record for a page's `page_id`, `url`, `payload` and SHA-1 `digest`.

    The record is a revisit if the page has an `original`: the `page_id` and `url` of the response with that payload.
    """
    digest = _base32(page["digest"])
    original = page["original"]
    record_id = _make_record_id(page, digest)
    block = _HTTP_HEADER_TEMPLATE % len(page["payload"]) + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return record_id, b"".join(
        [b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse_record(data: bytes, offset: int) -> tuple[dict, int]:
    """Parse the record at `offset` and return it with its end offset. Verifies the payload digest of responses."""
    if not data.startswith(b"WARC/", offset):
        raise ValueError(f"no WARC record starts at byte {offset}")
    fields, block_start = _parse_headers(data, offset)
    block_end = block_start + int(fields["content-length"])
    http_fields, payload_start = _parse_headers(data, block_start)
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    payload = (
        data[payload_start:block_end] if fields["warc-type"] == "response" else None
    )
    if payload is not None and _base32(hashlib.sha1(payload).digest()) != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    record = {
        "record_id": fields["warc-record-id"],
        "page_id": _optional_int(fields.get("page-id")),
        "url": (
            None
            if fields["warc-target-uri"] == _MISSING_URL_PLACEHOLDER
            else fields["warc-target-uri"]
        ),
        "record_type": fields["warc-type"],
        "payload": payload,
        "payload_bytes": (
            int(http_fields["content-length"]) if payload is None else len(payload)
        ),
        "payload_digest": digest,
        "refers_to": _optional_int(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
    }
    return record, block_end + len(_BLANK_LINE)


def _parse_headers(data: bytes, offset: int) -> tuple[dict[str, str], int]:
    """Return the header fields after the start line, keyed by lowercase name, and the offset of the body."""
    end = data.index(_BLANK_LINE, offset)
    lines = (
        line.partition(":") for line in data[offset:end].decode().split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, end + len(
        _BLANK_LINE
    )


def _make_record_id(page: dict, digest: str) -> str:
    """Build a deterministic ID, so that task retries write the same ID and revisits can reference their response."""
    name = f"{_format_target_uri(page['url'])} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_target_uri(url: str | None) -> str:
    return (
        _MISSING_URL_PLACEHOLDER
        if url is None
        else _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), url)
    )


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
