"""Build and parse individual WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable
from urllib.parse import quote

# Defined by the WARC and gzip specifications.
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP = 16 + zlib.MAX_WBITS
_READ_BYTES = 8 << 10
_HEAD = re.compile(rb"WARC/1\.\d\r\n(?:(?:[\w.-]+:|[ \t])[^\r\n]*\r\n)*")
_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE)
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")

Reader = Callable[[int, int], bytes]


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of ``payload`` as upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
    compress: bool,
) -> bytes:
    """Build a response record, or a revisit record without the payload if ``refers_to`` is set."""
    digest = payload_digest(payload)
    is_revisit = refers_to is not None
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_header if is_revisit else http_header + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest, date) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"WARC/1.1\r\n%b\r\n%b%b" % (header.encode(), block, BLANK_LINE)
    if not compress:
        return record
    compressor = zlib.compressobj(1, wbits=_GZIP)
    return compressor.compress(record) + compressor.flush()


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date}').urn}>"


def plain_record_end(read: Reader, offset: int) -> int | None:
    """Return the end offset of the uncompressed record at ``offset``, or None if no valid record starts there."""
    read_size = _READ_BYTES
    while header := _HEAD.match(buffer := read(offset, read_size)):
        if buffer.startswith(b"\r\n", header.end()):
            if length_match := _LENGTH.search(header[0]):
                block_end = offset + header.end() + 2 + int(length_match[1])
                return block_end + 4 if read(block_end, 4) == BLANK_LINE else None
        if len(buffer) < read_size or buffer.find(b"\n", header.end()) >= 0:
            return None
        read_size *= 4
    return None


def gzip_record_end(read: Reader, offset: int) -> int | None:
    """Return the end offset of the gzip member at ``offset``, or None if it is truncated, corrupt or not WARC."""
    decompressor = zlib.decompressobj(_GZIP)
    prefix = b""
    while not decompressor.eof:
        if not (chunk := read(offset, _READ_BYTES)):
            return None
        offset += len(chunk)
        try:
            prefix += decompressor.decompress(chunk)[: len(PLAIN_MAGIC) - len(prefix)]
        except zlib.error:
            return None
        if not PLAIN_MAGIC.startswith(prefix):
            return None
    return offset - len(decompressor.unused_data) if prefix == PLAIN_MAGIC else None


def parse_record(raw_record: bytes) -> dict:
    """Parse one record. Size and digest are computed from the payload, or read from the headers for a revisit."""
    record = (
        zlib.decompress(raw_record, _GZIP)
        if raw_record.startswith(GZIP_MAGIC)
        else raw_record
    )
    header, _, body = record.partition(BLANK_LINE)
    fields = _parse_header_fields(header)
    http_header = b""
    if len(body) - len(BLANK_LINE) != _parse_int(fields.get("content-length")):
        raise ValueError("A gzip member must hold exactly one WARC record.")
    payload = body[: -len(BLANK_LINE)]
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)
    if fields.get("warc-type") == "revisit":
        size = _parse_int(_parse_header_fields(http_header).get("content-length"))
        digest = fields.get("warc-payload-digest")
        payload = None
        digest = digest and digest.removeprefix("sha1:")
    else:
        size = len(payload)
        digest = payload_digest(payload)
    return {
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_header_fields(header: bytes) -> dict[str, str]:
    split_lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in split_lines}


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None
