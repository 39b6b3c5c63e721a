"""Serialize WARC 1.1 records as gzip members and read archives sequentially."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Record statuses reported by the reader.
OK = "ok"
BAD_DIGEST = "bad_digest"
BAD_FRAMING = "bad_framing"
BAD_GZIP = "bad_gzip"
TOO_LARGE = "too_large"

BLANK_LINE = b"\r\n\r\n"
MAX_RECORD_BYTES = 1 << 28

_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 14
_DIGESTS = ("sha1", "sha256", "sha512", "md5")


class Record(NamedTuple):
    """A parsed WARC record. `offset` is the byte offset of its gzip member. Header names are lowercase."""

    offset: int
    status: str
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes | None


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, adding the block's digest and length. Headers set to None are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE]),
        compresslevel=6,
        mtime=0,
    )


def read_records(
    archive: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Yield records in order, with one member in memory at a time. Corruption is reported and reading continues."""
    offset = 0
    while offset is not None:
        archive.seek(offset)
        if not archive.read(1):
            return
        status, content, end = _inflate(archive, offset, max_record_bytes)
        yield from (
            _frame(content, offset)
            if status == OK
            else [Record(offset, status, {}, {}, None)]
        )
        offset = _next_member(archive, offset + 1) if status == BAD_GZIP else end


def _inflate(archive: BinaryIO, offset: int, limit: int) -> tuple[str, bytes, int]:
    """Decompress the member at `offset` in chunks and return its status, content and end offset."""
    archive.seek(offset)
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    parts = []
    size = 0
    try:
        while not decompressor.eof and (chunk := archive.read(_READ_BYTES)):
            part = decompressor.decompress(chunk)
            offset, size = offset + len(chunk), size + len(part)
            if size <= limit:
                parts.append(part)
    except zlib.error:
        return BAD_GZIP, b"", offset
    status = BAD_GZIP if not decompressor.eof else TOO_LARGE if size > limit else OK
    return (
        status,
        b"".join(parts) if status == OK else b"",
        offset - len(decompressor.unused_data),
    )


def _next_member(archive: BinaryIO, offset: int) -> int | None:
    while True:
        archive.seek(offset)
        chunk = archive.read(_READ_BYTES)
        if (magic_index := chunk.find(_GZIP_MAGIC)) >= 0:
            return offset + magic_index
        if len(chunk) < _READ_BYTES:
            return None
        offset += len(chunk) - len(_GZIP_MAGIC) + 1


def _frame(content: bytes, offset: int) -> Iterator[Record]:
    """Split a member into records by Content-Length, ignoring any delimiters inside a block."""
    start = 0
    while start < len(content):
        header_end = content.find(BLANK_LINE, start)
        headers = (
            _fields(content[start:header_end])
            if header_end > 0 and content.startswith(b"WARC/", start)
            else {}
        )
        length = headers.get("content-length", "")
        block_start = header_end + len(BLANK_LINE)
        is_number = length.isascii() and length.isdigit() and len(length) < 19
        if not is_number or not content.startswith(
            BLANK_LINE, block_start + int(length)
        ):
            yield Record(offset, BAD_FRAMING, headers, {}, None)
            return
        yield _verify_record(
            offset, headers, content[block_start : block_start + int(length)]
        )
        start = block_start + int(length) + len(BLANK_LINE)


def _verify_record(offset: int, headers: dict[str, str], block: bytes) -> Record:
    http_header, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
    # A revisit's payload digest refers to the original record's payload, so it cannot be verified here.
    payload_digest = (
        None
        if headers.get("warc-type") == "revisit"
        else headers.get("warc-payload-digest")
    )
    is_valid = _digest_matches(
        headers.get("warc-block-digest"), block
    ) and _digest_matches(payload_digest, payload)
    return Record(
        offset, OK if is_valid else BAD_DIGEST, headers, _fields(http_header), payload
    )


def _digest_matches(expected: str | None, content: bytes) -> bool:
    """Check a base32 or hex digest against `content`. Missing digests and unknown algorithms pass unverified."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in _DIGESTS:
        return True
    actual = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def _fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, joining folded lines. Duplicate fields keep the last value."""
    lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines[1:])
    }
