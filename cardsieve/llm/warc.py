"""Read and write WARC archives of web pages on any file system that Spark supports."""

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    struct,
    substring_index,
    try_element_at,
    unhex,
    when,
)

from cardsieve.llm.batches import CHUNK_BYTES, Columns, map_chunks, map_stream
from cardsieve.llm.frames import store
from cardsieve.llm.warc_format import (
    BLANK_LINE,
    MAX_RECORD_BYTES,
    OK,
    Record,
    serialize_record,
    digest,
    read_records,
)
from cardsieve.operators.groups import SaltedGroups
from cardsieve.session import map_concurrently
from cardsieve.sources.folder import Folder
from cardsieve.sources.tables import require_columns

SUFFIX = ".warc.gz"
RECORDS_PER_ARCHIVE = 20_000
MAX_LOADED_BYTES = 1 << 27
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_UNSAFE_IN_HEADER = re.compile("[\x00-\x20\x7f]")
_RECORD_SCHEMA = (
    "path string, offset bigint, status string, headers map<string, string>, http_headers map<string, string>, "
    "payload binary"
)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write a record for each row (page_id, url, html) to archives in the folder `path`, which must not exist yet.

    The payload is the html in UTF-8, empty if null. Payloads of at least `min_revisit_bytes` are deduplicated: the
    smallest page_id gets a response record and the rest get revisit records. Duplicate rows produce identical records,
    and a row with a null page_id is always a response. A missing url is written as about:blank, and control characters
    and spaces in urls are percent-encoded. Other columns are ignored; empty input gives a folder with no records.
    """
    require_columns(pages, ["page_id", "url", "html"])
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
    )
    captures = captures.withColumn("content", unhex(sha2("payload", 256)))
    revisits = _find_revisits(
        captures.where(isnotnull("page_id") & (length("payload") >= min_revisit_bytes))
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with_originals = captures.join(revisits, ["page_id", "content"], "left").drop(
        "content"
    )
    members = map_chunks(
        with_originals, partial(_serialize_pages, date=date), "value binary"
    )

    # The text sink writes bytes unchanged and commits each task's files exactly once. It requires a line separator
    # after every row, so the separator supplies the trailing zero byte of each gzip member.
    writer = members.select(col("value").cast("string")).write.option(
        "maxRecordsPerFile", records_per_archive
    )
    writer.text(path, compression="none", lineSep="\0")
    folder = Folder(pages.sparkSession, path)
    stems = [
        name.removesuffix(".txt") for name in folder.entries() if name.endswith(".txt")
    ]
    map_concurrently(
        folder.spark,
        lambda stem: (folder / f"{stem}.txt").rename(folder / f"{stem}{SUFFIX}"),
        stems,
    )


def read_warc(
    spark: SparkSession,
    path: str,
    max_loaded_bytes: int = MAX_LOADED_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the `.warc.gz` archives at `path`, returning one row per record or corrupt byte range.

    Columns: path, offset, status (see `warc_format`), record_type, record_id, url, page_id, refers_to (a revisit's
    original page), payload, payload_bytes and payload_digest (of the full payload, even for revisits), headers and
    http_headers. Missing fields are null. Payloads are returned as captured, without decoding transfer encodings.

    Each archive is read sequentially by one task. Spark loads archives of up to `max_loaded_bytes`; larger ones are
    streamed and must be accessible through PyArrow's file systems.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
        .load(path)
    )
    loaded = files.where(col("length") <= max_loaded_bytes).select("path", "content")
    streamed = files.where(col("length") > max_loaded_bytes).select(
        "path", lit(None).cast("binary")
    )
    records = map_stream(
        loaded.union(streamed),
        partial(_read_archives, limit=max_record_bytes),
        _RECORD_SCHEMA,
    )

    def get_header(name: str) -> Column:
        return try_element_at("headers", lit(name))

    content_length = try_element_at("http_headers", lit("content-length")).try_cast(
        "bigint"
    )
    return records.select(
        "path",
        "offset",
        "status",
        get_header("warc-type").alias("record_type"),
        get_header("warc-record-id").alias("record_id"),
        get_header("warc-target-uri").alias("url"),
        get_header("page-id").try_cast("bigint").alias("page_id"),
        get_header("refers-to-page-id").try_cast("bigint").alias("refers_to"),
        "payload",
        when(get_header("warc-type") == "revisit", content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        substring_index(get_header("warc-payload-digest"), ":", -1).alias(
            "payload_digest"
        ),
        "headers",
        "http_headers",
    )


def require_intact(records: DataFrame) -> DataFrame:
    """Return `records` with a lazy assertion that fails on the first record whose status is not OK."""
    error_message = format_string("%s at byte %d of %s", "status", "offset", "path")
    return records.where(isnull(assert_true(col("status") == OK, error_message)))


def restore_pages(records: DataFrame) -> DataFrame:
    """Return page_id, url and html of valid responses and revisits. html is null if a revisit's response is missing."""
    valid_records = store(
        records.where(col("status") == OK).drop("headers", "http_headers")
    )
    responses, revisits = (
        valid_records.where(col("record_type") == kind)
        for kind in ("response", "revisit")
    )
    payloads = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    resolved = SaltedGroups(
        revisits.drop("payload"), ["payload_digest"], ["path", "offset"]
    ).look_up(payloads, "left")
    return responses.unionByName(resolved).select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return pages that duplicate an earlier page's content, materialised so that Spark knows the result's size."""
    groups = SaltedGroups(store(captures.drop("payload")), ["content"], ["page_id"])
    originals = groups.summarise(
        original=F.min(struct("page_id", "url")), pages=count("*")
    )
    duplicates = groups.attach(originals.where(col("pages") > 1)).where(
        col("page_id") > col("original.page_id")
    )
    return store(duplicates.select("page_id", "content", "original").distinct())


def _serialize_pages(pages: pa.RecordBatch, date: str) -> Columns:
    """Serialize each page as a gzip member, omitting the trailing zero byte.

    The last byte is zero for records under 16 MB. If it is not zero, an empty member is appended first.
    """
    members = (_serialize_page(page, date) for page in pages.to_pylist())
    return {
        "value": [
            (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
            for member in members
        ]
    }


def _serialize_page(page: dict[str, Any], date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    payload_digest = digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target(page["url"]),
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, payload_digest, date),
            "WARC-Refers-To-Target-URI": _target(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return serialize_record(
        headers, b"".join([http_header, BLANK_LINE, b"" if original else payload])
    )


def _record_id(page: dict[str, Any], payload_digest: str, date: str) -> str:
    """Derive a deterministic ID from the capture, so that a revisit can reference a record written by another task."""
    name = f"{page['page_id']} {page['url']} {date} {payload_digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(
        lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )


def _read_archives(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[Columns]:
    column_names = ("path", *Record._fields)
    rows = []
    buffered_bytes = 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with _open(path, content) as archive:
                for record in read_records(archive, limit):
                    rows.append((path, *record))
                    buffered_bytes += len(record.payload or b"") + 1024
                    if buffered_bytes > 4 * CHUNK_BYTES:
                        yield dict(zip(column_names, zip(*rows)))
                        rows, buffered_bytes = [], 0
    yield dict(zip(column_names, zip(*rows)))


def _open(path: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    file_system, location = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    )
    return io.BufferedReader(file_system.open_input_file(location), CHUNK_BYTES)
