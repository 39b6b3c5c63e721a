"""Tests for reading and writing WARC archives. The pages are synthetic and archive corruption is intentional."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from cardsieve.llm.warc import read_warc, require_intact, restore_pages, write_warc
from cardsieve.llm.warc_format import serialize_record, read_records
from tests.llm.corpora import table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def sha1(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def resource(payload):
    return serialize_record({"WARC-Type": "resource"}, payload)


def read_statuses_and_payloads(archive, **options):
    return [
        (record.status, record.payload)
        for record in read_records(io.BytesIO(archive), **options)
    ]


def test_records_are_framed_by_length_and_report_offsets():
    payloads = [
        b"",
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        random.Random(1).randbytes(100_000),
        b"last",
    ]
    members = list(map(resource, payloads))
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [record.payload for record in records] == payloads
    assert [record.offset for record in records] == [
        sum(map(len, members[:index])) for index in range(4)
    ]


def test_reader_reports_corrupt_records_and_continues():
    valid_member = resource(b"good")
    uncompressed = gzip.decompress(resource(b"payload"))
    invalid_members = {
        "bad_digest": gzip.compress(uncompressed.replace(b"payload", b"pAyload")),
        "bad_framing": gzip.compress(uncompressed.replace(b"Length: 7", b"Length: 9")),
        "bad_gzip": valid_member[:30] + b"\xff" * 9 + valid_member[39:],
        "too_large": resource(b"x" * 5000),
    }
    for expected_status, member in invalid_members.items():
        assert [
            status
            for status, _ in read_statuses_and_payloads(
                valid_member + member + valid_member, max_record_bytes=1000
            )
        ] == ["ok", expected_status, "ok"]
    assert read_statuses_and_payloads(valid_member + valid_member[:-5]) == [
        ("ok", b"good"),
        ("bad_gzip", None),
    ]
    assert (
        read_statuses_and_payloads(gzip.compress(uncompressed * 2))
        == [("ok", b"payload")] * 2
    )
    assert read_statuses_and_payloads(b"") == []


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (5, "http://a.example/5", "<p>é😀\0</p>"),
        (3, "http://a.example/3", "<p>é😀\0</p>"),
        (4, None, "<p>é😀\0</p>"),
        (7, "http://a.example/\r\nWARC-Type: x", None),
        (8, "", ""),
        (9, "u", "twice"),
        (9, "u", "twice"),
        (None, "u", "twice"),
        (10, "u", "long " * 3_500_000),
        (11, "u", "\r\n\r\nWARC/1.1\r\n"),
    ]
    output_dir = tmp_path / "new archives"
    write_warc(table(spark, rows, PAGES_SCHEMA), str(output_dir), records_per_archive=2)
    archives = list(output_dir.glob("*.warc.gz"))
    assert len(archives) >= 5 and all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1") for path in archives
    )

    revisit_to_original = {5: 3, 4: 3, 8: 7}
    expected = Counter(
        (
            page_id,
            len((html or "").encode()),
            sha1(html),
            revisit_to_original.get(page_id),
        )
        for page_id, _, html in rows
    )
    for options in ({}, {"max_loaded_bytes": 0}):
        records = (
            require_intact(read_warc(spark, str(output_dir), **options))
            .drop("payload")
            .collect()
        )
        assert (
            Counter(
                (r.page_id, r.payload_bytes, r.payload_digest, r.refers_to)
                for r in records
            )
            == expected
        )
        record_id_by_page = {
            r.page_id: r.record_id for r in records if r.record_type == "response"
        }
        assert all(
            r.headers["warc-refers-to"] == record_id_by_page[r.refers_to]
            for r in records
            if r.record_type == "revisit"
        )

    restored_pages = restore_pages(read_warc(spark, str(output_dir))).collect()
    assert Counter((page.page_id, page.html) for page in restored_pages) == Counter(
        (r[0], r[2] or "") for r in rows
    )
    assert {"about:blank", "http://a.example/%0D%0AWARC-Type:%20x"} <= {
        page.url for page in restored_pages
    }


def test_writer_does_not_deduplicate_small_payloads_or_overwrite_archives(
    spark, tmp_path
):
    pages_df = table(
        spark,
        [(1, "u", "a"), (2, "u", "a"), (3, "u", "ab"), (4, "u", "ab")],
        PAGES_SCHEMA,
    )
    path = f"{tmp_path}/out"
    write_warc(pages_df, path, min_revisit_bytes=2)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_warc(pages_df, path)
    assert dict(read_warc(spark, path).select("page_id", "refers_to").collect()) == {
        1: None,
        2: None,
        3: None,
        4: 3,
    }


def test_strict_read_raises_on_truncated_archive(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(resource(b"good")[:-3])
    with pytest.raises(Exception, match="bad_gzip at byte 0"):
        require_intact(read_warc(spark, str(tmp_path))).select("page_id").collect()


def test_empty_input(spark, tmp_path):
    write_warc(table(spark, [], PAGES_SCHEMA), f"{tmp_path}/out")
    assert read_warc(spark, f"{tmp_path}/out").collect() == []
