"""Tests for reading CSV lines and JSON requests. The malformed input is synthetic."""

import csv
import json
import random
from datetime import date
from types import SimpleNamespace

import pytest
from cardsieve.plans.ingestion import ingest_transaction_csv
from cardsieve.session import run_concurrently
from cardsieve.sources.csv_export import parse_csv_lines
from cardsieve.sources.folder import Folder
from cardsieve.sources.schemas import TRANSACTION_SCHEMA
from cardsieve.sources.scratch import materialize, get_shared_root, working_space
from cardsieve.sources.tables import read_table
from cardsieve.sources.versions import VersionStore
from tests.checks import records
from tests.samples import TRANSACTION_VALUES, make_csv_line, make_dataframe


def parse_lines(spark, lines):
    rows = [
        {"line_id": line_id, "file_name": "a.csv", "line": line}
        for line_id, line in enumerate(lines)
    ]
    return records(
        parse_csv_lines(make_dataframe(spark, "csv_lines", rows)).orderBy("line_id")
    )


def test_csv_round_trip_preserves_text(spark):
    texts = [
        'a, "b"',
        '"',
        '""',
        '","',
        " padded ",
        "back\\",
        "#x",
        "$1",
        "é\U0001f6d2",
        "x," * 5000,
    ]
    rows = parse_lines(spark, [make_csv_line(merchant=text) for text in texts])
    assert [{name: row[name] for name in TRANSACTION_SCHEMA.names} for row in rows] == [
        {**TRANSACTION_VALUES, "merchant": text} for text in texts
    ]


def test_malformed_csv_parsing_matches_standard_library(spark):
    rng = random.Random(6)
    valid_line = make_csv_line(merchant='A, "B"')
    offsets = [rng.randrange(35, 60) for _ in range(300)]
    lines = [
        valid_line[:offset]
        + "".join(rng.choices('",x', k=2))
        + valid_line[offset + 1 :]
        for offset in offsets
    ]
    for line, row in zip(lines, parse_lines(spark, lines)):
        fields, *next_line = csv.reader(
            [line, "a line that an unclosed quote would swallow"]
        )
        assert (row["status"] != "bad_shape") == (len(fields) == 23 and bool(next_line))
        assert (
            row["status"] != "ok"
            or [row["merchant"] or "", row["category"] or ""] == fields[3:5]
        )


def test_csv_statuses(spark):
    valid_line = make_csv_line()
    cases = {
        valid_line + ",": "bad_shape",
        valid_line[:-2]: "bad_shape",
        valid_line[:-1] + '"0': "bad_shape",
        valid_line + ',"open': "bad_shape",
        make_csv_line(amt="x")[:-2]: "bad_shape",
        make_csv_line(amt="Infinity"): "bad_number",
        make_csv_line(amt="1e999"): "bad_number",
        make_csv_line(cc_num=2**63): "bad_number",
        make_csv_line(is_fraud="1.0"): "bad_number",
        make_csv_line(amt=-5, lat=999, dob="junk"): "ok",
        valid_line[:-1] + '""': "ok",
        valid_line[:-1] + '"1"': "ok",
    }
    rows = parse_lines(spark, cases)
    assert [row["status"] for row in rows] == list(cases.values())
    assert all(row["merchant"] is None for row in rows if row["status"] != "ok")


def test_csv_directory_ingestion_is_idempotent(spark, tmp_path):
    csv_dir = tmp_path / "exports"
    out_dir = tmp_path / "out"
    csv_dir.mkdir()
    header = ",".join(["", *TRANSACTION_SCHEMA.names])
    (csv_dir / "a.csv").write_text(
        "\r\n".join([header, make_csv_line(amt=1), "1,cut off", ""])
    )
    (csv_dir / "b.csv").write_text("\n".join([header, make_csv_line(amt=2)]))
    for _ in range(2):
        result_df = ingest_transaction_csv(
            spark, str(tmp_path), str(out_dir), csv_path=str(csv_dir), table="txn_test"
        )
    lines = sorted(result_df.select("line_id", "file_name", "amt").collect())
    assert lines == [(1, "a.csv", 1), (2, "a.csv", None), (4, "b.csv", 2)]
    assert read_table(spark, str(out_dir), "txn_test").count() == 2
    quarantine_df = spark.read.parquet(str(out_dir / "txn_test_quarantine"))
    assert quarantine_df.select("line", "status").collect() == [
        ("1,cut off", "bad_shape")
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_working_space_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with working_space(spark):
        scoped_dfs = [
            materialize(spark.range(3)),
            *run_concurrently(spark, lambda: materialize(spark.range(3))),
        ]
        files = [Folder(spark, path) for df in scoped_dfs for path in df.inputFiles()]
    assert files and not any(file.exists() for file in files)
    assert outer_df.count() == materialize(spark.range(3)).count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(fake_spark)


def test_drop_superseded_preserves_versions_from_previous_runs(folder):
    for store, count in ((VersionStore(folder), 2), (VersionStore(folder), 3)):
        for _ in range(count):
            with store.publish() as staging_dir:
                staging_dir.write_json("content", {})
    store.drop_superseded(keep=1)
    assert store.numbers() == [0, 1, 4]
