"""Streaming results match batch results regardless of micro-batch boundaries, failures and restarts."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardsieve.operators.deliveries import get_served_probabilities
from cardsieve.plans import evaluation, live
from cardsieve.session import map_concurrently, overridden
from cardsieve.sources.folder import Folder
from cardsieve.sources.schemas import DELIVERY_SCHEMA
from cardsieve.sources.tables import read_table, create_small_dataframe
from cardsieve.streaming import alerts, feed
from cardsieve.streaming.backfill import Backfill
from cardsieve.streaming.history import LiveCardHistory, filter_usable_transactions
from cardsieve.streaming.job import StreamingJob
from cardsieve.streaming.sessions import CardSessions
from cardsieve.streaming.sinks import KeyedTable
from tests.checks import assert_matches_sql, physical_plan
from tests.samples import (
    START_TIME,
    IncrementalTables,
    delivery,
    make_dataframe,
    make_record,
    make_request,
    write_tables,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def write_feed_batch(data_dir, landing_dir, start, end):
    """Atomically write a slice of the feed, in arrival order, to the landing directory."""
    deliveries = (
        pq.read_table(f"{data_dir}/txn_feed.parquet")
        .sort_by("delivery_id")
        .sort_by("arrived_at")
    )
    pq.write_table(deliveries[start:end], landing_dir / "_arriving")
    (landing_dir / "_arriving").rename(landing_dir / f"{start}.parquet")


@pytest.fixture(scope="module")
def interrupted(spark, odd_dir, tmp_path_factory):
    """Return the output of every feed query after three runs, the first two simulating a crash before the last commit."""
    root = tmp_path_factory.mktemp("interrupted")
    (root / "landing").mkdir()
    probabilities = get_served_probabilities(read_table(spark, odd_dir, "model_scores"))
    threshold = (
        evaluation.evaluate_models(spark, odd_dir, models=["boosted"]).first().threshold
    )

    for start, end in ((0, 190), (190, 330), (330, None)):
        for commits_dir in root.glob("out/checkpoints/*/commits"):
            last_batch_id = max(
                int(commit.name)
                for commit in commits_dir.iterdir()
                if commit.name.isdigit()
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink()
        write_feed_batch(odd_dir, root / "landing", start, end)
        with StreamingJob(
            Folder(spark, str(root / "landing")), Folder(spark, str(root / "out"))
        ) as job:
            accepted = feed.start_deduplication(job)
            quarantine, counts = feed.start_quarantine(job), feed.start_delivery_counts(
                job, accepted
            )
            flagged = alerts.flag_alerts(accepted, probabilities, threshold)
            hourly, sliding = alerts.start_hourly_alerts(
                job, flagged
            ), alerts.start_sliding_alerts(job, flagged)
            sessions, history = CardSessions(job, accepted), LiveCardHistory(
                job, filter_usable_transactions(accepted)
            )
            job.catch_up()

    dedup_columns = [
        "trans_num",
        "delivery_id",
        "arrived_at",
        "trans_date_trans_time",
        "cc_num",
        "merchant",
        "category",
        "amt",
    ]
    return {
        "quarantine": quarantine.read(),
        "stream_dedup": accepted.read().select(*dedup_columns),
        "stream_delivery_audit": counts.read().where("n_deliveries > 0"),
        "stream_hourly_alerts": hourly.read(),
        "stream_sliding_alerts": sliding.read(),
        "stream_card_sessions": sessions.closed.read().union(sessions.still_open()),
        "stream_card_history": history.settled.read().union(history.provisional()),
    }


@pytest.mark.parametrize(
    "job",
    [
        "stream_dedup",
        "stream_delivery_audit",
        "stream_hourly_alerts",
        "stream_sliding_alerts",
        "stream_card_sessions",
        "stream_card_history",
    ],
)
def test_restarts_do_not_lose_or_duplicate_rows(interrupted, odd_dir, job):
    assert_matches_sql(interrupted[job], job, odd_dir)


def test_quarantine_matches_audit_counts(interrupted):
    rejected_counts = interrupted["stream_delivery_audit"].where(
        "outcome NOT IN ('accepted', 'repeat')"
    )
    assert dict(interrupted["quarantine"].groupBy("outcome").count().collect()) == dict(
        rejected_counts.groupBy("outcome").sum("n_deliveries").collect()
    )


def test_card_history_survives_snapshot_compaction_and_cleanup(
    spark, odd_dir, folder, monkeypatch
):
    monkeypatch.setattr("cardsieve.streaming.history.CONDENSE_EVERY", 2)
    with StreamingJob(folder / "landing", folder) as job:
        history = LiveCardHistory(
            job, filter_usable_transactions(feed.start_deduplication(job))
        )
        for start in range(0, 500, 125):
            write_feed_batch(odd_dir, Path(job.landing.path), start, start + 125)
            job.catch_up()
    assert len((folder / "card_state").entries()) == 3
    assert_matches_sql(
        history.settled.read().union(history.provisional()),
        "stream_card_history",
        odd_dir,
    )


def test_delivery_at_lateness_limit_merges_two_sessions(spark, tmp_path):
    late_event_time = START_TIME + 30 * MINUTE
    data_dir = write_tables(
        tmp_path,
        txn_feed=[
            delivery(0, "a", START_TIME),
            delivery(1, "b", START_TIME + HOUR),
            delivery(2, "c", START_TIME + 91 * MINUTE),
            delivery(
                3, "d", late_event_time + DAY - timedelta(microseconds=1), cc_num=2
            ),
            delivery(4, "e", late_event_time, DAY),
        ],
    )
    sessions = live.stream_card_sessions(spark, data_dir, slices=5).where("cc_num <> 2")
    assert sorted(sessions.select("session_start", "n_txn").collect()) == [
        (START_TIME, 3),
        (START_TIME + 91 * MINUTE, 1),
    ]


def test_dedup_state_is_evicted_when_duplicates_share_event_time(spark, folder):
    rows = [
        delivery(0, "a", START_TIME),
        delivery(1, "a", START_TIME, DAY),
        delivery(2, "b", START_TIME + 3 * DAY),
    ]
    with StreamingJob(folder / "landing", folder) as job:
        accepted = feed.start_deduplication(job, repeats_keep_their_time=True)
        Backfill(job, make_dataframe(spark, "txn_feed", rows), "arrived_at").run()
    state_df = spark.read.format("statestore").load(job.checkpoint("accepted").path)
    assert sorted(row.delivery_id for row in accepted.read().collect()) == [0, 2]
    assert [row.key.trans_num for row in state_df.collect()] == ["b"]
    assert not set(state_df.select("key.*", "value.*").columns) & (
        set(DELIVERY_SCHEMA.names) - {"trans_num"}
    )
    assert {dtype for _, dtype in state_df.select("value.*").dtypes} == {"timestamp"}


def test_rerun_ingests_new_file_with_different_slice_count(spark, odd_dir, tmp_path):
    jobs = [
        live.stream_dedup,
        live.stream_delivery_audit,
        live.stream_hourly_alerts,
        live.stream_sliding_alerts,
        live.stream_card_sessions,
        live.stream_card_history,
        live.stream_request_outcomes,
    ]
    tables = IncrementalTables(odd_dir, tmp_path / "in")

    def run_all(slices):
        return map_concurrently(
            spark,
            lambda job: job(spark, tables.path, tmp_path / job.__name__, slices=slices),
            jobs,
        )

    run_all(slices=1)
    tables.add_the_rest()
    for job, result in zip(jobs, run_all(slices=2)):
        assert_matches_sql(result, job.__name__, odd_dir)
        assert not (tmp_path / job.__name__ / "rebuilt").exists()


def test_out_of_order_input_triggers_full_rebuild(spark, odd_dir, tmp_path):
    tables = IncrementalTables(odd_dir, tmp_path / "in", in_arrival_order=False)
    output_dir = tmp_path / "out"
    live.stream_dedup(spark, tables.path, output_dir, slices=1)
    tables.add_the_rest()
    for slices in (2, 5):
        assert_matches_sql(
            live.stream_dedup(spark, tables.path, output_dir, slices=slices),
            "stream_dedup",
            odd_dir,
        )
    assert len(list((output_dir / "rebuilt").iterdir())) == 1


def test_upsert_rewrites_only_changed_day_partitions(spark, folder):
    def make_counts(*entries):
        return create_small_dataframe(
            spark,
            [{"at": START_TIME + offset, "n": n} for offset, n in entries],
            "at timestamp_ntz, n int",
        )

    table = KeyedTable(folder, make_counts().schema, ["at"])
    table.write(make_counts((HOUR, 1), (DAY, 1), (DAY + HOUR, 1)), 0)
    for batch_id in range(1, 7):
        table.write(make_counts((DAY, batch_id)), batch_id)
    assert sorted(table.read().collect()) == [
        (START_TIME + HOUR, 1),
        (START_TIME + DAY, 6),
        (START_TIME + DAY + HOUR, 1),
    ]
    assert (
        len(list(Path(folder.path).glob(f"*/rows/day={START_TIME.date()}"))) == 1
        and len(folder.entries()) == 4
    )


def test_join_does_not_shuffle_cached_scores(spark, odd_dir):
    scores = get_served_probabilities(read_table(spark, odd_dir, "model_scores"))
    with alerts.ready_to_join(scores) as cached_scores, overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        plan = physical_plan(
            read_table(spark, odd_dir, "txn_feed").join(
                cached_scores, "trans_num", "left"
            )
        )
    assert plan.partition("InMemoryTableScan")[0].count("Exchange") == 1


def test_streamed_request_allows_duplicate_json_keys(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        api_requests=[make_request(0, '{"amt": -1, ' + json.dumps(make_record())[1:])],
    )
    assert [
        row.outcome for row in live.stream_request_outcomes(spark, data_dir).collect()
    ] == ["ok"]


def test_replaying_same_table_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        outcomes = live.stream_request_outcomes(spark, odd_dir, str(tmp_path))
    assert_matches_sql(outcomes, "stream_request_outcomes", odd_dir)


@pytest.mark.parametrize(
    "job",
    [live.stream_card_history, live.stream_card_sessions, live.stream_hourly_alerts],
)
def test_empty_feed_produces_empty_table(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).count() == 0
