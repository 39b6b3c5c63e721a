"""Jobs that replay an archived table through the streaming queries until they have caught up.

Each job ingests the table in `slices` batches, in arrival order, and returns the contents of its output table.
When rerun with the same `out_dir`, it resumes from its checkpoints and processes the newly added rows.
To stream from a live folder instead, start the same queries on your own `StreamingJob`.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.verdicts import FALLBACK_THRESHOLD
from cardsieve.ml.learners import FULL_BUDGET, Budget
from cardsieve.ml.model import ModelStore
from cardsieve.names import CARD, TIME
from cardsieve.operators.deliveries import SERVED_MODEL, get_served_probabilities
from cardsieve.plans.evaluation import evaluate_models
from cardsieve.plans.inputs import load_clean_transactions
from cardsieve.plans.models import SERVED_MODEL_DIR
from cardsieve.plans.serving import served_history_model, served_model
from cardsieve.sources.folder import Folder
from cardsieve.sources.scratch import resolve_output_folder
from cardsieve.sources.tables import read_table
from cardsieve.streaming import alerts, feed, requests
from cardsieve.streaming.backfill import DEFAULT_SLICES, Backfill
from cardsieve.streaming.history import LiveCardHistory, filter_usable_transactions
from cardsieve.streaming.job import StreamingJob
from cardsieve.streaming.scoring import start_feed_scoring
from cardsieve.streaming.sessions import CardSessions
from cardsieve.streaming.sinks import KeyedTable

# Archived tables, as (table name, row ID column, arrival time column).
_FEED = ("txn_feed", "delivery_id", "arrived_at")
_REQUESTS = ("api_requests", "request_id", "received_at")


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Score requests as they arrive, exactly as `score_requests` does. The model is loaded once at startup.

    Without a `model_dir`, the first run trains the boosted model and restarts reuse it.
    """
    out_folder = resolve_output_folder(spark, out_dir)
    model = served_model(
        data_dir, out_folder, model_dir or _find_existing_model_dir(out_folder), budget
    )
    with _replay_archive(_REQUESTS, spark, data_dir, out_folder.path, slices) as job:
        predictions = requests.start_scoring(job, model)
    return predictions.read()


def stream_score_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Run the full pipeline: deduplicate, validate, extend each card's stored history, and score every transaction.

    Without a `model_dir`, the first run trains the history model and restarts reuse it. Writes
    'predictions' and 'quarantine'; the last day's predictions, which late-arriving data may still change, go to
    'predictions_tail'.
    """
    out_folder = resolve_output_folder(spark, out_dir)
    history_df = load_clean_transactions(spark, data_dir)
    model = served_history_model(
        history_df,
        out_folder,
        model_dir or _find_existing_model_dir(out_folder),
        budget,
    )
    with _replay_archive(_FEED, spark, data_dir, out_folder.path, slices) as job:
        scoring = start_feed_scoring(
            job, feed.start_deduplication(job), model, history_df
        )
    return scoring.settled.read().union(
        job.out.write_table("predictions_tail", scoring.provisional())
    )


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Maintain daily counts of accepted, invalid and unparseable requests."""
    with _replay_archive(_REQUESTS, spark, data_dir, out_dir, slices) as job:
        counts = requests.start_outcome_counts(job)
    return counts.read()


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Deduplicate the feed, emitting each transaction exactly once. Writes quarantine counts to 'set_aside.csv'."""
    with _replay_archive(_FEED, spark, data_dir, out_dir, slices) as job:
        accepted = feed.start_deduplication(job)
        quarantine = feed.start_quarantine(job)
    job.out.write_report("set_aside", quarantine.read().groupBy("outcome").count())
    return accepted.read().select(
        "trans_num",
        "delivery_id",
        "arrived_at",
        TIME,
        CARD,
        "merchant",
        "category",
        "amt",
    )


def stream_delivery_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Count all deliveries by day and outcome: accepted, repeat, late, future or incomplete."""
    with _replay_archive(_FEED, spark, data_dir, out_dir, slices) as job:
        counts = feed.start_delivery_counts(job, feed.start_deduplication(job))
        feed.start_quarantine(job)
    return counts.read().where("n_deliveries > 0")


def stream_card_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Compute card history features for the feed. Writes the last day's rows to 'card_history_tail'."""
    with _replay_archive(_FEED, spark, data_dir, out_dir, slices) as job:
        history = LiveCardHistory(
            job, filter_usable_transactions(feed.start_deduplication(job))
        )
    return history.settled.read().union(
        job.out.write_table("card_history_tail", history.provisional())
    )


def stream_card_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Sessionize each card's transactions and return the union of 'closed_sessions' and 'open_sessions'."""
    with _replay_archive(_FEED, spark, data_dir, out_dir, slices) as job:
        sessions = CardSessions(job, feed.start_deduplication(job))
    return sessions.closed.read().union(
        job.out.write_table("open_sessions", sessions.still_open())
    )


def stream_hourly_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Compute the hourly alert rate: the fraction of feed transactions flagged by the served model."""
    return _run_alert_stream(
        spark, data_dir, out_dir, slices, alerts.start_hourly_alerts
    )


def stream_sliding_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Compute the alert rate per category over 24-hour sliding windows that start every hour, on the hour."""
    return _run_alert_stream(
        spark, data_dir, out_dir, slices, alerts.start_sliding_alerts
    )


def _run_alert_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    slices: int,
    start_query: Callable[[StreamingJob, DataFrame], KeyedTable],
) -> DataFrame:
    threshold_rows = (
        evaluate_models(spark, data_dir, models=[SERVED_MODEL])
        .select("threshold")
        .dropna()
        .collect()
    )
    threshold = threshold_rows[0].threshold if threshold_rows else FALLBACK_THRESHOLD
    with (
        alerts.ready_to_join(
            get_served_probabilities(read_table(spark, data_dir, "model_scores"))
        ) as probabilities,
        _replay_archive(_FEED, spark, data_dir, out_dir, slices) as job,
    ):
        alert_rates = start_query(
            job,
            alerts.flag_alerts(feed.start_deduplication(job), probabilities, threshold),
        )
    return alert_rates.read()


@contextmanager
def _replay_archive(
    archive: tuple[str, str, str],
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    slices: int,
) -> Iterator[StreamingJob]:
    """Yield a job to start queries on. After the block, backfill the archive's new rows and stop the queries."""
    table, *order_columns = archive
    backfill = Backfill.plan(
        resolve_output_folder(spark, out_dir),
        read_table(spark, data_dir, table),
        *order_columns,
    )
    with backfill.job:
        yield backfill.job
        backfill.run(slices)


def _find_existing_model_dir(out_folder: Folder) -> str | None:
    return (
        (out_folder / SERVED_MODEL_DIR).path
        if ModelStore(out_folder / SERVED_MODEL_DIR).metadata()
        else None
    )
