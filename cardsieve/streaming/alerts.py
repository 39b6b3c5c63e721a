"""Windowed alert rates: the fraction of live transactions flagged by the served model.

Windows are written in update mode to keep the tables current; the watermark is used only for state eviction.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, count, count_if, try_divide, window

from cardsieve.functions.clock import from_event_time
from cardsieve.operators.encoding import normalize_level
from cardsieve.session import get_shuffle_task_count
from cardsieve.sources.scratch import cached
from cardsieve.streaming.feed import EVENT_TIME, with_watermark
from cardsieve.streaming.job import StreamingJob
from cardsieve.streaming.sinks import AppendOnlyTable, KeyedTable


@contextmanager
def ready_to_join(probabilities: DataFrame) -> Iterator[DataFrame]:
    """Cache stored scores partitioned and sorted by trans_num, so the join shuffles only the micro-batch side."""
    num_partitions = get_shuffle_task_count(probabilities.sparkSession)
    with cached(
        probabilities.repartition(num_partitions, "trans_num").sortWithinPartitions(
            "trans_num"
        )
    ) as scores:
        scores.count()
        yield scores


def flag_alerts(
    accepted: AppendOnlyTable, probabilities: DataFrame, threshold: float
) -> DataFrame:
    """Join the accepted stream to stored scores and add `is_alert`, which is null for unscored transactions."""
    scored = with_watermark(accepted.follow()).join(probabilities, "trans_num", "left")
    return scored.withColumn("is_alert", col("probability") >= threshold)


def start_hourly_alerts(job: StreamingJob, judged: DataFrame) -> KeyedTable:
    hourly_counts = _aggregate_alert_counts(
        judged.groupBy(window(EVENT_TIME, "1 hour"))
    )
    start = from_event_time(col("window.start")).alias("window_start")
    return job.upsert(
        "hourly_alerts",
        hourly_counts.select(start, "*").drop("window"),
        ["window_start"],
    )


def start_sliding_alerts(job: StreamingJob, judged: DataFrame) -> KeyedTable:
    """Aggregate alerts per category over 24-hour windows that slide every hour, on the hour."""
    grouped = judged.groupBy(
        window(EVENT_TIME, "24 hours", "1 hour"),
        normalize_level("category").alias("category"),
    )
    counts = _aggregate_alert_counts(grouped)
    start, end = (
        from_event_time(col(f"window.{bound}")).alias(f"window_{bound}")
        for bound in ("start", "end")
    )
    windows = counts.select(start, "category", end, *counts.columns[2:])
    return job.upsert("sliding_alerts", windows, ["window_start", "category"])


def _aggregate_alert_counts(grouped: GroupedData) -> DataFrame:
    n_scored = count("is_alert")
    n_alerts = count_if("is_alert")
    return grouped.agg(
        count("*").alias("n_txn"),
        n_scored.alias("n_scored"),
        n_alerts.alias("n_alerts"),
        try_divide(n_alerts, n_scored).alias("alert_rate"),
    )
