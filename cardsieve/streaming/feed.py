"""Deduplicate the live transaction feed and track duplicate and late deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    current_timestamp,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from cardsieve.functions.clock import to_event_time
from cardsieve.names import TIME
from cardsieve.operators.deliveries import first_by_arrival
from cardsieve.sources.schemas import DELIVERY_SCHEMA
from cardsieve.sources.tables import union_all
from cardsieve.streaming.job import StreamingJob
from cardsieve.streaming.sinks import AppendOnlyTable, KeyedTable

MAX_DELAY_HOURS = 24
EVENT_TIME = "event_time"

_ON_TIME = "timely"


def max_delay() -> Column:
    return expr(f"INTERVAL {MAX_DELAY_HOURS} HOURS")


def with_watermark(on_time_df: DataFrame) -> DataFrame:
    """Add the transaction time as watermarked event time. The extra second keeps rows exactly at the delay limit."""
    events = on_time_df.withColumn(EVENT_TIME, to_event_time(col(TIME)))
    return events.withWatermark(EVENT_TIME, f"{MAX_DELAY_HOURS} hours 1 second")


def start_deduplication(
    job: StreamingJob, repeats_keep_their_time: bool = False
) -> AppendOnlyTable:
    """Append the first on-time delivery of each trans_num to the 'accepted' table.

    State holds keys only: an aggregation identifies new keys, and each micro-batch selects its earliest delivery
    for each. Unlike `dropDuplicates`, both steps combine duplicates before the shuffle. Keys are kept indefinitely,
    or for a day if `repeats_keep_their_time` guarantees that duplicates have the original's transaction time.
    """
    on_time_df = job.arrivals(DELIVERY_SCHEMA).where(_classify_timeliness() == _ON_TIME)
    # In a stream, current_timestamp is the micro-batch timestamp, which stays the same on replay.
    timestamped_df = on_time_df.withColumn("batch", current_timestamp())
    if repeats_keep_their_time:
        grouped = with_watermark(timestamped_df).groupBy("trans_num", EVENT_TIME)
    else:
        grouped = timestamped_df.groupBy("trans_num")
    new_keys = grouped.agg((F.min("batch") == F.max("batch")).alias("is_new")).select(
        "trans_num", "is_new"
    )
    accepted = AppendOnlyTable(job.out / "accepted", DELIVERY_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        earliest = first_by_arrival(DELIVERY_SCHEMA.names, among=isnull("is_new"))
        deduplicated = batch.groupBy("trans_num").agg(
            earliest.alias("delivery"), bool_or("is_new").alias("is_new")
        )
        accepted.write(deduplicated.where("is_new").select("delivery.*"), batch_id)

    job.start("accepted", union_all([on_time_df, new_keys]), write_batch, "update")
    return accepted


def read_rejected_deliveries(job: StreamingJob) -> DataFrame:
    """Return the stream of incomplete, future and late deliveries, with the rejection reason in `outcome`."""
    return (
        job.arrivals(DELIVERY_SCHEMA)
        .withColumn("outcome", _classify_timeliness())
        .where(col("outcome") != _ON_TIME)
    )


def start_quarantine(job: StreamingJob) -> AppendOnlyTable:
    """Append incomplete, future and late deliveries, with their `outcome`, to the 'quarantine' table."""
    return job.append("quarantine", read_rejected_deliveries(job))


def start_delivery_counts(job: StreamingJob, accepted: AppendOnlyTable) -> KeyedTable:
    """Count deliveries by day and outcome. An on-time delivery counts as 'repeat' until it appears in `accepted`."""

    def make_delta(outcome: Column, change: int) -> Column:
        return struct(outcome.alias("outcome"), lit(change).alias("change"))

    day = col("arrived_at").cast("date").alias("arrival_date")
    arrival_delta = make_delta(
        when(_classify_timeliness() == _ON_TIME, "repeat").otherwise(
            _classify_timeliness()
        ),
        1,
    )
    acceptance_deltas = array(
        make_delta(lit("repeat"), -1), make_delta(lit("accepted"), 1)
    )
    deltas = (
        job.arrivals(DELIVERY_SCHEMA)
        .select(day, inline(array(arrival_delta)))
        .union(accepted.follow().select(day, inline(acceptance_deltas)))
    )
    key = ["arrival_date", "outcome"]
    return job.upsert(
        "delivery_counts",
        deltas.groupBy(*key).agg(F.sum("change").alias("n_deliveries")),
        key,
    )


def _classify_timeliness() -> Column:
    """Classify a delivery by its own transaction and arrival times, so micro-batch boundaries have no effect."""
    txn_time = col(TIME)
    arrival_time = col("arrived_at")
    return (
        when(col("trans_num").isNull() | txn_time.isNull(), "incomplete")
        .when(txn_time > arrival_time, "future")
        .when(txn_time < arrival_time - max_delay(), "late")
        .otherwise(_ON_TIME)
    )
