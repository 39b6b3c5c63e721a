"""Sessionize transactions per card with a 30-minute inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, session_window

from cardsieve.functions.clock import from_event_time
from cardsieve.functions.numeric import is_positive
from cardsieve.names import CARD
from cardsieve.streaming.feed import EVENT_TIME, with_watermark
from cardsieve.streaming.job import StreamingJob
from cardsieve.streaming.sinks import AppendOnlyTable

SESSION_GAP = "30 minutes"

_QUERY_NAME = "closed_sessions"


class CardSessions:
    """Keep each session in the state store until no on-time delivery can extend it, then append it to `closed`."""

    def __init__(self, job: StreamingJob, accepted: AppendOnlyTable):
        self._job = job
        purchases = with_watermark(
            accepted.follow().where(col(CARD).isNotNull() & is_positive(col("amt")))
        )
        # Aliases match the state store's field names, so open and closed sessions can be formatted the same way.
        sessions = purchases.groupBy(CARD, session_window(EVENT_TIME, SESSION_GAP)).agg(
            count("*").alias("count"),
            F.sum("amt").alias("sum"),
            F.max("amt").alias("max"),
        )
        self.closed = job.append(_QUERY_NAME, _format_sessions(sessions))

    def still_open(self) -> DataFrame:
        """Return the sessions that a later delivery could still extend, as of the last micro-batch."""
        checkpoint = self._job.checkpoint(_QUERY_NAME)
        if not (checkpoint / "commits").entries():
            return self.closed.read().where(lit(False))
        return _format_sessions(
            checkpoint.spark.read.format("statestore")
            .load(checkpoint.path)
            .select("value.*")
        )


def _format_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        CARD,
        from_event_time(col("session_window.start")).alias("session_start"),
        (
            from_event_time(col("session_window.end")) - expr(f"INTERVAL {SESSION_GAP}")
        ).alias("last_time"),
        col("count").alias("n_txn"),
        col("sum").alias("total_amt"),
        col("max").alias("max_amt"),
    )
