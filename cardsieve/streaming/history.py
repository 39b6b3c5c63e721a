"""Compute card history features on the live feed in event-time order, despite out-of-order deliveries.

A per-card stateful function would send all rows of a hot card to a single task. Instead, each micro-batch runs the
batch operator, which splits skewed cards across tasks, against persisted card state.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct

from cardsieve.functions.geo import is_valid_coordinate
from cardsieve.functions.numeric import is_positive
from cardsieve.names import BOTH_FILES, CARD, HISTORY_FEATURES, TIME
from cardsieve.operators.card_events import HISTORY_INPUTS, as_events
from cardsieve.operators.card_state import compact_state
from cardsieve.operators.encoding import normalize_level
from cardsieve.operators.history import add_card_history
from cardsieve.operators.splits import collect_time_literal, file_order
from cardsieve.session import run_concurrently
from cardsieve.sources.scratch import cached, materialize, working_space
from cardsieve.sources.tables import union_all
from cardsieve.sources.versions import VersionStore
from cardsieve.streaming.feed import max_delay
from cardsieve.streaming.job import StreamingJob
from cardsieve.streaming.sinks import AppendOnlyTable

# Each micro-batch stores digests of its own rows only. Every Nth batch also compacts all earlier state.
CONDENSE_EVERY = 16

_TIE_BREAK_COLUMN = "tie_break"

FEATURE_COLUMNS = ("trans_num", CARD, *HISTORY_FEATURES)
FEATURE_SCHEMA = (
    "trans_num string, cc_num bigint, card_txn_1h bigint, card_txn_24h bigint, card_amt_ratio double, "
    "card_amt_dev double, card_hours_since_last double, card_dist_from_home_km double, "
    "card_category_seen int, card_is_new int"
)


def filter_usable_transactions(accepted: AppendOnlyTable) -> DataFrame:
    """Return the stream of accepted deliveries with a card number, a positive amount and valid merchant coordinates."""
    usable = accepted.follow().where(
        col(CARD).isNotNull()
        & is_positive(col("amt"))
        & is_valid_coordinate("merch_lat", "merch_long")
    )
    normalized = usable.withColumn("category", normalize_level("category"))
    return normalized.select("trans_num", "delivery_id", "arrived_at", *HISTORY_INPUTS)


class LiveCardHistory:
    """Buffer each transaction until no earlier one can still arrive on time, then append its final row.

    Card state is bootstrapped from `history_df`, the cleaned transactions from the input files, if given. `finish` maps
    transactions with features to rows of `schema` for the table `name`; by default it selects `FEATURE_COLUMNS`.
    """

    def __init__(
        self,
        job: StreamingJob,
        transactions: DataFrame,
        history_df: DataFrame | None = None,
        name: str = "card_history",
        schema: str = FEATURE_SCHEMA,
        finish: Callable[
            [DataFrame], DataFrame
        ] = lambda features_df: features_df.select(*FEATURE_COLUMNS),
    ):
        self._spark = job.out.spark
        self._past = history_df
        self._finish = finish
        self._snapshots = VersionStore(job.out / "card_state")
        self.settled = AppendOnlyTable(job.out / name, schema)
        tie_breaker = struct(
            lit(len(BOTH_FILES)).alias("file"), col("delivery_id").alias("row")
        )
        job.start(
            name, transactions.withColumn(_TIE_BREAK_COLUMN, tie_breaker), self._settle
        )

    def provisional(self) -> DataFrame:
        """Return provisional output rows for the buffered transactions. They are final if the feed has ended."""
        state, buffered = self._stored()
        return (
            self.settled.read().where(lit(False))
            if buffered is None
            else self._finished(buffered, state)
        )

    def _finished(self, transactions: DataFrame, state: DataFrame | None) -> DataFrame:
        return self._finish(
            add_card_history(transactions, col(_TIE_BREAK_COLUMN), state).where(
                isnotnull("delivery_id")
            )
        )

    def _from_past(self, first_batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split historical rows into initial card state and a buffer of rows that a delivery could still precede."""
        history_df = self._past.select(
            *HISTORY_INPUTS, file_order().alias(_TIE_BREAK_COLUMN)
        )
        is_final = _is_before(
            collect_time_literal(first_batch, F.min("arrived_at") - max_delay())
        )
        return materialize(
            compact_state(as_events(history_df.where(is_final), col(_TIE_BREAK_COLUMN)))
        ), history_df.where(~is_final)

    def _stored(self) -> tuple[DataFrame | None, DataFrame | None]:
        """Load the card state and buffered transactions as of the last micro-batch."""
        latest = max(self._snapshots.numbers(), default=None)
        if latest is None:
            return None, None
        state_versions = range(latest - latest % CONDENSE_EVERY, latest + 1)
        state = self._spark.read.parquet(
            *[(self._snapshots[version] / "digests").path for version in state_versions]
        )
        return state, self._spark.read.parquet(
            (self._snapshots[latest] / "waiting").path
        )

    def _settle(self, batch: DataFrame, batch_id: int) -> None:
        """Append features for rows older than the lateness cutoff, add them to the card state, and buffer the rest."""
        if batch_id in self._snapshots:
            return
        state, buffered = (
            self._from_past(batch)
            if batch_id == 0 and self._past is not None
            else self._stored()
        )
        pending = batch if buffered is None else union_all([batch, buffered])
        state_to_compact = (
            [state] if state is not None and batch_id % CONDENSE_EVERY == 0 else []
        )

        # The snapshot is committed last. After a failure, the batch replays idempotently from the previous snapshot.
        with working_space(self._spark), cached(pending), self._snapshots.publish(
            batch_id
        ) as staging:
            is_final = _is_before(
                collect_time_literal(pending, F.max("arrived_at") - max_delay())
            )
            finalized = pending.where(is_final)
            digests = compact_state(
                union_all(
                    [as_events(finalized, col(_TIE_BREAK_COLUMN)), *state_to_compact]
                )
            )
            run_concurrently(
                self._spark,
                lambda: self.settled.write(self._finished(finalized, state), batch_id),
                lambda: staging.write_table("digests", digests),
                lambda: staging.write_table("waiting", pending.where(~is_final)),
            )
        self._snapshots.drop_superseded(keep=CONDENSE_EVERY + 1)


def _is_before(cutoff: Column) -> Column:
    """Check whether the transaction time is before `cutoff`. A null cutoff yields false rather than null."""
    return coalesce(col(TIME) < cutoff, lit(False))
