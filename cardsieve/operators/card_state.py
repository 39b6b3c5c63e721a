"""Per-card state for computing history features incrementally.

The state is a table of the digests defined in `card_events`. Merging is exact in any order, so a file may contain
late-arriving transactions that are older than the stored ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    floor,
    lit,
    median,
    struct,
    when,
)

from cardsieve.functions.clock import MICROS_PER_DAY, from_micros
from cardsieve.functions.numeric import sample_std
from cardsieve.names import CARD
from cardsieve.operators.card_events import (
    AT,
    CATEGORY,
    COUNT,
    KIND,
    MIN_HABIT_ROWS,
    RECENT,
    TALLY,
    as_events,
    category_digest,
    of_cards_in,
    recent_digest,
    tally_digest,
)
from cardsieve.sources.folder import Folder
from cardsieve.sources.tables import union_all
from cardsieve.sources.versions import VersionStore


def compact_state(events: DataFrame) -> DataFrame:
    """Reduce events (transactions, earlier states or both) to the minimal state."""
    return union_all(
        [
            recent_digest(events, [CARD]),
            _aggregate_last_24h(events),
            category_digest(events, [CARD]),
        ]
    )


def merge_state(
    state: DataFrame | None, transactions: DataFrame, tiebreaker: Column
) -> DataFrame:
    """Merge cleaned `transactions` into the state, which must not contain any of them. Other cards are unchanged."""
    events = as_events(transactions, tiebreaker)
    if state is None:
        return compact_state(events)
    unchanged_state = state.join(
        transactions.select(CARD).distinct(), CARD, "left_anti"
    )
    return union_all(
        [
            compact_state(union_all([events, of_cards_in(state, transactions)])),
            unchanged_state,
        ]
    )


def summarize_cards(state: DataFrame) -> DataFrame:
    """Return one row per card with its counts, time range and, given at least ten transactions, spending profile."""

    def col_for_kind(kind: str, name: str) -> Column:
        return when(col(KIND) == kind, col(name))

    amount = col_for_kind(RECENT, "amt")
    profile_aggs = {
        "median_amt": median(amount),
        "mean_amt": avg(amount),
        "std_amt": sample_std(amount),
        "home_lat": median(col_for_kind(RECENT, "merch_lat")),
        "home_long": median(col_for_kind(RECENT, "merch_long")),
    }
    return state.groupBy(CARD).agg(
        F.sum(col_for_kind(CATEGORY, COUNT)).alias("n_txn"),
        from_micros(F.min(AT)).alias("first_time"),
        from_micros(F.max(AT)).alias("last_time"),
        F.sum(col_for_kind(TALLY, COUNT)).alias("txn_last_24h"),
        count(col_for_kind(CATEGORY, COUNT)).alias("n_categories"),
        *[
            when(count(amount) >= MIN_HABIT_ROWS, agg).alias(name)
            for name, agg in profile_aggs.items()
        ],
    )


def _aggregate_last_24h(events: DataFrame) -> DataFrame:
    """Return transaction counts for each card's last 24 hours. Adding the day to the join key reduces skew."""
    last_day = floor(col("last_at") / MICROS_PER_DAY)
    last_event_times = events.groupBy(CARD).agg(F.max(AT).alias("last_at"))
    return (
        tally_digest(events, [CARD])
        .withColumn("day", floor(col(AT) / MICROS_PER_DAY))
        .join(
            last_event_times.withColumn("day", explode(array(last_day - 1, last_day))),
            [CARD, "day"],
        )
        .where(col(AT) >= col("last_at") - MICROS_PER_DAY)
        .drop("day", "last_at")
    )


class CardStateTable:
    """Versioned card state that ingests whole files idempotently.

    Each version stores the digests, the per-card summaries derived from them and the names of the files merged so far.
    """

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._versions = VersionStore(folder)

    def merged_files(self) -> list[str]:
        current = self._versions.latest()
        return current.read_json("merged_files") if current else []

    def merge(self, file_name: str, transactions: DataFrame, row_order: Column) -> None:
        """Merge a file's cleaned transactions and publish a new version, unless `file_name` was already merged.

        Timestamp ties are broken by file merge order, then by `row_order`.
        """
        merged_files = self.merged_files()
        if file_name in merged_files:
            return
        tiebreaker = struct(
            lit(len(merged_files)).alias("file"), row_order.alias("row")
        )
        state = merge_state(
            self._read("digests") if merged_files else None, transactions, tiebreaker
        )
        with self._versions.publish(len(merged_files)) as staging:
            staging.write_table(
                "cards", summarize_cards(staging.write_table("digests", state))
            )
            staging.write_json("merged_files", [*merged_files, file_name])
        self._versions.drop_superseded()

    def cards(self) -> DataFrame:
        return self._read("cards")

    def _read(self, name: str) -> DataFrame:
        current = self._versions.latest()
        if current is None:
            raise FileNotFoundError(f"no card state in {self._versions.folder.path}")
        return self._spark.read.parquet((current / name).path)
