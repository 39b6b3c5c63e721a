"""Index, frequency and target encoding of categorical columns, fitted on the training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from cardsieve.functions.constants import literal_map
from cardsieve.names import LABEL
from cardsieve.operators.cleaning import UNKNOWN
from cardsieve.operators.ordering import add_group_row_number
from cardsieve.session import get_shuffle_task_count, run_concurrently
from cardsieve.sources.folder import Folder
from cardsieve.sources.scratch import materialize

SMOOTHING = 20.0

BROADCAST_LIMIT_BYTES = 64 * 2**20
_BYTES_PER_ENTRY = 96
_TABLE_SCHEMA = "column_name string, level string, n_rows bigint, n_fraud bigint, level_index bigint"


def normalize_level(column: str) -> Column:
    """Build the lookup key for a column by casting it to string and replacing nulls with 'Unknown'."""
    return coalesce(col(column).cast("string"), lit(UNKNOWN))


def count_levels(df: DataFrame, columns: Sequence[str], *extra_keys: str) -> DataFrame:
    """Count rows and frauds per (column_name, level) for all `columns` in a single pass."""
    long_df = df.unpivot(
        [LABEL, *extra_keys],
        [normalize_level(c).alias(c) for c in columns],
        "column_name",
        "level",
    )
    return long_df.groupBy("column_name", "level", *extra_keys).agg(
        F.count("*").alias("n_rows"), F.sum(LABEL).alias("n_fraud")
    )


def smoothed_rate(
    frauds: Column, n_rows: Column, prior: Column, smoothing: Column | float
) -> Column:
    """Return the fraud rate shrunk towards `prior` with a pseudocount of `smoothing`, or `prior` given no rows."""
    return coalesce(try_divide(frauds + prior * smoothing, n_rows + smoothing), prior)


@dataclass(frozen=True)
class LevelSummary:
    """A column's cardinality, the row count of its most frequent level and the size of its lookup table."""

    n_levels: int = 0
    commonest: int = 0
    n_bytes: int = 0


@dataclass(frozen=True)
class LevelStats:
    """Per-level training statistics for categorical columns. The table stays in Spark regardless of its size."""

    table: DataFrame
    columns: Mapping[str, LevelSummary]
    n_rows: int
    n_fraud: int | None

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> LevelStats:
        if LABEL not in train_df.columns:
            train_df = train_df.withColumn(LABEL, lit(None).cast("int"))
        counts_df = materialize(count_levels(train_df, columns))
        totals_df = counts_df.groupBy("column_name").agg(
            struct(
                F.count("*"),
                F.max("n_rows"),
                F.sum(octet_length("level") + _BYTES_PER_ENTRY),
            ),
            struct(F.sum("n_rows"), F.sum("n_fraud")),
        )
        table, totals = run_concurrently(
            train_df.sparkSession,
            lambda: materialize(
                add_group_row_number(
                    counts_df, ["column_name"], [col("level")], "level_index"
                )
            ),
            totals_df.collect,
        )
        summaries = dict.fromkeys(columns, LevelSummary()) | {
            name: LevelSummary(*stats) for name, stats, _ in totals
        }
        n_rows, n_fraud = totals[0][-1] if totals else (0, None)
        return cls(table, summaries, n_rows, n_fraud)

    @classmethod
    def load(cls, folder: Folder) -> LevelStats:
        metadata = folder.read_json("level_summary")
        summaries = {
            name: LevelSummary(**summary)
            for name, summary in metadata["columns"].items()
        }
        return cls(
            folder.read_table("levels", _TABLE_SCHEMA),
            summaries,
            metadata["n_rows"],
            metadata["n_fraud"],
        )

    def save(self, folder: Folder) -> None:
        folder.write_table("levels", self.table)
        summaries = {name: asdict(summary) for name, summary in self.columns.items()}
        totals = {"n_rows": self.n_rows, "n_fraud": self.n_fraud, "prior": self.prior}
        folder.write_json("level_summary", {**totals, "columns": summaries})

    @property
    def prior(self) -> float | None:
        """The training fraud rate."""
        return None if self.n_fraud is None else self.n_fraud / self.n_rows

    def known(self, *columns: str) -> DataFrame:
        """Return the fitted levels of `columns` (all by default), sorted by code point within each column."""
        levels_df = self.table.where(
            col("column_name").isin(*(columns or self.columns))
        )
        return levels_df.select("column_name", "level_index", "level").orderBy(
            "column_name", "level_index"
        )

    def encode(
        self,
        df: DataFrame,
        smoothing: float | Mapping[str, float] = SMOOTHING,
        unseen_as_commonest: bool = True,
    ) -> DataFrame:
        """Add X_index, X_count, X_freq and X_target for every fitted column X. `smoothing` may be set per column.

        Unseen values get a null index, the prior as their target encoding, and the count of the most frequent
        level (or 0 if `unseen_as_commonest` is False).
        """
        encoded_cols, temp_cols = {}, []
        for name, summary in self.columns.items():
            index_col = f"{name}_index"
            rows_col = f"_{name}_rows"
            fraud_col = f"_{name}_frauds"
            df = self.look_up(
                df,
                name,
                self.table,
                {"level_index": index_col, "n_rows": rows_col, "n_fraud": fraud_col},
            )
            count = coalesce(
                rows_col, lit(summary.commonest if unseen_as_commonest else 0)
            )
            encoded_cols[f"{name}_count"] = count
            encoded_cols[f"{name}_freq"] = count / max(self.n_rows, 1)
            alpha = (
                smoothing.get(name, SMOOTHING)
                if isinstance(smoothing, Mapping)
                else smoothing
            )
            encoded_cols[f"{name}_target"] = smoothed_rate(
                col(fraud_col), col(rows_col), lit(self.prior), alpha
            )
            temp_cols += [rows_col, fraud_col]
        return df.withColumns(encoded_cols).drop(*temp_cols)

    def rate_table(self, smoothing: float = SMOOTHING) -> DataFrame:
        """Return each level's smoothed fraud rate and the prior used for unseen values."""
        prior = lit(self.prior).cast("double")
        rate = smoothed_rate(col("n_fraud"), col("n_rows"), prior, smoothing)
        return self.table.select(
            "column_name", "level", rate.alias("rate"), prior.alias("prior")
        )

    def frequency_table(self, new_df: DataFrame) -> DataFrame:
        """Return each level's encoded count and frequency, including levels that occur only in `new_df`."""
        observed_levels = count_levels(new_df, list(self.columns)).select(
            "column_name", "level"
        )
        max_counts = literal_map(
            {name: summary.commonest for name, summary in self.columns.items()}
        )
        count = coalesce("n_rows", max_counts[col("column_name")])
        return self.table.join(
            observed_levels, ["column_name", "level"], "full"
        ).select(
            "column_name",
            "level",
            col("n_rows").isNotNull().alias("known"),
            col("level_index").cast("int"),
            count.alias("encoded_count"),
            (count / max(self.n_rows, 1)).alias("encoded_share"),
        )

    def look_up(
        self,
        df: DataFrame,
        column: str,
        levels_df: DataFrame,
        values: Mapping[str, str],
        extra_keys: Sequence[str] = (),
        entries_per_level: int = 1,
    ) -> DataFrame:
        """Left-join columns from a table keyed by (column_name, level), renaming them according to `values`.

        The table is broadcast if its measured size is within the limit. Otherwise both sides are shuffled, and
        skewed levels are salted to distribute them across several tasks.
        """
        lookup_df = levels_df.where(col("column_name") == column).select(
            col("level").alias("_level"),
            *extra_keys,
            *[col(old).alias(new) for old, new in values.items()],
        )
        keyed_df = df.withColumn("_level", normalize_level(column))
        keys = ["_level", *extra_keys]
        if self.columns[column].n_bytes * entries_per_level <= BROADCAST_LIMIT_BYTES:
            return keyed_df.join(broadcast(lookup_df), keys, "left").select(
                *df.columns, *values.values()
            )

        # A skewed level exceeds one task's share of the rows, so there are always fewer skewed levels than tasks.
        tasks_needed = ceil(
            col("n_rows") / self.n_rows * get_shuffle_task_count(df.sparkSession)
        )
        skewed_levels = self.table.where(
            (col("column_name") == column) & (tasks_needed > 1)
        )
        hot_keys = broadcast(
            skewed_levels.select(
                col("level").alias("_level"), tasks_needed.alias("_salts")
            )
        )
        n_salts = coalesce("_salts", lit(1))
        salted = keyed_df.join(hot_keys, "_level", "left").withColumn(
            "_salt", pmod(xxhash64(*df.columns), n_salts)
        )
        replicated = lookup_df.join(hot_keys, "_level", "left").withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return salted.join(replicated.drop("_salts"), [*keys, "_salt"], "left").select(
            *df.columns, *values.values()
        )
