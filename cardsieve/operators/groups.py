"""Aggregations and joins on skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    explode_outer,
    lit,
    pmod,
    sequence,
    xxhash64,
)

SALT_BUCKETS = 64
MAX_BROADCAST_ROWS = 10_000


@dataclass(frozen=True)
class SaltedGroups:
    """Rows grouped by non-null `keys` that may be heavily skewed.

    Summaries are aggregated before the shuffle and joined back using a salt hashed from the `spread` columns. Each
    summary records its group's salts in a bitmask, so it goes to 64 tasks for a large group and one for a single row.
    """

    rows: DataFrame
    keys: Sequence[str]
    spread: Sequence[str]

    @property
    def mask(self) -> str:
        """The name of the salt bitmask column, which `attach` requires in a summary along with the keys."""
        return "_".join(["_salts_of", *self.keys])

    def summarise(self, **aggregates: Column) -> DataFrame:
        """Aggregate to one row per group. The result may be filtered or extended before it is passed to `attach`."""
        salt_mask = bit_or(
            call_function("shiftleft", lit(1).cast("bigint"), self._salt())
        )
        agg_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self.rows.groupBy(*self.keys).agg(salt_mask.alias(self.mask), *agg_cols)

    def attach(self, summary: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to its group's summary."""
        salts = F.filter(
            sequence(lit(0), lit(SALT_BUCKETS - 1)),
            lambda salt: bit_get(self.mask, salt) == 1,
        )
        replicated = summary.withColumn("_salt", explode_outer(salts)).drop(self.mask)
        return (
            self.rows.withColumn("_salt", self._salt())
            .join(replicated, [*self.keys, "_salt"], how)
            .drop("_salt")
        )

    def with_totals(self, **aggregates: Column) -> DataFrame:
        """Add group aggregates to each row, equivalent to an unbounded window partitioned by the keys."""
        return self.attach(self.summarise(**aggregates))

    def look_up(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join a lookup table that has few rows per key."""
        return self.attach(self.summarise().join(lookup_df, list(self.keys)), how)

    def _salt(self) -> Column:
        return pmod(xxhash64(*self.spread), lit(SALT_BUCKETS)).cast("int")


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread: Sequence[str]
) -> DataFrame:
    """Join a narrow lookup table with few rows per key. Broadcast it if small enough; otherwise use a salted join."""
    head = lookup_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS:
        return SaltedGroups(df, keys, spread).look_up(lookup_df)
    return df.join(
        broadcast(df.sparkSession.createDataFrame(head, lookup_df.schema)), list(keys)
    )
