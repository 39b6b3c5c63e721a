"""Resampling for class imbalance. `ratio` is always the target number of fraud rows per legitimate row."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from cardsieve.functions.chance import uniform_fraction, uniform_index
from cardsieve.names import DEFAULT_SEED, LABEL
from cardsieve.operators.neighbours import (
    EXACT,
    DEFAULT_NEIGHBOURS,
    find_nearest_neighbours,
)
from cardsieve.operators.ordering import add_global_row_number
from cardsieve.operators.quantiles import to_exact_fraction
from cardsieve.operators.sampling import RandomSampler
from cardsieve.session import get_shuffle_task_count
from cardsieve.sources.scratch import materialize


@dataclass(frozen=True)
class ClassCounts:
    """Row counts per class, with methods to compute the counts after resampling."""

    fraud: int = 0
    legit: int = 0

    @classmethod
    def of(cls, df: DataFrame) -> ClassCounts:
        return cls(*df.agg(*cls.aggregates()).collect()[0])

    @staticmethod
    def aggregates() -> list[Column]:
        return [count_if(col(LABEL) == 1), count_if(col(LABEL) == 0)]

    @property
    def rows(self) -> int:
        return self.fraud + self.legit

    @property
    def fraud_share(self) -> float | None:
        return self.fraud / self.rows if self.rows else None

    @property
    def class_weight(self) -> float:
        """The weight per fraud row that gives both classes the same total weight."""
        return self.legit / max(self.fraud, 1)

    def undersampled(self, ratio: float) -> ClassCounts:
        return ClassCounts(
            self.fraud,
            min(self.legit, math.floor(self.fraud / to_exact_fraction(ratio))),
        )

    def oversampled(self, ratio: float) -> ClassCounts:
        """Return the counts after SMOTE, which needs at least two fraud rows to interpolate between."""
        target_count = (
            math.floor(self.legit * to_exact_fraction(ratio)) if self.fraud >= 2 else 0
        )
        return ClassCounts(max(self.fraud, target_count), self.legit)


def undersample(df: DataFrame, ratio: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep all fraud rows and uniformly sample the legitimate rows to reach `ratio`."""
    sampler = RandomSampler(
        df, {label: col(LABEL) == label for label in (0, 1)}, seed, "undersample"
    )
    target_counts = ClassCounts(
        fraud=sampler.size(1), legit=sampler.size(0)
    ).undersampled(ratio)
    return df.where((col(LABEL) == 1) | sampler.draw({0: target_counts.legit}))


def synthesize_frauds(
    df: DataFrame,
    numeric_cols: Sequence[str],
    slot_cols: Sequence[str],
    ratio: float,
    seed: int = DEFAULT_SEED,
    reach_share: float = EXACT,
    blend_levels: bool = True,
) -> DataFrame:
    """Return synthetic fraud rows generated with SMOTE (Chawla et al., 2002).

    Each row is interpolated between a real fraud row and one of its nearest neighbours.

    `one_hot` holds the one-hot features as (slot, value) entries, interpolated like the numeric features. If
    `blend_levels` is false they are copied from the base row, so that no row mixes two levels (e.g. merchants).
    """
    spark = df.sparkSession
    counts = ClassCounts.of(df)
    fraud_df = materialize(
        df.where(col(LABEL) == 1).select("row_id", *numeric_cols, *slot_cols)
    )
    features = struct(*numeric_cols, *slot_cols)
    base_df = add_global_row_number(fraud_df, [col("row_id")], "base_no").select(
        "row_id", "base_no", features.alias("base")
    )
    pairs_df = (
        find_nearest_neighbours(
            fraud_df, numeric_cols, slot_cols, reach_share=reach_share
        )
        .join(base_df, "row_id")
        .join(
            fraud_df.select(
                col("row_id").alias("neighbour_row_id"), features.alias("neighbour")
            ),
            "neighbour_row_id",
        )
    )

    synthetic_id = col("id")
    n_neighbours = max(1, min(DEFAULT_NEIGHBOURS, counts.fraud - 1))
    samples_df = spark.range(
        counts.oversampled(ratio).fraud - counts.fraud,
        numPartitions=get_shuffle_task_count(spark),
    ).select(
        synthetic_id.alias("synthetic_no"),
        uniform_index(synthetic_id, seed, "base", max(counts.fraud, 1)).alias(
            "base_no"
        ),
        (uniform_index(synthetic_id, seed, "neighbour", n_neighbours) + 1)
        .cast("int")
        .alias("neighbour_rank"),
        uniform_fraction(synthetic_id, seed, "step").alias("step"),
    )
    base = col("base")
    neighbour = col("neighbour")
    step = col("step")
    entries = [
        _blend_one_hot(base[name], (neighbour if blend_levels else base)[name], step)
        for name in slot_cols
    ]
    return samples_df.join(pairs_df, ["base_no", "neighbour_rank"]).select(
        "synthetic_no",
        col("row_id").alias("base_row_id"),
        "neighbour_row_id",
        step,
        *[
            (base[name] + step * (neighbour[name] - base[name])).alias(name)
            for name in numeric_cols
        ],
        *([sort_array(concat(*entries)).alias("one_hot")] if slot_cols else []),
    )


def _blend_one_hot(start: Column, end: Column, step: Column) -> Column:
    def make_entry(slot: Column, value: Column) -> Column:
        return struct(slot.alias("slot"), value.alias("value"))

    return when(start == end, array(make_entry(start, lit(1.0)))).otherwise(
        array(make_entry(start, 1 - step), make_entry(end, step))
    )
