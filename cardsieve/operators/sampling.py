"""Seeded random sampling with exact sample sizes, without a shuffle.

Each row gets a random hash of its unique `row_id`. A sample of size k is the rows with the k smallest hashes,
so sampling is a filter on the k-th smallest hash and does not depend on partitioning or row order.
"""

import math
from collections.abc import Hashable, Mapping
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from cardsieve.functions.chance import random_hash
from cardsieve.names import DEFAULT_SEED, LABEL, TRAIN, VALIDATION
from cardsieve.operators.ordering import add_global_row_number
from cardsieve.operators.quantiles import OrderStatistics, to_exact_fraction


class RandomSampler:
    """Samples rows from one or more strata of a DataFrame, each defined by a filter condition."""

    def __init__(
        self, df: DataFrame, strata: Mapping[Hashable, Column], seed: int, salt: str
    ):
        self._pools = strata
        self._number = random_hash(col("row_id"), seed, salt)
        self._ranks = OrderStatistics(
            df,
            {key: when(condition, self._number) for key, condition in strata.items()},
        )

    def size(self, stratum: Hashable) -> int:
        return self._ranks.size(stratum)

    def draw(self, sample_sizes: Mapping[Hashable, int]) -> Column:
        """Return a filter condition that selects exactly the given number of rows from each stratum."""
        cutoffs = self._ranks.at(
            {stratum: [size - 1] for stratum, size in sample_sizes.items() if size}
        )
        conditions = [
            self._pools[stratum] & (self._number <= hashes[sample_sizes[stratum] - 1])
            for stratum, hashes in cutoffs.items()
        ]
        return reduce(or_, conditions, lit(False))

    def deal(self, stratum: Hashable, n_buckets: int) -> Column:
        """Assign a stratum's rows evenly to buckets 0 to `n_buckets` - 1. Lower buckets get the remainder."""
        bucket_size, remainder = divmod(self.size(stratum), n_buckets)
        offsets = accumulate(
            bucket_size + (bucket < remainder) for bucket in range(n_buckets - 1)
        )
        boundaries = self._ranks.at(
            {stratum: [offset for offset in offsets if offset < self.size(stratum)]}
        )[stratum]
        return sum(
            (
                (self._number >= boundary).cast("int")
                for boundary in boundaries.values()
            ),
            lit(0),
        )


def sample_exact(df: DataFrame, share: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """Uniformly sample `share` of the rows without replacement. The sample size is rounded half to even."""
    if not 0 <= share <= 1:
        raise ValueError(f"the sample share must lie in [0, 1], not {share}")
    if share == 1:
        return df
    sampler = RandomSampler(df, {"all": lit(True)}, seed, "sample")
    return df.where(
        sampler.draw({"all": round(to_exact_fraction(share) * sampler.size("all"))})
    )


def take_earliest(df: DataFrame, time_col: Column, share: float) -> DataFrame:
    """Return the earliest rows by `time_col` (nulls last) and row_id, with the same count as `sample_exact`."""
    numbered_df = add_global_row_number(
        df, [time_col.isNull(), time_col, col("row_id")], "place"
    )
    return numbered_df.where(
        col("place") < round(to_exact_fraction(share) * df.count())
    ).drop("place")


def split_stratified(
    df: DataFrame, validation_share: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random train/validation `split`, stratified by label to preserve the fraud rate up to rounding."""
    sampler = RandomSampler(
        df, {label: col(LABEL) == label for label in (0, 1)}, seed, "split"
    )
    n_rows = sampler.size(0) + sampler.size(1)
    n_validation = math.ceil(to_exact_fraction(validation_share) * n_rows)
    n_validation_fraud = round(Fraction(n_validation * sampler.size(1), max(n_rows, 1)))
    is_validation = sampler.draw(
        {0: n_validation - n_validation_fraud, 1: n_validation_fraud}
    )
    return df.withColumn("split", when(is_validation, VALIDATION).otherwise(TRAIN))


def assign_random_folds(
    df: DataFrame, folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `n_folds` and a random `fold` with equal-sized folds. Tiny inputs get fewer folds, but at least two."""
    sampler = RandomSampler(df, {"all": lit(True)}, seed, "folds")
    n_folds = max(2, min(folds, sampler.size("all") // 2))
    return df.withColumns(
        {"n_folds": lit(n_folds), "fold": sampler.deal("all", n_folds)}
    )
