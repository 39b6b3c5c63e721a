"""Encoded dataset splits and their fitted preprocessor."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cardsieve.ml.preprocessor import (
    DEFAULT_SCHEME,
    FEATURES,
    PACKED_FEATURES,
    Preprocessor,
)
from cardsieve.names import (
    LABEL,
    ROW_FEATURES,
    ROW_KEY,
    SPLITS,
    TEST,
    TIME,
    TRAIN,
    VALIDATION,
)
from cardsieve.operators.encoding import SMOOTHING
from cardsieve.operators.resampling import ClassCounts
from cardsieve.operators.splits import filter_splits, compute_cutoff_time
from cardsieve.sources.scratch import materialize

ROW_IDENTITY = (*ROW_KEY, "split", LABEL)
STOPPING = "stopping"


def encode_splits(
    features_df: DataFrame,
    scheme: str = DEFAULT_SCHEME,
    numeric_columns: Sequence[str] = ROW_FEATURES,
    smoothing: float | Mapping[str, float] = SMOOTHING,
) -> tuple[Preprocessor, DataFrame]:
    """Fit a preprocessor on the train split only, and encode all splits with it."""
    train_df = filter_splits(features_df, TRAIN)
    preprocessor = Preprocessor.fit(train_df, scheme, numeric_columns, smoothing)
    if preprocessor.has_block("target"):
        holdout_df = preprocessor.encode(filter_splits(features_df, VALIDATION, TEST))
        encoded_df = preprocessor.encode_training(train_df).unionByName(holdout_df)
    else:
        encoded_df = preprocessor.encode(features_df)
    return preprocessor, encoded_df.select(
        *ROW_IDENTITY, TIME, *preprocessor.dense_columns, *preprocessor.slot_columns
    )


@dataclass(frozen=True)
class Dataset:
    """Encoded rows, materialized once for reuse across model fits."""

    preprocessor: Preprocessor
    encoded: DataFrame
    counts: Mapping[str, ClassCounts]

    @classmethod
    def build(
        cls,
        features_df: DataFrame,
        scheme: str = DEFAULT_SCHEME,
        numeric_columns: Sequence[str] = ROW_FEATURES,
        smoothing: float | Mapping[str, float] = SMOOTHING,
    ) -> Dataset:
        preprocessor, encoded_df = encode_splits(
            features_df, scheme, numeric_columns, smoothing
        )
        materialized_df = materialize(encoded_df)
        return cls(preprocessor, materialized_df, _count_splits(materialized_df))

    def with_stopping_slice(self, fraction: float) -> Dataset:
        """Hold out the latest `fraction` of the train split so that early stopping never uses the validation split."""
        is_train = col("split") == TRAIN
        is_recent = col(TIME) >= compute_cutoff_time(self.rows(TRAIN), fraction)
        split_df = self.encoded.withColumn(
            "split", when(is_train & is_recent, STOPPING).otherwise(col("split"))
        )
        return replace(self, encoded=split_df, counts=_count_splits(split_df))

    def with_scheme(self, scheme: str) -> Dataset:
        """Return the same rows under an encoding scheme that uses a subset of the current feature blocks."""
        preprocessor = self.preprocessor.with_scheme(scheme)
        n_dropped = len(self.preprocessor.dense_columns) - len(
            preprocessor.dense_columns
        )
        reindexed_df = self.encoded.withColumns(
            {name: col(name) - n_dropped for name in preprocessor.slot_columns}
        )
        return replace(self, preprocessor=preprocessor, encoded=reindexed_df)

    def keeping(self, slots: Sequence[int]) -> Dataset:
        return replace(self, preprocessor=self.preprocessor.keeping(slots))

    def rows(self, *splits: str) -> DataFrame:
        return filter_splits(self.encoded, *splits)

    def matrix(self, *splits: str) -> DataFrame:
        return self.preprocessor.assemble(self.rows(*splits)).select(
            *ROW_IDENTITY, FEATURES, PACKED_FEATURES
        )

    def stopping_matrix(self) -> DataFrame:
        return self.matrix(STOPPING if STOPPING in self.counts else VALIDATION)


def _count_splits(df: DataFrame) -> dict[str, ClassCounts]:
    count_rows = df.groupBy("split").agg(*ClassCounts.aggregates()).collect()
    return dict.fromkeys(SPLITS, ClassCounts()) | {
        split: ClassCounts(*counts) for split, *counts in count_rows
    }
