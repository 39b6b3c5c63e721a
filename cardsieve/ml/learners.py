"""Hyperparameters for the MLlib learners. The defaults define the full-size models; a `Budget` caps them.

A learner's `min_task_rows` is the minimum number of rows per task needed to outweigh the task overhead.
Its `rows_per_core` is the number of training rows that fit in one core's memory, in the learner's internal format.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.ml.classification import (
    ClassificationModel,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cardsieve.ml.booster import HistogramBooster
from cardsieve.ml.early_stopping import (
    CurvePoint,
    truncate_model,
    apply_early_stopping,
    quality_by_round,
)
from cardsieve.ml.preprocessor import (
    FEATURES,
    LEVELS_PER_CODE,
    MAX_NOMINAL_LEVELS,
    PACKED_FEATURES,
)
from cardsieve.names import DEFAULT_SEED, LABEL
from cardsieve.operators.resampling import ClassCounts

SPLIT_BINS = LEVELS_PER_CODE + 1
PATIENCE = 50
VALIDATION_FLAG = "watched"

# MLlib requires the minimum child weight to be less than half of the total weight.
_MAX_WEIGHT_FRACTION = 0.5


@dataclass(frozen=True)
class Budget:
    """Upper limits on model size for one run; None leaves a setting unchanged."""

    rounds: int | None = None
    depth: int | None = None
    forest_trees: int | None = None
    forest_depth: int | None = None


FULL_BUDGET = Budget()
# For quick experiments: each tree needs several passes over the data, so full-size training is slow.
QUICK_BUDGET = Budget(rounds=12, depth=5, forest_trees=100)


@dataclass(frozen=True)
class TrainingData:
    """A cached, labelled feature matrix, and the fraud class weight for learners that use weights.

    If the learner's `watches_loss` is true, the matrix also contains the early-stopping validation rows. They are
    marked with `VALIDATION_FLAG` and excluded from `counts`.
    """

    matrix: DataFrame
    counts: ClassCounts
    fraud_weight: float


@dataclass(frozen=True)
class FitResult:
    """A fitted classifier, with its validation curve if it was stopped early."""

    classifier: ClassificationModel
    curve: Sequence[CurvePoint] = ()


@dataclass(frozen=True)
class GBTLearner:
    """Class-weighted gradient-boosted trees. Trees grow level-wise, so `max_leaves` acts as a depth limit.

    With `stop_early`, boosting continues until the validation loss rises, and keeps the trees up to the minimum loss.
    Setting `min_progress` stops it sooner, once the relative improvement is below `min_progress * learning_rate`.
    Setting `patience` instead stops it once validation average precision has not improved for that many rounds, which
    costs those extra rounds and may require a refit.
    """

    rounds: int = 600
    learning_rate: float = 0.05
    max_depth: int = 8
    max_leaves: int | None = None
    min_child_weight: float = 1.0
    min_leaf_rows: int = 1
    row_share: float = 1.0
    feature_share: float = 1.0
    stop_early: bool = True
    min_progress: float = 0.0
    patience: int | None = None
    seed: int = DEFAULT_SEED

    min_task_rows: ClassVar[int] = 100_000
    rows_per_core: ClassVar[int] = 6_000_000

    @property
    def watches_loss(self) -> bool:
        return self.stop_early and self.patience is None

    def within(self, budget: Budget) -> GBTLearner:
        rounds = _apply_limit(self.rounds, budget.rounds)
        depth = _apply_limit(self.max_depth, budget.depth)
        return replace(self, rounds=rounds, max_depth=depth)

    def reads(self, n_rows: int) -> str:
        """Return the features column name: packed, unless MLlib has too few rows to accept its nominal features."""
        return PACKED_FEATURES if n_rows > MAX_NOMINAL_LEVELS else FEATURES

    def fit(self, train: TrainingData, validation_df: DataFrame) -> FitResult:
        # Validation rows keep a weight of 1, so the early-stopping loss reflects the real class distribution.
        is_train_fraud = (col(LABEL) == 1) & ~col(VALIDATION_FLAG)
        weighted_df = train.matrix.withColumn(
            "weight", when(is_train_fraud, train.fraud_weight).otherwise(1.0)
        )
        booster = self._booster(train)
        if self.watches_loss and not weighted_df.where(VALIDATION_FLAG).isEmpty():
            booster.setParams(
                validationIndicatorCol=VALIDATION_FLAG,
                validationTol=self.min_progress * self.learning_rate,
            )
        if self.watches_loss or not self.stop_early:
            # Unpersist after binning to free memory for other fits: the matrix is over ten times its binned size.
            booster.on_binned = train.matrix.unpersist
            return FitResult(booster.fit(weighted_df))

        # Training cannot be resumed, but a longer run starts with the same trees. Quadrupling the rounds on each
        # refit wastes at most a third of the work, and saves most of it when training stops early.
        rounds = min(self.rounds, 3 * self.patience)
        while True:
            model = booster.setMaxIter(rounds).fit(weighted_df)
            curve = apply_early_stopping(
                quality_by_round(model, validation_df), self.patience
            )
            last_point = curve[-1]
            if (
                rounds == self.rounds
                or last_point.boost_round - last_point.best_round_so_far
                >= self.patience
            ):
                return FitResult(
                    truncate_model(
                        validation_df.sparkSession, model, last_point.best_round_so_far
                    ),
                    curve,
                )
            rounds = min(self.rounds, 4 * rounds)

    def _booster(self, train: TrainingData) -> HistogramBooster:
        min_weight_fraction = self.min_child_weight / (
            train.counts.legit + train.counts.fraud * train.fraud_weight
        )
        can_split = min_weight_fraction < _MAX_WEIGHT_FRACTION
        depth = _apply_limit(
            self.max_depth, self.max_leaves and self.max_leaves.bit_length() - 1
        )
        return HistogramBooster(
            featuresCol=(
                PACKED_FEATURES if PACKED_FEATURES in train.matrix.columns else FEATURES
            ),
            labelCol=LABEL,
            weightCol="weight",
            maxIter=self.rounds,
            stepSize=self.learning_rate,
            maxDepth=depth if can_split else 0,
            maxBins=SPLIT_BINS,
            minInstancesPerNode=self.min_leaf_rows,
            minWeightFractionPerNode=min_weight_fraction if can_split else 0.0,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=_get_feature_subset_strategy(self.feature_share),
            seed=self.seed,
        )


@dataclass(frozen=True)
class RandomForestLearner:
    """A random forest without class weights. If `feature_share` is None, each split samples sqrt(n) of n features."""

    trees: int = 300
    max_depth: int = 20
    min_leaf_rows: int = 1
    feature_share: float | None = None
    seed: int = DEFAULT_SEED

    min_task_rows: ClassVar[int] = 500
    rows_per_core: ClassVar[int] = 100_000
    watches_loss: ClassVar[bool] = False

    def within(self, budget: Budget) -> RandomForestLearner:
        trees = _apply_limit(self.trees, budget.forest_trees)
        depth = _apply_limit(self.max_depth, budget.forest_depth)
        return replace(self, trees=trees, max_depth=depth)

    def reads(self, n_rows: int) -> str:
        return FEATURES

    def fit(self, train: TrainingData, validation_df: DataFrame) -> FitResult:
        # Cache each row's node IDs. Otherwise every task would receive all trees and traverse them again.
        forest = RandomForestClassifier(
            cacheNodeIds=True,
            labelCol=LABEL,
            numTrees=self.trees,
            maxDepth=self.max_depth,
            maxBins=SPLIT_BINS,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=_get_feature_subset_strategy(self.feature_share),
            seed=self.seed,
        )
        return FitResult(forest.fit(train.matrix))


@dataclass(frozen=True)
class LogisticRegressionLearner:
    """L2-regularised logistic regression: minimises the summed log loss plus half the sum of squared coefficients."""

    max_iterations: int = 300
    tolerance: float = 1e-3
    seed: int = DEFAULT_SEED

    min_task_rows: ClassVar[int] = 20_000
    rows_per_core: ClassVar[int] = 100_000
    watches_loss: ClassVar[bool] = False

    def within(self, budget: Budget) -> LogisticRegressionLearner:
        return self

    def reads(self, n_rows: int) -> str:
        return FEATURES

    def fit(self, train: TrainingData, validation_df: DataFrame) -> FitResult:
        # MLlib averages the loss, so the penalty is divided by the number of rows as well.
        regression = LogisticRegression(
            labelCol=LABEL,
            regParam=1 / train.counts.rows,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        return FitResult(regression.fit(train.matrix))


Learner = GBTLearner | RandomForestLearner | LogisticRegressionLearner


def _apply_limit(value: int, limit: int | None) -> int:
    return value if limit is None else min(value, limit)


def _get_feature_subset_strategy(feature_fraction: float | None) -> str:
    return (
        "sqrt"
        if feature_fraction is None
        else "all" if feature_fraction == 1 else str(feature_fraction)
    )
