"""Train learners with a class imbalance strategy and evaluate them on out-of-time splits."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from itertools import accumulate
from time import perf_counter
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, unwrap_udt

from cardsieve.ml.dataset import Dataset
from cardsieve.ml.learners import (
    VALIDATION_FLAG,
    GBTLearner,
    Budget,
    RandomForestLearner,
    Learner,
    LogisticRegressionLearner,
    TrainingData,
)
from cardsieve.ml.model import FraudModel
from cardsieve.ml.preprocessor import FEATURES, PACKED_FEATURES
from cardsieve.names import LABEL, TRAIN, VALIDATION
from cardsieve.operators.neighbours import EXACT
from cardsieve.operators.ranking import METRICS, Ranking
from cardsieve.operators.resampling import ClassCounts, synthesize_frauds, undersample
from cardsieve.operators.splits import filter_splits
from cardsieve.session import MAX_CONCURRENT_JOBS, map_concurrently
from cardsieve.sources.scratch import cached, enable_checkpoints, materialize

# Small enough for a training partition to fit in memory after MLlib bins it.
MAX_TASK_ROWS = 100_000
# Small datasets that would fit in fewer partitions are spread over up to this many.
SMALL_FIT_TASKS = 8
# A training job that needs more than this fraction of cluster memory runs alone.
_MAX_SHARED_MEMORY = 0.5

DEFAULT_SETTINGS: Mapping[str, Any] = MappingProxyType({})


@dataclass(frozen=True)
class NoResampling:
    """No-op resampling. Like the other strategies, it provides the expected class counts and the training matrix."""

    def planned(self, counts: ClassCounts) -> ClassCounts:
        return counts

    def matrix(self, dataset: Dataset, seed: int) -> DataFrame:
        return dataset.matrix(TRAIN)


@dataclass(frozen=True)
class Undersampling:
    """Randomly drop legitimate rows until there are `ratio` frauds per legitimate row."""

    ratio: float

    def planned(self, counts: ClassCounts) -> ClassCounts:
        return counts.undersampled(self.ratio)

    def matrix(self, dataset: Dataset, seed: int) -> DataFrame:
        return replace(
            dataset, encoded=undersample(dataset.rows(TRAIN), self.ratio, seed)
        ).matrix(TRAIN)


@dataclass(frozen=True)
class Smote:
    """Add synthetic frauds until there are `ratio` frauds per legitimate row."""

    ratio: float
    reach_share: float = EXACT
    blend_levels: bool = True

    def planned(self, counts: ClassCounts) -> ClassCounts:
        return counts.oversampled(self.ratio)

    def matrix(self, dataset: Dataset, seed: int) -> DataFrame:
        return build_oversampled_matrix(dataset, self.synthesize(dataset, seed))

    def synthesize(self, dataset: Dataset, seed: int) -> DataFrame:
        columns = dataset.preprocessor.dense_columns, dataset.preprocessor.slot_columns
        return synthesize_frauds(
            dataset.rows(TRAIN),
            *columns,
            self.ratio,
            seed,
            self.reach_share,
            self.blend_levels,
        )


Resampling = NoResampling | Undersampling | Smote

STRATEGIES: dict[str, Resampling] = {
    "none": NoResampling(),
    "smote_20": Smote(0.2),
    "under_20": Undersampling(0.2),
    "under_50": Undersampling(0.5),
    "under_100": Undersampling(1.0),
}


@dataclass(frozen=True)
class Candidate:
    """A model configuration to train. `fraud_weight` defaults to the train split's class weight before resampling."""

    name: str
    learner: Learner
    resampling: Resampling = NoResampling()
    fraud_weight: float | None = None

    def configured(self, settings: Mapping[str, Any]) -> Candidate:
        """Return a copy with learner hyperparameters overridden. Values may be above or below the defaults."""
        valid_names = [field.name for field in fields(self.learner)]
        if unknown := settings.keys() - valid_names:
            raise ValueError(
                f"{self.name!r} has no setting {', '.join(sorted(unknown))}; it has {', '.join(valid_names)}"
            )
        return replace(self, learner=replace(self.learner, **settings))

    def sized(self, budget: Budget, seed: int) -> Candidate:
        return replace(self, learner=replace(self.learner.within(budget), seed=seed))


BOOSTED = Candidate("boosted", GBTLearner())
LEAFWISE = Candidate("leafwise", GBTLearner(max_leaves=64, min_leaf_rows=20))
FOREST = Candidate("forest", RandomForestLearner(), Undersampling(1.0))
LOGISTIC = Candidate("logistic", LogisticRegressionLearner(), Smote(0.2))
CANDIDATES = (BOOSTED, LEAFWISE, FOREST, LOGISTIC)


def build_oversampled_matrix(dataset: Dataset, synthetic_df: DataFrame) -> DataFrame:
    """Union all real training rows with the synthetic frauds, whose source is set to 'synthetic'."""
    synthetic_matrix = dataset.preprocessor.assemble_blended(synthetic_df).select(
        lit("synthetic"), "synthetic_no", lit(TRAIN), lit(1), FEATURES, PACKED_FEATURES
    )
    return dataset.matrix(TRAIN).union(synthetic_matrix)


def train(candidate: Candidate, dataset: Dataset) -> FraudModel:
    """Fit on the train split and select the threshold on the validation split, which is not resampled."""
    original_counts = dataset.counts[TRAIN]
    expected_counts = candidate.resampling.planned(original_counts)
    if not expected_counts.rows:
        raise ValueError(f"there are no rows to fit {candidate.name!r} on")
    enable_checkpoints(dataset.encoded.sparkSession)
    fraud_weight = candidate.fraud_weight or original_counts.class_weight or 1.0

    start_time = perf_counter()
    learner = candidate.learner
    early_stopping_df = dataset.stopping_matrix()
    input_df = candidate.resampling.matrix(dataset, learner.seed).withColumn(
        VALIDATION_FLAG, lit(False)
    )
    if learner.watches_loss:
        input_df = input_df.union(
            early_stopping_df.withColumn(VALIDATION_FLAG, lit(True))
        )
    with cached(
        _repartition_for_training(input_df, expected_counts.rows, learner)
    ) as matrix:
        actual_counts = ClassCounts.of(matrix.where(~col(VALIDATION_FLAG)))
        fit_result = learner.fit(
            TrainingData(matrix, actual_counts, fraud_weight), early_stopping_df
        )

    model = FraudModel(
        candidate.name,
        fit_result.classifier,
        dataset.preprocessor,
        threshold=None,
        metadata={
            "settings": asdict(candidate.learner),
            "resampling": {
                "method": type(candidate.resampling).__name__,
                **asdict(candidate.resampling),
            },
            "encoding_scheme": dataset.preprocessor.scheme,
            "n_features": dataset.preprocessor.width,
            "n_train_rows": original_counts.rows,
            "train_rows_seen": actual_counts.rows,
            "fraud_share": actual_counts.fraud_share,
            "fit_seconds": round(perf_counter() - start_time, 1),
            "validation_curve": [asdict(point) for point in fit_result.curve],
        },
    )
    validation_metrics = to_metrics_dict(
        _build_ranking(model, dataset, VALIDATION).at_best_f1()
    )
    return replace(model, threshold=validation_metrics["threshold"]).with_metadata(
        validation=validation_metrics
    )


def train_concurrently(jobs: Sequence[tuple[Candidate, Dataset]]) -> list[FraudModel]:
    """Run training jobs concurrently, as far as cluster memory allows.

    A small job is a long sequence of short stages that leaves most cores idle. Large jobs would evict each other's
    cached data, so they run sequentially, without limiting the concurrency of the small ones. Small jobs are
    scheduled largest first to avoid stragglers.
    """
    if not jobs:
        return []
    spark = jobs[0][1].encoded.sparkSession
    cores = spark.sparkContext.defaultParallelism
    memory_fractions = [
        candidate.resampling.planned(dataset.counts[TRAIN]).rows
        / (cores * candidate.learner.rows_per_core)
        for candidate, dataset in jobs
    ]
    small_job_ids = [
        i
        for i, fraction in enumerate(memory_fractions)
        if fraction <= _MAX_SHARED_MEMORY
    ]
    small_job_ids.sort(key=lambda i: -memory_fractions[i])
    capacity = sum(
        total <= 1 for total in accumulate(memory_fractions[i] for i in small_job_ids)
    )
    concurrency = min(max(capacity, 1), MAX_CONCURRENT_JOBS)
    models = dict(
        zip(
            small_job_ids,
            map_concurrently(
                spark, lambda i: train(*jobs[i]), small_job_ids, concurrency
            ),
        )
    )
    return [models[i] if i in models else train(*job) for i, job in enumerate(jobs)]


def train_candidates(
    candidates: Iterable[Candidate], dataset: Dataset
) -> list[FraudModel]:
    return train_concurrently([(candidate, dataset) for candidate in candidates])


def evaluate(model: FraudModel, dataset: Dataset, split: str) -> dict[str, Any]:
    """Compute the metrics for one split at the model's decision threshold."""
    return to_metrics_dict(
        _build_ranking(model, dataset, split).at(model.decision_threshold)
    )


def evaluate_scores(
    model: FraudModel, scored_df: DataFrame, score_column: str, split: str
) -> dict[str, Any]:
    """Compute the same metrics as `evaluate` from the precomputed probabilities in `score_column`."""
    split_scores_df = filter_splits(scored_df, split).select(
        "split", LABEL, col(score_column).alias("probability")
    )
    return to_metrics_dict(
        Ranking.of(split_scores_df, ["split"]).at(model.decision_threshold)
    )


def to_metrics_dict(metrics_df: DataFrame) -> dict[str, Any]:
    """Convert one split's metrics row to a dict for model metadata. An empty split has zero counts and None metrics."""
    rows = metrics_df.drop("split").collect()
    return (
        rows[0].asDict()
        if rows
        else {"n_rows": 0, "n_fraud": 0, **dict.fromkeys(METRICS)}
    )


def select_best_model(models: Iterable[FraudModel]) -> FraudModel:
    """Return the model with the highest validation average precision, choosing the first on a tie."""
    return max(models, key=lambda model: model.validation["pr_auc"] or 0.0)


def gain(model: FraudModel, baseline: FraudModel) -> float | None:
    """Return the gain in validation average precision over the baseline, or None if either value is missing."""
    model_pr_auc = model.validation["pr_auc"]
    baseline_pr_auc = baseline.validation["pr_auc"]
    return (
        None
        if model_pr_auc is None or baseline_pr_auc is None
        else model_pr_auc - baseline_pr_auc
    )


def outperforms_baseline(
    model: FraudModel, baseline: FraudModel, margin: float = 0.0
) -> bool:
    return (gain(model, baseline) or 0.0) > margin


def _repartition_for_training(
    matrix: DataFrame, n_rows: int, learner: Learner
) -> DataFrame:
    """Repartition evenly and sort each partition. MLlib samples by position, so the layout must be deterministic.

    Sorting by amount means adjacent rows mostly reach the same tree node, whose counters stay in the CPU cache.
    """
    features_column = learner.reads(n_rows)
    amount = get(unwrap_udt(features_column)["values"], 0)
    min_partitions = min(SMALL_FIT_TASKS, math.ceil(n_rows / learner.min_task_rows))
    label = col(LABEL).alias(
        LABEL, metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    return (
        matrix.repartition(
            max(min_partitions, math.ceil(n_rows / MAX_TASK_ROWS)), "row_id"
        )
        .sortWithinPartitions(amount, "row_id", "source")
        .select(label, features_column, VALIDATION_FLAG)
    )


def _build_ranking(model: FraudModel, dataset: Dataset, split: str) -> Ranking:
    """Build a split's ranking curve. Scores are materialised first, so filtering on them does not rerun the model."""
    scores_df = model.score(dataset.matrix(split)).select("split", LABEL, "probability")
    return Ranking.of(materialize(scores_df), ["split"])
