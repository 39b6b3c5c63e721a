"""Classifier training jobs. Models are trained at full size unless limited by a `budget`.

`settings` overrides a job's learner hyperparameters (see `ml.learners`), e.g. {"learning_rate": 0.1, "rounds": 1000}.
"""

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, greatest, lit, log1p

from cardsieve.ml.config import TrainingConfig
from cardsieve.ml.dataset import ROW_IDENTITY, Dataset
from cardsieve.ml.learners import (
    FULL_BUDGET,
    PATIENCE,
    Budget,
    LogisticRegressionLearner,
)
from cardsieve.ml.model import FraudModel, ModelStore
from cardsieve.ml.preprocessor import DEFAULT_SCHEME
from cardsieve.ml.training import (
    BOOSTED,
    CANDIDATES,
    DEFAULT_SETTINGS,
    FOREST,
    LEAFWISE,
    LOGISTIC,
    Candidate,
    select_best_model,
    train,
    train_candidates,
)
from cardsieve.ml.voting import vote
from cardsieve.names import DEFAULT_SEED, LABEL, ROW_FEATURES, TEST, TRAIN, VALIDATION
from cardsieve.operators.ranking import METRICS
from cardsieve.operators.splits import filter_splits
from cardsieve.plans.inputs import (
    MODEL_INPUTS,
    ONLY_TRAINING_FILE,
    load_clean_transactions,
    split_with_row_features,
    load_dataset,
)
from cardsieve.plans.results import best_first, model_record, result_table, timed_report
from cardsieve.session import map_concurrently
from cardsieve.sources.folder import Folder
from cardsieve.sources.schemas import TRANSACTION_SCHEMA
from cardsieve.sources.scratch import resolve_output_folder
from cardsieve.sources.tables import create_small_dataframe, union_all

SERVED_MODEL_DIR = "served_model"


def boosted_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    budget: Budget = FULL_BUDGET,
    seed: int = DEFAULT_SEED,
    scheme: str = DEFAULT_SCHEME,
    stopping_share: float = 0.0,
    settings: Mapping[str, Any] = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save class-weighted boosted trees with early stopping, then score the validation and test splits.

    Early stopping monitors the validation split, which makes its score slightly optimistic, unless a
    `stopping_share` of the train split is held out for that purpose.
    """
    dataset = load_dataset(spark, data_dir, scheme=scheme)
    if stopping_share:
        dataset = dataset.with_stopping_slice(stopping_share)
    model, scored_df = _train_save_and_score(
        BOOSTED.configured(settings).sized(budget, seed), dataset, out_dir
    )
    return scored_df.withColumn("threshold", lit(model.threshold).cast("double"))


def leafwise_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    budget: Budget = FULL_BUDGET,
    seed: int = DEFAULT_SEED,
    settings: Mapping[str, Any] = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save boosted trees (max 64 leaves, min 20 rows per leaf), then score the validation and test splits."""
    candidate = LEAFWISE.configured(settings).sized(budget, seed)
    return _train_save_and_score(candidate, load_dataset(spark, data_dir), out_dir)[1]


def forest_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    budget: Budget = FULL_BUDGET,
    seed: int = DEFAULT_SEED,
    settings: Mapping[str, Any] = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save a random forest on a balanced undersample, then score the validation and test splits."""
    candidate = FOREST.configured(settings).sized(budget, seed)
    return _with_rows_seen(
        *_train_save_and_score(candidate, load_dataset(spark, data_dir), out_dir)
    )


def logistic_smote_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    budget: Budget = FULL_BUDGET,
    seed: int = DEFAULT_SEED,
    settings: Mapping[str, Any] = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save a logistic regression with SMOTE oversampling, then score the validation and test splits."""
    candidate = LOGISTIC.configured(settings).sized(budget, seed)
    return _with_rows_seen(
        *_train_save_and_score(candidate, load_dataset(spark, data_dir), out_dir)
    )


def train_from_config(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    config_path: str | None = None,
    budget: Budget = FULL_BUDGET,
) -> DataFrame:
    """Train with the learner, settings and encoding from a JSON config, then score the validation and test splits.

    Without a `config_path`, trains boosted trees on all feature blocks, with per-column smoothing chosen from the data.
    Returns every row with its target-encoded values. Writes 'models/<learner>' and 'validation.csv'.
    """
    out_folder = resolve_output_folder(spark, out_dir)
    config = TrainingConfig.read(spark, config_path)
    candidate = config.candidate()
    target_columns = config.encoded_columns()
    if invalid_columns := set(config.target_columns) - (
        set(TRANSACTION_SCHEMA.names) - {LABEL, *ROW_FEATURES}
    ):
        raise ValueError(
            f"no such column to encode: {', '.join(sorted(invalid_columns))}"
        )
    features_df = split_with_row_features(
        load_clean_transactions(
            spark, data_dir, list(dict.fromkeys([*MODEL_INPUTS, *target_columns]))
        )
    )
    smoothing = config.smoothing_by_column(filter_splits(features_df, TRAIN))
    dataset = Dataset.build(features_df, config.scheme, smoothing=smoothing)
    fitted_model = train(candidate.sized(budget, candidate.learner.seed), dataset)
    encoding = {
        "target_columns": target_columns,
        "smoothing": smoothing,
        "prior": dataset.preprocessor.levels.prior,
    }
    model = ModelStore(out_folder / "models" / fitted_model.name).serve(
        fitted_model.with_metadata(**encoding)
    )
    timed_report(
        out_folder,
        "validation",
        [model_record(model, model=model.name)],
        ["model", "n_features", *METRICS],
    )

    scored_df = model.score(model.preprocessor.assemble(dataset.rows(VALIDATION, TEST)))
    output_columns = [*ROW_IDENTITY, *(f"{name}_target" for name in target_columns)]
    return union_all(
        [
            dataset.rows(TRAIN).select(*output_columns),
            scored_df.select(*output_columns, "probability"),
        ]
    ).select(
        *output_columns,
        *(lit(value).alias(f"{name}_smoothing") for name, value in smoothing.items()),
        lit(model.preprocessor.width).alias("n_features"),
        "probability",
        lit(model.threshold).cast("double").alias("threshold"),
    )


def voting_model(
    spark: SparkSession,
    data_dir: str,
    *,
    budget: Budget = FULL_BUDGET,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a voting ensemble of the three tree models and score the test split."""
    dataset = load_dataset(spark, data_dir)
    models = train_candidates(
        [candidate.sized(budget, seed) for candidate in (BOOSTED, LEAFWISE, FOREST)],
        dataset,
    )
    return vote(models, dataset.matrix(TEST)).select(
        "row_id",
        LABEL,
        "p_boosted",
        "p_leafwise",
        "p_forest",
        "soft_vote",
        "weighted_vote",
        "votes",
        "hard_vote",
    )


def train_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    budget: Budget = FULL_BUDGET,
    seed: int = DEFAULT_SEED,
    sample_share: float = 1.0,
    scheme: str = DEFAULT_SCHEME,
    settings: Mapping[str, Mapping[str, Any]] = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train the four candidates, each with its class imbalance strategy, and promote the best by validation score.

    `settings` is keyed by candidate name. Writes 'models/<name>', 'served_model' and 'model_comparison.csv'.
    """
    if unknown_names := settings.keys() - {candidate.name for candidate in CANDIDATES}:
        raise ValueError(f"no such candidate: {', '.join(sorted(unknown_names))}")
    candidates = [
        candidate.configured(settings.get(candidate.name, {})).sized(budget, seed)
        for candidate in CANDIDATES
    ]
    dataset = load_dataset(
        spark, data_dir, ONLY_TRAINING_FILE, sample_share, seed, scheme
    )
    return promote_best(
        train_candidates(candidates, dataset), resolve_output_folder(spark, out_dir)
    )


def promote_best(models: Sequence[FraudModel], out_folder: Folder) -> DataFrame:
    """Save all models, promote the best to serving, and return the comparison report."""
    best_model = select_best_model(models)
    publish_targets = [
        (out_folder / "models" / model.name, model) for model in models
    ] + [(out_folder / SERVED_MODEL_DIR, best_model)]
    map_concurrently(
        out_folder.spark,
        lambda entry: ModelStore(entry[0]).publish(entry[1]),
        publish_targets,
    )
    records = best_first(
        model_record(model, model=model.name, promoted=model is best_model)
        for model in models
    )
    columns = [
        "model",
        "n_features",
        "n_train_rows",
        "n_valid_rows",
        "n_valid_fraud",
        *METRICS,
        "promoted",
    ]
    return timed_report(out_folder, "model_comparison", records, columns)


def early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    budget: Budget = FULL_BUDGET,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return validation average precision per boosting round. The saved model is truncated at the best round."""
    candidate = BOOSTED.configured({"patience": PATIENCE}).sized(budget, seed)
    model = train(candidate, load_dataset(spark, data_dir, ONLY_TRAINING_FILE))
    ModelStore(resolve_output_folder(spark, out_dir) / "models" / model.name).publish(
        model
    )
    curve = model.metadata["validation_curve"]
    common_fields = {
        "round_limit": candidate.learner.rounds,
        "n_valid_rows": model.validation["n_rows"],
    }
    best_round = curve[-1]["best_round_so_far"]
    records = [
        {**point, **common_fields, "is_best": point["boost_round"] == best_round}
        for point in curve
    ]
    return result_table(
        spark,
        records,
        [
            "boost_round",
            "round_limit",
            "n_valid_rows",
            "pr_auc",
            "best_round_so_far",
            "is_best",
        ],
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear baseline to convergence on the train split, without resampling, and return its coefficients."""
    dataset = load_dataset(spark, data_dir, ONLY_TRAINING_FILE)
    terms = []
    if dataset.counts[TRAIN].fraud and dataset.counts[TRAIN].legit:
        model = train(
            Candidate(
                "linear", LogisticRegressionLearner(max_iterations=2000, tolerance=1e-6)
            ),
            dataset,
        )
        classifier = model.classifier
        objective = _penalised_log_loss(model, dataset)
        weights = [
            (classifier.intercept, None),
            *zip(classifier.coefficients.toArray(), model.importances()),
        ]
        has_nonzero_weights = classifier.coefficients.numNonzeros() > 0
        terms = [
            {
                "slot": slot,
                "coefficient": value,
                "importance": importance if has_nonzero_weights else None,
                "objective": objective,
            }
            for slot, (value, importance) in enumerate(weights, -1)
        ]
    coefficients_df = create_small_dataframe(
        spark,
        terms,
        "slot int, coefficient double, importance double, objective double",
    )
    return coefficients_df.join(dataset.preprocessor.catalog(), "slot", "left").select(
        "slot",
        coalesce("feature", lit("intercept")).alias("feature"),
        "coefficient",
        "importance",
        "objective",
    )


def _train_save_and_score(
    candidate: Candidate, dataset: Dataset, out_dir: str | None
) -> tuple[FraudModel, DataFrame]:
    model = train(candidate, dataset)
    ModelStore(
        resolve_output_folder(dataset.encoded.sparkSession, out_dir)
        / "models"
        / model.name
    ).publish(model)
    return model, model.score(dataset.matrix(VALIDATION, TEST)).select(
        *ROW_IDENTITY, "probability"
    )


def _with_rows_seen(model: FraudModel, scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn(
        "train_rows_seen", lit(model.metadata["train_rows_seen"]).cast("bigint")
    )


def _penalised_log_loss(model: FraudModel, dataset: Dataset) -> float:
    """Compute the model's total training log loss plus L2 penalty, in a numerically stable form that avoids overflow."""
    wrong_class_margin = vector_to_array("rawPrediction")[1 - col(LABEL)]
    loss = greatest(wrong_class_margin, lit(0.0)) + log1p(
        exp(-F.abs(wrong_class_margin))
    )
    total_loss = (
        model.classifier.transform(dataset.matrix(TRAIN))
        .agg(F.sum(loss))
        .collect()[0][0]
    )
    return total_loss + float(np.sum(model.classifier.coefficients.toArray() ** 2)) / 2
