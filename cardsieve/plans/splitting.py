"""Jobs that split the cleaned data for validation and resample the training data."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.ml.preprocessor import PACKED_FEATURES
from cardsieve.ml.training import STRATEGIES, Smote, build_oversampled_matrix
from cardsieve.names import CARD, DEFAULT_SEED, LABEL, TIME, TRAIN
from cardsieve.operators import sampling, splits
from cardsieve.operators.neighbours import APPROXIMATE, EXACT, find_nearest_neighbours
from cardsieve.operators.resampling import ClassCounts, undersample
from cardsieve.operators.splits import DEFAULT_FOLDS, VALIDATION_SHARE
from cardsieve.plans.inputs import (
    ONLY_TRAINING_FILE,
    load_clean_transactions,
    load_dataset,
    load_train_split,
)
from cardsieve.sources.scratch import materialize, resolve_output_folder
from cardsieve.sources.tables import create_small_dataframe


def chronological_split(
    spark: SparkSession, data_dir: str, *, validation_share: float = VALIDATION_SHARE
) -> DataFrame:
    """Hold out the latest rows of the training file for validation and use the test file as the test split."""
    return splits.split_on_time(
        load_clean_transactions(spark, data_dir, [TIME, LABEL]), validation_share
    )


def approx_time_split(
    spark: SparkSession, data_dir: str, *, validation_share: float = VALIDATION_SHARE
) -> DataFrame:
    """Hold out the latest rows of the training file, using an approximate cutoff computed in a single pass."""
    return splits.split_on_approx_time(
        _load_training_file(spark, data_dir, TIME), validation_share
    )


def time_series_folds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folds: int = DEFAULT_FOLDS,
) -> DataFrame:
    """Assign expanding-window folds whose training rows all precede their validation rows. Writes 'folds.csv'."""
    folds_df = materialize(
        splits.add_time_folds(_load_training_file(spark, data_dir, TIME), folds)
    )
    resolve_output_folder(spark, out_dir).write_report(
        "folds", splits.describe_folds(folds_df, folds).orderBy("fold")
    )
    return folds_df.drop(TIME)


def fold_report(
    spark: SparkSession, data_dir: str, *, folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Report the training and validation row counts and start times of each time series fold."""
    return splits.describe_folds(
        splits.add_time_folds(_load_training_file(spark, data_dir, TIME), folds), folds
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    validation_share: float = VALIDATION_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the training file, preserving the fraud rate in both splits."""
    return sampling.split_stratified(
        _load_training_file(spark, data_dir, LABEL), validation_share, seed
    )


def random_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly assign the train split's rows to equal-sized folds for out-of-fold encoding."""
    return sampling.assign_random_folds(
        load_train_split(spark, data_dir), folds, seed
    ).select("row_id", "n_folds", "fold")


def split_identity_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards, merchants and other values in the validation and test splits that are unseen in training."""
    columns = [CARD, "merchant", "category", "state", "gender"]
    return splits.count_unseen_values(
        splits.split_on_time(
            load_clean_transactions(spark, data_dir, [TIME, *columns])
        ),
        columns,
    )


def resampling_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class weight and the training row counts under each class imbalance strategy."""
    original_counts = ClassCounts.of(load_train_split(spark, data_dir))
    counts_by_strategy = {
        strategy: resampler.planned(original_counts)
        for strategy, resampler in STRATEGIES.items()
    }
    rows = [
        {
            "strategy": strategy,
            "n_fraud": resampled_counts.fraud,
            "n_legit": resampled_counts.legit,
            "train_rows_seen": resampled_counts.rows,
            "fraud_share": resampled_counts.fraud_share,
            "class_weight": original_counts.class_weight,
        }
        for strategy, resampled_counts in counts_by_strategy.items()
    ]
    return create_small_dataframe(
        spark,
        rows,
        "strategy string, n_fraud bigint, n_legit bigint, train_rows_seen bigint, fraud_share double, "
        "class_weight double",
    )


def undersample_majority(
    spark: SparkSession, data_dir: str, *, ratio: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep all training fraud rows and randomly undersample legitimate rows to the fraud-to-legitimate `ratio`."""
    return undersample(load_train_split(spark, data_dir, [CARD]), ratio, seed).select(
        "row_id", CARD, TIME, LABEL
    )


def fraud_neighbours(
    spark: SparkSession, data_dir: str, *, reach_share: float = EXACT
) -> DataFrame:
    """Find the five nearest fraud neighbours of each training fraud row, using the full feature vector."""
    dataset = load_dataset(spark, data_dir, ONLY_TRAINING_FILE)
    fraud_df = dataset.rows(TRAIN).where(f"{LABEL} = 1")
    preprocessor = dataset.preprocessor
    return find_nearest_neighbours(
        fraud_df,
        preprocessor.dense_columns,
        preprocessor.slot_columns,
        reach_share=reach_share,
    )


def approx_fraud_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest fraud neighbours of each training fraud row, pruning the least promising cells."""
    return fraud_neighbours(spark, data_dir, reach_share=APPROXIMATE)


def smote_oversample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ratio: float = 0.2,
    seed: int = DEFAULT_SEED,
    reach_share: float = EXACT,
    blend_levels: bool = True,
) -> DataFrame:
    """Generate synthetic fraud rows with SMOTE. Writes them together with the real rows to 'training_matrix'."""
    dataset = load_dataset(spark, data_dir, ONLY_TRAINING_FILE)
    synthetic_df = materialize(
        Smote(ratio, reach_share, blend_levels).synthesize(dataset, seed)
    )
    matrix_df = build_oversampled_matrix(dataset, synthetic_df).drop(PACKED_FEATURES)
    resolve_output_folder(spark, out_dir).write_table("training_matrix", matrix_df)
    return synthetic_df.drop("one_hot")


def _load_training_file(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return load_clean_transactions(spark, data_dir, [column], ONLY_TRAINING_FILE).drop(
        "source"
    )
