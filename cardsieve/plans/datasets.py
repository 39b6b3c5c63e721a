"""Jobs that encode clean transactions and assemble them into feature matrices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, lit, raise_error

from cardsieve.ml.dataset import ROW_IDENTITY, encode_splits
from cardsieve.ml.preprocessor import (
    DEFAULT_SCHEME,
    FEATURES,
    PACKED_FEATURES,
    SCHEMES,
    Preprocessor,
)
from cardsieve.names import (
    CATEGORICAL,
    DEFAULT_SEED,
    HISTORY_FEATURES,
    LABEL,
    ROW_FEATURES,
    ROW_KEY,
    TARGET_ENCODED,
    TEST,
    TIME,
    TRAIN,
    VALIDATION,
)
from cardsieve.operators import out_of_fold
from cardsieve.operators.encoding import SMOOTHING, LevelStats
from cardsieve.operators.splits import (
    VALIDATION_SHARE,
    describe_splits,
    filter_splits,
    split_on_time,
)
from cardsieve.plans.inputs import (
    ONLY_TRAINING_FILE,
    load_clean_transactions,
    split_with_row_features,
    split_with_history_features,
    load_train_split,
)
from cardsieve.session import run_concurrently
from cardsieve.sources.folder import Folder
from cardsieve.sources.scratch import materialize, resolve_output_folder
from cardsieve.sources.tables import union_all

_TARGET_COLUMNS = [f"{name}_target" for name in TARGET_ENCODED]


def build_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    validation_share: float = VALIDATION_SHARE,
    sample_share: float = 1.0,
    seed: int = DEFAULT_SEED,
    scheme: str = DEFAULT_SCHEME,
) -> DataFrame:
    """Build sparse feature matrices from the raw files, fitting scaling and encoding on the train split only.

    Writes 'matrices' (partitioned by split), 'preprocessor' and 'splits.csv'. Returns the matrix rows as
    plain columns.
    """
    features_df = split_with_row_features(
        load_clean_transactions(spark, data_dir, sample_share=sample_share, seed=seed),
        validation_share,
    )
    return _write_dataset(
        resolve_output_folder(spark, out_dir), features_df, scheme, ROW_FEATURES
    ).drop(FEATURES)


def build_history_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    validation_share: float = VALIDATION_SHARE,
    sample_share: float = 1.0,
    seed: int = DEFAULT_SEED,
    history_features: Sequence[str] = HISTORY_FEATURES,
) -> DataFrame:
    """Like `build_dataset`, but append the card-history features and return their standardised values."""
    features_df = split_with_history_features(
        load_clean_transactions(spark, data_dir, sample_share=sample_share, seed=seed),
        validation_share,
    )
    matrices_df = _write_dataset(
        resolve_output_folder(spark, out_dir),
        features_df,
        DEFAULT_SCHEME,
        [*ROW_FEATURES, *history_features],
    )
    return matrices_df.select(*ROW_IDENTITY, *history_features)


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, fraud rate, time range and matrix density of each split."""
    preprocessor, encoded_df = encode_splits(
        split_with_row_features(load_clean_transactions(spark, data_dir))
    )
    density = avg(preprocessor.count_non_zero()) / preprocessor.width
    return describe_splits(
        encoded_df,
        lit(preprocessor.width).alias("n_features"),
        density.alias("density"),
    )


def feature_catalog(
    spark: SparkSession, data_dir: str, *, schemes: Sequence[str] = tuple(SCHEMES)
) -> DataFrame:
    """List the feature columns of each encoding scheme, in the order used for both training and scoring."""
    features_df = split_with_row_features(
        load_clean_transactions(spark, data_dir, sources=ONLY_TRAINING_FILE)
    )
    preprocessor = Preprocessor.fit(filter_splits(features_df, TRAIN))
    return union_all(
        preprocessor.with_scheme(name).catalog().select(lit(name).alias("scheme"), "*")
        for name in schemes
    )


def frequency_encoding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the frequency encoding of each level, including levels unseen in training. Writes 'encoder'."""
    level_stats, holdout_df = _fit_levels(
        data_dir, resolve_output_folder(spark, out_dir), CATEGORICAL
    )
    return level_stats.frequency_table(holdout_df)


def target_encoding_frozen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Target-encode validation and test rows with smoothed fraud rates from the train split.

    Writes the fitted 'encoder', and its rates and prior as the plain table 'target_rates'.
    """
    out = resolve_output_folder(spark, out_dir)
    level_stats, holdout_df = _fit_levels(data_dir, out, TARGET_ENCODED)
    out.write_table("target_rates", level_stats.rate_table(smoothing))
    return level_stats.encode(holdout_df, smoothing).select(
        *ROW_KEY, "split", *_TARGET_COLUMNS
    )


def target_encoding_out_of_fold(
    spark: SparkSession,
    data_dir: str,
    *,
    smoothing: float = SMOOTHING,
    assignment: DataFrame | None = None,
) -> DataFrame:
    """Target-encode train rows with out-of-fold fraud rates. `assignment` optionally maps each row_id to a fold."""
    train_df = load_train_split(spark, data_dir, TARGET_ENCODED)
    if assignment is not None:
        fold = coalesce(
            "fold", raise_error("the assignment leaves a train row without a fold")
        )
        train_df = materialize(
            train_df.join(
                assignment.select("row_id", "fold"), "row_id", "left"
            ).withColumn("fold", fold)
        )
    encoded_df = out_of_fold.encode_out_of_fold(
        train_df, LevelStats.fit(train_df, TARGET_ENCODED), smoothing=smoothing
    )
    return encoded_df.select("row_id", "fold", *_TARGET_COLUMNS)


def target_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the target leakage of naive target encoding compared with out-of-fold encoding."""
    return out_of_fold.measure_target_leakage(
        load_train_split(spark, data_dir, TARGET_ENCODED)
    )


def choose_smoothing(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: Sequence[int] = out_of_fold.SMOOTHING_CANDIDATES,
) -> DataFrame:
    """Choose each column's target-encoding smoothing by out-of-fold ROC-AUC."""
    return out_of_fold.compare_smoothings(
        load_train_split(spark, data_dir, TARGET_ENCODED), candidates=candidates
    )


def _write_dataset(
    out: Folder, features_df: DataFrame, scheme: str, numeric_cols: Sequence[str]
) -> DataFrame:
    preprocessor, encoded_df = encode_splits(features_df, scheme, numeric_cols)
    matrices_df, *_ = run_concurrently(
        out.spark,
        lambda: out.write_table(
            "matrices",
            preprocessor.assemble(encoded_df).drop(TIME, PACKED_FEATURES),
            "split",
        ),
        lambda: preprocessor.save(out / "preprocessor"),
        lambda: out.write_report(
            "splits", describe_splits(features_df).orderBy("starts")
        ),
    )
    return matrices_df


def _fit_levels(
    data_dir: str, out: Folder, columns: Sequence[str]
) -> tuple[LevelStats, DataFrame]:
    """Fit and save level statistics on the train split, and return them with the validation and test rows."""
    split_df = split_on_time(
        load_clean_transactions(out.spark, data_dir, [TIME, LABEL, *columns])
    )
    encoder_folder = out / "encoder"
    LevelStats.fit(filter_splits(split_df, TRAIN), columns).save(encoder_folder)
    return LevelStats.load(encoder_folder), filter_splits(split_df, VALIDATION, TEST)
