"""Out-of-fold target encoding of training rows, to prevent target leakage.

Nothing is refitted per fold: a level's out-of-fold counts are its totals minus its in-fold counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    median,
    pmod,
    row_number,
    when,
)

from cardsieve.functions.numeric import quantize
from cardsieve.names import LABEL, TARGET_ENCODED
from cardsieve.operators.encoding import (
    SMOOTHING,
    LevelStats,
    count_levels,
    smoothed_rate,
)
from cardsieve.operators.ranking import Ranking
from cardsieve.operators.splits import DEFAULT_FOLDS
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import create_small_dataframe

# Smoothing strengths to evaluate, expressed as the prior's weight in rows.
SMOOTHING_CANDIDATES = (1, 5, 10, 20, 50, 100, 200, 500)


def ensure_fold_column(train_df: DataFrame, n_folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Add a `fold` column as row_id modulo `n_folds`, unless one already exists."""
    if "fold" in train_df.columns:
        return train_df
    return train_df.withColumn("fold", pmod("row_id", lit(n_folds)).cast("int"))


def encode_out_of_fold(
    train_df: DataFrame,
    level_stats: LevelStats,
    columns: Sequence[str] = TARGET_ENCODED,
    smoothing: float = SMOOTHING,
    overall_prior_if_absent: bool = False,
) -> DataFrame:
    """Add `fold` and out-of-fold `<column>_target` encodings to the rows that `level_stats` was fitted on.

    A level missing from the other folds gets the out-of-fold prior. With `overall_prior_if_absent` it gets
    the global prior instead, which matches frozen encoding but slightly leaks the row's own label.
    """
    df = ensure_fold_column(train_df).drop(*[f"{name}_target" for name in columns])
    fold_stats, n_folds = _compute_fold_stats(df, columns)
    rate = _out_of_fold_rate(smoothing)
    if overall_prior_if_absent:
        rate = when(col("other_rows") > 0, rate).otherwise(level_stats.prior)
    rates = materialize(
        fold_stats.select("column_name", "level", "fold", rate.alias("rate"))
    )
    for name in columns:
        df = level_stats.look_up(
            df, name, rates, {"rate": f"{name}_target"}, ["fold"], n_folds
        )
    return df


def measure_target_leakage(
    train_df: DataFrame, columns: Sequence[str] = TARGET_ENCODED
) -> DataFrame:
    """Compare the ROC-AUC of in-fold and out-of-fold target encoding on the training rows."""
    level_stats = LevelStats.fit(train_df, columns)
    mean_rate = quantize(
        sum(col(f"{name}_target") for name in columns) / len(columns), 12
    )
    in_fold_df = level_stats.encode(train_df, smoothing=0.0).select(
        LABEL, mean_rate.alias("score")
    )
    oof_df = encode_out_of_fold(train_df, level_stats, columns).select(
        LABEL, mean_rate.alias("score")
    )
    scores = in_fold_df.withColumn("method", lit("in_fold")).union(
        oof_df.withColumn("method", lit("out_of_fold"))
    )

    methods = [
        {"method": method, "n_rows": level_stats.n_rows}
        for method in ("in_fold", "out_of_fold")
    ]
    auc_df = (
        Ranking.of(scores, ["method"], "score")
        .areas()
        .select("method", "n_rows", "roc_auc")
    )
    return create_small_dataframe(
        train_df.sparkSession, methods, "method string, n_rows bigint"
    ).join(auc_df, ["method", "n_rows"], "left")


def compare_smoothings(
    train_df: DataFrame,
    columns: Sequence[str] = TARGET_ENCODED,
    candidates: Sequence[int] = SMOOTHING_CANDIDATES,
) -> DataFrame:
    """Return out-of-fold ROC-AUC per column and smoothing, with the best flagged and median counts per level.

    Rows with the same level and fold share a score, so everything after the first pass uses aggregated counts.
    """
    fold_stats, _ = _compute_fold_stats(ensure_fold_column(train_df), columns)
    counts = fold_stats.withColumn(
        "smoothing", explode(lit(list(candidates)))
    ).withColumns(
        {
            "score": quantize(_out_of_fold_rate(col("smoothing")), 12),
            "frauds": col("n_fraud"),
            "legit": col("n_rows") - col("n_fraud"),
        }
    )
    auc_df = Ranking(counts, ["column_name", "smoothing"]).areas()

    # The built-in median buffers one entry per distinct count, and n rows produce at most sqrt(2n) of those.
    level_totals = fold_stats.groupBy("column_name", "level").agg(
        F.sum("n_rows").alias("rows"), F.sum("n_fraud").alias("fraud")
    )
    medians_df = level_totals.groupBy("column_name").agg(
        median("rows").alias("median_rows_per_level"),
        median("fraud").alias("median_fraud_per_level"),
    )
    param_grid = [
        {"column_name": name, "smoothing": smoothing}
        for name in columns
        for smoothing in candidates
    ]
    rank_window = Window.partitionBy("column_name").orderBy(
        desc("roc_auc"), "smoothing"
    )
    return (
        create_small_dataframe(
            train_df.sparkSession, param_grid, "column_name string, smoothing int"
        )
        .join(auc_df, ["column_name", "smoothing"], "left")
        .select(
            "column_name", "smoothing", coalesce("roc_auc", lit(0.5)).alias("roc_auc")
        )
        .withColumn("chosen", row_number().over(rank_window) == 1)
        .join(medians_df, "column_name", "left")
    )


def _compute_fold_stats(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, int]:
    """Return in-fold counts and out-of-fold counts and prior per (level, fold), plus the number of folds."""
    counts = materialize(count_levels(df, columns, "fold"))
    fold_totals = (
        counts.where(col("column_name") == columns[0])
        .groupBy("fold")
        .sum("n_rows", "n_fraud")
        .collect()
    )
    total_rows = sum(fold[1] for fold in fold_totals)
    total_frauds = sum(fold[2] for fold in fold_totals)
    priors = [
        when(
            col("fold") == fold, (total_frauds - fold_frauds) / (total_rows - fold_rows)
        )
        for fold, fold_rows, fold_frauds in fold_totals
        if fold_rows < total_rows
    ]
    level_window = Window.partitionBy("column_name", "level")
    fold_stats = counts.withColumns(
        {
            "other_rows": F.sum("n_rows").over(level_window) - col("n_rows"),
            "other_frauds": F.sum("n_fraud").over(level_window) - col("n_fraud"),
            "prior": coalesce(*priors, lit(None).cast("double")),
        }
    )
    return fold_stats, len(fold_totals)


def _out_of_fold_rate(smoothing: Column | float) -> Column:
    return smoothed_rate(
        col("other_frauds"), col("other_rows"), col("prior"), smoothing
    )
