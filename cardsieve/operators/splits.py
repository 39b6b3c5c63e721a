"""Time-based splits of clean transactions, so that models are evaluated on rows later than their training data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    zeroifnull,
)

from cardsieve.functions.clock import MICROS_PER_HOUR, from_micros, to_micros
from cardsieve.names import LABEL, TEST, TIME, TRAIN, TRAIN_FILE, VALIDATION
from cardsieve.operators.distributions import SKETCH_ACCURACY
from cardsieve.operators.ordering import add_global_row_number
from cardsieve.operators.quantiles import OrderStatistics, to_exact_fraction

VALIDATION_SHARE = 0.2
DEFAULT_FOLDS = 5


def file_order() -> Column:
    """Return the tie-breaker for equal timestamps: the training file first, then by row_id."""
    return struct(
        (col("source") != TRAIN_FILE).cast("int").alias("file"),
        col("row_id").alias("row"),
    )


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    return df.where(col("split").isin(*splits))


def compute_cutoff_time(df: DataFrame, share: float) -> Column:
    """Return the first timestamp at or after the exact (1 - `share`) quantile, or null for empty input."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share of the period must lie in [0, 1], not {share}")
    time_stats = OrderStatistics(df, {TIME: to_micros(col(TIME))})
    rank = math.ceil((1 - to_exact_fraction(share)) * (time_stats.size(TIME) - 1))
    return _timestamp_literal(
        time_stats.at({TIME: [rank]})[TIME][rank] if time_stats.size(TIME) else None
    )


def split_on_time(
    df: DataFrame,
    validation_share: float = VALIDATION_SHARE,
    in_fit_period: Column | None = None,
) -> DataFrame:
    """Add `split`: the latest `validation_share` of the fitting period is validation, and the rest is train.

    Rows outside the fitting period, which defaults to the training file, are test. The cutoff never separates
    rows with equal timestamps.
    """
    if in_fit_period is None:
        in_fit_period = col("source") == TRAIN_FILE
    cutoff = compute_cutoff_time(df.where(in_fit_period), validation_share)
    return df.withColumn(
        "split", when(in_fit_period, _split_for_cutoff(cutoff)).otherwise(TEST)
    )


def split_at_file_boundary(
    df: DataFrame, validation_share: float = VALIDATION_SHARE
) -> DataFrame:
    """Like `split_on_time`, but test is all rows, from either file, after the training file's last timestamp."""
    boundary = collect_time_literal(df.where(col("source") == TRAIN_FILE), F.max(TIME))
    return split_on_time(df, validation_share, col(TIME) <= boundary)


def split_on_approx_time(
    df: DataFrame,
    validation_share: float = VALIDATION_SHARE,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Add `cut_time` and `split` from a one-pass quantile with rank error at most row count / `accuracy`."""
    cutoff = collect_time_literal(
        df, percentile_approx(TIME, 1 - validation_share, accuracy)
    )
    return df.withColumns({"cut_time": cutoff, "split": _split_for_cutoff(cutoff)})


def add_time_gaps(df: DataFrame, tie_breaker: Column) -> DataFrame:
    """Add each row's index in global time order and the hours since the previous row."""
    numbered_df = add_global_row_number(
        df, [to_micros(col(TIME)), tie_breaker], "time_index", step_name="gap"
    )
    return numbered_df.withColumn(
        "hours_since_previous", zeroifnull("gap") / MICROS_PER_HOUR
    ).drop("gap")


def add_time_folds(df: DataFrame, folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Add `time_index` and `valid_fold`, the expanding-window fold that validates on the row (0 for none).

    Blocks are equal in size and the remainder goes to block 0. Fold f trains on the blocks before f.
    """
    n_rows = df.count()
    block_size = n_rows // (folds + 1)
    offset = col("time_index") - (n_rows - folds * block_size)
    fold = when(offset >= 0, floor(offset / max(block_size, 1)) + 1).otherwise(0)
    return add_global_row_number(
        df, [col(TIME), col("row_id")], "time_index"
    ).withColumn("valid_fold", fold.cast("int"))


def select_fold_rows(folds_df: DataFrame, fold: int) -> DataFrame:
    """Return the train and validation rows of one fold, labelled with `split`."""
    split = when(col("valid_fold") == fold, VALIDATION).otherwise(TRAIN)
    return folds_df.where(col("valid_fold") <= fold).withColumn("split", split)


def describe_folds(folds_df: DataFrame, folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Return the row counts and start times of each fold's train and validation sets."""
    blocks_df = folds_df.groupBy("valid_fold").agg(
        count("*").alias("n_rows"), F.min(TIME).alias("starts")
    )
    fold_id = explode(sequence(greatest("valid_fold", lit(1)), lit(folds)))
    is_train = col("valid_fold") < col("fold")
    return (
        blocks_df.withColumn("fold", fold_id)
        .groupBy("fold")
        .agg(
            F.sum(when(is_train, col("n_rows"))).alias("n_train_rows"),
            F.min(when(is_train, col("starts"))).alias("train_starts"),
            F.sum(when(is_train, 0).otherwise(col("n_rows"))).alias("n_valid_rows"),
            F.min(when(~is_train, col("starts"))).alias("valid_starts"),
        )
    )


def describe_splits(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the row count, fraud rate and time range of each split, plus any extra aggregates."""
    return df.groupBy("split").agg(
        count("*").alias("n_rows"),
        F.sum(LABEL).alias("n_fraud"),
        avg(LABEL).alias("fraud_rate"),
        F.min(TIME).alias("starts"),
        F.max(TIME).alias("ends"),
        *extra_aggs,
    )


def count_unseen_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the validation and test values absent from train, and their rows, per split and column."""
    unpivoted_df = df.unpivot(
        "split",
        [col(name).cast("string").alias(name) for name in columns],
        "column_name",
        "level",
    )
    level_counts_df = unpivoted_df.groupBy("column_name", "level").agg(
        bool_and(col("split") != TRAIN).alias("unseen"),
        *[count_if(col("split") == split).alias(split) for split in (VALIDATION, TEST)],
    )
    split_levels_df = level_counts_df.unpivot(
        ["column_name", "unseen"], [VALIDATION, TEST], "split", "uses"
    ).where("uses > 0")
    n_unseen_rows = F.sum(when(col("unseen"), col("uses")).otherwise(0))
    return split_levels_df.groupBy("split", "column_name").agg(
        count("*").alias("n_levels"),
        count_if("unseen").alias("n_unseen_levels"),
        F.sum("uses").alias("n_rows"),
        n_unseen_rows.alias("n_unseen_rows"),
        (1 - n_unseen_rows / F.sum("uses")).alias("seen_share"),
    )


def _split_for_cutoff(cutoff: Column) -> Column:
    return when(col(TIME) < cutoff, TRAIN).otherwise(VALIDATION)


def _timestamp_literal(micros: int | None) -> Column:
    return from_micros(lit(micros).cast("bigint"))


def collect_time_literal(df: DataFrame, aggregate: Column) -> Column:
    """Collect a timestamp aggregate once and return it as a literal, so that retries use the same value."""
    return _timestamp_literal(df.agg(to_micros(aggregate)).collect()[0][0])
