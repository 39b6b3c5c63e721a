"""Jobs that compute row and card-history features and analyse their relationship to fraud."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsieve.functions.features import add_row_features
from cardsieve.names import (
    BOTH_FILES,
    CARD,
    HISTORY_FEATURES,
    ROW_FEATURES,
    ROW_KEY,
    TIME,
    TRAIN_FILE,
)
from cardsieve.operators.card_events import HISTORY_INPUTS
from cardsieve.operators.card_state import CardStateTable
from cardsieve.operators.history import add_card_history
from cardsieve.operators.risk_factors import (
    compare_classes_by_category,
    rank_features_by_signal,
)
from cardsieve.operators.splits import (
    VALIDATION_SHARE,
    add_time_gaps,
    file_order,
    compute_cutoff_time,
)
from cardsieve.plans.inputs import load_clean_transactions
from cardsieve.sources.scratch import resolve_output_folder


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve row-level features, which need no history, for each clean transaction."""
    input_cols = [
        TIME,
        "amt",
        "dob",
        "city_pop",
        "lat",
        "long",
        "merch_lat",
        "merch_long",
    ]
    return add_row_features(
        load_clean_transactions(spark, data_dir, input_cols)
    ).select(*ROW_KEY, *ROW_FEATURES)


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card velocity features: recent transaction counts, time since the last one and prior category use."""
    velocity_cols = [
        "card_txn_1h",
        "card_txn_24h",
        "card_hours_since_last",
        "card_category_seen",
        "card_is_new",
    ]
    return _load_with_card_history(spark, data_dir).select(
        *ROW_KEY, CARD, *velocity_cols, "card_first_seen"
    )


def card_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each transaction's amount and location deviate from its card's previous 50 transactions."""
    deviation_cols = ["card_amt_ratio", "card_amt_dev", "card_dist_from_home_km"]
    return _load_with_card_history(spark, data_dir).select(
        *ROW_KEY, CARD, *deviation_cols
    )


def global_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's index in time order across all cards, and the hours since the previous one."""
    return add_time_gaps(
        load_clean_transactions(spark, data_dir, [TIME]), file_order()
    ).drop(TIME)


def category_history_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row and history features of fraudulent and legitimate transactions by category."""
    features_df = add_card_history(
        add_row_features(load_clean_transactions(spark, data_dir)), file_order()
    )
    return compare_classes_by_category(features_df)


def feature_signal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the twenty features by how far their ROC-AUC on the train split is from 0.5."""
    clean_df = load_clean_transactions(spark, data_dir)
    in_training_file = col("source") == TRAIN_FILE
    # Test-file rows before the cutoff count towards card history, although they are not in the train split.
    before_cutoff_df = clean_df.where(
        col(TIME)
        < compute_cutoff_time(clean_df.where(in_training_file), VALIDATION_SHARE)
    )
    train_df = add_card_history(before_cutoff_df, file_order()).where(in_training_file)
    return rank_features_by_signal(
        add_row_features(train_df), ROW_FEATURES + HISTORY_FEATURES
    )


def card_state_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files: Sequence[str] = BOTH_FILES
) -> DataFrame:
    """Upsert the files into the 'card_state' table in order, skipping those already merged.

    `files` names raw transaction tables in `data_dir`. Files are tracked by name, so new ones need unique names.
    """
    state = CardStateTable(resolve_output_folder(spark, out_dir) / "card_state")
    for name in files:
        if name not in state.merged_files():
            state.merge(
                name,
                load_clean_transactions(spark, data_dir, HISTORY_INPUTS, [name]),
                col("row_id"),
            )
    return state.cards()


def _load_with_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_card_history(
        load_clean_transactions(spark, data_dir, HISTORY_INPUTS), file_order()
    )
