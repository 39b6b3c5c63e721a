"""Input steps shared by many jobs, from reading the raw tables to building a dataset."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardsieve.functions.features import add_row_features
from cardsieve.ml.dataset import Dataset
from cardsieve.ml.preprocessor import DEFAULT_SCHEME
from cardsieve.names import BOTH_FILES, DEFAULT_SEED, LABEL, TIME, TRAIN, TRAIN_FILE
from cardsieve.operators.cleaning import clean
from cardsieve.operators.history import add_card_history
from cardsieve.operators.sampling import sample_exact
from cardsieve.operators.splits import (
    VALIDATION_SHARE,
    file_order,
    filter_splits,
    split_at_file_boundary,
    split_on_time,
)
from cardsieve.session import map_concurrently
from cardsieve.sources.folder import Folder
from cardsieve.sources.schemas import RECORD_SCHEMA
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import read_table, union_all

MODEL_INPUTS = (*RECORD_SCHEMA.names, LABEL)
ONLY_TRAINING_FILE = (TRAIN_FILE,)
CLEAN = "clean"


def union_per_source(
    spark: SparkSession,
    build_df: Callable[[str], DataFrame],
    sources: Sequence[str] = BOTH_FILES,
) -> DataFrame:
    """Build a DataFrame for each source concurrently and union them, adding a `source` column."""
    dfs = map_concurrently(spark, build_df, sources)
    return union_all(
        df.select(lit(source).alias("source"), "*") for source, df in zip(sources, dfs)
    )


def apply_per_file(
    spark: SparkSession, data_dir: str, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator to each raw file separately and union the results."""
    return union_per_source(
        spark, lambda source: operator(read_table(spark, data_dir, source))
    )


def load_clean_transactions(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = MODEL_INPUTS,
    sources: Sequence[str] = BOTH_FILES,
    sample_share: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load `source`, `row_id` and the given `columns` of the cleaned transactions.

    To avoid repeating the cleaning step, pass the output folder of `clean_transactions` as `data_dir`. Raw
    tables take precedence if a folder has both, as they may be newer.
    """
    folder = Folder(spark, str(data_dir))

    def load_source(source: str) -> DataFrame:
        if (folder / CLEAN / source).exists() and not (
            folder / f"{source}.parquet"
        ).exists():
            clean_df = spark.read.parquet((folder / CLEAN / source).path)
            return sample_exact(clean_df, sample_share, seed).select("row_id", *columns)
        return clean(
            sample_exact(read_table(spark, data_dir, source), sample_share, seed),
            columns,
        )

    return union_per_source(spark, load_source, sources)


def load_train_split(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Load the timestamp, label and given `columns` of the cleaned train split."""
    clean_df = load_clean_transactions(
        spark, data_dir, [TIME, LABEL, *columns], ONLY_TRAINING_FILE
    )
    return filter_splits(split_on_time(clean_df), TRAIN)


def split_with_row_features(
    clean_df: DataFrame, validation_share: float = VALIDATION_SHARE
) -> DataFrame:
    return add_row_features(split_on_time(clean_df, validation_share))


def split_with_history_features(
    clean_df: DataFrame, validation_share: float = VALIDATION_SHARE
) -> DataFrame:
    """Assign splits and add history and row features. History spans both files, so test rows see the training period."""
    split_df = split_at_file_boundary(clean_df, validation_share)
    return add_row_features(materialize(add_card_history(split_df, file_order())))


def load_dataset(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[str] = BOTH_FILES,
    sample_share: float = 1.0,
    seed: int = DEFAULT_SEED,
    scheme: str = DEFAULT_SCHEME,
) -> Dataset:
    """Clean the transactions, split them chronologically, add row features and encode them."""
    clean_df = load_clean_transactions(
        spark, data_dir, MODEL_INPUTS, sources, sample_share, seed
    )
    return Dataset.build(split_with_row_features(clean_df), scheme)
