"""Read input tables from `<data_dir>/<name>.parquet`, which may be a single file or a folder of files."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.sources.schemas import TABLE_SCHEMAS, TRANSACTION_FILE_SCHEMA


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, defaulting to the raw transaction schema for unknown names."""
    path = f"{data_dir}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name, TRANSACTION_FILE_SCHEMA)
    # The Parquet reader would silently fill a missing column with nulls.
    require_columns(spark.read.parquet(path), schema.names)
    return spark.read.schema(schema).parquet(path)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ValueError listing all required columns that are missing from the DataFrame, if any."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"missing input columns: {', '.join(missing)}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side records, such as one row per fitted model. Extra keys are ignored."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )
