"""Clean a file of raw transactions and audit the resulting changes."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when
from pyspark.sql.types import DoubleType

from cardsieve.functions.geo import is_valid_coordinate
from cardsieve.functions.numeric import (
    violates_rule,
    is_positive,
    nan_to_null,
    sum_or_zero,
)
from cardsieve.functions.parsing import parse_date, parse_time
from cardsieve.names import CARD, LABEL, TIME
from cardsieve.operators.quantiles import OrderStatistics
from cardsieve.sources.schemas import TRANSACTION_SCHEMA
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import require_columns

UNKNOWN = "Unknown"
# Columns whose missing values are imputed. Keys, labels and dates of birth are never imputed.
NUMERIC_FILL_COLUMNS = ("zip", "city_pop", "unix_time")
STRING_FILL_COLUMNS = (
    "merchant",
    "category",
    "first",
    "last",
    "gender",
    "street",
    "city",
    "state",
    "job",
)
# A dropped row is counted under the first of these rules that it fails.
DROP_RULES = (
    "bad_dates",
    "duplicates",
    "null_amount",
    "bad_amount",
    "bad_coordinates",
    "bad_card_or_label",
)


def replace_nan_with_null(raw_df: DataFrame) -> DataFrame:
    double_cols = [
        field.name for field in TRANSACTION_SCHEMA if field.dataType == DoubleType()
    ]
    return raw_df.withColumns({name: nan_to_null(col(name)) for name in double_cols})


def parse_raw_columns(df: DataFrame) -> DataFrame:
    """Parse the timestamp and date columns. Unparseable dates and NaN become null; no rows are dropped."""
    return replace_nan_with_null(df).withColumns(
        {TIME: parse_time(col(TIME)), "dob": parse_date(col("dob"))}
    )


def deduplicate_and_validate(raw_df: DataFrame) -> DataFrame:
    """Return one row per distinct transaction with its lowest row_id, `copies` and `failed_rule`.

    Deduplicating by aggregation combines duplicates before the shuffle, so heavily repeated rows do not cause skew.
    """
    require_columns(raw_df, ["row_id", *TRANSACTION_SCHEMA.names])
    deduped_df = (
        parse_raw_columns(raw_df)
        .groupBy(*TRANSACTION_SCHEMA.names)
        .agg(F.min("row_id").alias("row_id"), F.count("*").alias("copies"))
    )
    return deduped_df.select(
        "row_id",
        *TRANSACTION_SCHEMA.names,
        "copies",
        _first_failed_rule().alias("failed_rule"),
    )


def select_valid_rows(
    validated_df: DataFrame, columns: Sequence[str] = TRANSACTION_SCHEMA.names
) -> DataFrame:
    return validated_df.where(col("failed_rule").isNull()).select("row_id", *columns)


def fit_medians(valid_df: DataFrame) -> dict[str, float]:
    """Compute exact medians of the imputable numeric columns in `valid_df`, omitting all-null columns."""
    numeric_cols = {
        name: col(name).cast("bigint")
        for name in NUMERIC_FILL_COLUMNS
        if name in valid_df.columns
    }
    if not numeric_cols:
        return {}
    return {
        name: median
        for name, (median,) in OrderStatistics(valid_df, numeric_cols)
        .quantiles([0.5])
        .items()
    }


def impute_missing_values(
    valid_df: DataFrame, medians: Mapping[str, float]
) -> DataFrame:
    imputed = {
        name: coalesce(col(name).cast("double"), lit(medians.get(name)))
        for name in NUMERIC_FILL_COLUMNS
    }
    imputed |= {name: coalesce(name, lit(UNKNOWN)) for name in STRING_FILL_COLUMNS}
    return valid_df.withColumns(
        {name: imputed[name] for name in valid_df.columns if name in imputed}
    )


def clean(
    raw_df: DataFrame,
    columns: Sequence[str] = TRANSACTION_SCHEMA.names,
    medians: Mapping[str, float] | None = None,
) -> DataFrame:
    """Deduplicate, validate and impute transactions, materializing the valid rows so later scans are cheap.

    Deduplication and validation use all columns, but only row_id and `columns` are stored. Missing numeric values
    are imputed with `medians` if given, otherwise with the file's own medians.
    """
    valid_df = materialize(select_valid_rows(deduplicate_and_validate(raw_df), columns))
    return impute_missing_values(
        valid_df, fit_medians(valid_df) if medians is None else medians
    )


def get_rejected_rows(raw_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Return the raw rows dropped by cleaning, unchanged, each with the first rule it failed."""
    is_duplicate = col("copies").isNull()
    duplicate_rule = when(parse_time(col(TIME)).isNull(), "bad_dates").otherwise(
        "duplicates"
    )
    return (
        raw_df.join(
            validated_df.select("row_id", "failed_rule", "copies"), "row_id", "left"
        )
        .where(is_duplicate | col("failed_rule").isNotNull())
        .select(
            *raw_df.columns,
            coalesce("failed_rule", duplicate_rule).alias("failed_rule"),
        )
    )


def audit(validated_df: DataFrame) -> DataFrame:
    """Return a single row with counts of input rows, rows dropped per rule, output rows and imputed values."""
    rule = col("failed_rule")
    copies = col("copies")
    is_valid = rule.isNull()
    has_bad_date = rule.eqNullSafe("bad_dates")
    drop_counts = {name: count_if(rule == name) for name in DROP_RULES}
    drop_counts["bad_dates"] = sum_or_zero(when(has_bad_date, copies))
    drop_counts["duplicates"] = sum_or_zero(when(~has_bad_date, copies - 1))

    def count_nulls(name: str) -> Column:
        return count_if(is_valid & col(name).isNull())

    def count_imputable_nulls(name: str) -> Column:
        return when(
            count_nulls(name) < count_if(is_valid), count_nulls(name)
        ).otherwise(0)

    return validated_df.agg(
        sum_or_zero(copies).alias("rows_in"),
        *[count.alias(name) for name, count in drop_counts.items()],
        count_if(is_valid).alias("rows_out"),
        reduce(add, map(count_imputable_nulls, NUMERIC_FILL_COLUMNS)).alias(
            "numbers_filled"
        ),
        reduce(add, map(count_nulls, STRING_FILL_COLUMNS)).alias("texts_filled"),
    )


def _first_failed_rule() -> Column:
    return (
        when(col(TIME).isNull(), "bad_dates")
        .when(col("amt").isNull(), "null_amount")
        .when(violates_rule(is_positive(col("amt"))), "bad_amount")
        .when(
            violates_rule(
                is_valid_coordinate("lat", "long")
                & is_valid_coordinate("merch_lat", "merch_long")
            ),
            "bad_coordinates",
        )
        .when(
            violates_rule(col(CARD).isNotNull() & col(LABEL).isin(0, 1)),
            "bad_card_or_label",
        )
    )
