"""Data profiling jobs: data quality, distributions and fraud risk factors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log1p

from cardsieve.functions.features import DAYS_PER_YEAR, age_in_days
from cardsieve.functions.numeric import is_finite
from cardsieve.names import LABEL, TIME, TRAIN_FILE
from cardsieve.operators import distributions, profiling, risk_factors
from cardsieve.operators.cleaning import parse_raw_columns
from cardsieve.plans.inputs import (
    ONLY_TRAINING_FILE,
    load_clean_transactions,
    apply_per_file,
)
from cardsieve.sources.tables import read_table


def file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, class balance and time range of each raw file."""
    return apply_per_file(spark, data_dir, profiling.summarize_file)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values per raw column, to distinguish categorical columns from identifiers."""
    return apply_per_file(spark, data_dir, profiling.profile_columns)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every raw column without shuffling the values."""
    return apply_per_file(spark, data_dir, profiling.estimate_distinct_values)


def invalid_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates and invalid amounts and coordinates in each raw file."""
    return apply_per_file(spark, data_dir, profiling.count_invalid_values)


def fraud_by_hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud count and rate by hour of day and by day of week, ranked by risk."""
    return risk_factors.rates_by_hour_and_weekday(
        parse_raw_columns(_load_labelled_rows(spark, data_dir))
    )


def night_versus_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraud rate from 22:00 to 04:00 with that of the rest of the day."""
    return risk_factors.compare_night_and_day(
        parse_raw_columns(_load_labelled_rows(spark, data_dir))
    )


def category_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchant categories by fraud rate and by fraud count. The two rankings may differ."""
    return risk_factors.rank_levels(_load_labelled_rows(spark, data_dir), "category")


def merchant_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the fraud rate varies across merchants."""
    spread_df = risk_factors.spread_of_rates(
        _load_labelled_rows(spark, data_dir), "merchant"
    )
    return spread_df.withColumnRenamed("n_levels", "n_merchants")


def cardholder_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and median age by gender and by class."""
    return risk_factors.describe_cardholders(
        parse_raw_columns(_load_labelled_rows(spark, data_dir))
    )


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label's correlation with age and with every numeric column that is not an identifier."""
    columns = {
        name: col(name)
        for name in ("amt", "lat", "long", "city_pop", "merch_lat", "merch_long")
    }
    columns["age"] = age_in_days(col(TIME), col("dob")) / DAYS_PER_YEAR
    return risk_factors.correlate_with_label(
        parse_raw_columns(_load_labelled_rows(spark, data_dir)), columns
    )


def amount_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, spread and exact quantiles of the amount per class, and how much larger fraud amounts are."""
    return distributions.describe_amounts(_load_amounts(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per class with a single-pass sketch."""
    return distributions.estimate_amount_percentiles(
        _load_amounts(spark, data_dir), [25, 50, 75, 90, 99]
    )


def amount_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics (quartiles and whiskers) of the amount per class."""
    return distributions.box_statistics(_load_amounts(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned training amounts outside the IQR fences, and how many of those are fraud."""
    return distributions.report_outliers(
        load_clean_transactions(spark, data_dir, ["amt", LABEL], ONLY_TRAINING_FILE)
    )


def amount_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 60
) -> DataFrame:
    """Compute a histogram of ln(1 + amount) per class."""
    return distributions.histogram(
        _load_amounts(spark, data_dir), log1p("amt"), bins
    ).drop("density")


def age_histogram(spark: SparkSession, data_dir: str, *, bins: int = 50) -> DataFrame:
    """Compute a density histogram of cardholder age per class."""
    age_days = age_in_days(col(TIME), col("dob"))
    return distributions.histogram(
        parse_raw_columns(_load_labelled_rows(spark, data_dir)),
        age_days,
        bins,
        per_unit=DAYS_PER_YEAR,
    )


def _load_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAIN_FILE).where(col(LABEL).isin(0, 1))


def _load_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _load_labelled_rows(spark, data_dir)
        .select(LABEL, "amt")
        .where(is_finite(col("amt")))
    )
