"""The twelve model features that depend only on a single transaction.

Training data, scoring requests and streams all use `add_row_features`, which prevents training-serving skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    dayofmonth,
    hour,
    log1p,
    month,
    weekday,
    when,
)

from cardsieve.functions.geo import great_circle_km, is_valid_coordinate
from cardsieve.functions.numeric import is_whole
from cardsieve.names import TIME

DAYS_PER_YEAR = 365.25
SATURDAY = 5
# The hours of the day that count as night.
NIGHT_HOURS = (22, 23, 0, 1, 2, 3)


def is_night(timestamp: Column) -> Column:
    return hour(timestamp).isin(*NIGHT_HOURS)


def age_in_days(timestamp: Column, birth_date: Column) -> Column:
    """Return the days from `birth_date` to the date of `timestamp`; negative if `birth_date` is later."""
    return datediff(timestamp.cast("date"), birth_date)


def add_row_features(transactions_df: DataFrame) -> DataFrame:
    """Add row-level features to typed transactions. A feature is null if its inputs are missing or invalid."""
    timestamp = col(TIME)
    amount = col("amt")
    population = col("city_pop")
    distance = great_circle_km(
        col("lat"), col("long"), col("merch_lat"), col("merch_long")
    )
    return transactions_df.withColumns(
        {
            "amt_log": log1p(amount),
            "amt_is_round": is_whole(amount).cast("int"),
            "age": age_in_days(timestamp, col("dob")) / DAYS_PER_YEAR,
            "distance_km": when(
                is_valid_coordinate("lat", "long")
                & is_valid_coordinate("merch_lat", "merch_long"),
                distance,
            ),
            "city_pop_log": when(population >= 0, log1p(population)),
            "hour": hour(timestamp),
            "day": dayofmonth(timestamp),
            "month": month(timestamp),
            "dayofweek": weekday(timestamp),
            "is_weekend": (weekday(timestamp) >= SATURDAY).cast("int"),
            "is_night": is_night(timestamp).cast("int"),
        }
    )
