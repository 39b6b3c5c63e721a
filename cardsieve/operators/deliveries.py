"""Helpers for joining logged scores to deliveries from the live feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when

from cardsieve.functions.numeric import is_probability

SERVED_MODEL = "boosted"


def first_by_arrival(columns: Sequence[str], among: Column | None = None) -> Column:
    """Build an aggregate that selects `columns` from the earliest delivery, by arrived_at and then delivery_id."""
    sort_key = struct("arrived_at", "delivery_id")
    return min_by(
        struct(*columns), sort_key if among is None else when(among, sort_key)
    )


def deduplicate_deliveries(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per trans_num, with `columns` from its earliest delivery."""
    earliest_df = (
        feed.dropna(subset=["trans_num"])
        .groupBy("trans_num")
        .agg(first_by_arrival(columns).alias("first"))
    )
    return earliest_df.select("trans_num", "first.*")


def get_served_probabilities(
    score_log: DataFrame, model: str = SERVED_MODEL
) -> DataFrame:
    """Return the highest valid probability logged by `model` for each trans_num, regardless of split or label."""
    model_scores = score_log.where(
        (col("model") == model) & is_probability(col("probability"))
    )
    return model_scores.groupBy("trans_num").agg(
        F.max("probability").alias("probability")
    )
