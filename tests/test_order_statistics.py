import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from cardsieve.operators import quantiles
from cardsieve.operators.ordering import (
    RangePartitioner,
    add_global_row_number,
    rank_keys,
    add_running_totals,
)
from cardsieve.operators.quantiles import OrderStatistics
from cardsieve.sources.tables import create_small_dataframe
from tests.checks import index_by_key, physical_plan

RNG = random.Random(1)
SERIES = {
    "spread": [RNG.lognormvariate(0, 3) for _ in range(500)],
    "one value dominates": [7.0] * 400 + [RNG.random() for _ in range(100)],
    "extreme outliers": [-1.7e308, 1.7e308, 5e-324, 0.0, -0.0]
    + [RNG.random() for _ in range(100)],
    "single": [3.5],
}


@pytest.mark.parametrize("name", SERIES)
def test_quantiles_are_exact(spark, monkeypatch, name):
    monkeypatch.setattr(quantiles, "BINS", 16)
    df = create_small_dataframe(
        spark, [{"x": value} for value in [*SERIES[name], None]], "x double"
    )
    probabilities = [0.1, 0.5, 0.9]
    actual = OrderStatistics(
        df, {"x": col("x"), "empty": lit(None).cast("double")}
    ).quantiles(probabilities)
    assert actual == {
        "x": pytest.approx(np.quantile(SERIES[name], probabilities), rel=1e-12)
    }


def test_order_statistics_are_exact_for_bigints_beyond_double_precision(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "BINS", 16)
    values = [-(2**63), *range(2**63 - 100, 2**63)]
    stats = OrderStatistics(
        create_small_dataframe(spark, [{"x": value} for value in values], "x bigint"),
        {"x": col("x")},
    )
    assert stats.at({"x": [0, 41, 100]}) == {
        "x": {rank: values[rank] for rank in (0, 41, 100)}
    }
    with pytest.raises(IndexError):
        stats.at({"x": [101]})


def test_range_partitioner_evenly_splits_only_skewed_key(spark):
    df = spark.range(90_000).select(
        when(col("id") < 30_000, -1).otherwise(col("id") % 500).alias("key"), "id"
    )
    partitioner = RangePartitioner.plan(df, ["key"], ["id"])
    max_partition_rows = (
        df.groupBy("key", partitioner.of("key", "id"))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert partitioner.leading_values() == [-1]
    assert max_partition_rows < 12_000


def test_running_totals_span_range_partitions(spark, tiny_segments):
    rows = [
        {"key": RNG.choice(["hot"] * 5 + [None, None, f"k{i}"]), "at": i, "n": i % 5}
        for i in range(400)
    ]
    df = create_small_dataframe(
        spark, rows, "key string, at int, n bigint"
    ).repartition(3)
    actual = index_by_key(add_running_totals(df, ["key"], [-col("at")], ["n"]), "at")
    for row in rows:
        group = [other for other in rows if other["key"] == row["key"]]
        assert actual[row["at"]]["running_n"] == sum(
            other["n"] for other in group if other["at"] >= row["at"]
        )
        assert actual[row["at"]]["total_n"] == sum(other["n"] for other in group)


def test_row_numbers_and_deltas_with_many_tied_timestamps(spark, tiny_segments):
    deltas = [0 if 50 < position < 250 else RNG.randrange(3) for position in range(400)]
    rows = [
        {"at": timestamp, "place": position}
        for position, timestamp in enumerate(accumulate(deltas))
    ]
    df = create_small_dataframe(spark, rows[::-1], "at bigint, place int").repartition(
        3
    )
    actual = index_by_key(
        add_global_row_number(df, [col("at"), col("place")], "number", "step"), "place"
    )
    assert [(actual[i]["number"], actual[i]["step"]) for i in range(400)] == list(
        enumerate([None, *deltas[1:]])
    )


def test_global_row_number_uses_single_balanced_shuffle(spark):
    numbered_df = add_global_row_number(spark.range(90_000), [-col("id")], "number")
    partition_stats = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("number"))
        .collect()
    )
    assert physical_plan(numbered_df).count("Exchange") == 1
    assert len(partition_stats) == 4 and all(
        n_rows < 30_000 for _, n_rows, _ in partition_stats
    )


def test_listed_keys_without_a_result_rank_last(spark):
    scores = {"c": 1.0, "b": 1.0, "d": 2.0}
    scores_df = create_small_dataframe(
        spark,
        [{"key": key, "x": x} for key, x in scores.items()],
        "key string, x double",
    )
    ranked_df = rank_keys(scores_df, "key", list("abcd"), col("x"), "rank")
    assert [tuple(row) for row in ranked_df.collect()] == [
        ("d", 2.0, 1),
        ("b", 1.0, 2),
        ("c", 1.0, 3),
        ("a", None, 4),
    ]


def test_lower_min_rows_allows_smaller_range_partitions(spark):
    df = spark.range(3000)
    assert RangePartitioner.plan(df, [], ["id"]).cuts == []
    assert len(RangePartitioner.plan(df, [], ["id"], min_rows=256).cuts) >= 8
