from collections import Counter

import pytest
from pyspark.sql.functions import bit_count, col, count, when

from cardsieve.operators.groups import SaltedGroups, broadcast_or_salted_join
from tests.checks import physical_plan


def test_hot_key_totals_are_joined_across_multiple_salts(spark):
    df = spark.range(3000).withColumn(
        "key", when(col("id") < 1000, -1).otherwise(col("id"))
    )
    groups = SaltedGroups(df, ["key"], ["id"])
    assert Counter(
        row[0] for row in groups.summarise().select(bit_count(groups.mask)).collect()
    ) == {64: 1, 1: 2000}
    assert Counter(
        row.size for row in groups.with_totals(size=count("*")).collect()
    ) == {1000: 1000, 1: 2000}


@pytest.mark.parametrize("limit", [2, 3])
def test_lookup_table_over_broadcast_limit_uses_salted_join(spark, monkeypatch, limit):
    monkeypatch.setattr("cardsieve.operators.groups.MAX_BROADCAST_ROWS", limit)
    df = spark.range(400).selectExpr("id", "id % 4 AS key")
    lookup_df = spark.range(3).selectExpr("id AS key", "-id AS v")
    joined_df = broadcast_or_salted_join(df, lookup_df, ["key"], ["id"])
    assert sorted(joined_df.select("id", "v").collect()) == [
        (n, -(n % 4)) for n in range(400) if n % 4 < 3
    ]
    assert ("_salt" in physical_plan(joined_df)) == (limit == 2)
