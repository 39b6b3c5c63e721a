import math
import random
import shutil
import statistics
from datetime import timedelta

import pytest
from pyspark.sql.functions import col
from cardsieve.operators.card_state import CardStateTable, summarize_cards, merge_state
from cardsieve.plans.features import card_state_upsert
from cardsieve.sources.folder import Folder
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import create_small_dataframe
from tests.checks import assert_matches_sql, assert_same_rows, records
from tests.samples import START_TIME

TIME = "trans_date_trans_time"
SCHEMA = f"id int, {TIME} timestamp_ntz, cc_num bigint, category string, amt double, merch_lat double, merch_long double"


def random_purchases(size, half_hours, seed=0):
    rng = random.Random(seed)
    return [
        {
            "id": row_id,
            TIME: START_TIME + timedelta(minutes=30 * rng.randrange(half_hours)),
            "cc_num": (card := rng.choice([1] * 6 + [2, 2, 3, 4 + row_id])),
            "category": f"c{int(rng.expovariate(0.2))}",
            "amt": 0.1 if card == 2 else round(rng.uniform(1, 200), 2),
            "merch_lat": rng.uniform(-80, 80),
            "merch_long": rng.uniform(-170, 170),
        }
        for row_id in range(size)
    ]


def place(row):
    return row[TIME], row["id"]


def great_circle_km(lat_a, long_a, lat_b, long_b):
    def to_unit_vector(lat, long):
        lat, long = math.radians(lat), math.radians(long)
        return (
            math.cos(lat) * math.cos(long),
            math.cos(lat) * math.sin(long),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            math.dist(to_unit_vector(lat_a, long_a), to_unit_vector(lat_b, long_b)) / 2
        )
    )


def brute_force_features(row, prior_rows):
    history = sorted(
        (other for other in prior_rows if other["cc_num"] == row["cc_num"]), key=place
    )
    ages_hours = [(row[TIME] - other[TIME]) / timedelta(hours=1) for other in history]
    profile_features = {
        "card_amt_ratio": 0.0,
        "card_amt_dev": 0.0,
        "card_dist_from_home_km": 0.0,
    }
    if len(history) >= 10:
        amounts, lats, longs = (
            [other[name] for other in history[-50:]]
            for name in ("amt", "merch_lat", "merch_long")
        )
        home = statistics.median(lats), statistics.median(longs)
        profile_features["card_amt_ratio"] = row["amt"] / statistics.median(amounts)
        profile_features["card_dist_from_home_km"] = great_circle_km(
            *home, row["merch_lat"], row["merch_long"]
        )
        if len(set(amounts)) > 1:
            profile_features["card_amt_dev"] = abs(
                row["amt"] - statistics.mean(amounts)
            ) / statistics.stdev(amounts)
    return {
        **row,
        **profile_features,
        "card_txn_1h": sum(age <= 1 for age in ages_hours),
        "card_txn_24h": sum(age <= 24 for age in ages_hours),
        "card_hours_since_last": min(ages_hours, default=0.0),
        "card_category_seen": int(
            any(other["category"] == row["category"] for other in history)
        ),
        "card_is_new": int(all(age > 24 for age in ages_hours)),
        "card_first_seen": int(not history),
    }


def expected_features(targets, rows):
    return [
        brute_force_features(
            row, [other for other in rows if place(other) < place(row)]
        )
        for row in targets
    ]


@pytest.fixture
def table(spark):
    return lambda rows: materialize(
        create_small_dataframe(spark, rows, SCHEMA).repartition(3)
    )


def test_incremental_upsert_does_not_reread_merged_files(spark, odd_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    landing_dir = tmp_path / "arrivals"
    card_state_upsert(spark, odd_dir, out_dir, files=["txn_train"])
    landing_dir.mkdir()
    shutil.copy(f"{odd_dir}/txn_test.parquet", landing_dir / "march.parquet")
    cards_df = card_state_upsert(
        spark, str(landing_dir), out_dir, files=["txn_train", "march"]
    )
    assert_matches_sql(cards_df, "card_state_upsert", odd_dir)


def test_merge_is_atomic_idempotent_and_matches_full_recompute(
    table, folder, monkeypatch
):
    rows = random_purchases(400, 300)
    first_df = table(rows[:250])
    second_df = table(rows[250:])
    state_table = CardStateTable(folder)
    state_table.merge("first", first_df, col("id"))
    before = records(state_table.cards())

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", interrupt)
        state_table.merge("second", second_df, col("id"))
    assert_same_rows(records(state_table.cards()), before)

    for _ in range(2):
        CardStateTable(folder).merge("second", second_df, col("id"))
    expected_df = summarize_cards(merge_state(None, table(rows), col("id")))
    assert state_table.merged_files() == ["first", "second"]
    assert_same_rows(records(state_table.cards()), records(expected_df))
