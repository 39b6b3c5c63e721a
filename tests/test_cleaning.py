import json
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cardsieve.functions.features import add_row_features
from cardsieve.names import BOTH_FILES
from cardsieve.operators import cleaning
from cardsieve.plans.features import category_history_risk
from cardsieve.plans.ingestion import clean_transactions
from tests.checks import assert_matches_sql, index_by_key, records
from tests.samples import to_arrow_table, make_dataframe, make_transaction, write_tables


def compute_row_features(spark, rows):
    return records(
        add_row_features(
            cleaning.parse_raw_columns(make_dataframe(spark, "txn_train", rows))
        )
    )


def test_rejected_rows_report_first_failed_rule(spark):
    raw_df = make_dataframe(
        spark,
        "txn_train",
        [
            make_transaction(5),
            make_transaction(1, trans_date_trans_time="2024-03-09T23:15:00"),
            make_transaction(2, job="Other"),
            make_transaction(3, trans_date_trans_time="soon"),
            make_transaction(4, trans_date_trans_time="soon"),
            make_transaction(6, amt=math.nan, lat=999.0),
            make_transaction(7, amt=None, lat=999.0),
            make_transaction(8, amt=-5.0, lat=999.0),
            make_transaction(9, lat=999.0, cc_num=None),
            make_transaction(10, is_fraud=2),
        ],
    )
    rejected_df = cleaning.get_rejected_rows(
        raw_df, cleaning.deduplicate_and_validate(raw_df)
    )
    assert set(index_by_key(cleaning.clean(raw_df), "row_id")) == {1, 2}
    assert dict(rejected_df.select("row_id", "failed_rule").collect()) == {
        3: "bad_dates",
        4: "bad_dates",
        5: "duplicates",
        6: "null_amount",
        7: "duplicates",
        8: "bad_amount",
        9: "bad_coordinates",
        10: "bad_card_or_label",
    }


def test_nulls_are_imputed_with_valid_row_median_or_provided_median(spark):
    raw_df = make_dataframe(
        spark,
        "txn_train",
        [
            make_transaction(1, city_pop=10),
            make_transaction(2, city_pop=15),
            make_transaction(3, city_pop=9999, amt=0.0),
            make_transaction(4, city_pop=None, merchant=None, dob=None),
        ],
    )
    imputed_row = index_by_key(cleaning.clean(raw_df), "row_id")[4]
    assert (imputed_row["city_pop"], imputed_row["merchant"], imputed_row["dob"]) == (
        12.5,
        "Unknown",
        None,
    )
    assert (
        index_by_key(cleaning.clean(raw_df, medians={"city_pop": 3.0}), "row_id")[4][
            "city_pop"
        ]
        == 3.0
    )


def test_error_lists_missing_columns(spark, tmp_path):
    write_tables(tmp_path)
    pq.write_table(
        to_arrow_table("txn_test", [make_transaction()]).drop_columns(["amt", "job"]),
        tmp_path / "txn_test.parquet",
    )
    with pytest.raises(ValueError, match="amt, job"):
        clean_transactions(spark, str(tmp_path))


def test_clean_quarantine_and_audit_outputs_reconcile_after_rerun(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        clean_transactions(spark, odd_dir, str(tmp_path))
    for source in BOTH_FILES:
        audit = json.loads((tmp_path / "audit" / f"{source}.json").read_text())
        valid, rejected = (
            pq.read_table(tmp_path / table / source).to_pydict()
            for table in ("clean", "quarantine")
        )
        raw_ids = pq.read_table(f"{odd_dir}/{source}.parquet")["row_id"].to_pylist()
        assert sorted(valid["row_id"] + rejected["row_id"]) == sorted(raw_ids)
        assert Counter(rejected["failed_rule"]) == {
            rule: audit[rule] for rule in cleaning.DROP_RULES
        }
        assert (audit["rows_in"], audit["rows_out"]) == (
            len(raw_ids),
            len(valid["row_id"]),
        )


def test_downstream_jobs_accept_clean_tables_as_input(spark, odd_dir, tmp_path):
    clean_transactions(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        category_history_risk(spark, str(tmp_path)), "category_history_risk", odd_dir
    )


def test_row_features_for_saturday_night_purchase(spark):
    (row,) = compute_row_features(spark, [make_transaction()])
    expected = {
        "amt_log": math.log(43.5),
        "amt_is_round": 0,
        "age": 12419 / 365.25,
        "distance_km": 6371 * math.pi / 180,
        "city_pop_log": math.log(1000),
        "hour": 23,
        "day": 9,
        "month": 3,
        "dayofweek": 5,
        "is_weekend": 1,
        "is_night": 1,
    }
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_is_night_boundaries(spark):
    expected_by_time = {
        "21:59:59": 0,
        "22:00:00": 1,
        "00:00:00": 1,
        "03:59:59": 1,
        "04:00:00": 0,
    }
    rows = compute_row_features(
        spark,
        [
            make_transaction(trans_date_trans_time=f"2024-03-10 {time}")
            for time in expected_by_time
        ],
    )
    assert [row["is_night"] for row in rows] == list(expected_by_time.values())


def test_distance_for_identical_antipodal_and_invalid_coordinates(spark):
    locations = [
        {"merch_lat": 40.0},
        {"merch_lat": -40.0, "merch_long": 80.0},
        {"merch_lat": None},
        {"merch_lat": 91.0},
    ]
    rows = compute_row_features(
        spark, [make_transaction(**location) for location in locations]
    )
    assert [row["distance_km"] for row in rows] == [
        0.0,
        pytest.approx(6371 * math.pi),
        None,
        None,
    ]
