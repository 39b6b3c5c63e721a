"""Small test cases with hand-computed expected values, independent of both Spark and the reference SQL."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from cardsieve.functions.features import add_row_features
from cardsieve.functions.verdicts import reasons, decision_columns
from cardsieve.ml.preprocessor import Preprocessor
from cardsieve.names import TIME
from cardsieve.operators import out_of_fold
from cardsieve.operators.ranking import Ranking, build_classification_report
from cardsieve.plans.datasets import target_leak_check
from tests.samples import START_TIME, delivery, make_dataframe


def assert_rows(df, columns, expected):
    actual = sorted(df.select(*columns.split()).collect())
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def amounts(spark):
    rows = [
        (0, 1.0),
        (0, 2.0),
        (0, 3.0),
        (0, 4.0),
        (0, 7.0),
        (1, 1.0),
        (1, 4.0),
        (1, 6.0),
        (1, 8.0),
        (1, 15.0),
    ]
    return spark.createDataFrame(rows, "is_fraud int, amt double")


@pytest.fixture(scope="module")
def purchases(spark):
    """Purchases starting on Monday, 1 January 2024. Cardholder ages are 4, 8 and 12, using 365.25-day years."""
    rows = [
        (datetime(2024, 1, 1, 3, 59, 59), "a", "F", date(2020, 1, 1), 1),
        (datetime(2024, 1, 1, 4), "b", "F", date(2016, 1, 1), 0),
        (datetime(2024, 1, 1, 21, 59, 59), "b", "M", date(2012, 1, 1), 1),
        (datetime(2024, 1, 1, 22), "b", "M", None, 1),
        (datetime(2024, 1, 7, 4), "b", None, None, 0),
        (datetime(2024, 1, 7, 21), "c", None, None, 0),
    ]
    return spark.createDataFrame(
        rows,
        f"{TIME} timestamp_ntz, category string, gender string, dob date, is_fraud int",
    )


def test_pr_curve_recall_floors_and_lift(spark):
    scores = [
        (1, 0.9),
        (0, 0.8),
        (1, 0.8),
        (0, 0.5),
        (1, 0.4),
        (1, 0.2),
        (0, 0.1),
        (0, 0.1),
    ]
    ranking = Ranking.of(
        spark.createDataFrame(scores, "is_fraud int, probability double"), []
    )
    assert_rows(
        ranking.curve(),
        "threshold precision recall",
        [
            (0.1, 1 / 2, 1),
            (0.2, 2 / 3, 1),
            (0.4, 3 / 5, 0.75),
            (0.5, 1 / 2, 0.5),
            (0.8, 2 / 3, 0.5),
            (0.9, 1, 0.25),
        ],
    )
    thresholds_df = ranking.at_recall_floors([50, 51, 100])
    assert_rows(
        thresholds_df,
        "min_recall_percent threshold flagged",
        [(50, 0.8, 3), (51, 0.4, 5), (100, 0.2, 6)],
    )
    assert_rows(ranking.areas(), "pr_auc roc_auc lift", [(11 / 15, 11.5 / 16, 22 / 15)])


def test_classification_report(spark):
    report_df = build_classification_report(
        spark.createDataFrame([(3, 2, 1, 4)], "tp int, fp int, fn int, tn int"), []
    )
    assert_rows(
        report_df,
        "report_row precision recall f1 support accuracy",
        [
            ("fraud", 0.6, 0.75, 2 / 3, 4, 0.7),
            ("legit", 0.8, 2 / 3, 8 / 11, 6, 0.7),
            ("macro_avg", 0.7, 17 / 24, 23 / 33, 10, 0.7),
            ("weighted_avg", 0.72, 0.7, 116 / 165, 10, 0.7),
        ],
    )


def test_risk_band_lower_bounds_are_inclusive(spark):
    scores_df = spark.createDataFrame(
        [(0.199999,), (0.2,), (0.4999999,), (0.5,)], "p double"
    )
    decisions = (
        scores_df.select("p", *decision_columns(col("p"), lit(0.5)))
        .orderBy("p")
        .collect()
    )
    assert [row.risk_band for row in decisions] == ["low", "medium", "medium", "high"]
    assert (decisions[2].fraud_probability, decisions[2].flagged_for_review) == (
        0.5,
        False,
    )


def test_reason_codes_have_a_fixed_order(spark):
    suspicious = delivery(
        0,
        "a",
        START_TIME,
        amt=600.0,
        merch_lat=50.0,
        dob=date(2005, 1, 1),
        category="misc_net",
    )
    normal = delivery(1, "b", START_TIME.replace(hour=12), amt=499.5)
    features_df = add_row_features(
        make_dataframe(spark, "txn_feed", [suspicious, normal])
    ).orderBy("delivery_id")
    assert features_df.select(reasons(lit(0.2)), reasons(lit(0.19))).collect() == [
        (
            "night,high_amount,far_from_merchant,round_amount,under_25,risky_category",
            "nothing_unusual,night",
        ),
        ("no_single_factor", "nothing_unusual,no_single_factor"),
    ]


def test_matrix_density(spark):
    rows = [(float(i), "c", "F", "QA", merchant) for i, merchant in enumerate("aab")]
    df = spark.createDataFrame(
        rows,
        "amt double, category string, gender string, state string, merchant string",
    )
    preprocessor = Preprocessor.fit(df, "count", ["amt"])
    encoded_df = preprocessor.encode(df.replace("b", "unseen")).orderBy("amt")
    assert (
        preprocessor.width,
        [row[0] for row in encoded_df.select(preprocessor.count_non_zero()).collect()],
    ) == (6, [5, 4, 4])


def test_unique_levels_leak_target_only_with_in_fold_encoding(spark):
    rows = [(i, str(i), "ab"[i < 5], int(i < 5)) for i in range(20)]
    train_df = spark.createDataFrame(
        rows, "row_id bigint, merchant string, state string, is_fraud int"
    )
    assert_rows(
        out_of_fold.measure_target_leakage(train_df, ["merchant"]),
        "method roc_auc",
        [("in_fold", 1), ("out_of_fold", 0.5)],
    )
    trials_df = out_of_fold.compare_smoothings(train_df, ["state"], [1, 5])
    assert_rows(
        trials_df,
        "smoothing roc_auc chosen median_rows_per_level median_fraud_per_level",
        [
            (1, 1, True, 10, 2.5),
            (5, 1, False, 10, 2.5),
        ],
    )


def test_in_fold_encoding_inflates_auc_on_realistic_data(spark, data_dir):
    auc_by_method = dict(
        target_leak_check(spark, data_dir).select("method", "roc_auc").collect()
    )
    assert auc_by_method["in_fold"] > auc_by_method["out_of_fold"]
