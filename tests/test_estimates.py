"""Tests that approximate jobs stay within their documented error bounds."""

import random

import pytest

from cardsieve.names import TIME
from cardsieve.operators.ranking import estimate_auc, select_valid_scores
from cardsieve.plans import evaluation, profiles, splitting
from cardsieve.sources.tables import read_table, create_small_dataframe
from tests.checks import average_precision, index_by_key, records, roc_auc


def test_approx_distinct_counts(spark, data_dir):
    exact = index_by_key(
        profiles.column_profile(spark, data_dir), "source", "column_name"
    )
    file_summaries = index_by_key(profiles.file_summary(spark, data_dir), "source")
    estimates = index_by_key(
        profiles.approx_distinct_counts(spark, data_dir), "source", "column_name"
    )
    assert set(estimates) == set(exact)
    for key, row in estimates.items():
        assert (
            row["n_values"] == file_summaries[key[0]]["n_rows"] - exact[key]["n_null"]
        )
        assert row["approx_distinct"] == pytest.approx(
            exact[key]["n_distinct"], rel=0.05, abs=2
        )


def test_approx_amount_quantiles(spark, data_dir):
    amounts = (
        read_table(spark, data_dir, "txn_train")
        .select("is_fraud", "amt")
        .dropna()
        .collect()
    )
    estimates = index_by_key(
        profiles.approx_amount_quantiles(spark, data_dir), "is_fraud", "pct"
    )
    assert len(estimates) == 10
    for (label, percentile), row in estimates.items():
        class_amounts = [amount for is_fraud, amount in amounts if is_fraud == label]
        target_rank = len(class_amounts) * percentile / 100
        tolerance = len(class_amounts) / 1000 + 1
        assert row["n_rows"] == len(class_amounts)
        assert (
            sum(amount < row["approx_amt"] for amount in class_amounts)
            <= target_rank + tolerance
        )
        assert (
            sum(amount <= row["approx_amt"] for amount in class_amounts)
            >= target_rank - tolerance
        )


def test_approx_time_split(spark, data_dir):
    rows = records(splitting.approx_time_split(spark, data_dir))
    (cutoff,), timestamps, tolerance = (
        {row["cut_time"] for row in rows},
        [row[TIME] for row in rows],
        len(rows) / 1000 + 1,
    )
    assert cutoff in timestamps
    assert (
        sum(ts < cutoff for ts in timestamps) - tolerance
        <= 0.8 * len(rows)
        <= sum(ts <= cutoff for ts in timestamps) + tolerance
    )
    assert all((row["split"] == "train") == (row[TIME] < cutoff) for row in rows)


def test_approx_ranking_metrics_on_logged_scores(spark, data_dir):
    scores = select_valid_scores(read_table(spark, data_dir, "model_scores")).collect()
    estimates = index_by_key(
        evaluation.approx_ranking_metrics(spark, data_dir), "model", "split"
    )
    assert set(estimates) == {(score.model, score.split) for score in scores}
    for key, row in estimates.items():
        labelled_scores = [
            (score.is_fraud, score.probability)
            for score in scores
            if (score.model, score.split) == key
        ]
        assert row["n_rows"] == len(labelled_scores)
        assert row["approx_pr_auc"] == pytest.approx(
            average_precision(labelled_scores), abs=0.01
        )
        assert row["approx_roc_auc"] == pytest.approx(
            roc_auc(labelled_scores), abs=0.002
        )


def test_approx_ranking_metrics_on_tightly_clustered_scores(spark):
    rng = random.Random(3)
    base_scores = [
        (label, rng.betavariate(1 + 2 * label, 2)) for label in [0] * 900 + [1] * 100
    ]
    scores_by_model = {
        "near 0": [(0, 0.0)] + [(label, score * 1e-30) for label, score in base_scores],
        "near 1": [(1, 1.0)]
        + [(label, 1 - (1 - score) * 1e-9) for label, score in base_scores],
        "in one bin": [(label, 0.5 + score * 1e-9) for label, score in base_scores],
    }
    rows = [
        {"model": name, "is_fraud": y, "probability": p}
        for name, labelled_scores in scores_by_model.items()
        for y, p in labelled_scores
    ]
    df = create_small_dataframe(
        spark, rows, "model string, is_fraud int, probability double"
    )
    estimates = index_by_key(estimate_auc(df, ["model"]), "model")
    for name, labelled_scores in scores_by_model.items():
        assert estimates[name]["pr_auc"] == pytest.approx(
            average_precision(labelled_scores), abs=0.01
        )
        assert estimates[name]["roc_auc"] == pytest.approx(
            roc_auc(labelled_scores), abs=0.002
        )
