"""Tests for counts aggregated at fraud score thresholds, using synthetic scores."""

import numpy as np
import pytest

from cardsieve.names import LABEL
from cardsieve.operators import fraud_scores
from cardsieve.operators.fraud_scores import count_at_fraud_scores
from cardsieve.operators.ranking import Ranking

SCHEMA = f"{LABEL} int, scores array<double>"


def areas(ranking):
    return {
        row.position: (row.n_rows, row.n_fraud, row.pr_auc)
        for row in ranking.areas().collect()
    }


@pytest.mark.parametrize("band_rows", [200, fraud_scores.BAND_ROWS])
def test_aggregated_counts_preserve_exact_average_precision(
    spark, monkeypatch, band_rows
):
    monkeypatch.setattr(fraud_scores, "BAND_ROWS", band_rows)
    rng = np.random.default_rng(0)
    labels = (rng.random(2000) < 0.03).astype(int)
    base_scores = rng.normal(size=2000) + labels
    score_matrix = np.column_stack(
        [base_scores, base_scores.round(), -base_scores, np.ones(2000)]
    )
    df = spark.createDataFrame(zip(labels.tolist(), score_matrix.tolist()), SCHEMA)
    counts_df = count_at_fraud_scores(df, "scores")
    expected_curve = Ranking.of(
        df.selectExpr(LABEL, "posexplode(scores) as (position, score)"),
        ["position"],
        "score",
    )
    assert areas(Ranking(counts_df, ["position"])) == areas(expected_curve)
    assert counts_df.count() <= 4 * (labels.sum() + 10)


@pytest.mark.parametrize("labels", [[], [0, 0], [1]])
def test_average_precision_is_undefined_without_both_classes(spark, labels):
    counts_df = count_at_fraud_scores(
        spark.createDataFrame([(label, [0.5]) for label in labels], SCHEMA), "scores"
    )
    assert areas(Ranking(counts_df, ["position"])) == (
        {0: (len(labels), sum(labels), None)} if labels else {}
    )
