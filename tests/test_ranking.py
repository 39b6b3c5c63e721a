import random

import pytest

from cardsieve.operators.ranking import Ranking
from cardsieve.sources.tables import create_small_dataframe
from tests.checks import average_precision, best_f1_threshold, roc_auc


def make_ranking(spark, scored):
    rows = [
        {"model": "m", "is_fraud": label, "probability": score}
        for label, score in scored
    ]
    return Ranking.of(
        create_small_dataframe(
            spark, rows, "model string, is_fraud int, probability double"
        ),
        ["model"],
    )


def test_metrics_match_reference_across_range_partitions(spark, tiny_segments):
    rng = random.Random(2)
    scored = [
        (label, round(rng.betavariate(1 + label, 2), 3))
        for label in [0] * 700 + [1] * 80
    ]
    row = make_ranking(spark, scored).at_best_f1().first()
    assert (row.pr_auc, row.roc_auc) == pytest.approx(
        (average_precision(scored), roc_auc(scored)), rel=1e-12
    )
    assert row.threshold == best_f1_threshold(scored)
    assert row.tp == sum(label for label, score in scored if score >= row.threshold)
    assert row.tp + row.fp + row.fn + row.tn == len(scored)


def test_best_f1_breaks_ties_by_lowest_threshold(spark):
    assert (
        make_ranking(spark, [(1, 0.9), (0, 0.8), (0, 0.7), (1, 0.6), (0, 0.1)])
        .at_best_f1()
        .first()
        .threshold
        == 0.6
    )


def test_precision_is_zero_without_positive_predictions(spark):
    row = make_ranking(spark, [(1, 0.4), (0, 0.1)]).at(0.9).first()
    assert (row.precision, row.recall, row.f1, row.fn, row.tn, row.pr_auc) == (
        0.0,
        0.0,
        0.0,
        1,
        1,
        1.0,
    )
