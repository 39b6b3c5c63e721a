"""Check trained models using holdout metrics and exact round trips, since they have no exact expected output."""

import json
import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import lit

from cardsieve.ml import early_stopping
from cardsieve.ml.early_stopping import (
    truncate_model,
    apply_early_stopping,
    quality_by_round,
)
from cardsieve.ml.learners import QUICK_BUDGET, GBTLearner, Budget
from cardsieve.ml.model import ModelStore
from cardsieve.ml.preprocessor import LEVELS_PER_CODE
from cardsieve.ml.training import Candidate, evaluate, train
from cardsieve.operators.encoding import LevelStats
from cardsieve.operators.out_of_fold import encode_out_of_fold
from cardsieve.operators.splits import describe_splits
from cardsieve.plans import datasets, live, models
from cardsieve.plans.inputs import (
    load_clean_transactions,
    split_with_row_features,
    load_dataset,
    load_train_split,
)
from cardsieve.session import SHUFFLE_PARTITIONS, overridden
from cardsieve.sources.folder import Folder
from tests.checks import (
    assert_far_better_than_chance,
    average_precision,
    index_by_key,
    records,
)

SMALL_BUDGET = Budget(rounds=3, depth=5, forest_trees=20, forest_depth=5)


@pytest.fixture(scope="module")
def dataset(spark, data_dir):
    return load_dataset(spark, data_dir)


@pytest.fixture(scope="module")
def later_rows(spark, data_dir):
    return split_with_row_features(load_clean_transactions(spark, data_dir)).where(
        "split <> 'train'"
    )


@pytest.fixture(scope="module")
def unstopped(dataset):
    return train(
        Candidate("unstopped", GBTLearner(rounds=4, max_depth=3, stop_early=False)),
        dataset,
    )


def label_score_pairs(rows, score_col="probability", **filters):
    return [
        (row["is_fraud"], row[score_col])
        for row in rows
        if filters.items() <= row.items()
    ]


def test_per_round_pr_auc_matches_truncated_model(
    spark, dataset, unstopped, monkeypatch
):
    monkeypatch.setattr(early_stopping, "BLOCK_ROUNDS", 3)
    validation_df = dataset.matrix("validation")
    for n_trees, pr_auc in enumerate(
        quality_by_round(unstopped.classifier, validation_df), 1
    ):
        truncated = replace(
            unstopped, classifier=truncate_model(spark, unstopped.classifier, n_trees)
        )
        assert truncated.classifier.getNumTrees == n_trees
        assert pr_auc == pytest.approx(
            average_precision(
                label_score_pairs(records(truncated.score(validation_df)))
            )
        )


def test_patience_counts_from_earliest_best_round():
    curve = apply_early_stopping([0.1, 0.3, 0.2, 0.4, 0.4, 0.3, 0.9], patience=2)
    assert [point.best_round_so_far for point in curve] == [1, 2, 2, 4, 4, 4]
    assert [
        point.best_round_so_far
        for point in apply_early_stopping([None, None], patience=5)
    ] == [1, 1]


def test_early_stopping_keeps_best_round(dataset):
    model = train(Candidate("stopped", GBTLearner(max_depth=2, patience=1)), dataset)
    curve = [point["pr_auc"] for point in model.metadata["validation_curve"]]
    assert model.classifier.getNumTrees == len(curve) - 1
    assert model.validation["pr_auc"] == pytest.approx(max(curve))


def test_refits_with_more_rounds_when_first_fit_does_not_stop_early(
    dataset, monkeypatch
):
    max_iters, fit = [], GBTClassifier.fit
    pr_aucs = [0.1, 0.2, 0.3, 0.4, 0.5, 0.4, 0.9]
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda self, df: max_iters.append(self.getMaxIter()) or fit(self, df),
    )
    monkeypatch.setattr(
        "cardsieve.ml.learners.quality_by_round",
        lambda model, _: pr_aucs[: model.getNumTrees],
    )
    model = train(Candidate("late", GBTLearner(max_depth=1, patience=1)), dataset)
    assert (
        max_iters,
        model.classifier.getNumTrees,
        len(model.metadata["validation_curve"]),
    ) == ([3, 12], 5, 6)


@pytest.mark.parametrize(
    "depth", [1, 2], ids=["the loss turns", "the loss falls slowly"]
)
def test_default_boosting_continues_while_validation_loss_decreases(dataset, depth):
    learner = GBTLearner(rounds=14, learning_rate=0.3, max_depth=depth)
    full_model = train(
        Candidate("whole", replace(learner, stop_early=False)), dataset
    ).classifier
    losses = full_model.evaluateEachIteration(
        dataset.matrix("validation").withColumn("weight", lit(1.0))
    )
    expected_trees = next(
        (i for i in range(1, len(losses)) if losses[i] > losses[i - 1]), len(losses)
    )
    assert (
        train(Candidate("stopped", learner), dataset).classifier.getNumTrees
        == expected_trees
    )


def test_pr_auc_meets_minimum_on_larger_dataset(spark):
    large_dataset = load_dataset(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )
    model = train(
        Candidate("boosted", GBTLearner().within(QUICK_BUDGET)), large_dataset
    )
    for metrics in (model.validation, evaluate(model, large_dataset, "test")):
        assert metrics["n_fraud"] >= 200 and metrics["pr_auc"] >= 0.5


def test_model_is_independent_of_shuffle_partition_count(spark, data_dir, monkeypatch):
    monkeypatch.setattr(GBTLearner, "min_task_rows", 1000)

    def train_and_score(n_partitions):
        with overridden(spark, {SHUFFLE_PARTITIONS: n_partitions}):
            run_dataset = load_dataset(spark, data_dir)
            model = train(
                Candidate("sampled", GBTLearner(rounds=3, max_depth=4, row_share=0.7)),
                run_dataset,
            )
            return dict(
                model.score(run_dataset.matrix("validation"))
                .select("row_id", "probability")
                .collect()
            )

    assert train_and_score("4") == pytest.approx(train_and_score("8"), abs=1e-12)


def test_packed_features_unpack_to_original_values(dataset):
    preprocessor = dataset.preprocessor
    n_dense, offsets = len(preprocessor.dense_columns), []
    start = n_dense
    for summary in preprocessor.levels.columns.values():
        offsets += range(start, start + summary.n_levels, LEVELS_PER_CODE)
        start += summary.n_levels
    for row in dataset.matrix("test").collect():
        packed, unpacked = row.packed_features.toArray(), np.zeros(preprocessor.width)
        unpacked[:n_dense] = packed[:n_dense]
        unpacked[
            [
                offset + int(code) - 1
                for offset, code in zip(offsets, packed[n_dense:], strict=True)
                if code
            ]
        ] = 1
        assert (unpacked == row.features.toArray()).all()


def test_train_from_config_applies_selected_smoothing(
    spark, data_dir, dataset, later_rows, folder
):
    rows = index_by_key(
        models.train_from_config(spark, data_dir, folder.path, budget=SMALL_BUDGET),
        "source",
        "row_id",
    )
    chosen_df = (
        datasets.choose_smoothing(spark, data_dir)
        .where("chosen")
        .select("column_name", "smoothing")
    )
    model = ModelStore(folder / "models" / "boosted").load()
    assert (
        model.preprocessor.smoothing
        == dict(chosen_df.collect())
        == model.metadata["smoothing"]
    )
    assert {row["n_features"] for row in rows.values()} == {
        dataset.preprocessor.width + 3
    }
    assert all(
        (row["probability"] is None) == (row["split"] == "train")
        for row in rows.values()
    )
    assert_far_better_than_chance(label_score_pairs(rows.values(), split="test"))

    train_df = load_train_split(spark, data_dir, ["category"])
    smoothing = model.preprocessor.smoothing["category"]
    levels = LevelStats.fit(train_df, ["category"])
    encoded_dfs = encode_out_of_fold(
        train_df, levels, ["category"], smoothing
    ), levels.encode(later_rows, smoothing)
    expected = {
        (row.source, row.row_id): row.category_target
        for df in encoded_dfs
        for row in df.collect()
    }
    assert {key: row["category_target"] for key, row in rows.items()} == pytest.approx(
        expected
    )


def test_config_selects_learner_and_columns_and_rejects_unknown_values(
    spark, odd_dir, tmp_path
):
    def run(**config):
        (tmp_path / "config.json").write_text(json.dumps(config))
        return models.train_from_config(
            spark, odd_dir, config_path=str(tmp_path / "config.json")
        )

    settings = {"trees": 3, "max_depth": 2, "feature_share": 0.5}
    row = run(
        learner="forest",
        settings=settings,
        scheme="target_only",
        target_columns=["job"],
        smoothing=7,
    ).first()
    assert (row.n_features, row.job_smoothing) == (13, 7)
    for invalid_config in (
        {"scheme": "other"},
        {"target_columns": ["absent"]},
        {"learner": "other"},
    ):
        with pytest.raises(ValueError):
            run(**invalid_config)


def test_early_stopping_slice_comes_from_end_of_train_split(dataset):
    sliced = dataset.with_stopping_slice(0.25)
    assert sliced.counts["validation"] == dataset.counts["validation"]
    assert (
        sliced.stopping_matrix().count()
        == dataset.counts["train"].rows - sliced.counts["train"].rows
    )
    assert sliced.counts["stopping"].rows == pytest.approx(
        dataset.counts["train"].rows / 4, abs=3
    )
    periods = index_by_key(describe_splits(sliced.encoded), "split")
    assert periods["train"]["ends"] < periods["stopping"]["starts"]


def test_logistic_objective_matches_newton_method_minimum(spark, data_dir, dataset):
    rows = dataset.matrix("train").collect()
    x = np.array([[1.0, *row.features.toArray()] for row in rows])
    y = np.array([row.is_fraud for row in rows])
    l2_mask = np.arange(x.shape[1]) > 0
    optimum = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-x @ optimum))
        optimum -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x + np.diag(l2_mask),
            x.T @ (p - y) + l2_mask * optimum,
        )

    def objective(weights):
        return (
            np.logaddexp(0, (1 - 2 * y) * (x @ weights)).sum()
            + (weights[1:] ** 2).sum() / 2
        )

    terms = sorted(models.logistic_coefficients(spark, data_dir).collect())
    assert terms[0].objective == pytest.approx(
        objective(np.array([term.coefficient for term in terms]))
    )
    assert terms[0].objective == pytest.approx(objective(optimum), rel=1e-3)
    assert (terms[0].feature, terms[0].importance) == ("intercept", None)
    assert sum(term.importance for term in terms[1:]) == pytest.approx(1)


def test_voting_model_combines_member_predictions(spark, data_dir):
    rows = records(models.voting_model(spark, data_dir, budget=SMALL_BUDGET))
    assert_far_better_than_chance(label_score_pairs(rows, "soft_vote"))
    assert_far_better_than_chance(label_score_pairs(rows, "weighted_vote"))
    for row in rows:
        member_scores = row["p_boosted"], row["p_leafwise"], row["p_forest"]
        assert row["soft_vote"] == pytest.approx(np.mean(member_scores))
        assert min(member_scores) <= row["weighted_vote"] <= max(member_scores)
        assert row["hard_vote"] == (row["votes"] >= 2)


def test_interrupted_publish_preserves_previous_model(unstopped, folder, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    store = ModelStore(folder)
    store.publish(unstopped)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_json", interrupt)
        store.publish(replace(unstopped, name="newer"))
    assert store.load().name == "unstopped"


def test_restarted_scoring_stream_reuses_model(spark, odd_dir, folder):
    first, second = (
        live.stream_score_requests(
            spark, odd_dir, folder.path, budget=SMALL_BUDGET
        ).count()
        for _ in range(2)
    )
    assert first == second > 0
    assert len((folder / "served_model").entries()) == 1
