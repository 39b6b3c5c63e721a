"""Tests for HistogramBooster on synthetic data, using MLlib's GBTClassifier as the reference."""

import gc
import os
import socket
from contextlib import suppress
from types import SimpleNamespace
from urllib.parse import urlparse
from weakref import ref

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, when

from cardsieve.ml import booster
from cardsieve.ml.booster import HistogramBooster
from cardsieve.ml.learners import VALIDATION_FLAG, GBTLearner, TrainingData
from cardsieve.ml.model import FraudModel
from cardsieve.ml.trees import GBTTrainer
from cardsieve.names import LABEL
from cardsieve.operators.resampling import ClassCounts
from cardsieve.sources.scratch import cached, working_space

# The large minimum leaf size avoids tied split gains, so the expected tree is unique.
BOOSTER_PARAMS = {
    "labelCol": LABEL,
    "weightCol": "weight",
    "maxIter": 4,
    "maxDepth": 4,
    "minInstancesPerNode": 40,
    "seed": 1,
}


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    features = np.column_stack(
        [rng.normal(size=(3000, 2)), rng.integers(6, size=(3000, 2)), np.ones(3000)]
    )
    odds = np.exp(
        2 * features[:, 0]
        - features[:, 1] ** 2
        + np.isin(features[:, 2], (1, 4))
        - features[:, 3] / 5
    )
    labels = (rng.random(3000) < odds / (1 + odds)).tolist()
    validation_flags = (rng.random(3000) < 0.2).tolist()
    data = [
        (Vectors.dense(row_features), int(label), 2.7 if label else 1.0, is_validation)
        for row_features, label, is_validation in zip(
            features, labels, validation_flags
        )
    ]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(data, 3),
        ["features", LABEL, "weight", VALIDATION_FLAG],
    )
    metadata = {
        "ml_attr": {"num_attrs": 5, "attrs": {"nominal": [{"idx": 2, "num_vals": 7}]}}
    }
    return df.withMetadata("features", metadata).localCheckpoint()


def scores(model, df):
    return [
        row.probability[1]
        for row in model.transform(df).select("probability").collect()
    ]


@pytest.mark.parametrize(
    "more",
    [
        {},
        {"minWeightFractionPerNode": 0.1},
        {"maxDepth": 0},
        {
            "validationIndicatorCol": VALIDATION_FLAG,
            "validationTol": 0.02,
            "maxIter": 20,
            "maxDepth": 2,
        },
    ],
    ids=["plain", "heavy leaves", "no splits", "stopped early"],
)
def test_model_matches_mllib_regardless_of_partitioning(rows, more):
    if "validationIndicatorCol" in more:
        rows = rows.withColumn(
            "weight", when(col(VALIDATION_FLAG), 1.0).otherwise(col("weight"))
        )
    expected = GBTClassifier(**BOOSTER_PARAMS | more).fit(rows)
    for train_df in (rows, rows.coalesce(1)):
        model = HistogramBooster(**BOOSTER_PARAMS | more).fit(train_df)
        assert model.treeWeights == expected.treeWeights
        assert scores(model, rows) == pytest.approx(scores(expected, rows), abs=1e-9)
        assert model.featureImportances.toArray() == pytest.approx(
            expected.featureImportances.toArray()
        )


def test_trees_are_independent_of_speculative_splits_and_task_count(
    spark, rows, monkeypatch
):
    estimator = HistogramBooster(
        **BOOSTER_PARAMS
        | {"maxDepth": 6, "minInstancesPerNode": 1, "featureSubsetStrategy": "0.8"}
    )
    expected = scores(estimator.fit(rows.coalesce(1)), rows)
    monkeypatch.setattr(
        GBTTrainer,
        "_guess",
        lambda self, tree, pending, slots: (dict(tree.choices), pending),
    )
    monkeypatch.setattr(booster, "_MAX_DIRECT_TASKS", 1)
    assert (
        scores(
            estimator.fit(rows.repartition(spark.sparkContext.defaultParallelism + 2)),
            rows,
        )
        == expected
    )


def test_subsampling_draws_a_new_sample_per_tree(spark, rows, folder):
    HistogramBooster(**BOOSTER_PARAMS, subsamplingRate=0.5).fit(rows.coalesce(1)).save(
        (folder / "model").path
    )
    roots_df = (
        spark.read.parquet((folder / "model" / "data").path)
        .select("nodeData.*")
        .where("id = 0")
    )
    sample_sizes = {root.rawCount for root in roots_df.collect()}
    assert len(sample_sizes) > 1 and all(1400 < size < 1600 for size in sample_sizes)


def test_boosting_runs_fewer_jobs_than_tree_levels_and_leaves_no_checkpoints(
    spark, rows
):
    sc = spark.sparkContext
    learner = GBTLearner(rounds=22, max_depth=4, learning_rate=0.002, stop_early=False)
    training_data = TrainingData(rows, ClassCounts.of(rows), 1.0)
    checkpoint_dir = urlparse(sc.getCheckpointDir()).path
    existing_checkpoints = set(os.listdir(checkpoint_dir))
    sc.setLocalProperty("spark.jobGroup.id", "boosting")
    try:
        assert learner.fit(training_data, rows).classifier.getNumTrees == learner.rounds
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0
        < len(sc.statusTracker().getJobIdsForGroup("boosting"))
        < learner.rounds * learner.max_depth
    )
    assert set(os.listdir(checkpoint_dir)) <= existing_checkpoints


def test_workers_freeze_imported_objects_to_skip_gc_scans(spark, rows, monkeypatch):
    calls = spark.sparkContext.accumulator(0)
    unfrozen_calls = spark.sparkContext.accumulator(0)
    original_tally = booster.tally

    def tally_spy(*args):
        calls.add(1)
        unfrozen_calls.add(int(len(gc.get_objects()) > gc.get_freeze_count()))
        return original_tally(*args)

    monkeypatch.setattr(booster, "tally", tally_spy)
    HistogramBooster(**BOOSTER_PARAMS | {"maxIter": 1}).fit(rows)
    assert calls.value > 0 and unfrozen_calls.value == 0


def test_tree_nodes_are_not_embedded_in_query_plan(spark, rows, monkeypatch):
    monkeypatch.setattr(
        type(spark),
        "createDataFrame",
        lambda *_: pytest.fail("the nodes were made a local table"),
    )
    assert (
        HistogramBooster(**BOOSTER_PARAMS).fit(rows.coalesce(1)).getNumTrees
        == BOOSTER_PARAMS["maxIter"]
    )


def test_cached_matrix_is_unpersisted_before_first_round(rows, monkeypatch):
    cache_states = []
    original_boost = GBTTrainer.boost
    with cached(rows.drop("weight")) as matrix_df:

        def boost_spy(trainer, blocks):
            cache_states.append(matrix_df.storageLevel.useMemory)
            return original_boost(trainer, blocks)

        monkeypatch.setattr(GBTTrainer, "boost", boost_spy)
        GBTLearner(rounds=2, max_depth=2).fit(
            TrainingData(matrix_df, ClassCounts.of(matrix_df), 1.0), rows
        )
    assert cache_states == [False]


def test_passes_within_a_round_reuse_one_rdd(spark, rows, monkeypatch):
    rdd_ids, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: rdd_ids.append(rdd.id()) or original_collect(rdd)
    )
    HistogramBooster(**BOOSTER_PARAMS).fit(rows)
    assert len(rdd_ids) > len(set(rdd_ids)) == BOOSTER_PARAMS["maxIter"]
    assert spark.sparkContext.getLocalProperty(booster._REQUEST_PROPERTY) is None


def test_workers_send_histograms_with_tcp_nodelay(spark, rows, monkeypatch):
    nodelay_sockets = spark.sparkContext.accumulator(0)
    nagle_sockets = spark.sparkContext.accumulator(0)
    original_tally = booster.tally

    def tally_spy(*args):
        for fd in map(int, os.listdir("/dev/fd")):
            with suppress(OSError), socket.fromfd(
                fd, socket.AF_INET, socket.SOCK_STREAM
            ) as sock:
                (
                    nodelay_sockets
                    if sock.getsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY)
                    else nagle_sockets
                ).add(1)
        return original_tally(*args)

    monkeypatch.setattr(booster, "tally", tally_spy)
    HistogramBooster(**BOOSTER_PARAMS | {"maxIter": 2}).fit(rows)
    assert nodelay_sockets.value > 0 and nagle_sockets.value == 0


def test_node_records_are_not_materialized_for_all_trees_at_once(rows, monkeypatch):
    class WeakrefableDict(dict):
        """A dict subclass that supports weak references, which a plain dict does not."""

    root_refs = []
    live_counts = []
    original_serialize = booster._saved

    def serialize_spy(tree, bin_edges, *subtree_args):
        nodes = original_serialize(tree, bin_edges, *subtree_args)
        if not subtree_args:
            nodes[0] = WeakrefableDict(nodes[0])
            root_refs.append(ref(nodes[0]))
            live_counts.append(sum(root_ref() is not None for root_ref in root_refs))
        return nodes

    monkeypatch.setattr(booster, "_saved", serialize_spy)
    HistogramBooster(**BOOSTER_PARAMS).fit(rows.coalesce(1))
    assert max(live_counts) <= 2 < len(live_counts)


def test_save_reserializes_model_only_if_modified(spark, rows, folder, monkeypatch):
    with working_space(spark):
        classifier = HistogramBooster(**BOOSTER_PARAMS).fit(rows.coalesce(1))
    serialized_paths = []
    original_save = PipelineModel.save
    monkeypatch.setattr(
        PipelineModel,
        "save",
        lambda pipeline, path: serialized_paths.append(path)
        or original_save(pipeline, path),
    )

    def save_and_reload(name):
        FraudModel(
            name, classifier, SimpleNamespace(save=lambda _: None), None, {}
        ).save(folder / name)
        return PipelineModel.load((folder / name / "classifier").path).stages[0]

    assert (
        scores(save_and_reload("fitted"), rows) == scores(classifier, rows)
        and not serialized_paths
    )
    with pytest.raises(FileExistsError):
        save_and_reload("fitted")
    classifier.setThresholds([0.9, 0.1])
    assert save_and_reload("changed").getThresholds() == [0.9, 0.1]
