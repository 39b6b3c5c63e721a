"""Compare batched tree scoring with native MLlib scoring on synthetic data."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.linalg import Vectors

from cardsieve.ml.model import FraudModel
from cardsieve.session import overridden


@pytest.fixture(scope="module")
def rows(spark):
    """Return alternating dense and sparse vectors. Rows not marked `fitted` hit exact split thresholds or an unseen category."""
    rng = np.random.default_rng(0)
    features = np.column_stack(
        [rng.normal(size=400), 2 * rng.integers(4, size=400), rng.integers(5, size=400)]
    )
    labels = (
        features[:, 0]
        + features[:, 1] / 3
        + 2 * np.isin(features[:, 2], (1, 3))
        + rng.normal(size=400)
        > 2
    )
    features[300:, 1:] += 1
    sparse_vectors = [
        Vectors.sparse(3, row.nonzero()[0], row[row != 0]) for row in features
    ]
    records = [
        (sparse_vectors[i] if i % 2 else Vectors.dense(row), int(labels[i]), i < 300)
        for i, row in enumerate(features)
    ]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(records, 2), ["features", "label", "fitted"]
    )
    feature_metadata = {
        "ml_attr": {"num_attrs": 3, "attrs": {"nominal": [{"idx": 2, "num_vals": 6}]}}
    }
    return df.withMetadata("features", feature_metadata).localCheckpoint()


@pytest.mark.parametrize(
    ("learner", "settings"),
    [
        (GBTClassifier, {"maxIter": 10, "maxDepth": 3}),
        (GBTClassifier, {"maxIter": 2, "maxDepth": 0}),
        (RandomForestClassifier, {"numTrees": 20, "maxDepth": 12}),
    ],
    ids=["boosted", "no splits", "forest"],
)
def test_batched_tree_scores_match_mllib_regardless_of_batch_size(
    spark, rows, learner, settings, capsys
):
    classifier = learner(seed=1, **settings).fit(rows.where("fitted"))
    model = FraudModel(
        "trees", classifier, preprocessor=None, threshold=None, metadata={}
    )

    def collect_scores(df):
        return [row.probability for row in model.score(df).collect()]

    scores = collect_scores(rows)
    assert scores == pytest.approx(
        [row.probability[1] for row in classifier.transform(rows).collect()], abs=1e-14
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert collect_scores(rows) == scores
    assert collect_scores(rows.where("label > 1")) == []
    model.score(rows).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
