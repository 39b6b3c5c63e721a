import pyarrow.parquet as pq
import pytest

from cardsieve.ml.learners import Budget
from cardsieve.ml.model import ModelStore
from cardsieve.plans import analysis, splitting
from cardsieve.sources.folder import Folder
from tests.checks import assert_far_better_than_chance, index_by_key
from tests.samples import write_tables

SMALL_BUDGET = Budget(rounds=2, depth=4, forest_trees=20, forest_depth=4)


@pytest.fixture(scope="module")
def floor(spark, data_dir):
    """Return ten times the average precision of a random classifier on the validation split."""
    validation = splitting.chronological_split(spark, data_dir).where(
        "split = 'validation'"
    )
    return 10 * validation.agg({"is_fraud": "avg"}).first()[0]


def test_full_analysis_does_not_leak_test_labels(spark, data_dir, tmp_path):
    train, test = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("txn_train", "txn_test")
    )
    flipped_test = [
        {**row, "is_fraud": {0: 1, 1: 0}.get(row["is_fraud"])} for row in test
    ]
    flipped_dir = write_tables(
        tmp_path / "flipped", txn_train=train, txn_test=flipped_test
    )

    output_dir = tmp_path / "out"
    scored = analysis.full_analysis_run(
        spark,
        data_dir,
        str(output_dir),
        budget=SMALL_BUDGET,
        with_resampling_study=True,
    )
    rows = index_by_key(scored, "row_id")
    flipped_rows = index_by_key(
        analysis.full_analysis_run(
            spark, flipped_dir, budget=SMALL_BUDGET, with_voting_study=False
        ),
        "row_id",
    )
    assert_far_better_than_chance(
        [(row["is_fraud"], row["probability"]) for row in rows.values()]
    )
    assert flipped_rows == {
        row_id: {**row, "is_fraud": 1 - row["is_fraud"]} for row_id, row in rows.items()
    }

    reports = [
        "profiles/clean_audit",
        "encoding_comparison",
        "model_comparison",
        "resampling",
        "voting",
    ]
    reports += [
        "test/metrics",
        "test/classes",
        "test/confusion_matrix",
        "test/top_features",
    ]
    assert all((output_dir / f"{name}.csv" / "_SUCCESS").exists() for name in reports)
    served_metadata = ModelStore(
        Folder(spark, str(output_dir)) / "served_model"
    ).metadata()
    assert {row["model"] for row in rows.values()} == {served_metadata["name"]}
    assert served_metadata["test"]["flagged"] == sum(
        row["predicted"] for row in rows.values()
    )
