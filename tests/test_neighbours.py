import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardsieve.operators import neighbours
from cardsieve.operators.neighbour_cells import PartitionedCell
from cardsieve.operators.neighbours import APPROXIMATE, find_nearest_neighbours
from cardsieve.operators.resampling import synthesize_frauds
from cardsieve.plans import datasets, splitting
from cardsieve.session import SHUFFLE_PARTITIONS, overridden
from cardsieve.sources.tables import create_small_dataframe
from tests.checks import assert_same_rows, index_by_key, records

NUMERIC = ["a", "b", "c", "d"]
CODES = ["kind", "shop"]


def points(size, copies=0):
    """Generate IDs and random points, rounded to make distance ties common. The last `copies` points are identical."""
    rng = np.random.default_rng(4)
    values = np.column_stack(
        [rng.normal(size=(size, 4)).round(1), rng.integers(0, [3, 40], (size, 2))]
    )
    values[size - copies :] = values[-1:]
    return rng.permutation(size), values


def make_features_df(spark, ids, values):
    rows = [
        {"row_id": int(row_id), **dict(zip(NUMERIC + CODES, point))}
        for row_id, point in zip(ids, values)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "row_id bigint, " + ", ".join(f"{name} double" for name in NUMERIC + CODES),
    )


def brute_force_neighbours(ids, values):
    expected = []
    for row_id, point in zip(ids.tolist(), values):
        distances = np.sqrt(
            ((values - point)[:, :4] ** 2).sum(axis=1)
            + 2 * (values != point)[:, 4:].sum(axis=1)
        )
        nearest = [
            index
            for index in np.lexsort((ids, distances.round(9)))[:6]
            if ids[index] != row_id
        ]
        expected += [
            {
                "row_id": row_id,
                "neighbour_rank": rank,
                "neighbour_row_id": int(ids[i]),
                "distance": float(distances[i]),
            }
            for rank, i in enumerate(nearest[:5], 1)
        ]
    return expected


@pytest.mark.parametrize(
    ("size", "copies", "cell_rows"),
    [
        (0, 0, 64),
        (1, 0, 64),
        (4, 2, 64),
        (1500, 500, 2),
        (3000, 0, 64),
    ],
)
def test_exact_search_matches_brute_force(spark, monkeypatch, size, copies, cell_rows):
    monkeypatch.setattr(neighbours, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(neighbours, "SAMPLES_PER_CELL", 2)
    ids, values = points(size, copies)
    actual_df = find_nearest_neighbours(
        make_features_df(spark, ids, values), NUMERIC, CODES
    )
    assert_same_rows(records(actual_df), brute_force_neighbours(ids, values))


def test_cells_are_subpartitioned_when_max_cells_is_reached(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_CELLS", 3)
    monkeypatch.setattr(neighbours, "CELL_ROWS", 16)
    ids, values = points(3000, copies=40)
    actual_df = find_nearest_neighbours(
        make_features_df(spark, ids, values), NUMERIC, CODES
    )
    assert_same_rows(records(actual_df), brute_force_neighbours(ids, values))

    ids, values = points(3000)
    cell = PartitionedCell(
        pa.record_batch({"row_id": ids, "point": values.tolist()}), len(NUMERIC), 32
    )
    assert max(map(len, cell.parts.values())) <= 32


def test_approximate_search_is_independent_of_shuffle_partition_count(spark):
    def search(n_partitions):
        with overridden(spark, {SHUFFLE_PARTITIONS: n_partitions}):
            return records(
                find_nearest_neighbours(
                    make_features_df(spark, *points(1500)),
                    NUMERIC,
                    CODES,
                    reach_share=0.2,
                )
            )

    assert_same_rows(search("4"), search("8"))


def test_approximate_search_meets_distance_and_recall_bounds(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 64)
    ids, values = points(3000)
    kth_distance = {
        pair["row_id"]: pair["distance"] + 1e-9
        for pair in brute_force_neighbours(ids, values)
    }
    actual_df = find_nearest_neighbours(
        make_features_df(spark, ids, values), NUMERIC, CODES, reach_share=APPROXIMATE
    )
    pairs = index_by_key(actual_df, "row_id", "neighbour_row_id").values()
    assert len(pairs) == 5 * len(ids)
    assert all(
        pair["distance"] <= kth_distance[pair["row_id"]] / APPROXIMATE for pair in pairs
    )
    assert (
        np.mean([pair["distance"] <= kth_distance[pair["row_id"]] for pair in pairs])
        >= 0.9
    )


def test_approximate_fraud_neighbours_have_high_recall(spark, data_dir):
    exact = index_by_key(
        splitting.fraud_neighbours(spark, data_dir), "row_id", "neighbour_rank"
    )
    approximate = index_by_key(
        splitting.approx_fraud_neighbours(spark, data_dir), "row_id", "neighbour_rank"
    )
    assert set(approximate) == set(exact)
    hits = [
        pair["distance"] <= exact[row_id, 5]["distance"] + 1e-9
        for (row_id, _), pair in approximate.items()
    ]
    assert np.mean(hits) >= 0.9


def test_smote_generates_no_rows_from_single_fraud(spark):
    df = spark.range(100).selectExpr(
        "id AS row_id", "int(id = 0) AS is_fraud", "double(id) AS a"
    )
    assert synthesize_frauds(df, ["a"], [], 0.2).count() == 0


def test_smote_can_copy_categorical_levels_instead_of_interpolating(spark):
    df = spark.range(100).selectExpr(
        "id AS row_id", "int(id < 3) AS is_fraud", "double(id) AS a", "int(id) AS slot"
    )
    synthetic = synthesize_frauds(
        df, ["a"], ["slot"], 0.2, blend_levels=False
    ).collect()
    assert len(synthetic) == 97 // 5 - 3
    assert all(row.one_hot == [(row.base_row_id, 1.0)] for row in synthetic)


def test_smote_interpolates_between_neighbours(spark, odd_dir, tmp_path):
    synthetic = index_by_key(
        splitting.smote_oversample(spark, odd_dir, str(tmp_path), ratio=1.0),
        "synthetic_no",
    )
    matrix = index_by_key(
        spark.read.parquet(str(tmp_path / "training_matrix")), "source", "row_id"
    )
    train = records(datasets.build_dataset(spark, odd_dir).where("split = 'train'"))
    pairs = index_by_key(
        splitting.fraud_neighbours(spark, odd_dir), "row_id", "neighbour_row_id"
    )

    class_counts = Counter(row["is_fraud"] for row in train)
    assert sorted(synthetic) == list(range(class_counts[0] - class_counts[1]))
    assert set(matrix) == {("txn_train", row["row_id"]) for row in train} | {
        ("synthetic", n) for n in synthetic
    }
    assert abs(
        np.mean([row["step"] for row in synthetic.values()]) - 0.5
    ) < 2 / math.sqrt(len(synthetic))
    for synthetic_no, row in synthetic.items():
        pair_ids = row["base_row_id"], row["neighbour_row_id"]
        base, neighbour = (
            matrix["txn_train", row_id]["features"].toArray() for row_id in pair_ids
        )
        interpolated = base + row["step"] * (neighbour - base)
        assert pair_ids in pairs
        assert np.allclose(
            matrix["synthetic", synthetic_no]["features"].toArray(), interpolated
        )
        assert np.allclose(list(row.values())[4:], interpolated[:16])
