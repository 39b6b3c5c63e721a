"""Vectorised batch scoring for gradient-boosted trees and random forests.

MLlib traverses all trees for one row at a time. Hundreds of deep trees do not fit in the CPU cache, so nearly every
step is a cache miss. This module stores the nodes in arrays and traverses one tree at a time for a batch of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    transform,
    try_divide,
    zeroifnull,
)

from cardsieve.ml.indexing import pick
from cardsieve.ml.vectors import to_dense_matrix, to_vector_struct
from cardsieve.sources.folder import Folder
from cardsieve.sources.package import ship_package
from cardsieve.sources.scratch import new_scratch_folder

TreeModel = GBTClassificationModel | RandomForestClassificationModel

# Memory limit for the feature values and split results of each chunk of rows being scored.
_CHUNK_BYTES = 2**24

_flat_trees_cache: WeakKeyDictionary[TreeModel, FlatTrees] = WeakKeyDictionary()


def fraud_probability(spark: SparkSession, model: TreeModel) -> Column:
    """Return the probability of label 1. Matches `model.transform` up to rounding error in the sum over trees."""
    if model not in _flat_trees_cache:
        model_folder = new_scratch_folder(spark)
        model.save(model_folder.path)
        cache_flat_trees(model, model_folder)
    ship_package(spark)
    trees = _flat_trees_cache[model]

    @arrow_udf("double")
    def probability(vectors: pa.Array) -> pa.Array:
        return pa.array(trees.probabilities(vectors))

    return probability(to_vector_struct(model.getFeaturesCol()))


def cache_flat_trees(model: TreeModel, model_folder: Folder) -> None:
    """Read and cache the nodes of a saved model, so that scoring does not need to save it again."""
    nodes_df = model_folder.spark.read.parquet((model_folder / "data").path).select(
        "treeID", "nodeData.*"
    )
    if isinstance(model, GBTClassificationModel):
        weights = model.treeWeights
        votes = array("prediction")
    else:
        counts = col("impurityStats")
        weights = None
        votes = transform(
            counts, lambda count: zeroifnull(try_divide(count, counts[0] + counts[1]))
        )
    table = nodes_df.select(
        "treeID", "id", "leftChild", "rightChild", "split.*", votes.alias("votes")
    ).toArrow()
    _flat_trees_cache[model] = FlatTrees.of(table, model.numFeatures, weights)


@dataclass(frozen=True)
class FlatTrees:
    """A tree ensemble flattened into arrays with a global node index.

    `children` holds each node's right child, then its left child; for a leaf, both point to the leaf itself.
    `tests` maps each node to a deduplicated split condition: numeric splits (`thresholds`) come first, followed by
    categorical splits (rows of `left_levels`).
    `votes` has one row of weighted margins for boosted trees, or one row of probabilities per class for a forest.
    """

    n_features: int
    depth: int
    roots: np.ndarray
    children: np.ndarray
    votes: np.ndarray
    tests: np.ndarray
    tested_features: np.ndarray
    thresholds: np.ndarray
    left_levels: np.ndarray

    @classmethod
    def of(
        cls, nodes: pa.Table, n_features: int, tree_weights: list[float] | None
    ) -> FlatTrees:
        nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        ids, right, left = (
            nodes[name].to_numpy() for name in ("id", "rightChild", "leftChild")
        )
        children = np.column_stack(
            [
                np.arange(len(ids)) + np.where(child_ids < 0, 0, child_ids - ids)
                for child_ids in (right, left)
            ]
        )
        votes = (
            nodes["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(ids), -1)
            .T.copy()
        )
        if tree_weights:
            votes *= np.take(tree_weights, nodes["treeID"].to_numpy())
        roots = np.flatnonzero(ids == 0)
        frontier, depth = roots, 0
        while len(frontier := children[frontier[left[frontier] >= 0]].ravel()):
            depth += 1
        return cls(
            n_features,
            depth,
            roots,
            children.ravel(),
            votes,
            *_deduplicate_split_conditions(nodes),
        )

    def probabilities(self, vectors: pa.StructArray) -> np.ndarray:
        chunk_size = max(
            1, _CHUNK_BYTES // (8 * self.n_features + len(self.tested_features))
        )
        vote_sums = np.zeros((len(self.votes), len(vectors)))
        for start in range(0, len(vectors), chunk_size):
            for leaves in self._leaves(
                to_dense_matrix(vectors.slice(start, chunk_size))
            ):
                vote_sums[:, start : start + chunk_size] += pick(self.votes, leaves)
        if len(vote_sums) == 2:
            return vote_sums[1] / (vote_sums[0] + vote_sums[1])
        with np.errstate(over="ignore"):
            return 1 - 1 / (1 + np.exp(2 * vote_sums[0]))

    def _leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index of every row, one tree at a time."""
        goes_left = self._outcomes(rows).ravel()
        split_offsets = self.tests * len(rows)
        row_indices = np.arange(len(rows))
        for root in self.roots:
            node_indices = np.full(len(rows), root)
            for _ in range(self.depth):
                result_indices = pick(split_offsets, node_indices)
                result_indices += row_indices
                node_indices += node_indices
                node_indices += pick(goes_left, result_indices)
                node_indices = pick(self.children, node_indices)
            yield node_indices

    def _outcomes(self, rows: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows that go left for each split condition."""
        columns = np.ascontiguousarray(rows.T)
        goes_left = np.empty((len(self.tested_features), len(rows)), bool)
        for mask, feature, condition in zip(
            goes_left, self.tested_features, chain(self.thresholds, self.left_levels)
        ):
            values = columns[feature]
            mask[:] = (
                condition.take(values.astype(np.intp), mode="clip")
                if condition.ndim
                else values <= condition
            )
        return goes_left


def _deduplicate_split_conditions(
    nodes: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's split ID, and the features, thresholds and left-level masks of the distinct splits.

    The last level in each mask represents all out-of-range levels.
    """
    features = nodes["featureIndex"].to_numpy()
    split_values = nodes["leftCategoriesOrThreshold"].combine_chunks()
    is_internal = nodes["leftChild"].to_numpy() >= 0
    has_levels = nodes["numCategories"].to_numpy() >= 0
    is_numeric = is_internal & ~has_levels
    is_nominal = is_internal & has_levels
    split_ids = np.zeros(len(features), np.intp)
    nominal_ids = {}
    thresholds, threshold_ids = np.unique(
        split_values.filter(is_numeric).flatten().to_numpy(), return_inverse=True
    )
    numeric_keys, split_ids[is_numeric] = np.unique(
        features[is_numeric].astype(np.int64) * len(thresholds) + threshold_ids,
        return_inverse=True,
    )
    nominal_keys = zip(
        features[is_nominal].tolist(),
        map(frozenset, split_values.filter(is_nominal).to_pylist()),
    )
    split_ids[is_nominal] = [
        len(numeric_keys) + nominal_ids.setdefault(key, len(nominal_ids))
        for key in nominal_keys
    ]
    left_levels = np.zeros(
        (len(nominal_ids), nodes["numCategories"].to_numpy().max(initial=0) + 1), bool
    )
    for mask, (_, levels) in zip(left_levels, nominal_ids):
        mask[list(map(int, levels))] = True
    numeric_features, threshold_ids = np.divmod(numeric_keys, len(thresholds))
    return (
        split_ids,
        np.array(
            [*numeric_features, *(feature for feature, _ in nominal_ids)], np.intp
        ),
        thresholds[threshold_ids],
        left_levels,
    )
