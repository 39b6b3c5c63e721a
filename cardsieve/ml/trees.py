"""Histogram-based split finding for gradient-boosted trees, using all rows.

Every pass over the data is a Spark job, and a tree would normally need one per level. Since successive trees are
similar, each pass also speculatively computes histograms below any split chosen twice in a row on the same path. If
that split is the best again, the next level is already available. Speculation only affects the number of passes,
never the resulting tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

import numpy as np

from cardsieve.ml.histograms import LOSS_UNIT, ROOT, Layout, Split
from cardsieve.ml.indexing import pick

_MIN_GAIN = np.finfo(float).eps
# The early stopping tolerance is relative to the loss, floored at this value.
_MIN_LOSS_SCALE = 0.01
_UNSEEN = None, False


class RowBlocks(Protocol):
    def histograms(
        self, splits: Mapping[int, Split], nodes: Sequence[int]
    ) -> tuple[np.ndarray, int]:
        """Return the histograms and loss from `tally`, summed over all blocks."""

    def advance(
        self, splits: Mapping[int, Split], steps: Mapping[int, float], n_trees: int
    ) -> None:
        """Apply `Block.advanced` to all blocks."""


class NodeStats(NamedTuple):
    """A node's row count, total weight and weighted mean residual."""

    rows: int
    weight: float
    value: float


class BestSplit(NamedTuple):
    """A node's best split, its gain (reduction in residual variance) and the statistics of its children."""

    split: Split
    gain: float
    children: tuple[NodeStats, NodeStats]


@dataclass
class Tree:
    weight: float
    nodes: dict[int, NodeStats] = field(default_factory=dict)
    choices: dict[int, BestSplit] = field(default_factory=dict)


@dataclass(frozen=True)
class GBTTrainer:
    """Trains gradient-boosted trees on log loss, with early stopping on the `n_watched` validation rows, if any."""

    layout: Layout
    rounds: int
    learning_rate: float
    max_depth: int
    min_leaf_rows: int
    min_leaf_weight: float
    n_offered: int
    n_watched: int
    tolerance: float
    _earlier: dict[int, tuple[BestSplit, bool]] = field(default_factory=dict)

    def boost(self, blocks: RowBlocks) -> list[Tree]:
        trees = []
        best_n_trees = self.rounds
        best_loss = math.inf
        # The current ensemble's validation loss is computed during the first pass of the next tree.
        for tree_index in range(self.rounds + bool(self.n_watched)):
            tree, total_loss = self._grow(blocks, tree_index)
            if self.n_watched and trees:
                loss = total_loss * LOSS_UNIT / self.n_watched
                if best_loss - loss < self.tolerance * max(loss, _MIN_LOSS_SCALE):
                    break
                if loss < best_loss:
                    best_n_trees, best_loss = len(trees), loss
            trees.append(tree)
            leaf_updates = {
                i: tree.weight * stats.value
                for i, stats in tree.nodes.items()
                if i not in tree.choices
            }
            blocks.advance(_extract_splits(tree.choices), leaf_updates, len(trees))
        return trees[:best_n_trees]

    def _grow(self, blocks: RowBlocks, tree_index: int) -> tuple[Tree, int]:
        tree, frontier, node_hists, path_ids = (
            Tree(self.learning_rate if tree_index else 1.0),
            [ROOT],
            {},
            {ROOT: 0},
        )
        while frontier:
            speculative_splits, leaves = self._guess(tree, frontier, path_ids)
            node_hists, loss = self._count(
                blocks, speculative_splits, leaves, frontier, node_hists
            )
            ready, frontier = frontier, []
            while ready:
                histograms = np.stack([node_hists[node] for node in ready], axis=1)
                next_ready = []
                if ROOT in ready:
                    tree.nodes[ROOT] = self._node(
                        node_hists[ROOT][:, : self.layout.widths[0]]
                        .sum(axis=1)
                        .tolist()
                    )
                for node, best in (
                    self._choose(histograms, ready, tree_index)
                    if self.max_depth
                    else ()
                ):
                    tree.choices[node] = best
                    tree.nodes.update(enumerate(best.children, 2 * node))
                    previous, _ = self._earlier.get(path_ids[node], _UNSEEN)
                    self._earlier[path_ids[node]] = (
                        best,
                        previous is not None and previous.split == best.split,
                    )
                    path_ids.update(
                        _get_child_path_ids(node, path_ids[node], best.split)
                    )
                    if node.bit_length() < self.max_depth:
                        speculation_hit = (
                            node in speculative_splits
                            and speculative_splits[node].split == best.split
                        )
                        (next_ready if speculation_hit else frontier).extend(
                            (2 * node, 2 * node + 1)
                        )
                ready = next_ready
        return tree, loss

    def _guess(
        self, tree: Tree, frontier: Sequence[int], path_ids: dict
    ) -> tuple[dict[int, BestSplit], list[int]]:
        """Return the splits and leaves of the tree, speculatively extended below `frontier` based on earlier trees."""
        speculative_splits = dict(tree.choices)
        leaves = []
        pending = list(frontier)
        while pending:
            node = pending.pop()
            previous, is_repeated = self._earlier.get(path_ids[node], _UNSEEN)
            if is_repeated and node.bit_length() < self.max_depth:
                speculative_splits[node] = previous
                path_ids.update(
                    _get_child_path_ids(node, path_ids[node], previous.split)
                )
                pending += (2 * node, 2 * node + 1)
            else:
                leaves.append(node)
        return speculative_splits, leaves

    def _count(
        self,
        blocks: RowBlocks,
        splits: Mapping[int, BestSplit],
        leaves: list[int],
        frontier: list[int],
        cache: Mapping,
    ) -> tuple[dict[int, np.ndarray], int]:
        """Return the histograms from `frontier` down to `leaves`, and the loss.

        The largest leaf below each parent is derived by histogram subtraction rather than computed from the data.
        """

        def find_largest_leaf(node: int) -> int:
            while node in splits:
                left, right = splits[node].children
                node = 2 * node + (right.rows > left.rows)
            return node

        def sum_subtree(node: int) -> np.ndarray:
            if node not in node_hists:
                node_hists[node] = sum_subtree(2 * node) + sum_subtree(2 * node + 1)
            return node_hists[node]

        derived_leaves = {
            find_largest_leaf(node // 2): node // 2 for node in frontier if node != ROOT
        }
        scanned_leaves = [node for node in leaves if node not in derived_leaves]
        sums, loss = blocks.histograms(_extract_splits(splits), scanned_leaves)
        node_hists = dict(
            zip(scanned_leaves, sums.reshape(3, len(scanned_leaves), -1).swapaxes(0, 1))
        )
        if ROOT in frontier:
            sum_subtree(ROOT)
        for leaf, parent in derived_leaves.items():
            remainder = cache[parent]
            for shift in reversed(range(leaf.bit_length() - parent.bit_length())):
                remainder = node_hists[leaf >> shift] = remainder - sum_subtree(
                    (leaf >> shift) ^ 1
                )
        return node_hists, loss

    def _choose(
        self, histograms: np.ndarray, nodes: Sequence[int], tree_index: int
    ) -> Iterator[tuple[int, BestSplit]]:
        """Yield (node, best split) for each node with positive gain. Ties go to the first feature and bin."""
        widths = self.layout.widths
        feature_offsets = np.cumsum((0, *widths))
        bin_features = np.repeat(np.arange(len(widths)), widths)
        # For a categorical feature, the optimal subset is a prefix of its bins sorted by mean residual.
        bin_orders = {}
        for feature in self.layout.nominal:
            feature_hist = histograms[
                ..., feature_offsets[feature] : feature_offsets[feature + 1]
            ]
            weights = self._weight(feature_hist)
            means = np.divide(
                feature_hist[2],
                weights,
                out=np.full(weights.shape, np.inf),
                where=weights > 0,
            )
            bin_orders[feature] = np.argsort(means, axis=1, kind="stable")
            feature_hist[:] = np.take_along_axis(
                feature_hist, bin_orders[feature][None], axis=2
            )

        is_candidate = (histograms[0] + histograms[1]) > 0
        if self.n_offered < len(widths):
            ranks = np.array(
                [
                    self.layout.lots(1, tree_index, node).permutation(len(widths))
                    for node in nodes
                ]
            )
            is_candidate &= (ranks < self.n_offered).repeat(widths, axis=1)
        candidates = np.flatnonzero(is_candidate)
        totals = histograms[..., : widths[0]].sum(axis=2)
        bounds = candidates.searchsorted(
            np.arange(len(nodes))[:, None] * len(bin_features) + feature_offsets
        )
        # Each feature's bins sum to the node totals. Subtracting those totals at the start of the next feature
        # resets the cumulative sum, so a single cumsum covers all nodes and features.
        node_indices, feature_indices = np.nonzero(bounds[:, 1:] > bounds[:, :-1])
        left = pick(histograms.reshape(3, -1), candidates)
        left[:, bounds[node_indices[1:], feature_indices[1:]]] -= totals[
            :, node_indices[:-1]
        ]
        left.cumsum(axis=1, out=left)
        right = totals.repeat(bounds[:, -1] - bounds[:, 0], axis=1)
        right -= left
        gains = self._gains(left, right)

        best = [
            start + gains[start:end].argmax()
            for start, end in bounds[:, [0, -1]].tolist()
            if start < end
        ]
        for bin_index, gain, *child_sums in zip(
            *(x[..., best].T.tolist() for x in (candidates, gains, left, right))
        ):
            if gain > _MIN_GAIN:
                i, bin_index = divmod(bin_index, len(bin_features))
                feature = int(bin_features[bin_index])
                cutoff = bin_index - int(feature_offsets[feature])
                bins = (
                    tuple(sorted(bin_orders[feature][i, : cutoff + 1].tolist()))
                    if feature in bin_orders
                    else cutoff
                )
                yield nodes[i], BestSplit(
                    Split(feature, bins), gain, tuple(map(self._node, child_sums))
                )

    def _gains(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_weight = self._weight(left)
        right_weight = self._weight(right)
        is_valid = (
            np.minimum(left[0] + left[1], right[0] + right[1]) >= self.min_leaf_rows
        )
        is_valid &= np.minimum(left_weight, right_weight) >= self.min_leaf_weight
        with np.errstate(divide="ignore", invalid="ignore"):
            diff = (
                (left[2] / left_weight - right[2] / right_weight)
                * self.layout.unit
                / (left_weight + right_weight)
            )
            return np.where(is_valid, left_weight * right_weight * diff**2, 0.0)

    def _weight(self, sums: Sequence) -> np.ndarray | float:
        return (
            sums[0] * self.layout.class_weights[0]
            + sums[1] * self.layout.class_weights[1]
        )

    def _node(self, sums: Sequence[int]) -> NodeStats:
        n_legit, n_fraud, residual_sum = sums
        weight = self._weight((n_legit, n_fraud))
        return NodeStats(
            n_legit + n_fraud,
            weight,
            residual_sum * self.layout.unit / weight if weight else 0.0,
        )


def _extract_splits(best_splits: Mapping[int, BestSplit]) -> dict[int, Split]:
    return {node: best.split for node, best in best_splits.items()}


def _get_child_path_ids(node: int, path_id: int, split: Split) -> dict[int, int]:
    """Return each child's path ID, a hash of the splits leading to it from the root."""
    return {2 * node + side: hash((path_id, split, side)) for side in (0, 1)}
