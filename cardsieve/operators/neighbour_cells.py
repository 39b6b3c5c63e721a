"""NumPy kernels for the k-nearest-neighbour join: spatial partitioning into cells and per-cell search.

A point is a numeric vector. The first `n_numeric` values are coordinates. The rest are categorical level
codes, where each mismatch adds 2 to the squared distance, equivalent to one-hot encoding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LEVEL_MISMATCH_PENALTY = 2.0
TIE_DECIMALS = 9
# Margin for candidate pruning, so that rounding errors and ties cannot drop a true neighbour.
DISTANCE_TOLERANCE = 1e-6
PAIRS_PER_BATCH = 2**18
PAIR_COLUMNS = ["row_id", "neighbour_row_id", "distance"]


@dataclass(frozen=True)
class CellTree:
    """A k-d tree whose leaves are the cells. A node's children are `first_child` and `first_child + 1`."""

    n_numeric: int
    axis: np.ndarray
    pivot: np.ndarray
    first_child: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, n_numeric: int, leaf_size: int) -> CellTree:
        """Split the sample until each leaf has at most `leaf_size` points, or only identical points."""
        node_points, nodes = [sample], []
        while len(nodes) < len(node_points):
            points = node_points[len(nodes)]
            if len(points) <= leaf_size or (points == points[0]).all():
                nodes.append((0, 0.0, -1))
                continue
            axis, pivot = _find_best_split(points, n_numeric)
            nodes.append((axis, pivot, len(node_points)))
            node_points += [
                points[points[:, axis] <= pivot],
                points[points[:, axis] > pivot],
            ]
        return cls(n_numeric, *map(np.array, zip(*nodes)))

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int32)
        while len(active_idx := np.flatnonzero(self.first_child[node] >= 0)):
            parent = node[active_idx]
            node[active_idx] = self.first_child[parent] + (
                points[active_idx, self.axis[parent]] > self.pivot[parent]
            )
        return node

    def enclose(
        self, cell_boxes: list[tuple[int, list, list]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the bounding box of every node from the boxes of the non-empty cells."""
        shape = (len(self.axis), len(cell_boxes[0][1]))
        lows = np.full(shape, np.inf)
        highs = np.full(shape, -np.inf)
        for cell, low, high in cell_boxes:
            lows[cell], highs[cell] = low, high
        for node in np.flatnonzero(self.first_child >= 0)[::-1]:
            children = slice(self.first_child[node], self.first_child[node] + 2)
            lows[node], highs[node] = lows[children].min(axis=0), highs[children].max(
                axis=0
            )
        return lows, highs

    def cells_within(
        self, points: np.ndarray, reach: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (point index, cell) pairs where the cell's box is within the point's search radius, `reach`."""
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        matches = []
        while len(point_idx):
            gaps = np.maximum(
                np.maximum(
                    lows[node] - points[point_idx], points[point_idx] - highs[node]
                ),
                0,
            )
            sq_dist = (gaps[:, : self.n_numeric] ** 2).sum(axis=1)
            sq_dist += LEVEL_MISMATCH_PENALTY * np.count_nonzero(
                gaps[:, self.n_numeric :], axis=1
            )
            in_radius = sq_dist <= _add_tolerance(reach[point_idx] ** 2)
            point_idx = point_idx[in_radius]
            node = node[in_radius]
            child = self.first_child[node]
            matches.append((point_idx[child < 0], node[child < 0]))
            point_idx = np.repeat(point_idx[child >= 0], 2)
            node = (child[child >= 0, None] + [0, 1]).ravel()
        return tuple(map(np.concatenate, zip(*matches)))


def assign_cells(
    batches: Iterator[pa.RecordBatch], tree: CellTree
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("cell", pa.array(tree.cell_of(_points(batch))))


def route_visits(
    batches: Iterator[pa.RecordBatch],
    tree: CellTree,
    lows: np.ndarray,
    highs: np.ndarray,
    reach_share: float,
) -> Iterator[pa.RecordBatch]:
    """Replicate each row to every cell, except its own, within `reach_share` times its search radius."""
    for batch in batches:
        for chunk in _slice_batch(batch, max(64, PAIRS_PER_BATCH // len(lows))):
            point_idx, cell = tree.cells_within(
                _points(chunk), chunk["reach"].to_numpy() * reach_share, lows, highs
            )
            is_remote = cell != chunk["cell"].to_numpy()[point_idx]
            target = pa.array(cell[is_remote], pa.int32())
            yield chunk.take(point_idx[is_remote]).set_column(
                chunk.schema.get_field_index("cell"), "cell", target
            )


def search_cells(
    batches: Iterator[pa.RecordBatch], n_numeric: int, k: int, cell_rows: int
) -> Iterator[pa.RecordBatch]:
    """Find each query row's `k` nearest neighbours among the members of its target cell.

    Input must be sorted by cell, with members (null `reach`) before queries. Only one cell's members are
    held in memory at a time; queries are streamed.
    """
    cell, members, cell_index = None, [], None
    for batch in batches:
        cells = batch["cell"].to_numpy()
        is_member = batch["reach"].is_null().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(2 * cells + is_member, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(cells)]):
            if cells[start] != cell:
                cell, members, cell_index = cells[start], [], None
            if is_member[start]:
                members.append(batch[start:end])
            elif members:
                cell_index = cell_index or PartitionedCell(
                    pa.concat_batches(members), n_numeric, 2 * cell_rows
                )
                yield cell_index.nearest(batch[start:end], k)


class PartitionedCell:
    """A cell's members split into leaves (`parts`) of at most `max_leaf_rows`, to limit the work per query."""

    def __init__(self, members: pa.RecordBatch, n_numeric: int, max_leaf_rows: int):
        points = _points(members)
        self._tree = CellTree.grow(points, n_numeric, max_leaf_rows)
        leaf_groups = _group_indices_by_value(self._tree.cell_of(points))
        self.parts = {leaf: members.take(idx) for leaf, idx in leaf_groups}
        self._boxes = self._tree.enclose(
            [
                (leaf, points[idx].min(0), points[idx].max(0))
                for leaf, idx in leaf_groups
            ]
        )

    def nearest(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Search each query's own leaf, tighten its search radius, then search the other leaves within it."""
        points = _points(queries)
        reach = queries["reach"].to_numpy().copy()
        own_leaf = self._tree.cell_of(points)
        n_numeric = self._tree.n_numeric

        def search_leaves(
            query_idx: np.ndarray, leaves: np.ndarray
        ) -> Iterator[tuple[np.ndarray, ...]]:
            for leaf, idx in _group_indices_by_value(leaves):
                for chunk in np.array_split(
                    query_idx[idx],
                    -(-len(idx) * len(self.parts[leaf]) // PAIRS_PER_BATCH),
                ):
                    row, *candidates = _find_candidate_neighbours(
                        queries.take(chunk),
                        reach[chunk],
                        self.parts[leaf],
                        n_numeric,
                        k,
                    )
                    yield chunk[row], *candidates

        row, neighbour, distance = local_pairs = _select_k_nearest(
            search_leaves(np.arange(len(points)), own_leaf), k
        )
        is_kth = np.arange(len(row)) - np.searchsorted(row, row) == k - 1
        reach[row[is_kth]] = distance[is_kth]
        query_idx, leaves = self._tree.cells_within(points, reach, *self._boxes)
        row, neighbour, distance = _select_k_nearest(
            [
                local_pairs,
                *search_leaves(
                    query_idx[leaves != own_leaf[query_idx]],
                    leaves[leaves != own_leaf[query_idx]],
                ),
            ],
            k,
        )
        return pa.record_batch(
            [queries["row_id"].take(row), neighbour, distance], PAIR_COLUMNS
        )


def _find_candidate_neighbours(
    queries: pa.RecordBatch,
    reach: np.ndarray,
    members: pa.RecordBatch,
    n_numeric: int,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return (query index, member id, distance), pruning with a matrix product before computing exact distances."""
    query_points = _points(queries)
    member_points = _points(members)
    query_ids = queries["row_id"].to_numpy()
    member_ids = members["row_id"].to_numpy()
    left = query_points[:, :n_numeric] - member_points[0, :n_numeric]
    right = member_points[:, :n_numeric] - member_points[0, :n_numeric]

    mismatches = np.zeros((len(query_points), len(member_points)), np.uint8)
    for query_codes, member_codes in zip(
        query_points[:, n_numeric:].T.astype(np.int32),
        member_points[:, n_numeric:].T.astype(np.int32, "C"),
    ):
        mismatches += query_codes[:, None] != member_codes
    sq_dist = (
        left @ (-2 * right.T) + (right**2).sum(axis=1) + (left**2).sum(axis=1)[:, None]
    )
    sq_dist += LEVEL_MISMATCH_PENALTY * mismatches

    # Keep k + 1 candidates, because a query may itself be a member.
    max_sq_dist = reach**2
    if len(member_points) > k:
        max_sq_dist = np.minimum(max_sq_dist, np.partition(sq_dist, k, axis=1)[:, k])
    row, column = np.nonzero(sq_dist <= _add_tolerance(max_sq_dist)[:, None])
    not_self = query_ids[row] != member_ids[column]
    row, column = row[not_self], column[not_self]

    difference = query_points[row, :n_numeric] - member_points[column, :n_numeric]
    return (
        row,
        member_ids[column],
        np.sqrt(
            (difference**2).sum(axis=1)
            + LEVEL_MISMATCH_PENALTY * mismatches[row, column]
        ),
    )


def _select_k_nearest(
    candidates: Iterable[tuple[np.ndarray, ...]], k: int
) -> tuple[np.ndarray, ...]:
    """Return each query's `k` nearest candidates, ordered by distance and then neighbour id."""
    row, neighbour, distance = map(np.concatenate, zip(*candidates))
    order = np.lexsort((neighbour, distance.round(TIE_DECIMALS), row))
    top_k = order[np.arange(len(row)) - np.searchsorted(row[order], row[order]) < k]
    return row[top_k], neighbour[top_k], distance[top_k]


def _group_indices_by_value(values: np.ndarray) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return list(zip(distinct.tolist(), np.split(order, starts[1:])))


def _find_best_split(points: np.ndarray, n_numeric: int) -> tuple[int, float]:
    """Return the axis with the highest variance and the pivot that splits the points most evenly."""
    variance = points.var(axis=0)
    for axis in range(n_numeric, points.shape[1]):
        mode_fraction = np.unique(points[:, axis], return_counts=True)[1].max() / len(
            points
        )
        variance[axis] = LEVEL_MISMATCH_PENALTY * mode_fraction * (1 - mode_fraction)
    axis = int(np.where(np.ptp(points, axis=0) > 0, variance, -1).argmax())
    values, counts = np.unique(points[:, axis], return_counts=True)
    return axis, values[np.abs(counts.cumsum()[:-1] - len(points) / 2).argmin()]


def _add_tolerance(sq_dist: np.ndarray) -> np.ndarray:
    return sq_dist * (1 + DISTANCE_TOLERANCE) + DISTANCE_TOLERANCE


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return batch["point"].flatten().to_numpy().reshape(len(batch), -1)


def _slice_batch(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, size) for start in range(0, len(batch), size))
