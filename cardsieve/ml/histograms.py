"""Blocks of binned rows and the per-node histograms that tasks aggregate over them.

Residuals are quantized to fixed-point integers. Their sums are therefore exact regardless of aggregation order,
and a node's histogram can be derived by subtracting its sibling's from its parent's.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import accumulate, chain, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from cardsieve.ml.bundles import Bundle, bundle_features
from cardsieve.ml.indexing import pick

# The children of node n are 2n and 2n + 1.
ROOT = 1
LOSS_UNIT = 2.0**-40

_MAX_RESIDUAL = 4
_EXACT_BITS = 52
# Below this fraction of a block, a node's rows are cheaper to track as indices than as a bitmap.
_SPARSE_FRACTION = 1 / 32
# Up to this many vectorized comparisons over all codes are cheaper than a table lookup per code.
_MAX_COMPARISONS = 8
# Rows are processed in chunks that fit in the CPU cache.
_RUN_ROWS = 2**14
# A fraud row adds 2 to this power and a legitimate row adds 1, packing both of a block's counts into one exact float.
_FRAUD_BITS = 26


class Split(NamedTuple):
    """A node split. `left` is the highest bin routed left or, for a nominal feature, all bins routed left."""

    feature: int
    left: int | tuple[int, ...]

    def goes_left(self, bins: np.ndarray) -> np.ndarray:
        if isinstance(self.left, int):
            return bins <= self.left
        is_left = np.zeros(256, bool)
        is_left[list(self.left)] = True
        return pick(is_left, bins)


@dataclass(frozen=True)
class Layout:
    """Metadata shared by all blocks. `widths` is the number of bins per feature; a histogram has one cell per bin."""

    widths: tuple[int, ...]
    nominal: tuple[int, ...]
    class_weights: tuple[float, float]
    total_weight: float
    row_share: float
    seed: int

    @cached_property
    def unit(self) -> float:
        return 2.0 ** (
            math.ceil(math.log2(_MAX_RESIDUAL * self.total_weight)) - _EXACT_BITS
        )

    def lots(self, *stream_key: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, *stream_key])


class SparseHistogram(NamedTuple):
    """Non-empty histogram cells with their legitimate counts, fraud counts and residual sums, plus validation loss."""

    cells: np.ndarray
    sums: tuple[np.ndarray, np.ndarray, np.ndarray]
    loss: int

    @classmethod
    def of(cls, sums: np.ndarray, loss: int) -> SparseHistogram:
        cells = np.flatnonzero(np.logical_or(sums[0], sums[1]))
        legit, frauds, residuals = (pick(stat, cells) for stat in sums)
        return cls(
            _downcast_counts(cells),
            (_downcast_counts(legit), _downcast_counts(frauds), residuals),
            loss,
        )


def tally(
    blocks: Iterable[Block],
    layout: Layout,
    splits: Mapping[int, Split],
    nodes: Sequence[int],
) -> SparseHistogram:
    """Aggregate the histograms of `nodes` over `blocks`. No node may be a descendant of another."""
    histograms = (block.tally(layout, splits, nodes) for block in blocks)
    head = list(islice(histograms, 2))
    if len(head) == 1:
        return head[0]
    return SparseHistogram.of(
        *merge_histograms(chain(head, histograms), len(nodes) * sum(layout.widths))
    )


def merge_histograms(
    histograms: Iterable[SparseHistogram], n_cells: int
) -> tuple[np.ndarray, int]:
    """Merge sparse histograms into dense per-cell sums and a total loss."""
    sums, loss = np.zeros((3, n_cells), np.int64), 0
    for histogram in histograms:
        cells = histogram.cells.astype(np.intp)
        for total, partial_sum in zip(sums, histogram.sums):
            np.add.at(total, cells, partial_sum.astype(np.int64))
        loss += histogram.loss
    return sums, loss


class BinnedPartition(NamedTuple):
    """One partition's binned data. `table` has a row of bins per feature, then the labels and validation flags."""

    number: int
    table: np.ndarray


@dataclass(frozen=True)
class Block:
    """Training state of a group of partitions after `n_trees` rounds. `drawn_bits` marks the next round's subsample.

    Every pass reads the whole block, so residuals are not stored but computed for the rows being aggregated.
    The `n_fitted` training rows precede the validation rows, which passes skip. Only `watched_bits` is in input order.
    """

    part_sizes: Mapping[int, int]
    watched_sizes: tuple[int, ...]
    bundles: tuple[Bundle, ...]
    fraud_bits: np.ndarray
    watched_bits: np.ndarray
    margins: np.ndarray
    drawn_bits: np.ndarray | None = None
    n_trees: int = 0
    loss: int = 0

    @classmethod
    def of(cls, parts: Sequence[BinnedPartition], layout: Layout) -> Block:
        table = np.concatenate([part.table for part in parts], axis=1)
        if table.shape[1] >> _FRAUD_BITS:
            raise ValueError("too many rows in one partition; repartition the rows")
        sizes = {part.number: part.table.shape[1] for part in parts}
        validation_bits = np.packbits(table[-1])
        validation_sizes = tuple(int(part.table[-1].sum()) for part in parts)
        table = pick(table, table[-1].argsort(kind="stable"))
        bundles = bundle_features(table[:-2], layout.widths)
        fraud_bits = np.packbits(table[-2])
        return cls(
            sizes,
            validation_sizes,
            bundles,
            fraud_bits,
            validation_bits,
            np.zeros(table.shape[1]),
        )._drawn_anew(layout)

    @property
    def n_fitted(self) -> int:
        return len(self.margins) - sum(self.watched_sizes)

    def advanced(
        self,
        layout: Layout,
        splits: Mapping[int, Split],
        leaf_deltas: Mapping[int, float],
        n_trees: int,
    ) -> Block:
        """Return the block after applying one more tree, whose leaves add `leaf_deltas` to the margins."""
        rows_by_leaf = dict(
            self._reached(
                splits, leaf_deltas, _full_bitmap(len(self.margins)), len(self.margins)
            )
        )
        # Avoid building indices for the largest leaf: add its delta to all rows, then overwrite the other leaves' rows.
        largest_leaf = max(
            rows_by_leaf, key=lambda leaf: _count_rows(rows_by_leaf[leaf])
        )
        margins = self.margins + leaf_deltas[largest_leaf]
        is_fraud = self._mask(self.fraud_bits)
        for leaf in rows_by_leaf.keys() - {largest_leaf}:
            rows = _to_indices(rows_by_leaf[leaf])
            margins[rows] = pick(self.margins, rows) + leaf_deltas[leaf]
        loss = 0
        # Round per partition so that the loss does not depend on how partitions are grouped into blocks.
        for start, end in pairwise(
            accumulate(self.watched_sizes, initial=self.n_fitted)
        ):
            signed_margins = (4.0 * is_fraud[start:end] - 2) * margins[start:end]
            loss += round(2 * np.logaddexp(0, -signed_margins).sum() / LOSS_UNIT)
        return replace(self, margins=margins, n_trees=n_trees, loss=loss)._drawn_anew(
            layout
        )

    def tally(
        self, layout: Layout, splits: Mapping[int, Split], nodes: Sequence[int]
    ) -> SparseHistogram:
        """Compute the histograms of `nodes` over the sampled rows."""
        offsets = np.cumsum((0, *layout.widths))
        sums = np.zeros(len(nodes) * offsets[-1], complex)
        for bundle, by_code in zip(
            self.bundles, self._sums_by_code(layout, splits, nodes)
        ):
            nonzero = np.flatnonzero(by_code.imag > 0)
            node_idx = nonzero // bundle.n_codes
            codes = nonzero - node_idx * bundle.n_codes
            node_offsets = node_idx * offsets[-1]
            values = pick(by_code, nonzero)
            for feature, bins in zip(bundle.features, bundle.bins):
                np.add.at(
                    sums,
                    node_offsets + pick(bins.astype(np.intp) + offsets[feature], codes),
                    values,
                )
        cells = np.flatnonzero(sums.imag > 0)
        sums = pick(sums, cells)
        counts = sums.imag.astype(np.int64)
        residuals = sums.real.astype(np.int64)
        legit = counts & (2**_FRAUD_BITS - 1)
        frauds = counts >> _FRAUD_BITS
        return SparseHistogram(
            _downcast_counts(cells),
            (_downcast_counts(legit), _downcast_counts(frauds), residuals),
            self.loss,
        )

    def _sums_by_code(
        self, layout: Layout, splits: Mapping[int, Split], nodes: Sequence[int]
    ) -> list[np.ndarray]:
        """Aggregate each bundle by node and code. Complex numbers accumulate residual and count in one addition."""
        node_rows = {
            node: _to_indices(rows)
            for node, rows in self._reached(
                splits, set(nodes), self.drawn_bits, self.n_fitted
            )
        }
        all_rows = np.concatenate([node_rows[node] for node in nodes])
        is_fraud = self._mask(self.fraud_bits)
        all_node_idx = np.repeat(
            _downcast_counts(np.arange(len(nodes))),
            [len(node_rows[node]) for node in nodes],
        )
        sums = [
            np.zeros(len(nodes) * bundle.n_codes, complex) for bundle in self.bundles
        ]
        for start in range(0, len(all_rows), _RUN_ROWS):
            rows, node_idx = all_rows[start : start + _RUN_ROWS], all_node_idx[
                start : start + _RUN_ROWS
            ].astype(np.intp)
            is_single_node = node_idx[0] == node_idx[-1]
            is_contiguous = is_single_node and rows[-1] - rows[0] == len(rows) - 1
            take_chunk = (
                itemgetter(slice(rows[0], rows[-1] + 1))
                if is_contiguous
                else partial(pick, positions=rows)
            )
            margins = take_chunk(self.margins)
            fraud_idx = np.flatnonzero(take_chunk(is_fraud))
            terms = self._residuals(layout, 0, margins) + 1j
            terms[fraud_idx] = (
                self._residuals(layout, 1, pick(margins, fraud_idx))
                + 1j * 2**_FRAUD_BITS
            )
            for bundle, by_code in zip(self.bundles, sums):
                codes = take_chunk(bundle.codes).astype(np.intp)
                if is_single_node:
                    np.add.at(by_code[node_idx[0] * bundle.n_codes :], codes, terms)
                else:
                    codes += node_idx * bundle.n_codes
                    np.add.at(by_code, codes, terms)
        return sums

    def _residuals(self, layout: Layout, label: int, margins: np.ndarray) -> np.ndarray:
        """Return weighted, quantized targets: -1/+1 labels for the first tree, then the negative loss gradient."""
        sign = 2.0 * label - 1
        if self.n_trees:
            with np.errstate(over="ignore"):
                targets = _MAX_RESIDUAL * sign / (1 + np.exp(2 * sign * margins))
        else:
            targets = np.full(len(margins), sign)
        return np.rint(targets * (layout.class_weights[label] / layout.unit))

    def _drawn_anew(self, layout: Layout) -> Block:
        if layout.row_share >= 1:
            return replace(self, drawn_bits=_full_bitmap(self.n_fitted))
        random_values = (
            layout.lots(0, self.n_trees, part_id).random(size)
            for part_id, size in self.part_sizes.items()
        )
        is_sampled = np.concatenate(
            [values < layout.row_share for values in random_values]
        )
        return replace(
            self,
            drawn_bits=np.packbits(is_sampled.compress(~self._mask(self.watched_bits))),
        )

    def _mask(self, bits: np.ndarray) -> np.ndarray:
        return np.unpackbits(bits, count=len(self.margins)).view(bool)

    def _reached(
        self,
        splits: Mapping[int, Split],
        nodes: Collection[int],
        among: np.ndarray,
        n_rows: int,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each of `nodes` with the rows routed to it: a bitmap over the first `n_rows`, or indices if sparse."""
        path_nodes = {
            node >> shift for node in nodes for shift in range(node.bit_length())
        }
        by_feature = {
            feature: (bins, bundle.codes[:n_rows])
            for bundle in self.bundles
            for feature, bins in zip(bundle.features, bundle.bins)
        }
        stack = [(ROOT, among)]
        while stack:
            node, rows = stack.pop()
            if node in nodes:
                yield node, rows
                continue
            if _is_bitmap(rows) and np.count_nonzero(rows) < _SPARSE_FRACTION * n_rows:
                rows = _to_indices(rows)
            bins, codes = by_feature[splits[node].feature]
            left_codes = splits[node].goes_left(bins)
            left = (
                np.packbits(_is_among(codes, left_codes))
                if _is_bitmap(rows)
                else pick(left_codes, pick(codes, rows))
            )
            for child in path_nodes.intersection((2 * node, 2 * node + 1)):
                child_mask = ~left if child % 2 else left
                stack.append(
                    (
                        child,
                        (
                            rows & child_mask
                            if _is_bitmap(rows)
                            else rows.compress(child_mask)
                        ),
                    )
                )


def _full_bitmap(n_rows: int) -> np.ndarray:
    return np.packbits(np.ones(n_rows, bool))


def _is_bitmap(rows: np.ndarray) -> bool:
    return rows.dtype == np.uint8


def _count_rows(rows: np.ndarray) -> int:
    return np.count_nonzero(np.unpackbits(rows)) if _is_bitmap(rows) else len(rows)


def _to_indices(rows: np.ndarray) -> np.ndarray:
    """Convert a row selection to indices. For a sparse bitmap, only the nonzero bytes are unpacked."""
    if not _is_bitmap(rows):
        return rows
    if 2 * np.count_nonzero(rows) > len(rows):
        return np.unpackbits(rows).view(bool).nonzero()[0]
    byte_indices = (rows > 0).nonzero()[0]
    bit_indices = np.unpackbits(pick(rows, byte_indices)).view(bool).nonzero()[0]
    return pick(byte_indices << 3, bit_indices >> 3) | (bit_indices & 7)


def _is_among(codes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Compute `chosen[codes]` using the fastest method for the given inputs."""
    transitions = (chosen[1:] != chosen[:-1]).nonzero()[0].tolist()
    if not transitions:
        return np.full(len(codes), chosen[0])
    if len(transitions) <= _MAX_COMPARISONS:
        mask = codes > transitions[0] if chosen[-1] else codes <= transitions[0]
        for boundary in transitions[1:]:
            mask ^= codes <= boundary
        return mask
    if codes.itemsize == 1:
        return np.frombuffer(
            bytearray(codes).translate(chosen.tobytes().ljust(256, b"\0")), bool
        )
    return pick(chosen, codes)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))
