"""Compare block histograms with a naive reference implementation on synthetic binned rows."""

import pickle
from dataclasses import replace

import numpy as np
import pytest

from cardsieve.ml import histograms
from cardsieve.ml.bundles import Bundle, bundle_features
from cardsieve.ml.histograms import (
    LOSS_UNIT,
    Block,
    Layout,
    BinnedPartition,
    Split,
    merge_histograms,
    tally,
)
from cardsieve.ml.indexing import pick
from cardsieve.ml.trees import GBTTrainer

N_ROWS = 40_003
WIDTHS = (128, 128, 2, 24, 7, 101, 101, 101, 101, 50, 1)
LAYOUT = Layout(
    WIDTHS,
    nominal=(3,),
    class_weights=(1.0, 9.0),
    total_weight=2.0 * N_ROWS,
    row_share=1.0,
    seed=1,
)
SPLITS = {
    1: Split(0, 125),
    2: Split(9, 20),
    3: Split(4, 2),
    4: Split(3, (1, 5, 23)),
    5: Split(4, 3),
    6: Split(10, 0),
    9: Split(6, 0),
    10: Split(10, 0),
    11: Split(2, 0),
}
LEAVES = [
    child
    for node in SPLITS
    for child in (2 * node, 2 * node + 1)
    if child not in SPLITS
]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(0)
    amount, hour, day, merchant = (
        rng.integers(count, size=N_ROWS) for count in (128, 24, 7, 400)
    )
    merchant_codes = [
        np.where(merchant // 100 == group, merchant % 100 + 1, 0) for group in range(4)
    ]
    flags = rng.random(N_ROWS) < 0.1, rng.random(N_ROWS) < 0.2
    return np.array(
        [
            amount,
            amount,
            hour < 6,
            hour,
            day,
            *merchant_codes,
            merchant * 7 % 50,
            0 * day,
            *flags,
        ],
        np.uint8,
    )


def assign_leaves(table):
    node_ids = np.ones(N_ROWS, int)
    for node, split in SPLITS.items():
        node_ids = np.where(
            node_ids == node,
            2 * node + ~split.goes_left(table[split.feature]),
            node_ids,
        )
    return node_ids


def test_correlated_features_are_bundled_losslessly(table):
    bundles = bundle_features(table[:-2], WIDTHS)
    decoded = {
        feature: bins[bundle.codes]
        for bundle in bundles
        for feature, bins in zip(bundle.features, bundle.bins)
    }
    assert np.array_equal(
        [decoded[feature] for feature in range(len(WIDTHS))], table[:-2]
    )
    assert len(bundles) == 3


def test_serialized_block_is_compact(table):
    assert (
        len(pickle.dumps(Block.of([BinnedPartition(0, table)], LAYOUT))) < 13 * N_ROWS
    )


def test_histograms_and_loss_match_naive_computation(table):
    leaf_values = {leaf: leaf / 10 - 1.5 for leaf in LEAVES}
    block = Block.of([BinnedPartition(0, table)], LAYOUT).advanced(
        LAYOUT, SPLITS, leaf_values, 1
    )
    sums, loss = merge_histograms(
        [tally([block], LAYOUT, SPLITS, LEAVES)], len(LEAVES) * sum(WIDTHS)
    )

    leaves = assign_leaves(table)
    labels = table[-2]
    is_validation = table[-1] == 1
    signs = 2.0 * labels - 1
    margins = 2 * signs * (leaves / 10 - 1.5)
    residuals = np.rint(
        4 * signs / (1 + np.exp(margins)) * (np.where(labels, 9.0, 1.0) / LAYOUT.unit)
    )
    for actual, terms in zip(sums, (1 - labels, labels, residuals)):
        by_leaf = [terms * ((leaves == leaf) & ~is_validation) for leaf in LEAVES]
        expected = [
            np.bincount(bins, weights, width)
            for weights in by_leaf
            for bins, width in zip(table, WIDTHS)
        ]
        assert np.array_equal(actual, np.concatenate(expected))
    assert loss * LOSS_UNIT == pytest.approx(
        2 * np.logaddexp(0, -margins[is_validation]).sum(), rel=1e-12
    )


def test_coalescing_partitions_preserves_sampling_and_histograms(table):
    layout = replace(LAYOUT, row_share=0.7)
    leaf_values = {leaf: leaf / 50 for leaf in LEAVES}
    partitions = [
        BinnedPartition(index, chunk)
        for index, chunk in enumerate(np.array_split(table, 3, axis=1))
    ]

    def aggregate(groups):
        blocks = [
            Block.of(group, layout).advanced(layout, SPLITS, leaf_values, 1)
            for group in groups
        ]
        sums, loss = merge_histograms(
            [tally(blocks, layout, SPLITS, LEAVES)], len(LEAVES) * sum(WIDTHS)
        )
        return sums.tolist(), loss

    assert aggregate([partitions[::-1]]) == aggregate(
        [[partition] for partition in partitions]
    )


@pytest.mark.parametrize("kind", [np.uint8, np.uint16, np.intp])
@pytest.mark.parametrize("positions", [[], [255, 0, 128, 0]])
def test_pick_matches_numpy_indexing_for_each_index_dtype(table, kind, positions):
    for values in (table, table[0, :256]):
        assert np.array_equal(
            pick(values, np.array(positions, kind)), values[..., positions]
        )


@pytest.mark.parametrize("row_share", [1.0, 0.7])
@pytest.mark.parametrize("watched_share", [0.0, 0.9, 1.0])
def test_tally_skips_validation_rows_and_counts_all_sampled_rows(
    table, monkeypatch, watched_share, row_share
):
    layout = replace(LAYOUT, row_share=row_share)
    is_validation = np.random.default_rng(1).random(N_ROWS) < watched_share
    block = Block.of(
        [BinnedPartition(3, np.vstack([table[:-1], is_validation]))], layout
    )
    row_counts, is_among = set(), histograms._is_among
    monkeypatch.setattr(
        histograms,
        "_is_among",
        lambda codes, left: row_counts.add(len(codes)) or is_among(codes, left),
    )

    is_sampled = ~is_validation & (layout.lots(0, 0, 3).random(N_ROWS) < row_share)
    expected = np.concatenate(
        [
            np.bincount(bins[is_sampled], minlength=width)
            for bins, width in zip(table, WIDTHS)
        ]
    )
    for nodes in ([histograms.ROOT], LEAVES):
        sums, _ = merge_histograms(
            [block.tally(layout, SPLITS, nodes)], len(nodes) * sum(WIDTHS)
        )
        assert np.array_equal(sums[:2].reshape(-1, sum(WIDTHS)).sum(axis=0), expected)
    assert row_counts == {np.count_nonzero(~is_validation)}


@pytest.mark.parametrize("n_offered", [3, len(WIDTHS)])
def test_split_search_evaluates_only_sampled_features_and_maximizes_gain(
    table, monkeypatch, n_offered
):
    layout = replace(LAYOUT, nominal=())
    offsets = np.cumsum((0, *WIDTHS))
    trainer = GBTTrainer(layout, 1, 0.1, 5, 1, 0.0, n_offered, 0, 0.0)
    bin_counts = []
    gains = GBTTrainer._gains
    sums, _ = merge_histograms(
        [Block.of([BinnedPartition(0, table)], layout).tally(layout, SPLITS, LEAVES)],
        len(LEAVES) * offsets[-1],
    )
    sums, expected, n_nonempty_bins = sums.reshape(3, len(LEAVES), -1), {}, 0
    for leaf_index, leaf in enumerate(LEAVES):
        for feature in np.flatnonzero(
            layout.lots(1, 0, leaf).permutation(len(WIDTHS)) < n_offered
        ):
            hist = sums[:, leaf_index, offsets[feature] : offsets[feature + 1]]
            split_gains = gains(
                trainer,
                hist.cumsum(axis=1),
                hist.sum(axis=1, keepdims=True) - hist.cumsum(axis=1),
            )
            n_nonempty_bins += np.count_nonzero(hist[0] + hist[1])
            if split_gains.max() > expected.get(leaf, [0])[0]:
                expected[leaf] = split_gains.max(), Split(feature, split_gains.argmax())

    monkeypatch.setattr(
        GBTTrainer,
        "_gains",
        lambda self, *sides: bin_counts.append(sides[0].shape[1])
        or gains(self, *sides),
    )
    assert {
        node: (choice.gain, choice.split)
        for node, choice in trainer._choose(sums, LEAVES, 0)
    } == expected
    assert sum(bin_counts) == n_nonempty_bins


def test_independent_features_are_encoded_only_once(monkeypatch):
    columns = np.random.default_rng(0).integers(128, size=(8, N_ROWS))
    encoded = []
    extended = Bundle.extended
    monkeypatch.setattr(
        Bundle,
        "extended",
        lambda self, index, *args: encoded.append(index)
        or extended(self, index, *args),
    )
    assert len(bundle_features(columns.astype(np.uint8), [128] * 8)) == 8
    assert encoded == list(range(8))
