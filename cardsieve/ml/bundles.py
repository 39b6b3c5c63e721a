"""Lossless feature bundling: dictionary-encode several binned features as one column of codes.

Dependent, mutually exclusive or low-cardinality features have few distinct combinations. Assigning a code to each
combination makes the rows smaller, and one aggregation over the codes yields the histograms of all those features.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_BYTE_CODES = 2**8
_MAX_CODES = 2**16
# Trying only the most recent bundles keeps the cost linear in the number of features.
_MAX_CANDIDATE_BUNDLES = 16
# Unrelated features have too many combinations even in a sample of this size, which avoids a full scan.
_PROBED_ROWS = 2**12


class Bundle(NamedTuple):
    """Bundled features. `codes` has one entry per row, and `bins[i, code]` decodes it to a bin of `features[i]`."""

    features: tuple[int, ...]
    bins: np.ndarray
    codes: np.ndarray

    @property
    def n_codes(self) -> int:
        return self.bins.shape[1]

    def fewest_codes_with(self, column: np.ndarray, n_bins: int) -> int:
        """Return a lower bound on the code count after `extended`, from an evenly spaced sample of rows."""
        step = max(1, len(column) // _PROBED_ROWS)
        return np.count_nonzero(
            np.bincount(self.codes[::step].astype(np.intp) * n_bins + column[::step])
        )

    def extended(self, feature: int, column: np.ndarray, n_bins: int) -> Bundle:
        pairs = self.codes.astype(np.intp) * n_bins + column
        is_present = np.bincount(pairs) > 0
        old_codes, feature_bins = np.divmod(np.flatnonzero(is_present), n_bins)
        pair_to_code = (is_present.cumsum() - 1).astype(
            np.min_scalar_type(len(feature_bins) - 1)
        )
        bins = np.vstack([self.bins[:, old_codes], feature_bins.astype(np.uint8)])
        return Bundle(
            (*self.features, feature),
            np.ascontiguousarray(bins),
            pair_to_code.take(pairs),
        )


def bundle_features(
    columns: np.ndarray, bins_per_feature: Sequence[int]
) -> tuple[Bundle, ...]:
    """Greedily add each feature, by descending bin count, to the eligible bundle that grows least, or to a new one.

    A bundle is eligible if its codes would still fit in a byte, or if the feature adds no more codes than it has bins.
    """
    empty = Bundle((), np.empty((0, 1), np.uint8), np.zeros(columns.shape[1], np.uint8))
    bundles: list[Bundle] = []
    for feature, n_bins in sorted(
        enumerate(bins_per_feature), key=lambda item: -item[1]
    ):
        candidates = []
        for i, bundle in list(enumerate(bundles))[-_MAX_CANDIDATE_BUNDLES:]:
            code_limit = min(max(_BYTE_CODES, bundle.n_codes + n_bins), _MAX_CODES)
            if bundle.fewest_codes_with(columns[feature], n_bins) > code_limit:
                continue
            extended = bundle.extended(feature, columns[feature], n_bins)
            if extended.n_codes <= code_limit:
                candidates.append((extended.n_codes - bundle.n_codes, i, extended))
        if candidates:
            _, i, extended = min(candidates)
            bundles[i] = extended
        else:
            bundles.append(empty.extended(feature, columns[feature], n_bins))
    return tuple(bundles)
