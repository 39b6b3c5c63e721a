"""Suffix sorting of a single task's text using prefix hash comparisons."""

from collections.abc import Callable

import numpy as np

from cardsieve.llm.arrays import (
    POLYNOMIAL_BASE,
    PrefixHashes,
    concat_ranges,
    run_bounds,
)

_PAIRS_PER_BLOCK = 8192

Comparison = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Suffixes:
    """The suffixes of `data` that have at least `depth` bytes, compared on those first `depth` bytes."""

    def __init__(self, data: np.ndarray, depth: int, base: int = POLYNOMIAL_BASE):
        self.data, self.depth = data, depth
        self.hashes = PrefixHashes(data, base)
        self._heads = np.ndarray(
            max(len(data) - depth + 1, 0), f"S{depth}", data, strides=(1,)
        )

    def sort(
        self, starts: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array of each run of equal `groups`, and a mask of entries equal to their predecessor.

        The order is verified by comparing the bytes of all adjacent entries. If a hash collision caused an error,
        the sort falls back to byte comparisons, so the result is always exact.
        """
        sizes = np.diff(run_bounds(groups))
        successors = np.flatnonzero(groups[1:] == groups[:-1]) + 1
        suffix_array = merge_sort(starts, sizes, self._precedes)
        previous = suffix_array[successors - 1]
        current = suffix_array[successors]
        tied = _compare_in_blocks(self._hash_equal, previous, current)
        if not (
            self.equal(previous[tied], current[tied]).all()
            and self.less(previous[~tied], current[~tied]).all()
        ):
            suffix_array = merge_sort(starts, sizes, self.less)
            tied = self.equal(suffix_array[successors - 1], suffix_array[successors])
        is_duplicate = np.zeros(len(starts), bool)
        is_duplicate[successors] = tied
        return suffix_array, is_duplicate

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's longest common prefix (LCP) length, up to `depth` - 1, by binary search on hashes."""
        prefix = self.hashes.prefix
        scale = self.hashes.inverse_powers
        left_scale = scale.take(left)
        right_scale = scale.take(right)
        start_diff = prefix.take(left) * left_scale - prefix.take(right) * right_scale
        lcp = np.zeros(len(left), np.int64)
        n_candidates = self.depth
        while n_candidates > 1:
            step = n_candidates // 2
            probe = lcp + step
            is_match = (
                prefix.take(left + probe) * left_scale
                - prefix.take(right + probe) * right_scale
                == start_diff
            )
            lcp += is_match * step
            n_candidates -= step
        return lcp

    def equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix equals the right one, comparing raw bytes."""
        return _compare_in_blocks(
            lambda a, b: self._heads[a] == self._heads[b], left, right
        )

    def less(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix sorts before the right one, comparing raw bytes."""
        return _compare_in_blocks(
            lambda a, b: self._heads[a] < self._heads[b], left, right
        )

    def _hash_equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.hashes.between(left, left + self.depth) == self.hashes.between(
            right, right + self.depth
        )

    def _precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes by the first byte after their longest common prefix."""
        precedes = np.zeros(len(left), bool)
        differing = np.flatnonzero(~self._hash_equal(left, right))
        left, right = left[differing], right[differing]
        lcp = self.common_extension(left, right)
        precedes[differing] = self.data[left + lcp] < self.data[right + lcp]
        return precedes


def merge_sort(
    items: np.ndarray, sizes: np.ndarray, precedes: Comparison
) -> np.ndarray:
    """Sort many consecutive groups at once with a stable bottom-up merge sort.

    In each merge, a binary search counts the right-run items that precede each left-run item. The right-run items
    then fill the remaining positions.
    """
    items = items.copy()
    positions = np.arange(len(items))
    rank = concat_ranges(0, sizes)
    size = np.repeat(sizes, sizes)
    width = 1
    while (unsorted := size > width).any():
        positions = positions[unsorted]
        rank = rank[unsorted]
        size = size[unsorted]
        is_left = rank & width == 0
        left_positions = positions[is_left]
        left_rank = rank[is_left]
        left_items = items[left_positions]
        right_items = items[positions[~is_left]]
        right_rank = (left_rank | (width - 1)) + 1
        right_start = left_positions - left_rank + right_rank
        counts = _count_preceding(
            items,
            left_items,
            right_start,
            np.clip(size[is_left] - right_rank, 0, width),
            precedes,
        )
        # Force non-decreasing counts within a run, so that even inconsistent comparisons produce a permutation.
        targets = (
            left_positions
            + np.maximum.accumulate(counts + 2 * (right_start - width))
            - 2 * (right_start - width)
        )
        is_free = np.ones(len(items), bool)
        is_free[targets] = False
        items[targets], items[positions[is_free[positions]]] = left_items, right_items
        width *= 2
    return items


def _count_preceding(
    items: np.ndarray,
    keys: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    precedes: Comparison,
) -> np.ndarray:
    low, high = starts.copy(), starts + sizes
    active = np.flatnonzero(sizes)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        is_less = _compare_in_blocks(precedes, items[middle], keys[active])
        low[active[is_less]], high[active[~is_less]] = (
            middle[is_less] + 1,
            middle[~is_less],
        )
        active = active[low[active] < high[active]]
    return low - starts


def _compare_in_blocks(
    compare: Comparison, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compare a few thousand pairs at a time to keep the temporary arrays in the CPU cache."""
    result = np.empty(len(left), bool)
    for start in range(0, len(left), _PAIRS_PER_BLOCK):
        block = slice(start, start + _PAIRS_PER_BLOCK)
        result[block] = compare(left[block], right[block])
    return result
