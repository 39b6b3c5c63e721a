"""NumPy helpers for processing and hashing ragged arrays, stored as concatenated segments.

`bounds` always holds the segment offsets: it starts at 0 and has one more entry than there are segments.
"""

from functools import lru_cache

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

POLYNOMIAL_BASE = 0xD1342543DE82EF95
_CACHED_POWERS = 1 << 21


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + size) for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    is_nonempty = bounds[:-1] < bounds[1:]
    totals = np.zeros(len(is_nonempty), dtype or values.dtype)
    totals[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return np.concatenate([starts[:1], starts[1:][has_gap]]), np.concatenate(
        [ends[:-1][has_gap], ends[-1:]]
    )


def tally(
    hashes: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (hash, group ID) pairs and their counts, preserving the input order of groups."""
    keys = hashes + group_ids.astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    counts = np.zeros(len(keys), np.int64)
    counts[order[bounds[:-1]]] = np.diff(bounds)
    unique_indices = np.flatnonzero(counts)
    return hashes[unique_indices], group_ids[unique_indices], counts[unique_indices]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values that decorrelates similar inputs."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def draw(seeds: np.ndarray, index: np.ndarray | int) -> np.ndarray:
    """Return the 64-bit value at `index` in each seed's random stream, reproducibly across machines."""
    return mix64(seeds + np.atleast_1d(index).astype(np.uint64) * GOLDEN_GAMMA)


class PrefixHashes:
    """Polynomial prefix hashes modulo 2**64, used to hash any slice in constant time."""

    def __init__(self, values: np.ndarray, base: int = POLYNOMIAL_BASE):
        size = len(values) + 1
        powers, self.inverse_powers = (
            _cached_powers(base) if size <= _CACHED_POWERS else _powers(base, size)
        )
        self.prefix = np.zeros(size, np.uint64)
        np.multiply(values, powers[: size - 1], out=self.prefix[1:])
        np.cumsum(self.prefix, out=self.prefix)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.prefix[ends] - self.prefix[starts]) * self.inverse_powers[starts]

    def windows(self, width: int) -> np.ndarray:
        """Return the rolling hash of each sliding window of `width` values."""
        count = max(len(self.prefix) - width, 0)
        return (self.prefix[width:] - self.prefix[:count]) * self.inverse_powers[:count]


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return base ** (i + 1) and base ** -i modulo 2**64 for i in range(size)."""
    powers, inverses = (
        np.cumprod(np.full(size, factor, np.uint64))
        for factor in (base, pow(base, -1, 1 << 64))
    )
    return powers, inverses * np.uint64(base)


@lru_cache(maxsize=1)
def _cached_powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, _CACHED_POWERS)
