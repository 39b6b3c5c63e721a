"""BagMinHash (Ertl, 2018): signature components match with probability equal to the weighted Jaccard similarity.

Weights are discretised into levels. Each (element, level) pair has a unit-rate Poisson process whose points are
assigned to random components, and each component keeps the earliest point over all levels within the weights.
Instead of being simulated individually, a range of levels is treated as one process with their combined rate. It is
bisected only while its next point can still affect the signature, so an element's cost is logarithmic in its weight.
"""

import math
from typing import NamedTuple, Self

import numpy as np

from cardsieve.llm.arrays import draw, concat_ranges

_UNSET = np.iinfo(np.uint64).max

# The initial time horizon leaves a component unset in a fraction of about exp(-2.5) of the bags.
_HORIZON_MARGIN = 2.5


class _PoissonProcesses(NamedTuple):
    """Parallel arrays of each process's element index, level range [low, low + width) and next arrival time."""

    element: np.ndarray
    low: np.ndarray
    width: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        indices = np.flatnonzero(mask)
        return _PoissonProcesses(*(field[indices] for field in self))

    def seeds(self, elements: np.ndarray) -> np.ndarray:
        """Derive seeds from only the element and level range, so they are consistent across bags."""
        return draw(elements[self.element], 2 * self.low + self.width)

    def started(self, elements: np.ndarray) -> Self:
        """Return the processes advanced to their first arrival after `time`."""
        return self._replace(
            time=self.time + _exponential(self.seeds(elements)) / self.width
        )


def bag_minhash(
    elements: np.ndarray,
    weights: np.ndarray,
    bag_ids: np.ndarray,
    n_bags: int,
    size: int,
    resolution: float = 1.0,
) -> np.ndarray:
    """Compute a signature of `size` 32-bit components for each bag of distinct 64-bit `elements`.

    Weights are truncated to multiples of `resolution`. All zero-weight bags have the same signature.
    """
    levels = (weights / resolution).astype(np.int64)
    signatures = np.full((n_bags, size), _UNSET)
    # Points after the largest component minimum have no effect. Estimate that horizon and double it if too short.
    horizon = (
        size
        * (math.log(size) + _HORIZON_MARGIN)
        / np.maximum(np.bincount(bag_ids, levels, n_bags), 1)
    )
    is_pending = levels > 0
    while is_pending.any():
        elements = elements[is_pending]
        levels = levels[is_pending]
        bag_ids = bag_ids[is_pending]
        leaves = _split_to_levels(elements, levels, horizon[bag_ids])
        _record_points(
            signatures,
            leaves.seeds(elements),
            leaves.time,
            bag_ids[leaves.element],
            horizon,
        )
        is_pending = (signatures == _UNSET).any(axis=1)[bag_ids]
        horizon = 2 * horizon
    return signatures.astype(np.uint32)


def _split_to_levels(
    elements: np.ndarray, levels: np.ndarray, horizon: np.ndarray
) -> _PoissonProcesses:
    """Return the single-level processes within each element's weight whose first arrival is within its horizon."""
    # The root ranges of the hierarchy are [0, 1), [1, 2), [2, 4), [4, 8) and so on.
    n_ranges = np.frexp(levels - 1)[1] + 1
    low = 1 << concat_ranges(0, n_ranges) >> 1
    element_indices = np.repeat(np.arange(len(elements)), n_ranges)
    frontier = _PoissonProcesses(
        element_indices, low, np.maximum(low, 1), np.zeros(len(low))
    ).started(elements)
    leaves = []
    while len(frontier.element):
        is_relevant = (frontier.time <= horizon[frontier.element]) & (
            frontier.low < levels[frontier.element]
        )
        leaves.append(frontier.where(is_relevant & (frontier.width == 1)))
        parents = frontier.where(is_relevant & (frontier.width > 1))
        # Either half inherits the point with equal probability. The other has no arrivals yet, so it restarts.
        half_width = parents.width >> 1
        offset = half_width * (parents.seeds(elements) & 1).astype(np.int64)
        inherited = parents._replace(low=parents.low + offset, width=half_width)
        restarted = parents._replace(
            low=parents.low + half_width - offset, width=half_width
        ).started(elements)
        frontier = _PoissonProcesses(*map(np.concatenate, zip(inherited, restarted)))
    return _PoissonProcesses(*map(np.concatenate, zip(*leaves)))


def _record_points(
    signatures: np.ndarray,
    seeds: np.ndarray,
    times: np.ndarray,
    bag_ids: np.ndarray,
    horizon: np.ndarray,
) -> None:
    """Simulate single-level processes up to their bag's horizon, sampling points in batches of increasing size.

    Updates `signatures` in place. Each entry packs the earliest point's time (high 32 bits) and hash (low 32 bits).
    """
    size, n_sampled = signatures.shape[1], 0
    while len(seeds):
        batch_size = n_sampled // 2 + 1
        points = draw(
            seeds, np.arange(n_sampled + 1, n_sampled + batch_size + 1)[:, None]
        )
        times = np.cumsum(np.vstack([times, _exponential(points)]), axis=0)
        within_horizon = times[:-1] <= horizon[bag_ids]
        point_hashes = points & 0xFFFFFFFF
        slots = bag_ids * size + (point_hashes * size >> 32).view(np.int64)
        entries = (
            times[:-1].astype(np.float32).view(np.uint32).astype(np.uint64) << 32
            | point_hashes
        )
        np.minimum.at(
            signatures.reshape(-1), slots[within_horizon], entries[within_horizon]
        )
        active = np.flatnonzero(times[-1] <= horizon[bag_ids])
        seeds = seeds[active]
        times = times[-1][active]
        bag_ids = bag_ids[active]
        n_sampled = n_sampled + batch_size


def _exponential(bits: np.ndarray) -> np.ndarray:
    """Convert the high 32 random bits to unit-rate exponential inter-arrival times."""
    return -np.log(((bits >> 32).view(np.int64) + 0.5) * 2.0**-32)
