"""Exact weighted Jaccard similarity within a bounded block of texts, represented as bags of word shingles."""

import numpy as np
import pyarrow as pa

from cardsieve.llm.arrays import draw, segment_ids, concat_ranges, run_bounds, tally
from cardsieve.llm.words import Characters

# Elements that occur in at most this many bags are counted pairwise; the rest are counted by matrix multiplication.
_MAX_RARE_FREQUENCY = 24
_STRIP_SIZE = 512


def shingle_bags(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and occurrence count of each distinct shingle in each text."""
    shingles, bounds = (
        Characters.of(texts).words(with_marks=True).shingles(shingle_words)
    )
    return tally(shingles, segment_ids(bounds))


def shingle_occurrences(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand bags into sets with a distinct element per shingle occurrence. Return the elements and text indices."""
    shingles, text_ids, counts = shingle_bags(texts, shingle_words)
    return draw(np.repeat(shingles, counts), concat_ranges(0, counts)), np.repeat(
        text_ids, counts
    )


def cluster_similar_sets(
    elements: np.ndarray, bounds: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the smallest index in each set's connected component, where edges have Jaccard similarity >= `threshold`."""
    sizes = np.diff(bounds)
    intersections = _intersection_sizes(elements, bounds)
    adjacency = np.empty(intersections.shape, bool)
    for start in range(0, len(sizes), _STRIP_SIZE):
        strip = slice(start, start + _STRIP_SIZE)
        adjacency[strip] = (
            intersections[strip] / (sizes[strip, None] + sizes - intersections[strip])
            >= threshold
        )

    roots = np.arange(len(sizes))
    visited = np.zeros(len(sizes), bool)
    for root in range(len(sizes)):
        frontier = [] if visited[root] else [root]
        while len(frontier):
            roots[frontier], visited[frontier] = root, True
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & ~visited)
    return roots


def _intersection_sizes(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a matrix of intersection sizes for all pairs of different sets."""
    n_sets = len(bounds) - 1
    order = np.argsort(elements)
    set_ids = segment_ids(bounds).astype(np.int32)[order]
    runs = run_bounds(elements[order])
    starts, freqs = runs[:-1], np.diff(runs)
    intersections = np.zeros((n_sets, n_sets), np.int32)

    is_rare = (freqs > 1) & (freqs <= _MAX_RARE_FREQUENCY)
    positions = concat_ranges(starts[is_rare], freqs[is_rare] - 1)
    ends = np.repeat(runs[1:][is_rare], freqs[is_rare] - 1)
    offset = 1
    while len(positions):
        np.add.at(
            intersections.reshape(-1),
            set_ids[positions] * n_sets + set_ids[positions + offset],
            np.int32(1),
        )
        offset += 1
        in_bounds = positions + offset < ends
        positions = positions[in_bounds]
        ends = ends[in_bounds]
    intersections += intersections.T

    frequent = np.flatnonzero(freqs > _MAX_RARE_FREQUENCY)
    for strip_start in range(0, len(frequent), _STRIP_SIZE):
        strip = frequent[strip_start : strip_start + _STRIP_SIZE]
        incidence = np.zeros((n_sets, len(strip)), np.float32)
        incidence[
            set_ids[concat_ranges(starts[strip], freqs[strip])],
            np.repeat(np.arange(len(strip)), freqs[strip]),
        ] = 1
        for start in range(0, n_sets, _STRIP_SIZE):
            intersections[start : start + _STRIP_SIZE] += (
                incidence[start : start + _STRIP_SIZE] @ incidence.T
            ).astype(np.int32)
    return intersections
