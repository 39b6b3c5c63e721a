"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cardsieve.llm.arrays import PrefixHashes, sizes_to_bounds, true_runs


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Return the tiles found by repeatedly marking the longest unmarked match of at least `min_match` tokens.

    Ties go to the earliest match in the pattern, then in the text. Long matches are searched for first, which avoids
    enumerating the many short matches within them; the search length is halved on each pass.
    """
    sequences = _TokenSequence(pattern), _TokenSequence(text)
    tiles: list[Tile] = []
    search_length = min(len(pattern), len(text))
    while True:
        search_length = max(search_length // 2, min_match)
        tiles.extend(_mark_longest_first(*sequences, search_length))
        if search_length == min_match or sequences[0].free.sum() < min_match:
            return tiles


class _TokenSequence:
    """The tokens of the pattern or the text, with a mask of those not yet covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.free = np.ones(len(tokens), bool)
        self._hashes = PrefixHashes(tokens.view(np.uint64))

    def free_windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Return the start and rolling hash of every window of `length` unmarked tokens."""
        cumulative_free = sizes_to_bounds(self.free)
        starts = np.flatnonzero(
            cumulative_free[length:] - cumulative_free[:-length] == length
        )
        return zip(starts.tolist(), self._hashes.windows(length)[starts].tolist())


def _mark_longest_first(
    pattern: _TokenSequence, text: _TokenSequence, min_length: int
) -> Iterator[Tile]:
    queue = sorted(_maximal_matches(pattern, text, min_length))
    while queue:
        neg_length, pattern_pos, text_pos = heapq.heappop(queue)
        pattern_span = slice(pattern_pos, pattern_pos - neg_length)
        text_span = slice(text_pos, text_pos - neg_length)
        # Token comparison is deferred until here, where it also catches hash collisions.
        is_valid = (
            pattern.free[pattern_span]
            & text.free[text_span]
            & (pattern.tokens[pattern_span] == text.tokens[text_span])
        )
        if is_valid.all():
            pattern.free[pattern_span] = text.free[text_span] = False
            yield Tile(pattern_pos, text_pos, -neg_length)
            if pattern.free.sum() < min_length:
                return
        else:
            for start, end in np.transpose(true_runs(is_valid)).tolist():
                if end - start >= min_length:
                    heapq.heappush(
                        queue, (start - end, pattern_pos + start, text_pos + start)
                    )


def _maximal_matches(
    pattern: _TokenSequence, text: _TokenSequence, min_length: int
) -> list[tuple[int, int, int]]:
    """Return (-length, pattern start, text start) for each match, merging consecutive matching windows."""
    starts_by_hash = defaultdict(list)
    for start, window_hash in pattern.free_windows(min_length):
        starts_by_hash[window_hash].append(start)
    matches, latest_by_diagonal = [], {}
    for text_pos, window_hash in text.free_windows(min_length):
        for pattern_pos in starts_by_hash.get(window_hash, ()):
            match = latest_by_diagonal.get(text_pos - pattern_pos)
            if match and match[2] - match[0] == text_pos + min_length - 1:
                match[0] -= 1
            else:
                latest_by_diagonal[text_pos - pattern_pos] = match = [
                    -min_length,
                    pattern_pos,
                    text_pos,
                ]
                matches.append(match)
    return list(map(tuple, matches))
