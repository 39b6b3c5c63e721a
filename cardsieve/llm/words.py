"""Vectorised tokenisation of a chunk of texts into characters, words and shingles."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from cardsieve.llm.arrays import (
    PrefixHashes,
    sizes_to_bounds,
    mix64,
    segment_ids,
    concat_ranges,
    true_runs,
)
from cardsieve.llm.batches import as_strings

# Character classes. Caseless letters and combining marks count as lowercase.
SPACE, SYMBOL, PUNCTUATION, DIGIT, UPPER, LOWER = range(6)

# Punctuation used in ordinary prose. All other punctuation is classified as SYMBOL.
PROSE_MARKS = ".,;:?'\"()-–—‘’“”«»¿…。、，？"

# Unicode blocks (start, exclusive end) of kana and Han characters, which are written without spaces.
UNSPACED_BLOCKS = (
    (0x3040, 0x3100),
    (0x3400, 0x4DC0),
    (0x4E00, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x40000),
)

_FIRST_PLANES = 0x20000


@dataclass(frozen=True)
class Characters:
    """The concatenated code points of a chunk of texts, with a line feed after each text."""

    points: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Characters:
        strings = as_strings(texts)
        points = code_points("\n".join([*strings, ""]))
        return cls(
            points,
            _unicode_tables()[0].take(points),
            sizes_to_bounds([len(text) + 1 for text in strings]),
        )

    def folded(self) -> np.ndarray:
        """Return the lowercased code points."""
        return _unicode_tables()[1].take(self.points)

    def words(self, with_marks: bool = False) -> Words:
        """Tokenise into runs of letters and digits, or of any non-whitespace if `with_marks` is set, ignoring case.

        Each kana or Han character is a separate word, as these scripts do not mark word boundaries.
        """
        in_word = self.kinds >= (SYMBOL if with_marks else DIGIT)
        block_edges = np.ravel(UNSPACED_BLOCKS)
        candidates = np.flatnonzero(self.points >= UNSPACED_BLOCKS[0][0])
        unspaced = candidates[
            in_word[candidates]
            & (np.searchsorted(block_edges, self.points[candidates], "right") % 2 == 1)
        ]
        in_word[unspaced] = False
        starts, ends = true_runs(in_word)
        if len(unspaced):
            starts = np.sort(np.append(starts, unspaced))
            ends = np.sort(np.append(ends, unspaced + 1))
        prefix_hashes = PrefixHashes(self.folded() + 1)
        return Words(
            mix64(prefix_hashes.between(starts, ends)),
            starts,
            ends,
            np.searchsorted(starts, self.bounds),
            prefix_hashes,
        )


@dataclass(frozen=True)
class Words:
    """64-bit word hashes, the words' character offsets, and the bounds of each text's words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    spelling: PrefixHashes

    def stems(self, length: int) -> np.ndarray:
        """Return hashes of the words truncated to `length` characters."""
        return mix64(
            self.spelling.between(
                self.starts, np.minimum(self.starts + length, self.ends)
            )
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of all `width`-word shingles and per-text bounds. Shorter or empty texts yield one shingle."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 1)
        bounds = sizes_to_bounds(counts)
        starts = concat_ranges(self.bounds[:-1], counts)
        ends = np.minimum(starts + width, self.bounds[1:][segment_ids(bounds)])
        return mix64(PrefixHashes(self.hashes).between(starts, ends)), bounds


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def _unicode_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build character class and lowercase lookup tables by code point. Higher planes are treated as ideographs."""
    kinds = np.full(sys.maxunicode + 1, LOWER, np.uint8)
    lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = list(map(chr, range(_FIRST_PLANES)))
    kinds[:_FIRST_PLANES] = list(map(_classify_character, characters))
    lower[:_FIRST_PLANES] = [ord(character.lower()[0]) for character in characters]
    return kinds, lower


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    if category[0] == "N":
        return DIGIT
    if character.isspace():
        return SPACE
    return PUNCTUATION if character in PROSE_MARKS else SYMBOL
