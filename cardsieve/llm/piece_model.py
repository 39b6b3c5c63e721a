"""SentencePiece BPE model: encoding with a priority queue of adjacent symbol pairs, and decoding.

The queue holds every pair of adjacent symbols that forms a vocabulary piece. The highest-scoring pair (leftmost
on ties) is merged and the two resulting pairs are enqueued. This repeats until the queue is empty.
"""

import heapq
import re
import sys
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from cardsieve.llm.arrays import sizes_to_bounds, concat_ranges
from cardsieve.llm.batches import as_lists, flatten_bytes
from cardsieve.llm.words import code_points

SPACE_MARK = "▁"

_SHORT_WORD = 48
_NO_MERGE = np.iinfo(np.int32).max
_INVALID_BYTE = re.compile("[\udc80-\udcff]")


class PieceModel:
    """Vectorised BPE encoder and decoder that uses sentencepiece only to load the model and normalise text.

    A symbol is a piece id or, for an out-of-vocabulary character, the vocabulary size plus its code point.
    """

    def __init__(self, model_file: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model_file)
        self.size = processor.get_piece_size()
        vocab = processor.id_to_piece(list(range(self.size)))
        self._byte_ids = {
            int(piece[1:-1], 16): idx
            for idx, piece in enumerate(vocab)
            if processor.is_byte(idx)
        }
        self._is_control = np.array(
            [processor.is_control(idx) for idx in range(self.size)]
        )
        special_ids = {
            processor.unk_id(),
            *self._byte_ids.values(),
            *np.flatnonzero(self._is_control).tolist(),
        }
        piece_to_id = {
            piece: idx for idx, piece in enumerate(vocab) if idx not in special_ids
        }
        self._index_characters(piece_to_id)
        self._index_merges(piece_to_id)

        surfaces = [piece.replace(SPACE_MARK, " ").encode() for piece in vocab]
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for byte, idx in self._byte_ids.items():
            surfaces[idx] = bytes([byte])
        # The second half of the table holds the surface forms used at the start of a text.
        adds_space = processor.normalize("a").startswith(SPACE_MARK)
        initial = [
            text[1:] if adds_space and piece[0] == SPACE_MARK else text
            for piece, text in zip(vocab, surfaces)
        ]
        self._surfaces = pa.array(surfaces + initial, pa.binary())

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode texts to ids, splitting at boundaries no piece can span and merging each distinct word once."""
        normalized = [self.library.normalize(text) for text in texts]
        points = code_points("".join(normalized))
        text_bounds = sizes_to_bounds([len(text) for text in normalized])
        char_ids = self._letter_of.take(points)
        is_word_start = np.ones(len(points) + 1, bool)
        is_word_start[1:-1] = ~self._may_join.take(
            char_ids[:-1] * len(self._may_join) + char_ids[1:]
        )
        is_word_start[text_bounds] = True
        word_bounds = np.flatnonzero(is_word_start)

        buffers = [
            None,
            pa.py_buffer(word_bounds * points.itemsize),
            pa.py_buffer(points),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_bounds) - 1, buffers
        ).dictionary_encode()
        distinct, bounds = flatten_bytes(words.dictionary)
        merged = self._merge_words(
            self._symbol_of.take(distinct.view(np.uint32)), bounds // points.itemsize
        )
        ids = as_lists(*self._spell_out_unknown(*merged)).take(words.indices)
        return as_lists(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds)],
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Control ids and nulls are skipped; invalid UTF-8 bytes become U+FFFD."""
        flat = ids.flatten()
        bounds = sizes_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
        nulls = np.flatnonzero(flat.is_null().to_numpy(zero_copy_only=False))
        piece_ids = flat.drop_null().to_numpy()
        bounds = bounds - np.searchsorted(nulls, bounds)
        if len(piece_ids) and not 0 <= piece_ids.min() <= piece_ids.max() < self.size:
            raise ValueError(f"ids must lie between 0 and {self.size - 1}")
        controls = np.flatnonzero(self._is_control.take(piece_ids))
        piece_ids = np.delete(piece_ids, controls)
        bounds = bounds - np.searchsorted(controls, bounds)
        piece_ids[bounds[:-1][np.diff(bounds) > 0]] += self.size

        # A multi-byte character cannot span a control id, so decode the segments between control ids separately.
        segment_bounds = np.union1d(bounds, controls - np.arange(len(controls)))
        segments = pc.binary_join(
            as_lists(self._surfaces.take(piece_ids), segment_bounds), b""
        ).to_pylist()
        text_ranges = pairwise(np.searchsorted(segment_bounds, bounds))
        return [
            "".join(map(_decode_utf8, segments[start:end]))
            for start, end in text_ranges
        ]

    def _index_characters(self, piece_to_id: dict[str, int]) -> None:
        self._symbol_of = np.arange(
            self.size, self.size + sys.maxunicode + 1, dtype=np.int32
        )
        for piece, idx in piece_to_id.items():
            if len(piece) == 1:
                self._symbol_of[ord(piece)] = idx
        bigrams = {
            piece[pos : pos + 2]
            for piece in piece_to_id
            for pos in range(len(piece) - 1)
        }
        chars, pairs = np.unique(code_points("".join(bigrams)), return_inverse=True)
        self._letter_of = np.full(sys.maxunicode + 1, len(chars), np.int32)
        self._letter_of[chars] = np.arange(len(chars))
        self._may_join = np.zeros((len(chars) + 1, len(chars) + 1), bool)
        self._may_join[pairs[::2], pairs[1::2]] = True

    def _index_merges(self, piece_to_id: dict[str, int]) -> None:
        """Map each symbol pair that forms a piece to that piece's score rank (best first) and id."""
        scores = np.array([self.library.get_score(idx) for idx in range(self.size)])
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        symbols = {
            char: self.size + ord(char) for piece in piece_to_id for char in piece
        } | piece_to_id
        self._merges = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: (ranks[idx], idx)
            for piece, idx in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._pairs = pd.Index(np.fromiter(self._merges, np.int64))
        self._pair_ranks, self._pair_ids = np.array(
            [*self._merges.values(), (_NO_MERGE, 0)], np.int32
        ).T.copy()

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in the merge table, or -1 (the no-merge sentinel entry) if it forms no piece."""
        return self._pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        ).reshape(left.shape)

    def _merge_words(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all BPE merges to each word. Words of equal length are batched in a matrix, one word per row."""
        starts, lengths = bounds[:-1], np.diff(bounds)
        new_lengths = lengths.copy()
        for word in np.flatnonzero(lengths > _SHORT_WORD):
            merged = self._merge_long_word(
                symbols[bounds[word] : bounds[word + 1]].tolist()
            )
            symbols[starts[word] : starts[word] + len(merged)], new_lengths[word] = (
                merged,
                len(merged),
            )

        max_length = min(lengths.max(initial=1), _SHORT_WORD)
        words = np.empty(0, np.int64)
        rows = np.empty((0, max_length), np.int32)
        ranks = rows[:, 1:]
        for length in range(max_length, 0, -1):
            new_words = np.flatnonzero(lengths == length)
            new_rows = symbols[starts[new_words, None] + np.arange(length)]
            words = np.concatenate([words, new_words])
            rows = np.concatenate([rows, new_rows])
            ranks = np.concatenate(
                [
                    ranks,
                    self._pair_ranks[
                        self._find_pairs(new_rows[:, :-1], new_rows[:, 1:])
                    ],
                ]
            )
            done = ranks.min(axis=1, initial=_NO_MERGE) == _NO_MERGE
            (
                symbols[starts[words[done], None] + np.arange(length)],
                new_lengths[words[done]],
            ) = (rows[done], length)
            if length > 1:
                words, (rows, ranks) = words[~done], self._merge_best_pairs(
                    rows[~done], ranks[~done]
                )
        return symbols[concat_ranges(starts, new_lengths)], sizes_to_bounds(new_lengths)

    def _merge_best_pairs(
        self, rows: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word = np.arange(len(rows))
        best = ranks.argmin(axis=1)
        merged = self._pair_ids[
            self._find_pairs(rows[word, best], rows[word, best + 1])
        ]
        before_best = np.arange(ranks.shape[1]) < best[:, None]
        rows = np.where(before_best, rows[:, :-1], rows[:, 1:])
        ranks = np.where(before_best[:, :-1], ranks[:, :-1], ranks[:, 1:])
        rows[word, best] = merged
        for pos in (best - 1, best):
            word = np.flatnonzero((pos >= 0) & (pos < ranks.shape[1]))
            col = pos[word]
            ranks[word, col] = self._pair_ranks[
                self._find_pairs(rows[word, col], rows[word, col + 1])
            ]
        return rows, ranks

    def _merge_long_word(self, symbols: list[int | None]) -> list[int]:
        """Apply BPE merges using a heap over a linked list, skipping entries made stale by earlier merges."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if (
                left >= 0
                and right < end
                and (merge := self._merges.get(symbols[left] << 32 | symbols[right]))
            ):
                heapq.heappush(
                    heap,
                    (merge[0], left, right, symbols[left], symbols[right], merge[1]),
                )

        for pos in range(end - 1):
            push_candidate(pos, pos + 1)
        while heap:
            _, left, right, left_symbol, right_symbol, merged = heapq.heappop(heap)
            if symbols[left] == left_symbol and symbols[right] == right_symbol:
                symbols[left], symbols[right] = merged, None
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[right]] = left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return [symbol for symbol in symbols if symbol is not None]

    def _spell_out_unknown(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback: replace each out-of-vocabulary character with the ids of its UTF-8 bytes."""
        unknown = np.flatnonzero(symbols >= self.size)
        encoded = [
            chr(point).encode() for point in (symbols[unknown] - self.size).tolist()
        ]
        if encoded and not self._byte_ids:
            raise ValueError(
                "the text has characters outside the vocabulary, which has no byte fallback"
            )
        widths = np.ones(len(symbols), np.int64)
        widths[unknown] = list(map(len, encoded))
        ids = np.repeat(symbols, widths)
        offsets = sizes_to_bounds(widths)
        ids[concat_ranges(offsets[unknown], widths[unknown])] = [
            self._byte_ids[byte] for byte in b"".join(encoded)
        ]
        return ids, offsets[bounds]


def _decode_utf8(spelled: bytes) -> str:
    try:
        return spelled.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("�", spelled.decode(errors="surrogateescape"))
