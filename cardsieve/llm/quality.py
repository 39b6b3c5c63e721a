"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, xxhash64

from cardsieve.llm.arrays import sizes_to_bounds, segment_ids, sums, tally
from cardsieve.llm.batches import CHUNK_BYTES, Columns, add_columns, as_lists
from cardsieve.llm.crf import ChainModel
from cardsieve.llm.frames import bounded_sample, store, select_texts
from cardsieve.llm.words import (
    DIGIT,
    LOWER,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UPPER,
    Characters,
)

MAX_DOCUMENTS = 4_000
MAX_LINES = 200_000

# In a bad document, lines below this fraction of the mean length may be headings or licences, so they stay unlabelled.
_MIN_INFORMATIVE_LENGTH_RATIO = 0.5
# Concatenate this many documents per training chain so that the model sees transitions between good and bad lines.
_DOCUMENTS_PER_CHAIN = 3
_N_FEATURES = 26


class _LineFeatures(NamedTuple):
    """Per-line feature vectors and non-whitespace character counts, plus the bounds of each text's lines."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    chain: ChainModel

    def score(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, line_scores (each line's probability of being good) and score for each row.

        The score is the mean of the line scores, weighted by non-whitespace line length. It depends only on the
        document's full text. A null, empty or blank text scores 0. Ids may be null or duplicated, other columns
        are ignored, and empty input yields empty output.
        """
        schema = "score double, line_scores array<float>"
        return add_columns(
            select_texts(documents),
            ["text"],
            self._score,
            schema,
            ["doc_id"],
            CHUNK_BYTES // 2,
        )

    def _score(self, texts: pa.Array) -> Columns:
        lines = _extract_line_features(texts)
        line_scores = self.chain.marginals(lines.features, lines.bounds)
        score = sums(line_scores * lines.lengths, lines.bounds) / np.maximum(
            sums(lines.lengths, lines.bounds), 1
        )
        return {
            "score": np.minimum(score, 1.0),
            "line_scores": as_lists(line_scores.astype(np.float32), lines.bounds),
        }


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_lines: int = MAX_LINES,
) -> QualityModel:
    """Fit a quality model on documents (doc_id, text) and labels (doc_id, quality): 1 for good, 0 for bad.

    Lines inherit their document's label, except blank lines and short lines in bad documents, whose labels are
    inferred during training. Uses at most `max_documents` labelled documents, totalling at most `max_lines` lines.
    Labels other than 0 and 1 are ignored, and conflicts resolve to the lower one. Without labels, every line scores
    0.5. Documents are deduplicated by doc_id, keeping the text that sorts last in byte order.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    joined = select_texts(documents).join(
        broadcast(bounded_sample(valid_labels, "doc_id", max_documents)), "doc_id"
    )
    sample = joined.groupBy("doc_id", "quality").agg(F.max("text").alias("text"))
    schema = "features array<double>, lengths array<bigint>"
    features_df = store(
        add_columns(
            sample, ["text"], _line_feature_columns, schema, ["doc_id", "quality"]
        )
    )
    rows = (
        _apply_line_budget(features_df.withColumn("lot", xxhash64("doc_id")), max_lines)
        .toArrow()
        .sort_by("lot")
    )

    features, lengths = (
        rows[name].combine_chunks().flatten().to_numpy()
        for name in ("features", "lengths")
    )
    bounds = sizes_to_bounds(
        rows["lengths"].combine_chunks().value_lengths().to_numpy()
    )
    doc_idx = segment_ids(bounds)
    quality = rows["quality"].to_numpy().astype(float)[doc_idx]
    length_cutoff = (
        (1 - quality)
        * _MIN_INFORMATIVE_LENGTH_RATIO
        * (sums(lengths, bounds) / np.diff(bounds))[doc_idx]
    )
    line_labels = np.where(lengths > length_cutoff, quality, np.nan)
    chain_bounds = np.union1d(bounds[::_DOCUMENTS_PER_CHAIN], bounds[-1:])
    return QualityModel(
        ChainModel.fit(features.reshape(-1, _N_FEATURES), line_labels, chain_bounds)
    )


def _apply_line_budget(features_df: DataFrame, max_lines: int) -> DataFrame:
    """Greedily select documents in hash (`lot`) order, skipping any that exceed the remaining line budget."""
    skipped_hashes = []
    for id_hash, n_lines in sorted(
        features_df.select("lot", size("lengths")).collect()
    ):
        if n_lines <= max_lines:
            max_lines -= n_lines
        else:
            skipped_hashes.append(id_hash)
    return features_df.where(~col("lot").isin(skipped_hashes))


def _line_feature_columns(texts: pa.Array) -> Columns:
    lines = _extract_line_features(texts)
    features = as_lists(lines.features.ravel(), lines.bounds * _N_FEATURES)
    return {"features": features, "lengths": as_lists(lines.lengths, lines.bounds)}


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    """Compute per-line character and word shape features, which are independent of language and topic."""
    characters = Characters.of(texts)
    line_bounds = np.append(0, np.flatnonzero(characters.points == ord("\n")) + 1)
    words = characters.words(with_marks=True)
    word_bounds = np.searchsorted(words.starts, line_bounds)
    word_to_line = segment_ids(word_bounds)
    n_words = np.diff(word_bounds)

    def count_chars(kind: int) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(characters.kinds == kind), line_bounds)
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return sums(mask, word_bounds, np.int64) / np.maximum(n_words, 1)

    def has_boundary_char(
        positions: np.ndarray, word_idx: np.ndarray, kind: int
    ) -> np.ndarray:
        return (n_words > 0) & (
            characters.kinds[np.append(positions, 0)[word_idx]] == kind
        )

    lengths = np.diff(line_bounds) - count_chars(SPACE)
    word_lengths = words.ends - words.starts
    repeats_previous = (words.hashes == np.roll(words.hashes, 1)) & (
        np.diff(word_to_line, prepend=-1) == 0
    )
    n_distinct_words = np.bincount(
        tally(words.hashes, word_to_line)[1], minlength=len(n_words)
    )
    features = np.column_stack(
        [
            *(
                np.sqrt(count_chars(kind) / np.maximum(lengths, 1))
                for kind in (SYMBOL, PUNCTUATION, DIGIT)
            ),
            count_chars(UPPER) / np.maximum(lengths, 1),
            word_fraction(repeats_previous),
            (n_words - n_distinct_words) / np.maximum(n_words, 1),
            word_fraction(word_lengths == 1),
            word_fraction((word_lengths == 2) | (word_lengths == 3)),
            word_fraction(word_lengths > 12),
            word_fraction(characters.kinds[words.ends - 1] != LOWER),
            has_boundary_char(words.starts, word_bounds[:-1], UPPER),
            has_boundary_char(words.ends - 1, word_bounds[1:] - 1, PUNCTUATION),
            np.ones(len(lengths)),
        ]
    )
    # Append a copy of each feature weighted by log word count, since longer lines provide more evidence.
    weight = np.minimum(np.log1p(n_words), 5.0)[:, None] / 2
    return _LineFeatures(
        np.hstack([features, features * weight]),
        lengths,
        np.searchsorted(line_bounds, characters.bounds),
    )
