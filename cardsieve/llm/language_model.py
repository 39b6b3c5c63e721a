"""Character trigram model that scores the likelihood of a text in each language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from cardsieve.llm.arrays import sums
from cardsieve.llm.batches import (
    SMALL_CHUNK_BYTES,
    Columns,
    add_columns,
    as_lists,
    iter_chunks,
    map_stream,
)
from cardsieve.llm.frames import collect_as_arrow
from cardsieve.llm.words import UPPER, Characters

SLOT_BITS = 16
MAX_LANGUAGES = 256

# Smoothing: the probability mass spread uniformly over all trigrams.
UNSEEN_SHARE = 0.01

# Each letter appears in three trigrams, so a trigram counts as a third of an independent observation.
_OVERLAP = 3

# Odd multipliers that hash the three characters of a trigram.
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability ratios against a uniform distribution, per language and hashed trigram. At most 64 MB."""

    languages: list[str]
    log_ratios: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, label: str = "lang") -> LanguageModel:
        """Fit trigram frequencies on the labelled rows (text, `label`). With none, the model has no languages."""
        labelled = examples.select(
            col(label).cast("string").alias("label"), col("text").cast("string")
        )
        labelled = labelled.where(col("label") != "")
        languages = sorted(
            row.label
            for row in labelled.select("label").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
        counts = np.zeros((len(languages), 1 << SLOT_BITS))
        if languages:
            lang_index = array_position(lit(languages), col("label")) - 1
            count_fn = partial(_count_trigrams, n_languages=len(languages))
            partial_counts = map_stream(
                labelled.select(lang_index.alias("language"), "text"),
                count_fn,
                "cell int, count bigint",
            )
            totals = collect_as_arrow(
                partial_counts.groupBy("cell").agg(F.sum("count"))
            )
            counts.reshape(-1)[totals[0].to_numpy()] = totals[1].to_numpy()
        probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return cls(
            languages,
            np.log(UNSEEN_SHARE + (1 - UNSEEN_SHARE) * probs * 2**SLOT_BITS).astype(
                np.float32
            ),
        )

    def add_likelihoods(self, df: DataFrame) -> DataFrame:
        """Replace the `text` column with `letters` (the letter count), `evidence` and `fit`.

        `evidence` holds a log-likelihood ratio per language; `fit` is the best language's mean log ratio per trigram.
        """
        score_fn = partial(
            _score_texts,
            log_ratios=df.sparkSession.sparkContext.broadcast(self.log_ratios),
        )
        passthrough_cols = [name for name in df.columns if name != "text"]
        added_schema = "letters bigint, evidence array<double>, fit double"
        return add_columns(
            df, ["text"], score_fn, added_schema, passthrough_cols, SMALL_CHUNK_BYTES
        )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot of the trigram centred on each letter, and per-text bounds. Non-letters count as spaces."""
    characters = Characters.of(texts)
    is_letter = characters.kinds >= UPPER
    letters = np.pad(characters.folded() * is_letter, 1)
    hashes = (
        letters[:-2] * _MULTIPLIERS[0]
        + letters[1:-1] * _MULTIPLIERS[1]
        + letters[2:] * _MULTIPLIERS[2]
    )
    positions = np.flatnonzero(is_letter)
    return (hashes[positions] >> (32 - SLOT_BITS)).astype(np.int64), np.searchsorted(
        positions, characters.bounds
    )


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], n_languages: int
) -> Iterator[Columns]:
    counts = np.zeros(n_languages << SLOT_BITS, np.int64)
    for chunk in iter_chunks(batches, SMALL_CHUNK_BYTES):
        slots, bounds = _hash_trigrams(chunk["text"])
        np.add.at(
            counts,
            np.repeat(chunk["language"].to_numpy() << SLOT_BITS, np.diff(bounds))
            + slots,
            1,
        )
    cells = np.flatnonzero(counts)
    yield {"cell": cells, "count": counts[cells]}


def _score_texts(texts: pa.Array, log_ratios: Broadcast) -> Columns:
    slots, bounds = _hash_trigrams(texts)
    scores = np.empty((len(texts), len(log_ratios.value)))
    for lang_index, table in enumerate(log_ratios.value):
        scores[:, lang_index] = sums(table.take(slots), bounds)
    letter_counts = np.diff(bounds)
    return {
        "letters": letter_counts,
        "evidence": as_lists(
            scores.ravel() / _OVERLAP, np.arange(len(texts) + 1) * scores.shape[1]
        ),
        "fit": scores.max(axis=1, initial=-np.inf) / np.maximum(letter_counts, 1),
    }
