"""Toxicity classification with non-negative positive-unlabelled learning (Kiryo, Niu, du Plessis and Sugiyama, 2017).

Moderation labels some documents as toxic but provides no negative labels. The risk on clean text is therefore
estimated as the risk on unlabelled text minus the contribution of its toxic fraction, clamped at zero.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log, when

from cardsieve.llm.arrays import sizes_to_bounds, segment_ids, sums, tally
from cardsieve.llm.batches import Columns, add_columns, as_lists, map_chunks
from cardsieve.llm.frames import bounded_sample, store, select_texts
from cardsieve.llm.learning import minimise_with_adam, sigmoid
from cardsieve.llm.words import Characters

MAX_POSITIVES = 5_000
MAX_UNLABELLED = 20_000
STEM_LENGTH = 5

# Feature selection thresholds: a term's minimum lift among the positives and its minimum G statistic.
MIN_LIFT = 3.0
MIN_G_STATISTIC = 9.0

_STEPS, _RATE, _PENALTY = 300, 0.2, 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model on ln(1 + count) of hashed words and word stems.

    Weights are non-negative, so padding an insult with harmless text cannot lower the score.
    """

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return doc_id and a score from 0 to 1 for each row, based only on that row's full text.

        Null and empty texts get the model's lowest score. Ids may be null or duplicated, other columns are ignored,
        and empty input gives an empty result.
        """
        return add_columns(
            select_texts(documents),
            ["text"],
            self._score,
            "score double",
            keep=["doc_id"],
        )

    def _score(self, texts: pa.Array) -> Columns:
        indices, values, bounds = _extract_features(texts, self.terms)
        return {
            "score": sigmoid(sums(self.weights[indices] * values, bounds) + self.bias)
        }


def fit_toxicity(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Fit a model on `documents` (doc_id, text), using `confirmed` (doc_id) as the known toxic examples.

    `prior` is the fraction of all documents that are toxic. Training samples at most `max_positives` confirmed
    documents and `max_unlabelled` from the full corpus. Term counting and feature selection run in Spark; only the
    selected terms' counts are collected. Rows are deduplicated by id, keeping the greatest text in byte order. With
    no confirmed documents or a prior of 0, the model scores every text 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must lie between 0 and 1")
    texts = select_texts(documents)
    ids = texts.select("doc_id").dropna()
    positives = bounded_sample(
        ids.join(confirmed.select("doc_id"), "doc_id", "semi"), "doc_id", max_positives
    )
    unlabelled = bounded_sample(ids, "doc_id", max_unlabelled)
    labels = positives.withColumn("positive", lit(True)).union(
        unlabelled.withColumn("positive", lit(False))
    )
    sampled_texts = texts.join(broadcast(labels), "doc_id")
    sample = store(
        sampled_texts.groupBy("doc_id", "positive").agg(F.max("text").alias("text"))
    )
    label_counts = dict(sample.groupBy("positive").count().collect())
    if True not in label_counts or not prior:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)

    terms, g_statistics = _select_informative_terms(
        sample, label_counts[True], label_counts[False], prior
    )
    encode = partial(_encode, terms=terms)
    schema = "slots array<int>, values array<float>"
    encoded = add_columns(sample, ["text"], encode, schema, keep=["doc_id", "positive"])
    rows = encoded.toArrow().sort_by(
        [("doc_id", "ascending"), ("positive", "ascending")]
    )
    indices, values = (rows[name].combine_chunks() for name in ("slots", "values"))
    matrix = (
        indices.flatten().to_numpy(),
        values.flatten().to_numpy(),
        sizes_to_bounds(indices.value_lengths().to_numpy()),
    )
    # Adaptive lasso: the penalty scales with the noise in the risk estimate and is lower for more significant terms.
    penalties = _PENALTY * prior / np.sqrt(label_counts[True] * g_statistics)
    parameters = minimise_risk(*matrix, rows["positive"].to_numpy(), prior, penalties)
    return ToxicityModel(terms, parameters[:-1], parameters[-1])


def minimise_risk(
    indices: np.ndarray,
    values: np.ndarray,
    bounds: np.ndarray,
    is_positive: np.ndarray,
    prior: float,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit sparse positive and unlabelled rows under the sigmoid loss, returning the weights followed by the bias.

    The risk is prior * R_p(toxic) + max(0, R_u(clean) - prior * R_p(clean)). A negative clean risk estimate means
    the model is overfitting the positives, so the step performs gradient ascent on that term instead.
    """
    row_ids = segment_ids(bounds)
    n_features = len(penalties)
    toxic_weights = np.where(is_positive, prior / is_positive.sum(), 0.0)
    clean_weights = np.where(is_positive, 0.0, 1 / (~is_positive).sum()) - toxic_weights

    def gradient(parameters: np.ndarray) -> np.ndarray:
        scores = sigmoid(sums(parameters[indices] * values, bounds) + parameters[-1])
        clean_risk = clean_weights @ scores
        logit_grads = (
            (-clean_weights if clean_risk < 0 else clean_weights - toxic_weights)
            * scores
            * (1 - scores)
        )
        return np.append(
            np.bincount(indices, logit_grads[row_ids] * values, n_features) + penalties,
            logit_grads.sum(),
        )

    initial_params = np.append(
        np.zeros(n_features), np.log(prior / max(1 - prior, 1e-6))
    )
    return minimise_with_adam(
        gradient,
        initial_params,
        _STEPS,
        _RATE,
        floor=np.append(np.zeros(n_features), -np.inf),
    )


def _select_informative_terms(
    sample: DataFrame, n_positive: int, n_unlabelled: int, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return all terms significantly enriched among the positives and their G statistics, most significant first."""
    partial_counts = map_chunks(
        sample, _count_terms, "term bigint, positives bigint, documents bigint"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("positives").alias("positives"), F.sum("documents").alias("documents")
    )
    positives = col("positives")
    unlabelled = col("documents") - col("positives")
    pooled_rate = col("documents") / (n_positive + n_unlabelled)

    def g_contribution(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    g_statistic = sum(
        g_contribution(observed, size * pooled_rate)
        + g_contribution(size - observed, size * (1 - pooled_rate))
        for observed, size in ((positives, n_positive), (unlabelled, n_unlabelled))
    )
    # Relax the threshold for high priors: even a term found only in toxic text has a lift of at most 1 / prior.
    min_lift = min(MIN_LIFT, max(prior, 1e-9) ** -0.5)
    is_enriched = positives / n_positive >= min_lift * unlabelled / n_unlabelled
    selected = counts.where(is_enriched & (g_statistic >= MIN_G_STATISTIC)).select(
        "term", g_statistic.alias("evidence")
    )
    ranked = selected.toArrow().sort_by(
        [("evidence", "descending"), ("term", "ascending")]
    )
    return ranked["term"].to_numpy(), ranked["evidence"].to_numpy()


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and of the stems of longer words, with the text index of each hash."""
    words = Characters.of(texts).words()
    row_ids = segment_ids(words.bounds)
    is_long = words.ends - words.starts > STEM_LENGTH
    return np.concatenate(
        [words.hashes, ~words.stems(STEM_LENGTH)[is_long]]
    ), np.concatenate([row_ids, row_ids[is_long]])


def _count_terms(rows: pa.RecordBatch) -> Columns:
    terms, row_ids, _ = tally(*_hash_terms(rows["text"]))
    vocabulary, term_ids, doc_counts = np.unique(
        terms, return_inverse=True, return_counts=True
    )
    positives = np.bincount(
        term_ids[rows["positive"].to_numpy(zero_copy_only=False)[row_ids]],
        minlength=len(vocabulary),
    )
    return {
        "term": vocabulary.view(np.int64),
        "positives": positives,
        "documents": doc_counts,
    }


def _extract_features(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in CSR form: indices into `terms`, values, and the row bounds of each text."""
    hashes, row_ids = _hash_terms(texts)
    indices = pd.Index(terms).get_indexer(hashes.view(np.int64))
    cells, counts = np.unique(
        row_ids[indices >= 0] << 32 | indices[indices >= 0], return_counts=True
    )
    return (
        cells & 0xFFFFFFFF,
        np.log1p(counts),
        np.searchsorted(cells >> 32, np.arange(len(texts) + 1)),
    )


def _encode(texts: pa.Array, terms: np.ndarray) -> Columns:
    indices, values, bounds = _extract_features(texts, terms)
    return {
        "slots": as_lists(indices, bounds),
        "values": as_lists(values.astype(np.float32), bounds),
    }
