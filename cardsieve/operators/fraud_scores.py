"""Aggregate multiple sets of scores for the same rows into the counts needed for average precision.

Precision is only evaluated at the scores of fraud rows, so legitimate rows between consecutive fraud scores can be
counted together. Scores are passed as arrays, and each task aggregates one score band of one array position.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsieve.names import LABEL
from cardsieve.session import get_shuffle_task_count

BAND_ROWS = 2**17
_SAMPLES_PER_BAND = 32


def count_at_fraud_scores(df: DataFrame, scores_col: str) -> DataFrame:
    """Return (position, score, frauds, legit) rows for building a `Ranking` grouped by position.

    The counts give exact average precision, but not exact ROC AUC. `scores_col` must contain numeric arrays of equal
    length. `df` is scanned more than once, so it should be materialized.
    """
    df = df.select(LABEL, scores_col)
    boundaries = _compute_band_boundaries(df, scores_col)

    def split_into_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            labels = batch[LABEL].to_numpy()
            matrix = batch[scores_col].flatten().to_numpy().reshape(len(batch), -1)
            for label in (0, 1):
                for position, scores in enumerate(matrix[labels == label].T):
                    values, counts = np.unique(scores, return_counts=True)
                    position_boundaries = (
                        [] if boundaries is None else boundaries[position]
                    )
                    bands, starts = np.unique(
                        np.searchsorted(position_boundaries, values), return_index=True
                    )
                    offsets = np.append(starts, len(values))
                    yield pa.record_batch(
                        {
                            "position": np.full(len(bands), position),
                            "band": bands,
                            "label": np.full(len(bands), label),
                            "values": pa.ListArray.from_arrays(offsets, values),
                            "counts": pa.ListArray.from_arrays(
                                offsets, counts.astype(np.int32)
                            ),
                        }
                    )

    def aggregate_band(band: pa.Table) -> pa.Table:
        values, counts = (
            band[name].combine_chunks().flatten().to_numpy()
            for name in ("values", "counts")
        )
        is_fraud = np.repeat(
            band["label"].to_numpy() == 1,
            band["values"].combine_chunks().value_lengths(),
        )
        thresholds = np.unique(np.append(values[is_fraud], values.min()))
        bin_indices = np.searchsorted(thresholds, values, side="right") - 1
        n_fraud, n_legit = (
            np.bincount(bin_indices, counts * mask).astype(np.int64)
            for mask in (is_fraud, ~is_fraud)
        )
        position = np.full(len(thresholds), band["position"][0].as_py())
        return pa.table(
            {
                "position": position,
                "score": thresholds,
                "frauds": n_fraud,
                "legit": n_legit,
            }
        )

    return (
        df.mapInArrow(
            split_into_bands,
            "position long, band long, label long, values array<double>, counts array<int>",
        )
        .repartition(get_shuffle_task_count(df.sparkSession), "position", "band")
        .groupBy("position", "band")
        .applyInArrow(
            aggregate_band, "position long, score double, frauds long, legit long"
        )
    )


def _compute_band_boundaries(df: DataFrame, scores_col: str) -> np.ndarray | None:
    """Return ascending band boundaries for each position, or None if there is only one band.

    The boundaries only affect load balancing, never the results.
    """
    n_rows = df.count()
    n_bands = math.ceil(n_rows / BAND_ROWS)
    if n_bands < 2:
        return None
    sample = (
        df.select(scores_col)
        .sample(min(1.0, n_bands * _SAMPLES_PER_BAND / n_rows), seed=0)
        .toArrow()[scores_col]
    )
    if not len(sample):
        return None
    matrix = sample.combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    return np.sort(matrix, axis=0)[np.arange(1, n_bands) * len(matrix) // n_bands].T
