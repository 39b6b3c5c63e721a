"""Document fingerprinting using improved consistent weighted sampling (Ioffe, 2010).

Each fingerprint component is one sample: a term and its quantised weight. The probability that two texts share a sample
equals their generalised Jaccard similarity: the sum of per-term minimum weights divided by the sum of the maximums.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lower,
    lpad,
    size,
    transform,
    zip_with,
)

from cardsieve.llm.arrays import draw, segment_ids, run_bounds, tally
from cardsieve.llm.batches import CHUNK_BYTES, Columns, add_columns, as_lists
from cardsieve.llm.words import Characters

SAMPLES = 64


def add_fingerprints(
    df: DataFrame,
    columns: Mapping[str, str] | None = None,
    samples: int = SAMPLES,
    term_words: int = 1,
) -> DataFrame:
    """Replace text columns with fingerprints (arrays of `samples` ints). `columns` maps input to output names.

    The default maps `text` to `fingerprint`. A term is an n-gram of `term_words` words, ignoring case and punctuation,
    with weight 1 + ln(count). Identical texts always get the same fingerprint, as do all texts without words,
    including null and empty ones. Other columns pass through, unless an output column of the same name overwrites
    them. Empty input produces empty output.
    """
    columns = columns or {"text": "fingerprint"}
    batch_fn = partial(
        _fingerprint_columns,
        names=list(columns.values()),
        samples=samples,
        term_words=term_words,
    )
    added_schema = ", ".join(f"`{name}` array<int>" for name in columns.values())
    passthrough_cols = [name for name in df.columns if name not in columns]
    return add_columns(
        df,
        list(columns),
        batch_fn,
        added_schema,
        passthrough_cols,
        len(columns) * CHUNK_BYTES,
    )


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples, an unbiased estimate of the generalised Jaccard similarity."""
    is_match = zip_with(left, right, lambda x, y: x == y)
    return size(array_remove(is_match, False)) / size(left)


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a string with eight hexadecimal digits per sample."""
    digits = transform(
        fingerprint, lambda sample: lpad(F.hex(sample.cast("bigint") + 2**31), 8, "0")
    )
    return lower(array_join(digits, ""))


def weighted_samples(
    terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray, samples: int
) -> np.ndarray:
    """Return a row of `samples` ints for each non-empty set of 64-bit terms with positive weights.

    Random draws depend only on the term and sample index, so each (term, weight) pair is computed once per chunk.
    """
    log_weights = np.log(weights).astype(np.float32)
    _, first_idx, inverse = np.unique(
        draw(terms, log_weights.view(np.uint32)), return_index=True, return_inverse=True
    )
    terms = terms[first_idx]
    log_weights = log_weights[first_idx]
    indices = np.arange(len(first_idx), dtype=np.uint64)

    signatures = np.empty((len(bounds) - 1, samples), np.int32)
    for sample in range(samples):
        bits_a = draw(terms, 2 * sample + 1)
        bits_b = draw(terms, 2 * sample + 2)
        stride = _gamma(bits_a)
        scale = _gamma(bits_b)
        offset = _uniform(bits_a, 42)
        step = np.floor(log_weights / stride + offset)
        cost = scale * np.exp(stride * (offset - step - 1))
        # Positive floats sort like their bit patterns, so a single minimum gives both the lowest cost and its index.
        packed = cost.view(np.uint32).astype(np.uint64) << 32 | indices
        min_idx = np.minimum.reduceat(packed.take(inverse), bounds[:-1]).astype(
            np.uint32
        )
        signatures[:, sample] = draw(
            bits_a[min_idx], step[min_idx].astype(np.int64)
        ).astype(np.int32)
    return signatures


def _uniform(bits: np.ndarray, shift: int) -> np.ndarray:
    """Generate uniform variates in the open interval (0, 1) from the 21 bits starting at `shift`."""
    return (
        ((bits >> shift).astype(np.int32) & (2**21 - 1)).astype(np.float32) + 0.5
    ) * 2.0**-21


def _gamma(bits: np.ndarray) -> np.ndarray:
    """Generate Gamma(2, 1) variates as sums of two exponential variates."""
    return -np.log(_uniform(bits, 0) * _uniform(bits, 21))


def _fingerprint_columns(
    *texts: pa.Array, names: list[str], samples: int, term_words: int
) -> Columns:
    encoded = (
        pa.concat_arrays([column.cast(pa.large_string()) for column in texts])
        .fill_null("")
        .dictionary_encode()
    )
    terms, bounds = Characters.of(encoded.dictionary).words().shingles(term_words)
    terms, text_ids, counts = tally(terms, segment_ids(bounds))
    fingerprints = weighted_samples(
        terms, 1 + np.log(counts), run_bounds(text_ids), samples
    )
    by_column = fingerprints[encoded.indices.to_numpy()].reshape(len(names), -1)
    return {
        name: as_lists(flat, np.arange(0, len(flat) + 1, samples))
        for name, flat in zip(names, by_column)
    }
