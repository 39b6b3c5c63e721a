import math
import random
from collections import Counter

import numpy as np
import pytest

from cardsieve.llm.arrays import mix64
from cardsieve.llm.fingerprints import (
    SAMPLES,
    add_fingerprints,
    as_hex,
    likeness,
    weighted_samples,
)
from tests.llm.corpora import edge_case_rows, table, words


def generalised_jaccard(left, right):
    left, right = (
        Counter(
            {word: 1 + math.log(count) for word, count in Counter(text.split()).items()}
        )
        for text in (left, right)
    )
    return (left & right).total() / (left | right).total()


@pytest.mark.parametrize("n_terms, spread", [(1, 1.0), (30, 0.3), (300, 2.0)])
def test_sample_collision_rate_matches_generalised_jaccard(n_terms, spread):
    weights = np.random.default_rng(1).lognormal(0, spread, (2, n_terms))
    term_hashes = np.tile(mix64(np.arange(1, n_terms + 1, dtype=np.uint64)), 2)
    n_samples = 4096
    left, right = weighted_samples(
        term_hashes, weights.ravel(), np.array([0, n_terms, 2 * n_terms]), n_samples
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (left == right).mean() == pytest.approx(
        similarity, abs=4 * 0.5 / n_samples**0.5
    )


def test_similarity_estimate_is_unbiased(spark):
    rng = random.Random(2)
    vocabularies = [words(rng, rng.randint(10, 900)) for _ in range(300)]
    pairs = [
        tuple(" ".join(rng.choices(vocabulary, k=150)) for _ in range(2))
        for vocabulary in vocabularies
    ]
    pairs_df = table(
        spark,
        [(*pair, generalised_jaccard(*pair)) for pair in pairs],
        "a string, b string, exact double",
    )
    results = (
        add_fingerprints(pairs_df, {"a": "of_a", "b": "of_b"})
        .select(likeness("of_a", "of_b"), "exact")
        .collect()
    )
    errors = np.array([estimate - exact for estimate, exact in results])
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.5 / SAMPLES**0.5


def test_fingerprint_depends_only_on_bag_of_words(spark):
    rows = [(1, "One, two; two!"), (2, "two TWO one"), *edge_case_rows(9000)]
    documents_df = table(
        spark,
        [(*row, 0) for row in rows],
        "doc_id bigint, text string, fingerprint int",
    )

    def collect_fingerprints(df):
        return Counter(
            map(
                tuple,
                add_fingerprints(df)
                .select("doc_id", as_hex("fingerprint"), "size")
                .collect(),
            )
        )

    results = collect_fingerprints(documents_df)
    assert results == collect_fingerprints(
        documents_df.coalesce(1)
    ) and results.total() == len(rows)
    by_id = {doc_id: fingerprint for doc_id, fingerprint, _ in results}
    assert by_id[1] == by_id[2] != by_id[9000] == by_id[9001] == by_id[9002]
    assert {len(fingerprint) for fingerprint in by_id.values()} == {8 * SAMPLES}


def test_empty_input(spark):
    assert add_fingerprints(table(spark, [])).collect() == []
