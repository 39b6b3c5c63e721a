"""Tests for the toxicity and quality classifiers. All toxic terms and low-quality texts are synthetic."""

import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardsieve.llm.crf import ChainModel, forward_backward
from cardsieve.llm.frames import bounded_sample
from cardsieve.llm.quality import fit_quality
from cardsieve.llm.toxicity import fit_toxicity, minimise_risk
from tests.checks import roc_auc
from tests.llm.corpora import edge_case_rows, random_text, table, words

TOXIC_WORDS = ["zorblax", "quuxwit", "jyxface"]
LABELS_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def sentence(rng, size=30):
    return random_text(rng, size).capitalize() + "."


def junk(rng, size=30):
    return " ".join(word.upper() + "$$$" for word in words(rng, size))


@pytest.fixture(scope="module")
def toxicity(spark):
    """Fit a toxicity model on a corpus where 20% of documents are toxic and only a third of those are labeled."""
    rng = random.Random(1)
    vocabulary = words(rng, 300)
    token_lists = [
        rng.choices(vocabulary, k=60)
        + rng.choices(TOXIC_WORDS, k=3 * (doc_id % 5 == 0))
        for doc_id in range(900)
    ]
    positives_df = table(
        spark,
        [(doc_id,) for doc_id in [*range(0, 900, 15), 0, None, 5000]],
        "doc_id bigint",
    )
    return fit_toxicity(
        table(spark, [*enumerate(map(" ".join, token_lists)), *edge_case_rows()]),
        positives_df,
        prior=0.2,
    )


@pytest.fixture(scope="module")
def quality(spark):
    rng = random.Random(2)
    texts = [
        "\n".join((sentence if doc_id % 4 else junk)(rng) for _ in range(4))
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)]
    labels += [
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (9000, 0),
        (9001, 1),
        (9006, 1),
        (9050, 1),
    ]
    return fit_quality(
        table(spark, [*enumerate(texts), *edge_case_rows(9000)]),
        table(spark, labels, LABELS_SCHEMA),
        max_lines=2000,
    )


def test_toxicity_model_trained_without_negatives_detects_terms_at_end_of_long_text(
    spark, toxicity
):
    rng = random.Random(3)
    clean_text = random_text(rng, 30_000)
    rows = [
        (1, random_text(rng, 60)),
        (2, clean_text),
        (3, "You ZORBLAX, you quuxwit!"),
        (4, f"{clean_text} jyxface zorblax"),
    ]
    assert {
        row.doc_id
        for row in toxicity.score(table(spark, rows)).collect()
        if row.score >= 0.5
    } == {3, 4}


def test_toxicity_model_learns_rare_terms_in_large_vocabulary(spark):
    rng = random.Random(7)
    toxic_phrases = [
        " ".join("".join(rng.choices("jqxyzaeiou", k=9)) for _ in range(10))
        for _ in range(70)
    ]
    toxic_samples = toxic_phrases[:60] * 12 + toxic_phrases[60:] * 10
    vocabulary = words(rng, 50)
    texts = [
        " ".join([*rng.choices(vocabulary, k=10), phrase])
        for phrase in toxic_samples + [""] * 4 * len(toxic_samples)
    ]
    model = fit_toxicity(
        table(spark, enumerate(texts)),
        table(spark, enumerate(toxic_samples)),
        prior=0.2,
    )
    scored_rows = model.score(
        table(spark, enumerate([*toxic_phrases, " ".join(vocabulary)]))
    ).collect()
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == set(
        range(len(toxic_phrases))
    )


def test_toxicity_model_handles_no_discriminative_terms(spark):
    documents_df = table(spark, enumerate(["all the same"] * 20))
    model = fit_toxicity(documents_df, documents_df.where("doc_id < 2"), prior=0.1)
    assert len(model.terms) == 0 and model.score(documents_df).first().score < 0.5


def test_negative_class_risk_stays_non_negative():
    """Each positive has a unique feature, so memorizing them all would drive the negative-class risk to -prior."""
    n_positives, prior = 50, 0.3
    offsets = np.append(np.arange(n_positives), [n_positives] * (n_positives + 1))
    is_positive = np.arange(2 * n_positives) < n_positives
    parameters = minimise_risk(
        np.arange(n_positives),
        np.ones(n_positives),
        offsets,
        is_positive,
        prior,
        np.zeros(n_positives),
    )
    positive_scores, unlabeled_score = (
        1 / (1 + np.exp(-logit))
        for logit in (parameters[:-1] + parameters[-1], parameters[-1])
    )
    assert unlabeled_score - prior * positive_scores.mean() > -0.02


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(4)
    offsets = np.array([0, 1, 8, 10, 19])
    transitions = rng.normal(0, 2, (2, 2))
    scores = rng.normal(0, 3, 19)
    expected_marginals = np.zeros(19)
    expected_transition_counts = np.zeros((2, 2))
    for start, end in pairwise(offsets):
        paths = np.array(list(product([0, 1], repeat=end - start)))
        weights = np.exp(
            paths @ scores[start:end]
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected_marginals[start:end] = weights @ paths / weights.sum()
        np.add.at(
            expected_transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
    marginals, transition_counts = forward_backward(scores, transitions, offsets)
    assert marginals == pytest.approx(
        expected_marginals
    ) and transition_counts == pytest.approx(expected_transition_counts)


@pytest.mark.parametrize("shift", [1, -1], ids=["previous", "next"])
def test_chain_model_learns_from_adjacent_features(shift):
    features = np.random.default_rng(5).normal(size=(600, 2))
    offsets = np.array([0, 600])
    labels = np.roll(features[:, 0], shift) > 0
    model = ChainModel.fit(features, labels.astype(float), offsets)
    assert ((model.marginals(features, offsets) > 0.5) == labels).mean() > 0.97


def test_quality_score_is_length_weighted_mean_of_line_scores(spark, quality):
    rng = random.Random(6)
    lines = [
        sentence(rng, 90),
        sentence(rng),
        junk(rng),
        junk(rng),
        "",
        sentence(rng),
        sentence(rng),
    ]
    row = quality.score(table(spark, [(1, "\n".join(lines))])).first()
    assert [round(score) for line, score in zip(lines, row.line_scores) if line] == [
        1,
        1,
        0,
        0,
        1,
        1,
    ]
    lengths = [len(line.replace(" ", "")) for line in lines]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=lengths), abs=1e-6
    )


@pytest.mark.parametrize("name", ["toxicity", "quality"])
def test_scoring_handles_edge_cases_and_empty_input(spark, request, name):
    model = request.getfixturevalue(name)
    rows = edge_case_rows(9000)
    scored_rows = model.score(table(spark, rows)).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert {row.score for row in scored_rows if row.doc_id in (9000, 9001, 9002)} == {
        min(row.score for row in scored_rows)
    }
    assert model.score(table(spark, [])).collect() == []


def test_models_return_default_scores_without_training_data(spark):
    empty_df = table(spark, [])
    documents_df = table(spark, [(1, "Some text.")])
    assert fit_toxicity(empty_df, empty_df, 0.1).score(documents_df).first().score == 0
    assert (
        fit_quality(empty_df, table(spark, [], LABELS_SCHEMA))
        .score(documents_df)
        .first()
        .score
        == 0.5
    )


def test_bounded_sample_is_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        bounded_sample(spark.range(0, 5000, 1, n_partitions), "id", 70).collect()
        for n_partitions in (1, 7)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and len(single_partition_sample) == 70
    )
