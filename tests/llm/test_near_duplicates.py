import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from cardsieve.llm import near_duplicates
from cardsieve.llm.arrays import mix64
from cardsieve.llm.bag_minhash import bag_minhash
from cardsieve.llm.components import connected_components
from cardsieve.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import edge_case_rows, random_text, table, random_cjk_text, words


def smallest_connected(nodes, edges):
    component_ids = {node: node for node in nodes}
    for src, dst in edges:
        min_id, max_id = sorted([component_ids[src], component_ids[dst]])
        if min_id != max_id:
            component_ids = {
                node: min_id if component_id == max_id else component_id
                for node, component_id in component_ids.items()
            }
    return component_ids


def brute_force_clusters(rows):
    bags, doc_ids_by_shingle = {}, defaultdict(list)
    for doc_id, text in rows:
        tokens = (text or "").lower().split()
        bags[doc_id] = Counter(
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        )
        for shingle in bags[doc_id]:
            doc_ids_by_shingle[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for doc_ids in set(map(tuple, doc_ids_by_shingle.values()))
        for pair in combinations(doc_ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if (bags[a] & bags[b]).total() / (bags[a] | bags[b]).total() >= 0.8
    ]
    return smallest_connected(bags, edges)


def apply_random_edits(rng, tokens, n_edits):
    tokens = list(tokens)
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = rng.choice(["the", *words(rng, 1)])
    return tokens


@pytest.mark.parametrize(
    "n_elements, largest, resolution",
    [(2, 9, 1), (60, 3, 1), (40, 5000, 1), (3000, 2, 0.01)],
)
def test_signature_collision_rate_matches_weighted_jaccard(
    n_elements, largest, resolution
):
    weights = (
        np.random.default_rng(1).integers(
            0, largest / resolution, (2, n_elements), endpoint=True
        )
        * resolution
    )
    elements = np.tile(mix64(np.arange(1, n_elements + 1, dtype=np.uint64)), 2)
    bag_ids = np.repeat([0, 1], n_elements)
    signature_size = 8192
    left, right = bag_minhash(
        elements, weights.ravel(), bag_ids, 2, signature_size, resolution
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (left == right).mean() == pytest.approx(
        similarity, abs=4 * 0.5 / signature_size**0.5
    )
    single_bag_signatures = bag_minhash(
        elements[:n_elements],
        weights[0],
        bag_ids[:n_elements],
        1,
        signature_size,
        resolution,
    )
    assert (single_bag_signatures[0] == left).all()


@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(), SimilarityConfig(block_documents=8)],
    ids=["one block", "many blocks"],
)
def test_clusters_match_brute_force(spark, likeness):
    rng = random.Random(2)
    base_tokens = words(rng, 150)
    shared_passage = words(rng, 60)
    edit_chain = [words(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        apply_random_edits(rng, base_tokens, rng.randint(0, 7)) for _ in range(120)
    ] + edit_chain
    texts += [apply_random_edits(rng, text, 1) for text in texts[:60]] + [
        shared_passage + words(rng, n_words) for n_words in range(1, 50)
    ]
    texts += [["ha"] * 104, ["ha"] * 84, ["ho"] * 104, ["ho"] * 83]
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    assert dict(
        find_near_duplicates(table(spark, rows), likeness).collect()
    ) == brute_force_clusters(rows)


@pytest.fixture
def sent(monkeypatch):
    """Record the number of texts in each tile passed to `_verify`."""
    tile_sizes = []
    original_verify = near_duplicates._verify

    def verify_spy(tiles_df, config):
        tile_sizes.extend(row[1] for row in tiles_df.groupBy("tile").count().collect())
        return original_verify(tiles_df, config)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    return tile_sizes


def test_verification_is_linear_for_large_cluster_and_shared_passage(spark, sent):
    rng = random.Random(3)
    base_tokens = words(rng, 200)
    shared_passage = random_text(rng, 70)
    texts = [" ".join(apply_random_edits(rng, base_tokens, 1)) for _ in range(600)] + [
        f"{shared_passage} {random_text(rng, 30)}" for _ in range(600)
    ]
    clusters = find_near_duplicates(
        table(spark, enumerate(texts)), SimilarityConfig(block_documents=32)
    ).collect()
    assert {row.class_id for row in clusters} == {0, *range(600, 1200)}
    assert sum(sent) < 1.5 * len(texts) and max(sent) < 3 * 32


def test_verification_is_linear_for_two_large_clusters_and_duplicate_pairs_with_shared_passage(
    spark, sent
):
    rng = random.Random(5)
    template = words(rng, 160)
    shared_passage = words(rng, 150)
    versions = [template + words(rng, 40) for _ in range(2)]
    texts = [
        apply_random_edits(rng, version, 1) for version in versions for _ in range(500)
    ]
    for article in (shared_passage + words(rng, 50) for _ in range(500)):
        texts += [article, [*article, "again"]]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    clusters = dict(
        find_near_duplicates(
            table(spark, rows), SimilarityConfig(block_documents=32)
        ).collect()
    )
    assert clusters == {
        doc_id: doc_id - doc_id % (500 if doc_id < 1000 else 2) for doc_id, _ in rows
    }
    assert sum(sent) < 3 * len(texts) and max(sent) < 3 * 32


def test_skewed_ids_do_not_exceed_block_size(spark, sent):
    rng = random.Random(7)
    duplicate_text = random_text(rng, 80)
    same_id_texts = [random_text(rng, 80) for _ in range(300)]
    rows = (
        [(5, duplicate_text)] * 300
        + [(7, text) for text in same_id_texts]
        + [(8, random_text(rng, 80))]
    )
    rows += [
        (6, f"{duplicate_text} more"),
        (2, f"{same_id_texts[0]} more"),
        (9, same_id_texts[1]),
    ]
    documents_df = table(spark, rows)
    config = SimilarityConfig(block_documents=8)
    expected_clusters = {2: 2, 5: 5, 6: 5, 7: 2, 8: 8, 9: 2}
    actual = Counter(map(tuple, find_near_duplicates(documents_df, config).collect()))
    assert actual == Counter((doc_id, expected_clusters[doc_id]) for doc_id, _ in rows)
    assert sorted(
        row.doc_id for row in drop_near_duplicates(documents_df, config).collect()
    ) == [2, 5, 8]
    assert max(sent) <= 8


def test_cjk_texts_are_compared_by_character(spark):
    rng = random.Random(6)
    text = random_cjk_text(rng, 200)
    rows = [
        (1, text),
        (2, f"{text[:100]}ABC{text[101:]}"),
        (3, text[:100] + random_cjk_text(rng, 100)),
    ]
    assert dict(find_near_duplicates(table(spark, rows)).collect()) == {
        1: 1,
        2: 1,
        3: 3,
    }


def test_deduplicates_edge_case_rows(spark):
    rows = [
        (1, "One two"),
        (2, "one  TWO\n"),
        (3, "one two three"),
        *edge_case_rows(9000),
    ]
    documents_df = table(spark, rows)
    duplicate_to_canonical = {2: 1, 9001: 9000, 9002: 9000}
    expected = Counter(
        (doc_id, duplicate_to_canonical.get(doc_id, doc_id)) for doc_id, _ in rows
    )
    assert Counter(map(tuple, find_near_duplicates(documents_df).collect())) == expected

    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected_id_counts = Counter(
        {doc_id for doc_id, _ in rows} - duplicate_to_canonical.keys()
    ) + Counter([None])
    assert (
        Counter(row.doc_id for row in deduplicated_df.select("doc_id").collect())
        == expected_id_counts
    )


def test_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(60)] + [
        (node, 150) for node in range(100, 150)
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    components = connected_components(
        table(spark, edges, "node bigint, other bigint")
    ).collect()
    assert dict(components) == smallest_connected(
        {node for edge in edges for node in edge}, edges
    )
