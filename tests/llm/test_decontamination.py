import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm import decontamination
from cardsieve.llm.decontamination import drop_contaminated, find_contamination
from cardsieve.llm.tiling import greedy_tiles
from tests.checks import index_by_key
from tests.llm.corpora import edge_case_rows, random_text, table, random_cjk_text, words

BENCHMARK_SCHEMA = "item_id bigint, text string"
TOKEN_LISTS = st.lists(st.integers(1, 3), max_size=30)


def brute_force_tiles(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def get_match_length(pattern_start, text_start):
        matches = [
            left is not None and left == right
            for left, right in zip(pattern[pattern_start:], text[text_start:])
        ]
        return [*matches, False].index(False)

    while True:
        starts = [
            (i, j)
            for i, left in enumerate(pattern)
            for j, right in enumerate(text)
            if left and left == right
        ]
        neg_length, pattern_start, text_start = min(
            ((-get_match_length(*start), *start) for start in starts), default=(0, 0, 0)
        )
        if -neg_length < min_match:
            return tiles
        tiles.append((pattern_start, text_start, -neg_length))
        pattern[pattern_start : pattern_start - neg_length] = text[
            text_start : text_start - neg_length
        ] = [None] * -neg_length


@settings(deadline=None, database=None, max_examples=300)
@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(pattern, text, min_match):
    actual = greedy_tiles(
        np.array(pattern, np.int64), np.array(text, np.int64), min_match
    )
    assert actual == brute_force_tiles(pattern, text, min_match)


@pytest.mark.parametrize(
    "filter_words", [1 << 22, 1], ids=["roomy filter", "full filter"]
)
def test_contamination_matches_all_pairs_tiling(spark, monkeypatch, filter_words):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    rng = random.Random(1)
    template = words(rng, 9)
    items = [template + words(rng, rng.randint(3, 25)) for _ in range(14)]

    def make_text_from_fragments():
        item, tokens = rng.choice(items), []
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(len(item))
            tokens += item[start : start + rng.randint(3, 14)] + words(
                rng, rng.randint(0, 3)
            )
        return tokens + template * (rng.random() < 0.3)

    texts = [make_text_from_fragments() for _ in range(120)]
    expected = {
        (doc_id, item_id): coverage
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (
            coverage := sum(tile[2] for tile in brute_force_tiles(item, text, 5))
            / len(item)
        )
        >= 0.5
    }
    benchmark_df = table(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    results = find_contamination(
        table(spark, enumerate(map(" ".join, texts))), benchmark_df
    ).collect()
    assert {
        (row.doc_id, match.item_id): match.coverage
        for row in results
        for match in row.matches
    } == expected
    assert len(results) == len(texts) and len(expected) > 20


def test_detects_reordered_passages_among_edge_case_rows(spark):
    rng = random.Random(2)
    first, second, third = (random_text(rng, 6) for _ in range(3))
    item = f"{first}. {second}? {third}"
    contaminated_text = f"😀 {third.upper()}, {random_text(rng, 30)}\n{first} {random_text(rng, 5)} {second}"
    rows = [
        (1, contaminated_text),
        (1, contaminated_text),
        (None, item),
        (2, first),
        *edge_case_rows(),
    ]
    items = [(7, item), (7, item), (8, item), (None, None), (3, ""), (4, "x")]
    documents_df = table(spark, rows)
    benchmark_df = table(spark, items, BENCHMARK_SCHEMA)

    results = find_contamination(documents_df, benchmark_df).collect()
    contaminated_rows = [row for row in results if row.contaminated]
    assert len(results) == len(rows) and sorted(
        str(row.doc_id) for row in contaminated_rows
    ) == ["1", "1", "None"]
    assert all(
        (row.item_id, row.coverage, len(row.matches)) == (7, 1.0, 2)
        for row in contaminated_rows
    )
    spans = next(row for row in contaminated_rows if row.doc_id).matches[0].spans
    assert [contaminated_text[start:end] for start, end in spans] == [
        third.upper(),
        first,
        second,
    ]

    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert (
        clean_df.columns == documents_df.columns and clean_df.count() == len(rows) - 3
    )


def test_detects_cjk_item_embedded_in_text(spark):
    rng = random.Random(3)
    item = random_cjk_text(rng, 40)
    rows = [
        (1, random_cjk_text(rng, 25) + item + random_cjk_text(rng, 25)),
        (2, item[:10] + random_cjk_text(rng, 80)),
    ]
    results_by_id = index_by_key(
        find_contamination(
            table(spark, rows), table(spark, [(7, item)], BENCHMARK_SCHEMA)
        ),
        "doc_id",
    )
    assert [
        (results_by_id[doc_id]["item_id"], results_by_id[doc_id]["coverage"])
        for doc_id in (1, 2)
    ] == [(7, 1.0), (None, 0.0)]


def test_empty_tables(spark):
    rows = [(1, "one two three four five six")]
    assert (
        find_contamination(
            table(spark, []), table(spark, rows, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert find_contamination(
        table(spark, rows), table(spark, [], BENCHMARK_SCHEMA)
    ).collect() == [(1, False, None, 0.0, [])]
