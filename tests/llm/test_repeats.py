import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm import repeats
from cardsieve.llm.repeats import remove_repeats
from cardsieve.llm.suffix_sort import Suffixes
from tests.llm.corpora import edge_case_rows, random_text, table


def brute_force_remove_repeats(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            if substring_counts[text[start : start + min_length]] > 1:
                removed_mask[start : start + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(text), tuple(
            zip(boundaries[::2], boundaries[1::2])
        ), np.frombuffer(text, np.uint8)[~removed_mask].tobytes()


def assert_equals_brute_force(spark, rows, min_length, **options):
    results = remove_repeats(table(spark, rows), min_length, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in results
    ]
    assert Counter(actual) == Counter(brute_force_remove_repeats(rows, min_length))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=12, max_size=90),
    st.integers(2, 11),
    st.integers(1, 40),
)
@pytest.mark.parametrize(
    "options", [{}, {"base": 1}], ids=["sound hash", "hash that collides"]
)
def test_suffixes_are_sorted_in_byte_order(options, byte_values, depth, group_size):
    text = bytes(byte_values)
    starts = np.arange(len(text) - depth + 1)
    sorted_starts, is_repeat = Suffixes(
        np.frombuffer(text, np.uint8), depth, **options
    ).sort(starts, starts // group_size)
    sort_keys = [
        (start // group_size, text[start : start + depth]) for start in sorted_starts
    ]
    assert sorted(sorted_starts) == list(starts) and sort_keys == sorted(sort_keys)
    assert list(is_repeat) == [
        index > 0 for _, run in groupby(sort_keys) for index, _ in enumerate(run)
    ]


def test_match_boundaries_and_edge_case_rows(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, split_text, inner_repeat = (
        random_text(rng, 60)[:length] for length in (200, 199, 300, 250)
    )
    rows = [
        (1, f"<{at_threshold}>"),
        (2, f"[{at_threshold}]"),
        (3, f"<{below_threshold}>"),
        (4, f"[{below_threshold}]"),
        (5, at_threshold),
        (6, split_text[:150]),
        (7, split_text[150:]),
        (8, split_text),
        (9, f"{inner_repeat}|{random_text(rng, 9)}/{inner_repeat}"),
        (10, "b" * 200),
        (11, "c" * 201),
        (12, "é" + inner_repeat[::-1] + "à"),
        (13, "©" + inner_repeat[::-1] + "á"),
    ]
    assert_equals_brute_force(spark, rows + edge_case_rows(), 200)


def test_finds_all_repeats_with_salted_buckets_and_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PIECE_SUFFIXES", 37)
    rng = random.Random(2)
    shared_line = random_text(rng, 3)
    contexts = ["".join(rng.choices("ab", k=30)) for _ in range(300)]
    rows = [
        (doc_id, text[:15] + shared_line + text[15:] + random_text(rng, 9))
        for doc_id, text in enumerate(contexts)
    ]
    assert_equals_brute_force(
        spark,
        rows + [(400 + i, rows[0][1]) for i in range(150)],
        24,
        bucket_fragments=6,
    )


def test_empty_input(spark):
    assert remove_repeats(table(spark, [])).collect() == []


def test_heavily_duplicated_rows_do_not_exceed_bucket_size(spark, monkeypatch):
    bucket_sizes = []
    original_gathered = repeats.gathered

    def gathered_spy(fragments_df, key):
        bucket_sizes.extend(
            row[1] for row in fragments_df.groupBy(key).count().collect()
        )
        return original_gathered(fragments_df, key)

    monkeypatch.setattr(repeats, "gathered", gathered_spy)
    rng = random.Random(8)
    text_with_id, text_without_id, retained_text = (
        random_text(rng, 60) for _ in range(3)
    )
    rows = (
        [(1, text_with_id)] * 200
        + [(None, text_without_id)] * 200
        + [(2, retained_text + text_with_id), (3, retained_text[:150])]
    )
    results = remove_repeats(table(spark, rows), bucket_fragments=16).collect()
    assert len(results) == len(rows) and max(bucket_sizes) <= 16
    assert {(row.doc_id, bytes(row.kept).decode()) for row in results} == {
        (1, ""),
        (None, ""),
        (2, retained_text),
        (3, retained_text[:150]),
    }
