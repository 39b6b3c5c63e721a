from collections import Counter

import pytest

from cardsieve.llm import frames
from cardsieve.llm.frames import (
    KEY,
    bounded_sample,
    select_texts,
    with_key,
    with_salted_key,
    exclude_keys,
)
from tests.llm.corpora import table


@pytest.mark.parametrize(
    "bound, join", [(10, "BroadcastHashJoin"), (1, "ShuffledHashJoin")]
)
def test_broadcast_and_shuffle_joins_exclude_same_rows_without_sorting(
    spark, monkeypatch, capsys, bound, join
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", bound)
    excluded_rows = [(1, "a"), (1, "a"), (None, "b"), (2, None)]
    expected_rows = [(1, "b"), (0, "b"), (None, "a"), (3, None)]
    filtered_df = exclude_keys(
        table(spark, excluded_rows + expected_rows),
        with_key(table(spark, excluded_rows)),
    ).select("doc_id", "text")
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert join in plan and "Sort" not in plan
    assert Counter(map(tuple, filtered_df.collect())) == Counter(expected_rows)


def test_salting_limits_rows_per_key(spark):
    rows = (
        [(1, "a")] * 40 + [(None, "a")] * 40 + [(0, "a"), (2, "a"), (2, "a"), (3, "b")]
    )
    salted_rows = with_salted_key(select_texts(table(spark, rows))).collect()
    assert Counter((row.doc_id, row.text) for row in salted_rows) == Counter(rows)
    assert (
        max(Counter(tuple(row[name] for name in KEY) for row in salted_rows).values())
        <= frames.MAX_ROWS_PER_KEY
    )


def test_bounded_sample_is_unaffected_by_skewed_id(spark):
    def sample_ids(ids):
        df = table(spark, [(doc_id, "") for doc_id in ids]).select("doc_id")
        return [row.doc_id for row in bounded_sample(df, "doc_id", 50).collect()]

    baseline = sample_ids(range(600))
    assert (
        len(baseline) == 50
        and sample_ids([*range(600), *[baseline[0]] * 300]) == baseline
    )
