import hashlib
import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm import pieces
from cardsieve.llm.piece_model import PieceModel
from cardsieve.llm.pieces import DEFAULT_MODEL, PieceTokenizer
from tests.llm.corpora import edge_case_rows, table

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "▁",
        "the",
        "in",
        "a" * 30,
        "\r",
        "\n",
        ");",
        "<s>",
        "<0x41>",
        "😀",
        "日本",
        "\0",
    ]
)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.lists(EDGE_CASE_FRAGMENTS, max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encode_matches_sentencepiece(model, texts):
    assert model.encode(texts).to_pylist() == model.library.encode(texts, num_threads=1)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.integers(0, 31_999)
        | st.integers(0, 270)
        | st.sampled_from([1, 2, 198, 172]),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, token_ids):
    assert model.decode(pa.array([token_ids, []], pa.list_(pa.int32()))) == [
        model.library.decode(token_ids),
        "",
    ]


def test_edge_case_rows_round_trip_with_every_row_validated(spark):
    rows = edge_case_rows()
    tokenizer = PieceTokenizer(spark, check_every=1)
    documents_df = table(
        spark,
        [(*row, "stale") for row in rows],
        "doc_id bigint, text string, ids string",
    )
    decoded_rows = (
        tokenizer.decode(tokenizer.encode(documents_df))
        .select("doc_id", "text", "size")
        .collect()
    )
    assert sorted(map(repr, map(tuple, decoded_rows))) == sorted(
        repr((doc_id, text or "", "other")) for doc_id, text in rows
    )


def test_empty_input_and_null_id_arrays(spark):
    tokenizer = PieceTokenizer(spark)
    assert tokenizer.round_trip(table(spark, [])).collect() == []
    token_ids_df = table(spark, [(None,), ([],), ([None],)], "ids array<int>")
    assert [row.text for row in tokenizer.decode(token_ids_df).collect()] == [""] * 3


def test_encode_raises_on_sentencepiece_mismatch(model_file, monkeypatch):
    monkeypatch.setattr(
        PieceModel, "encode", lambda self, texts: pa.array([[5]] * len(texts))
    )
    with pytest.raises(ValueError, match="differ"):
        pieces._encode(
            pa.array(["some text"]),
            "ids",
            SimpleNamespace(value=model_file),
            check_every=16,
        )
