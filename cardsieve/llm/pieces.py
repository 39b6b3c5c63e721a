"""SentencePiece encoding and decoding of DataFrame columns, validated against the sentencepiece library."""

import os
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from cardsieve.llm.batches import Columns, add_columns, as_strings
from cardsieve.llm.piece_model import PieceModel
from cardsieve.sources.folder import Folder

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20
CHECK_EVERY = 16

# Larger than the default chunk size, because per-chunk word deduplication saves more work on larger chunks.
_CHUNK_BYTES = 2 << 20


class PieceTokenizer:
    """Encodes and decodes with a BPE vocabulary, by default `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

    Every `check_every`-th row of each Arrow chunk is validated against the library, and a mismatch fails the job.
    A value of 1 validates all rows at about three times the cost. Rows are processed independently, so duplicate
    rows and other columns pass through, except that a column with the same name as the output is overwritten.
    Empty input yields empty output.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_path: str | None = None,
        check_every: int = CHECK_EVERY,
    ):
        path = (
            model_path
            or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).absolute().as_uri()
        )
        content = Folder(spark, path).read_bytes()
        if len(content) > MAX_MODEL_BYTES:
            raise ValueError(f"{path} is too large to be a vocabulary")
        self._options = {
            "model_file": spark.sparkContext.broadcast(content),
            "check_every": check_every,
        }

    def encode(self, df: DataFrame, text: str = "text", ids: str = "ids") -> DataFrame:
        """Replace the `text` column with its token `ids`, without BOS or EOS. Null and empty texts yield no ids."""
        passthrough_cols = [name for name in df.columns if name != text]
        encode_fn = partial(_encode, name=ids, **self._options)
        return add_columns(
            df, [text], encode_fn, f"`{ids}` array<int>", passthrough_cols, _CHUNK_BYTES
        )

    def decode(self, df: DataFrame, ids: str = "ids", text: str = "text") -> DataFrame:
        """Add a `text` column decoded from `ids`. A null list decodes to an empty string."""
        return add_columns(
            df, [ids], partial(_decode, name=text, **self._options), f"`{text}` string"
        )

    def round_trip(self, df: DataFrame) -> DataFrame:
        """Encode and decode in one pass, replacing the `text` column with `ids` and `decoded`.

        The decoded text equals the input unless the input contains U+2581, which the vocabulary treats as a space.
        """
        passthrough_cols = [name for name in df.columns if name != "text"]
        chunk_fn = partial(_round_trip, **self._options)
        return add_columns(
            df,
            ["text"],
            chunk_fn,
            "ids array<int>, decoded string",
            passthrough_cols,
            _CHUNK_BYTES,
        )


@lru_cache(maxsize=1)
def _model(content: bytes) -> PieceModel:
    return PieceModel(content)


def _encode(
    texts: pa.Array, name: str, model_file: Broadcast, check_every: int
) -> Columns:
    model = _model(model_file.value)
    strings = as_strings(texts)
    ids = model.encode(strings)
    sampled_ids = ids.take(np.arange(0, len(ids), check_every)).to_pylist()
    if sampled_ids != model.library.encode(strings[::check_every], num_threads=1):
        raise ValueError(
            "the ids differ from the library's; is this a BPE model without user-defined pieces?"
        )
    return {name: ids}


def _decode(
    ids: pa.Array, name: str, model_file: Broadcast, check_every: int
) -> Columns:
    model = _model(model_file.value)
    texts = model.decode(ids)
    for row, text in zip(
        ids.take(np.arange(0, len(ids), check_every)), texts[::check_every]
    ):
        if row.is_valid and text != (
            model.library.decode(row.values.drop_null().to_pylist()) or ""
        ):
            raise ValueError("the decoded text differs from the library's")
    return {name: texts}


def _round_trip(texts: pa.Array, model_file: Broadcast, check_every: int) -> Columns:
    encoded = _encode(texts, "ids", model_file, check_every)
    return {**encoded, **_decode(encoded["ids"], "decoded", model_file, check_every)}
