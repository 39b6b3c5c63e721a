"""Helpers for running vectorised code on executors over size-bounded Arrow chunks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.llm.arrays import sizes_to_bounds, run_bounds
from cardsieve.sources.package import ship_package

CHUNK_BYTES = 1 << 20
# For operations that allocate many per-character arrays and do not benefit from larger batches.
SMALL_CHUNK_BYTES = 1 << 18

Columns = Mapping[str, Any]


def map_stream(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `work` to each partition's record batches to produce rows of `schema`. Omitted columns are null."""
    ship_package(df.sparkSession)
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.mapInArrow(
        partial(_as_batches, work=work, schema=to_arrow_schema(output_schema)),
        output_schema,
    )


def map_chunks(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `work` to chunks of about `chunk_bytes`, so memory usage grows only with the largest row."""
    return map_stream(
        df, lambda batches: map(work, iter_chunks(batches, chunk_bytes)), schema
    )


def add_columns(
    df: DataFrame,
    input_cols: list[str],
    work: Callable[..., Columns],
    added_ddl: str,
    keep: Iterable[str] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the `keep` columns (all by default) plus those that `work` computes from the `input_cols` arrays.

    As with `withColumns`, an added column replaces an existing column of the same name.
    """
    fields = StructType.fromDDL(added_ddl)
    added_names = {name.lower() for name in fields.names}
    keep_cols = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in added_names
    ]
    input_df = df.select(
        *(
            "`" + name.replace("`", "``") + "`"
            for name in dict.fromkeys([*keep_cols, *input_cols])
        )
    )

    def transform(chunk: pa.RecordBatch) -> Columns:
        return {
            **{name: chunk[name] for name in keep_cols},
            **work(*(chunk[name] for name in input_cols)),
        }

    return map_chunks(
        input_df,
        transform,
        StructType([*(df.schema[name] for name in keep_cols), *fields]),
        chunk_bytes,
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose string, binary and list data exceeds `chunk_bytes` by at most one row."""
    for batch in batches:
        row_bytes = np.ones(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                row_bytes += 8 * column.value_lengths().fill_null(0).to_numpy().astype(
                    np.int64
                )
        chunk_bounds = run_bounds(sizes_to_bounds(row_bytes)[:-1] // chunk_bytes)
        for start, end in zip(chunk_bounds[:-1], chunk_bounds[1:]):
            yield batch.slice(start, end - start)


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Chunk rows already sorted by `key` without splitting a group. The caller must ensure group sizes are bounded."""
    buffer: list[pa.RecordBatch] = []
    for chunk in iter_chunks(batches):
        last_group_start = run_bounds(chunk[key].to_numpy())[-2]
        if last_group_start or (buffer and buffer[-1][key][-1] != chunk[key][0]):
            yield pa.concat_batches([*buffer, chunk.slice(0, last_group_start)])
            buffer = []
        buffer.append(chunk.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace") if text else ""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def as_lists(values: Any, bounds: np.ndarray) -> pa.ListArray:
    """Build a list array from flat `values` and offsets. A mapping of field names to arrays produces structs."""
    if isinstance(values, Mapping):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _as_batches(
    batches: Iterator[pa.RecordBatch], work: Callable, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in work(batches):
        if n_rows := len(next(iter(columns.values()), ())):
            arrays = [
                _as_array(columns.get(field.name, pa.nulls(n_rows)), field.type)
                for field in schema
            ]
            yield pa.record_batch(arrays, schema)


def _as_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
