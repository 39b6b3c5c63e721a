"""DataFrame helpers shared by the text operators: row keys, materialisation and bounded sampling."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from cardsieve.session import overridden, get_shuffle_task_count
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import require_columns

# Composite key that identifies rows even with null or duplicate ids. Rows with the same id and text share a key.
KEY = ["key_id", "key_hash"]
KEY_SCHEMA = "key_id bigint, key_hash bigint"

# Maximum skew factor tolerated when partitioning by id or key. Beyond it, rows need surrogate ids.
MAX_ROWS_PER_KEY = 2

# A hash table with this many keys takes about 20 MB.
MAX_BROADCAST_KEYS = 1 << 18

# Spark's default batch sizes assume narrow rows. A batch of texts takes tens of MB in the reader, and again on each
# side of the JVM-Python boundary, although the Python code only needs one chunk at a time.
SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def select_texts(frame: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select only the id (as bigint) and the text (null becomes empty), to avoid column name collisions."""
    require_columns(frame, [id_column, "text"])
    text = coalesce(col("text").cast("string"), lit(""))
    return frame.select(
        col(id_column).cast("bigint").alias(id_column), text.alias("text")
    )


def with_key(frame: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Add the `KEY` columns."""
    return frame.withColumns(dict(zip(KEY, _key_parts(frame, id_column))))


def with_salted_key(texts: DataFrame) -> DataFrame:
    """Like `with_key`, but salt skewed ids (including null) with unique row ids so that few rows share a key.

    The salted rows are materialised so that their keys are stable across task retries.
    """
    keyed = with_key(texts)
    skewed_ids = (
        keyed.groupBy("key_id")
        .count()
        .where(col("count") > MAX_ROWS_PER_KEY)
        .select("key_id")
    )
    if (skewed_ids := as_key_table(skewed_ids)).isEmpty():
        return keyed
    salted = keyed.join(skewed_ids, "key_id", "semi").withColumn(
        "key_hash", monotonically_increasing_id()
    )
    return keyed.join(skewed_ids, "key_id", "anti").unionByName(store(salted))


def exclude_keys(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `documents` against the keys in `excluded`, preserving all columns."""
    keys = as_key_table(excluded.select(*KEY).distinct())
    return documents.join(
        keys,
        [part == keys[name] for name, part in zip(KEY, _key_parts(documents))],
        "anti",
    )


def as_key_table(keys: DataFrame) -> DataFrame:
    """Materialise distinct keys for a join with texts.

    Small key sets are broadcast to avoid shuffling the texts. Larger ones use a shuffle hash join to avoid sorting.
    """
    materialised = store(keys)
    return (
        broadcast(materialised)
        if materialised.count() <= MAX_BROADCAST_KEYS
        else materialised.hint("shuffle_hash")
    )


def store(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory, clean up its shuffle files, and return the written copy."""
    with overridden(frame.sparkSession, _SHUFFLE_CLEANUP_CONF | SMALL_BATCH_CONF):
        return materialize(frame)


def collect_as_arrow(summary: DataFrame) -> pa.Table:
    """Collect a summary of texts to the driver as an Arrow table. The summary must be bounded in size."""
    with overridden(summary.sparkSession, SMALL_BATCH_CONF):
        return summary.toArrow()


def gathered(frame: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` across all tasks and sort within partitions, so rows with the same key are contiguous."""
    return frame.repartition(
        get_shuffle_task_count(frame.sparkSession), key
    ).sortWithinPartitions(key)


def bounded_sample(frame: DataFrame, id_column: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` distinct rows by hashing the id, so the result is deterministic across sessions."""
    hash_fraction = xxhash64(id_column) / 2.0**64 + 0.5
    oversample_rate = (2 * max_rows + 100) / max(frame.count(), 1)
    return (
        frame.where(hash_fraction <= oversample_rate)
        .distinct()
        .orderBy(hash_fraction, id_column)
        .limit(max_rows)
    )


def _key_parts(frame: DataFrame, id_column: str = "doc_id") -> tuple[Column, Column]:
    row_id = frame[id_column].cast("bigint")
    return coalesce(row_id, lit(0)), xxhash64(
        row_id, coalesce(frame["text"].cast("string"), lit(""))
    )
