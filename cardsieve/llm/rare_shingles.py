"""Exact candidate filters for a family of similar texts, based on each shingle's document frequency in the family.

Two texts can match only if they share a minimum number of shingles. A text with too many unique shingles therefore
has no match, and two matching texts overlap in their rarest shingles (the prefix filter of Chaudhuri et al., 2006).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    greatest,
    lit,
    xxhash64,
)

from cardsieve.llm.arrays import mix64, run_bounds
from cardsieve.llm.batches import Columns, add_columns, as_lists, map_chunks
from cardsieve.llm.frames import store
from cardsieve.llm.overlap import shingle_occurrences
from cardsieve.operators.groups import SaltedGroups


def filter_candidates(
    members: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return the members (family, doc_id, size, text) that share enough shingles with their family to have a match.

    Adds `spare`: the maximum number of a member's shingles that can be missing from a matching text.
    """
    count_fn = partial(_count_document_frequencies, shingle_words=shingle_words)
    texts = members.select("family", "doc_id", "text")
    chunk_freqs = map_chunks(
        texts, count_fn, "family bigint, element bigint, doc_id bigint, holders bigint"
    )
    freqs = chunk_freqs.groupBy("family", "element").agg(
        F.sum("holders").alias("n"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = (
        freqs.where(col("n") == 1)
        .groupBy("family", "doc_id")
        .agg(count("*").alias("own"))
    )
    single_row_ids = (
        members.groupBy("family", "doc_id").count().where(col("count") == 1)
    )

    with_min_size = SaltedGroups(members, ["family"], ["doc_id"]).with_totals(
        smallest=F.min("size")
    )
    min_match_size = greatest("smallest", col("size") * threshold)
    min_overlap = ceil(
        (col("size") + min_match_size) * threshold / (1 + threshold) - 1e-6
    )
    stats = with_min_size.withColumn("spare", col("size") - min_overlap)
    stats = stats.join(
        unique_counts.join(single_row_ids, ["family", "doc_id"], "semi"),
        ["family", "doc_id"],
        "left",
    )
    return store(
        stats.where(coalesce("own", lit(0)) <= col("spare")).select(
            *members.columns, "spare"
        )
    )


def rarest_shingles(
    candidates: DataFrame, shingle_words: int, keep: list[str]
) -> DataFrame:
    """Return family, doc_id, element and `keep` for the shared shingles among each candidate's `spare` + 1 rarest."""
    columns = ["family", "doc_id", *keep]
    texts = candidates.withColumn("text_hash", xxhash64("text"))
    shingle_fn = partial(_list_elements, shingle_words=shingle_words)
    shingled = add_columns(
        texts,
        ["text"],
        shingle_fn,
        "element array<bigint>",
        keep=[*columns, "text_hash", "spare"],
    )
    groups = SaltedGroups(
        shingled.withColumn("element", explode("element")),
        ["family", "element"],
        ["doc_id"],
    )
    rarity_window = Window.partitionBy("family", "doc_id", "text_hash").orderBy(
        "holders", "element"
    )
    ranked = groups.with_totals(holders=count("*")).withColumn(
        "rarer", dense_rank().over(rarity_window) - 1
    )
    return store(
        ranked.where((col("rarer") <= col("spare")) & (col("holders") > 1)).select(
            *columns, "element"
        )
    )


def _list_elements(texts: pa.Array, shingle_words: int) -> Columns:
    elements, text_idx = shingle_occurrences(texts, shingle_words)
    return {"element": as_lists(elements.view(np.int64), run_bounds(text_idx))}


def _count_document_frequencies(rows: pa.RecordBatch, shingle_words: int) -> Columns:
    """Return the document frequency and a representative doc_id for each (family, element) in this chunk."""
    elements, row_idx = shingle_occurrences(rows["text"], shingle_words)
    families = rows["family"].to_numpy()
    keys = mix64(elements) + mix64(families.view(np.uint64))[row_idx]
    order = np.argsort(keys)
    group_bounds = run_bounds(keys[order])
    representatives = order[group_bounds[:-1]]
    return {
        "family": families[row_idx[representatives]],
        "element": elements[representatives].view(np.int64),
        "doc_id": rows["doc_id"].to_numpy()[row_idx[representatives]],
        "holders": np.diff(group_bounds),
    }
