"""Near-duplicate clustering using LSH on BagMinHash signatures, verified by exact weighted Jaccard similarity.

No step enumerates all pairs in a bucket, and bucket sizes are not capped:

1. Documents with the same bag of shingles are deduplicated, with the smallest id as their representative.
2. Representatives that match on a signature band share a bucket. Overlapping buckets are merged into *candidate
   groups* (the `family` column), so that each text is shuffled about once rather than once per band.
3. Each group is verified in one task, which returns only a spanning star of each cluster. An *oversized* group is
   split into blocks, with its most central member replicated to each; the members connected to it form the *core*.
4. The other members of an oversized group are *outliers*. Those with too many unique shingles to reach the threshold
   are pruned. If only a few outlier blocks (`stray_blocks`) remain, they are compared with all blocks of the group.
5. A group with more outliers, such as two large clusters or many small ones with a common passage, is split by its
   members' rarest shingles, which loses no edges. The subgroups go through steps 3 and 4 regardless of outlier count.
   Only there can the cost be superlinear: outliers times blocks, among texts that no rare shingle distinguishes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cardsieve.llm.arrays import sizes_to_bounds, draw, mix64, run_bounds, sums
from cardsieve.llm.bag_minhash import bag_minhash
from cardsieve.llm.batches import (
    SMALL_CHUNK_BYTES,
    Columns,
    add_columns,
    as_lists,
    iter_chunks,
    map_stream,
    iter_group_chunks,
)
from cardsieve.llm.components import connected_components
from cardsieve.llm.frames import (
    MAX_ROWS_PER_KEY,
    as_key_table,
    gathered,
    store,
    select_texts,
)
from cardsieve.llm.overlap import (
    shingle_occurrences,
    shingle_bags,
    cluster_similar_sets,
)
from cardsieve.llm.rare_shingles import rarest_shingles, filter_candidates
from cardsieve.operators.groups import SaltedGroups
from cardsieve.sources.tables import union_all

# Shuffling a group's texts this many times costs about as much as ranking all their shingles.
MAX_OUTLIER_BLOCKS = 4

_DIGEST = ["digest_high", "digest_low"]
_SKETCH_SCHEMA = (
    "digest_high bigint, digest_low bigint, size bigint, buckets array<bigint>"
)
_VERIFIED_SCHEMA = "family bigint, doc_id bigint, root bigint, size bigint, in_core boolean, text string"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents at the threshold share no band with probability (1 - threshold ** rows) ** bands: 3 in a million.
    A block holds about `block_documents` documents, or fewer if their total shingle count exceeds `block_shingles`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    block_documents: int = 2048
    block_shingles: int = 1 << 20

    def blocks(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed for a group's rows matching `condition`."""
        fraction = greatest(
            col("size") / self.block_shingles, lit(1 / self.block_documents)
        )
        return ceil(
            F.sum(when(condition, ceil(least(fraction, lit(1.0)) * 2**20)).otherwise(0))
            / 2**20
        )


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def find_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return doc_id and class_id, the smallest doc_id in its cluster, for each row (doc_id, text).

    Two documents share an edge if the weighted Jaccard similarity of their bags of shingles reaches the threshold,
    and clusters are the connected components. Words are split on whitespace, each kana or Han character counts as
    one word, and case is ignored.

    A text with too few words is a single shingle, so it matches only the same words. Null and empty texts form one
    cluster. All rows with the same id count as one document, which can match through any of its texts. Rows with a
    null id are not compared and get a null class_id. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_texts(documents)
    ids = texts.select("doc_id")
    clusters = _cluster_documents(texts, _max_rows_per_id(texts), likeness)
    clustered = (
        ids.dropna()
        .join(clusters, "doc_id", "left")
        .select("doc_id", coalesce("class_id", "doc_id"))
    )
    return clustered.union(ids.where(isnull("doc_id")).select("doc_id", "doc_id")).toDF(
        "doc_id", "class_id"
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep one row for the smallest doc_id in each cluster, plus all rows with a null id. All columns are preserved."""
    texts = select_texts(documents)
    max_rows = _max_rows_per_id(texts)
    duplicate_ids = (
        _cluster_documents(texts, max_rows, likeness)
        .where(col("doc_id") != col("class_id"))
        .select("doc_id")
    )
    rows = documents.select(
        col("doc_id").cast("bigint").alias("doc_id"), struct("*").alias("row")
    )
    rows_with_id = rows.where(isnotnull("doc_id"))
    if max_rows > 1:
        rows_with_id = rows_with_id.groupBy("doc_id").agg(
            min_by("row", xxhash64("row.text")).alias("row")
        )
    deduplicated = rows_with_id.join(as_key_table(duplicate_ids), "doc_id", "anti")
    return deduplicated.union(rows.where(isnull("doc_id"))).select("row.*")


def _max_rows_per_id(texts: DataFrame) -> int:
    return (
        texts.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )


def _cluster_documents(
    texts: DataFrame, max_rows_per_id: int, likeness: SimilarityConfig
) -> DataFrame:
    """Return doc_id and class_id for documents with at least one near duplicate."""
    edge_fn = (
        _find_edges
        if max_rows_per_id <= MAX_ROWS_PER_KEY
        else _find_edges_with_surrogate_ids
    )
    return connected_components(
        edge_fn(texts.where(isnotnull("doc_id")), likeness)
    ).toDF("doc_id", "class_id")


def _find_edges(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return edges between document ids (node, other) that span every cluster."""
    sketch_fn = partial(_sketch, likeness=likeness)
    sketches = store(
        add_columns(
            texts,
            ["text"],
            sketch_fn,
            _SKETCH_SCHEMA,
            keep=["doc_id"],
            chunk_bytes=SMALL_CHUNK_BYTES,
        )
    )
    by_digest = SaltedGroups(sketches, _DIGEST, ["doc_id"])
    representatives = store(
        by_digest.summarise(
            original=F.min("doc_id"), size=F.min("size"), buckets=first("buckets")
        )
    )

    members = _lsh_candidate_groups(
        representatives.withColumnRenamed("original", "doc_id")
    )
    verified = union_all(
        _verify_candidate_groups(members, texts, likeness, may_break_up=True)
    )

    exact_matches = by_digest.attach(representatives.drop("size", "buckets")).select(
        "doc_id", "original"
    )
    edges = verified.select("doc_id", "root").union(exact_matches).toDF("node", "other")
    return store(edges.where(col("node") != col("other")))


def _find_edges_with_surrogate_ids(
    texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Run `_find_edges` with a surrogate id per distinct row, so that rows sharing an id cannot overflow a block."""
    indexed = store(
        texts.distinct().withColumn("number", monotonically_increasing_id())
    )
    edges = _find_edges(indexed.select(col("number").alias("doc_id"), "text"), likeness)
    for endpoint, opposite in (("node", "other"), ("other", "node")):
        resolved = SaltedGroups(edges, [endpoint], [opposite]).look_up(
            indexed.select(col("number").alias(endpoint), "doc_id")
        )
        edges = store(
            resolved.select(col("doc_id").alias(endpoint), opposite).distinct()
        )
    return edges.where(col("node") != col("other"))


def _lsh_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Assign documents to candidate groups based on their LSH band buckets."""
    by_bucket = SaltedGroups(
        representatives.select("doc_id", "size", explode("buckets").alias("bucket")),
        ["bucket"],
        ["doc_id"],
    )
    buckets = by_bucket.summarise(pivot=F.min("doc_id"), pull=count("*"))
    return _merge_buckets(by_bucket.attach(buckets.where(col("pull") > 1)), apart=[])


def _split_candidate_groups(
    members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign members to smaller candidate groups, using each rare shingle of an outlier as a bucket.

    Small and large buckets are merged separately, or a chance match between two texts would regroup their clusters.
    """
    rare_shingles = rarest_shingles(
        members, likeness.shingle_words, keep=["size", "in_core"]
    )
    by_shingle = SaltedGroups(rare_shingles, ["family", "element"], ["doc_id"])
    buckets = by_shingle.summarise(
        pivot=F.min("doc_id"), pull=count("*"), settled=bool_and("in_core")
    )
    candidates = by_shingle.attach(buckets.where((col("pull") > 1) & ~col("settled")))
    scope = xxhash64("family", col("pull") > likeness.block_documents)
    return _merge_buckets(candidates.withColumn("scope", scope), apart=["scope"])


def _merge_buckets(entries: DataFrame, apart: list[str]) -> DataFrame:
    """Merge overlapping buckets into candidate groups, returning family, doc_id, size and pull.

    A bucket's pivot is its smallest doc_id. The bucket joins the group of the smallest pivot among all buckets that
    contain its own pivot and have the same values in the `apart` columns. `pull` is the total size of the buckets
    that assign the document to the group.
    """
    aggs = F.sum("pull").alias("pull"), F.max("size").alias("size")
    pivot_members = store(entries.groupBy(*apart, "pivot", "doc_id").agg(*aggs))
    group_lookup = (
        pivot_members.groupBy(*apart, "doc_id")
        .agg(xxhash64(*apart, F.min("pivot")))
        .toDF(*apart, "pivot", "family")
    )
    assigned = SaltedGroups(pivot_members, [*apart, "pivot"], ["doc_id"]).look_up(
        group_lookup
    )
    return store(assigned.groupBy("family", "doc_id").agg(*aggs))


def _verify_candidate_groups(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig, may_break_up: bool
) -> list[DataFrame]:
    """Return DataFrames whose (doc_id, root) edges together connect all near duplicates within each group."""
    verified = [
        _verify(
            _blocks(members, likeness).hint("shuffle_hash").join(texts, "doc_id"),
            likeness,
        )
    ]
    oversized = verified[0].where(isnotnull("text"))
    if oversized.where(~col("in_core")).isEmpty():
        return verified

    oversized = _with_block_counts(
        filter_candidates(oversized, likeness.threshold, likeness.shingle_words),
        likeness,
    )
    has_few_outliers = col("stray_blocks") <= MAX_OUTLIER_BLOCKS
    if may_break_up and not (to_split := oversized.where(~has_few_outliers)).isEmpty():
        subgroups = _split_candidate_groups(to_split, likeness)
        subgroup_texts = to_split.select("doc_id", "text").distinct()
        verified += _verify_candidate_groups(
            subgroups, subgroup_texts, likeness, may_break_up=False
        )
        oversized = oversized.where(has_few_outliers)
    return [*verified, _verify(_build_outlier_tiles(oversized), likeness)]


def _blocks(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Hash-partition each group into blocks, replicating its centre to every block.

    `keep_text` flags one copy of each text in an oversized group for retention.
    """
    groups = SaltedGroups(members, ["family"], ["doc_id"])
    centre = F.max(struct("pull", "doc_id"))["doc_id"]
    with_stats = groups.with_totals(blocks=likeness.blocks(lit(True)), centre=centre)
    primary_block = pmod(xxhash64("doc_id"), "blocks")
    all_blocks = sequence(lit(0), col("blocks") - 1)
    blocks = when(col("doc_id") == col("centre"), all_blocks).otherwise(
        array(primary_block)
    )
    keep_text = (col("blocks") > 1) & (col("block") == primary_block)
    return with_stats.withColumn("block", explode(blocks)).select(
        "family",
        "doc_id",
        "centre",
        xxhash64("family", "block").alias("tile"),
        keep_text.alias("keep_text"),
    )


def _with_block_counts(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Keep the members of groups that have outliers, and add each group's outlier and core block counts."""
    in_core = col("in_core")
    groups = SaltedGroups(members, ["family"], ["doc_id"])
    counts = groups.summarise(
        stray_blocks=likeness.blocks(~in_core), core_blocks=likeness.blocks(in_core)
    )
    return groups.attach(store(counts.where(col("stray_blocks") > 0)))


def _build_outlier_tiles(members: DataFrame) -> DataFrame:
    """Pair each outlier block with every other block in its group. Core blocks need no comparison with each other."""
    in_core = col("in_core")
    outlier_blocks = col("stray_blocks")
    core_blocks = col("core_blocks")
    id_hash = xxhash64("doc_id")
    block = when(in_core, outlier_blocks + pmod(id_hash, core_blocks)).otherwise(
        pmod(id_hash, outlier_blocks)
    )
    partners = sequence(
        lit(0),
        when(in_core, outlier_blocks).otherwise(outlier_blocks + core_blocks) - 1,
    )
    paired = members.withColumn("partner", explode(partners))
    tile = xxhash64("family", least(block, "partner"), greatest(block, "partner"))
    return paired.where(
        (col("partner") != block) | (outlier_blocks + core_blocks == 1)
    ).select(
        "family",
        "doc_id",
        col("family").alias("centre"),
        tile.alias("tile"),
        lit(False).alias("keep_text"),
        "text",
    )


def _verify(tiles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    return store(
        map_stream(
            gathered(tiles, "tile"),
            partial(_verify_tiles, likeness=likeness),
            _VERIFIED_SCHEMA,
        )
    )


def _sketch(texts: pa.Array, likeness: SimilarityConfig) -> Columns:
    """Compute the 128-bit digest, size and signature band hashes of each text's bag of shingles."""
    shingles, text_ids, counts = shingle_bags(texts, likeness.shingle_words)
    bounds = run_bounds(text_ids)
    signature_size = likeness.bands * likeness.rows
    signatures = bag_minhash(
        shingles, counts, text_ids, len(texts), signature_size
    ).astype(np.uint64)
    buckets = (
        draw(signatures, np.arange(signature_size))
        .reshape(-1, likeness.rows)
        .sum(axis=1)
    )
    entry_hashes = draw(shingles, counts)
    return {
        "digest_high": sums(entry_hashes, bounds).view(np.int64),
        "digest_low": sums(mix64(entry_hashes), bounds).view(np.int64),
        "size": sums(counts, bounds),
        "buckets": as_lists(
            buckets.view(np.int64), np.arange(len(texts) + 1) * likeness.bands
        ),
    }


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[Columns]:
    """Yield each member's root (the smallest connected id in its tile) and whether it is connected to the centre."""
    for rows in iter_group_chunks(batches, "tile"):
        rows = rows.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
        parts = (
            shingle_occurrences(chunk["text"], likeness.shingle_words)
            for chunk in iter_chunks([rows], SMALL_CHUNK_BYTES)
        )
        elements, sizes = map(
            np.concatenate,
            zip(*((part, np.bincount(text_ids)) for part, text_ids in parts)),
        )
        bounds = sizes_to_bounds(sizes)
        tile_bounds = run_bounds(rows["tile"].to_numpy())
        roots = np.empty(rows.num_rows, np.int64)
        for start, end in zip(tile_bounds[:-1], tile_bounds[1:]):
            offsets = bounds[start : end + 1]
            tile = elements[offsets[0] : offsets[-1]], offsets - offsets[0]
            roots[start:end] = start + cluster_similar_sets(*tile, likeness.threshold)
        ids = rows["doc_id"].to_numpy()
        yield {
            "family": rows["family"],
            "doc_id": ids,
            "root": ids[roots],
            "size": sizes,
            "in_core": np.isin(roots, roots[ids == rows["centre"].to_numpy()]),
            "text": pc.if_else(rows["keep_text"], rows["text"], None),
        }
