"""Benchmark contamination detection, including items whose parts have been reordered.

A *seed* is an n-gram of `min_match` words. Documents and benchmark items are joined on shared seeds, and candidate
pairs that could reach the threshold are scored by greedy string tiling. Document text is scanned once and never
shuffled: a Bloom filter of benchmark seeds reduces each document to an *excerpt* of potentially matching words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    isnotnull,
    lag,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from cardsieve.llm.arrays import PrefixHashes, mix64, concat_ranges, merge_intervals
from cardsieve.llm.batches import Columns, add_columns, as_lists
from cardsieve.llm.frames import KEY, store, select_texts, with_key, exclude_keys
from cardsieve.llm.tiling import greedy_tiles
from cardsieve.llm.words import Characters, Words
from cardsieve.operators.groups import SaltedGroups

MIN_MATCH = 5
MIN_COVERAGE = 0.5

# Seeds shared by more items than this, such as question boilerplate, are used as join keys only when necessary.
COMMON_SEED_ITEMS = 8

# One 64-bit Bloom filter word per seed, up to 32 MB. Beyond that, more false positives reach the join; none are missed.
MAX_FILTER_WORDS = 1 << 22
_FILTER_SHIFTS = (34, 40, 46, 52, 58)

_ITEM = ["item_key", "item_hash"]
_SPANS = "array<struct<start: int, end: int>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_match: int = MIN_MATCH,
) -> DataFrame:
    """Find the benchmark items (item_id, text) leaked in each row of `documents` (doc_id, text).

    An item's coverage is the fraction of its words covered by tiles of at least `min_match` words anywhere in the
    document. Words are case-insensitive runs of letters and digits, or single kana or Han characters.

    Returns doc_id, contaminated, the best match's item_id and coverage (null and 0 if there is none), and matches.
    `matches` lists the items that reach `min_coverage` as (item_id, coverage, spans), ordered by descending coverage
    and then by ID. Spans locate the tiles in the document as code point offsets.

    Null text is treated as empty, and items shorter than `min_match` words never match. IDs may be null or repeated.
    Duplicate documents each produce a row, while benchmark items are deduplicated. Other columns are ignored.
    Either input may be empty.
    """
    excerpts, matches = _find_matches(documents, benchmark, min_coverage, min_match)
    match = struct("item_id", "coverage", "spans").alias("match")
    ranked = sort_array(collect_list(struct(-col("coverage"), match)))["match"]
    best_match = get("matches", 0)
    return (
        excerpts.select("doc_id", *KEY)
        .join(matches.groupBy(*KEY).agg(ranked.alias("matches")), KEY, "left")
        .select(
            "doc_id",
            isnotnull("matches").alias("contaminated"),
            best_match["item_id"].alias("item_id"),
            coalesce(best_match["coverage"], lit(0.0)).alias("coverage"),
            coalesce("matches", array()).alias("matches"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_match: int = MIN_MATCH,
) -> DataFrame:
    """Drop the documents that `find_contamination` flags, preserving all columns."""
    return exclude_keys(
        documents, _find_matches(documents, benchmark, min_coverage, min_match)[1]
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, min_coverage: float, min_match: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's excerpt and the (document, item) pairs that reach `min_coverage`."""
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    items = with_key(
        select_texts(benchmark, "item_id").distinct(), "item_id"
    ).withColumnsRenamed(dict(zip(KEY, _ITEM)))
    tokenize = partial(_tokenize_items, min_match=min_match)
    item_schema = "pattern array<bigint>, seeds array<bigint>"
    items = store(
        add_columns(items, ["text"], tokenize, item_schema, keep=["item_id", *_ITEM])
    )

    extract = partial(
        _extract_excerpts, min_match=min_match, seed_filter=_build_bloom_filter(items)
    )
    excerpt_schema = f"seeds array<bigint>, tokens array<bigint>, places {_SPANS}"
    excerpts = store(
        add_columns(
            with_key(select_texts(documents)),
            ["text"],
            extract,
            excerpt_schema,
            keep=["doc_id", *KEY],
        )
    )
    candidates = excerpts.where(size("seeds") > 0).dropDuplicates(KEY)

    hits = SaltedGroups(
        candidates.select(*KEY, explode(array_distinct("seeds")).alias("seed")),
        ["seed"],
        KEY,
    )
    overlaps = (
        hits.look_up(_build_seed_index(items, min_coverage, min_match))
        .groupBy(*KEY, *_ITEM, "lacking")
        .count()
    )
    pairs = store(
        overlaps.where(col("count") * min_match >= col("lacking")).select(*KEY, *_ITEM)
    )
    pairs = (
        SaltedGroups(pairs, _ITEM, KEY)
        .look_up(items.drop("seeds"))
        .join(candidates, KEY)
    )
    score_pairs = partial(_tile_pairs, min_match=min_match)
    score_schema = f"coverage double, spans {_SPANS}"
    scored_pairs = add_columns(
        pairs,
        ["pattern", "tokens", "places"],
        score_pairs,
        score_schema,
        keep=[*KEY, "item_id"],
    )
    return excerpts, scored_pairs.where(col("coverage") >= min_coverage)


def _build_seed_index(
    items: DataFrame, min_coverage: float, min_match: int
) -> DataFrame:
    """Build a seed-to-item inverted index. `lacking` is the word count that an item's indexed seeds must still cover.

    An item's common seeds are pruned as long as they cannot reach the threshold on their own, so no match is lost.
    """
    required_words = size("pattern") * min_coverage - 1e-9
    seeds = items.select(
        *_ITEM,
        required_words.alias("needed"),
        posexplode("seeds").alias("place", "seed"),
    )
    flagged = SaltedGroups(seeds, ["seed"], _ITEM).with_totals(
        common=count("*") > COMMON_SEED_ITEMS
    )
    window = Window.partitionBy(*_ITEM, "common").orderBy("place")
    new_words = least(col("place") - lag("place").over(window), lit(min_match))
    coverage = flagged.withColumn("new_words", new_words).withColumn(
        "reach", F.sum("new_words").over(window)
    )
    is_pruned = col("common") & (col("reach") < col("needed"))
    pruned_words = F.max(when(is_pruned, col("reach")).otherwise(0)).over(
        Window.partitionBy(*_ITEM)
    )
    return (
        coverage.withColumn("lacking", col("needed") - pruned_words)
        .where(~is_pruned)
        .select("seed", *_ITEM, "lacking")
    )


def _build_bloom_filter(items: DataFrame) -> Broadcast:
    """Build and broadcast a blocked Bloom filter. A seed's low bits select a word; its high bits, five bits in it."""
    seeds = items.select(explode("seeds").alias("seed"))
    bitset = np.zeros(min(1 << seeds.count().bit_length(), MAX_FILTER_WORDS), np.int64)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _FILTER_SHIFTS
        )
    )
    block_masks = (
        seeds.groupBy(pmod("seed", lit(len(bitset)))).agg(bit_or(bitmask)).toArrow()
    )
    bitset[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return items.sparkSession.sparkContext.broadcast(bitset.view(np.uint64))


def _hash_seeds(words: Words, min_match: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting word index of each seed."""
    seed_starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - min_match + 1, 0)
    )
    return (
        mix64(PrefixHashes(words.hashes).windows(min_match)[seed_starts]),
        seed_starts,
    )


def _tokenize_items(texts: pa.Array, min_match: int) -> Columns:
    words = Characters.of(texts).words()
    seeds, seed_starts = _hash_seeds(words, min_match)
    return {
        "pattern": as_lists(words.hashes.view(np.int64), words.bounds),
        "seeds": as_lists(
            seeds.view(np.int64), np.searchsorted(seed_starts, words.bounds)
        ),
    }


def _extract_excerpts(
    texts: pa.Array, min_match: int, seed_filter: Broadcast
) -> Columns:
    """Extract seeds that pass the Bloom filter and the words they cover. Each run of words ends with a sentinel 0."""
    characters = Characters.of(texts)
    words = characters.words()
    seeds, seed_starts = _hash_seeds(words, min_match)
    for shift in _FILTER_SHIFTS:
        is_bit_set = (
            seed_filter.value[seeds & (len(seed_filter.value) - 1)]
            >> (seeds >> shift & 63)
            & 1
            == 1
        )
        seeds = seeds[is_bit_set]
        seed_starts = seed_starts[is_bit_set]

    # Offset positions by the document index so that intervals never merge across documents.
    shifted_bounds = words.bounds + np.arange(len(words.bounds))
    shifted_starts = (
        seed_starts + np.searchsorted(words.bounds, seed_starts, "right") - 1
    )
    starts, ends = merge_intervals(shifted_starts, shifted_starts + min_match)
    positions = concat_ranges(starts, ends - starts + 1)
    sentinel_idx = np.cumsum(ends - starts + 1) - 1
    positions[sentinel_idx] -= 1
    doc_idx = np.searchsorted(shifted_bounds, positions, "right") - 1
    word_idx = positions - doc_idx
    offset = characters.bounds[doc_idx]
    bounds = np.searchsorted(positions, shifted_bounds)
    tokens = words.hashes.view(np.int64)[word_idx]
    tokens[sentinel_idx] = 0
    return {
        "seeds": as_lists(
            seeds.view(np.int64), np.searchsorted(seed_starts, words.bounds)
        ),
        "tokens": as_lists(tokens, bounds),
        "places": as_lists(
            {
                "start": words.starts[word_idx] - offset,
                "end": words.ends[word_idx] - offset,
            },
            bounds,
        ),
    }


def _tile_pairs(
    patterns: pa.Array, tokens: pa.Array, places: pa.Array, min_match: int
) -> Columns:
    coverage, spans = [], []
    for pattern, excerpt, token_spans in zip(patterns, tokens, places):
        tiles = greedy_tiles(
            pattern.values.to_numpy(), excerpt.values.to_numpy(), min_match
        )
        starts, ends = (field.to_numpy() for field in token_spans.values.flatten())
        coverage.append(sum(tile.length for tile in tiles) / len(pattern))
        spans.append(
            sorted(
                (starts[tile.text_start], ends[tile.text_start + tile.length - 1])
                for tile in tiles
            )
        )
    return {"coverage": coverage, "spans": spans}
