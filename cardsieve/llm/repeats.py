"""Exact substring deduplication using a suffix array built bucket by bucket.

A suffix's *anchor* is its minimizer: the short substring with the lowest hash in its `min_length`-byte prefix.
Suffixes with equal prefixes have the same anchor at the same offset, so each anchor's suffixes can be sorted
independently. Adjacent suffixes usually share an anchor and are shuffled together as one *fragment* of text.
A fragment's text is shuffled only if its anchor occurs more than once.

A skewed anchor with too many fragments for one bucket is salted. Each of its buckets marks its local duplicates and
forwards one suffix per distinct prefix to the next pass, which uses the whole prefix as the anchor.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from cardsieve.llm.arrays import (
    sizes_to_bounds,
    segment_ids,
    concat_ranges,
    run_bounds,
    true_runs,
    merge_intervals,
)
from cardsieve.llm.batches import (
    Columns,
    as_lists,
    flatten_bytes,
    map_chunks,
    map_stream,
    iter_group_chunks,
)
from cardsieve.llm.frames import (
    KEY,
    KEY_SCHEMA,
    gathered,
    store,
    select_texts,
    with_salted_key,
)
from cardsieve.llm.suffix_sort import Suffixes
from cardsieve.operators.groups import SaltedGroups
from cardsieve.sources.tables import union_all

MIN_LENGTH = 200
BUCKET_FRAGMENTS = 8192
PIECE_SUFFIXES = 1 << 15

# Each salted pass divides a suffix's duplicate count by the bucket size, so the final pass needs no salting.
_MAX_PASSES = 5

_SEGMENT_KEY = [*KEY, "origin"]
_FRAGMENT_SCHEMA = (
    f"{KEY_SCHEMA}, origin int, first int, count int, offset int, anchor bigint"
)
_SORT_OUTPUT_SCHEMA = f"{KEY_SCHEMA}, origin int, count int, data binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_fragments: int = BUCKET_FRAGMENTS,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs at another position.

    Takes doc_id and text. For each row, returns doc_id, n_bytes, removed (maximal byte ranges, end exclusive) and
    kept (the remaining UTF-8 bytes; a removal may split a multi-byte character). All occurrences are removed,
    including overlapping ones and those within one document. Matches never span document boundaries.

    Null text is treated as empty. Identical rows count as duplicates of each other, and ids may be null or duplicated.
    Long texts are searched in segments. Other columns are ignored, and empty input yields empty output.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    texts = (
        with_salted_key(select_texts(documents))
        .withColumn("data", col("text").cast("binary"))
        .drop("text")
    )
    repeated = _find_repeated_suffixes(
        _split_into_segments(texts, min_length), min_length, bucket_fragments
    )
    runs_by_text = repeated.groupBy(*KEY).agg(
        collect_set(struct("origin", "count")).alias("runs")
    )
    texts_with_runs = texts.join(runs_by_text.hint("shuffle_hash"), KEY, "left").select(
        "doc_id", "data", "runs"
    )
    return map_chunks(
        texts_with_runs, partial(_remove_spans, depth=min_length), _RESULT_SCHEMA
    )


def _split_into_segments(texts: DataFrame, depth: int) -> DataFrame:
    """Split texts into overlapping segments so that each suffix's prefix is fully contained in exactly one."""
    origins = sequence(lit(0), length("data") - depth, lit(PIECE_SUFFIXES))
    segment = substring("data", col("origin") + 1, lit(PIECE_SUFFIXES + depth - 1))
    return texts.withColumn(
        "origin", explode(when(length("data") >= depth, origins))
    ).withColumn("data", segment)


def _find_repeated_suffixes(
    pieces: DataFrame, depth: int, bucket_fragments: int
) -> DataFrame:
    """Return runs of `count` suffixes, starting at `origin`, whose prefixes also occur elsewhere."""
    run_dfs = []
    for pass_idx in range(_MAX_PASSES):
        anchor_length = depth if pass_idx else max(depth // 4, 1)
        fragments = store(
            map_chunks(
                pieces,
                partial(
                    _split_into_fragments, depth=depth, anchor_length=anchor_length
                ),
                _FRAGMENT_SCHEMA,
            )
        )
        local_duplicates = fragments.where(isnull("anchor"))
        run_dfs.append(
            local_duplicates.select(
                *KEY, (col("origin") + col("first")).alias("origin"), "count"
            )
        )

        limit = bucket_fragments if pass_idx + 1 < _MAX_PASSES else None
        buckets = gathered(
            _find_shared_fragments(
                pieces, fragments.where(isnotnull("anchor")), depth, limit
            ),
            "bucket",
        )
        sort_output = store(
            map_stream(
                buckets, partial(_sort_buckets, depth=depth), _SORT_OUTPUT_SCHEMA
            )
        )
        run_dfs.append(sort_output.where(isnotnull("count")).drop("data"))
        pieces = sort_output.where(isnotnull("data")).drop("count")
        if pieces.isEmpty():
            break
    return union_all(run_dfs)


def _find_shared_fragments(
    pieces: DataFrame, fragments: DataFrame, depth: int, limit: int | None
) -> DataFrame:
    """Return the text and sort bucket of every fragment that shares its anchor with another fragment."""
    anchors = SaltedGroups(fragments, ["anchor"], [*_SEGMENT_KEY, "first"])
    shared = anchors.attach(anchors.summarise(uses=count("*")).where(col("uses") > 1))
    n_salts = ceil(col("uses") / limit) if limit else lit(1)
    bucket = xxhash64("anchor", pmod(xxhash64("first", *_SEGMENT_KEY), n_salts))
    fragment_spec = struct(
        "first",
        "count",
        "offset",
        bucket.alias("bucket"),
        (n_salts > 1).alias("salted"),
    )
    specs_by_segment = store(
        shared.groupBy(*_SEGMENT_KEY).agg(collect_set(fragment_spec).alias("orders"))
    )
    return (
        pieces.join(specs_by_segment.hint("shuffle_hash"), _SEGMENT_KEY)
        .select(*_SEGMENT_KEY, "data", inline("orders"))
        .withColumn(
            "data", substring("data", col("first") + 1, col("count") + depth - 1)
        )
        .withColumn("origin", col("origin") + col("first"))
        .drop("first")
    )


def _split_into_fragments(
    pieces: pa.RecordBatch, depth: int, anchor_length: int
) -> Columns:
    """Split segments into distinct fragments, and report all copies of a duplicate as repeats with a null anchor."""
    data, bounds = flatten_bytes(pieces["data"])
    suffixes = Suffixes(data, depth)
    anchor_hashes = suffixes.hashes.windows(anchor_length)
    anchor_pos = _find_minimizers(anchor_hashes, depth - anchor_length + 1)
    splits = np.union1d(run_bounds(anchor_pos), bounds[:-1])
    ends = np.minimum(
        splits[1:], bounds[np.searchsorted(bounds, splits[:-1], "right")] - depth + 1
    )
    starts = splits[:-1][ends > splits[:-1]]
    ends = ends[ends > splits[:-1]]

    keep, duplicated = _deduplicate_fragments(
        suffixes, starts, ends - starts, np.zeros(len(starts), np.uint64)
    )
    dup_starts, dup_ends = merge_intervals(starts[duplicated], ends[duplicated])
    starts = np.concatenate([starts[keep], dup_starts])
    ends = np.concatenate([ends[keep], dup_ends])
    row = np.searchsorted(bounds, starts, "right") - 1
    return {
        **{name: pieces[name].take(row) for name in _SEGMENT_KEY},
        "first": starts - bounds[row],
        "count": ends - starts,
        "offset": anchor_pos[starts] - starts,
        "anchor": pa.array(
            anchor_hashes[anchor_pos[starts]].view(np.int64),
            mask=np.arange(len(row)) >= keep.sum(),
        ),
    }


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each window of `width` hashes, comparing the upper 32 bits."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size += step
    return minima.astype(np.uint32)


def _deduplicate_fragments(
    suffixes: Suffixes, starts: np.ndarray, counts: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of each bucket's representative and duplicated fragments. Hash matches are verified bytewise."""
    keys = (
        suffixes.hashes.between(starts, starts + counts + suffixes.depth - 1) + buckets
    )
    order = np.lexsort((counts, keys))
    is_candidate = (keys[order[1:]] == keys[order[:-1]]) & (
        counts[order[1:]] == counts[order[:-1]]
    )
    left = order[:-1][is_candidate]
    right = order[1:][is_candidate]
    # A fragment has at most `depth` suffixes, so the prefixes of its first and last suffixes cover it.
    last_starts = starts + counts - 1
    is_equal = suffixes.equal(starts[left], starts[right]) & suffixes.equal(
        last_starts[left], last_starts[right]
    )
    keep = np.ones(len(starts), bool)
    duplicated = np.zeros(len(starts), bool)
    keep[right[is_equal]] = False
    duplicated[left[is_equal]] = duplicated[right[is_equal]] = True
    return keep, duplicated


def _sort_buckets(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[Columns]:
    """Yield runs of repeated suffixes (with `count`) and segments forwarded by salted buckets (with `data`)."""
    for fragments in iter_group_chunks(batches, "bucket"):
        data, bounds = flatten_bytes(fragments["data"])
        repeated, forwarded = _mark_suffixes(Suffixes(data, depth), bounds, fragments)
        starts, ends = true_runs(repeated)
        yield {**_resolve_positions(fragments, bounds, starts), "count": ends - starts}
        starts, ends = true_runs(forwarded)
        segments = [
            data[start : end + depth - 1].tobytes() for start, end in zip(starts, ends)
        ]
        yield {**_resolve_positions(fragments, bounds, starts), "data": segments}


def _mark_suffixes(
    suffixes: Suffixes, bounds: np.ndarray, fragments: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over the data: repeated suffixes, and one suffix per distinct prefix in each salted bucket."""
    starts = bounds[:-1]
    counts = np.diff(bounds) - suffixes.depth + 1
    bucket = segment_ids(run_bounds(fragments["bucket"].to_numpy()))
    salted = fragments["salted"].to_numpy(zero_copy_only=False)
    keep, duplicated = _deduplicate_fragments(
        suffixes, starts, counts, bucket.astype(np.uint64)
    )
    repeated, forwarded = np.zeros((2, bounds[-1]), bool)
    repeated[concat_ranges(starts[duplicated], counts[duplicated])] = True
    forwarded[concat_ranges(starts[keep & salted], counts[keep & salted])] = True

    needs_sort = keep & (np.bincount(bucket, keep)[bucket] > 1)
    positions = concat_ranges(starts[needs_sort], counts[needs_sort])
    anchors = bucket * suffixes.depth + starts + fragments["offset"].to_numpy()
    by_bucket_and_offset = np.sort(
        (np.repeat(anchors[needs_sort], counts[needs_sort]) - positions) << 32
        | positions
    )
    suffix_array, is_repeat = suffixes.sort(
        by_bucket_and_offset & 0xFFFFFFFF, by_bucket_and_offset >> 32
    )
    repeated[suffix_array[is_repeat]] = repeated[suffix_array[:-1][is_repeat[1:]]] = (
        True
    )
    forwarded[suffix_array[is_repeat]] = False
    return repeated, forwarded


def _resolve_positions(
    fragments: pa.RecordBatch, bounds: np.ndarray, starts: np.ndarray
) -> Columns:
    """Map offsets in the concatenated fragment data to document keys and positions."""
    row = np.searchsorted(bounds, starts, "right") - 1
    origins = fragments["origin"].to_numpy()[row] + starts - bounds[row]
    return {**{name: fragments[name].take(row) for name in KEY}, "origin": origins}


def _remove_spans(texts: pa.RecordBatch, depth: int) -> Columns:
    data, bounds = flatten_bytes(texts["data"])
    runs = texts["runs"].flatten()
    row = segment_ids(
        sizes_to_bounds(texts["runs"].value_lengths().fill_null(0).to_numpy())
    )
    # Pad by one position between texts so that ranges from adjacent texts are not merged.
    offsets = bounds + np.arange(len(bounds))
    starts = offsets[row] + runs.field("origin").to_numpy()
    starts, ends = merge_intervals(
        starts, starts + runs.field("count").to_numpy() + depth - 1
    )
    range_bounds = np.searchsorted(starts, offsets)
    row = segment_ids(range_bounds)

    keep = np.ones(len(data), bool)
    keep[concat_ranges(starts - row, ends - starts)] = False
    kept_bounds = bounds - sizes_to_bounds(ends - starts)[range_bounds]
    buffers = [None, pa.py_buffer(kept_bounds), pa.py_buffer(data[keep])]
    return {
        "doc_id": texts["doc_id"],
        "n_bytes": np.diff(bounds),
        "removed": as_lists(
            {"start": starts - offsets[row], "end": ends - offsets[row]}, range_bounds
        ),
        "kept": pa.Array.from_buffers(pa.large_binary(), texts.num_rows, buffers),
    }
