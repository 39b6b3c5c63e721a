"""Running totals, row numbers and ranks over groups of any size.

A window function processes each group in a single task. To avoid skew, large groups are range-partitioned
into segments of similar size. Windows run within each segment, and per-segment aggregates provide the
offsets for later ones. The input is scanned more than once, so it should be materialized or cheap to recompute.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lag,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from cardsieve.functions.constants import literal_array
from cardsieve.session import get_shuffle_task_count
from cardsieve.sources.tables import create_small_dataframe

SEGMENT = "_segment"

MIN_SEGMENT_ROWS = 4096
SEGMENTS_PER_TASK = 4
MAX_SEGMENTS = 65_536
SAMPLES_PER_SEGMENT = 32


@dataclass(frozen=True)
class RangePartitioner:
    """Range boundaries over (group columns, order columns), at most a few per task.

    Boundaries are computed once and embedded in the query plan as a literal, so segment assignment is
    deterministic across scans and retries. They affect only load balance, never the result.
    """

    key_type: StructType
    cuts: list[dict]

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        min_rows: int | None = None,
    ) -> RangePartitioner:
        """Use every 32nd key of a sorted sample as a boundary, but only where one group spans the whole stride.

        `min_rows` overrides `MIN_SEGMENT_ROWS`, for wide rows that warrant smaller segments.
        """
        keys = df.select(_key([*by, *order]).alias("key"))
        key_type = keys.schema["key"].dataType
        n_rows = df.count()
        n_segments = min(
            MAX_SEGMENTS, SEGMENTS_PER_TASK * get_shuffle_task_count(df.sparkSession)
        )
        segment_rows = max(min_rows or MIN_SEGMENT_ROWS, math.ceil(n_rows / n_segments))
        if n_rows <= segment_rows:
            return cls(key_type, [])

        stride = min(SAMPLES_PER_SEGMENT, segment_rows)

        def is_segment_boundary(key: Column, index: Column) -> Column:
            condition = (index > 0) & (index % stride == 0)
            for field in key_type.names[: len(by)]:
                condition &= key[field].eqNullSafe(get("keys", index - stride)[field])
            return condition

        sample_df = keys.sample(stride / segment_rows, seed=0).agg(
            sort_array(collect_list("key")).alias("keys")
        )
        boundaries_json = sample_df.select(
            to_json(F.filter("keys", is_segment_boundary))
        ).collect()[0][0]
        return cls(key_type, json.loads(boundaries_json))

    def leading_values(self) -> list:
        """Return the distinct values of the first key column across all boundaries."""
        return list({boundary.get(self.key_type.names[0]) for boundary in self.cuts})

    def of(self, *key: Column | str) -> Column:
        """Find a key's segment by binary search. For a key prefix, return the last segment it spans."""
        boundary_type = self.key_type[: len(key)].simpleString()
        boundaries = literal_array(self.cuts, boundary_type)
        steps = literal_array(
            [2**power for power in reversed(range(len(self.cuts).bit_length()))], "int"
        )

        def binary_search(target: Column) -> Column:
            def advance(acc: Column, step: Column) -> Column:
                return when(
                    get(boundaries, acc + step - 1) <= target, acc + step
                ).otherwise(acc)

            return aggregate(steps, lit(0), advance)

        # Pass the key as a lambda argument so it is evaluated once per row rather than once per step.
        return transform(array(_key(key).cast(boundary_type)), binary_search)[0]


def add_running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], counts: Sequence[str]
) -> DataFrame:
    """Add `running_<count>` (including the current row) and `total_<count>` within each group.

    `order` is ascending and must be unique within a group.
    """
    segmented_df, sort_keys, partitioner = _assign_segments(df, by, order)
    segment_window = Window.partitionBy(*by, SEGMENT).orderBy(*sort_keys)
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {f"running_{name}": F.sum(name).over(running_window) for name in counts}
    sums |= {f"total_{name}": F.sum(name).over(full_window) for name in counts}
    totals_df = segmented_df.withColumns(sums)
    if not partitioner.cuts:
        return totals_df.select(*df.columns, *sums)

    # Safe to broadcast: only split groups need offsets, so there are at most two rows per boundary.
    offsets_df = broadcast(_compute_segment_offsets(segmented_df, by, counts))
    return totals_df.join(
        offsets_df, struct(*by, SEGMENT) == col("_part"), "left"
    ).select(
        *df.columns,
        *[(col(name) + coalesce(f"_{name}", lit(0))).alias(name) for name in sums],
    )


def add_group_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Add a 0-based row number within each group by ascending `order`, which must have no ties."""
    totals_df = add_running_totals(df.withColumn("one", lit(1)), by, order, ["one"])
    return totals_df.select(*df.columns, (col("running_one") - 1).alias(name))


def add_global_row_number(
    df: DataFrame, order: Sequence[Column], name: str, step_name: str | None = None
) -> DataFrame:
    """Add a 0-based global row number by ascending `order`, which must have no ties.

    If `step_name` is set, also add the difference from the previous row in the first order column (a bigint).
    """
    segmented_df, sort_keys, partitioner = _assign_segments(df, [], order)
    first_key = col(sort_keys[0])
    sizes = [0] * (len(partitioner.cuts) + 1)
    max_keys = [None] * (len(partitioner.cuts) + 1)
    if partitioner.cuts:
        summary = segmented_df.groupBy(SEGMENT).agg(
            count("*"), F.max(first_key) if step_name else lit(None)
        )
        for segment_id, size, max_key in summary.collect():
            sizes[segment_id], max_keys[segment_id] = size, max_key

    segment_window = Window.partitionBy(SEGMENT).orderBy(*sort_keys)
    row_offsets = literal_array([0, *accumulate(sizes)], "bigint")
    new_columns = {
        name: get(row_offsets, SEGMENT) + row_number().over(segment_window) - 1
    }
    if step_name:
        filled_max_keys = accumulate(max_keys, lambda acc, x: acc if x is None else x)
        previous_max_key = get(
            literal_array([None, *filled_max_keys], "bigint"), SEGMENT
        )
        new_columns[step_name] = first_key - coalesce(
            lag(first_key).over(segment_window), previous_max_key
        )
    # Assign segments round-robin: hash partitioning so few would give some tasks twice the average load.
    partitioned_df = segmented_df.repartitionById(
        min(get_shuffle_task_count(df.sparkSession), len(sizes)), SEGMENT
    )
    return partitioned_df.withColumns(new_columns).select(*df.columns, *new_columns)


def add_rank(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add a 1-based int rank for reports, using `add_global_row_number`."""
    return add_global_row_number(df, order, name).withColumn(
        name, (col(name) + 1).cast("int")
    )


def rank_keys(
    results: DataFrame, key: str, key_values: Sequence[str], score: Column, name: str
) -> DataFrame:
    """Return one row per key in a short list, ranked from 1 by descending `score`, nulls last, ties by key.

    Keys missing from `results` get nulls.
    """
    keys = create_small_dataframe(
        results.sparkSession, [{key: value} for value in key_values], f"{key} string"
    )
    entry = struct(
        coalesce(-score, lit(math.inf)), col(key), struct(*results.columns).alias("row")
    )
    sorted_df = keys.join(results, key, "left").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    return sorted_df.select(posexplode("entries")).select(
        "col.row.*", (col("pos") + 1).alias(name)
    )


def _assign_segments(
    df: DataFrame, by: Sequence[str], order: Sequence[Column]
) -> tuple[DataFrame, list[str], RangePartitioner]:
    sort_keys = [f"_order{index}" for index in range(len(order))]
    keyed_df = df.withColumns(dict(zip(sort_keys, order)))
    partitioner = RangePartitioner.plan(keyed_df, by, sort_keys)
    return (
        keyed_df.withColumn(SEGMENT, partitioner.of(*by, *sort_keys)),
        sort_keys,
        partitioner,
    )


def _compute_segment_offsets(
    df: DataFrame, by: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Compute the offsets that turn each segment's running and total sums into group-level sums."""
    group_window = Window.partitionBy(*by).orderBy(SEGMENT)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segment_totals = df.groupBy(*by, SEGMENT).agg(
        *[F.sum(name).alias(name) for name in counts]
    )
    return segment_totals.select(
        struct(*by, SEGMENT).alias("_part"),
        count("*").over(full_window).alias("_parts"),
        *[
            F.sum(name).over(preceding_window).alias(f"_running_{name}")
            for name in counts
        ],
        *[
            (F.sum(name).over(full_window) - col(name)).alias(f"_total_{name}")
            for name in counts
        ],
    ).where(col("_parts") > 1)


def _key(fields: Sequence[Column | str]) -> Column:
    columns = [col(field) if isinstance(field, str) else field for field in fields]
    return struct(*[column.alias(f"k{index}") for index, column in enumerate(columns)])
