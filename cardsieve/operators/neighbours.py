"""A k-nearest-neighbour self-join that avoids a cross join.

Points are spatially partitioned into cells of about a thousand. Each point first searches its own cell to
get an upper bound on its search radius (`reach`). It is then shuffled only to the cells within that radius,
each of which returns at most k candidates. Beyond `MAX_CELLS`, tasks subdivide their cells locally.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, row_number, when

from cardsieve.functions.chance import uniform_fraction
from cardsieve.functions.numeric import quantize
from cardsieve.operators import neighbour_cells
from cardsieve.operators.groups import SaltedGroups
from cardsieve.operators.neighbour_cells import TIE_DECIMALS, CellTree
from cardsieve.session import get_shuffle_task_count, run_concurrently
from cardsieve.sources.scratch import materialize

# Serialize the NumPy kernels with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(neighbour_cells)

DEFAULT_NEIGHBOURS = 5
EXACT = 1.0
APPROXIMATE = 0.5

# Small inputs are still split into a few cells for parallelism.
FEW_CELLS = 8
MIN_CELL_ROWS = 64
CELL_ROWS = 1024
MAX_CELLS = 32_768
SAMPLES_PER_CELL = 24

_PAIR_SCHEMA = "row_id bigint, neighbour_row_id bigint, distance double"


def find_nearest_neighbours(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    k: int = DEFAULT_NEIGHBOURS,
    reach_share: float = EXACT,
) -> DataFrame:
    """Return each row's `k` nearest other rows as (row_id, neighbour_rank, neighbour_row_id, distance).

    Distance is Euclidean over `numeric` and the one-hot encoding of the `categorical` level codes; ties go
    to the lower row_id. A `reach_share` below 1 gives an approximate search over far fewer cells. Reported
    distances are still exact, and the k-th is at most 1 / `reach_share` times the true k-th distance.
    """
    point = array(*[col(name).cast("double") for name in (*numeric, *categorical)])
    points = df.select("row_id", point.alias("point"))

    # Among duplicate points, only the first k + 1 can be a neighbour, and the last of those has the same
    # neighbours as all later ones. Dropping the rest means a large duplicate group never has to fit in one cell.
    duplicate_rank = row_number().over(Window.partitionBy("point").orderBy("row_id"))
    capped_df = materialize(
        points.withColumn("copy_no", duplicate_rank).where(col("copy_no") <= k + 1)
    )
    n_points, n_capped_groups = capped_df.agg(
        count("*"), count_if(col("copy_no") > k)
    ).collect()[0]

    rank_window = Window.partitionBy("row_id").orderBy(
        quantize(col("distance"), TIE_DECIMALS), "neighbour_row_id"
    )
    knn_df = (
        _find_candidate_pairs(
            capped_df.drop("copy_no"), n_points, len(numeric), k, reach_share
        )
        .select(
            "row_id",
            row_number().over(rank_window).alias("neighbour_rank"),
            "neighbour_row_id",
            "distance",
        )
        .where(col("neighbour_rank") <= k)
    )
    if not n_capped_groups:
        return knn_df
    group_knn_df = (
        capped_df.where(col("copy_no") > k)
        .join(knn_df, "row_id")
        .withColumnRenamed("row_id", "stand_in")
    )
    duplicates_df = SaltedGroups(points, ["point"], ["row_id"]).look_up(group_knn_df)
    return knn_df.union(
        duplicates_df.where(col("row_id") > col("stand_in")).select(*knn_df.columns)
    )


def _find_candidate_pairs(
    points: DataFrame, n_points: int, n_numeric: int, k: int, reach_share: float
) -> DataFrame:
    """Return each point's k nearest candidates from its own cell and from every cell it is routed to."""
    spark = points.sparkSession
    tree = _build_cell_tree(points, n_points, n_numeric)
    members = points.mapInArrow(
        partial(neighbour_cells.assign_cells, tree=tree),
        "row_id bigint, point array<double>, cell int",
    )
    members, options = materialize(members), {
        "n_numeric": n_numeric,
        "k": k,
        "cell_rows": CELL_ROWS,
    }

    def search(queries: DataFrame) -> DataFrame:
        return (
            members.unionByName(queries, allowMissingColumns=True)
            .repartition(get_shuffle_task_count(spark), "cell")
            .sortWithinPartitions("cell", col("reach").isNotNull())
            .mapInArrow(partial(neighbour_cells.search_cells, **options), _PAIR_SCHEMA)
        )

    local_pairs = search(members.withColumn("reach", lit(math.inf)))
    if len(tree.axis) == 1:
        return local_pairs
    local_pairs, (lows, highs) = run_concurrently(
        spark, partial(materialize, local_pairs), lambda: tree.enclose(_boxes(members))
    )

    radius_df = local_pairs.groupBy("row_id").agg(
        when(count("*") == k, F.max("distance")).alias("reach")
    )
    remote_queries = (
        members.join(radius_df, "row_id", "left")
        .fillna({"reach": math.inf})
        .repartition(get_shuffle_task_count(spark))
    )
    route = partial(
        neighbour_cells.route_visits,
        tree=tree,
        lows=lows,
        highs=highs,
        reach_share=reach_share,
    )
    return local_pairs.union(
        search(remote_queries.mapInArrow(route, remote_queries.schema))
    )


def _build_cell_tree(points: DataFrame, n_points: int, n_numeric: int) -> CellTree:
    """Build the k-d tree from a bounded sample. In an exact search, the layout affects cost but not results."""
    n_cells = min(
        MAX_CELLS, max(n_points // CELL_ROWS, min(FEW_CELLS, n_points // MIN_CELL_ROWS))
    )
    sample = np.empty((0, 0))
    if n_cells > 1:
        # Sample by a hash of the id, so that approximate results are also independent of storage order.
        is_sampled = (
            uniform_fraction(col("row_id"), 0, "cells")
            < n_cells * SAMPLES_PER_CELL / n_points
        )
        sample = np.array(list(points.where(is_sampled).toArrow()["point"].to_numpy()))
    return CellTree.grow(sample, n_numeric, leaf_size=SAMPLES_PER_CELL * 3 // 2)


def _boxes(members: DataFrame) -> list[tuple[int, list, list]]:
    """Collect each cell's bounding box to the driver (at most about `MAX_CELLS` rows)."""
    box = Summarizer.metrics("min", "max").summary(array_to_vector("point"))
    return [
        (cell, low.toArray(), high.toArray())
        for cell, (low, high) in members.groupBy("cell").agg(box).collect()
    ]
