"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from cardsieve.llm.frames import store
from cardsieve.operators.groups import SaltedGroups


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Return (node, component) for an edge list (node, other), labelling each component with its smallest node ID.

    Each iteration labels every node with the minimum-rank node among itself and its neighbours, then contracts nodes
    that share a label. The first iteration ranks by ID, which immediately resolves stars centred on their smallest
    node. Later ones rank by hash, keeping the iteration count logarithmic even for long paths. Each is materialised.
    """
    edges_df = graph_df.select("node", "other")
    label_dfs = []
    while not label_dfs or not edges_df.isEmpty():
        by_node = SaltedGroups(
            edges_df.union(edges_df.select("other", "node")), ["node"], ["other"]
        )
        label_dfs.append(
            store(by_node.summarise(component=_min_rank_neighbour(len(label_dfs))))
        )
        by_edge = by_node.attach(label_dfs[-1]).groupBy(
            least("node", "other"), greatest("node", "other")
        )
        edges_df = by_edge.agg(
            F.min("component").alias("node"), F.max("component").alias("other")
        )
        edges_df = store(
            edges_df.where(col("node") != col("other"))
            .select("node", "other")
            .distinct()
        )

    components_df = label_dfs.pop().select("node", "component")
    if not label_dfs:
        return components_df
    for prev_labels_df in reversed(label_dfs):
        by_label = SaltedGroups(
            prev_labels_df.select("node", col("component").alias("name")),
            ["name"],
            ["node"],
        )
        joined_df = by_label.look_up(
            components_df.withColumnRenamed("node", "name"), "left"
        )
        components_df = store(
            joined_df.select("node", coalesce("component", "name").alias("component"))
        )
    with_min_node_df = SaltedGroups(components_df, ["component"], ["node"]).with_totals(
        smallest=F.min("node")
    )
    return with_min_node_df.select("node", col("smallest").alias("component"))


def _min_rank_neighbour(iteration: int) -> Column:
    def rank(node: Column) -> Column:
        return xxhash64(lit(iteration), node) if iteration else node

    node, neighbour = col("node"), col("other")
    min_rank_node = when(rank(neighbour) < rank(node), neighbour).otherwise(node)
    return min_by(min_rank_node, rank(min_rank_node))
