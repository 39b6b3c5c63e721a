"""Early stopping for boosted trees based on validation average precision.

MLlib's built-in early stopping monitors the loss and stops at the first round without improvement. This module
monitors the model selection metric instead, with configurable patience.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cardsieve.names import LABEL
from cardsieve.operators.fraud_scores import count_at_fraud_scores
from cardsieve.operators.ranking import Ranking
from cardsieve.sources.scratch import materialize, new_scratch_folder

BLOCK_ROUNDS = 50


@dataclass(frozen=True)
class CurvePoint:
    """Validation result after one boosting round. `pr_auc` is None if the validation set is missing a class."""

    boost_round: int
    pr_auc: float | None
    best_round_so_far: int


def quality_by_round(
    model: GBTClassificationModel, validation: DataFrame
) -> Iterator[float | None]:
    """Yield the validation average precision after each boosting round.

    A single scan materializes every row's margins, with one column per block of rounds. Each block is evaluated
    lazily, when the caller reaches it.
    """
    starts = range(0, model.getNumTrees, BLOCK_ROUNDS)
    margins = _staged_margins(validation.sparkSession, model, vector_to_array("leaves"))
    scored_df = model.transform(validation, {model.leafCol: "leaves"}).select(
        LABEL, margins.alias("margins")
    )
    blocks = [
        F.slice("margins", start + 1, BLOCK_ROUNDS).alias(f"from_{start}")
        for start in starts
    ]
    margins_df = materialize(scored_df.select(LABEL, *blocks))
    for start in starts:
        ranking = Ranking(
            count_at_fraud_scores(margins_df, f"from_{start}"), ["position"]
        )
        pr_auc_by_position = dict(
            ranking.areas().select("position", "pr_auc").collect()
        )
        yield from map(
            pr_auc_by_position.get, range(min(BLOCK_ROUNDS, model.getNumTrees - start))
        )


def apply_early_stopping(
    pr_aucs: Iterable[float | None], patience: int
) -> list[CurvePoint]:
    """Return the validation curve, stopping once `patience` rounds pass without improvement."""
    curve, best_round = [], 1
    for boost_round, pr_auc in enumerate(pr_aucs, 1):
        if curve and pr_auc is not None and pr_auc > curve[best_round - 1].pr_auc:
            best_round = boost_round
        curve.append(CurvePoint(boost_round, pr_auc, best_round))
        if boost_round - best_round >= patience:
            break
    return curve


def truncate_model(
    spark: SparkSession, model: GBTClassificationModel, count: int
) -> GBTClassificationModel:
    """Keep the first `count` trees by editing the saved model, whose format stays readable across Spark releases."""
    if count == model.getNumTrees:
        return model
    source_dir = new_scratch_folder(spark)
    truncated_dir = new_scratch_folder(spark)
    model.save(source_dir.path)
    for name in ("data", "treesMetadata"):
        trees_df = spark.read.parquet((source_dir / name).path)
        truncated_dir.write_table(name, trees_df.where(trees_df[0] < count))
    metadata = json.loads(
        spark.read.text((source_dir / "metadata").path).first().value
    ) | {"numTrees": count}
    (truncated_dir / "metadata" / "part-00000").write_bytes(
        json.dumps(metadata).encode()
    )
    return GBTClassificationModel.load(truncated_dir.path)


def _staged_margins(
    spark: SparkSession, model: GBTClassificationModel, leaves: Column
) -> Column:
    """Return cumulative sums of each row's weighted leaf values. Uses a UDF, as SQL has no linear-time equivalent."""
    model_dir = new_scratch_folder(spark)
    model.save(model_dir.path)
    # Leaf indices follow node ID order within each tree.
    leaves_df = (
        spark.read.parquet((model_dir / "data").path)
        .select("treeID", "nodeData.*")
        .where("leftChild = -1")
    )
    table = leaves_df.orderBy("treeID", "id").select("treeID", "prediction").toArrow()
    tree_ids = table["treeID"].to_numpy()
    n_trees = model.getNumTrees
    leaf_values = table["prediction"].to_numpy() * np.array(model.treeWeights)[tree_ids]
    tree_offsets = np.searchsorted(tree_ids, np.arange(n_trees))

    @arrow_udf("array<double>")
    def running_sums(leaf_indices: pa.Array) -> pa.Array:
        deltas = leaf_values[
            tree_offsets
            + leaf_indices.flatten().to_numpy().astype(np.int64).reshape(-1, n_trees)
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(leaf_indices) + 1) * n_trees, deltas.cumsum(axis=1).ravel()
        )

    return running_sums(leaves)
