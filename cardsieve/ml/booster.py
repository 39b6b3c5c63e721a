"""MLlib-compatible gradient-boosted trees, trained with fewer and cheaper Spark jobs.

Rows are binned once and cached on the executors as bundled codes with their margins. Tasks aggregate histograms, and
the driver collects only those and the sample used to compute bin borders. The result is a standard MLlib model.
"""

from __future__ import annotations

import io
import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.ml.histograms import (
    ROOT,
    Block,
    Layout,
    BinnedPartition,
    Split,
    SparseHistogram,
    merge_histograms,
    tally,
)
from cardsieve.ml.model_files import METADATA_FILE, load_gbt_from_files
from cardsieve.ml.trees import GBTTrainer, Tree
from cardsieve.ml.workers import prepare_task
from cardsieve.sources.folder import Folder
from cardsieve.sources.package import ship_package
from cardsieve.sources.scratch import enable_checkpoints

# MLlib's minimum sample size for computing bin borders.
_MIN_BORDER_ROWS = 10_000
# With fewer partitions per task than this, task startup takes longer than the aggregation.
_TASK_PARTS = 2
# A task merges partitions into one block until it reaches this many rows.
_BLOCK_ROWS = 1_000_000
# Blocks are already binary. A serialized storage level would decompress and copy them on every pass.
_BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER
# Above this many tasks, histograms are partially aggregated before they are collected to the driver.
_MAX_DIRECT_TASKS = 64
# Local property that tells the tasks of a pass which nodes to compute histograms for.
_REQUEST_PROPERTY = "cardsieve.histogramRequest"

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


class HistogramBooster(GBTClassifier):
    """A `GBTClassifier` limited to 256 bins and one weight per class. Several binned partitions must fit in a task.

    `featureSubsetStrategy` is 'all', 'sqrt' or a fraction. Model nodes store gains but not impurities.
    `on_binned` is called once the binned rows are cached, after which the dataset is only read for fault recovery.
    """

    on_binned: Callable[[], object] | None = None

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        spark = dataset.sparkSession
        ship_package(spark)
        enable_checkpoints(spark)
        is_validation = (
            col(self.getValidationIndicatorCol())
            if self.isSet("validationIndicatorCol")
            else lit(False)
        )
        input_df = dataset.select(
            vector_to_array(self.getFeaturesCol()).alias("values"),
            col(self.getLabelCol()).cast("byte").alias("label"),
            col(self.getWeightCol()).cast("double").alias("weight"),
            is_validation.alias("watched"),
        )
        attributes = (
            dataset.schema[self.getFeaturesCol()]
            .metadata.get("ml_attr", {})
            .get("attrs", {})
        )
        levels = {
            attr["idx"]: attr["num_vals"] for attr in attributes.get("nominal", ())
        }
        counts, weights, n_validation = _compute_class_stats(input_df)
        borders = self._borders(input_df.where("not watched"), sum(counts), levels)
        layout = Layout(
            widths=tuple(len(feature_borders) + 1 for feature_borders in borders),
            nominal=tuple(levels),
            class_weights=weights,
            total_weight=counts[0] * weights[0] + counts[1] * weights[1],
            row_share=self.getSubsamplingRate(),
            seed=self.getSeed(),
        )
        trainer = self._grower(layout, n_validation)
        blocks = _blocks(_parts(input_df, borders), layout)
        if blocks.getNumPartitions() == 1:
            # A single partition needs no cross-task aggregation, so the whole training loop runs in one task.
            (trees,) = blocks.map(
                lambda block: trainer.boost(_SingleBlock(block, layout))
            ).collect()
        else:
            with closing(
                _CachedBlocks(spark, blocks, layout, self.getCheckpointInterval())
            ) as cached_blocks:
                if self.on_binned:
                    blocks.count()
                    self.on_binned()
                trees = trainer.boost(cached_blocks)
        return self._model(spark, trees, borders)

    def _borders(
        self, train_df: DataFrame, n_rows: int, levels: Mapping[int, int]
    ) -> list[np.ndarray]:
        """Compute each feature's bin borders using MLlib's sample size. Nominal features get one bin per category."""
        if self.getMaxBins() > 256:
            raise ValueError("a feature can have at most 256 bins")
        fraction = min(1.0, max(self.getMaxBins() ** 2, _MIN_BORDER_ROWS) / n_rows)
        sample = (
            train_df.sample(fraction, self.getSeed())
            .select("values", "weight")
            .toArrow()
        )
        weights = sample["weight"].to_numpy()
        n_bins = min(self.getMaxBins(), n_rows)
        return [
            (
                np.arange(levels[feature] - 1) + 0.5
                if feature in levels
                else _quantile_borders(values, weights, n_bins)
            )
            for feature, values in enumerate(
                _to_feature_major(sample["values"].combine_chunks())
            )
        ]

    def _grower(self, layout: Layout, n_watched: int) -> GBTTrainer:
        n_features = len(layout.widths)
        strategy = self.getFeatureSubsetStrategy()
        subset_size = {"all": n_features, "sqrt": math.sqrt(n_features)}.get(
            strategy
        ) or float(strategy) * n_features
        return GBTTrainer(
            layout,
            rounds=self.getMaxIter(),
            learning_rate=self.getStepSize(),
            max_depth=self.getMaxDepth(),
            min_leaf_rows=self.getMinInstancesPerNode(),
            min_leaf_weight=self.getMinWeightFractionPerNode() * layout.total_weight,
            n_offered=math.ceil(subset_size),
            n_watched=n_watched,
            tolerance=self.getValidationTol(),
        )

    def _model(
        self, spark: SparkSession, trees: Sequence[Tree], borders: list[np.ndarray]
    ) -> GBTClassificationModel:
        """Build a model from the trees via MLlib's persistence format, which stays readable across Spark releases."""

        def to_metadata(
            class_name: str, settings: Mapping[str, Any], **extra: int
        ) -> str:
            header = {
                "class": f"org.apache.spark.ml.{class_name}",
                "timestamp": 0,
                "sparkVersion": spark.version,
            }
            params = {"paramMap": settings, "defaultParamMap": {"impurity": "variance"}}
            return json.dumps({"uid": self.uid, **header, **params, **extra})

        tree_metadata = to_metadata("regression.DecisionTreeRegressionModel", {})
        nodes = (
            [{"treeID": i, "nodeData": node} for node in _saved(tree, borders)]
            for i, tree in enumerate(trees)
        )
        weights = [
            {"treeID": i, "metadata": tree_metadata, "weights": tree.weight}
            for i, tree in enumerate(trees)
        ]
        param_map = {
            param.name: self.getOrDefault(param)
            for param in self.params
            if self.isSet(param)
        }
        metadata = to_metadata(
            "classification.GBTClassificationModel",
            param_map,
            numFeatures=len(borders),
            numTrees=len(trees),
        )
        return load_gbt_from_files(
            spark,
            {
                "data/part-00000.parquet": _as_parquet(nodes, _NODE_SCHEMA),
                "treesMetadata/part-00000.parquet": _as_parquet(
                    [weights], _TREE_SCHEMA
                ),
                METADATA_FILE: metadata.encode(),
            },
        )


class _CachedBlocks:
    """Blocks cached on the executors. Each round computes its blocks from the previous round's in its first pass.

    All passes of a round reuse one RDD, because creating it costs the driver more than the rest of a pass.
    """

    def __init__(
        self, spark: SparkSession, blocks: RDD, layout: Layout, checkpoint_interval: int
    ):
        self._spark = spark
        self._layout = layout
        self._checkpoint_interval = checkpoint_interval
        self._blocks = blocks.persist(_BLOCK_STORAGE)
        self._tallies: RDD | None = None
        self._outdated: RDD | None = None
        self._checkpoint: str | None = None

    def histograms(
        self, splits: Mapping[int, Split], nodes: Sequence[int]
    ) -> tuple[np.ndarray, int]:
        layout = self._layout
        n_cells = len(nodes) * sum(self._layout.widths)

        def compute_histograms(blocks: Iterator[Block]) -> list[SparseHistogram]:
            prepare_task()
            return [tally(blocks, layout, *_get_histogram_request())]

        if self._tallies is None:
            self._tallies = self._blocks.mapPartitions(compute_histograms)
        rdd, sc = self._tallies, self._spark.sparkContext
        if (n_tasks := rdd.getNumPartitions()) > _MAX_DIRECT_TASKS:
            rdd = rdd.repartition(math.isqrt(n_tasks)).mapPartitions(
                lambda group: [SparseHistogram.of(*merge_histograms(group, n_cells))]
            )
        sc.setLocalProperty(
            _REQUEST_PROPERTY,
            json.dumps([list(splits.items()), nodes], separators=(",", ":")),
        )
        try:
            partial_histograms = rdd.collect()
        finally:
            sc.setLocalProperty(_REQUEST_PROPERTY, None)
        if self._outdated is not None:
            self._outdated.unpersist()
            self._outdated = None
            if checkpoint_path := self._blocks.getCheckpointFile():
                self._replace_checkpoint(checkpoint_path)
        return merge_histograms(partial_histograms, n_cells)

    def advance(
        self,
        splits: Mapping[int, Split],
        leaf_deltas: Mapping[int, float],
        n_trees: int,
    ) -> None:
        layout, self._outdated = self._layout, self._blocks

        def apply_tree(blocks: Iterator[Block]) -> Iterator[Block]:
            prepare_task()
            return (
                block.advanced(layout, splits, leaf_deltas, n_trees) for block in blocks
            )

        self._blocks, self._tallies = (
            self._blocks.mapPartitions(apply_tree).persist(_BLOCK_STORAGE),
            None,
        )
        if n_trees % self._checkpoint_interval == 0:
            self._blocks.checkpoint()

    def close(self) -> None:
        for blocks in (self._blocks, self._outdated):
            if blocks is not None:
                blocks.unpersist()
        self._replace_checkpoint(None)

    def _replace_checkpoint(self, checkpoint_path: str | None) -> None:
        """Record the new checkpoint and delete this fit's previous one, which is no longer needed."""
        if self._checkpoint:
            file_system, location = Folder(self._spark, self._checkpoint).resolve()
            file_system.delete(location, True)
        self._checkpoint = checkpoint_path


class _SingleBlock:
    def __init__(self, block: Block, layout: Layout):
        self._block, self._layout = block, layout

    def histograms(
        self, splits: Mapping[int, Split], nodes: Sequence[int]
    ) -> tuple[np.ndarray, int]:
        return merge_histograms(
            [tally([self._block], self._layout, splits, nodes)],
            len(nodes) * sum(self._layout.widths),
        )

    def advance(
        self,
        splits: Mapping[int, Split],
        leaf_deltas: Mapping[int, float],
        n_trees: int,
    ) -> None:
        self._block = self._block.advanced(self._layout, splits, leaf_deltas, n_trees)


def _get_histogram_request() -> tuple[dict[int, Split], list[int]]:
    """Read the current pass's splits and nodes from the task's local properties."""
    splits, nodes = json.loads(TaskContext.get().getLocalProperty(_REQUEST_PROPERTY))
    return {
        node: Split(feature, left if isinstance(left, int) else tuple(left))
        for node, (feature, left) in splits
    }, nodes


def _compute_class_stats(df: DataFrame) -> tuple[list[int], tuple[float, float], int]:
    """Return the per-class training row counts, the class weights and the validation row count."""
    counts = [0, 0]
    weights = [1.0, 1.0]
    n_validation = 0
    stats_df = df.groupBy("watched", "label").agg(
        F.count("*"), F.min("weight"), F.max("weight")
    )
    for is_validation, label, count, min_weight, max_weight in stats_df.collect():
        if (
            label not in (0, 1)
            or not 0 < min_weight == max_weight
            or (is_validation and max_weight != 1)
        ):
            raise ValueError(
                "labels must be 0 or 1, each with one positive weight, and watched rows must weigh 1"
            )
        if is_validation:
            n_validation += count
        else:
            counts[label], weights[label] = count, max_weight
    return counts, tuple(weights), n_validation


def _parts(df: DataFrame, borders: Sequence[np.ndarray]) -> RDD:
    """Bin the features and return one `BinnedPartition` per non-empty partition."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bins = map(np.searchsorted, borders, _to_feature_major(batch["values"]))
            flags = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("label", "watched")
            )
            yield pa.record_batch(
                {"bytes": [np.array([*bins, *flags]).astype(np.uint8).tobytes()]}
            )

    def concat_batches(
        partition_id: int, batches: Iterator[tuple[bytes]]
    ) -> Iterator[BinnedPartition]:
        if tables := [
            np.frombuffer(batch, np.uint8).reshape(len(borders) + 2, -1)
            for (batch,) in batches
        ]:
            yield BinnedPartition(partition_id, np.concatenate(tables, axis=1))

    return (
        df.drop("weight")
        .mapInArrow(bin_batches, "bytes binary")
        .rdd.mapPartitionsWithIndex(concat_batches)
    )


def _blocks(binned_rdd: RDD, layout: Layout) -> RDD:
    """Distribute the binned partitions evenly across tasks and merge them into blocks."""

    def merge_partitions(partitions: Iterator[BinnedPartition]) -> Iterator[Block]:
        buffer = []
        for part in partitions:
            buffer.append(part)
            if sum(table.shape[1] for _, table in buffer) >= _BLOCK_ROWS:
                yield Block.of(buffer, layout)
                buffer = []
        if buffer:
            yield Block.of(buffer, layout)

    # The largest task determines the duration of a pass, so extra tasks would only send more histograms.
    n_parts = binned_rdd.getNumPartitions()
    per_task = max(
        math.ceil(n_parts / binned_rdd.context.defaultParallelism),
        min(n_parts // 2, _TASK_PARTS),
    )
    if per_task > 1:
        binned_rdd = (
            binned_rdd.keyBy(lambda part: part.number)
            .partitionBy(math.ceil(n_parts / per_task), int)
            .values()
        )
    return binned_rdd.mapPartitions(merge_partitions)


def _to_feature_major(values: pa.ListArray) -> np.ndarray:
    return values.flatten().to_numpy().reshape(len(values), -1).T


def _quantile_borders(
    values: np.ndarray, weights: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return midpoints between distinct values: all if they fit `n_bins`, else those nearest the weighted quantiles."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= n_bins:
        return midpoints
    cumulative_weights = np.bincount(inverse, weights).cumsum().tolist()
    border_indices = []
    for i, (before, after) in enumerate(
        zip(cumulative_weights, cumulative_weights[1:])
    ):
        target = (len(border_indices) + 1) * cumulative_weights[-1] / n_bins
        if abs(before - target) < abs(after - target):
            border_indices.append(i)
    return midpoints[border_indices]


def _as_parquet(batches: Iterable[list[dict]], schema: str) -> bytes:
    """Serialize records to Parquet bytes, converting one batch at a time as Python objects use far more memory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    buffer = io.BytesIO()
    pq.write_table(
        pa.Table.from_batches(
            [pa.RecordBatch.from_pylist(batch, arrow_schema) for batch in batches],
            arrow_schema,
        ),
        buffer,
    )
    return buffer.getvalue()


def _saved(
    tree: Tree, borders: Sequence[np.ndarray], at: int = ROOT, first_id: int = 0
) -> list[dict]:
    """Convert the subtree rooted at node `at` to MLlib node records, with IDs assigned in preorder."""
    node = tree.nodes[at]
    best_split = tree.choices.get(at)
    gain = -1.0
    left = []
    right = []
    feature = -1
    split_values = []
    n_levels = -1
    if best_split:
        gain, (feature, bins) = best_split.gain, best_split.split
        left = _saved(tree, borders, 2 * at, first_id + 1)
        right = _saved(tree, borders, 2 * at + 1, first_id + 1 + len(left))
        split_values, n_levels = (
            ([borders[feature][bins]], -1)
            if isinstance(bins, int)
            else (bins, len(borders[feature]) + 1)
        )
    record = {
        "id": first_id,
        "prediction": node.value,
        "impurity": math.nan,
        "impurityStats": [node.weight, node.weight * node.value, math.nan],
        "rawCount": node.rows,
        "gain": gain,
        "leftChild": left[0]["id"] if left else -1,
        "rightChild": right[0]["id"] if right else -1,
        "split": {
            "featureIndex": feature,
            "leftCategoriesOrThreshold": split_values,
            "numCategories": n_levels,
        },
    }
    return [record, *left, *right]
