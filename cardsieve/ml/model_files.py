"""Save and load classifiers in MLlib's persistence format.

MLlib takes seconds to serialise hundreds of trees, so a model built from files is saved by writing those same files.
"""

import json
from collections.abc import Mapping
from weakref import WeakKeyDictionary

from pyspark.ml import PipelineModel
from pyspark.ml.classification import ClassificationModel, GBTClassificationModel
from pyspark.sql import SparkSession

from cardsieve.ml.tree_scores import TreeModel, cache_flat_trees
from cardsieve.sources.folder import Folder
from cardsieve.sources.scratch import new_scratch_folder

METADATA_FILE = "metadata/part-00000"

# Maps each model to its source files and its params at load time.
_source_files_cache: WeakKeyDictionary[
    ClassificationModel, tuple[Mapping[str, bytes], dict]
] = WeakKeyDictionary()


def load_gbt_from_files(
    spark: SparkSession, files: Mapping[str, bytes]
) -> GBTClassificationModel:
    model_folder = new_scratch_folder(spark)
    _write_files(model_folder, files)
    model = GBTClassificationModel.load(model_folder.path)
    cache_flat_trees(model, model_folder)
    _source_files_cache[model] = files, model.extractParamMap()
    return model


def save_classifier(classifier: ClassificationModel, folder: Folder) -> None:
    """Save a classifier as a single-stage `PipelineModel`. The path must not already exist."""
    pipeline, (files, params) = PipelineModel([classifier]), _source_files_cache.get(
        classifier, (None, None)
    )
    if params != classifier.extractParamMap():
        pipeline.save(folder.path)
        return
    if folder.exists():
        raise FileExistsError(folder.path)
    header = {
        "class": "org.apache.spark.ml.PipelineModel",
        "timestamp": 0,
        "sparkVersion": folder.spark.version,
    }
    metadata = {
        **header,
        "uid": pipeline.uid,
        "paramMap": {"stageUids": [classifier.uid]},
        "defaultParamMap": {},
    }
    _write_files(_get_stage_folder(folder, classifier), files)
    _write_files(folder, {METADATA_FILE: json.dumps(metadata).encode()})


def load_classifier(folder: Folder) -> ClassificationModel:
    (classifier,) = PipelineModel.load(folder.path).stages
    if isinstance(classifier, TreeModel):
        cache_flat_trees(classifier, _get_stage_folder(folder, classifier))
    return classifier


def _get_stage_folder(folder: Folder, classifier: ClassificationModel) -> Folder:
    return folder / "stages" / f"0_{classifier.uid}"


def _write_files(folder: Folder, files: Mapping[str, bytes]) -> None:
    for name, content in files.items():
        (folder / name).write_bytes(content)
