"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results are written there as Parquet. They outlive any executor, and later passes read only
the columns they need.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardsieve.session import is_single_machine
from cardsieve.sources.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_WORKING_SPACE = "cardsieve.workingSpace"

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured shared folder. Only single-machine sessions fall back to the local temp directory."""
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if is_single_machine(spark):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique scratch path scoped to the enclosing `working_space`, or to the application if there is none."""
    parent_path = spark.sparkContext.getLocalProperty(_WORKING_SPACE)
    return (
        Folder(spark, parent_path) / uuid.uuid4().hex
        if parent_path
        else new_app_scratch_folder(spark)
    )


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so they do not accumulate in a long-running application.

    Applies to the calling thread and any it starts with `map_concurrently`. Write results elsewhere before exiting.
    """
    sc = spark.sparkContext
    folder = new_app_scratch_folder(spark).create()
    previous_path = sc.getLocalProperty(_WORKING_SPACE)
    sc.setLocalProperty(_WORKING_SPACE, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_WORKING_SPACE, previous_path)
        fs, path = folder.resolve()
        fs.delete(path, True)


def new_app_scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique path under the application's scratch folder, which is deleted when the application exits."""
    root = get_shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    with _run_folders_lock:
        if key not in _run_folders:
            _run_folders[key] = (
                Folder(spark, root)
                .create_temporary(f"cardsieve-{uuid.uuid4().hex}")
                .path
            )
    return Folder(spark, _run_folders[key]) / uuid.uuid4().hex


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return the folder for `out_dir` if given, or a scratch folder for callers that only need the returned rows."""
    return Folder(spark, str(out_dir)) if out_dir else new_scratch_folder(spark)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once."""
    return new_scratch_folder(frame.sparkSession).write_table("rows", frame)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory so MLlib can truncate lineage in long fits. No-op if one is already configured."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_app_scratch_folder(spark).path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
