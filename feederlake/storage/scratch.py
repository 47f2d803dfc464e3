"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from feederlake.session import is_local, temporary_settings
from feederlake.storage.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feederlake-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> Folder:
    """Return a unique, unused path under the scratch root."""
    return (
        Folder(spark, _get_scratch_root(spark))
        / f"feederlake-{label}-{uuid.uuid4().hex}"
    )


def create_temp_folder(spark: SparkSession, label: str) -> Folder:
    """Create a folder under the scratch root that is deleted on application exit."""
    folder = new_scratch_path(spark, label)
    folder.create_temporary()
    return folder


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back to truncate its lineage.

    Unlike a checkpoint, a Parquet copy supports column pruning and gives the optimizer size
    statistics that stay accurate across loop iterations. The copy is deleted on application exit.
    """
    spark = frame.sparkSession
    folder = create_temp_folder(spark, label)
    frame.write.mode("append").parquet(folder.path)
    return spark.read.schema(frame.schema).parquet(folder.path)


def materialize_and_release_shuffles(frame: DataFrame, label: str) -> DataFrame:
    """Like :func:`materialize`, but also delete the DataFrame's shuffle files immediately.

    Spark otherwise keeps shuffle files until garbage collection triggers their cleanup, so a job
    with many large steps would need enough disk space for all of their shuffles at once.
    """
    with temporary_settings(frame.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize(frame, label)
