"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are reused, or that checkpoint an iterative job, are materialized there as Parquet.
Unlike cached data, they survive executor loss and give Spark accurate size statistics for planning
downstream joins.
"""

import tempfile
import threading
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from mailtremor.session import temporary_options
from mailtremor.sources import filesystem

CHECKPOINT_CONFIG_KEY = "spark.checkpoint.dir"

# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class _ThreadLocalFolders(threading.local):
    def __init__(self) -> None:
        self.folders: set[str] = set()


_thread_folders = _ThreadLocalFolders()


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_CONFIG_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_CONFIG_KEY} to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root. Its contents are deleted when the application exits."""
    return f"{_allocate_folder(spark)}/{label}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to Parquet and read it back to truncate its lineage."""
    spark = df.sparkSession
    scratch_dir = _allocate_folder(spark)
    _thread_folders.folders.add(scratch_dir)
    with temporary_options(spark, _SHUFFLE_CLEANUP_CONFIG):
        df.write.parquet(f"{scratch_dir}/table")
    return spark.read.schema(df.schema).parquet(f"{scratch_dir}/table")


def materialize_and_measure(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute `aggregates` over all rows in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(df.observe(observation, *metrics)), observation.get


class Workspace:
    """Cleanup scope for the tables that the current thread materializes after the workspace is created.

    Iterative jobs use it to delete the output of completed iterations.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._older = frozenset(_thread_folders.folders)

    def keep_only(self, *retained_dfs: DataFrame | None) -> None:
        """Delete the workspace's tables, except those read by any of `retained_dfs`."""
        input_path_parts = {
            part
            for df in retained_dfs
            if df is not None
            for file in df.inputFiles()
            for part in file.split("/")
        }
        for scratch_dir in _thread_folders.folders - self._older:
            if scratch_dir.rpartition("/")[2] not in input_path_parts:
                fs, hadoop_path = filesystem.resolve_path(self._spark, scratch_dir)
                fs.delete(hadoop_path, True)
                fs.cancelDeleteOnExit(hadoop_path)
                _thread_folders.folders.remove(scratch_dir)


def _allocate_folder(spark: SparkSession) -> str:
    scratch_dir = f"{get_shared_root(spark).rstrip('/')}/mailtremor-{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.resolve_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir
