"""Scratch tables in the cluster's shared folder, ``spark.checkpoint.dir``.

Jobs cut their lineage by writing a Parquet table there. Such a table outlives any executor, and
reading it back tells Spark its real size, which is what decides whether it may be broadcast.

Each process makes one folder of its own under the shared one, and that folder is removed when the
process ends. Nothing outside it is ever removed.
"""

import tempfile
from functools import cache
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgerlake.session import is_local
from ledgerlake.sources.folders import get_filesystem_and_path

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    configured_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_DIR_SETTING} to a folder that every executor can reach"
    )


@cache
def _get_process_scratch_dir(spark: SparkSession, shared: str) -> str:
    path = f"{shared}/ledgerlake-{uuid4().hex}"
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this process's scratch directory."""
    return f"{_get_process_scratch_dir(spark, get_shared_dir(spark))}/{label}-{uuid4().hex}"


class ScratchTable:
    """A DataFrame materialized as Parquet in the scratch directory.

    ``metrics`` are aggregates observed during the write, so a loop can check its stopping condition
    without running another job; access them as ``table["name"]``. When used as a context manager,
    the table is deleted on exit.
    """

    def __init__(self, rows: DataFrame, label: str, **metrics: Column):
        self._spark = rows.sparkSession
        self._path = scratch_path(self._spark, label)
        self._schema = rows.schema
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        rows.write.parquet(self._path)
        self._measures = observation.get if metrics else {}
        self.rows = self.read(self._spark)

    def __getitem__(self, metric_name: str):
        return self._measures[metric_name]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table using the given session."""
        return spark.read.schema(self._schema).parquet(self._path)

    def discard(self) -> None:
        """Delete the table's files before process exit. This invalidates DataFrames derived from the table."""
        file_system, hadoop_path = get_filesystem_and_path(self._spark, self._path)
        file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` for plans that read them several times or need accurate size statistics."""
    return ScratchTable(rows, label).rows
