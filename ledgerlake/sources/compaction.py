"""Crash-safe small-file compaction for plain Parquet tables, partitioned or unpartitioned.

Partitions are first copied to ``<table>.staged`` and then overwritten from that copy. If the job fails in between,
the staged copy remains intact and the next call completes the rewrite. Concurrent writes to the table are not allowed.
"""

import re
from collections.abc import Callable
from math import ceil
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    every,
    lit,
    pmod,
    regexp_replace,
    struct,
    substr,
    xxhash64,
)

from ledgerlake.schemas import TEXT, schema
from ledgerlake.session import default_settings
from ledgerlake.sources.batches import SUCCESS_MARKER_OPTIONS
from ledgerlake.sources.folders import escape_glob, find, qualify_path

TARGET_FILE_BYTES = 128 * 2**20

# By default a task sorts its rows by partition before writing, which buffers them all uncompressed. With one writer
# per partition it buffers only compressed pages. Open writers need memory, so Spark still sorts at this limit.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

_FILE_NAME = "(^|/)[^/]*$"


class PartitionInfo(NamedTuple):
    """A partition's path relative to the table root, its data file count and its total size in bytes."""

    name: str
    files: int
    size: int


def list_partitions(spark: SparkSession, root: str) -> list[PartitionInfo]:
    """List the table's partitions. An unpartitioned table has a single entry with an empty name.

    Raise ``ValueError`` if ``root`` contains anything but one Parquet table, since a rewrite could destroy that data.
    """
    if not find(spark, root, "*"):
        return []
    files = spark.read.load(escape_glob(root), "binaryFile", recursiveFileLookup=True)
    name = regexp_replace(
        substr("path", lit(len(qualify_path(spark, root)) + 2)), _FILE_NAME, ""
    )
    stats = files.groupBy(name).agg(
        count("*"), F.sum("length"), every(col("path").endswith(".parquet"))
    )
    partitions = {
        PartitionInfo(*fields): is_parquet for *fields, is_parquet in stats.collect()
    }
    layouts = {re.sub("=[^/]*", "=", partition.name) for partition in partitions}
    if (
        not all(partitions.values())
        or len(layouts) > 1
        or any(re.search("[^=](/|$)", layout) for layout in layouts)
    ):
        raise ValueError(
            f"{root} holds other things than the files of one Parquet table"
        )
    return sorted(partitions)


def _read(
    spark: SparkSession, root: str, folders: list[str]
) -> tuple[DataFrame, list[str]]:
    """Return the rows of the given partitions and the partition column names.

    Partition values are read as strings so that they are written back to the same directory names.
    """
    paths = [escape_glob(f"{root}/{folder}") for folder in folders]
    partition_cols = [
        unquote(segment.partition("=")[0])
        for segment in folders[0].split("/")
        if segment
    ]
    file_schema = spark.read.parquet(
        *paths, recursiveFileLookup=True, mergeSchema=True
    ).schema
    reader = spark.read.schema(
        schema(file_schema, **dict.fromkeys(partition_cols, TEXT))
    ).option("basePath", root)
    return reader.parquet(*paths), partition_cols


def _staging_path(root: str, part: str) -> str:
    return f"{root.rstrip('/')}.staged/{part}"


def _overwrite_with_empty(
    spark: SparkSession, path: str, *, is_marked: bool = False
) -> None:
    marker_options = dict.fromkeys(SUCCESS_MARKER_OPTIONS, is_marked)
    spark.range(0, numPartitions=1).write.options(**marker_options).parquet(
        path, "overwrite"
    )


def rewrite_partitions(
    spark: SparkSession,
    root: str,
    folders: list[str],
    target_bytes: int = TARGET_FILE_BYTES,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Filter the given partitions with ``keep`` and compact them. ``keep`` must retain at least one row in each."""
    finish_rewrite(spark, root, target_bytes)
    df, partition_cols = _read(spark, root, folders)
    staging_writer = keep(df).write.option("partitionOverwriteMode", "static")
    with default_settings(spark, UNSORTED_WRITES):
        staging_writer.parquet(_staging_path(root, "rows"), "overwrite", partition_cols)
    _overwrite_with_empty(spark, _staging_path(root, "pending"), is_marked=True)
    finish_rewrite(spark, root, target_bytes)


def finish_rewrite(
    spark: SparkSession, root: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Commit a fully staged rewrite, if one is pending. Writers must call this before appending to the table."""
    staging_dir = _staging_path(root, "rows")
    marker_dir = _staging_path(root, "pending")
    if not find(spark, marker_dir, "_SUCCESS"):
        return
    if partitions := list_partitions(spark, staging_dir):
        df, partition_cols = _read(
            spark, staging_dir, [partition.name for partition in partitions]
        )
        with_metadata = df.select(
            struct("*").alias("row"),
            regexp_replace("_metadata.file_path", _FILE_NAME, "").alias("folder"),
            struct("_metadata.file_name", "_metadata.file_size").alias("file"),
            col("_metadata.row_index").alias("position"),
        )
        files_by_partition = (
            with_metadata.select("folder", "file").distinct().groupBy("folder")
        )
        splits = files_by_partition.agg(
            F.ceil(F.sum("file.file_size") / target_bytes).alias("pieces")
        )
        # Assign each output file its own task, so that a task has only one file open.
        splits = splits.withColumn(
            "first_task", F.sum("pieces").over(Window.orderBy("folder")) - col("pieces")
        )
        file_index = pmod(xxhash64("file", "position"), col("pieces"))
        num_files = sum(ceil(partition.size / target_bytes) for partition in partitions)
        task_id = (col("first_task") + file_index).cast("int")
        # ``splits`` has one row per table partition, which bounds the size of the window and the broadcast.
        repartitioned = with_metadata.join(broadcast(splits), "folder").repartitionById(
            num_files, task_id
        )
        writer = repartitioned.select("row.*").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        with default_settings(spark, UNSORTED_WRITES):
            writer.parquet(root, "overwrite", partition_cols)
    # Clear the marker first, so that a partially deleted staged copy is never treated as complete.
    _overwrite_with_empty(spark, marker_dir)
    _overwrite_with_empty(spark, staging_dir)


def compact(
    spark: SparkSession, root: str, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact the partitions whose average file size is below half of ``target_bytes``, and return their names."""
    if find(spark, root, "_spark_metadata"):
        raise ValueError(
            f"Spark's file sink lists the files of {root} in a log of its own, so they must stay"
        )
    finish_rewrite(spark, root, target_bytes)
    previous_file_counts: dict[str, int] = {}
    # Compacted files compress better, so the output may still be too small and need another pass.
    while to_compact := {
        name: file_count
        for name, file_count, size in list_partitions(spark, root)
        if ceil(2 * size / target_bytes)
        < file_count
        < previous_file_counts.get(name, file_count + 1)
    }:
        rewrite_partitions(spark, root, list(to_compact), target_bytes)
        previous_file_counts |= to_compact
    return sorted(previous_file_counts)
