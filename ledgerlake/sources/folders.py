"""Directory listing for any file system Spark is configured to use (HDFS, S3A, local)."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a local disk or mounted share (the ``file`` scheme)."""
    file_system, _ = get_filesystem_and_path(spark, path)
    return file_system.getUri().getScheme() == "file"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with its scheme and authority, as it appears in file listings."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def find(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the paths matching the glob ``pattern``, relative to ``root``, or an empty list if it does not exist."""
    file_system, glob_path = get_filesystem_and_path(
        spark, f"{escape_glob(root)}/{pattern}"
    )
    depth = pattern.count("/") + 1
    matches = file_system.globStatus(glob_path) or []
    return [
        "/".join(match.getPath().toString().split("/")[-depth:]) for match in matches
    ]
