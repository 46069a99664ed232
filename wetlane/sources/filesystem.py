"""Path and directory helpers built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

import re

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def list_committed_outputs(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subdirectories that contain a `_SUCCESS` marker."""
    filesystem, marker_glob = _resolve_hadoop_path(
        spark, f"{literal_path(folder)}/*/_SUCCESS"
    )
    return sorted(
        marker.getPath().toString().split("/")[-2]
        for marker in filesystem.globStatus(marker_glob) or ()
    )
