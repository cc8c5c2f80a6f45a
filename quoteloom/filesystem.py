"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """Check whether ``table_path`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{table_path}/_SUCCESS")


def touch(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def mark_complete(spark: SparkSession, table_path: str) -> None:
    touch(spark, f"{table_path}/_SUCCESS")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves consistently on every node."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def has_glob_matches(spark: SparkSession, pattern: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return len(filesystem.globStatus(hadoop_path) or ()) > 0


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` matches literally."""
    return re.sub(r"([\\*?,\[\]{}])", r"\\\1", text)
