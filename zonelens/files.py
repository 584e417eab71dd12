"""Path utilities for the Hadoop file systems that Spark reads and writes."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from zonelens.errors import InputError


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return `path`, raising `InputError` if it doesn't exist."""
    if not exists(spark, path):
        raise InputError(f"Input not found: {path}")
    return path


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of a path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def list_child_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the names in a directory that match a glob. Return an empty list if the directory doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{_escape_glob(directory)}/{pattern}"
    )
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it doesn't already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a temporary directory for deletion on application exit. Use only for directories this run created."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)


def path_to_glob(path: str) -> str:
    """Build a glob matching only `path`. Streaming file sources accept directories and globs, but not file paths."""
    directory, _, name = str(path).rstrip("/").rpartition("/")
    return names_to_glob(directory, [name])


def names_to_glob(directory: str, names: list[str]) -> str:
    """Build a glob matching only the given names in a directory."""
    return f"{_escape_glob(directory)}/{{{','.join(map(_escape_glob, names))}}}"


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", str(path))
