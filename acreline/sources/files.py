"""Hadoop FileSystem helpers for operations Spark has no API for, on any storage accessible to the cluster."""

from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way everywhere."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Rename a file written by this run. The target path must not already exist."""
    fs, source = _get_fs_and_path(spark, source_path)
    _, target = _get_fs_and_path(spark, target_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot rename {source_path} to {target_path}")


def remove_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only on directories created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def register_cleanup_on_exit(spark: SparkSession, directory: str) -> None:
    """Mark a directory for deletion on application exit. Use only on directories this run has just created."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.deleteOnExit(hadoop_path)
