"""Hadoop FileSystem helpers for listing and renaming files and creating job progress markers."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def mark(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers never see a partial write."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob, or an empty list if the folder is missing."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def list_nested_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names of the entries under ``folder`` that match a multi-level glob."""
    fs, glob = get_fs_and_path(spark, f"{folder}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(glob) or ()]


def find_first_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the name of the first non-hidden file under ``folder``, or None. Avoids a full recursive listing."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    pending_dirs = [hadoop_path] if fs.exists(hadoop_path) else []
    while pending_dirs:
        for status in fs.listStatus(pending_dirs.pop()):
            path = status.getPath()
            if not path.getName().startswith(("_", ".")):
                if status.isFile():
                    return path.getName()
                pending_dirs.append(path)
    return None


def get_absolute_folder_path(spark: SparkSession, folder: str) -> str:
    """Return the absolute path of ``folder`` with a trailing slash and no scheme or authority."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/") + "/"


def commit_file(spark: SparkSession, written: str, path: str) -> None:
    """Rename the file at ``written`` to its final ``path``, which must not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(get_fs_and_path(spark, written)[1], hadoop_path):
        raise OSError(f"cannot name {written} {path}")
