"""Scratch space on the cluster's shared storage.

Intermediate results are stored under ``spark.checkpoint.dir`` and never on an executor, so losing an
executor costs only its running tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from logloom.session import session_setting
from logloom.sources import files, storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Enabled while an intermediate result is materialized, overriding the caller's session config.
_SKEW_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# With one concurrent writer per partition value, a task can skip sorting by the partition column.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 8

_single_machine_folder: str | None = None


def set_local_scratch_folder(folder: str | None) -> None:
    """Set the fallback scratch folder for ``local`` sessions started without one. Intended for launchers."""
    global _single_machine_folder
    _single_machine_folder = folder


def get_shared_scratch_folder(spark: SparkSession) -> str:
    """Return the cluster's shared scratch folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder and sc.master.partition("[")[0] == "local":
        folder = _single_machine_folder
    if not folder:
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return folder


def new_run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique path in the shared folder, for a job with no explicit output path."""
    return f"{get_shared_scratch_folder(spark).rstrip('/')}/logloom/{job}-{uuid.uuid4().hex}"


@contextmanager
def materializing(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable AQE skew join handling and cleanup of shuffle files once their result is written."""
    with ExitStack() as stack:
        for key in (*_SKEW_SETTINGS, _SHUFFLE_CLEANUP_SETTING):
            stack.enter_context(session_setting(spark, key, "true"))
        yield


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_scratch_folder(df.sparkSession))
    with materializing(df.sparkSession):
        return df.checkpoint()


class Materializer:
    """Materializes a DataFrame by writing it to a new scratch table and reading it back."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_run_folder(spark, "scratch")
        self._numbers = count()
        self._paths: dict[DataFrame, str] = {}

    def __call__(self, df: DataFrame) -> DataFrame:
        path = f"{self._folder}/{next(self._numbers)}"
        with materializing(df.sparkSession):
            table = storage.store(df, path)
        self._paths[table] = path
        return table

    def by_kind(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Materialize ``df`` partitioned by a low-cardinality column, so filters on it can prune partitions."""
        spark = df.sparkSession
        path = f"{self._folder}/{next(self._numbers)}"
        with materializing(spark), session_setting(
            spark, _OPEN_FILES_SETTING, str(_MAX_OPEN_FILES)
        ):
            table = storage.store(df, path, [partition_col], cluster=False)
        self._paths[table] = path
        return table

    def release(self, table: DataFrame) -> None:
        """Delete a scratch table written by this instance. It must not be read afterwards."""
        self._remove(self._paths.pop(table))

    def release_all(self) -> None:
        """Delete all scratch tables written by this instance."""
        self._remove(self._folder)

    def _remove(self, scratch_path: str) -> None:
        fs, hadoop_path = files.get_fs_and_path(self._spark, scratch_path)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :class:`Materializer` and delete its scratch tables on exit.

    Unlike a :func:`checkpoint`, a scratch table is cleaned up deterministically, which streaming jobs need,
    and gives the optimizer accurate size statistics, which iterative jobs need: a checkpoint inherits a size
    estimate that each self-join squares, until planning stalls on numbers with millions of digits.
    """
    materializer = Materializer(spark)
    try:
        yield materializer
    finally:
        materializer.release_all()
