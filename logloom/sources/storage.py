"""Helpers for reading and writing tables.

``fmt`` is any Spark data source that preserves column types: ``parquet``, ``orc``, or ``delta`` if
its connector is installed. Partition-level updates are supported only for Parquet and ORC.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id
from pyspark.sql.types import StructType

from logloom.session import session_setting
from logloom.sources import files

DEFAULT_FORMAT = "parquet"

# Formats that store a table as plain files in partition folders.
FILE_FORMATS = ("parquet", "orc")

# Formats that store the schema in a transaction log and reject a user-specified schema.
_SELF_DESCRIBING_FORMATS = ("delta",)

_MAX_CONCURRENT_JOBS = 8

# Maximum number of rows worth shuffling to avoid one extra output file.
_ROWS_WORTH_A_FILE = 20_000

Result = TypeVar("Result")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Read the table at ``path``.

    Passing ``schema`` makes empty tables readable and preserves partition column types
    instead of inferring them from folder names.
    """
    reader = spark.read.format(fmt)
    if schema is None:
        return reader.load(path)
    if fmt not in _SELF_DESCRIBING_FORMATS:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df if df.columns == schema.names else df.select(*schema.names)


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """Read a table, or return an empty DataFrame if ``path`` does not exist."""
    return (
        read_table(spark, path, schema, fmt)
        if files.exists(spark, path)
        else create_empty_df(spark, schema)
    )


def detect_table_format(spark: SparkSession, path: str) -> str | None:
    """Return the format of the table at ``path``, or None if there is no data."""
    if files.exists(spark, f"{path}/_delta_log"):
        return "delta"
    file_name = files.find_first_data_file(spark, path)
    return file_name and file_name.rpartition(".")[2]


def require_file_format(spark: SparkSession, path: str, fmt: str) -> None:
    """Raise ``ValueError`` unless ``fmt`` is in :data:`FILE_FORMATS` and matches any existing data at ``path``."""
    if fmt not in FILE_FORMATS:
        raise ValueError(
            f"a table can be changed in place as {' or '.join(FILE_FORMATS)}, but not as {fmt}"
        )
    if (actual_fmt := detect_table_format(spark, path)) not in (None, fmt):
        raise ValueError(f"{path} is stored as {actual_fmt}, not as {fmt}")


def clustered(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns, so each partition is written as a few well-sized files.

    Unlike ``repartition``, rebalancing splits a skewed partition across multiple tasks.
    """
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def is_clustered(rows: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether :func:`clustered` would save too few files to justify a shuffle. Scans the partition columns."""
    counts_df = (
        rows.select(spark_partition_id().alias("task"), *partition_by)
        .groupBy("task", *partition_by)
        .count()
    )
    stats_df = counts_df.groupBy(*partition_by).agg(
        count("*").alias("files"), F.sum("count").alias("size")
    )
    return bool(
        stats_df.agg(
            F.sum(col("files") - 1) * _ROWS_WORTH_A_FILE <= F.sum("size")
        ).first()[0]
    )


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily shrink input splits so a task can sort by partition in memory, assuming 20x expansion on read."""
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", "16m"),
        session_setting(spark, "spark.sql.files.openCostInBytes", "512k"),
    ):
        yield


def _write(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    fmt: str,
    mode: str,
    **options: str,
) -> None:
    writer = rows.write.format(fmt).mode(mode).options(**options)
    if not partition_by:
        writer.save(path)
        return
    # Each file has a fixed write overhead, so stop AQE from coalescing all small partitions into one task.
    with session_setting(
        rows.sparkSession,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        "1b",
    ):
        writer.partitionBy(*partition_by).save(path)


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = DEFAULT_FORMAT,
    cluster: bool = True,
) -> None:
    """Write ``rows`` to ``path``, overwriting any existing data and schema.

    With ``cluster=False`` there is no shuffle: each task writes a file for every table partition in its input.
    """
    options = {"partitionOverwriteMode": "static", "overwriteSchema": "true"}
    _write(
        clustered(rows, partition_by) if cluster else rows,
        path,
        partition_by,
        fmt,
        "overwrite",
        **options,
    )


def append(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = DEFAULT_FORMAT,
) -> None:
    """Append ``rows`` to a table as new files."""
    # Spark uses attempt ID 0 for every write. A random ID avoids committing files left over from a killed job.
    options = {"mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))}
    _write(clustered(rows, partition_by), path, partition_by, fmt, "append", **options)


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    fmt: str = DEFAULT_FORMAT,
    file_group_col: str | None = None,
    skip_shuffle_col: str | None = None,
) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite.

    Each partition gets at most one file per value of ``file_group_col``. Alternatively, ``skip_shuffle_col``
    flags rows to write from their current task without a shuffle. Neither column is written to the table.
    """
    if file_group_col:
        rows = rows.repartition(*partition_by, file_group_col).drop(file_group_col)
    elif skip_shuffle_col:
        rows = (
            clustered(rows.filter(~col(skip_shuffle_col)), partition_by)
            .union(rows.filter(skip_shuffle_col))
            .drop(skip_shuffle_col)
        )
    else:
        rows = clustered(rows, partition_by)
    _write(
        rows,
        path,
        partition_by,
        fmt,
        "overwrite",
        partitionOverwriteMode="dynamic",
        maxRecordsPerFile="0",
    )


def empty_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
    partitions: Sequence[Mapping[str, object]],
    fmt: str = DEFAULT_FORMAT,
) -> None:
    """Truncate partitions, which :func:`replace_partitions` cannot do.

    Each partition spec gives values for all partition columns, or for the leading ones to match all subpartitions.
    """
    if not partitions:
        return
    target_df = (
        spark.read.format(fmt)
        .schema(schema)
        .option("partitionOverwriteMode", "static")
        .load(path)
    )
    for partition in partitions:
        partition_spec = ", ".join(
            f"{name} = :{name}" if name in partition else name for name in partition_by
        )
        spark.sql(
            f"INSERT OVERWRITE {{table}} PARTITION ({partition_spec}) SELECT * FROM {{nothing}}",
            args=dict(partition),
            table=target_df,
            nothing=create_empty_df(spark, target_df.schema).drop(*partition),
        )


def store(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = DEFAULT_FORMAT,
    cluster: bool = True,
) -> DataFrame:
    """Write a table and read it back, truncating the lineage for downstream steps."""
    write_table(rows, path, partition_by, fmt, cluster)
    return read_table(rows.sparkSession, path, rows.schema, fmt)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle.

    The first failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def write_all_tables(
    tables: Mapping[str, DataFrame | None], folder: str, fmt: str = DEFAULT_FORMAT
) -> dict[str, DataFrame]:
    """Write each table to ``folder/<name>`` concurrently and read it back. ``None`` values are skipped."""
    tables_to_write = {name: df for name, df in tables.items() if df is not None}
    if not tables_to_write:
        return {}
    spark = next(iter(tables_to_write.values())).sparkSession
    writes = {
        name: partial(store, df, f"{folder}/{name}", fmt=fmt)
        for name, df in tables_to_write.items()
    }
    return run_concurrently(spark, writes)
