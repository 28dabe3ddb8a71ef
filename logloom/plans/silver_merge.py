"""Upsert new, late-arriving, redelivered and corrected requests into the silver table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logloom import schemas
from logloom.operators.cleaning import (
    DELIVERY_VERSION_COLUMNS,
    latest_deliveries,
    to_silver,
    valid_web_logs,
    with_processed_at,
)
from logloom.plans.medallion import SILVER_PARTITIONS, silver_schema
from logloom.sources import storage
from logloom.sources.partitioned_table import PartitionedTable


def silver_table(
    spark: SparkSession, path: str, fmt: str | None = None
) -> PartitionedTable:
    """Return the silver table at ``path``, written by either the medallion pipeline or :func:`initialise_silver`.

    ``delivery_id`` and ``received_at`` identify a row's source delivery, and are null for rows
    that did not come from one. The format defaults to that of the existing table.
    """
    fmt = fmt or storage.detect_table_format(spark, path) or storage.DEFAULT_FORMAT
    return PartitionedTable(
        spark,
        path,
        silver_schema(spark, schemas.LOG_DELIVERIES),
        SILVER_PARTITIONS,
        fmt,
    )


def initialise_silver(table: PartitionedTable, web_logs: DataFrame) -> None:
    """Populate the table with the valid web logs, unless it is already initialised."""
    null_version_columns = dict.fromkeys(DELIVERY_VERSION_COLUMNS, lit(None))
    table.start_with(
        with_processed_at(to_silver(web_logs)).withColumns(null_version_columns)
    )


def merge_deliveries(
    table: PartitionedTable, deliveries: DataFrame, since: date | None = None
) -> None:
    """Upsert the latest valid delivery of each request, keyed by ``log_id``.

    A delivery that is no newer than the stored version is ignored, so merges are idempotent and
    order-independent. Pass ``since`` to skip earlier date partitions, but only if the requests
    in them will never be redelivered.
    """
    updates = with_processed_at(
        to_silver(latest_deliveries(valid_web_logs(deliveries)))
    )
    table.merge(
        updates,
        ["log_id"],
        DELIVERY_VERSION_COLUMNS,
        scope=None if since is None else col("date") >= since,
    )
