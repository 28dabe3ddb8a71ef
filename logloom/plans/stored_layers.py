"""Query the stored medallion layers with SQL and refresh them incrementally."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, broadcast, col, lit

from logloom import schemas
from logloom.operators import gold
from logloom.plans import medallion, silver_merge
from logloom.plans.loads import append_load, pending_loads
from logloom.sources import storage
from logloom.sources.partitioned_table import PartitionedTable
from logloom.workspace import Materializer, scratch_tables

logger = logging.getLogger(__name__)

# Silver columns required by the gold endpoint tables.
_ENDPOINT_COLUMNS = (
    "endpoint",
    "endpoint_type",
    "status_code",
    "response_time_ms",
    "performance_class",
)


def register_layer_views(spark: SparkSession, root: str) -> None:
    """Register the current state of the six tables under ``root`` as temporary views.

    Views are named ``<layer>_<table>``, for example ``gold_geo_analysis``.
    """
    for layer, tables in medallion.read_layers(spark, root).by_layer().items():
        for name, table in tables.items():
            table.createOrReplaceTempView(f"{layer}_{name}")


def query_layers(spark: SparkSession, root: str, query: str) -> DataFrame:
    """Run a SQL query against the stored layers. Filters on ``date`` or ``country`` enable partition pruning."""
    register_layer_views(spark, root)
    return spark.sql(query)


def _refresh_daily_aggregates(
    silver: PartitionedTable, silver_df: DataFrame, root: str, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Refresh the stored daily site totals and return them with the endpoint totals, in one pass over ``silver_df``.

    Site totals are recomputed only for dates whose silver files have changed. Endpoint totals are
    not stored because, at daily grain, they can have nearly as many rows as silver.
    """
    schema = (
        gold.build_shared_aggregates(silver_df, ["site"], by=["date"])
        .withColumn("files", lit(None).cast("long"))
        .schema
    )
    aggregate_table = PartitionedTable(
        silver.spark, f"{root}/gold/_tallies/{silver.fmt}", schema, ["date"], silver.fmt
    )
    aggregate_table.finish_interrupted_change()
    current_checksums = (
        silver.data_files().groupBy("date").agg(bit_xor("file").alias("files"))
    )
    stored_checksums = (
        aggregate_table.read().groupBy("date").agg(F.max("files").alias("counted"))
    )
    stale_dates = materialize(
        current_checksums.join(stored_checksums, "date", "full").filter(
            ~col("files").eqNullSafe(col("counted"))
        )
    )
    is_stale = aggregate_table.is_among(stale_dates)

    # Rows from unchanged dates get a null date, so the join below excludes them from the site totals.
    unchanged_rows = silver_df.filter(~is_stale).select(*_ENDPOINT_COLUMNS)
    requests = silver_df.filter(is_stale).unionByName(
        unchanged_rows, allowMissingColumns=True
    )
    recomputed = materialize.by_kind(
        gold.build_shared_aggregates(requests, ["site", "endpoint_totals"]), "subject"
    )
    aggregate_table.replace_partitions(
        stale_dates.select("date"),
        gold.filter_by_subject(recomputed, "site").join(broadcast(stale_dates), "date"),
    )
    return aggregate_table.read(), gold.filter_by_subject(recomputed, "endpoint_totals")


def refresh_layers(
    deliveries: DataFrame,
    root: str,
    fmt: str = storage.DEFAULT_FORMAT,
    since: date | None = None,
) -> list[date]:
    """Apply deliveries to the stored layers in daily loads and return the arrival dates that had new data.

    Every delivery is appended to bronze, each request's latest valid one is upserted into silver, and
    gold is refreshed. Each step is idempotent, so a load that is replayed, has gained deliveries or was
    interrupted in any layer is counted once. The format is validated first: it must be Parquet or ORC
    and match the existing layers. ``since`` skips older silver partitions, as in ``merge_deliveries``.
    """
    spark = schemas.require_schema(deliveries, schemas.LOG_DELIVERIES).sparkSession
    storage.require_file_format(spark, medallion.gold_path(root), fmt)
    bronze_path = medallion.bronze_path(root)
    bronze_partitions = medallion.BRONZE_PARTITIONS
    bronze = PartitionedTable(
        spark, bronze_path, schemas.LOG_DELIVERIES, bronze_partitions, fmt
    )
    silver = silver_merge.silver_table(spark, medallion.silver_path(root), fmt)

    loads = pending_loads(deliveries, bronze.applied_changes())
    for load in loads:
        append_load(bronze, deliveries, load)
        silver_merge.merge_deliveries(silver, deliveries.filter(load.includes()), since)
        with scratch_tables(spark) as materialize:
            silver_df = silver.read()
            site_aggregates, endpoint_totals = _refresh_daily_aggregates(
                silver, silver_df, root, materialize
            )
            medallion.write_gold(site_aggregates, root, fmt, silver_df, endpoint_totals)
        bronze.mark_applied(load.load_id)
        logger.info("applied the deliveries of %s", load.day)
    return [load.day for load in loads]
