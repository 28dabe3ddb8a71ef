"""Medallion pipeline for web logs: raw rows in bronze, cleaned rows in silver, reports in gold.

Each layer is built from the previous layer's stored files and overwrites its existing output, so a
run that fails at any stage can be recovered by rerunning it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from logloom import schemas
from logloom.operators import anomalies, cleaning, gold, quality
from logloom.plans.summary import table_sizes
from logloom.sources import storage
from logloom.sources.tables import convert_timestamps_to_ntz
from logloom.workspace import scratch_tables

logger = logging.getLogger(__name__)

BRONZE_TABLE = "web_logs"
SILVER_TABLE = "web_logs_cleaned"
GOLD_TABLES = ("traffic_by_hour", "endpoint_performance", "geo_analysis", "anomalies")
BRONZE_PARTITIONS = ("country",)
SILVER_PARTITIONS = ("date", "country")


@dataclass(frozen=True)
class Layers:
    """The bronze, silver and gold tables, read back from storage."""

    bronze: DataFrame
    silver: DataFrame
    gold: dict[str, DataFrame]

    def by_layer(self) -> dict[str, dict[str, DataFrame]]:
        """Return all six tables, keyed by layer and table name."""
        return {
            "bronze": {BRONZE_TABLE: self.bronze},
            "silver": {SILVER_TABLE: self.silver},
            "gold": self.gold,
        }

    def summary(self, with_latency: bool = False) -> DataFrame:
        """Return the layer, row count and request total of each stored table."""
        layer_summaries = [
            table_sizes(tables, "table_name", with_latency).select(
                lit(layer).alias("layer"), "*"
            )
            for layer, tables in self.by_layer().items()
        ]
        return reduce(DataFrame.union, layer_summaries)


@dataclass(frozen=True)
class MedallionRun(Layers):
    """The stored layers and dashboard metrics of a pipeline run."""

    dashboard: dict[str, list[Row]]


def bronze_path(root: str) -> str:
    """Return the path of the bronze table."""
    return f"{root}/bronze/{BRONZE_TABLE}"


def silver_path(root: str) -> str:
    """Return the path of the silver table."""
    return f"{root}/silver/{SILVER_TABLE}"


def gold_path(root: str) -> str:
    """Return the directory containing the gold tables."""
    return f"{root}/gold"


def silver_schema(spark: SparkSession, source_schema: StructType) -> StructType:
    """Derive the silver schema from a source schema."""
    return cleaning.with_processed_at(
        cleaning.to_silver(storage.create_empty_df(spark, source_schema))
    ).schema


def read_layers(spark: SparkSession, root: str) -> Layers:
    """Read the tables currently stored under ``root``, detecting their format."""
    paths = {name: f"{gold_path(root)}/{name}" for name in GOLD_TABLES}
    fmt = (
        storage.detect_table_format(spark, paths[GOLD_TABLES[0]])
        or storage.DEFAULT_FORMAT
    )
    reports = {
        name: storage.read_table(spark, path, fmt=fmt) for name, path in paths.items()
    }
    return Layers(*_read_bronze_and_silver(spark, root, fmt), reports)


def _read_bronze_and_silver(
    spark: SparkSession, root: str, fmt: str
) -> tuple[DataFrame, DataFrame]:
    bronze = storage.read_table(spark, bronze_path(root), schemas.WEB_LOGS, fmt)
    return bronze, storage.read_table(
        spark, silver_path(root), silver_schema(spark, schemas.WEB_LOGS), fmt
    )


def load_bronze(
    web_logs: DataFrame, path: str, fmt: str = storage.DEFAULT_FORMAT
) -> DataFrame:
    """Write the raw logs and return the stored table. A validation failure leaves the existing table intact."""
    logs = schemas.require_schema(convert_timestamps_to_ntz(web_logs), schemas.WEB_LOGS)
    return storage.store(
        schemas.require_non_null(logs, schemas.WEB_LOGS), path, BRONZE_PARTITIONS, fmt
    )


def load_silver(
    bronze: DataFrame, path: str, fmt: str = storage.DEFAULT_FORMAT
) -> DataFrame:
    """Enrich the valid bronze rows, write them with a processing timestamp and return the stored table.

    Bronze is already partitioned by country, so rows are shuffled only if that greatly reduces the file count.
    """
    silver = cleaning.with_processed_at(cleaning.to_silver(bronze))
    with storage.sortable_splits(bronze.sparkSession):
        needs_clustering = not storage.is_clustered(silver, SILVER_PARTITIONS)
        return storage.store(
            silver, path, SILVER_PARTITIONS, fmt, cluster=needs_clustering
        )


def quarantine(
    web_logs: DataFrame, path: str, fmt: str = storage.DEFAULT_FORMAT
) -> DataFrame:
    """Write the rows that fail silver validation, with their rejection reasons, and return the stored table."""
    return storage.store(cleaning.rejected_web_logs(web_logs), path, fmt=fmt)


def register_silver_view(silver: DataFrame, view_name: str = SILVER_TABLE) -> DataFrame:
    """Register ``silver`` as a temporary view and return it unchanged."""
    silver.createOrReplaceTempView(view_name)
    return silver


def write_gold(
    aggregates: DataFrame,
    root: str,
    fmt: str = storage.DEFAULT_FORMAT,
    silver: DataFrame | None = None,
    endpoint_totals: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write the four gold tables and return them, read back from storage.

    ``aggregates`` is the output of ``build_shared_aggregates`` over all silver rows. If the stored
    ``silver`` table is given, the two endpoint tables are built from it instead of from ``aggregates``.
    If ``endpoint_totals`` is also given, ``silver`` is read only for the percentiles of anomalous endpoints.
    """
    site_aggregates = gold.filter_by_subject(aggregates, "site")
    endpoint_source = (
        gold.filter_by_subject(aggregates, "endpoints") if silver is None else silver
    )
    with scratch_tables(aggregates.sparkSession) as materialize:
        if endpoint_totals is None:
            endpoint_totals = materialize(gold.endpoint_totals(endpoint_source))
        tables = (
            gold.traffic_by_hour_type(site_aggregates),
            gold.endpoint_performance(endpoint_totals),
            gold.geo_analysis(site_aggregates),
            anomalies.endpoints_above_peers(
                endpoint_source, keep=materialize, totals=endpoint_totals
            ),
        )
        return storage.write_all_tables(
            dict(zip(GOLD_TABLES, tables)), gold_path(root), fmt
        )


def _report_dashboard(bronze: DataFrame, aggregates: DataFrame) -> dict[str, list[Row]]:
    site_aggregates = gold.filter_by_subject(aggregates, "site")
    # Safe to collect: the largest result has one row per day.
    metrics = {
        "bronze_profile": quality.feed_profile(bronze),
        "status_distribution": gold.status_distribution(site_aggregates),
        "kpis": gold.kpis(site_aggregates),
        "top_ten_ips": gold.busiest_ips(
            gold.filter_by_subject(aggregates, "addresses")
        ),
        "daily_trends": gold.daily_trends(site_aggregates),
    }
    dashboard = storage.run_concurrently(
        bronze.sparkSession, {name: df.collect for name, df in metrics.items()}
    )
    for name, rows in dashboard.items():
        logger.info("%s: %s", name, [row.asDict() for row in rows])
    return dashboard


def _build_gold_and_dashboard(
    bronze: DataFrame, silver: DataFrame, root: str, fmt: str
) -> MedallionRun:
    with scratch_tables(silver.sparkSession) as materialize:
        # All eight reports on silver share this scan, and each reads only the aggregates for its subject.
        aggregates = materialize.by_kind(
            gold.build_shared_aggregates(
                register_silver_view(silver), ["site", "endpoints", "addresses"]
            ),
            "subject",
        )
        tasks = {
            "gold": lambda: write_gold(aggregates, root, fmt),
            "dashboard": lambda: _report_dashboard(bronze, aggregates),
        }
        return MedallionRun(
            bronze, silver, **storage.run_concurrently(silver.sparkSession, tasks)
        )


def run_medallion(
    web_logs: DataFrame, root: str, fmt: str = storage.DEFAULT_FORMAT
) -> MedallionRun:
    """Build ``bronze``, ``silver`` and ``gold`` under ``root`` and report the dashboard metrics."""
    bronze = load_bronze(web_logs, bronze_path(root), fmt)
    return _build_gold_and_dashboard(
        bronze, load_silver(bronze, silver_path(root), fmt), root, fmt
    )


def refresh_gold(spark: SparkSession, root: str) -> MedallionRun:
    """Rebuild only ``gold`` and the dashboard metrics, for example after merging deliveries into silver."""
    fmt = (
        storage.detect_table_format(spark, bronze_path(root)) or storage.DEFAULT_FORMAT
    )
    return _build_gold_and_dashboard(
        *_read_bronze_and_silver(spark, root, fmt), root, fmt
    )
