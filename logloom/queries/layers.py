"""Jobs that build and maintain the bronze, silver and gold layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, struct

from logloom.operators.cleaning import to_silver, with_processed_at
from logloom.operators.quality import feed_profile
from logloom.plans import medallion, silver_merge, stored_layers
from logloom.plans.loads import append_load, pending_loads
from logloom.plans.retention import Retention
from logloom.plans.trend_refresh import DailyTrend
from logloom.queries import health, reports
from logloom.queries.inputs import (
    DELIVERED_SILVER_SQL,
    LOG_COLUMNS_SQL,
    SILVER_SQL,
    SUCCESSES_SQL,
)
from logloom.schemas import WEB_LOGS
from logloom.sources.tables import load, load_unchecked
from logloom.workspace import checkpoint, new_run_folder

# Reconcile row and byte counts across layers per country, and flag where gold is stale relative to silver.
RECONCILIATION_QUERY = """
WITH layers AS (
    SELECT country, count(*) AS bronze_rows,
           count_if(`timestamp` IS NULL OR ip_address IS NULL OR endpoint IS NULL) AS rejected_rows,
           0 AS silver_rows, 0 AS gold_requests, NULL AS silver_bytes, NULL AS gold_bytes
    FROM bronze_web_logs GROUP BY country
    UNION ALL
    SELECT country, 0, 0, count(*), 0, sum(bytes_sent), NULL FROM silver_web_logs_cleaned GROUP BY country
    UNION ALL
    SELECT country, 0, 0, 0, total_requests, NULL, total_bandwidth_bytes FROM gold_geo_analysis),
countries AS (
    SELECT country, sum(bronze_rows) AS bronze_rows, sum(rejected_rows) AS rejected_rows,
           sum(silver_rows) AS silver_rows, sum(gold_requests) AS gold_requests,
           sum(silver_bytes) AS silver_bytes, sum(gold_bytes) AS gold_bytes
    FROM layers GROUP BY country)
SELECT *, silver_rows <> gold_requests OR silver_bytes IS DISTINCT FROM gold_bytes AS gold_is_stale FROM countries"""


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, timestamp range and column count of the raw web logs."""
    return feed_profile(load_unchecked(spark, data_dir, "web_logs"))


BRONZE_PROFILE_SQL = """
SELECT count(*) AS total_rows, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       (SELECT count(*)::INT FROM (DESCRIBE web_logs)) AS column_count
FROM web_logs"""


def bronze_preview(spark: SparkSession, data_dir: str, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary raw rows without a full table scan."""
    return load_unchecked(spark, data_dir, "web_logs").limit(num_rows)


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw web logs to a bronze table partitioned by country, and read it back."""
    return medallion.load_bronze(
        load(spark, data_dir, "web_logs"), new_run_folder(spark, "bronze")
    )


BRONZE_LOAD_SQL = "SELECT * REPLACE (nullif(country, '') AS country) FROM web_logs"


def silver_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned bronze rows to a silver table partitioned by date and country, and read it back."""
    silver_df = medallion.load_silver(
        bronze_load(spark, data_dir), new_run_folder(spark, "silver")
    )
    return silver_df.drop("processed_at")


SILVER_LOGS_SQL = f"SELECT * FROM {SILVER_SQL}"


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full medallion pipeline and summarise its six output tables."""
    return medallion.run_medallion(
        load(spark, data_dir, "web_logs"), new_run_folder(spark, "medallion")
    ).summary()


_LAYER_SIZES_SQL = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, '{table_name}' AS table_name, count(*) AS row_count,
               coalesce(sum({request_count_expr}), 0)::BIGINT AS request_total,
               avg({"avg_response_time" if layer == "gold" else "response_time_ms"}) AS mean_response_time
        FROM ({table_sql})"""
    for layer, table_name, request_count_expr, table_sql in (
        ("bronze", "web_logs", "1", "FROM bronze"),
        ("silver", "web_logs_cleaned", "1", SILVER_LOGS_SQL),
        ("gold", "traffic_by_hour", "total_requests", reports.TRAFFIC_BY_HOUR_TYPE_SQL),
        (
            "gold",
            "endpoint_performance",
            "total_requests",
            reports.ENDPOINT_PERFORMANCE_SQL,
        ),
        ("gold", "geo_analysis", "total_requests", reports.GEO_ANALYSIS_SQL),
        ("gold", "anomalies", "request_count", health.ANOMALIES_2SIGMA_SQL),
    )
)

MEDALLION_RUN_SQL = f"WITH bronze AS (FROM web_logs) SELECT * EXCLUDE (mean_response_time) FROM ({_LAYER_SIZES_SQL})"


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the silver table, upsert the deliveries by ``log_id``, and read it back."""
    table = silver_merge.silver_table(spark, new_run_folder(spark, "silver-merge"))
    silver_merge.initialise_silver(table, load(spark, data_dir, "web_logs"))
    silver_merge.merge_deliveries(table, load(spark, data_dir, "log_deliveries"))
    return table.read().select(*WEB_LOGS.names, "date", "delivery_id")


SILVER_UPSERT_SQL = f"""
WITH winners AS (
    SELECT * FROM {DELIVERED_SILVER_SQL}
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY received_at DESC, delivery_id DESC) = 1)
SELECT {LOG_COLUMNS_SQL}, date, delivery_id FROM winners
UNION ALL
SELECT {LOG_COLUMNS_SQL}, date, NULL FROM {SILVER_SQL} WHERE log_id NOT IN (SELECT log_id FROM winners)"""


def daily_trends_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily trend table, refresh it incrementally with each day's deliveries, and read it back."""
    trend = DailyTrend(spark, new_run_folder(spark, "daily-trend"))
    trend.start(load(spark, data_dir, "web_logs"))
    trend.refresh(load(spark, data_dir, "log_deliveries"))
    return trend.read()


DAILY_TRENDS_REFRESH_SQL = f"""
SELECT date, count(*) AS total_requests, avg(response_time_ms) AS avg_response_time,
       100 * {SUCCESSES_SQL} / count(*) AS success_rate
FROM ({SILVER_UPSERT_SQL}) GROUP BY ALL"""


def medallion_refresh(
    spark: SparkSession, data_dir: str, fmt: str = "orc"
) -> DataFrame:
    """Build all three layers, refresh them with each day's deliveries, and summarise the six tables."""
    run_dir = new_run_folder(spark, "medallion-refresh")
    medallion.run_medallion(load(spark, data_dir, "web_logs"), run_dir, fmt)
    stored_layers.refresh_layers(load(spark, data_dir, "log_deliveries"), run_dir, fmt)
    return medallion.read_layers(spark, run_dir).summary(with_latency=True)


MEDALLION_REFRESH_SQL = f"""
WITH bronze AS (FROM web_logs UNION ALL SELECT {LOG_COLUMNS_SQL} FROM log_deliveries),
merged AS MATERIALIZED (SELECT {LOG_COLUMNS_SQL} FROM ({SILVER_UPSERT_SQL}))
FROM (WITH web_logs AS (FROM merged) FROM ({_LAYER_SIZES_SQL}))"""


def stored_layers_sql(
    spark: SparkSession, data_dir: str, statement: str = RECONCILIATION_QUERY
) -> DataFrame:
    """Build the layers, upsert deliveries into silver only, and run ``statement`` (default: check for stale gold)."""
    run_dir = new_run_folder(spark, "layers-sql")
    medallion.run_medallion(load(spark, data_dir, "web_logs"), run_dir)
    silver_table = silver_merge.silver_table(spark, medallion.silver_path(run_dir))
    silver_merge.merge_deliveries(silver_table, load(spark, data_dir, "log_deliveries"))
    return stored_layers.query_layers(spark, run_dir, statement)


STORED_LAYERS_SQL_SQL = f"""
WITH requests AS (
    SELECT 'bronze' AS layer, nullif(country, '') AS country, bytes_sent FROM web_logs
    UNION ALL SELECT 'silver', country, bytes_sent FROM ({SILVER_UPSERT_SQL})
    UNION ALL SELECT 'gold', country, bytes_sent FROM {SILVER_SQL})
SELECT country, count(*) FILTER (layer = 'bronze') AS bronze_rows,
       bronze_rows - count(*) FILTER (layer = 'gold') AS rejected_rows,
       count(*) FILTER (layer = 'silver') AS silver_rows, count(*) FILTER (layer = 'gold') AS gold_requests,
       (sum(bytes_sent) FILTER (layer = 'silver'))::BIGINT AS silver_bytes,
       (sum(bytes_sent) FILTER (layer = 'gold'))::BIGINT AS gold_bytes,
       silver_rows <> gold_requests OR silver_bytes IS DISTINCT FROM gold_bytes AS gold_is_stale
FROM requests GROUP BY country"""


def log_retention_run(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2025, 1, 8)
) -> DataFrame:
    """Build silver, mask IPs after 7 days, keep only aggregates after 21 days, and report the retained data."""
    run_dir = new_run_folder(spark, "retention")
    table = silver_merge.silver_table(spark, f"{run_dir}/requests")
    silver_merge.initialise_silver(table, load(spark, data_dir, "web_logs"))
    retention = Retention(table, f"{run_dir}/totals", as_of_date)
    retention.apply()
    return retention.report()


LOG_RETENTION_RUN_SQL = f"""
WITH aged AS (
    SELECT *, CASE WHEN DATE '2025-01-08' - date > 21 THEN 'ROLLED_UP'
                   WHEN DATE '2025-01-08' - date > 7 THEN 'MASKED' ELSE 'FULL' END AS tier,
           list_transform(string_split(ip_address, '.'), lambda part: try_cast(part AS UTINYINT)) AS octets
    FROM {SILVER_SQL})
SELECT date, country,
       CASE WHEN tier = 'FULL' THEN ip_address WHEN tier = 'ROLLED_UP' THEN NULL
            WHEN len(octets) = 4 AND array_to_string(octets, '.') = ip_address
            THEN array_to_string(octets[:3], '.') || '.0' ELSE 'masked' END AS ip_address,
       tier, count(*) AS total_requests, sum(bytes_sent)::BIGINT AS total_bytes_sent
FROM aged GROUP BY 1, 2, 3, 4"""


def silver_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = 128 << 20
) -> DataFrame:
    """Build silver, append each day's deliveries, compact small files, and return per-partition statistics."""
    table = silver_merge.silver_table(spark, new_run_folder(spark, "compaction"))
    silver_merge.initialise_silver(table, load(spark, data_dir, "web_logs"))
    deliveries_df = with_processed_at(
        to_silver(load(spark, data_dir, "log_deliveries"))
    )
    for daily_load in pending_loads(deliveries_df):
        append_load(table, deliveries_df, daily_load)

    partition_key = struct(*table.partition_by).alias("partition")
    before_df = checkpoint(
        table.data_files().groupBy(partition_key).agg(count("*").alias("files_before"))
    )
    table.compact(target_bytes)
    after_df = (
        table.data_files().groupBy(partition_key).agg(count("*").alias("files_after"))
    )
    stats_df = (
        table.read()
        .groupBy(partition_key)
        .agg(
            count("*").alias("row_count"),
            count_distinct("log_id").alias("distinct_log_ids"),
            F.sum("bytes_sent").alias("total_bytes_sent"),
        )
    )
    return (
        stats_df.join(before_df, "partition")
        .join(after_df, "partition")
        .select("partition.*", "*")
        .drop("partition")
    )
