"""Data quality queries for the raw feeds."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from logloom import schemas
from logloom.operators import changes, cleaning, quality
from logloom.plans.medallion import quarantine
from logloom.queries.inputs import (
    AGENT_FAMILY_SQL,
    CLEAN_ACCESS_SQL,
    LOG_COLUMNS_SQL,
    PARSED_TIME_SQL,
    SILVER_SQL,
    silver,
)
from logloom.sources.tables import load, load_unchecked
from logloom.workspace import new_run_folder

logger = logging.getLogger(__name__)


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of every column in the web and access logs.

    Columns that do not match the declared schema are logged as warnings and still profiled.
    """

    def profile_table(table_name: str) -> DataFrame:
        df = load_unchecked(spark, data_dir, table_name)
        for difference in schemas.schema_differences(
            df.schema, schemas.TABLES[table_name]
        ):
            logger.warning("%s: %s", table_name, difference)
        return quality.column_profile(df).select(
            lit(table_name).alias("table_name"), "*"
        )

    return profile_table("web_logs").union(profile_table("access_logs"))


DQ_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS column_position, count(*) AS row_count,
               count("{name}") AS non_null_count, count(DISTINCT "{name}") AS distinct_count,
               count(*) = count("{name}") AS no_nulls
        FROM {table}"""
    for table in ("web_logs", "access_logs")
    for position, name in enumerate(schemas.TABLES[table].names, start=1)
)


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate request IDs, distinguishing exact duplicates from conflicting versions."""
    return quality.find_duplicate_keys(load(spark, data_dir, "web_logs"))


DQ_DUPLICATES_SQL = """
SELECT log_id, count(*) AS row_count, count(DISTINCT web_logs) AS version_count
FROM web_logs GROUP BY log_id HAVING count(*) > 1"""


def dq_report(
    spark: SparkSession, data_dir: str, expected_rows: int | None = None
) -> DataFrame:
    """Run data quality checks on the raw feed and report each check's result and failed row count."""
    return quality.rule_report(load(spark, data_dir, "web_logs"), expected_rows)


DQ_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS checked_rows, {failed} AS failed_rows, {failed} = 0 AS passed "
    "FROM web_logs"
    for name, failed in (
        (
            "status_allowed",
            "count(*) FILTER (status_code NOT IN (200, 201, 301, 400, 404, 500))",
        ),
        (
            "response_time_range",
            "count(*) FILTER (response_time_ms NOT BETWEEN 50 AND 6000)",
        ),
        ("log_id_unique", "count(*) - count(DISTINCT log_id)"),
        ("timestamp_not_null", 'count(*) - count("timestamp")'),
        ("ip_address_not_null", "count(*) - count(ip_address)"),
        ("endpoint_not_null", "count(*) - count(endpoint)"),
    )
)


def rejected_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows dropped by the silver layer, with rejection reasons, and read them back."""
    return quarantine(
        load(spark, data_dir, "web_logs"), new_run_folder(spark, "quarantine")
    )


REJECTED_LOGS_SQL = """
SELECT *, concat_ws(',', CASE WHEN "timestamp" IS NULL THEN 'timestamp' END,
                    CASE WHEN ip_address IS NULL THEN 'ip_address' END,
                    CASE WHEN endpoint IS NULL THEN 'endpoint' END) AS missing_columns
FROM web_logs WHERE missing_columns <> ''"""


def rejected_timestamp_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the malformed timestamp patterns that cause the batch job to drop rows."""
    return quality.rejected_timestamp_shapes(load(spark, data_dir, "access_logs"))


REJECTED_TIMESTAMP_SHAPES_SQL = f"""
SELECT regexp_replace("timestamp", '[0-9]', '9', 'g') AS shape, count(*) AS row_count, min("timestamp") AS example
FROM access_logs WHERE {PARSED_TIME_SQL} IS NULL GROUP BY ALL"""


def dedup_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw feed, keeping the earliest row for each request ID intact."""
    return cleaning.deduplicate(load(spark, data_dir, "web_logs"))


DEDUP_LOGS_SQL = """
SELECT * FROM web_logs
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY "timestamp", ip_address, endpoint, status_code,
                                                        response_time_ms, user_agent, country, bytes_sent) = 1"""


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the web and access logs, returning requests whose row counts differ."""
    return quality.logger_difference(
        load(spark, data_dir, "web_logs"), load(spark, data_dir, "access_logs")
    )


TABLE_DIFF_SQL = f"""
WITH web AS (SELECT *, date_trunc('second', "timestamp") AS moment, 'web' AS side FROM web_logs),
plain AS (SELECT * EXCLUDE ("timestamp"), timestamp_parsed AS moment, 'access' AS side FROM {CLEAN_ACCESS_SQL})
SELECT ip_address, moment AS "timestamp", endpoint, status_code, response_time_ms, user_agent,
       count(*) FILTER (side = 'web') AS web_count, count(*) FILTER (side = 'access') AS access_count
FROM (FROM web UNION ALL BY NAME FROM plain)
WHERE moment::DATE IN (SELECT moment::DATE FROM web INTERSECT SELECT moment::DATE FROM plain)
GROUP BY 1, 2, 3, 4, 5, 6 HAVING web_count <> access_count"""


def traffic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over an hour in each country's logs, which may indicate data loss."""
    return quality.traffic_gaps(silver(spark, data_dir))


TRAFFIC_GAPS_SQL = f"""
SELECT *, date_diff('microsecond', gap_start, gap_end) / 1e6 AS gap_seconds
FROM (SELECT country, lag("timestamp") OVER (PARTITION BY country ORDER BY "timestamp") AS gap_start,
             "timestamp" AS gap_end
      FROM {SILVER_SQL})
WHERE gap_seconds > 3600"""


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily distribution drift in status code, country and agent family against the prior seven days."""
    return changes.feed_drift(silver(spark, data_dir))


FEED_DRIFT_SQL = f"""
WITH seen AS (
    SELECT date, unnest(['status_code', 'country', 'agent_family']) AS dimension,
           unnest([status_code::VARCHAR, country, {AGENT_FAMILY_SQL}]) AS item
    FROM {SILVER_SQL}),
counts AS (
    SELECT days.date, dimension, item, count(*) FILTER (seen.date = days.date) AS n,
           count(*) FILTER (seen.date < days.date) AS past_n
    FROM (SELECT DISTINCT date FROM seen) days JOIN seen ON days.date - seen.date BETWEEN 0 AND 7 GROUP BY 1, 2, 3),
shares AS (
    SELECT *, 100 * n / sum(n) OVER day AS pct, 100 * past_n / sum(past_n) OVER day AS past_pct,
           n * sum(past_n) OVER day - past_n * sum(n) OVER day AS gain
    FROM counts WINDOW day AS (PARTITION BY date, dimension) QUALIFY sum(past_n) OVER day > 0)
SELECT date, dimension, (sum(n) OVER day)::BIGINT AS total_requests, sum(abs(pct - past_pct)) OVER day / 2 AS drift_pct,
       item AS risen_value, pct AS share_pct, past_pct AS earlier_share_pct
FROM shares WINDOW day AS (PARTITION BY date, dimension)
QUALIFY row_number() OVER (PARTITION BY date, dimension ORDER BY gain DESC, item NULLS FIRST) = 1"""


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the live feed's arrival delays by hour, to help set the allowed lateness for streams."""
    return quality.delivery_lateness(load(spark, data_dir, "log_deliveries"))


DELIVERY_LATENESS_SQL = """
SELECT date_trunc('hour', received_at) AS received_hour,
       CASE WHEN delay IS NULL THEN 'UNKNOWN' WHEN delay < 0 THEN 'EARLY' WHEN delay <= 60 THEN 'PROMPT'
            WHEN delay <= 3600 THEN 'DELAYED' ELSE 'LATE' END AS lateness,
       count(*) AS deliveries, max(delay) AS max_delay_seconds
FROM (SELECT received_at, date_diff('microsecond', "timestamp", received_at) / 1e6 AS delay FROM log_deliveries)
GROUP BY ALL"""


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge by counting new, resent, corrected and invalid deliveries per day."""
    return quality.delivery_outcomes(
        load(spark, data_dir, "log_deliveries"), load(spark, data_dir, "web_logs")
    )


DELIVERY_OUTCOMES_SQL = f"""
WITH stored AS (
    SELECT log_id, json_array({LOG_COLUMNS_SQL}) AS content FROM web_logs
    WHERE "timestamp" IS NOT NULL AND ip_address IS NOT NULL AND endpoint IS NOT NULL),
sent AS (
    SELECT received_at, log_id, json_array({LOG_COLUMNS_SQL}) AS content,
           "timestamp" IS NOT NULL AND ip_address IS NOT NULL AND endpoint IS NOT NULL AS is_valid,
           lag(content) OVER (PARTITION BY log_id, is_valid ORDER BY received_at, delivery_id) AS previous
    FROM log_deliveries)
SELECT received_at::DATE AS received_date,
       CASE WHEN NOT is_valid THEN 'INVALID' WHEN content = previous THEN 'RESEND'
            WHEN previous IS NOT NULL THEN 'CORRECTION' WHEN content IN (SELECT content FROM stored) THEN 'RESEND'
            WHEN log_id IN (SELECT log_id FROM stored) THEN 'CORRECTION' ELSE 'NEW' END AS outcome,
       count(*) AS deliveries, count(DISTINCT log_id) AS requests
FROM sent GROUP BY 1, 2"""
