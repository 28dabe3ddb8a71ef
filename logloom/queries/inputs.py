"""Cleaned inputs shared by most queries, as DataFrames and SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.classify import ASSET_PATTERN
from logloom.operators.cleaning import clean_access_logs, to_silver
from logloom.sources.tables import load


def clean_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the access logs in ``data_dir``."""
    return clean_access_logs(load(spark, data_dir, "access_logs"))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the web logs in ``data_dir`` and apply the silver transformations."""
    return to_silver(load(spark, data_dir, "web_logs"))


PARSED_TIME_SQL = """
    CASE WHEN strftime(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = "timestamp"
          AND "timestamp" >= '0001'
         THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END"""

STATUS_CATEGORY_SQL = """
    CASE WHEN status_code < 300 THEN 'SUCCESS' WHEN status_code < 400 THEN 'REDIRECT'
         WHEN status_code < 500 THEN 'CLIENT_ERROR' ELSE 'SERVER_ERROR' END"""

LOG_COLUMNS_SQL = 'log_id, ip_address, "timestamp", endpoint, status_code, response_time_ms, user_agent, country, bytes_sent'

ROUTE_SQL = """
    array_to_string(list_transform(string_split(regexp_extract(endpoint, '^[^?#]*'), '/'),
        lambda part: CASE WHEN regexp_full_match(part, '[0-9]+') THEN '{id}' ELSE part END), '/')"""

SERVICE_SQL = "(SELECT arg_max(service, length(path_prefix)) FROM site_routes WHERE starts_with(endpoint, path_prefix))"

IS_ASSET_SQL = f"regexp_matches(endpoint, '{ASSET_PATTERN}')"

AGENT_FAMILY_SQL = "nullif(regexp_extract(user_agent, '^ *([^/ ]*)', 1), '')"

# Aggregate expressions for cleaned access logs or web logs.
SUCCESSES_SQL = "count(*) FILTER (status_code < 300)"
CLIENT_ERRORS_SQL = "count(*) FILTER (status_code BETWEEN 400 AND 499)"
SERVER_ERRORS_SQL = "count(*) FILTER (status_code IS NULL OR status_code >= 500)"
ERRORS_SQL = "count(*) FILTER (status_code IS NULL OR status_code >= 400)"


def clean_access_sql(table: str) -> str:
    """Build a subquery that cleans the access logs in ``table``."""
    return f"""(
    SELECT *, coalesce(contains(user_agent, 'Bot'), false) AS is_bot,
           CASE WHEN contains(endpoint, '/api/') THEN 'API' ELSE 'WEB' END AS endpoint_type,
           lower({STATUS_CATEGORY_SQL}) AS status_category,
           hour(timestamp_parsed)::INT AS hour_of_day, (dayofweek(timestamp_parsed) + 1)::INT AS day_of_week
    FROM (SELECT *, {PARSED_TIME_SQL} AS timestamp_parsed FROM {table})
    WHERE timestamp_parsed IS NOT NULL)"""


def silver_sql(table: str) -> str:
    """Build a subquery that applies the silver transformations to a table of web logs or deliveries."""
    return f"""(
    SELECT * REPLACE (nullif(country, '') AS country),
           hour("timestamp")::INT AS hour_of_day, (dayofweek("timestamp") + 1)::INT AS day_of_week,
           "timestamp"::DATE AS date, coalesce(contains(user_agent, 'Bot'), false) AS is_bot,
           CASE WHEN starts_with(endpoint, '/api/') THEN 'API'
                WHEN starts_with(endpoint, '/admin') THEN 'ADMIN' ELSE 'WEB' END AS endpoint_type,
           {STATUS_CATEGORY_SQL} AS status_category,
           CASE WHEN response_time_ms < 500 THEN 'FAST'
                WHEN response_time_ms < 2000 THEN 'NORMAL' ELSE 'SLOW' END AS performance_class
    FROM {table}
    WHERE "timestamp" IS NOT NULL AND ip_address IS NOT NULL AND endpoint IS NOT NULL)"""


CLEAN_ACCESS_SQL = clean_access_sql("access_logs")
SILVER_SQL = silver_sql("web_logs")
DELIVERED_SILVER_SQL = silver_sql("log_deliveries")
