"""Queries over the plain access logs, and the batch job that writes their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import access_reports, anomalies, cleaning
from logloom.plans import batch_analysis
from logloom.queries.inputs import (
    CLEAN_ACCESS_SQL,
    CLIENT_ERRORS_SQL,
    PARSED_TIME_SQL,
    SERVER_ERRORS_SQL,
    SUCCESSES_SQL,
    clean_access,
)
from logloom.sources.tables import load, load_unchecked
from logloom.workspace import new_run_folder


def processed_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return access logs with a valid timestamp, enriched with bot flag, classifications, hour and day of week."""
    return clean_access(spark, data_dir)


PROCESSED_DATA_SQL = f"SELECT * FROM {CLEAN_ACCESS_SQL}"


def clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access log row counts before and after cleaning."""
    return cleaning.clean_counts(load(spark, data_dir, "access_logs"))


CLEAN_COUNTS_SQL = f"SELECT count(*) AS original_count, count({PARSED_TIME_SQL}) AS clean_count FROM access_logs"


def traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request count, mean latency and server error count by hour of day."""
    return access_reports.traffic_by_hour(clean_access(spark, data_dir))


TRAFFIC_BY_HOUR_SQL = f"""
SELECT hour_of_day, count(*) AS total_requests, avg(response_time_ms) AS avg_response_time,
       {SERVER_ERRORS_SQL} AS error_count
FROM {CLEAN_ACCESS_SQL} GROUP BY ALL ORDER BY hour_of_day"""


def traffic_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request count, mean latency and server error count by day of week."""
    return access_reports.traffic_by_day_of_week(clean_access(spark, data_dir))


TRAFFIC_BY_DAY_OF_WEEK_SQL = f"""
SELECT day_of_week, count(*) AS total_requests, avg(response_time_ms) AS avg_response_time,
       {SERVER_ERRORS_SQL} AS error_count
FROM {CLEAN_ACCESS_SQL} GROUP BY ALL ORDER BY day_of_week"""


def endpoint_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request count, mean latency and success rate for each endpoint."""
    return access_reports.endpoint_stats(clean_access(spark, data_dir))


ENDPOINT_STATS_SQL = f"""
SELECT endpoint, endpoint_type, count(*) AS total_requests, avg(response_time_ms) AS avg_response_time,
       100 * {SUCCESSES_SQL} / count(*) AS success_rate
FROM {CLEAN_ACCESS_SQL} GROUP BY ALL ORDER BY total_requests DESC"""


def top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IP addresses with more than 50 requests, along with their client error counts."""
    return access_reports.top_ips(clean_access(spark, data_dir))


TOP_IPS_SQL = f"""
SELECT ip_address, count(*) AS request_count, {CLIENT_ERRORS_SQL} AS error_attempts
FROM {CLEAN_ACCESS_SQL} GROUP BY ALL HAVING count(*) > 50 ORDER BY request_count DESC"""


def performance_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare API and web requests by volume, mean latency and percentage slower than two seconds."""
    return access_reports.performance_by_type(clean_access(spark, data_dir))


PERFORMANCE_BY_TYPE_SQL = f"""
SELECT endpoint_type, count(*) AS total_requests, avg(response_time_ms) AS avg_response_time,
       100 * count(*) FILTER (response_time_ms > 2000) / count(*) AS slow_request_percentage
FROM {CLEAN_ACCESS_SQL} GROUP BY ALL"""


def anomalies_3x_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return endpoints with a mean latency over three times the site mean, or a server error rate above 10%."""
    return anomalies.endpoints_above_site_mean(clean_access(spark, data_dir))


ANOMALIES_3X_MEAN_SQL = f"""
WITH clean AS {CLEAN_ACCESS_SQL}
SELECT endpoint, count(*) AS request_count, avg(response_time_ms) AS avg_response_time,
       100 * {SERVER_ERRORS_SQL} / count(*) AS error_rate
FROM clean GROUP BY endpoint
HAVING error_rate > 10
    OR sum(response_time_ms) * (SELECT count(response_time_ms) FROM clean)
       > 3 * count(response_time_ms) * (SELECT sum(response_time_ms) FROM clean)
ORDER BY error_rate DESC"""


def batch_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch job and return a summary of its six output tables."""
    output_dir = new_run_folder(spark, "batch-analysis")
    return batch_analysis.run_batch_analysis(
        load(spark, data_dir, "access_logs"), output_dir
    ).summary()


BATCH_ANALYSIS_RUN_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS output_name, count(*) AS row_count, coalesce(sum({requests_per_row}), 0)::BIGINT AS request_total
        FROM ({subquery})"""
    for name, requests_per_row, subquery in (
        ("processed_data", "1", PROCESSED_DATA_SQL),
        ("traffic_by_hour", "total_requests", TRAFFIC_BY_HOUR_SQL),
        ("endpoint_stats", "total_requests", ENDPOINT_STATS_SQL),
        ("top_ips", "request_count", TOP_IPS_SQL),
        ("performance_by_type", "total_requests", PERFORMANCE_BY_TYPE_SQL),
        ("anomalies", "request_count", ANOMALIES_3X_MEAN_SQL),
    )
)


def endpoint_stats_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job's endpoint report on the stored web logs and publish it as a table."""
    logs = load_unchecked(spark, data_dir, "web_logs")
    return batch_analysis.publish_endpoint_stats(
        logs, new_run_folder(spark, "endpoint-stats")
    )


ENDPOINT_STATS_PUBLISH_SQL = f"""
SELECT endpoint, CASE WHEN contains(endpoint, '/api/') THEN 'API' ELSE 'WEB' END AS endpoint_type,
       count(*) AS total_requests, avg(response_time_ms) AS avg_response_time,
       100 * {SUCCESSES_SQL} / count(*) AS success_rate
FROM web_logs WHERE "timestamp" IS NOT NULL GROUP BY endpoint"""
