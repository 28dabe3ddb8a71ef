"""Business reports over the web logs: traffic, endpoints, countries, IP addresses and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import gold, routes, trends
from logloom.queries.inputs import (
    AGENT_FAMILY_SQL,
    ERRORS_SQL,
    ROUTE_SQL,
    SERVER_ERRORS_SQL,
    SILVER_SQL,
    SUCCESSES_SQL,
    silver,
)
from logloom.sources.tables import load


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per status category."""
    return gold.status_distribution(silver(spark, data_dir))


STATUS_DISTRIBUTION_SQL = f"""
SELECT status_category, count(*) AS count FROM {SILVER_SQL} GROUP BY ALL ORDER BY count DESC"""


def traffic_by_hour_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request count, latency, success rate and bytes sent by hour of day and endpoint type."""
    return gold.traffic_by_hour_type(silver(spark, data_dir))


TRAFFIC_BY_HOUR_TYPE_SQL = f"""
SELECT hour_of_day, endpoint_type, count(*) AS total_requests, avg(response_time_ms) AS avg_response_time,
       100 * {SUCCESSES_SQL} / count(*) AS success_rate, sum(bytes_sent)::BIGINT AS total_bytes_sent
FROM {SILVER_SQL} GROUP BY ALL ORDER BY hour_of_day, endpoint_type"""


def endpoint_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request count, latency, slow request percentage and success rate per endpoint."""
    return gold.endpoint_performance(silver(spark, data_dir))


ENDPOINT_PERFORMANCE_SQL = f"""
SELECT endpoint, endpoint_type, count(*) AS total_requests, avg(response_time_ms) AS avg_response_time,
       100 * count(*) FILTER (performance_class = 'SLOW') / count(*) AS slow_request_pct,
       100 * {SUCCESSES_SQL} / count(*) AS success_rate
FROM {SILVER_SQL} GROUP BY ALL ORDER BY total_requests DESC"""


def geo_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request count, latency, bandwidth and bot percentage per country."""
    return gold.geo_analysis(silver(spark, data_dir))


GEO_ANALYSIS_SQL = f"""
SELECT country, count(*) AS total_requests, avg(response_time_ms) AS avg_response_time,
       sum(bytes_sent)::BIGINT AS total_bandwidth_bytes, 100 * count(*) FILTER (is_bot) / count(*) AS bot_percentage,
       sum(bytes_sent) / 1048576 AS bandwidth_mb
FROM {SILVER_SQL} GROUP BY ALL ORDER BY total_requests DESC"""


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site-wide KPIs as a single row."""
    return gold.kpis(silver(spark, data_dir))


KPIS_SQL = f"""
SELECT count(*) AS total_requests, avg(response_time_ms) AS avg_response_time,
       100 * {SUCCESSES_SQL} / nullif(count(*), 0) AS overall_success_rate,
       100 * count(*) FILTER (is_bot) / nullif(count(*), 0) AS bot_traffic_pct,
       sum(bytes_sent)::BIGINT AS total_bandwidth_bytes, sum(bytes_sent) / 1073741824 AS total_bandwidth_gb
FROM {SILVER_SQL}"""


def top_ten_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active IPs among those with more than 100 requests."""
    return gold.busiest_ips(silver(spark, data_dir))


TOP_TEN_IPS_SQL = f"""
SELECT ip_address, count(*) AS request_count, {ERRORS_SQL} AS error_count, avg(response_time_ms) AS avg_response_time
FROM {SILVER_SQL} GROUP BY ALL HAVING count(*) > 100 ORDER BY request_count DESC, ip_address LIMIT 10"""


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily request count, latency and success rate."""
    return gold.daily_trends(silver(spark, data_dir))


DAILY_TRENDS_SQL = f"""
SELECT date, count(*) AS total_requests, avg(response_time_ms) AS avg_response_time,
       100 * {SUCCESSES_SQL} / count(*) AS success_rate
FROM {SILVER_SQL} GROUP BY ALL ORDER BY date"""


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of dashboard metrics over date, country, endpoint type and status category."""
    return gold.traffic_cube(silver(spark, data_dir))


TRAFFIC_CUBE_SQL = f"""
SELECT grouping(date, country, endpoint_type, status_category)::INT AS rolled_up,
       date, country, endpoint_type, status_category, count(*) AS total_requests,
       avg(response_time_ms) AS avg_response_time, sum(bytes_sent)::BIGINT AS total_bytes_sent
FROM {SILVER_SQL} GROUP BY CUBE (date, country, endpoint_type, status_category) HAVING count(*) > 0"""


def agent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests and bandwidth by user agent family (browsers, tools and crawlers)."""
    return gold.agent_families(silver(spark, data_dir))


AGENT_FAMILIES_SQL = f"""
SELECT {AGENT_FAMILY_SQL} AS agent_family, is_bot, count(*) AS total_requests,
       count(DISTINCT ip_address) AS distinct_ips, sum(bytes_sent)::BIGINT AS total_bytes_sent
FROM {SILVER_SQL} GROUP BY ALL"""


def route_template_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, latency and error rate per route, normalizing numeric IDs and stripping query strings."""
    return routes.route_template_stats(silver(spark, data_dir))


ROUTE_TEMPLATE_STATS_SQL = f"""
SELECT {ROUTE_SQL} AS route, count(*) AS total_requests, count(DISTINCT endpoint) AS distinct_endpoints,
       avg(response_time_ms) AS avg_response_time, 100 * {SERVER_ERRORS_SQL} / count(*) AS error_rate
FROM {SILVER_SQL} GROUP BY route"""


def service_slo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report latency SLO compliance per route, including unused routes and unmatched requests."""
    return routes.service_slo_report(
        silver(spark, data_dir), load(spark, data_dir, "site_routes")
    )


SERVICE_SLO_REPORT_SQL = f"""
WITH requests AS (
    SELECT *, (SELECT max(path_prefix) FROM site_routes WHERE starts_with(endpoint, path_prefix)) AS matched
    FROM {SILVER_SQL})
SELECT path_prefix, service, slo_ms, count(log_id) AS total_requests,
       count(log_id) FILTER (status_category = 'SERVER_ERROR') AS error_count,
       100 * avg((response_time_ms <= slo_ms)::INT) AS within_slo_pct
FROM site_routes FULL JOIN requests ON matched = path_prefix GROUP BY ALL"""


def peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank days by request count and report each day's peak hour."""
    return trends.peak_days(silver(spark, data_dir))


PEAK_DAYS_SQL = f"""
WITH hours AS (SELECT date, hour_of_day, count(*) AS n FROM {SILVER_SQL} GROUP BY ALL)
SELECT date, sum(n)::BIGINT AS total_requests, (rank() OVER (ORDER BY sum(n) DESC))::INT AS day_rank,
       first(hour_of_day ORDER BY n DESC, hour_of_day) AS peak_hour, max(n) AS peak_hour_requests
FROM hours GROUP BY date"""


def api_vs_web_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily API, web and admin traffic, with share, 7-day moving average and week-over-week change."""
    return trends.endpoint_type_trend(silver(spark, data_dir))


API_VS_WEB_TREND_SQL = f"""
WITH days AS (SELECT date, endpoint_type, count(*) AS n FROM {SILVER_SQL} GROUP BY ALL)
SELECT date, endpoint_type, n AS total_requests, 100 * n / sum(n) OVER (PARTITION BY date) AS share_pct,
       (SELECT sum(n) / 7 FROM days past
        WHERE past.endpoint_type = days.endpoint_type AND days.date - past.date BETWEEN 0 AND 6) AS avg_7d,
       (SELECT 100 * (days.n - past.n) / past.n FROM days past
        WHERE past.endpoint_type = days.endpoint_type AND days.date - past.date = 7) AS week_change_pct
FROM days"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention, grouping IPs by the week they were first seen."""
    return trends.weekly_retention(silver(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""
WITH visits AS (SELECT ip_address, date_trunc('week', date)::DATE AS week FROM {SILVER_SQL}),
members AS (
    SELECT ip_address, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM visits GROUP BY ip_address)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(DISTINCT ip_address) AS active_ips,
       cohort_size, 100 * count(DISTINCT ip_address) / cohort_size AS retention_pct
FROM visits JOIN members USING (ip_address) GROUP BY cohort_week, weeks_since, cohort_size"""


def active_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of daily active, new and rolling 7-day active IPs."""
    return trends.active_ips(silver(spark, data_dir))


ACTIVE_IPS_SQL = f"""
WITH seen AS (SELECT DISTINCT ip_address, date, min(date) OVER (PARTITION BY ip_address) AS since FROM {SILVER_SQL})
SELECT days.date, count(*) FILTER (seen.date = days.date) AS daily_ips, count(*) FILTER (since = days.date) AS new_ips,
       count(DISTINCT ip_address) AS ips_7d
FROM (SELECT DISTINCT date FROM seen) days JOIN seen ON seen.date BETWEEN days.date - 6 AND days.date
GROUP BY days.date"""
