"""Site health queries: anomalies, incidents, latency and load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import (
    anomalies,
    caching,
    changes,
    hotspots,
    incidents,
    latency,
    routes,
    spikes,
)
from logloom.plans.medallion import register_silver_view
from logloom.queries.inputs import (
    AGENT_FAMILY_SQL,
    LOG_COLUMNS_SQL,
    ROUTE_SQL,
    SERVER_ERRORS_SQL,
    SERVICE_SQL,
    SILVER_SQL,
    silver,
)
from logloom.sources.tables import load


def anomalies_2sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find endpoints over two standard deviations slower than their peers or with a server error rate above 5%.

    Also registers the underlying silver rows as the SQL view ``web_logs_cleaned``.
    """
    return anomalies.endpoints_above_peers(
        register_silver_view(silver(spark, data_dir))
    )


ANOMALIES_2SIGMA_SQL = f"""
WITH totals AS (
    SELECT endpoint, endpoint_type, count(*) AS n, count(response_time_ms) AS timed, sum(response_time_ms) AS ms,
           quantile_cont(response_time_ms::DOUBLE, 0.95) AS p95, {SERVER_ERRORS_SQL} AS failures
    FROM {SILVER_SQL} GROUP BY ALL)
SELECT endpoint, endpoint_type, n AS request_count,
       sign(ms) * ((200 * abs(ms) + timed) // (2 * nullif(timed, 0))) / 100 AS avg_response_time,
       round(p95, 2) AS p95_response_time, ((20000 * failures + n) // (2 * n)) / 100 AS error_rate,
       CASE WHEN ms / timed > avg(ms / timed) OVER () + 2 * nullif(stddev_samp(ms / timed) OVER (), 0) THEN 'SLOW'
            WHEN 20 * failures > n THEN 'HIGH_ERROR' END AS anomaly_type
FROM totals QUALIFY anomaly_type IS NOT NULL ORDER BY error_rate DESC, avg_response_time DESC"""


def endpoint_drilldown(
    spark: SparkSession,
    data_dir: str,
    endpoint: str = "/admin",
    start_date: date = date(2024, 12, 1),
    end_date: date = date(2024, 12, 31),
) -> DataFrame:
    """Return all requests to one endpoint in an inclusive date range, for investigating an anomaly."""
    return anomalies.endpoint_drilldown(
        silver(spark, data_dir), endpoint, start_date, end_date
    )


ENDPOINT_DRILLDOWN_SQL = f"""
SELECT {LOG_COLUMNS_SQL} FROM {SILVER_SQL} WHERE endpoint = '/admin' AND date BETWEEN '2024-12-01' AND '2024-12-31'"""


def response_outliers_3sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests with a response time more than three standard deviations above the mean."""
    return latency.response_outliers(silver(spark, data_dir))


RESPONSE_OUTLIERS_3SIGMA_SQL = f"""
SELECT log_id, ip_address, "timestamp", endpoint, response_time_ms,
       (response_time_ms - avg(response_time_ms) OVER ()) / nullif(stddev_samp(response_time_ms) OVER (), 0) AS z_score
FROM {SILVER_SQL} QUALIFY z_score > 3"""


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with a request count over two standard deviations above the mean for that hour of day."""
    return spikes.traffic_spikes(silver(spark, data_dir))


TRAFFIC_SPIKES_SQL = f"""
WITH hours AS (SELECT date, hour_of_day, count(*) AS request_count FROM {SILVER_SQL} GROUP BY ALL)
SELECT *, avg(request_count) OVER same_hour AS usual_count FROM hours
WINDOW same_hour AS (PARTITION BY hour_of_day)
QUALIFY request_count > usual_count + 2 * stddev_samp(request_count) OVER same_hour + 1e-9"""


def spike_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each spike's top contributing IP, agent, country and route, to separate broad demand from one client."""
    return spikes.spike_causes(silver(spark, data_dir))


SPIKE_CAUSES_SQL = f"""
WITH seen AS (
    SELECT date, hour_of_day, unnest(['ip_address', 'agent_family', 'country', 'route']) AS dimension,
           unnest([ip_address, {AGENT_FAMILY_SQL}, country, {ROUTE_SQL}]) AS item
    FROM {SILVER_SQL}),
counts AS (
    SELECT *, count(*) AS n, sum(count(*)) OVER (PARTITION BY hour_of_day, dimension, item) AS total,
           count(DISTINCT date) OVER (PARTITION BY hour_of_day) AS days
    FROM seen GROUP BY date, hour_of_day, dimension, item)
SELECT date, hour_of_day, dimension, item AS top_value, n AS request_count, total / days AS usual_count,
       100 * (n - total / days) / (spike.request_count - spike.usual_count) AS surplus_pct
FROM counts JOIN ({TRAFFIC_SPIKES_SQL}) spike USING (date, hour_of_day)
QUALIFY row_number() OVER (PARTITION BY date, hour_of_day, dimension ORDER BY total - n * days, item NULLS FIRST) = 1"""


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive hours with high server error rates into incidents."""
    return incidents.error_incidents(silver(spark, data_dir))


ERROR_INCIDENTS_SQL = f"""
WITH bad AS (
    SELECT endpoint_type, date_trunc('hour', "timestamp") AS began, count(*) AS n, {SERVER_ERRORS_SQL} AS errors
    FROM {SILVER_SQL} GROUP BY 1, 2 HAVING 20 * errors > n),
marked AS (
    SELECT *, lag(began) OVER (PARTITION BY endpoint_type ORDER BY began)
              IS DISTINCT FROM began - INTERVAL 1 HOUR AS opens
    FROM bad),
runs AS (SELECT *, max(began) FILTER (opens) OVER (PARTITION BY endpoint_type ORDER BY began) AS started_at FROM marked)
SELECT endpoint_type, started_at, max(began) + INTERVAL 1 HOUR AS ended_at, sum(n)::BIGINT AS request_count,
       sum(errors)::BIGINT AS error_count, max(100 * errors / n) AS peak_error_rate
FROM runs GROUP BY endpoint_type, started_at"""


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's affected IP count and the route with the most errors, for post-mortems."""
    return incidents.incident_impact(silver(spark, data_dir))


INCIDENT_IMPACT_SQL = f"""
WITH errors AS (
    SELECT endpoint_type, started_at, ip_address, {ROUTE_SQL} AS route
    FROM {SILVER_SQL} JOIN ({ERROR_INCIDENTS_SQL}) USING (endpoint_type)
    WHERE status_category = 'SERVER_ERROR' AND "timestamp" >= started_at AND "timestamp" < ended_at)
SELECT endpoint_type, started_at, count(*) AS error_count, count(DISTINCT ip_address) AS affected_ips,
       count(DISTINCT route) AS failing_routes, first(route ORDER BY n DESC, route) AS worst_route,
       max(n) AS worst_route_errors
FROM (SELECT *, count(*) OVER (PARTITION BY endpoint_type, started_at, route) AS n FROM errors) GROUP BY ALL"""


def slowdown_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive hours in which a service's median latency exceeded three times its baseline."""
    return incidents.slowdown_incidents(
        silver(spark, data_dir), load(spark, data_dir, "site_routes")
    )


SLOWDOWN_INCIDENTS_SQL = f"""
WITH hours AS (
    SELECT service, date_trunc('hour', "timestamp") AS began, count(ms) AS n, median(ms) AS median_ms
    FROM (SELECT *, response_time_ms::DOUBLE AS ms, {SERVICE_SQL} AS service FROM {SILVER_SQL})
    GROUP BY 1, 2 HAVING n >= 5),
slow AS (
    SELECT *, median(median_ms) OVER (PARTITION BY service) AS usual_ms FROM hours QUALIFY median_ms > 3 * usual_ms),
runs AS (SELECT *, began - to_hours(row_number() OVER (PARTITION BY service ORDER BY began)) AS run FROM slow)
SELECT service, min(began) AS started_at, max(began) + INTERVAL 1 HOUR AS ended_at, sum(n)::BIGINT AS request_count,
       max(median_ms) AS peak_median_ms, usual_ms
FROM runs GROUP BY service, run, usual_ms"""


def error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's daily burn rate and remaining 28-day error budget under its availability SLO."""
    objectives_df = load(spark, data_dir, "service_objectives")
    return routes.error_budget(
        silver(spark, data_dir), load(spark, data_dir, "site_routes"), objectives_df
    )


ERROR_BUDGET_SQL = f"""
WITH promised AS (
    SELECT service, last(availability_bp ORDER BY objective_id) AS bp FROM service_objectives GROUP BY service),
days AS (
    SELECT service, date, coalesce(bp, 9900) AS availability_bp, count(*) AS total_requests,
           {SERVER_ERRORS_SQL} AS error_count,
           CASE WHEN availability_bp < 10000 THEN 1e4 - availability_bp END AS allowed
    FROM (SELECT *, {SERVICE_SQL} AS service FROM {SILVER_SQL}) LEFT JOIN promised USING (service)
    GROUP BY service, date, bp)
SELECT * EXCLUDE (allowed), 1e4 * error_count / total_requests / allowed AS burn_rate,
       100 - 1e6 * sum(error_count) OVER period / sum(total_requests) OVER period / allowed AS budget_left_pct
FROM days WINDOW period AS (PARTITION BY service ORDER BY date RANGE INTERVAL 27 DAYS PRECEDING)"""


def error_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal combinations of date, country, endpoint and user agent with a high server error rate."""
    return hotspots.error_hotspots(silver(spark, data_dir))


ERROR_HOTSPOTS_SQL = f"""
WITH hot AS (
    SELECT date, country, endpoint, user_agent, count(*) AS request_count, {SERVER_ERRORS_SQL} AS error_count,
           grouping(date, country, endpoint, user_agent) AS unfixed
    FROM {SILVER_SQL} GROUP BY CUBE (date, country, endpoint, user_agent)
    HAVING request_count > 50 AND 20 * error_count > request_count AND unfixed NOT IN (0, 15)
       AND unfixed = 8 * (date IS NULL)::INT + 4 * (country IS NULL)::INT
                   + 2 * (endpoint IS NULL)::INT + (user_agent IS NULL)::INT)
SELECT * EXCLUDE (unfixed) FROM hot
WHERE NOT EXISTS (
    FROM hot part
    WHERE part.unfixed <> hot.unfixed
      AND (part.date IS NULL OR part.date = hot.date) AND (part.country IS NULL OR part.country = hot.country)
      AND (part.endpoint IS NULL OR part.endpoint = hot.endpoint)
      AND (part.user_agent IS NULL OR part.user_agent = hot.user_agent))"""


def latency_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an endpoint's mean latency exceeded three times its mean over the previous 7 days."""
    return latency.latency_regressions(silver(spark, data_dir))


LATENCY_REGRESSIONS_SQL = f"""
WITH days AS (
    SELECT endpoint, date, count(*) AS n, sum(response_time_ms) AS ms
    FROM {SILVER_SQL} WHERE response_time_ms IS NOT NULL GROUP BY ALL)
SELECT days.endpoint, days.date, days.n AS request_count, days.ms / days.n AS avg_response_time,
       sum(past.n)::BIGINT AS baseline_count, sum(past.ms) / sum(past.n) AS baseline_response_time
FROM days JOIN days past ON past.endpoint = days.endpoint AND days.date - past.date BETWEEN 1 AND 7
GROUP BY days.endpoint, days.date, days.n, days.ms
HAVING days.n >= 5 AND sum(past.n) >= 5 AND days.ms * sum(past.n) > 3 * sum(past.ms) * days.n"""


def latency_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the week-over-week change in site latency into per-service speed and traffic mix effects."""
    return changes.latency_change_causes(
        silver(spark, data_dir), load(spark, data_dir, "site_routes")
    )


LATENCY_CHANGE_CAUSES_SQL = f"""
WITH timed AS (SELECT date, {SERVICE_SQL} AS service, response_time_ms AS ms FROM {SILVER_SQL} WHERE ms IS NOT NULL),
sides AS (SELECT * FROM timed UNION ALL BY NAME SELECT date + 7 AS date, service, ms AS past_ms FROM timed),
site AS (
    SELECT date, count(ms) AS n, count(past_ms) AS past_n, avg(past_ms) AS past_mean
    FROM sides GROUP BY date HAVING n > 0 AND past_n > 0)
SELECT date, service, avg(ms) AS avg_response_time, avg(past_ms) AS earlier_response_time,
       count(ms) / n * coalesce(avg(ms) - avg(past_ms), 0) AS speed_effect_ms,
       (count(ms) / n - count(past_ms) / past_n) * (coalesce(avg(past_ms), avg(ms)) - past_mean) AS mix_effect_ms
FROM sides JOIN site USING (date) GROUP BY date, service, n, past_n, past_mean"""


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles and fast, normal and slow request counts per day and endpoint type."""
    return latency.latency_percentiles(silver(spark, data_dir))


LATENCY_PERCENTILES_SQL = f"""
SELECT date, endpoint_type, count(*) FILTER (performance_class = 'FAST') AS fast_count,
       count(*) FILTER (performance_class = 'NORMAL') AS normal_count,
       count(*) FILTER (performance_class = 'SLOW') AS slow_count,
       quantile_cont(response_time_ms::DOUBLE, 0.5) AS p50, quantile_cont(response_time_ms::DOUBLE, 0.95) AS p95,
       quantile_cont(response_time_ms::DOUBLE, 0.99) AS p99
FROM {SILVER_SQL} GROUP BY ALL"""


def sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline latency per endpoint type by iteratively removing three-sigma outliers."""
    return latency.sigma_clipped_baseline(silver(spark, data_dir))


SIGMA_CLIPPED_BASELINE_SQL = f"""
WITH RECURSIVE timed AS (SELECT endpoint_type, response_time_ms AS ms FROM {SILVER_SQL} WHERE ms IS NOT NULL),
limits AS (
    SELECT endpoint_type, max(ms)::DOUBLE AS up_to FROM timed GROUP BY endpoint_type
    UNION ALL
    SELECT endpoint_type, avg(ms) + 3 * stddev_samp(ms) FROM limits JOIN timed USING (endpoint_type)
    WHERE ms <= up_to GROUP BY endpoint_type HAVING max(ms) > avg(ms) + 3 * stddev_samp(ms)),
judged AS (
    SELECT endpoint_type, CASE WHEN ms <= up_to THEN ms END AS kept
    FROM timed JOIN (SELECT endpoint_type, min(up_to) AS up_to FROM limits GROUP BY ALL) USING (endpoint_type))
SELECT endpoint_type, count(kept) AS kept_count, count(*) - count(kept) AS removed_count, avg(kept) AS baseline_mean,
       stddev_samp(kept) AS baseline_stddev, max(kept) AS max_kept
FROM judged GROUP BY ALL"""


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent requests per hour, for capacity planning."""
    return latency.peak_concurrency(silver(spark, data_dir))


PEAK_CONCURRENCY_SQL = f"""
WITH flights AS (
    SELECT "timestamp" AS began, "timestamp" + to_milliseconds(response_time_ms) AS ended
    FROM {SILVER_SQL} WHERE response_time_ms > 0),
loads AS (
    SELECT moment, step, sum(step) OVER (ORDER BY moment) AS in_flight
    FROM (SELECT began AS moment, 1 AS step FROM flights UNION ALL SELECT ended, -1 FROM flights))
SELECT date_trunc('hour', moment) AS hour_start, count(*) AS started_requests,
       max(in_flight)::BIGINT AS peak_in_flight, first(moment ORDER BY in_flight DESC, moment) AS peak_at
FROM loads WHERE step = 1 GROUP BY ALL"""


def cache_savings(
    spark: SparkSession, data_dir: str, lifetime_seconds: int = 300
) -> DataFrame:
    """Estimate the requests, bytes and milliseconds a cache would save per endpoint (default TTL: 5 minutes)."""
    return caching.cache_savings(silver(spark, data_dir), lifetime_seconds)
