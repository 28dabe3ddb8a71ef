"""Clickstream queries for visitor sessions, navigation and acquisition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import acquisition, navigation, visits
from logloom.queries.inputs import (
    ERRORS_SQL,
    IS_ASSET_SQL,
    ROUTE_SQL,
    SILVER_SQL,
    silver,
)
from logloom.sources.tables import load

_MOVES_SQL = f"""(
    SELECT lag(endpoint) OVER visit AS from_endpoint, endpoint AS to_endpoint FROM {SILVER_SQL}
    WINDOW visit AS (PARTITION BY ip_address, user_agent ORDER BY "timestamp", log_id, endpoint)
    QUALIFY from_endpoint <> to_endpoint AND "timestamp" <= lag("timestamp") OVER visit + INTERVAL 30 MINUTE)"""


def with_session_start_sql(requests_sql: str) -> str:
    """Build a subquery that sessionizes requests by adding a ``session_start`` column."""
    return f"""(
    SELECT *, max("timestamp") FILTER (seen_before IS NULL OR "timestamp" > seen_before + INTERVAL 30 MINUTE)
              OVER (PARTITION BY ip_address, user_agent ORDER BY "timestamp") AS session_start
    FROM (SELECT *, lag("timestamp") OVER (PARTITION BY ip_address, user_agent ORDER BY "timestamp") AS seen_before
          FROM {requests_sql}))"""


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group requests into sessions that end after more than 30 minutes of inactivity."""
    return visits.visitor_sessions(silver(spark, data_dir))


VISITOR_SESSIONS_SQL = f"""
SELECT ip_address, user_agent, session_start, max("timestamp") AS session_end,
       first(endpoint ORDER BY "timestamp", log_id, endpoint) AS entry_endpoint,
       last(endpoint ORDER BY "timestamp", log_id, endpoint) AS exit_endpoint,
       count(*) AS request_count, {ERRORS_SQL} AS error_count
FROM {with_session_start_sql(SILVER_SQL)} GROUP BY ALL"""


def landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounce rate and session length per landing route."""
    return visits.landing_pages(silver(spark, data_dir))


LANDING_PAGES_SQL = f"""
WITH pages AS (FROM {SILVER_SQL} WHERE NOT {IS_ASSET_SQL}),
visits AS (
    SELECT first(endpoint ORDER BY "timestamp", log_id, endpoint) AS endpoint, {ERRORS_SQL} AS errors,
           count(DISTINCT ("timestamp", log_id, endpoint)) AS n_pages,
           date_diff('microsecond', session_start, max("timestamp")) AS length
    FROM {with_session_start_sql("pages")} GROUP BY ip_address, user_agent, session_start)
SELECT {ROUTE_SQL} AS route, count(*) AS visits, 100 * avg((n_pages = 1)::INT) AS bounce_pct,
       100 * avg((errors > 0)::INT) AS with_errors_pct, avg(n_pages) AS avg_pages, avg(length) / 1e6 AS avg_seconds
FROM visits GROUP BY route"""


def exit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exit rates by performance class and status category to show the impact of latency and errors."""
    return visits.exit_rates(silver(spark, data_dir))


EXIT_RATES_SQL = f"""
WITH answers AS (
    SELECT *, coalesce(lead("timestamp") OVER visit > "timestamp" + INTERVAL 30 MINUTE, true) AS is_last
    FROM {SILVER_SQL}
    WINDOW visit AS (
        PARTITION BY ip_address, user_agent ORDER BY "timestamp", log_id, endpoint, performance_class, status_category))
SELECT performance_class, status_category, count(*) AS total_requests, count(*) FILTER (is_last) AS exits,
       100 * avg(is_last::INT) AS exit_pct
FROM answers GROUP BY ALL"""


def endpoint_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitor transitions from each endpoint to the next."""
    return navigation.endpoint_transitions(silver(spark, data_dir))


ENDPOINT_TRANSITIONS_SQL = f"""
SELECT from_endpoint, to_endpoint, count(*) AS move_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY from_endpoint) AS share_pct
FROM {_MOVES_SQL} GROUP BY from_endpoint, to_endpoint"""


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transitions from working pages to missing (404) pages, flagging scanner probes."""
    return navigation.broken_links(silver(spark, data_dir))


BROKEN_LINKS_SQL = f"""
WITH endpoints AS (
    SELECT endpoint, count(*) FILTER (status_code < 400) / count(*) AS served,
           count(*) FILTER (status_code = 404) / count(*) AS not_found
    FROM {SILVER_SQL} GROUP BY ALL),
requests AS (
    SELECT DISTINCT json_array(ip_address, user_agent) AS visitor, "timestamp", log_id, endpoint, served, not_found
    FROM {SILVER_SQL} JOIN endpoints USING (endpoint)),
scanners AS (
    SELECT visitor FROM requests GROUP BY visitor
    HAVING count(DISTINCT endpoint) FILTER (not_found > 0.5) >= greatest(3, count(DISTINCT endpoint) / 3)),
misses AS (
    SELECT visitor, endpoint AS missing_endpoint, visitor IN (FROM scanners) AS is_scanner,
           last_value(CASE WHEN NOT {IS_ASSET_SQL} THEN struct_pack(endpoint, "timestamp", served) END IGNORE NULLS)
           OVER (PARTITION BY visitor ORDER BY "timestamp", log_id, endpoint
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS page
    FROM requests
    QUALIFY not_found > 0.5 AND (page).served > 0.5 AND "timestamp" <= (page)."timestamp" + INTERVAL 30 MINUTE)
SELECT page.endpoint AS from_endpoint, missing_endpoint, count(*) AS move_count, count(DISTINCT visitor) AS visitors,
       count(DISTINCT visitor) FILTER (is_scanner) AS scanners, bool_and(is_scanner) AS is_probe
FROM misses GROUP BY ALL"""


def endpoint_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score endpoints by centrality in the navigation graph to show where failures have the most impact."""
    return navigation.endpoint_rank(silver(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length from the home page to each endpoint over observed transitions."""
    return navigation.click_depth(silver(spark, data_dir))


CLICK_DEPTH_SQL = f"""
WITH RECURSIVE endpoints AS (SELECT DISTINCT endpoint FROM {SILVER_SQL}),
steps AS (SELECT DISTINCT * FROM {_MOVES_SQL}),
reached(endpoint, depth) USING KEY (endpoint) AS (
    SELECT endpoint, 0 FROM endpoints WHERE endpoint = '/'
    UNION ALL
    SELECT DISTINCT to_endpoint, depth + 1 FROM reached JOIN steps ON from_endpoint = endpoint
    WHERE to_endpoint NOT IN (SELECT endpoint FROM recurring.reached))
SELECT * FROM endpoints LEFT JOIN reached USING (endpoint)"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visitors reaching each funnel step: catalog, basket, payment and receipt."""
    return visits.funnel(silver(spark, data_dir))


PURCHASE_FUNNEL_SQL = f"""
WITH RECURSIVE steps(step, endpoint) AS (
    VALUES (1, '/catalog'), (2, '/basket'), (3, '/basket/pay'), (4, '/basket/receipt')),
hits AS (
    SELECT ip_address, user_agent, date, step, "timestamp" AS moment
    FROM {SILVER_SQL} JOIN steps USING (endpoint) WHERE status_code < 300),
reached AS (
    SELECT * FROM hits WHERE step = 1
    UNION
    SELECT hits.* FROM reached JOIN hits USING (ip_address, date)
    WHERE hits.user_agent IS NOT DISTINCT FROM reached.user_agent
      AND hits.step = reached.step + 1 AND hits.moment > reached.moment),
furthest AS (SELECT date, max(step) AS done FROM reached GROUP BY ip_address, user_agent, date)
SELECT date, step, endpoint, count(*) FILTER (done >= step) AS visitors
FROM (SELECT *, unnest([1, 2, 3, 4]) AS step FROM furthest) JOIN steps USING (step) GROUP BY date, step, endpoint"""


def error_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retries and successful retries within five minutes of a server error, per endpoint."""
    return visits.error_retries(silver(spark, data_dir))


ERROR_RETRIES_SQL = f"""
WITH requests AS {SILVER_SQL},
instants AS (SELECT ip_address, endpoint, "timestamp", min(status_code) AS best FROM requests GROUP BY ALL),
errors AS (
    SELECT failed.endpoint, best, date_diff('microsecond', failed."timestamp", retry."timestamp") / 1e6 AS wait
    FROM requests failed ASOF LEFT JOIN instants retry
      ON failed.ip_address = retry.ip_address AND failed.endpoint = retry.endpoint
     AND failed."timestamp" < retry."timestamp"
    WHERE status_category = 'SERVER_ERROR')
SELECT endpoint, count(*) AS error_count, count(*) FILTER (wait <= 300) AS retried_count,
       count(*) FILTER (wait <= 300 AND best < 300) AS recovered_count,
       avg(wait) FILTER (wait <= 300) AS avg_wait_seconds
FROM errors GROUP BY ALL"""


def purchase_attribution(
    spark: SparkSession, data_dir: str, site_host: str = "rentwick.example"
) -> DataFrame:
    """Report arrivals and purchases per external referrer host, using last-touch attribution."""
    return acquisition.purchase_attribution(
        silver(spark, data_dir), load(spark, data_dir, "log_referrers"), site_host
    )


PURCHASE_ATTRIBUTION_SQL = f"""
WITH requests AS (SELECT *, json_array(ip_address, user_agent) AS visitor FROM {SILVER_SQL}),
hosts AS (
    SELECT log_id, regexp_extract(translate(referrer, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                  '^https?://([^/:?#]*)', 1) AS source_host
    FROM log_referrers QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY referral_id DESC) = 1),
arrivals AS (
    SELECT visitor, "timestamp" AS arrived_at, source_host FROM requests JOIN hosts USING (log_id)
    WHERE source_host NOT IN ('', 'rentwick.example') AND NOT ends_with(source_host, '.rentwick.example')),
purchases AS (
    SELECT (SELECT first(source_host ORDER BY arrived_at DESC, source_host) FROM arrivals
            WHERE arrivals.visitor = requests.visitor
              AND arrived_at BETWEEN "timestamp" - INTERVAL 168 HOUR AND "timestamp") AS source_host
    FROM requests WHERE endpoint = '/basket/receipt' AND status_code < 300)
SELECT source_host, count(visitor) AS arrivals, count(DISTINCT visitor) AS visitors,
       count(*) - count(visitor) AS purchases
FROM (FROM arrivals UNION ALL BY NAME FROM purchases) GROUP BY ALL"""


def site_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report decoded site search terms and how often each leads to an item page view."""
    return acquisition.site_search_terms(silver(spark, data_dir))
