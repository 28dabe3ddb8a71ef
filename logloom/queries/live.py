"""Streaming queries, each of which runs until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.queries.archive import GOOD_LINES_SQL
from logloom.queries.inputs import (
    CLIENT_ERRORS_SQL,
    DELIVERED_SILVER_SQL,
    SERVER_ERRORS_SQL,
    SERVICE_SQL,
    SILVER_SQL,
    clean_access_sql,
    silver,
)
from logloom.queries.visits import with_session_start_sql
from logloom.sources.tables import load, load_stream
from logloom.streaming.ingest import JsonIngest, SilverIngest
from logloom.streaming.keyed import AddressWatchlist, CurrentRequests, LiveSessions
from logloom.streaming.windows import ErrorAlerts, HourlyTraffic, SpikeAlerts
from logloom.workspace import new_run_folder

_TIMELY_SQL = f"""(
    SELECT * FROM {DELIVERED_SILVER_SQL}
    WHERE "timestamp" BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 1 HOUR)"""


def streaming_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per event-time hour and status category, allowing one hour of lateness."""
    job = HourlyTraffic(spark, new_run_folder(spark, "live-traffic"))
    return job.catch_up(load_stream(spark, data_dir, "log_deliveries"))


STREAMING_TRAFFIC_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS window_start, date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end,
       status_category, count(*) AS request_count
FROM {_TIMELY_SQL} GROUP BY ALL"""


def stream_silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich the delivery stream and write it to a silver table with exactly-once semantics."""
    job = SilverIngest(spark, new_run_folder(spark, "live-silver"))
    return job.catch_up(load_stream(spark, data_dir, "log_deliveries")).drop(
        "received_at", "processed_at"
    )


STREAM_SILVER_INGEST_SQL = f"SELECT * EXCLUDE (received_at) FROM {DELIVERED_SILVER_SQL}"


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean a stream of JSON messages, quarantining invalid records."""
    job = JsonIngest(spark, new_run_folder(spark, "live-json"))
    return job.catch_up(load_stream(spark, data_dir, "log_lines"))


STREAM_JSON_INGEST_SQL = f"""
SELECT line_id, timestamp_parsed, ip_address, endpoint, status_code, response_time_ms, user_agent,
       is_bot, endpoint_type, status_category
FROM {clean_access_sql(GOOD_LINES_SQL)}"""


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once delivery stream, keeping the latest record per ``log_id``."""
    job = CurrentRequests(spark, new_run_folder(spark, "live-requests"))
    return job.catch_up(load_stream(spark, data_dir, "log_deliveries"))


STREAM_DEDUP_SQL = """
SELECT *, count(*) OVER (PARTITION BY log_id) AS delivery_count FROM log_deliveries
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY received_at DESC, delivery_id DESC) = 1"""


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for services with a server error rate above 5% in a one-hour sliding window."""
    job = ErrorAlerts(
        spark,
        new_run_folder(spark, "live-alerts"),
        load(spark, data_dir, "site_routes"),
    )
    return job.catch_up(load_stream(spark, data_dir, "log_deliveries"))


STREAM_ERROR_ALERTS_SQL = f"""
WITH requests AS (
    SELECT status_code, {SERVICE_SQL} AS service,
           time_bucket(INTERVAL 15 MINUTE, "timestamp") - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {_TIMELY_SQL})
SELECT window_start, service, count(*) AS request_count, {SERVER_ERRORS_SQL} AS error_count
FROM requests GROUP BY window_start, service HAVING 20 * error_count > request_count"""


def stream_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for hourly traffic spikes, using the historical web logs as the baseline."""
    job = SpikeAlerts(
        spark, new_run_folder(spark, "live-spikes"), silver(spark, data_dir)
    )
    return job.catch_up(load_stream(spark, data_dir, "log_deliveries"))


STREAM_TRAFFIC_SPIKES_SQL = f"""
WITH usual AS (
    SELECT hour_of_day, avg(n) AS usual_count, stddev_samp(n) AS deviation
    FROM (SELECT date, hour_of_day, count(*) AS n FROM {SILVER_SQL} GROUP BY ALL) GROUP BY ALL),
live AS (
    SELECT date_trunc('hour', "timestamp") AS window_start, hour_of_day, count(*) AS request_count
    FROM {_TIMELY_SQL} GROUP BY ALL)
SELECT window_start, request_count, usual_count FROM live JOIN usual USING (hour_of_day)
WHERE request_count > usual_count + 2 * deviation + 1e-9"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the delivery stream by visitor, handling out-of-order requests."""
    job = LiveSessions(spark, new_run_folder(spark, "live-sessions"))
    return job.catch_up(load_stream(spark, data_dir, "log_deliveries"))


STREAM_SESSIONS_SQL = f"""
SELECT ip_address, user_agent, session_start, max("timestamp") AS session_end, count(*) AS request_count
FROM {with_session_start_sql(_TIMELY_SQL)} GROUP BY ALL"""


def stream_ip_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track IPs with more than 50 requests and the time each exceeded that threshold."""
    job = AddressWatchlist(spark, new_run_folder(spark, "live-watchlist"))
    return job.catch_up(load_stream(spark, data_dir, "web_logs"))


STREAM_IP_WATCHLIST_SQL = f"""
SELECT ip_address, count(*) AS request_count, {CLIENT_ERRORS_SQL} AS error_attempts,
       list("timestamp" ORDER BY "timestamp")[51] AS crossed_at, max("timestamp") AS last_seen
FROM {SILVER_SQL} GROUP BY ip_address HAVING count(*) > 50"""
