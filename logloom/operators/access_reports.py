"""Traffic reports over cleaned access logs (see ``cleaning.clean_access_logs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from logloom.functions.classify import SLOW_MS
from logloom.operators.tallies import (
    LATENCY_MEASURES,
    avg_response_time,
    rate,
    request_count,
    aggregate_requests,
    total_requests,
)


def _traffic_by(clean_logs: DataFrame, period_col: str) -> DataFrame:
    return (
        aggregate_requests(
            clean_logs, [period_col], *LATENCY_MEASURES, "n_server_errors"
        )
        .select(
            period_col,
            total_requests(),
            avg_response_time(),
            col("n_server_errors").alias("error_count"),
        )
        .orderBy(period_col)
    )


def traffic_by_hour(clean_logs: DataFrame) -> DataFrame:
    """Return request count, mean latency and server error count per hour of day."""
    return _traffic_by(clean_logs, "hour_of_day")


def traffic_by_day_of_week(clean_logs: DataFrame) -> DataFrame:
    """Return request count, mean latency and server error count per day of week (1 = Sunday)."""
    return _traffic_by(clean_logs, "day_of_week")


def endpoint_stats(clean_logs: DataFrame) -> DataFrame:
    """Return request count, mean latency and success rate per endpoint, busiest first."""
    keys = ["endpoint", "endpoint_type"]
    return (
        aggregate_requests(clean_logs, keys, *LATENCY_MEASURES, "n_successes")
        .select(
            *keys,
            total_requests(),
            avg_response_time(),
            rate("n_successes").alias("success_rate"),
        )
        .orderBy(desc("total_requests"), "endpoint")
    )


def top_ips(clean_logs: DataFrame, more_than: int = 50) -> DataFrame:
    """Return request and client error counts for IPs with over ``more_than`` requests, busiest first."""
    return (
        aggregate_requests(clean_logs, ["ip_address"], "n_client_errors")
        .filter(col("n_requests") > more_than)
        .select(
            "ip_address",
            request_count(),
            col("n_client_errors").alias("error_attempts"),
        )
        .orderBy(desc("request_count"), "ip_address")
    )


def performance_by_type(
    clean_logs: DataFrame, slow_threshold_ms: int = SLOW_MS
) -> DataFrame:
    """Return request count, mean latency and slow request percentage for API and web requests.

    A request is slow only if its response time is strictly above the threshold. Nulls are not slow.
    """
    performance_class = when(col("response_time_ms") > slow_threshold_ms, "SLOW")
    return aggregate_requests(
        clean_logs.withColumn("performance_class", performance_class),
        ["endpoint_type"],
        *LATENCY_MEASURES,
        "n_slow",
    ).select(
        "endpoint_type",
        total_requests(),
        avg_response_time(),
        rate("n_slow").alias("slow_request_percentage"),
    )
