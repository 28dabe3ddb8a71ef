"""Incident detection: consecutive hours of high error rate or latency, and their impact on clients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, min_by, struct, when

from logloom.functions import classify
from logloom.functions.measures import rate_above
from logloom.functions.text import route_template
from logloom.functions.times import HOUR, hour_start, seconds
from logloom.operators.latency import (
    exact_percentile,
    filter_timed_requests,
    with_positions,
)
from logloom.operators.routes import with_route
from logloom.operators.tallies import rate, aggregate_requests

_INCIDENT_KEYS = ["endpoint_type", "started_at"]
_HOURLY_KEYS = ["endpoint_type", "date", "hour_of_day"]


def _with_consecutive_hour_runs(hourly_stats: DataFrame, key: str) -> DataFrame:
    """Add the ``hour`` start timestamp and ``started_at``, the start of its run of consecutive hours per key."""
    hour = col("hour")
    window = Window.partitionBy(key).orderBy("hour")
    return (
        hourly_stats.withColumn("hour", hour_start(col("date"), col("hour_of_day")))
        .withColumn("opens", ~lag(hour).over(window).eqNullSafe(hour - seconds(HOUR)))
        .withColumn("started_at", F.max(when(col("opens"), hour)).over(window))
    )


def _ended_at() -> Column:
    return (F.max("hour") + seconds(HOUR)).alias("ended_at")


def _find_high_error_hours(silver: DataFrame, error_pct: float) -> DataFrame:
    hourly_stats = aggregate_requests(silver, _HOURLY_KEYS, "n_server_errors")
    return _with_consecutive_hour_runs(
        hourly_stats.filter(
            rate_above(col("n_server_errors"), col("n_requests"), error_pct)
        ),
        "endpoint_type",
    )


def error_incidents(silver: DataFrame, error_pct: float = 5) -> DataFrame:
    """Return runs of consecutive hours in which an endpoint type's server error rate exceeded ``error_pct``."""
    return (
        _find_high_error_hours(silver, error_pct)
        .groupBy(*_INCIDENT_KEYS)
        .agg(
            _ended_at(),
            F.sum("n_requests").alias("request_count"),
            F.sum("n_server_errors").alias("error_count"),
            F.max(rate("n_server_errors")).alias("peak_error_rate"),
        )
    )


def incident_impact(silver: DataFrame, error_pct: float = 5) -> DataFrame:
    """Return the affected IP count and the route with the most errors for each of the :func:`error_incidents`.

    Ties are broken by route in ascending order.
    """
    errors = silver.filter(classify.is_server_error()).withColumn(
        "route", route_template(col("endpoint"))
    )
    incident_hours = _find_high_error_hours(silver, error_pct).select(
        *_HOURLY_KEYS, "started_at"
    )
    route = col("route")
    route_errors = when(route.isNotNull(), col("errors"))
    return (
        aggregate_requests(errors, [*_HOURLY_KEYS, "ip_address", "route"])
        .join(incident_hours, _HOURLY_KEYS)
        .groupingSets(
            [[*_INCIDENT_KEYS, "ip_address"], [*_INCIDENT_KEYS, "route"]],
            *_INCIDENT_KEYS,
            "ip_address",
            "route",
        )
        .agg(F.sum("n_requests").alias("errors"))
        .groupBy(*_INCIDENT_KEYS)
        .agg(
            F.sum(route_errors).alias("error_count"),
            count("ip_address").alias("affected_ips"),
            count(route).alias("failing_routes"),
            min_by(route, when(route.isNotNull(), struct(-route_errors, route))).alias(
                "worst_route"
            ),
            F.max(route_errors).alias("worst_route_errors"),
        )
    )


def slowdown_incidents(
    silver: DataFrame, routes: DataFrame, factor: float = 3, min_requests: int = 5
) -> DataFrame:
    """Return runs of consecutive hours in which a service's median latency exceeded ``factor`` times its baseline.

    The baseline is the median of the hourly medians, so it is robust to individual slow requests and
    to the incidents themselves. Hours with fewer than ``min_requests`` response times are excluded.
    """
    keys = ["service", "date", "hour_of_day"]
    median = col("median_ms")
    histogram = aggregate_requests(
        with_route(filter_timed_requests(silver), routes), [*keys, "response_time_ms"]
    )
    slow_hours = (
        with_positions(histogram, keys)
        .groupBy(*keys)
        .agg(
            F.sum("n_requests").alias("n_requests"),
            exact_percentile(0.5).alias("median_ms"),
        )
        .filter(col("n_requests") >= min_requests)
        .withColumn("usual_ms", F.median(median).over(Window.partitionBy("service")))
        .filter(median > col("usual_ms") * factor)
    )
    return (
        _with_consecutive_hour_runs(slow_hours, "service")
        .groupBy("service", "started_at")
        .agg(
            _ended_at(),
            F.sum("n_requests").alias("request_count"),
            F.max(median).alias("peak_median_ms"),
            F.max("usual_ms").alias("usual_ms"),
        )
    )
