"""Detect endpoints with high latency or error rates and drill down into their requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, stddev, struct, when

from logloom.functions import classify
from logloom.functions.measures import mean_above, rate_above
from logloom.functions.times import between_days
from logloom.operators.latency import exact_percentile, with_positions
from logloom.operators.tallies import (
    LATENCY_MEASURES,
    avg_response_time,
    mean_ms,
    rate,
    request_count,
    aggregate_requests,
)
from logloom.schemas import WEB_LOGS
from logloom.workspace import Materializer


def endpoints_above_site_mean(
    clean_logs: DataFrame, latency_factor: float = 3, error_pct: float = 10
) -> DataFrame:
    """Return endpoints with a high mean latency or a server error rate above ``error_pct``.

    Latency is high when it exceeds ``latency_factor`` times the site-wide mean.
    ``clean_logs`` holds cleaned access logs. The site-wide mean is a scalar subquery over the same
    per-endpoint totals, so both sides share one scan and one shuffle.
    """
    measures = (*LATENCY_MEASURES, "n_server_errors")
    endpoint_totals = aggregate_requests(clean_logs, ["endpoint"], *measures)
    site_totals = (
        aggregate_requests(endpoint_totals, [], *measures).select(struct("*")).scalar()
    )
    is_slow = mean_above(
        col("sum_ms"),
        col("n_timed"),
        latency_factor,
        col("site.sum_ms"),
        col("site.n_timed"),
    )
    has_high_error_rate = rate_above(
        col("n_server_errors"), col("n_requests"), error_pct
    )
    return (
        endpoint_totals.withColumn("site", site_totals)
        .filter(is_slow | has_high_error_rate)
        .select(
            "endpoint",
            request_count(),
            avg_response_time(),
            rate("n_server_errors").alias("error_rate"),
        )
        .orderBy(desc("error_rate"), "endpoint")
    )


def _filter_anomalous_endpoints(
    endpoint_stats: DataFrame,
    peer_stats: DataFrame,
    deviations: float,
    error_pct: float,
) -> DataFrame:
    """Keep endpoints with a high error rate or a ``mean`` far above their peers', and add ``anomaly_type``."""
    latency_threshold = peer_stats.agg(
        when(stddev("mean") > 0, avg("mean") + stddev("mean") * deviations)
    )
    has_high_error_rate = rate_above(col("failures"), col("request_count"), error_pct)
    anomaly_type = when(col("mean") > latency_threshold.scalar(), "SLOW").when(
        has_high_error_rate, "HIGH_ERROR"
    )
    return endpoint_stats.withColumn("anomaly_type", anomaly_type).filter(
        col("anomaly_type").isNotNull()
    )


def endpoints_above_peers(
    silver: DataFrame,
    deviations: float = 2,
    error_pct: float = 5,
    keep: Materializer | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return endpoints that are latency outliers (SLOW) or whose error rate exceeds ``error_pct`` (HIGH_ERROR).

    The latency threshold is the mean of all endpoint means plus ``deviations`` sample standard
    deviations. By default all metrics, including the exact p95, come from one latency histogram.
    Metrics are rounded to two decimals only after the thresholds are applied.

    If the input is a stored table that is cheap to rescan, pass a materializer as ``keep``. Anomalies
    are then detected first, and only their histogram rows are shuffled. If you also pass materialized
    ``totals`` (latency and server error aggregates, one row per endpoint), the table is scanned only
    to build those histogram rows.
    """
    n_requests = col("n_requests")
    duration = col("response_time_ms")
    is_server_error = classify.is_server_error().alias("failed")
    p95 = exact_percentile(0.95).alias("p95")
    mean = (
        F.sum(duration * n_requests) / F.sum(when(duration.isNotNull(), n_requests))
    ).alias("mean")
    count_exprs = [
        F.sum(n_requests).alias("request_count"),
        F.sum(when(col("failed"), n_requests).otherwise(0)).alias("failures"),
    ]

    if keep is None:
        histogram = aggregate_requests(
            silver, ["endpoint", "response_time_ms", is_server_error]
        )
        endpoint_stats = (
            with_positions(histogram, ["endpoint"])
            .groupBy("endpoint")
            .agg(mean, p95, *count_exprs)
        )
        anomalies_with_p95 = _filter_anomalous_endpoints(
            endpoint_stats,
            histogram.groupBy("endpoint").agg(mean),
            deviations,
            error_pct,
        )
    else:
        if totals is None:
            weighted_requests = (
                silver
                if "n_requests" in silver.columns
                else silver.withColumn("n_requests", lit(1))
            )
            endpoint_stats = keep(
                weighted_requests.select("*", is_server_error)
                .groupBy("endpoint")
                .agg(mean, *count_exprs)
            )
        else:
            failures = col("n_server_errors").alias("failures")
            endpoint_stats = totals.select(
                "endpoint", mean_ms().alias("mean"), request_count(), failures
            )
        anomalies = keep(
            _filter_anomalous_endpoints(
                endpoint_stats, endpoint_stats, deviations, error_pct
            )
        )
        histogram = aggregate_requests(
            silver.join(anomalies, "endpoint", "left_semi"),
            ["endpoint", "response_time_ms"],
        )
        anomalies_with_p95 = anomalies.join(
            with_positions(histogram, ["endpoint"]).groupBy("endpoint").agg(p95),
            "endpoint",
        )
    return (
        anomalies_with_p95.select(
            "endpoint",
            classify.endpoint_type().alias("endpoint_type"),
            "request_count",
            F.round("mean", 2).alias("avg_response_time"),
            F.round("p95", 2).alias("p95_response_time"),
            F.round(col("failures") * 100 / col("request_count"), 2).alias(
                "error_rate"
            ),
            "anomaly_type",
        )
        # A sort reads its input twice. Rebalance so it rereads the few anomalies, not the histogram.
        .hint("rebalance").orderBy(
            desc("error_rate"), desc("avg_response_time"), "endpoint"
        )
    )


def endpoint_drilldown(
    silver: DataFrame, endpoint: str, start_date: date, end_date: date
) -> DataFrame:
    """Return all requests that match ``endpoint`` exactly within an inclusive date range.

    Filters on ``date`` for partition pruning and on ``timestamp`` for row group skipping.
    """
    return silver.filter(
        (col("endpoint") == endpoint)
        & col("date").between(start_date, end_date)
        & between_days(col("timestamp"), start_date, end_date)
    ).select(*WEB_LOGS.names)
