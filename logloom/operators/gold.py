"""Business reports over silver rows (see ``cleaning.to_silver``)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    grouping_id,
    lit,
    when,
)

from logloom.functions import classify
from logloom.functions.text import agent_family
from logloom.operators.tallies import (
    LATENCY_MEASURES,
    avg_response_time,
    rate,
    request_count,
    aggregate_requests,
    total_requests,
    aggregate_expressions,
)

BYTES_PER_MB = 1024**2
BYTES_PER_GB = 1024**3

CUBE_DIMENSIONS = ("date", "country", "endpoint_type", "status_category")

# Grouping keys per report subject, for the aggregates that reports can use in place of silver rows.
AGGREGATION_KEYS = {
    "site": (*CUBE_DIMENSIONS, "hour_of_day"),
    "endpoints": ("endpoint", "endpoint_type", "response_time_ms", "status_code"),
    "addresses": ("ip_address",),
    "endpoint_totals": ("endpoint", "endpoint_type"),
}


def build_shared_aggregates(
    silver: DataFrame,
    subjects: Sequence[str] = ("site", "endpoints"),
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate several ``subjects`` in one scan, adding the ``by`` columns to each grouping set."""
    grouping_sets = [
        list(dict.fromkeys([*by, *AGGREGATION_KEYS[subject]])) for subject in subjects
    ]
    keys = dict.fromkeys(key for grouping_set in grouping_sets for key in grouping_set)
    subject_conditions = [
        reduce(and_, [grouping(key) == int(key not in grouping_set) for key in keys])
        for grouping_set in grouping_sets
    ]
    subject = coalesce(*map(when, subject_conditions, subjects))
    measures = [
        *LATENCY_MEASURES,
        "sum_bytes",
        "n_successes",
        "n_errors",
        "n_bots",
        "n_slow",
    ]
    if "endpoint_totals" in subjects:
        measures.append("n_server_errors")
    return silver.groupingSets(grouping_sets, *keys).agg(
        subject.alias("subject"), *aggregate_expressions(silver, *measures)
    )


def filter_by_subject(aggregates: DataFrame, subject: str) -> DataFrame:
    """Select one subject from :func:`build_shared_aggregates`, for its reports to use in place of silver rows."""
    return aggregates.filter(col("subject") == subject)


def endpoint_totals(silver: DataFrame) -> DataFrame:
    """Return the per-endpoint aggregates shared by the endpoint report and anomaly detection."""
    if "n_requests" in silver.columns:
        # The "endpoints" aggregate is grouped by status code, so derive the server error count from it.
        server_error_count = when(
            classify.is_server_error(), col("n_requests")
        ).otherwise(0)
        silver = silver.withColumn("n_server_errors", server_error_count)
    return aggregate_requests(
        silver,
        AGGREGATION_KEYS["endpoint_totals"],
        *LATENCY_MEASURES,
        "n_slow",
        "n_successes",
        "n_server_errors",
    )


def status_distribution(silver: DataFrame) -> DataFrame:
    """Count requests per status category, most frequent first."""
    counts = aggregate_requests(silver, ["status_category"]).withColumnRenamed(
        "n_requests", "count"
    )
    return counts.orderBy(desc("count"), "status_category")


def traffic_by_hour_type(silver: DataFrame) -> DataFrame:
    """Return request count, mean latency, success rate and bytes sent per hour of day and endpoint type."""
    keys = ["hour_of_day", "endpoint_type"]
    return (
        aggregate_requests(silver, keys, *LATENCY_MEASURES, "n_successes", "sum_bytes")
        .select(
            *keys,
            total_requests(),
            avg_response_time(),
            rate("n_successes").alias("success_rate"),
            col("sum_bytes").alias("total_bytes_sent"),
        )
        .orderBy(*keys)
    )


def endpoint_performance(silver: DataFrame) -> DataFrame:
    """Return request count, mean latency, slow request percentage and success rate per endpoint, busiest first."""
    keys = ["endpoint", "endpoint_type"]
    return (
        aggregate_requests(silver, keys, *LATENCY_MEASURES, "n_slow", "n_successes")
        .select(
            *keys,
            total_requests(),
            avg_response_time(),
            rate("n_slow").alias("slow_request_pct"),
            rate("n_successes").alias("success_rate"),
        )
        .orderBy(desc("total_requests"), "endpoint")
    )


def geo_analysis(silver: DataFrame) -> DataFrame:
    """Return request count, mean latency, bandwidth and bot percentage per country, busiest first."""
    return (
        aggregate_requests(
            silver, ["country"], *LATENCY_MEASURES, "sum_bytes", "n_bots"
        )
        .select(
            "country",
            total_requests(),
            avg_response_time(),
            col("sum_bytes").alias("total_bandwidth_bytes"),
            rate("n_bots").alias("bot_percentage"),
            (col("sum_bytes") / BYTES_PER_MB).alias("bandwidth_mb"),
        )
        .orderBy(desc("total_requests"), "country")
    )


def kpis(silver: DataFrame) -> DataFrame:
    """Return site-wide KPIs as a single row. For empty input, the count is 0 and other metrics are null."""
    return aggregate_requests(
        silver, [], *LATENCY_MEASURES, "n_successes", "n_bots", "sum_bytes"
    ).select(
        coalesce("n_requests", lit(0)).alias("total_requests"),
        avg_response_time(),
        rate("n_successes").alias("overall_success_rate"),
        rate("n_bots").alias("bot_traffic_pct"),
        col("sum_bytes").alias("total_bandwidth_bytes"),
        (col("sum_bytes") / BYTES_PER_GB).alias("total_bandwidth_gb"),
    )


def busiest_ips(silver: DataFrame, top: int = 10, more_than: int = 100) -> DataFrame:
    """Return the ``top`` busiest IPs with over ``more_than`` requests, breaking ties by ascending IP address."""
    return (
        aggregate_requests(silver, ["ip_address"], *LATENCY_MEASURES, "n_errors")
        .filter(col("n_requests") > more_than)
        .select(
            "ip_address",
            request_count(),
            col("n_errors").alias("error_count"),
            avg_response_time(),
        )
        .orderBy(desc("request_count"), "ip_address")
        .limit(top)
    )


def daily_trends(silver: DataFrame) -> DataFrame:
    """Return request count, mean latency and success rate for each date with requests, ordered by date."""
    return (
        aggregate_requests(silver, ["date"], *LATENCY_MEASURES, "n_successes")
        .select(
            "date",
            total_requests(),
            avg_response_time(),
            rate("n_successes").alias("success_rate"),
        )
        .orderBy("date")
    )


def traffic_cube(silver: DataFrame) -> DataFrame:
    """Return totals for every subset of date, country, endpoint type and status category.

    ``rolled_up`` is a bitmask of the omitted dimensions (8, 4, 2 and 1 respectively). Requests are
    pre-aggregated at the finest grain so the cube's 16-fold expansion does not apply to raw rows.
    """
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("n_requests", *LATENCY_MEASURES, "sum_bytes")
    ]
    return (
        aggregate_requests(silver, CUBE_DIMENSIONS, *LATENCY_MEASURES, "sum_bytes")
        .cube(*CUBE_DIMENSIONS)
        .agg(grouping_id().cast("int").alias("rolled_up"), *sum_exprs)
        .select(
            "rolled_up",
            *CUBE_DIMENSIONS,
            total_requests(),
            avg_response_time(),
            col("sum_bytes").alias("total_bytes_sent"),
        )
    )


def agent_families(silver: DataFrame) -> DataFrame:
    """Return request count, distinct IPs and bytes sent per user agent family (browser, tool or crawler)."""
    return silver.groupBy(
        agent_family(col("user_agent")).alias("agent_family"), "is_bot"
    ).agg(
        count("*").alias("total_requests"),
        count_distinct("ip_address").alias("distinct_ips"),
        F.sum("bytes_sent").alias("total_bytes_sent"),
    )
