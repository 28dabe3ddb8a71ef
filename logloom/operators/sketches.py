"""Approximate aggregations of silver rows using mergeable sketches, and deterministic sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    trunc,
    xxhash64,
)

from logloom.functions.times import week_start

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8 percent.
_REGISTER_BITS = 14

# The count error of a frequent-items sketch is at most 3.5 * total rows / tracked items.
_TRACKED_ITEMS = 10_000

# Per-task sketches are merged in this many groups first, so that no task has to read them all.
_MERGE_GROUPS = 256


def daily_address_sketches(silver: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of IP addresses per date and country, with the exact request count."""
    # Hash the addresses first because the sketch ignores empty strings.
    return silver.groupBy("date", "country").agg(
        count("*").alias("total_requests"),
        hll_sketch_agg(xxhash64("ip_address"), _REGISTER_BITS).alias("addresses"),
    )


def unique_ips_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct IPs per country by day, week and month from the daily sketches."""
    day = col("date")
    periods = {"day": day, "week": week_start(day), "month": trunc(day, "month")}
    return (
        sketches.withColumns(periods)
        .unpivot(
            ["country", "total_requests", "addresses"],
            list(periods),
            "period",
            "period_start",
        )
        .groupBy("period", "period_start", "country")
        .agg(
            F.sum("total_requests").alias("total_requests"),
            hll_sketch_estimate(hll_union_agg("addresses")).alias("unique_ips"),
        )
    )


def approx_latency_percentiles(
    silver: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p95 and p99 latency per endpoint, with a relative rank error of at most ``rank_error``."""
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        "response_time_ms", [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    return (
        silver.filter(col("response_time_ms").isNotNull())
        .groupBy("endpoint")
        .agg(
            count("*").alias("request_count"),
            *[estimates[i].alias(f"p{p}") for i, p in enumerate(percentiles)],
        )
    )


def heavy_hitters(
    silver: DataFrame,
    dimensions: Sequence[str] = ("ip_address", "endpoint", "user_agent"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find the values that account for more than ``min_share`` of all requests, in a single pass.

    There are no false negatives. Values up to 20% below the threshold may also be returned.
    """
    tolerance = min_share / 10
    sketch_size = lit(max(_TRACKED_ITEMS, math.ceil(3.5 / tolerance)))
    max_results = lit(math.ceil(1 / (min_share - 2 * tolerance)))
    partial_sketches = silver.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("rows"),
        *[
            call_function("approx_top_k_accumulate", col(name), sketch_size).alias(name)
            for name in dimensions
        ],
    )
    merged = call_function("approx_top_k_combine", col("sketch"), sketch_size)
    return (
        partial_sketches.unpivot("rows", list(dimensions), "dimension", "sketch")
        .groupBy("dimension")
        .agg(
            F.sum("rows").alias("rows"),
            call_function("approx_top_k_estimate", merged, max_results).alias("top"),
        )
        .select("dimension", "rows", inline("top"))
        .filter(
            col("item").isNotNull()
            & (col("count") > col("rows") * (min_share - tolerance))
        )
        .select("dimension", "item", col("count").alias("estimated_count"))
    )


def sample_addresses(
    logs: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all rows for a ``fraction`` of the IPs, sampled deterministically by hashing the seed and address."""
    num_buckets = 1_000_000
    return logs.filter(
        pmod(xxhash64(lit(seed), "ip_address"), lit(num_buckets))
        < fraction * num_buckets
    )
