"""Simulate a cache with a fixed time to live (TTL) by replaying requests.

Each cache miss depends on the previous one, so a naive replay would process an endpoint's requests
sequentially in one task. Instead, time is split into buckets of one TTL. A *miss chain* aggregates
the misses in a bucket, assuming the first one has timestamp ``at``. Adjacent buckets are merged
pairwise until one remains. For any bucket size, the first miss is either within the first TTL period
or the first request after it, so each step halves the number of chains for a busy endpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    isnull,
    last,
    lit,
    min_by,
    shiftright,
    struct,
    when,
)

from logloom.functions.times import MICROS, MINUTE, epoch_micros
from logloom.operators.sliced import FRAME_THROUGH_CURRENT_ROW
from logloom.workspace import checkpoint, scratch_tables

# Server-side costs of a request, which a cache hit saves.
_COST_METRICS = ("requests", "bytes", "ms")

# Number of consecutive merge steps that reuse the partitioning of a single shuffle.
_STEPS_PER_SHUFFLE = 5


def _costs_by_timestamp(silver: DataFrame) -> DataFrame:
    """Return total and first-request costs per endpoint and timestamp. Only the first request can be a miss."""
    cost_columns = {"bytes": "bytes_sent", "ms": "response_time_ms"}
    nulls_last_keys = [
        sort_key
        for name in cost_columns.values()
        for sort_key in (isnull(name), col(name))
    ]
    first_request = F.min(struct("log_id", *nulls_last_keys))
    return (
        silver.filter(col("status_code") == 200)
        .groupBy("endpoint", epoch_micros(col("timestamp")).alias("at"))
        .agg(
            count("*").alias("all_requests"),
            lit(1).cast("long").alias("requests"),
            *[
                F.sum(greatest(name, lit(0))).alias(f"all_{metric}")
                for metric, name in cost_columns.items()
            ],
            *[
                greatest(first_request[name], lit(0)).cast("long").alias(metric)
                for metric, name in cost_columns.items()
            ],
        )
    )


def _merge_adjacent_cells(miss_chains: DataFrame, step: int) -> DataFrame:
    """Merge buckets of ``2 ** step`` TTL periods pairwise. ``period`` is the index of a chain's starting period."""
    in_second_bucket = expr(f"shiftright(period, {step}) % 2 = 1")
    starts_in_first_period = expr(f"period % {2 << step}L = 0")
    # In descending order, each chain in the first bucket follows its continuation in the second bucket.
    sort_key = when(in_second_bucket, col("at")).otherwise(col("expires"))
    descending_window = Window.partitionBy("endpoint", "block", "pair").orderBy(
        desc("place"), desc("at")
    )
    pair_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    continuation = last(
        when(in_second_bucket, struct("expires", *_COST_METRICS)), True
    ).over(descending_window.rowsBetween(*FRAME_THROUGH_CURRENT_ROW))
    return (
        miss_chains.withColumns(
            {"pair": shiftright("period", step + 1), "place": sort_key}
        )
        .withColumns(
            {
                "rest": when(~in_second_bucket, continuation),
                "first_late": F.min(when(~starts_in_first_period, col("at"))).over(
                    pair_window
                ),
            }
        )
        .filter(starts_in_first_period | (col("at") == col("first_late")))
        .selectExpr(
            *("endpoint", "block", "period", "at"),
            "coalesce(rest.expires, expires) AS expires",
            *[
                f"{metric} + coalesce(rest.{metric}, 0) AS {metric}"
                for metric in _COST_METRICS
            ],
        )
    )


def cache_savings(silver: DataFrame, lifetime_seconds: int = 5 * MINUTE) -> DataFrame:
    """Return simulated cache hits and the bytes and time saved per endpoint, for requests with status 200.

    The cache starts empty and has unlimited capacity. A request is a hit if it arrives less than
    ``lifetime_seconds`` (the TTL) after the latest miss. Requests with the same timestamp are ordered
    by id, size and duration, nulls last.
    """
    ttl_micros = lifetime_seconds * MICROS

    def compute_savings(metric: str) -> Column:
        return col(f"all_{metric}") - col("missed")[metric]

    with scratch_tables(silver.sparkSession) as materialize:
        costs = materialize(_costs_by_timestamp(silver))
        min_time, max_time = (
            bound or 0 for bound in costs.agg(F.min("at"), F.max("at")).first()
        )
        miss_chains = costs.selectExpr(
            "endpoint",
            "at",
            f"(at - {min_time}L) div {ttl_micros}L AS period",
            f"at + {ttl_micros}L AS expires",
            *_COST_METRICS,
        )
        steps = range(((max_time - min_time) // ttl_micros).bit_length())
        for start_step in steps[::_STEPS_PER_SHUFFLE]:
            block = shiftright("period", start_step + _STEPS_PER_SHUFFLE)
            miss_chains = miss_chains.withColumn("block", block).repartition(
                "endpoint", "block"
            )
            for step in steps[start_step : start_step + _STEPS_PER_SHUFFLE]:
                miss_chains = _merge_adjacent_cells(miss_chains, step)
            miss_chains = materialize(miss_chains)

        miss_costs = miss_chains.groupBy("endpoint").agg(
            min_by(struct(*_COST_METRICS), "at").alias("missed")
        )
        total_costs = costs.groupBy("endpoint").agg(
            *[F.sum(f"all_{metric}").alias(f"all_{metric}") for metric in _COST_METRICS]
        )
        return checkpoint(
            total_costs.join(miss_costs, "endpoint").select(
                "endpoint",
                col("all_requests").alias("request_count"),
                compute_savings("requests").alias("hit_count"),
                compute_savings("bytes").alias("saved_bytes"),
                compute_savings("ms").alias("saved_ms"),
            )
        )
