"""Compare each day with a historical baseline: distribution drift and latency change decomposition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from logloom.functions.measures import percent, to_wide_decimal
from logloom.functions.text import agent_family
from logloom.operators.latency import filter_timed_requests
from logloom.operators.routes import with_route
from logloom.operators.sliced import with_group_totals
from logloom.operators.tallies import aggregate_requests
from logloom.operators.trends import WEEK_DAYS


def _with_baseline_totals(
    daily_totals: DataFrame,
    keys: Sequence[str],
    day_offsets: Sequence[int],
    *measures: str,
) -> DataFrame:
    """Return each date's measures with ``earlier_<name>``, their sums over the dates ``day_offsets`` days earlier.

    A key missing from either the current date or the baseline gets zeros on that side.
    """
    is_current = col("offset") == 0
    return (
        daily_totals.withColumn("offset", explode(lit([0, *day_offsets])))
        .groupBy(date_add("date", "offset").alias("date"), *keys)
        .agg(
            *[
                F.sum(when(is_current, col(name)).otherwise(0)).alias(name)
                for name in measures
            ],
            *[
                F.sum(when(~is_current, col(name)).otherwise(0)).alias(
                    f"earlier_{name}"
                )
                for name in measures
            ],
        )
    )


def feed_drift(silver: DataFrame, baseline_days: int = WEEK_DAYS) -> DataFrame:
    """Measure daily drift in the status, country and user agent distributions against the preceding days.

    ``drift_pct`` is the total variation distance: the share of the day's requests that would have to
    change value to match the baseline. ``risen_value`` has the largest share increase, with ties going
    to the smaller value. This detects faulty loggers and new crawlers even when every row is valid.
    """
    dimensions = {
        "status_code": col("status_code").cast("string"),
        "country": col("country"),
        "agent_family": agent_family(col("user_agent")),
    }
    unpivoted = silver.withColumns(dimensions).unpivot(
        "date", list(dimensions), "dimension", "value"
    )
    keys = ["dimension", "value"]
    day_offsets = range(1, baseline_days + 1)
    counts = _with_baseline_totals(
        aggregate_requests(unpivoted, ["date", *keys]), keys, day_offsets, "n_requests"
    )

    current_count = col("n_requests")
    baseline_count = col("earlier_n_requests")
    current_total = col("all_now")
    baseline_total = col("all_earlier")
    # Compare shares over a common denominator so that rounding errors cannot break ties.
    scaled_share_delta = (
        to_wide_decimal(current_count) * baseline_total
        - to_wide_decimal(baseline_count) * current_total
    )
    return (
        with_group_totals(
            counts,
            ["date", "dimension"],
            "value",
            all_now=F.sum(current_count),
            all_earlier=F.sum(baseline_count),
        )
        .filter((current_total > 0) & (baseline_total > 0))
        .groupBy("date", "dimension", current_total, baseline_total)
        .agg(
            F.sum(F.abs(scaled_share_delta)).alias("moved"),
            F.min(
                struct(-scaled_share_delta, "value", current_count, baseline_count)
            ).alias("risen"),
        )
        .select(
            "date",
            "dimension",
            current_total.alias("total_requests"),
            percent(
                col("moved").cast("double") / 2,
                current_total.cast("double") * baseline_total,
            ).alias("drift_pct"),
            col("risen.value").alias("risen_value"),
            percent(col("risen.n_requests"), current_total).alias("share_pct"),
            percent(col("risen.earlier_n_requests"), baseline_total).alias(
                "earlier_share_pct"
            ),
        )
    )


def latency_change_causes(
    silver: DataFrame, routes: DataFrame, lag_days: int = WEEK_DAYS
) -> DataFrame:
    """Decompose the change in site-wide mean latency since ``lag_days`` days earlier by service.

    ``speed_effect_ms`` comes from a change in the service's own latency. ``mix_effect_ms`` comes from
    traffic shifting to or from a service whose latency differs from the site mean. The effects for a
    date sum to its total change. Requests without a response time are excluded.
    """
    daily_totals = aggregate_requests(
        with_route(filter_timed_requests(silver), routes), ["date", "service"], "sum_ms"
    )
    service_totals = _with_baseline_totals(
        daily_totals, ["service"], [lag_days], "n_requests", "sum_ms"
    )

    # Each window partition has only one row per service.
    date_window = Window.partitionBy("date")
    share, baseline_share = (
        try_divide(col(name), F.sum(name).over(date_window))
        for name in ("n_requests", "earlier_n_requests")
    )
    mean = try_divide("sum_ms", "n_requests")
    baseline_mean = try_divide("earlier_sum_ms", "earlier_n_requests")
    baseline_site_mean = try_divide(
        F.sum("earlier_sum_ms").over(date_window),
        F.sum("earlier_n_requests").over(date_window),
    )
    return service_totals.select(
        "date",
        "service",
        mean.alias("avg_response_time"),
        baseline_mean.alias("earlier_response_time"),
        (share * coalesce(mean - baseline_mean, lit(0))).alias("speed_effect_ms"),
        (
            (share - baseline_share)
            * (coalesce(baseline_mean, mean) - baseline_site_mean)
        ).alias("mix_effect_ms"),
    ).filter(col("mix_effect_ms").isNotNull())
