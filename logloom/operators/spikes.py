"""Detect traffic spikes against an hour-of-day baseline and identify their top contributors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from logloom.functions.measures import (
    exceeds_stddev_threshold,
    percent,
    spread,
    mean_from_moments,
    to_wide_decimal,
)
from logloom.functions.text import agent_family, route_template
from logloom.operators.tallies import request_count, aggregate_requests

_HOURLY_KEYS = ["date", "hour_of_day"]


def _moments() -> dict[str, Column]:
    """Return expressions for the count, sum and sum of squares of hourly request counts."""
    count = col("n_requests")
    return {
        "count": F.count("*"),
        "total": F.sum(count),
        "squares": F.sum(to_wide_decimal(count) * count),
    }


def hourly_traffic_baseline(silver: DataFrame) -> DataFrame:
    """Compute baseline statistics (``usual``) per ``hour_of_day``, excluding empty hours. Returns at most 24 rows."""
    return (
        aggregate_requests(silver, _HOURLY_KEYS)
        .groupBy("hour_of_day")
        .agg(spread(**_moments()).alias("usual"))
    )


def _spike_hours(silver: DataFrame, num_stddevs: float) -> DataFrame:
    hour_window = Window.partitionBy("hour_of_day")
    return (
        aggregate_requests(silver, _HOURLY_KEYS)
        .withColumns(
            {name: moment.over(hour_window) for name, moment in _moments().items()}
        )
        .withColumn("usual", spread(col("count"), col("total"), col("squares")))
        .filter(exceeds_stddev_threshold(col("n_requests"), col("usual"), num_stddevs))
        .select(*_HOURLY_KEYS, request_count(), "usual")
    )


def traffic_spikes(silver: DataFrame, num_stddevs: float = 2) -> DataFrame:
    """Return hours whose request count is more than ``num_stddevs`` standard deviations above the hour-of-day mean."""
    return (
        _spike_hours(silver, num_stddevs)
        .withColumn("usual_count", mean_from_moments(col("usual")))
        .drop("usual")
    )


def spike_causes(silver: DataFrame, num_stddevs: float = 2) -> DataFrame:
    """For each spike, find the IP, agent family, country and route that most exceed their own baseline count.

    ``surplus_pct`` is that value's share of the spike's excess requests. One dominant IP indicates a runaway
    client, while one route requested by many IPs indicates a surge in demand. Ties go to the smaller value.
    """
    dimensions = {
        "ip_address": col("ip_address"),
        "agent_family": agent_family(col("user_agent")),
        "country": col("country"),
        "route": route_template(col("endpoint")),
    }
    unpivoted = silver.withColumns(dimensions).unpivot(
        _HOURLY_KEYS, list(dimensions), "dimension", "value"
    )
    value_window = Window.partitionBy("hour_of_day", "dimension", "value")
    # Scale the surplus by the number of days to keep it an integer.
    num_days = col("usual.n")
    scaled_surplus = col("n_requests") * num_days - col("on_all_days")
    contributor = struct(
        col("value").alias("top_value"),
        request_count(),
        (col("on_all_days") / num_days).alias("usual_count"),
        percent(
            scaled_surplus, col("request_count") * num_days - col("usual.total")
        ).alias("surplus_pct"),
    )
    return (
        aggregate_requests(unpivoted, [*_HOURLY_KEYS, "dimension", "value"])
        .withColumn("on_all_days", F.sum("n_requests").over(value_window))
        .join(_spike_hours(silver, num_stddevs), _HOURLY_KEYS)
        .groupBy(*_HOURLY_KEYS, "dimension")
        .agg(min_by(contributor, struct(-scaled_surplus, "value")).alias("cause"))
        .select(*_HOURLY_KEYS, "dimension", "cause.*")
    )
