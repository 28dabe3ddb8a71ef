"""Forecast hourly traffic from daily and weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    lag,
    lit,
    median,
    try_divide,
    weekday,
    when,
)

from logloom.functions.times import hour_start
from logloom.operators.tallies import aggregate_requests

_DAY_HOURS = 24


def _hourly_requests(silver: DataFrame, start_date: date, days: int) -> DataFrame:
    """Count requests per date and hour in the period, filling missing hours with zero."""
    in_period = col("date").between(start_date, start_date + timedelta(days=days - 1))
    hour_spine = silver.sparkSession.range(days * _DAY_HOURS, numPartitions=1).select(
        date_add(lit(start_date), (col("id") / _DAY_HOURS).cast("int")),
        (col("id") % _DAY_HOURS).cast("int"),
        lit(0),
    )
    keys = ["date", "hour_of_day"]
    return aggregate_requests(
        aggregate_requests(silver.filter(in_period), keys).union(hour_spine), keys
    )


def traffic_forecast(
    silver: DataFrame, train_from: date, forecast_from: date, days: int = 7
) -> DataFrame:
    """Forecast hourly requests for ``days`` days, alongside the actual and previous-week counts.

    Training uses dates from ``train_from`` up to but excluding ``forecast_from``. Each forecast is the
    median daily total for the day type (weekday or weekend) times that hour's median share of daily
    traffic. Using medians keeps one-off spikes and outages out of the forecast.
    """
    request_count = col("n_requests")
    is_training = col("date") < forecast_from
    day_total = F.sum(when(is_training, request_count)).over(Window.partitionBy("date"))
    hour_window = Window.partitionBy("hour_of_day")
    median_total = median("day_total").over(Window.partitionBy(weekday("date") >= 5))
    median_share = median(try_divide(request_count, col("day_total"))).over(hour_window)
    return (
        _hourly_requests(silver, train_from, (forecast_from - train_from).days + days)
        .withColumn("day_total", day_total)
        .withColumns(
            {
                "previous_week_requests": lag(request_count, 7, 0).over(
                    hour_window.orderBy("date")
                ),
                "forecast_requests": coalesce(median_total * median_share, lit(0.0)),
            }
        )
        .filter(~is_training)
        .select(
            hour_start(col("date"), col("hour_of_day")).alias("hour_start"),
            request_count.alias("actual_requests"),
            "previous_week_requests",
            "forecast_requests",
        )
        .orderBy("hour_start")
    )
