"""Daily and weekly traffic and audience trends, computed from silver rows.

Every window runs over daily or weekly aggregates, so its size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    unix_date,
    when,
)

from logloom.functions.measures import percent
from logloom.functions.times import week_start
from logloom.operators.tallies import aggregate_requests, total_requests

WEEK_DAYS = 7


def peak_days(silver: DataFrame) -> DataFrame:
    """Rank dates by request count and find each date's peak hour, choosing the earliest hour on ties."""
    count = col("n_requests")
    daily_totals = (
        aggregate_requests(silver, ["date", "hour_of_day"])
        .groupBy("date")
        .agg(
            F.sum(count).alias("total_requests"),
            max_by("hour_of_day", struct(count, -col("hour_of_day"))).alias(
                "peak_hour"
            ),
            F.max(count).alias("peak_hour_requests"),
        )
    )
    rank = F.rank().over(Window.orderBy(desc("total_requests")))
    return daily_totals.select(
        "date",
        "total_requests",
        rank.alias("day_rank"),
        "peak_hour",
        "peak_hour_requests",
    )


def endpoint_type_trend(silver: DataFrame) -> DataFrame:
    """Compute daily requests, traffic share, seven-day moving average and week-over-week change per endpoint type."""
    count = col("n_requests")
    daily_window = Window.partitionBy("endpoint_type").orderBy("day_number")
    rolling_total = F.sum(count).over(daily_window.rangeBetween(1 - WEEK_DAYS, 0))
    week_ago_count = F.sum(count).over(
        daily_window.rangeBetween(-WEEK_DAYS, -WEEK_DAYS)
    )
    return (
        aggregate_requests(silver, ["date", "endpoint_type"])
        .withColumn("day_number", unix_date("date"))
        .select(
            "date",
            "endpoint_type",
            total_requests(),
            percent(count, F.sum(count).over(Window.partitionBy("date"))).alias(
                "share_pct"
            ),
            (rolling_total / WEEK_DAYS).alias("avg_7d"),
            percent(count - week_ago_count, week_ago_count).alias("week_change_pct"),
        )
    )


def weekly_retention(silver: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of IPs, grouped by the week they were first seen."""
    active_weeks = silver.select(
        "ip_address", week_start(col("date")).alias("week")
    ).distinct()
    weeks_since = (datediff("week", "cohort_week") / WEEK_DAYS).cast("int")
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("ip_address"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_ips"))
        # Every member is active in the cohort's first week, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size", F.max("active_ips").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention_pct", percent(col("active_ips"), col("cohort_size")))
    )


def active_ips(silver: DataFrame) -> DataFrame:
    """Compute exact daily, new and rolling seven-day counts of distinct IPs.

    Each active day starts an interval that lasts until the IP's next active day, capped at seven days.
    An IP's intervals never overlap, so they can be aggregated first and then exploded into days.
    """
    ip_window = Window.partitionBy("ip_address").orderBy("date")
    intervals = (
        silver.select("ip_address", "date")
        .distinct()
        .select(
            "date",
            lag("date").over(ip_window).isNull().alias("is_new"),
            least(datediff(lead("date").over(ip_window), "date"), lit(WEEK_DAYS)).alias(
                "days"
            ),
        )
        .groupBy("date", "days")
        .agg(F.count("*").alias("ips"), count_if("is_new").alias("new"))
    )
    is_active_day = col("offset") == 0
    return (
        intervals.withColumn("offset", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("date", "offset").alias("date"))
        .agg(
            F.sum(when(is_active_day, col("ips"))).alias("daily_ips"),
            F.sum(when(is_active_day, col("new"))).alias("new_ips"),
            F.sum("ips").alias("ips_7d"),
        )
        .filter(col("daily_ips").isNotNull())
    )
