"""Response-time statistics over silver rows.

Exact order statistics are computed from histograms. Response times are integer milliseconds, so
partial aggregation reduces any group to one row per distinct duration before the shuffle: at most
60,000 rows with a one-minute timeout. Window functions then sort and sum those rows, spilling to
disk rather than running out of memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    floor,
    lit,
    max_by,
    stack,
    struct,
    try_divide,
    unix_date,
    when,
)

from logloom.functions import classify
from logloom.functions.evaluation import evaluate_once
from logloom.functions.measures import (
    exceeds_stddev_threshold,
    mean_above,
    spread,
    mean_from_moments,
    stddev_from_moments,
    to_wide_decimal,
)
from logloom.functions.times import (
    HOUR,
    MICROS,
    epoch_micros,
    floor_to,
    from_epoch_micros,
)
from logloom.operators.sliced import (
    FRAME_BEFORE_CURRENT_ROW,
    SLICE_SECONDS,
    FRAME_THROUGH_CURRENT_ROW,
)
from logloom.operators.tallies import (
    LATENCY_MEASURES,
    avg_response_time,
    request_count,
    aggregate_requests,
)


def _cumulative_latency_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("response_time_ms")
        .rowsBetween(*FRAME_THROUGH_CURRENT_ROW)
    )


def with_positions(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add cumulative and total counts per ``keys`` to a ``response_time_ms`` histogram for :func:`exact_percentile`."""
    timed_count = when(col("response_time_ms").isNotNull(), col("n_requests"))
    cumulative_window = _cumulative_latency_window(keys)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "timed_so_far": F.sum(timed_count).over(cumulative_window),
            "timed_in_all": F.sum(timed_count).over(group_window),
        }
    )


def exact_percentile(quantile: float) -> Column:
    """Aggregate :func:`with_positions` rows to the value interpolated at ``quantile * (n - 1)``."""
    position = (col("timed_in_all") - 1) * quantile

    def value_at(index: Column) -> Column:
        return F.min(when(col("timed_so_far") > index, col("response_time_ms"))).cast(
            "double"
        )

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def latency_percentiles(silver: DataFrame) -> DataFrame:
    """Return fast, normal and slow request counts and the exact p50, p95 and p99 per date and endpoint type."""
    keys = ["date", "endpoint_type"]
    class_counts = [
        F.sum(
            when(classify.performance_class() == label, col("n_requests")).otherwise(0)
        ).alias(f"{label.lower()}_count")
        for label in classify.PERFORMANCE_CLASSES
    ]
    percentiles = [exact_percentile(pct / 100).alias(f"p{pct}") for pct in (50, 95, 99)]
    histogram = aggregate_requests(silver, [*keys, "response_time_ms"])
    return (
        with_positions(histogram, keys).groupBy(*keys).agg(*class_counts, *percentiles)
    )


def filter_timed_requests(silver: DataFrame) -> DataFrame:
    """Return the requests with a non-null response time."""
    return silver.filter(col("response_time_ms").isNotNull())


def _moments() -> dict[str, Column]:
    """Return aggregate expressions for the count, sum and sum of squares of the durations in a histogram."""
    weighted_duration = to_wide_decimal(col("n_requests")) * col("response_time_ms")
    return {
        "count": F.sum("n_requests"),
        "total": F.sum(weighted_duration),
        "squares": F.sum(weighted_duration * col("response_time_ms")),
    }


def response_outliers(silver: DataFrame, deviations: float = 3) -> DataFrame:
    """Return requests whose latency is more than ``deviations`` standard deviations above the site-wide mean.

    The statistics come from a scalar subquery, so the requests are filtered without being shuffled.
    """
    site_stats = (
        aggregate_requests(filter_timed_requests(silver), ["response_time_ms"])
        .agg(spread(**_moments()))
        .scalar()
    )
    duration = col("response_time_ms")
    z_score = try_divide(
        duration - mean_from_moments(col("site")), stddev_from_moments(col("site"))
    )
    return (
        silver.withColumn("site", evaluate_once(site_stats))
        .filter(exceeds_stddev_threshold(duration, col("site"), deviations))
        .select(
            "log_id",
            "ip_address",
            "timestamp",
            "endpoint",
            "response_time_ms",
            z_score.alias("z_score"),
        )
    )


def sigma_clipped_baseline(silver: DataFrame, deviations: float = 3) -> DataFrame:
    """Compute each endpoint type's baseline latency by sigma clipping slow outliers until none remain.

    No iteration is needed. Removing values more than one standard deviation above the mean lowers both
    the mean and the standard deviation, so the threshold only decreases and never skips a stable cutoff.
    Clipping therefore converges to the largest duration that is not an outlier among the durations up
    to and including it, which one cumulative pass over the histogram finds.
    """
    if deviations < 1:
        raise ValueError("deviations must be at least 1")
    keys = ["endpoint_type"]
    cumulative_window = _cumulative_latency_window(keys)
    cutoffs = (
        aggregate_requests(filter_timed_requests(silver), [*keys, "response_time_ms"])
        .withColumns(
            {
                name: moment.over(cumulative_window)
                for name, moment in _moments().items()
            }
        )
        .withColumn("kept", spread(col("count"), col("total"), col("squares")))
    )
    is_stable = ~exceeds_stddev_threshold(
        col("response_time_ms"), col("kept"), deviations
    )
    return (
        cutoffs.groupBy(*keys)
        .agg(
            F.max(when(is_stable, struct("response_time_ms", "count", "kept"))).alias(
                "last"
            ),
            F.max("count").alias("all_count"),
        )
        .select(
            *keys,
            col("last.count").alias("kept_count"),
            (col("all_count") - col("last.count")).alias("removed_count"),
            mean_from_moments(col("last.kept")).alias("baseline_mean"),
            stddev_from_moments(col("last.kept")).alias("baseline_stddev"),
            col("last.response_time_ms").alias("max_kept"),
        )
    )


def latency_regressions(
    silver: DataFrame, factor: float = 3, baseline_days: int = 7, min_requests: int = 5
) -> DataFrame:
    """Return the days on which an endpoint's mean latency exceeded ``factor`` times its trailing baseline."""
    baseline_window = (
        Window.partitionBy("endpoint")
        .orderBy("day_number")
        .rangeBetween(-baseline_days, -1)
    )
    count = col("n_requests")
    baseline_ms = col("baseline_ms")
    baseline_count = col("baseline_count")
    return (
        aggregate_requests(
            filter_timed_requests(silver), ["endpoint", "date"], *LATENCY_MEASURES
        )
        .withColumn("day_number", unix_date("date"))
        .withColumns(
            {
                "baseline_count": F.sum(count).over(baseline_window),
                "baseline_ms": F.sum("sum_ms").over(baseline_window),
            }
        )
        .filter((count >= min_requests) & (baseline_count >= min_requests))
        .filter(mean_above(col("sum_ms"), count, factor, baseline_ms, baseline_count))
        .select(
            "endpoint",
            "date",
            request_count(),
            avg_response_time(),
            "baseline_count",
            (baseline_ms / baseline_count).alias("baseline_response_time"),
        )
    )


def peak_concurrency(
    silver: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Return the peak number of in-flight requests per hour and the time it was first reached.

    Each request emits +1 at its start and -1 at its end, and the running sum of these deltas is the
    concurrency. Each time slice is seeded with the sum of all earlier slices, so the running sum
    can be partitioned by slice.
    """
    event_time = col("at")
    start = epoch_micros(col("timestamp"))
    end = start + col("response_time_ms").cast("long") * 1000
    deltas = (
        silver.filter(col("response_time_ms") > 0)
        .select(stack(lit(2), start, lit(1), end, lit(-1)).alias("at", "change"))
        .withColumn("slice", floor_to(event_time, slice_seconds * MICROS))
    )
    net_delta = F.sum("change")
    deltas_by_time = deltas.groupBy("slice", "at").agg(
        net_delta.alias("change"), count_if(col("change") > 0).alias("starts")
    )
    slice_offsets = (
        deltas.groupBy("slice")
        .agg(net_delta.alias("change"))
        .select(
            "slice",
            col("slice") - 1,
            net_delta.over(
                Window.orderBy("slice").rowsBetween(*FRAME_BEFORE_CURRENT_ROW)
            ),
            lit(0),
        )
    )
    concurrency_levels = (
        deltas_by_time.union(slice_offsets)
        .withColumn(
            "in_flight",
            net_delta.over(
                Window.partitionBy("slice")
                .orderBy(event_time)
                .rowsBetween(*FRAME_THROUGH_CURRENT_ROW)
            ),
        )
        .filter(col("starts") > 0)
        .groupBy(floor_to(event_time, HOUR * MICROS).alias("hour"), "in_flight")
        .agg(F.sum("starts").alias("starts"), F.min(event_time).alias("at"))
    )
    return concurrency_levels.groupBy(
        from_epoch_micros(col("hour")).alias("hour_start")
    ).agg(
        F.sum("starts").alias("started_requests"),
        F.max("in_flight").alias("peak_in_flight"),
        from_epoch_micros(max_by(event_time, "in_flight")).alias("peak_at"),
    )
