"""Detect abusive IP addresses and coordinated scanner rings in silver rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    percentile,
    row_number,
    size,
    struct,
    when,
)

from logloom.functions import classify
from logloom.functions.measures import percent, rate_at_least
from logloom.functions.times import MICROS, MINUTE, epoch_micros, from_epoch_micros
from logloom.operators.graphs import connected_components
from logloom.operators.sliced import (
    FRAME_BEFORE_CURRENT_ROW,
    SLICE_SECONDS,
    with_range_slices,
    with_time_slices,
    with_group_totals,
    with_previous,
    with_running_totals,
    slice_window,
)
from logloom.operators.tallies import rate, request_count, aggregate_requests
from logloom.operators.visits import VISITOR
from logloom.workspace import checkpoint, scratch_tables


def suspicious_ips(
    silver: DataFrame, request_limit: int = 50, error_pct: float = 20
) -> DataFrame:
    """Return IPs with more than ``request_limit`` requests and an error rate of at least ``error_pct``."""
    return (
        aggregate_requests(silver, ["ip_address"], "n_errors")
        .filter(col("n_requests") > request_limit)
        .filter(rate_at_least(col("n_errors"), col("n_requests"), error_pct))
        .select(
            "ip_address",
            request_count(),
            col("n_errors").alias("error_count"),
            rate("n_errors").alias("error_rate"),
        )
    )


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each IP's latest non-null verdict as ``label``, with its ``reviewed_at``."""
    latest = F.max(struct("reviewed_at", "review_id", "is_abusive"))
    return (
        reviews.filter(col("is_abusive").isNotNull())
        .groupBy("ip_address")
        .agg(
            latest["is_abusive"].alias("label"),
            latest["reviewed_at"].alias("reviewed_at"),
        )
    )


def suspicion_thresholds(
    silver: DataFrame,
    reviews: DataFrame,
    request_limits: Sequence[int] = (0, 10, 20, 50, 100),
    error_pcts: Sequence[int] = (5, 10, 20, 35, 50),
) -> DataFrame:
    """Compute precision and recall of :func:`suspicious_ips` against analyst verdicts for each threshold pair.

    Only IPs with both requests and a verdict are included. All pairs are evaluated in a single pass.
    """
    is_flagged = (col("n_requests") > col("more_than")) & (
        col("n_errors") * 100 >= col("n_requests") * col("error_pct")
    )
    true_positives = count_if(is_flagged & col("label"))
    actual_positives = count_if("label")
    return (
        aggregate_requests(silver, ["ip_address"], "n_errors")
        .join(latest_verdicts(reviews), "ip_address")
        .withColumn("more_than", explode(lit(list(request_limits))))
        .withColumn("error_pct", explode(lit(list(error_pcts))))
        .groupBy("more_than", "error_pct")
        .agg(
            count_if(is_flagged).alias("flagged_ips"),
            true_positives.alias("caught_ips"),
            actual_positives.alias("abusive_ips"),
            percent(true_positives, count_if(is_flagged)).alias("precision_pct"),
            percent(true_positives, actual_positives).alias("recall_pct"),
        )
    )


def top_ips_per_country(silver: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each country's most active IPs, breaking ties by ascending address.

    Spark also applies the rank limit before the shuffle, so a large country sends only ``top_n``
    rows per task to the final ranking.
    """
    rank_window = Window.partitionBy("country").orderBy(
        desc("n_requests"), "ip_address"
    )
    return (
        aggregate_requests(silver, ["country", "ip_address"])
        .withColumn("ip_rank", row_number().over(rank_window))
        .filter(col("ip_rank") <= top_n)
        .select("country", "ip_rank", "ip_address", request_count())
    )


def bandwidth_concentration(silver: DataFrame) -> DataFrame:
    """Rank all IPs by bytes served, with their cumulative share of the bandwidth."""
    order_by = [-col("total_bytes"), "ip_address"]
    nonempty_responses = silver.filter(col("bytes_sent") > 0)
    with scratch_tables(silver.sparkSession) as materialize:
        ip_totals = materialize(
            nonempty_responses.groupBy("ip_address").agg(
                F.sum("bytes_sent").alias("total_bytes")
            )
        )
        ip_totals = checkpoint(with_range_slices(ip_totals, order_by))
    ranked = with_running_totals(
        ip_totals, [], order_by, ip_rank=lit(1), served=col("total_bytes")
    )
    cumulative_pct = percent(col("served"), col("served_final"))
    return ranked.select(
        "ip_address", "total_bytes", "ip_rank", cumulative_pct.alias("cumulative_pct")
    )


def request_bursts(
    silver: DataFrame,
    limit: int = 20,
    span_seconds: int = MINUTE,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Return IPs that exceed ``limit`` requests in any sliding window of ``span_seconds``.

    The load at each request is the current running count minus the running count ``span_seconds`` earlier.
    Unlike a sliding frame, this has a constant cost per request regardless of burst density.
    """
    event_time = col("at")
    count = col("n_requests")
    time_window = slice_window(["ip_address"]).orderBy(event_time)
    running_count, lagged_count = (
        F.sum(count).over(
            time_window.rangeBetween(Window.unboundedPreceding, -lag * MICROS)
        )
        for lag in (0, span_seconds)
    )
    timestamp_counts = aggregate_requests(
        silver, ["ip_address", epoch_micros(col("timestamp")).alias("at")]
    )
    return (
        with_time_slices(timestamp_counts, span_seconds, slice_seconds)
        .withColumn("load", running_count - coalesce(lagged_count, lit(0)))
        .filter(~col("in_margin") & (col("load") > limit))
        .groupBy("ip_address")
        .agg(
            F.max("load").alias("peak_requests"),
            from_epoch_micros(max_by(event_time, struct("load", -event_time))).alias(
                "peak_at"
            ),
            F.sum(count).alias("requests_over_limit"),
        )
    )


def _client_error_streak_fragments(silver: DataFrame) -> DataFrame:
    """Aggregate streak fragments per IP and slice: consecutive client errors and the request that ends them."""
    is_client_error = classify.is_client_error()
    timestamp = col("timestamp")
    status = col("status_code")
    order_by = [timestamp, "log_id", status.isNull(), status]
    ip_window = slice_window(["ip_address"]).orderBy(*order_by)
    return (
        with_range_slices(
            silver.select("ip_address", timestamp, "log_id", status),
            ["ip_address", *order_by],
        )
        .withColumns(
            {
                "piece": count_if(~is_client_error).over(
                    ip_window.rowsBetween(*FRAME_BEFORE_CURRENT_ROW)
                ),
                "may_end_streak": F.lag(is_client_error, default=True).over(ip_window),
            }
        )
        .filter(is_client_error | col("may_end_streak"))
        .groupBy("ip_address", "slice", "piece")
        .agg(
            F.min(when(is_client_error, timestamp)).alias("started_at"),
            F.max(when(is_client_error, timestamp)).alias("ended_at"),
            count_if(is_client_error).alias("request_count"),
            F.max(when(~is_client_error, status)).alias("next_status"),
            F.max(~is_client_error).alias("ended"),
        )
    )


def client_error_streaks(silver: DataFrame, at_least: int = 10) -> DataFrame:
    """Find streaks of consecutive client errors per IP, with the status that ended each streak.

    Only a slice's first fragment and its unterminated last fragment can be part of a longer streak,
    so only those are merged across slices.
    """
    is_boundary = (col("piece") == 0) | ~col("ended")
    meets_min_length = col("request_count") >= at_least
    fragments = checkpoint(
        _client_error_streak_fragments(silver).filter(is_boundary | meets_min_length)
    )
    preceding_window = (
        Window.partitionBy("ip_address")
        .orderBy("slice", "piece")
        .rowsBetween(*FRAME_BEFORE_CURRENT_ROW)
    )
    merged = (
        fragments.filter(is_boundary)
        .withColumn("streak", count_if("ended").over(preceding_window))
        .groupBy("ip_address", "streak")
        .agg(
            F.min("slice").alias("slice"),
            min_by("piece", "slice").alias("piece"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("request_count").alias("request_count"),
            F.max("next_status").alias("next_status"),
        )
    )
    streaks = (
        fragments.filter(~is_boundary)
        .drop("ended")
        .unionByName(merged.drop("streak"))
        .filter(meets_min_length)
    )
    return with_running_totals(
        checkpoint(streaks), ["ip_address"], ["piece"], streak_no=lit(1)
    ).select(
        "ip_address",
        col("streak_no").cast("int"),
        "started_at",
        "ended_at",
        "request_count",
        "next_status",
    )


def polling_clients(
    silver: DataFrame,
    min_gaps: int = 20,
    tolerance_pct: int = 10,
    regular_pct: float = 50,
    one_second_pct: float = 90,
) -> DataFrame:
    """Find visitors that poll at a regular interval, which indicates automation regardless of user agent.

    Every gap between a visitor's distinct, unrounded timestamps counts, whatever its length. A visitor is
    reported if at least ``regular_pct`` of the gaps are within ``tolerance_pct`` of their median,
    ``interval_seconds``. Browsers fetch a page's assets in quick succession, so the requests for each
    asset form a separate series. If several series are regular, the longest is reported.

    When timestamps are logged in whole seconds, about half of any fast client's gaps appear to be exactly
    one second. That interval therefore requires ``one_second_pct`` of the gaps to be regular.
    """
    event_time = col("at")
    gap = col("pause")
    count = col("count")
    interval = col("interval")
    series_keys = [*VISITOR, "asset"]
    asset = when(classify.is_asset(), col("endpoint")).alias("asset")
    requests = silver.select(
        *VISITOR, asset, epoch_micros(col("timestamp")).alias("at")
    )
    # Gaps sum to at most the period the logs cover, so a series has at most sqrt(2 * period) distinct gap lengths.
    histogram = (
        with_previous(requests, series_keys, ["at"], event_time)
        .filter(col("previous") < event_time)
        .groupBy(*series_keys, (event_time - col("previous")).alias("pause"))
        .count()
    )
    is_regular = F.abs(gap - interval) * 100 <= interval * tolerance_pct
    regular_count = col("regular")
    gap_count = col("pause_count")
    return (
        histogram.withColumn(
            "interval",
            percentile(gap, 0.5, count).over(Window.partitionBy(*series_keys)),
        )
        .groupBy(*series_keys, interval)
        .agg(
            F.sum(count).alias("pause_count"),
            F.sum(when(is_regular, count).otherwise(0)).alias("regular"),
        )
        .filter(
            (gap_count >= min_gaps)
            & rate_at_least(regular_count, gap_count, regular_pct)
        )
        .filter(
            (interval != MICROS)
            | rate_at_least(regular_count, gap_count, one_second_pct)
        )
        .groupBy(*VISITOR)
        .agg(F.max(struct(gap_count, regular_count, interval)).alias("longest"))
        .select(*VISITOR, "longest.*")
        .withColumns(
            {
                "interval_seconds": interval / MICROS,
                "regular_pct": percent(regular_count, gap_count),
            }
        )
        .select(*VISITOR, "interval_seconds", gap_count, "regular_pct")
    )


def scanner_rings(silver: DataFrame, max_probers: int = 10) -> DataFrame:
    """Group IPs into rings: connected components linked by probes of the same rare, never-served paths.

    A path is rare if it returned 404 to between 2 and ``max_probers`` IPs. One additional IP marks the
    path as common, and a null IP, which sorts first, marks it as served. Each path can therefore be
    classified from its first ``max_probers + 1`` rows, however many IPs requested it.
    """
    status = col("status_code")
    responses = (
        silver.filter(
            (status < classify.FIRST_CLIENT_ERROR) | (status == classify.NOT_FOUND)
        )
        .select(
            "endpoint",
            when(status == classify.NOT_FOUND, col("ip_address")).alias("prober"),
        )
        .distinct()
    )
    edges = (
        responses.withColumn(
            "position",
            row_number().over(Window.partitionBy("endpoint").orderBy("prober")),
        )
        .filter(col("position") <= max_probers + 1)
        .groupBy("endpoint")
        .agg(
            collect_list("prober").alias("probers"),
            F.max(isnull("prober")).alias("served"),
        )
        .filter(~col("served") & size("probers").between(2, max_probers))
        .select(
            array_min("probers").alias("source"), explode("probers").alias("target")
        )
    )
    members = connected_components(edges).withColumnRenamed("node", "ip_address")
    rings = with_group_totals(
        members,
        ["component"],
        "ip_address",
        ring_id=F.min("ip_address"),
        ring_size=F.count("*"),
    )
    return rings.select("ip_address", "ring_id", "ring_size")
