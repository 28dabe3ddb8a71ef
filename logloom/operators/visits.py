"""Sessionization, funnel analysis and retry analysis for visitors.

A visitor is identified by IP address and user agent. One visitor may account for a large share of
all traffic, so requests are only sorted within a slice to avoid skew (see ``sliced``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from logloom.functions import classify
from logloom.functions.measures import percent
from logloom.functions.text import route_template
from logloom.functions.times import (
    MICROS,
    MINUTE,
    epoch_micros,
    seconds,
    seconds_between,
    time_bucket_id,
)
from logloom.operators.sliced import (
    FRAME_BEFORE_CURRENT_ROW,
    SLICE_SECONDS,
    with_time_slices,
    slice_window,
)
from logloom.operators.tallies import aggregate_requests, total_requests
from logloom.workspace import checkpoint

VISITOR = ("ip_address", "user_agent")
REQUEST_ORDER = ("timestamp", "log_id", "endpoint")

# Inactivity timeout: a longer gap between requests ends the session.
MAX_PAUSE_SECONDS = 30 * MINUTE

PURCHASE_STEPS = ("/catalog", "/basket", "/basket/pay", "/basket/receipt")


def build_partial_sessions(
    requests: DataFrame, max_gap_seconds: int, *measures: Column
) -> DataFrame:
    """Aggregate each visitor's requests into time buckets too short to contain a session-ending gap."""
    time_bucket = time_bucket_id(col("timestamp"), max_gap_seconds).alias("period")
    return (
        requests.groupBy(*VISITOR, time_bucket)
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            count("*").alias("request_count"),
            *measures,
        )
        .drop("period")
    )


def merge_partial_sessions(
    partials: DataFrame, max_gap_seconds: int, *measures: Column
) -> DataFrame:
    """Merge each visitor's partial or complete sessions that overlap or are at most ``max_gap_seconds`` apart."""
    visitor_window = Window.partitionBy(*VISITOR).orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        visitor_window.rowsBetween(*FRAME_BEFORE_CURRENT_ROW)
    )
    return (
        partials.withColumn(
            "after_pause",
            col("session_start") - max_previous_end > seconds(max_gap_seconds),
        )
        .withColumn("session", count_if("after_pause").over(visitor_window))
        .groupBy(*VISITOR, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("request_count").alias("request_count"),
            *measures,
        )
        .drop("session")
    )


def visitor_sessions(
    silver: DataFrame, max_gap_seconds: int = MAX_PAUSE_SECONDS
) -> DataFrame:
    """Return one row per session, with its time range, entry and exit endpoints, and request and error counts."""
    sort_key = struct(*REQUEST_ORDER)
    partials = build_partial_sessions(
        silver,
        max_gap_seconds,
        F.min(sort_key)["endpoint"].alias("entry_endpoint"),
        F.max(sort_key)["endpoint"].alias("exit_endpoint"),
        count_if(classify.is_error()).alias("error_count"),
    )
    sessions = merge_partial_sessions(
        partials,
        max_gap_seconds,
        min_by("entry_endpoint", "session_start").alias("entry_endpoint"),
        max_by("exit_endpoint", "session_end").alias("exit_endpoint"),
        F.sum("error_count").alias("error_count"),
    )
    return sessions.select(
        *VISITOR,
        "session_start",
        "session_end",
        "entry_endpoint",
        "exit_endpoint",
        "request_count",
        "error_count",
    )


def landing_pages(silver: DataFrame) -> DataFrame:
    """Compute session count, bounce rate, share with errors, and average pages and duration per landing route.

    Asset requests are excluded, and requests logged more than once are deduplicated.
    """
    session_count = count("*")
    duration = seconds_between(col("session_start"), col("session_end"))
    worst_status = F.max(
        coalesce("status_code", lit(classify.FIRST_SERVER_ERROR))
    ).alias("status_code")
    return (
        visitor_sessions(
            silver.filter(~classify.is_asset())
            .groupBy(*VISITOR, *REQUEST_ORDER)
            .agg(worst_status)
        )
        .groupBy(route_template(col("entry_endpoint")).alias("route"))
        .agg(
            session_count.alias("visits"),
            percent(count_if(col("request_count") == 1), session_count).alias(
                "bounce_pct"
            ),
            percent(count_if(col("error_count") > 0), session_count).alias(
                "with_errors_pct"
            ),
            avg("request_count").alias("avg_pages"),
            (F.sum(duration).cast("double") / session_count).alias("avg_seconds"),
        )
    )


def exit_rates(
    silver: DataFrame, max_gap_seconds: int = MAX_PAUSE_SECONDS
) -> DataFrame:
    """Compute the share of requests that were last in their session, by performance class and status category."""
    keys = ["performance_class", "status_category"]
    partials = build_partial_sessions(
        silver, max_gap_seconds, F.max(struct(*REQUEST_ORDER, *keys)).alias("last")
    )
    exit_requests = merge_partial_sessions(
        partials, max_gap_seconds, F.max("last").alias("last")
    ).select("last.*")
    exits = coalesce("count", lit(0))
    return (
        aggregate_requests(silver, keys)
        .join(exit_requests.groupBy(*keys).count(), keys, "left")
        .select(
            *keys,
            total_requests(),
            exits.alias("exits"),
            percent(exits, col("n_requests")).alias("exit_pct"),
        )
    )


def funnel(
    silver: DataFrame,
    steps: Sequence[str] = PURCHASE_STEPS,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Count the visitors per date who successfully requested the first 1, 2, ... funnel steps in order.

    Each time slice is reduced to a transition table that maps the number of steps completed before the
    slice to the number completed after it. Applying the tables in order gives a visitor's daily progress.
    """
    timestamp = col("timestamp")
    visitor_day_keys = [*VISITOR, "date"]
    requests = (
        silver.filter(classify.is_success() & col("endpoint").isin(*steps))
        .select(*visitor_day_keys, timestamp, "endpoint")
        .distinct()
        .withColumn("slice", time_bucket_id(timestamp, slice_seconds))
    )

    def step_col_name(start: int, step: int) -> str:
        return f"step_{step}_after_{start}"

    def earliest_step_time(start: int, step: int) -> Column:
        is_in_order = (
            timestamp > col(step_col_name(start, step - 1))
            if step > start
            else lit(True)
        )
        candidate_time = when((col("endpoint") == steps[step]) & is_in_order, timestamp)
        return F.min(candidate_time).over(
            Window.partitionBy(*visitor_day_keys, "slice")
        )

    num_steps = len(steps)
    for offset in range(num_steps):
        requests = requests.withColumns(
            {
                step_col_name(i, i + offset): earliest_step_time(i, i + offset)
                for i in range(num_steps - offset)
            }
        )
    transitions = array(
        *[
            sum(
                (
                    F.max(step_col_name(i, step)).isNotNull().cast("int")
                    for step in range(i, num_steps)
                ),
                lit(i),
            )
            for i in range(num_steps + 1)
        ]
    )
    sorted_slices = sort_array(collect_list(struct("slice", "leads_to")))
    stages = [
        struct(
            lit(step).alias("step"),
            lit(endpoint).alias("endpoint"),
            count_if(col("done") >= step).alias("visitors"),
        )
        for step, endpoint in enumerate(steps, start=1)
    ]
    return (
        requests.groupBy(*visitor_day_keys, "slice")
        .agg(transitions.alias("leads_to"))
        .groupBy(*visitor_day_keys)
        .agg(
            aggregate(sorted_slices, lit(0), lambda acc, x: x["leads_to"][acc]).alias(
                "done"
            )
        )
        .filter(col("done") > 0)
        .groupBy("date")
        .agg(array(*stages).alias("stages"))
        .select("date", inline("stages"))
    )


def error_retries(
    silver: DataFrame,
    within_seconds: int = 5 * MINUTE,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Report per endpoint how many server errors were retried by the same IP, and how many then succeeded.

    Only slices that contain a server error are sorted.
    """
    retry_keys = ["ip_address", "endpoint"]
    is_failure = classify.is_server_error() & ~col("in_margin")
    requests = with_time_slices(
        silver.withColumn("at", epoch_micros(col("timestamp"))),
        -within_seconds,
        slice_seconds,
    )
    # Hash collisions are harmless: they only let extra slices through the filter.
    slice_hash = xxhash64(*retry_keys, "slice")
    # Spark can split a skewed slice only if the other side of the join is materialized separately.
    error_slices = checkpoint(
        requests.filter(is_failure).select(slice_hash.alias("failing")).distinct()
    )
    requests = requests.join(error_slices, slice_hash == col("failing"), "left_semi")

    timestamp_stats = requests.groupBy(*retry_keys, "slice", "at").agg(
        count_if(is_failure).alias("errors"),
        F.max(classify.is_success()).alias("served"),
    )
    time_window = slice_window(retry_keys).orderBy("at")
    errors = col("errors")
    wait_micros = col("wait")
    retried_count = when(wait_micros <= within_seconds * MICROS, errors).otherwise(0)
    return (
        timestamp_stats.withColumns(
            {
                "wait": lead("at").over(time_window) - col("at"),
                "recovered": lead("served").over(time_window),
            }
        )
        .filter(errors > 0)
        .groupBy("endpoint")
        .agg(
            F.sum(errors).alias("error_count"),
            F.sum(retried_count).alias("retried_count"),
            F.sum(when(col("recovered"), retried_count).otherwise(0)).alias(
                "recovered_count"
            ),
            try_divide(
                F.sum(retried_count * (wait_micros / MICROS)), F.sum(retried_count)
            ).alias("avg_wait_seconds"),
        )
    )
