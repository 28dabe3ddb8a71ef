"""Navigation analysis on the graph of visitor transitions between endpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lag, lead, struct, when

from logloom.functions import classify
from logloom.functions.measures import percent
from logloom.functions.times import seconds
from logloom.operators.graphs import hop_distances
from logloom.operators.page_rank import page_rank
from logloom.operators.sliced import (
    with_range_slices,
    with_group_totals,
    with_previous,
    slice_window,
)
from logloom.operators.visits import MAX_PAUSE_SECONDS, REQUEST_ORDER, VISITOR
from logloom.workspace import checkpoint, scratch_tables


def _next_endpoint(window: WindowSpec, max_pause_seconds: int) -> Column:
    """Return the next request's endpoint if it differs and follows within ``max_pause_seconds``, else null."""
    next_endpoint, next_timestamp = (
        lead(name).over(window) for name in ("endpoint", "timestamp")
    )
    return when(
        (next_endpoint != col("endpoint"))
        & (next_timestamp - col("timestamp") <= seconds(max_pause_seconds)),
        next_endpoint,
    )


def moves(silver: DataFrame, max_pause_seconds: int = MAX_PAUSE_SECONDS) -> DataFrame:
    """Count direct transitions between endpoints, as edges with ``source``, ``target`` and ``weight``.

    One pass counts the transitions within each slice and retains each visitor's first and last request
    in it. Transitions across slices are then derived from this small set of boundary rows.
    """
    requests = with_range_slices(
        silver.select(*VISITOR, *REQUEST_ORDER), [*VISITOR, *REQUEST_ORDER]
    )
    within_slice_window = slice_window(VISITOR).orderBy(*REQUEST_ORDER)
    boundary = when(
        col("is_first") | col("is_last"),
        struct(*VISITOR, "timestamp", "slice", "is_last"),
    )
    within_slice_transitions = checkpoint(
        requests.withColumns(
            {
                "target": _next_endpoint(within_slice_window, max_pause_seconds),
                "is_first": lag("timestamp").over(within_slice_window).isNull(),
                "is_last": lead("timestamp").over(within_slice_window).isNull(),
            }
        )
        .groupBy("endpoint", "target", boundary.alias("border"))
        .count()
    )
    cross_slice_window = Window.partitionBy(*VISITOR).orderBy("slice", "is_last")
    cross_slice_transitions = (
        within_slice_transitions.filter(col("border").isNotNull())
        .select("endpoint", "count", "border.*")
        .withColumn("target", _next_endpoint(cross_slice_window, max_pause_seconds))
        .filter("is_last")
    )
    return (
        within_slice_transitions.unionByName(
            cross_slice_transitions, allowMissingColumns=True
        )
        .filter(col("target").isNotNull())
        .groupBy(col("endpoint").alias("source"), "target")
        .agg(F.sum("count").alias("weight"))
    )


def endpoint_transitions(silver: DataFrame) -> DataFrame:
    """Return each endpoint pair's transition count and its percentage of the source's outgoing transitions."""
    return with_group_totals(
        checkpoint(moves(silver)), ["source"], "target", departures=F.sum("weight")
    ).select(
        col("source").alias("from_endpoint"),
        col("target").alias("to_endpoint"),
        col("weight").alias("move_count"),
        percent(col("weight"), col("departures")).alias("share_pct"),
    )


def endpoint_rank(silver: DataFrame) -> DataFrame:
    """Compute each endpoint's PageRank centrality over the observed transitions."""
    return page_rank(moves(silver)).withColumnRenamed("node", "endpoint")


def click_depth(silver: DataFrame, home_page: str = "/") -> DataFrame:
    """Return the minimum number of observed transitions from the home page to each endpoint; null if unreachable."""
    endpoints = silver.select(col("endpoint").alias("node")).distinct()
    depths = hop_distances(moves(silver), endpoints.filter(col("node") == home_page))
    return endpoints.join(depths, "node", "left").toDF("endpoint", "depth")


def broken_links(
    silver: DataFrame,
    min_scanner_paths: int = 3,
    max_pause_seconds: int = MAX_PAUSE_SECONDS,
) -> DataFrame:
    """Count requests for missing endpoints, grouped by the working page the visitor requested just before.

    An endpoint is missing if most of its responses are 404, and working if most are not errors. Assets
    can be missing but are never the source page, and duplicate log records count once. A visitor counts
    toward ``scanners`` if at least ``min_scanner_paths``, and at least a third, of the distinct endpoints
    it requested are missing. Rows caused only by scanners are flagged ``is_probe`` and sorted last.
    """
    status = col("status_code")
    timestamp = col("timestamp")
    state = col("state")
    majority_state = when(
        count_if(status < classify.FIRST_CLIENT_ERROR) * 2 > count("*"), "working"
    ).when(count_if(status == classify.NOT_FOUND) * 2 > count("*"), "missing")
    missing_count = count_if(state == "missing")
    is_scanner = (
        (missing_count >= min_scanner_paths) & (missing_count * 3 >= count("*"))
    ).alias("is_scanner")
    page = when(~classify.is_asset(), struct("endpoint", timestamp, state))
    follows_working_page = (col("previous.state") == "working") & (
        timestamp - col("previous.timestamp") <= seconds(max_pause_seconds)
    )
    with scratch_tables(silver.sparkSession) as materialize:
        endpoints = materialize(
            silver.groupBy("endpoint").agg(majority_state.alias("state"))
        )
        requests = silver.select(
            struct(*VISITOR).alias("visitor"), *REQUEST_ORDER
        ).join(endpoints, "endpoint")
        # Limit the sort to the few visitors that requested a missing endpoint.
        endpoints_by_visitor = (
            requests.select("visitor", "endpoint", state).distinct().groupBy("visitor")
        )
        affected_visitors = materialize(
            endpoints_by_visitor.agg(is_scanner, missing_count.alias("missed"))
            .filter("missed > 0")
            .drop("missed")
        )
        requests = materialize(requests.join(affected_visitors, "visitor").distinct())
        links = checkpoint(
            with_previous(requests, ["visitor"], REQUEST_ORDER, page)
            .filter((state == "missing") & follows_working_page)
            .groupBy(
                col("previous.endpoint").alias("from_endpoint"),
                "endpoint",
                "visitor",
                "is_scanner",
            )
            .count()
            .groupBy("from_endpoint", col("endpoint").alias("missing_endpoint"))
            .agg(
                F.sum("count").alias("move_count"),
                count("*").alias("visitors"),
                count_if("is_scanner").alias("scanners"),
            )
        )
    non_scanner_count = col("visitors") - col("scanners")
    return links.withColumn("is_probe", non_scanner_count == 0).orderBy(
        non_scanner_count.desc(),
        desc("move_count"),
        "from_endpoint",
        "missing_endpoint",
    )
