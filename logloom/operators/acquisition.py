"""Traffic acquisition reports: referral attribution and site search terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, max_by, struct, when

from logloom.functions import classify
from logloom.functions.text import query_parameter, normalize_search_term, url_host
from logloom.functions.times import DAY, MICROS, MINUTE, epoch_micros, seconds
from logloom.operators.sliced import (
    SLICE_SECONDS,
    with_time_slices,
    with_previous,
    slice_window,
)
from logloom.operators.visits import PURCHASE_STEPS, VISITOR
from logloom.workspace import checkpoint, scratch_tables


def _external_referrals(
    silver: DataFrame, referrers: DataFrame, site_host: str
) -> DataFrame:
    """Count externally referred requests per visitor, timestamp and ``source_host``."""
    host = col("source_host")
    external_referrers = (
        referrers.groupBy("log_id")
        .agg(max_by(url_host(col("referrer")), "referral_id").alias("source_host"))
        .filter((host != "") & (host != site_host) & ~host.endswith(f".{site_host}"))
    )
    with scratch_tables(silver.sparkSession) as materialize:
        # Materialize so Spark knows the table size and can split a skewed log_id across tasks.
        return checkpoint(
            silver.join(materialize(external_referrers), "log_id")
            .groupBy(*VISITOR, "timestamp", host)
            .count()
        )


def purchase_attribution(
    silver: DataFrame,
    referrers: DataFrame,
    site_host: str,
    receipt_endpoint: str = PURCHASE_STEPS[-1],
    lookback_seconds: int = 7 * DAY,
) -> DataFrame:
    """Return ``arrivals``, ``visitors`` and last-touch attributed ``purchases`` per external host.

    Each request uses the latest referrer recorded for its id. A purchase is a successful request to
    ``receipt_endpoint``, attributed to the visitor's latest referral within the lookback window.
    Ties go to the host that sorts first. Unattributed purchases have a null host.
    """
    timestamp = col("timestamp")
    host = col("source_host")
    referrals = _external_referrals(silver, referrers, site_host)
    purchases = silver.filter(
        (col("endpoint") == receipt_endpoint) & classify.is_success()
    )
    events = checkpoint(
        referrals.drop("count")
        .unionByName(purchases.select(*VISITOR, timestamp), allowMissingColumns=True)
        .groupBy(*VISITOR, timestamp)
        .agg(
            F.min(host).alias("source_host"), count_if(host.isNull()).alias("purchases")
        )
    )
    previous_host = when(
        timestamp - col("previous.timestamp") <= seconds(lookback_seconds),
        col("previous.source_host"),
    )
    attributed_purchases = (
        with_previous(
            events,
            VISITOR,
            ["timestamp"],
            when(host.isNotNull(), struct(timestamp, host)),
        )
        .filter(col("purchases") > 0)
        .select(coalesce(host, previous_host).alias("source_host"), "purchases")
    )
    arrivals_per_visitor = referrals.groupBy(host, *VISITOR).agg(
        F.sum("count").alias("arrivals")
    )
    return (
        arrivals_per_visitor.unionByName(attributed_purchases, allowMissingColumns=True)
        .groupBy(host)
        .agg(
            F.sum("arrivals").alias("arrivals"),
            count("arrivals").alias("visitors"),
            F.sum("purchases").alias("purchases"),
        )
        .fillna(0)
    )


def site_search_terms(
    silver: DataFrame,
    search_path: str = "/find",
    search_param: str = "q",
    item_prefix: str = "/catalog/item/",
    within_seconds: int = 5 * MINUTE,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Return ``searches``, ``visitors`` and ``followed_count`` per normalized search ``term``.

    A search counts as followed if the same visitor successfully loads an item page strictly after
    it and within ``within_seconds``.
    """
    endpoint = col("endpoint")
    event_time = col("at")
    term = col("term")
    is_search = endpoint.startswith(f"{search_path}?")
    is_view = endpoint.startswith(item_prefix) & classify.is_success()
    events = silver.filter(is_search | is_view).groupBy(
        *VISITOR,
        epoch_micros(col("timestamp")).alias("at"),
        is_view.alias("is_view"),
        when(is_search, query_parameter(endpoint, search_param)).alias("typed"),
    )
    lookahead_window = (
        slice_window(VISITOR)
        .orderBy(event_time.desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    followed_count = when(
        col("next_view") - event_time <= within_seconds * MICROS, col("count")
    ).otherwise(0)
    return (
        with_time_slices(
            events.count().withColumn("term", normalize_search_term(col("typed"))),
            -within_seconds,
            slice_seconds,
        )
        .withColumn(
            "next_view", F.min(when(col("is_view"), event_time)).over(lookahead_window)
        )
        .filter(~col("in_margin") & (term != ""))
        .groupBy(term, *VISITOR)
        .agg(F.sum("count").alias("searches"), F.sum(followed_count).alias("followed"))
        .groupBy(term)
        .agg(
            F.sum("searches").alias("searches"),
            count("*").alias("visitors"),
            F.sum("followed").alias("followed_count"),
        )
    )
