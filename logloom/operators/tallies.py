"""Additive request aggregates shared by the reports.

Counts and sums can be re-aggregated, while means and rates cannot, so reports aggregate first and
divide last. A report that accepts request rows also accepts aggregates at any finer grain, which
lets a job compute many reports from one scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from logloom.functions import classify
from logloom.functions.measures import percent

_MEASURES: dict[str, Callable[[], Column]] = {
    "n_requests": lambda: count("*"),
    "n_timed": lambda: count("response_time_ms"),
    "sum_ms": lambda: F.sum("response_time_ms"),
    "sum_bytes": lambda: F.sum("bytes_sent"),
    "n_successes": lambda: count_if(classify.is_success()),
    "n_client_errors": lambda: count_if(classify.is_client_error()),
    "n_server_errors": lambda: count_if(classify.is_server_error()),
    "n_errors": lambda: count_if(classify.is_error()),
    "n_bots": lambda: count_if("is_bot"),
    "n_slow": lambda: count_if(col("performance_class") == "SLOW"),
}

# The measures needed to compute the mean response time.
LATENCY_MEASURES = ("n_timed", "sum_ms")


def aggregate_requests(
    logs: DataFrame, keys: Sequence[str | Column], *measures: str
) -> DataFrame:
    """Aggregate ``n_requests`` and the named measures by key, from request rows or finer-grained aggregates."""
    return logs.groupBy(*keys).agg(*aggregate_expressions(logs, *measures))


def aggregate_expressions(logs: DataFrame, *measures: str) -> list[Column]:
    """Build the expressions for :func:`aggregate_requests`, summing existing measures if ``logs`` is pre-aggregated."""
    names = ["n_requests", *measures]
    if "n_requests" in logs.columns:
        return [F.sum(name).alias(name) for name in names]
    return [_MEASURES[name]().alias(name) for name in names]


def total_requests() -> Column:
    """Return ``n_requests`` aliased as ``total_requests`` for the traffic reports."""
    return col("n_requests").alias("total_requests")


def request_count() -> Column:
    """Return ``n_requests`` aliased as ``request_count`` for the IP and anomaly reports."""
    return col("n_requests").alias("request_count")


def mean_ms() -> Column:
    """Compute the mean of non-null response times from the aggregated measures, or null if there are none."""
    return try_divide(col("sum_ms"), col("n_timed"))


def avg_response_time() -> Column:
    """Return :func:`mean_ms` aliased as ``avg_response_time`` for the reports."""
    return mean_ms().alias("avg_response_time")


def rate(measure: str) -> Column:
    """Return a count measure as a percentage of ``n_requests``."""
    return percent(col(measure), col("n_requests"))
