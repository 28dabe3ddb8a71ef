"""Map raw URLs to routes and services, and report on their traffic."""

from __future__ import annotations

import base64

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    to_json,
    unix_date,
    when,
)
from pyspark.sql.types import BinaryType

from logloom.functions import classify
from logloom.functions.evaluation import evaluate_once
from logloom.functions.lookup import search_sorted, constant_array
from logloom.functions.measures import percent
from logloom.functions.text import route_template
from logloom.operators.tallies import (
    LATENCY_MEASURES,
    avg_response_time,
    rate,
    aggregate_requests,
    total_requests,
)

# Routes are site configuration and are embedded in the query plan, so larger tables are rejected.
MAX_ROUTES = 100_000


def route_template_stats(silver: DataFrame) -> DataFrame:
    """Compute volume, latency and server error rate per route template, ignoring IDs and query strings."""
    measures = (*LATENCY_MEASURES, "n_server_errors")
    sum_exprs = [F.sum(name).alias(name) for name in ("n_requests", *measures)]
    return (
        aggregate_requests(silver, ["endpoint"], *measures)
        .groupBy(route_template(col("endpoint")).alias("route"))
        .agg(count("*").alias("distinct_endpoints"), *sum_exprs)
        .select(
            "route",
            total_requests(),
            "distinct_endpoints",
            avg_response_time(),
            rate("n_server_errors").alias("error_rate"),
        )
    )


def with_route(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Add route columns using a longest-prefix match of the endpoint against ``path_prefix``.

    The columns are null if no route matches. Endpoints sharing a prefix form a contiguous range in byte
    order, so the lookup is a binary search and needs no join or shuffle. ``requests`` may be a
    streaming DataFrame, in which case the query must be restarted when the routes change.
    """
    route_rows = routes.select("path_prefix", to_json(struct("*"))).take(MAX_ROUTES + 1)
    if len(route_rows) > MAX_ROUTES:
        raise ValueError(f"a site can have at most {MAX_ROUTES} routes")
    # The byte 0xFF never occurs in UTF-8, so appending it gives the upper bound of a prefix's range.
    routes_by_prefix = {prefix.encode(): route for prefix, route in route_rows}
    bounds = sorted(
        [*routes_by_prefix, *(prefix + b"\xff" for prefix in routes_by_prefix)]
    )
    route_stack, range_routes = ["null"], ["null"]
    for bound in bounds:
        if bound in routes_by_prefix:
            route_stack.append(routes_by_prefix[bound])
        else:
            route_stack.pop()
        range_routes.append(route_stack[-1])

    sorted_bounds = constant_array(
        (f'"{base64.b64encode(bound).decode()}"' for bound in bounds), BinaryType()
    )
    range_index = search_sorted(
        col("endpoint").cast("binary"), sorted_bounds, len(bounds)
    )
    route = evaluate_once(constant_array(range_routes, routes.schema)[range_index])
    return requests.withColumn("route", route).select(*requests.columns, "route.*")


def service_slo_report(silver: DataFrame, routes: DataFrame) -> DataFrame:
    """Report each route's compliance with its response time SLO.

    Unused routes appear with zero requests, and unmatched traffic as one row with a null route.
    """
    route_stats = (
        with_route(silver, routes)
        .groupBy("path_prefix")
        .agg(
            count("*").alias("total_requests"),
            count_if(classify.is_server_error()).alias("error_count"),
            percent(
                count_if(col("response_time_ms") <= col("slo_ms")),
                count("response_time_ms"),
            ).alias("within_slo_pct"),
        )
    )
    return (
        routes.join(route_stats, "path_prefix", "full")
        .fillna(0, ["total_requests", "error_count"])
        .withColumn(
            "within_slo_pct", when(col("slo_ms").isNotNull(), col("within_slo_pct"))
        )
    )


def error_budget(
    silver: DataFrame,
    routes: DataFrame,
    objectives: DataFrame,
    default_bp: int = 9900,
    period_days: int = 28,
) -> DataFrame:
    """Compute each service's daily error budget from its latest availability SLO, or ``default_bp`` if it has none.

    ``burn_rate`` is the day's server error rate divided by the allowed rate. ``budget_left_pct`` is the
    remaining budget over the trailing ``period_days``, and is negative once the budget is exceeded.
    Both are null if the objective allows no errors.
    """
    requests = col("n_requests")
    errors = col("n_server_errors")
    latest_slos = objectives.groupBy("service").agg(
        max_by("availability_bp", "objective_id").alias("promised")
    )
    objective = coalesce("promised", lit(default_bp))
    allowed_pct = when(objective < 10_000, (10_000.0 - objective) / 100)
    period_window = (
        Window.partitionBy("service")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - period_days, 0)
    )
    budget_used = (
        percent(F.sum(errors).over(period_window), F.sum(requests).over(period_window))
        / allowed_pct
    )
    daily_totals = aggregate_requests(
        with_route(silver, routes), ["service", "date"], "n_server_errors"
    )
    return daily_totals.join(latest_slos, "service", "left").select(
        "service",
        "date",
        objective.alias("availability_bp"),
        total_requests(),
        errors.alias("error_count"),
        (rate("n_server_errors") / allowed_pct).alias("burn_rate"),
        ((1 - budget_used) * 100).alias("budget_left_pct"),
    )
