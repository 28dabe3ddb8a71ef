"""Compute behaviour features per IP address from endpoints, request timing and responses.

No feature uses the IP address or user-agent string itself, since clients can control both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    log,
    log2,
    minute,
)

from logloom.functions import classify

# HTTP status codes for denied access.
_DENIED_STATUSES = (401, 403)


def _feature_conditions() -> dict[str, Column]:
    endpoint = col("endpoint")
    status = col("status_code")
    return {
        "client_error_share": classify.is_client_error(),
        "not_found_share": status == classify.NOT_FOUND,
        "denied_share": status.isin(*_DENIED_STATUSES),
        "throttled_share": status == 429,
        "redirect_share": col("status_category") == "REDIRECT",
        "api_share": col("endpoint_type") == "API",
        "admin_share": col("endpoint_type") == "ADMIN",
        "asset_share": classify.is_asset(),
        "query_share": endpoint.contains("?"),
    }


FEATURES = (
    "client_error_share",
    "not_found_share",
    "denied_share",
    "throttled_share",
    "redirect_share",
    "api_share",
    "admin_share",
    "asset_share",
    "query_share",
    "endpoint_variety",
    "top_endpoint_share",
    "log_requests",
    "log_requests_per_minute",
    "log_peak_minute",
    "log_active_hours",
    "log_bytes",
)


def behaviour_features(
    silver: DataFrame, keys: Sequence[str] = ("ip_address",)
) -> DataFrame:
    """Return ``FEATURES`` (never null), ``request_count`` and ``bot_requests`` for each key.

    Requests are pre-aggregated by minute and by endpoint, which also reduces skew from hot IP addresses.
    """
    conditions = _feature_conditions()
    request_count = F.sum("requests")
    minute_stats = silver.groupBy(
        *dict.fromkeys([*keys, "date", "hour_of_day"]), minute("timestamp")
    ).agg(
        count("*").alias("requests"),
        count_if("is_bot").alias("bot_requests"),
        F.sum(floor(log2(greatest("bytes_sent", lit(1))))).alias("size_bits"),
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    activity_features = minute_stats.groupBy(*keys).agg(
        request_count.alias("request_count"),
        F.sum("bot_requests").alias("bot_requests"),
        *[(F.sum(name) / request_count).alias(name) for name in conditions],
        log(request_count).alias("log_requests"),
        log(avg("requests")).alias("log_requests_per_minute"),
        log(F.max("requests")).alias("log_peak_minute"),
        log(bit_count(expr("bit_or(shiftleft(1, hour_of_day))"))).alias(
            "log_active_hours"
        ),
        (F.sum("size_bits") / request_count).alias("log_bytes"),
    )
    endpoint_features = (
        silver.groupBy(*keys, "endpoint")
        .agg(count("*").alias("requests"))
        .groupBy(*keys)
        .agg(
            (count("*") / request_count).alias("endpoint_variety"),
            (F.max("requests") / request_count).alias("top_endpoint_share"),
        )
    )
    return activity_features.join(endpoint_features, list(keys))
