"""Validate and enrich raw log rows.

Each feed has its own rules. Access logs only require a valid timestamp and are labelled API or
WEB. Web logs also require an IP address and an endpoint, and are enriched into silver rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    current_timestamp,
    dayofweek,
    hour,
    isnull,
    max_by,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import StringType

from logloom import schemas
from logloom.functions import classify
from logloom.functions.evaluation import evaluate_once
from logloom.functions.text import empty_as_null
from logloom.functions.times import parse_log_time

# Columns required to attribute a web log row to a time, a client and an endpoint.
ESSENTIAL_COLUMNS = ("timestamp", "ip_address", "endpoint")

# Deliveries of the same request are ordered by arrival time, then by delivery id.
DELIVERY_VERSION_COLUMNS = ("received_at", "delivery_id")


def request_time(logs: DataFrame) -> Column:
    """Return the request timestamp, parsing it if the column is a string. Invalid values become null."""
    if isinstance(logs.schema["timestamp"].dataType, StringType):
        return parse_log_time(col("timestamp"))
    return col("timestamp").cast("timestamp_ntz")


def enrich_access_logs(logs: DataFrame) -> DataFrame:
    """Add the parsed timestamp, bot flag, categories and calendar fields to every row, valid or not."""
    schemas.require_columns(logs, schemas.ACCESS_LOGS.names)
    return logs.withColumn(
        "timestamp_parsed", evaluate_once(request_time(logs))
    ).withColumns(
        {
            "is_bot": classify.is_bot(),
            "endpoint_type": classify.access_endpoint_type(),
            "status_category": classify.access_status_category(),
            "hour_of_day": hour("timestamp_parsed"),
            "day_of_week": dayofweek("timestamp_parsed"),
        }
    )


def clean_access_logs(logs: DataFrame) -> DataFrame:
    """Enrich access logs and drop rows without a valid timestamp. Extra columns pass through."""
    return enrich_access_logs(logs).filter(col("timestamp_parsed").isNotNull())


def clean_counts(logs: DataFrame) -> DataFrame:
    """Count access log rows before and after cleaning in a single pass."""
    return logs.agg(
        count("*").alias("original_count"),
        count(request_time(logs)).alias("clean_count"),
    )


def is_valid() -> Column:
    """Check that all required web log columns are non-null. Empty strings count as present."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in ESSENTIAL_COLUMNS))


def valid_web_logs(logs: DataFrame) -> DataFrame:
    """Return the valid web log rows unchanged."""
    return logs.filter(is_valid())


def rejected_web_logs(logs: DataFrame) -> DataFrame:
    """Return the rows that :func:`to_silver` drops, listing their null required columns in ``missing_columns``."""
    missing_columns = [when(col(name).isNull(), name) for name in ESSENTIAL_COLUMNS]
    return logs.filter(~is_valid()).withColumn(
        "missing_columns", concat_ws(",", *missing_columns)
    )


def to_silver(logs: DataFrame) -> DataFrame:
    """Keep the valid web log rows and add calendar fields and categories. Extra columns pass through.

    An empty country becomes null, as it would in a table partitioned by country, so reports agree
    whether they read these rows directly or from storage.
    """
    schemas.require_columns(logs, schemas.WEB_LOGS.names)
    return valid_web_logs(logs).withColumns(
        {
            "country": empty_as_null(col("country")),
            "hour_of_day": hour("timestamp"),
            "day_of_week": dayofweek("timestamp"),
            "date": to_date("timestamp"),
            "is_bot": classify.is_bot(),
            "endpoint_type": classify.endpoint_type(),
            "status_category": classify.status_category(),
            "performance_class": classify.performance_class(),
        }
    )


def with_processed_at(df: DataFrame) -> DataFrame:
    """Add a ``processed_at`` timestamp that is constant within a write or micro-batch."""
    return df.withColumn("processed_at", current_timestamp())


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by`` and then the remaining columns, nulls last.

    Uses an aggregation so that duplicates are combined map-side, before the shuffle.
    """
    sort_columns = [
        *order_by,
        *(name for name in df.columns if name != key and name not in order_by),
    ]
    sort_keys = [
        sort_key
        for name in sort_columns
        for sort_key in (isnull(name).alias(f"no_{name}"), col(name))
    ]
    first_rows = df.groupBy(key).agg(F.min(struct(*sort_keys)).alias("first"))
    return first_rows.select(key, "first.*").select(*df.columns)


def deduplicate(logs: DataFrame) -> DataFrame:
    """Deduplicate on ``log_id``, keeping the row with the earliest timestamp."""
    return first_per_key(logs, "log_id", ["timestamp"])


def latest_deliveries(
    deliveries: DataFrame, keys: Sequence[str] = ("log_id",), **aggregations: Column
) -> DataFrame:
    """Keep each request's latest delivery and add ``aggregations`` computed over all of its deliveries."""
    payload = struct(
        *[name for name in deliveries.columns if name not in (*keys, *aggregations)]
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    latest = deliveries.groupBy(*keys).agg(
        max_by(payload, struct(*DELIVERY_VERSION_COLUMNS)).alias("latest"), *agg_exprs
    )
    return latest.select(*keys, "latest.*", *aggregations)
