"""Input table schemas and schema validation helpers."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Raw web server access logs: no request ID, and the timestamp is an unvalidated string.
ACCESS_LOGS = StructType(
    [
        StructField("ip_address", StringType()),
        StructField("timestamp", StringType()),
        StructField("endpoint", StringType()),
        StructField("status_code", IntegerType()),
        StructField("response_time_ms", IntegerType()),
        StructField("user_agent", StringType()),
    ]
)

# Typed source feed for the bronze, silver and gold layers.
WEB_LOGS = StructType(
    [
        StructField("log_id", StringType(), nullable=False),
        StructField("ip_address", StringType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("endpoint", StringType()),
        StructField("status_code", IntegerType()),
        StructField("response_time_ms", IntegerType()),
        StructField("user_agent", StringType()),
        StructField("country", StringType()),
        StructField("bytes_sent", IntegerType()),
    ]
)

# Web log rows received with at-least-once delivery.
LOG_DELIVERIES = StructType(
    [
        StructField("delivery_id", LongType(), nullable=False),
        StructField("received_at", TimestampNTZType(), nullable=False),
        *WEB_LOGS.fields,
    ]
)

# An archive of JSON log files, one row per line.
LOG_LINES = StructType(
    [
        StructField("line_id", LongType(), nullable=False),
        StructField("file_path", StringType(), nullable=False),
        StructField("raw_line", StringType(), nullable=False),
    ]
)

# Analyst reviews of IP addresses; a null is_abusive means undecided.
IP_REVIEWS = StructType(
    [
        StructField("review_id", LongType(), nullable=False),
        StructField("ip_address", StringType(), nullable=False),
        StructField("reviewed_at", TimestampNTZType(), nullable=False),
        StructField("is_abusive", BooleanType()),
    ]
)

# Maps IPv4 ranges to network operators; both bounds are inclusive.
IP_NETWORKS = StructType(
    [
        StructField("network_id", LongType(), nullable=False),
        StructField("range_start", LongType(), nullable=False),
        StructField("range_end", LongType(), nullable=False),
        StructField("network_name", StringType()),
        StructField("network_kind", StringType()),
        StructField("country", StringType()),
    ]
)

# Maps each path prefix to its service and latency SLO.
SITE_ROUTES = StructType(
    [
        StructField("path_prefix", StringType(), nullable=False),
        StructField("service", StringType(), nullable=False),
        StructField("slo_ms", IntegerType()),
    ]
)

# Client-reported referrers. If a request has multiple records, the highest referral_id is the latest.
LOG_REFERRERS = StructType(
    [
        StructField("referral_id", LongType(), nullable=False),
        StructField("log_id", StringType(), nullable=False),
        StructField("referrer", StringType()),
    ]
)

# Availability SLOs in basis points. The highest objective_id per service applies; a null target removes the SLO.
SERVICE_OBJECTIVES = StructType(
    [
        StructField("objective_id", LongType(), nullable=False),
        StructField("service", StringType(), nullable=False),
        StructField("availability_bp", IntegerType()),
    ]
)

TABLES = {
    "access_logs": ACCESS_LOGS,
    "web_logs": WEB_LOGS,
    "log_deliveries": LOG_DELIVERIES,
    "log_lines": LOG_LINES,
    "ip_reviews": IP_REVIEWS,
    "ip_networks": IP_NETWORKS,
    "site_routes": SITE_ROUTES,
    "log_referrers": LOG_REFERRERS,
    "service_objectives": SERVICE_OBJECTIVES,
}


class SchemaError(ValueError):
    """Raised when input does not match the expected schema."""


class SchemaDifference(NamedTuple):
    """A single mismatch between a column and the expected schema."""

    column: str
    problem: str

    def __str__(self) -> str:
        return f"{self.column} is {self.problem}"


def schema_differences(
    actual: StructType, expected: StructType
) -> list[SchemaDifference]:
    """List the columns that are missing, extra, out of order or of the wrong type.

    Order is compared only among shared columns, so one missing column does not flag all later ones
    as out of order. Nullability is not compared, because files do not preserve it.
    """
    actual_order = [name for name in actual.names if name in expected.names]
    expected_order = [name for name in expected.names if name in actual.names]
    differences = [
        SchemaDifference(name, "missing")
        for name in expected.names
        if name not in actual_order
    ]
    differences += [
        SchemaDifference(name, "extra")
        for name in actual.names
        if name not in expected_order
    ]
    differences += [
        SchemaDifference(a, "out of order")
        for a, b in zip(actual_order, expected_order)
        if a != b
    ]
    for name in expected_order:
        actual_type = actual[name].dataType
        expected_type = expected[name].dataType
        if actual_type != expected_type:
            problem = f"{actual_type.simpleString()} instead of {expected_type.simpleString()}"
            differences.append(SchemaDifference(name, problem))
    return differences


def require_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Return ``df`` if its column names, order and types match ``expected``, else raise ``SchemaError``."""
    differences = schema_differences(df.schema, expected)
    if differences:
        raise SchemaError("; ".join(map(str, differences)))
    return df


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` if it contains all ``columns``, else raise ``SchemaError``. Extra columns are allowed."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")
    return df


def require_non_null(df: DataFrame, expected: StructType) -> DataFrame:
    """Return ``df`` if the columns declared non-nullable contain no nulls, else raise ``SchemaError``.

    For Parquet, the null counts in the file footers let this check avoid scanning rows.
    """
    for field in expected.fields:
        if not field.nullable and not df.filter(df[field.name].isNull()).isEmpty():
            raise SchemaError(f"{field.name} must never be null")
    return df
