"""Data-quality checks on the raw feeds: profiling, validation, duplicates, reconciliation, gaps and lateness."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    isnull,
    lag,
    lit,
    sha2,
    struct,
    to_date,
    to_json,
    unhex,
    when,
)

from logloom.functions.text import mask_digits
from logloom.functions.times import (
    HOUR,
    MINUTE,
    epoch_micros,
    floor_time,
    parse_log_time,
    seconds,
    seconds_between,
    time_bucket_id,
)
from logloom.operators.cleaning import (
    DELIVERY_VERSION_COLUMNS,
    ESSENTIAL_COLUMNS,
    is_valid,
    request_time,
    valid_web_logs,
)
from logloom.operators.sliced import with_previous
from logloom.schemas import ACCESS_LOGS, WEB_LOGS
from logloom.workspace import checkpoint, scratch_tables

# Expected status codes and response time range for a healthy feed.
ALLOWED_STATUS_CODES = (200, 201, 301, 400, 404, 500)
RESPONSE_TIME_RANGE_MS = (50, 6000)


def feed_profile(logs: DataFrame) -> DataFrame:
    """Return a raw feed's row count, timestamp range and column count as a single row."""
    return logs.agg(
        F.count("*").alias("total_rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        lit(len(logs.columns)).alias("column_count"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's position, completeness and exact distinct count in one scan.

    Each task holds one aggregation entry per distinct value. Columns of the same type share one field of
    the grouping key, so entries stay small for wide tables and values are still compared in their native type.
    """
    data_types = [field.dataType for field in df.schema]
    value_fields = [f"value_{data_types.index(data_type)}" for data_type in data_types]
    indexes = list(range(len(data_types)))
    cells = df.toDF(*[f"column_{index}" for index in indexes]).withColumn(
        "index", explode(lit(indexes))
    )
    values_by_field = defaultdict(list)
    for index, field in enumerate(value_fields):
        values_by_field[field].append(
            when(col("index") == index, col(f"column_{index}"))
        )
    value_counts = cells.groupBy(
        "index",
        *[coalesce(*values).alias(field) for field, values in values_by_field.items()],
    ).count()

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def build_profile(index: int, name: str) -> Column:
        matches_column = col("index") == index
        has_value = matches_column & col(value_fields[index]).isNotNull()
        return struct(
            lit(name).alias("column_name"),
            lit(index + 1).alias("column_position"),
            count_rows_where(matches_column).alias("row_count"),
            count_rows_where(has_value).alias("non_null_count"),
            count_if(has_value).alias("distinct_count"),
        )

    profiles = [build_profile(index, name) for index, name in enumerate(df.columns)]
    return (
        value_counts.agg(array(*profiles).alias("columns"))
        .select(inline("columns"))
        .withColumn("no_nulls", col("non_null_count") == col("row_count"))
    )


def find_duplicate_keys(df: DataFrame, key: str = "log_id") -> DataFrame:
    """Return duplicate keys with their row count and number of distinct row versions."""
    versions = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return (
        versions.groupBy(key)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("version_count"))
        .filter(col("row_count") > 1)
    )


def rule_report(
    logs: DataFrame,
    expected_rows: int | None = None,
    allowed_statuses: Sequence[int] = ALLOWED_STATUS_CODES,
    response_time_range: tuple[int, int] = RESPONSE_TIME_RANGE_MS,
) -> DataFrame:
    """Run all validation rules on raw web logs in one scan, returning one row per rule with its failure count.

    Passing ``expected_rows`` adds a ``row_count`` rule that counts each missing or extra row as a failure.
    """
    row_count = F.count("*")
    failure_counts = {
        "status_allowed": count_if(~col("status_code").isin(*allowed_statuses)),
        "response_time_range": count_if(
            ~col("response_time_ms").between(*response_time_range)
        ),
        "log_id_unique": row_count - count_distinct("log_id"),
        **{f"{name}_not_null": count_if(isnull(name)) for name in ESSENTIAL_COLUMNS},
    }
    if expected_rows is not None:
        failure_counts["row_count"] = F.abs(row_count - expected_rows)
    return (
        logs.agg(
            row_count.alias("checked_rows"),
            *[count.alias(name) for name, count in failure_counts.items()],
        )
        .unpivot("checked_rows", list(failure_counts), "check_name", "failed_rows")
        .select(
            "check_name",
            "checked_rows",
            "failed_rows",
            (col("failed_rows") == 0).alias("passed"),
        )
    )


def rejected_timestamp_shapes(access_logs: DataFrame) -> DataFrame:
    """Return the formats of timestamps rejected during cleaning, each with a row count and an example."""
    raw_timestamp = col("timestamp")
    return (
        access_logs.filter(parse_log_time(raw_timestamp).isNull())
        .groupBy(mask_digits(raw_timestamp).alias("shape"))
        .agg(F.count("*").alias("row_count"), F.min(raw_timestamp).alias("example"))
    )


def _tag_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False))
    )


def table_difference(
    left: DataFrame,
    right: DataFrame,
    left_count_col: str = "left_count",
    right_count_col: str = "right_count",
) -> DataFrame:
    """Return the rows whose occurrence counts differ between two tables; empty if the tables are equal.

    The comparison is null-safe and ignores row order. Both tables share a single shuffle.
    """
    return (
        _tag_sides(left, right)
        .groupBy(*left.columns)
        .agg(
            count_if("is_left").alias(left_count_col),
            count_if(~col("is_left")).alias(right_count_col),
        )
        .filter(col(left_count_col) != col(right_count_col))
    )


def logger_difference(web_logs: DataFrame, access_logs: DataFrame) -> DataFrame:
    """Return mismatches between web and access logs, at one-second precision, on the dates present in both."""
    web = web_logs.select(*ACCESS_LOGS.names)
    access = access_logs.withColumn("timestamp", request_time(access_logs)).select(
        *ACCESS_LOGS.names
    )
    day = to_date("timestamp")
    shared_days = (
        _tag_sides(web, access)
        .groupBy(day.alias("day"))
        .agg((F.min("is_left") != F.max("is_left")).alias("shared"))
        .filter("shared")
    )

    def filter_to_shared_days(logs: DataFrame) -> DataFrame:
        # Safe to broadcast: shared dates have four-digit years, which bounds the row count.
        return logs.join(broadcast(shared_days), day == col("day"), "left_semi")

    web = filter_to_shared_days(web).withColumn(
        "timestamp", floor_time(col("timestamp"), 1)
    )
    return table_difference(
        web, filter_to_shared_days(access), "web_count", "access_count"
    )


def traffic_gaps(silver: DataFrame, threshold_seconds: int = HOUR) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between each country's consecutive requests.

    Such a gap cannot fit inside a time bucket as wide as the threshold, so only the first and last
    request of each bucket need to be sorted.
    """
    buckets = silver.groupBy(
        "country", time_bucket_id(col("timestamp"), threshold_seconds)
    ).agg(F.min("timestamp").alias("gap_end"), F.max("timestamp").alias("last_seen"))
    start, end = col("gap_start"), col("gap_end")
    return (
        buckets.withColumn(
            "gap_start",
            lag("last_seen").over(Window.partitionBy("country").orderBy(end)),
        )
        .filter(end - start > seconds(threshold_seconds))
        .select(
            "country",
            start,
            end,
            seconds_between(start, end).cast("double").alias("gap_seconds"),
        )
    )


def delivery_lateness(deliveries: DataFrame) -> DataFrame:
    """Return the delivery count and maximum delay per arrival hour and lateness class."""
    delay = col("delay")
    lateness = (
        when(delay.isNull(), "UNKNOWN")
        .when(delay < seconds(0), "EARLY")
        .when(delay <= seconds(MINUTE), "PROMPT")
        .when(delay <= seconds(HOUR), "DELAYED")
        .otherwise("LATE")
    )
    return (
        deliveries.withColumn("delay", col("received_at") - col("timestamp"))
        .groupBy(
            floor_time(col("received_at"), HOUR).alias("received_hour"),
            lateness.alias("lateness"),
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.max(delay)
            .cast("decimal(20,6)")
            .cast("double")
            .alias("max_delay_seconds"),
        )
    )


def delivery_outcomes(deliveries: DataFrame, web_logs: DataFrame) -> DataFrame:
    """Preview a merge into the valid web logs by counting deliveries per arrival date and outcome.

    Each valid delivery is compared with the previous valid delivery for its ``log_id`` or, if it is the
    first, with the valid stored rows for that ID. It is a RESEND if it matches one of those, a CORRECTION
    if it differs, and NEW if there is nothing to compare with. Rows are compared by hash.
    """
    received_date = to_date("received_at").alias("received_date")
    outcome = col("outcome")
    digest = unhex(
        sha2(to_json(struct(*WEB_LOGS.names, epoch_micros(col("timestamp")))), 256)
    )

    def classify_outcome(is_same: Column) -> Column:
        return (
            when(is_same, "RESEND")
            .when(~is_same, "CORRECTION")
            .otherwise("NEW")
            .alias("outcome")
        )

    valid_deliveries = valid_web_logs(deliveries).select(
        "log_id", *DELIVERY_VERSION_COLUMNS, digest.alias("digest")
    )
    ordered_deliveries = with_previous(
        valid_deliveries, ["log_id"], DELIVERY_VERSION_COLUMNS, col("digest")
    )
    redeliveries = ordered_deliveries.filter(col("previous").isNotNull())
    with scratch_tables(deliveries.sparkSession) as materialize:
        first_deliveries = materialize(
            ordered_deliveries.filter(col("previous").isNull()).select(
                "log_id", received_date, "digest"
            )
        )
        # Scan the stored logs once; the join drops rows whose log_id has no delivery.
        stored_logs = valid_web_logs(web_logs).select(
            "log_id", digest.alias("stored_digest")
        )
        matched_logs = stored_logs.join(first_deliveries, "log_id").groupBy("log_id")
        matched_logs = matched_logs.agg(
            F.max(col("stored_digest") == col("digest")).alias("is_same")
        )
        classified_deliveries = (
            first_deliveries.join(matched_logs, "log_id", "left")
            .select("received_date", "log_id", classify_outcome(col("is_same")))
            .union(
                redeliveries.select(
                    received_date,
                    "log_id",
                    classify_outcome(col("previous") == col("digest")),
                )
            )
            .union(
                deliveries.filter(~is_valid()).select(
                    received_date, "log_id", lit("INVALID")
                )
            )
        )
        counts = [
            F.count("*").alias("deliveries"),
            count_distinct("log_id").alias("requests"),
        ]
        return checkpoint(
            classified_deliveries.groupBy("received_date", outcome).agg(*counts)
        )
