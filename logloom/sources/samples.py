"""Synthetic logs for trying out the jobs. Values are derived deterministically from the row number and seed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from logloom.functions.times import DAY, seconds, timestamp_ntz_literal
from logloom.schemas import ACCESS_LOGS

# Values to sample requests from. Status codes are weighted.
_SAMPLE_ENDPOINTS = (
    "/",
    "/catalog",
    "/basket",
    "/basket/pay",
    "/signin",
    "/admin",
    "/api/items",
    "/api/stock",
)
_SAMPLE_USER_AGENTS = ("Desktop/12.1", "Phone/8.4", "Tablet/3.0", "SampleBot/1.2")
_SAMPLE_COUNTRIES = ("CA", "JP", "KE", "NL", "PT", "SE")
_STATUS_WEIGHTS = {200: 40, 201: 3, 301: 2, 400: 2, 404: 2, 500: 1}


def generate_web_logs(
    spark: SparkSession,
    num_rows: int = 50_000,
    seed: int = 0,
    start_date: date = date(2025, 1, 1),
    days: int = 30,
) -> DataFrame:
    """Generate web logs distributed uniformly over ``days``, with about one IP address per 100 rows."""

    def random_int(name: str, upper_bound: int) -> Column:
        return pmod(xxhash64(lit(seed), lit(name), "id"), lit(upper_bound)).cast("int")

    def random_choice(name: str, values: Sequence) -> Column:
        return lit(list(values))[random_int(name, len(values))].alias(name)

    host = random_int("host", min(max(num_rows // 100, 1), 2**24))
    octets = [(shiftright(host, bits) % 256).cast("string") for bits in (16, 8, 0)]
    return spark.range(num_rows).select(
        concat(lit("sample-"), col("id").cast("string")).alias("log_id"),
        concat_ws(".", lit("10"), *octets).alias("ip_address"),
        (
            timestamp_ntz_literal(start_date)
            + seconds(random_int("timestamp", days * DAY))
        ).alias("timestamp"),
        random_choice("endpoint", _SAMPLE_ENDPOINTS),
        random_choice(
            "status_code",
            [
                status
                for status, weight in _STATUS_WEIGHTS.items()
                for _ in range(weight)
            ],
        ),
        (random_int("response_time_ms", 3000) + 60).alias("response_time_ms"),
        random_choice("user_agent", _SAMPLE_USER_AGENTS),
        random_choice("country", _SAMPLE_COUNTRIES),
        (random_int("bytes_sent", 80_000) + 200).alias("bytes_sent"),
    )


def generate_access_logs(
    spark: SparkSession, num_rows: int = 10_000, seed: int = 0, days: int = 7
) -> DataFrame:
    """Generate synthetic requests in the access log schema, with string timestamps."""
    logs_df = generate_web_logs(spark, num_rows, seed, days=days)
    return logs_df.withColumn("timestamp", col("timestamp").cast("string")).select(
        *ACCESS_LOGS.names
    )
