"""Job summary: the row count and request total of each output table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

# Aggregated tables store each row's request count in one of these columns.
_REQUEST_COLUMNS = ("total_requests", "request_count")
_LATENCY_COLUMNS = ("response_time_ms", "avg_response_time")


def _summarise_table(table: DataFrame, with_latency: bool) -> DataFrame:
    requests_per_row = next(
        (col(name) for name in _REQUEST_COLUMNS if name in table.columns), lit(1)
    )
    latency_columns = [
        name for name in _LATENCY_COLUMNS if with_latency and name in table.columns
    ]
    return table.agg(
        count("*").alias("row_count"),
        coalesce(F.sum(requests_per_row), lit(0)).alias("request_total"),
        *[avg(name).alias("mean_response_time") for name in latency_columns],
    )


def table_sizes(
    tables: Mapping[str, DataFrame], name_column: str, with_latency: bool = False
) -> DataFrame:
    """Return one row per table with its name, ``row_count`` and ``request_total``.

    ``with_latency`` adds ``mean_response_time``, an unweighted mean over the table's rows.
    """
    summaries = [
        _summarise_table(table, with_latency).select(lit(name).alias(name_column), "*")
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, summaries)
