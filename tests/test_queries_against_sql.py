"""Tests that each query returns the same rows as its reference SQL, where defined."""

from __future__ import annotations

import inspect

import pytest

from logloom.cli import all_queries
from tests.support import assert_matches_sql

QUERIES = all_queries()
SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.mark.parametrize("name", [name for name in QUERIES if SQL_BY_QUERY[name]])
@pytest.mark.parametrize("data", ["site_data", "awkward_data", "empty_data"])
def test_query_matches_reference_sql(spark, request, data, name):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL_BY_QUERY[name])


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES if not SQL_BY_QUERY[name] and name != "traffic_forecast"],
)
def test_query_without_sql_returns_no_rows_for_empty_input(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("traffic_by_hour", ["hour_of_day"], False),
        ("traffic_by_hour_type", ["hour_of_day", "endpoint_type"], False),
        ("daily_trends", ["date"], False),
        ("endpoint_stats", ["total_requests"], True),
        ("endpoint_performance", ["total_requests"], True),
        ("geo_analysis", ["total_requests"], True),
        ("status_distribution", ["count"], True),
        ("top_ips", ["request_count"], True),
        ("top_ten_ips", ["request_count"], True),
        ("anomalies_3x_mean", ["error_rate"], True),
        ("anomalies_2sigma", ["error_rate", "avg_response_time"], True),
    ],
)
def test_report_is_sorted(spark, awkward_data, name, columns, descending):
    values = [
        [row[column] for column in columns]
        for row in QUERIES[name](spark, awkward_data).collect()
    ]
    assert len(values) > 1
    assert values == sorted(values, reverse=descending)
