"""Tests for row-level validation, classification and schema checks."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from logloom import schemas
from logloom.functions import text, times
from logloom.operators import cleaning
from tests.awkward_tables import INVALID_TIMESTAMPS
from tests.support import at, make_input_df, make_request, collect_row_counts


def labels(df, key_column: str, label_column: str) -> dict:
    return {row[key_column]: row[label_column] for row in df.collect()}


def evaluate(spark, function, values, data_type: str = "string") -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


@pytest.mark.parametrize(
    ("column", "label", "expected"),
    [
        (
            "status_code",
            "status_category",
            {
                -1: "SUCCESS",
                299: "SUCCESS",
                300: "REDIRECT",
                399: "REDIRECT",
                400: "CLIENT_ERROR",
                499: "CLIENT_ERROR",
                500: "SERVER_ERROR",
                None: "SERVER_ERROR",
            },
        ),
        (
            "response_time_ms",
            "performance_class",
            {499: "FAST", 500: "NORMAL", 1999: "NORMAL", 2000: "SLOW", None: "SLOW"},
        ),
        (
            "endpoint",
            "endpoint_type",
            {
                "/api/x": "API",
                "/api": "WEB",
                "/v1/api/x": "WEB",
                "/API/x": "WEB",
                "/administrator": "ADMIN",
                "": "WEB",
            },
        ),
        ("user_agent", "is_bot", {"SomeBot/1": True, "somebot/1": False, None: False}),
    ],
)
def test_to_silver_classifies_requests(spark, column, label, expected):
    silver_df = cleaning.to_silver(
        make_input_df(
            spark, "web_logs", [make_request(**{column: value}) for value in expected]
        )
    )
    assert labels(silver_df, column, label) == expected


def test_access_logs_use_separate_classification_rules(spark):
    rows = [
        {
            "timestamp": "2024-12-01 10:00:00",
            "endpoint": endpoint,
            "status_code": status,
        }
        for endpoint, status in [
            ("/v1/api/x", 200),
            ("/admin", 301),
            ("/api", 404),
            (None, None),
        ]
    ]
    cleaned_df = cleaning.clean_access_logs(make_input_df(spark, "access_logs", rows))
    assert set(
        collect_row_counts(
            cleaned_df,
            "endpoint",
            "endpoint_type",
            "status_category",
            "hour_of_day",
            "day_of_week",
        )
    ) == {
        ("/v1/api/x", "API", "success", 10, 1),
        ("/admin", "WEB", "redirect", 10, 1),
        ("/api", "WEB", "client_error", 10, 1),
        (None, "WEB", "server_error", 10, 1),
    }


def test_cleaning_drops_invalid_timestamps(spark):
    valid_timestamps = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    logs_df = make_input_df(
        spark,
        "access_logs",
        [{"timestamp": value} for value in [*valid_timestamps, *INVALID_TIMESTAMPS]],
    )
    assert (
        labels(cleaning.clean_access_logs(logs_df), "timestamp", "timestamp_parsed")
        == valid_timestamps
    )
    assert cleaning.clean_counts(logs_df).first() == (len(INVALID_TIMESTAMPS) + 2, 2)


def test_every_row_is_either_silver_or_rejected(spark):
    rows = [
        make_request(ip_address="", endpoint=""),
        make_request(timestamp=None, endpoint=None),
        make_request(ip_address=None),
    ]
    logs_df = make_input_df(spark, "web_logs", rows)
    assert list(collect_row_counts(cleaning.to_silver(logs_df), "log_id", "date")) == [
        (rows[0]["log_id"], date(2024, 12, 16))
    ]
    assert labels(cleaning.rejected_web_logs(logs_df), "log_id", "missing_columns") == {
        rows[1]["log_id"]: "timestamp,endpoint",
        rows[2]["log_id"]: "ip_address",
    }


def test_deduplicate_keeps_earliest_row_intact_and_is_idempotent(spark):
    expected_row = make_request(log_id="a", timestamp=at(1), country=None)
    duplicates = [
        make_request(log_id="a", timestamp=None),
        make_request(log_id="a", timestamp=at(2)),
        expected_row | {"ip_address": None},
    ]
    deduplicated_df = cleaning.deduplicate(
        make_input_df(spark, "web_logs", [*duplicates, expected_row, expected_row])
    )
    assert [row.asDict() for row in deduplicated_df.collect()] == [expected_row]
    assert cleaning.deduplicate(deduplicated_df).collect() == deduplicated_df.collect()


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            text.route_template,
            {
                "/1/22/x3/4?a=/5": "/{id}/{id}/x3/{id}",
                "7": "{id}",
                "/5\n": "/5\n",
                "#x?y": "",
            },
        ),
        (
            text.agent_family,
            {
                "  Tool 1/2": "Tool",
                "a/b c": "a",
                "\tTab": "\tTab",
                "/x": None,
                " ": None,
                None: None,
            },
        ),
        (
            text.ipv4_number,
            {
                "1.0.0.2": 2**24 + 2,
                "255.255.255.255": 2**32 - 1,
                "1.0.0.02": None,
                "1.0.0.2\n": None,
            },
        ),
    ],
)
def test_text_functions(spark, function, expected):
    assert evaluate(spark, function, expected) == expected


def test_floor_time_uses_wall_clock_time(spark):
    expected = {
        datetime(2025, 3, 9, 2, 30): datetime(2025, 3, 9, 2),
        datetime(1969, 12, 31, 23, 59, 59, 500_000): datetime(1969, 12, 31, 23),
        datetime(9999, 12, 31, 23, 59, 59): datetime(9999, 12, 31, 23),
    }
    assert (
        evaluate(
            spark,
            lambda timestamp: times.floor_time(timestamp, times.HOUR),
            expected,
            "timestamp_ntz",
        )
        == expected
    )


def test_schema_differences_reports_all_mismatch_types(spark):
    expected_schema = StructType.fromDDL("a int, gone int, b int, c int, d int")
    actual_schema = StructType.fromDDL("a int, c int, b int, d bigint, new int")
    assert [
        str(difference)
        for difference in schemas.schema_differences(actual_schema, expected_schema)
    ] == [
        "gone is missing",
        "new is extra",
        "c is out of order",
        "b is out of order",
        "d is bigint instead of int",
    ]
    assert schemas.schema_differences(expected_schema, expected_schema) == []
