"""Tests that operators that slice skewed keys return the same result regardless of slice boundaries."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, spark_partition_id

from logloom.operators import latency, navigation, security, sliced, visits
from logloom.queries.health import PEAK_CONCURRENCY_SQL
from logloom.queries.inputs import silver
from logloom.queries.security import (
    BANDWIDTH_CONCENTRATION_SQL,
    CLIENT_ERROR_STREAKS_SQL,
    REQUEST_BURSTS_SQL,
)
from logloom.queries.visits import (
    ENDPOINT_TRANSITIONS_SQL,
    ERROR_RETRIES_SQL,
    PURCHASE_FUNNEL_SQL,
)
from logloom.session import session_setting
from tests.support import (
    assert_matches_sql,
    at,
    make_request,
    collect_row_counts,
    run_sql,
    make_silver_df,
)


@pytest.mark.parametrize("slice_seconds", [7, 86_400])
@pytest.mark.parametrize(
    ("operator", "sql"),
    [
        pytest.param(security.request_bursts, REQUEST_BURSTS_SQL, id="bursts"),
        pytest.param(latency.peak_concurrency, PEAK_CONCURRENCY_SQL, id="concurrency"),
        pytest.param(visits.funnel, PURCHASE_FUNNEL_SQL, id="funnel"),
        pytest.param(visits.error_retries, ERROR_RETRIES_SQL, id="retries"),
    ],
)
def test_result_is_independent_of_slice_length(
    spark, awkward_data, operator, sql, slice_seconds
):
    assert run_sql(awkward_data, sql).num_rows > 1
    assert_matches_sql(
        operator(silver(spark, awkward_data), slice_seconds=slice_seconds),
        awkward_data,
        sql,
    )


@pytest.mark.parametrize("ranges", [1, 3, 97])
@pytest.mark.parametrize(
    ("operator", "sql"),
    [
        pytest.param(
            security.client_error_streaks, CLIENT_ERROR_STREAKS_SQL, id="streaks"
        ),
        pytest.param(
            security.bandwidth_concentration,
            BANDWIDTH_CONCENTRATION_SQL,
            id="bandwidth",
        ),
        pytest.param(
            navigation.endpoint_transitions, ENDPOINT_TRANSITIONS_SQL, id="transitions"
        ),
    ],
)
def test_result_is_independent_of_range_partition_count(
    spark, awkward_data, operator, sql, ranges
):
    assert run_sql(awkward_data, sql).num_rows > 1
    with session_setting(spark, "spark.sql.shuffle.partitions", str(ranges)):
        assert_matches_sql(
            operator(silver(spark, awkward_data).repartition(3)), awkward_data, sql
        )


@pytest.mark.parametrize("time", ["id", "0"], ids=["one busy key", "exact copies"])
def test_hot_key_is_split_across_range_partitions(spark, time):
    skewed_df = spark.range(240_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", f"{time} AS time"
    )
    partition_ids_df = sliced.with_range_slices(skewed_df, ["key", "time"]).select(
        spark_partition_id().alias("task")
    )
    assert max(collect_row_counts(partition_ids_df).values()) < 240_000 / 5


@pytest.mark.parametrize("ranges", [1, 40])
def test_previous_value_propagates_across_range_partitions(spark, ranges):
    sparse_df = spark.range(600).selectExpr("id", "if(id % 100 = 99, id, NULL) AS mark")
    df = sparse_df.selectExpr("*", "if(id % 3 = 0, NULL, id % 7) AS key")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(*sliced.FRAME_BEFORE_CURRENT_ROW)
    )
    with session_setting(spark, "spark.sql.shuffle.partitions", str(ranges)):
        actual = collect_row_counts(
            sliced.with_previous(df, ["key"], ["id"], col("mark"))
        )
    assert actual == collect_row_counts(
        df.withColumn("previous", last("mark", True).over(preceding_window))
    )


def test_group_totals_match_window_sum_for_large_and_small_groups(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, -1, id % 40) AS key", "id")
    expected_df = df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    actual_df = sliced.with_group_totals(
        df, ["key"], "id", large_groups=3, total=F.sum("id")
    )
    assert collect_row_counts(actual_df) == collect_row_counts(expected_df)


def test_gap_of_exactly_thirty_minutes_does_not_end_session(spark):
    timestamps = {"/a": at(0), "/b": at(1800), "/c": at(3600, microseconds=1)}
    logs_df = make_silver_df(
        spark,
        [make_request(endpoint=path, timestamp=t) for path, t in timestamps.items()],
    )
    sessions = collect_row_counts(
        visits.visitor_sessions(logs_df),
        "entry_endpoint",
        "exit_endpoint",
        "request_count",
    )
    assert set(sessions) == {("/a", "/b", 2), ("/c", "/c", 1)}
    assert navigation.moves(logs_df).collect() == [("/a", "/b", 1)]


def test_burst_window_excludes_its_lower_bound(spark):
    rows = [
        make_request(ip_address=ip, timestamp=at(offset))
        for ip, last_offset in (("inside", 629.999), ("outside", 630))
        for offset in [570] * 20 + [last_offset]
    ]
    assert security.request_bursts(make_silver_df(spark, rows)).collect() == [
        ("inside", 21, at(629.999), 1)
    ]


def test_funnel_steps_require_strictly_increasing_timestamps(spark):
    journeys = {
        "in order": (0, 599, 600, 5000),
        "tied": (0, 1, 1, 2),
        "backwards": (3, 2, 1, 0),
    }
    rows = [
        make_request(ip_address=visitor, endpoint=step, timestamp=at(offset))
        for visitor, offsets in journeys.items()
        for step, offset in zip(visits.PURCHASE_STEPS, offsets)
    ]
    funnel_df = visits.funnel(make_silver_df(spark, rows)).select("step", "visitors")
    assert dict(funnel_df.collect()) == {1: 3, 2: 2, 3: 1, 4: 1}
