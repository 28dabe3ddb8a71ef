"""Tests for the physical plan properties that keep queries efficient on large tables."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql.functions import lag

from logloom.cli import all_queries
from logloom.operators import anomalies, quality, routes, sliced
from logloom.plans import medallion
from logloom.queries.inputs import silver
from logloom.sources.tables import load
from tests.support import at, make_input_df, make_request

QUERIES = all_queries()


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a DataFrame and returns its final adaptive query execution (AQE) plan."""

    def explain(df) -> str:
        df.collect()
        capsys.readouterr()
        df.explain()
        # Subqueries have their own "Initial Plan" sections, so use indentation to strip each one.
        return re.sub(
            r"(?m)^(.*)\+- == Initial Plan ==\n(?:\1 .*\n)*",
            "",
            capsys.readouterr().out,
        )

    return explain


def get_columns_per_scan(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("clean_counts", {"timestamp"}),
        ("bronze_profile", {"timestamp"}),
        ("top_ips", {"timestamp", "ip_address", "status_code"}),
        (
            "anomalies_3x_mean",
            {"timestamp", "endpoint", "status_code", "response_time_ms"},
        ),
        (
            "anomalies_2sigma",
            {"timestamp", "ip_address", "endpoint", "status_code", "response_time_ms"},
        ),
        ("active_ips", {"timestamp", "ip_address", "endpoint"}),
        (
            "sigma_clipped_baseline",
            {"timestamp", "ip_address", "endpoint", "response_time_ms"},
        ),
        (
            "purchase_funnel",
            {"timestamp", "ip_address", "endpoint", "status_code", "user_agent"},
        ),
        (
            "dq_report",
            {
                "log_id",
                "timestamp",
                "ip_address",
                "endpoint",
                "status_code",
                "response_time_ms",
            },
        ),
        ("json_field_profile", {"file_path", "raw_line"}),
    ],
)
def test_report_uses_one_pruned_scan_and_no_python_udfs(
    spark, awkward_data, final_plan, name, columns
):
    plan = final_plan(QUERIES[name](spark, awkward_data))
    assert get_columns_per_scan(plan) == [columns]
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


def test_column_profile_aggregates_with_one_key_per_type_and_one_count(
    spark, awkward_data, final_plan
):
    logs_df = load(spark, awkward_data, "web_logs")
    plan = final_plan(quality.column_profile(logs_df))
    aggregates = re.findall(
        r"HashAggregate\(keys=\[([^]]+)\], functions=\[([^]]*)\]", plan
    )
    assert aggregates and len(get_columns_per_scan(plan)) == 1
    for keys, functions in aggregates:
        assert (
            keys.count("#") == 1 + len({dtype for _, dtype in logs_df.dtypes})
            and functions.count("count(") == 1
        )


def test_timestamp_strings_are_parsed_once_per_row(spark, awkward_data, final_plan):
    assert (
        final_plan(QUERIES["processed_data"](spark, awkward_data)).count("RLIKE") == 1
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, awkward_data, final_plan):
    assert "TakeOrderedAndProject(limit=10" in final_plan(
        QUERIES["top_ten_ips"](spark, awkward_data)
    )
    assert re.search(
        "WindowGroupLimit .* 3, Partial",
        final_plan(QUERIES["top_ip_per_country"](spark, awkward_data)),
    )


def test_drilldown_on_stored_silver_uses_partition_pruning_and_predicate_pushdown(
    spark, tmp_path, final_plan
):
    logs_df = make_input_df(
        spark, "web_logs", [make_request(), make_request(timestamp=at(days=1))]
    )
    day = date(2024, 12, 16)
    plan = final_plan(
        anomalies.endpoint_drilldown(
            medallion.load_silver(logs_df, str(tmp_path)), "/", day, day
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*date#\d+ >= 2024-12-16", plan)
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(endpoint,/\)", plan)
    assert "Exchange" not in plan


def test_window_over_range_slices_shuffles_once(spark, awkward_data, final_plan):
    sort_columns = ["ip_address", "timestamp"]
    sliced_df = sliced.with_range_slices(
        silver(spark, awkward_data).select(*sort_columns), sort_columns
    )
    previous_timestamp = lag("timestamp").over(
        sliced.slice_window(["ip_address"]).orderBy("timestamp")
    )
    plan = final_plan(sliced_df.withColumn("previous", previous_timestamp))
    assert plan.count("Exchange") == 1 and "from_json" not in plan


def test_route_lookup_avoids_join_and_shuffle(spark, awkward_data, final_plan):
    plan = final_plan(
        routes.with_route(
            silver(spark, awkward_data), load(spark, awkward_data, "site_routes")
        )
    )
    assert not re.search("Exchange|Join|from_json", plan)
