"""Tests for reports and anomaly rules, using small datasets that can be verified by hand."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql.functions import col, desc
from pytest import approx

from logloom.operators import (
    access_reports,
    anomalies,
    gold,
    latency,
    quality,
    routes,
    security,
)
from logloom.operators.cleaning import clean_access_logs, to_silver
from logloom.sources.tables import load
from tests.support import (
    at,
    make_input_df,
    make_requests,
    make_request,
    collect_row_counts,
    make_silver_df,
)


@pytest.fixture(scope="module")
def six_requests(spark):
    return make_input_df(
        spark,
        "web_logs",
        [
            make_request(ip_address="a", endpoint="/", response_time_ms=100),
            make_request(
                ip_address="a", endpoint="/", response_time_ms=300, status_code=301
            ),
            make_request(
                ip_address="a",
                endpoint="/api/stock",
                response_time_ms=200,
                status_code=404,
            ),
            make_request(ip_address="b", endpoint="/api/stock", response_time_ms=None),
            make_request(
                ip_address="b", endpoint="/basket", response_time_ms=2000, country="SE"
            ),
            make_request(
                ip_address="c",
                endpoint="/admin",
                response_time_ms=7400,
                status_code=500,
                user_agent="SomeBot",
            ),
        ],
    )


def test_access_reports(six_requests):
    clean_df = clean_access_logs(six_requests)
    assert access_reports.traffic_by_hour(clean_df).collect() == [(12, 6, 2000.0, 1)]
    assert access_reports.traffic_by_day_of_week(clean_df).collect() == [
        (2, 6, 2000.0, 1)
    ]
    assert access_reports.endpoint_stats(clean_df).collect() == [
        ("/", "WEB", 2, 200.0, 50.0),
        ("/api/stock", "API", 2, 200.0, 50.0),
        ("/admin", "WEB", 1, 7400.0, 0.0),
        ("/basket", "WEB", 1, 2000.0, 100.0),
    ]
    assert access_reports.top_ips(clean_df, more_than=1).collect() == [
        ("a", 3, 1),
        ("b", 2, 0),
    ]
    assert sorted(access_reports.performance_by_type(clean_df).collect()) == [
        ("API", 2, 200, 0),
        ("WEB", 4, 2450, 25),
    ]
    assert anomalies.endpoints_above_site_mean(clean_df).collect() == [
        ("/admin", 1, 7400.0, 100.0)
    ]


def test_gold_reports(six_requests):
    silver_df = to_silver(six_requests)
    assert gold.kpis(silver_df).first() == (
        6,
        2000.0,
        50.0,
        approx(100 / 6),
        6000,
        6000 / 2**30,
    )
    assert gold.geo_analysis(silver_df).collect() == [
        ("NL", 5, 2000.0, 5000, 20.0, 5000 / 2**20),
        ("SE", 1, 2000.0, 1000, 0.0, 1000 / 2**20),
    ]
    assert dict(
        gold.endpoint_performance(silver_df)
        .select("endpoint", "slow_request_pct")
        .collect()
    ) == {
        "/": 0,
        "/api/stock": 50,
        "/admin": 100,
        "/basket": 100,
    }
    assert anomalies.endpoints_above_peers(silver_df).collect() == [
        ("/admin", "ADMIN", 1, 7400, 7400, 100, "HIGH_ERROR")
    ]


@pytest.mark.parametrize(
    ("subject", "report"),
    [
        ("site", gold.status_distribution),
        ("site", gold.traffic_by_hour_type),
        ("site", gold.geo_analysis),
        ("site", gold.kpis),
        ("site", gold.daily_trends),
        ("endpoints", gold.endpoint_performance),
        ("endpoints", anomalies.endpoints_above_peers),
        ("addresses", gold.busiest_ips),
    ],
)
def test_report_from_shared_aggregates_matches_report_from_silver(
    spark, awkward_data, subject, report
):
    silver_df = to_silver(load(spark, awkward_data, "web_logs"))
    aggregates_df = gold.build_shared_aggregates(
        silver_df, list(gold.AGGREGATION_KEYS), by=["date"]
    )
    assert (
        report(gold.filter_by_subject(aggregates_df, subject)).collect()
        == report(silver_df).collect()
    )


def test_request_thresholds_are_strict(spark):
    sizes = (50, 51, 100, 101)
    rows = [
        make_request(ip_address=str(size), status_code=404 if n < 20 else 200)
        for size in sizes
        for n in range(size)
    ]
    silver_df = make_silver_df(spark, rows)
    assert [row.ip_address for row in access_reports.top_ips(silver_df).collect()] == [
        "101",
        "100",
        "51",
    ]
    assert [row.ip_address for row in gold.busiest_ips(silver_df).collect()] == ["101"]
    assert {row.ip_address for row in security.suspicious_ips(silver_df).collect()} == {
        "51",
        "100",
    }


def test_error_rates_at_threshold_are_not_anomalous(spark):
    rows = [
        make_request(endpoint=str(failures), status_code=500 if n < failures else 200)
        for failures in (7, 8, 14, 15)
        for n in range(140)
    ]
    silver_df = make_silver_df(spark, rows)
    assert [
        row.endpoint for row in anomalies.endpoints_above_site_mean(silver_df).collect()
    ] == ["15"]
    assert [
        row.endpoint for row in anomalies.endpoints_above_peers(silver_df).collect()
    ] == ["15", "14", "8"]


def test_mean_of_exactly_three_times_baseline_is_not_a_regression(spark):
    # In floating point, 21 / 10 is greater than 3 * (7 / 10).
    def make_day(endpoint: str, day: int, total_ms: int) -> list[dict]:
        return [
            make_request(endpoint=endpoint, timestamp=at(days=day), response_time_ms=ms)
            for ms in [total_ms] + [0] * 9
        ]

    rows = [
        *make_day("tie", 0, 7),
        *make_day("tie", 7, 21),
        *make_day("up", 0, 7),
        *make_day("up", 7, 22),
        *make_day("up", 15, 999),
    ]
    assert [
        row.endpoint
        for row in latency.latency_regressions(make_silver_df(spark, rows)).collect()
    ] == ["up"]


def test_value_at_z_score_threshold_is_not_an_outlier(spark):
    # With three equal values, a different fourth value is always 1.5 sample standard deviations from the mean.
    silver_df = make_silver_df(
        spark,
        make_requests(3, response_time_ms=2_000_000_001)
        + make_requests(1, response_time_ms=2_000_000_008),
    )
    assert latency.response_outliers(silver_df, deviations=1.5).count() == 0
    assert [
        row.z_score
        for row in latency.response_outliers(silver_df, deviations=1.499).collect()
    ] == [approx(1.5)]


def test_slow_takes_precedence_over_high_error_and_mean_rounds_half_up(spark):
    rows = [make_request(endpoint=f"/{n}") for n in range(20)]
    rows += make_requests(199, endpoint="/slow", response_time_ms=9000, status_code=500)
    rows += make_requests(1, endpoint="/slow", response_time_ms=9001)
    assert anomalies.endpoints_above_peers(make_silver_df(spark, rows)).collect() == [
        ("/slow", "WEB", 200, 9000.01, 9000.0, 99.5, "SLOW")
    ]


def test_sigma_clipping_matches_iterative_outlier_removal(spark):
    rng = random.Random(3)
    samples = {
        f"{n}": [int(rng.paretovariate(0.9) * 20) for _ in range(rng.randrange(2, 400))]
        for n in range(40)
    }
    rows = [
        make_request(endpoint=name, response_time_ms=value)
        for name, values in samples.items()
        for value in values
    ]
    baselines_df = latency.sigma_clipped_baseline(
        make_silver_df(spark, rows).withColumn("endpoint_type", col("endpoint"))
    )

    expected = {}
    for name, values in samples.items():
        inliers = values
        while max(inliers) > (
            threshold := statistics.mean(inliers) + 3 * statistics.stdev(inliers)
        ):
            inliers = [value for value in inliers if value <= threshold]
        stats = (
            len(inliers),
            len(values) - len(inliers),
            statistics.mean(inliers),
            statistics.stdev(inliers),
            max(inliers),
        )
        expected[name] = approx(stats)
    assert {row[0]: row[1:] for row in baselines_df.collect()} == expected


@pytest.mark.parametrize(
    "extra_routes", [[], ["", "/ap", "/caf", "/a/٣", *(f"/{n}/2" for n in range(5000))]]
)
def test_longest_prefix_match_with_small_and_large_route_tables(
    spark, awkward_data, extra_routes
):
    extra_df = make_input_df(
        spark,
        "site_routes",
        [{"path_prefix": prefix, "service": "other"} for prefix in extra_routes],
    )
    routes_df = load(spark, awkward_data, "site_routes").union(extra_df)
    longest_first = sorted(
        routes_df.collect(), key=lambda route: -len(route.path_prefix)
    )
    endpoints_df = load(spark, awkward_data, "web_logs").select("endpoint").distinct()
    for endpoint, *actual in routes.with_route(endpoints_df, routes_df).collect():
        matches = (
            route
            for route in longest_first
            if endpoint is not None and endpoint.startswith(route.path_prefix)
        )
        assert tuple(actual) == next(matches, (None, None, None))


def test_rule_report_checks_expected_row_count(six_requests):
    for expected_rows, expected_result in ((6, (6, 0, True)), (10, (6, 4, False))):
        report_df = quality.rule_report(six_requests, expected_rows=expected_rows)
        assert {row[0]: row[1:] for row in report_df.collect()}[
            "row_count"
        ] == expected_result


def test_table_difference_counts_duplicates_and_ignores_order(spark):
    left_df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "n int, s string")
    right_df = spark.createDataFrame([(2, "x"), (1, None), (3, "")], "n int, s string")
    assert set(collect_row_counts(quality.table_difference(left_df, right_df))) == {
        (1, None, 2, 1),
        (3, "", 0, 1),
    }
    assert quality.table_difference(left_df, left_df.orderBy(desc("n"))).isEmpty()
