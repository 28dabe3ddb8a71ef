"""Tests for the incident, change and visit reports, using inputs small enough to verify by hand."""

from __future__ import annotations

from pytest import approx

from logloom.operators import (
    changes,
    hotspots,
    incidents,
    navigation,
    quality,
    routes,
    security,
    spikes,
    visits,
)
from tests.support import (
    at,
    make_delivery,
    make_input_df,
    make_requests,
    make_request,
    collect_row_counts,
    make_silver_df,
)


def make_site_routes_df(spark, *services: str):
    return make_input_df(
        spark,
        "site_routes",
        [{"path_prefix": f"/{service}", "service": service} for service in services],
    )


def test_incident_spans_midnight_and_reports_worst_route(spark):
    rows = [
        make_request(
            timestamp=at(hours=11), ip_address="a", endpoint="/item/1", status_code=500
        ),
        make_request(
            timestamp=at(hours=12), ip_address="a", endpoint="/item/2", status_code=None
        ),
        make_request(
            timestamp=at(hours=12), ip_address="b", endpoint="/basket", status_code=503
        ),
        make_request(timestamp=at(hours=12), ip_address="served"),
        make_request(timestamp=at(hours=13), ip_address="too rare", status_code=500),
        *make_requests(19, timestamp=at(hours=13)),
    ]
    silver_df = make_silver_df(spark, rows)
    assert incidents.error_incidents(silver_df).collect() == [
        ("WEB", at(hours=11), at(hours=13), 4, 3, 100)
    ]
    assert incidents.incident_impact(silver_df).collect() == [
        ("WEB", at(hours=11), 3, 2, 2, "/item/{id}", 2)
    ]


def test_column_profile_counts_distinct_values_per_column_using_native_types(spark):
    schema = "index string, count string, share double, raw binary, tags array<string>, unused int"
    rows = [
        *[("a", "a", 0.0, b"\xfe", ["a, b"], None)] * 2,
        ("A", "a", -0.0, b"\xff", ["a", "b"], None),
        ("", "\u00e9", float("nan"), b"", [None], None),
        ("a ", "e\u0301", float("nan"), None, ["null"], None),
        (None,) * 6,
    ]
    df = spark.createDataFrame(rows, schema)
    expected_counts = [(5, 4), (5, 3), (5, 2), (4, 3), (5, 4), (0, 0)]
    column_positions = [
        (name, position) for position, name in enumerate(df.columns, start=1)
    ]
    assert quality.column_profile(df).collect() == [
        (*column, 6, *counts, False)
        for column, counts in zip(column_positions, expected_counts)
    ]
    assert quality.column_profile(df.limit(0)).collect() == [
        (*column, 0, 0, 0, True) for column in column_positions
    ]


def test_slowdown_requires_high_median_latency_and_minimum_request_count(spark):
    hourly_latencies = [[100] * 5] * 5 + [
        [100, 100, 100, 9000, 9000],
        [300] * 5,
        [301] * 5,
        [800] * 6,
        [9000] * 4 + [None],
    ]
    rows = [
        make_request(timestamp=at(hours=hour), response_time_ms=ms)
        for hour, latencies in enumerate(hourly_latencies)
        for ms in latencies
    ]
    slowdowns_df = incidents.slowdown_incidents(
        make_silver_df(spark, rows), make_site_routes_df(spark)
    )
    assert slowdowns_df.collect() == [(None, at(hours=7), at(hours=9), 11, 800, 100)]


def test_spike_is_attributed_by_growth_not_volume(spark):
    rows = [
        make_request(timestamp=at(days=day), ip_address="regular")
        for day in range(10)
        for _ in range(30)
    ]
    rows += make_requests(10, ip_address="runaway", endpoint="/item/7")
    assert {
        row.dimension: row[3:]
        for row in spikes.spike_causes(make_silver_df(spark, rows)).collect()
    } == {
        "ip_address": ("runaway", 10, 1, 100),
        "route": ("/item/{id}", 10, 1, 100),
        "agent_family": ("Browser", 40, 31, 100),
        "country": ("NL", 40, 31, 100),
    }


def test_first_delivery_is_compared_with_all_valid_stored_versions(spark):
    stored_rows = [
        make_request(log_id=log_id, country=country)
        for log_id in "abc"
        for country in (None, "NL")
    ]
    stored_rows.append(make_request(log_id="broken", endpoint=None))
    deliveries = [
        make_delivery(log_id=log_id, country=country)
        for log_id, country in zip("abc", (None, "NL", ""))
    ]
    deliveries += [
        make_delivery(log_id="broken"),
        make_delivery(log_id="a", timestamp=None),
    ]
    outcomes_df = quality.delivery_outcomes(
        make_input_df(spark, "log_deliveries", deliveries),
        make_input_df(spark, "web_logs", stored_rows),
    )
    assert {row.outcome: row[2:] for row in outcomes_df.collect()} == {
        "RESEND": (2, 2),
        "CORRECTION": (1, 1),
        "NEW": (1, 1),
        "INVALID": (1, 1),
    }


def test_later_delivery_is_compared_with_previous_valid_delivery(spark):
    versions = [
        {},
        {},
        {"status_code": 500},
        {"endpoint": None},
        {"status_code": 500},
        {},
        {"timestamp": at(1e-6)},
    ]
    deliveries = [
        make_delivery(log_id="a", received_at=at(days=day), **overrides)
        for day, overrides in enumerate(versions)
    ]
    outcomes_df = quality.delivery_outcomes(
        make_input_df(spark, "log_deliveries", deliveries[::-1]),
        make_input_df(spark, "web_logs", []),
    )
    assert [row.outcome for row in sorted(outcomes_df.collect())] == [
        "NEW",
        "RESEND",
        "CORRECTION",
        "INVALID",
        "RESEND",
        "CORRECTION",
        "CORRECTION",
    ]


def test_detects_hotspot_at_minimum_error_count(spark):
    hotspot_fields = {"endpoint": "/pay", "user_agent": "Old/1"}
    rows = make_requests(3, status_code=500, **hotspot_fields) + make_requests(
        48, **hotspot_fields
    )
    rows += make_requests(9, endpoint="/pay") + make_requests(9, user_agent="Old/1")
    assert hotspots.error_hotspots(make_silver_df(spark, rows)).collect() == [
        (None, None, "/pay", "Old/1", 51, 3)
    ]


def test_error_budget_excludes_errors_outside_rolling_window(spark):
    rows = make_requests(3, endpoint="/shop", status_code=500) + make_requests(
        97, endpoint="/shop"
    )
    rows += [
        make_request(endpoint="/shop", timestamp=at(days=days))
        for days in (27, 28)
        for _ in range(500)
    ]
    empty_objectives_df = make_input_df(spark, "service_objectives", [])
    budget_rows = (
        routes.error_budget(
            make_silver_df(spark, rows),
            make_site_routes_df(spark, "shop"),
            empty_objectives_df,
        )
        .sort("date")
        .collect()
    )
    assert [row.burn_rate for row in budget_rows] == approx([3, 0, 0])
    assert [row.budget_left_pct for row in budget_rows] == approx([-200, 50, 100])


def test_error_budget_uses_latest_objective_per_service(spark):
    services = ("strict", "withdrawn", "flawless")
    rows = [
        make_request(endpoint=f"/{service}", status_code=status)
        for service in services
        for status in [500] + [200] * 99
    ]
    slo_targets = [
        ("strict", 9000),
        ("strict", 9950),
        ("withdrawn", 9990),
        ("withdrawn", None),
        ("flawless", 10_000),
    ]
    objectives = [
        {"objective_id": n, "service": service, "availability_bp": bp}
        for n, (service, bp) in enumerate(slo_targets)
    ]
    objectives = make_input_df(spark, "service_objectives", objectives)
    budget_df = routes.error_budget(
        make_silver_df(spark, rows), make_site_routes_df(spark, *services), objectives
    )
    assert {
        row.service: (row.availability_bp, row.burn_rate, row.budget_left_pct)
        for row in budget_df.collect()
    } == {
        "strict": (9950, 2, -100),
        "withdrawn": (9900, 1, 0),
        "flawless": (10_000, None, None),
    }


def test_latency_effects_sum_to_change_in_mean(spark):
    before = {"/steady": (2, 100), "/slower": (1, 100), "/gone": (1, 500)}
    after = {"/steady": (1, 100), "/slower": (1, 300), "/new": (2, 800)}
    rows = [
        make_request(endpoint=endpoint, timestamp=at(days=days), response_time_ms=ms)
        for days, traffic in ((0, before), (7, after))
        for endpoint, (count, ms) in traffic.items()
        for _ in range(count)
    ]
    causes_df = changes.latency_change_causes(
        make_silver_df(spark, rows),
        make_site_routes_df(spark, "steady", "slower", "gone"),
    )
    effects = {
        row.service: (row.speed_effect_ms, row.mix_effect_ms)
        for row in causes_df.collect()
    }
    assert effects == {
        "steady": (0, 25),
        "slower": (50, 0),
        "gone": (0, -75),
        None: (0, 300),
    }
    assert sum(map(sum, effects.values())) == 500 - 200


def test_drift_reports_value_with_largest_share_increase(spark):
    rows = (
        make_requests(4)
        + make_requests(1, timestamp=at(days=7))
        + make_requests(3, timestamp=at(days=7), country="")
    )
    drift_df = changes.feed_drift(
        make_silver_df(spark, [*rows, make_request(timestamp=at(days=15))])
    )
    assert {row.dimension: row[2:] for row in drift_df.collect()} == {
        "country": (4, 75, None, 75, 0),
        "status_code": (4, 0, "200", 100, 100),
        "agent_family": (4, 0, "Browser", 100, 100),
    }


def test_polling_detection_distinguishes_script_from_human_across_midnight(spark):
    def make_client_requests(ip_address: str, offsets) -> list[dict]:
        return [
            make_request(
                ip_address=ip_address,
                user_agent=None,
                timestamp=at(offset, hours=11, minutes=50),
            )
            for offset in offsets
        ]

    rows = make_client_requests("script", [60 * n + n % 2 for n in range(21)]) * 2
    rows += make_client_requests("brief", range(0, 1200, 60)) + make_client_requests(
        "person", [5 * n * n for n in range(40)]
    )
    assert security.polling_clients(make_silver_df(spark, rows)).collect() == [
        ("script", None, 60, 20, 100)
    ]


def test_polling_detection_handles_any_interval_and_ignores_browser_asset_loads(spark):
    endpoint_by_interval = {
        0.25: "/api/stock",
        1: "/",
        2: "/api/stock",
        900: "/",
        3600: "/favicon.ico",
        86_400 * 7: "/",
    }
    rows = [
        make_request(
            ip_address=f"{interval}", endpoint=endpoint, timestamp=at(interval * n)
        )
        for interval, endpoint in endpoint_by_interval.items()
        for n in range(25)
    ]
    page_endpoints = ["/catalog", *(f"/static/{n}.png" for n in range(8))]
    rows += [
        make_request(
            ip_address="browser", endpoint=endpoint, timestamp=at(20 * view * view + n)
        )
        for view in range(30)
        for n, endpoint in enumerate(page_endpoints)
    ]
    rows += [
        make_request(ip_address="hasty", timestamp=at(n)) for n in range(60) if n % 4
    ]
    actual = collect_row_counts(
        security.polling_clients(make_silver_df(spark, rows)),
        "ip_address",
        "interval_seconds",
        "pause_count",
    )
    assert actual == {
        (f"{interval}", interval, 24): 1 for interval in endpoint_by_interval
    }


def test_threshold_precision_and_recall_use_latest_review_labels(spark):
    rows = make_requests(2, ip_address="small", status_code=401) + make_requests(
        9, ip_address="big", status_code=401
    )
    rows += make_requests(9, ip_address="cleared", status_code=404) + make_requests(
        9, ip_address="unreviewed", status_code=404
    )
    review_labels = [
        ("small", True),
        ("big", True),
        ("big", None),
        ("cleared", True),
        ("cleared", False),
        ("absent", True),
    ]
    reviews = [
        {
            "review_id": n,
            "ip_address": ip_address,
            "reviewed_at": at(),
            "is_abusive": is_abusive,
        }
        for n, (ip_address, is_abusive) in enumerate(review_labels)
    ]
    silver_df = make_silver_df(spark, rows)
    metrics_df = security.suspicion_thresholds(
        silver_df, make_input_df(spark, "ip_reviews", reviews), [1, 2, 9], [20]
    )
    assert {
        row.more_than: (row.precision_pct, row.recall_pct)
        for row in metrics_df.collect()
    } == {
        1: (approx(200 / 3), 100),
        2: (50, 50),
        9: (None, 0),
    }


def test_visits_are_attributed_to_landing_route(spark):
    rows = [
        make_request(ip_address="leaves", endpoint="/item/1"),
        make_request(ip_address="stays", endpoint="/item/2?from=mail"),
        make_request(
            ip_address="stays", endpoint="/basket", timestamp=at(90), status_code=500
        ),
    ]
    assert visits.landing_pages(make_silver_df(spark, rows)).collect() == [
        ("/item/{id}", 2, 50, 50, 1.5, 45)
    ]


def test_bounce_rate_ignores_assets_and_duplicate_rows(spark):
    rows = [make_request(endpoint="/item/1")] * 2 + [
        make_request(endpoint="/site.css?v=2", timestamp=at(n)) for n in (-1, 1)
    ]
    rows.append(make_request(ip_address="hotlinker", endpoint="/logo.png"))
    assert visits.landing_pages(make_silver_df(spark, rows)).collect() == [
        ("/item/{id}", 1, 100, 0, 1, 0)
    ]


def test_broken_links_are_attributed_to_previous_page_and_probes_are_flagged(spark):
    paths_by_visitor = {
        "reader": ["/help", "/site.css", "/dead", "/help", "/dead"],
        "other reader": ["/help", "/gone.png", "/dead"],
        "scanner": ["/help", "/.secrets", "/backup.tar", "/wp-login"],
    }
    valid_paths = ("/help", "/site.css")
    rows = [
        make_request(
            ip_address=visitor,
            endpoint=path,
            timestamp=at(n),
            status_code=200 if path in valid_paths else 404,
        )
        for visitor, paths in paths_by_visitor.items()
        for n, path in enumerate(paths)
    ]
    assert navigation.broken_links(make_silver_df(spark, rows * 2)).collect() == [
        ("/help", "/dead", 3, 2, 0, False),
        ("/help", "/gone.png", 1, 1, 0, False),
        ("/help", "/.secrets", 1, 1, 1, True),
    ]


def test_broken_link_detection_tolerates_one_off_status_codes(spark):
    responses = [
        ("/", 200),
        ("/dead", 404),
        ("/dead", 404),
        ("/dead", 200),
        ("/probe", 404),
    ]
    responses += [("/", 200), ("/flaky", 404), ("/flaky", 200)]
    rows = [
        make_request(endpoint=path, status_code=status, timestamp=at(n))
        for n, (path, status) in enumerate(responses)
    ]
    assert collect_row_counts(navigation.broken_links(make_silver_df(spark, rows))) == {
        ("/", "/dead", 1, 1, 0, False): 1
    }
