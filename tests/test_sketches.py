"""Tests that approximate results stay within their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from logloom.operators import sketches
from logloom.queries import estimates, layers
from logloom.queries.inputs import SILVER_SQL, silver
from tests.support import collect_row_counts, run_sql


@pytest.fixture(params=["site_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_approx_unique_ips_are_within_five_percent(spark, data_dir):
    expected = {
        (period, start, country): (request_count, ip_count)
        for period in ("day", "week", "month")
        for start, country, request_count, ip_count in exact(
            data_dir,
            f"""SELECT date_trunc('{period}', date)::DATE, country, count(*), count(DISTINCT ip_address)
                FROM {SILVER_SQL} GROUP BY ALL""",
        )
    }
    estimated = {
        row[:3]: row[3:]
        for row in estimates.approx_unique_ips(spark, data_dir).collect()
    }
    assert estimated.keys() == expected.keys()
    for key, (request_count, ip_count) in expected.items():
        assert estimated[key][0] == request_count
        assert abs(estimated[key][1] - ip_count) <= max(2, 0.05 * ip_count)


def test_approx_unique_ips_stay_accurate_at_high_cardinality(spark):
    requests_df = spark.range(600_000).selectExpr(
        "DATE'2024-12-02' + int(id % 7) AS date",
        "'NL' AS country",
        "string(id % 200000) AS ip_address",
    )
    daily_df = sketches.daily_address_sketches(requests_df)
    assert max(len(row.addresses) for row in daily_df.collect()) < 17_000
    weekly_row = (
        sketches.unique_ips_by_period(daily_df).filter("period = 'week'").first()
    )
    assert weekly_row.unique_ips == pytest.approx(200_000, rel=0.05)


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    latency_sql = f"SELECT endpoint, list(response_time_ms) FROM {SILVER_SQL} WHERE response_time_ms IS NOT NULL GROUP BY 1"
    latencies = dict(exact(data_dir, latency_sql))
    rows = sketches.approx_latency_percentiles(
        silver(spark, data_dir).repartition(5)
    ).collect()
    assert {row.endpoint: row.request_count for row in rows} == {
        path: len(ms) for path, ms in latencies.items()
    }
    for row in rows:
        values = latencies[row.endpoint]
        assert row.p50 <= row.p95 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) / len(values)
                <= quantile + 0.005
            )
            assert (
                sum(value <= estimate for value in values) / len(values)
                >= quantile - 0.005
            )


def test_heavy_hitters_have_full_recall_and_bounded_count_error(spark, data_dir):
    [(total,)] = exact(data_dir, f"SELECT count(*) FROM {SILVER_SQL}")
    exact_counts = {
        (name, item): count
        for name in ("ip_address", "endpoint", "user_agent")
        for item, count in exact(
            data_dir, f"SELECT {name}, count({name}) FROM {SILVER_SQL} GROUP BY 1"
        )
    }
    rows = sketches.heavy_hitters(silver(spark, data_dir).repartition(5)).collect()
    estimated_counts = {row[:2]: row.estimated_count for row in rows}
    assert len(estimated_counts) == len(rows)
    assert {
        key for key, count in exact_counts.items() if count > 0.005 * total
    } <= estimated_counts.keys()
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.004 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000).selectExpr(
        "CASE WHEN id % 190 = 0 THEN 'heavy' WHEN id % 260 = 1 THEN 'light' ELSE string(id) END AS value"
    )
    [heavy_hitter] = sketches.heavy_hitters(df, ["value"]).collect()
    assert heavy_hitter.item == "heavy"
    assert abs(heavy_hitter.estimated_count - 300_000 / 190) <= 300


def test_sample_keeps_all_requests_for_ten_percent_of_ips(spark, site_data):
    valid_rows = exact(
        site_data,
        'FROM web_logs WHERE (ip_address || endpoint || "timestamp") IS NOT NULL',
    )
    sample = collect_row_counts(estimates.visitor_sample(spark, site_data))
    sampled_ips = {row[1] for row in sample}
    all_ips = {row[1] for row in valid_rows}
    assert sample == Counter(row for row in valid_rows if row[1] in sampled_ips)
    assert abs(len(sampled_ips) - len(all_ips) / 10) <= 1.5 * math.sqrt(len(all_ips))

    ips_df = spark.createDataFrame([(ip,) for ip in all_ips], "ip_address string")
    assert {
        row.ip_address for row in sketches.sample_addresses(ips_df).collect()
    } == sampled_ips
    assert {
        row.ip_address for row in sketches.sample_addresses(ips_df, seed=1).collect()
    } != sampled_ips


def test_preview_returns_ten_source_rows(spark, data_dir):
    preview = collect_row_counts(layers.bronze_preview(spark, data_dir))
    assert preview.total() == 10
    assert preview <= Counter(exact(data_dir, "FROM web_logs"))
