"""Tests for model accuracy on held-out data and for data leakage."""

from __future__ import annotations

import math
import random
import statistics
import string
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year
from pytest import approx

from logloom.models import address_scores, clusters, forecast, route_discovery
from logloom.models.behaviour import FEATURES, behaviour_features
from logloom.models.expected_latency import (
    train_latency_model,
    load_latency_model,
    with_expected_ms,
)
from logloom.operators.cleaning import to_silver
from logloom.queries import estimates
from logloom.queries.inputs import SILVER_SQL, silver
from logloom.sources.tables import load
from tests.support import (
    compute_roc_auc,
    assert_matches_sql,
    make_input_df,
    make_request,
    collect_row_counts,
    run_sql,
    make_silver_df,
)

TEST_START_DATE = date(2025, 1, 22)

LABELS_SQL = f"""
WITH verdicts AS (
    SELECT * FROM ip_reviews WHERE is_abusive IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ip_address ORDER BY reviewed_at DESC, review_id DESC) = 1)
SELECT DISTINCT ip_address, is_abusive AS label,
       CASE WHEN reviewed_at < '2025-01-22' THEN 'train' WHEN reviewed_at IS NULL THEN 'none' ELSE 'test' END AS split
FROM {SILVER_SQL} LEFT JOIN verdicts USING (ip_address)"""


def test_abuse_model_generalizes_without_test_label_leakage(spark, site_data, tmp_path):
    requests_df = silver(spark, site_data)
    reviews_df = load(spark, site_data, "ip_reviews")
    trained = address_scores.train_abuse_model(
        requests_df, reviews_df, TEST_START_DATE, f"{tmp_path}/model"
    )
    assert_matches_sql(trained.scores.drop("score"), site_data, LABELS_SQL)

    rows = trained.scores.collect()
    holdout_scores = {
        label: [r.score for r in rows if (r.split, r.label) == ("test", label)]
        for label in (True, False)
    }
    assert trained.test_auc == approx(
        compute_roc_auc(holdout_scores[True], holdout_scores[False])
    )
    assert trained.test_auc >= 0.8

    scores = {row.ip_address: row.score for row in rows}
    rescored_df = address_scores.with_score(
        LogisticRegressionModel.load(f"{tmp_path}/model"),
        behaviour_features(requests_df),
    )
    assert dict(rescored_df.select("ip_address", "score").collect()) == approx(scores)

    flipped_labels_df = reviews_df.withColumn(
        "is_abusive", col("is_abusive") != (col("reviewed_at") >= TEST_START_DATE)
    )
    retrained = address_scores.train_abuse_model(
        requests_df, flipped_labels_df, TEST_START_DATE, f"{tmp_path}/model"
    )
    assert dict(retrained.scores.select("ip_address", "score").collect()) == approx(
        scores, abs=1e-9
    )


def test_bot_scores_detect_declared_bots_by_behaviour(spark, site_data):
    scores_df = estimates.undeclared_bot_scores(spark, site_data)
    expected_sql = f"""SELECT ip_address, count(*) AS request_count, avg(is_bot::INT) > 0.5 AS declared_bot
                   FROM {SILVER_SQL} GROUP BY ALL"""
    assert_matches_sql(scores_df.drop("bot_score"), site_data, expected_sql)
    rows = scores_df.collect()
    bot_scores, non_bot_scores = (
        [row.bot_score for row in rows if row.declared_bot is label]
        for label in (True, False)
    )
    assert compute_roc_auc(bot_scores, non_bot_scores) >= 0.75


def test_behaviour_features_ignore_user_agent(spark, awkward_data):
    requests_df = silver(spark, awkward_data)
    masked_df = to_silver(requests_df.withColumn("user_agent", lit("Other/1")))
    original_features, masked_features = (
        collect_row_counts(behaviour_features(df), "ip_address", *FEATURES)
        for df in (requests_df, masked_df)
    )
    assert original_features == masked_features
    assert all(math.isfinite(value) for row in original_features for value in row[1:])


def test_single_unlabelled_ip_is_scored(spark, tmp_path):
    requests_df = make_silver_df(
        spark, [make_request(status_code=None, bytes_sent=None, user_agent=None)]
    )
    trained = address_scores.train_abuse_model(
        requests_df,
        make_input_df(spark, "ip_reviews", []),
        TEST_START_DATE,
        f"{tmp_path}/model",
    )
    assert trained.test_auc is None
    assert 0 <= trained.scores.first().score <= 1
    assert (
        0
        <= address_scores.undeclared_bot_scores(requests_df, folds=2).first().bot_score
        <= 1
    )


def test_anomaly_scores_detect_abuse_without_labels(spark, site_data):
    daily_scores_df = estimates.ip_anomaly_scores(spark, site_data)
    expected_sql = f"SELECT ip_address, date, count(*) AS request_count FROM {SILVER_SQL} GROUP BY ALL"
    assert_matches_sql(
        daily_scores_df.select("ip_address", "date", "request_count"),
        site_data,
        expected_sql,
    )
    assert {row.main_reason for row in daily_scores_df.collect()} <= set(FEATURES)

    max_score_by_ip = dict(
        daily_scores_df.groupBy("ip_address").agg(F.max("anomaly_score")).collect()
    )
    labels = run_sql(site_data, LABELS_SQL).to_pylist()
    abusive_scores, benign_scores = (
        [max_score_by_ip[row["ip_address"]] for row in labels if row["label"] is label]
        for label in (True, False)
    )
    assert compute_roc_auc(abusive_scores, benign_scores) >= 0.8


@pytest.mark.parametrize("data", ["site_data", "awkward_data"])
def test_clusters_are_compact_and_converged(spark, request, data):
    data_dir = request.getfixturevalue(data)
    clustered_df = estimates.ip_behaviour_clusters(spark, data_dir)
    features_sql = f"""
        SELECT ip_address, avg((endpoint_type = 'API')::INT) AS api_share,
               avg((status_category = 'CLIENT_ERROR')::INT) AS client_error_share, avg(is_bot::INT) AS bot_share,
               count(DISTINCT endpoint) / count(*) AS endpoint_variety
        FROM {SILVER_SQL} GROUP BY ALL"""
    assert_matches_sql(clustered_df.drop("cluster_id"), data_dir, features_sql)

    rows = clustered_df.collect()
    points = np.array([row[1:5] for row in rows])
    cluster_ids = np.array([row.cluster_id for row in rows])
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [points[cluster_ids == cluster].mean(axis=0) for cluster in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), cluster_ids]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert (
        assigned_sq_distances.sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_five_distinct_points_form_five_clusters_despite_skew(spark):
    rows = [make_request(ip_address=f"same {n}") for n in range(300)]
    rows += [
        make_request(ip_address=f"close {size}")
        for size in (200, 201, 202, 203)
        for _ in range(size)
    ]
    clustered_df = clusters.behaviour_clusters(make_silver_df(spark, rows))
    assert sorted(
        row.addresses for row in clusters.cluster_profiles(clustered_df).collect()
    ) == [1, 1, 1, 1, 300]


def test_forecast_beats_previous_week_baseline_without_leakage(spark, site_data):
    rows = estimates.traffic_forecast(spark, site_data).collect()
    hourly_table = run_sql(
        site_data,
        f"SELECT date_trunc('hour', \"timestamp\"), count(*) FROM {SILVER_SQL} GROUP BY ALL",
    )
    counts = dict(zip(*hourly_table.to_pydict().values()))
    hours = [datetime(2025, 1, 1) + timedelta(hours=n) for n in range(168)]
    assert [row[:3] for row in rows] == [
        (h, counts.get(h, 0), counts.get(h - timedelta(days=7), 0)) for h in hours
    ]
    assert sum(abs(row.forecast_requests - row.actual_requests) for row in rows) < sum(
        abs(row.previous_week_requests - row.actual_requests) for row in rows
    )

    history_df = silver(spark, site_data).filter(year("date") < 2025)
    history_only_forecast = forecast.traffic_forecast(
        history_df, date(2024, 12, 9), date(2025, 1, 1)
    ).collect()
    assert [row.forecast_requests for row in history_only_forecast] == approx(
        [row.forecast_requests for row in rows]
    )


def test_forecast_without_history_is_zero(spark, empty_data):
    assert [
        row[1:] for row in estimates.traffic_forecast(spark, empty_data).collect()
    ] == [(0, 0, 0.0)] * 168


def test_expected_latency_beats_median_baseline_on_holdout(spark, site_data):
    scored_df = estimates.expected_latency(spark, site_data)
    from_where_sql = f"FROM {SILVER_SQL} WHERE response_time_ms > 0 AND"
    holdout_sql = f"SELECT log_id, \"timestamp\", endpoint, response_time_ms {from_where_sql} date >= '2025-01-01'"
    assert_matches_sql(scored_df.drop("expected_ms"), site_data, holdout_sql)

    median = run_sql(
        site_data,
        f"SELECT median(response_time_ms) {from_where_sql} date < '2025-01-01'",
    )[0][0].as_py()
    rows = scored_df.collect()
    mean_abs_log_error = statistics.mean(
        abs(math.log(row.expected_ms / row.response_time_ms)) for row in rows
    )
    assert mean_abs_log_error <= 0.8 * statistics.mean(
        abs(math.log(median / row.response_time_ms)) for row in rows
    )


def test_saved_latency_model_scores_unseen_requests(spark, tmp_path):
    train_rows = [
        make_request(endpoint=path, response_time_ms=ms)
        for path, ms in (("/a/1", 10), ("/b/1", 1000))
    ] * 200
    train_latency_model(make_silver_df(spark, train_rows), f"{tmp_path}/model")
    incomplete_request = make_request(
        endpoint="", status_code=None, country=None, user_agent=None, bytes_sent=None
    )
    test_df = make_silver_df(
        spark,
        [
            make_request(endpoint="/a/2"),
            make_request(endpoint="/b/2"),
            incomplete_request,
        ],
    )
    scored_df = with_expected_ms(
        load_latency_model(spark, f"{tmp_path}/model"), test_df
    ).select("endpoint", "expected_ms")
    assert dict(scored_df.collect()) == approx(
        {"/a/2": 10, "/b/2": 1000, "": 100}, rel=0.1
    )


def test_latency_model_learns_all_routes_at_high_cardinality(spark, tmp_path):
    train_rows = [
        make_request(endpoint=f"/page/r{n}", country=country)
        for n in range(1500)
        for country in ("NL", "SE", "JP")
    ]
    train_rows += [make_request(endpoint="/page/export", response_time_ms=20_000)] * 300
    model = train_latency_model(make_silver_df(spark, train_rows), f"{tmp_path}/model")
    assert model["route"].count() == 1501

    test_df = make_silver_df(
        spark,
        [make_request(endpoint=f"/page/{name}") for name in ("export", "r7", "unseen")],
    )
    predictions = dict(
        with_expected_ms(model, test_df).select("endpoint", "expected_ms").collect()
    )
    assert predictions == approx(
        {"/page/export": 20_000, "/page/r7": 100, "/page/unseen": 100}, rel=0.1
    )


def test_route_discovery_recovers_templates_from_generated_urls(spark):
    rng = random.Random(2)

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    url_factories = {
        "/": lambda: "/",
        "/help": lambda: f"/help?q={random_word()}",
        "/api/v2/stock": lambda: "/api/v2/stock",
        "/errors/404": lambda: "/errors/404",
        "/users/me": lambda: "/users/me",
        "/users/{name}": lambda: f"/users/{random_word()}",
        "/guides/{slug}": lambda: "/guides/"
        + "-".join(random_word() for _ in range(rng.randint(2, 4))),
        "/reset/{token}": lambda: f"/reset/a{rng.getrandbits(64):x}7",
        "/shops/{id}/items/{id}/photo.png": lambda: (
            f"/shops/{rng.getrandbits(20)}/items/{rng.getrandbits(9)}/photo.png"
        ),
        "": lambda: "?",
    }
    rows = [
        make_request(endpoint=make_url())
        for make_url in url_factories.values()
        for _ in range(80)
    ]
    templates_df = route_discovery.discover_routes(make_silver_df(spark, rows))
    assert dict(
        templates_df.select("template", "total_requests").collect()
    ) == dict.fromkeys(url_factories, 80)


@pytest.mark.parametrize("data", ["site_data", "awkward_data"])
def test_route_discovery_accounts_for_every_request(spark, request, data):
    data_dir = request.getfixturevalue(data)
    totals_df = estimates.route_template_discovery(spark, data_dir).agg(
        F.sum("total_requests").alias("requests"),
        F.sum("distinct_endpoints").alias("endpoints"),
    )
    expected_sql = f"SELECT count(*) AS requests, count(DISTINCT endpoint) AS endpoints FROM {SILVER_SQL}"
    assert_matches_sql(totals_df, data_dir, expected_sql)
