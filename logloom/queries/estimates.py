"""Queries based on sketches, sampling and ML models, which have no exact SQL equivalent."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logloom.models import address_scores, clusters, forecast, route_discovery
from logloom.models.expected_latency import (
    train_latency_model,
    filter_positive_latency,
    with_expected_ms,
)
from logloom.operators import sketches
from logloom.operators.cleaning import valid_web_logs
from logloom.queries.inputs import silver
from logloom.sources import storage
from logloom.sources.tables import load
from logloom.workspace import new_run_folder


def approx_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IPs per country by day, week and month from stored daily sketches."""
    sketches_df = sketches.daily_address_sketches(silver(spark, data_dir))
    return sketches.unique_ips_by_period(
        storage.store(sketches_df, new_run_folder(spark, "address-sketches"))
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per endpoint."""
    return sketches.approx_latency_percentiles(silver(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IPs, endpoints and user agents that each account for over 0.5% of all requests."""
    return sketches.heavy_hitters(silver(spark, data_dir))


def visitor_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample 10% of IPs deterministically, keeping all their requests so that sessions stay intact."""
    return sketches.sample_addresses(
        valid_web_logs(load(spark, data_dir, "web_logs")), seed=seed
    )


def abusive_ip_scores(
    spark: SparkSession, data_dir: str, test_from: date = date(2025, 1, 22)
) -> DataFrame:
    """Score each IP's likelihood of abuse with a model trained on earlier analyst reviews."""
    reviews_df = load(spark, data_dir, "ip_reviews")
    model_path = new_run_folder(spark, "abuse-model")
    return address_scores.train_abuse_model(
        silver(spark, data_dir), reviews_df, test_from, model_path
    ).scores


def undeclared_bot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how closely each IP's behaviour resembles that of declared bots, regardless of its user agent."""
    return address_scores.undeclared_bot_scores(silver(spark, data_dir))


def ip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's daily anomaly score and top contributing feature, to help detect new kinds of abuse."""
    return address_scores.daily_anomaly_scores(silver(spark, data_dir))


def ip_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IPs into five clusters by behaviour."""
    return clusters.behaviour_clusters(silver(spark, data_dir))


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    train_from: date = date(2024, 12, 9),
    forecast_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Forecast one week of hourly request counts from the preceding weeks, with actuals for comparison."""
    return forecast.traffic_forecast(silver(spark, data_dir), train_from, forecast_from)


def expected_latency(
    spark: SparkSession, data_dir: str, score_from: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict latency for requests on or after ``score_from`` with a model trained on earlier requests."""
    requests_df = filter_positive_latency(silver(spark, data_dir))
    is_training = col("date") < score_from
    model = train_latency_model(
        requests_df.filter(is_training), new_run_folder(spark, "latency-model")
    )
    scored_df = with_expected_ms(model, requests_df.filter(~is_training))
    return scored_df.select(
        "log_id", "timestamp", "endpoint", "response_time_ms", "expected_ms"
    )


def route_template_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer route templates from raw URLs, treating IDs, tokens and slugs as path parameters."""
    return route_discovery.discover_routes(silver(spark, data_dir))
