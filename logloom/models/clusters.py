"""Unsupervised clustering of IP addresses by behaviour."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from logloom.operators.tallies import aggregate_requests
from logloom.workspace import checkpoint

logger = logging.getLogger(__name__)

SHARE_FEATURES = ("api_share", "client_error_share", "bot_share", "endpoint_variety")

_MAX_STARTS = 20
_MAX_ITERATIONS = 300


def address_shares(silver: DataFrame) -> DataFrame:
    """Compute each IP address's API, client error, bot and distinct endpoint counts as fractions of its requests."""
    request_count = F.sum("n_requests")
    api_requests = F.sum(
        when(col("endpoint_type") == "API", col("n_requests")).otherwise(0)
    )
    numerators = (api_requests, F.sum("n_client_errors"), F.sum("n_bots"), count("*"))
    return (
        aggregate_requests(
            silver,
            ["ip_address", "endpoint", "endpoint_type"],
            "n_client_errors",
            "n_bots",
        )
        .groupBy("ip_address")
        .agg(
            *[
                (numerator / request_count).alias(name)
                for numerator, name in zip(numerators, SHARE_FEATURES)
            ]
        )
    )


def cluster_profiles(clustered_df: DataFrame) -> DataFrame:
    """Return the address count and centroid of each cluster."""
    means = [avg(name).alias(name) for name in SHARE_FEATURES]
    return (
        clustered_df.groupBy("cluster_id")
        .agg(count("*").alias("addresses"), *means)
        .orderBy("cluster_id")
    )


def behaviour_clusters(
    silver: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each IP address a ``cluster_id`` using k-means, and log the cluster profiles.

    Feature vectors are deduplicated and weighted by address count. If a cluster is empty despite there
    being enough points, the fit is retried with a new seed. Logs a warning if the fit does not converge.
    """
    addresses = checkpoint(address_shares(silver))
    points = checkpoint(addresses.groupBy(*SHARE_FEATURES).count())
    effective_k = min(n_clusters, points.count())
    if effective_k < 2:
        return addresses.withColumn("cluster_id", lit(0))
    assembler = VectorAssembler(inputCols=list(SHARE_FEATURES), outputCol="features")
    k_means = KMeans(
        k=effective_k,
        weightCol="count",
        predictionCol="cluster_id",
        initSteps=3,
        maxIter=_MAX_ITERATIONS,
    )
    for attempt_seed in range(seed, seed + _MAX_STARTS):
        model = k_means.setSeed(attempt_seed).fit(assembler.transform(points))
        if sum(size > 0 for size in model.summary.clusterSizes) == effective_k:
            break
        k_means.setInitMode("random")
    else:
        logger.warning("each of %d starts left a cluster unused", _MAX_STARTS)
    if model.summary.numIter >= _MAX_ITERATIONS:
        logger.warning("the clusters were still moving after %d steps", _MAX_ITERATIONS)
    clustered_df = model.transform(assembler.transform(addresses)).drop("features")
    for profile in cluster_profiles(clustered_df).collect():
        logger.info("%s", profile.asDict())
    return clustered_df
