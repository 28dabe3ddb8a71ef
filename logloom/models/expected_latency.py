"""Model expected latency so that each request can be compared with similar requests.

Each feature has a multiplicative effect on expected latency. The model is one table per feature,
mapping every observed ``value`` to its ``effect`` on log latency. It is fitted with grouped
aggregations and applied with joins, so it scales to any size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    lit,
    log,
    log2,
    struct,
    substring_index,
)

from logloom.functions.classify import FAST_MS
from logloom.functions.text import route_template
from logloom.sources import storage
from logloom.workspace import Materializer, scratch_tables

# Pseudo-count: each effect is shrunk as if this many extra requests had zero residual.
_PRIOR_REQUESTS = 5

# Single-valued feature whose effect is the site-wide intercept.
_SITE = "site"

# One table per feature, so that Spark can tell which are small enough to broadcast.
LatencyModel = Mapping[str, DataFrame]


def _feature_columns() -> dict[str, Column]:
    route = route_template(col("endpoint"))
    features = {
        "section": substring_index(route, "/", 2),
        "route": route,
        "status": col("status_code"),
        "size": floor(log2(greatest("bytes_sent", lit(1)))),
        "country": col("country"),
        "hour": col("hour_of_day"),
    }
    return {
        name: coalesce(value.cast("string"), lit("")).alias(name)
        for name, value in features.items()
    }


def filter_positive_latency(silver: DataFrame) -> DataFrame:
    """Keep requests with a positive response time, as required by the log transform."""
    return silver.filter(col("response_time_ms") > 0)


def _with_effects(df: DataFrame, effects: Mapping[str, DataFrame]) -> DataFrame:
    """Add the effects of the feature values in ``traits`` to ``explained``. Unseen values contribute zero."""
    for feature, table in effects.items():
        lookup_df = table.select(
            col("value").alias("known_value"), col("effect").alias("known_effect")
        )
        df = (
            df.join(lookup_df, col("traits")[feature] == col("known_value"), "left")
            .withColumn(
                "explained", col("explained") + coalesce("known_effect", lit(0))
            )
            .drop(*lookup_df.columns)
        )
    return df


def _partial_residuals(
    group_stats: DataFrame, effects: Mapping[str, DataFrame], *features: str
) -> DataFrame:
    """Group by ``features``, summing ``requests`` and the log-latency residual (``excess``) after all other effects."""
    other_effects = {
        feature: table for feature, table in effects.items() if feature not in features
    }
    residual_sum = F.sum(col("log_ms") - col("requests") * col("explained"))
    grouped = _with_effects(group_stats, other_effects).groupBy(
        *[col("traits")[feature].alias(feature) for feature in features]
    )
    return grouped.agg(
        F.sum("requests").alias("requests"), residual_sum.alias("excess")
    )


def _regularize_effects(residuals: DataFrame, feature: str) -> DataFrame:
    effect = col("excess") / (col("requests") + _PRIOR_REQUESTS)
    return residuals.select(col(feature).alias("value"), effect.alias("effect"))


def _fit_section_and_route_effects(
    route_residuals: DataFrame, materialize: Materializer
) -> dict[str, DataFrame]:
    """Jointly fit section and route effects. Sections are fitted to the residual left by regularized route effects."""
    residual_weight = _PRIOR_REQUESTS / (col("requests") + _PRIOR_REQUESTS)
    weighted_sums = [
        F.sum(col(name) * residual_weight).alias(name)
        for name in ("requests", "excess")
    ]
    section_effects = materialize(
        _regularize_effects(
            route_residuals.groupBy("section").agg(*weighted_sums), "section"
        )
    )
    adjusted_df = route_residuals.join(section_effects, col("section") == col("value"))
    adjusted_df = adjusted_df.withColumn(
        "excess", col("excess") - col("requests") * col("effect")
    )
    return {
        "section": section_effects,
        "route": materialize(_regularize_effects(adjusted_df, "route")),
    }


def train_latency_model(
    silver: DataFrame, model_path: str, n_iterations: int = 2
) -> LatencyModel:
    """Fit the model, save it under ``model_path`` and return the reloaded tables.

    Fits a ridge regression on log latency by backfitting: each iteration refits every feature to the
    residuals of the others. Rare or unseen routes fall back to their section's effect, and unseen
    sections to the site-wide intercept.
    """
    features = _feature_columns()
    with scratch_tables(silver.sparkSession) as materialize:
        group_stats = materialize(
            filter_positive_latency(silver)
            .groupBy(struct(*features.values()).alias("traits"))
            .agg(
                F.sum(log("response_time_ms")).alias("log_ms"),
                count("*").alias("requests"),
            )
        )
        # Without training data, the expected latency defaults to FAST_MS.
        intercept = group_stats.agg(
            coalesce(F.sum("log_ms") / F.sum("requests"), log(lit(FAST_MS)))
        ).first()[0]
        group_stats, effects = group_stats.withColumn("explained", lit(intercept)), {}
        for _ in range(n_iterations):
            path_effects = _fit_section_and_route_effects(
                materialize(
                    _partial_residuals(group_stats, effects, "section", "route")
                ),
                materialize,
            )
            effects |= path_effects
            for feature in (name for name in features if name not in path_effects):
                effects[feature] = materialize(
                    _regularize_effects(
                        _partial_residuals(group_stats, effects, feature), feature
                    )
                )

        effects[_SITE] = silver.sparkSession.range(1).select(
            lit("").alias("value"), lit(intercept).alias("effect")
        )
        return storage.write_all_tables(effects, model_path)


def load_latency_model(spark: SparkSession, model_path: str) -> LatencyModel:
    """Load a model saved by :func:`train_latency_model`."""
    return {
        feature: storage.read_table(spark, f"{model_path}/{feature}")
        for feature in (_SITE, *_feature_columns())
    }


def with_expected_ms(model: LatencyModel, silver: DataFrame) -> DataFrame:
    """Add ``expected_ms``, the predicted latency of each request."""
    features = _feature_columns()
    intercept = model[_SITE].first().effect
    features_df = silver.withColumns(
        {"traits": struct(*features.values()), "explained": lit(intercept)}
    )
    scored_df = _with_effects(
        features_df, {feature: model[feature] for feature in features}
    )
    return scored_df.select(*silver.columns, exp("explained").alias("expected_ms"))
