"""Score IP addresses by behaviour to detect abuse, undeclared crawlers and daily anomalies."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    collect_list,
    desc,
    element_at,
    exp,
    lit,
    log,
    map_from_entries,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from logloom.functions.times import timestamp_ntz_literal
from logloom.models.behaviour import FEATURES, behaviour_features
from logloom.operators.security import latest_verdicts
from logloom.sources.storage import run_concurrently
from logloom.workspace import checkpoint

logger = logging.getLogger(__name__)

_REGULARIZATION = 0.01
_TOLERANCE = 1e-4

# Features are ratios or log-scaled, so this width gives at most 1,000 bins per feature.
_BIN_WIDTH = 0.05


def fit_classifier(train_df: DataFrame, label_col: str) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts the boolean ``label_col`` from the behaviour features.

    One low-weight, all-zero example is added per class. It acts as a weak prior and keeps the fit
    well defined when a class has no real examples.
    """
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        *[lit(0.0) for _ in FEATURES], col("id").cast("double"), lit(0.01)
    )
    weighted_df = train_df.select(
        *FEATURES,
        col(label_col).cast("double").alias("target"),
        lit(1.0).alias("weight"),
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(
        labelCol="target", weightCol="weight", regParam=_REGULARIZATION, tol=_TOLERANCE
    )
    return regression.fit(assembler.transform(weighted_df.union(prior_df)))


def with_score(
    model: LogisticRegressionModel, addresses: DataFrame, output_col: str = "score"
) -> DataFrame:
    """Add the predicted probability, as a native column expression, to the output of ``behaviour_features``."""
    terms = [
        col(feature) * float(weight)
        for feature, weight in zip(FEATURES, model.coefficients.toArray())
    ]
    return addresses.withColumn(
        output_col, 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    )


@dataclass(frozen=True)
class AbuseScores:
    """Abuse scores per IP address, the fitted model, and its ROC AUC on the test split.

    ``test_auc`` is ``None`` unless the test split contains both classes.
    """

    scores: DataFrame
    model: LogisticRegressionModel
    test_auc: float | None


def train_abuse_model(
    silver: DataFrame, reviews: DataFrame, test_from: date, model_path: str
) -> AbuseScores:
    """Train an abuse classifier on verdicts before ``test_from``, save it and score every IP address.

    Later verdicts are held out for evaluation. Reload the model with ``LogisticRegressionModel.load``
    to use it in :func:`with_score`.
    """
    split = (
        when(col("label").isNull(), "none")
        .when(col("reviewed_at") < timestamp_ntz_literal(test_from), "train")
        .otherwise("test")
    )
    addresses = checkpoint(
        behaviour_features(silver)
        .join(latest_verdicts(reviews), "ip_address", "left")
        .withColumn("split", split)
    )
    model = fit_classifier(addresses.filter(col("split") == "train"), "label")
    model.write().overwrite().save(model_path)

    scores = with_score(model, addresses).select(
        "ip_address", "label", "split", "score"
    )
    test_df = scores.filter(col("split") == "test").withColumn(
        "label", col("label").cast("double")
    )
    test_auc = None
    if test_df.select("label").distinct().count() == 2:
        test_auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            test_df
        )
    logger.info("area under the ROC curve on the test addresses: %s", test_auc)
    return AbuseScores(scores, model, test_auc)


def undeclared_bot_scores(silver: DataFrame, folds: int = 4) -> DataFrame:
    """Score how closely each IP address resembles those whose requests mostly self-identify as bots.

    Scores are out-of-fold: addresses are hashed into folds, each scored by a model trained on the rest.
    A high score without ``declared_bot`` suggests a crawler that the user-agent rule misses.
    """
    addresses = checkpoint(
        behaviour_features(silver).withColumns(
            {
                "declared_bot": col("bot_requests") * 2 > col("request_count"),
                "fold": pmod(xxhash64("ip_address"), lit(folds)),
            }
        )
    )

    def score_fold(fold: int) -> DataFrame:
        model = fit_classifier(addresses.filter(col("fold") != fold), "declared_bot")
        return with_score(model, addresses.filter(col("fold") == fold), "bot_score")

    fold_scores = run_concurrently(
        silver.sparkSession,
        {f"fold {fold}": partial(score_fold, fold) for fold in range(folds)},
    )
    return reduce(DataFrame.union, fold_scores.values()).select(
        "ip_address", "request_count", "declared_bot", "bot_score"
    )


def daily_anomaly_scores(silver: DataFrame, prior_requests: int = 5) -> DataFrame:
    """Compute an anomaly score per IP address and date from its features' upper-tail probabilities.

    A feature's surprisal is the negative log of the fraction of address-days in the same or a higher
    bin, and the score is their sum (based on Li et al., "ECOD", 2022). ``main_reason`` is the feature
    with the highest surprisal. Ratios are shrunk towards zero by ``prior_requests``, so a single
    failed request scores lower than fifty.
    """
    request_count = col("request_count")
    shrinkage = request_count / (request_count + prior_requests)
    values = [
        col(name) if name.startswith("log_") else col(name) * shrinkage
        for name in FEATURES
    ]
    bins = array(*[(value / _BIN_WIDTH).cast("int") for value in values])
    daily_bins = checkpoint(
        behaviour_features(silver, ["ip_address", "date"]).select(
            "ip_address", "date", request_count, bins.alias("bins")
        )
    )

    feature_window = Window.partitionBy("feature")
    tail_count = F.sum("count").over(feature_window.orderBy(desc("bin")))
    surprisal_by_bin = (
        daily_bins.select(posexplode("bins").alias("feature", "bin"))
        .groupBy("feature", "bin")
        .count()
        .withColumn("surprise", log(F.sum("count").over(feature_window) / tail_count))
        .groupBy("feature")
        .agg(sort_array(collect_list(struct("bin", "surprise"))).alias("entries"))
        .agg(
            sort_array(collect_list(struct("feature", "entries")))["entries"].alias(
                "tables"
            )
        )
        .select(transform("tables", lambda entries: map_from_entries(entries)))
    )
    surprisals = col("surprises")
    top_feature_position = array_position(surprisals, array_max(surprisals)).cast("int")
    return (
        daily_bins.withColumn("tables", surprisal_by_bin.scalar())
        .withColumn(
            "surprises",
            zip_with("tables", "bins", lambda lookup, bin_index: lookup[bin_index]),
        )
        .select(
            "ip_address",
            "date",
            request_count,
            aggregate(surprisals, lit(0.0), lambda acc, x: acc + x).alias(
                "anomaly_score"
            ),
            element_at(lit(list(FEATURES)), top_feature_position).alias("main_reason"),
        )
    )
