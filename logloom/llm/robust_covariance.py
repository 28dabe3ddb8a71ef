"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using only DataFrame operations.

A cohort's estimate is the mean and covariance of the fixed-size subset of its points with the smallest
covariance determinant. It is found by concentration steps (C-steps): each selects the points nearest to
the current estimate, which never increases the determinant (Rousseeuw and Van Driessen, 1999). Each step
is one aggregation over all points, so no cohort is sampled, sorted or collected into a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, count

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    least,
    lit,
    log2,
    percentile,
    posexplode,
    rint,
    row_number,
    sort_array,
    struct,
)

from logloom.llm.corpus import join_salted
from logloom.workspace import Materializer

# Broadcast the estimates (under 1 KiB each) for up to this many cohorts. Above that, use a salted join.
_BROADCAST_COHORTS = 20_000

# Points are ranked by binned squared distance. Each bin is about 1 percent wide.
_BINS_PER_DOUBLING = 64

# Points within this quantile of the raw estimate are used for the final, more precise estimate.
_REWEIGHTING_QUANTILE = 0.975


def chi_squared_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-squared CDF at ``x``, using the series expansion of the incomplete gamma function."""
    shape, half_x, total = dof / 2, x / 2, 0.0
    for k in count():
        term = math.exp(
            (shape + k) * math.log(half_x) - half_x - math.lgamma(shape + k + 1)
        )
        total += term
        if k > half_x and term < 1e-17:
            return total


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert the chi-squared CDF with ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_squared_cdf(mid, dof) < probability else (low, mid)
        )
    return high


class CohortEstimator:
    """MCD estimator for ``points`` with columns ``cohort``, ``point`` (an array of doubles) and ``salt_key``.

    The squares of ``min_stddevs`` are added to the covariance diagonal. This keeps the matrix invertible
    when most of a cohort has the same value (Boudt, Rousseeuw, Vanduffel and Verdonck, 2020).
    """

    def __init__(
        self,
        points: DataFrame,
        n_cohorts: int,
        min_stddevs: Sequence[float],
        support: float,
    ):
        self._points, self._n_cohorts = points, n_cohorts
        self._floors = [stddev**2 for stddev in min_stddevs]
        self._support = support
        self._axes = range(len(min_stddevs))
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        self._moments = {"n": "1D"} | {f"s{i}": f"point[{i}]" for i in self._axes}
        self._moments |= {
            f"s{i}_{j}": f"point[{i}] * point[{j}]" for i, j in self._pairs
        }

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of ``point``. Rows must already be joined to an estimate."""
        terms = (
            f"{1 + (i != j)} * precision[{i * len(self._axes) + j}] * (point[{i}] - center[{i}])"
            f" * (point[{j}] - center[{j}])"
            for i, j in self._pairs
        )
        return expr(" + ".join(terms))

    def with_estimates(self, df: DataFrame, estimates: DataFrame) -> DataFrame:
        """Left-join ``df`` to ``estimates`` on ``cohort``."""
        if self._n_cohorts <= _BROADCAST_COHORTS:
            return df.join(broadcast(estimates), "cohort", "left")
        return join_salted(df, estimates, "cohort", spread_by="salt_key")

    def raw_estimates(
        self, keep: Materializer, tolerance: float = 0.01, max_steps: int = 30
    ) -> DataFrame:
        """Return ``center``, ``precision`` and ``log_det`` per ``cohort``, from the better of two initializations.

        Iterate until no determinant decreases by more than the relative ``tolerance``, up to ``max_steps`` times.
        """
        estimates = keep(self._starts())
        for step in range(max_steps):
            observation, previous = Observation(), estimates
            gain = coalesce(
                F.max(col("previous_log_det") - col("log_det")), lit(0.0)
            ).alias("gain")
            estimates = keep(
                self._concentrated(estimates)
                .observe(observation, gain)
                .drop("previous_log_det")
            )
            keep.release(previous)
            # Initial estimates are not fitted to a subset, so the first gain cannot indicate convergence.
            if step > 0 and observation.get["gain"] <= tolerance:
                break
        is_best = (
            row_number().over(
                Window.partitionBy("cohort").orderBy(F.round("log_det", 9), "start")
            )
            == 1
        )
        return (
            estimates.withColumn("best", is_best).filter("best").drop("best", "start")
        )

    def reweighted(self, raw_estimates: DataFrame) -> DataFrame:
        """Refit the estimates on all points that are inliers under ``raw_estimates``."""
        threshold = chi_squared_quantile(_REWEIGHTING_QUANTILE, len(self._axes))
        inliers = self.with_estimates(self._points, raw_estimates).filter(
            self.squared_distance() <= threshold
        )
        return self._from_moments(
            inliers.groupBy("cohort").agg(*self._sums()), _REWEIGHTING_QUANTILE
        )

    def _sums(self) -> list[Column]:
        return [expr(f"sum({term}) AS {name}") for name, term in self._moments.items()]

    def _quartiles(self) -> DataFrame:
        """Return each cohort's quartiles per axis as ``q``, using histogram bins narrower than the minimum stddev."""
        bin_width = lit([min_variance**0.5 / 4 for min_variance in self._floors])[
            col("axis")
        ]
        return (
            self._points.select("cohort", posexplode("point").alias("axis", "value"))
            .groupBy(
                "cohort",
                "axis",
                (rint(col("value") / bin_width) * bin_width).alias("value"),
            )
            .count()
            .groupBy("cohort", "axis")
            .agg(
                percentile("value", [0.25, 0.5, 0.75], col("count")).alias("quartiles")
            )
            .groupBy("cohort")
            .agg(
                sort_array(collect_list(struct("axis", "quartiles")))[
                    "quartiles"
                ].alias("q")
            )
        )

    def _starts(self) -> DataFrame:
        """Build two initial estimates: the empirical mean and covariance, and medians with IQR-based variances."""
        # The interquartile range (IQR) of a normal distribution is 1.349 standard deviations.
        covariance = [
            f"pow((q[{i}][2] - q[{i}][0]) / 1.349, 2) * {int(i == j)}"
            for i in self._axes
            for j in self._axes
        ]
        medians = self._estimates(
            self._quartiles(),
            ["cohort"],
            [f"q[{i}][1]" for i in self._axes],
            covariance,
        )
        means = self._from_moments(
            self._points.groupBy("cohort").agg(*self._sums()), share=1.0
        )
        return medians.withColumn("start", lit(0)).unionByName(
            means.withColumn("start", lit(1))
        )

    def _concentrated(self, estimates: DataFrame) -> DataFrame:
        """Run one C-step. The bin at the support cutoff is weighted by the fraction of its points needed."""
        keys = ["cohort", "start", "previous_log_det"]
        distance_bin = floor(
            log2(1 + self.squared_distance()) * _BINS_PER_DOUBLING
        ).alias("bin")
        joined = self.with_estimates(
            self._points, estimates.withColumnRenamed("log_det", "previous_log_det")
        )
        bins = joined.groupBy(*keys, distance_bin).agg(*self._sums())

        window = Window.partitionBy(*keys)
        n_preceding = F.sum("n").over(window.orderBy("bin")) - col("n")
        n_remaining = ceil(F.sum("n").over(window) * self._support) - n_preceding
        support_bins = bins.withColumn(
            "part", least(n_remaining / col("n"), lit(1.0))
        ).filter(col("part") > 0)
        sums = support_bins.groupBy(*keys).agg(
            *[expr(f"sum(part * {name}) AS {name}") for name in self._moments]
        )
        return self._from_moments(sums, self._support)

    def _from_moments(self, sums: DataFrame, share: float) -> DataFrame:
        """Build estimates from moment sums over the nearest ``share`` of points, with a Gaussian consistency correction."""
        n_dims = len(self._axes)
        correction = (
            share / chi_squared_cdf(chi_squared_quantile(share, n_dims), n_dims + 2)
            if share < 1
            else 1.0
        )
        covariance = [
            f"{correction}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n"
            for i in self._axes
            for j in self._axes
        ]
        keys = [name for name in sums.columns if name not in self._moments]
        return self._estimates(
            sums, keys, [f"s{i} / n" for i in self._axes], covariance
        )

    def _estimates(
        self, df: DataFrame, keys: list[str], center: list[str], covariance: list[str]
    ) -> DataFrame:
        """Invert the covariance matrix with the sweep operator. Its determinant is the product of the pivots."""
        n_dims = len(self._axes)
        for axis, min_variance in enumerate(self._floors):
            covariance[axis * (n_dims + 1)] += f" + {min_variance}D"
        row = f"(cell div {n_dims})"
        column = f"(cell % {n_dims})"
        pivot = f"swept.cells[axis * {n_dims + 1}]"
        sweep_sql = f"""
            aggregate(
                sequence(0, {n_dims - 1}),
                named_struct('cells', array({", ".join(covariance)}), 'log_det', 0D),
                (swept, axis) -> named_struct(
                    'cells', transform(swept.cells, (value, cell) -> CASE
                        WHEN {row} = axis AND {column} = axis THEN -1 / {pivot}
                        WHEN {row} = axis OR {column} = axis THEN value / {pivot}
                        ELSE value
                            - swept.cells[{row} * {n_dims} + axis] * swept.cells[axis * {n_dims} + {column}] / {pivot}
                    END),
                    'log_det', swept.log_det + ln({pivot})
                ),
                swept -> named_struct('precision', transform(swept.cells, value -> -value), 'log_det', swept.log_det)
            )"""
        return df.selectExpr(
            *keys,
            f"array({', '.join(center)}) AS center",
            f"inline(array({sweep_sql}))",
        )
