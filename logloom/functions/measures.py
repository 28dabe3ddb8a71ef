"""Rate calculations and threshold comparisons that remain exact at the boundary."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nullif, sqrt, struct, try_divide


def to_wide_decimal(value: Column) -> Column:
    """Cast an integer to ``decimal(38,0)`` for products that would overflow a long."""
    return value.cast("decimal(38,0)")


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``; null if ``total`` is zero or null."""
    return try_divide(part, total) * 100


def _cross_multiply(
    left: Column, factor: float, right: Column
) -> tuple[Column, Column]:
    """Return integer operands for an exact comparison of ``left`` with ``factor * right``."""
    ratio = Fraction(str(factor))
    return (
        to_wide_decimal(left) * ratio.denominator,
        to_wide_decimal(right) * ratio.numerator,
    )


def rate_above(count: Column, total: Column, threshold_pct: float) -> Column:
    """Return whether ``count`` is strictly greater than ``threshold_pct`` percent of the ``total`` count."""
    left, right = _cross_multiply(count * 100, threshold_pct, total)
    return left > right


def rate_at_least(count: Column, total: Column, threshold_pct: float) -> Column:
    """Return whether ``count`` is at least ``threshold_pct`` percent of the ``total`` count."""
    left, right = _cross_multiply(count * 100, threshold_pct, total)
    return left >= right


def mean_above(
    total: Column, count: Column, factor: float, base_total: Column, base_count: Column
) -> Column:
    """Return whether ``total / count`` is strictly greater than ``factor`` times ``base_total / base_count``."""
    left, right = _cross_multiply(
        to_wide_decimal(total) * base_count, factor, to_wide_decimal(base_total) * count
    )
    return left > right


def spread(count: Column, total: Column, squares: Column) -> Column:
    """Build the moments struct used by the functions below from the count, sum and sum of squares of integers.

    ``scatter`` is ``count * squares - total ** 2``. The sum of squares is first centered on the integer
    part of the mean using exact arithmetic, to avoid overflow and catastrophic cancellation.
    """
    int_mean = call_function("div", to_wide_decimal(total), nullif(count, lit(0)))
    remainder = to_wide_decimal(total) - to_wide_decimal(int_mean) * count
    centered_squares = to_wide_decimal(squares) - to_wide_decimal(int_mean) * (
        to_wide_decimal(total) + remainder
    )
    return struct(
        count.cast("double").alias("n"),
        total.cast("double").alias("total"),
        (centered_squares.cast("double") * count - F.pow(remainder, 2)).alias(
            "scatter"
        ),
    )


def mean_from_moments(moments: Column) -> Column:
    """Compute the mean from a :func:`spread` struct."""
    return try_divide(moments["total"], moments["n"])


def stddev_from_moments(moments: Column) -> Column:
    """Compute the sample standard deviation from a :func:`spread` struct; null for fewer than two values."""
    return sqrt(try_divide(moments["scatter"], moments["n"] * (moments["n"] - 1)))


def exceeds_stddev_threshold(
    value: Column, moments: Column, num_stddevs: float
) -> Column:
    """Return whether ``value`` is strictly more than ``num_stddevs`` sample standard deviations above the mean.

    Both sides are squared and cross-multiplied so that rounding from square roots or division cannot affect ties.
    """
    n = moments["n"]
    excess = value * n - moments["total"]
    return (excess > 0) & (
        excess * excess * (n - 1) > moments["scatter"] * n * num_stddevs**2
    )
