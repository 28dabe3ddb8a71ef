"""Find the minimal attribute combinations in which server errors are concentrated.

A *segment* is the set of requests that match given non-null values for up to three attributes.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    grouping_id,
    isnull,
    lit,
    struct,
    when,
)

from logloom.functions import classify
from logloom.functions.measures import rate_above
from logloom.operators.tallies import aggregate_requests
from logloom.workspace import checkpoint, scratch_tables

ATTRIBUTES = ("date", "country", "endpoint", "user_agent")

# Attributes whose cardinality grows with traffic volume.
_HIGH_CARDINALITY_ATTRIBUTES = ["endpoint", "user_agent"]


def _attribute_combinations(max_size: int) -> list[tuple[str, ...]]:
    return [
        combination
        for size in range(1, max_size + 1)
        for combination in combinations(ATTRIBUTES, size)
    ]


def _errors_per_value(silver: DataFrame) -> DataFrame:
    errors = silver.filter(classify.is_server_error())
    return (
        errors.unpivot([], _HIGH_CARDINALITY_ATTRIBUTES, "attribute", "value")
        .groupBy("attribute", "value")
        .count()
    )


def _aggregate_base_cells(silver: DataFrame, candidates: DataFrame) -> DataFrame:
    """Aggregate at the finest grain, replacing high-cardinality values not in ``candidates`` with null."""
    base_cells = aggregate_requests(silver, ATTRIBUTES, "n_server_errors")
    for name in _HIGH_CARDINALITY_ATTRIBUTES:
        candidate_values = candidates.filter(col("attribute") == name).select("value")
        base_cells = (
            base_cells.join(candidate_values, col(name) == col("value"), "left")
            .drop(name)
            .withColumnRenamed("value", name)
        )
    return aggregate_requests(base_cells, ATTRIBUTES, "n_server_errors")


def _segment_totals(base_cells: DataFrame) -> DataFrame:
    """Return request and error counts per segment. Attributes outside the segment's grouping set are null."""
    return (
        base_cells.groupingSets(_attribute_combinations(3), *ATTRIBUTES)
        .agg(
            F.sum("n_requests").alias("request_count"),
            F.sum("n_server_errors").alias("error_count"),
            bit_count(grouping_id()).alias("unfixed"),
        )
        .filter(col("unfixed") == sum(isnull(name).cast("int") for name in ATTRIBUTES))
        .drop("unfixed")
    )


def _segment_struct(fixed: tuple[str, ...]) -> Column:
    """Build a struct of a segment's attributes, setting those not listed in ``fixed`` to null."""
    return struct(
        *[when(lit(name in fixed), col(name)).alias(name) for name in ATTRIBUTES]
    )


def _filter_minimal_segments(segments: DataFrame) -> DataFrame:
    """Drop a segment if a proper subset of its attribute values is also in ``segments``."""
    segments = segments.withColumn("segment", _segment_struct(ATTRIBUTES))
    redundant_segments = (
        segments.select(
            "segment",
            explode(array(*map(_segment_struct, _attribute_combinations(2)))).alias(
                "part"
            ),
        )
        .filter(col("part") != col("segment"))
        .join(segments.select(col("segment").alias("part")), "part", "left_semi")
    )
    return segments.join(redundant_segments, "segment", "left_anti").drop("segment")


def error_hotspots(
    silver: DataFrame, more_than: int = 50, error_pct: float = 5
) -> DataFrame:
    """Return the hotspots by date, country, endpoint and user agent that no broader hotspot covers.

    A hotspot is a segment with over ``more_than`` requests and a server error rate above ``error_pct``.
    A value with too few errors for even the smallest hotspot cannot belong to one. Pruning those values
    first avoids expanding each long-tail URL into fourteen segments.
    """
    with scratch_tables(silver.sparkSession) as materialize:
        candidates = materialize(
            _errors_per_value(silver).filter(
                rate_above(col("count"), lit(more_than), error_pct)
            )
        )
        request_count = col("request_count")
        error_count = col("error_count")
        is_hotspot = (request_count > more_than) & rate_above(
            error_count, request_count, error_pct
        )
        return _filter_minimal_segments(
            checkpoint(
                _segment_totals(_aggregate_base_cells(silver, candidates)).filter(
                    is_hotspot
                )
            )
        )
