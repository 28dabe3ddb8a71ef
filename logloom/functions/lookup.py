"""Lookups against a sorted array embedded in the query plan, avoiding a join or shuffle."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when
from pyspark.sql.types import ArrayType, DataType


def constant_array(json_values: Iterable[str], element_type: DataType) -> Column:
    """Build a constant array from JSON-encoded values. The optimizer parses it once, regardless of length."""
    return from_json(lit(f"[{','.join(json_values)}]"), ArrayType(element_type))


def search_sorted(value: Column, boundaries: Column, num_boundaries: int) -> Column:
    """Count the sorted ``boundaries`` less than or equal to ``value`` using binary search; 0 for null."""
    steps = lit(
        [1 << bit for bit in reversed(range(max(num_boundaries.bit_length(), 1)))]
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(boundaries, index + step - 1) <= value, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)
