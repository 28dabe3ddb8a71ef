"""Helpers to prevent repeated evaluation of Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that the optimizer does not inline it into every filter that uses it."""
    return explode(array(expr))
