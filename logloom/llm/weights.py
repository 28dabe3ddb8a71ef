"""Save and load a small model's arrays as a Parquet table on any file system that Spark supports."""

from __future__ import annotations

import io
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from logloom.sources import storage


def _serialise_array(values: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()


def save_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, np.ndarray]
) -> None:
    """Write one row per array, with its ``name`` and its ``content`` in NumPy's ``.npy`` format."""
    table = pa.table(
        {"name": list(arrays), "content": list(map(_serialise_array, arrays.values()))}
    )
    storage.write_table(spark.createDataFrame(table), path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by :func:`save_arrays`, keyed by name."""
    rows = storage.read_table(spark, path).collect()
    return {
        row.name: np.load(io.BytesIO(row.content), allow_pickle=False) for row in rows
    }
