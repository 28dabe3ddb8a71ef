"""Read input tables stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import TimestampType

from logloom import schemas


def convert_timestamps_to_ntz(df: DataFrame) -> DataFrame:
    """Cast ``timestamp`` columns to ``timestamp_ntz`` using the session time zone."""
    timestamp_cols = [
        field.name for field in df.schema.fields if field.dataType == TimestampType()
    ]
    if not timestamp_cols:
        return df
    return df.withColumns(
        {name: col(name).cast("timestamp_ntz") for name in timestamp_cols}
    )


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def load_unchecked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without schema validation."""
    return convert_timestamps_to_ntz(spark.read.parquet(get_table_path(data_dir, name)))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, raising unless its column names, order and types match the declared schema."""
    return schemas.require_schema(
        load_unchecked(spark, data_dir, name), schemas.TABLES[name]
    )


def load_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a stream with its declared schema, picking up new files."""
    # The file source requires a folder or a glob. A single-alternative glob also supports single-file tables.
    return (
        spark.readStream.schema(schemas.TABLES[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
