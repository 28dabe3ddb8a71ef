"""Streaming ingestion jobs that clean records and append them to tables exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, shiftleft
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from logloom import schemas
from logloom.operators.cleaning import to_silver, with_processed_at
from logloom.operators.json_lines import clean_lines, nullify_valid_raw_lines
from logloom.plans.medallion import SILVER_PARTITIONS
from logloom.sources import storage
from logloom.sources.batch_log import BatchLog
from logloom.streaming.job import StreamJob

_REQUESTS_SCHEMA = (
    "line_id bigint, timestamp_parsed timestamp_ntz, ip_address string, endpoint string, status_code int, "
    "response_time_ms int, user_agent string, is_bot boolean, endpoint_type string, status_category string"
)
_DEAD_LETTERS_SCHEMA = (
    "line_id bigint, file_path string, raw_line string, reason string"
)

# Number of micro-batches whose small files are compacted together. The result is never compacted again.
_BATCHES_PER_FOLDER = 60

_OFFSET_BITS = 48


class SilverIngest(StreamJob):
    """Appends every valid delivery, however late, to a silver table partitioned by date and country.

    Spark's file sink tracks committed files in its metadata log, so replaying a batch is idempotent.
    """

    def writer(self, source: DataFrame) -> DataStreamWriter:
        silver_df = storage.clustered(
            with_processed_at(to_silver(source)), SILVER_PARTITIONS
        )
        return (
            silver_df.writeStream.format("parquet")
            .partitionBy(*SILVER_PARTITIONS)
            .option("path", self._path)
        )

    def read(self) -> DataFrame:
        schema = with_processed_at(
            to_silver(storage.create_empty_df(self.spark, schemas.LOG_DELIVERIES))
        ).schema
        return storage.read_table_or_empty(self.spark, self._path, schema)

    @property
    def _path(self) -> str:
        return f"{self.folder}/silver"


class JsonIngest(StreamJob):
    """Parses JSON messages into cleaned requests, routing rejects to a dead-letter table with the reason.

    Each micro-batch is parsed once and written to each table exactly once, even if it is replayed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._requests, self._dead_letters = (
            BatchLog(
                spark,
                f"{folder}/{name}",
                StructType.fromDDL(schema),
                fan_in=_BATCHES_PER_FOLDER,
                top_level=1,
            )
            for name, schema in (
                ("requests", _REQUESTS_SCHEMA),
                ("dead_letters", _DEAD_LETTERS_SCHEMA),
            )
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return nullify_valid_raw_lines(clean_lines(source)).writeStream.foreachBatch(
            self._store
        )

    def read(self) -> DataFrame:
        return self._requests.read()

    def dead_letters(self) -> DataFrame:
        """Return the raw rejected messages with their rejection reasons."""
        return self._dead_letters.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("reason").isNull()
        batch_df.persist()
        try:
            self._requests.add(batch_df.filter(is_valid), batch_id)
            self._dead_letters.add(batch_df.filter(~is_valid), batch_id)
        finally:
            batch_df.unpersist()


def lines_from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the input schema of :class:`JsonIngest`.

    ``file_path`` is ``<topic>/<partition>``. ``line_id`` packs the partition into its upper 16 bits and
    the offset into the lower 48, so it is unique within a topic and increases within a partition.
    """
    return kafka_df.select(
        (shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")).alias(
            "line_id"
        ),
        concat_ws("/", "topic", col("partition").cast("string")).alias("file_path"),
        coalesce(col("value").cast("string"), lit("")).alias("raw_line"),
    )
