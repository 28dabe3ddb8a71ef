"""JSON archive ingestion: a single month on demand, or a resumable full backfill."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, to_date
from pyspark.sql.types import StructType

from logloom import schemas
from logloom.operators import json_lines
from logloom.sources import files, json_archive, storage
from logloom.workspace import checkpoint

logger = logging.getLogger(__name__)

_REJECTED_SCHEMA = "line_id bigint, file_path string, raw_line string, reason string"
_FILE_AUDIT_SCHEMA = (
    "file_path string, line_count bigint, bad_lines bigint, bad_timestamps bigint, stored_rows bigint, "
    "first_timestamp timestamp_ntz, last_timestamp timestamp_ntz"
)


def ingest_month(
    spark: SparkSession, archive_root: str, year: int, month: int, bad_lines_path: str
) -> DataFrame:
    """Parse one month's files and return the valid lines as access logs.

    Invalid lines never fail the job. Unless blank, they are written unchanged to ``bad_lines_path``.
    """
    reason = col("reason")
    parsed = json_lines.parse_lines(
        json_archive.read_month(spark, archive_root, year, month)
    )
    # Checkpointing is much cheaper than parsing the lines again.
    lines = checkpoint(json_lines.nullify_valid_raw_lines(parsed))
    storage.write_table(
        lines.filter(reason != json_lines.BLANK).select("raw_line", "reason"),
        bad_lines_path,
    )
    return lines.filter(reason.isNull()).select(*schemas.ACCESS_LOGS.names)


def _extract_requests(cleaned: DataFrame) -> DataFrame:
    requests = cleaned.filter(col("reason").isNull()).drop(
        "line_id", "raw_line", "reason"
    )
    return requests.withColumn("date", to_date("timestamp_parsed"))


class ArchiveBackfill:
    """Backfills archived lines into cleaned Parquet under ``output_dir``, with audit counts for every file.

    Files are processed in numbered loads. Each load writes its own partition of ``requests``,
    ``rejected`` and ``accounts`` (the audit table), then a completion marker. An interrupted load
    is invisible to readers and is overwritten by the next run.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._folder = output_dir

    def requests(self) -> DataFrame:
        """Return the cleaned requests with their source ``file_path``, partitioned by ``date``."""
        empty_lines = self._spark.createDataFrame([], schemas.LOG_LINES)
        return self._finished(
            "requests", _extract_requests(json_lines.clean_lines(empty_lines)).schema
        )

    def rejected(self) -> DataFrame:
        """Return the raw rejected lines with their source file and rejection reason."""
        return self._finished("rejected", StructType.fromDDL(_REJECTED_SCHEMA))

    def accounts(self) -> DataFrame:
        """Return one audit row per completed file, with line counts by outcome and the request time range."""
        return self._finished("accounts", StructType.fromDDL(_FILE_AUDIT_SCHEMA))

    def run(self, lines: DataFrame, files_per_load: int = 50_000) -> int:
        """Load all pending files and return the number of files loaded."""
        schemas.require_schema(lines, schemas.LOG_LINES)
        pending_files = checkpoint(
            lines.select("file_path")
            .distinct()
            .join(self.accounts(), "file_path", "left_anti")
        )
        file_count = pending_files.count()
        for _ in range(0, file_count, files_per_load):
            batch_files = pending_files.orderBy("file_path").limit(files_per_load)
            first_path, last_path = batch_files.agg(
                F.min("file_path"), F.max("file_path")
            ).first()
            lines_in_range = lines.filter(
                col("file_path").between(first_path, last_path)
            )
            # The broadcast size is bounded by files_per_load.
            self._load(
                lines_in_range.join(broadcast(batch_files), "file_path", "left_semi"),
                keep_blank=True,
            )
            logger.info("finished the files from %s to %s", first_path, last_path)
            pending_files = pending_files.filter(col("file_path") > last_path)
        return file_count

    def run_files(
        self, root: str, patterns: Iterable[str], files_per_load: int = 50_000
    ) -> int:
        """Load the pending files under ``root`` that match ``patterns`` and return the number of files loaded.

        See ``json_archive.find_files`` for the pattern syntax. Blank lines are counted but not stored.
        """
        matched_paths = json_archive.find_files(self._spark, root, patterns)
        completed_paths = {
            row.file_path
            for row in self.accounts().select("file_path").toLocalIterator()
        }
        pending_paths = [path for path in matched_paths if path not in completed_paths]
        for start in range(0, len(pending_paths), files_per_load):
            batch_paths = pending_paths[start : start + files_per_load]
            lines = json_archive.read_files(self._spark, root, batch_paths)
            self._load(
                lines.withColumn("line_id", lit(None).cast("long")), keep_blank=False
            )
            logger.info(
                "finished the files from %s to %s", batch_paths[0], batch_paths[-1]
            )
        return len(pending_paths)

    def _load(self, lines: DataFrame, keep_blank: bool) -> None:
        load_number = self._finished_loads()
        reason = col("reason")
        timestamp = col("timestamp_parsed")
        cleaned = json_lines.nullify_valid_raw_lines(
            json_lines.clean_lines(lines)
        ).persist()
        try:
            stored_requests = storage.store(
                _extract_requests(cleaned),
                f"{self._folder}/requests/load={load_number}",
                ["date"],
            )
            rejected = cleaned.filter(
                reason.isNotNull() if keep_blank else reason != json_lines.BLANK
            )
            rejected = rejected.select(*schemas.LOG_LINES.names, reason)
            storage.write_table(rejected, f"{self._folder}/rejected/load={load_number}")
            input_stats = cleaned.groupBy("file_path").agg(
                count("*").alias("line_count"),
                count_if(reason != json_lines.BAD_TIMESTAMP).alias("bad_lines"),
                count_if(reason == json_lines.BAD_TIMESTAMP).alias("bad_timestamps"),
            )
            output_stats = stored_requests.groupBy("file_path").agg(
                count("*").alias("stored_rows"),
                F.min(timestamp).alias("first_timestamp"),
                F.max(timestamp).alias("last_timestamp"),
            )
            file_audit = input_stats.join(output_stats, "file_path", "left").fillna(
                0, ["stored_rows"]
            )
            storage.write_table(
                file_audit, f"{self._folder}/accounts/load={load_number}"
            )
        finally:
            cleaned.unpersist()
        files.mark(self._spark, f"{self._folder}/finished/{load_number}")

    def _finished_loads(self) -> int:
        return len(files.list_names(self._spark, f"{self._folder}/finished"))

    def _finished(self, table_name: str, schema: StructType) -> DataFrame:
        load_count = self._finished_loads()
        if not load_count:
            return storage.create_empty_df(self._spark, schema)
        df = self._spark.read.schema(schema).parquet(f"{self._folder}/{table_name}")
        return (
            df.filter(col("load") < load_count).select(*schema.names)
            if "load" in df.columns
            else df
        )
