"""Queries that ingest and profile the archive of JSON log files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regexp_extract

from logloom.functions import classify
from logloom.operators import json_lines
from logloom.plans.json_loads import ArchiveBackfill, ingest_month
from logloom.queries.inputs import SERVER_ERRORS_SQL, clean_access_sql
from logloom.sources import json_archive
from logloom.sources.tables import load
from logloom.workspace import new_run_folder

# Lines that parse as a single strict JSON object. The regex rejects trailing commas and NaN, which DuckDB accepts.
_OBJECTS_SQL = r"""(
    SELECT * FROM log_lines
    WHERE CASE WHEN json_valid(raw_line) THEN json_type(raw_line) = 'OBJECT' END
      AND NOT regexp_matches(regexp_replace(raw_line, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[]}]|nan|inf'))"""

# Top-level fields of each object, keeping the last occurrence of a duplicate key.
_FIELDS_SQL = f"""(
    SELECT line_id, file_path, field.key AS field_name, field.value ->> '$' AS content,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN regexp_full_match(field.value::VARCHAR, '-?[0-9]+') THEN 'integer'
                WHEN field.type = 'DOUBLE' THEN 'number' ELSE lower(field.type) END AS json_type
    FROM {_OBJECTS_SQL}, json_each(CASE WHEN json_valid(raw_line) THEN raw_line END) AS field
    QUALIFY row_number() OVER (PARTITION BY line_id, field.key ORDER BY field.id DESC) = 1)"""

GOOD_LINES_SQL = f"""(
    SELECT line_id, file_path,
           max(content) FILTER (field_name = 'ip_address') AS ip_address,
           max(content) FILTER (field_name = 'timestamp') AS "timestamp",
           max(content) FILTER (field_name = 'endpoint') AS endpoint,
           max(try_cast(content AS INT)) FILTER (field_name = 'status_code') AS status_code,
           max(try_cast(content AS INT)) FILTER (field_name = 'response_time_ms') AS response_time_ms,
           max(content) FILTER (field_name = 'user_agent') AS user_agent
    FROM {_OBJECTS_SQL} LEFT JOIN {_FIELDS_SQL} USING (line_id, file_path)
    GROUP BY line_id, file_path
    HAVING count(*) FILTER (field_name IN ('status_code', 'response_time_ms') AND json_type <> 'null'
                            AND (json_type <> 'integer' OR try_cast(content AS INT) IS NULL)) = 0)"""


def json_ingest(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 12
) -> DataFrame:
    """Restore one monthly partition of the archive to JSON files and read the valid lines as access logs."""
    run_dir = new_run_folder(spark, "json-month")
    in_month = col("file_path").startswith(
        f"{json_archive.RECORDED_ROOT}/{json_archive.get_month_folder(year, month)}/"
    )
    json_archive.restore_archive(
        load(spark, data_dir, "log_lines").filter(in_month), f"{run_dir}/logs"
    )
    return ingest_month(spark, f"{run_dir}/logs", year, month, f"{run_dir}/bad_lines")


JSON_INGEST_SQL = f"""
SELECT * EXCLUDE (line_id, file_path) FROM {GOOD_LINES_SQL} WHERE starts_with(file_path, 'logs/year=2024/month=12/')"""


def json_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full archive to cleaned Parquet and return stored and rejected line counts per file."""
    backfill = ArchiveBackfill(spark, new_run_folder(spark, "json-backfill"))
    backfill.run(load(spark, data_dir, "log_lines"))
    return backfill.accounts()


JSON_ARCHIVE_BACKFILL_SQL = f"""
WITH good AS {GOOD_LINES_SQL}
SELECT lines.file_path, count(*) AS line_count, count(*) - count(good.line_id) AS bad_lines,
       count(good.line_id) - count(kept.line_id) AS bad_timestamps, count(kept.line_id) AS stored_rows,
       min(timestamp_parsed) AS first_timestamp, max(timestamp_parsed) AS last_timestamp
FROM log_lines lines
LEFT JOIN good ON good.line_id = lines.line_id
LEFT JOIN {clean_access_sql("good")} kept ON kept.line_id = lines.line_id
GROUP BY ALL"""


def json_glob_load(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = (
        "logs/year=2024/month=12/*",
        "logs/year=*/month=*/*.json",
    ),
) -> DataFrame:
    """Restore the archive, load files matching the glob patterns, and count rows by source partition and date."""
    run_dir = new_run_folder(spark, "json-files")
    json_archive.restore_files(load(spark, data_dir, "log_lines"), f"{run_dir}/archive")
    backfill = ArchiveBackfill(spark, f"{run_dir}/tables")
    backfill.run_files(f"{run_dir}/archive", patterns)

    file_counts_df = (
        backfill.requests()
        .groupBy("file_path", "date")
        .agg(
            count("*").alias("rows"),
            count_if(classify.is_server_error()).alias("errors"),
        )
    )
    partition_cols = [
        json_archive.decode_path(
            regexp_extract("file_path", f"/{name}=([^/]*)", 1)
        ).alias(f"folder_{name}")
        for name in ("year", "month")
    ]
    return file_counts_df.groupBy(*partition_cols, "date").agg(
        F.sum("rows").alias("stored_rows"),
        count("*").alias("file_count"),
        F.sum("errors").alias("error_count"),
    )


JSON_GLOB_LOAD_SQL = f"""
WITH log_lines AS MATERIALIZED (
    SELECT row_number() OVER () AS line_id, * FROM (
        SELECT file_path, unnest(string_split(raw_line, chr(10))) AS raw_line FROM log_lines
        WHERE regexp_full_match(file_path, 'logs/year=2024/month=12/[^/]*|logs/year=[^/]*/month=[^/]*/[^/]*[.]json')))
SELECT regexp_extract(file_path, '/year=([^/]*)', 1) AS folder_year,
       regexp_extract(file_path, '/month=([^/]*)', 1) AS folder_month, timestamp_parsed::DATE AS date,
       count(*) AS stored_rows, count(DISTINCT file_path) AS file_count, {SERVER_ERRORS_SQL} AS error_count
FROM {clean_access_sql(GOOD_LINES_SQL)} GROUP BY ALL"""


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive's JSON fields and types, with the first file for each and whether it matches the schema."""
    return json_lines.field_profile(load(spark, data_dir, "log_lines"))


JSON_FIELD_PROFILE_SQL = f"""
SELECT field_name, json_type, count(*) AS line_count, min(file_path) AS first_file,
       field_name IN ('ip_address', 'timestamp', 'endpoint', 'user_agent') AND json_type IN ('string', 'null')
       OR field_name IN ('status_code', 'response_time_ms') AND json_type IN ('integer', 'null') AS is_expected
FROM {_FIELDS_SQL} GROUP BY field_name, json_type"""
