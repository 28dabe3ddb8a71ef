"""Read and restore archives of JSON Lines files, usually partitioned as ``year=YYYY/month=MM``.

Line feed is the only line separator. As usual in Spark, a byte order mark (BOM) at the start of a file
is stripped, and files whose names begin with ``_`` or ``.`` are ignored.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import quote, unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    input_file_name,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substr,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from logloom.sources import files, storage

# Root folder in the ``file_path`` of archived lines.
RECORDED_ROOT = "logs"

_BYTE_ORDER_MARK = "\ufeff"
_RAW_LINE_SCHEMA = "raw_line string"

# Match the start of names that Spark skips, and suffixes of files that it does not read as plain text.
_HIDDEN_NAME_PATTERN = re.compile(r"(?<![^/])(?=[._/]|\Z)")
_SPECIAL_SUFFIX_PATTERN = re.compile(
    r"\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|_COPYING_)\Z", re.IGNORECASE
)


def get_month_folder(year: int, month: int) -> str:
    """Return a month's partition path, relative to the archive root."""
    return f"year={year:04d}/month={month:02d}"


def read_month(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    """Read one month's lines into a ``raw_line`` column, without listing other partitions."""
    folder = get_month_folder(year, month)
    verbatim_df = storage.read_table_or_empty(
        spark, f"{root}/_verbatim/{folder}", StructType.fromDDL(_RAW_LINE_SCHEMA)
    )
    if not files.exists(spark, f"{root}/{folder}"):
        return verbatim_df
    return verbatim_df.union(
        spark.read.text(f"{root}/{folder}", lineSep="\n", recursiveFileLookup=True)
    )


def restore_archive(
    lines_df: DataFrame, root: str, recorded_root: str = RECORDED_ROOT
) -> None:
    """Write lines as text files under ``root``, partitioned by the year and month in their ``file_path``.

    Lines whose path is outside the month partitions of ``recorded_root`` are skipped.
    Lines that contain a line feed or start with a BOM would not round-trip through a text file,
    so they are stored as Parquet under ``_verbatim``, which :func:`read_month` also reads.
    """
    path_pattern = (
        rf"\A{re.escape(recorded_root)}/year=([0-9]{{4}})/month=([0-9]{{2}})/"
    )
    archive_df = lines_df.filter(col("file_path").rlike(path_pattern)).select(
        "raw_line",
        regexp_extract("file_path", path_pattern, 1).alias("year"),
        regexp_extract("file_path", path_pattern, 2).alias("month"),
    )
    needs_parquet = col("raw_line").contains("\n") | col("raw_line").startswith(
        _BYTE_ORDER_MARK
    )
    archive_df.filter(~needs_parquet).write.partitionBy("year", "month").text(
        root, lineSep="\n"
    )
    archive_df.filter(needs_parquet).write.partitionBy("year", "month").parquet(
        f"{root}/_verbatim"
    )


def _sanitize_path(file_path: str) -> str:
    """Sanitize a path so that it cannot escape its root and Spark reads the file as plain text.

    Special characters are percent-encoded, and names such as ``..`` or ``a.gz`` are escaped with a plus sign.
    """
    return _SPECIAL_SUFFIX_PATTERN.sub(
        r"\g<0>+", _HIDDEN_NAME_PATTERN.sub("+", quote(file_path, safe="/="))
    )


def restore_files(lines_df: DataFrame, root: str) -> None:
    """Rebuild the source files from their lines, writing each to its sanitized ``file_path`` under a new ``root``.

    A blank line is inserted before any line that starts with a BOM, so the BOM is not stripped on read.
    """
    spark = lines_df.sparkSession
    staging_dir = f"{root}/_unnamed-{uuid.uuid4().hex}"
    line = col("raw_line")
    path_hash = sha2("file_path", 256).alias("part")
    text = when(line.startswith(_BYTE_ORDER_MARK), concat(lit("\n"), line)).otherwise(
        line
    )
    partitioned_df = lines_df.select(
        path_hash, "line_id", text.alias("text")
    ).repartition("part")
    sorted_df = partitioned_df.sortWithinPartitions("part", "line_id").drop("line_id")
    sorted_df.write.partitionBy("part").option("maxRecordsPerFile", 0).text(
        staging_dir, lineSep="\n"
    )
    # Spark generates its own output file names, so rename each part file to its target path.
    for row in (
        lines_df.select("file_path")
        .distinct()
        .select("file_path", path_hash)
        .toLocalIterator()
    ):
        [name] = files.list_names(spark, f"{staging_dir}/part={row.part}", "part-*")
        files.commit_file(
            spark,
            f"{staging_dir}/part={row.part}/{name}",
            f"{root}/{_sanitize_path(row.file_path)}",
        )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def find_files(spark: SparkSession, root: str, patterns: Iterable[str]) -> list[str]:
    """Return the sorted, distinct file paths that match any of ``patterns``. All paths are relative to ``root``.

    A pattern is a file, a folder (searched recursively), or a glob over the whole file path in which ``*``
    matches any characters except ``/``. Patterns that match nothing are ignored.
    """
    matched_paths = set()
    prefix = files.get_absolute_folder_path(spark, root)
    for pattern in patterns:
        glob = f"{_escape_glob(root)}/" + "*".join(
            map(_escape_glob, pattern.split("*"))
        )
        try:
            file_uris = spark.read.text(glob, recursiveFileLookup=True).inputFiles()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        path_regex = re.compile("[^/]*".join(map(re.escape, pattern.split("*"))))
        paths = (unquote(urlsplit(uri).path).removeprefix(prefix) for uri in file_uris)
        matched_paths.update(
            path for path in paths if "*" not in pattern or path_regex.fullmatch(path)
        )
    return sorted(matched_paths)


def decode_path(path: Column) -> Column:
    """Decode a percent-encoded path or path segment, preserving plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def read_files(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Read the given files into ``file_path`` and ``raw_line`` columns. All paths are relative to ``root``."""
    df = spark.read.text(
        [_escape_glob(f"{root}/{path}") for path in paths],
        lineSep="\n",
        recursiveFileLookup=True,
    )
    absolute_path = decode_path(
        regexp_replace(input_file_name(), r"\A[^/]*(?://[^/]*)?", "")
    )
    relative_path = substr(
        absolute_path, lit(len(files.get_absolute_folder_path(spark, root)) + 1)
    )
    return df.select(relative_path.alias("file_path"), col("value").alias("raw_line"))
