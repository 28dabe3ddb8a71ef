"""Parsing and profiling of JSON log lines in the ``raw_line`` column of a batch or streaming DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    posexplode,
    reverse,
    when,
)
from pyspark.sql.types import IntegerType

from logloom.functions import json_values
from logloom.functions.evaluation import evaluate_once
from logloom.operators.cleaning import enrich_access_logs
from logloom.schemas import ACCESS_LOGS

# Rejection reasons for invalid lines.
BLANK = "blank"
NOT_AN_OBJECT = "not_a_json_object"
BAD_INTEGER = "bad_integer"
BAD_TIMESTAMP = "bad_timestamp"

_INTEGER_FIELDS = [
    field.name for field in ACCESS_LOGS.fields if field.dataType == IntegerType()
]
_TEXT_FIELDS = [name for name in ACCESS_LOGS.names if name not in _INTEGER_FIELDS]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the six access log columns and a rejection ``reason``, which is null for valid lines.

    A valid line is a single strict JSON object whose numeric fields are absent, null or plain 32-bit
    integers. Text fields accept any value, and unknown fields are ignored.
    """
    line, fields = col("raw_line"), col("fields")
    values = {name: json_values.as_text(fields[name]) for name in _TEXT_FIELDS}
    values |= {name: json_values.as_int(fields[name]) for name in _INTEGER_FIELDS}
    reason = when(
        fields.isNull(), when(line.rlike(r"\S"), NOT_AN_OBJECT).otherwise(BLANK)
    )
    for name in _INTEGER_FIELDS:
        reason = reason.when(
            fields[name].isNotNull() & values[name].isNull(), BAD_INTEGER
        )
    parsed = lines.withColumn(
        "fields", evaluate_once(json_values.parse_fields(line, ACCESS_LOGS.names))
    )
    return parsed.select(
        *lines.columns,
        *[values[name].alias(name) for name in ACCESS_LOGS.names],
        reason.alias("reason"),
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Parse and enrich every line, also setting ``reason`` where the timestamp is missing or invalid."""
    timestamp_reason = when(col("timestamp_parsed").isNull(), BAD_TIMESTAMP)
    return enrich_access_logs(parse_lines(lines)).withColumn(
        "reason", coalesce("reason", timestamp_reason)
    )


def nullify_valid_raw_lines(parsed: DataFrame) -> DataFrame:
    """Set ``raw_line`` to null on rows with no rejection ``reason``, halving the size of the parsed data."""
    return parsed.withColumn(
        "raw_line", when(col("reason").isNotNull(), col("raw_line"))
    )


def field_profile(lines: DataFrame) -> DataFrame:
    """Return the line count, first file and schema conformance for each top-level field and JSON type."""
    field_name = col("field_name")
    json_type = col("json_type")
    is_expected = (field_name.isin(_TEXT_FIELDS) & json_type.isin("string", "null")) | (
        field_name.isin(_INTEGER_FIELDS) & json_type.isin("integer", "null")
    )
    # Reverse the entries so that array_position selects the last occurrence of a duplicate key.
    reversed_entries = reverse(json_values.parse_entries(col("raw_line")))
    return (
        lines.select("file_path", evaluate_once(reversed_entries).alias("entries"))
        .withColumn("names", col("entries.key"))
        .select("file_path", "names", posexplode("entries").alias("index", "entry"))
        .filter(array_position("names", col("entry.key")) == col("index") + 1)
        .groupBy(
            "file_path",
            "entry.key",
            json_values.json_type(col("entry.value")).alias("json_type"),
        )
        .count()
        .groupBy(json_values.as_text(col("key")).alias("field_name"), json_type)
        .agg(F.sum("count").alias("line_count"), F.min("file_path").alias("first_file"))
        .withColumn("is_expected", is_expected)
    )
