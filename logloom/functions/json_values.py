"""Strict, type-preserving JSON parsing built on ``from_json``.

Plain ``from_json`` ignores trailing content after the first value, reformats numbers, and cannot
distinguish the string ``"200"`` from the number ``200`` in a field read as a string. Three
preprocessing steps work around these limitations without leaving the JVM:

* A space is inserted after every unescaped quote. It has no effect after a closing quote, but acts as
  a marker at the start of every string, so the first character of a parsed value identifies its type.
* Numbers that would be reformatted, such as ``1e400``, are converted to strings with a separate marker.
* The line is wrapped in an array, followed by a sentinel object. The sentinel has the only unmarked
  key, so it is the second element only if the line contained exactly one JSON value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    replace,
    size,
    substr,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_VALUE_MARKER = " "
_SENTINEL = "seal"
_NUMBER_MARKER = "#"
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_SHORT_INTEGER = r"(?:0|-?[1-9][0-9]{0,17}+)(?![0-9.eE])"
_NUMBER_VALUE = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+(?=\s*+[,\]}])"
)
# Each match is anchored to the end of the previous one, so numbers inside strings are skipped.
_UP_TO_NUMBER = (
    rf'\G((?:[^"0-9-]++|"{_STRING_REST}|{_SHORT_INTEGER})*+)({_NUMBER_VALUE})'
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse(line: Column, data_type: DataType) -> Column:
    marked = replace(
        replace(line, lit('"'), lit(f'"{_VALUE_MARKER}')),
        lit(rf"\"{_VALUE_MARKER}"),
        lit(r"\""),
    )
    marked = regexp_replace(marked, _UP_TO_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    envelope = concat(lit('{"values":['), marked, lit(f',{{"{_SENTINEL}":true}}]}}'))
    schema = StructType(
        [
            StructField("values", ArrayType(data_type)),
            StructField("damage", StringType()),
        ]
    )
    parsed = from_json(
        envelope,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"},
    )

    def is_valid(result: Column) -> Column:
        values = result["values"]
        return (
            result["damage"].isNull()
            & (size(values) == 2)
            & get(values, 1)[_SENTINEL].isNotNull()
        )

    # Filter a single-element array to validate the result without parsing the line again.
    return get(F.filter(array(parsed), is_valid), 0)["values"][0]


def parse_fields(line: Column, field_names: Sequence[str]) -> Column:
    """Parse the given top-level fields into a struct of marked values; null unless the line is a single object.

    Field names must match exactly. For duplicate keys, the last value is used.
    """
    marked_schema, output_schema = (
        StructType(
            [StructField(prefix + name, StringType()) for name in field_names]
        ).add(_SENTINEL, StringType())
        for prefix in (_VALUE_MARKER, "")
    )
    return _parse(line, marked_schema).cast(output_schema)


def parse_entries(line: Column) -> Column:
    """Parse all top-level fields, in order, into marked ``key``/``value`` pairs; null unless the line is one object."""
    return map_entries(_parse(line, MapType(StringType(), StringType())))


def json_type(value: Column) -> Column:
    """Return the original JSON type of a marked value: string, integer, number, boolean, object, array or null."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_VALUE_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(rf"\A{_NUMBER_MARKER}?-?[0-9]+\z"), "integer")
        .otherwise("number")
    )


def as_text(value: Column) -> Column:
    """Strip markers, returning strings decoded and other values as compact JSON with number formatting preserved."""
    is_scalar = value.startswith(_VALUE_MARKER) | value.startswith(_NUMBER_MARKER)
    marker_pattern = f'("){_VALUE_MARKER}({_STRING_REST})|"{_NUMBER_MARKER}([^"]*+)"'
    return when(is_scalar, substr(value, lit(2))).otherwise(
        regexp_replace(value, marker_pattern, "$1$2$3")
    )


def as_int(value: Column) -> Column:
    """Cast a marked value to int; null unless it is a plain, unquoted 32-bit integer."""
    return when(value == f"{_NUMBER_MARKER}-0", 0).when(
        ~value.startswith(_VALUE_MARKER), value.try_cast("int")
    )
