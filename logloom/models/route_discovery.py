"""Infer route templates from raw URLs without predefined id or slug formats.

A *slot* groups path segments by location (site section, position and parent segment) and *shape*
(pattern of letters, digits and punctuation). Static segments have low cardinality while ids are
unbounded, so a slot is treated as a variable if it has high cardinality, or moderate cardinality
with mostly rare values. Replacing variables with placeholders merges the slots that follow them,
so the step repeats until no new variables are found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    get,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
    when,
)

from logloom.functions.text import url_path
from logloom.operators.sliced import with_group_totals
from logloom.operators.tallies import aggregate_requests
from logloom.workspace import checkpoint, scratch_tables

_POSITION_KEYS = ("section", "position", "parent")

# Marks placeholders during template inference. It never occurs in a URL path.
_VARIABLE_MARKER = "?"

# A value with at most this many requests is rare.
_RARE_REQUESTS = 3

# A plain word stays static if its request count is at least this multiple of its slot's geometric mean.
_PROMINENCE = 20


def _segment_pattern(segment: Column) -> Column:
    """Map digits to ``9``, letters to ``a`` and mixed segments to ``x``, keeping punctuation and collapsing repeats."""
    pattern = regexp_replace(
        regexp_replace(segment, r"[\p{L}\p{M}]++", "a"), "[0-9]++", "9"
    )
    is_mixed = pattern.contains("a") & pattern.contains("9")
    return when(is_mixed, "x").otherwise(regexp_replace(pattern, r"(?:[-_+]a)++", "-a"))


def _placeholder(pattern: Column) -> Column:
    variable_type = (
        when(pattern == "9", "id")
        .when(pattern == "x", "token")
        .when(pattern == "a-a", "slug")
        .otherwise("name")
    )
    return concat(lit(_VARIABLE_MARKER + "{"), variable_type, lit("}"))


def _explode_segments(templates: DataFrame) -> DataFrame:
    """Explode templates into one row per path segment, with its section, position and parent."""
    parts = col("parts")
    position = col("position")
    return (
        templates.select(
            "template_id", "total_requests", split("template", "/").alias("parts")
        )
        .select("*", posexplode(parts).alias("position", "segment"))
        .withColumns(
            {
                "section": when(position > 1, get(parts, 1)).otherwise(""),
                "parent": coalesce(get(parts, position - 1), lit("")),
            }
        )
        .drop("parts")
    )


def _find_variable_segments(
    segments: DataFrame, high_cardinality: int, moderate_cardinality: int
) -> DataFrame:
    """Return the segments classified as variables, with their position keys and placeholders."""
    segment = col("segment")
    requests = col("requests")
    cardinality = col("values")
    segment_counts = (
        segments.filter((segment != "") & ~segment.startswith(_VARIABLE_MARKER))
        .groupBy(*_POSITION_KEYS, segment)
        .agg(F.sum("total_requests").alias("requests"))
        .withColumn("shape", _segment_pattern(segment))
    )
    slot_stats = with_group_totals(
        segment_counts,
        [*_POSITION_KEYS, "shape"],
        "segment",
        values=count("*"),
        rare=count_if(requests <= _RARE_REQUESTS),
        log_requests=avg(log(requests)),
    )
    is_variable = (cardinality >= high_cardinality) | (
        (cardinality >= moderate_cardinality) & (col("rare") * 2 > cardinality)
    )
    is_static = col("shape").isin("a", "a.a") & (
        requests >= exp("log_requests") * _PROMINENCE
    )
    return slot_stats.filter(is_variable & ~is_static).select(
        *_POSITION_KEYS, segment, _placeholder(col("shape")).alias("placeholder")
    )


def _group_by_template(df: DataFrame, template: Column) -> DataFrame:
    totals = df.groupBy(template.alias("template")).agg(
        F.sum("total_requests").alias("total_requests"),
        F.sum("distinct_endpoints").alias("distinct_endpoints"),
        F.min("example").alias("example"),
    )
    return totals.withColumn("template_id", monotonically_increasing_id())


def _with_placeholders(templates: DataFrame, variables: DataFrame) -> DataFrame:
    """Replace variable segments with placeholders and merge the resulting duplicate templates."""
    placeholders = (
        _explode_segments(templates)
        .join(variables, [*_POSITION_KEYS, "segment"])
        .groupBy("template_id")
        .agg(
            map_from_entries(collect_list(struct("position", "placeholder"))).alias(
                "found"
            )
        )
    )
    parts = transform(
        split("template", "/"),
        lambda part, position: coalesce(col("found")[position], part),
    )
    return _group_by_template(
        templates.join(placeholders, "template_id", "left"), array_join(parts, "/")
    )


def discover_routes(
    silver: DataFrame, high_cardinality: int = 50, moderate_cardinality: int = 8
) -> DataFrame:
    """Return one row per inferred ``template``, with request and distinct endpoint counts and an ``example``.

    Variables appear as ``{id}``, ``{token}``, ``{slug}`` or ``{name}``. Every request belongs to
    exactly one template.
    """
    endpoints = (
        aggregate_requests(silver, ["endpoint"])
        .toDF("example", "total_requests")
        .withColumn("distinct_endpoints", lit(1))
    )
    with scratch_tables(silver.sparkSession) as materialize:
        templates = materialize(_group_by_template(endpoints, url_path(col("example"))))
        while not (
            variables := materialize(
                _find_variable_segments(
                    _explode_segments(templates), high_cardinality, moderate_cardinality
                )
            )
        ).isEmpty():
            templates = materialize(_with_placeholders(templates, variables))
        return checkpoint(
            templates.withColumn(
                "template", translate("template", _VARIABLE_MARKER, "")
            ).drop("template_id")
        )
