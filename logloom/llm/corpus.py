"""Shared helpers for document DataFrames: text sanitization, row keys, joins and sampling."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    floor,
    inline,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from logloom.session import get_shuffle_partitions

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

# Per-row overhead added to the text size, so that a sample's byte budget also limits its row count.
_ROW_BYTES = 64


def sanitized_text() -> Column:
    """Return the ``text`` column as non-null, valid UTF-8, the form every operator reads."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_id() -> Column:
    """Return the ``doc_id`` column as a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different texts."""
    # Match the stored key's type exactly: a cast in the join would shuffle the texts a second time.
    return (
        struct(document_id(), xxhash64(sanitized_text()))
        .cast(ROW_KEY_TYPE)
        .alias("row_key")
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct, evaluated once per row, into columns, replacing any with the same names."""
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in docs.select(fields).columns}
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in docs.columns
        if name.lower() not in field_names
    ]
    return docs.select(*passthrough_cols, fields)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))


def drop_rows_by_key(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Deduplicate documents by id and text, and drop those whose ``row_key`` is in ``keys_to_drop``."""
    is_first = row_number().over(Window.partitionBy("row_key").orderBy("row_key")) == 1
    deduplicated_df = with_row_key(docs).withColumn("first", is_first).filter("first")
    return deduplicated_df.join(
        keys_to_drop.select("row_key").distinct(), "row_key", "left_anti"
    ).select("row.*")


def join_salted(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join ``lookup_df`` (one row per key), salting to spread hot keys across all partitions.

    Lookup rows are replicated only for the salts that occur with their key, so a rare key needs one copy.
    """
    n_salts = get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("salt", pmod(xxhash64(spread_by), lit(n_salts)))
    salted_lookup_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "salt"], "left").drop("salt")


def _sampling_rank() -> Column:
    """Rank documents for sampling by a hash of their id, or of their text if the id is null."""
    doc_hash = xxhash64("doc_id", when(col("doc_id").isNull(), col("text")))
    # On a log scale, about 2,000 ranks give enough resolution among the low hashes for any corpus size.
    return floor(log2(shiftrightunsigned(doc_hash, 1) + 1.0) * 32)


def collect_labelled_sample(
    docs: DataFrame,
    label_col: str,
    max_bytes: int,
    labels: DataFrame | None = None,
    max_labels: int = 128,
) -> pa.Table:
    """Collect a stratified sample of whole texts, splitting ``max_bytes`` equally among non-null labels.

    ``label_col`` is read from ``docs``, or from ``labels`` joined on ``doc_id`` if given. Only the
    ``max_labels`` most frequent labels are sampled, with ties broken by the smaller label. The sample
    is independent of partitioning. Returns ``text``, ``label`` and ``weight``, the number of labelled
    documents that each sampled row represents.
    """
    label_exprs = [col(label_col).alias("label")] if labels is None else []
    df = docs.select(document_id(), sanitized_text(), *label_exprs)
    df = df.withColumns(
        {"size": octet_length("text") + _ROW_BYTES, "rank": _sampling_rank()}
    )
    if labels is not None:
        df = df.join(
            labels.select(document_id(), col(label_col).alias("label")).distinct(),
            "doc_id",
        )
    df = df.filter(col("label").isNotNull())

    histograms = (
        df.groupBy("label", "rank")
        .agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        .groupBy("label")
        .agg(F.sum("n").alias("n_labelled"), collect_list(struct("rank", "size", "n")))
        .orderBy(desc("n_labelled"), "label")
        .take(max_labels)
    )
    label_cases, max_rank, weights = [], -1, {}
    for label, n_labelled, rank_stats in histograms:
        remaining_bytes = max_bytes // len(histograms)
        sampled_counts = {}
        for rank, size, count in sorted(rank_stats):
            if size <= remaining_bytes:
                remaining_bytes, sampled_counts[rank] = remaining_bytes - size, count
        if sampled_counts:
            label_cases.append(
                (
                    col("label") == label,
                    expr(f"rank IN ({', '.join(map(str, sampled_counts))})"),
                )
            )
            max_rank = max(max_rank, *sampled_counts)
            weights[label] = n_labelled / sum(sampled_counts.values())
    is_sampled = reduce(
        lambda acc, branch: acc.when(*branch), label_cases, when(lit(False), False)
    )

    # The rank-only predicate is pushed down below the join, so that only sampled texts are shuffled.
    sample = (
        df.filter((col("rank") <= max_rank) & is_sampled)
        .select("text", "label")
        .toArrow()
    )
    sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
    return sample.append_column(
        "weight", pa.array(map(weights.get, sample["label"].to_pylist()), pa.float64())
    )
