"""Tests for the cuckoo filter, the digest index built on it, and exact deduplication."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from logloom.llm import exact_dedup, queries
from logloom.llm.cuckoo import CuckooFilter
from logloom.llm.exact_dedup import DigestIndex
from logloom.session import session_setting
from tests.llm.support import documents, make_edge_case_documents, make_edge_case_rows
from tests.support import collect_row_counts


def find_duplicates_with_sql(table) -> Counter:
    with duckdb.connect() as conn:
        conn.register("documents", table)
        return Counter(conn.sql(queries.EXACT_COPIES_SQL).fetchall())


def generate_random_keys(seed: int, count: int) -> list[int]:
    rng = random.Random(seed)
    return [rng.getrandbits(64) for _ in range(count)]


def test_cuckoo_filter_resizes_without_losing_keys():
    cuckoo_filter = CuckooFilter()
    keys = generate_random_keys(0, 30_000)
    for key in keys:
        cuckoo_filter.insert(key)
    assert all(key in cuckoo_filter for key in keys)
    assert len(cuckoo_filter.slots) == 32_768
    assert sum(key in cuckoo_filter for key in generate_random_keys(1, 50_000)) < 20


def test_delete_preserves_other_keys_with_same_fingerprint_and_bucket():
    cuckoo_filter, keys = CuckooFilter(), generate_random_keys(2, 500)
    colliding_keys = [key ^ 1 << 40 for key in keys]
    for key in keys + colliding_keys[:100]:
        cuckoo_filter.insert(key)
    cuckoo_filter = CuckooFilter(
        cuckoo_filter.slots.tobytes(), cuckoo_filter.keys.tobytes()
    )
    cuckoo_filter.delete(colliding_keys + keys[250:])
    assert all(key in cuckoo_filter for key in keys[:250])
    assert not any(key in cuckoo_filter for key in keys[250:])
    assert list(cuckoo_filter.keys) == keys[:250]


def test_saved_index_supports_inserts_and_deletes(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(400)]
    DigestIndex.build(documents(spark, rows[:10]), n_buckets=3).save(
        str(tmp_path / "first")
    )
    after_insert = DigestIndex.load(spark, str(tmp_path / "first")).insert(
        documents(spark, [*rows[10:], (900, "text 1")])
    )
    after_insert = after_insert.save(str(tmp_path / "second"))
    after_delete = after_insert.delete(
        documents(spark, ["text 2", "text 399", "never there"])
    )

    lookup_docs = documents(
        spark, ["text 0", "text 1", "text 2", "text 399", "never there", None]
    )
    assert collect_row_counts(after_insert.lookup(lookup_docs)) == Counter(
        [(0, 0, 1), (1, 900, 2), (2, 2, 1), (3, 399, 1)]
    )
    assert collect_row_counts(after_delete.lookup(lookup_docs)) == Counter(
        [(0, 0, 1), (1, 900, 2)]
    )
    assert (
        after_delete.content.count()
        == sum(len(row["keys"]) // 8 for row in after_delete.filters.collect())
        == 398
    )


def test_digest_collision_does_not_merge_different_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda: lit(b"the same digest").alias("digest")
    )
    index = DigestIndex.build(documents(spark, ["one", "other", "one"]), n_buckets=2)
    assert collect_row_counts(
        index.content, "text", "keep_id", "group_size"
    ) == Counter([(b"one", 2, 2), (b"other", 1, 1)])
    assert collect_row_counts(
        index.lookup(documents(spark, ["other", "a third"]))
    ) == Counter([(0, 1, 1)])


def test_hot_key_lookups_are_spread_across_partitions(spark, tmp_path):
    index = DigestIndex.build(
        documents(spark, ["hot text", "other"]), n_buckets=2
    ).save(str(tmp_path))
    lookup_docs = documents(spark, ["hot text"] * 4000)
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            rows_per_partition = collect_row_counts(
                index.lookup(lookup_docs).select(spark_partition_id())
            )
    assert rows_per_partition.total() == 4000 and len(rows_per_partition) >= 4


def test_dedup_handles_hot_key_in_oversized_partition(spark):
    phrase = when(col("id") % 3 == 0, "hot text").otherwise(
        format_string("%08d", col("id") % 5000)
    )
    text = repeat(phrase, 500)
    docs = spark.range(9000, numPartitions=1).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    assert collect_row_counts(
        exact_dedup.find_exact_duplicates(docs).drop("row_key")
    ) == find_duplicates_with_sql(docs.toArrow())


def test_dedup_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    expected = find_duplicates_with_sql(
        documents(spark, make_edge_case_rows()).toArrow()
    )
    assert (
        collect_row_counts(exact_dedup.find_exact_duplicates(docs).drop("row_key"))
        == expected
    )
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [*range(2, 11), None, -(2**63), 2**63 - 1]
    )


def test_empty_table_has_no_duplicates(spark):
    assert exact_dedup.find_exact_duplicates(documents(spark, [])).collect() == []


def test_dedup_matches_reference_sql_on_sample_corpus(spark, site_data):
    expected = find_duplicates_with_sql(pq.read_table(f"{site_data}/documents.parquet"))
    assert collect_row_counts(queries.exact_duplicates(spark, site_data)) == expected
