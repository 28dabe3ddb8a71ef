"""Test work partitioning across tasks and the text column handling shared by all operators."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, isnull, lit, spark_partition_id

from logloom.llm import corpus, simhash, tasks
from logloom.session import session_setting
from tests.support import collect_row_counts


def test_slices_cover_all_rows_and_exceed_max_bytes_by_at_most_one_string():
    sizes = [0, 0, 40, 3, 500, 0, *[7] * 50, 0]
    bounds = list(
        tasks.slice_bounds(pa.array(["x" * size for size in sizes]), max_bytes=50)
    )
    assert [i for start, end in bounds for i in range(start, end)] == list(
        range(len(sizes))
    )
    assert all(sum(sizes[start : end - 1]) <= 50 for start, end in bounds)


def test_map_cogroups_handles_groups_spanning_multiple_batches(spark):
    def aggregate_group(group_table: pa.Table, batches):
        yield {
            "held": [sum(group_table["price"].to_pylist())],
            "streamed": [sum(batch.num_rows for batch in batches)],
        }

    buffered_df = spark.range(30).selectExpr("id % 3 * 8 AS key", "id AS price")
    streamed_df = spark.range(300).selectExpr("(id % 3 + 1) * 8 AS key")
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        sums = collect_row_counts(
            tasks.map_cogroups(
                buffered_df,
                streamed_df,
                "key",
                aggregate_group,
                "held long, streamed long",
            )
        )
    assert sums == Counter([(135, 0), (145, 100), (155, 100), (0, 100)])


@pytest.mark.parametrize("n_keys", [5, 8, 16])
def test_salted_key_assigns_each_salt_to_a_different_partition(spark, n_keys):
    def emit_partition_id(_):
        yield {"task": [TaskContext.get().partitionId()]}

    salts_df = spark.range(8).withColumn("key", lit(3))
    salted_df = salts_df.select(
        tasks.salted_key(salts_df, "key", n_keys, col("id")).alias("key")
    )
    assert (
        len(
            collect_row_counts(
                tasks.map_groups(salted_df, "key", emit_partition_id, "task int")
            )
        )
        == 8
    )


def test_salted_join_distributes_hot_key_without_aqe_or_broadcast(spark):
    skewed_df = spark.range(24_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    lookup_df = spark.range(-1, 100).selectExpr("id AS key", "id * 2 AS value")
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            joined_df = corpus.join_salted(skewed_df, lookup_df, "key", spread_by="id")
            assert (
                max(
                    collect_row_counts(
                        joined_df.select(spark_partition_id(), isnull("value"))
                    ).values()
                )
                < 24_000 / 8
            )
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed_df.join(lookup_df, "key", "left")
    )


def test_invalid_utf8_is_treated_as_replacement_character(spark):
    # The malformed text is synthetic test data.
    texts_df = spark.createDataFrame(
        [(b"caf\xe9 au lait",), ("caf\ufffd au lait".encode(),)], "text binary"
    )
    assert (
        len(
            collect_row_counts(
                texts_df.select(col("text").cast("string")).select(
                    simhash.fingerprint()
                )
            )
        )
        == 1
    )
