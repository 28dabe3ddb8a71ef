"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and vantage-point tree search.

Fingerprints are deduplicated first. The top levels of the tree are built from a bounded sample and
partition the distinct fingerprints into shards that overlap at their boundaries. Each shard then builds
its own subtree. Sampling only affects shard balance: every pair within the distance threshold is found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from logloom.llm import vantage_points
from logloom.llm.arrays import (
    hash_spans,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    raw_bytes,
)
from logloom.llm.corpus import join_salted, row_key, sanitized_text, drop_rows_by_key
from logloom.llm.tasks import (
    Batches,
    salted_key,
    map_batches,
    map_groups,
    apply_arrow_udf,
)
from logloom.llm.words import split_words
from logloom.operators.graphs import connected_components
from logloom.session import get_shuffle_partitions
from logloom.workspace import checkpoint, scratch_tables

SHARD_POINTS = 32_768

# Target sample size per shard, and overall sample size limit, for building the top levels of the tree.
_SAMPLES_PER_SHARD = 32
_MAX_SAMPLE_SIZE = 100_000
_MIN_SHARD_POINTS = 1024

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)

# Takes a shard's sorted fingerprints and the maximum distance, and returns edges as index pairs.
_Search = Callable[[np.ndarray, int], vantage_points.Pairs]


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each group of hashes, return the bits that are set in more than half of them."""
    bin_offsets = offsets_to_parent_indices(lengths_to_offsets(counts)) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(counts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def fingerprint(shingle_words: int = 3, seed: int = 42) -> Column:
    """Return the SimHash of ``text`` as a signed 64-bit integer, or 0 if the text has no words.

    It is computed from the XXH64 hashes of all shingles, including duplicates, after lowercasing ASCII
    letters and joining words with single spaces. A text shorter than a shingle counts as one shingle.
    """

    def hash_shingles(texts: pa.Array) -> pa.Array:
        words, offsets = split_words(pc.ascii_lower(texts))
        data, word_offsets = raw_bytes(pc.binary_join_element_wise(words, "", " "))
        n_words = np.diff(offsets)
        n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
        start_indices = ranges(offsets[:-1], n_shingles)
        end_offsets = (
            word_offsets[
                start_indices
                + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
            ]
            - 1
        )
        return pa.array(
            _majority_bits(
                hash_spans(data, word_offsets[start_indices], end_offsets, seed),
                n_shingles,
            )
        )

    return apply_arrow_udf(hash_shingles, "long", sanitized_text()).alias("fingerprint")


def _points(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, shard_points: int
) -> DataFrame:
    """Assign each distinct ``fingerprint`` to at least one ``shard``, co-locating every pair within ``max_distance``."""
    total = fingerprints.count()
    target_size = min(
        shard_points,
        max(
            total // get_shuffle_partitions(fingerprints.sparkSession),
            _MIN_SHARD_POINTS,
        ),
    )
    sample_interval = max(
        target_size // _SAMPLES_PER_SHARD, total // _MAX_SAMPLE_SIZE + 1, 2
    )
    sample = fingerprints.filter(
        pmod(xxhash64("fingerprint"), lit(sample_interval)) == 0
    ).toArrow()
    tree = vantage_points.build_tree(
        np.sort(_points(sample["fingerprint"])),
        max_distance,
        max(target_size // sample_interval, 8),
    )
    n_leaves = sum(int((~level.splits).sum()) for level in tree)

    def assign_leaves(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for points, leaves in vantage_points.route_to_leaves(
                tree, _points(batch["fingerprint"]), max_distance
            ):
                yield {"fingerprint": points.view(np.int64), "leaf": leaves}

    assignments = map_batches(
        fingerprints, assign_leaves, "fingerprint long, leaf long"
    )
    # Vantage points cannot split a tight cluster, so oversized leaves are hash-partitioned instead, with
    # one shard per pair of partitions. This table has at most one row per leaf, so it is safe to broadcast.
    oversized_leaves = (
        assignments.groupBy("leaf")
        .agg(floor(count("*") / shard_points).alias("parts"))
        .filter("parts > 2")
    )
    n_parts = coalesce("parts", lit(1))
    part_id = pmod(xxhash64("fingerprint"), n_parts)
    other_part_id = col("other")
    pair_id = least(part_id, other_part_id) * n_parts + greatest(part_id, other_part_id)
    return (
        assignments.join(broadcast(oversized_leaves), "leaf", "left")
        .withColumn("other", explode(sequence(lit(0), n_parts - 1)))
        .filter((n_parts == 1) | (part_id != other_part_id))
        .select(
            "fingerprint",
            salted_key(assignments, "leaf", n_leaves, pair_id).alias("shard"),
        )
    )


def _find_edges(
    fingerprints: DataFrame, max_distance: int, shard_points: int, search: _Search
) -> DataFrame:
    def search_shard(batches: Batches) -> Iterator[dict]:
        points = np.sort(
            np.concatenate([_points(batch["fingerprint"]) for batch in batches])
        )
        source_indices, target_indices = search(points, max_distance)
        yield {
            "source": points[source_indices].view(np.int64),
            "target": points[target_indices].view(np.int64),
        }

    return map_groups(
        _assign_shards(fingerprints, max_distance, shard_points),
        "shard",
        search_shard,
        "source long, target long",
    )


def find_fingerprint_pairs(
    df: DataFrame, max_distance: int = 2, shard_points: int = SHARD_POINTS
) -> DataFrame:
    """Return unique (``source``, ``target``) pairs of distinct ``fingerprint`` values within ``max_distance`` bits."""
    fingerprints = checkpoint(df.select("fingerprint").dropna().distinct())
    return _find_edges(
        fingerprints, max_distance, shard_points, vantage_points.close_pairs
    ).distinct()


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``row_key`` for each row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest id in the connected component (null only if all its ids are null), and that document is
    marked ``kept``. Ties on id are broken by text hash, and rows with the same id and text get the
    same result. Texts without words all have fingerprint 0. Long texts are not truncated and other
    columns are ignored. Empty input produces empty output.
    """
    sort_key = struct(col("row_key.doc_id").isNull().alias("unnamed"), "row_key")
    with scratch_tables(docs.sparkSession) as materialize:
        hashed_docs = materialize(docs.select(row_key(), fingerprint(shingle_words)))
        groups = materialize(
            hashed_docs.groupBy("fingerprint").agg(
                F.min(sort_key).alias("first"), count("*").alias("n")
            )
        )

        edges = _find_edges(
            groups.select("fingerprint"),
            max_distance,
            shard_points,
            vantage_points.spanning_links,
        )
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        # Most fingerprints belong to a single document and have no edges, so they need no lookup entry.
        duplicate_groups = materialize(
            groups.join(components, "fingerprint", "left")
            .filter((col("n") > 1) | col("component").isNotNull())
            .select(
                "fingerprint",
                coalesce("component", "fingerprint").alias("component"),
                "first",
            )
        )
        canonical_keys = duplicate_groups.groupBy("component").agg(
            F.min("first")["row_key"].alias("keeper")
        )
        canonical_keys = join_salted(
            duplicate_groups.drop("first"),
            canonical_keys,
            "component",
            spread_by="fingerprint",
        ).drop("component")

        canonical_key = coalesce("keeper", "row_key")
        result_cols = [
            canonical_key["doc_id"].alias("component_id"),
            (canonical_key == col("row_key")).alias("kept"),
        ]
        joined = join_salted(
            hashed_docs, canonical_keys, "fingerprint", spread_by="row_key"
        )
        return checkpoint(
            joined.select("row_key.doc_id", "fingerprint", *result_cols, "row_key")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving all columns."""
    return drop_rows_by_key(
        docs,
        find_near_duplicates(docs, shingle_words, max_distance).filter(~col("kept")),
    )
