"""Test SimHash near-duplicate clustering against brute-force pairwise comparison."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from logloom.llm import queries, simhash, vantage_points
from tests.llm.support import (
    documents,
    split_lowercase_words,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows_by_id,
)
from tests.support import collect_row_counts


def reference_fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bit_columns = zip(
        *(
            f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}"
            for shingle in shingles
        )
    )
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(shingles)] for column in bit_columns
        ),
        2,
    )


def reference_components(rows: list[tuple]) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    components = {value: {value} for _, value in fingerprints}
    for left in components:
        for right in components:
            if (left ^ right).bit_count() <= 2 and components[left] is not components[
                right
            ]:
                components.update(
                    dict.fromkeys(
                        merged := components[left] | components[right], merged
                    )
                )
    fingerprints_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return Counter(
        (
            doc_id,
            f"{value:016x}",
            min(
                (
                    other_id
                    for other_id, other_value in fingerprints_with_id
                    if other_value in components[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    )


def collect_components(df) -> Counter:
    return Counter(
        (row.doc_id, f"{row.fingerprint % 2**64:016x}", row.component_id)
        for row in df.collect()
    )


def generate_clustered_points(seed: int) -> np.ndarray:
    """Generate isolated points, small clusters, and one dense cluster containing a third of all points."""
    rng = random.Random(seed)
    centers = [rng.getrandbits(64) for _ in range(600)]
    neighbors = [
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for center in centers * 4
    ]
    return np.unique(
        np.array(
            [*neighbors, *(centers[0] ^ low_bits for low_bits in range(1024))],
            np.uint64,
        )
    )


def brute_force_close_pairs(points: np.ndarray, radius: int) -> list[tuple[int, int]]:
    return list(
        zip(
            *np.nonzero(
                np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
            )
        )
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 5, 64])
def test_vp_tree_pairs_match_brute_force(radius):
    points = generate_clustered_points(radius)[:: 1 if radius < 64 else 10]
    assert list(
        zip(*vantage_points.close_pairs(points, radius))
    ) == brute_force_close_pairs(points, radius)


@pytest.mark.parametrize("radius", [1, 2, 3, 64])
def test_vp_tree_finds_all_pairs_in_unsplittable_cluster(radius):
    rng = random.Random(radius)
    center = rng.getrandbits(64)
    unstable_positions = [63, *rng.sample(range(63), 13)]
    size = 5000 if radius < 64 else 900
    neighbors = [
        center ^ sum(1 << bit for bit in unstable_positions if rng.random() < 0.3)
        for _ in range(size)
    ]
    points = np.unique(np.array(neighbors, np.uint64))
    assert list(
        zip(*vantage_points.close_pairs(points, radius))
    ) == brute_force_close_pairs(points, radius)


@pytest.mark.parametrize("portion_pairs", [1, 100, 1 << 18])
def test_spanning_links_connect_points_to_min_index_in_component(
    monkeypatch, portion_pairs
):
    monkeypatch.setattr(vantage_points, "_PORTION_PAIRS", portion_pairs)
    points = generate_clustered_points(3)
    components = {index: {index} for index in range(len(points))}
    for left, right in brute_force_close_pairs(points, 2):
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    expected = [
        (min(component), index)
        for index, component in components.items()
        if min(component) != index
    ]
    assert list(zip(*vantage_points.spanning_links(points, 2))) == expected


@pytest.mark.parametrize("unstable_bits", [15, 20, 28, 40])
def test_peak_memory_is_bounded_for_full_shard_of_near_duplicates(unstable_bits):
    points = np.unique(
        np.random.default_rng(0).integers(
            1 << unstable_bits, size=simhash.SHARD_POINTS, dtype="u8"
        )
    )
    tracemalloc.start()
    try:
        vantage_points.spanning_links(points, 2)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 64 << 20


@pytest.mark.parametrize("shard_points", [40, 500])
def test_finds_all_pairs_across_shards(spark, shard_points):
    points = generate_clustered_points(7)
    signed = points.view(np.int64)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": [*signed, *signed[:50], None]})
    )
    expected = Counter(
        (signed[left], signed[right])
        for left, right in brute_force_close_pairs(points, 2)
    )
    assert (
        collect_row_counts(
            simhash.find_fingerprint_pairs(fingerprints_df, shard_points=shard_points)
        )
        == expected
    )


def test_clusters_transitive_near_duplicates_and_heavily_duplicated_text(spark):
    words = generate_text(0, 3000).split()
    revisions = []
    for step in range(60):
        words[step * 50] = f"change{step}"
        revisions.append(" ".join(words))
    rows = list(
        enumerate(
            [
                *revisions,
                *[generate_text(1, 40)] * 60,
                *(generate_text(seed, seed % 7) for seed in range(60)),
            ]
        )
    )
    expected = reference_components(rows)
    assert (
        max(
            Counter(
                component for _, component in {row[1:] for row in expected}
            ).values()
        )
        > 5
    )
    assert (
        collect_components(
            simhash.find_near_duplicates(documents(spark, rows), shard_points=8)
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    assert collect_components(
        simhash.find_near_duplicates(docs_df)
    ) == reference_components(make_edge_case_rows())
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 5, 6, 7, 8, 9, 9, None, -(2**63), 2**63 - 1]
    )


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, site_data):
    rows = [
        (doc_id, row["text"])
        for doc_id, row in load_sample_rows_by_id(site_data).items()
    ]
    assert collect_row_counts(
        queries.near_duplicates(spark, site_data)
    ) == reference_components(rows)
