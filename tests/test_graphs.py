"""Tests comparing the graph algorithms with reference implementations."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from logloom.operators import graphs
from logloom.operators.page_rank import page_rank
from logloom.queries.visits import ENDPOINT_TRANSITIONS_SQL, endpoint_rank
from logloom.workspace import get_shared_scratch_folder
from tests.support import run_sql


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "source string, target string, weight long")


def reference_page_rank(edges) -> dict[str, float]:
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    num_nodes = len(nodes)
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transition_matrix[nodes.index(source), nodes.index(target)] += weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(num_nodes) - 0.85 * transition_matrix.T,
                np.full(num_nodes, 0.15 / num_nodes),
            ),
        )
    )


def test_endpoint_rank_matches_exact_solution_within_tolerance(spark, awkward_data):
    edges = [
        tuple(row.values())[:3]
        for row in run_sql(awkward_data, ENDPOINT_TRANSITIONS_SQL).to_pylist()
    ]
    scores = dict(endpoint_rank(spark, awkward_data).collect())
    assert scores == approx(reference_page_rank(edges), rel=1e-3)
    assert sum(scores.values()) == approx(1)


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([("a", "b", 1)], id="dead end"),
        pytest.param(
            [("hub", f"leaf {n}", n + 1) for n in range(12)]
            + [("leaf 0", "hub", 1), ("leaf 1", "x", 1)]
            + [("x", "y", 3), ("y", "x", 1)],
            id="sharded hub and a trap",
        ),
    ],
)
def test_page_rank_handles_dangling_nodes_hubs_and_rank_sinks(spark, edges):
    scores = dict(page_rank(make_edges_df(spark, edges), edges_per_shard=5).collect())
    assert scores == approx(reference_page_rank(edges), rel=1e-3)


def test_page_rank_shuffles_once_per_iteration(spark):
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    edges = [("a", "b", 1), ("b", "a", 1), ("b", "c", 1), ("c", "a", 2)]
    context.setLocalProperty("spark.jobGroup.id", "ranking")
    try:
        scores_df = page_rank(make_edges_df(spark, edges), edges_per_shard=2)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    # Each shuffle is a job. PageRank converges in 12 iterations here; the other jobs prepare the graph and read the scores.
    assert len(tracker.getJobIdsForGroup("ranking")) <= 12 + 28
    assert dict(scores_df.collect()) == approx(reference_page_rank(edges), rel=1e-3)


def test_page_rank_with_more_blocks_than_cores(spark, monkeypatch):
    monkeypatch.setattr("logloom.operators.page_rank._EDGES_PER_BLOCK", 50)
    edges = (
        tangle_with_a_chain()
        + [("hub", f"chain {n}", n + 1) for n in range(90)]
        + [("5", "hub", 9)]
    )
    scores = page_rank(make_edges_df(spark, edges), edges_per_shard=5).collect()
    assert len(scores) == len(dict(scores)) and dict(scores) == approx(
        reference_page_rank(edges), rel=1e-3
    )


def test_page_rank_cleans_up_intermediate_tables(spark):
    def list_scratch_tables() -> set[Path]:
        return {
            path.parent
            for path in Path(get_shared_scratch_folder(spark)).rglob("part-*")
        }

    tables_before = list_scratch_tables()
    scores_df = page_rank(
        make_edges_df(spark, [("a", "b", 1), ("b", "a", 1), ("b", "c", 1)])
    )
    assert len(list_scratch_tables() - tables_before) == 1 and scores_df.count() == 3


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    edges = [(f"chain {n:04d}", f"chain {n + 1:04d}", 1) for n in range(300)]
    edges += [("star", f"ray {n}", 1) for n in range(200)] + [("alone", "alone", 1)]
    edges += [(f"{rng.randrange(200)}", f"{rng.randrange(200)}", 1) for _ in range(90)]

    expected: set[frozenset] = set()
    for source, target, _ in edges:
        components_to_merge = {
            component
            for component in expected
            if source in component or target in component
        }
        expected = expected - components_to_merge | {
            frozenset({source, target}.union(*components_to_merge))
        }

    labels = dict(graphs.connected_components(make_edges_df(spark, edges)).collect())
    assert {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    } == expected


def tangle_with_a_chain() -> list[tuple]:
    rng = random.Random(8)
    edges = [(f"{rng.randrange(60)}", f"{rng.randrange(60)}", 1) for _ in range(130)]
    edges += [(f"chain {n}", f"chain {n + 1}", 1) for n in range(400)] + [
        ("0", "chain 0", 1)
    ]
    edges += [
        ("chain 100", "chain 130", 1),
        ("chain 300", "chain 200", 1),
        ("chain 400", "5", 1),
    ]
    return (
        edges
        + [(f"loop {n}", f"loop {(n + 1) % 5}", 1) for n in range(5)]
        + [("loop 0", "chain 50", 1)]
    )


def pages_walked_both_ways() -> list[tuple]:
    edges = [(f"{n}", f"{n + 1}", 1) for n in range(3000)] + [
        ("700", "2900", 1),
        ("1500", "side", 1),
    ]
    return (
        edges
        + [(target, source, 1) for source, target, _ in edges]
        + [("1999", "dead end", 1)]
    )


@pytest.mark.parametrize("graph", [tangle_with_a_chain, pages_walked_both_ways])
def test_hop_distances_match_breadth_first_search(spark, graph):
    edges = graph()
    expected, frontier = {}, {"0"}
    for hops in range(len(edges)):
        expected |= dict.fromkeys(frontier, hops)
        frontier = {
            target for source, target, _ in edges if source in frontier
        } - expected.keys()

    start_nodes_df = spark.createDataFrame([("0",)], "node string")
    assert (
        dict(
            graphs.hop_distances(make_edges_df(spark, edges), start_nodes_df).collect()
        )
        == expected
    )
