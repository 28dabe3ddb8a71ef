"""Connected components and shortest paths on edge tables with ``source`` and ``target`` columns.

Each iteration runs a few joins and aggregations and materializes the result to a scratch table.
The algorithms run until convergence, with no fixed iteration limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from logloom.workspace import Materializer, checkpoint, scratch_tables

# Chain compression costs several passes, so only use it for searches deeper than a typical site.
_PASSES_BEFORE_SKIPPING = 6


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``component`` to the node with the lowest hash among itself and its neighbours."""
    min_hash_node = least(
        *[
            struct(
                xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("node")
            )
            for node_col in ("source", "target")
        ]
    )
    bidirectional_edges = edges.union(edges.select("target", "source"))
    return bidirectional_edges.groupBy(col("source").alias("node")).agg(
        F.min(min_hash_node)["node"].alias("component")
    )


def _contract_edges(edges: DataFrame, component_mapping: DataFrame) -> DataFrame:
    """Replace each node with its component, dropping self-loops and duplicate edges."""
    return (
        edges.join(component_mapping.toDF("source", "one"), "source")
        .join(component_mapping.toDF("target", "other"), "target")
        .filter(col("one") != col("other"))
        .select(
            least("one", "other").alias("source"),
            greatest("one", "other").alias("target"),
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of an undirected graph with a representative node of its ``component``.

    Each node merges into the neighbour with the lowest hash, which shrinks any graph, even a long chain,
    by a constant fraction per iteration (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    with scratch_tables(edges.sparkSession) as materialize:
        edges = materialize(edges.select("source", "target"))
        component_mappings = [materialize(_min_hash_neighbours(edges, seed=0))]
        while not (
            edges := materialize(_contract_edges(edges, component_mappings[-1]))
        ).isEmpty():
            component_mappings.append(
                materialize(_min_hash_neighbours(edges, seed=len(component_mappings)))
            )

        labels = component_mappings.pop()
        for mapping in reversed(component_mappings):
            relabelled = mapping.join(
                labels.toDF("component", "final"), "component", "left"
            )
            labels = relabelled.select(
                "node", coalesce("final", "component").alias("component")
            )
        return checkpoint(labels)


def _compress_chains(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Replace each edge's source with its predecessor if the source is unvisited and has one incoming edge.

    An incoming edge from the edge's own target is ignored, since shortest paths never backtrack. Each
    call halves the length of a chain without changing distances or increasing the number of edges.
    """
    incoming_edge = struct("source", "length")
    chain_nodes = (
        edges.groupBy(col("target").alias("node"))
        .agg(
            count("*").alias("ways"),
            F.min(incoming_edge).alias("one"),
            F.max(incoming_edge).alias("other"),
        )
        .filter(col("ways") <= 2)
        .join(distances, "node", "left_anti")
    )
    first_edge = col("one")
    second_edge = col("other")
    target = col("target")
    predecessor_edge = when(
        (col("ways") == 1) | (second_edge["source"] == target), first_edge
    ).when(first_edge["source"] == target, second_edge)
    return (
        edges.join(chain_nodes, col("source") == col("node"), "left")
        .groupBy(coalesce(predecessor_edge["source"], "source").alias("source"), target)
        .agg(
            F.min(col("length") + coalesce(predecessor_edge["length"], lit(0))).alias(
                "length"
            )
        )
        .filter(col("source") != target)
    )


def _relax_edges(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Relax the outgoing edges of nodes whose distance ``improved`` in the previous iteration."""
    frontier = distances.filter("improved").withColumnRenamed("node", "source")
    candidate_distances = edges.join(frontier, "source").select(
        "target", col("hops") + col("length"), lit(None)
    )
    min_hops = F.min("hops")
    return (
        distances.select("node", "hops", col("hops").alias("known"))
        .union(candidate_distances)
        .groupBy("node")
        .agg(
            min_hops.alias("hops"),
            (~min_hops.eqNullSafe(F.min("known"))).alias("improved"),
        )
    )


def _has_converged(distances: DataFrame) -> bool:
    return distances.filter("improved").isEmpty()


def _finish_with_chain_compression(
    edges: DataFrame, distances: DataFrame, materialize: Materializer
) -> DataFrame:
    """Run the search to convergence using chain compression.

    The search so far must have used only unit-length edges, so that ``distances`` are already final.
    """
    edges = materialize(
        edges.join(distances, col("target") == col("node"), "left_anti")
    )
    settled_distances = distances.filter(~col("improved"))
    distances = distances.filter("improved")
    # Compressing a cycle would double edge lengths indefinitely. No shortest path exceeds the edge count.
    is_within_max_length = col("length") <= edges.count()
    while not _has_converged(distances):
        edges = materialize(
            _compress_chains(edges, distances).filter(is_within_max_length)
        )
        distances = materialize(_relax_edges(edges, distances))
    return settled_distances.union(distances)


def hop_distances(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` along directed edges from any of ``start_nodes`` to each reachable ``node``.

    Site graphs are usually shallow, but pagination and crawlers that enumerate ids create long chains,
    so the breadth-first search switches to chain compression if it does not converge quickly.
    """
    with scratch_tables(edges.sparkSession) as materialize:
        edges = materialize(
            edges.select("source", "target", lit(1).cast("long").alias("length"))
        )
        distances = materialize(
            start_nodes.select(
                "node", lit(0).alias("hops"), lit(True).alias("improved")
            )
        )
        for _ in range(_PASSES_BEFORE_SKIPPING):
            distances = materialize(_relax_edges(edges, distances))
            if _has_converged(distances):
                break
        else:
            distances = _finish_with_chain_compression(edges, distances, materialize)
        return checkpoint(distances.select("node", col("hops").cast("int")))
