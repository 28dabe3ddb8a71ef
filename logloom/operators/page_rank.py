"""PageRank over a table of edges with ``source``, ``target`` and ``weight``, with a guaranteed error bound.

Up to normalization, PageRank solves ``score = 1 + damping * (incoming score contributions)``, even with
dangling nodes. A node's *residual* is the right-hand side minus its current score. Adding the residuals
to the scores and propagating them along the edges yields the next, smaller residuals. Once no residual
exceeds ``e``, every score has a relative error of at most ``e``.

Nodes are partitioned into blocks of bounded size, each storing its edges as packed arrays. Each step
is one shuffle, in which every block sends its contributions to the blocks holding the target nodes.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    first,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom.workspace import Materializer, checkpoint, scratch_tables

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Nodes with a higher out-degree than this have their edges sharded across different blocks.
EDGES_PER_SHARD = 20_000

_EDGES_PER_BLOCK = 500_000

_STEPS_PER_EXTRAPOLATION = 12

# Per-block arrays: node IDs, edges (as local source and target indices), and the routing of targets to blocks.
_ARRAY_DTYPES = {
    "ids": np.int64,
    "sources": np.int32,
    "targets": np.int32,
    "shares": np.float64,
    "sent_targets": np.int32,
    "sent_ids": np.int64,
    "receivers": np.int32,
    "receiver_ends": np.int32,
}

# ``trail`` holds a block's history matrix, with one column per node. Its rows are the scores,
# then the residuals after 0, 1, 2, ... further steps.
_HISTORY_SCHEMA = "block int, ids binary, trail binary"

# A block sends contributions (``amounts``) for the nodes in ``ids`` to any block, and its history to itself.
_MESSAGE_SCHEMA = "block int, sender int, ids binary, amounts binary, trail binary"


def _index_nodes(edges: DataFrame, edges_per_shard: int, n_blocks: int) -> DataFrame:
    """Assign each ``node`` a numeric ``id`` and compute its outgoing ``degree``, ``out_weight`` and ``shards``.

    Shard ``s`` is assigned to block ``(id + s) % n_blocks``. All shards of a node receive the same contributions.
    """
    node_weights = edges.select(col("source").alias("node"), "weight").union(
        edges.select("target", lit(None))
    )
    n_shards = least(floor(col("degree") / edges_per_shard) + 1, lit(n_blocks))
    return (
        node_weights.groupBy("node")
        .agg(count("weight").alias("degree"), F.sum("weight").alias("out_weight"))
        .withColumns({"shards": n_shards, "id": monotonically_increasing_id()})
    )


def _build_weighted_edges(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Key the edges by source ``id`` and ``shard``, and add their damped, normalized weight as ``share``."""
    targets = nodes.select("node", "id", "shards").toDF(
        "target", "target_id", "target_shards"
    )
    return (
        edges.join(targets.hint("shuffle_hash"), "target")
        .join(nodes.withColumnRenamed("node", "source").hint("shuffle_hash"), "source")
        .select(
            "id",
            pmod(xxhash64("target_id"), "shards").alias("shard"),
            "target_id",
            "target_shards",
            coalesce(col("weight") / col("out_weight") * damping, lit(0.0)).alias(
                "share"
            ),
        )
    )


def _pack_blocks(
    weighted_edges: DataFrame, nodes: DataFrame, n_blocks: int
) -> DataFrame:
    """Return one row of packed arrays for each non-empty ``block``."""

    def pack_block(rows: pa.Table) -> pa.Table:
        ids = np.unique(rows["id"].to_numpy())
        edges = rows.drop_null()
        target_ids, first_indices, targets = np.unique(
            edges["target_id"].to_numpy(), return_index=True, return_inverse=True
        )
        shard_counts = edges["target_shards"].to_numpy()[first_indices]
        sent_targets = np.repeat(np.arange(len(target_ids)), shard_counts)
        target_blocks = (
            target_ids[sent_targets]
            + np.arange(len(sent_targets))
            - (shard_counts.cumsum() - shard_counts)[sent_targets]
        ) % n_blocks
        sent_targets = sent_targets[np.argsort(target_blocks, kind="stable")]
        receivers, message_sizes = np.unique(target_blocks, return_counts=True)
        sources = np.searchsorted(ids, edges["id"].to_numpy())
        shares = edges["share"].to_numpy()
        arrays = (
            ids,
            sources,
            targets,
            shares,
            sent_targets,
            target_ids[sent_targets],
            receivers,
            message_sizes.cumsum(),
        )
        packed = {
            name: [array.astype(dtype).tobytes()]
            for (name, dtype), array in zip(_ARRAY_DTYPES.items(), arrays)
        }
        return pa.table({"block": rows["block"][:1], **packed})

    rows = weighted_edges.unionByName(
        nodes.select("id", lit(0).alias("shard")), allowMissingColumns=True
    )
    rows_with_block = rows.withColumn(
        "block", ((col("id") + col("shard")) % n_blocks).cast("int")
    ).drop("shard")
    return rows_with_block.groupBy("block").applyInArrow(
        pack_block,
        "block int, " + ", ".join(f"{name} binary" for name in _ARRAY_DTYPES),
    )


def _flat_map_blocks(
    blocks: DataFrame, func: Callable[[dict], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each block's row and flatten the results."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(list(func(block)), arrow_schema)

    return blocks.mapInArrow(map_batches, schema)


def _unpack_array(block: dict, name: str) -> np.ndarray:
    return np.frombuffer(block[name], _ARRAY_DTYPES[name])


def _unpack_history(block: dict) -> np.ndarray:
    return np.frombuffer(block["trail"]).reshape(-1, len(_unpack_array(block, "ids")))


def _initial_history(block: dict) -> np.ndarray:
    return np.outer([0.0, 1.0], np.ones(len(_unpack_array(block, "ids"))))


def _extrapolate(block: dict, weights: np.ndarray) -> np.ndarray:
    """Return the scores and residuals of a weighted combination of steps.

    Each step's scores include the residuals of all earlier steps.
    """
    history = _unpack_history(block)
    weighted_sums = np.einsum("ks,sn->kn", [1 - weights.cumsum(), weights], history[1:])
    return np.array([history[0] + weighted_sums[0], weighted_sums[1]])


def _extend_history(block: dict) -> np.ndarray:
    """Return the block's history with the next step's residuals appended, summed from its ``inbox`` messages."""
    ids = _unpack_array(block, "ids")
    residuals = np.zeros(len(ids))
    for message in sorted(block["inbox"], key=lambda message: message["sender"]):
        residuals[np.searchsorted(ids, _unpack_array(message, "ids"))] += np.frombuffer(
            message["amounts"]
        )
    return np.vstack([_unpack_history(block), residuals])


def _emit_messages(block: dict, history: np.ndarray) -> Iterator[dict]:
    """Yield the messages that propagate a block's latest residuals and carry its history to the next step."""
    edge_contributions = (
        _unpack_array(block, "shares") * history[-1][_unpack_array(block, "sources")]
    )
    target_contributions = np.bincount(
        _unpack_array(block, "targets"), edge_contributions
    )[_unpack_array(block, "sent_targets")]
    end_offsets = _unpack_array(block, "receiver_ends")
    messages = zip(
        _unpack_array(block, "receivers"),
        np.split(_unpack_array(block, "sent_ids"), end_offsets),
        np.split(target_contributions, end_offsets),
    )
    for receiver, ids, contributions in messages:
        yield {
            "block": int(receiver),
            "sender": block["block"],
            "ids": ids.tobytes(),
            "amounts": contributions.tobytes(),
        }
    yield {"block": block["block"], "trail": history.tobytes()}


def _compute_histories(
    blocks: DataFrame, messages: DataFrame, n_blocks: int
) -> DataFrame:
    """Compute each block's history over one extrapolation cycle, given the first step's ``messages``."""
    inbox = collect_list(
        when(col("sender").isNotNull(), struct("sender", "ids", "amounts"))
    ).alias("inbox")

    def join_messages(messages: DataFrame) -> DataFrame:
        by_block = messages.repartitionById(n_blocks, "block").groupBy("block")
        return blocks.join(
            by_block.agg(inbox, first("trail", True).alias("trail")).hint("merge"),
            "block",
        )

    for _ in range(_STEPS_PER_EXTRAPOLATION - 1):
        messages = _flat_map_blocks(
            join_messages(messages),
            lambda block: _emit_messages(block, _extend_history(block)),
            _MESSAGE_SCHEMA,
        )
    return _flat_map_blocks(
        join_messages(messages),
        lambda block: [{**block, "trail": _extend_history(block).tobytes()}],
        _HISTORY_SCHEMA,
    )


def _is_first_shard(block: dict, n_blocks: int) -> np.ndarray:
    return _unpack_array(block, "ids") % n_blocks == block["block"]


def _solve_extrapolation_weights(
    histories: DataFrame, n_blocks: int
) -> tuple[np.ndarray, float]:
    """Return the step weights, summing to 1, that minimize the combined residuals, and the maximum residual left.

    This is reduced rank extrapolation. It falls back to the last step alone if that has a smaller
    total residual, so convergence is never slower than plain iteration.
    """
    size = _STEPS_PER_EXTRAPOLATION + 1

    def compute_gram_matrix(block: dict) -> Iterator[dict]:
        residuals = _unpack_history(block)[1:, _is_first_shard(block, n_blocks)]
        yield {"products": np.einsum("in,jn->ij", residuals, residuals).ravel()}

    products_by_position = (
        _flat_map_blocks(histories, compute_gram_matrix, "products array<double>")
        .select(posexplode("products"))
        .groupBy("pos")
    )
    gram_matrix = np.reshape(
        [total for _, total in sorted(products_by_position.sum("col").collect())],
        (size, size),
    )
    candidates = [np.eye(size)[-1]]
    scale = np.sqrt(gram_matrix.diagonal())
    if scale.all():
        weights = (
            np.linalg.solve(
                gram_matrix / np.outer(scale, scale) + 1e-14 * np.eye(size), 1 / scale
            )
            / scale
        )
        candidates.insert(0, weights / weights.sum())

    def compute_residual_norms(block: dict) -> Iterator[dict]:
        for index, candidate in enumerate(candidates):
            abs_residuals = np.abs(_extrapolate(block, candidate)[1])
            yield {
                "number": index,
                "total": abs_residuals[_is_first_shard(block, n_blocks)].sum(),
                "largest": abs_residuals.max(),
            }

    norms_by_candidate = _flat_map_blocks(
        histories, compute_residual_norms, "number int, total double, largest double"
    ).groupBy("number")
    best = min(
        norms_by_candidate.agg(F.sum("total"), F.max("largest")).collect(),
        key=lambda row: (row[1], row[0]),
    )
    return candidates[best[0]], best[2]


def _iterate_until_converged(
    blocks: DataFrame, n_blocks: int, tolerance: float, materialize: Materializer
) -> DataFrame:
    """Return each node's ``id`` and converged, unnormalized ``score``. Only the latest histories stay materialized."""
    messages = _flat_map_blocks(
        blocks,
        lambda block: _emit_messages(block, _initial_history(block)),
        _MESSAGE_SCHEMA,
    )
    histories = None
    while True:
        previous_histories = histories
        histories = materialize(_compute_histories(blocks, messages, n_blocks))
        if previous_histories is not None:
            materialize.release(previous_histories)
        weights, max_residual = _solve_extrapolation_weights(histories, n_blocks)
        # Normalizing the scores to sum to 1 can double their error.
        if max_residual <= tolerance / (2 + tolerance):
            break
        blocks_with_history = blocks.join(
            histories.drop("ids").repartitionById(n_blocks, "block").hint("merge"),
            "block",
        )
        messages = _flat_map_blocks(
            blocks_with_history,
            lambda block, weights=weights: _emit_messages(
                block, _extrapolate(block, weights)
            ),
            _MESSAGE_SCHEMA,
        )

    def extract_scores(block: dict) -> Iterator[dict]:
        first_shard_mask = _is_first_shard(block, n_blocks)
        yield {
            "id": _unpack_array(block, "ids")[first_shard_mask],
            "score": _extrapolate(block, weights)[0, first_shard_mask],
        }

    scores = _flat_map_blocks(
        histories, extract_scores, "id array<long>, score array<double>"
    )
    return materialize(scores.select(inline(arrays_zip("id", "score"))))


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` within a relative error of ``tolerance``. The scores sum to 1."""
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    with scratch_tables(edges.sparkSession) as materialize:
        edges = materialize(edges)
        n_edges = edges.count()
        if not n_edges:
            return checkpoint(
                edges.select(col("source").alias("node"), lit(0.0).alias("score"))
            )
        n_blocks = max(
            min(n_edges // edges_per_shard + 1, parallelism),
            n_edges // _EDGES_PER_BLOCK + 1,
        )
        nodes = materialize(_index_nodes(edges, edges_per_shard, n_blocks))
        # Pack and partition the edges once, so that only residuals move between tasks afterward.
        blocks = materialize(
            _pack_blocks(_build_weighted_edges(edges, nodes, damping), nodes, n_blocks)
        )
        blocks = blocks.repartitionById(n_blocks, "block").persist()
        try:
            # The optimizer only knows a cache's partitioning once it is materialized.
            blocks.count()
            scores = _iterate_until_converged(blocks, n_blocks, tolerance, materialize)
        finally:
            blocks.unpersist()
        total = scores.agg(F.sum("score")).scalar()
        return checkpoint(
            scores.join(nodes, "id").select(
                "node", (col("score") / total).alias("score")
            )
        )
