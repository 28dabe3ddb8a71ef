"""Vantage-point trees over 64-bit fingerprints under Hamming distance (Yianilos, 1993).

A node splits its points at a threshold distance (``border``) from a vantage point. By the triangle
inequality, a point farther than ``border + radius`` cannot be within ``radius`` of any point inside the
threshold. The inner branch therefore takes distances up to ``border + radius`` and the outer branch those
above ``border``: every close pair shares a branch, so no cross-branch comparisons are needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from logloom.llm.arrays import lengths_to_offsets, ranges, run_offsets

_BITS = 1 << np.arange(64, dtype=np.uint64)
_DISTANCES = len(_BITS) + 1

# Split a node only if at most this fraction of its pairwise comparisons remains. In a dense cluster most
# points are copied to both branches, so the limit is stricter within a shard, where all copies are in memory.
_SHARE_AMONG_SHARDS = 0.95
_SHARE_WITHIN_SHARD = 0.85

# Per-point routing overhead of a split within a shard, measured in pairwise comparisons.
_PAIRS_PER_POINT = 8

# Leaves above this size are too dense for any vantage point to split, and are partitioned by bit masks.
_CROWDED_LEAF_POINTS = 512

# Flush buffered pairs once the batch reaches this size.
_PORTION_PAIRS = 1 << 18

# Parallel arrays holding the first and second element of each pair.
Pairs = tuple[np.ndarray, np.ndarray]

# Whether to split each node, given its size and the sum of the squared sizes of its branches.
_SplitRule = Callable[[np.ndarray, np.ndarray], np.ndarray]


class TreeLevel(NamedTuple):
    """The nodes at one tree depth. Inner children of split nodes are numbered before outer children."""

    vantages: np.ndarray
    borders: np.ndarray
    splits: np.ndarray

    def descend(
        self, points: np.ndarray, node_ids: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route the points of split nodes to every child that the triangle inequality cannot prune."""
        margins = (
            np.bitwise_count(points ^ self.vantages[node_ids]) - self.borders[node_ids]
        )
        is_inner = self.splits[node_ids] & (margins <= radius)
        is_outer = self.splits[node_ids] & (margins > 0)
        child_offsets = lengths_to_offsets(self.splits)
        child_ids = np.concatenate(
            [
                child_offsets[node_ids[is_inner]],
                child_offsets[-1] + child_offsets[node_ids[is_outer]],
            ]
        )
        return np.concatenate([points[is_inner], points[is_outer]]), child_ids


def _build_levels(
    points: np.ndarray, radius: int, should_split: _SplitRule
) -> Iterator[tuple[TreeLevel, np.ndarray, np.ndarray]]:
    """Build a tree breadth-first, yielding each level with its points and their node ids, sorted by node id."""
    rng = np.random.default_rng(0)
    node_ids = np.zeros(len(points), np.int64)
    while len(points):
        sizes = np.bincount(node_ids)
        vantage_points = points[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)]
        bins = node_ids * _DISTANCES + np.bitwise_count(
            points ^ vantage_points[node_ids]
        )
        cumulative_counts = (
            np.bincount(bins, minlength=len(sizes) * _DISTANCES)
            .reshape(-1, _DISTANCES)
            .cumsum(axis=1)
        )
        inner_sizes = cumulative_counts[
            :, np.minimum(np.arange(_DISTANCES) + radius, _DISTANCES - 1)
        ]
        work = inner_sizes**2 + (sizes[:, None] - cumulative_counts) ** 2
        level = TreeLevel(
            vantage_points, work.argmin(axis=1), should_split(sizes, work.min(axis=1))
        )
        yield level, points, node_ids
        points, node_ids = level.descend(points, node_ids, radius)


def build_tree(points: np.ndarray, radius: int, max_leaf_size: int) -> list[TreeLevel]:
    """Build the tree's levels, splitting nodes larger than ``max_leaf_size`` when that saves enough comparisons."""

    def should_split(sizes: np.ndarray, work: np.ndarray) -> np.ndarray:
        return (sizes > max_leaf_size) & (work <= _SHARE_AMONG_SHARDS * sizes**2)

    return [
        level
        for level, _, _ in _build_levels(
            points if len(points) else np.zeros(1, np.uint64), radius, should_split
        )
    ]


def route_to_leaves(
    tree: list[TreeLevel], points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Route points through the tree and yield them with their leaf ids. A point often reaches several leaves."""
    node_ids = np.zeros(len(points), np.int64)
    leaf_offset = 0
    for level in tree:
        leaf_ids = leaf_offset + lengths_to_offsets(~level.splits)
        at_leaf = ~level.splits[node_ids]
        yield points[at_leaf], leaf_ids[node_ids[at_leaf]]
        (points, node_ids), leaf_offset = (
            level.descend(points, node_ids, radius),
            leaf_ids[-1],
        )


def _should_split_within_shard(sizes: np.ndarray, work: np.ndarray) -> np.ndarray:
    return work + _PAIRS_PER_POINT * sizes <= _SHARE_WITHIN_SHARD * sizes**2


def _bit_masks(points: np.ndarray, count: int) -> list[np.uint64]:
    """Partition the 64 bits into ``count`` disjoint masks with roughly equal variance across the points."""
    set_bit_counts = np.array([np.count_nonzero(points & bit) for bit in _BITS])
    ranked_bits = _BITS[
        np.argsort(np.abs(2 * set_bit_counts - len(points)), kind="stable")
    ]
    return [ranked_bits[start::count].sum() for start in range(count)]


def _candidate_buckets(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate buckets as (members, sizes). Every close pair shares a bucket.

    Each leaf forms a bucket. Oversized leaves are instead bucketed by their points' values under each
    of ``radius + 1`` disjoint masks, since a close pair must match under at least one.
    """
    for level, members, node_ids in _build_levels(
        points, radius, _should_split_within_shard
    ):
        sizes = np.bincount(node_ids) * ~level.splits
        is_oversized = sizes > _CROWDED_LEAF_POINTS
        yield members[~(level.splits | is_oversized)[node_ids]], sizes[~is_oversized]
        if is_oversized.any():
            members = members[is_oversized[node_ids]]
            leaf_ids = node_ids[is_oversized[node_ids]]
            for mask in _bit_masks(members, radius + 1):
                order = np.lexsort([members & mask, leaf_ids])
                yield members[order], np.diff(
                    run_offsets(leaf_ids[order], members[order] & mask)
                )


def _find_pairs_in_buckets(
    members: np.ndarray, sizes: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Compare the ``members`` of each bucket pairwise and yield close pairs as (2, n) arrays of points.

    Buckets are sorted largest first, so each lag compares two views of a shrinking array prefix.
    Some comparisons cross bucket boundaries, which at worst produces duplicate pairs.
    """
    order = np.argsort(-sizes, kind="stable")
    members = members[ranges(lengths_to_offsets(sizes)[order], sizes[order])]
    ends = lengths_to_offsets(sizes[order])[len(sizes) - np.bincount(sizes).cumsum()]
    for lag, end in enumerate(ends[1:-1].tolist(), 1):
        match_indices = np.flatnonzero(
            np.bitwise_count(members[: end - lag] ^ members[lag:end]) <= radius
        )
        if len(match_indices):
            yield members[[match_indices, match_indices + lag]]


def _iter_pair_batches(points: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield the indices of all close pairs in bounded (2, n) batches. May include duplicates and self-pairs."""
    buffer, n_buffered = [], 0
    for members, sizes in _candidate_buckets(points, radius):
        for pairs in _find_pairs_in_buckets(members, sizes, radius):
            buffer.append(pairs)
            n_buffered += pairs.shape[1]
            if n_buffered >= _PORTION_PAIRS:
                yield np.searchsorted(points, np.hstack(buffer))
                buffer, n_buffered = [], 0
    if buffer:
        yield np.searchsorted(points, np.hstack(buffer))


def close_pairs(points: np.ndarray, radius: int) -> Pairs:
    """Return all unique (lower, higher) index pairs within ``radius`` bits. ``points`` must be sorted and distinct."""
    pair_keys = np.zeros(0, np.int64)
    for batch in _iter_pair_batches(points, radius):
        lower = batch.min(axis=0)
        higher = batch.max(axis=0)
        pair_keys = np.union1d(
            pair_keys, (lower * len(points) + higher)[lower < higher]
        )
    return np.divmod(pair_keys, max(len(points), 1))


def spanning_links(points: np.ndarray, radius: int) -> Pairs:
    """Return at most one edge per point, forming the same connected components as :func:`close_pairs`.

    Pairs are merged incrementally with union-find, so a dense cluster needs no more memory than sparse points.
    """
    roots = np.arange(len(points))
    for src, dst in _iter_pair_batches(points, radius):
        while (needs_merge := roots[src] != roots[dst]).any():
            src = roots[src[needs_merge]]
            dst = roots[dst[needs_merge]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(points)))
    return roots[non_roots], non_roots
