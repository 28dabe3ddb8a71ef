"""Exact substring deduplication (Lee et al., 2022) using sharded suffix arrays.

A suffix array only finds duplicates within its shard, so equal strings must be routed to the same shard.
Each window of ``min_bytes`` has an *anchor* (minimizer): the smallest hash among its shorter substrings.
Equal windows have equal anchors, and adjacent windows usually do, so they are shuffled together as a
*passage*. A passage whose anchor occurs only once contains no duplicates and is never extracted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from logloom.llm.arrays import (
    binary_array,
    list_array,
    list_sums,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    raw_bytes,
    run_offsets,
    struct_array,
)
from logloom.llm.corpus import (
    ROW_KEY_TYPE,
    with_row_key,
    row_key,
    sanitized_text,
    with_struct_fields,
)
from logloom.llm.suffix_array import permuted_lcp_array, suffix_array
from logloom.llm.tasks import (
    Batches,
    slice_batches,
    map_batches,
    map_groups,
    apply_arrow_udf,
)
from logloom.session import get_shuffle_partitions
from logloom.workspace import Materializer, checkpoint, scratch_tables

SHARD_BYTES = 2 << 20
_MIN_SHARD_BYTES = 512 << 10

# Approximate maximum passages per anchor in a shard, and maximum windows per passage.
ANCHOR_PASSAGES = 1024
_PASSAGE_WINDOWS = 1024

# Approximate number of passages that one passage splits into when resharded with a longer anchor.
_REFINEMENT_FACTOR = 8

# Hashing allocates several arrays of eight bytes per input byte, so keep blocks small enough for the CPU cache.
_HASH_BLOCK_BYTES = 128 << 10

_ROW_KEY_FIELD = f"row_key {ROW_KEY_TYPE}"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


class _Passages(NamedTuple):
    """Runs of windows that share an anchor. ``uses`` is 2 if the anchor repeats within the run, otherwise 1."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    uses: np.ndarray

    def columns(self, row_keys: pa.Array, text_starts: np.ndarray) -> dict:
        """Return the passages as columns, given each source text's row key and start offset in its document."""
        return {
            "row_key": row_keys.take(self.owners),
            "start": text_starts[self.owners] + self.starts,
            "length": self.lengths,
            "anchor": self.anchors,
            "uses": self.uses,
        }


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes by repeatedly combining the hashes of two shorter substrings."""
    hashed_bytes = 8 if size >= 8 else 1
    hashes = mix64(
        np.ndarray(
            len(data) - hashed_bytes + 1, f"<u{hashed_bytes}", data, strides=(1,)
        ).astype(np.uint64)
        + 1
    )
    while hashed_bytes < size:
        step = min(hashed_bytes, size - hashed_bytes)
        combined = hashes[:-step] * (0x9E3779B97F4A7C15 + 2 * hashed_bytes)
        combined ^= hashes[step:]
        hashes = combined
        hashed_bytes = hashed_bytes + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_passages(texts: pa.Array, min_bytes: int, anchor_bytes: int) -> _Passages:
    """Split the texts into overlapping passages so that every window belongs to exactly one."""
    data, offsets = raw_bytes(texts)
    if len(data) < min_bytes:
        return _Passages(*[np.zeros(0, np.int64)] * 5)
    hashes = _substring_hashes(data, anchor_bytes)
    anchors = _sliding_minimum(hashes, min_bytes - anchor_bytes + 1)

    window_ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    bounds = np.unique(
        np.minimum(
            np.concatenate([run_offsets(anchors), offsets, window_ends]), len(anchors)
        )
    )
    n_splits = -(-np.diff(bounds) // _PASSAGE_WINDOWS)
    bounds = np.append(
        np.repeat(bounds[:-1], n_splits) + ranges(0, n_splits) * _PASSAGE_WINDOWS,
        len(anchors),
    )

    # Two windows in a run can only be equal if the anchor is unchanged after its substring leaves the window.
    anchor_repeats = np.flatnonzero(
        (hashes[: len(anchors) - 1] == anchors[:-1]) & (anchors[1:] == anchors[:-1])
    )
    uses = 1 + (np.diff(np.searchsorted(anchor_repeats, bounds)) > 0)
    text_idx = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    in_text = bounds[:-1] < window_ends[text_idx]
    starts = bounds[:-1][in_text]
    text_idx = text_idx[in_text]
    lengths = np.diff(bounds)[in_text] + min_bytes - 1
    return _Passages(
        text_idx,
        starts - offsets[text_idx],
        lengths,
        anchors[starts].view(np.int64),
        uses[in_text],
    )


def find_repeated_spans(
    passages: pa.Array, counts: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (passage, start, end) for each run of duplicate windows, given the passages' occurrence ``counts``."""
    data, offsets = raw_bytes(passages)
    suffixes = suffix_array(data)
    passage_idx = offsets_to_parent_indices(offsets)
    # Suffixes with a common prefix of min_bytes are adjacent. Windows that cross a passage boundary get zero weight.
    weights = np.where(
        np.arange(len(data)) + min_bytes <= offsets[1:][passage_idx],
        counts[passage_idx],
        0,
    )
    is_group_start = permuted_lcp_array(data, suffixes)[suffixes] < min_bytes
    group_offsets = np.append(np.flatnonzero(is_group_start), len(data))
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes] = np.repeat(
        list_sums(weights[suffixes], group_offsets) > 1, np.diff(group_offsets)
    )
    is_repeated &= weights > 0

    runs = run_offsets(is_repeated, passage_idx)
    is_repeated_run = is_repeated[runs[:-1]]
    starts = runs[:-1][is_repeated_run]
    ends = runs[1:][is_repeated_run] + min_bytes - 1
    return (
        passage_idx[starts],
        starts - offsets[passage_idx[starts]],
        ends - offsets[passage_idx[starts]],
    )


def _search_shard(
    shard: pa.RecordBatch, min_bytes: int, next_anchor_bytes: int
) -> Iterator[dict]:
    """Yield a shard's repeated spans, then the passages that still need to be compared across shards."""
    dict_encoded = shard["passage"].dictionary_encode()
    distinct = dict_encoded.dictionary
    codes = dict_encoded.indices.to_numpy()
    _, first_rows, counts = np.unique(codes, return_index=True, return_counts=True)
    row_keys = shard["row_key"]
    starts = shard["start"].to_numpy()

    # Identical passages are added to the suffix array only once. They are duplicates in full, so an
    # anchor with no other passages needs no suffix sorting.
    duplicate_rows = np.flatnonzero(counts[codes] > 1)
    ends = (
        starts[duplicate_rows] + np.diff(raw_bytes(distinct)[1])[codes[duplicate_rows]]
    )
    yield {
        "row_key": row_keys.take(duplicate_rows),
        "start": starts[duplicate_rows],
        "end": ends,
    }

    anchors = shard["anchor"].to_numpy()[first_rows]
    candidates = np.flatnonzero(np.isin(anchors, anchors[counts == 1]))
    passage_idx, span_starts, span_ends = find_repeated_spans(
        distinct.take(candidates), counts[candidates], min_bytes
    )
    span_rows = first_rows[candidates[passage_idx]]
    yield {
        "row_key": row_keys.take(span_rows),
        "start": starts[span_rows] + span_starts,
        "end": starts[span_rows] + span_ends,
    }

    salted_idx = np.flatnonzero(shard["lanes"].to_numpy()[first_rows] > 1)
    refined = _find_passages(distinct.take(salted_idx), min_bytes, next_anchor_bytes)
    data, offsets = raw_bytes(distinct)
    content = data[
        ranges(offsets[salted_idx[refined.owners]] + refined.starts, refined.lengths)
    ]
    locations = refined.columns(
        row_keys.take(first_rows[salted_idx]), starts[first_rows[salted_idx]]
    )
    yield {
        **locations,
        "passage": binary_array(content, lengths_to_offsets(refined.lengths)),
    }


def _locate_passages(texts: DataFrame, min_bytes: int, anchor_bytes: int) -> DataFrame:
    """Return each passage's ``start``, ``length``, ``anchor`` and ``uses``. Long texts are processed in blocks."""

    def find_anchors(batches: Batches) -> Iterator[dict]:
        for batch in slice_batches(batches, "block", _HASH_BLOCK_BYTES):
            passages = _find_passages(batch["block"], min_bytes, anchor_bytes)
            yield passages.columns(batch["row_key"], batch["start"].to_numpy())

    last_window_start = greatest(octet_length("text") - min_bytes, lit(0))
    blocks = texts.withColumn(
        "start", explode(sequence(lit(0), last_window_start, lit(_HASH_BLOCK_BYTES)))
    )
    block = substring(
        "text", col("start") + 1, _HASH_BLOCK_BYTES + min_bytes - 1
    ).alias("block")
    schema = f"{_ROW_KEY_FIELD}, start int, length int, anchor long, uses int"
    return map_batches(blocks.select("row_key", "start", block), find_anchors, schema)


def _filter_shared_anchors(
    passages: DataFrame, anchor_passages: int, materializer: Materializer
) -> DataFrame:
    """Keep passages whose anchor occurs at least twice, adding the anchor's salt bucket count as ``lanes``."""
    anchor_counts = passages.groupBy("anchor").agg(
        F.sum("uses").alias("all_uses"), count("*").alias("n")
    )
    shared_anchors = anchor_counts.filter(col("all_uses") > 1).select(
        "anchor", ceil(col("n") / anchor_passages).alias("lanes")
    )
    # Materialize the aggregate first, or Spark's skew join handling cannot split a hot anchor across tasks.
    return passages.drop("uses").join(materializer(shared_anchors), "anchor")


def _search_passages(
    passages: DataFrame, n_shards: int, min_bytes: int, next_anchor_bytes: int
) -> DataFrame:
    def search_shard(batches: Batches) -> Iterator[dict]:
        return _search_shard(
            pa.concat_batches(list(batches)), min_bytes, next_anchor_bytes
        )

    salt = pmod(xxhash64("row_key", "start"), "lanes")
    sharded = passages.select("row_key", "start", "anchor", "lanes", "passage")
    sharded = sharded.withColumn(
        "shard", pmod(pmod(xxhash64("anchor"), lit(n_shards)) + salt, lit(n_shards))
    )
    schema = f"{_ROW_KEY_FIELD}, start long, end long, length long, anchor long, uses long, passage binary"
    return map_groups(sharded, "shard", search_shard, schema)


def _total_length(passages: DataFrame) -> int:
    return passages.agg(F.sum("length")).first()[0] or 0


def _repeats_by_row(
    docs: DataFrame, min_bytes: int, shard_bytes: int, anchor_passages: int
) -> DataFrame:
    """Return each ``row_key`` with repeated substrings, and their sorted, possibly overlapping byte ranges as ``found``.

    A hot anchor, such as one in a line shared by a third of the corpus, is salted across several
    shards. Their distinct passages are then resharded with longer anchors until no hot anchors
    remain. In the worst case, the loop terminates when the anchor covers the whole window.
    """
    anchor_bytes = -(-min_bytes // 3)
    texts = docs.select(row_key(), sanitized_text().cast("binary").alias("text"))
    with scratch_tables(docs.sparkSession) as materializer:
        locations = materializer(_locate_passages(texts, min_bytes, anchor_bytes))
        candidates = _filter_shared_anchors(
            locations, anchor_passages, materializer
        ).groupBy("row_key")
        candidates = materializer(
            candidates.agg(
                collect_set(struct("start", "length", "anchor", "lanes")).alias(
                    "places"
                ),
                F.sum("length").alias("length"),
            )
        )
        materializer.release(locations)

        # For rows with the same row key, two copies are enough to detect the duplication.
        copy_number = row_number().over(
            Window.partitionBy("row_key").orderBy("row_key")
        )
        passages = (
            texts.withColumn("copy", copy_number)
            .filter(col("copy") <= 2)
            .join(candidates, "row_key")
            .select("row_key", "text", inline("places"))
            .withColumn("passage", substring("text", col("start") + 1, col("length")))
        )
        span_dfs, total_bytes = [], _total_length(candidates)
        while True:
            min_shards = min(
                get_shuffle_partitions(docs.sparkSession),
                total_bytes // _MIN_SHARD_BYTES,
            )
            anchor_bytes = min_bytes - (min_bytes - anchor_bytes) // _REFINEMENT_FACTOR
            results = materializer(
                _search_passages(
                    passages,
                    max(min_shards, total_bytes // shard_bytes + 1),
                    min_bytes,
                    anchor_bytes,
                )
            )
            span_dfs.append(
                results.filter(col("end").isNotNull()).select("row_key", "start", "end")
            )
            pending = results.filter(col("end").isNull())
            if not (total_bytes := _total_length(pending)):
                break
            passages = _filter_shared_anchors(pending, anchor_passages, materializer)

        sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("found")
        return checkpoint(
            reduce(DataFrame.union, span_dfs).groupBy("row_key").agg(sorted_spans)
        )


def _cut_out(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Merge each text's sorted byte ranges into maximal spans and remove them."""
    data, offsets = raw_bytes(texts)
    text_idx = offsets_to_parent_indices(
        lengths_to_offsets(found.value_lengths().fill_null(0).to_numpy())
    )
    starts, ends = (
        field.to_numpy() + offsets[text_idx] for field in found.flatten().flatten()
    )
    ends = np.maximum.accumulate(ends)
    group_offsets = run_offsets(
        text_idx, lengths_to_offsets(starts[1:] > ends[:-1])[: len(starts)]
    )
    text_idx, starts, ends = (
        text_idx[group_offsets[:-1]],
        starts[group_offsets[:-1]],
        ends[group_offsets[1:] - 1],
    )

    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    segment_lengths = np.diff(
        np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    return struct_array(
        n_bytes=np.diff(offsets),
        n_removed=np.diff(cumulative_removed),
        spans=list_array(
            struct_array(
                start=starts - offsets[text_idx], end=ends - offsets[text_idx]
            ),
            span_offsets,
        ),
        kept_bytes=binary_array(data[keep_mask], offsets - cumulative_removed),
    )


def _remaining_text(texts: pa.Array, found: pa.Array) -> pa.Array:
    kept_bytes = _cut_out(texts, found).field("kept_bytes").to_pylist()
    return struct_array(
        remains=pa.array(
            [value.decode(errors="ignore") for value in kept_bytes], pa.string()
        )
    )


def _with_repeated_spans(
    docs: DataFrame, min_bytes: int, shard_bytes: int, anchor_passages: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its ``text`` and repeated ranges as ``found`` (null if none)."""
    if min_bytes < 1 or anchor_passages < 2:
        raise ValueError("min_bytes must be at least 1, and anchor_passages at least 2")
    repeats = _repeats_by_row(docs, min_bytes, shard_bytes, anchor_passages)
    return (
        with_row_key(docs)
        .join(repeats, "row_key", "left")
        .select("row", "row.text", "found")
    )


def find_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = SHARD_BYTES,
    anchor_passages: int = ANCHOR_PASSAGES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and ``kept_bytes`` for each row.

    A byte of UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs
    elsewhere in the input, including in the same document or a duplicate row. All occurrences are
    removed, and matches never cross document boundaries. ``spans`` are maximal (``start``, ``end``)
    ranges with an exclusive end. Nothing is removed from null or empty texts, or those shorter than
    ``min_bytes``. Long texts are searched in full. Other columns are ignored, and empty input gives
    empty output.
    """
    dedup_result = apply_arrow_udf(
        _cut_out,
        f"n_bytes long, n_removed long, spans {_SPANS_TYPE}, kept_bytes binary",
        sanitized_text(),
        "found",
    )
    docs_with_spans = _with_repeated_spans(
        docs.select("doc_id", "text"), min_bytes, shard_bytes, anchor_passages
    )
    return with_struct_fields(
        docs_with_spans.select("row.doc_id", "text", "found"), dedup_result
    ).drop("text", "found")


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove repeated substrings from ``text``, leaving other columns unchanged.

    Partial UTF-8 characters left by a removal are dropped, as are documents left empty or whitespace-only.
    Texts without repeated substrings, including null and empty ones, pass through unchanged.
    """
    has_no_repeats = col("found").isNull()
    remaining_text = apply_arrow_udf(
        _remaining_text,
        "remains string",
        when(has_no_repeats, "").otherwise(sanitized_text()),
        "found",
    )
    deduplicated = with_struct_fields(
        _with_repeated_spans(docs, min_bytes, SHARD_BYTES, ANCHOR_PASSAGES),
        remaining_text,
    )
    updated_row = col("row").withField(
        "text", when(has_no_repeats, col("text")).otherwise(col("remains"))
    )
    return (
        deduplicated.filter(has_no_repeats | col("remains").rlike(r"\S"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )
