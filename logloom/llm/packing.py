"""Pack tokenized documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Each input partition is tokenized and packed independently in a single pass, so no tokens are shuffled.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from logloom.llm.corpus import document_id, sanitized_text
from logloom.llm.tasks import Batches, slice_batches, map_batches
from logloom.llm.tokenizer import ID_TYPE, read_definition, tokenizer_for

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_PIECE_COLUMNS = [column.split()[0] for column in _PIECE_SCHEMA.split(",")]


class Piece(NamedTuple):
    """A contiguous slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


class SumOfSquaresPacker:
    """An online bin packer that tracks open windows by fill level and emits each window once it is full.

    Each document is assigned to the level that minimizes the sum of squared window counts. This keeps
    a few windows open at many levels, so most later documents have an exact fit.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int64)
        self.n_open = 0
        self._windows: list[list[Window]] = [[] for _ in range(capacity)]

    def best_level(self, length: int) -> int:
        """Return the best fill level for ``length`` more tokens, or 0 for a new window. Ties go to the fullest."""
        source_counts = self.levels[: self.capacity - length + 1]
        target_counts = self.levels[length:]
        cost_delta = 2.0 * (target_counts - source_counts + 1)
        cost_delta[1:][source_counts[1:] == 0] = np.inf
        # Empty and full windows are excluded from the sum of squares.
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def add(self, piece: Piece) -> Iterator[Window]:
        """Add a document, splitting it if it exceeds the capacity, and yield any completed windows."""
        while len(piece.ids) > self.capacity:
            head, piece = piece.cut(self.capacity)
            yield [head]
        level = self.best_level(len(piece.ids))
        # Copy the slice so that an open window does not keep a long document in memory.
        window = [
            *(self._take(level) if level else []),
            piece._replace(ids=piece.ids.copy()),
        ]
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self._windows[level].append(window)
            self.levels[level] += 1
            self.n_open += 1

    def close_all(self) -> Iterator[Window]:
        """Flush all open windows, filling the fullest from the emptiest. Only the last may be underfilled."""
        levels = np.repeat(np.arange(self.capacity + 1), self.levels)
        windows = deque(self._take(level) for level in levels)
        while windows:
            window = windows.pop()
            free_space = self.capacity - sum(len(piece.ids) for piece in window)
            while free_space and windows:
                head, remainder = windows[0].pop().cut(free_space)
                window.append(head)
                free_space -= len(head.ids)
                if len(remainder.ids):
                    windows[0].append(remainder)
                elif not windows[0]:
                    windows.popleft()
            yield window

    def _take(self, level: int) -> Window:
        self.levels[level] -= 1
        self.n_open -= 1
        return self._windows[level].pop()


def _windows_to_columns(windows: list[Window], sequence_ids: Iterator[int]) -> dict:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for doc_id, doc_tokens, start, ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    return dict(zip(_PIECE_COLUMNS, zip(*rows)))


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_open: int = 8192,
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, its ``length``, the
    document's ``doc_tokens``, the ``sequence_id``, its ``offset`` in the sequence, and its ``ids`` as
    little-endian unsigned 32-bit integers. Every token belongs to exactly one piece. A null or empty
    text yields only ``end_id``, rows are not deduplicated, and a null ``doc_id`` is preserved. Other
    columns are ignored. Empty input gives empty output.

    Open windows are compacted and flushed at the end of a partition or when their number reaches
    ``max_open``, leaving at most one underfilled sequence per flush. Each partition is sorted by
    document id and text, so task retries produce the same sequences.
    """
    definition = read_definition(tokenizer_path)
    end_bytes = np.array([end_id], ID_TYPE).tobytes()

    def pack_partition(batches: Batches) -> Iterator[dict]:
        tokenizer = tokenizer_for(definition)
        packer = SumOfSquaresPacker(capacity)
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for batch in slice_batches(batches, "text"):
            closed_windows = []
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(), tokenizer.encode(batch["text"]).to_pylist()
            ):
                ids = np.frombuffer(encoded + end_bytes, ID_TYPE)
                closed_windows += packer.add(Piece(doc_id, len(ids), 0, ids))
                if packer.n_open >= max_open:
                    closed_windows += packer.close_all()
            yield _windows_to_columns(closed_windows, sequence_ids)
        yield _windows_to_columns(list(packer.close_all()), sequence_ids)

    sorted_docs = docs.select(document_id(), sanitized_text()).sortWithinPartitions(
        "doc_id", "text"
    )
    return map_batches(sorted_docs, pack_partition, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack` into one row per ``sequence_id`` for a training data loader.

    ``ids`` holds ``n_tokens`` token ids, padded to ``capacity`` unless ``n_tokens`` is a power of two.
    ``pieces`` lists the (``offset``, ``length``, ``doc_id``, ``start``) of each piece in order, for deriving
    attention masks and position ids. Sequences are never truncated. This shuffles every token once.
    """
    n_tokens = col("n_tokens")
    sorted_pieces = col("ordered")
    is_power_of_two = n_tokens.bitwiseAND(n_tokens - 1) == 0
    padded_length = when(is_power_of_two, n_tokens).otherwise(
        greatest(n_tokens, lit(capacity))
    )
    ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())

    piece = struct(struct("offset", "length", "doc_id", "start").alias("place"), "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("ordered"),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias("ids"),
        sorted_pieces["place"].alias("pieces"),
    )
