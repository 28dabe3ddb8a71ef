"""Varint encoding for shuffling small integers in bulk.

Each Spark row costs tens of bytes and about a microsecond, which is too much overhead per token. Instead,
all values that a batch sends to a shard are shuffled as a single row in which each column is a *block*:
a binary string of variable-length integers (varints) with seven payload bits per byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from logloom.llm.arrays import binary_array, lengths_to_offsets, raw_bytes, run_offsets


def pack(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Varint-encode non-negative integers into one block per list, or a single block if ``offsets`` is None."""
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << bits
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    block_offsets = byte_offsets[[0, -1] if offsets is None else offsets]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return binary_array(data, block_offsets)


def unpack(blocks: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode varint blocks into a flat array of integers."""
    data, _ = raw_bytes(blocks)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 127)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        still_pending = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    return values


def pack_by_route(routes: np.ndarray, columns: dict[str, np.ndarray]) -> dict:
    """Build one row of blocks per ``route`` key (must be below 2^43), with the value count in ``size``.

    Equal values in the first column are grouped together to improve shuffle compression.
    """
    order = np.argsort(routes << 20 | next(iter(columns.values())) & 0xFFFFF)
    routes = routes[order]
    offsets = run_offsets(routes)
    blocks = {name: pack(values[order], offsets) for name, values in columns.items()}
    return {"route": routes[offsets[:-1]], "size": np.diff(offsets), **blocks}
