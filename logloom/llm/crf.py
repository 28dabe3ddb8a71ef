"""Forward-backward inference in a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from logloom.llm.arrays import lengths_to_offsets, offsets_to_parent_indices, ranges

# Lower bound on a label's score relative to the best label, so products of potentials never underflow to 0.
_MIN_SCORE = -30.0


def potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate scores after subtracting each row's maximum and clipping at ``_MIN_SCORE``."""
    return np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), _MIN_SCORE),
        dtype=np.float32,
    )


class Messages(NamedTuple):
    """Scaled forward and backward messages for each position and label.

    ``forward`` sums over labellings up to and including the position, ``backward`` over those after it.
    """

    forward: np.ndarray
    backward: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        weights = self.forward * self.backward
        return weights / weights.sum(axis=1, keepdims=True)

    def expected_moves(
        self, emissions: np.ndarray, transitions: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each label pair, summed over the transitions into ``positions``."""
        prev_weights = self.forward[positions - 1]
        next_weights = emissions[positions] * self.backward[positions]
        normalizers = ((prev_weights @ transitions) * next_weights).sum(
            axis=1, keepdims=True
        )
        return transitions * (prev_weights.T @ (next_weights / normalizers))


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Messages:
    """Run the forward-backward algorithm on a batch of sequences.

    ``emissions`` has one row of potentials per position, with sequence boundaries at ``offsets``. Rows
    are packed in time-major order, longest sequence first, so one matrix product advances all sequences.
    """
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.bincount(lengths).cumsum()[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    order = offsets[np.argsort(-lengths, kind="stable")][
        ranges(0, batch_sizes)
    ] + offsets_to_parent_indices(step_offsets)
    emissions = emissions.take(order, axis=0)
    steps = [
        memoryview(column)
        for column in (step_offsets[:-2], step_offsets[1:-1], batch_sizes[1:])
    ]

    forward = emissions.copy()
    backward = np.ones_like(emissions)
    ones = np.ones((len(transitions), 1), emissions.dtype)
    for prev_start, start, size in zip(*steps):
        message = forward[prev_start : prev_start + size] @ transitions
        forward[start : start + size] *= message / (message @ ones)
    for prev_start, start, size in zip(*map(reversed, steps)):
        message = (
            emissions[start : start + size] * backward[start : start + size]
        ) @ transitions.T
        backward[prev_start : prev_start + size] = message / (message @ ones)

    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return Messages(
        forward.take(inverse_order, axis=0), backward.take(inverse_order, axis=0)
    )
