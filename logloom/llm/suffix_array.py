"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and longest common prefix (LCP) arrays.

A suffix is *S-type* if it is smaller than the next suffix and *L-type* if it is larger. An S-type suffix
that follows an L-type one is *leftmost S-type* (LMS). Once the LMS suffixes are sorted, two linear scans
induce the order of all others. LMS suffixes are sorted by recursing on a text of at most half the length.
The end of the text acts as a sentinel smaller than every other symbol.
"""

from __future__ import annotations

import numpy as np

from logloom.llm.arrays import binary_array, lengths_to_offsets, ranges, run_offsets


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. The first differing symbol determines each suffix's type."""
    runs = run_offsets(text)
    symbols = text[runs[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], False), np.diff(runs))


def _induction_pass(
    slots: memoryview,
    scan_order: memoryview,
    target_buckets: np.ndarray,
    next_free: np.ndarray,
    step: int,
) -> None:
    """Scan the suffixes in ``scan_order``, placing each one's predecessor in the next free slot of its target bucket."""
    target_buckets = memoryview(target_buckets)
    next_free = next_free.tolist()
    for suffix in scan_order:
        bucket = target_buckets[suffix]
        if bucket >= 0:
            slot = next_free[bucket]
            slots[slot] = suffix - 1
            next_free[bucket] = slot + step


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from ``lms_positions``, which must be sorted at least by first symbol."""
    bucket_offsets = lengths_to_offsets(np.bincount(text))
    # Suffix 0 has no predecessor and induces nothing, so 0 can also mark an empty slot.
    suffixes = np.zeros(len(text), np.int32)
    lms_counts = np.bincount(text[lms_positions], minlength=len(bucket_offsets) - 1)
    suffixes[ranges(bucket_offsets[1:] - lms_counts, lms_counts)] = lms_positions
    bucket_heads = bucket_offsets[:-1].copy()
    suffixes[bucket_heads[text[-1]]] = len(text) - 1
    bucket_heads[text[-1]] += 1

    slots = memoryview(suffixes)
    target_buckets = np.full(len(text), -1, np.int32)
    target_buckets[1:] = np.where(is_s_type[:-1], -1, text[:-1])
    _induction_pass(slots, slots, target_buckets, bucket_heads, step=1)
    target_buckets[1:] = np.where(is_s_type[:-1], text[:-1], -1)
    _induction_pass(slots, slots[::-1], target_buckets, bucket_offsets[1:] - 1, step=-1)
    return suffixes


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. Symbols must be small non-negative integers."""
    if len(text) < 2:
        return np.zeros(len(text), np.int32)
    text = text.astype(np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    if len(lms_positions) < 2:
        return _induced_sort(text, is_s_type, lms_positions)

    # Inducing from unsorted LMS suffixes sorts the LMS substrings, which span from one LMS position to the next.
    partially_sorted = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions])]
    )
    lms_order = lengths_to_offsets(is_lms)[partially_sorted[is_lms[partially_sorted]]]
    substring_ids = (
        binary_array(text, np.append(lms_positions, len(text)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    last_symbols = np.append(text[lms_positions[1:]], -1)
    equal_runs = run_offsets(substring_ids[lms_order], last_symbols[lms_order])
    if len(equal_runs) <= len(lms_positions):
        reduced_text = np.empty(len(lms_positions), np.int32)
        reduced_text[lms_order] = np.repeat(
            np.arange(len(equal_runs) - 1), np.diff(equal_runs)
        )
        lms_order = suffix_array(reduced_text)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def _common_prefix_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of start positions, comparing eight bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    max_lengths = len(data) - np.maximum(left_starts, right_starts)
    prefix_lengths = np.zeros(len(left_starts), np.int64)
    pending = np.arange(len(left_starts))
    while len(pending):
        matched_bytes = prefix_lengths[pending]
        diff_bits = (
            words[left_starts[pending] + matched_bytes]
            ^ words[right_starts[pending] + matched_bytes]
        )
        matched_bytes += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        prefix_lengths[pending] = matched_bytes
        pending = pending[(diff_bits == 0) & (matched_bytes < max_lengths[pending])]
    return np.minimum(prefix_lengths, max_lengths)


def permuted_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, for each position in ``data``, the LCP of its suffix and the preceding suffix in sorted order.

    If the same byte precedes both suffixes, the LCP is one less than at the previous position. Only the
    remaining (irreducible) values are computed directly (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    if not len(data):
        return np.zeros(0, np.int64)
    prev_suffix = np.empty(len(data), np.int32)
    prev_suffix[suffixes] = np.append(len(data), suffixes[:-1])
    is_reducible = (prev_suffix[1:] == prev_suffix[:-1] + 1) & (
        data[:-1] == data[prev_suffix[1:] - 1]
    )
    irreducible_idx = np.flatnonzero(np.append(True, ~is_reducible))
    match_ends = np.zeros(len(data), np.int64)
    match_ends[irreducible_idx] = irreducible_idx + _common_prefix_lengths(
        data, irreducible_idx, prev_suffix[irreducible_idx]
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(data))
