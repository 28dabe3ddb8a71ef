"""Test suffix arrays against naive sorting, and substring deduplication against sliding-window counts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from logloom.llm import queries, substring_dedup
from logloom.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows_by_id,
    with_conflicting_columns,
)
from tests.support import collect_row_counts


def reference_substring_dedup(rows: list[tuple], window_size: int) -> Counter:
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    window_counts = Counter(
        text[i : i + window_size]
        for _, text in texts
        for i in range(len(text) - window_size + 1)
    )
    results = Counter()
    for doc_id, text in texts:
        keep_mask = bytearray(b"\1" * len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                keep_mask[i : i + window_size] = bytes(window_size)
        spans = tuple(run.span() for run in re.finditer(b"\0+", keep_mask))
        results[
            doc_id,
            len(text),
            keep_mask.count(0),
            spans,
            bytes(compress(text, keep_mask)),
        ] += 1
    return results


def collect_dedup_results(df) -> Counter:
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), row.kept_bytes) for row in df.collect()
    )


def fibonacci_word(min_length: int) -> bytes:
    """Return a Fibonacci word, the worst case for recursion depth in suffix array construction."""
    previous, current = b"a", b"ab"
    while len(current) < min_length:
        previous, current = current, current + previous
    return current


@settings(max_examples=400, deadline=None)
@example(fibonacci_word(900))
@given(
    st.binary()
    | st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"ab", b"aab" * 5, b"\xff" * 9])
    ).map(b"".join)
)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffixes = suffix_array(data)
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    pairs = zip([len(text), *suffixes], suffixes)
    expected = [
        len(os.path.commonprefix([text[previous:], text[current:]]))
        for previous, current in pairs
    ]
    assert permuted_lcp_array(data, suffixes)[suffixes].tolist() == expected


def test_handles_min_length_overlaps_and_document_boundaries(spark):
    shared = generate_text(0, 80)[:200]
    texts = [
        f"1{shared}1",
        f"2{shared}2",
        f"3{shared[:199]}3",
        shared[:120],
        shared[120:],
        "z" * 200,
        "y" * 201,
    ]
    result_df = substring_dedup.find_repeated_substrings(
        documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert [row.n_removed for row in result_df.orderBy("doc_id").collect()] == [
        200,
        200,
        0,
        0,
        0,
        0,
        201,
    ]


@pytest.mark.parametrize("size", [1, 13, 30])
def test_random_repetitive_texts_match_reference(spark, size):
    rng = random.Random(size)
    fragments = ["a", "b", "ab", "é", "abc" * 7, "a" * 33]
    rows = [
        (n, "".join(rng.choices(fragments, [9, 9, 3, 5, 1, 0.3], k=rng.randrange(90))))
        for n in range(200)
    ]
    result_df = substring_dedup.find_repeated_substrings(
        documents(spark, rows), size, shard_bytes=3000, anchor_passages=40
    )
    assert collect_dedup_results(result_df) == reference_substring_dedup(rows, size)


def test_handles_shared_boilerplate_and_exact_duplicates(spark):
    boilerplate = generate_text(0, 60)[:190]
    texts = [
        (
            generate_text(n, 30) + boilerplate + generate_text(-n - 1000, 30)
            if n % 3
            else boilerplate * 3
        )
        for n in range(300)
    ]
    result_df = substring_dedup.find_repeated_substrings(
        documents(spark, texts), anchor_passages=16
    )
    assert collect_dedup_results(result_df) == reference_substring_dedup(
        list(enumerate(texts)), 200
    )


def test_finds_repeats_across_block_boundaries(spark):
    long_text = generate_text(0, 45_000)
    rows = [
        (0, long_text),
        (1, long_text[131_072 - 199 : 131_072 + 1]),
        (2, long_text[2 * 131_072 - 1 : 2 * 131_072 + 199]),
    ]
    actual = collect_dedup_results(
        substring_dedup.find_repeated_substrings(documents(spark, rows))
    )
    assert (
        actual == reference_substring_dedup(rows, 200)
        and sum(row[2] for row in actual) == 800
    )


def test_handles_edge_case_rows(spark):
    assert collect_dedup_results(
        substring_dedup.find_repeated_substrings(make_edge_case_documents(spark))
    ) == reference_substring_dedup(make_edge_case_rows(), 200)


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    passage = generate_text(1, 80)
    # é and è share their leading UTF-8 byte, so the repeated substring ends mid-character.
    texts = [
        f"one:{passage}é one",
        f"two;{passage}è two",
        f" {passage}\n",
        "untouched",
        "",
        None,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    deduplicated_df = substring_dedup.remove_repeated_substrings(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    texts_by_id = dict(deduplicated_df.select("doc_id", "text").collect())
    assert texts_by_id == {0: "one: one", 1: "two; two", 3: "untouched", 4: "", 5: None}


def test_handles_empty_input(spark):
    assert (
        substring_dedup.find_repeated_substrings(documents(spark, [])).collect() == []
    )


def test_sample_corpus_matches_reference(spark, site_data):
    rows = [
        (doc_id, row["text"])
        for doc_id, row in load_sample_rows_by_id(site_data).items()
    ]
    expected = Counter(
        (*fields, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *fields, spans, kept_bytes in reference_substring_dedup(rows, 200)
    )
    assert collect_row_counts(queries.repeated_passages(spark, site_data)) == expected
