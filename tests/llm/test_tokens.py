"""Test encoding, token counting and sequence packing against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct

from logloom.llm import bpe, packing, queries, token_counts
from logloom.llm.queries import default_tokenizer
from logloom.llm.tokenizer import read_definition, tokenizer_for
from tests.llm.support import (
    documents,
    library_ids,
    library_tokenizer,
    needs_tokenizer,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows_by_id,
    unpacked_ids,
)

pytestmark = needs_tokenizer

# Fragments whose boundaries make pre-tokenization or BPE merges context-dependent.
FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        "\u1680",
        "\u180e",
        "\u2003",
    ),
    *(
        "\u2028",
        "\u200b",
        "\u3000",
        "'",
        "'s",
        "'ll",
        "'re",
        "a",
        "the",
        "ing",
        "é",
        "à",
        "漢",
        "😀",
        "1",
        "2024",
    ),
    *(
        "!",
        "...",
        "<|endoftext|>",
        "<|",
        "endoftext",
        "|>",
        "a" * 70,
        " " * 90,
        "0" * 150,
        "-" * 300,
        "😀" * 40,
    ),
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=150).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_for(read_definition(default_tokenizer()))


@settings(deadline=None)
@given(texts=st.lists(tricky_texts | st.text(), min_size=1, max_size=5))
def test_chunked_encoding_matches_library(tokenizer, texts):
    encoded = tokenizer.encode(pa.array(texts))
    assert list(map(unpacked_ids, encoded.to_pylist())) == list(map(library_ids, texts))
    assert tokenizer.decode(encoded).to_pylist() == texts


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decoding_arbitrary_ids_matches_library(tokenizer, ids):
    decoded = tokenizer.decode(pa.array([np.array(ids, "<u4").tobytes()]))
    assert decoded[0].as_py() == library_tokenizer().decode(
        ids, skip_special_tokens=False
    )


def test_merged_encodings_match_full_encoding_at_any_split_point(tokenizer):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=400)) for _ in range(40)] + [
        "ab" * 3001,
        "0" * 9001,
        "\n" * 2001 + "x",
    ]
    for text in texts:
        expected = library_ids(text)
        for split_point in rng.sample(range(len(text)), 12):
            halves = (
                np.array(library_ids(half), "<u4")
                for half in (text[:split_point], text[split_point:])
            )
            assert bpe.merge_encodings(tokenizer, *halves).tolist() == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("leaf_chars", [7, 16_384])
def test_edge_case_rows_round_trip(spark, leaf_chars):
    encoded_df = bpe.encode(
        make_edge_case_documents(spark),
        default_tokenizer(),
        leaf_chars,
        with_decoded=True,
    )
    rows = bpe.decode(encoded_df, default_tokenizer()).collect()
    assert all(
        row.n_tokens * 4 == len(row.ids) and row.decoded == row.text for row in rows
    )
    assert Counter(
        (row.doc_id, tuple(unpacked_ids(row.ids)), row.text) for row in rows
    ) == Counter(
        (doc_id, tuple(library_ids(text)), text or "")
        for doc_id, text, *_ in make_edge_case_rows()
    )


def test_sample_corpus_round_trip(spark, site_data):
    expected = set()
    for doc_id, row in load_sample_rows_by_id(site_data).items():
        ids = np.array(library_ids(row["text"]), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (ids.tobytes(), row["text"].encode())
        )
        expected.add((doc_id, len(ids), *digests))
    assert sorted(
        map(tuple, queries.token_round_trip(spark, site_data).collect())
    ) == sorted(expected)


def reference_apply_edits(text: str | None, edits: list | None) -> str:
    text = text or ""
    for start, length, replacement in filter(None, edits or []):
        start = max(start or 0, 0)
        text = text[:start] + (replacement or "") + text[start + max(length or 0, 0) :]
    return text


def generate_random_edits(rng: random.Random, text_length: int) -> list[tuple]:
    sizes = [0, 0, 1, 1, 2, 5, 40, 900]
    return [
        (
            rng.randrange(-2, text_length + 3),
            rng.choice(sizes),
            "".join(rng.choices(FRAGMENTS[:36], k=rng.choice(sizes))),
        )
        for _ in range(rng.randrange(8))
    ]


def test_token_counts_update_across_two_edit_batches_with_persisted_trees(
    spark, tmp_path
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS[:36], k=rng.choice([0, 1, 5, 80, 600])))
        for _ in range(400)
    ]
    rows = [
        (
            text,
            generate_random_edits(rng, len(text)),
            generate_random_edits(rng, len(text)),
        )
        for text in texts
    ]
    rows += [
        (None, None, [(5, 5, "new")]),
        ("a b", [None, (None, None, None), (1, -4, "x")], [(0, 99, None)]),
    ]
    docs_df = spark.createDataFrame(
        rows,
        f"text string, early {token_counts.EDITS_TYPE}, late {token_counts.EDITS_TYPE}",
    )

    counts_df = token_counts.count_tokens(
        docs_df.withColumn("original", col("text")), default_tokenizer()
    )
    token_counts.apply_edits(
        counts_df, col("early"), default_tokenizer()
    ).write.parquet(str(tmp_path / "trees"))
    edited_df = token_counts.apply_edits(
        spark.read.parquet(str(tmp_path / "trees")), col("late"), default_tokenizer()
    )

    for row in edited_df.collect():
        intermediate_text = reference_apply_edits(row.original, row.early)
        assert row.text == reference_apply_edits(intermediate_text, row.late)
        assert (
            row.n_tokens
            == len(library_ids(row.text))
            == len(library_ids(intermediate_text)) + row.token_change
        )
        assert row.char_sums[1] == len(row.text)


def test_edit_reencodes_only_surrounding_text(spark):
    edits = array(struct(lit(70_000), lit(3), lit(" new words ")))
    row = token_counts.apply_edits(
        documents(spark, [generate_text(0, 30_000)]), edits, default_tokenizer()
    ).first()
    assert row.n_tokens == len(library_ids(row.text))
    assert row.reencoded_chars < 400


def test_count_tokens_handles_edge_case_rows(spark):
    counts_df = token_counts.count_tokens(
        make_edge_case_documents(spark), default_tokenizer()
    )
    assert Counter(
        (row.doc_id, row.n_tokens, row.kept) for row in counts_df.collect()
    ) == Counter(
        (doc_id, len(library_ids(text)), "theirs")
        for doc_id, text, *_ in make_edge_case_rows()
    )


@given(st.lists(st.integers(1, 12), max_size=80))
def test_packer_selects_level_minimizing_sum_of_squares(lengths):
    packer = packing.SumOfSquaresPacker(12)

    def sum_of_squares(level: int, length: int) -> int:
        levels = packer.levels.copy()
        levels[level] -= 1
        levels[level + length] += 1
        return (levels[1:-1] ** 2).sum()

    for length in lengths:
        candidates = [
            level for level in range(13 - length) if level == 0 or packer.levels[level]
        ]
        assert packer.best_level(length) == min(
            candidates, key=lambda level: (sum_of_squares(level, length), -level)
        )
        list(packer.add(packing.Piece(0, length, 0, np.zeros(length))))


def get_sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("max_open", [3, 8192])
def test_packing_edge_case_rows_emits_each_token_exactly_once(spark, max_open):
    pieces = packing.pack(
        make_edge_case_documents(spark),
        default_tokenizer(),
        100,
        end_id=7,
        max_open=max_open,
    ).collect()
    assert max(get_sequence_lengths(pieces)) == 100
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(unpacked_ids(piece.ids), piece.start)
    )
    expected = (
        (doc_id, [*library_ids(text), 7]) for doc_id, text, *_ in make_edge_case_rows()
    )
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in expected
        for token in enumerate(ids)
    )


def test_poorly_fitting_lengths_leave_at_most_one_partial_sequence_per_partition(spark):
    lengths = get_sequence_lengths(
        packing.pack(
            documents(spark, [" a" * 59] * 300), default_tokenizer(), 100
        ).collect()
    )
    assert sum(lengths) == 60 * 300 and sum(length != 100 for length in lengths) <= 3


def test_documents_can_be_reconstructed_from_assembled_sequences(spark):
    texts = [None, "", *(generate_text(n, n * 3) for n in range(40))]
    pieces_df = packing.pack(
        documents(spark, texts), default_tokenizer(), 100, end_id=7
    )
    tokens_by_doc = defaultdict(dict)
    for sequence in packing.assemble_sequences(pieces_df, 100).collect():
        ids = unpacked_ids(sequence.ids)
        assert [piece.offset for piece in sequence.pieces] == sorted(
            piece.offset for piece in sequence.pieces
        )
        for offset, length, doc_id, start in sequence.pieces:
            tokens_by_doc[doc_id].update(
                enumerate(ids[offset : offset + length], start)
            )
    assert tokens_by_doc == {
        n: dict(enumerate([*library_ids(text), 7])) for n, text in enumerate(texts)
    }


@pytest.mark.parametrize(
    ("n_tokens", "n_padding"), [(1, 0), (5, 7), (8, 0), (11, 1), (12, 0), (13, 0)]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, n_tokens, n_padding
):
    text = " a" * (n_tokens - 1)
    pieces_df = packing.pack(documents(spark, [(None, text)]), default_tokenizer())
    sequence = packing.assemble_sequences(pieces_df, capacity=12, pad_id=50_256).first()
    assert (sequence.n_tokens, unpacked_ids(sequence.ids)) == (
        n_tokens,
        [*library_ids(text), 0, *[50_256] * n_padding],
    )


def test_packs_sample_corpus(spark, site_data):
    pieces = queries.packed_sequences(spark, site_data).collect()
    lengths = get_sequence_lengths(pieces)
    pieces_by_doc = defaultdict(list)
    assert max(lengths) == 1024 and sum(lengths) > 0.995 * 1024 * len(lengths)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, row in load_sample_rows_by_id(site_data).items():
        ids = np.array([*library_ids(row["text"]), 0], "<u4")
        start = 0
        for piece in pieces_by_doc[doc_id]:
            expected = (start, len(ids), zlib.crc32(ids[start : start + piece.length]))
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == expected
            start += piece.length
        assert start == len(ids)


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    tokenizer_path = default_tokenizer()
    assert (
        bpe.decode(bpe.encode(docs_df, tokenizer_path), tokenizer_path).collect() == []
    )
    assert (
        token_counts.apply_edits(
            token_counts.count_tokens(docs_df, tokenizer_path),
            lit(None),
            tokenizer_path,
        ).collect()
        == []
    )
    assert packing.pack(docs_df, tokenizer_path).collect() == []
    assert (
        packing.assemble_sequences(packing.pack(docs_df, tokenizer_path)).collect()
        == []
    )
