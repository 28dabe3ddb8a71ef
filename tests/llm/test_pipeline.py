"""Test the corpus pipeline stages individually and end to end."""

from __future__ import annotations

from collections import defaultdict

import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    library_tokenizer,
    needs_tokenizer,
    make_edge_case_documents,
    generate_text,
    unpacked_ids,
)

pytestmark = needs_tokenizer

STAGES = dict(corpus_pipeline.STAGES)


def test_packed_sequences_reflect_every_stage(spark, tmp_path):
    long_text = generate_text(1, 4000)
    passage = generate_text(2, 70)
    clean_texts = {n: generate_text(n, 150) for n in range(10, 30)}
    texts = {
        0: "12345 67890",
        1: generate_text(3, 90),
        2: generate_text(3, 90),
        3: long_text,
        4: f"{long_text.upper()} kalo",
        5: f"halo mina:{passage}!puna",
        6: f"leka pumi;{passage}?nale",
        **clean_texts,
    }
    docs_df = documents(spark, [(doc_id, text, "aa") for doc_id, text in texts.items()])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    token_ids_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids_by_doc[piece.doc_id] += unpacked_ids(piece.ids)
    decoded_texts = {
        doc_id: library_tokenizer().decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded_texts == {
        2: texts[2],
        3: long_text,
        5: "halo mina:!puna",
        6: "leka pumi;?nale",
        **clean_texts,
    }


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name):
    docs_df = make_edge_case_documents(spark)
    result_df = STAGES[name](spark, docs_df, "")
    assert result_df.collect()
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    assert STAGES[name](spark, docs_df.limit(0), "").collect() == []


def test_n_chars_is_recomputed_after_substring_dedup(spark):
    docs_df = documents(
        spark, [f"é{generate_text(0, 80)}", f"abc{generate_text(0, 80)}"]
    )
    assert sorted(
        row.n_chars
        for row in STAGES["suffix_array_dedup"](spark, docs_df, "").collect()
    ) == [1, 3]
