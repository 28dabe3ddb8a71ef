"""Helpers for building small test corpora from synthetic text."""

from __future__ import annotations

import os
import random
import re
import string
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from logloom.llm.queries import default_tokenizer

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "pu", "ha", "le", "o"],
    "bb": ["sch", "ürz", "ein", "ach", "pf", "ung", "tä", "ß"],
    "cc": ["ст", "ра", "ни", "во", "ще", "ля", "ко", "ть"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "row_key",
        "salt",
        "first",
        "size",
        "rank",
        "label",
        "score",
        "spans",
        "kept",
        "found",
        "count",
    ),
    *(
        "fingerprint",
        "component",
        "digest",
        "bucket",
        "ids",
        "n_tokens",
        "n_words",
        "start",
        "length",
        "copy",
    ),
    *(
        "cohort",
        "cohorts",
        "point",
        "batch",
        "route",
        "leaves",
        "remains",
        "held_out",
        "odd.name",
    ),
]

needs_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate lines of random words in a synthetic language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    )
    return "".join(word + rng.choice([" "] * 14 + [".\n"]) for word in words).strip()


def documents(spark, rows: list) -> DataFrame:
    """Build a three-partition DataFrame from texts (ids start at 0) or ``(id, text[, lang[, source]])`` tuples."""
    tuples = (
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    )
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, values)) for values in tuples],
        DOCUMENTS_SCHEMA,
    )
    return spark.createDataFrame(table).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty, blank and very long texts, ties, duplicates and a reused id."""
    return [
        (1, None, None, None),
        (2, "", "aa", "web"),
        (3, " \t\n\x0b\x0c\r ", "aa", None),
        (4, "12 + 30 = 42", "bb", "web"),
        (5, "Word", None, "web"),
        (6, "ÀB\u00a0cd \u2003 😀😀 <|endoftext|> 漢字's \x00 end ", "aa", "web"),
        (7, generate_text(7, 30_000), "aa", "books"),
        (8, generate_text(8, 120, "bb"), "bb", "web"),
        (8, generate_text(8, 120, "bb"), "bb", "web"),
        (9, generate_text(9, 100), "aa", "web"),
        (9, generate_text(10, 100, "cc"), "cc", "web"),
        (10, generate_text(9, 100), "aa", "web"),
        (None, generate_text(9, 100), "aa", "web"),
        (None, generate_text(11, 90), "aa", "web"),
        (None, None, None, None),
        (-(2**63), "x" * 40_000, "aa", "web"),
        (2**63 - 1, generate_text(12, 60, "cc"), "cc", "web"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def make_edge_case_documents(spark) -> DataFrame:
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


def load_sample_rows_by_id(
    data_dir: str, table_name: str = "documents"
) -> dict[int, dict]:
    """Load the rows of a sample table, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer())


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def unpacked_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
