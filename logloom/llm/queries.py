"""Queries that run each corpus operator on a data directory's ``documents``, returning texts and token ids as hashes."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, sha2, size

from logloom.llm import (
    bpe,
    exact_dedup,
    katz,
    language_id,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
)
from logloom.sources.tables import load_unchecked
from logloom.workspace import new_run_folder


def default_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_unchecked(spark, data_dir, "documents")


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz backoff model trained on six sevenths of the corpus."""
    docs = _load_documents(spark, data_dir)
    held_out = is_held_out(7, 2)
    model, scores = katz.train_and_score(
        docs, ~held_out, new_run_folder(spark, "katz-model")
    )
    train_tokens = (
        lit(model.vocabulary.classes.n_tokens).cast("long").alias("train_tokens")
    )
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document with a model trained on two thirds of the corpus."""
    docs = _load_documents(spark, data_dir)
    held_out = is_held_out(3, 1)
    predictions = language_id.identify_languages(
        docs, language_id.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", size("spans").alias("n_spans")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a classifier trained on two thirds of the labels."""
    docs = _load_documents(spark, data_dir)
    held_out = is_held_out(3, 1)
    model = quality_classifier.train(
        docs, load_unchecked(spark, data_dir, "labels").filter(~held_out)
    )
    return quality_classifier.classify(docs, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within Hamming distance 2."""
    groups = simhash.find_near_duplicates(
        _load_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive, or outliers for their language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.evaluate_quality(_load_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id as kept."""
    return exact_dedup.find_exact_duplicates(_load_documents(spark, data_dir)).drop(
        "row_key"
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once in the corpus."""
    return substring_dedup.find_repeated_substrings(
        _load_documents(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return one row per document chunk."""
    chunks = packing.pack(
        _load_documents(spark, data_dir), default_tokenizer(), capacity=1024, end_id=0
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them back to text."""
    return bpe.encode(
        _load_documents(spark, data_dir), default_tokenizer(), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
