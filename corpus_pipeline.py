"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns, including extra ones. Null text is treated as empty, a null id
is treated as a regular id, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from logloom.launch import allow_single_machine_runs
from logloom.llm import exact_dedup, language_id, packing, simhash, substring_dedup
from logloom.llm.queries import default_tokenizer
from logloom.session import get_or_create_session
from logloom.sources import storage
from logloom.sources.tables import load_unchecked
from logloom.workspace import new_run_folder, scratch_tables

allow_single_machine_runs()


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no dominant language, using a model trained on the ``lang`` column."""
    return language_id.drop_unidentified(docs, language_id.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 200-byte substrings, drop documents that become empty, and recompute ``n_chars``."""
    deduped_df = substring_dedup.remove_repeated_substrings(docs, min_bytes=200)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 1,024-token sequences. Return the segments with token ids and a checksum."""
    return packing.pack(docs, default_tokenizer(), capacity=1024, end_id=0).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the segments written to ``output_path``.

    Each intermediate result is materialized as Parquet in the shared directory and deleted once the next
    one is written. ``output_path`` defaults to a new subdirectory of the shared directory.
    """
    *cleaning_stages, (_, last_stage) = STAGES
    docs = source_df = load_unchecked(spark, sf_dir, "documents")
    with scratch_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            previous_df, docs = docs, materialize(stage(spark, docs, sf_dir))
            if previous_df is not source_df:
                materialize.release(previous_df)
        return storage.store(
            last_stage(spark, docs, sf_dir),
            output_path or new_run_folder(spark, "sequences"),
        )


def main() -> None:
    """Run the pipeline from the command line or with ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="folder to store the packed pieces in, replacing its content"
    )
    args = parser.parse_args()
    run(get_or_create_session("corpus pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
