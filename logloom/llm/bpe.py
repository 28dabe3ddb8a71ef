"""Byte-pair encoding (BPE) by tree concatenation, and decoding.

Long texts are recursively split in half, possibly mid-word. Spark distributes the leaves across the
cluster and encodes them independently. Adjacent encodings are then merged level by level: a window
around the boundary is re-encoded, doubling in size until it matches the token ids on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    length,
    lit,
    log2,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    substr,
    transform,
)

from logloom.llm.arrays import struct_array
from logloom.llm.corpus import document_id, row_key, sanitized_text, with_struct_fields
from logloom.llm.tasks import Batches, map_batches, apply_arrow_udf
from logloom.llm.tokenizer import (
    ID_TYPE,
    BytePairTokenizer,
    read_definition,
    tokenizer_for,
)

# A pre-token boundary depends on at most five characters on either side, each up to four bytes long.
_PRETOKENIZER_CONTEXT_BYTES = 20


def merge_encodings(
    tokenizer: BytePairTokenizer, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the token ids of two texts into the encoding of their concatenation.

    A token sequence is a valid encoding if and only if every adjacent pair is (Berglund and van der
    Merwe, 2023). The left, right and window encodings are each correct at least ``margin`` tokens
    from their own split points, so the splice is exact once they overlap in that many equal tokens.
    """
    combined = np.concatenate([left, right])
    margin = _PRETOKENIZER_CONTEXT_BYTES + tokenizer.longest_special
    radius = 2 * margin
    while True:
        start = max(len(left) - radius, 0)
        end = min(len(left) + radius, len(combined))
        while start > 0 and not tokenizer.starts_character(combined[start]):
            start -= 1
        while end < len(combined) and not tokenizer.starts_character(combined[end]):
            end += 1
        window_ids = combined[start:end]
        text = tokenizer.decode(pa.array([window_ids.tobytes()]))[0].as_py()
        reencoded_ids = np.array(tokenizer.encode_text(text), ID_TYPE)
        left_matches = start == 0 or np.array_equal(
            reencoded_ids[:margin], window_ids[:margin]
        )
        right_matches = end == len(combined) or np.array_equal(
            reencoded_ids[-margin:], window_ids[-margin:]
        )
        if left_matches and right_matches:
            return np.concatenate([combined[:start], reencoded_ids, combined[end:]])
        radius *= 2


def _merge_leaf_encodings(
    tokenizer: BytePairTokenizer, leaves: list[np.ndarray]
) -> np.ndarray:
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return merge_encodings(
        tokenizer,
        _merge_leaf_encodings(tokenizer, leaves[:middle]),
        _merge_leaf_encodings(tokenizer, leaves[middle:]),
    )


def _split_into_leaves(text: Column, leaf_chars: int) -> Column:
    """Split a text in half repeatedly until no chunk exceeds ``leaf_chars`` characters."""

    def split_in_half(chunk: Column) -> Column:
        middle = shiftright(length(chunk), 1)
        return array(F.left(chunk, middle), substr(chunk, middle + 1))

    levels = array_repeat(lit(0), ceil(log2(length(text) / leaf_chars)).cast("int"))
    return aggregate(
        levels, array(text), lambda chunks, _: flatten(transform(chunks, split_in_half))
    )


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = 16_384,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

    Token ids match the ``tokenizers`` library with ``add_special_tokens=False``; null or empty text
    yields no tokens. A text of at most ``leaf_chars`` characters is a single leaf and is not shuffled.
    Duplicate long rows are encoded once and returned once per input row. ``with_decoded`` adds the
    output of :func:`decode` as ``decoded``, without a second Python worker per task. A null ``doc_id``
    is preserved, other columns are ignored, and empty input produces an empty result.
    """
    definition = read_definition(tokenizer_path)

    def encode_leaves(texts: pa.Array) -> pa.Array:
        return tokenizer_for(definition).encode(texts)

    def build_output_columns(ids: pa.Array) -> dict:
        return (
            {"ids": ids, "decoded": tokenizer_for(definition).decode(ids)}
            if with_decoded
            else {"ids": ids}
        )

    def encode_short_texts(texts: pa.Array) -> pa.Array:
        return struct_array(**build_output_columns(encode_leaves(texts)))

    def merge_leaves(batches: Batches) -> Iterator[dict]:
        tokenizer = tokenizer_for(definition)
        for batch in batches:
            for row in (batch[i : i + 1] for i in range(batch.num_rows)):
                leaves = [
                    np.frombuffer(leaf, ID_TYPE) for leaf in row["leaves"][0].as_py()
                ]
                ids = pa.array([_merge_leaf_encodings(tokenizer, leaves).tobytes()])
                yield {
                    "doc_id": row["doc_id"],
                    "copies": row["copies"],
                    **build_output_columns(ids),
                }

    output_schema = "ids binary, decoded string" if with_decoded else "ids binary"
    texts = docs.select(document_id(), sanitized_text())
    is_long = (octet_length("text") > leaf_chars) & (length("text") > leaf_chars)
    leaf_ids = apply_arrow_udf(encode_leaves, "binary", "text").alias("ids")
    leaves_df = (
        texts.filter(is_long)
        .select(row_key(), _split_into_leaves(col("text"), leaf_chars).alias("leaves"))
        .select("row_key", posexplode("leaves").alias("place", "text"))
        .groupBy("row_key", "place", "text")
        .agg(count("*").alias("copies"))
        .select("row_key", "copies", struct("place", leaf_ids).alias("leaf"))
        .groupBy("row_key", "copies")
        .agg(sort_array(collect_list("leaf"))["ids"].alias("leaves"))
        .select("row_key.doc_id", "copies", "leaves")
    )
    merged_df = map_batches(
        leaves_df, merge_leaves, f"doc_id long, copies long, {output_schema}"
    )
    long_df = merged_df.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )
    short_df = with_struct_fields(
        texts.filter(~is_long),
        apply_arrow_udf(encode_short_texts, output_schema, "text"),
    ).drop("text")
    return short_df.union(long_df).withColumn(
        "n_tokens", (octet_length("ids") / ID_TYPE.itemsize).cast("long")
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, including special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    definition = read_definition(tokenizer_path)

    def decode_ids(ids: pa.Array) -> pa.Array:
        return tokenizer_for(definition).decode(ids)

    text = apply_arrow_udf(decode_ids, "string", coalesce("ids", lit(b"")))
    return with_struct_fields(encoded, struct(text.alias("text")))
