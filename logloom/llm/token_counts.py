"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document has a segment tree. A leaf covers a short run of complete pre-tokens, and every node stores
the character and token counts of its subtree. The tree is stored as two array columns alongside the
text, so the job that applies the next edits can reuse it.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from logloom.llm.arrays import (
    list_array,
    list_sums,
    lengths_to_offsets,
    ranges,
    struct_array,
)
from logloom.llm.corpus import sanitized_text, with_struct_fields
from logloom.llm.tasks import apply_arrow_udf
from logloom.llm.tokenizer import (
    CHUNK_BOUNDARY,
    ID_TYPE,
    BytePairTokenizer,
    read_definition,
    split_chunks,
    tokenizer_for,
)

EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"

_TREE_SCHEMA = "n_tokens long, char_sums array<int>, token_sums array<int>"
_SUM_COLUMNS = ("char_sums", "token_sums")
_CHUNKS_PER_LEAF = 16


def _build_segment_trees(
    leaves: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a segment tree for each list of leaves. Node 1 is the root, and node n has children 2n and 2n + 1."""
    n_leaves = np.diff(offsets)
    widths = 1 << np.ceil(np.log2(np.maximum(n_leaves, 1))).astype(np.int64)
    tree_offsets = lengths_to_offsets(2 * widths)
    tree_starts = tree_offsets[:-1]
    sums = np.zeros(tree_offsets[-1], np.int32)
    sums[ranges(tree_starts + widths, n_leaves)] = leaves
    while (widths := widths // 2).any():
        base = np.repeat(tree_starts, widths)
        node = ranges(widths, widths)
        sums[base + node] = sums[base + 2 * node] + sums[base + 2 * node + 1]
    return sums, tree_offsets


class CountedText:
    """A text and its segment tree of character and token counts."""

    def __init__(self, text: str, char_sums: np.ndarray, token_sums: np.ndarray):
        self.text = text
        self.char_sums = char_sums.copy()
        self.token_sums = token_sums.copy()
        self.reencoded_chars = 0

    def replace(
        self, tokenizer: BytePairTokenizer, start: int, length: int, replacement: str
    ) -> None:
        """Apply an edit and re-encode the affected leaves.

        The re-encoded region includes one unchanged character on each side, so its outer boundaries
        remain pre-token boundaries even if the edit merges or splits pre-tokens.
        """
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        first_leaf, region_start = self._leaf_at(start - 1)
        last_leaf, last_leaf_start = self._leaf_at(end)
        region_end = last_leaf_start + int(self.char_sums[last_leaf])
        region = self.text[region_start:start] + replacement + self.text[end:region_end]
        self.text = self.text[:start] + replacement + self.text[end:]
        self.reencoded_chars += len(region)

        chunks = CHUNK_BOUNDARY.split(region)
        n_old_leaves = last_leaf + 1 - first_leaf
        n_leaves = max(n_old_leaves, len(chunks) // _CHUNKS_PER_LEAF)
        leaf_offsets = [len(chunks) * leaf // n_leaves for leaf in range(n_leaves + 1)]
        leaves = ["".join(chunks[low:high]) for low, high in pairwise(leaf_offsets)]
        self.char_sums = _replace_leaves(
            self.char_sums, first_leaf, last_leaf, [len(leaf) for leaf in leaves]
        )
        token_counts = [len(tokenizer.encode_text(leaf)) for leaf in leaves]
        self.token_sums = _replace_leaves(
            self.token_sums, first_leaf, last_leaf, token_counts
        )

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``, clamped to the text."""
        position = min(max(position, 0), len(self.text) - 1)
        sums = memoryview(self.char_sums)
        node = 1
        start = 0
        while 2 * node < len(sums):
            node *= 2
            if start + sums[node] <= position:
                start, node = start + sums[node], node + 1
        return node, start


def _replace_leaves(
    tree: np.ndarray, first: int, last: int, leaves: list[int]
) -> np.ndarray:
    """Replace nodes ``first`` through ``last`` with ``leaves`` and update their ancestors' sums."""
    if len(leaves) > last + 1 - first:
        all_leaves = np.trim_zeros(
            np.concatenate([tree[len(tree) // 2 : first], leaves, tree[last + 1 :]]),
            "b",
        )
        return _build_segment_trees(all_leaves, np.array([0, len(all_leaves)]))[0]
    tree[first : last + 1] = leaves
    sums = memoryview(tree)
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
    return tree


def _tree_fields(
    char_sums: np.ndarray, token_sums: np.ndarray, offsets: np.ndarray
) -> dict:
    return {
        "n_tokens": token_sums[offsets[:-1] + 1].astype(np.int64),
        "char_sums": list_array(char_sums, offsets),
        "token_sums": list_array(token_sums, offsets),
    }


def _build_trees(tokenizer: BytePairTokenizer, texts: pa.Array) -> dict:
    chunks, offsets = split_chunks(texts)
    token_counts = (
        pc.binary_length(tokenizer.encode_chunks(chunks)).to_numpy() // ID_TYPE.itemsize
    )
    n_leaves = -(-np.diff(offsets) // _CHUNKS_PER_LEAF)
    leaf_offsets = np.append(
        np.repeat(offsets[:-1], n_leaves) + ranges(0, n_leaves) * _CHUNKS_PER_LEAF,
        len(chunks),
    )
    char_sums, _ = _build_segment_trees(
        list_sums(pc.utf8_length(chunks).to_numpy(), leaf_offsets),
        lengths_to_offsets(n_leaves),
    )
    return _tree_fields(
        char_sums,
        *_build_segment_trees(
            list_sums(token_counts, leaf_offsets), lengths_to_offsets(n_leaves)
        ),
    )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens`` (0 for null or empty text) and the segment tree columns ``char_sums`` and ``token_sums``.

    Long texts are not truncated, and duplicate rows each get a tree. Existing columns with these three
    names are overwritten and all others pass through. Empty input gives empty output.
    """
    definition = read_definition(tokenizer_path)

    def build_trees(texts: pa.Array) -> pa.Array:
        return struct_array(**_build_trees(tokenizer_for(definition), texts))

    return with_struct_fields(
        docs, apply_arrow_udf(build_trees, _TREE_SCHEMA, sanitized_text())
    )


def apply_edits(docs: DataFrame, edits: Column, tokenizer_path: str) -> DataFrame:
    """Apply edits and update each document's ``text``, segment tree and ``n_tokens``, building trees first if missing.

    ``edits`` is an array of (``start``, ``length``, ``replacement``) per row. Positions are zero-based
    code point offsets, and each edit applies to the result of the previous one. Ranges are clamped
    to the text, a null start or length is 0, a null replacement deletes, and a null edit or array
    is a no-op. Adds ``token_change`` and ``reencoded_chars``, the number of characters re-encoded.
    """
    definition = read_definition(tokenizer_path)

    def edit_trees(
        texts: pa.Array, edit_lists: pa.Array, *stored_trees: pa.Array
    ) -> pa.Array:
        tokenizer = tokenizer_for(definition)
        char_sums, token_sums = stored_trees or map(
            _build_trees(tokenizer, texts).get, _SUM_COLUMNS
        )
        flat_char_sums = char_sums.flatten().to_numpy()
        flat_token_sums = token_sums.flatten().to_numpy()
        offsets = lengths_to_offsets(char_sums.value_lengths().to_numpy())
        edited_docs = []
        for text, (start, end), row_edits in zip(
            texts.to_pylist(), pairwise(offsets), edit_lists.to_pylist()
        ):
            edited_docs.append(
                CountedText(text, flat_char_sums[start:end], flat_token_sums[start:end])
            )
            for edit in filter(None, row_edits or ()):
                edited_docs[-1].replace(
                    tokenizer,
                    edit["start"] or 0,
                    edit["length"] or 0,
                    edit["replacement"] or "",
                )
        trees = _tree_fields(
            np.concatenate([doc.char_sums for doc in edited_docs]),
            np.concatenate([doc.token_sums for doc in edited_docs]),
            lengths_to_offsets([len(doc.char_sums) for doc in edited_docs]),
        )
        return struct_array(
            text=[doc.text for doc in edited_docs],
            **trees,
            token_change=trees["n_tokens"] - flat_token_sums[offsets[:-1] + 1],
            reencoded_chars=[doc.reencoded_chars for doc in edited_docs],
        )

    schema = f"text string, {_TREE_SCHEMA}, token_change long, reencoded_chars long"
    tree_columns = (
        _SUM_COLUMNS
        if all((name, "array<int>") in docs.dtypes for name in _SUM_COLUMNS)
        else ()
    )
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            edit_trees, schema, sanitized_text(), edits.cast(EDITS_TYPE), *tree_columns
        ),
    )
