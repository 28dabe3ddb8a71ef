"""Word tokenization and character n-gram hashing for batches of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    raw_bytes,
)

# 2^64 divided by the golden ratio (Fibonacci hashing): multiplying by it mixes every bit into the high bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace, returning a flat array of words and each text's offsets into it."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        tokens.flatten().filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


class DictionaryEncodedWords(NamedTuple):
    """Texts encoded as ``codes`` that index into ``distinct``, so each unique word is processed only once."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def dictionary_encode_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts into words and dictionary-encode them in order of first occurrence."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return DictionaryEncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), offsets
    )


def character_ngrams(
    words: pa.Array, ngram_sizes: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, n-gram hashes) for each n-gram size, sorted by word index.

    Words are padded with a space on each side to mark boundaries. Only the high bits of the hashes are well mixed.
    """
    padded = pc.binary_join_element_wise("", words, "", " ")
    code_points = np.frombuffer(
        raw_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    word_indices = offsets_to_parent_indices(
        lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    ).astype(np.int32)
    hashes = np.ones(len(code_points), np.uint64)
    for size in range(1, ngram_sizes.stop):
        end_code_points = code_points[size - 1 :]
        end_word_indices = word_indices[size - 1 :]
        hashes = (hashes[: len(end_code_points)] ^ end_code_points) * _HASH_MULTIPLIER
        if size in ngram_sizes:
            is_within_word = word_indices[: len(hashes)] == end_word_indices
            yield end_word_indices[is_within_word], hashes[is_within_word]


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** bits`` buckets using its high bits."""
    return (hashes >> (64 - bits)).astype(np.int32)


class Features(NamedTuple):
    """Hashed features of ``n_words`` words in COO layout: word ``owners[i]`` has feature ``buckets[i]``."""

    owners: np.ndarray
    buckets: np.ndarray
    n_words: int

    def summed(self, weights: np.ndarray) -> np.ndarray:
        """Sum feature weights per word and label. ``weights`` has one row per label."""
        return np.stack(
            [
                np.bincount(self.owners, row[self.buckets], self.n_words)
                for row in weights
            ],
            axis=1,
        )

    def by_word(self) -> FeatureLists:
        """Group the features by word."""
        sizes = np.bincount(self.owners, minlength=self.n_words)
        return FeatureLists(
            self.buckets[np.argsort(self.owners, kind="stable")],
            lengths_to_offsets(sizes),
        )


class FeatureLists(NamedTuple):
    """Feature buckets grouped by word, in CSR layout."""

    buckets: np.ndarray
    offsets: np.ndarray

    def of(self, codes: np.ndarray) -> Features:
        """Return the features for a sequence of word codes."""
        sizes = self.offsets[codes + 1] - self.offsets[codes]
        return Features(
            offsets_to_parent_indices(lengths_to_offsets(sizes)),
            self.buckets[ranges(self.offsets[codes], sizes)],
            len(codes),
        )
