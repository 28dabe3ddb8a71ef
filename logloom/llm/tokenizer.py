"""A byte-level BPE tokenizer of the ``tokenizers`` library, applied to whole Arrow columns.

Its pre-tokenizer never joins white space to the visible character before it, and never looks across
such a place. Cutting texts there into *chunks*, mostly a space and a word, therefore changes no id,
and each distinct chunk has to be encoded only once.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from logloom.llm.arrays import binary_array, lengths_to_offsets, raw_bytes

# Token ids are stored as training loaders map them: little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

CHUNK_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t-\r])")

_MULTIBYTE_SPACES = [
    space.encode() for space in map(chr, range(0x80, 0x3001)) if space.isspace()
]
_MAX_CACHE_BYTES = 24 << 20
_CHUNKS_PER_CALL = 256


def read_definition(path: str) -> str:
    """The content of a tokenizer file, which is refused unless its ids survive cutting texts into chunks."""
    definition = Path(path).read_text(encoding="utf-8")
    parts = json.loads(definition)
    splitter = parts["pre_tokenizer"] or {}
    is_plain = (
        parts["model"]["type"] == "BPE"
        and not any(
            parts["model"].get(option)
            for option in ("dropout", "ignore_merges", "end_of_word_suffix")
        )
        and parts["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"\s", token["content"])
            for token in parts["added_tokens"]
        )
    )
    if not is_plain:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def _byte_alphabet() -> dict[int, int]:
    """The byte behind each character of the vocabulary: visible Latin-1 stands for itself, the rest follow U+00FF."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    hidden = sorted(set(range(256)).difference(visible))
    return {byte: byte for byte in visible} | dict(enumerate(hidden, 256))


def _chunk_boundaries(data: np.ndarray) -> np.ndarray:
    """For each place in UTF-8 bytes, the end included, whether ASCII white space follows a visible character."""
    is_border = np.zeros(len(data) + 1, bool)
    is_border[1:-1] = ((data[1:] == 0x20) | (data[1:] - 0x09 < 5)) & (data[:-1] > 0x20)
    after_wide = np.flatnonzero(is_border[1:] & (data >= 0x80)) + 1
    tails = data[after_wide - 1].astype(np.int64)
    for size in (2, 3):
        tails |= data[after_wide - size].astype(np.int64) << 8 * (size - 1)
        spaces = [
            int.from_bytes(space, "big")
            for space in _MULTIBYTE_SPACES
            if len(space) == size
        ]
        is_border[after_wide[np.isin(tails, spaces, kind="sort")]] = False
    return is_border


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The chunks of all texts in a row, and the offsets of each text's chunks."""
    data, offsets = raw_bytes(texts)
    is_border = _chunk_boundaries(data)
    is_border[offsets] = True
    borders = np.flatnonzero(is_border)
    return binary_array(data, borders).view(pa.string()), np.searchsorted(
        borders, offsets
    )


class BytePairTokenizer:
    """Encodes without added special tokens, truncation or padding, and decodes with special tokens kept."""

    def __init__(self, definition: str):
        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        alphabet = _byte_alphabet()
        special = {
            at: token.content.encode()
            for at, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        spellings = {
            at: special.get(at) or token.translate(alphabet).encode("latin-1")
            for token, at in self._tokenizer.get_vocab().items()
        }
        self._spellings = pa.array(
            [spellings.get(at, b"") for at in range(max(spellings) + 2)]
        )
        self._sizes = pc.binary_length(self._spellings).to_numpy()
        self.longest_special = max(map(len, special.values()), default=0)

        self._known_chunks = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def encode_text(self, text: str) -> list[int]:
        """The ids of one short text."""
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as a binary column."""
        chunks, offsets = split_chunks(texts)
        data, chunk_offsets = raw_bytes(self.encode_chunks(chunks))
        return binary_array(data, chunk_offsets[offsets])

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """The ids of each chunk. The chunks met first, which include the frequent ones, are remembered."""
        coded = chunks.dictionary_encode()
        met = pc.index_in(self._known_chunks, value_set=coded.dictionary)
        places = np.full(len(coded.dictionary), -1)
        places[met.drop_null().to_numpy()] = pc.indices_nonzero(
            met.is_valid()
        ).to_numpy()

        is_new = places < 0
        new_chunks = coded.dictionary.filter(is_new)
        places[is_new] = len(self._known_chunks) + np.arange(len(new_chunks))
        ids = pa.concat_arrays([self._known_ids, self._encode_unseen(new_chunks)])
        if (
            ids.nbytes + self._known_chunks.nbytes + new_chunks.nbytes
            <= _MAX_CACHE_BYTES
        ):
            self._known_chunks, self._known_ids = (
                pa.concat_arrays([self._known_chunks, new_chunks]),
                ids,
            )
        return ids.take(places[coded.indices.to_numpy()])

    def _encode_unseen(self, chunks: pa.Array) -> pa.Array:
        """Encode many chunks per call, strung together wherever that makes a chunk border."""
        data, offsets = raw_bytes(chunks)
        must_cut = ~_chunk_boundaries(data)[offsets]
        must_cut[::_CHUNKS_PER_CALL] = True
        strung = binary_array(data, offsets[must_cut]).view(pa.string()).to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self.encode_text, strung)), ID_TYPE)
        return binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._sizes[ids]), offsets)
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """The text of each binary list of ids. Unknown ids are skipped, and broken characters become U+FFFD."""
        data, offsets = raw_bytes(encoded)
        ids = np.minimum(data.view(ID_TYPE), len(self._spellings) - 1)
        spelled, token_offsets = raw_bytes(self._spellings.take(ids))
        texts = binary_array(
            spelled, token_offsets[offsets // ID_TYPE.itemsize]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def starts_character(self, token: int) -> bool:
        """Whether a token begins with the first byte of a character."""
        return self._spellings[token].as_py()[0] & 0xC0 != 0x80


@lru_cache(maxsize=1)
def tokenizer_for(definition: str) -> BytePairTokenizer:
    """The worker's tokenizer, which lasts from task to task."""
    return BytePairTokenizer(definition)
