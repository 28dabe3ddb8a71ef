"""Build a distributed vocabulary that assigns word ids by descending frequency.

Texts are ASCII-lowercased and split into batches. Each batch looks up the ids of its distinct words
in their vocabulary shards, so even a frequent word costs only one lookup per batch. Words are
identified by 63 bits of their XXH64 hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from logloom.llm.arrays import (
    hash_strings,
    list_array,
    lengths_to_offsets,
    ranges,
    run_offsets,
)
from logloom.llm.blocks import pack_by_route, pack, unpack
from logloom.llm.corpus import document_id, sanitized_text
from logloom.llm.tasks import (
    Batches,
    slice_batches,
    map_batches,
    map_groups,
    map_cogroups,
)
from logloom.llm.words import dictionary_encode_words
from logloom.workspace import Materializer

_BATCH_BYTES = 8 << 20

# Prime, so that batch ids are distributed evenly across any number of partitions.
_BATCHES_PER_PARTITION = 1_000_003

# Both the hash and the batch-local code of the end-of-text token.
_END_TOKEN = 0

_BATCH_SCHEMA = (
    "batch long, doc_ids array<long>, lengths binary, counted binary, tokens binary"
)


def merge_counts(chunks: Iterable[dict[str, np.ndarray]]) -> pa.Table:
    """Sum ``count`` grouped by the other columns, keeping only one chunk and the running totals in memory."""
    running_totals = []
    for chunk in chunks:
        keys = [name for name in chunk if name != "count"]
        combined = pa.concat_tables(
            [*running_totals, pa.table(chunk).select([*keys, "count"])]
        )
        totals = combined.group_by(keys, use_threads=False).aggregate(
            [("count", "sum")]
        )
        running_totals = [
            totals.select([*keys, "count_sum"]).rename_columns([*keys, "count"])
        ]
    return running_totals[0]


class TokenizedCorpus(NamedTuple):
    """Text ``batches`` encoded with batch-local token codes, and the ``words`` that those codes map to."""

    table: DataFrame

    @property
    def batches(self) -> DataFrame:
        return self.table.filter(col("route").isNull()).select(
            "batch", "doc_ids", "lengths", "counted", "tokens"
        )

    @property
    def words(self) -> DataFrame:
        return self.table.filter(col("route").isNotNull()).select(
            "batch", "route", "size", "word", "code", "count"
        )


def tokenize_corpus(
    docs: DataFrame, count_condition: Column, n_shards: int, materialize: Materializer
) -> TokenizedCorpus:
    """Tokenize documents in a single pass, counting words only in those matching ``count_condition``.

    The result is materialized because batch ids depend on how the input was partitioned when read.
    """

    def tokenize_batches(batches: Batches) -> Iterator[dict]:
        first_batch_id = TaskContext.get().partitionId() * _BATCHES_PER_PARTITION
        for batch_id, batch in enumerate(
            slice_batches(batches, "text", _BATCH_BYTES), first_batch_id
        ):
            words = dictionary_encode_words(pc.ascii_lower(batch["text"]))
            tokens = np.insert(words.codes + 1, words.offsets[1:], _END_TOKEN)
            lengths = np.diff(words.offsets) + 1
            is_counted = batch["counted"].to_numpy(zero_copy_only=False)
            yield {
                "batch": [batch_id],
                "doc_ids": list_array(batch["doc_id"], np.array([0, batch.num_rows])),
                "lengths": pack(lengths),
                "counted": pack(is_counted.astype(np.int64)),
                "tokens": pack(tokens),
            }
            hashes = np.append(
                _END_TOKEN, (hash_strings(words.distinct) >> 1).view(np.int64)
            )
            counts = np.bincount(
                tokens[np.repeat(is_counted, lengths)], minlength=len(hashes)
            )
            shard_blocks = pack_by_route(
                hashes % n_shards,
                {"count": counts, "word": hashes, "code": np.arange(len(hashes))},
            )
            yield {
                "batch": np.full(len(shard_blocks["route"]), batch_id),
                **shard_blocks,
            }

    schema = f"{_BATCH_SCHEMA}, route long, size long, count binary, word binary, code binary"
    texts = docs.select(
        document_id(),
        sanitized_text(),
        count_condition.eqNullSafe(True).alias("counted"),
    )
    return TokenizedCorpus(materialize(map_batches(texts, tokenize_batches, schema)))


def count_words(corpus: TokenizedCorpus, materialize: Materializer) -> DataFrame:
    """Group ``words`` by shard (``route``) and ``count``. ``before`` is the row's offset within its frequency class."""

    def count_shard(batches: Batches) -> Iterator[dict]:
        chunks = (
            {name: unpack(batch[name]) for name in ("word", "count")}
            | {"route": np.repeat(batch["route"].to_numpy(), batch["size"].to_numpy())}
            for batch in slice_batches(batches, "word")
        )
        words = merge_counts(chunks)
        words = words.filter(pc.greater(words["count"], 0)).sort_by(
            [("count", "ascending"), ("word", "ascending")]
        )
        class_offsets = run_offsets(words["count"].to_numpy())
        class_keys = (
            words.take(class_offsets[:-1]).select(["route", "count"]).to_pydict()
        )
        yield {
            **class_keys,
            "size": np.diff(class_offsets),
            "words": list_array(words["word"].to_numpy(), class_offsets),
        }

    partial_counts = corpus.words.select("route", "size", "word", "count")
    classes = materialize(
        map_groups(
            partial_counts,
            "route",
            count_shard,
            "route long, count long, size long, words array<long>",
        )
    )
    shard_offset = F.sum("size").over(
        Window.partitionBy("count").orderBy("route")
    ) - col("size")
    # Low counts occur in every shard, so range partitioning causes less skew than hash partitioning.
    sizes = classes.select("route", "count", "size").repartitionByRange("count")
    return classes.join(
        sizes.select("route", "count", shard_offset.alias("before")), ["route", "count"]
    )


class FrequencyClasses(NamedTuple):
    """Distinct word ``counts`` in descending order, and the first id of each. The last count is 0, for unknown words.

    N tokens have fewer than sqrt(2N) distinct counts, so every task can look up a word's count from its id.
    """

    counts: np.ndarray
    first_ids: np.ndarray

    @property
    def n_words(self) -> int:
        """The vocabulary size, which is also the id of all out-of-vocabulary words."""
        return int(self.first_ids[-1])

    @property
    def n_tokens(self) -> int:
        return int(self.counts[:-1] @ np.diff(self.first_ids))

    def first_id_with(self, counts: np.ndarray | int) -> np.ndarray:
        """Return the first word id in each count's frequency class."""
        return self.first_ids[np.searchsorted(-self.counts, -counts)]

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the frequency class index of each word id."""
        return np.searchsorted(self.first_ids, ids, side="right") - 1


@dataclass(frozen=True)
class Vocabulary:
    """A sharded vocabulary backed by the materialized output of :func:`count_words`."""

    table: DataFrame
    n_shards: int
    classes: FrequencyClasses

    @classmethod
    def of(cls, table: DataFrame, n_shards: int) -> Vocabulary:
        sizes = (
            table.groupBy("count")
            .agg(F.sum("size").alias("size"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        classes = FrequencyClasses(
            np.append(sizes["count"].to_numpy(), 0),
            lengths_to_offsets(sizes["size"].to_numpy()),
        )
        return cls(table, n_shards, classes)

    def end_id(self) -> int:
        """Return the id of the end-of-text token. It has the lowest hash, so it sorts first in its row."""
        row = (
            self.table.filter(col("words")[0] == _END_TOKEN)
            .select("count", "before")
            .first()
        )
        if row is None:
            return self.classes.n_words
        return int(self.classes.first_id_with(row["count"])) + row["before"]

    def encode(self, corpus: TokenizedCorpus) -> DataFrame:
        """Map each batch's ``tokens`` to vocabulary ids. ``lengths`` holds the token count for each of ``doc_ids``."""
        classes = self.classes

        def look_up_words(shard: pa.Table, requests: Batches) -> Iterator[dict]:
            first_ids = classes.first_id_with(shard["count"].to_numpy())
            ids = np.append(
                ranges(
                    first_ids + shard["before"].to_numpy(), shard["size"].to_numpy()
                ),
                classes.n_words,
            )
            known_hashes = pc.list_flatten(shard["words"]).combine_chunks()
            for batch in slice_batches(requests, "word"):
                indices = (
                    pc.index_in(pa.array(unpack(batch["word"])), value_set=known_hashes)
                    .fill_null(-1)
                    .to_numpy()
                )
                packed_ids = pack(
                    ids[indices], lengths_to_offsets(batch["size"].to_numpy())
                )
                yield {"batch": batch["batch"], "code": batch["code"], "id": packed_ids}

        def replace_codes(batch: pa.Table, id_mappings: Batches) -> Iterator[dict]:
            tokens = unpack(batch["tokens"])
            ids = np.empty(tokens.max() + 1, np.int64)
            for mapping in id_mappings:
                ids[unpack(mapping["code"])] = unpack(mapping["id"])
            passthrough_cols = {
                name: batch[name].combine_chunks()
                for name in ("batch", "doc_ids", "lengths", "counted")
            }
            yield {**passthrough_cols, "tokens": pack(ids[tokens])}

        requests = corpus.words.drop("count")
        id_mappings = map_cogroups(
            self.table,
            requests,
            "route",
            look_up_words,
            "batch long, code binary, id binary",
        )
        return map_cogroups(
            corpus.batches, id_mappings, "batch", replace_codes, _BATCH_SCHEMA
        )
