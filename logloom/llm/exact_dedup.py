"""Exact deduplication with an index of cuckoo filters.

Texts are partitioned into buckets by SHA-256, and each bucket has a filter of its indexed digests. A
filter miss means the text is definitely new. A hit is verified against the bucket's stored texts, so
neither a false positive nor a hash collision can merge two different texts in the index.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from logloom.llm.corpus import (
    document_id,
    join_salted,
    row_key,
    sanitized_text,
    drop_rows_by_key,
)
from logloom.llm.cuckoo import CuckooFilter
from logloom.llm.tasks import (
    Batches,
    balanced_key_count,
    slice_batches,
    map_batches,
    map_cogroups,
)
from logloom.sources import storage
from logloom.workspace import checkpoint, scratch_tables

# Bytes of text a task holds in memory at once, both before the shuffle and per bucket.
BUCKET_BYTES = 16 << 20

# Per-row memory overhead in a task, in addition to the text itself.
_ROW_BYTES = 300

_CONTENT = "digest binary, text binary, keep_id long, group_size long"
_INDEX = f"bucket long, slots binary, keys binary, {_CONTENT}"


def _digest() -> Column:
    return unhex(sha2(sanitized_text(), 256)).alias("digest")


def _filter_key(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "big")


@dataclass(slots=True)
class _DuplicateGroup:
    """A group of documents with identical text."""

    digest: bytes
    text: bytes
    keep_id: int | None
    group_size: int


def _read_groups(rows: pa.Table | pa.RecordBatch) -> Iterator[_DuplicateGroup]:
    return map(
        _DuplicateGroup, *(rows[name].to_pylist() for name in _DuplicateGroup.__slots__)
    )


def _groups_to_columns(groups: list[_DuplicateGroup]) -> dict:
    return {
        name: [getattr(group, name) for group in groups]
        for name in _DuplicateGroup.__slots__
    }


class _Bucket:
    """A cuckoo filter and the stored texts needed to verify its hits."""

    def __init__(
        self, digest_filter: CuckooFilter, content: Iterable[_DuplicateGroup] = ()
    ):
        self.digests = digest_filter
        self._content: dict[int, list[_DuplicateGroup]] = defaultdict(list)
        for group in content:
            self._content[_filter_key(group.digest)].append(group)

    def groups(self) -> list[_DuplicateGroup]:
        return [group for groups in self._content.values() for group in groups]

    def insert(self, incoming_groups: Iterable[_DuplicateGroup]) -> None:
        for incoming in incoming_groups:
            key = _filter_key(incoming.digest)
            if group := self._verified(key, incoming.text):
                group.group_size += incoming.group_size
                group.keep_id = max(
                    {group.keep_id, incoming.keep_id} - {None}, default=None
                )
            else:
                self.digests.insert(key)
                self._content[key].append(incoming)

    def delete(self, incoming_groups: Iterable[_DuplicateGroup]) -> None:
        deleted_keys = []
        for incoming in incoming_groups:
            key = _filter_key(incoming.digest)
            if group := self._verified(key, incoming.text):
                self._content[key].remove(group)
                deleted_keys.append(key)
        self.digests.delete(deleted_keys)

    def _verified(self, key: int, text: bytes) -> _DuplicateGroup | None:
        if key not in self.digests:
            return None
        return next(
            (group for group in self._content.get(key, ()) if group.text == text), None
        )


_BucketUpdate = Callable[[_Bucket, Iterable[_DuplicateGroup]], None]


def _combine_copies(batches: Batches) -> Iterator[dict]:
    """Pre-aggregate duplicates in a partition. The largest groups are flushed last, so a hot key is emitted once."""
    bucket = _Bucket(CuckooFilter())
    buffered_bytes = 0
    for batch in slice_batches(batches, "text"):
        bucket.insert(_read_groups(batch))
        buffered_bytes += batch.nbytes + batch.num_rows * _ROW_BYTES
        if buffered_bytes > BUCKET_BYTES:
            groups = sorted(bucket.groups(), key=lambda group: group.group_size)
            bucket = _Bucket(CuckooFilter())
            buffered_bytes = 0
            while (
                groups
                and groups[-1].group_size > 1
                and buffered_bytes < BUCKET_BYTES // 4
            ):
                buffered_bytes += len(groups[-1].text) + _ROW_BYTES
                bucket.insert([groups.pop()])
            yield _groups_to_columns(groups)
    yield _groups_to_columns(bucket.groups())


@dataclass(frozen=True)
class DigestIndex:
    """An index of the distinct texts in a corpus. Updates return a new, lazy index; :meth:`save` persists it.

    ``rows`` has one row per bucket with its filter (``slots``, ``keys``), and one per distinct text
    with its ``digest``, ``text``, ``keep_id`` (the largest id seen with it) and ``group_size``.
    """

    rows: DataFrame
    n_buckets: int

    @classmethod
    def build(cls, docs: DataFrame, n_buckets: int) -> DigestIndex:
        """Build an index of ``docs``. Use one bucket per :data:`BUCKET_BYTES` of the largest expected insert."""
        empty_df = storage.create_empty_df(docs.sparkSession, _INDEX)
        return cls(
            cls(empty_df, n_buckets)._apply(docs, empty_df, _Bucket.insert), n_buckets
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load a saved index."""
        return cls(
            storage.read_table(spark, f"{path}/rows"),
            storage.read_table(spark, f"{path}/layout").first()[0],
        )

    def save(self, path: str) -> DigestIndex:
        """Write the index to ``path``, which must differ from the path it was loaded from."""
        layout = self.rows.sparkSession.range(1).select(
            lit(self.n_buckets).alias("n_buckets")
        )
        rows = storage.store(self.rows, f"{path}/rows")
        storage.write_table(layout, f"{path}/layout")
        return DigestIndex(rows, self.n_buckets)

    @property
    def filters(self) -> DataFrame:
        """The rows containing the serialized cuckoo filters."""
        return self.rows.filter(col("slots").isNotNull())

    @property
    def content(self) -> DataFrame:
        """The rows containing the indexed texts."""
        return self.rows.filter(col("digest").isNotNull())

    def insert(self, docs: DataFrame) -> DigestIndex:
        """Return a new index with ``docs`` added."""
        return self._changed(docs, _Bucket.insert)

    def delete(self, docs: DataFrame) -> DigestIndex:
        """Remove the entire duplicate group for each text in ``docs``. Texts not in the index are ignored."""
        return self._changed(docs, _Bucket.delete)

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``keep_id`` and ``group_size`` for each document whose text is in the index.

        The join is salted, so comparisons against a heavily duplicated text are spread across tasks.
        """
        queries = docs.select(
            document_id(), _digest(), sanitized_text().cast("binary").alias("asked")
        )
        candidates = self.content.join(self._hits(docs), "digest", "left_semi")
        joined_df = join_salted(queries, candidates, "digest", spread_by="doc_id")
        return joined_df.filter(col("asked") == col("text")).select(
            "doc_id", "keep_id", "group_size"
        )

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", pmod(xxhash64("digest"), lit(self.n_buckets)))

    def _hits(self, docs: DataFrame) -> DataFrame:
        """Return the digests of ``docs`` that the filters may contain, without shuffling any text."""

        def probe_filter(filters: pa.Table, query_batches: Batches) -> Iterator[dict]:
            digest_filter = CuckooFilter(*filters["slots"].to_pylist())
            for batch in query_batches:
                yield {
                    "digest": [
                        digest
                        for digest in batch["digest"].to_pylist()
                        if _filter_key(digest) in digest_filter
                    ]
                }

        queries = self._bucketed(docs.select(_digest()).distinct())
        filters = self.filters.select("bucket", "slots")
        return checkpoint(
            map_cogroups(filters, queries, "bucket", probe_filter, "digest binary")
        )

    def _changed(self, docs: DataFrame, update_fn: _BucketUpdate) -> DigestIndex:
        hits = self._hits(docs)
        affected_df = self.filters.unionByName(
            self.content.join(hits, "digest", "left_semi")
        )
        unaffected_df = self.content.join(hits, "digest", "left_anti")
        return DigestIndex(
            self._apply(docs, affected_df, update_fn).unionByName(unaffected_df),
            self.n_buckets,
        )

    def _apply(
        self, docs: DataFrame, existing_df: DataFrame, update_fn: _BucketUpdate
    ) -> DataFrame:
        def update_bucket(rows: pa.Table, incoming_batches: Batches) -> Iterator[dict]:
            is_filter = rows["slots"].is_valid()
            filter_state = [
                part
                for name in ("slots", "keys")
                for part in rows.filter(is_filter)[name].to_pylist()
            ]
            bucket = _Bucket(
                CuckooFilter(*filter_state),
                _read_groups(rows.filter(rows["digest"].is_valid())),
            )
            bucket_ids = rows["bucket"]
            for batch in slice_batches(incoming_batches, "text"):
                update_fn(bucket, _read_groups(batch))
                bucket_ids = batch["bucket"]
            bucket_id = bucket_ids[0].as_py()
            digest_filter = bucket.digests
            groups = bucket.groups()
            yield {
                "bucket": [bucket_id],
                "slots": [digest_filter.slots.tobytes()],
                "keys": [digest_filter.keys.tobytes()],
            }
            yield {"bucket": [bucket_id] * len(groups), **_groups_to_columns(groups)}

        singleton_groups = docs.select(
            _digest(),
            sanitized_text().cast("binary").alias("text"),
            document_id().alias("keep_id"),
        ).withColumn("group_size", lit(1))
        incoming_df = self._bucketed(
            map_batches(singleton_groups, _combine_copies, _CONTENT)
        )
        return map_cogroups(existing_df, incoming_df, "bucket", update_bucket, _INDEX)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for each row.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps its largest
    id, or a null id if it has no other. Rows with the same id and text are indistinguishable, so they
    all count toward ``group_size`` and get the same ``kept`` value. Long texts are compared in full,
    other columns are ignored, and empty input produces an empty result.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        digests = materialize(
            docs.select(
                row_key(), _digest(), octet_length(sanitized_text()).alias("size")
            )
        )
        total_bytes = digests.agg(F.sum(col("size") + _ROW_BYTES)).first()[0] or 0
        index = DigestIndex.build(
            docs, balanced_key_count(docs.sparkSession, total_bytes // BUCKET_BYTES + 1)
        )
        groups = materialize(
            index.content.filter(col("group_size") > 1).select(
                "digest", "keep_id", "group_size"
            )
        )

        keep_id = coalesce("keep_id", "row_key.doc_id")
        result_df = join_salted(digests, groups, "digest", spread_by="row_key").select(
            "row_key.doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            keep_id.eqNullSafe(col("row_key.doc_id")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "row_key",
        )
        return checkpoint(result_df)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the one row with the largest id and preserving all columns."""
    return drop_rows_by_key(docs, find_exact_duplicates(docs).filter(~col("kept")))
