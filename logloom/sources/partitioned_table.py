"""Update a partitioned Parquet or ORC table without losing or duplicating rows on failure.

Inserts are appended. Partitions are rewritten only for updates and deletes: the new content is first
written in full to ``_changes/staged`` and then published to the table, so an interrupted publish can
be retried. In a merge, rows from large files are staged and published without a shuffle. The table
remains plain files that any reader can load, and supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    input_file_block_length,
    input_file_name,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from logloom.sources import files, storage
from logloom.workspace import materializing, scratch_tables

_READY = "_ready-"

# Prefix for auto-generated change IDs, which are tracked only until the next change.
_UNNAMED = "unnamed-"

_LISTING = "path string, modificationTime timestamp, length long, content binary"

# Staging column that assigns rows to output files: one file per partition and value.
_FILE_NUMBER = "file_number"

# Staging column that flags rows to publish without a shuffle.
_STAYS = "stays_in_task"

# A merge compacts a partition's files below this size with the changed rows, so small files do not accumulate.
_SMALL_FILE_BYTES = 128 << 10

# Maximum number of outdated keys to broadcast. Larger sets are removed with a shuffle join.
_MAX_BROADCAST_KEYS = 1_000_000


def _with_file_id(df: DataFrame) -> DataFrame:
    return df.withColumn("file", xxhash64(input_file_name()))


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Semi join or anti join on ``keys`` using null-safe equality."""
    right_keys_df = right_df.select(
        *[col(name).alias(f"wanted_{name}") for name in keys]
    )
    return left_df.join(
        right_keys_df,
        [col(name).eqNullSafe(col(f"wanted_{name}")) for name in keys],
        how,
    )


def _filter_newer_changes(
    changes_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the changes that are newer than every target row with the same key. Null versions sort first."""
    max_versions_df = target_df.groupBy(struct(*keys).alias("key")).agg(
        F.max(struct(*version_cols)).alias("version")
    )
    is_stale = (struct(*keys) == col("key")) & (struct(*version_cols) <= col("version"))
    return changes_df.join(max_versions_df, is_stale, "left_anti")


def _drop_outdated_rows(
    df: DataFrame, outdated_df: DataFrame, outdated_count: int, keys: Sequence[str]
) -> DataFrame:
    """Drop outdated rows. With a broadcast join, flag rows from large files to be written without a shuffle."""
    skip_shuffle = lit(False)
    if outdated_count <= _MAX_BROADCAST_KEYS:
        outdated_df = broadcast(outdated_df)
        skip_shuffle = input_file_block_length() >= _SMALL_FILE_BYTES
    # Including the file in the join key limits skew: a hot key stays as distributed as it is on disk.
    return _null_safe_join(
        _with_file_id(df).withColumn(_STAYS, skip_shuffle),
        outdated_df,
        ["file", *keys],
        "left_anti",
    ).drop("file")


def _build_partition_filter(partitions_df: DataFrame) -> Column:
    """Build a pushdown predicate for data skipping within files. It matches at least these partitions' rows."""
    partition_rows = partitions_df.select(
        *[col(name).cast("string") for name in partitions_df.columns]
    ).collect()
    condition = lit(bool(partition_rows))
    for field, values in zip(partitions_df.schema, zip(*partition_rows)):
        is_listed = col(field.name).isin(
            [lit(value).cast(field.dataType) for value in set(values) - {None}]
        )
        condition &= (is_listed | isnull(field.name)) if None in values else is_listed
    return condition


@dataclass(frozen=True)
class PartitionedTable:
    """A table that supports upserts and partition overwrites. A format mismatch raises on construction.

    A change with a ``change_id`` is applied only once. Changes without one must be idempotent.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    fmt: str = storage.DEFAULT_FORMAT

    def __post_init__(self) -> None:
        storage.require_file_format(self.spark, self.path, self.fmt)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return storage.read_table_or_empty(self.spark, self.path, self.schema, self.fmt)

    def data_files(self) -> DataFrame:
        """List each file's partition values, ``length`` in bytes and ``file`` (path hash) without reading its data."""
        schema = StructType(
            [
                *StructType.fromDDL(_LISTING),
                *(self.schema[name] for name in self.partition_by),
            ]
        )
        if files.find_first_data_file(self.spark, self.path):
            files_df = storage.read_table(self.spark, self.path, schema, "binaryFile")
        else:
            files_df = storage.create_empty_df(self.spark, schema)
        return _with_file_id(files_df.select(*self.partition_by, "length"))

    def is_among(self, partitions_df: DataFrame) -> Column:
        """Build a pruning filter for these partitions. Its IN list is no larger than the table's file listing."""
        partition_key = to_json(struct(*self.partition_by))
        return partition_key.isin(
            [row[0] for row in partitions_df.select(partition_key).distinct().collect()]
        )

    def has_applied(self, change_id: str) -> bool:
        """Return whether the change with this ID has been fully applied."""
        return files.exists(self.spark, f"{self._applied}/{change_id}")

    def applied_changes(self) -> list[str]:
        """Return the IDs of all fully applied changes."""
        return files.list_names(self.spark, self._applied)

    def mark_applied(self, change_id: str) -> None:
        """Mark a change as applied. The marker persists until the whole table is overwritten."""
        files.mark(self.spark, f"{self._applied}/{change_id}")

    def start_with(self, df: DataFrame, change_id: str = "start") -> None:
        """Overwrite the table with ``df``, unless ``change_id`` has already been applied."""
        if not self.has_applied(change_id):
            storage.write_table(
                self._conform(df), self.path, self.partition_by, self.fmt
            )
            self.mark_applied(change_id)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. A failure can leave a partial write, so pass only rows missing from the table."""
        self.finish_interrupted_change()
        storage.append(self._conform(df), self.path, self.partition_by, self.fmt)

    def replace_partitions(
        self, partitions_df: DataFrame, df: DataFrame, change_id: str = ""
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``partitions_df``."""
        self.finish_interrupted_change()
        if not (change_id and self.has_applied(change_id)):
            self._replace(partitions_df, self._conform(df), change_id)

    def empty(self, partitions: Sequence[Mapping[str, object]]) -> None:
        """Truncate the partitions that match these values of the leading partition columns."""
        storage.empty_partitions(
            self.spark, self.path, self.schema, self.partition_by, partitions, self.fmt
        )

    def merge(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        version_cols: Sequence[str] = (),
        scope: Column | None = None,
        keep_if: Column | None = None,
    ) -> None:
        """Upsert ``changes_df`` (one row per key), replacing all existing rows with the same key. Null keys match.

        With ``version_cols``, a change that is not newer than every matching row is ignored. A change that
        fails ``keep_if`` acts as a delete. ``scope`` is a partition pruning predicate, and must cover
        every partition that may contain existing rows for these keys.
        """
        self.finish_interrupted_change()
        target_df = self.read() if scope is None else self.read().filter(scope)
        with scratch_tables(self.spark) as materialize:
            changes_df = materialize(changes_df)
            # Find matches in a single scan of only these columns, deduplicating before the join.
            key_index_df = _with_file_id(target_df).select(
                *dict.fromkeys(["file", *keys, *version_cols, *self.partition_by])
            )
            matched_df = materialize(
                _null_safe_join(key_index_df.distinct(), changes_df, keys, "left_semi")
            )
            updates_df = _null_safe_join(changes_df, matched_df, keys, "left_semi")
            updates_df = materialize(
                _filter_newer_changes(updates_df, matched_df, keys, version_cols)
                if version_cols
                else updates_df
            )
            outdated_df = (
                materialize(_null_safe_join(matched_df, updates_df, keys, "left_semi"))
                if version_cols
                else matched_df
            )
            is_upsert = lit(True) if keep_if is None else keep_if

            if outdated_count := outdated_df.count():
                # When a row changes partition, rewrite its old and new partitions in the same staged change.
                updates_df = self._conform(updates_df.filter(is_upsert))
                old_partitions_df = outdated_df.select(*self.partition_by)
                new_partitions_df = updates_df.select(*self.partition_by)
                partition_changes_df = old_partitions_df.withColumn(
                    "gains", lit(False)
                ).union(new_partitions_df.withColumn("gains", lit(True)))
                partitions_df = materialize(
                    partition_changes_df.groupBy(*self.partition_by).agg(
                        F.max("gains").alias("gains")
                    )
                )
                affected_df = target_df.filter(self.is_among(partitions_df))
                unchanged_df = _drop_outdated_rows(
                    affected_df, outdated_df, outdated_count, keys
                )
                merged_df = unchanged_df.union(
                    updates_df.withColumn(_STAYS, lit(False))
                )
                with storage.sortable_splits(merged_df.sparkSession):
                    # Only partitions that receive no updated rows may need truncating.
                    self._replace(
                        partitions_df.filter(~col("gains")).drop("gains"), merged_df
                    )
            self.append(
                _null_safe_join(changes_df, matched_df, keys, "left_anti").filter(
                    is_upsert
                )
            )

    def compact(self, target_bytes: int = 128 << 20) -> None:
        """Compact partitions that have more files than their size requires into files of about ``target_bytes``."""
        self.finish_interrupted_change()
        window = Window.partitionBy(*self.partition_by)
        needs_compaction = count("*").over(window) > ceil(
            F.sum("length").over(window) / target_bytes
        )
        bytes_before = F.sum("length").over(window.orderBy("length", "file")) - col(
            "length"
        )
        with scratch_tables(self.spark) as materialize:
            files_df = self.data_files().withColumns(
                {
                    "is_scattered": needs_compaction,
                    _FILE_NUMBER: floor(bytes_before / target_bytes),
                }
            )
            plan_df = materialize(files_df.filter("is_scattered"))
            if not plan_df.isEmpty():
                df = _with_file_id(self.read().filter(self.is_among(plan_df)))
                binned_df = df.join(
                    plan_df.select("file", _FILE_NUMBER), "file", "left"
                ).drop("file")
                self._replace(plan_df.select(*self.partition_by).distinct(), binned_df)

    def finish_interrupted_change(self) -> None:
        """Publish any change that is fully staged but not yet fully published."""
        for marker in files.list_names(self.spark, self._staged, f"{_READY}*"):
            change_id = marker.removeprefix(_READY)
            if not files.exists(self.spark, f"{self._published}/_{change_id}"):
                self._publish_staged()
                if not change_id.startswith(_UNNAMED):
                    self.mark_applied(change_id)
                self._write_nothing(self._published)
                files.mark(self.spark, f"{self._published}/_{change_id}")
            # Clear the staged data once published, as it can be as large as the table.
            self._write_nothing(self._staged)

    @property
    def _published(self) -> str:
        return f"{self.path}/_changes/published"

    @property
    def _staged(self) -> str:
        return f"{self.path}/_changes/staged"

    @property
    def _applied(self) -> str:
        return f"{self.path}/_changes/applied"

    def _replace(
        self, partitions_df: DataFrame, df: DataFrame, change_id: str = ""
    ) -> None:
        # Add a placeholder row per listed partition, so partitions that become empty are staged too.
        placeholders_df = partitions_df.withColumn("is_row", lit(False))
        staged_df = df.withColumn("is_row", lit(True)).unionByName(
            placeholders_df, allowMissingColumns=True
        )
        with materializing(staged_df.sparkSession):
            storage.write_table(staged_df, self._staged, fmt=self.fmt)
        files.mark(
            self.spark,
            f"{self._staged}/{_READY}{change_id or _UNNAMED + uuid.uuid4().hex}",
        )
        self.finish_interrupted_change()

    def _publish_staged(self) -> None:
        staged_df = storage.read_table(self.spark, self._staged, fmt=self.fmt)
        file_group_col = _FILE_NUMBER if _FILE_NUMBER in staged_df.columns else None
        skip_shuffle_col = _STAYS if _STAYS in staged_df.columns else None
        df = staged_df.filter("is_row").drop("is_row")
        with storage.sortable_splits(self.spark):
            storage.replace_partitions(
                df,
                self.path,
                self.partition_by,
                self.fmt,
                file_group_col,
                skip_shuffle_col,
            )
        if skip_shuffle_col:
            # A merge stages placeholders only for the few partitions it may have emptied, so rescan only those.
            staged_df = staged_df.filter(
                _build_partition_filter(
                    staged_df.filter(~col("is_row")).select(*self.partition_by)
                )
            )
        partitions_df = staged_df.groupBy(*self.partition_by).agg(
            F.max("is_row").alias("has_rows")
        )
        self.empty(
            [
                row.asDict()
                for row in partitions_df.filter(~col("has_rows"))
                .drop("has_rows")
                .collect()
            ]
        )

    def _write_nothing(self, folder: str) -> None:
        storage.write_table(
            storage.create_empty_df(self.spark, self.schema), folder, fmt=self.fmt
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[col(field.name).cast(field.dataType) for field in self.schema.fields]
        )
