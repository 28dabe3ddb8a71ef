"""A merge-on-read streaming table, stored as micro-batch summaries with tiered compaction.

Each batch writes only its own rows to a level-0 directory. Every ``fan_in``-th batch instead compacts
those directories into one at level 1, and so on for higher levels. Each row is therefore rewritten once
per level, and the batch count alone determines the active directories. Directories are reused, so stale
data does not accumulate. A batch never overwrites a directory it reads, so it is always safe to replay.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from logloom.sources import files, storage

_BATCH_MARKER_PREFIX = "_batches-"


@dataclass(frozen=True)
class BatchLog:
    """A log of micro-batch summaries.

    ``combine`` merges any set of batch summaries into one. If omitted, all rows are kept unchanged.
    Directories at ``top_level``, if set, are never compacted further.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame] | None = None
    fan_in: int = 8
    top_level: int | None = None

    def read(self) -> DataFrame:
        """Return the merged summary of all committed batches."""
        paths = self._folders(self.batch_count())
        df = self._rows_in(paths)
        return (
            self._conform(self.combine(df)) if self.combine and len(paths) > 1 else df
        )

    def batch_count(self) -> int:
        """Return the number of committed batches."""
        markers = files.list_nested_names(
            self.spark, self.path, f"*/{_BATCH_MARKER_PREFIX}*"
        )
        return max(
            (int(name.removeprefix(_BATCH_MARKER_PREFIX)) for name in markers),
            default=0,
        )

    def add(self, summary_df: DataFrame, batch_id: int) -> None:
        """Commit the summary of the next batch. Replaying a committed batch is a no-op."""
        num_committed = self.batch_count()
        if batch_id < num_committed:
            return
        if batch_id > num_committed:
            raise RuntimeError(
                f"{self.path} holds {num_committed} batches, but its stream is at batch {batch_id}"
            )
        *unchanged_paths, target_path = self._folders(num_committed + 1)
        if paths_to_compact := self._folders(num_committed)[len(unchanged_paths) :]:
            union_df = self._conform(summary_df).union(self._rows_in(paths_to_compact))
            summary_df = self.combine(union_df) if self.combine else union_df
        storage.write_table(self._conform(summary_df), target_path)
        files.mark(
            self.spark, f"{target_path}/{_BATCH_MARKER_PREFIX}{num_committed + 1}"
        )

    def _folders(self, num_batches: int, level: int = 0) -> list[str]:
        """Return the active directories for the given batch count, oldest first."""
        num_promoted, num_parts = (
            (0, num_batches)
            if level == self.top_level
            else divmod(num_batches, self.fan_in)
        )
        higher_level_paths = (
            self._folders(num_promoted, level + 1) if num_promoted else []
        )
        return higher_level_paths + [
            f"{self.path}/level-{level}-part-{index}" for index in range(num_parts)
        ]

    def _rows_in(self, paths: list[str]) -> DataFrame:
        if not paths:
            return storage.create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[col(field.name).cast(field.dataType) for field in self.schema.fields]
        )
