"""Incremental loads of deliveries, one per arrival date. A partially loaded day may receive more deliveries."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, col, count, to_date, xxhash64

from logloom.functions.times import between_days
from logloom.sources.partitioned_table import PartitionedTable


class Load(NamedTuple):
    """One day's deliveries. The ``load_id`` starts with the date and changes whenever the deliveries change."""

    day: date
    load_id: str

    def includes(self) -> Column:
        """Return a predicate matching deliveries received on this load's date."""
        return between_days(col("received_at"), self.day, self.day)


def pending_loads(
    deliveries: DataFrame, applied_ids: Collection[str] = ()
) -> list[Load]:
    """Return the loads whose IDs are not in ``applied_ids``, sorted by date."""
    daily_stats = deliveries.groupBy(to_date("received_at")).agg(
        count("*"), bit_xor(xxhash64("delivery_id"))
    )
    loads = (
        Load(day, f"{day}.{row_count}.{checksum % 2**64:x}")
        for day, row_count, checksum in daily_stats.collect()
    )
    return sorted(load for load in loads if load.load_id not in applied_ids)


def parse_load_date(load_id: str) -> date:
    """Extract the arrival date from a load ID."""
    return date.fromisoformat(load_id.partition(".")[0])


def append_load(table: PartitionedTable, deliveries: DataFrame, load: Load) -> None:
    """Append a load's deliveries idempotently, skipping any that are already stored.

    A date is marked as begun before its first row is written. Only marked dates need deduplication
    against the table, so the common case of loading a new date reads no existing rows.
    """
    table.finish_interrupted_change()
    new_rows = deliveries.filter(load.includes())
    if any(
        change_id.startswith(f"{load.day}.") for change_id in table.applied_changes()
    ):
        new_rows = new_rows.join(
            table.read().filter(load.includes()).select("delivery_id"),
            "delivery_id",
            "left_anti",
        )
    else:
        table.mark_applied(f"{load.day}.begun")
    table.append(new_rows)
