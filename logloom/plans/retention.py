"""Tiered retention: keep recent requests in full, mask IP addresses in older ones and roll up the oldest."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, input_file_name, when, xxhash64
from pyspark.sql.types import StructType

from logloom.functions.text import mask_ip_address
from logloom.operators.tallies import aggregate_requests, total_requests
from logloom.sources.partitioned_table import PartitionedTable
from logloom.workspace import scratch_tables

_TOTALS_SCHEMA = (
    "date date, country string, source_file bigint, n_requests bigint, sum_bytes bigint"
)


@dataclass(frozen=True)
class Retention:
    """Retention policy for ``requests``, a table partitioned by date and country.

    A request is masked once its date is more than ``mask_after_days`` before ``today``, and rolled up into
    ``totals_path`` after ``roll_up_after_days``. Late-arriving requests for old dates are handled by the next run.
    """

    requests: PartitionedTable
    totals_path: str
    today: date
    mask_after_days: int = 7
    roll_up_after_days: int = 21

    def apply(self) -> None:
        """Roll up and mask eligible requests. Reruns never double-count, even after an interruption."""
        self.requests.finish_interrupted_change()
        self._roll_up()
        self._mask()

    def report(self) -> DataFrame:
        """Return request and byte totals by date, country and retained IP address, with the retention ``tier``."""
        keys = ["date", "country", "ip_address"]
        retained_totals = aggregate_requests(self.requests.read(), keys, "sum_bytes")
        tier = (
            when(self._is_older_than(self.roll_up_after_days), "ROLLED_UP")
            .when(self._is_older_than(self.mask_after_days), "MASKED")
            .otherwise("FULL")
        )
        return aggregate_requests(
            retained_totals.unionByName(
                self._totals().read(), allowMissingColumns=True
            ),
            keys,
            "sum_bytes",
        ).select(
            *keys,
            tier.alias("tier"),
            total_requests(),
            col("sum_bytes").alias("total_bytes_sent"),
        )

    def _is_older_than(self, days: int) -> Column:
        return col("date") < self.today - timedelta(days=days)

    def _totals(self) -> PartitionedTable:
        table = self.requests
        return PartitionedTable(
            table.spark,
            self.totals_path,
            StructType.fromDDL(_TOTALS_SCHEMA),
            ["date"],
            table.fmt,
        )

    def _roll_up(self) -> None:
        """Replace expired requests with aggregated totals.

        Totals are keyed by source file, so a file left behind by an interrupted run is not counted twice.
        """
        table = self.requests
        is_expired = self._is_older_than(self.roll_up_after_days)
        expired_dates = [
            row.date
            for row in table.data_files()
            .filter(is_expired)
            .select("date")
            .distinct()
            .collect()
        ]
        if not expired_dates:
            return
        keys = ["date", "country", "source_file"]
        expired_rows = (
            table.read()
            .filter(is_expired)
            .withColumn("source_file", xxhash64(input_file_name()))
        )
        self._totals().merge(
            aggregate_requests(expired_rows, keys, "sum_bytes"),
            keys,
            scope=col("date").isin(expired_dates),
        )
        table.empty([{"date": day} for day in expired_dates])

    def _mask(self) -> None:
        table = self.requests
        ip_address = col("ip_address")
        eligible_rows = table.read().filter(self._is_older_than(self.mask_after_days))
        with scratch_tables(table.spark) as materialize:
            unmasked_partitions = materialize(
                eligible_rows.filter(ip_address != mask_ip_address(ip_address))
                .select(*table.partition_by)
                .distinct()
            )
            if not unmasked_partitions.isEmpty():
                masked_rows = eligible_rows.filter(
                    table.is_among(unmasked_partitions)
                ).withColumn("ip_address", mask_ip_address(ip_address))
                table.replace_partitions(unmasked_partitions, masked_rows)
