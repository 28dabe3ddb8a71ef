"""Incrementally refresh the stored daily trend as each day's deliveries arrive.

The trend stores additive totals alongside its derived metrics, so a load only adds its own requests
and subtracts the versions they supersede. To identify those, every load writes a narrow projection
of its requests to ``ledger/load=<number>``. The ledger is append-only. Only the latest version of a
request is counted, so a day that has received more deliveries is simply reapplied.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, lit, stack, struct, to_date
from pyspark.sql.types import StructType

from logloom.functions.times import between_days
from logloom.operators.cleaning import (
    DELIVERY_VERSION_COLUMNS,
    latest_deliveries,
    to_silver,
)
from logloom.operators.tallies import (
    LATENCY_MEASURES,
    avg_response_time,
    rate,
    aggregate_requests,
    total_requests,
)
from logloom.plans.loads import Load, parse_load_date, pending_loads
from logloom.sources import storage
from logloom.sources.partitioned_table import PartitionedTable
from logloom.workspace import scratch_tables

logger = logging.getLogger(__name__)

# The initial logs are recorded as load 0.
_INITIAL_LOAD_ID = "start"

_MEASURES = (*LATENCY_MEASURES, "n_successes")
_TOTALS_SCHEMA = "n_requests bigint, n_timed bigint, sum_ms bigint, n_successes bigint"
_LEDGER_SCHEMA = f"log_id string, received_at timestamp_ntz, delivery_id bigint, date date, {_TOTALS_SCHEMA}, load int"
_TREND_SCHEMA = f"date date, total_requests bigint, avg_response_time double, success_rate double, {_TOTALS_SCHEMA}"


def _aggregate_daily_trend(totals: DataFrame) -> DataFrame:
    """Sum the totals by date, drop dates with no requests and derive the trend metrics."""
    daily_totals = aggregate_requests(totals, ["date"], *_MEASURES).filter(
        col("n_requests") > 0
    )
    return daily_totals.select(
        "*",
        total_requests(),
        avg_response_time(),
        rate("n_successes").alias("success_rate"),
    )


def _compute_load_deltas(ledger: DataFrame, first_pending_load: int) -> DataFrame:
    """Compute the net change in totals per pending ``load`` and ``date``, assuming loads are applied in order."""
    load_number = col("load")
    version = struct(*DELIVERY_VERSION_COLUMNS)
    is_pending = col("load") >= first_pending_load
    earlier_loads_window, later_loads_window = (
        Window.partitionBy("log_id")
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, -1)
        for order in (load_number, load_number.desc())
    )
    versions = (
        ledger.join(ledger.filter(is_pending).select("log_id"), "log_id", "left_semi")
        .withColumn(
            "is_newer",
            coalesce(version > F.max(version).over(earlier_loads_window), lit(True)),
        )
        .filter("is_newer")
        .withColumn("replaced_by", F.min(load_number).over(later_loads_window))
    )
    # Each version is added (+1) in its own load and retracted (-1) in the load that supersedes it.
    delta_entries = stack(
        lit(2), load_number, lit(1), col("replaced_by"), lit(-1)
    ).alias("booked_in", "sign")
    signed_measures = [
        (col(name) * col("sign")).alias(name) for name in ("n_requests", *_MEASURES)
    ]
    deltas = versions.select("*", delta_entries).select(
        col("booked_in").alias("load"), "date", *signed_measures
    )
    return aggregate_requests(deltas.filter(is_pending), ["load", "date"], *_MEASURES)


class DailyTrend:
    """The daily trend table and its load ledger, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._ledger_path = f"{root}/ledger"
        self._table = PartitionedTable(
            spark, f"{root}/trend", StructType.fromDDL(_TREND_SCHEMA), ["date"]
        )

    def read(self) -> DataFrame:
        """Return the request count, mean latency and success rate for each date with requests, sorted by date."""
        return (
            self._table.read()
            .select("date", "total_requests", "avg_response_time", "success_rate")
            .orderBy("date")
        )

    def applied_loads(self) -> list[date]:
        """Return the arrival dates of the loads applied to the trend."""
        return sorted(
            {
                parse_load_date(load_id)
                for load_id in self._table.applied_changes()
                if load_id != _INITIAL_LOAD_ID
            }
        )

    def start(self, web_logs: DataFrame) -> None:
        """Build the initial trend from the web logs, unless it is already initialised."""
        if not self._table.has_applied(_INITIAL_LOAD_ID):
            requests = aggregate_requests(
                to_silver(web_logs), ["log_id", "date"], *_MEASURES
            )
            initial_ledger = storage.store(requests, f"{self._ledger_path}/load=0")
            self._table.start_with(
                _aggregate_daily_trend(initial_ledger), _INITIAL_LOAD_ID
            )

    def refresh(self, deliveries: DataFrame, through: date = date.max) -> list[date]:
        """Apply deliveries received on or before ``through`` in daily loads and return the dates of those loads.

        The ledger is queried only once, regardless of how many loads are pending.
        """
        self._table.finish_interrupted_change()
        valid_deliveries = to_silver(deliveries)
        applied_ids = set(self._table.applied_changes())
        due_loads = [
            load
            for load in pending_loads(valid_deliveries, applied_ids)
            if load.day <= through
        ]
        if not due_loads:
            return []

        loads_by_number = dict(
            enumerate(due_loads, len(applied_ids | {_INITIAL_LOAD_ID}))
        )
        self._record(
            valid_deliveries.filter(
                between_days(col("received_at"), due_loads[0].day, due_loads[-1].day)
            ),
            loads_by_number,
        )
        ledger = storage.read_table(
            self._spark, self._ledger_path, StructType.fromDDL(_LEDGER_SCHEMA)
        )
        with scratch_tables(self._spark) as materialize:
            # Exclude higher-numbered loads that an interrupted run may have recorded but never applied.
            deltas = materialize(
                _compute_load_deltas(
                    ledger.filter(col("load") <= max(loads_by_number)),
                    min(loads_by_number),
                )
            )
            for load_number, load in loads_by_number.items():
                self._apply(deltas.filter(col("load") == load_number), load)
        return [load.day for load in due_loads]

    def _record(
        self, deliveries: DataFrame, loads_by_number: Mapping[int, Load]
    ) -> None:
        load_number_by_date = create_map(
            *[
                lit(item)
                for load_number, load in loads_by_number.items()
                for item in (load.day, load_number)
            ]
        )
        keys = ["log_id", "load"]
        load_deliveries = deliveries.withColumn(
            "load", load_number_by_date[to_date("received_at")]
        ).dropna(subset="load")
        load_deliveries = load_deliveries.select(
            *keys, *DELIVERY_VERSION_COLUMNS, "date", "status_code", "response_time_ms"
        )
        requests = aggregate_requests(
            latest_deliveries(load_deliveries, keys),
            [*keys, *DELIVERY_VERSION_COLUMNS, "date"],
            *_MEASURES,
        )
        storage.replace_partitions(requests, self._ledger_path, ["load"])

    def _apply(self, deltas: DataFrame, load: Load) -> None:
        affected_rows = self._table.read().join(deltas, "date", "left_semi")
        updated_rows = _aggregate_daily_trend(
            affected_rows.unionByName(deltas, allowMissingColumns=True)
        )
        self._table.replace_partitions(
            deltas.select("date"), updated_rows, load.load_id
        )
        logger.info("applied the deliveries of %s", load.day)
