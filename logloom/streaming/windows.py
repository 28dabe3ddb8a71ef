"""Streaming jobs that count on-time deliveries in event-time windows.

Spark keeps the running counts in its state store, a few rows per window, and emits the updated
rows; the jobs upsert them into their output tables.

By default there is no watermark, so results do not depend on input order. For a source that is
read in arrival order, ``forget_after`` sets a watermark that evicts the state of old windows. No
rows are dropped as long as it is at least twice the allowed delay, such as ``"2 hours"``.
"""

from __future__ import annotations

import logging
from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    hour,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from logloom.functions import classify
from logloom.functions.measures import (
    exceeds_stddev_threshold,
    rate_above,
    mean_from_moments,
)
from logloom.functions.times import epoch_micros, from_epoch_micros
from logloom.operators.routes import with_route
from logloom.operators.spikes import hourly_traffic_baseline
from logloom.session import session_setting
from logloom.sources.partitioned_table import PartitionedTable
from logloom.streaming.job import StreamJob, refusal
from logloom.workspace import checkpoint, scratch_tables

logger = logging.getLogger(__name__)

_TRAFFIC_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, status_category string, request_count bigint"
_REJECTED_COUNTS_SCHEMA = (
    "window_start timestamp_ntz, refusal string, request_count bigint"
)
_ERROR_ALERTS_SCHEMA = "window_start timestamp_ntz, service string, request_count bigint, error_count bigint"
_SPIKE_ALERTS_SCHEMA = (
    "window_start timestamp_ntz, request_count bigint, usual_count double"
)

# Partial aggregation before the shuffle keeps the state small at any traffic volume, while
# every state partition costs several files per micro-batch.
_STATE_PARTITIONS = 2


def _with_window_bounds(counts: DataFrame) -> DataFrame:
    bounds = {
        f"window_{bound}": from_epoch_micros(unix_micros(f"window.{bound}"))
        for bound in ("start", "end")
    }
    return (
        counts.withColumns(bounds)
        .withColumn("date", to_date("window_start"))
        .drop("window")
    )


def _open_date_partitioned_table(
    spark: SparkSession, path: str, schema_ddl: str
) -> PartitionedTable:
    return PartitionedTable(
        spark, path, StructType.fromDDL(f"{schema_ddl}, date date"), ["date"]
    )


def _upsert(
    table: PartitionedTable,
    batch_id: int,
    counts: DataFrame,
    keys: Sequence[str],
    keep_if: Column | None = None,
) -> None:
    """Upsert updated counts into their date partitions. Idempotent if a micro-batch is replayed."""
    if batch_id == 0:
        table.start_with(counts if keep_if is None else counts.filter(keep_if))
    elif not counts.isEmpty():
        table.merge(counts, keys, scope=table.is_among(counts), keep_if=keep_if)


class WindowJob(StreamJob):
    """Base class for jobs that keep running counts per window in Spark's state store."""

    def __init__(
        self, spark: SparkSession, folder: str, forget_after: str | None
    ) -> None:
        super().__init__(spark, folder)
        self._forget_after = forget_after

    @abstractmethod
    def _count(self, source: DataFrame) -> DataFrame:
        """Return the running counts per ``window``."""

    @abstractmethod
    def _store(self, counts: DataFrame, batch_id: int) -> None:
        """Write the counts updated by a micro-batch to the output tables."""

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return (
            _with_window_bounds(self._count(source))
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
        )

    def start(self, source: DataFrame, **trigger) -> StreamingQuery:
        # A query copies the session config at startup and keeps it for its lifetime.
        with session_setting(
            source.sparkSession, "spark.sql.shuffle.partitions", str(_STATE_PARTITIONS)
        ):
            return super().start(source, **trigger)

    def _run_batch(self, counts: DataFrame, batch_id: int) -> None:
        # Evaluating a batch advances the state, so materialize it once, even if its output is already written.
        with scratch_tables(self.spark) as materialize:
            self._store(materialize(counts), batch_id)

    def _with_event_time(self, df: DataFrame, timestamp: Column) -> DataFrame:
        # Watermarks need a zoned timestamp, so interpret the wall-clock time as UTC and convert it back later.
        events = df.withColumn("event_time", timestamp_micros(epoch_micros(timestamp)))
        return (
            events.withWatermark("event_time", self._forget_after)
            if self._forget_after
            else events
        )


class HourlyTraffic(WindowJob):
    """Counts requests by status category, and rejected deliveries by reason, in hourly tumbling windows."""

    def __init__(
        self, spark: SparkSession, folder: str, forget_after: str | None = None
    ) -> None:
        super().__init__(spark, folder, forget_after)
        self._traffic = _open_date_partitioned_table(
            spark, f"{folder}/traffic", _TRAFFIC_SCHEMA
        )
        self._refused = _open_date_partitioned_table(
            spark, f"{folder}/refused", _REJECTED_COUNTS_SCHEMA
        )

    def _count(self, source: DataFrame) -> DataFrame:
        # Rejected rows have no usable event time, so they are windowed by arrival time.
        is_accepted = col("refusal").isNull()
        timestamp = when(is_accepted, col("timestamp")).otherwise(col("received_at"))
        return (
            self._with_event_time(source.withColumn("refusal", refusal()), timestamp)
            .withColumn(
                "status_category", when(is_accepted, classify.status_category())
            )
            .groupBy(window("event_time", "1 hour"), "refusal", "status_category")
            .agg(count("*").alias("request_count"))
        )

    def read(self) -> DataFrame:
        return self._traffic.read().drop("date")

    def refused(self) -> dict[str, int]:
        """Return the number of deliveries rejected so far as ``too_late``, ``too_early`` or ``invalid``."""
        totals = (
            self._refused.read()
            .groupBy("refusal")
            .agg(F.sum("request_count"))
            .collect()
        )
        return {"too_late": 0, "too_early": 0, "invalid": 0} | dict(totals)

    def catch_up(self, source: DataFrame) -> DataFrame:
        traffic = super().catch_up(source)
        logger.info("deliveries left out: %s", self.refused())
        return traffic

    def _store(self, counts: DataFrame, batch_id: int) -> None:
        is_accepted = col("refusal").isNull()
        _upsert(
            self._traffic,
            batch_id,
            counts.filter(is_accepted),
            ["window_start", "status_category"],
        )
        _upsert(
            self._refused,
            batch_id,
            counts.filter(~is_accepted),
            ["window_start", "refusal"],
        )


class ErrorAlerts(WindowJob):
    """Alerts on services whose server error rate exceeds ``error_pct`` in a one-hour sliding window.

    Windows slide every 15 minutes. An alert is retracted if later rows bring the rate within the threshold.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        routes: DataFrame,
        error_pct: float = 5,
        forget_after: str | None = None,
    ) -> None:
        super().__init__(spark, folder, forget_after)
        self._routes = routes
        self._error_pct = error_pct
        self._alerts = _open_date_partitioned_table(
            spark, f"{folder}/alerts", _ERROR_ALERTS_SCHEMA
        )

    def _count(self, source: DataFrame) -> DataFrame:
        requests = with_route(source.filter(refusal().isNull()), self._routes)
        return (
            self._with_event_time(requests, col("timestamp"))
            .groupBy(window("event_time", "1 hour", "15 minutes"), "service")
            .agg(
                count("*").alias("request_count"),
                count_if(classify.is_server_error()).alias("error_count"),
            )
        )

    def read(self) -> DataFrame:
        return self._alerts.read().drop("date")

    def _store(self, counts: DataFrame, batch_id: int) -> None:
        exceeds_threshold = rate_above(
            col("error_count"), col("request_count"), self._error_pct
        )
        _upsert(
            self._alerts,
            batch_id,
            counts,
            ["window_start", "service"],
            keep_if=exceeds_threshold,
        )


class SpikeAlerts(WindowJob):
    """Alerts on hours whose request count is more than ``deviations`` standard deviations above the baseline.

    The baseline for each hour of day is computed once, from the silver rows in ``history``. An alert is
    written as soon as the count exceeds the threshold, often well before the window ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        deviations: float = 2,
        forget_after: str | None = None,
    ) -> None:
        super().__init__(spark, folder, forget_after)
        self._usual = checkpoint(hourly_traffic_baseline(history))
        self._deviations = deviations
        self._spikes = _open_date_partitioned_table(
            spark, f"{folder}/spikes", _SPIKE_ALERTS_SCHEMA
        )

    def _count(self, source: DataFrame) -> DataFrame:
        return (
            self._with_event_time(source.filter(refusal().isNull()), col("timestamp"))
            .groupBy(window("event_time", "1 hour"))
            .agg(count("*").alias("request_count"))
        )

    def read(self) -> DataFrame:
        return self._spikes.read().drop("date")

    def _store(self, counts: DataFrame, batch_id: int) -> None:
        spikes = (
            counts.join(
                broadcast(self._usual), hour("window_start") == col("hour_of_day")
            )
            .filter(
                exceeds_stddev_threshold(
                    col("request_count"), col("usual"), self._deviations
                )
            )
            .withColumn("usual_count", mean_from_moments(col("usual")))
        )
        _upsert(self._spikes, batch_id, spikes, ["window_start"])
