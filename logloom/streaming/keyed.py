"""Streaming jobs that maintain aggregates per request, visitor or IP address.

State grows with traffic and must handle arbitrarily late data, so it is stored in the output table
instead of executor memory. Each micro-batch is pre-aggregated by key, which limits skew from hot keys,
and only the partial aggregates are written (see ``batch_log``). These are merged on read, so the
cost of a batch is independent of the table's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    flatten,
    get,
    lit,
    sort_array,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from logloom import schemas
from logloom.functions import classify
from logloom.operators.cleaning import latest_deliveries, valid_web_logs
from logloom.operators.visits import (
    MAX_PAUSE_SECONDS,
    VISITOR,
    merge_partial_sessions,
    build_partial_sessions,
)
from logloom.sources.batch_log import BatchLog
from logloom.streaming.job import StreamJob, refusal

_SESSIONS_SCHEMA = "ip_address string, user_agent string, session_start timestamp_ntz, session_end timestamp_ntz, request_count bigint"
_IP_STATS_SCHEMA = (
    "ip_address string, request_count bigint, error_attempts bigint, last_seen timestamp_ntz, "
    "earliest array<timestamp_ntz>"
)


class CurrentRequests(StreamJob):
    """Deduplicates an at-least-once stream, keeping the latest delivery and the delivery count per request."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = StructType(list(schemas.LOG_DELIVERIES)).add("delivery_count", "long")
        self._requests = BatchLog(spark, f"{folder}/requests", schema, self._latest)

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return source.writeStream.foreachBatch(self._store)

    def read(self) -> DataFrame:
        return self._requests.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._requests.add(
            self._latest(batch_df.withColumn("delivery_count", lit(1))), batch_id
        )

    @staticmethod
    def _latest(deliveries_df: DataFrame) -> DataFrame:
        return latest_deliveries(deliveries_df, delivery_count=F.sum("delivery_count"))


class LiveSessions(StreamJob):
    """Sessionizes valid, on-time deliveries by visitor. Out-of-order rows can extend or merge existing sessions."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_pause_seconds: int = MAX_PAUSE_SECONDS,
    ) -> None:
        super().__init__(spark, folder)
        self._max_pause_seconds = max_pause_seconds
        self._sessions = BatchLog(
            spark,
            f"{folder}/sessions",
            StructType.fromDDL(_SESSIONS_SCHEMA),
            self._joined,
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return (
            source.filter(refusal().isNull())
            .select(*VISITOR, "timestamp")
            .writeStream.foreachBatch(self._store)
        )

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sessions.add(
            self._joined(build_partial_sessions(batch_df, self._max_pause_seconds)),
            batch_id,
        )

    def _joined(self, partial_sessions_df: DataFrame) -> DataFrame:
        return merge_partial_sessions(partial_sessions_df, self._max_pause_seconds)


class AddressWatchlist(StreamJob):
    """Tracks IP addresses whose request count exceeds ``more_than``, and when each crossed that threshold.

    The table stores running counts for all IP addresses. Rows may arrive out of order, so the
    earliest ``more_than + 1`` timestamps are retained for each address.
    """

    def __init__(self, spark: SparkSession, folder: str, more_than: int = 50) -> None:
        super().__init__(spark, folder)
        self._crossing = more_than + 1
        self._addresses = BatchLog(
            spark,
            f"{folder}/addresses",
            StructType.fromDDL(_IP_STATS_SCHEMA),
            self._add_up,
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        requests_df = valid_web_logs(source).select(
            "ip_address", "timestamp", "status_code"
        )
        return requests_df.writeStream.foreachBatch(self._store)

    def read(self) -> DataFrame:
        crossed_at = get("earliest", self._crossing - 1).alias("crossed_at")
        watchlist_df = self._addresses.read().filter(
            col("request_count") >= self._crossing
        )
        return watchlist_df.select(
            "ip_address", "request_count", "error_attempts", crossed_at, "last_seen"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._addresses.add(self._summarize(batch_df), batch_id)

    def _summarize(self, requests_df: DataFrame) -> DataFrame:
        totals_df = requests_df.groupBy("ip_address").agg(
            count("*").alias("request_count"),
            count_if(classify.is_client_error()).alias("error_attempts"),
            F.max("timestamp").alias("last_seen"),
        )
        # Spark also applies the rank limit before the shuffle, so few rows are shuffled for a hot key.
        row_number = F.row_number().over(
            Window.partitionBy("ip_address").orderBy("timestamp")
        )
        earliest_df = (
            requests_df.withColumn("position", row_number)
            .filter(col("position") <= self._crossing)
            .groupBy("ip_address")
            .agg(sort_array(collect_list("timestamp")).alias("earliest"))
        )
        return totals_df.join(earliest_df, "ip_address")

    def _add_up(self, partial_stats_df: DataFrame) -> DataFrame:
        sorted_timestamps = sort_array(flatten(collect_list("earliest")))
        return partial_stats_df.groupBy("ip_address").agg(
            F.sum("request_count").alias("request_count"),
            F.sum("error_attempts").alias("error_attempts"),
            F.max("last_seen").alias("last_seen"),
            F.slice(sorted_timestamps, 1, self._crossing).alias("earliest"),
        )
