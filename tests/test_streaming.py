"""Tests that streaming jobs produce the same tables regardless of input order, batching and restarts."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from logloom.queries import live
from logloom.sources import files
from logloom.sources.batch_log import BatchLog
from logloom.sources.tables import load, load_stream
from logloom.streaming.ingest import JsonIngest, SilverIngest, lines_from_kafka
from logloom.streaming.keyed import AddressWatchlist, CurrentRequests, LiveSessions
from logloom.streaming.windows import ErrorAlerts, HourlyTraffic, SpikeAlerts
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    assert_matches_sql,
    at,
    data_files,
    make_delivery,
    make_input_df,
    make_request,
    collect_row_counts,
    make_silver_df,
    inject_crash,
)


class FileStreamSource:
    """A streaming source that tests append to one Parquet file at a time."""

    def __init__(self, spark, tmp_path, name: str = "log_deliveries") -> None:
        self.name = name
        self.folder = tmp_path / f"{name}.parquet"
        self.folder.mkdir()
        self.stream = load_stream(spark, str(tmp_path), name, files_per_batch=1)

    def add(self, rows: list[dict]):
        pq.write_table(
            make_arrow_table(self.name, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )
        return self.stream


@pytest.mark.parametrize(
    ("kind", "table", "sql"),
    [
        pytest.param(
            HourlyTraffic, "log_deliveries", live.STREAMING_TRAFFIC_SQL, id="traffic"
        ),
        pytest.param(
            ErrorAlerts, "log_deliveries", live.STREAM_ERROR_ALERTS_SQL, id="alerts"
        ),
        pytest.param(
            SilverIngest, "log_deliveries", live.STREAM_SILVER_INGEST_SQL, id="silver"
        ),
        pytest.param(
            CurrentRequests, "log_deliveries", live.STREAM_DEDUP_SQL, id="requests"
        ),
        pytest.param(
            LiveSessions, "log_deliveries", live.STREAM_SESSIONS_SQL, id="sessions"
        ),
        pytest.param(
            AddressWatchlist, "web_logs", live.STREAM_IP_WATCHLIST_SQL, id="watchlist"
        ),
        pytest.param(JsonIngest, "log_lines", live.STREAM_JSON_INGEST_SQL, id="json"),
    ],
)
def test_out_of_order_input_with_batch_replay_matches_reference_sql(
    spark, awkward_data, tmp_path, kind, table, sql
):
    rows = pq.read_table(f"{awkward_data}/{table}.parquet").to_pylist()
    random.Random(4).shuffle(rows)
    source = FileStreamSource(spark, tmp_path, table)
    lookups = [load(spark, awkward_data, "site_routes")] if kind is ErrorAlerts else []

    kind(spark, f"{tmp_path}/job", *lookups).catch_up(source.add(rows[0::2]))
    # Delete the checkpoint commit to simulate a crash right after the batch was written.
    for commit in (tmp_path / "job/checkpoint/commits").iterdir():
        commit.unlink()
    result_df = kind(spark, f"{tmp_path}/job", *lookups).catch_up(
        source.add(rows[1::2])
    )

    if kind is SilverIngest:
        result_df = result_df.drop("received_at", "processed_at")
    assert_matches_sql(result_df, awkward_data, sql)


@pytest.mark.parametrize(
    ("kind", "table", "stored"),
    [
        (CurrentRequests, "log_deliveries", "requests"),
        (LiveSessions, "log_deliveries", "sessions"),
        (AddressWatchlist, "web_logs", "addresses"),
    ],
)
def test_batch_does_not_read_or_rewrite_existing_files(
    spark, tmp_path, kind, table, stored
):
    source = FileStreamSource(spark, tmp_path, table)
    job = kind(spark, f"{tmp_path}/job")
    output_dir = tmp_path / "job" / stored
    job.catch_up(
        source.add(
            [make_delivery(log_id="again", ip_address=f"{n}") for n in range(100)]
        )
    )
    existing_files = data_files(output_dir)
    for path in existing_files:
        (output_dir / path).write_text("unreadable, on purpose")

    job.start(
        source.add([make_delivery(log_id="again", ip_address="7")]), availableNow=True
    ).awaitTermination()
    assert {(output_dir / path).read_text() for path in existing_files} == {
        "unreadable, on purpose"
    }
    assert (
        sum(
            pq.read_metadata(output_dir / path).num_rows
            for path in data_files(output_dir) - existing_files
        )
        == 1
    )


@pytest.mark.parametrize(("top_level", "folders"), [(None, 5), (1, 6)])
def test_batch_log_compacts_across_crashes_and_replays(
    spark, tmp_path, monkeypatch, top_level, folders
):
    def sum_bits(df):
        return df.agg(F.sum("bits").alias("bits"))

    log = BatchLog(
        spark,
        str(tmp_path),
        StructType.fromDDL("bits long"),
        sum_bits,
        fan_in=3,
        top_level=top_level,
    )
    for batch_id in range(13):
        summary_df = spark.range(1, numPartitions=1).select(
            lit(1 << batch_id).alias("bits")
        )
        inject_crash(monkeypatch, files, "mark")
        with pytest.raises(SimulatedCrash):
            log.add(summary_df, batch_id)
        assert log.batch_count() == batch_id
        log.add(summary_df, batch_id)
        log.add(summary_df, batch_id)
        assert log.read().collect() == [((2 << batch_id) - 1,)]
    assert len(list(tmp_path.iterdir())) == folders
    with pytest.raises(RuntimeError, match="13 batches"):
        log.add(summary_df, 20)


def test_out_of_order_delivery_does_not_overwrite_newer_record(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    job = CurrentRequests(spark, f"{tmp_path}/job")
    job.catch_up(
        source.add(
            [
                make_delivery(
                    log_id="a", delivery_id=n, received_at=at(5), endpoint=None
                )
                for n in (3, 4)
            ]
        )
    )
    result_df = job.catch_up(
        source.add(
            [
                make_delivery(log_id=log_id, delivery_id=n)
                for log_id, n in (("a", 9), ("A", 1))
            ]
        )
    )
    expected = {("a", 4, None, 3): 1, ("A", 1, "/", 1): 1}
    assert (
        collect_row_counts(
            result_df, "log_id", "delivery_id", "endpoint", "delivery_count"
        )
        == expected
    )


def test_watchlist_flags_ip_at_51st_request_by_event_time(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "web_logs")
    job = AddressWatchlist(spark, f"{tmp_path}/job")
    fifty_requests = [
        make_request(timestamp=at(n), status_code=status)
        for n, status in enumerate([399, 400, 499, 500, None] * 10)
    ]
    assert job.catch_up(
        source.add([*fifty_requests, make_request(endpoint=None)])
    ).isEmpty()
    watchlist_df = job.catch_up(source.add([make_request(timestamp=at(-5))] * 3))
    assert watchlist_df.collect() == [("10.0.0.1", 53, 20, at(47), at(49))]


def test_silver_ingest_enriches_all_valid_deliveries_regardless_of_lateness(
    spark, tmp_path
):
    late_fields = dict(
        timestamp=at(days=-400),
        received_at=at(),
        country="",
        status_code=None,
        response_time_ms=2000,
    )
    rows = [
        make_delivery(
            log_id="a",
            delivery_id=1,
            endpoint="/admin",
            user_agent="SomeBot",
            **late_fields,
        ),
        make_delivery(
            log_id="a",
            delivery_id=2,
            endpoint="/api/x",
            status_code=300,
            response_time_ms=500,
        ),
        make_delivery(ip_address=None),
    ]
    result_df = SilverIngest(spark, f"{tmp_path}/job").catch_up(
        FileStreamSource(spark, tmp_path).add(rows)
    )
    derived_columns = [
        "hour_of_day",
        "day_of_week",
        "is_bot",
        "endpoint_type",
        "status_category",
        "performance_class",
    ]
    assert sorted(
        result_df.select("delivery_id", "date", "country", *derived_columns).collect()
    ) == [
        (1, at(days=-400).date(), None, 12, 1, True, "ADMIN", "SERVER_ERROR", "SLOW"),
        (2, at().date(), "NL", 12, 2, False, "API", "REDIRECT", "NORMAL"),
    ]


def test_late_row_merges_two_sessions_after_crash(spark, tmp_path, monkeypatch):
    source = FileStreamSource(spark, tmp_path)
    job = LiveSessions(spark, f"{tmp_path}/job")
    before_midnight, midnight, after_midnight = (
        at(hours=12, minutes=minutes) for minutes in (-30, 0, 30)
    )
    first_batch = [
        make_delivery(timestamp=time, user_agent=None)
        for time in (before_midnight, after_midnight)
    ]
    assert job.catch_up(source.add(first_batch)).count() == 2

    inject_crash(monkeypatch, files, "mark")
    with pytest.raises(StreamingQueryException):
        job.catch_up(source.add([make_delivery(timestamp=midnight, user_agent=None)]))
    sessions_df = job.catch_up(source.add([make_delivery(endpoint=None)]))
    assert sessions_df.collect() == [
        ("10.0.0.1", None, before_midnight, after_midnight, 3)
    ]


def test_alert_is_retracted_when_later_rows_lower_error_rate(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    job = ErrorAlerts(spark, f"{tmp_path}/job", make_input_df(spark, "site_routes", []))
    alerts_df = job.catch_up(source.add([make_delivery(status_code=500)]))
    assert set(collect_row_counts(alerts_df)) == {
        (at(minutes=-minutes), None, 1, 1) for minutes in (0, 15, 30, 45)
    }
    assert job.catch_up(source.add([make_delivery() for _ in range(19)])).isEmpty()
    assert files.list_names(spark, f"{tmp_path}/job/alerts/_changes/applied") == [
        "start"
    ]


def test_spike_alert_fires_when_hourly_count_exceeds_threshold(spark, tmp_path):
    # Historical noon counts are 1, 2 and 3, so the mean plus two standard deviations is exactly 4.
    history = [
        make_request(timestamp=at(days=-days))
        for days in (1, 2, 3)
        for _ in range(days)
    ]
    source = FileStreamSource(spark, tmp_path)
    job = SpikeAlerts(spark, f"{tmp_path}/job", make_silver_df(spark, history))
    assert job.catch_up(source.add([make_delivery() for _ in range(4)])).isEmpty()
    assert job.catch_up(
        source.add([make_delivery(), make_delivery(timestamp=at(hours=1))])
    ).collect() == [(at(0), 5, 2.0)]
    assert job.catch_up(source.add([make_delivery()])).collect() == [(at(0), 6, 2.0)]


def test_traffic_job_counts_rejected_rows_and_watermark_evicts_state_without_data_loss(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path)
    job = HourlyTraffic(spark, f"{tmp_path}/job", forget_after="2 hours")
    now, later = at(0), at(hours=9)
    initial_rows = [
        make_delivery(timestamp=time, received_at=now)
        for time in (now, at(-3601), at(3601), at(9999), None)
    ]
    job.catch_up(
        source.add(
            [*initial_rows, make_delivery(timestamp=at(hours=10), received_at=later)]
        )
    )

    query = job.start(
        source.add([make_delivery(timestamp=at(hours=8), received_at=later)]),
        availableNow=True,
    )
    query.awaitTermination()
    assert collect_row_counts(job.read(), "window_start", "request_count") == {
        (at(hours=hours), 1): 1 for hours in (0, 8, 10)
    }
    assert job.refused() == {"too_late": 1, "too_early": 2, "invalid": 1}
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_kafka_messages_are_routed_to_requests_or_dead_letters(spark, tmp_path):
    # The malformed messages are synthetic test data.
    values = [
        b'{"timestamp":"2024-12-16 12:00:00"}',
        b'{"timestamp":"soon"}',
        b"junk",
        None,
    ]
    schema = "topic string, partition int, offset long, value binary"
    messages = [("logs", 0, offset, value) for offset, value in enumerate(values)]
    kafka_df = spark.createDataFrame([*messages, ("logs", 3, 0, values[0])], schema)
    kafka_df.coalesce(1).write.parquet(f"{tmp_path}/topic")

    job = JsonIngest(spark, f"{tmp_path}/job")
    requests_df = job.catch_up(
        lines_from_kafka(spark.readStream.schema(schema).parquet(f"{tmp_path}/topic"))
    )
    assert collect_row_counts(requests_df, "line_id", "timestamp_parsed") == {
        (0, at(0)): 1,
        (3 << 48, at(0)): 1,
    }
    assert sorted(job.dead_letters().collect()) == [
        (1, "logs/0", '{"timestamp":"soon"}', "bad_timestamp"),
        (2, "logs/0", "junk", "not_a_json_object"),
        (3, "logs/0", "", "blank"),
    ]
