"""Tests for batch job outputs, input validation and crash recovery."""

from __future__ import annotations

import gzip
import json
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from logloom import schemas
from logloom.plans import batch_analysis, medallion, silver_merge
from logloom.plans.json_loads import ArchiveBackfill, ingest_month
from logloom.plans.trend_refresh import DailyTrend
from logloom.session import session_setting
from logloom.sources import files, json_archive, samples, storage
from tests.support import (
    SimulatedCrash,
    at,
    data_files,
    make_delivery,
    make_input_df,
    make_request,
    collect_row_counts,
    inject_crash,
)


def folders(table_path) -> set[str]:
    return {path.rpartition("/")[0] for path in data_files(table_path)}


def test_batch_job_overwrites_previous_results_and_reports_counts(spark, tmp_path):
    batch_analysis.run_batch_analysis(
        samples.generate_access_logs(spark, 500), str(tmp_path)
    )
    rows = [
        {"timestamp": "2024-12-01 10:00:00", "endpoint": "/", "status_code": 500},
        {"timestamp": "bad"},
    ]
    run = batch_analysis.run_batch_analysis(
        make_input_df(spark, "access_logs", rows), str(tmp_path)
    )
    assert (run.raw_rows, run.valid_rows, run.anomalous_endpoints) == (2, 1, 1)
    assert {
        path.name: spark.read.parquet(str(path)).count() for path in tmp_path.iterdir()
    } == {
        "processed_data": 1,
        "traffic_by_hour": 1,
        "endpoint_stats": 1,
        "top_ips": 0,
        "performance_by_type": 1,
        "anomalies": 1,
    }


@pytest.mark.parametrize(
    "alter",
    [
        lambda df: df.drop("endpoint"),
        lambda df: df.withColumn("extra", lit(1)),
        lambda df: df.select(*reversed(df.columns)),
        lambda df: df.withColumn("status_code", col("status_code").cast("long")),
    ],
)
def test_jobs_reject_schema_mismatch_before_writing(spark, tmp_path, alter):
    with pytest.raises(schemas.SchemaError):
        batch_analysis.run_batch_analysis(
            alter(make_input_df(spark, "access_logs", [])), str(tmp_path)
        )
    with pytest.raises(schemas.SchemaError):
        medallion.run_medallion(
            alter(make_input_df(spark, "web_logs", [])), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_write_failure_propagates_to_caller(spark, tmp_path):
    tables = {
        "fine": spark.range(1),
        "skipped": None,
        "broken": spark.range(1).select((1 / col("id")).alias("x")),
    }
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        storage.write_all_tables(tables, str(tmp_path))


def test_append_ignores_uncommitted_files_from_killed_write(spark, tmp_path):
    storage.write_table(
        spark.range(3), f"{tmp_path}/_temporary/0/task_20250108000000_0001_m_000000"
    )
    storage.append(spark.range(3), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_publish_endpoint_stats_accepts_string_ntz_and_ltz_timestamps(spark, tmp_path):
    logs_df = make_input_df(
        spark, "web_logs", [make_request(), make_request(timestamp=None)]
    )
    for data_type in ("string", "timestamp_ntz", "timestamp"):
        cast_df = logs_df.withColumn("timestamp", col("timestamp").cast(data_type))
        assert batch_analysis.publish_endpoint_stats(
            cast_df, str(tmp_path)
        ).collect() == [("/", "WEB", 1, 100, 100)]
    with pytest.raises(schemas.SchemaError, match="user_agent"):
        batch_analysis.publish_endpoint_stats(logs_df.drop("user_agent"), str(tmp_path))


def test_bronze_preserves_special_partition_values_and_overwrites_previous_load(
    spark, tmp_path
):
    rows = [
        make_request(country=country)
        for country in ("01", "1", "NA", "null", " x", "a/b=%41", "..", None)
    ]
    logs_df = make_input_df(spark, "web_logs", rows)
    medallion.load_bronze(
        make_input_df(spark, "web_logs", [make_request(country="old")]), str(tmp_path)
    )
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        bronze_df = medallion.load_bronze(logs_df, str(tmp_path))
    assert collect_row_counts(bronze_df) == collect_row_counts(logs_df)

    with pytest.raises(schemas.SchemaError, match="log_id"):
        medallion.load_bronze(
            make_input_df(spark, "web_logs", [make_request(log_id=None)]), str(tmp_path)
        )
    assert bronze_df.count() == len(rows)


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_medallion_job_completes_on_rerun_after_crash(
    spark, tmp_path, monkeypatch, fmt
):
    logs_df = make_input_df(
        spark,
        "web_logs",
        [
            make_request(),
            make_request(timestamp=at(days=1), country="SE"),
            make_request(endpoint=None),
        ],
    )
    inject_crash(
        monkeypatch, storage, "write_table", lambda df, path, *_: "/silver/" in path
    )
    with pytest.raises(SimulatedCrash):
        medallion.run_medallion(logs_df, str(tmp_path), fmt)

    run = medallion.run_medallion(logs_df, str(tmp_path), fmt)
    assert sorted(run.summary().collect()) == [
        ("bronze", "web_logs", 3, 3),
        ("gold", "anomalies", 0, 0),
        ("gold", "endpoint_performance", 1, 2),
        ("gold", "geo_analysis", 2, 2),
        ("gold", "traffic_by_hour", 1, 2),
        ("silver", "web_logs_cleaned", 2, 2),
    ]
    assert (tmp_path / "bronze/web_logs/country=SE").is_dir()
    assert (tmp_path / "silver/web_logs_cleaned/date=2024-12-17/country=SE").is_dir()
    assert spark.sql(
        "SELECT count(DISTINCT processed_at) FROM web_logs_cleaned"
    ).first() == (1,)
    assert run.dashboard["bronze_profile"] == [(3, at(0), at(days=1), 9)]
    assert run.dashboard["status_distribution"] == [("SUCCESS", 2)]
    assert [
        len(run.dashboard[name]) for name in ("kpis", "top_ten_ips", "daily_trends")
    ] == [1, 0, 2]


class TestSilverMerge:
    STORED = [
        make_request(log_id="moves", country="SE"),
        make_request(log_id="moves", country="SE"),
        make_request(log_id="fixed"),
        make_request(log_id="neighbour"),
        make_request(log_id="elsewhere", country="JP"),
    ]
    NEWER = [
        make_delivery(
            log_id="moves",
            delivery_id=5,
            received_at=at(9),
            timestamp=at(days=1),
            country="",
        ),
        make_delivery(
            log_id="fixed", delivery_id=7, received_at=at(9), status_code=None
        ),
        make_delivery(
            log_id="elsewhere", delivery_id=8, received_at=at(9), endpoint=None
        ),
    ]
    OLDER = [
        make_delivery(log_id="moves", delivery_id=9, received_at=at(8), country="PT"),
        make_delivery(
            log_id="fixed", delivery_id=6, received_at=at(9), status_code=404
        ),
    ]
    MERGED = {
        ("moves", None, 200, 5): 1,
        ("fixed", "NL", None, 7): 1,
        ("neighbour", "NL", 200, None): 1,
        ("elsewhere", "JP", 200, None): 1,
    }

    @pytest.fixture(params=["parquet", "orc"])
    def table(self, spark, tmp_path, request):
        medallion.load_silver(
            make_input_df(spark, "web_logs", self.STORED), str(tmp_path), request.param
        )
        return silver_merge.silver_table(spark, str(tmp_path))

    @staticmethod
    def merge(table, rows):
        silver_merge.merge_deliveries(
            table, make_input_df(table.spark, "log_deliveries", rows)
        )
        return collect_row_counts(
            table.read(), "log_id", "country", "status_code", "delivery_id"
        )

    def test_rewrites_only_changed_partitions(self, table, tmp_path):
        unaffected_files = {
            path for path in data_files(tmp_path) if "country=JP" in path
        }
        assert self.merge(table, self.NEWER) == self.MERGED
        files_after = data_files(tmp_path)
        assert unaffected_files and unaffected_files <= files_after

        assert self.merge(table, self.OLDER + self.NEWER) == self.MERGED
        assert self.merge(table, self.OLDER) == self.MERGED
        assert data_files(tmp_path) == files_after

    def test_appends_new_requests_without_rewriting_files(self, table, tmp_path):
        files_before = data_files(tmp_path)
        assert (
            self.merge(
                table,
                [
                    make_delivery(log_id="new"),
                    make_delivery(log_id="newer", country="JP"),
                ],
            ).total()
            == 7
        )
        assert files_before < data_files(tmp_path)

    def test_prunes_partitions_before_since_date(self, table, tmp_path):
        for path in data_files(tmp_path):
            (tmp_path / path).write_text("unreadable, on purpose")
        deliveries_df = make_input_df(
            table.spark, "log_deliveries", [make_delivery(timestamp=at(days=3))]
        )
        silver_merge.merge_deliveries(table, deliveries_df, since=date(2024, 12, 17))
        assert table.read().filter("date > '2024-12-16'").count() == 1

    def test_merge_is_order_independent(self, table):
        self.merge(table, self.OLDER)
        assert self.merge(table, self.NEWER) == self.MERGED

    def test_crash_during_partition_overwrite_causes_no_data_loss(
        self, spark, table, tmp_path, monkeypatch
    ):
        inject_crash(monkeypatch, storage, "replace_partitions")
        with pytest.raises(SimulatedCrash):
            self.merge(table, self.NEWER)
        # Simulate the worst case: a partition's old files are deleted but its new files are not yet written.
        empty_df = storage.create_empty_df(spark, "log_id string")
        storage.write_table(
            empty_df, f"{tmp_path}/date=2024-12-16/country=NL", fmt=table.fmt
        )
        assert self.merge(table, self.NEWER) == self.MERGED


class TestDailyTrend:
    LOGS = [
        make_request(log_id="a"),
        make_request(log_id="a"),
        make_request(log_id="b", timestamp=at(days=1), response_time_ms=50),
    ]
    DELIVERIES = [
        make_delivery(log_id="a", received_at=at(days=5), timestamp=at(days=2)),
        make_delivery(
            log_id="c",
            received_at=at(days=5),
            timestamp=at(days=3),
            response_time_ms=None,
        ),
        make_delivery(
            log_id="a",
            received_at=at(days=6),
            timestamp=at(days=3),
            response_time_ms=700,
            status_code=500,
        ),
    ]
    FINAL = [(date(2024, 12, 17), 1, 50.0, 100.0), (date(2024, 12, 19), 2, 700.0, 50.0)]
    FIRST_LOAD, SECOND_LOAD = date(2024, 12, 21), date(2024, 12, 22)

    @pytest.fixture
    def trend(self, spark, tmp_path):
        trend = DailyTrend(spark, str(tmp_path))
        trend.start(make_input_df(spark, "web_logs", self.LOGS))
        return trend

    @pytest.mark.parametrize("marker", ["_ready-2024-12-22", "applied/2024-12-22"])
    def test_resumes_without_applying_a_load_twice(
        self, spark, trend, tmp_path, monkeypatch, marker
    ):
        deliveries_df = make_input_df(spark, "log_deliveries", self.DELIVERIES)
        unaffected_files = {
            path for path in data_files(tmp_path / "trend") if "2024-12-17" in path
        }
        inject_crash(monkeypatch, files, "mark", lambda _, path: marker in path)
        with pytest.raises(SimulatedCrash):
            trend.refresh(deliveries_df)
        assert trend.applied_loads() == [self.FIRST_LOAD]

        trend.start(make_input_df(spark, "web_logs", self.LOGS))
        trend.refresh(deliveries_df)
        assert trend.refresh(deliveries_df) == []
        assert trend.applied_loads() == [self.FIRST_LOAD, self.SECOND_LOAD]
        assert sorted(trend.read().collect()) == self.FINAL
        assert unaffected_files and unaffected_files <= data_files(tmp_path / "trend")

    def test_out_of_order_load_does_not_revert_correction(self, spark, trend):
        assert (
            trend.refresh(
                make_input_df(spark, "log_deliveries", self.DELIVERIES[2:]),
                through=self.FIRST_LOAD,
            )
            == []
        )
        assert trend.refresh(
            make_input_df(spark, "log_deliveries", self.DELIVERIES[2:])
        ) == [self.SECOND_LOAD]
        assert trend.refresh(
            make_input_df(spark, "log_deliveries", self.DELIVERIES)
        ) == [self.FIRST_LOAD]
        assert sorted(trend.read().collect()) == self.FINAL

    def test_refresh_with_late_deliveries_matches_full_recompute(self, spark, trend):
        def refresh_trend(rows: list[dict]) -> list[date]:
            return trend.refresh(make_input_df(spark, "log_deliveries", rows))

        late_deliveries = [
            make_delivery(
                log_id="d",
                received_at=at(days=6, hours=1),
                timestamp=at(days=1),
                response_time_ms=150,
            ),
            make_delivery(
                log_id="a",
                received_at=at(days=6, hours=1),
                timestamp=at(days=3),
                response_time_ms=900,
            ),
            make_delivery(
                log_id="c", received_at=at(days=5, hours=-1), timestamp=at(days=4)
            ),
        ]
        refresh_trend(self.DELIVERIES)
        assert refresh_trend(self.DELIVERIES + late_deliveries[:2]) == [
            self.SECOND_LOAD
        ]
        assert refresh_trend(self.DELIVERIES + late_deliveries[:2]) == []
        assert refresh_trend(late_deliveries) == [self.FIRST_LOAD, self.SECOND_LOAD]
        assert trend.read().collect() == [
            (date(2024, 12, 17), 2, 100.0, 100.0),
            (date(2024, 12, 19), 2, 900.0, 100.0),
        ]


def test_records_with_line_breaks_or_boms_are_validated_and_preserved_verbatim(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    raw_lines = ["\ufeff{}", "bad\nline", '{"endpoint":\n"/"}', "\ufeff{}", "bad\rline"]
    rows = [
        {"line_id": 0, "file_path": "logs/year=2024/month=12/a.json", "raw_line": line}
        for line in raw_lines
    ]
    json_archive.restore_archive(
        make_input_df(spark, "log_lines", rows).coalesce(1), f"{tmp_path}/logs"
    )

    assert collect_row_counts(
        ingest_month(spark, f"{tmp_path}/logs", 2024, 12, f"{tmp_path}/bad"), "endpoint"
    ) == {("/",): 1}
    quarantined_counts = collect_row_counts(
        spark.read.parquet(f"{tmp_path}/bad"), "raw_line"
    )
    assert quarantined_counts == {
        ("\ufeff{}",): 2,
        ("bad\nline",): 1,
        ("bad\rline",): 1,
    }


def test_backfill_loads_each_file_once_from_paths_directories_and_globs(
    spark, tmp_path, monkeypatch
):
    def write_archive_file(path: str, content: bytes) -> None:
        (archive_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (archive_dir / path).write_bytes(content)

    # The malformed lines are synthetic test data.
    archive_dir = tmp_path / "an [odd] archive"
    valid_line = b'{"timestamp":"2024-12-16 12:00:00"}\n'
    write_archive_file("2024/a b+%41.json", valid_line + b"\njunk\r\n{}\n" + valid_line)
    write_archive_file("2025/b.json.gz", gzip.compress(valid_line))
    for path in (
        "2024/deeper.json/c.json",
        "2024/d.JSON",
        "extra/deep/e.log",
        "single.txt",
    ):
        write_archive_file(path, valid_line)
    patterns = ["20*/*.json", "2024/a*", "*/*.gz", "extra", "single.txt", "nothing/*"]

    backfill = ArchiveBackfill(spark, f"{tmp_path}/tables")
    inject_crash(
        monkeypatch, files, "mark", lambda _, path: path.endswith("finished/1")
    )
    with pytest.raises(SimulatedCrash):
        backfill.run_files(str(archive_dir), patterns, files_per_load=2)
    write_archive_file("2025/new.json", valid_line)
    assert backfill.run_files(str(archive_dir), patterns) == 3
    assert backfill.run_files(str(archive_dir), patterns[::-1]) == 0

    assert dict(backfill.requests().groupBy("file_path").count().collect()) == {
        "2024/a b+%41.json": 2,
        "2025/b.json.gz": 1,
        "2025/new.json": 1,
        "extra/deep/e.log": 1,
        "single.txt": 1,
    }
    assert set(collect_row_counts(backfill.rejected().drop("line_id"))) == {
        ("2024/a b+%41.json", "junk\r", "not_a_json_object"),
        ("2024/a b+%41.json", "{}", "bad_timestamp"),
    }


def test_restore_files_preserves_names_and_prevents_path_traversal(spark, tmp_path):
    file_lines = [
        ("logs/a.json", "\ufeff{}"),
        ("../../b.gz", "{}"),
        ("logs/a.json", "second"),
    ]
    rows = [
        {"line_id": n, "file_path": path, "raw_line": line}
        for n, (path, line) in enumerate(file_lines)
    ]
    json_archive.restore_files(
        make_input_df(spark, "log_lines", rows[::-1]), f"{tmp_path}/root"
    )
    assert (tmp_path / "root/logs/a.json").read_text(
        encoding="utf-8"
    ) == "\n\ufeff{}\nsecond\n"
    assert (tmp_path / "root/+../+../b.gz+").read_text() == "{}\n"


def test_ingest_month_reads_by_partition_and_quarantines_malformed_lines(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    lines_by_path = {
        "logs/year=2024/month=12/a.json": [
            '{"timestamp":"1999"}',
            "{}",
            " ",
            '{"cut',
            '{"status_code":"200"}',
        ],
        "logs/year=2025/month=01/b.json": [
            '{"timestamp":"2024-12-31 23:59:59"}',
            "junk",
        ],
    }
    rows = [
        {"line_id": 0, "file_path": path, "raw_line": line}
        for path in lines_by_path
        for line in lines_by_path[path]
    ]
    json_archive.restore_archive(
        make_input_df(spark, "log_lines", rows), f"{tmp_path}/logs"
    )

    december_df = ingest_month(spark, f"{tmp_path}/logs", 2024, 12, f"{tmp_path}/bad")
    assert not schemas.schema_differences(december_df.schema, schemas.ACCESS_LOGS)
    assert collect_row_counts(december_df, "timestamp") == {("1999",): 1, (None,): 1}
    assert dict(spark.read.parquet(f"{tmp_path}/bad").collect()) == {
        '{"cut': "not_a_json_object",
        '{"status_code":"200"}': "bad_integer",
    }
    assert ingest_month(spark, f"{tmp_path}/logs", 2023, 1, f"{tmp_path}/bad").isEmpty()


def test_backfill_resumes_from_unfinished_files(spark, tmp_path, monkeypatch):
    raw_lines = [json.dumps({"timestamp": "2024-12-16 12:00:00"}), "{}", ""]
    lines_df = make_input_df(
        spark,
        "log_lines",
        [
            {"line_id": n, "file_path": name, "raw_line": line}
            for name in "abc"
            for n, line in enumerate(raw_lines)
        ],
    )
    backfill = ArchiveBackfill(spark, str(tmp_path))
    inject_crash(
        monkeypatch, files, "mark", lambda _, path: path.endswith("finished/1")
    )
    with pytest.raises(SimulatedCrash):
        backfill.run(lines_df, files_per_load=2)
    assert collect_row_counts(backfill.requests(), "file_path") == {
        ("a",): 1,
        ("b",): 1,
    }

    assert backfill.run(lines_df, files_per_load=2) == 1
    assert backfill.run(lines_df) == 0
    assert sorted(backfill.accounts().collect()) == [
        (name, 3, 1, 1, 1, at(0), at(0)) for name in "abc"
    ]
    assert collect_row_counts(backfill.requests(), "file_path") == {
        (name,): 1 for name in "abc"
    }
    assert collect_row_counts(backfill.rejected(), "raw_line", "reason") == {
        ("{}", "bad_timestamp"): 3,
        ("", "blank"): 3,
    }
    assert folders(tmp_path / "requests") == {
        "load=0/date=2024-12-16",
        "load=1/date=2024-12-16",
    }
