"""Tests for merges, incremental refresh, SQL queries, retention and compaction on stored layers."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from logloom.operators import anomalies, gold
from logloom.plans import medallion, silver_merge, stored_layers
from logloom.plans.retention import Retention
from logloom.queries import layers
from logloom.queries.inputs import DELIVERED_SILVER_SQL, SILVER_SQL, silver
from logloom.sources import files, partitioned_table, storage
from logloom.workspace import scratch_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    at,
    data_files,
    make_delivery,
    make_input_df,
    make_requests,
    make_request,
    collect_row_counts,
    count_rows_read,
    inject_crash,
)


def make_silver_table(spark, table_dir, rows: list[dict]):
    table = silver_merge.silver_table(spark, str(table_dir))
    silver_merge.initialise_silver(table, make_input_df(spark, "web_logs", rows))
    return table


@pytest.fixture
def shuffled_rows(monkeypatch) -> list[int]:
    """Record the number of rows each write shuffles by its partition columns."""
    row_counts = []
    original_clustered = storage.clustered

    def clustered_spy(rows, partition_by):
        if partition_by:
            row_counts.append(rows.count())
        return original_clustered(rows, partition_by)

    monkeypatch.setattr(storage, "clustered", clustered_spy)
    return row_counts


@pytest.mark.parametrize(
    ("fmt", "broadcast_keys", "shuffled"),
    [("orc", 3, 3), ("parquet", 3, 3), ("orc", 1, 103)],
)
def test_merge_avoids_shuffling_large_files_when_keys_are_broadcast(
    spark, tmp_path, monkeypatch, shuffled_rows, fmt, broadcast_keys, shuffled
):
    monkeypatch.setattr(partitioned_table, "_MAX_BROADCAST_KEYS", broadcast_keys)
    # Random synthetic user agents compress poorly, so a few rows produce a large file.
    rng = random.Random(1)
    rows = [make_request(user_agent=rng.randbytes(2000).hex()) for _ in range(100)]
    rows += [
        *make_requests(2, log_id="fixed"),
        make_request(log_id="moves", country="JP"),
        make_request(country="JP"),
    ]
    table = silver_merge.silver_table(spark, str(tmp_path), fmt)
    silver_merge.initialise_silver(table, make_input_df(spark, "web_logs", rows))
    shuffled_rows.clear()

    corrections = [
        make_delivery(log_id="fixed", status_code=500),
        make_delivery(log_id="moves"),
    ]
    silver_merge.merge_deliveries(
        table, make_input_df(spark, "log_deliveries", corrections)
    )
    assert collect_row_counts(table.read(), "country", "status_code") == {
        ("NL", 200): 101,
        ("NL", 500): 1,
        ("JP", 200): 1,
    }
    assert sum(shuffled_rows) == shuffled
    assert len(data_files(tmp_path)) <= 3


@pytest.mark.parametrize("fmt", storage.FILE_FORMATS)
def test_merge_reads_unchanged_rows_only_to_match_stage_and_publish(
    spark, tmp_path, fmt
):
    num_rows = 2000
    table = silver_merge.silver_table(spark, str(tmp_path), fmt)
    silver_merge.initialise_silver(
        table,
        make_input_df(
            spark, "web_logs", [*make_requests(num_rows), make_request(log_id="fixed")]
        ),
    )
    deliveries_df = make_input_df(
        spark, "log_deliveries", [make_delivery(log_id="fixed", status_code=500)]
    )
    assert (
        num_rows
        < count_rows_read(
            spark, lambda: silver_merge.merge_deliveries(table, deliveries_df)
        )
        < 3.5 * num_rows
    )
    assert collect_row_counts(table.read(), "status_code") == {
        (200,): num_rows,
        (500,): 1,
    }


@pytest.mark.parametrize("fmt", storage.FILE_FORMATS)
def test_merge_empties_only_partitions_with_no_remaining_rows(spark, tmp_path, fmt):
    partitions = [(0, None), (0, "JP"), (1, ""), (1, "SE")]
    rows = [
        make_request(log_id="moves", timestamp=at(days=day), country=country)
        for day, country in partitions * 2
    ]
    rows += [
        make_request(log_id="stays", timestamp=at(days=1), country=country)
        for country in (None, "SE", "JP")
    ]
    table = silver_merge.silver_table(spark, str(tmp_path), fmt)
    silver_merge.initialise_silver(table, make_input_df(spark, "web_logs", rows))
    silver_merge.merge_deliveries(
        table,
        make_input_df(spark, "log_deliveries", [make_delivery(log_id="moves")] * 2),
    )
    assert collect_row_counts(table.read(), "log_id", "country") == {
        ("moves", "NL"): 1,
        ("stays", None): 1,
        ("stays", "SE"): 1,
        ("stays", "JP"): 1,
    }


def test_each_report_reads_only_aggregates_for_its_subject(spark, tmp_path):
    num_rows = 2000
    medallion.run_medallion(
        make_input_df(
            spark,
            "web_logs",
            [make_request(response_time_ms=n) for n in range(num_rows)],
        ),
        str(tmp_path),
    )
    # Expect one scan each of bronze and silver, and two of the response times (endpoint totals and percentiles).
    assert (
        num_rows
        < count_rows_read(spark, lambda: medallion.refresh_gold(spark, str(tmp_path)))
        < 4.5 * num_rows
    )


def test_silver_is_shuffled_only_if_input_is_not_clustered(
    spark, tmp_path, shuffled_rows
):
    logs_df = make_input_df(
        spark,
        "web_logs",
        make_requests(20) + make_requests(20, country="JP", timestamp=at(days=1)),
    ).repartition(4)
    bronze_df = medallion.load_bronze(logs_df, f"{tmp_path}/bronze")
    for source_df, expected_shuffled in ((bronze_df, 0), (logs_df, 40)):
        shuffled_rows.clear()
        assert medallion.load_silver(source_df, f"{tmp_path}/silver").count() == 40
        assert (
            sum(shuffled_rows) == expected_shuffled
            and len(data_files(tmp_path / "silver")) == 2
        )


def test_detecting_anomalies_before_computing_percentiles_gives_same_result(
    spark, awkward_data
):
    silver_df = silver(spark, awkward_data)
    with scratch_tables(spark) as materialize:
        actual = anomalies.endpoints_above_peers(silver_df, keep=materialize).collect()
    assert actual and actual == anomalies.endpoints_above_peers(silver_df).collect()


class TestRefresh:
    LOGS = [
        make_request(log_id="moves", timestamp=at(days=-1)),
        make_request(country="JP"),
        make_request(endpoint=None),
    ]
    DELIVERIES = [
        make_delivery(
            log_id="moves",
            received_at=at(days=5),
            timestamp=at(days=2),
            country="SE",
            status_code=500,
        ),
        make_delivery(log_id="moves", received_at=at(days=5, hours=1), ip_address=None),
        make_delivery(
            log_id="new",
            received_at=at(days=5, hours=2),
            timestamp=at(days=5),
            response_time_ms=400,
        ),
    ]
    FINAL = [
        ("bronze", "web_logs", 6, 6, 150),
        ("gold", "anomalies", 1, 3, 200),
        ("gold", "endpoint_performance", 1, 3, 200),
        ("gold", "geo_analysis", 3, 3, 200),
        ("gold", "traffic_by_hour", 1, 3, 200),
        ("silver", "web_logs_cleaned", 3, 3, 200),
    ]

    @pytest.fixture
    def refresh(self, spark, tmp_path):
        medallion.run_medallion(
            make_input_df(spark, "web_logs", self.LOGS), str(tmp_path), "orc"
        )

        def run_refresh(rows: list[dict], fmt: str = "orc") -> list[date]:
            return stored_layers.refresh_layers(
                make_input_df(spark, "log_deliveries", rows), str(tmp_path), fmt
            )

        return run_refresh

    def assert_final(self, spark, root) -> None:
        assert (
            sorted(
                medallion.read_layers(spark, str(root))
                .summary(with_latency=True)
                .collect()
            )
            == self.FINAL
        )
        assert {path.rpartition(".")[2] for path in data_files(root)} == {"orc"}

    def test_overlapping_and_repeated_loads_are_idempotent(
        self, spark, refresh, tmp_path
    ):
        refresh(self.DELIVERIES[:2])
        unaffected_files = {
            path for path in data_files(tmp_path) if "date=2024-12-16" in path
        }
        assert refresh(self.DELIVERIES) == [date(2024, 12, 21)]
        assert refresh(self.DELIVERIES) == []
        self.assert_final(spark, tmp_path)
        assert {path.partition("/")[0] for path in unaffected_files} == {
            "silver",
            "gold",
        }
        assert unaffected_files <= data_files(tmp_path)

    def test_loading_new_day_does_not_read_existing_bronze_rows(
        self, spark, refresh, tmp_path
    ):
        original_contents = {
            path: path.read_bytes() for path in (tmp_path / "bronze").rglob("part-*")
        }
        for path in original_contents:
            path.write_text("unreadable, on purpose")
        assert original_contents and refresh(self.DELIVERIES) == [date(2024, 12, 21)]
        for path, content in original_contents.items():
            path.write_bytes(content)
        self.assert_final(spark, tmp_path)

    @pytest.mark.parametrize(
        ("step", "place"),
        [("replace_partitions", "/silver/"), ("write_table", "/gold/geo")],
    )
    def test_retry_after_crash_does_not_lose_or_duplicate_rows(
        self, spark, refresh, tmp_path, monkeypatch, step, place
    ):
        inject_crash(
            monkeypatch, storage, step, lambda df, path, *_, **__: place in path
        )
        with pytest.raises(SimulatedCrash):
            refresh(self.DELIVERIES)
        refresh(self.DELIVERIES)
        self.assert_final(spark, tmp_path)

    def test_daily_aggregate_row_count_does_not_grow_with_requests(
        self, spark, refresh, tmp_path
    ):
        refresh(
            [
                make_delivery(endpoint=f"/item/{n}", response_time_ms=n)
                for n in range(50)
            ]
        )
        assert spark.read.orc(f"{tmp_path}/gold/_tallies/orc").count() == 3
        assert (
            medallion.read_layers(spark, str(tmp_path))
            .gold["endpoint_performance"]
            .count()
            == 51
        )

    def test_rejects_other_formats_before_writing(self, refresh, tmp_path):
        paths_before = set(tmp_path.rglob("*"))
        for fmt in ("csv", "delta", "parquet"):
            with pytest.raises(ValueError, match=f"not as {fmt}"):
                refresh(self.DELIVERIES, fmt)
        assert set(tmp_path.rglob("*")) == paths_before


def test_refresh_scans_silver_once_for_merge_and_twice_for_gold(spark, tmp_path):
    num_rows = 2000
    medallion.run_medallion(
        make_input_df(spark, "web_logs", make_requests(num_rows)), str(tmp_path), "orc"
    )
    deliveries_df = make_input_df(
        spark, "log_deliveries", [make_delivery(endpoint="/failing", status_code=500)]
    )
    assert (
        num_rows
        < count_rows_read(
            spark,
            lambda: stored_layers.refresh_layers(deliveries_df, str(tmp_path), "orc"),
        )
        < 3.5 * num_rows
    )


def test_refreshed_gold_matches_full_rebuild_with_edge_cases_on_changed_and_unchanged_dates(
    spark, tmp_path
):
    edge_cases = [
        {"status_code": None, "country": None},
        {"response_time_ms": None, "endpoint": "", "country": "", "status_code": 503},
        {"bytes_sent": None, "user_agent": None, "response_time_ms": 9000},
        {"endpoint": None},
        *[{"log_id": "repeated", "endpoint": "/api/a", "user_agent": "Bot"}] * 2,
    ]
    logs = [
        make_request(timestamp=at(days=day), **overrides)
        for day in (0, 1)
        for overrides in edge_cases
    ]
    logs.append(make_request(log_id="moves", timestamp=at(days=2)))
    deliveries = [
        make_delivery(received_at=at(days=5), ip_address=None),
        make_delivery(
            log_id="moves",
            received_at=at(days=6),
            timestamp=at(days=1),
            status_code=500,
        ),
        make_delivery(received_at=at(days=7), timestamp=None),
    ]
    medallion.run_medallion(make_input_df(spark, "web_logs", logs), str(tmp_path))
    for batch in (deliveries[:2], deliveries):
        stored_layers.refresh_layers(
            make_input_df(spark, "log_deliveries", batch), str(tmp_path)
        )
        refreshed_layers = medallion.read_layers(spark, str(tmp_path))
        for name, report in (
            ("traffic_by_hour", gold.traffic_by_hour_type),
            ("endpoint_performance", gold.endpoint_performance),
            ("geo_analysis", gold.geo_analysis),
            ("anomalies", anomalies.endpoints_above_peers),
        ):
            assert collect_row_counts(
                refreshed_layers.gold[name]
            ) == collect_row_counts(report(refreshed_layers.silver))


def test_silver_table_rejects_existing_delta_table(spark, tmp_path):
    (tmp_path / "_delta_log").mkdir()
    with pytest.raises(ValueError, match="not as delta"):
        silver_merge.silver_table(spark, str(tmp_path))


def test_sql_query_prunes_partitions(spark, tmp_path):
    medallion.run_medallion(
        make_input_df(spark, "web_logs", [make_request(), make_request(country="JP")]),
        str(tmp_path),
    )
    for path in data_files(tmp_path):
        if "country=JP" in path:
            (tmp_path / path).write_text("unreadable, on purpose")
    sql = """
        SELECT country, total_requests, hour_of_day FROM gold_geo_analysis
        JOIN silver_web_logs_cleaned USING (country) JOIN bronze_web_logs USING (country) WHERE country = 'NL'"""
    assert stored_layers.query_layers(spark, str(tmp_path), sql).collect() == [
        ("NL", 1, 12)
    ]


class TestRetention:
    TODAY = at().date()
    ROWS = [
        *make_requests(2, timestamp=at(days=-22), ip_address="10.0.0.22"),
        make_request(
            timestamp=at(days=-30), ip_address="10.0.0.30", country="", bytes_sent=None
        ),
        *(
            make_request(timestamp=at(days=-21), ip_address=ip)
            for ip in ("10.0.0.21", "10.0.0.255", "10.0.0.021")
        ),
        make_request(timestamp=at(days=-8), ip_address="2001:db8::1", endpoint="/kept"),
        make_request(timestamp=at(days=-7), ip_address="10.0.0.7"),
        make_request(timestamp=at(days=900), ip_address="10.0.0.9"),
    ]
    AGED = {
        (30, None, None, "ROLLED_UP", 1, None),
        (22, "NL", None, "ROLLED_UP", 2, 2000),
        (21, "NL", "10.0.0.0", "MASKED", 2, 2000),
        (21, "NL", "masked", "MASKED", 1, 1000),
        (8, "NL", "masked", "MASKED", 1, 1000),
        (7, "NL", "10.0.0.7", "FULL", 1, 1000),
        (-900, "NL", "10.0.0.9", "FULL", 1, 1000),
    }

    @pytest.fixture
    def retention(self, spark, tmp_path):
        return Retention(
            make_silver_table(spark, tmp_path / "requests", self.ROWS),
            f"{tmp_path}/totals",
            self.TODAY,
        )

    def report(self, retention) -> set[tuple]:
        return {
            ((self.TODAY - row.date).days, *row[1:])
            for row in retention.report().collect()
        }

    def test_purges_expired_ips_and_preserves_recent_files(self, retention, tmp_path):
        recent_files = {
            path for path in data_files(tmp_path) if "date=2024-12-09" in path
        }
        replace(retention, today=at(days=-5).date()).apply()
        retention.apply()
        retained_files = data_files(tmp_path)
        retention.apply()

        assert self.report(retention) == self.AGED
        assert recent_files and recent_files <= retained_files == data_files(tmp_path)
        rows = [
            row
            for path in retained_files
            for row in pq.ParquetFile(tmp_path / path).read().to_pylist()
        ]
        assert {row.get("ip_address") for row in rows} == {
            None,
            "10.0.0.0",
            "masked",
            "10.0.0.7",
            "10.0.0.9",
        }
        assert "/kept" in {row.get("endpoint") for row in rows}

    @pytest.mark.parametrize(
        "step", ["append", "empty_partitions", "replace_partitions"]
    )
    def test_retry_after_crash_does_not_lose_or_duplicate_totals(
        self, retention, monkeypatch, step
    ):
        inject_crash(monkeypatch, storage, step)
        with pytest.raises(SimulatedCrash):
            retention.apply()
        retention.apply()
        assert self.report(retention) == self.AGED

    def test_late_request_is_added_to_its_daily_rollup(self, spark, retention):
        retention.apply()
        late_df = make_input_df(
            spark, "log_deliveries", [make_delivery(timestamp=at(days=-22))]
        )
        silver_merge.merge_deliveries(retention.requests, late_df)
        retention.apply()
        assert self.report(retention) - self.AGED == {
            (22, "NL", None, "ROLLED_UP", 3, 3000)
        }


class TestCompaction:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = make_silver_table(
            spark,
            tmp_path,
            [make_request(country="JP"), *[make_request(country=None)] * 2],
        )
        null_country_df = table.read().filter("country IS NULL")
        for _ in range(5):
            table.append(null_country_df)
        return table

    @staticmethod
    def files_by_country(table) -> Counter:
        return collect_row_counts(table.data_files(), "country")

    def test_compacts_fragmented_partitions_to_target_file_size(self, table, tmp_path):
        rows_before = collect_row_counts(table.read())
        unaffected_files = {path for path in data_files(tmp_path) if "JP" in path}
        partition_bytes = sum(
            row.length for row in table.data_files().filter("country IS NULL").collect()
        )
        table.compact(target_bytes=partition_bytes // 2 + 1)
        assert self.files_by_country(table)[None,] <= 2
        table.compact()
        compacted_files = data_files(tmp_path)
        table.compact()

        assert self.files_by_country(table) == {("JP",): 1, (None,): 1}
        assert collect_row_counts(table.read()) == rows_before
        assert unaffected_files < compacted_files == data_files(tmp_path)

    @pytest.mark.parametrize("marker", ["_ready", "/published/"])
    def test_retry_after_crash_does_not_lose_or_duplicate_rows(
        self, table, monkeypatch, marker
    ):
        rows_before = collect_row_counts(table.read())
        inject_crash(
            monkeypatch,
            files,
            "mark",
            lambda _, path: marker in path.removeprefix(table.path),
        )
        with pytest.raises(SimulatedCrash):
            table.compact()
        table.compact()
        assert (
            collect_row_counts(table.read()) == rows_before
            and self.files_by_country(table).total() == 2
        )

    def test_compaction_report_covers_every_partition(self, spark, awkward_data):
        report_df = layers.silver_compaction(spark, awkward_data)
        expected_sql = f"""
            SELECT date, country, count(*) AS row_count, count(DISTINCT log_id) AS distinct_log_ids,
                   sum(bytes_sent)::BIGINT AS total_bytes_sent
            FROM (FROM {SILVER_SQL} UNION ALL BY NAME FROM {DELIVERED_SILVER_SQL}) GROUP BY ALL"""
        assert_matches_sql(
            report_df.drop("files_before", "files_after"), awkward_data, expected_sql
        )
        file_counts = collect_row_counts(report_df, "files_before", "files_after")
        assert {after for _, after in file_counts} == {1} and max(file_counts)[0] > 1
