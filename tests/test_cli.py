"""Tests for the CLI, sample data generation and the shared scratch folder."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from logloom import cli, schemas, workspace
from logloom.operators.quality import rule_report
from logloom.sources import files, samples
from tests.support import (
    SimulatedCrash,
    data_files,
    make_delivery,
    make_request,
    collect_row_counts,
    write_tables,
)


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(cli.all_queries())
    assert all(line.endswith(".") for line in lines)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"(?m)^### `(\w+)`", query_docs)) == sorted(
        cli.all_queries()
    )


def test_query_writes_and_prints_results(spark, awkward_data, tmp_path, capsys):
    cli.main(
        [
            "query",
            "status_distribution",
            "--data",
            awkward_data,
            "--output",
            str(tmp_path),
        ]
    )
    assert "SERVER_ERROR" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_monthly_json_can_be_ingested_and_queried_with_sql(spark, tmp_path):
    partition_dir = tmp_path / "logs/year=2024/month=03"
    partition_dir.mkdir(parents=True)
    # The malformed line is synthetic test data.
    (partition_dir / "a.json").write_text(
        '{"timestamp":"2024-03-01 09:00:00"}\n{"timestamp":"soon"}\n{"cut\n'
    )
    cli.main(
        [
            "month",
            "2024",
            "3",
            "--archive",
            f"{tmp_path}/logs",
            "--output",
            f"{tmp_path}/data",
        ]
    )

    statement = "SELECT hour_of_day, (SELECT count(*) FROM access_logs) AS raw_rows FROM access_logs_cleaned"
    cli.main(
        [
            "sql",
            statement,
            "--data",
            f"{tmp_path}/data",
            "--output",
            f"{tmp_path}/answer",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/answer").collect() == [(9, 2)]


def test_batch_job_runs_on_sample_rows(spark, tmp_path):
    cli.main(["batch", "--sample-rows", "300", "--output", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/processed_data").count() == 300


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_gold_reflects_correction_after_merge_and_refresh(spark, tmp_path, fmt):
    tables = {
        "web_logs": [make_request(log_id="a"), make_request()],
        "log_deliveries": [make_delivery(log_id="a", country="SE")],
    }
    data_dir = write_tables(tmp_path, tables)
    lake_dir = f"{tmp_path}/lake"
    cli.main(["medallion", "--data", data_dir, "--output", lake_dir, "--format", fmt])
    cli.main(["merge", "--data", data_dir, "--output", lake_dir])
    cli.main(["gold", "--output", lake_dir])
    cli.main(
        [
            "sql",
            "SELECT * FROM gold_geo_analysis",
            "--layers",
            lake_dir,
            "--output",
            f"{tmp_path}/answer",
        ]
    )
    country_counts = collect_row_counts(
        spark.read.parquet(f"{tmp_path}/answer"), "country", "total_requests"
    )
    assert set(country_counts) == {("NL", 1), ("SE", 1)}


def test_refresh_compaction_and_retention_update_stored_layers(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, {"web_logs": [make_request()], "log_deliveries": [make_delivery()]}
    )
    lake_dir = tmp_path / "lake"
    cli.main(["medallion", "--data", data_dir, "--output", str(lake_dir)])
    cli.main(["refresh", "--data", data_dir, "--output", str(lake_dir)])
    assert len(data_files(lake_dir / "silver/web_logs_cleaned")) == 2
    cli.main(["compact", "--output", str(lake_dir)])
    assert len(data_files(lake_dir / "silver/web_logs_cleaned")) == 1
    cli.main(["retain", "--output", str(lake_dir), "--today", "2024-12-25"])
    assert re.search(r"10\.0\.0\.0\|MASKED\| +2\|", capsys.readouterr().out)


@pytest.mark.parametrize(
    ("option", "interval"), [([], "1 day"), (["--forget-after", "3 hours"], "3 hours")]
)
def test_long_running_stream_sets_watermark(
    spark, empty_data, tmp_path, monkeypatch, capsys, option, interval
):
    def explain_and_crash(job, source, **trigger):
        job._count(source).explain(extended=True)
        raise SimulatedCrash

    monkeypatch.setattr(cli.HourlyTraffic, "start", explain_and_crash)
    with pytest.raises(SimulatedCrash):
        cli.main(
            [
                "stream",
                "traffic",
                "--data",
                empty_data,
                "--output",
                str(tmp_path),
                "--every",
                "1 minute",
                *option,
            ]
        )
    assert re.search(f"EventTimeWatermark .*{interval}", capsys.readouterr().out)


def test_samples_are_deterministic_and_pass_quality_rules(spark):
    logs_df = schemas.require_schema(
        samples.generate_web_logs(spark, 1000), schemas.WEB_LOGS
    )
    assert all(row.passed for row in rule_report(logs_df, expected_rows=1000).collect())
    assert logs_df.collect() == samples.generate_web_logs(spark, 1000).collect()
    assert logs_df.collect() != samples.generate_web_logs(spark, 1000, seed=1).collect()


def test_cluster_requires_shared_checkpoint_dir(monkeypatch):
    def make_stub_session(conf: dict, master: str = "yarn") -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    monkeypatch.setattr(workspace, "_single_machine_folder", "/scratch")
    assert (
        workspace.get_shared_scratch_folder(make_stub_session({}, "local[2]"))
        == "/scratch"
    )
    assert workspace.new_run_folder(
        make_stub_session({"spark.checkpoint.dir": "/shared/"}), "job"
    ).startswith("/shared/logloom/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_run_folder(make_stub_session({}), "job")


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with workspace.scratch_tables(spark) as materialize:
        [scratch_file] = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert files.exists(spark, scratch_file)
    assert not files.exists(spark, scratch_file)
    assert files.exists(spark, workspace.get_shared_scratch_folder(spark))
