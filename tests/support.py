"""Test helpers for building small tables and comparing results against reference SQL queries."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from logloom import schemas
from logloom.operators.cleaning import to_silver

NOON = datetime(2024, 12, 16, 12)

_id_counter = itertools.count()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def at(seconds: float = 0, **timedelta_kwargs) -> datetime:
    """Return the timestamp at the given offset from ``NOON``, which falls on a Monday."""
    return NOON + timedelta(seconds=seconds, **timedelta_kwargs)


def make_request(**values) -> dict:
    """Build a default web log row with a unique ID, overriding fields with ``values``."""
    return {
        "log_id": f"r{next(_id_counter):08d}",
        "ip_address": "10.0.0.1",
        "timestamp": NOON,
        "endpoint": "/",
        "status_code": 200,
        "response_time_ms": 100,
        "user_agent": "Browser/1.0",
        "country": "NL",
        "bytes_sent": 1000,
    } | values


def make_requests(count: int, **values) -> list[dict]:
    """Build ``count`` requests that differ only in their IDs."""
    return [make_request(**values) for _ in range(count)]


def make_delivery(**values) -> dict:
    """Build a delivery record for a web log row, with ``received_at`` defaulting to the event time."""
    row = make_request(**values)
    return {
        "delivery_id": next(_id_counter),
        "received_at": row["timestamp"] or NOON,
    } | row


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(schemas.TABLES[table_name].toNullable())
    )


def make_input_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.TABLES[table_name].toNullable()
    )


def make_silver_df(spark, rows: list[dict]) -> DataFrame:
    """Create a silver DataFrame from web log rows."""
    return to_silver(make_input_df(spark, "web_logs", rows))


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; tables missing from ``tables`` are written empty."""
    for name in schemas.TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def compute_roc_auc(positives: list[float], negatives: list[float]) -> float:
    """Compute ROC AUC as the fraction of pairs in which the positive scores higher, counting ties as half."""
    concordant_pairs = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return concordant_pairs / len(positives) / len(negatives)


def data_files(table_path: Path) -> set[str]:
    """Return the paths of a table's data files, relative to ``table_path``."""
    relative_paths = (
        str(path.relative_to(table_path)) for path in table_path.rglob("part-*")
    )
    return {path for path in relative_paths if not path.startswith("_")}


def count_rows_read(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from files."""
    sc = spark.sparkContext
    job_group = f"counted-{next(_id_counter)}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def inject_crash(
    monkeypatch, module, name: str, when=lambda *args, **kwargs: True
) -> None:
    """Patch ``module.name`` to raise :class:`SimulatedCrash` on the first call that satisfies ``when``."""
    original = getattr(module, name)

    def crash_once(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        monkeypatch.setattr(module, name, original)
        raise SimulatedCrash

    monkeypatch.setattr(module, name, crash_once)
