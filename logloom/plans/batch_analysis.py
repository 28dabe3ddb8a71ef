"""Batch job that cleans and aggregates access logs, detects anomalies and writes the results."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from logloom import schemas
from logloom.operators import access_reports, anomalies
from logloom.operators.cleaning import clean_access_logs
from logloom.operators.tallies import LATENCY_MEASURES, aggregate_requests
from logloom.plans.summary import table_sizes
from logloom.sources import storage
from logloom.workspace import checkpoint

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchRun:
    """The output tables of a batch run, read back from storage, and its metrics."""

    results: dict[str, DataFrame]
    raw_rows: int
    valid_rows: int
    anomalous_endpoints: int

    def summary(self) -> DataFrame:
        """Return the row count and request total of each output table."""
        return table_sizes(self.results, "output_name")


def build_reports(clean_logs: DataFrame) -> dict[str, DataFrame]:
    """Build the five reports from cleaned access logs. The two endpoint reports share one scan."""
    endpoint_aggregates = checkpoint(
        aggregate_requests(
            clean_logs,
            ["endpoint", "endpoint_type"],
            *LATENCY_MEASURES,
            "n_successes",
            "n_server_errors",
        )
    )
    return {
        "traffic_by_hour": access_reports.traffic_by_hour(clean_logs),
        "endpoint_stats": access_reports.endpoint_stats(endpoint_aggregates),
        "top_ips": access_reports.top_ips(clean_logs),
        "performance_by_type": access_reports.performance_by_type(clean_logs),
        "anomalies": anomalies.endpoints_above_site_mean(endpoint_aggregates),
    }


def run_batch_analysis(
    access_logs: DataFrame, output_dir: str, fmt: str = storage.DEFAULT_FORMAT
) -> BatchRun:
    """Write the cleaned rows and the five reports under ``output_dir``, overwriting existing output.

    The raw logs are parsed once. The reports then run concurrently, each reading only the
    columns it needs from the stored rows.
    """
    schemas.require_schema(access_logs, schemas.ACCESS_LOGS)
    processed = storage.store(
        clean_access_logs(access_logs), f"{output_dir}/processed_data", fmt=fmt
    )
    raw_count = access_logs.count()
    valid_count = processed.count()
    logger.info("%d of %d raw rows are valid", valid_count, raw_count)

    reports = storage.write_all_tables(build_reports(processed), output_dir, fmt)
    anomaly_count = reports["anomalies"].count()
    logger.info("%d endpoints are anomalous", anomaly_count)
    return BatchRun(
        {"processed_data": processed, **reports}, raw_count, valid_count, anomaly_count
    )


def publish_endpoint_stats(
    logs: DataFrame, path: str, fmt: str = storage.DEFAULT_FORMAT
) -> DataFrame:
    """Write the endpoint report for any log table to ``path`` and return the stored table.

    The input must include the six access log columns. Its timestamp column may be a timestamp or a string.
    """
    return storage.store(
        access_reports.endpoint_stats(clean_access_logs(logs)), path, fmt=fmt
    )
