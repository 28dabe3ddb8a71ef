"""Run web log queries and jobs from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logloom import queries, schemas
from logloom.launch import allow_single_machine_runs
from logloom.plans import batch_analysis, medallion, silver_merge, stored_layers
from logloom.plans.json_loads import ArchiveBackfill, ingest_month
from logloom.plans.retention import Retention
from logloom.plans.trend_refresh import DailyTrend
from logloom.queries import inputs
from logloom.session import get_or_create_session
from logloom.sources import files, samples, storage
from logloom.sources.partitioned_table import PartitionedTable
from logloom.sources.tables import load, load_stream, get_table_path
from logloom.streaming.ingest import JsonIngest, SilverIngest
from logloom.streaming.keyed import AddressWatchlist, CurrentRequests, LiveSessions
from logloom.streaming.windows import ErrorAlerts, HourlyTraffic, SpikeAlerts, WindowJob

_DATA_HELP = "folder with the input tables as <name>.parquet"

# Default retention period for window state in long-running streams.
_DEFAULT_STATE_TTL = "1 day"

# Maps each stream name to its job class and source table.
_STREAMS = {
    "traffic": (HourlyTraffic, "log_deliveries"),
    "alerts": (ErrorAlerts, "log_deliveries"),
    "spikes": (SpikeAlerts, "log_deliveries"),
    "silver": (SilverIngest, "log_deliveries"),
    "requests": (CurrentRequests, "log_deliveries"),
    "sessions": (LiveSessions, "log_deliveries"),
    "watchlist": (AddressWatchlist, "web_logs"),
    "json": (JsonIngest, "log_lines"),
}


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all functions in the ``queries`` package that take ``(spark, data_dir)``, keyed by name."""
    module_infos = pkgutil.iter_modules(queries.__path__, prefix=f"{queries.__name__}.")
    modules = [importlib.import_module(module.name) for module in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if module is not inputs
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _store_if_requested(result_df: DataFrame, args: argparse.Namespace) -> DataFrame:
    return (
        storage.store(result_df, args.output, fmt=args.format)
        if args.output
        else result_df
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run a query and optionally write the result"""
    return _store_if_requested(all_queries()[args.name](spark, args.data), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run Spark SQL over the input tables, their cleaned views and stored layers, and optionally write the result"""
    if args.layers:
        stored_layers.register_layer_views(spark, args.layers)
    tables = [
        name
        for name in schemas.TABLES
        if args.data and files.exists(spark, get_table_path(args.data, name))
    ]
    for name in tables:
        load(spark, args.data, name).createOrReplaceTempView(name)
    for name, load_cleaned in (
        ("web_logs", inputs.silver),
        ("access_logs", inputs.clean_access),
    ):
        if name in tables:
            load_cleaned(spark, args.data).createOrReplaceTempView(f"{name}_cleaned")
    return _store_if_requested(spark.sql(args.statement), args)


def _month(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """ingest one month of archived JSON files into an access log table"""
    logs = ingest_month(
        spark, args.archive, args.year, args.month, f"{args.output}/bad_lines"
    )
    return storage.store(logs, get_table_path(args.output, "access_logs"))


def _batch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """clean access logs and write six result tables"""
    logs = (
        load(spark, args.data, "access_logs")
        if args.data
        else samples.generate_access_logs(spark, args.sample_rows)
    )
    return batch_analysis.run_batch_analysis(logs, args.output, args.format).summary()


def _medallion(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """build the bronze, silver and gold layers from web logs"""
    logs = (
        load(spark, args.data, "web_logs")
        if args.data
        else samples.generate_web_logs(spark, args.sample_rows)
    )
    return medallion.run_medallion(logs, args.output, args.format).summary()


def _silver(spark: SparkSession, args: argparse.Namespace) -> PartitionedTable:
    return silver_merge.silver_table(spark, medallion.silver_path(args.output))


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """merge log deliveries into the silver layer built by the medallion command"""
    table = _silver(spark, args)
    silver_merge.merge_deliveries(
        table, load(spark, args.data, "log_deliveries"), args.since
    )
    return table.read()


def _gold(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """rebuild the gold layer from the stored silver layer, e.g. after a merge"""
    return medallion.refresh_gold(spark, args.output).summary()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """incrementally refresh the bronze, silver and gold layers from log deliveries, by day"""
    stored_layers.refresh_layers(
        load(spark, args.data, "log_deliveries"), args.output, args.format, args.since
    )
    return medallion.read_layers(spark, args.output).summary()


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """compact small files in the silver layer"""
    table = _silver(spark, args)
    table.compact(args.target_mb << 20)
    return (
        table.data_files()
        .groupBy(*table.partition_by)
        .count()
        .withColumnRenamed("count", "files")
    )


def _retain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """mask IP addresses in older silver rows and roll up the oldest rows into daily totals"""
    totals_path = f"{args.output}/silver/expired_totals"
    retention = Retention(
        _silver(spark, args),
        totals_path,
        args.today,
        args.mask_after,
        args.roll_up_after,
    )
    retention.apply()
    return retention.report()


def _trend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """refresh the daily trend table from log deliveries"""
    trend = DailyTrend(spark, args.output)
    trend.start(load(spark, args.data, "web_logs"))
    trend.refresh(load(spark, args.data, "log_deliveries"), args.through)
    return trend.read()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """convert pending files in the JSON archive to Parquet"""
    backfill = ArchiveBackfill(spark, args.output)
    backfill.run(load(spark, args.data, "log_lines"))
    return backfill.accounts()


def _files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """convert JSON log files matching paths or glob patterns to Parquet, processing each file once"""
    backfill = ArchiveBackfill(spark, args.output)
    backfill.run_files(args.archive, args.patterns)
    return backfill.accounts()


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run a streaming job until all available data is processed, or indefinitely with --every"""
    job_cls, table_name = _STREAMS[args.name]
    lookups = []
    if job_cls is ErrorAlerts:
        lookups = [load(spark, args.data, "site_routes")]
    elif job_cls is SpikeAlerts:
        lookups = [inputs.silver(spark, args.data)]
    state_ttl = args.forget_after or (_DEFAULT_STATE_TTL if args.every else None)
    options = {"forget_after": state_ttl} if issubclass(job_cls, WindowJob) else {}
    job = job_cls(spark, args.output, *lookups, **options)
    source = load_stream(spark, args.data, table_name)
    if not args.every:
        return job.catch_up(source)
    job.start(source, processingTime=args.every).awaitTermination()
    return job.read()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logloom", description=__doc__)
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    data, data_or_samples, output, opt_output, fmt, since = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    data.add_argument("--data", required=True, help=_DATA_HELP)
    source_group = data_or_samples.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help=_DATA_HELP)
    source_group.add_argument(
        "--sample-rows", type=int, help="use so many made-up rows instead"
    )
    output.add_argument("--output", required=True, help="folder for the stored tables")
    opt_output.add_argument(
        "--output", help="folder to store the answer in, replacing its content"
    )
    fmt.add_argument(
        "--format", default=storage.DEFAULT_FORMAT, help="parquet, orc or delta"
    )
    since.add_argument(
        "--since",
        type=date.fromisoformat,
        help="the earliest stored date that a delivery can correct",
    )

    add_command("query", _query, data, opt_output, fmt).add_argument(
        "name", choices=all_queries(), metavar="NAME"
    )
    add_command("batch", _batch, data_or_samples, output, fmt)
    add_command("medallion", _medallion, data_or_samples, output, fmt)
    add_command("refresh", _refresh, data, output, fmt, since)
    add_command("merge", _merge, data, output, since)
    add_command("gold", _gold, output)
    add_command("compact", _compact, output).add_argument(
        "--target-mb", type=int, default=128, help="size of a file"
    )
    add_command("backfill", _backfill, data, output)

    sql_parser = add_command("sql", _sql, opt_output, fmt)
    sql_parser.add_argument(
        "statement", help="such as 'SELECT * FROM web_logs_cleaned'"
    )
    sql_parser.add_argument("--data", help=_DATA_HELP)
    sql_parser.add_argument(
        "--layers",
        help="output of the medallion command; its tables are named <layer>_<table>",
    )

    retain_parser = add_command("retain", _retain, output)
    retain_parser.add_argument(
        "--today",
        type=date.fromisoformat,
        required=True,
        help="the day from which ages count",
    )
    retain_parser.add_argument(
        "--mask-after", type=int, default=Retention.mask_after_days, metavar="DAYS"
    )
    retain_parser.add_argument(
        "--roll-up-after",
        type=int,
        default=Retention.roll_up_after_days,
        metavar="DAYS",
    )

    trend_parser = add_command("trend", _trend, data, output)
    trend_parser.add_argument(
        "--through",
        type=date.fromisoformat,
        default=date.max,
        help="the last day to apply",
    )

    files_parser = add_command("files", _files, output)
    files_parser.add_argument(
        "--archive",
        required=True,
        help="folder that the paths and patterns are relative to",
    )
    files_parser.add_argument(
        "patterns",
        nargs="+",
        help="files, folders or patterns such as 'year=*/month=12/*.json'",
    )

    month_parser = add_command("month", _month, output)
    month_parser.add_argument(
        "--archive", required=True, help="folder with the year=YYYY/month=MM folders"
    )
    month_parser.add_argument("year", type=int)
    month_parser.add_argument("month", type=int, choices=range(1, 13), metavar="month")

    stream_parser = add_command("stream", _stream, data, output)
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a micro-batch every '1 minute', say",
    )
    stream_parser.add_argument(
        "--forget-after",
        metavar="INTERVAL",
        help=f"close windows so long after their end, and ignore later rows; '{_DEFAULT_STATE_TTL}' with --every",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate so that the process exits with a non-zero status."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(args.log_level)
    allow_single_machine_runs()
    args.run(get_or_create_session(f"logloom {args.command}"), args).show(
        args.show, truncate=60
    )
