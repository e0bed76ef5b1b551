"""Load, validate and report on daily snapshots of video channels."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawTextHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from viewledger.functions.dates import DayRange, parse_day
from viewledger.models import clusters, forecast, subscribers
from viewledger.plans import (
    backfill,
    daily,
    fetching,
    maintenance,
    merges,
    publishing,
    repair,
)
from viewledger.ready_made import discover_queries
from viewledger.runtime import session_builder
from viewledger.schemas import (
    ACTIVITY_TABLES,
    ANALYTICS,
    METADATA,
    PLAYLISTS,
    RESPONSES,
    RUN_LOGS,
    STATS,
    STORED_TABLES,
    TRAFFIC,
)
from viewledger.settings import HEALTH_DAYS, JOB_SERVICE, LOOKBACK_DAYS
from viewledger.sources.calls import HttpTransport, FileTokenProvider
from viewledger.sources.dataset import (
    publish,
    read_by_table,
    read_latest_partitions,
    read_tables,
    stream_table,
)
from viewledger.sources.fetcher import Fetcher
from viewledger.sources.landing import read_landed, stream_landed
from viewledger.sources.load_files import export_json_lines, read_load_files
from viewledger.sources.run_log import read_json_log
from viewledger.sources.warehouse import Warehouse
from viewledger.streaming import fetches, run_status, totals
from viewledger.streaming.ingest import start_ingest

Command = Callable[[SparkSession, Namespace], DataFrame | None]

TABLES = {table.name: table for table in STORED_TABLES}

# Map each stream to its source table, and each model to its training tables.
STREAMS = {
    "traffic-totals": (totals.start_traffic_totals, TRAFFIC),
    "video-counters": (totals.start_video_counters, STATS),
    "request-failures": (fetches.start_request_failures, RESPONSES),
    "fetch-sessions": (fetches.start_fetch_sessions, RESPONSES),
    "run-status": (run_status.start_run_status, RUN_LOGS),
}
MODELS = {
    "traffic-mix": (clusters.cluster_traffic_mixes, [TRAFFIC]),
    "view-forecast": (forecast.train_and_test, [STATS, METADATA]),
    "subscriber-gain": (subscribers.train_and_test, [ANALYTICS]),
}

QUERIES = discover_queries()
QUERY_HELP = "\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items())

_DATE_ARG_KWARGS = {"type": parse_day, "metavar": "YYYY-MM-DD"}

OPTIONS = {
    "--root": {"required": True, "help": "folder of the warehouse"},
    "--dataset": {"help": "also keep the four tables in this database of the catalog"},
    "--landing": {"required": True, "help": "folder of landed responses"},
    "--output": {"required": True, "help": "folder under which results are written"},
    "--dates": {
        **_DATE_ARG_KWARGS,
        "nargs": "+",
        "help": "dates to work on (default: all)",
    },
    "--date": {**_DATE_ARG_KWARGS, "required": True},
    "--start": {**_DATE_ARG_KWARGS, "required": True},
    "--end": {**_DATE_ARG_KWARGS, "required": True},
    "--as-of": {
        **_DATE_ARG_KWARGS,
        "help": "the day to look back from (default: today in UTC)",
    },
    "--first-daily-run": {
        **_DATE_ARG_KWARGS,
        "required": True,
        "help": "earlier rows came from a backfill",
    },
    "--lookback-days": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "age of a run's reports",
    },
    "--own-date": {
        "action": "store_true",
        "help": "store activity under the day it happened",
    },
    "--keep-unanswered": {
        "action": "store_true",
        "help": "keep dates whose reports all failed",
    },
    "--days": {"type": int, "default": HEALTH_DAYS, "help": "how far to look back"},
    "--service": {"default": JOB_SERVICE, "help": "the daily job's name in the log"},
    "--json-log": {"help": "read this JSON-lines log instead of the warehouse's own"},
    "--history": {"help": "data folder with existing tables to import"},
    "--table": {"required": True, "choices": TABLES},
    "--tables": {"nargs": "+", "choices": TABLES, "default": list(TABLES)},
    "--files": {
        "required": True,
        "help": "a JSON-lines load file, or a folder of them",
    },
    "--playlists": {
        "required": True,
        "help": "Parquet, or a .csv, of channel_id and playlist_id",
    },
    "--owners": {
        "help": "Parquet playlists with video_ids (default: the newest landed pages)"
    },
    "--catalog-url": {"required": True, "help": "base address of the catalog service"},
    "--activity-url": {
        "required": True,
        "help": "base address of the activity service",
    },
    "--api-key-file": {
        "required": True,
        "type": Path,
        "help": "file with the catalog's key",
    },
    "--token-folder": {
        "required": True,
        "help": "folder of <channel>.token files, on executors",
    },
    "--concurrency": {"type": int, "default": 8, "help": "most calls to make at once"},
    "--calls-per-second": {
        "type": float,
        "default": "inf",
        "help": "most calls in all, by rate",
    },
    "--work-list": {"required": True, "help": "the pending_requests folder"},
    "--every": {"help": "keep running at an interval such as '10 minutes'"},
    "--data": {"required": True, "help": "a warehouse, or a folder of exported tables"},
    "--save-to": {"help": "also write the whole result under this folder"},
    "--source": {
        "required": True,
        "help": "the landing folder for calls, else a data folder",
    },
    "stream": {"choices": STREAMS},
    "model": {"choices": MODELS},
    "name": {"choices": QUERIES, "metavar": "name", "help": QUERY_HELP},
}

WAREHOUSE_OPTIONS = ("--root", "--dataset")
PERIOD_OPTIONS = ("--start", "--end")
DAILY_OPTIONS = ("--lookback-days", "--own-date", "--keep-unanswered")
SERVICE_OPTIONS = (
    "--catalog-url",
    "--activity-url",
    "--api-key-file",
    "--token-folder",
)
FETCHER_OPTIONS = ("--landing", *SERVICE_OPTIONS, "--concurrency", "--calls-per-second")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a subcommand with the given ``OPTIONS`` keys, using its docstring as help text."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _today() -> date:
    return datetime.now(timezone.utc).date()


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.root, args.dataset)
    warehouse.create_tables()
    return warehouse


def _build_fetcher(args: Namespace) -> Fetcher:
    api_key = args.api_key_file.read_text().strip()
    token_provider = FileTokenProvider(args.token_folder)
    transport = HttpTransport(
        args.catalog_url, args.activity_url, api_key, token_provider
    )
    rate_limit = args.calls_per_second
    return Fetcher(
        transport, args.landing, args.concurrency, calls_per_second=rate_limit
    )


def _read_playlists(spark: SparkSession, args: Namespace) -> DataFrame:
    reader = spark.read.schema("channel_id string, playlist_id string")
    if args.playlists.endswith(".csv"):
        return reader.csv(
            args.playlists, header=True, enforceSchema=False, mode="FAILFAST"
        )
    return reader.parquet(args.playlists)


def _read_ownership_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.owners:
        return fetching.playlists_to_pages(
            spark.read.schema(PLAYLISTS.ddl).parquet(args.owners)
        )
    return fetching.read_latest_pages(spark, args.landing)


def _daily_options(args: Namespace) -> tuple[int, daily.ActivityPolicy]:
    return args.lookback_days, daily.ActivityPolicy(args.own_date, args.keep_unanswered)


def _period(args: Namespace) -> DayRange:
    return DayRange(args.start, args.end)


def _read_period_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_landed(spark, args.landing, _period(args).days)


@command("create-tables", *WAREHOUSE_OPTIONS, "--history")
def _create_tables(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Create the four tables if absent, import history, and list the dataset's columns."""
    warehouse = _warehouse(spark, args)
    if args.history:
        warehouse.import_history(read_by_table(spark, args.history, *STORED_TABLES))
    return maintenance.describe_dataset(warehouse) if args.dataset else None


@command("fetch-day", *FETCHER_OPTIONS, "--playlists", "--date", "--lookback-days")
def _fetch_day(spark: SparkSession, args: Namespace) -> None:
    """Fetch API responses for one run date and write them to the landing directory."""
    _build_fetcher(args).fetch_day(
        _read_playlists(spark, args), args.date, args.lookback_days
    )


@command(
    "fetch-and-load",
    *FETCHER_OPTIONS,
    "--playlists",
    "--date",
    *WAREHOUSE_OPTIONS,
    "--output",
    *DAILY_OPTIONS,
)
def _fetch_and_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch one run date, load it, and publish the nine standard reports."""
    fetcher = _build_fetcher(args)
    playlists_df = _read_playlists(spark, args)
    warehouse = _warehouse(spark, args)
    reports = fetching.fetch_and_load_day(
        fetcher,
        playlists_df,
        warehouse,
        args.output,
        args.date,
        args.as_of,
        *_daily_options(args),
    )
    return reports["latest_overview"]


@command("fetch-backfill", *FETCHER_OPTIONS, "--owners", "--work-list", *PERIOD_OPTIONS)
def _fetch_backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch reports for a date range and its pending requests, and show videos with no owner."""
    pending_df = spark.read.parquet(args.work_list)
    return _build_fetcher(args).fetch_backfill(
        _read_ownership_pages(spark, args), pending_df, _period(args)
    )


@command(
    "fetch-and-backfill",
    *FETCHER_OPTIONS,
    "--owners",
    *WAREHOUSE_OPTIONS,
    *PERIOD_OPTIONS,
    "--keep-unanswered",
)
def _fetch_and_backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch reports for a date range and reload both activity tables from them."""
    fetcher = _build_fetcher(args)
    pages_df = _read_ownership_pages(spark, args)
    warehouse = _warehouse(spark, args)
    return fetching.fetch_and_backfill(
        fetcher,
        pages_df,
        warehouse,
        str(args.start),
        str(args.end),
        args.keep_unanswered,
    )


@command("daily", "--landing", *WAREHOUSE_OPTIONS, "--dates", *DAILY_OPTIONS)
def _daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load landed daily runs into the four tables."""
    warehouse = _warehouse(spark, args)
    result = daily.daily_snapshot(
        warehouse, args.landing, args.dates, *_daily_options(args)
    )
    result.raise_for_failures()
    return result.summaries


@command("ingest", "--landing", *WAREHOUSE_OPTIONS, *DAILY_OPTIONS, "--every")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load changes from newly landed files."""
    warehouse = _warehouse(spark, args)
    options = _daily_options(args)
    start_ingest(warehouse, args.landing, *options, every=args.every).awaitTermination()


@command(
    "refresh-reports",
    "--landing",
    *WAREHOUSE_OPTIONS,
    "--output",
    "--as-of",
    "--dates",
    *DAILY_OPTIONS,
)
def _refresh_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load landed daily runs, then publish the nine standard reports."""
    warehouse = _warehouse(spark, args)
    options = _daily_options(args)
    reports = publishing.refresh_reports(
        warehouse, args.landing, args.output, args.as_of, args.dates, *options
    )
    return reports["latest_overview"]


@command(
    "health-check", "--root", "--output", "--as-of", "--days", "--service", "--json-log"
)
def _health_check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish snapshot availability and run outcomes for each recent day."""
    warehouse = Warehouse(spark, args.root)
    start_date = args.as_of - timedelta(args.days)
    if args.json_log:
        read_log = partial(read_json_log, spark, args.json_log)
    else:
        read_log = partial(
            warehouse.read, RUN_LOGS, DayRange(start_date, _today()).days
        )
    tables = {
        t: read_latest_partitions(spark, args.root, t, since=start_date)
        for t in STORED_TABLES
    }
    reports = publishing.health_check(
        tables, read_log, args.output, args.as_of, args.days, args.service
    )
    return reports["health_check"]


@command(
    "backfill", "--landing", *WAREHOUSE_OPTIONS, *PERIOD_OPTIONS, "--keep-unanswered"
)
def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reload both activity tables for a date range."""
    return backfill.backfill(
        _warehouse(spark, args),
        args.landing,
        str(args.start),
        str(args.end),
        args.keep_unanswered,
    )


@command("backfill-missing", "--landing", *WAREHOUSE_OPTIONS, *PERIOD_OPTIONS)
def _backfill_missing(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill only the dates in a range that are missing from the activity tables."""
    warehouse = _warehouse(spark, args)
    responses_df = _read_period_responses(spark, args)
    metadata_df = warehouse.read_latest(METADATA)
    return backfill.backfill_missing_dates(
        warehouse, responses_df, metadata_df, _period(args)
    )


@command(
    "verify-backfill", "--landing", *WAREHOUSE_OPTIONS, *PERIOD_OPTIONS, "--output"
)
def _verify_backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill a date range, then publish the verification reports."""
    warehouse = _warehouse(spark, args)
    responses_df = _read_period_responses(spark, args)
    return publishing.verify_backfill(
        warehouse, responses_df, _period(args), args.output
    )


@command("pending-requests", "--landing", "--root", *PERIOD_OPTIONS, "--output")
def _pending_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the pending traffic report requests for a backfill."""
    responses_df = _read_period_responses(spark, args)
    metadata_df = Warehouse(spark, args.root).read_latest(METADATA)
    return backfill.publish_pending_requests(
        responses_df, metadata_df, _period(args), args.output
    )


@command("merge-traffic", "--landing", *WAREHOUSE_OPTIONS, *PERIOD_OPTIONS)
def _merge_traffic(spark: SparkSession, args: Namespace) -> None:
    """Merge revised traffic reports for a date range into the traffic table, per video."""
    responses_df = _read_period_responses(spark, args)
    merges.merge_revised_traffic(_warehouse(spark, args), responses_df, _period(args))


@command("quarantine", "--landing", "--output")
def _quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish failed and malformed requests with their bodies, and count all outcomes."""
    outcomes_df = maintenance.quarantine_requests(
        read_landed(spark, args.landing), args.output
    )
    return outcomes_df.groupBy("kind", "outcome").count().orderBy("kind", "outcome")


@command("load-files", *WAREHOUSE_OPTIONS, "--table", "--files")
def _load_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append JSON-lines files to a table, accepting or rejecting each file as a whole."""
    lines_df = read_load_files(spark, TABLES[args.table], args.files)
    return maintenance.load_lines(_warehouse(spark, args), lines_df)


@command("upsert-stats", *WAREHOUSE_OPTIONS, "--files")
def _upsert_stats(spark: SparkSession, args: Namespace) -> None:
    """Upsert JSON-lines files into the stats table, keyed by video and date."""
    merges.upsert_stats(
        _warehouse(spark, args), read_load_files(spark, STATS, args.files)
    )


@command("export", "--root", "--table", "--output")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a table as JSON-lines load files, partitioned by date."""
    table = TABLES[args.table]
    export_json_lines(Warehouse(spark, args.root).read(table), table, args.output)


@command("clear-date", *WAREHOUSE_OPTIONS, "--date", "--tables")
def _clear_date(spark: SparkSession, args: Namespace) -> None:
    """Delete one date partition from the selected tables."""
    maintenance.clear_date(
        _warehouse(spark, args), args.date, [TABLES[n] for n in args.tables]
    )


@command("repair-keys", *WAREHOUSE_OPTIONS, "--dates", "--tables")
def _repair_keys(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge rows with duplicate keys and archive the replaced rows."""
    tables = [TABLES[name] for name in args.tables]
    report_df = repair.repair_keys(_warehouse(spark, args), args.dates, tables)
    return report_df.orderBy("table_name", "snapshot_date")


@command("restamp", "--root", "--output", "--first-daily-run", "--lookback-days")
def _restamp(spark: SparkSession, args: Namespace) -> None:
    """Publish both activity tables keyed by activity date."""
    for table, df in (
        Warehouse(spark, args.root).read_by_table(*ACTIVITY_TABLES).items()
    ):
        maintenance.restamp(
            df, table, args.output, args.first_daily_run, args.lookback_days
        )


@command("merge-catalog", "--root", "--dates")
def _merge_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge stored metadata snapshots into the current catalog (one row per video)."""
    warehouse = Warehouse(spark, args.root)
    merges.merge_into_current_catalog(warehouse, warehouse.read(METADATA, args.dates))
    return merges.read_current_catalog(warehouse)


@command("watch", "stream", "--source", "--root", "--every")
def _watch(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query to update its output table."""
    start_query, table = STREAMS[args.stream]
    if table is RESPONSES:
        stream_df = stream_landed(spark, args.source)
    else:
        stream_df = stream_table(spark, args.source, table)
    start_query(stream_df, Warehouse(spark, args.root), args.every).awaitTermination()


@command("train", "model", "--data", "--output")
def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a model and save it."""
    fit, tables = MODELS[args.model]
    return fit(*read_tables(spark, args.data, *tables), args.output)


@command("query", "name", "--data", "--as-of", "--save-to")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query without modifying the data directory."""
    query = QUERIES[args.name]
    if "as_of" in inspect.signature(query).parameters:
        query = partial(query, as_of=args.as_of)
    result = query(spark, args.data)
    return publish(result, args.save_to, args.name) if args.save_to else result


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="viewledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawTextHelpFormatter,
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.add_argument(
            "--show", type=int, default=50, help="rows of the result to print"
        )
        subparser.set_defaults(run=handler, as_of=_today())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("viewledger").setLevel(logging.INFO)
    result = args.run(session_builder().getOrCreate(), args)
    if result is not None:
        result.show(args.show, truncate=60)
