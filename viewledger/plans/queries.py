"""Dry runs: execute each job on an isolated copy of a data directory and return its output.

The data directory is never modified. The copy and all job output go to a new scratch directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.dates import DayRange
from viewledger.plans import backfill, fetching, maintenance, merges, publishing, repair
from viewledger.runtime import Result, checkpoint, run_concurrently, new_scratch_path
from viewledger.schemas import (
    ACTIVITY_TABLES,
    ANALYTICS,
    LOAD_LINES,
    METADATA,
    PLAYLISTS,
    REPLIES,
    RESPONSES,
    RUN_LOGS,
    STATS,
    STORED_TABLES,
    TRAFFIC,
    Table,
)
from viewledger.settings import AS_OF, FIRST_DAILY_RUN_DATE, HEALTH_DAYS, LOOKBACK_DAYS
from viewledger.sources.dataset import (
    read_by_table,
    read_latest_partitions,
    read_table,
    read_tables,
)
from viewledger.sources.fetcher import ReplayFetcher
from viewledger.sources.load_files import export_json_lines, read_export
from viewledger.sources.warehouse import Warehouse

# Default dates and periods for dry runs.
BACKFILL_PERIOD = DayRange(date(2025, 1, 15), date(2025, 2, 21))
CLEARED_DAY = date(2025, 3, 16)
FIRST_PUNCTUAL_DAY = date(2025, 3, 15)
REFRESH_AS_OF = date(2025, 4, 7)
FETCHED_DAY = date(2025, 4, 1)
FETCHED_AS_OF = date(2025, 4, 2)
FETCHED_PERIOD = DayRange(date(2025, 2, 12), date(2025, 2, 18))


def _copy_to_warehouse(spark: SparkSession, data_dir: str, *tables: Table) -> Warehouse:
    warehouse = Warehouse(spark, new_scratch_path(spark))
    warehouse.import_history(read_by_table(spark, data_dir, *tables))
    return warehouse


def _copy_concurrently(
    setup_fn: Callable[[], Result], spark: SparkSession, data_dir: str, *tables: Table
) -> tuple[Warehouse, Result]:
    return tuple(
        run_concurrently(
            spark, [partial(_copy_to_warehouse, spark, data_dir, *tables), setup_fn]
        )
    )


def _setup_replay(
    spark: SparkSession, data_dir: str
) -> tuple[ReplayFetcher, DataFrame]:
    playlists, replies = read_tables(spark, data_dir, PLAYLISTS, REPLIES)
    return ReplayFetcher(None, new_scratch_path(spark), replies=replies), playlists


def fetch_and_backfill(
    spark: SparkSession, data_dir: str, period: DayRange = FETCHED_PERIOD
) -> DataFrame:
    """Fetch and load a backfill, and return the API calls, errors and stored totals per date."""
    warehouse = _copy_to_warehouse(spark, data_dir, METADATA, *ACTIVITY_TABLES)
    fetcher, playlists = _setup_replay(spark, data_dir)
    pages = fetching.playlists_to_pages(playlists)
    start = str(period.start)
    end = str(period.end)
    return fetching.fetch_and_backfill(fetcher, pages, warehouse, start, end)


def health_check(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each recent day's snapshot status and counts of started, completed and failed runs."""
    start_date = as_of - timedelta(HEALTH_DAYS)
    tables = {
        t: read_latest_partitions(spark, data_dir, t, since=start_date)
        for t in STORED_TABLES
    }
    read_log = partial(read_table, spark, data_dir, RUN_LOGS)
    return publishing.health_check(tables, read_log, new_scratch_path(spark), as_of)[
        "health_check"
    ]


def verify_backfill(
    spark: SparkSession, data_dir: str, period: DayRange = BACKFILL_PERIOD
) -> DataFrame:
    """Return the coverage of both activity tables before and after a verified backfill."""
    warehouse = _copy_to_warehouse(spark, data_dir, *STORED_TABLES)
    responses = read_table(spark, data_dir, RESPONSES)
    return publishing.verify_backfill(
        warehouse, responses, period, new_scratch_path(spark)
    )


def backfill_missing_dates(
    spark: SparkSession, data_dir: str, period: DayRange = BACKFILL_PERIOD
) -> DataFrame:
    """Backfill only the dates missing from the activity tables and return each date's outcome."""
    warehouse = _copy_to_warehouse(spark, data_dir, *ACTIVITY_TABLES)
    responses, metadata = read_tables(spark, data_dir, RESPONSES, METADATA)
    return backfill.backfill_missing_dates(warehouse, responses, metadata, period)


def backfill_pending_requests(
    spark: SparkSession, data_dir: str, period: DayRange = BACKFILL_PERIOD
) -> DataFrame:
    """Return the traffic report requests that are still pending for a backfill."""
    responses, metadata = read_tables(spark, data_dir, RESPONSES, METADATA)
    return backfill.publish_pending_requests(
        responses, metadata, period, new_scratch_path(spark)
    )


def merge_revised_traffic(
    spark: SparkSession, data_dir: str, period: DayRange = BACKFILL_PERIOD
) -> DataFrame:
    """Merge revised reports into the traffic table by video and date, and return the table."""
    responses = read_table(spark, data_dir, RESPONSES)
    return merges.merge_revised_traffic(
        _copy_to_warehouse(spark, data_dir, TRAFFIC), responses, period
    )


def restamp_activity_dates(
    spark: SparkSession, data_dir: str, first_daily_run: date = FIRST_DAILY_RUN_DATE
) -> DataFrame:
    """Restamp both activity tables and return the traffic table by activity date."""
    output_dir = new_scratch_path(spark)
    jobs = (
        partial(maintenance.restamp, df, table, output_dir, first_daily_run)
        for table, df in read_by_table(spark, data_dir, ANALYTICS, TRAFFIC).items()
    )
    _, traffic_result = run_concurrently(spark, jobs)
    return traffic_result.rows


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a dataset, import the history, rerun table creation and describe the columns."""
    warehouse = Warehouse(
        spark, new_scratch_path(spark), f"rehearsal_{uuid.uuid4().hex}"
    )
    warehouse.create_tables()
    try:
        warehouse.import_history(read_by_table(spark, data_dir, *STORED_TABLES))
        warehouse.create_tables()
        return checkpoint(maintenance.describe_dataset(warehouse))
    finally:
        spark.sql(f"DROP DATABASE {warehouse.dataset} CASCADE")


def ndjson_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the accepted load files to new tables and return the status of every file."""
    warehouse = Warehouse(spark, new_scratch_path(spark))
    return maintenance.load_lines(warehouse, read_table(spark, data_dir, LOAD_LINES))


def ndjson_export(
    spark: SparkSession, data_dir: str, table: Table = METADATA
) -> DataFrame:
    """Export a table to NDJSON load files and read it back."""
    export_dir = new_scratch_path(spark)
    export_json_lines(read_table(spark, data_dir, table), table, export_dir)
    return read_export(spark, table, export_dir)


def repair_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all keys and return row counts, conflicts and totals per table and date."""
    return repair.repair_keys(_copy_to_warehouse(spark, data_dir, *STORED_TABLES))


def upsert_video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late and corrected rows from load files into the stats table, and return the table."""
    lines = read_table(spark, data_dir, LOAD_LINES)
    return merges.upsert_stats(_copy_to_warehouse(spark, data_dir, STATS), lines)


def current_catalog_upsert(
    spark: SparkSession, data_dir: str, first_on_time_date: date = FIRST_PUNCTUAL_DAY
) -> DataFrame:
    """Merge the newer snapshots, then the older ones as late arrivals, and return the catalog."""
    warehouse = Warehouse(spark, new_scratch_path(spark))
    metadata = read_table(spark, data_dir, METADATA)
    is_on_time = F.col("snapshot_date") >= first_on_time_date
    merges.merge_into_current_catalog(warehouse, metadata.filter(is_on_time))
    merges.merge_into_current_catalog(warehouse, metadata.filter(~is_on_time))
    return merges.read_current_catalog(warehouse)


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed and malformed requests and return the outcome of every request."""
    responses = read_table(spark, data_dir, RESPONSES)
    return maintenance.quarantine_requests(responses, new_scratch_path(spark))
