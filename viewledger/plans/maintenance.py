"""Warehouse maintenance: describe tables, load files, clear partitions and restamp dates."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.dates import DayRange
from viewledger.operators.frames import union_by_name
from viewledger.operators.responses import IS_NOT_OK, request_outcomes
from viewledger.operators.snapshots import activity_date, collect_dates
from viewledger.runtime import checkpoint, run_concurrently, stage_as_parquet
from viewledger.schemas import LOAD_LINES, STORED_TABLES, Table
from viewledger.settings import LOOKBACK_DAYS
from viewledger.sources.dataset import publish
from viewledger.sources.load_files import (
    extract_accepted_rows,
    validate_lines,
    summarize_load_status,
)
from viewledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REJECTED_LINES = Table("rejected_lines", LOAD_LINES.columns, partition="table_name")


def describe_dataset(warehouse: Warehouse) -> DataFrame:
    """Return the catalog metadata, row count and null count for each stored table column."""
    spark = warehouse.spark

    def describe_table(table: Table) -> DataFrame:
        catalog_name = warehouse.catalog_name(table)
        column_structs = ", ".join(
            f"""struct('{column.name}' AS column_name, '{column.dataType}' AS data_type,
                       {column.isPartition} AS is_partition, count(*) AS row_count,
                       count(*) - count({column.name}) AS null_count)"""
            for column in spark.catalog.listColumns(catalog_name)
        )
        column_stats = spark.table(catalog_name).selectExpr(
            f"array({column_structs}) AS columns"
        )
        return column_stats.selectExpr(
            f"'{table.name}' AS table_name", "inline(columns)"
        )

    return union_by_name(
        run_concurrently(
            spark, (partial(describe_table, table) for table in STORED_TABLES)
        )
    )


def load_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append each fully valid load file to its table and quarantine invalid lines from the rest.

    Returns one status row per load.
    """
    warehouse.create_tables()
    # Sort so that each write can skip the staged rows that belong to the other writes.
    validated = stage_as_parquet(
        validate_lines(lines).sortWithinPartitions("table_name", "verdict")
    )
    invalid_lines = validated.filter("verdict = 'bad'")
    writes = [
        partial(warehouse.append, t, extract_accepted_rows(validated, t))
        for t in STORED_TABLES
    ]
    run_concurrently(
        warehouse.spark,
        [*writes, partial(warehouse.append, REJECTED_LINES, invalid_lines)],
    )
    return summarize_load_status(validated)


def clear_date(
    warehouse: Warehouse, day: date, tables: Iterable[Table] = STORED_TABLES
) -> None:
    """Delete one date's rows from the tables without rewriting other partitions."""
    run_concurrently(
        warehouse.spark, (partial(warehouse.clear, table, [day]) for table in tables)
    )


def quarantine_requests(responses: DataFrame, folder: str) -> DataFrame:
    """Publish failed and malformed requests with their bodies, and return all outcomes."""
    outcomes = checkpoint(request_outcomes(responses))
    rejected = outcomes.filter(IS_NOT_OK).withColumnRenamed("rejected_body", "body")
    publish(rejected, folder, "quarantined_requests")
    return outcomes.drop("rejected_body")


@dataclass(frozen=True)
class RestampResult:
    rows: DataFrame
    rows_dropped: int


def restamp(
    rows: DataFrame,
    table: Table,
    folder: str,
    first_daily_run: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> RestampResult:
    """Publish an activity table partitioned by activity date, as ``<table>_by_activity_date``.

    The first daily runs overlap the preceding backfill; the backfill's rows take precedence on
    those dates. The source is not modified, so a rerun never shifts dates twice.
    """
    lookback = timedelta(lookback_days)
    overlap = DayRange(first_daily_run - lookback, first_daily_run - timedelta(1))
    backfilled_dates = collect_dates(rows.filter(overlap.holds("snapshot_date")))
    is_duplicate = F.col("snapshot_date").isin(
        [day + lookback for day in backfilled_dates]
    )
    restamped = rows.filter(~is_duplicate).select(
        activity_date(first_daily_run, lookback_days).alias("activity_date"),
        F.col("snapshot_date").alias("stored_date"),
        *(name for name in table.columns if name != "snapshot_date"),
    )
    published = publish(
        restamped, folder, f"{table.name}_by_activity_date", "activity_date"
    )
    result = RestampResult(published, rows.filter(is_duplicate).count())
    log.info(
        "Dropped %d rows of %s that were stored twice", result.rows_dropped, table.name
    )
    return result
