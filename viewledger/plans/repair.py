"""Deduplicate the stored tables to one row per key, so that duplicates do not fan out in joins.

Rows that share a key are merged by taking each column's maximum. Reports that deduplicate on read
use the same rule, so their results do not change. Key comparison is exact and null-safe.

The replaced rows are quarantined under ``<root>/replaced_rows/<table>``, partitioned by date and
``edition``, a hash of their source file names. Rerunning an interrupted repair therefore never
quarantines rows twice, and a later repair of the same date never overwrites earlier copies.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.frames import distinct_values, union_by_name
from viewledger.operators.groups import filter_to_groups, split_by_key_filter
from viewledger.quality.consistency import duplicate_keys
from viewledger.quality.coverage import control_totals, rows_per_table_and_day
from viewledger.runtime import (
    checkpoint,
    run_concurrently,
    scratch_scope,
    stage_as_parquet,
)
from viewledger.schemas import STORED_TABLES, TRAFFIC, VIDEO_DAY_KEY, Table
from viewledger.sources import folders
from viewledger.sources.dataset import empty_dataframe
from viewledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REPAIR_METRICS = ("rows_before", "conflicting_keys", "rows_after", "control_total")


def repair_keys(
    warehouse: Warehouse,
    days: Sequence[date] | None = None,
    tables: Sequence[Table] = STORED_TABLES,
) -> DataFrame:
    """Deduplicate the given dates (all by default), rewriting only partitions with duplicates.

    Returns, per table and date, ``rows_before``, ``conflicting_keys`` (keys whose rows were not
    identical), and the ``rows_after`` and ``control_total`` read back from the repaired table.
    """
    tables = list(dict.fromkeys(tables))
    repair_jobs = (partial(_repair_table, warehouse, table, days) for table in tables)
    metrics_before = run_concurrently(warehouse.spark, repair_jobs)
    metrics_after = control_totals(warehouse.read_by_table(*tables, days=days))
    sums = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _REPAIR_METRICS)
    metrics = union_by_name(
        [*metrics_before, metrics_after.withColumnRenamed("row_count", "rows_after")]
    )
    return metrics.groupBy("table_name", "snapshot_date").agg(*sums)


def get_key_columns(table: Table) -> tuple[str, ...]:
    """Return the columns that should uniquely identify a row of a stored table."""
    return (
        (*VIDEO_DAY_KEY, "traffic_source_type")
        if table.name == TRAFFIC.name
        else VIDEO_DAY_KEY
    )


def one_per_key(rows: DataFrame, table: Table) -> DataFrame:
    """Deduplicate to one row per key, taking each column's maximum non-null value."""
    key_columns = get_key_columns(table)
    max_exprs = (
        F.max(name).alias(name) for name in table.columns if name not in key_columns
    )
    return rows.groupBy(*key_columns).agg(*max_exprs).select(*table.columns)


def replaced_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return all rows quarantined by repairs, with the ``edition`` of their source partition."""
    path = _quarantine(warehouse, table)
    quarantine_table = table.with_columns(edition="string")
    if not folders.exists(warehouse.spark, path):
        return empty_dataframe(warehouse.spark, quarantine_table)
    return (
        warehouse.spark.read.schema(quarantine_table.ddl)
        .parquet(path)
        .select(*quarantine_table.columns)
    )


def _repair_table(
    warehouse: Warehouse, table: Table, days: Sequence[date] | None
) -> DataFrame:
    """Deduplicate one table and return its per-date metrics from before the repair."""
    # An interrupted rewrite may have left a partition without its rows.
    warehouse.finish_rewrites(table)
    rows = warehouse.read(table, days)
    key_columns = get_key_columns(table)
    with scratch_scope(warehouse.spark):
        # Scan only the key columns here; full rows are read only for dates that need repair.
        duplicate_counts = stage_as_parquet(
            rows.groupBy(*key_columns).count().filter("count > 1")
        )
        affected_dates = distinct_values(duplicate_counts, "snapshot_date")
        quarantined = _quarantine_duplicates(
            warehouse, table, duplicate_counts, affected_dates
        )
    conflicts = (
        duplicate_keys({table: quarantined})
        .groupBy("table_name", "snapshot_date")
        .agg(F.expr("count_if(distinct_rows > 1) AS conflicting_keys"))
    )
    metrics_before = checkpoint(
        union_by_name([rows_per_table_and_day({table: rows}, "rows_before"), conflicts])
    )
    if affected_dates:
        deduplicate = partial(
            _merge_duplicate_keys, table=table, keys=quarantined.select(*key_columns)
        )
        warehouse.rewrite(table, affected_dates, deduplicate, rebalance=False)
    log.info(
        "Merged the repeated keys on %d dates of %s", len(affected_dates), table.name
    )
    return metrics_before


def _merge_duplicate_keys(rows: DataFrame, table: Table, keys: DataFrame) -> DataFrame:
    """Deduplicate, shuffling only rows that may match ``keys``. False positives are unchanged."""
    candidates, unaffected = split_by_key_filter(rows, keys)
    return unaffected.unionByName(
        one_per_key(candidates, table).hint("rebalance", table.partition)
    )


def _quarantine_duplicates(
    warehouse: Warehouse,
    table: Table,
    duplicate_counts: DataFrame,
    days: Sequence[date],
) -> DataFrame:
    """Copy the rows with duplicate keys to the quarantine directory and read them back."""
    spark = warehouse.spark
    path = _quarantine(warehouse, table)
    if not days:
        return empty_dataframe(spark, table)
    editions = {
        day: _file_list_digest(warehouse.file_names(table, day)) for day in days
    }
    day_by_subdir = {
        f"snapshot_date={day}/edition={editions[day]}": day for day in days
    }
    existing = set(folders.non_empty_subdirs(spark, path, day_by_subdir))
    if pending := {
        day: editions[day]
        for subdir, day in day_by_subdir.items()
        if subdir not in existing
    }:
        candidates, _ = split_by_key_filter(
            warehouse.read(table, pending), duplicate_counts.drop("count")
        )
        _write_editions(filter_to_groups(candidates, duplicate_counts), pending, path)
    reader = spark.read.schema(table.with_columns(edition="string").ddl).option(
        "basePath", path
    )
    return reader.parquet(*(f"{path}/{subdir}" for subdir in day_by_subdir)).select(
        *table.columns
    )


def _write_editions(rows: DataFrame, editions: Mapping[date, str], path: str) -> None:
    edition_by_date = F.map_from_arrays(
        F.lit(list(editions)), F.lit(list(editions.values()))
    )
    (
        rows.withColumn("edition", edition_by_date[F.col("snapshot_date")])
        .hint("rebalance", "snapshot_date")
        # These partitions are all new. Unlike append, dynamic overwrite commits each atomically.
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date", "edition")
        .parquet(path)
    )


def _quarantine(warehouse: Warehouse, table: Table) -> str:
    return f"{warehouse.root}/replaced_rows/{table.name}"


def _file_list_digest(file_names: Sequence[str]) -> str:
    return hashlib.sha256("/".join(file_names).encode()).hexdigest()[:32]
