"""Read tables from a data directory and write results to one.

A data directory stores each table either as ``<name>.parquet`` (an export) or as ``<name>/`` (the
warehouse layout), so every report and check can run against both.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from viewledger.runtime import run_concurrently
from viewledger.schemas import Table
from viewledger.sources import folders


def table_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    export_path = f"{data_dir}/{table.name}.parquet"
    return (
        export_path
        if folders.exists(spark, export_path)
        else f"{data_dir}/{table.name}"
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema and column order."""
    path = table_path(spark, data_dir, table)
    return spark.read.schema(table.ddl).parquet(path).selectExpr(*table.columns)


def list_partition_dates(spark: SparkSession, path: str, table: Table) -> list[date]:
    """List the partition dates under a path, newest first, including empty partitions."""
    match_partition = re.compile(rf"{table.partition}=(\d{{4}}-\d\d-\d\d)").fullmatch
    matches = filter(None, map(match_partition, folders.list_dir(spark, path)))
    return sorted((date.fromisoformat(match[1]) for match in matches), reverse=True)


def latest_partition_dates(
    spark: SparkSession, path: str, table: Table, count: int, since: date = date.max
) -> list[date]:
    """Return the latest ``count`` non-empty partition dates, plus any on or after ``since``."""
    dates_by_dir = {
        f"{table.partition}={day}": day
        for day in list_partition_dates(spark, path, table)
    }
    days = (
        dates_by_dir[name]
        for name in folders.non_empty_subdirs(spark, path, dates_by_dir)
    )
    return [*islice(days, count), *takewhile(lambda day: day >= since, days)]


def read_partitions(
    spark: SparkSession, path: str, table: Table, days: Iterable[date]
) -> DataFrame:
    """Read the given date partitions without listing any other partition directory."""
    dir_names = folders.non_empty_subdirs(
        spark, path, sorted({f"{table.partition}={day}" for day in days})
    )
    if not (paths := [f"{path}/{name}" for name in dir_names]):
        return empty_dataframe(spark, table)
    reader = spark.read.schema(table.ddl).option("basePath", path)
    return reader.parquet(*paths).selectExpr(*table.columns)


def read_latest_partitions(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    dates: int = 1,
    since: date = date.max,
) -> DataFrame:
    """Read the latest ``dates`` partitions, plus any on or after ``since``.

    An unpartitioned table is read in full.
    """
    path = table_path(spark, data_dir, table)
    days = latest_partition_dates(spark, path, table, dates, since)
    return (
        read_partitions(spark, path, table, days)
        if days
        else read_table(spark, data_dir, table)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_by_table(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, DataFrame]:
    return {table: read_table(spark, data_dir, table) for table in tables}


def file_stream_reader(
    spark: SparkSession,
    table: Table,
    partition_columns: Sequence[str],
    files_per_batch: int | None,
) -> DataStreamReader:
    """Build a streaming reader for a table's files, which may be split by ``partition_columns``."""
    # Spark puts partition columns last, and cannot discover them while the directory is empty.
    columns = sorted(
        table.columns,
        key=lambda name: (
            partition_columns.index(name) if name in partition_columns else -1
        ),
    )
    reader = spark.readStream.schema(
        ", ".join(f"{name} {table.columns[name]}" for name in columns)
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream. Existing files must never be overwritten."""
    path = table_path(spark, data_dir, table)
    if folders.is_file(spark, path):
        # The file source only accepts a single file as a glob pattern.
        path = f"{data_dir}/{{{table.name}.parquet}}"
    return file_stream_reader(spark, table, [table.partition], files_per_batch).parquet(
        path
    )


def empty_dataframe(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    null_columns = (
        f"CAST(NULL AS {sql_type}) AS {name}"
        for name, sql_type in table.columns.items()
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")


def publish(
    rows: DataFrame, folder: str, name: str, partition: str | None = None
) -> DataFrame:
    """Overwrite ``<folder>/<name>`` with a result and read it back."""
    path = f"{folder}/{name}"
    if partition:
        writer = rows.hint("rebalance", partition).write.partitionBy(partition)
    else:
        writer = rows.write
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*rows.columns)
    )


def publish_all(
    spark: SparkSession, results: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Publish each named result to its own subdirectory, concurrently."""
    writes = (partial(publish, df, folder, name) for name, df in results.items())
    return dict(zip(results, run_concurrently(spark, writes)))
