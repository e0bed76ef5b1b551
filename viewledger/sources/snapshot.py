"""Read a single date from a data directory without scanning the rest of its history.

Most reports use the latest date of one table and the same date in the tables they join. In a
warehouse, that date comes from partition directory names, and only its partitions are listed and
read. Report cost therefore does not grow with history, and a corrupt old file cannot fail a
report. In an export, the date filter is pushed down to the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.schemas import Table
from viewledger.sources.dataset import (
    list_partition_dates,
    empty_dataframe,
    read_partitions,
    read_table,
    table_path,
)


@dataclass(frozen=True)
class Snapshot:
    """A data directory's tables on a single ``day``. If ``day`` is None, every table is empty."""

    spark: SparkSession
    data_dir: str
    day: date | None

    @classmethod
    def latest(cls, spark: SparkSession, data_dir: str, table: Table) -> Snapshot:
        """Return the snapshot for the latest date on which ``table`` has rows."""
        path = table_path(spark, data_dir, table)
        if days := list_partition_dates(spark, path, table):
            # Clearing a partition leaves its directory, and other writers may leave zero-row files.
            non_empty_days = (
                day
                for day in days
                if not read_partitions(spark, path, table, [day]).isEmpty()
            )
            return cls(spark, data_dir, next(non_empty_days, None))
        dates_df = read_table(spark, data_dir, table).select(table.partition)
        latest_row = dates_df.orderBy(F.desc(table.partition)).first()
        return cls(spark, data_dir, latest_row and latest_row[0])

    def read(self, table: Table, days_back: Sequence[int] = (0,)) -> DataFrame:
        """Read a table's rows for each ``days_back`` offset before the snapshot date (default 0)."""
        if self.day is None:
            return empty_dataframe(self.spark, table)
        days = [self.day - timedelta(offset) for offset in days_back]
        path = table_path(self.spark, self.data_dir, table)
        if list_partition_dates(self.spark, path, table):
            return read_partitions(self.spark, path, table, days)
        return read_table(self.spark, self.data_dir, table).filter(
            F.col(table.partition).isin(days)
        )
