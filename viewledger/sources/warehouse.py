"""The warehouse: partitioned Parquet tables under one root, using dynamic partition overwrite.

Spark writes new data to a staging directory and moves each partition into place only after every
task has succeeded. A failed write therefore leaves the old rows intact, and a partition is never
partially written. This requires atomic directory renames and a single writer per table.

The move is a delete followed by a rename. A load that fails between the two can simply be rerun,
but a merge would lose the existing rows it needed to keep, so merges go through ``rewrite``.
"""

from __future__ import annotations

import json
import logging
import re
import secrets
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from viewledger.runtime import run_concurrently
from viewledger.schemas import STORED_TABLES, Table
from viewledger.sources import folders
from viewledger.sources.dataset import latest_partition_dates, empty_dataframe

log = logging.getLogger(__name__)

# A partition value is a date or, in a few derived tables, an integer.
Partition = date | int

# An import skips the shuffle if its output files would average at least this many rows.
MIN_ROWS_PER_FILE = 5000

# IDs, titles and URLs are unique within a date partition, so Parquet's dictionary encoding helps
# little and file size depends on the codec.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written and the partitions they were written to."""

    rows: int
    partitions: frozenset[Partition]


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes the tables under ``root``.

    If ``dataset`` is set, the four stored tables are also registered in the session catalog and can
    be queried in SQL as ``<dataset>.<table>``.
    """

    spark: SparkSession
    root: str
    dataset: str | None = None

    def __post_init__(self) -> None:
        if self.dataset is not None and not re.fullmatch(
            r"[A-Za-z_][A-Za-z0-9_]*", self.dataset
        ):
            raise ValueError(f"Not a valid dataset name: {self.dataset!r}")

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def catalog_name(self, table: Table) -> str | None:
        """The table's name in the catalog, if it has one."""
        is_stored = any(table.name == stored.name for stored in STORED_TABLES)
        return f"{self.dataset}.{table.name}" if self.dataset and is_stored else None

    def create_tables(self) -> None:
        """Create the four stored tables, and the dataset if configured, unless they exist."""
        for table in STORED_TABLES:
            folders.make_dirs(self.spark, self.path(table))
        if not self.dataset:
            return
        root = folders.qualify_path(self.spark, self.root)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.dataset} LOCATION {{root}}", root=root
        )
        for table in STORED_TABLES:
            self._register(table, f"{root}/{table.name}")

    def latest_day(self, table: Table) -> date | None:
        """Return the latest non-empty partition date, using only directory listings."""
        return max(
            latest_partition_dates(self.spark, self.path(table), table, 1), default=None
        )

    def read(
        self, table: Table, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions without listing any others.

        Returns an empty DataFrame if the table has never been written.
        """
        if partitions is None:
            paths = (
                [self.path(table)]
                if folders.exists(self.spark, self.path(table))
                else []
            )
        else:
            paths = [
                f"{self.path(table)}/{name}"
                for name in self._holding(table, partitions)
            ]
        if not paths:
            return empty_dataframe(self.spark, table)
        reader = self.spark.read.schema(table.ddl).option("basePath", self.path(table))
        return reader.parquet(*paths).selectExpr(*table.columns)

    def file_names(self, table: Table, partition: Partition) -> list[str]:
        partition_dir = (
            f"{self.path(table)}/{table.partition}={_format_partition_value(partition)}"
        )
        return sorted(folders.list_dir(self.spark, partition_dir))

    def read_latest(self, table: Table, num_dates: int = 1) -> DataFrame:
        """Read the table's latest ``num_dates`` date partitions without scanning any others."""
        return self.read(
            table,
            latest_partition_dates(self.spark, self.path(table), table, num_dates),
        )

    def read_by_table(
        self, *tables: Table, days: Sequence[date] | None = None
    ) -> dict[Table, DataFrame]:
        reads = (partial(self.read, table, days) for table in tables)
        return dict(zip(tables, run_concurrently(self.spark, reads)))

    def append(
        self, table: Table, df: DataFrame, rebalance: bool = True
    ) -> WriteResult:
        """Append rows, resolving columns by name.

        Input already clustered by partition, such as a stream's, does not need ``rebalance``.
        """
        self.finish_rewrites(table)
        return self._write(table, _apply_rebalance_hint(df, table, rebalance), "append")

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable[Partition] = (),
        rebalance: bool = True,
    ) -> WriteResult:
        """Overwrite each partition present in ``df`` and clear any other listed ``partitions``."""
        self.finish_rewrites(table)
        return self._overwrite(
            table, _apply_rebalance_hint(df, table, rebalance), partitions
        )

    def rewrite(
        self,
        table: Table,
        partitions: Sequence[Partition],
        transform: Callable[[DataFrame], DataFrame],
        rebalance: bool = True,
    ) -> None:
        """Overwrite partitions with ``transform`` applied to their rows, in a crash-safe way.

        The new rows are first staged in full in a pending directory. If the move into the table is
        interrupted, the next write to the table completes it before doing anything else.

        Staged rows have the same partitioning as the table, so moving them needs no shuffle. If
        ``transform`` keeps rows clustered by partition, disable ``rebalance`` to avoid any shuffle.
        """
        self.finish_rewrites(table)
        with folders.kept_on_failure(
            self.spark, f"{self.root}/_pending/{table.name}"
        ) as pending_dir:
            df = _apply_rebalance_hint(
                transform(self.read(table, partitions)), table, rebalance
            )
            writer = df.write.option("compression", COMPRESSION)
            writer.partitionBy(table.partition).parquet(f"{pending_dir}/rows")
            for partition in partitions:
                folders.make_dirs(
                    self.spark,
                    f"{pending_dir}/partitions/{_format_partition_value(partition)}",
                )
            # The ready marker is deleted first, so a partially deleted directory never looks ready.
            with folders.kept_on_failure(self.spark, f"{pending_dir}/ready"):
                self._apply_pending(table, pending_dir)

    def finish_rewrites(self, table: Table) -> None:
        """Complete any ``rewrite`` that was interrupted after its new rows were staged."""
        pending_root = f"{self.root}/_pending/{table.name}"
        for name in folders.list_dir(self.spark, pending_root):
            pending_dir = f"{pending_root}/{name}"
            is_ready = bool(folders.list_dir(self.spark, f"{pending_dir}/ready"))
            if is_ready and not folders.exists(self.spark, f"{pending_dir}/done"):
                log.warning("Finishing a stopped rewrite of %s", table.name)
                self._apply_pending(table, pending_dir)

    def import_history(self, history: Mapping[Table, DataFrame]) -> None:
        """Import historical rows into their tables. The import is idempotent."""

        def import_table(table: Table, df: DataFrame) -> None:
            self.replace(table, df, rebalance=_needs_rebalance(df, table))

        run_concurrently(
            self.spark,
            (partial(import_table, table, df) for table, df in history.items()),
        )

    def clear(self, table: Table, partitions: Iterable[Partition]) -> None:
        """Truncate the given partitions, ignoring any that do not exist."""
        self.finish_rewrites(table)
        self._clear(table, partitions)

    def _apply_pending(self, table: Table, pending_dir: str) -> None:
        parse_partition = (
            date.fromisoformat if table.columns[table.partition] == "date" else int
        )
        partitions = map(
            parse_partition, folders.list_dir(self.spark, f"{pending_dir}/partitions")
        )
        staged_df = self.spark.read.schema(table.ddl).parquet(f"{pending_dir}/rows")
        self._overwrite(table, staged_df, partitions)
        folders.make_dirs(self.spark, f"{pending_dir}/done")

    def _overwrite(
        self, table: Table, df: DataFrame, partitions: Iterable[Partition]
    ) -> WriteResult:
        result = self._write(table, df, "overwrite")
        self._clear(table, set(partitions) - result.partitions)
        return result

    def _clear(self, table: Table, partitions: Iterable[Partition]) -> None:
        if not (non_empty_partitions := self._holding(table, partitions)):
            return
        null_columns = ", ".join(
            f"CAST(NULL AS {sql_type})"
            for name, sql_type in table.columns.items()
            if name != table.partition
        )
        target, sql_kwargs = self.catalog_name(table), {}
        if not target:
            target = "{stored}"
            sql_kwargs["stored"] = self.spark.read.schema(table.ddl).parquet(
                self.path(table)
            )
        for partition in non_empty_partitions.values():
            empty_partition_sql = f"{_partition_clause(table, partition)} SELECT {null_columns} WHERE false"
            self.spark.sql(
                f"INSERT OVERWRITE {target} {empty_partition_sql}", **sql_kwargs
            )
            log.info("Cleared %s of %s", partition, table.name)

    def _register(self, table: Table, location: str) -> None:
        name = self.catalog_name(table)
        if self.spark.catalog.tableExists(name):
            metadata_json = self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {name} AS JSON"
            ).first()[0]
            existing_location = json.loads(metadata_json)["location"]
            if folders.qualify_path(self.spark, existing_location) != location:
                raise ValueError(
                    f"{name} belongs to another warehouse, at {existing_location}"
                )
            return
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet
                PARTITIONED BY ({table.partition}) LOCATION {{location}}""",
            location=location,
        )
        self.spark.catalog.recoverPartitions(name)

    def _write(self, table: Table, df: DataFrame, mode: str) -> WriteResult:
        observation = Observation()
        metric_exprs = (
            "count(*) AS row_count",
            f"collect_set({table.partition}) AS partitions",
        )
        (
            df.observe(observation, *map(F.expr, metric_exprs))
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            # With the default attempt ID, an append would also commit files left by a killed one.
            .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
            .option("compression", COMPRESSION)
            .partitionBy(table.partition)
            .parquet(self.path(table))
        )
        metrics = observation.get
        result = WriteResult(metrics["row_count"], frozenset(metrics["partitions"]))
        if (name := self.catalog_name(table)) and result.partitions:
            partition_clauses = " ".join(
                _partition_clause(table, day) for day in result.partitions
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_clauses}")
        log.info("Wrote %d rows to %s", result.rows, table.name)
        return result

    def _holding(
        self, table: Table, partitions: Iterable[Partition]
    ) -> dict[str, Partition]:
        """Return the given partitions that are not empty, keyed by directory name."""
        partitions_by_dir = {
            f"{table.partition}={_format_partition_value(value)}": value
            for value in partitions
        }
        return {
            name: partitions_by_dir[name]
            for name in folders.non_empty_subdirs(
                self.spark, self.path(table), partitions_by_dir
            )
        }


def _apply_rebalance_hint(df: DataFrame, table: Table, rebalance: bool) -> DataFrame:
    df = conform_to_schema(df, table)
    # Rebalancing writes a small partition as one file and splits a large one across many tasks.
    return df.hint("rebalance", table.partition) if rebalance else df


def _needs_rebalance(df: DataFrame, table: Table) -> bool:
    """Return whether writing without a shuffle would produce small files. Scans only one column."""
    task_partitions = df.select(table.partition).withColumn(
        "task", F.spark_partition_id()
    )
    avg_rows_per_file = (
        task_partitions.groupBy("task", table.partition)
        .count()
        .agg(F.avg("count"))
        .first()[0]
    )
    return (avg_rows_per_file or 0) < MIN_ROWS_PER_FILE


def _format_partition_value(partition: Partition) -> str:
    return f"{partition:d}" if isinstance(partition, int) else partition.isoformat()


def _partition_clause(table: Table, partition: Partition) -> str:
    return f"PARTITION ({table.partition} = '{_format_partition_value(partition)}')"


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's columns, failing on a null in any required column."""

    def build_column_sql(name: str, sql_type: str) -> str:
        value_sql = f"CAST({name} AS {sql_type})"
        if name in table.required:
            value_sql = f"coalesce({value_sql}, raise_error('{table.name}.{name} must not be null'))"
        return f"{value_sql} AS {name}"

    return df.selectExpr(
        *(build_column_sql(name, sql_type) for name, sql_type in table.columns.items())
    )
