"""JSON Lines load files: one row of a stored table per line, keyed by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.strict_json import (
    INSTANT_FORMAT,
    matches_type,
    is_null_or_missing,
    parse_object,
    strict_cast,
)
from viewledger.operators.groups import prepare_for_skew_join, with_running
from viewledger.schemas import LOAD_LINES, STORED_TABLES, Table
from viewledger.sources.warehouse import conform_to_schema

LOAD_KEY = ["load_id", "table_name"]

_VARIANT_RECORD_TYPE = "map<string, variant>"
_RECORD_AS_STRINGS_SQL = "CAST(record AS map<string, string>)"


def export_json_lines(df: DataFrame, table: Table, folder: str) -> None:
    """Write a table to ``<folder>/<table>``, partitioned by date, overwriting any earlier export.

    Every line includes all columns, even nulls and the partition date, so each file can be loaded
    independently.
    """
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": INSTANT_FORMAT,
        "timeZone": "UTC",
    }
    (
        df.hint("rebalance", table.partition)
        .select(
            F.to_json(F.struct(*table.columns), options).alias("line"), table.partition
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(table.partition)
        .text(f"{folder}/{table.name}")
    )


def read_export(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Read an export with the table's schema, failing on any line that does not conform to it."""
    raise_error_sql = f"raise_error('Not a row of {table.name}: ' || value)"
    lines = (
        spark.read.text(f"{folder}/{table.name}", recursiveFileLookup=True)
        .selectExpr("value", f"{parse_object('value', _VARIANT_RECORD_TYPE)} AS record")
        .selectExpr(
            f"IF({_schema_check_sql(table)}, {_RECORD_AS_STRINGS_SQL}, {raise_error_sql}) AS fields"
        )
    )
    return _cast_to_schema(lines, table)


def read_load_files(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read the files under ``path`` as numbered lines, treating each as one load for ``table``.

    Large files are split into blocks, so line numbers are a running count across a file's blocks.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "xxhash64(_metadata.file_path) AS load_id",
        f"'{table.name}' AS table_name",
        "_metadata.file_modification_time AS submitted_at",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value AS line",
    )
    numbered_lines = with_running(
        lines, ["load_id"], ["position"], F.col("block"), line_no=("sum", "1")
    )
    return conform_to_schema(numbered_lines, LOAD_LINES)


def _schema_check_sql(table: Table) -> str:
    """Build a SQL predicate that checks ``record``, a parsed line, against the table's schema."""
    type_cases = " ".join(
        f"WHEN '{name}' THEN {matches_type('field.value', sql_type)}"
        for name, sql_type in table.columns.items()
    )
    all_fields_valid = f"forall(map_entries(record), field -> CASE field.key {type_cases} ELSE false END)"
    required_checks = (
        f"NOT {is_null_or_missing(f"try_element_at(record, '{name}')")}"
        for name in table.required
    )
    no_duplicate_keys = "size(record) = size(array_distinct(map_keys(record)))"
    return " AND ".join([all_fields_valid, no_duplicate_keys, *required_checks])


def validate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and add a ``verdict`` ('blank', 'good' or 'bad') and parsed ``fields``.

    A good line is a single JSON object with its table's required columns, no unknown or duplicate
    columns, and values of the declared types. ``fields`` is null for all other lines.
    """
    table_cases = " ".join(
        f"WHEN '{table.name}' THEN {_schema_check_sql(table)}"
        for table in STORED_TABLES
    )
    verdict_sql = rf"""CASE WHEN line IS NULL OR line NOT RLIKE r'(?U)\S' THEN 'blank'
                        WHEN CASE table_name {table_cases} END THEN 'good' ELSE 'bad' END"""
    fields_sql = f"IF(verdict = 'good', {_RECORD_AS_STRINGS_SQL}, NULL)"
    return (
        lines.distinct()
        .selectExpr("*", f"{parse_object('line', _VARIANT_RECORD_TYPE)} AS record")
        .selectExpr("*", f"{verdict_sql} AS verdict")
        .selectExpr("* EXCEPT (record)", f"{fields_sql} AS fields")
    )


def summarize_load_status(validated_lines: DataFrame) -> DataFrame:
    """Return one status row per load. A single bad line rejects the entire load."""
    return (
        validated_lines.groupBy(*LOAD_KEY)
        .agg(
            F.expr("count_if(verdict <> 'blank') AS line_count"),
            F.expr("count_if(verdict = 'bad') AS bad_lines"),
            F.expr("min(line_no) FILTER (WHERE verdict = 'bad') AS first_bad_line"),
        )
        .selectExpr(
            "*",
            "IF(bad_lines > 0, 'rejected', 'loaded') AS load_status",
            "IF(bad_lines > 0, 0, line_count) AS rows_loaded",
        )
    )


def extract_accepted_rows(validated_lines: DataFrame, table: Table) -> DataFrame:
    """Return the rows for ``table`` from loads with no bad lines, along with lineage columns."""
    lines = validated_lines.filter(F.col("table_name") == table.name)
    rejected_loads = prepare_for_skew_join(
        lines.filter("verdict = 'bad'").select("load_id").distinct()
    )
    accepted_lines = lines.filter("verdict = 'good'").join(
        rejected_loads, "load_id", "left_anti"
    )
    return _cast_to_schema(accepted_lines, table, "submitted_at", "load_id", "line_no")


def _cast_to_schema(
    valid_lines: DataFrame, table: Table, *passthrough_columns: str
) -> DataFrame:
    def build_cast_sql(field_sql: str, sql_type: str) -> str:
        if sql_type == "timestamp":
            return strict_cast(field_sql, sql_type)
        # Cast via decimal, since an integer may be written as 3.0 or 3e2.
        value_sql = (
            f"CAST({field_sql} AS decimal(19, 0))"
            if sql_type == "bigint"
            else field_sql
        )
        return f"CAST({value_sql} AS {sql_type})"

    cast_exprs = (
        f"{build_cast_sql(f"fields['{name}']", t)} AS {name}"
        for name, t in table.columns.items()
    )
    return valid_lines.selectExpr(*passthrough_columns, *cast_exprs)
