"""General-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame

from viewledger.schemas import Table


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_values(df: DataFrame, column: Column | str) -> list:
    """Collect a column's sorted distinct values. Use only for low-cardinality partition columns."""
    return sorted(value for (value,) in df.select(column).distinct().collect())


def measure_tables(
    tables: Mapping[Table, DataFrame], measure: Callable[[Table, DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``measure`` to each table and union the results, with a leading table_name column."""
    return union_by_name(
        measure(table, df).selectExpr(f"'{table.name}' AS table_name", "*")
        for table, df in tables.items()
    )
