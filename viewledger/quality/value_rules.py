"""Validate stored values against their documented domains."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.dates import utc_date
from viewledger.functions.durations import video_type
from viewledger.operators.frames import measure_tables
from viewledger.runtime import run_concurrently
from viewledger.schemas import METADATA, UNREPORTED_METRICS, VIDEO_DAY_KEY, Table
from viewledger.sources.dataset import publish


def get_value_rules(table: Table) -> dict[str, Column]:
    """Map each rule name to its violation condition. Nulls violate only ``missing_value``."""
    non_null_cols = [name for name in table.columns if name not in UNREPORTED_METRICS]
    rules = {
        "missing_value": F.expr(
            " OR ".join(f"{name} IS NULL" for name in non_null_cols)
        )
    }
    if table is METADATA:
        rules["type_mismatch"] = F.col("video_type") != video_type("duration_seconds")
        rules["published_later"] = utc_date("published_at") > F.col("snapshot_date")
    else:
        numeric_cols = [
            name
            for name, dtype in table.columns.items()
            if dtype in ("bigint", "double")
        ]
        rules["negative_value"] = F.expr(
            " OR ".join(f"{name} < 0" for name in numeric_cols)
        )
    return rules


def find_rule_violations(table: Table, df: DataFrame) -> DataFrame:
    """Return rows that violate any rule, with all violated rules listed in ``rule_names``."""
    violated_rules = [
        F.when(condition, name) for name, condition in get_value_rules(table).items()
    ]
    invalid_df = df.filter(F.coalesce(*violated_rules).isNotNull())
    return invalid_df.withColumn(
        "rule_names", F.array_compact(F.array(*violated_rules))
    )


def quarantine_violations(
    table_dfs: Mapping[Table, DataFrame], output_dir: str
) -> DataFrame:
    """Write invalid rows to quarantine tables and return counts per table, rule and date."""
    write_actions = [
        partial(
            publish,
            find_rule_violations(table, df),
            output_dir,
            f"{table.name}_quarantine",
        )
        for table, df in table_dfs.items()
    ]
    spark = next(iter(table_dfs.values())).sparkSession
    quarantined_dfs = dict(zip(table_dfs, run_concurrently(spark, write_actions)))
    rule_name = F.explode("rule_names").alias("rule_name")
    violations_df = measure_tables(
        quarantined_dfs, lambda _, df: df.select(*VIDEO_DAY_KEY, rule_name)
    )
    return violations_df.groupBy("table_name", "rule_name", "snapshot_date").agg(
        F.count("*").alias("bad_rows"), F.count_distinct("video_id").alias("bad_videos")
    )
