"""Data quality checks exposed as built-in queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewledger.quality import consistency, fetches, health, value_rules
from viewledger.runtime import new_scratch_path
from viewledger.schemas import (
    ANALYTICS,
    METADATA,
    RESPONSES,
    RUN_LOGS,
    STATS,
    STORED_TABLES,
    TRAFFIC,
)
from viewledger.settings import AS_OF
from viewledger.sources.dataset import (
    read_by_table,
    read_latest_partitions,
    read_table,
    read_tables,
)


def orphan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent analytics rows with no metadata for the same date."""
    return consistency.orphan_activity(
        *read_tables(spark, data_dir, ANALYTICS, METADATA)
    )


def traffic_without_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all traffic rows whose video has no metadata for the same date."""
    return consistency.without_metadata(
        *read_tables(spark, data_dir, TRAFFIC, METADATA)
    )


def cross_table_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (video, date) keys present in one table but missing from its related table."""
    return consistency.cross_table_consistency(
        read_by_table(spark, data_dir, *STORED_TABLES)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that violate a table's grain, as exact duplicates or conflicting rows."""
    return consistency.duplicate_keys(read_by_table(spark, data_dir, *STORED_TABLES))


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots where a cumulative counter is below its previous maximum."""
    return consistency.counter_regressions(read_table(spark, data_dir, STATS))


def views_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each video's view count increases against its traffic source views."""
    return consistency.views_reconciliation(
        *read_tables(spark, data_dir, STATS, TRAFFIC)
    )


def value_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with invalid values and return violation counts per rule and date."""
    table_dfs = read_by_table(spark, data_dir, *STORED_TABLES)
    return value_rules.quarantine_violations(table_dfs, new_scratch_path(spark))


def recent_snapshot_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return row counts for each recent date in the metadata and stats tables."""
    return health.recent_snapshot_counts(
        *read_tables(spark, data_dir, METADATA, STATS), as_of
    )


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date in each of the four stored tables."""
    return health.table_freshness(
        {t: read_latest_partitions(spark, data_dir, t) for t in STORED_TABLES}
    )


def recent_run_events(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the daily job's 10 most recent start, completion and failure events."""
    return health.latest_events(
        health.run_events(read_table(spark, data_dir, RUN_LOGS), as_of)
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the daily job's run history from its logs."""
    return health.run_history(read_table(spark, data_dir, RUN_LOGS))


def api_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return API calls, retries and quota usage per channel and day."""
    return fetches.api_quota_usage(read_table(spark, data_dir, RESPONSES))


def playlist_page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landed playlist is complete by following its page tokens."""
    return fetches.playlist_page_chain(read_table(spark, data_dir, RESPONSES))
