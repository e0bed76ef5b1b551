"""Jobs that publish reports: the daily refresh, backfill verification and health check."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.dates import DayRange
from viewledger.operators.frames import union_by_name
from viewledger.plans.backfill import backfill_period
from viewledger.plans.daily import ActivityPolicy, daily_snapshot
from viewledger.quality import consistency, coverage, health
from viewledger.reports import best_days, standard
from viewledger.runtime import checkpoint, run_concurrently
from viewledger.schemas import (
    ACTIVITY_TABLES,
    ANALYTICS,
    METADATA,
    RUN_LOGS,
    STATS,
    STORED_TABLES,
    TRAFFIC,
    Table,
)
from viewledger.settings import HEALTH_DAYS, JOB_SERVICE, LOOKBACK_DAYS
from viewledger.sources.dataset import empty_dataframe, publish_all
from viewledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Aggregation levels of an activity table summary.
_VIDEO, _DAY, _DAY_AND_SOURCE = range(3)


def standard_reports(
    warehouse: Warehouse, as_of: date | datetime
) -> dict[str, DataFrame]:
    """Return the nine standard reports by name, listing and reading only the needed partitions."""
    latest_days = [warehouse.latest_day(table) for table in STORED_TABLES]
    metadata_day, stats_day, analytics_day, traffic_day = latest_days
    week_before = stats_day and stats_day - timedelta(weeks=1)
    required_days = [day for day in (*latest_days, week_before) if day]
    tables = warehouse.read_by_table(*STORED_TABLES, days=required_days)
    metadata, stats, analytics, traffic = tables.values()
    recent_stats = warehouse.read_latest(STATS, standard.GROWTH_SNAPSHOTS + 1)
    return {
        "latest_overview": standard.latest_overview(metadata, stats, day=metadata_day),
        "top_videos_by_views": standard.top_videos_by_views(
            metadata, stats, day=metadata_day
        ),
        "view_growth": standard.view_growth(stats, metadata, days=7, day=stats_day),
        "format_comparison": standard.format_comparison(
            metadata, stats, day=metadata_day
        ),
        "channel_growth": standard.channel_growth(recent_stats),
        "traffic_breakdown": standard.traffic_breakdown(traffic, day=traffic_day),
        "subscriber_impact": standard.subscriber_impact(
            analytics, metadata, day=analytics_day
        ),
        "watch_time_leaders": standard.watch_time_leaders(
            analytics, metadata, day=analytics_day
        ),
        "recent_uploads": standard.recent_uploads(
            metadata, stats, as_of, day=metadata_day
        ),
    }


def verification_reports(tables: Mapping[Table, DataFrame]) -> dict[str, DataFrame]:
    """Return the post-backfill reports by name: four integrity checks and the best-day reports.

    Each activity table is aggregated eagerly, once, for both its coverage and best-day reports.
    """
    metadata, stats, analytics, traffic = (tables[table] for table in STORED_TABLES)
    summary_jobs = [
        partial(
            _summarize_activity, analytics, ["subscribers_gained", "subscribers_lost"]
        ),
        partial(
            _summarize_activity,
            traffic,
            ["views", "estimated_minutes_watched"],
            by_source=True,
        ),
    ]
    analytics_summary, traffic_summary = run_concurrently(
        analytics.sparkSession, summary_jobs
    )
    is_day_level, is_source_level = (
        F.col("level") == level for level in (_DAY, _DAY_AND_SOURCE)
    )
    return {
        "activity_coverage": coverage.activity_coverage(
            analytics_summary, traffic_summary, weight="day_rows"
        ),
        "daily_row_counts": coverage.daily_row_counts(analytics, traffic),
        "catalog_coverage": coverage.catalog_coverage(metadata, stats),
        "orphan_activity": consistency.orphan_activity(analytics, metadata),
        "best_subscriber_days": best_days.best_subscriber_days(
            analytics_summary.filter(is_day_level)
        ),
        "best_view_days": best_days.best_view_days(
            traffic_summary.filter(is_day_level)
        ),
        "best_watch_days": best_days.best_watch_days(
            traffic_summary.filter(is_day_level)
        ),
        "peak_day_per_source": best_days.peak_day_per_source(
            traffic_summary.filter(is_source_level)
        ),
    }


def _summarize_activity(
    rows: DataFrame, measures: Sequence[str], by_source: bool = False
) -> DataFrame:
    """Aggregate by ``level`` in one scan: video IDs, daily sums and optional daily sums by source.

    Grouping sets would also aggregate and shuffle per-video measures, which no report uses.
    """

    def column_at_levels(name: str, *levels: int) -> Column:
        return F.when(F.col("level").isin(*levels), F.col(name))

    date_levels = [_DAY, _DAY_AND_SOURCE] if by_source else [_DAY]
    levels_by_key = {"video_id": [_VIDEO], "snapshot_date": date_levels}
    if by_source:
        levels_by_key["traffic_source_type"] = [_DAY_AND_SOURCE]
    sums = (
        F.sum(column_at_levels(name, *date_levels)).alias(name) for name in measures
    )
    return checkpoint(
        rows.withColumn("level", F.explode(F.lit([_VIDEO, *date_levels])))
        .groupBy(
            "level",
            *(
                column_at_levels(name, *levels).alias(name)
                for name, levels in levels_by_key.items()
            ),
        )
        .agg(F.count_if(F.col("level") == _DAY).alias("day_rows"), *sums)
    )


def refresh_reports(
    warehouse: Warehouse,
    landing_dir: str,
    report_folder: str,
    as_of: date | datetime,
    days: Sequence[date] | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    policy: ActivityPolicy = ActivityPolicy(),
) -> dict[str, DataFrame]:
    """Load the landed daily runs, then publish the standard reports over the updated tables.

    Activity table load failures are raised only after the reports have been published.
    """
    load_result = daily_snapshot(warehouse, landing_dir, days, lookback_days, policy)
    published = publish_all(
        warehouse.spark, standard_reports(warehouse, as_of), report_folder
    )
    load_result.raise_for_failures()
    return published


def verify_backfill(
    warehouse: Warehouse, responses: DataFrame, period: DayRange, report_folder: str
) -> DataFrame:
    """Backfill a period, publish the verification reports, and return coverage before and after."""
    existing = warehouse.read_by_table(*ACTIVITY_TABLES)
    coverage_before = checkpoint(
        coverage.activity_coverage(existing[ANALYTICS], existing[TRAFFIC])
    )
    backfill_period(warehouse, responses, period)
    reports = verification_reports(warehouse.read_by_table(*STORED_TABLES))
    coverage_after = publish_all(warehouse.spark, reports, report_folder)[
        "activity_coverage"
    ]
    return union_by_name(
        df.selectExpr(
            "table_name",
            f"'{stage}' AS stage",
            "earliest_date",
            "latest_date",
            "days_with_data",
            "expected_days - days_with_data AS missing_days",
            "total_rows",
            "distinct_videos",
        )
        for stage, df in {"before": coverage_before, "after": coverage_after}.items()
    )


def health_check(
    tables: Mapping[Table, DataFrame],
    read_log: Callable[[], DataFrame],
    report_folder: str,
    as_of: date,
    days: int = HEALTH_DAYS,
    service: str = JOB_SERVICE,
) -> dict[str, DataFrame]:
    """Publish the snapshot status and run outcomes of each recent day, with supporting reports.

    Each table only needs its latest partition and those in the lookback window. An unreadable log
    is treated as empty so that the tables are still checked, and ``log_status`` records the error.
    """
    metadata, stats = tables[METADATA], tables[STATS]
    spark, error_message = metadata.sparkSession, None
    try:
        events = checkpoint(health.run_events(read_log(), as_of, days, service))
    except (PySparkException, Py4JJavaError, OSError) as error:
        log.warning("The log cannot be read, so no runs are counted: %s", error)
        error_message = str(error).strip().partition("\n")[0]
        events = health.run_events(
            empty_dataframe(spark, RUN_LOGS), as_of, days, service
        )
    reports = {
        "health_check": health.daily_health(metadata, stats, events, as_of, days),
        "recent_snapshot_counts": health.recent_snapshot_counts(
            metadata, stats, as_of, days
        ),
        "table_freshness": health.table_freshness(tables),
        "recent_run_events": health.latest_events(events),
        "log_status": spark.range(0, 1, 1, 1).select(
            F.lit(error_message is None).alias("is_readable"),
            F.lit(error_message).cast("string").alias("problem"),
        ),
    }
    return publish_all(spark, reports, report_folder)
