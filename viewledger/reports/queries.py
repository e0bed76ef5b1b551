"""Reports exposed as built-in queries over a data directory."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewledger.reports import best_days, standard
from viewledger.schemas import ANALYTICS, METADATA, STATS, TRAFFIC, Table
from viewledger.settings import AS_OF
from viewledger.sources.dataset import read_latest_partitions, read_table
from viewledger.sources.snapshot import Snapshot


def _run_on_latest_date(
    report_fn: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    *tables: Table
) -> DataFrame:
    """Run a report on the first table's latest date, reading only that partition of each table."""
    snapshot = Snapshot.latest(spark, data_dir, tables[0])
    return report_fn(*map(snapshot.read, tables), day=snapshot.day)


def latest_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video counts by format, total views and total likes for the latest snapshot."""
    return _run_on_latest_date(
        standard.latest_overview, spark, data_dir, METADATA, STATS
    )


def top_videos_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 videos by views in the latest snapshot."""
    return _run_on_latest_date(
        standard.top_videos_by_views, spark, data_dir, METADATA, STATS
    )


def top_videos_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 videos by views, with views and likes as the only metrics."""
    return _run_on_latest_date(
        standard.top_videos_brief, spark, data_dir, METADATA, STATS
    )


def view_growth(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Return the top 10 videos by views gained over the last ``days`` days."""
    snapshot = Snapshot.latest(spark, data_dir, STATS)
    stats = snapshot.read(STATS, days_back=(0, days))
    return standard.view_growth(stats, snapshot.read(METADATA), days, day=snapshot.day)


def format_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shorts with full-length videos in the latest snapshot."""
    return _run_on_latest_date(
        standard.format_comparison, spark, data_dir, METADATA, STATS
    )


def format_comparison_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shorts with full-length videos on average views and likes only."""
    return _run_on_latest_date(
        standard.format_comparison_brief, spark, data_dir, METADATA, STATS
    )


def channel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and view deltas for the latest 14 snapshots."""
    stats = read_latest_partitions(
        spark, data_dir, STATS, standard.GROWTH_SNAPSHOTS + 1
    )
    return standard.channel_growth(stats)


def channel_growth_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total views and view deltas for the latest 14 snapshots, omitting likes."""
    stats = read_latest_partitions(
        spark, data_dir, STATS, standard.GROWTH_SNAPSHOTS + 1
    )
    return standard.channel_growth_brief(stats)


def traffic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's views by traffic source."""
    return _run_on_latest_date(standard.traffic_breakdown, spark, data_dir, TRAFFIC)


def subscriber_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 videos by net subscribers gained on the latest activity date."""
    return _run_on_latest_date(
        standard.subscriber_impact, spark, data_dir, ANALYTICS, METADATA
    )


def watch_time_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 videos by watch time on the latest activity date."""
    return _run_on_latest_date(
        standard.watch_time_leaders, spark, data_dir, ANALYTICS, METADATA
    )


def recent_uploads(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return videos published in the last 30 days, with their views and likes."""
    report_fn = partial(standard.recent_uploads, as_of=as_of)
    return _run_on_latest_date(report_fn, spark, data_dir, METADATA, STATS)


def best_subscriber_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 days by net subscriber growth."""
    return best_days.best_subscriber_days(read_table(spark, data_dir, ANALYTICS))


def best_view_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 days by views."""
    return best_days.best_view_days(read_table(spark, data_dir, TRAFFIC))


def best_watch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 days by watch time."""
    return best_days.best_watch_days(read_table(spark, data_dir, TRAFFIC))


def peak_day_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traffic source's top day by views."""
    return best_days.peak_day_per_source(read_table(spark, data_dir, TRAFFIC))


def traffic_per_day_and_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, watch minutes and minutes per view by date and traffic source."""
    return best_days.aggregate_daily_traffic(
        read_table(spark, data_dir, TRAFFIC), "traffic_source_type"
    )
