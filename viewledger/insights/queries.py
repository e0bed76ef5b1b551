"""Query entry points that run each analysis on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewledger.insights import audience, catalog, channels, growth, rankings, tags
from viewledger.runtime import new_scratch_path
from viewledger.schemas import (
    ANALYTICS,
    METADATA,
    PLAYLISTS,
    RESPONSES,
    STATS,
    STORED_TABLES,
    TRAFFIC,
)
from viewledger.settings import FIRST_DAILY_RUN_DATE
from viewledger.sources.dataset import (
    publish,
    read_latest_partitions,
    read_table,
    read_tables,
)
from viewledger.sources.snapshot import Snapshot


def daily_video_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's counter deltas between consecutive snapshots."""
    return growth.daily_video_deltas(read_table(spark, data_dir, STATS))


def fill_snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's lifetime views as a gap-filled daily series."""
    return growth.fill_snapshot_gaps(read_table(spark, data_dir, STATS))


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week view growth, adjusted for videos entering or leaving the catalog."""
    return growth.weekly_growth(read_table(spark, data_dir, STATS))


def title_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views gained in the week before and after each title change."""
    return growth.title_change_impact(*read_tables(spark, data_dir, METADATA, STATS))


def rolling_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's trailing 7-day and 28-day watch time and 28-day net subscribers."""
    return audience.rolling_watch_time(read_table(spark, data_dir, ANALYTICS))


def view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a video's views spike above its trailing baseline."""
    return audience.view_spikes(read_table(spark, data_dir, TRAFFIC))


def video_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per video over its full activity history."""
    return audience.video_lifetime_summary(
        *read_tables(spark, data_dir, ANALYTICS, TRAFFIC)
    )


def traffic_mix_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly traffic source mix for shorts and full-length videos."""
    return audience.traffic_mix_by_format(
        *read_tables(spark, data_dir, TRAFFIC, METADATA)
    )


def retention_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by duration band, weighted by views."""
    tables = read_tables(spark, data_dir, ANALYTICS, TRAFFIC, METADATA)
    return audience.retention_by_duration(*tables)


def uploads_and_subscribers(
    spark: SparkSession, data_dir: str, first_daily_run: date = FIRST_DAILY_RUN_DATE
) -> DataFrame:
    """Return daily net subscribers, watch time and upload counts."""
    analytics, metadata = read_tables(spark, data_dir, ANALYTICS, METADATA)
    return audience.uploads_and_subscribers(analytics, metadata, first_daily_run)


def metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 table of video versions and their validity ranges."""
    history = catalog.metadata_history(read_table(spark, data_dir, METADATA))
    return publish(history, new_scratch_path(spark), "metadata_history")


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the videos added, removed or returned between consecutive snapshots."""
    return catalog.catalog_changes(read_table(spark, data_dir, METADATA))


def activity_nearest_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each analytics row with its video's title and format using an as-of join."""
    return catalog.activity_nearest_metadata(
        *read_tables(spark, data_dir, ANALYTICS, METADATA)
    )


def video_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a date-partitioned fact table with one row per video and day."""
    facts = catalog.video_daily_facts(*read_tables(spark, data_dir, *STORED_TABLES))
    return publish(facts, new_scratch_path(spark), "video_daily_facts", "snapshot_date")


def category_format_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily video counts, views and engagement by category and format, with subtotals."""
    return catalog.category_format_rollup(
        *read_tables(spark, data_dir, METADATA, STATS)
    )


def top_videos_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 200 videos by watch time."""
    return rankings.top_videos_per_day(read_table(spark, data_dir, ANALYTICS))


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's rank by lifetime views and its seven-day rank change."""
    return rankings.rank_movers(read_latest_partitions(spark, data_dir, STATS, dates=8))


def channel_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's ten most-viewed videos per run date, from raw API responses."""
    return rankings.channel_leaderboards(read_table(spark, data_dir, RESPONSES))


def view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each day's views are among the top videos."""
    return rankings.view_concentration(read_table(spark, data_dir, TRAFFIC))


def launch_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each format's view growth over the first thirty days after publication."""
    return rankings.launch_curves(*read_tables(spark, data_dir, METADATA, STATS))


def tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video counts, views and likes per tag in the latest snapshot."""
    snapshot = Snapshot.latest(spark, data_dir, METADATA)
    return tags.tag_performance(snapshot.read(METADATA), snapshot.read(STATS))


def tag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tags into topics by co-occurrence."""
    return tags.tag_topics(read_latest_partitions(spark, data_dir, METADATA))


def channel_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's daily views, watch time, net subscribers and top traffic source."""
    tables = read_tables(spark, data_dir, PLAYLISTS, STATS, ANALYTICS, TRAFFIC)
    return channels.channel_daily_summary(*tables)
