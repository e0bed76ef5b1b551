"""Predefined queries that expose intermediate job steps: decoded responses and selected snapshots."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewledger.functions.durations import with_duration
from viewledger.operators import decoding, snapshots
from viewledger.operators.frames import union_by_name
from viewledger.operators.responses import IS_NOT_OK, request_outcomes
from viewledger.operators.runs import DailyRuns, error_messages, number_errors
from viewledger.runtime import run_concurrently
from viewledger.schemas import (
    ACTIVITY_TABLES,
    ANALYTICS,
    METADATA,
    RESPONSES,
    STATS,
    TRAFFIC,
)
from viewledger.settings import AS_OF, HEALTH_DAYS
from viewledger.sources.dataset import read_latest_partitions, read_table, read_tables
from viewledger.sources.snapshot import Snapshot


def _runs_with_ids_only(spark: SparkSession, data_dir: str) -> DailyRuns:
    return DailyRuns(read_table(spark, data_dir, RESPONSES), item_fields=["video_id"])


def playlist_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video ids from every landed playlist page."""
    return decoding.playlist_video_ids(read_table(spark, data_dir, RESPONSES))


def parse_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every landed duration string into seconds, a display string and a video format."""
    return decoding.duration_counts(read_table(spark, data_dir, RESPONSES))


def flatten_video_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every landed video item into a typed row."""
    return decoding.flat_video_items(read_table(spark, data_dir, RESPONSES))


def video_report_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every landed video report into typed rows."""
    return decoding.video_report_rows(read_table(spark, data_dir, RESPONSES))


def traffic_report_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every landed traffic report into typed rows."""
    return decoding.traffic_report_rows(read_table(spark, data_dir, RESPONSES))


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed and malformed requests, each with its latest response body."""
    return request_outcomes(read_table(spark, data_dir, RESPONSES)).filter(IS_NOT_OK)


def listed_video_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that daily runs load (those listed by an 'ok' run), with their channel."""
    items = DailyRuns(read_table(spark, data_dir, RESPONSES)).items()
    return with_duration(items).drop("duration_text")


def listed_video_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analytics rows that daily runs load, with their channel and run date."""
    return _runs_with_ids_only(spark, data_dir).activity(ANALYTICS).rows


def activity_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed and malformed reports, numbered within each daily run."""
    runs = _runs_with_ids_only(spark, data_dir)
    activity = run_concurrently(
        spark, (partial(runs.activity, table) for table in ACTIVITY_TABLES)
    )
    return number_errors(union_by_name(map(error_messages, activity)))


def unreturned_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed videos with no matching item, and items that appear in no playlist."""
    return _runs_with_ids_only(spark, data_dir).unmatched_ids()


def latest_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metadata snapshot."""
    return Snapshot.latest(spark, data_dir, METADATA).read(METADATA)


def earlier_stats(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Return the stats snapshot from exactly ``days`` days before the latest one."""
    return Snapshot.latest(spark, data_dir, STATS).read(STATS, days_back=[days])


def recent_traffic(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the traffic rows dated five days before ``as_of`` or later."""
    traffic = read_latest_partitions(
        spark, data_dir, TRAFFIC, since=as_of - timedelta(HEALTH_DAYS)
    )
    return snapshots.recent_snapshots(traffic, as_of, HEALTH_DAYS)


def latest_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video ids in the current catalog, for which a backfill loads traffic."""
    return latest_metadata(spark, data_dir).select("video_id").distinct()


def described_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join video stats to same-day metadata, with one row per video and date."""
    return snapshots.video_days(*read_tables(spark, data_dir, METADATA, STATS))
