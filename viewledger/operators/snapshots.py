"""Filter, deduplicate and join daily snapshots.

The stored tables have no uniqueness constraint, so a video may have duplicate rows on a date.
Where duplicates should count once, they are aggregated before any window or join. This leaves at
most one row per video and date, which bounds the size of every per-video window partition.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewledger.functions.dates import to_timestamp, utc_date
from viewledger.operators.frames import distinct_values
from viewledger.schemas import METADATA, STATS, VIDEO_DAY_KEY
from viewledger.settings import LOOKBACK_DAYS


def resolve_snapshot_date(df: DataFrame, day: date | None = None) -> Column:
    """Return ``day``, defaulting to the latest snapshot date. Passing it avoids a table scan."""
    return F.lit(day) if day else df.agg(F.max("snapshot_date")).scalar()


def filter_by_date(df: DataFrame, day: Column | date) -> DataFrame:
    return df.filter(F.col("snapshot_date") == day)


def filter_by_dates(df: DataFrame, days: Iterable[date]) -> DataFrame:
    return df.filter(F.col("snapshot_date").isin(list(days)))


def latest_snapshot(df: DataFrame, days_back: int = 0) -> DataFrame:
    """Return the latest snapshot, or the one from exactly ``days_back`` days before it."""
    return filter_by_date(df, F.date_sub(resolve_snapshot_date(df), days_back))


def latest_video_ids(metadata: DataFrame) -> DataFrame:
    """Return the current catalog: the distinct video ids in the latest snapshot."""
    return latest_snapshot(metadata).select("video_id").distinct()


def recent_snapshots(df: DataFrame, as_of: date, days: int) -> DataFrame:
    """Return the rows dated ``days`` days before ``as_of`` or later."""
    return df.filter(F.col("snapshot_date") >= as_of - timedelta(days))


def filter_recent_by_timestamp(
    df: DataFrame, column: str, as_of: date | datetime, days: int
) -> DataFrame:
    """Return the rows whose timestamp is ``days`` days before ``as_of`` or later."""
    return df.filter(F.col(column) >= to_timestamp(as_of) - timedelta(days))


def distinct_dates(df: DataFrame) -> DataFrame:
    """Return the distinct snapshot dates. With at most one row per day, they are safe to broadcast."""
    return df.select("snapshot_date").distinct()


def collect_dates(df: DataFrame) -> list[date]:
    """Collect the distinct snapshot dates into a sorted list."""
    return distinct_values(df, "snapshot_date")


def deduplicate_video_days(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by video and date, keeping each column's maximum non-null value."""
    return df.groupBy(*VIDEO_DAY_KEY).agg(
        *(F.expr(f"max({name}) AS {name}") for name in columns)
    )


def video_days(metadata: DataFrame, stats: DataFrame) -> DataFrame:
    """Deduplicate metadata and stats, then inner join them on video and date."""
    deduped_metadata = deduplicate_video_days(
        metadata, *(c for c in METADATA.columns if c not in VIDEO_DAY_KEY)
    )
    deduped_stats = deduplicate_video_days(
        stats, *(c for c in STATS.columns if c not in VIDEO_DAY_KEY)
    )
    return deduped_metadata.join(deduped_stats, list(VIDEO_DAY_KEY))


def observed_views(stats: DataFrame) -> DataFrame:
    """Return the lifetime view count per video and date, excluding nulls."""
    return deduplicate_video_days(stats.filter("view_count IS NOT NULL"), "view_count")


def video_date_window() -> WindowSpec:
    """Return a window partitioned by video and ordered by snapshot date."""
    return Window.partitionBy("video_id").orderBy("snapshot_date")


def day_range_window(start: int, end: int, of: str = "video_id") -> WindowSpec:
    """Return a window partitioned by ``of``, spanning calendar day offsets ``start`` through ``end``."""
    return (
        Window.partitionBy(of)
        .orderBy(F.unix_date("snapshot_date"))
        .rangeBetween(start, end)
    )


def diff_from_previous(column: str) -> Column:
    """Return the change in ``column`` since the video's previous row."""
    return F.col(column) - F.lag(column).over(video_date_window())


def days_since_previous() -> Column:
    return F.datediff("snapshot_date", F.lag("snapshot_date").over(video_date_window()))


def latest_value(expr: str) -> Column:
    """Return an aggregate for the maximum non-null value of ``expr`` on the group's latest date."""
    return F.expr(f"max(struct(snapshot_date, {expr} AS value)).value")


def publication_date() -> Column:
    """Return an aggregate for the earliest known publication date in a video's metadata."""
    return utc_date("min(published_at)")


def activity_date(first_daily_run: date, lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Return the date on which a row's activity occurred.

    Backfills store rows under the activity date; daily runs store them under the later run date.
    """
    snapshot_date = F.col("snapshot_date")
    return F.when(snapshot_date < first_daily_run, snapshot_date).otherwise(
        F.date_sub(snapshot_date, lookback_days)
    )
