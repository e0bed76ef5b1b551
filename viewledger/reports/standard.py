"""The nine standard reports.

Each report uses the latest date in its first table unless ``day`` is given. Joins on ``video_id``
keep standard many-to-many semantics. However, each side is first pre-aggregated or pruned to its
top rows per video, so duplicate keys in both tables do not cause a join explosion.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.durations import FULL_LENGTH, SHORT
from viewledger.operators.groups import top_n_per_group
from viewledger.operators.snapshots import (
    resolve_snapshot_date,
    filter_by_date,
    filter_recent_by_timestamp,
)

GROWTH_SNAPSHOTS = 14


def _aggregate_joined_stats(
    metadata: DataFrame, stats: DataFrame, counter_cols: Sequence[str], day: date | None
) -> DataFrame:
    """Return the joined row count and each counter's sum and non-null count per video and type."""
    snapshot_date = resolve_snapshot_date(metadata, day)
    metadata_counts = (
        filter_by_date(metadata, snapshot_date)
        .groupBy("video_id", "snapshot_date", "video_type")
        .count()
    )
    stats_agg = (
        filter_by_date(stats, snapshot_date)
        .groupBy("video_id")
        .agg(
            F.count("*").alias("pairs"),
            *(F.sum(name).alias(f"{name}_sum") for name in counter_cols),
            *(F.count(name).alias(f"{name}_values") for name in counter_cols),
        )
    )
    return metadata_counts.join(stats_agg, "video_id").selectExpr(
        "snapshot_date",
        "video_type",
        *(f"count * {c} AS {c}" for c in stats_agg.columns[1:]),
    )


def _top_n_candidates(
    df: DataFrame, limit: int, metric_col: str | None = None
) -> DataFrame:
    """Keep the top ``limit`` rows per video, ordered by ``metric_col`` and then by all columns."""
    order_by = [F.desc_nulls_last(metric_col)] if metric_col else []
    order_by += [F.asc_nulls_last(name) for name in df.columns if name != "video_id"]
    return top_n_per_group(df, ["video_id"], order_by, limit).drop("place")


def _join_metadata(
    df: DataFrame,
    metadata: DataFrame,
    snapshot_date: Column,
    columns: Sequence[str],
    limit: int,
) -> DataFrame:
    snapshot_metadata = filter_by_date(metadata, snapshot_date).select(
        "video_id", *columns
    )
    return df.join(_top_n_candidates(snapshot_metadata, limit), "video_id")


def _top_n(
    df: DataFrame, metric_col: str, columns: Sequence[str], limit: int
) -> DataFrame:
    """Return the top rows by ``metric_col``, breaking ties by video_id and then ``columns``."""
    tiebreakers = (F.asc_nulls_last(name) for name in ("video_id", *columns))
    return (
        df.orderBy(F.desc_nulls_last(metric_col), *tiebreakers)
        .limit(limit)
        .select(*columns)
    )


def latest_overview(
    metadata: DataFrame, stats: DataFrame, day: date | None = None
) -> DataFrame:
    """Return one row of totals: videos, shorts, full-length videos, views and likes."""
    return (
        _aggregate_joined_stats(metadata, stats, ["view_count", "like_count"], day)
        .groupBy("snapshot_date")
        .agg(
            F.sum("pairs").alias("total_videos"),
            F.expr(f"sum(IF(video_type = '{SHORT}', pairs, 0)) AS shorts"),
            F.expr(f"sum(IF(video_type = '{FULL_LENGTH}', pairs, 0)) AS full_length"),
            F.sum("view_count_sum").alias("total_views"),
            F.sum("like_count_sum").alias("total_likes"),
        )
    )


def top_videos_by_views(
    metadata: DataFrame, stats: DataFrame, limit: int = 10, day: date | None = None
) -> DataFrame:
    """Return the top videos by views, with their like and comment counts."""
    snapshot_date = resolve_snapshot_date(metadata, day)
    metadata_cols = ["title", "video_type", "duration_formatted"]
    counter_cols = ["view_count", "like_count", "comment_count"]
    candidates_df = _top_n_candidates(
        filter_by_date(stats, snapshot_date).select("video_id", *counter_cols),
        limit,
        "view_count",
    )
    joined_df = _join_metadata(
        candidates_df, metadata, snapshot_date, metadata_cols, limit
    )
    return _top_n(joined_df, "view_count", [*metadata_cols, *counter_cols], limit)


def top_videos_brief(
    metadata: DataFrame, stats: DataFrame, limit: int = 10, day: date | None = None
) -> DataFrame:
    """Return ``top_videos_by_views`` with a subset of its columns."""
    report_df = top_videos_by_views(metadata, stats, limit, day)
    return report_df.select("title", "video_type", "view_count", "like_count")


def view_growth(
    stats: DataFrame,
    metadata: DataFrame,
    days: int = 7,
    limit: int = 10,
    day: date | None = None,
) -> DataFrame:
    """Return the top videos by views gained since the snapshot exactly ``days`` days earlier.

    A missing baseline defaults to 0, so a new video's lifetime views count as growth.
    """
    snapshot_date = resolve_snapshot_date(stats, day)
    baseline_col = f"views_{days}d_ago"
    current_df = filter_by_date(stats, snapshot_date).selectExpr(
        "video_id", "view_count AS current_views"
    )
    baseline_df = filter_by_date(stats, F.date_sub(snapshot_date, days)).selectExpr(
        "video_id", f"coalesce(view_count, 0) AS {baseline_col}"
    )
    metadata_cols = ["title", "video_type"]
    candidates_df = _top_n_candidates(current_df, limit, "current_views")
    growth_df = (
        _join_metadata(candidates_df, metadata, snapshot_date, metadata_cols, limit)
        .join(_top_n_candidates(baseline_df, limit), "video_id", "left")
        .fillna({baseline_col: 0})
        .withColumn("views_gained", F.col("current_views") - F.col(baseline_col))
    )
    output_cols = [*metadata_cols, "current_views", baseline_col, "views_gained"]
    return _top_n(growth_df, "views_gained", output_cols, limit)


def format_comparison(
    metadata: DataFrame, stats: DataFrame, day: date | None = None
) -> DataFrame:
    """Return average views, likes and comments, and the views-per-like ratio, by video type."""
    counter_cols = ["view_count", "like_count", "comment_count"]
    avg_views, avg_likes, avg_comments = (
        f"try_divide(sum({c}_sum), sum({c}_values))" for c in counter_cols
    )
    return (
        _aggregate_joined_stats(metadata, stats, counter_cols, day)
        .groupBy("video_type")
        .agg(
            F.sum("pairs").alias("video_count"),
            F.expr(f"round({avg_views}) AS avg_views"),
            F.expr(f"round({avg_likes}) AS avg_likes"),
            F.expr(f"round({avg_comments}, 1) AS avg_comments"),
            F.expr(f"round(try_divide({avg_views}, {avg_likes}), 1) AS views_per_like"),
        )
    )


def format_comparison_brief(
    metadata: DataFrame, stats: DataFrame, day: date | None = None
) -> DataFrame:
    """Return ``format_comparison`` with a subset of its columns."""
    report_df = format_comparison(metadata, stats, day)
    return report_df.selectExpr(
        "video_type", "video_count AS videos", "avg_views", "avg_likes"
    )


def channel_growth(
    stats: DataFrame, num_snapshots: int = GROWTH_SNAPSHOTS
) -> DataFrame:
    """Return total views, total likes and the view delta for each of the latest snapshots.

    ``stats`` only needs to contain the latest ``num_snapshots + 1`` dates.
    """
    deltas_sql = f"""transform(slice(days, 1, {num_snapshots:d}), (day, n) -> struct(
        day.snapshot_date AS snapshot_date,
        day.total_views AS total_views,
        day.total_likes AS total_likes,
        day.total_views - get(days, n + 1).total_views AS daily_view_delta))"""
    return (
        stats.groupBy("snapshot_date")
        .agg(
            F.sum("view_count").alias("total_views"),
            F.sum("like_count").alias("total_likes"),
        )
        .orderBy(F.desc("snapshot_date"))
        .limit(num_snapshots + 1)
        .agg(F.sort_array(F.collect_list(F.struct("*")), asc=False).alias("days"))
        .selectExpr(f"inline({deltas_sql})")
    )


def channel_growth_brief(
    stats: DataFrame, num_snapshots: int = GROWTH_SNAPSHOTS
) -> DataFrame:
    """Return ``channel_growth`` with a subset of its columns."""
    report_df = channel_growth(stats, num_snapshots)
    return report_df.selectExpr(
        "snapshot_date", "total_views", "daily_view_delta AS daily_delta"
    )


def traffic_breakdown(traffic: DataFrame, day: date | None = None) -> DataFrame:
    """Return views, watch minutes and view share per traffic source, by views descending."""
    snapshot_df = filter_by_date(traffic, resolve_snapshot_date(traffic, day))
    overall_views = snapshot_df.agg(F.sum("views")).scalar()
    pct_of_views = F.try_divide(F.col("total_views") * 100.0, overall_views)
    return (
        snapshot_df.groupBy("traffic_source_type")
        .agg(
            F.sum("views").alias("total_views"),
            F.round(F.sum("estimated_minutes_watched"), 1).alias("total_watch_minutes"),
        )
        .withColumn("pct_of_views", F.round(pct_of_views, 1))
        .orderBy(
            F.desc_nulls_last("total_views"), F.asc_nulls_last("traffic_source_type")
        )
    )


def subscriber_impact(
    analytics: DataFrame, metadata: DataFrame, limit: int = 10, day: date | None = None
) -> DataFrame:
    """Return a day's top videos by net subscribers (gained minus lost)."""
    snapshot_date = resolve_snapshot_date(analytics, day)
    activity_df = filter_by_date(analytics, snapshot_date).selectExpr(
        "video_id",
        "subscribers_gained",
        "subscribers_lost",
        "subscribers_gained - subscribers_lost AS net_subscribers",
        "round(estimated_minutes_watched, 1) AS watch_minutes",
    )
    metadata_cols = ["title", "video_type"]
    candidates_df = _top_n_candidates(activity_df, limit, "net_subscribers")
    joined_df = _join_metadata(
        candidates_df, metadata, snapshot_date, metadata_cols, limit
    )
    return _top_n(
        joined_df, "net_subscribers", [*metadata_cols, *activity_df.columns[1:]], limit
    )


def watch_time_leaders(
    analytics: DataFrame, metadata: DataFrame, limit: int = 10, day: date | None = None
) -> DataFrame:
    """Return a day's top videos by unrounded watch minutes, with retention metrics."""
    snapshot_date = resolve_snapshot_date(analytics, day)
    activity_df = filter_by_date(analytics, snapshot_date).selectExpr(
        "video_id",
        "estimated_minutes_watched",
        "round(estimated_minutes_watched, 1) AS watch_minutes",
        "round(average_view_percentage, 1) AS avg_view_pct",
        "round(average_view_duration_seconds) AS avg_view_duration_sec",
    )
    metadata_cols = ["title", "video_type", "duration_formatted"]
    candidates_df = _top_n_candidates(activity_df, limit, "estimated_minutes_watched")
    joined_df = _join_metadata(
        candidates_df, metadata, snapshot_date, metadata_cols, limit
    )
    return _top_n(
        joined_df,
        "estimated_minutes_watched",
        [*metadata_cols, *activity_df.columns[2:]],
        limit,
    )


def recent_uploads(
    metadata: DataFrame,
    stats: DataFrame,
    as_of: date | datetime,
    days: int = 30,
    day: date | None = None,
) -> DataFrame:
    """Return all videos published since ``days`` days before ``as_of``, newest first."""
    snapshot_date = resolve_snapshot_date(metadata, day)
    return (
        filter_recent_by_timestamp(
            filter_by_date(metadata, snapshot_date), "published_at", as_of, days
        )
        .join(filter_by_date(stats, snapshot_date), "video_id")
        .select(
            "title",
            "video_type",
            "published_at",
            "duration_formatted",
            "view_count",
            "like_count",
        )
        .orderBy(F.desc("published_at"), "title", "view_count")
    )
