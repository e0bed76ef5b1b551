"""Per-channel history. The stored tables have no channel ID, so it is looked up from playlists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.frames import union_by_name
from viewledger.operators.snapshots import deduplicate_video_days
from viewledger.schemas import VIDEO_DAY_KEY

TOTAL_COLUMNS = (
    "videos total_views total_likes watch_minutes net_subscribers traffic_views".split()
)


def channel_daily_summary(
    playlists: DataFrame, stats: DataFrame, analytics: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Summarize counters, watch time, net subscribers and top source per channel and snapshot date.

    A video counts once for every channel that lists it, and under a null channel if none does.
    Rows are deduplicated before the join, keeping the maximum of each value.
    """
    channel_videos = playlists.selectExpr(
        "channel_id", "explode(video_ids) AS video_id"
    ).distinct()
    daily_stats = deduplicate_video_days(stats, "view_count", "like_count").selectExpr(
        *VIDEO_DAY_KEY,
        "1 AS videos",
        "view_count AS total_views",
        "like_count AS total_likes",
    )
    daily_analytics = deduplicate_video_days(
        analytics, "estimated_minutes_watched", "subscribers_gained", "subscribers_lost"
    ).selectExpr(
        *VIDEO_DAY_KEY,
        "estimated_minutes_watched AS watch_minutes",
        "coalesce(subscribers_gained, 0) - coalesce(subscribers_lost, 0) AS net_subscribers",
    )
    daily_traffic = traffic.groupBy(
        *VIDEO_DAY_KEY, F.col("traffic_source_type").alias("source")
    ).agg(F.max("views").alias("traffic_views"))
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in TOTAL_COLUMNS
    ]
    top_source_expr = "min(IF(source IS NULL, NULL, struct(-traffic_views AS negated_views, source))).source"
    return (
        union_by_name([daily_stats, daily_analytics, daily_traffic])
        .join(channel_videos, "video_id", "left")
        .groupBy("channel_id", "snapshot_date", "source")
        .agg(*sum_exprs)
        .groupBy("channel_id", "snapshot_date")
        .agg(*sum_exprs, F.expr(top_source_expr).alias("top_source"))
    )
