"""Exact ranks, percentiles and shares, computed without sorting a date or channel in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.dates import utc_date
from viewledger.operators.decoding import video_item_fields
from viewledger.operators.groups import top_n_per_group, cumulative_distribution
from viewledger.operators.snapshots import (
    resolve_snapshot_date,
    observed_views,
    video_days,
)
from viewledger.runtime import checkpoint
from viewledger.schemas import VIDEO_DAY_KEY


def top_videos_per_day(analytics: DataFrame, limit: int = 200) -> DataFrame:
    """Return each day's top ``limit`` rows by watch time, ranked from 1."""
    order_by = [F.desc_nulls_last("estimated_minutes_watched"), "video_id"]
    return top_n_per_group(analytics, ["snapshot_date"], order_by, limit).select(
        "snapshot_date", "place", "video_id", "estimated_minutes_watched"
    )


def rank_movers(stats: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Rank all videos by lifetime views and compute the rank change over ``lookback_days``.

    Videos with equal views share a rank.
    """
    latest_date = resolve_snapshot_date(stats)
    snapshot_date = F.col("snapshot_date")
    views = observed_views(
        stats.filter(
            (snapshot_date == latest_date)
            | (snapshot_date == F.date_sub(latest_date, lookback_days))
        )
    )
    ranks = cumulative_distribution(views, ["snapshot_date"], "view_count").selectExpr(
        "snapshot_date",
        "view_count",
        "rows_through_overall - rows_through + 1 AS view_rank",
    )
    previous_rank_col = f"rank_{lookback_days}d_ago"
    return (
        views.join(ranks, ["snapshot_date", "view_count"], "left")
        .withColumn("is_latest", snapshot_date == latest_date)
        .groupBy("video_id")
        .agg(
            F.expr("max(view_count) FILTER (WHERE is_latest) AS view_count"),
            F.expr("max(view_rank) FILTER (WHERE is_latest) AS view_rank"),
            F.expr(
                f"max(view_rank) FILTER (WHERE NOT is_latest) AS {previous_rank_col}"
            ),
        )
        .filter("view_count IS NOT NULL")
        .selectExpr("*", f"{previous_rank_col} - view_rank AS places_gained")
    )


def channel_leaderboards(responses: DataFrame, limit: int = 10) -> DataFrame:
    """Return each channel's most-viewed videos per run date, with their share of channel views."""
    channel_day_key = ["channel_id", "run_date"]
    videos = checkpoint(
        video_item_fields(responses, ["video_id", "title", "view_count"])
        .groupBy("video_id", *channel_day_key)
        .agg(F.max("title").alias("title"), F.max("view_count").alias("view_count"))
    )
    totals = videos.groupBy(*channel_day_key).agg(
        F.count("*").alias("channel_videos"), F.sum("view_count").alias("channel_views")
    )
    return (
        top_n_per_group(
            videos, channel_day_key, [F.desc("view_count"), "video_id"], limit
        )
        .join(totals, channel_day_key)
        .selectExpr(
            *channel_day_key,
            "place",
            "video_id",
            "title",
            "view_count",
            "channel_videos",
            "channel_views",
            "try_divide(100D * view_count, channel_views) AS pct_of_channel",
        )
    )


def view_concentration(traffic: DataFrame) -> DataFrame:
    """Measure how concentrated each day's views are among the top videos.

    Returns the top 1% share, the number of videos that make up 80% of views, and the Gini index.
    """
    video_views = (
        traffic.groupBy(*VIDEO_DAY_KEY)
        .agg(F.sum("views").alias("views"))
        .filter("views > 0")
    )
    distribution = cumulative_distribution(
        video_views, ["snapshot_date"], "views"
    ).selectExpr(
        "*",
        "rows_through_overall AS videos",
        "sum_through_overall AS total_views",
        "(videos + 99) DIV 100 - (videos - rows_through) AS top_places_left",
        "(4 * total_views + 4) DIV 5 - (total_views - sum_through) AS views_short_of_80pct",
    )

    def clamp_row_count(limit_expr: str) -> str:
        return f"greatest(0, least(holders, {limit_expr}))"

    # Tied rows occupy consecutive ranks i ending at rows_through; this sums 2i - n - 1 over them.
    gini_weight = (
        "CAST(holders AS decimal(38, 0)) * (2 * rows_through - holders - videos)"
    )
    rows_in_top_1pct = clamp_row_count("top_places_left")
    rows_for_80pct = clamp_row_count("(views_short_of_80pct + views - 1) DIV views")
    return distribution.groupBy("snapshot_date", "videos", "total_views").agg(
        F.expr(f"sum({rows_in_top_1pct} * views) / total_views AS top_1pct_share"),
        F.expr(f"sum({rows_for_80pct}) AS videos_for_80pct"),
        F.expr(
            f"double(sum({gini_weight} * views)) / (double(videos) * total_views) AS gini"
        ),
    )


def launch_curves(
    metadata: DataFrame, stats: DataFrame, max_age_days: int = 30
) -> DataFrame:
    """Compute mean, median and p90 lifetime views by format and days since publication."""
    group_keys = ["video_type", "age_days"]
    launch_period = (
        video_days(metadata, stats)
        .withColumn("age_days", F.datediff("snapshot_date", utc_date("published_at")))
        .filter(
            F.col("age_days").between(0, max_age_days) & F.col("view_count").isNotNull()
        )
    )

    def percentile_expr(decile: int) -> str:
        condition = f"10 * rows_through >= {decile} * rows_through_overall"
        return f"min(view_count) FILTER (WHERE {condition})"

    return (
        cumulative_distribution(launch_period, group_keys, "view_count")
        .groupBy(*group_keys)
        .agg(
            F.sum("holders").alias("observations"),
            F.expr("sum(holders * view_count) / sum(holders) AS mean_views"),
            F.expr(f"{percentile_expr(5)} AS median_views"),
            F.expr(f"{percentile_expr(9)} AS p90_views"),
        )
    )
