"""Traffic source and retention metrics. Activity data is sparse: inactive days have no rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.dates import week_start
from viewledger.functions.durations import SHORT
from viewledger.operators.frames import union_by_name
from viewledger.operators.snapshots import (
    activity_date,
    day_range_window,
    latest_value,
    publication_date,
    distinct_dates,
)
from viewledger.schemas import VIDEO_DAY_KEY

# Inclusive upper bound of each duration band, in seconds. Longer videos go in an open-ended band.
DURATION_BANDS = (60, 180, 600, 1800)

NET_SUBSCRIBERS = "coalesce(subscribers_gained, 0) - coalesce(subscribers_lost, 0)"


def _sum_or_zero(sql_expr: str, alias: str) -> Column:
    """Sum a SQL expression, treating nulls as 0."""
    return F.expr(f"coalesce(sum({sql_expr}), 0) AS {alias}")


def _top_source() -> Column:
    """Aggregate to the traffic source with the most views, breaking ties by name, nulls last."""
    return F.expr(
        """min(struct(-views AS negated_views, traffic_source_type IS NULL AS is_unnamed,
                      traffic_source_type AS source, views)) AS top"""
    )


def rolling_watch_time(analytics: DataFrame) -> DataFrame:
    """Compute activity over the trailing 1, 7 and 28 calendar days per video and active day."""
    window_7d = day_range_window(-6, 0)
    window_28d = day_range_window(-27, 0)
    return (
        analytics.groupBy(*VIDEO_DAY_KEY)
        .agg(
            _sum_or_zero("estimated_minutes_watched", "minutes_1d"),
            _sum_or_zero(NET_SUBSCRIBERS, "net"),
        )
        .select(
            *VIDEO_DAY_KEY,
            "minutes_1d",
            F.sum("minutes_1d").over(window_7d).alias("minutes_7d"),
            F.sum("minutes_1d").over(window_28d).alias("minutes_28d"),
            F.sum("net").over(window_28d).alias("net_subscribers_28d"),
            F.count("*").over(window_28d).alias("active_days_28d"),
        )
    )


def view_spikes(
    traffic: DataFrame,
    baseline_days: int = 7,
    min_views: int = 20,
    spike_factor: int = 3,
) -> DataFrame:
    """Find days when a video's views reach ``spike_factor`` times baseline, with the top source.

    The baseline is the mean over the preceding dates present in the table, so a video's inactive
    day counts as 0, while a date that was never loaded is excluded.
    """
    loaded_days = (
        distinct_dates(traffic)
        .selectExpr("*", f"explode(sequence(1, {baseline_days:d})) AS days_later")
        .groupBy(F.date_add("snapshot_date", "days_later").alias("snapshot_date"))
        .agg(F.count("*").alias("loaded_days"))
    )
    return (
        traffic.groupBy(*VIDEO_DAY_KEY, "traffic_source_type")
        .agg(_sum_or_zero("views", "views"))
        .groupBy(*VIDEO_DAY_KEY)
        .agg(F.sum("views").alias("day_views"), _top_source())
        .withColumn(
            "views_before",
            F.sum("day_views").over(day_range_window(-baseline_days, -1)),
        )
        .filter((F.col("views_before") > 0) & (F.col("day_views") >= min_views))
        .join(F.broadcast(loaded_days), "snapshot_date")
        .filter(
            F.col("day_views") * F.col("loaded_days")
            >= F.col("views_before") * spike_factor
        )
        .selectExpr(
            *VIDEO_DAY_KEY,
            "day_views",
            "views_before / loaded_days AS baseline",
            "top.source AS top_source",
            "top.views AS top_source_views",
        )
    )


def video_lifetime_summary(analytics: DataFrame, traffic: DataFrame) -> DataFrame:
    """Aggregate the full activity history into one summary row per video."""
    activity = union_by_name([analytics, traffic.select(*VIDEO_DAY_KEY, "views")])
    totals = activity.groupBy("video_id").agg(
        F.count_distinct("snapshot_date").alias("active_days"),
        _sum_or_zero("estimated_minutes_watched", "watch_minutes"),
        _sum_or_zero(NET_SUBSCRIBERS, "net_subscribers"),
        _sum_or_zero("shares", "total_shares"),
        _sum_or_zero("views", "total_views"),
    )
    top_sources = (
        traffic.filter("traffic_source_type IS NOT NULL")
        .groupBy("video_id", "traffic_source_type")
        .agg(_sum_or_zero("views", "views"))
        .groupBy("video_id")
        .agg(_top_source())
        .selectExpr("video_id", "top.source AS top_source")
    )
    return totals.join(top_sources, "video_id", "left").selectExpr(
        "*",
        """IF(total_views > 0, 1000D * net_subscribers / total_views, NULL)
           AS subscribers_per_1000_views""",
    )


def traffic_mix_by_format(traffic: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute each traffic source's share of views and minutes per view, by week and format."""
    formats = metadata.groupBy("video_id").agg(
        latest_value("video_type").alias("video_type")
    )
    week = week_start("snapshot_date").alias("week_start")
    format_views = F.sum("total_views").over(
        Window.partitionBy("week_start", "video_type")
    )
    return (
        traffic.groupBy("video_id", week, "traffic_source_type")
        .agg(
            _sum_or_zero("views", "views"),
            _sum_or_zero("estimated_minutes_watched", "minutes"),
        )
        .join(formats, "video_id", "left")
        .fillna({"video_type": "unknown"})
        .groupBy("week_start", "video_type", "traffic_source_type")
        .agg(
            F.sum("views").alias("total_views"), F.sum("minutes").alias("watch_minutes")
        )
        .withColumn("minutes_per_view", F.try_divide("watch_minutes", "total_views"))
        .withColumn(
            "pct_of_views", F.try_divide(F.col("total_views") * 100.0, format_views)
        )
    )


def _duration_band(seconds: Column) -> Column:
    band = F.when(seconds > DURATION_BANDS[-1], f"{DURATION_BANDS[-1] + 1}+")
    for lower, upper in zip((0, *DURATION_BANDS), DURATION_BANDS):
        band = band.when(seconds.between(lower + 1, upper), f"{lower + 1}-{upper}")
    return band.otherwise("unknown")


def retention_by_duration(
    analytics: DataFrame, traffic: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Compute retention per duration band, weighting the non-additive daily averages by views."""
    per_video = (
        union_by_name([analytics, traffic.select(*VIDEO_DAY_KEY, "views")])
        .groupBy(*VIDEO_DAY_KEY)
        .agg(
            F.max("average_view_percentage").alias("percentage"),
            F.max("average_view_duration_seconds").alias("seconds"),
            F.sum("views").alias("views"),
        )
        .filter("views > 0 AND percentage IS NOT NULL AND seconds IS NOT NULL")
        .groupBy("video_id")
        .agg(
            F.count("*").alias("days"),
            F.sum("views").alias("views"),
            F.expr("sum(views * percentage) AS percentages"),
            F.expr("sum(views * seconds) AS seconds"),
        )
    )
    durations = metadata.groupBy("video_id").agg(
        latest_value("duration_seconds").alias("length")
    )
    return (
        per_video.join(durations, "video_id", "left")
        .groupBy(_duration_band(F.col("length")).alias("duration_band"))
        .agg(
            F.sum("days").alias("video_days"),
            F.sum("views").alias("total_views"),
            F.expr("sum(percentages) / sum(views) AS avg_view_pct"),
            F.expr("sum(seconds) / sum(views) AS avg_view_seconds"),
        )
    )


def uploads_and_subscribers(
    analytics: DataFrame, metadata: DataFrame, first_daily_run: date
) -> DataFrame:
    """Join each snapshot's net subscribers and watch time to upload counts by activity date."""
    uploads = (
        metadata.groupBy("video_id")
        .agg(
            publication_date().alias("activity_date"),
            latest_value(f"video_type = '{SHORT}'").alias("is_short"),
        )
        .groupBy("activity_date")
        .agg(
            F.count("*").alias("uploads"), F.count_if("is_short").alias("short_uploads")
        )
    )
    return (
        analytics.groupBy("snapshot_date")
        .agg(
            _sum_or_zero(NET_SUBSCRIBERS, "net_subscribers"),
            _sum_or_zero("estimated_minutes_watched", "watch_minutes"),
        )
        .withColumn("activity_date", activity_date(first_daily_run))
        .join(uploads, "activity_date", "left")
        .fillna({"uploads": 0, "short_uploads": 0})
        .selectExpr("snapshot_date", "* EXCEPT (snapshot_date)")
    )
