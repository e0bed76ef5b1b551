"""Growth metrics derived from cumulative lifetime counters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.dates import week_start
from viewledger.operators.frames import union_by_name
from viewledger.operators.snapshots import (
    diff_from_previous,
    day_range_window,
    days_since_previous,
    observed_views,
    deduplicate_video_days,
    video_date_window,
)
from viewledger.schemas import VIDEO_DAY_KEY


def daily_video_deltas(stats: DataFrame) -> DataFrame:
    """Compute each video's deltas since its previous snapshot, across any gap; null for the first."""
    return (
        deduplicate_video_days(stats, "view_count", "like_count", "comment_count")
        .select(
            *VIDEO_DAY_KEY,
            days_since_previous().alias("days_elapsed"),
            diff_from_previous("view_count").alias("views_gained"),
            diff_from_previous("like_count").alias("likes_gained"),
            diff_from_previous("comment_count").alias("comments_gained"),
        )
        .selectExpr("*", "views_gained / days_elapsed AS views_per_day")
    )


def fill_snapshot_gaps(stats: DataFrame) -> DataFrame:
    """Return each video's lifetime views for every day from its first observation to its last.

    Missed snapshots cannot be backfilled from the source, so each missing day is imputed in two
    ways: forward fill (``carried_views``) and linear interpolation (``estimated_views``).
    """
    next_date, next_views = (
        F.lead(name).over(video_date_window())
        for name in ("snapshot_date", "view_count")
    )
    return (
        observed_views(stats)
        .select(
            "*",
            F.coalesce(F.datediff(next_date, "snapshot_date"), F.lit(1)).alias("span"),
            F.coalesce(next_views - F.col("view_count"), F.lit(0)).alias("rise"),
        )
        .selectExpr("*", "explode(sequence(0, span - 1)) AS days_later")
        .selectExpr(
            "video_id",
            "date_add(snapshot_date, days_later) AS snapshot_date",
            "days_later = 0 AS is_observed",
            "view_count AS carried_views",
            "view_count + double(rise) * days_later / span AS estimated_views",
        )
    )


def weekly_growth(stats: DataFrame) -> DataFrame:
    """Compute views gained per week and the week-over-week growth rate.

    Deltas are computed per video, so a video that enters or leaves the catalog doesn't add or
    remove its lifetime views.
    """
    weekly_totals = (
        observed_views(stats)
        .withColumn("gain", diff_from_previous("view_count"))
        .filter("gain IS NOT NULL")
        .groupBy("video_id", week_start("snapshot_date").alias("week_start"))
        .agg(F.sum("gain").alias("gain"))
        .groupBy("week_start")
        .agg(F.count("*").alias("videos"), F.sum("gain").alias("views_gained"))
    )
    # Emit each row twice: once for its own week and once as the next week's previous value.
    return (
        weekly_totals.selectExpr("*", "explode(array(0, 7)) AS days_later")
        .groupBy(F.date_add("week_start", "days_later").alias("week_start"))
        .agg(
            F.expr("max(videos) FILTER (WHERE days_later = 0) AS videos"),
            F.expr("max(views_gained) FILTER (WHERE days_later = 0) AS views_gained"),
            F.expr(
                "max(views_gained) FILTER (WHERE days_later = 7) AS previous_week_gained"
            ),
        )
        .filter("videos IS NOT NULL")
        .selectExpr(
            "*",
            """IF(previous_week_gained > 0,
                  100D * (views_gained - previous_week_gained) / previous_week_gained,
                  NULL) AS growth_pct""",
        )
    )


def title_change_impact(
    metadata: DataFrame, stats: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compare the views gained in the ``window_days`` before and after each title change.

    The change occurs between two snapshots, so that day is excluded from both windows.
    """

    def views_at(offset_days: int):
        return F.max("view_count").over(day_range_window(offset_days, offset_days))

    timeline = union_by_name(
        [
            metadata.select(*VIDEO_DAY_KEY, "title"),
            stats.select(*VIDEO_DAY_KEY, "view_count"),
        ]
    )
    return (
        deduplicate_video_days(timeline, "title", "view_count")
        .select(
            "video_id",
            F.col("snapshot_date").alias("change_date"),
            F.expr("lag(title) IGNORE NULLS")
            .over(video_date_window())
            .alias("old_title"),
            F.col("title").alias("new_title"),
            (views_at(-1) - views_at(-1 - window_days)).alias("gained_before"),
            (views_at(window_days) - F.col("view_count")).alias("gained_after"),
        )
        .filter("new_title <> old_title")
        .selectExpr(
            "*", "IF(gained_before > 0, gained_after / gained_before, NULL) AS lift"
        )
    )
