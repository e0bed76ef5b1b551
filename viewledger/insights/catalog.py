"""Video catalog history and the denormalized tables derived from it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewledger.operators.frames import union_by_name
from viewledger.operators.snapshots import (
    deduplicate_video_days,
    distinct_dates,
    video_days,
    video_date_window,
)
from viewledger.schemas import VIDEO_DAY_KEY

# A change in any of these columns starts a new version of a video.
VERSIONED_COLUMNS = (
    "title",
    "tags",
    "category_id",
    "thumbnail_url",
    "duration_seconds",
)


def metadata_history(metadata: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension from daily snapshots, one row per video version.

    Each version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
    """
    versioned_values = F.struct(*VERSIONED_COLUMNS)
    unbounded_window = video_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = (
        deduplicate_video_days(metadata, *VERSIONED_COLUMNS)
        .select(
            "*",
            F.row_number().over(video_date_window()).alias("day_no"),
            F.count("*").over(unbounded_window).alias("day_count"),
            versioned_values.eqNullSafe(
                F.lag(versioned_values).over(video_date_window())
            ).alias("is_unchanged"),
        )
        .filter("NOT is_unchanged")
    )
    next_day_no = F.coalesce(
        F.lead("day_no").over(video_date_window()), F.col("day_count") + 1
    )
    return version_starts.select(
        "video_id",
        F.row_number().over(video_date_window()).alias("version_no"),
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(video_date_window()).alias("valid_to"),
        (next_day_no - F.col("day_no")).alias("snapshots"),
        *VERSIONED_COLUMNS,
    )


def catalog_changes(metadata: DataFrame) -> DataFrame:
    """Detect videos 'added', 'removed' or 'returned' between consecutive snapshots."""
    adjacent_dates = (
        distinct_dates(metadata)
        .agg(F.sort_array(F.collect_list("snapshot_date")).alias("days"))
        .selectExpr(
            """inline(transform(days, (day, n) -> struct(
                   day AS snapshot_date, get(days, n - 1) AS before, get(days, n + 1) AS after)))"""
        )
    )
    addition_expr = """CASE WHEN before IS NULL OR seen_before = before THEN NULL
                      WHEN seen_before IS NULL THEN 'added' ELSE 'returned' END"""
    removal_expr = "IF(after IS NULL OR seen_after <=> after, NULL, 'removed')"
    return (
        metadata.select(*VIDEO_DAY_KEY)
        .distinct()
        .select(
            "*",
            F.lag("snapshot_date").over(video_date_window()).alias("seen_before"),
            F.lead("snapshot_date").over(video_date_window()).alias("seen_after"),
        )
        .join(F.broadcast(adjacent_dates), "snapshot_date")
        .selectExpr(
            "video_id",
            f"""stack(2, snapshot_date, before, {addition_expr}, after, snapshot_date, {removal_expr})
                AS (snapshot_date, previous_date, change_type)""",
        )
        .filter("change_type IS NOT NULL")
    )


def activity_nearest_metadata(analytics: DataFrame, metadata: DataFrame) -> DataFrame:
    """As-of join each analytics row to its video's latest metadata on or before that date.

    Rows that predate the first snapshot fall back to the earliest one. The match is resolved once
    per video and date over the union of both tables, then joined back to the analytics rows.
    """
    timeline = union_by_name(
        [
            metadata.selectExpr(
                *VIDEO_DAY_KEY, "title", "video_type", "true AS is_described"
            ),
            analytics.selectExpr(*VIDEO_DAY_KEY, "true AS is_active"),
        ]
    )
    metadata_struct = F.expr(
        "IF(is_described, struct(snapshot_date AS metadata_date, title, video_type), NULL)"
    )
    running_window, unbounded_window = (
        video_date_window().rowsBetween(Window.unboundedPreceding, frame_end)
        for frame_end in (Window.currentRow, Window.unboundedFollowing)
    )
    nearest_metadata = F.coalesce(
        F.last(metadata_struct, ignorenulls=True).over(running_window),
        F.first(metadata_struct, ignorenulls=True).over(unbounded_window),
    )
    matches = (
        deduplicate_video_days(
            timeline, "title", "video_type", "is_described", "is_active"
        )
        .withColumn("nearest", nearest_metadata)
        .filter("is_active")
        .select(*VIDEO_DAY_KEY, "nearest.*")
    )
    watch_time = analytics.selectExpr(
        *VIDEO_DAY_KEY, "estimated_minutes_watched AS watch_minutes"
    )
    return watch_time.join(matches, list(VIDEO_DAY_KEY), "left").selectExpr(
        *watch_time.columns,
        "metadata_date",
        """CASE WHEN metadata_date = snapshot_date THEN 'same_day'
                WHEN metadata_date < snapshot_date THEN 'earlier'
                WHEN metadata_date > snapshot_date THEN 'later' ELSE 'none' END AS match_kind""",
        "title",
        "video_type",
    )


def video_daily_facts(
    metadata: DataFrame, stats: DataFrame, analytics: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Join all four tables into one wide row per video and date present in the metadata.

    Each table is reduced to that grain first, so the joins cause no fan-out or extra shuffle.
    """
    daily_metadata = deduplicate_video_days(metadata, "title", "video_type")
    daily_stats = deduplicate_video_days(stats, "view_count", "like_count")
    daily_analytics = deduplicate_video_days(
        analytics.withColumnRenamed("estimated_minutes_watched", "watch_minutes"),
        "watch_minutes",
        "subscribers_gained",
        "subscribers_lost",
    )
    daily_traffic = (
        traffic.groupBy(*VIDEO_DAY_KEY, "traffic_source_type")
        .agg(F.max("views").alias("views"))
        .groupBy(*VIDEO_DAY_KEY)
        .agg(F.sum("views").alias("traffic_views"), F.count("*").alias("source_count"))
    )
    join_keys = list(VIDEO_DAY_KEY)
    return (
        daily_metadata.join(daily_stats, join_keys, "left")
        .join(daily_analytics, join_keys, "left")
        .join(daily_traffic, join_keys, "left")
        .fillna({"source_count": 0})
    )


def category_format_rollup(metadata: DataFrame, stats: DataFrame) -> DataFrame:
    """Aggregate daily video counts and metrics by category and format, with all subtotals."""
    metrics = {
        "total_views": "view_count",
        "total_likes": "like_count",
        "total_comments": "comment_count",
    }
    date_col = "snapshot_date"
    category_col = "category_id"
    format_col = "video_type"
    # Pre-aggregate to the finest grain so the grouping sets don't expand every input row 4x.
    pre_aggregated = (
        video_days(metadata, stats)
        .groupBy(date_col, category_col, format_col)
        .agg(
            F.count("*").alias("videos"),
            *(
                F.expr(f"coalesce(sum({column}), 0) AS {name}")
                for name, column in metrics.items()
            ),
        )
    )
    grouping_sets = [
        [date_col, category_col, format_col],
        [date_col, category_col],
        [date_col, format_col],
        [date_col],
    ]
    grain = "elt(int(grouping_id()) + 1, 'category_format', 'category', 'format', 'all') AS grain"
    return (
        pre_aggregated.groupingSets(grouping_sets, date_col, category_col, format_col)
        .agg(F.expr(grain), *(F.sum(name).alias(name) for name in ("videos", *metrics)))
        .select(date_col, "grain", category_col, format_col, "videos", *metrics)
        .withColumn("views_per_like", F.try_divide("total_views", "total_likes"))
    )
