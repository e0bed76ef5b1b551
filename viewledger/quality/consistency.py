"""Check that the stored tables are consistent with each other and unique at their grain."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewledger.operators.frames import measure_tables, union_by_name
from viewledger.operators.groups import prepare_for_skew_join
from viewledger.operators.snapshots import (
    diff_from_previous,
    days_since_previous,
    deduplicate_video_days,
    distinct_dates,
    video_date_window,
)
from viewledger.schemas import ANALYTICS, METADATA, STATS, TRAFFIC, VIDEO_DAY_KEY, Table
from viewledger.settings import LOOKBACK_DAYS

TABLE_ALIASES = {
    METADATA: "metadata",
    STATS: "stats",
    ANALYTICS: "analytics",
    TRAFFIC: "traffic",
}

# Every (video, date) key in the first table should also exist in the second. Inactive videos have
# no activity rows, so catalog table keys are not required to exist in the activity tables.
EXPECTED_TABLE_PAIRS = (
    ("stats", "metadata"),
    ("metadata", "stats"),
    ("analytics", "metadata"),
    ("traffic", "metadata"),
    ("analytics", "traffic"),
    ("traffic", "analytics"),
)

MONOTONIC_COUNTERS = ("view_count", "like_count", "comment_count")


def without_metadata(df: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the rows whose video has no metadata on the same date."""
    metadata_keys = prepare_for_skew_join(metadata.select(*VIDEO_DAY_KEY).distinct())
    return df.join(metadata_keys, list(VIDEO_DAY_KEY), "left_anti")


def orphan_activity(
    analytics: DataFrame, metadata: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the latest analytics rows without metadata, e.g. for deleted or private videos."""
    watch_minutes_asc = F.asc_nulls_last("watch_minutes")
    watch_time = analytics.selectExpr(
        *VIDEO_DAY_KEY, "estimated_minutes_watched AS watch_minutes"
    )
    return (
        without_metadata(watch_time, metadata)
        .orderBy(F.desc("snapshot_date"), "video_id", watch_minutes_asc)
        .limit(limit)
        .selectExpr(
            "'in_analytics_not_metadata' AS issue", *VIDEO_DAY_KEY, "watch_minutes"
        )
    )


def cross_table_consistency(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the (video, date) keys found in one table but missing from its paired table.

    A single aggregation over the keys of all four tables covers all six comparisons.
    """
    counts = (
        F.expr(f"count_if(table_name = '{t.name}') AS {alias}")
        for t, alias in TABLE_ALIASES.items()
    )
    comparisons = ", ".join(
        f"'in_{left}_not_{right}', {left}, {right}"
        for left, right in EXPECTED_TABLE_PAIRS
    )
    has_issue = " OR ".join(
        f"({left} > 0 AND {right} = 0)" for left, right in EXPECTED_TABLE_PAIRS
    )
    return (
        measure_tables(tables, lambda _, df: df.select(*VIDEO_DAY_KEY))
        .groupBy(*VIDEO_DAY_KEY)
        .agg(*counts)
        .filter(has_issue)
        .selectExpr(
            *VIDEO_DAY_KEY,
            f"stack({len(EXPECTED_TABLE_PAIRS)}, {comparisons}) AS (issue, row_count, partner_rows)",
        )
        .filter("row_count > 0 AND partner_rows = 0")
        .select("issue", *VIDEO_DAY_KEY, "row_count")
    )


def duplicate_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return duplicate keys. ``distinct_rows`` is 1 for exact duplicates, higher for conflicts."""

    def find_duplicates(table: Table, df: DataFrame) -> DataFrame:
        source_expr = (
            "traffic_source_type" if table is TRAFFIC else "CAST(NULL AS string)"
        )
        return (
            df.groupBy(*table.columns)
            .count()
            .groupBy(*VIDEO_DAY_KEY, F.expr(source_expr).alias("traffic_source_type"))
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
            .filter("row_count > 1")
        )

    return measure_tables(tables, find_duplicates)


def counter_regressions(stats: DataFrame) -> DataFrame:
    """Return every snapshot in which a lifetime counter is below its previous peak."""
    running_window = video_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Negate the day number so that ties between peaks resolve to the earliest date.
    running_peaks = {
        f"{name}_peak": F.expr(
            f"max(struct({name} AS value, -unix_date(snapshot_date) AS negated_day))"
        ).over(running_window)
        for name in MONOTONIC_COUNTERS
    }
    stack_args = ", ".join(
        f"'{name}', {name}, {name}_peak" for name in MONOTONIC_COUNTERS
    )
    return (
        deduplicate_video_days(stats, *MONOTONIC_COUNTERS)
        .withColumns(running_peaks)
        .selectExpr(
            *VIDEO_DAY_KEY,
            f"stack({len(MONOTONIC_COUNTERS)}, {stack_args}) AS (counter_name, counter_value, peak)",
        )
        .filter("counter_value < peak.value")
        .selectExpr(
            "video_id",
            "counter_name",
            "snapshot_date",
            "counter_value",
            "peak.value AS peak_value",
            "date_from_unix_date(-peak.negated_day) AS peak_date",
            "peak.value - counter_value AS shortfall",
        )
    )


def views_reconciliation(
    stats: DataFrame, traffic: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Reconcile each video's daily view count deltas with the views in the traffic table.

    A day is compared only if the view count is known for both it and the previous day, and the
    traffic table contains the run that loaded that day's activity.
    """
    traffic_views = traffic.select(
        "video_id",
        F.date_sub("snapshot_date", lookback_days).alias("snapshot_date"),
        "views",
    )
    daily_deltas = (
        union_by_name([stats.select(*VIDEO_DAY_KEY, "view_count"), traffic_views])
        .groupBy(*VIDEO_DAY_KEY)
        .agg(
            F.max("view_count").alias("view_count"),
            F.expr("coalesce(sum(views), 0) AS views"),
        )
        .withColumn(
            "rise", F.when(days_since_previous() == 1, diff_from_previous("view_count"))
        )
        .filter("rise IS NOT NULL")
        .join(F.broadcast(distinct_dates(traffic_views)), "snapshot_date", "left_semi")
    )
    return daily_deltas.groupBy("video_id").agg(
        F.count("*").alias("days_compared"),
        F.expr("count_if(rise <> views) AS days_differing"),
        F.sum("rise").alias("counter_views"),
        F.sum("views").alias("traffic_views"),
        F.expr("sum(abs(rise - views)) AS absolute_gap"),
    )
