"""All-time best-performing days, using dates as stored. Ties are broken by earliest date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.groups import top_n_per_group


def _top_days(daily_df: DataFrame, metric_col: str, limit: int) -> DataFrame:
    return daily_df.orderBy(F.desc_nulls_last(metric_col), "snapshot_date").limit(limit)


def aggregate_daily_traffic(traffic: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate views, watch minutes and minutes per view by date and any ``group_cols``."""
    total_minutes = F.sum("estimated_minutes_watched")
    return traffic.groupBy("snapshot_date", *group_cols).agg(
        F.sum("views").alias("total_views"),
        F.round(total_minutes, 1).alias("total_watch_minutes"),
        F.round(F.try_divide(total_minutes, F.sum("views")), 2).alias(
            "avg_minutes_per_view"
        ),
    )


def best_subscriber_days(analytics: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top days by net subscriber growth."""
    daily_df = analytics.groupBy("snapshot_date").agg(
        F.sum("subscribers_gained").alias("total_gained"),
        F.sum("subscribers_lost").alias("total_lost"),
    )
    net_growth_df = daily_df.selectExpr(
        "*", "total_gained - total_lost AS net_subscribers"
    )
    return _top_days(net_growth_df, "net_subscribers", limit)


def best_view_days(traffic: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top days by views."""
    return _top_days(aggregate_daily_traffic(traffic), "total_views", limit)


def best_watch_days(traffic: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top days by watch time, ranked on rounded minutes."""
    return _top_days(
        aggregate_daily_traffic(traffic), "total_watch_minutes", limit
    ).select(
        "snapshot_date", "total_watch_minutes", "total_views", "avg_minutes_per_view"
    )


def peak_day_per_source(traffic: DataFrame) -> DataFrame:
    """Return each traffic source's top day by views, sorted by peak views descending."""
    daily_df = aggregate_daily_traffic(traffic, "traffic_source_type")
    order_by = [F.desc_nulls_last("total_views"), "snapshot_date"]
    return (
        top_n_per_group(daily_df, ["traffic_source_type"], order_by)
        .selectExpr(
            "traffic_source_type",
            "snapshot_date AS peak_date",
            "total_views AS peak_views",
            "total_watch_minutes AS peak_watch_minutes",
        )
        .orderBy(
            F.desc_nulls_last("peak_views"), F.asc_nulls_last("traffic_source_type")
        )
    )
