"""Streaming aggregates over the stored tables: traffic per source and latest counters per video."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewledger.operators.snapshots import deduplicate_video_days, video_date_window
from viewledger.schemas import TRAFFIC, Table
from viewledger.sources.layers import LayeredTable
from viewledger.sources.warehouse import Warehouse
from viewledger.streaming.runner import start_batches, start_journal

TRAFFIC_JOURNAL = Table("traffic_totals_journal", TRAFFIC.columns)

TRAFFIC_TOTALS = Table(
    "traffic_totals",
    {
        "snapshot_date": "date",
        "traffic_source_type": "string",
        "row_count": "bigint",
        "total_views": "bigint",
        "watch_minutes": "double",
    },
)

_COUNTERS = ("view_count", "like_count", "comment_count")

_COUNTER_LAYERS = Table(
    "video_counters",
    {
        "video_id": "string",
        "latest_date": "date",
        "view_count": "bigint",
        "like_count": "bigint",
        "comment_count": "bigint",
        "previous_date": "date",
        "views_gained": "bigint",
        "previous_views": "bigint",
        "layer": "int",
    },
    partition="layer",
    required=("video_id",),
)


def start_traffic_totals(
    traffic: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream of views and watch minutes per day and source, deduplicating redelivered rows."""

    def refresh_partitions(rows: DataFrame, affected_dates: list[date]) -> None:
        totals_df = rows.groupBy("snapshot_date", "traffic_source_type").agg(
            F.count("*").alias("row_count"),
            F.expr("coalesce(sum(views), 0) AS total_views"),
            F.expr("coalesce(sum(estimated_minutes_watched), 0) AS watch_minutes"),
        )
        warehouse.replace(TRAFFIC_TOTALS, totals_df, affected_dates)

    return start_journal(traffic, warehouse, TRAFFIC_JOURNAL, refresh_partitions, every)


def start_video_counters(
    stats: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each video's latest counters, handling out-of-order snapshots.

    Incoming rows are only compared with a video's two latest snapshot dates, so one row per video
    is the only state needed. Read the result with ``VIDEO_COUNTERS.read``.
    """
    merge_batch = partial(VIDEO_COUNTERS.merge, warehouse)
    updates_df = stats.selectExpr(
        "video_id", "snapshot_date AS latest_date", *_COUNTERS
    )
    return start_batches(
        updates_df, warehouse, _COUNTER_LAYERS.name, merge_batch, every
    )


def _get_latest_counters(rows: DataFrame) -> DataFrame:
    counter_columns_sql = ", ".join(_COUNTERS)
    snapshots_df = rows.selectExpr(
        "video_id",
        f"""stack(2, latest_date, {counter_columns_sql}, previous_date, previous_views, NULL, NULL)
            AS (snapshot_date, {counter_columns_sql})""",
    )
    return (
        deduplicate_video_days(
            snapshots_df.filter("snapshot_date IS NOT NULL"), *_COUNTERS
        )
        .select(
            "video_id",
            F.col("snapshot_date").alias("latest_date"),
            *_COUNTERS,
            F.lag("snapshot_date").over(video_date_window()).alias("previous_date"),
            F.lag("view_count").over(video_date_window()).alias("previous_views"),
            F.lead("snapshot_date").over(video_date_window()).alias("next_date"),
        )
        .filter("next_date IS NULL")
        .selectExpr(
            "* EXCEPT (next_date)", "view_count - previous_views AS views_gained"
        )
    )


VIDEO_COUNTERS = LayeredTable(_COUNTER_LAYERS, _get_latest_counters)
