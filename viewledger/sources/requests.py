"""Build DataFrames of API requests.

A request has a ``kind``, ``channel_id``, ``data_date`` and ``request_key``, its target in ``asked``
(a playlist, a batch of IDs or a single ID), and its query ``parameters``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.operators.groups import with_running
from viewledger.runtime import checkpoint
from viewledger.sources.bodies import PLAYLIST, TRAFFIC_REPORT, VIDEO_REPORT, VIDEOS

IDS_PER_CALL = 50
# Number of pages of one playlist that a single task processes when assigning positions.
PAGES_PER_BUCKET = 1024

# Query parameters shared by all requests of a kind. Metrics are returned in the requested order.
FIXED_PARAMETERS = {
    PLAYLIST: {"part": "contentDetails", "maxResults": str(IDS_PER_CALL)},
    VIDEOS: {"part": "snippet,contentDetails,statistics"},
    VIDEO_REPORT: {
        "ids": "channel==MINE",
        "dimensions": "video",
        "metrics": "estimatedMinutesWatched,averageViewDuration,averageViewPercentage,"
        "subscribersGained,subscribersLost,shares",
        "sort": "-estimatedMinutesWatched",
        # A report has at most one row per ID in its batch, so this limit never truncates it.
        "maxResults": str(IDS_PER_CALL),
    },
    TRAFFIC_REPORT: {
        "ids": "channel==MINE",
        "dimensions": "insightTrafficSourceType",
        "metrics": "views,estimatedMinutesWatched",
    },
}

_REPORT_PARAMETERS = {
    "filters": "'video==' || asked",
    "startDate": "string(data_date)",
    "endDate": "string(data_date)",
}
# Per-request query parameters, as SQL expressions.
_DYNAMIC_PARAMETERS = {
    PLAYLIST: {"playlistId": "asked"},
    VIDEOS: {"id": "asked"},
    VIDEO_REPORT: _REPORT_PARAMETERS,
    TRAFFIC_REPORT: _REPORT_PARAMETERS,
}


def build_requests(
    kind: str, subjects: DataFrame, data_date: Column | date
) -> DataFrame:
    """Build requests from rows of channel_id, request_key and asked.

    ``data_date`` may be a generator expression, such as ``explode``.
    """
    fixed_params = {
        name: f"'{value}'" for name, value in FIXED_PARAMETERS[kind].items()
    }
    map_args = ", ".join(
        f"'{name}', {sql}"
        for name, sql in (fixed_params | _DYNAMIC_PARAMETERS[kind]).items()
    )
    return subjects.withColumn("data_date", F.lit(data_date)).selectExpr(
        f"'{kind}' AS kind",
        "channel_id",
        "data_date",
        "request_key",
        "asked",
        f"map({map_args}) AS parameters",
    )


def single_id_subjects(df: DataFrame, id_column: str) -> DataFrame:
    """Set ``request_key`` and ``asked`` to ``id_column``, so each ID is requested individually."""
    return df.withColumns({"request_key": F.col(id_column), "asked": F.col(id_column)})


def batch_video_ids(pages: DataFrame) -> DataFrame:
    """Split the ``video_ids`` of pages (channel_id, playlist_id, page_no) into disjoint batches.

    IDs are deduplicated per channel, keeping the first occurrence in the lowest playlist_id. Each
    playlist's IDs are then batched in playlist order. Null IDs are skipped.
    """
    playlist_key = ["channel_id", "playlist_id"]
    first_occurrences = checkpoint(
        pages.selectExpr(
            *playlist_key, "page_no", "posexplode(video_ids) AS (item_no, video_id)"
        )
        .filter("video_id IS NOT NULL")
        .groupBy("channel_id", "video_id")
        .agg(F.expr("min(struct(playlist_id, page_no, item_no)) AS place"))
        .select("channel_id", "video_id", "place.*")
    )
    bucket = F.expr(f"page_no DIV {PAGES_PER_BUCKET}")
    return checkpoint(
        with_running(
            first_occurrences,
            playlist_key,
            ["page_no", "item_no"],
            bucket,
            position=("sum", "1"),
        )
        .groupBy(
            *playlist_key,
            F.expr(f"(position - 1) DIV {IDS_PER_CALL} + 1").alias("batch_no"),
        )
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, video_id))).video_id AS video_ids"
            )
        )
        .selectExpr(
            "channel_id",
            "playlist_id || ':' || batch_no AS request_key",
            "array_join(video_ids, ',') AS asked",
            "video_ids",
        )
    )


def explode_video_batches(batches: DataFrame) -> DataFrame:
    return batches.selectExpr("channel_id", "explode(video_ids) AS video_id")
