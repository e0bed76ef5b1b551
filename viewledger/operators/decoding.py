"""Flatten resolved requests into playlist video ids, video items and report rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.durations import with_duration
from viewledger.operators.responses import resolve_requests
from viewledger.schemas import ANALYTICS, METADATA, TRAFFIC, UNREPORTED_METRICS, Table
from viewledger.sources.bodies import (
    COUNTER_KEYS,
    PLAYLIST,
    TRAFFIC_REPORT,
    VIDEO_REPORT,
    VIDEOS,
)

REPORT_KINDS = {ANALYTICS: VIDEO_REPORT, TRAFFIC: TRAFFIC_REPORT}


def _explode_entries(
    requests: DataFrame, date_col: str, position_col: str
) -> DataFrame:
    return requests.selectExpr(
        "channel_id",
        "data_date",
        "request_key",
        "posexplode(entries) AS (position, entry)",
    ).selectExpr(
        "channel_id",
        f"data_date AS {date_col}",
        "request_key",
        f"position + 1 AS {position_col}",
        "entry.*",
    )


def playlist_video_ids(responses: DataFrame) -> DataFrame:
    """Return one row per video id on each parseable playlist page, keeping duplicates."""
    return _explode_entries(
        resolve_requests(responses, PLAYLIST), "run_date", "item_no"
    )


def video_item_fields(
    responses: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per item in each parseable videos response, with ``fields`` (default: all)."""
    return _explode_entries(
        resolve_requests(responses, VIDEOS, fields), "run_date", "item_no"
    )


def flat_video_items(responses: DataFrame) -> DataFrame:
    """Return one row per item, with the columns of both catalog tables.

    Missing text defaults to '' and missing counters to 0.
    """
    metadata_cols = (name for name in METADATA.columns if name != "snapshot_date")
    return with_duration(video_item_fields(responses)).selectExpr(
        "channel_id",
        "run_date",
        "request_key",
        "item_no",
        *metadata_cols,
        *COUNTER_KEYS,
    )


def duration_counts(responses: DataFrame) -> DataFrame:
    """Return each distinct duration string with its item count and parsed value."""
    items = video_item_fields(responses, ["duration_text"])
    return with_duration(
        items.groupBy("duration_text").agg(F.count("*").alias("item_count"))
    )


def video_report_rows(responses: DataFrame) -> DataFrame:
    """Return the typed rows of each parseable video report."""
    return _explode_entries(
        resolve_requests(responses, VIDEO_REPORT), "activity_date", "row_no"
    )


def traffic_report_rows(responses: DataFrame) -> DataFrame:
    """Return the typed rows of each parseable traffic report, with the requested video_id."""
    df = _explode_entries(
        resolve_requests(responses, TRAFFIC_REPORT), "activity_date", "row_no"
    )
    return df.withColumnRenamed("request_key", "video_id")


def activity_rows(table: Table, reports: DataFrame) -> DataFrame:
    """Flatten reports that have a snapshot_date into activity table rows, including channel_id."""
    if table is TRAFFIC:
        extra_cols = ["request_key AS video_id"]
    else:
        extra_cols = [
            f"CAST(NULL AS {table.columns[name]}) AS {name}"
            for name in UNREPORTED_METRICS
        ]
    return reports.selectExpr(
        "channel_id", "snapshot_date", *extra_cols, "inline(entries)"
    )
