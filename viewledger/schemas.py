"""Explicit schemas for the stored tables and raw inputs. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass, replace

VIDEO_DAY_KEY = ("video_id", "snapshot_date")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, column SQL types, partition column and required columns."""

    name: str
    columns: dict[str, str]
    partition: str = "snapshot_date"
    required: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def with_columns(self, **columns: str) -> Table:
        """Return a copy with additional columns, which read as null from files that lack them."""
        return replace(self, columns={**self.columns, **columns})


METADATA = Table(
    "video_metadata",
    {
        "video_id": "string",
        "title": "string",
        "published_at": "timestamp",
        "duration_seconds": "bigint",
        "duration_formatted": "string",
        "video_type": "string",
        "tags": "string",
        "category_id": "string",
        "thumbnail_url": "string",
        "snapshot_date": "date",
    },
    required=VIDEO_DAY_KEY,
)

STATS = Table(
    "daily_video_stats",
    {
        "snapshot_date": "date",
        "video_id": "string",
        "view_count": "bigint",
        "like_count": "bigint",
        "comment_count": "bigint",
        "favorite_count": "bigint",
    },
    required=VIDEO_DAY_KEY,
)

ANALYTICS = Table(
    "daily_video_analytics",
    {
        "snapshot_date": "date",
        "video_id": "string",
        "estimated_minutes_watched": "double",
        "average_view_duration_seconds": "double",
        "average_view_percentage": "double",
        "impressions": "bigint",
        "impression_ctr": "double",
        "subscribers_gained": "bigint",
        "subscribers_lost": "bigint",
        "shares": "bigint",
        "annotation_click_through_rate": "double",
        "card_click_rate": "double",
    },
    required=VIDEO_DAY_KEY,
)

# Analytics columns that no API report provides, so they are loaded as null.
UNREPORTED_METRICS = (
    "impressions",
    "impression_ctr",
    "annotation_click_through_rate",
    "card_click_rate",
)

TRAFFIC = Table(
    "daily_traffic_sources",
    {
        "snapshot_date": "date",
        "video_id": "string",
        "traffic_source_type": "string",
        "views": "bigint",
        "estimated_minutes_watched": "double",
    },
    required=VIDEO_DAY_KEY,
)

CATALOG_TABLES = (METADATA, STATS)
ACTIVITY_TABLES = (ANALYTICS, TRAFFIC)
STORED_TABLES = CATALOG_TABLES + ACTIVITY_TABLES

# One row per API response. Rows with the same response_id are duplicates.
RESPONSES = Table(
    "api_responses",
    {
        "response_id": "bigint",
        "kind": "string",
        "channel_id": "string",
        "data_date": "date",
        "request_key": "string",
        "attempt": "int",
        "fetched_at": "timestamp",
        "status": "int",
        "error": "string",
        "body": "string",
    },
    partition="data_date",
)

# One row per line of a JSON Lines load file. Rows with the same (load_id, line_no) are duplicates.
LOAD_LINES = Table(
    "load_lines",
    {
        "load_id": "bigint",
        "table_name": "string",
        "submitted_at": "timestamp",
        "line_no": "int",
        "line": "string",
    },
    partition="table_name",
)

# One row per log entry. Rows with the same insert_id are duplicates.
RUN_LOGS = Table(
    "run_logs",
    {
        "insert_id": "string",
        "logged_at": "timestamp",
        "severity": "string",
        "resource": "struct<type: string, labels: struct<service_name: string>>",
        "instance_id": "string",
        "text_payload": "string",
        "json_payload": "struct<message: string, run_id: string>",
        "log_date": "date",
    },
    partition="log_date",
)

# One row per tracked playlist and its known videos. Rows with the same playlist_id are duplicates.
PLAYLISTS = Table(
    "channel_playlists",
    {"playlist_id": "string", "channel_id": "string", "video_ids": "array<string>"},
    partition="channel_id",
)

# Recorded API responses for replay, one per request attempt.
REPLIES = Table(
    "service_replies",
    {
        "kind": "string",
        "channel_id": "string",
        "data_date": "date",
        "asked": "string",
        "attempt": "int",
        "status": "int",
        "error": "string",
        "body": "string",
    },
    partition="data_date",
)
