"""Schemas for the four kinds of API response body.

Each body is a JSON object with one array of entries. A schema defines the body's SQL type, the
validation checks for an entry and the typed fields to extract from it. Checks and fields are SQL
expressions over ``entry``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from viewledger.functions.strict_json import (
    matches_type,
    is_null_or_missing,
    is_text,
    parse_object,
    strict_cast,
    disambiguate_nested_keys,
)

PLAYLIST = "playlist"
VIDEOS = "videos"
VIDEO_REPORT = "video_report"
TRAFFIC_REPORT = "traffic_report"

# Thumbnail sizes in order of preference.
THUMBNAIL_SIZES = ("maxresdefault", "high", "default")

# Maps each counter column to its JSON key in an item's statistics object.
COUNTER_KEYS = {
    "view_count": "viewCount",
    "like_count": "likeCount",
    "comment_count": "commentCount",
    "favorite_count": "favoriteCount",
}

# Report columns, in the order the API returns them.
VIDEO_REPORT_COLUMNS = {
    "video_id": "string",
    "estimated_minutes_watched": "double",
    "average_view_duration_seconds": "double",
    "average_view_percentage": "double",
    "subscribers_gained": "bigint",
    "subscribers_lost": "bigint",
    "shares": "bigint",
}
TRAFFIC_REPORT_COLUMNS = {
    "traffic_source_type": "string",
    "views": "bigint",
    "estimated_minutes_watched": "double",
}


@dataclass(frozen=True)
class BodySchema:
    """Schema for one kind of body. ``texts`` maps columns to optional top-level string fields."""

    sql_type: str
    array_key: str
    entry_checks: tuple[str, ...]
    entry_fields: dict[str, str]
    texts: dict[str, str] = field(default_factory=dict)
    has_extra_cells: bool = False

    def parsed(self, body: str) -> str:
        """Return SQL that parses a body as ``sql_type``, yielding null on failure."""
        json_sql = (
            disambiguate_nested_keys(body, self.array_key)
            if self.has_extra_cells
            else body
        )
        return parse_object(json_sql, self.sql_type)

    def is_valid(self, parsed_body: str) -> str:
        """Return a SQL predicate that checks a parsed body and its entries against this schema."""
        entries = f"{parsed_body}.{self.array_key}"
        entry_is_valid = f"({' AND '.join(self.entry_checks)}) IS TRUE"
        conditions = [
            f"{parsed_body} IS NOT NULL",
            *(
                matches_type(f"{parsed_body}.{key}", "string")
                for key in self.texts.values()
            ),
            f"({entries} IS NULL OR forall({entries}, entry -> {entry_is_valid}))",
        ]
        return f"({' AND '.join(conditions)})"

    def entries(
        self, parsed_body: str, field_names: Iterable[str] | None = None
    ) -> str:
        """Return SQL for a valid body's entries as typed structs, with all fields by default."""
        fields = ", ".join(
            f"{self.entry_fields[n]} AS {n}" for n in field_names or self.entry_fields
        )
        return f"transform({parsed_body}.{self.array_key}, entry -> struct({fields}))"


def _text(expr: str, default: str = "") -> str:
    return f"coalesce(CAST({expr} AS string), '{default}')"


def _playlist_schema() -> BodySchema:
    video_id = "entry.contentDetails.videoId"
    return BodySchema(
        sql_type="""struct<
            items: array<struct<contentDetails: struct<videoId: variant>>>,
            nextPageToken: variant>""",
        array_key="items",
        entry_checks=(is_text(video_id),),
        entry_fields={"video_id": _text(video_id)},
        texts={"next_page_token": "nextPageToken"},
    )


def _videos_schema() -> BodySchema:
    counter_exprs = {
        name: f"entry.statistics.{key}" for name, key in COUNTER_KEYS.items()
    }
    thumbnail_urls = ", ".join(
        f"CAST(try_element_at(entry.snippet.thumbnails, '{size}').url AS string)"
        for size in THUMBNAIL_SIZES
    )
    return BodySchema(
        sql_type=f"""struct<items: array<struct<
            id: variant,
            snippet: struct<
                title: variant, publishedAt: variant, tags: array<variant>, categoryId: variant,
                thumbnails: map<string, struct<url: variant>>>,
            contentDetails: struct<duration: variant>,
            statistics: struct<{", ".join(f"{key}: string" for key in COUNTER_KEYS.values())}>
            >>>""",
        array_key="items",
        entry_checks=(
            is_text("entry.id"),
            matches_type("entry.snippet.title", "string"),
            matches_type("entry.snippet.publishedAt", "string"),
            matches_type("entry.snippet.categoryId", "string"),
            matches_type("entry.contentDetails.duration", "string"),
            f"(forall(entry.snippet.tags, tag -> {matches_type('tag', 'string')}) IS NOT FALSE)",
            f"""(forall(map_values(entry.snippet.thumbnails),
                        picture -> {matches_type("picture.url", "string")}) IS NOT FALSE)""",
            *(
                f"({c} IS NULL OR {strict_cast(c, 'bigint')} IS NOT NULL)"
                for c in counter_exprs.values()
            ),
        ),
        entry_fields={
            "video_id": _text("entry.id"),
            "title": _text("entry.snippet.title"),
            "published_at": strict_cast(
                _text("entry.snippet.publishedAt"), "timestamp"
            ),
            "duration_text": _text("entry.contentDetails.duration", default="PT0S"),
            "tags": "concat_ws(',', CAST(entry.snippet.tags AS array<string>))",
            "category_id": _text("entry.snippet.categoryId"),
            "thumbnail_url": f"coalesce(get(filter(array({thumbnail_urls}), url -> url <> ''), 0), '')",
            **{
                name: f"coalesce(try_cast({c} AS bigint), 0)"
                for name, c in counter_exprs.items()
            },
        },
    )


def _report_schema(
    column_types: dict[str, str], required: tuple[str, ...] = ()
) -> BodySchema:
    column_exprs = {
        name: f"get(entry, {position})" for position, name in enumerate(column_types)
    }
    return BodySchema(
        sql_type="struct<rows: array<array<variant>>>",
        array_key="rows",
        entry_checks=(
            f"size(entry) >= {len(column_exprs)}",
            *(f"NOT {is_null_or_missing(column_exprs[name])}" for name in required),
            *(
                matches_type(column_exprs[name], sql_type)
                for name, sql_type in column_types.items()
            ),
        ),
        entry_fields={
            name: f"try_cast({column_exprs[name]} AS {t})"
            for name, t in column_types.items()
        },
        has_extra_cells=True,
    )


BODY_SCHEMAS = {
    PLAYLIST: _playlist_schema(),
    VIDEOS: _videos_schema(),
    VIDEO_REPORT: _report_schema(VIDEO_REPORT_COLUMNS, required=("video_id",)),
    TRAFFIC_REPORT: _report_schema(TRAFFIC_REPORT_COLUMNS),
}
