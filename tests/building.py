"""Test data builders. All channels, videos and API responses are synthetic."""

import itertools
import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewledger.schemas import Table

_ids = itertools.count(1)


def march_date(day: int) -> date:
    """Return a date in March 2025. Days below 1 roll back to February, above 31 over to April."""
    return date(2025, 2, 28) + timedelta(day)


def at(day: int, hour: int = 0, seconds: float = 0) -> datetime:
    start = datetime(2025, 2, 28, tzinfo=timezone.utc)
    return start + timedelta(days=day, hours=hour, seconds=seconds)


def arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dictionaries, filling omitted columns with nulls."""
    rows = list(rows)
    unknown_columns = {name for row in rows for name in row} - set(table.columns)
    assert not unknown_columns, f"{table.name} has no {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(table.ddl)))


def frame(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows))


def write_data_dir(data_dir: Path, tables: Mapping[Table, Iterable[Mapping]]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(arrow_table(table, rows), data_dir / f"{table.name}.parquet")
    return str(data_dir)


def row(video_id: str, day: int, **values) -> dict:
    """Build a row for any warehouse table."""
    return {"video_id": video_id, "snapshot_date": march_date(day), **values}


def traffic(
    video_id: str, day: int, source: str | None, views: int | None, minutes=None
) -> dict:
    values = {
        "traffic_source_type": source,
        "views": views,
        "estimated_minutes_watched": minutes,
    }
    return row(video_id, day, **values)


def response(kind: str, day: int, key: str, body: object, **overrides) -> dict:
    """Build an HTTP 200 response with a later fetch time than any built before it."""
    response_id = next(_ids)
    return {
        "response_id": response_id,
        "kind": kind,
        "channel_id": "c1",
        "data_date": march_date(day),
        "request_key": key,
        "attempt": 1,
        "fetched_at": at(40, seconds=response_id),
        "status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **overrides,
    }


def failed_response(kind: str, day: int, key: str, **overrides) -> dict:
    return response(
        kind, day, key, None, **{"status": 500, "error": "backend error", **overrides}
    )


def page(
    day: int, video_ids: Iterable[str], key="p:", next_token=None, **overrides
) -> dict:
    items = [{"contentDetails": {"videoId": video_id}} for video_id in video_ids]
    return response(
        "playlist", day, key, {"items": items, "nextPageToken": next_token}, **overrides
    )


def item(video_id: str, views: int = 1, duration: str = "PT1M", **snippet) -> dict:
    return {
        "id": video_id,
        "snippet": {"title": f"About {video_id}", **snippet},
        "contentDetails": {"duration": duration},
        "statistics": {"viewCount": str(views)},
    }


def batch(day: int, items: Iterable[dict], key="p:1", **overrides) -> dict:
    return response("videos", day, key, {"items": list(items)}, **overrides)


def video_report(day: int, video_ids: Iterable[str], key="p", **overrides) -> dict:
    rows = [[video_id, 30.25, 181.5, 24.0, 3, 1, 2] for video_id in video_ids]
    return response("video_report", day, key, {"rows": rows}, **overrides)


def traffic_report(day: int, video_id: str, *views: int, **overrides) -> dict:
    rows = [["SUGGESTED", count, 1.5] for count in views]
    return response("traffic_report", day, video_id, {"rows": rows}, **overrides)


def successful_run_responses(
    day: int, video_ids: str, views: int = 1, **overrides
) -> list[dict]:
    """Build the responses for a successful run, with one video per character of ``video_ids``."""
    return [
        page(day, video_ids, **overrides),
        batch(day, [item(video_id, views) for video_id in video_ids], **overrides),
        video_report(day - 3, video_ids, **overrides),
        *(
            traffic_report(day - 3, video_id, views, **overrides)
            for video_id in video_ids
        ),
    ]


def load(
    load_id: int, table: Table, *lines: object, submitted_at: datetime = at(32)
) -> list[dict]:
    """Build one row per line of a load file, serializing dictionaries as JSON."""
    return [
        {
            "load_id": load_id,
            "table_name": table.name,
            "submitted_at": submitted_at,
            "line_no": line_no,
            "line": json.dumps(line, default=str) if isinstance(line, dict) else line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def log_entry(
    logged_at: datetime,
    message: str | None,
    run_id=None,
    service="snapshot-daily",
    **overrides,
) -> dict:
    return {
        "insert_id": f"e{next(_ids):08d}",
        "logged_at": logged_at,
        "severity": "INFO",
        "resource": {"type": "cloud_run_revision", "labels": {"service_name": service}},
        "instance_id": "w1",
        "json_payload": (
            None if message is None else {"message": message, "run_id": run_id}
        ),
        **overrides,
    }
