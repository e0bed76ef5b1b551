"""Test the fetch jobs against a serial reference implementation, using recorded API responses."""

import json
from collections import defaultdict
from datetime import date
from itertools import batched

import pyarrow.parquet as pq
import pytest

from tests.building import response, write_data_dir
from tests.comparing import collect_sorted_rows, run_sql
from viewledger.plain_sql import load_plain_sql
from viewledger.plans import queries
from viewledger.plans.queries import FETCHED_DAY, FETCHED_PERIOD
from viewledger.schemas import RESPONSES


class SerialFetch:
    def __init__(self, data_dir, retry_statuses: tuple[int, ...], max_attempts: int):
        replies = pq.read_table(data_dir / "service_replies.parquet").to_pylist()
        key_columns = ("kind", "channel_id", "data_date", "asked", "attempt")
        self.replies = {
            tuple(reply[name] for name in key_columns): reply for reply in replies
        }
        playlists = pq.read_table(data_dir / "channel_playlists.parquet").sort_by(
            "playlist_id"
        )
        self.playlists = {
            (p["channel_id"], p["playlist_id"]): p["video_ids"]
            for p in playlists.to_pylist()
        }
        self.retried = retry_statuses
        self.attempts = max_attempts
        self.answers = []

    def call(
        self, kind: str, channel_id: str, day: date, key: str, request_params: str
    ) -> str | None:
        for attempt in range(1, self.attempts + 1):
            reply = self.replies.get(
                (kind, channel_id, day, request_params, attempt), {}
            )
            fields = {
                "channel_id": channel_id,
                "data_date": day,
                "status": reply.get("status"),
            }
            self.answers.append(
                response(kind, 0, key, reply.get("body"), attempt=attempt, **fields)
            )
            if fields["status"] not in self.retried:
                break
        return reply.get("body") if fields["status"] == 200 else None

    def listed(self, channel_id: str, playlist_id: str) -> list[str] | None:
        ids, page_tokens = [], [""]
        while len(page_tokens) == len(set(page_tokens)):
            key = f"{playlist_id}:{page_tokens[-1]}"
            try:
                page = json.loads(
                    self.call("playlist", channel_id, FETCHED_DAY, key, key)
                )
            except (TypeError, ValueError):
                return None
            ids += [
                entry["contentDetails"].get("videoId")
                for entry in page.get("items") or []
            ]
            page_tokens.append(page.get("nextPageToken") or "")
        return None if None in ids else ids

    @staticmethod
    def batches(ids_by_playlist: dict):
        seen = defaultdict(lambda: {None})
        for (channel_id, playlist_id), ids in ids_by_playlist.items():
            new_ids = [
                id_ for id_ in dict.fromkeys(ids or []) if id_ not in seen[channel_id]
            ]
            seen[channel_id].update(new_ids)
            for batch_number, batch in enumerate(batched(new_ids, 50), 1):
                yield channel_id, f"{playlist_id}:{batch_number}", batch

    def day(self, report_day: date, tmp_dir) -> list[dict]:
        ids_by_playlist = {
            playlist: self.listed(*playlist) for playlist in self.playlists
        }
        failed_channels = {
            channel_id
            for (channel_id, _), ids in ids_by_playlist.items()
            if ids is None
        }
        batches = [
            batch
            for batch in self.batches(ids_by_playlist)
            if batch[0] not in failed_channels
        ]
        for channel_id, key, ids in batches:
            self.call("videos", channel_id, FETCHED_DAY, key, ",".join(ids))
        failed_channels_sql = f"SELECT channel_id FROM ({load_plain_sql('request_outcomes')}) WHERE outcome <> 'ok'"
        responses_dir = write_data_dir(tmp_dir / "catalog", {RESPONSES: self.answers})
        failed_channels = {
            channel_id for (channel_id,) in sql_rows(failed_channels_sql, responses_dir)
        }
        for channel_id, key, ids in batches:
            if channel_id not in failed_channels:
                self.reports(channel_id, report_day, key, ids, ids)
        return self.answers

    def reports(self, channel_id: str, day: date, key: str, ids, catalog_ids) -> None:
        self.call("video_report", channel_id, day, key, ",".join(ids))
        for video_id in set(ids) & set(catalog_ids):
            self.call("traffic_report", channel_id, day, video_id, video_id)


def sql_rows(sql: str, data_dir) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


@pytest.fixture
def folder(test_data):
    return test_data / "sf0.01"


def test_fetch_and_backfill_matches_serial_reference(spark, folder, tmp_path):
    fetcher = SerialFetch(folder, (429, 503), 6)
    catalog_ids = {
        video_id for (video_id,) in sql_rows(load_plain_sql("latest_video_ids"), folder)
    }
    for day in FETCHED_PERIOD.days:
        for channel_id, key, ids in fetcher.batches(fetcher.playlists):
            fetcher.reports(channel_id, day, key, ids, catalog_ids)
    orphan_ids = catalog_ids.difference(*filter(None, fetcher.playlists.values()))
    expected = f"""
        SELECT day, requests, responses, errors, {len(orphan_ids)},
               coalesce(COLUMNS('analytics|minutes|traffic|views'), 0)
        FROM (SELECT data_date AS day, count(*) AS requests, sum(responses)::BIGINT AS responses,
                     count(*) FILTER (outcome <> 'ok') AS errors
              FROM ({load_plain_sql("request_outcomes")}) GROUP BY ALL)
        LEFT JOIN (SELECT activity_date AS day, count(*) AS analytics,
                          sum(estimated_minutes_watched) AS minutes
                   FROM ({load_plain_sql("video_report_decode")}) GROUP BY ALL) USING (day)
        LEFT JOIN (SELECT activity_date AS day, count(*) AS traffic, sum(views)::BIGINT AS views
                   FROM ({load_plain_sql("traffic_report_decode")}) GROUP BY ALL) USING (day)
        ORDER BY day"""
    expected = sql_rows(
        expected, write_data_dir(tmp_path, {RESPONSES: fetcher.answers})
    )
    totals = collect_sorted_rows(queries.fetch_and_backfill(spark, str(folder)))
    assert [(day, rest) for day, *rest in totals] == [
        (d, pytest.approx(r)) for d, *r in expected
    ]
