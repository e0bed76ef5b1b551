"""Generate a small synthetic data directory covering the edge cases that the schemas allow.

Values are sampled from short lists, so ties, duplicate keys, nulls and boundary values are common.
Some response bodies and load file lines are deliberately malformed.
"""

import random
from collections.abc import Iterator
from pathlib import Path

from tests.building import (
    at,
    batch,
    failed_response,
    item,
    load,
    log_entry,
    page,
    response,
    row,
    traffic,
    write_data_dir,
)
from viewledger.schemas import (
    ANALYTICS,
    LOAD_LINES,
    METADATA,
    PLAYLISTS,
    RESPONSES,
    RUN_LOGS,
    STATS,
    TRAFFIC,
)

VIDEOS = ["a", "A", "b", "c", "d", "e", "f", "g", "é", "", " a", "🎬", "～", "x:y"]
TITLES = ["One", "one", "One ", "", 'two\n"lines"\\', "🎬", "～", "é"]
TITLES += ["e\N{COMBINING ACUTE ACCENT}", "\r\N{LINE SEPARATOR}\t"]
TAGS = ["a,b", "A, b ,a", "b,c", "c,d,,", "d,e", "", " ", "Ö,ö,x", "p,q,r,s", "\tp,q"]
SOURCES = ["SHORTS", "SHORTS ", "shorts", "EXT_URL", "PLAYLIST", ""]
MESSAGES = [
    "Pipeline started — run_id=0123abcd",
    "Pipeline started — run_id=XYZ, run_id=89abcdef0",
    "INFO:main:Pipeline started after Pipeline failed",
    "Pipeline complete — videos=63, shorts=51",
    "Pipeline completed — videos=none",
    "Pipeline failed — videos=4",
    "Pipeline complete, then Pipeline failed",
    "pipeline started",
    "Pipeline  failed over",
    "Wrote rows",
]


class EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def write(self, data_dir: Path) -> str:
        tables = {
            METADATA: self.stored(self.metadata, range(-4, 32), 0.85),
            STATS: self.stored(self.stats, range(-4, 32), 0.85),
            ANALYTICS: self.stored(self.analytics, range(-12, 32), 0.6),
            TRAFFIC: self.stored(self.traffic, range(-12, 32), 0.6),
            RESPONSES: self.repeated([*self.runs(), *self.reports()]),
            LOAD_LINES: self.repeated(self.loads()),
            RUN_LOGS: self.repeated([self.log_entry() for _ in range(300)]),
            PLAYLISTS: self.repeated([self.playlist(f"p{i}") for i in range(6)]),
        }
        return write_data_dir(data_dir, tables)

    def any(self, *values):
        return self.random.choice(values)

    def or_null(self, *values):
        return None if self.random.random() < 0.12 else self.any(*values)

    def some_videos(self) -> list[str]:
        return self.random.choices(VIDEOS, k=self.random.randrange(14))

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def stored(self, make_row, days: range, fill_rate: float) -> list[dict]:
        missing_days = self.random.sample(days[:-8], 5)
        return self.repeated(
            [
                make_row(video_id, day)
                for day in days
                for video_id in VIDEOS
                if day not in missing_days and self.random.random() < fill_rate
                for _ in range(self.any(1, 1, 2, 3))
            ]
        )

    def metadata(self, video_id: str, day: int) -> dict:
        stable_choice = random.Random(
            f"{video_id} {day // 6} {self.any(0, 0, 0, 1)}"
        ).choice
        publish_day = 2 * VIDEOS.index(video_id) - 8
        return row(
            video_id,
            day,
            title=self.or_null(stable_choice(TITLES)),
            published_at=self.or_null(
                at(publish_day), at(publish_day, seconds=-0.000001)
            ),
            duration_seconds=stable_choice(
                [None, -1, 0, 1, 60, 61, 180, 181, 600, 1800, 1801]
            ),
            duration_formatted=self.or_null("0:01", "3:00"),
            video_type=self.or_null("short", "full_length", "Short", "unknown", "tall"),
            tags=self.or_null(stable_choice(TAGS)),
            category_id=stable_choice([None, "", "22"]),
            thumbnail_url=stable_choice([None, "", "https://pictures.example/1.jpg"]),
        )

    def stats(self, video_id: str, day: int) -> dict:
        base_views = (day + 5) * (VIDEOS.index(video_id) % 4)
        return row(
            video_id,
            day,
            view_count=self.or_null(
                base_views, base_views, base_views, base_views + 3, 0, 5_000_000_000
            ),
            like_count=self.or_null(0, 0, 1, 2),
            comment_count=self.or_null(-1, 0, 1),
            favorite_count=self.or_null(0),
        )

    def analytics(self, video_id: str, day: int) -> dict:
        return row(
            self.any(*[video_id] * 9, "never described"),
            day,
            estimated_minutes_watched=self.or_null(0.0, 0.25, 8.75, 8.8125, -1.25),
            average_view_duration_seconds=self.or_null(0.0, 0.5, 2.5, 181.5),
            average_view_percentage=self.or_null(8.35, 1.45, 144.15),
            impression_ctr=self.any(*[None] * 9, -0.5),
            subscribers_gained=self.or_null(0, 1, 2),
            subscribers_lost=self.or_null(0, 1),
            shares=self.or_null(0, 3),
        )

    def traffic(self, video_id: str, day: int) -> dict:
        views = self.or_null(-1, 0, 1, 7, 7, 20, 21, 60)
        return traffic(
            video_id, day, self.or_null(*SOURCES), views, self.or_null(0.0, 0.25, 10.5)
        )

    def playlist(self, playlist_id: str) -> dict:
        video_ids = self.or_null(
            [self.or_null(*VIDEOS[:-2]) for _ in self.some_videos()]
        )
        channel_id = self.any("c1", "C1", "")
        return {
            "playlist_id": playlist_id,
            "channel_id": channel_id,
            "video_ids": video_ids,
        }

    def envelope(self, channel_id: str) -> dict:
        seconds = self.any(
            0, 540, 600, 1140.000001, 1200, 1800.000001, 2700, 3599.9, 3600, 4200
        )
        return {
            "channel_id": channel_id,
            "attempt": self.any(1, 1, 2),
            "fetched_at": at(self.any(31, 32, 33), self.any(0, 12, 23), seconds),
        }

    def spoiled(self, original: dict, probability: float) -> list[dict]:
        """Return the response, sometimes with an earlier or later conflicting response."""
        if self.random.random() > probability:
            return [original]
        day = (original["data_date"] - at(0).date()).days
        request = (original["kind"], day, original["request_key"])
        envelope = self.envelope(original["channel_id"])
        body = original["body"]
        status = self.any(429, 503, None)
        corrupt_body = self.any(None, "", "<html>", "[]", "{}", body[:-1], f"{body}x")
        conflicting = self.any(
            response(*request, corrupt_body, **envelope),
            failed_response(
                *request, status=status, error=self.or_null("no"), **envelope
            ),
        )
        return [original, conflicting]

    def item(self, video_id: str) -> dict:
        return item(
            video_id,
            self.any(0, 5, 5, 7_000_000_000),
            self.or_null("PT3M", "PT3M1S", "PT1H2S", "P1DT2H", "PT100S", ""),
            title=self.or_null(*TITLES),
            publishedAt=self.or_null(
                "2025-03-01T23:30:00.25-05:00", "2025-02-30T00:00:00Z", ""
            ),
            tags=self.or_null([], ["a,b", None, " c"]),
            thumbnails=self.or_null(
                {"maxresdefault": {"url": ""}, "high": {"url": "h"}}, {}
            ),
        )

    def runs(self) -> list[dict]:
        responses = [response("captions", 31, "k", {}), batch(36, [item("a")])]
        for day in range(30, 36):
            for channel_id in ("c1", "C1", "c2", ""):
                for catalog_response in self.catalog_answers(day, channel_id):
                    responses += self.spoiled(catalog_response, 0.1)
        return responses

    def catalog_answers(self, day: int, channel_id: str) -> Iterator[dict]:
        for key in self.random.sample(
            ["p:", "p:", "p:t", "p:T", "p:u:v", "q:", "loose"], 4
        ):
            next_token = self.any(None, "", "t", "t", "T", "u:v")
            yield page(
                day, self.some_videos(), key, next_token, **self.envelope(channel_id)
            )
        for key in ("p:1", "p:2"):
            yield batch(
                day,
                map(self.item, self.some_videos()),
                key,
                **self.envelope(channel_id),
            )

    def reports(self) -> list[dict]:
        responses = []
        for day in (-45, -44, -20, -9, -8, -7, -6, 27, 28, 29, 30, 32):
            for channel_id in ("c1", "C1", "c2"):
                count = self.any(*[2, 3.0, None] * 5, 3.5, "3")
                rows = [
                    [id_, 1.25, None, 8, count, 0, 1, "extra"]
                    for id_ in self.some_videos()
                ]
                envelope = self.envelope(channel_id)
                report = response("video_report", day, "p", {"rows": rows}, **envelope)
                responses += self.spoiled(report, 0.3)
                for video_id in self.some_videos():
                    cells = [
                        self.or_null(*SOURCES),
                        self.any(*[4, 4.0, None] * 5, 0.5, True),
                        0.75,
                    ]
                    body = {
                        "rows": self.any(
                            None, [], [cells], [cells, cells], [cells, cells[:2]]
                        )
                    }
                    envelope = self.envelope(channel_id)
                    report = response("traffic_report", day, video_id, body, **envelope)
                    responses += self.spoiled(report, 0.3)
        return responses

    def loads(self) -> list[dict]:
        bad_fields = [
            {"video_id": None},
            {"snapshot_date": "2025-02-30"},
            {"Video_id": "a"},
        ]
        bad_fields += [
            {"view_count": "7"},
            {"view_count": 7.5},
            {"published_at": ""},
            {"title": 5},
        ]
        lines = []
        for load_id in range(40):
            table, make_row = self.any(
                *[(STATS, self.stats)] * 3, (TRAFFIC, self.traffic)
            )
            valid_rows = [
                make_row(video_id, self.any(9, 30, 40))
                for video_id in self.some_videos()
            ]
            bad_row = {**make_row("a", 9), **self.any(*bad_fields)}
            extra_line = self.any(
                None, None, "", " \t", " \t", '{"video_id"', bad_row, bad_row
            )
            content = self.random.sample([*valid_rows, extra_line], len(valid_rows) + 1)
            lines += load(load_id, table, *content, submitted_at=at(32, self.any(1, 2)))
        for load_id, overrides in enumerate([{}, *bad_fields], start=100):
            metadata_row = row(
                "a", 9, title="One", published_at="2025-03-01T10:00:00.5+02:00"
            )
            lines += load(
                load_id, METADATA, metadata_row, {**metadata_row, **overrides}
            )
        return lines

    def log_entry(self) -> dict:
        seconds = self.any(0, 0, 100, 300, 540, 540.000001, 3300, 3599, 3700, 3840)
        return log_entry(
            at(self.any(26, 27, 31, 32, 33), self.any(0, 23), seconds),
            self.or_null(*MESSAGES),
            run_id=self.or_null("r1", "r2"),
            service=self.or_null(*["snapshot-daily"] * 6, "other"),
            severity=self.or_null("INFO", "WARNING"),
            instance_id=self.or_null("w1", "w2"),
            text_payload=self.any(None, None, self.any(*MESSAGES)),
        )
