"""Tests for request outcomes and response decoding. The malformed payloads are synthetic."""

import json

from tests.building import (
    at,
    batch,
    failed_response,
    frame,
    item,
    march_date,
    page,
    response,
    traffic_report,
)
from tests.comparing import collect_sorted_rows
from viewledger.operators import decoding
from viewledger.operators.responses import resolve_requests, request_outcomes
from viewledger.plans.maintenance import quarantine_requests
from viewledger.schemas import RESPONSES

VALID_PAYLOADS = {
    "playlist": [
        "{}",
        ' {"items": null, "nextPageToken": null}\n',
        '{"Items": 5, "more": {"a": 1, "a": 2}}',
        '{"items": [{"contentDetails": {"videoId": ""}}]}',
    ],
    "videos": [
        '{"items": [{"id": "a"}]}',
        '{"items": [{"id": "a", "snippet": null, "statistics": {"likeCount": null}}]}',
        '{"items": [{"id": "a", "snippet": {"tags": [null], "thumbnails": {"high": null}}}]}',
        '{"items": [{"id": "a", "statistics": {"viewCount": "-3", "likeCount": 4}}]}',
    ],
    "video_report": [
        '{"rows": []}',
        '{"rows": [["a", null, 1, 2.5e0, 3.0, 1e2, 10.00, {"extra": true}]]}',
    ],
    "traffic_report": [
        '{"rows": [[null, null, null]]}',
        '{"rows": [["", 9223372036854775807, 0], ["", 0.0, -0]]}',
    ],
}

NOT_SINGLE_OBJECT = [
    None,
    "",
    " ",
    "null",
    "5",
    '"{}"',
    "[]",
    "[{}]",
    "{",
    "{}{}",
    "{},{}",
    "{} x",
]
NOT_STRICT_JSON = [
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1,}',
    "{a: 1}",
    "{}]}",
    "<html>",
]

MALFORMED_PAYLOADS = {
    "playlist": [
        *NOT_SINGLE_OBJECT,
        *NOT_STRICT_JSON,
        '{"items": {}}',
        '{"items": [null]}',
        '{"items": [{"contentDetails": {"videoid": "a"}}]}',
        '{"items": [{"contentDetails": {"videoId": 5}}]}',
        '{"nextPageToken": 5}',
    ],
    "videos": [
        '{"items": [{"id": "a"}, {}]}',
        '{"items": [{"id": null}]}',
        '{"items": [{"id": "a", "snippet": "text"}]}',
        '{"items": [{"id": "a", "snippet": {"title": 5}}]}',
        '{"items": [{"id": "a", "snippet": {"tags": "a,b"}}]}',
        '{"items": [{"id": "a", "snippet": {"tags": [["a"]]}}]}',
        *(
            json.dumps({"items": [{"id": "a", "statistics": {"favoriteCount": count}}]})
            for count in (
                "n/a",
                "",
                "1.0",
                "1e3",
                "5\n",
                "9223372036854775808",
                True,
                [1],
            )
        ),
    ],
    "video_report": [
        '{"rows": [["a", 1, 1, 1, 1, 1]]}',
        '{"rows": [[null, 1, 1, 1, 1, 1, 1]]}',
        '{"rows": [["a", 1, 1, 1, 1, 1, 3.5]]}',
        '{"rows": [["a", "1", 1, 1, 1, 1, 1]]}',
    ],
    "traffic_report": [
        '{"rows": [["a", 1, 1]',
        '{"rows": [["a", 1, 1]]',
        '{"rows": ""}',
        '{"rows": [null]}',
        '{"rows": ["abc"]}',
        '{"rows": [["a", true, 1]]}',
        '{"rows": [["a", "3", 1]]}',
        '{"rows": [["a", 1e-30, 1]]}',
        '{"rows": [["a", 3.0000000000000000000001, 1]]}',
        '{"rows": [["a", 9223372036854775808, 1]]}',
        '{"rows": [["a", 1, 1e999]]}',
    ],
    "captions": ["{}"],
}


def answers(spark, payloads: dict[str, list]):
    rows = [
        response(kind, 1, repr(body), body)
        for kind in payloads
        for body in payloads[kind]
    ]
    return frame(spark, RESPONSES, rows)


def test_accepts_optional_and_unknown_fields(spark):
    assert (
        collect_sorted_rows(
            request_outcomes(answers(spark, VALID_PAYLOADS)).filter("outcome <> 'ok'")
        )
        == []
    )


def test_invalid_json_or_schema_mismatch_is_malformed(spark):
    responses_df = answers(spark, MALFORMED_PAYLOADS)
    assert (
        collect_sorted_rows(
            request_outcomes(responses_df).filter("outcome <> 'malformed'"),
            "request_key",
        )
        == []
    )
    for kind in VALID_PAYLOADS:
        resolved_df = resolve_requests(responses_df, kind)
        assert set(collect_sorted_rows(resolved_df, "outcome", "entries IS NULL")) == {
            ("malformed", True)
        }


def test_selects_latest_response_by_time_then_attempt_then_id(spark):
    same_timestamp = {"fetched_at": at(1)}
    throttled = failed_response("traffic_report", 1, "mended", status=429)
    responses = [
        throttled,
        throttled,
        traffic_report(1, "mended", 1),
        traffic_report(1, "spoiled", 2),
        failed_response("traffic_report", 1, "spoiled", status=None),
        traffic_report(1, "by time", 3, fetched_at=at(2)),
        traffic_report(1, "by time", 4, attempt=9, **same_timestamp),
        traffic_report(1, "by attempt", 5, attempt=2, **same_timestamp),
        traffic_report(1, "by attempt", 6, **same_timestamp),
        traffic_report(1, "by id", 7, **same_timestamp),
        traffic_report(1, "by id", 8, **same_timestamp),
    ]
    responses_df = frame(spark, RESPONSES, responses)
    assert dict(
        collect_sorted_rows(
            decoding.traffic_report_rows(responses_df), "video_id", "views"
        )
    ) == {
        "mended": 1,
        "by time": 3,
        "by attempt": 5,
        "by id": 8,
    }
    outcomes = collect_sorted_rows(
        request_outcomes(responses_df), "request_key", "responses", "outcome"
    )
    assert outcomes[-2:] == [("mended", 2, "ok"), ("spoiled", 2, "failed")]


def test_missing_item_fields_use_defaults(spark):
    items_df = decoding.flat_video_items(
        frame(spark, RESPONSES, [batch(1, [{"id": "a"}])])
    )
    expected_metadata = ("a", "", None, 0, "0:00", "short", "", "", "")
    assert collect_sorted_rows(items_df) == [
        ("c1", march_date(1), "p:1", 1, *expected_metadata, 0, 0, 0, 0)
    ]


def test_decodes_tags_thumbnails_and_published_at(spark):
    def make_thumbnails(**urls):
        return {size: {"url": url} for size, url in urls.items()}

    items = [
        item(
            "a",
            tags=["x,y", None, " z"],
            thumbnails=make_thumbnails(maxresdefault="m", high="h"),
        ),
        item(
            "b",
            tags=[],
            thumbnails=make_thumbnails(maxresdefault="", default="d", high="h"),
        ),
        item(
            "c",
            publishedAt="2025-03-01T19:00:00.25-05:00",
            thumbnails=make_thumbnails(maxres="x"),
        ),
        item(
            "d",
            publishedAt="2025-03-01",
            thumbnails=make_thumbnails(high=None, default="d"),
        ),
    ]
    items_df = decoding.flat_video_items(frame(spark, RESPONSES, [batch(1, items)]))
    assert collect_sorted_rows(
        items_df, "item_no", "tags", "thumbnail_url", "published_at"
    ) == [
        (1, "x,y, z", "m", None),
        (2, "", "h", None),
        (3, "", "", at(2, seconds=0.25)),
        (4, "", "d", None),
    ]


def test_text_is_unescaped_without_trimming_or_normalization(spark):
    title = ' "é" e\N{COMBINING ACUTE ACCENT} \\ \n 🎬 '
    items_df = decoding.flat_video_items(
        frame(spark, RESPONSES, [batch(1, [item("a", title=title)])])
    )
    assert collect_sorted_rows(items_df, "title") == [(title,)]


def test_report_columns_are_mapped_by_position(spark):
    report_df = decoding.video_report_rows(answers(spark, VALID_PAYLOADS))
    assert [values[3:] for values in collect_sorted_rows(report_df)] == [
        (1, "a", None, 1.0, 2.5, 3, 100, 10)
    ]


def test_preserves_duplicate_video_ids_in_playlist(spark):
    video_ids_df = decoding.playlist_video_ids(
        frame(spark, RESPONSES, [page(1, "aba")])
    )
    assert collect_sorted_rows(video_ids_df, "item_no", "video_id") == [
        (1, "a"),
        (2, "b"),
        (3, "a"),
    ]


def test_quarantines_rejected_requests_with_response_bodies(spark, tmp_path):
    responses = [
        page(1, "a"),
        response("videos", 1, "cut", '{"it'),
        failed_response("videos", 1, "down"),
    ]
    outcomes_df = quarantine_requests(frame(spark, RESPONSES, responses), str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_requests"))
    assert outcomes_df.count() == 3
    assert collect_sorted_rows(quarantined_df, "request_key", "outcome", "body") == [
        ("cut", "malformed", '{"it'),
        ("down", "failed", None),
    ]
