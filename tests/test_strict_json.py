"""Tests for strict JSON parsing. All inputs are synthetic and most are deliberately malformed."""

import json
import random

from tests.building import at, batch, frame, item, load, response, row
from tests.comparing import collect_sorted_rows
from viewledger.operators.decoding import flat_video_items, traffic_report_rows
from viewledger.operators.responses import request_outcomes
from viewledger.plans.maintenance import load_lines
from viewledger.plans.merges import upsert_stats
from viewledger.schemas import LOAD_LINES, METADATA, RESPONSES, STATS
from viewledger.sources.bodies import BODY_SCHEMAS

INJECTION_PAYLOADS = [
    '],"x":[1',
    '],"closed":true} junk',
    ',{}],"found":[{},{}',
    ',null],"x":[null',
]
FRAGMENTS = [
    "]",
    "[",
    "}",
    "{",
    ",",
    ":",
    '"',
    " ",
    "\n",
    "1",
    "null",
    '"found"',
    "{}",
    *INJECTION_PAYLOADS,
]


def is_single_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_body_validation_matches_python_json_parser(spark):
    rng = random.Random(0)

    def make_noise(*counts: int) -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.choice(counts)))

    bodies = [f"{{}}{payload}" for payload in INJECTION_PAYLOADS]
    bodies += [
        f'{make_noise(0, 0, 1, 3)}{{"rows":[]{make_noise(0, 0, 4)}}}{make_noise(0, 1, 2, 5)}'
        for _ in range(2000)
    ]
    responses = [
        response(kind, 1, body, body) for kind in BODY_SCHEMAS for body in set(bodies)
    ]
    outcomes = collect_sorted_rows(
        request_outcomes(frame(spark, RESPONSES, responses)), "request_key", "outcome"
    )
    assert len(outcomes) == len(responses)
    assert [
        body
        for body, outcome in outcomes
        if (outcome == "ok") != is_single_json_object(body)
    ] == []


def test_extra_cell_is_ignored_in_otherwise_valid_report(spark):
    bodies = {
        "repeated key": '{"rows":[["A:",1,2,{"a":1,"a" :{"b\\"":1,"b\\"":2}}]]}',
        "broken cell": '{"rows":[["A",1,2,{"a":1,"a}]]}',
        "object as metric": '{"rows":[["A",{"a":1,"a":2},2]]}',
        **{payload: '{"rows":[["A",1,2]]}' + payload for payload in INJECTION_PAYLOADS},
    }
    responses = [
        response("traffic_report", 1, key, body) for key, body in bodies.items()
    ]
    decoded_df = traffic_report_rows(frame(spark, RESPONSES, responses))
    assert collect_sorted_rows(
        decoded_df, "video_id", "traffic_source_type", "views"
    ) == [("repeated key", "A:", 1)]


def test_invalid_load_files_do_not_block_valid_file(spark, warehouse):
    prefix = '{"video_id":"a","snapshot_date":"2025-03-01"'
    invalid_lines = [
        prefix + ',"video_id":null}',
        prefix + ',"video_id":"a"}',
        *(f"{prefix}}}{payload}" for payload in INJECTION_PAYLOADS),
    ]
    lines = [
        entry for i, text in enumerate(invalid_lines) for entry in load(i, STATS, text)
    ]
    lines = frame(
        spark, LOAD_LINES, lines + load(99, STATS, row("b", 1, view_count=1e18))
    )
    assert collect_sorted_rows(load_lines(warehouse, lines), "rows_loaded") == [
        (0,)
    ] * len(invalid_lines) + [(1,)]
    assert collect_sorted_rows(
        upsert_stats(warehouse, lines), "video_id", "view_count"
    ) == [("b", 10**18)]


def test_parses_iso_8601_timestamp_formats(spark, warehouse):
    valid_cases = {
        "2025-03-01T10:00Z": at(1, 10),
        "2025-03-01T10:00:00,5Z": at(1, 10, 0.5),
        "20250301T100000Z": at(1, 10),
        "2025-03-01T12+02": at(1, 10),
        "20250301T0930-0030": at(1, 10),
        "2025-03-01T11:00:01.0000019+01:00": at(1, 10, 1.000001),
    }
    invalid_cases = dict.fromkeys(
        ["2025-03-01T10:00", "2025-03-01", "2025-03-01T25:00Z"]
    )
    items = [item(text, publishedAt=text) for text in valid_cases | invalid_cases]
    items_df = flat_video_items(frame(spark, RESPONSES, [batch(1, items)]))
    assert (
        dict(collect_sorted_rows(items_df, "video_id", "published_at"))
        == valid_cases | invalid_cases
    )

    lines = load(
        1, METADATA, *(row(text, 1, published_at=text) for text in valid_cases)
    )
    load_lines(warehouse, frame(spark, LOAD_LINES, lines))
    assert (
        dict(collect_sorted_rows(warehouse.read(METADATA), "video_id", "published_at"))
        == valid_cases
    )
