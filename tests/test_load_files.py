"""Tests for load file validation, ingestion and export. The invalid lines are synthetic."""

import json

import pytest

from tests.building import at, frame, load, row, traffic
from tests.comparing import collect_sorted_rows
from viewledger.plans.maintenance import REJECTED_LINES, load_lines
from viewledger.schemas import LOAD_LINES, METADATA, STATS, TRAFFIC, Table
from viewledger.sources.load_files import (
    validate_lines,
    export_json_lines,
    read_export,
    read_load_files,
)

VALID_LINES = [
    row("a", 1),
    row("", 1, title=None, duration_seconds=3.0, published_at="2025-03-01T00:00:00Z"),
    row(
        "a",
        1,
        duration_seconds=-(2**63),
        published_at="2025-03-01T05:30:00.123456789+05:30",
    ),
    ' { "snapshot_date" : "2024-02-29", "video_id" : "a" } ',
]

INVALID_LINES = [
    {"video_id": "a"},
    row(5, 1),
    row("a", 1, Title="x"),
    '{"video_id": "a", "snapshot_date": "2025-03-01"',
    '{"video_id": "a", "snapshot_date": "2025-03-01"} {}',
    '[{"video_id": "a", "snapshot_date": "2025-03-01"}]',
    "null",
    row(None, 1),
    row("a", 1, view_count=None),
    row("a", 1, title=["x"]),
    *(row("a", 1, duration_seconds=value) for value in ("3", 3.5, True, 2**63)),
    *(
        row("a", 1, snapshot_date=value)
        for value in ("2025-02-30", "2025-3-1", "", 20250301)
    ),
    *(
        row("a", 1, published_at=value)
        for value in ("", "2025-03-01", "2025-03-01T25:00:00Z", 0)
    ),
]

EDGE_CASE_ROWS = [
    row(
        "a",
        1,
        title='line\nbreak\r "quote" \\ \N{LINE SEPARATOR} \x85 \x00 🎬',
        tags="",
    ),
    *[row("A", 2, published_at=at(1, seconds=0.000001), duration_seconds=2**53 + 1)]
    * 2,
]


@pytest.mark.parametrize(
    ("lines", "verdict"),
    [(VALID_LINES, "good"), (INVALID_LINES, "bad"), ([None, "", " \t"], "blank")],
)
def test_validate_lines_classifies_each_line(spark, lines, verdict):
    validated_df = validate_lines(frame(spark, LOAD_LINES, load(1, METADATA, *lines)))
    assert validated_df.count() == len(lines)
    assert (
        collect_sorted_rows(validated_df.filter(f"verdict <> '{verdict}'"), "line")
        == []
    )


def test_load_is_appended_or_rejected_in_full(spark, warehouse):
    duplicate_row = traffic("a", 1, "SHORTS", 2.0, 3)
    lines = [
        *load(1, TRAFFIC, duplicate_row, "", duplicate_row) * 2,
        *load(2, STATS, row("a", 1), "cut", "{}"),
        *load(3, STATS, None),
        *load(4, Table("unknown", {}), row("a", 1)),
        *load(5, METADATA, *VALID_LINES),
    ]
    assert collect_sorted_rows(
        load_lines(warehouse, frame(spark, LOAD_LINES, lines)).drop("table_name")
    ) == [
        (1, 2, 0, None, "loaded", 2),
        (2, 3, 2, 2, "rejected", 0),
        (3, 0, 0, None, "loaded", 0),
        (4, 1, 1, 1, "rejected", 0),
        (5, 4, 0, None, "loaded", 4),
    ]
    assert (
        collect_sorted_rows(
            warehouse.read(TRAFFIC), "views", "estimated_minutes_watched"
        )
        == [(2, 3.0)] * 2
    )
    assert collect_sorted_rows(
        warehouse.read(METADATA), "duration_seconds", "published_at"
    )[:2] == [
        (-(2**63), at(1, seconds=0.123456)),
        (3, at(1)),
    ]
    assert warehouse.read(STATS).count() == 0
    assert collect_sorted_rows(
        warehouse.read(REJECTED_LINES), "load_id", "line_no"
    ) == [(2, 2), (2, 3), (4, 1)]


def test_export_overwrites_previous_output_and_round_trips(spark, tmp_path):
    export_json_lines(
        frame(spark, METADATA, [row("earlier", 9)]), METADATA, str(tmp_path)
    )
    df = frame(spark, METADATA, EDGE_CASE_ROWS)
    export_json_lines(df, METADATA, str(tmp_path))
    assert collect_sorted_rows(
        read_export(spark, METADATA, str(tmp_path))
    ) == collect_sorted_rows(df)

    (part_file,) = (tmp_path / METADATA.name / "snapshot_date=2025-03-02").glob(
        "part-*"
    )
    first_record = json.loads(part_file.read_text().splitlines()[0])
    assert list(first_record) == list(METADATA.columns)
    assert (first_record["title"], first_record["snapshot_date"]) == (
        None,
        "2025-03-02",
    )
    assert first_record["published_at"] == "2025-03-01T00:00:00.000001Z"


def test_export_can_be_reloaded(spark, warehouse, tmp_path):
    df = frame(spark, METADATA, EDGE_CASE_ROWS)
    export_json_lines(df, METADATA, str(tmp_path))
    load_lines(
        warehouse, read_load_files(spark, METADATA, str(tmp_path / METADATA.name))
    )
    assert collect_sorted_rows(warehouse.read(METADATA)) == collect_sorted_rows(df)


@pytest.mark.parametrize("line", INVALID_LINES[:5])
def test_read_export_raises_on_invalid_line(spark, tmp_path, line):
    (tmp_path / METADATA.name).mkdir()
    (tmp_path / METADATA.name / "part-0.json").write_text(
        load(1, METADATA, line)[0]["line"]
    )
    with pytest.raises(Exception, match="Not a row of video_metadata"):
        read_export(spark, METADATA, str(tmp_path)).collect()


def test_line_numbers_are_continuous_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for name in ("one", "two"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 1501))
        )
    lines_df = read_load_files(spark, STATS, str(tmp_path))
    count_exprs = ("count(*)", "count(DISTINCT load_id)", "count_if(line_no = line)")
    assert collect_sorted_rows(lines_df, *count_exprs) == [(3000, 2, 3000)]
