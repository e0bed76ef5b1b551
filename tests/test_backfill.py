import pytest

from tests.building import (
    failed_response,
    frame,
    march_date,
    response,
    row,
    traffic,
    traffic_report,
    video_report,
)
from tests.comparing import file_names, collect_sorted_rows
from viewledger.functions.dates import DayRange
from viewledger.plans.backfill import (
    backfill,
    backfill_missing_dates,
    pending_traffic_reports,
)
from viewledger.plans.maintenance import restamp
from viewledger.schemas import ACTIVITY_TABLES, METADATA, RESPONSES, TRAFFIC

PERIOD = DayRange(march_date(1), march_date(3))
CATALOG = [row("a", 20), row("a", 20), row("b", 20), row("gone", 19)]
BACKFILLED = [
    [(1, "a"), (1, "gone"), (4, "old")],
    [(1, "a"), (1, "a"), (2, "b"), (4, "old")],
]


@pytest.fixture
def responses(spark):
    rows = [
        video_report(1, ["a", "gone"]),
        failed_response("video_report", 2, "p"),
        video_report(4, "a"),
        traffic_report(1, "a", 5, 5),
        traffic_report(1, "gone", 5),
        response("traffic_report", 1, "b", "{"),
        traffic_report(2, "a"),
        traffic_report(2, "b", 7),
        failed_response("traffic_report", 3, "a"),
        failed_response("traffic_report", 3, "a"),
    ]
    return frame(spark, RESPONSES, rows)


def activity(warehouse) -> list[list[tuple]]:
    return [
        collect_sorted_rows(warehouse.read(t), "day(snapshot_date)", "video_id")
        for t in ACTIVITY_TABLES
    ]


def test_reports_without_valid_response_are_pending(spark, responses):
    assert collect_sorted_rows(
        pending_traffic_reports(responses, frame(spark, METADATA, CATALOG), PERIOD)
    ) == [
        ("a", march_date(3), "failed", 2),
        ("b", march_date(1), "malformed", 1),
        ("b", march_date(3), "never_fetched", 0),
    ]


def test_restamp_prefers_backfilled_rows_for_duplicate_dates(spark, tmp_path):
    traffic_df = frame(
        spark, TRAFFIC, [traffic(f"v{n}", n, "S", 1) for n in (7, 9, 10, 11, 12, 13)]
    )
    for _ in range(2):
        result = restamp(
            traffic_df, TRAFFIC, str(tmp_path), first_daily_run=march_date(10)
        )
        assert result.rows_dropped == 2
        days = collect_sorted_rows(
            result.rows, "day(activity_date)", "day(stored_date)"
        )
        assert days == [(7, 7), (8, 11), (9, 9), (10, 13)]
    assert (
        tmp_path / f"{TRAFFIC.name}_by_activity_date" / "activity_date=2025-03-08"
    ).is_dir()
