"""Backfill verification reports share table scans and match the standalone reports."""

import pytest

from tests.building import frame, row, traffic
from viewledger.plans.publishing import verification_reports
from viewledger.schemas import ANALYTICS, STORED_TABLES, TRAFFIC
from viewledger.sources.dataset import publish_all

NULL_DATE = {"snapshot_date": None}

# Duplicates, nulls in every column, and a video whose sum over all dates would overflow.
EDGE_CASE_ROWS = {
    ANALYTICS: [
        *[row("a", 1, subscribers_gained=3, subscribers_lost=1)] * 2,
        row("A", 2),
        row(None, 4, subscribers_gained=5),
        row("b", 4, subscribers_lost=2) | NULL_DATE,
    ],
    TRAFFIC: [
        *[traffic("a", 1, "SEARCH", 4, 0.125)] * 2,
        traffic("a", 1, None, 2, 1.5),
        traffic("A", 2, "", None),
        traffic(None, 3, "SEARCH", 0, 2.0),
        traffic(None, 3, None, 7, 2.0) | NULL_DATE,
        *(traffic("huge", day, "FEED", 2**62) for day in (5, 6)),
    ],
}


@pytest.mark.parametrize(("table", "scans"), [(ANALYTICS, 3), (TRAFFIC, 2)])
def test_reports_share_table_scans(spark, warehouse, tmp_path, rows_read, table, scans):
    rows = [row(f"v{i % 10}", i % 3) for i in range(1000)]
    warehouse.append(table, frame(spark, table, rows))
    reports = verification_reports(warehouse.read_by_table(*STORED_TABLES))
    publish_all(spark, reports, str(tmp_path / "reports"))
    assert rows_read.value == scans * len(rows)
