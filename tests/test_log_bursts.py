"""Tests that a sub-second log burst from one worker is spread across tasks to avoid skew."""

from collections import Counter

import pytest

from tests.building import at, frame, log_entry
from viewledger.operators.groups import with_running
from viewledger.quality import health
from viewledger.streaming import run_status

BURST_SIZE = 3000


@pytest.fixture
def band_sizes(monkeypatch) -> Counter:
    """Record the row count of each band, the window partition one task processes sequentially."""
    row_counts = Counter()

    def with_running_spy(rows, group, order, band, **aggregates):
        row_counts.update(rows.select(*group, band).collect())
        return with_running(rows, group, order, band, **aggregates)

    for module in (health, run_status):
        monkeypatch.setattr(module, "with_running", with_running_spy)
    return row_counts


def test_run_status_avoids_skew_for_repeatedly_started_run_id(spark, band_sizes):
    events_df = spark.range(BURST_SIZE + 1).selectExpr(
        "string(id) AS insert_id",
        "'same' AS run_id",
        "timestamp_micros(id DIV 1000) AS logged_at",
        "IF(id = 1500, 'failed', 'started') AS event",
        "0 AS period",
    )
    outcomes = Counter(
        row.outcome for row in run_status._resolve_run_outcomes(events_df).collect()
    )
    assert outcomes == {"failed": 1999, "timed_out": 1001}
    assert max(band_sizes.values()) < BURST_SIZE / 20
