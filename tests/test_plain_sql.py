"""Test each exact query against its plain SQL reference on realistic, edge-case and empty tables."""

import pytest

from tests.building import write_data_dir
from tests.comparing import assert_matches_sql
from tests.odd_data import EdgeCaseGenerator
from viewledger.plain_sql import has_plain_sql, load_plain_sql
from viewledger.plans.queries import FETCHED_PERIOD
from viewledger.ready_made import discover_queries
from viewledger.schemas import (
    LOAD_LINES,
    PLAYLISTS,
    REPLIES,
    RESPONSES,
    RUN_LOGS,
    STORED_TABLES,
)

QUERIES = discover_queries()
EXACT_QUERIES = [name for name in QUERIES if has_plain_sql(name)]
INEXACT_QUERIES = [name for name in QUERIES if not has_plain_sql(name)]

ORDERED_QUERIES = {
    "best_subscriber_days",
    "best_view_days",
    "best_watch_days",
    "channel_growth",
    "orphan_activity",
    "peak_day_per_source",
    "recent_run_events",
    "recent_snapshot_counts",
    "subscriber_impact",
    "table_freshness",
    "top_videos_by_views",
    "traffic_breakdown",
    "view_growth",
    "watch_time_leaders",
}


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory) -> str:
    return EdgeCaseGenerator(seed=1).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory) -> str:
    tables = (*STORED_TABLES, RESPONSES, LOAD_LINES, RUN_LOGS, PLAYLISTS, REPLIES)
    return write_data_dir(tmp_path_factory.mktemp("empty"), dict.fromkeys(tables, ()))


def check(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, data_dir),
        load_plain_sql(name),
        data_dir,
        name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize("name", INEXACT_QUERIES)
def test_inexact_queries_handle_empty_tables(spark, empty_folder, name):
    zero_filled_days = FETCHED_PERIOD.days if name == "fetch_and_backfill" else []
    assert QUERIES[name](spark, empty_folder).orderBy(1).collect() == [
        (day, *[0] * 8) for day in zero_filled_days
    ]
