"""Tests that latest-snapshot queries read only the date partitions they need."""

from datetime import timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.building import arrow_table, frame, march_date, row, write_data_dir
from tests.comparing import collect_sorted_rows
from viewledger.ready_made import discover_queries
from viewledger.schemas import ANALYTICS, METADATA, STATS, TRAFFIC
from viewledger.sources.snapshot import Snapshot

# Partitions each query reads, by table, in days before the first table's latest snapshot date.
CATALOG = {METADATA: [0], STATS: [0]}
ACTIVITY = {ANALYTICS: [0], METADATA: [0]}
REQUIRED_PARTITIONS = {
    "latest_metadata": {METADATA: [0]},
    "latest_video_ids": {METADATA: [0]},
    "earlier_stats": {STATS: [0, 7]},
    "view_growth": {STATS: [0, 7], METADATA: [0]},
    "traffic_breakdown": {TRAFFIC: [0]},
    "latest_overview": CATALOG,
    "top_videos_by_views": CATALOG,
    "top_videos_brief": CATALOG,
    "format_comparison": CATALOG,
    "format_comparison_brief": CATALOG,
    "recent_uploads": CATALOG,
    "tag_performance": CATALOG,
    "subscriber_impact": ACTIVITY,
    "watch_time_leaders": ACTIVITY,
}


def part_file(root: Path | str, table, snapshot_date) -> Path:
    partition_dir = Path(root, table.name, f"snapshot_date={snapshot_date}")
    partition_dir.mkdir(parents=True)
    return partition_dir / "part-0.parquet"


@pytest.mark.parametrize("name", REQUIRED_PARTITIONS)
def test_query_returns_no_rows_for_empty_warehouse(spark, warehouse, name):
    warehouse.create_tables()
    assert discover_queries()[name](spark, warehouse.root).isEmpty()


def test_latest_snapshot_skips_empty_partitions(spark, warehouse):
    warehouse.replace(
        STATS, frame(spark, STATS, [row("a", 1), row("b", 2), row("c", 3)])
    )
    warehouse.clear(STATS, [march_date(3)])
    empty_table = arrow_table(STATS, []).drop_columns("snapshot_date")
    pq.write_table(empty_table, part_file(warehouse.root, STATS, march_date(4)))
    part_file(warehouse.root, STATS, march_date(5)).with_name("_SUCCESS").touch()
    part_file(warehouse.root, STATS, "__HIVE_DEFAULT_PARTITION__")
    snapshot = Snapshot.latest(spark, warehouse.root, STATS)
    assert snapshot.day == march_date(2)
    assert collect_sorted_rows(
        snapshot.read(STATS, days_back=[0, 0, 1, 7]), "video_id"
    ) == [("a",), ("b",)]


def test_snapshot_date_filter_is_pushed_down_to_unpartitioned_export(spark, warehouse):
    write_data_dir(Path(warehouse.root), {METADATA: [row("a", 2), row("b", 9)]})
    warehouse.replace(STATS, frame(spark, STATS, [row("a", 2)]))
    metadata_df = Snapshot.latest(spark, warehouse.root, STATS).read(METADATA)
    assert collect_sorted_rows(metadata_df, "video_id") == [("a",)]
    assert (
        f"EqualTo(snapshot_date,{march_date(2)})"
        in metadata_df._jdf.queryExecution().toString()
    )

    newer_snapshot = Snapshot.latest(spark, warehouse.root, METADATA)
    assert (
        newer_snapshot.day == march_date(2) + timedelta(7)
        and newer_snapshot.read(STATS).isEmpty()
    )
