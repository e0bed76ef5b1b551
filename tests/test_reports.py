"""Test reports and data quality checks on a channel small enough to verify by hand."""

import pytest

from tests.building import at, frame, log_entry, march_date, row, traffic
from tests.comparing import collect_rows, collect_sorted_rows
from viewledger.plans import publishing
from viewledger.quality.value_rules import quarantine_violations
from viewledger.reports import standard
from viewledger.schemas import ANALYTICS, METADATA, STATS, TRAFFIC
from viewledger.sources.warehouse import Warehouse

VIDEOS = {
    "A": ("Alpha", at(-100), "12:34", "full_length"),
    "B": ("Beta", at(-13), "3:00", "short"),
    "C": ("Gamma", at(17), "0:45", "short"),
    "X": ("Gone", at(-60), "0:30", "short"),
}

# Columns: video ID, day, views, likes, comments.
COUNTERS = [
    ("A", 10, 100, 10, 1),
    ("B", 10, 50, 0, 0),
    ("X", 10, 500, 5, 0),
    ("A", 16, 140, 12, 2),
    ("B", 16, 70, 0, 0),
    ("A", 17, 150, 12, 3),
    ("B", 17, 80, 0, 1),
    ("C", 17, 5, 0, 0),
]

# Columns: video ID, day, minutes watched, average view duration (seconds),
# average view percentage, subscribers gained, subscribers lost.
ACTIVITY = [
    ("A", 14, 10.0, 60.0, 8.0, 1, 0),
    ("A", 17, 30.25, 181.5, 24.0, 3, 1),
    ("B", 17, 2.5, 15.0, 8.35, 0, 1),
    ("X", 17, 1.0, 10.0, 33.0, 0, 0),
]

SOURCES = [
    ("A", 15, "PLAYLIST", 0, 0.0),
    ("A", 16, "PLAYLIST", 6, 20.0),
    ("A", 17, "PLAYLIST", 6, 20.25),
    ("A", 17, "EXT_URL", 4, 10.0),
    ("B", 17, "SHORTS", 10, 2.5),
]

ALPHA = ("Alpha v2", "full_length")
BETA = ("Beta", "short")
GAMMA = ("Gamma", "short")


def named(columns: str, video_id: str, day: int, *values) -> dict:
    return row(video_id, day, **dict(zip(columns.split(), values, strict=True)))


@pytest.fixture(scope="module")
def tables(spark):
    metadata_columns = "title published_at duration_formatted video_type"
    metadata = [
        named(metadata_columns, id_, day, *VIDEOS[id_]) for id_, day, *_ in COUNTERS
    ]
    metadata[5]["title"] = "Alpha v2"
    stats = [
        named("view_count like_count comment_count", *values) for values in COUNTERS
    ]
    analytics_columns = """estimated_minutes_watched average_view_duration_seconds average_view_percentage
                 subscribers_gained subscribers_lost"""
    return {
        METADATA: frame(spark, METADATA, metadata),
        STATS: frame(spark, STATS, stats),
        ANALYTICS: frame(
            spark, ANALYTICS, [named(analytics_columns, *values) for values in ACTIVITY]
        ),
        TRAFFIC: frame(spark, TRAFFIC, [traffic(*values) for values in SOURCES]),
    }


@pytest.fixture(scope="module")
def reports(spark, tables, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("reported")))
    warehouse.import_history(tables)
    standard_reports = publishing.standard_reports(warehouse, march_date(17))
    return standard_reports | publishing.verification_reports(tables)


def test_top_videos_for_earlier_snapshot_date(tables):
    top_df = standard.top_videos_by_views(
        tables[METADATA], tables[STATS], limit=2, day=march_date(10)
    )
    assert collect_rows(top_df, "title", "view_count") == [
        ("Gone", 500),
        ("Alpha", 100),
    ]


def test_duplicate_join_keys_count_all_pairs_without_join_explosion(spark):
    num_duplicates = 200_000
    key_exprs = (
        "IF(id < 0, 'b', 'a') AS video_id",
        "DATE '2025-03-01' AS snapshot_date",
    )
    metadata_df = spark.range(num_duplicates).selectExpr(
        *key_exprs,
        "string(id) AS title",
        "'short' AS video_type",
        "'0:01' AS duration_formatted",
    )
    stats_df = spark.range(num_duplicates).selectExpr(
        *key_exprs, "id AS view_count", "1L AS like_count", "0L AS comment_count"
    )
    overview_df = standard.latest_overview(metadata_df, stats_df)
    assert collect_rows(overview_df, "shorts", "total_likes") == [
        (num_duplicates**2, num_duplicates**2)
    ]
    top_df = standard.top_videos_by_views(metadata_df, stats_df, limit=3)
    assert collect_rows(top_df, "title", "view_count") == [
        (t, num_duplicates - 1) for t in ("0", "1", "10")
    ]


def test_invalid_rows_are_quarantined_with_all_violated_rules(spark, tmp_path):
    rows = [traffic("fine", 1, "", 0, 0.0), traffic("both", 1, None, -1, 0.0)]
    quarantine_violations({TRAFFIC: frame(spark, TRAFFIC, rows)}, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / f"{TRAFFIC.name}_quarantine"))
    expected = [("both", ["missing_value", "negative_value"])]
    assert collect_sorted_rows(quarantined_df, "video_id", "rule_names") == expected
