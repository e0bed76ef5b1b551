"""End-to-end jobs that fetch from the APIs and load the tables: a daily run with reports, or a backfill.

Both are idempotent and can be interrupted at any point. A rerun requests only the missing data and
produces the same tables.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.dates import DayRange
from viewledger.functions.statuses import IS_CALL
from viewledger.operators.decoding import REPORT_KINDS
from viewledger.operators.frames import union_by_name
from viewledger.operators.responses import IS_OK, REQUEST_KEY_COLUMNS, resolve_requests
from viewledger.operators.snapshots import latest_video_ids
from viewledger.plans.activity import rejected_reports_table
from viewledger.plans.backfill import backfill_period
from viewledger.plans.daily import ActivityPolicy
from viewledger.plans.publishing import refresh_reports
from viewledger.schemas import ACTIVITY_TABLES, METADATA, RESPONSES
from viewledger.settings import LOOKBACK_DAYS
from viewledger.sources.bodies import PLAYLIST
from viewledger.sources.dataset import latest_partition_dates, publish
from viewledger.sources.fetcher import Fetcher
from viewledger.sources.landing import read_landed
from viewledger.sources.warehouse import Warehouse


def fetch_and_load_day(
    fetcher: Fetcher,
    playlists: DataFrame,
    warehouse: Warehouse,
    report_dir: str,
    run_date: date,
    as_of: date | datetime,
    lookback_days: int = LOOKBACK_DAYS,
    policy: ActivityPolicy = ActivityPolicy(),
) -> dict[str, DataFrame]:
    """Fetch and load one day, then publish the standard reports, using the same lookback throughout."""
    fetcher.fetch_day(playlists, run_date, lookback_days)
    return refresh_reports(
        warehouse, fetcher.landing, report_dir, as_of, [run_date], lookback_days, policy
    )


def fetch_and_backfill(
    fetcher: Fetcher,
    pages: DataFrame,
    warehouse: Warehouse,
    start: str,
    end: str,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Fetch the reports from ``start`` through ``end`` (YYYY-MM-DD) and overwrite those dates.

    Traffic is fetched for the latest stored catalog. Catalog videos missing from ``pages`` are
    written to ``ownerless_videos`` under the warehouse root. Returns API call counts, error counts
    and stored totals per date.
    """
    period = DayRange.parse(start, end)
    catalog = latest_video_ids(warehouse.read_latest(METADATA))
    required_reports = catalog.withColumn("activity_date", F.explode(period.as_array()))
    unmatched_videos = fetcher.fetch_backfill(pages, required_reports, period)
    unmatched_videos = publish(unmatched_videos, warehouse.root, "ownerless_videos")
    responses = read_landed(warehouse.spark, fetcher.landing, period.days)
    backfill_period(warehouse, responses, period, keep_unanswered)
    return _backfill_totals(warehouse, responses, period, unmatched_videos.count())


def playlists_to_pages(playlists: DataFrame) -> DataFrame:
    """Convert each playlist to a single page containing all its ``video_ids``."""
    return playlists.selectExpr(
        "channel_id", "playlist_id", "0 AS page_no", "video_ids"
    )


def read_latest_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read playlist pages from only the latest landed date partition, with deterministic page numbers."""
    days = latest_partition_dates(spark, f"{landing_dir}/kind={PLAYLIST}", RESPONSES, 1)
    pages = resolve_requests(read_landed(spark, landing_dir, days), PLAYLIST)
    return pages.filter(IS_OK).selectExpr(
        "channel_id",
        "substring_index(request_key, ':', 1) AS playlist_id",
        "xxhash64(request_key) AS page_no",
        "entries.video_id AS video_ids",
    )


def _backfill_totals(
    warehouse: Warehouse, responses: DataFrame, period: DayRange, unmatched_count: int
) -> DataFrame:
    tables = (*ACTIVITY_TABLES, *map(rejected_reports_table, ACTIVITY_TABLES))
    analytics, traffic, *rejected = warehouse.read_by_table(
        *tables, days=period.days
    ).values()
    api_calls = responses.filter(F.col("kind").isin(*REPORT_KINDS.values())).filter(
        IS_CALL
    )
    metric_dfs = [
        period.calendar(warehouse.spark).withColumn(
            "ownerless_videos", F.lit(unmatched_count)
        ),
        api_calls.groupBy(*REQUEST_KEY_COLUMNS)
        .count()
        .selectExpr(
            "data_date AS snapshot_date", "1 AS requests", "count AS responses"
        ),
        *(reports.selectExpr("snapshot_date", "1 AS errors") for reports in rejected),
        analytics.selectExpr(
            "snapshot_date",
            "1 AS analytics_rows",
            "estimated_minutes_watched AS watch_minutes",
        ),
        traffic.selectExpr(
            "snapshot_date", "1 AS traffic_rows", "views AS traffic_views"
        ),
    ]
    metric_cols = ["requests", "responses", "errors", "ownerless_videos"]
    metric_cols += ["analytics_rows", "watch_minutes", "traffic_rows", "traffic_views"]
    sum_exprs = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_cols)
    return union_by_name(metric_dfs).groupBy("snapshot_date").agg(*sum_exprs)
