"""Backfill historical activity, storing rows under their activity date.

The whole date range takes one scan and one write per table. Video reports are loaded for every
video they contain; traffic reports are loaded only for videos in the latest stored catalog.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.dates import DayRange
from viewledger.operators.decoding import REPORT_KINDS, activity_rows
from viewledger.operators.frames import measure_tables, union_by_name
from viewledger.operators.groups import prepare_for_skew_join
from viewledger.operators.responses import IS_OK, resolve_requests, request_outcomes
from viewledger.operators.runs import ActivityData
from viewledger.operators.snapshots import latest_video_ids, collect_dates
from viewledger.plans.activity import store_activity
from viewledger.runtime import checkpoint, run_concurrently
from viewledger.schemas import ACTIVITY_TABLES, ANALYTICS, METADATA, TRAFFIC, Table
from viewledger.sources.bodies import TRAFFIC_REPORT
from viewledger.sources.dataset import publish
from viewledger.sources.landing import read_landed
from viewledger.sources.warehouse import Warehouse, WriteResult

log = logging.getLogger(__name__)


def backfill(
    warehouse: Warehouse,
    landing_dir: str,
    start: str,
    end: str,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Reload both activity tables from ``start`` through ``end``, given as YYYY-MM-DD.

    Returns the resulting row counts per day and in total.
    """
    period = DayRange.parse(start, end)
    responses = read_landed(warehouse.spark, landing_dir, period.days)
    backfill_period(warehouse, responses, period, keep_unanswered)
    return rows_per_day(warehouse, period)


def backfill_period(
    warehouse: Warehouse,
    responses: DataFrame,
    period: DayRange,
    keep_unanswered: bool = False,
) -> None:
    """Overwrite the period's date partitions in both activity tables."""
    if not period.days:
        return
    metadata = warehouse.read_latest(METADATA)

    def load_table(table: Table) -> WriteResult:
        activity = historical_activity(responses, table, period.days, metadata)
        return store_activity(warehouse, activity, period.days, keep_unanswered)

    analytics, traffic = run_concurrently(
        warehouse.spark, (partial(load_table, t) for t in ACTIVITY_TABLES)
    )
    log.info(
        "Backfilled %d analytics rows and %d traffic rows", analytics.rows, traffic.rows
    )


def historical_activity(
    responses: DataFrame,
    table: Table,
    days: Sequence[date],
    metadata: DataFrame | None = None,
) -> ActivityData:
    """Return one activity table's rows and reports for ``days``, keyed by activity date.

    If ``metadata`` is given, traffic reports are filtered to the videos in its latest snapshot.
    """
    period_responses = responses.filter(F.col("data_date").isin(list(days)))
    reports = resolve_requests(period_responses, REPORT_KINDS[table])
    if table is TRAFFIC and metadata is not None:
        catalog = prepare_for_skew_join(latest_video_ids(metadata)).toDF("request_key")
        reports = reports.join(catalog, "request_key", "left_semi")
    reports = checkpoint(reports.withColumn("snapshot_date", F.col("data_date")))
    return ActivityData(table, activity_rows(table, reports), reports)


def rows_per_day(warehouse: Warehouse, period: DayRange) -> DataFrame:
    """Count stored activity rows, returning a 'day' row per date in the period and a 'total' row."""
    dfs_by_table = warehouse.read_by_table(*ACTIVITY_TABLES, days=period.days)
    dates = measure_tables(dfs_by_table, lambda _, df: df.select("snapshot_date"))
    daily_counts = (
        union_by_name([period.calendar(warehouse.spark), dates])
        .groupBy("snapshot_date")
        .agg(
            F.expr(f"count_if(table_name = '{ANALYTICS.name}') AS analytics_rows"),
            F.expr(f"count_if(table_name = '{TRAFFIC.name}') AS traffic_rows"),
        )
    )
    total = daily_counts.selectExpr(
        "'total' AS row_kind",
        "coalesce(sum(analytics_rows), 0) AS analytics_rows",
        "coalesce(sum(traffic_rows), 0) AS traffic_rows",
    )
    return union_by_name([daily_counts.selectExpr("'day' AS row_kind", "*"), total])


def backfill_missing_dates(
    warehouse: Warehouse, responses: DataFrame, metadata: DataFrame, period: DayRange
) -> DataFrame:
    """Load only the dates in the period that are missing from each activity table.

    Each date is written atomically, so a date with any rows is complete. Returns the outcome
    ('kept', 'loaded' or 'empty'), row count and video count for each table and date.
    """

    def backfill_table(table: Table) -> DataFrame:
        existing_dates = collect_dates(warehouse.read(table, period.days))
        if missing_dates := sorted(set(period.days) - set(existing_dates)):
            store_activity(
                warehouse,
                historical_activity(responses, table, missing_dates, metadata),
                missing_dates,
            )
        stored_df = warehouse.read(table, period.days).select(
            "snapshot_date", "video_id"
        )
        outcome = (
            F.when(F.col("snapshot_date").isin(existing_dates), "kept")
            .when(F.col("row_count") > 0, "loaded")
            .otherwise("empty")
        )
        return (
            union_by_name([period.calendar(warehouse.spark), stored_df])
            .groupBy(F.lit(table.name).alias("table_name"), "snapshot_date")
            .agg(
                F.count("video_id").alias("row_count"),
                F.count_distinct("video_id").alias("videos"),
            )
            .select(
                "table_name",
                "snapshot_date",
                outcome.alias("outcome"),
                "row_count",
                "videos",
            )
        )

    return union_by_name(
        run_concurrently(
            warehouse.spark, (partial(backfill_table, t) for t in ACTIVITY_TABLES)
        )
    )


def pending_traffic_reports(
    responses: DataFrame, metadata: DataFrame, period: DayRange
) -> DataFrame:
    """Return each catalog video and date in the period without a valid traffic report, with the reason."""
    traffic_responses = responses.filter(
        (F.col("kind") == TRAFFIC_REPORT) & period.holds("data_date")
    )
    request_statuses = (
        request_outcomes(traffic_responses, with_bodies=False)
        .groupBy(
            F.col("request_key").alias("video_id"),
            F.col("data_date").alias("activity_date"),
        )
        .agg(
            F.expr(f"bool_or({IS_OK}) AS is_complete"),
            F.expr("bool_or(outcome = 'failed') AS has_failed"),
            F.sum("responses").alias("responses"),
        )
    )
    required_reports = latest_video_ids(metadata).withColumn(
        "activity_date", F.explode(period.as_array())
    )
    return (
        required_reports.join(request_statuses, ["video_id", "activity_date"], "left")
        .filter("is_complete IS NOT TRUE")
        .selectExpr(
            "video_id",
            "activity_date",
            """CASE WHEN responses IS NULL THEN 'never_fetched'
                    WHEN has_failed THEN 'failed' ELSE 'malformed' END AS reason""",
            "coalesce(responses, 0) AS responses",
        )
    )


def publish_pending_requests(
    responses: DataFrame, metadata: DataFrame, period: DayRange, output_dir: str
) -> DataFrame:
    """Publish the pending traffic reports to ``<output_dir>/pending_requests`` for the fetcher."""
    return publish(
        pending_traffic_reports(responses, metadata, period),
        output_dir,
        "pending_requests",
    )
