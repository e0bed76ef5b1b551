"""Health checks for the daily job: recent snapshots, table freshness and run logs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.dates import DayRange, time_bucket, utc_date
from viewledger.operators.frames import measure_tables, union_by_name
from viewledger.operators.groups import sampled_range_bucket, with_running
from viewledger.operators.snapshots import filter_recent_by_timestamp, recent_snapshots
from viewledger.quality.coverage import rows_per_table_and_day
from viewledger.schemas import METADATA, STATS, Table
from viewledger.settings import HEALTH_DAYS, JOB_SERVICE
from viewledger.sources.run_log import (
    COMPLETE,
    FAILED,
    LOG_BAND_SECONDS,
    STARTED,
    job_entries,
    mentions,
)


def recent_snapshot_counts(
    metadata: DataFrame, stats: DataFrame, as_of: date, days: int = HEALTH_DAYS
) -> DataFrame:
    """Return row counts per recent date for the two catalog tables, newest first."""
    recent_tables = {
        METADATA: recent_snapshots(metadata, as_of, days),
        STATS: recent_snapshots(stats, as_of, days),
    }
    counts = rows_per_table_and_day(recent_tables, "video_count")
    return counts.orderBy(F.desc("snapshot_date"), "table_name")


def table_freshness(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each table's latest snapshot date (null if the table is empty), newest first.

    Each input only needs to contain its latest partition.
    """
    latest_dates = measure_tables(tables, lambda _, df: df.agg(F.max("snapshot_date")))
    return latest_dates.toDF("tbl", "latest").orderBy(
        F.desc_nulls_last("latest"), "tbl"
    )


def run_events(
    logs: DataFrame,
    as_of: date | datetime,
    days: int = HEALTH_DAYS,
    service: str = JOB_SERVICE,
) -> DataFrame:
    """Return the job's recent start, completion and failure log entries, deduplicated."""
    return (
        filter_recent_by_timestamp(job_entries(logs, service), "logged_at", as_of, days)
        .filter(mentions(STARTED, COMPLETE, FAILED))
        .select(
            "insert_id",
            "logged_at",
            "text_payload",
            "json_payload.message",
            mentions(STARTED).alias("started"),
            mentions(COMPLETE).alias("completed"),
            mentions(FAILED).alias("failed"),
        )
        .distinct()
    )


def latest_events(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` rows of ``run_events``, newest first."""
    return (
        events.orderBy(F.desc("logged_at"), F.desc("insert_id"))
        .limit(limit)
        .select("insert_id", "logged_at", "text_payload", "message")
    )


def daily_health(
    metadata: DataFrame,
    stats: DataFrame,
    events: DataFrame,
    as_of: date,
    days: int = HEALTH_DAYS,
) -> DataFrame:
    """Return snapshot row counts and ``run_events`` counts per calendar day up to ``as_of``."""
    period = DayRange(as_of - timedelta(days), as_of)
    combined = union_by_name(
        [
            period.calendar(metadata.sparkSession, "check_date"),
            metadata.selectExpr("snapshot_date AS check_date", "true AS in_metadata"),
            stats.selectExpr("snapshot_date AS check_date", "true AS in_stats"),
            events.withColumn("check_date", utc_date("logged_at")),
        ]
    )
    return (
        combined.filter(period.holds("check_date"))
        .groupBy("check_date")
        .agg(
            F.count("in_metadata").alias("metadata_rows"),
            F.count("in_stats").alias("stats_rows"),
            F.expr("count(in_metadata) > 0 AND count(in_stats) > 0 AS has_snapshot"),
            F.count_if("started").alias("runs_started"),
            F.count_if("completed").alias("runs_completed"),
            F.count_if("failed").alias("runs_failed"),
        )
        .orderBy("check_date")
    )


def run_history(logs: DataFrame, service: str = JOB_SERVICE) -> DataFrame:
    """Return every run in the log with its outcome and its entry, warning and video counts.

    Plain-text entries have no run ID, but a worker executes one run at a time, so each entry is
    assigned to the latest preceding start event on its worker. A worker's entries are partitioned
    by time bucket and sampled range bounds, which also split bursts that share a timestamp.
    """
    entries = (
        job_entries(logs, service)
        .filter("instance_id IS NOT NULL")
        .withColumn("text", F.coalesce("json_payload.message", "text_payload"))
        .selectExpr(
            "instance_id",
            "logged_at",
            "insert_id",
            "severity <=> 'WARNING' AS is_warning",
            f"""CASE WHEN contains(text, '{STARTED}') THEN 'started'
                     WHEN contains(text, '{FAILED}') THEN 'failed'
                     WHEN contains(text, '{COMPLETE}') THEN 'complete' END AS event""",
            "IF(event = 'started', regexp_extract(text, 'run_id=([0-9a-f]{8})'), NULL) AS run_id",
            "IF(event = 'complete', regexp_extract(text, 'videos=([0-9]+)'), NULL) AS videos",
        )
        .distinct()
        .withColumn("place", F.struct("logged_at", "insert_id"))
    )
    sessionized = with_running(
        entries,
        group=["instance_id"],
        order=["logged_at", "insert_id"],
        band=F.struct(
            time_bucket("logged_at", LOG_BAND_SECONDS),
            sampled_range_bucket(entries, "place"),
        ),
        start=(
            "max",
            "IF(event = 'started', struct(logged_at, insert_id, run_id), NULL)",
        ),
    )
    end_event_expr = """min(struct(logged_at, insert_id, event, videos))
                FILTER (WHERE event IN ('complete', 'failed')) AS ending"""
    return (
        sessionized.filter("start IS NOT NULL")
        .groupBy("instance_id", "start")
        .agg(
            F.expr(end_event_expr),
            F.count("*").alias("entries"),
            F.count_if("is_warning").alias("warnings"),
        )
        .selectExpr(
            "start.insert_id",
            "instance_id",
            "nullif(start.run_id, '') AS run_id",
            "start.logged_at AS started_at",
            "ending.logged_at AS ended_at",
            "coalesce(ending.event, 'unfinished') AS outcome",
            "entries",
            "warnings",
            "try_cast(ending.videos AS bigint) AS videos",
        )
    )
