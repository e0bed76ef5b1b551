"""Streaming fetcher metrics: sliding-window failure rates and per-channel sessions."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewledger.functions.dates import elapsed_exceeds, time_bucket
from viewledger.functions.statuses import (
    IS_CALL,
    IS_FAILURE,
    IS_OTHER_FAILURE,
    IS_THROTTLED,
)
from viewledger.operators.frames import distinct_values, union_by_name
from viewledger.runtime import checkpoint
from viewledger.schemas import Table
from viewledger.settings import JOB_TIME_LIMIT_SECONDS
from viewledger.sources.warehouse import Warehouse
from viewledger.streaming.runner import period_of, start_journal

WINDOW_SECONDS = 3600
SLIDE_SECONDS = 900
SESSION_GAP_SECONDS = 600

_CALL_COLUMNS = {
    "response_id": "bigint",
    "fetched_at": "timestamp",
    "status": "int",
    "period": "int",
}

FAILURE_JOURNAL = Table(
    "request_failures_journal", {**_CALL_COLUMNS, "kind": "string"}, "period"
)
SESSION_JOURNAL = Table(
    "fetch_sessions_journal", {**_CALL_COLUMNS, "channel_id": "string"}, "period"
)

REQUEST_FAILURES = Table(
    "request_failures",
    {
        "window_start": "timestamp",
        "kind": "string",
        "responses": "bigint",
        "throttled": "bigint",
        "other_failures": "bigint",
        "failure_rate": "double",
        "period": "int",
    },
    partition="period",
)

_SESSION_COLUMNS = {
    "channel_id": "string",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "responses": "bigint",
    "failures": "bigint",
    "period": "int",
}

PARTIAL_SESSIONS = Table("fetch_session_pieces", _SESSION_COLUMNS, partition="period")
FETCH_SESSIONS = Table(
    "fetch_sessions", {**_SESSION_COLUMNS, "over_limit": "boolean"}, partition="period"
)


def start_request_failures(
    responses: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    period_hours: int = 24,
) -> StreamingQuery:
    """Start a stream of throttling and failure rates per call kind (1-hour window, 15-minute slide)."""
    to_period = partial(period_of, period_hours=period_hours)

    def refresh_partitions(journal_df: DataFrame, affected_periods: list[int]) -> None:
        windows_df = _aggregate_failure_windows(journal_df).filter(
            to_period("window_start") == F.col("period")
        )
        warehouse.replace(REQUEST_FAILURES, windows_df, affected_periods)

    # A call early in a period also falls in the previous period's windows, so journal it in both.
    earliest_window_start = (
        f"fetched_at - INTERVAL {WINDOW_SECONDS - SLIDE_SECONDS} SECONDS"
    )
    periods = F.explode(
        F.sequence(to_period(earliest_window_start), to_period("fetched_at"))
    )
    calls_df = responses.filter(IS_CALL).withColumn("period", periods)
    return start_journal(
        calls_df, warehouse, FAILURE_JOURNAL, refresh_partitions, every
    )


def _aggregate_failure_windows(calls_df: DataFrame) -> DataFrame:
    """Pre-aggregate calls into 15-minute buckets, then roll the buckets up into sliding windows."""
    bucket_start = F.timestamp_seconds(
        time_bucket("fetched_at", SLIDE_SECONDS) * SLIDE_SECONDS
    )
    window = F.window(
        "quarter", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
    )
    return (
        calls_df.groupBy("period", "kind", bucket_start.alias("quarter"))
        .agg(
            F.count("*").alias("responses"),
            F.expr(f"count_if({IS_THROTTLED}) AS throttled"),
            F.expr(f"count_if({IS_OTHER_FAILURE}) AS other_failures"),
        )
        .groupBy("period", "kind", window)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("responses", "throttled", "other_failures")
            )
        )
        .selectExpr(
            "*",
            "window.start AS window_start",
            "(throttled + other_failures) / responses AS failure_rate",
        )
    )


def start_fetch_sessions(
    responses: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    period_hours: int = 24,
) -> StreamingQuery:
    """Start a stream that sessionizes calls per channel and flags sessions over the job time limit.

    A session ends after more than ten minutes of inactivity. A late-arriving call can merge two
    sessions.
    """
    to_period = partial(period_of, period_hours=period_hours)

    def refresh_partitions(journal_df: DataFrame, affected_periods: list[int]) -> None:
        warehouse.replace(PARTIAL_SESSIONS, _build_partial_sessions(journal_df))
        sessions_df = _sessions_for_periods(warehouse, affected_periods, to_period)
        spanned_periods = F.explode(
            F.sequence(to_period("session_start"), to_period("session_end"))
        )
        # A superseded session always starts in a slot spanned by the session that replaces it.
        slots = F.explode(
            F.sequence(_session_slot("session_start"), _session_slot("session_end"))
        ).alias("slot")

        def upsert_sessions(existing_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.withColumn(
                "slot", _session_slot("session_start")
            ).join(
                sessions_df.select("channel_id", slots),
                ["channel_id", "slot"],
                "left_anti",
            )
            return union_by_name(
                [
                    unchanged_df,
                    sessions_df.withColumn("period", to_period("session_start")),
                ]
            )

        warehouse.rewrite(
            FETCH_SESSIONS,
            distinct_values(sessions_df, spanned_periods),
            upsert_sessions,
        )

    calls_df = responses.filter(IS_CALL).withColumn("period", to_period("fetched_at"))
    return start_journal(
        calls_df, warehouse, SESSION_JOURNAL, refresh_partitions, every
    )


def _sessions_for_periods(
    warehouse: Warehouse,
    affected_periods: list[int],
    to_period: Callable[[str], Column],
) -> DataFrame:
    """Return the full sessions that have at least one call in the affected periods.

    Initially reads partial sessions only for those periods and the adjacent ones. While a session
    might extend beyond the loaded periods, the scan is widened, doubling the margin each time.
    """
    gap = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"
    required_periods = F.explode(
        F.sequence(
            to_period(f"session_start - {gap}"), to_period(f"session_end + {gap}")
        )
    )
    loaded_periods, pending_periods, margin = set(), set(affected_periods), 1
    while pending_periods:
        loaded_periods |= {
            period + offset
            for period in pending_periods
            for offset in range(-margin, margin + 1)
        }
        partial_df = warehouse.read(PARTIAL_SESSIONS, loaded_periods)
        sessions_df = _merge_partial_sessions(
            partial_df.withColumn("is_touched", F.col("period").isin(affected_periods))
        )
        sessions_df = checkpoint(sessions_df.filter("is_touched"))
        pending_periods, margin = (
            set(distinct_values(sessions_df, required_periods)) - loaded_periods,
            2 * margin,
        )
    return sessions_df


def _session_slot(timestamp_col: str) -> Column:
    return time_bucket(timestamp_col, SESSION_GAP_SECONDS)


def _build_partial_sessions(calls_df: DataFrame) -> DataFrame:
    """Pre-aggregate each channel's calls into partial sessions, one per time slot.

    A slot is as long as the session gap, so all of its calls belong to the same session. This
    leaves at most 144 rows per day to sort, even for the busiest channel.
    """
    return calls_df.groupBy(
        "channel_id", "period", _session_slot("fetched_at").alias("slot")
    ).agg(
        F.min("fetched_at").alias("session_start"),
        F.max("fetched_at").alias("session_end"),
        F.count("*").alias("responses"),
        F.expr(f"count_if({IS_FAILURE}) AS failures"),
    )


def _merge_partial_sessions(partial_df: DataFrame) -> DataFrame:
    channel_window = Window.partitionBy("channel_id").orderBy("session_start")
    is_new_session = elapsed_exceeds(
        SESSION_GAP_SECONDS, "previous_end", "session_start"
    )
    exceeds_time_limit = elapsed_exceeds(
        JOB_TIME_LIMIT_SECONDS, "session_start", "session_end"
    )
    return (
        partial_df.withColumn("previous_end", F.lag("session_end").over(channel_window))
        .withColumn("session_no", F.count_if(is_new_session).over(channel_window))
        .groupBy("channel_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("responses").alias("responses"),
            F.sum("failures").alias("failures"),
            F.bool_or("is_touched").alias("is_touched"),
        )
        .withColumn("over_limit", exceeds_time_limit)
    )
