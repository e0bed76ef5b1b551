"""Match run start and end events in the log stream, and alert on failed or timed-out runs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewledger.functions.dates import elapsed_exceeds, time_bucket
from viewledger.operators.groups import sampled_range_bucket, with_running
from viewledger.schemas import Table
from viewledger.settings import JOB_SERVICE, JOB_TIME_LIMIT_SECONDS
from viewledger.sources.run_log import (
    COMPLETE,
    FAILED,
    LOG_BAND_SECONDS,
    STARTED,
    job_entries,
)
from viewledger.sources.warehouse import Warehouse
from viewledger.streaming.runner import period_of, start_journal

RUN_JOURNAL = Table(
    "run_status_journal",
    {
        "insert_id": "string",
        "run_id": "string",
        "logged_at": "timestamp",
        "event": "string",
        "period": "int",
    },
    partition="period",
)

RUN_STATUS = Table(
    "run_status",
    {
        "insert_id": "string",
        "run_id": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "outcome": "string",
        "period": "int",
    },
    partition="period",
)

RUN_ALERTS = replace(RUN_STATUS, name="run_alerts").with_columns(due_at="timestamp")


def start_run_status(
    logs: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    period_hours: int = 24,
    service: str = JOB_SERVICE,
) -> StreamingQuery:
    """Start a stream that maintains each run's outcome.

    The outcome comes from the first end event within the time limit, or is 'timed_out' if there is
    none. Runs that are not 'complete' are also written to the alerts table. An alert is due at the
    time of the failure or timeout, and is retracted if a late-arriving event completes the run.
    """
    time_limit = f"INTERVAL {JOB_TIME_LIMIT_SECONDS} SECONDS"
    # An end event early in a period can match a start in the previous one, so journal it in both.
    earliest_start = f"IF(event = 'started', logged_at, logged_at - {time_limit})"
    periods = F.sequence(
        *(
            period_of(time_expr, period_hours)
            for time_expr in (earliest_start, "logged_at")
        )
    )
    events_df = (
        job_entries(logs, service)
        .selectExpr(
            "insert_id",
            "json_payload.run_id",
            "logged_at",
            f"""CASE WHEN startswith(json_payload.message, '{STARTED}') THEN 'started'
                     WHEN startswith(json_payload.message, '{COMPLETE}') THEN 'complete'
                     WHEN startswith(json_payload.message, '{FAILED}') THEN 'failed'
                END AS event""",
        )
        .filter("run_id IS NOT NULL AND event IS NOT NULL")
        .withColumn("period", F.explode(periods))
    )

    def refresh_partitions(journal_df: DataFrame, affected_periods: list[int]) -> None:
        warehouse.replace(RUN_STATUS, _resolve_run_outcomes(journal_df))
        alerts_df = warehouse.read(RUN_STATUS, affected_periods).filter(
            "outcome <> 'complete'"
        )
        due_at = f"coalesce(ended_at, started_at + {time_limit}) AS due_at"
        warehouse.replace(
            RUN_ALERTS, alerts_df.selectExpr("*", due_at), affected_periods
        )

    return start_journal(events_df, warehouse, RUN_JOURNAL, refresh_partitions, every)


def _resolve_run_outcomes(events_df: DataFrame) -> DataFrame:
    """Match each start to its run ID's next end event, using a running minimum in reverse time order.

    This avoids joining every start to every end, so a heavily reused run ID stays cheap. To limit
    skew, its events are distributed across tasks by time bucket and by sampled range bounds, which
    also split bursts within a single time bucket.
    """
    keyed_df = events_df.selectExpr(
        "*", "-unix_micros(logged_at) AS negated_time", "event = 'started' AS is_start"
    ).withColumn("place", F.struct("negated_time", "is_start", "insert_id"))
    matched_df = with_running(
        keyed_df,
        group=["period", "run_id"],
        order=["negated_time", "is_start"],
        band=F.struct(
            -time_bucket("logged_at", LOG_BAND_SECONDS),
            sampled_range_bucket(keyed_df, "place"),
        ),
        next_end=("min", "IF(is_start, NULL, struct(logged_at, insert_id, event))"),
    )
    exceeds_time_limit = elapsed_exceeds(
        JOB_TIME_LIMIT_SECONDS, "logged_at", "next_end.logged_at"
    )
    return (
        matched_df.filter("is_start")
        .withColumn("ending", F.when(~exceeds_time_limit, F.col("next_end")))
        .selectExpr(
            "insert_id",
            "run_id",
            "logged_at AS started_at",
            "ending.logged_at AS ended_at",
            "coalesce(ending.event, 'timed_out') AS outcome",
            "period",
        )
    )
