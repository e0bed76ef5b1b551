"""Derive daily runs from landed responses.

A run is a channel and date with a playlist request. It is 'ok' if all its playlist and videos
requests are 'ok'; otherwise it is 'failed' and loads nothing, since a partial catalog would look
like deleted videos. Its catalog is the set of video ids on its playlist pages. Its reports are the
channel's video reports for the lookback date, plus that date's traffic reports for catalog videos.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.durations import FULL_LENGTH, SHORT
from viewledger.operators.decoding import REPORT_KINDS, activity_rows
from viewledger.operators.frames import union_by_name
from viewledger.operators.groups import (
    hash_salt,
    sampled_range_bucket,
    with_group_aggregates,
    with_running,
)
from viewledger.operators.responses import (
    IS_NOT_OK,
    IS_OK,
    decode_responses,
    latest_responses,
)
from viewledger.runtime import checkpoint, stage_as_parquet
from viewledger.schemas import ANALYTICS, TRAFFIC, Table
from viewledger.settings import LOOKBACK_DAYS
from viewledger.sources.bodies import PLAYLIST, TRAFFIC_REPORT, VIDEOS

RUN_KEY = ["channel_id", "snapshot_date"]
LISTED_VIDEO_KEY = [*RUN_KEY, "video_id"]

ROW_COUNT_COLUMNS = {ANALYTICS: "analytics_rows", TRAFFIC: "traffic_rows"}
SUMMARY_COUNT_COLUMNS = (
    "videos_processed",
    "shorts",
    "full_length",
    *ROW_COUNT_COLUMNS.values(),
    "analytics_errors",
)


@dataclass(frozen=True)
class ActivityData:
    """The decoded rows for one activity table, together with their source reports."""

    table: Table
    rows: DataFrame
    reports: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return self.reports.filter(IS_NOT_OK)


class DailyRuns:
    """The daily runs found in ``responses``, optionally restricted to ``days``.

    The constructor decodes and stages the playlist and videos responses once for reuse.
    ``item_fields`` selects the video item fields to keep (all by default). ``responses`` may also
    be a mapping from each kind to its ``decode_responses`` output.
    """

    def __init__(
        self,
        responses: DataFrame | Mapping[str, DataFrame],
        days: Sequence[date] | None = None,
        lookback_days: int = LOOKBACK_DAYS,
        item_fields: Sequence[str] | None = None,
    ) -> None:
        self.lookback_days = lookback_days
        self._responses = responses
        request_cols = (
            "kind",
            "channel_id",
            "data_date AS snapshot_date",
            "request_key",
            "outcome",
        )
        cols_with_ids = (*request_cols, "entries.video_id AS video_ids")
        pages = self._decided(PLAYLIST, days).selectExpr(*cols_with_ids)
        batches = self._decided(VIDEOS, days, item_fields).selectExpr(
            *cols_with_ids, "entries"
        )
        self._requests = stage_as_parquet(union_by_name([pages, batches]))
        self._id_lists = checkpoint(
            with_group_aggregates(
                self._requests.drop("entries"),
                RUN_KEY,
                hash_salt("request_key"),
                F.expr(f"bool_or(kind = '{PLAYLIST}') AS is_run"),
                F.expr(f"bool_and({IS_OK}) AS run_is_ok"),
            )
            .filter("is_run")
            .selectExpr("kind", *RUN_KEY, "run_is_ok", "outcome", "video_ids")
        )

    def _decided(
        self,
        kind: str,
        days: Sequence[date] | None,
        fields: Sequence[str] | None = None,
    ) -> DataFrame:
        if isinstance(self._responses, Mapping):
            decoded_df = self._responses[kind]
        else:
            decoded_df = decode_responses(self._responses, kind, fields)
        if days is not None:
            decoded_df = decoded_df.filter(F.col("data_date").isin(list(days)))
        return latest_responses(decoded_df)

    @cached_property
    def _has_ok_run(self) -> dict[date, bool]:
        status_by_day = self._id_lists.groupBy("snapshot_date").agg(
            F.bool_or("run_is_ok")
        )
        return dict(status_by_day.collect())

    @property
    def days(self) -> list[date]:
        """The dates with at least one run."""
        return sorted(self._has_ok_run)

    @property
    def ok_days(self) -> list[date]:
        """The dates with at least one 'ok' run."""
        return [day for day in self.days if self._has_ok_run[day]]

    def statuses(self) -> DataFrame:
        """Return ``run_is_ok`` and ``ids_listed`` per run. The count is null unless all pages are 'ok'."""
        id_count_expr = (
            f"IF(bool_and({IS_OK}), sum(coalesce(array_size(video_ids), 0)), NULL)"
        )
        pages = self._id_lists.filter(f"kind = '{PLAYLIST}'")
        return pages.groupBy(*RUN_KEY, "run_is_ok").agg(
            F.expr(id_count_expr).alias("ids_listed")
        )

    def catalog(self) -> DataFrame:
        """Return the video ids listed by 'ok' runs, including duplicates."""
        pages = self._id_lists.filter(f"run_is_ok AND kind = '{PLAYLIST}'")
        return pages.selectExpr(*RUN_KEY, "explode(video_ids) AS video_id")

    def items(self) -> DataFrame:
        """Return the video items of 'ok' runs, filtered to each run's catalog."""
        items = self._requests.selectExpr(*RUN_KEY, "inline(entries)")
        return items.join(self.catalog(), LISTED_VIDEO_KEY, "left_semi")

    def activity(self, table: Table) -> ActivityData:
        """Return the rows and reports of 'ok' runs for one activity table, keyed by run date."""
        report_days = [day - timedelta(self.lookback_days) for day in self.ok_days]
        reports = self._decided(REPORT_KINDS[table], report_days).withColumn(
            "snapshot_date", F.date_add("data_date", self.lookback_days)
        )
        if table is TRAFFIC:
            catalog_keys = self.catalog().withColumnRenamed("video_id", "request_key")
            reports = checkpoint(
                reports.join(catalog_keys, [*RUN_KEY, "request_key"], "left_semi")
            )
            return ActivityData(table, activity_rows(table, reports), reports)
        reports = checkpoint(reports)
        return ActivityData(
            table,
            activity_rows(table, reports).join(
                self.catalog(), LISTED_VIDEO_KEY, "left_semi"
            ),
            reports.join(self.statuses().filter("run_is_ok"), RUN_KEY, "left_semi"),
        )

    def unmatched_ids(self) -> DataFrame:
        """Return the ids in 'ok' runs that were listed but not returned, or returned but not listed."""
        issue = "IF(times_returned = 0, 'listed_not_returned', 'returned_not_listed') AS issue"
        return (
            self._id_lists.filter("run_is_ok")
            .selectExpr("kind", *RUN_KEY, "explode(video_ids) AS video_id")
            .groupBy("channel_id", F.col("snapshot_date").alias("run_date"), "video_id")
            .agg(
                F.expr(f"count_if(kind = '{PLAYLIST}') AS times_listed"),
                F.expr(f"count_if(kind = '{VIDEOS}') AS times_returned"),
            )
            .filter("times_listed = 0 OR times_returned = 0")
            .selectExpr(
                "channel_id",
                "run_date",
                "video_id",
                issue,
                "times_listed",
                "times_returned",
            )
        )


@dataclass(frozen=True)
class ResolvedRuns:
    """Runs whose ``run_is_ok`` status is already known, together with their responses.

    ``answers`` maps each kind to its decoded responses, which must include the run date. Unlike
    ``DailyRuns``, this class stages nothing, and each method reads only the kinds it needs.
    """

    answers: Mapping[str, DataFrame]
    runs: DataFrame

    def items(self) -> DataFrame:
        """Return the video items of 'ok' runs, filtered to each run's catalog."""
        return self._listed(
            self._decided(VIDEOS).selectExpr(*RUN_KEY, "inline(entries)"), "video_id"
        )

    def activity(self, table: Table) -> ActivityData:
        """Return the rows and reports of 'ok' runs for one activity table."""
        reports = self._decided(REPORT_KINDS[table])
        if table is TRAFFIC:
            reports = self._listed(reports, "request_key")
            return ActivityData(table, activity_rows(table, reports), reports)
        return ActivityData(
            table, self._listed(activity_rows(table, reports), "video_id"), reports
        )

    def _decided(self, kind: str) -> DataFrame:
        return _latest_responses_for_runs(
            self.answers[kind], self.runs.filter("run_is_ok")
        )

    def _listed(self, df: DataFrame, id_col: str) -> DataFrame:
        catalog = self._decided(PLAYLIST).selectExpr(
            *RUN_KEY, f"explode(entries.video_id) AS {id_col}"
        )
        return df.join(catalog, [*RUN_KEY, id_col], "left_semi")


def run_statuses(
    responses_by_kind: Mapping[str, DataFrame], run_keys: DataFrame
) -> DataFrame:
    """Compute the equivalent of ``DailyRuns.statuses`` for ``run_keys`` without reading video items."""
    pages, batches = (
        _latest_responses_for_runs(responses_by_kind[kind], run_keys)
        for kind in (PLAYLIST, VIDEOS)
    )
    pages = pages.selectExpr(
        *RUN_KEY, "outcome", "coalesce(array_size(entries), 0) AS ids"
    )
    return (
        union_by_name([pages, batches.select(*RUN_KEY, "outcome")])
        .groupBy(*RUN_KEY)
        .agg(
            F.expr(f"bool_and({IS_OK}) AS run_is_ok"),
            F.expr(
                f"IF(bool_and({IS_OK} OR ids IS NULL), sum(ids), NULL) AS ids_listed"
            ),
            F.count("ids").alias("pages"),
        )
        .filter("pages > 0")
        .drop("pages")
    )


def _latest_responses_for_runs(responses: DataFrame, runs: DataFrame) -> DataFrame:
    return latest_responses(responses.join(runs.select(*RUN_KEY), RUN_KEY, "left_semi"))


def error_messages(activity: ActivityData) -> DataFrame:
    """Build one message per failed or malformed report, identifying the report and its error."""
    prefix = "request_key" if activity.table is TRAFFIC else "'Analytics query failed'"
    return activity.rejected.selectExpr(
        *RUN_KEY,
        "kind",
        "request_key",
        f"{prefix} || ': ' || coalesce(error, outcome) AS message",
    )


def number_errors(messages: DataFrame) -> DataFrame:
    """Number each run's errors: video reports first, then traffic reports, each by request key.

    An expired token fails every report for a channel, so a run can have as many errors as videos.
    """
    errors = checkpoint(
        messages.withColumn("is_traffic", F.col("kind") == TRAFFIC_REPORT)
    )
    bucket = F.struct(
        "is_traffic", sampled_range_bucket(errors, "request_key").alias("keys")
    )
    numbered = with_running(
        errors, RUN_KEY, ["is_traffic", "request_key"], bucket, error_no=("sum", "1")
    )
    return numbered.selectExpr(
        *RUN_KEY, "CAST(error_no AS int) AS error_no", "kind", "request_key", "message"
    )


def item_counts(items: DataFrame) -> DataFrame:
    """Count each run's videos, in total and by format."""
    return items.groupBy(*RUN_KEY).agg(
        F.count("*").alias("videos_processed"),
        F.expr(f"count_if(video_type = '{SHORT}') AS shorts"),
        F.expr(f"count_if(video_type = '{FULL_LENGTH}') AS full_length"),
    )


def row_counts(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(*RUN_KEY).agg(F.count("*").alias(count_col))


def run_summaries(statuses: DataFrame, counts: Iterable[DataFrame]) -> DataFrame:
    """Summarize each run's status and counts. Each DataFrame in ``counts`` supplies some of the counts."""
    combined_df = union_by_name(
        [statuses.withColumns(dict.fromkeys(SUMMARY_COUNT_COLUMNS, F.lit(0))), *counts]
    )
    return (
        combined_df.groupBy(*RUN_KEY)
        .agg(
            F.expr("IF(bool_or(run_is_ok), 'ok', 'failed') AS run_status"),
            *(F.sum(name).alias(name) for name in SUMMARY_COUNT_COLUMNS),
        )
        .selectExpr(
            "*", "videos_processed AS metadata_rows", "videos_processed AS stats_rows"
        )
    )
