"""Fetch API data for many channels in parallel and land every response, including failures.

Spark builds the requests and distributes them across tasks. A playlist's pages must be fetched
sequentially, but its batch and report requests are distributed like any others, so a very large
channel does not become a straggler.

Requests are sent in waves. Each wave is landed and then recorded in the fetch's journal under
``<landing>/_fetches``. An interrupted fetch therefore keeps its progress, and a rerun sends only
the remaining requests. Rerunning a completed fetch sends every request again.

Each wave costs a few Spark jobs regardless of its size. Waves grow while the API responds quickly,
so the number of waves scales with total call time rather than with the number of calls.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from datetime import date, timedelta
from time import monotonic

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.dates import DayRange
from viewledger.operators.frames import union_by_name
from viewledger.operators.groups import prepare_for_skew_join
from viewledger.operators.responses import (
    IS_NOT_OK,
    REQUEST_KEY_COLUMNS,
    resolve_requests,
)
from viewledger.runtime import checkpoint, new_scratch_path
from viewledger.schemas import RESPONSES, Table
from viewledger.sources import calls, folders
from viewledger.sources.bodies import PLAYLIST, TRAFFIC_REPORT, VIDEO_REPORT, VIDEOS
from viewledger.sources.calls import (
    BACKFILL_RETRY_POLICY,
    DAILY_RETRY_POLICY,
    RetryPolicy,
    Transport,
)
from viewledger.sources.landing import land, read_landed
from viewledger.sources.requests import (
    explode_video_batches,
    batch_video_ids,
    build_requests,
    single_id_subjects,
)
from viewledger.sources.warehouse import Warehouse

# Pickle the API clients by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(calls)

_REQUEST_COLUMNS = {
    **{name: RESPONSES.columns[name] for name in REQUEST_KEY_COLUMNS},
    "asked": "string",
}
COMPLETED_REQUESTS = Table(
    "answered", {**_REQUEST_COLUMNS, "page_no": "int"}, partition="data_date"
)

# Tombstone landed as attempt 0 so that a page or batch a later fetch no longer needs reads as empty.
SUPERSEDED_BODY = '{"superseded":true}'

# Maximum growth factor from one wave to the next.
WAVE_GROWTH = 4


@dataclass(frozen=True)
class Fetcher:
    """Makes up to ``concurrency`` API calls at a time and lands the responses.

    Each wave runs ``concurrency`` tasks. A task handles about ``requests_per_task`` requests in the
    first wave, then a multiple of that sized to fit ``wave_seconds`` at the previous wave's
    throughput. This bounds the work repeated when a task is lost. The ``calls_per_second`` rate
    limit is split evenly across tasks and includes retries.
    """

    transport: Transport | None
    landing: str
    concurrency: int = 8
    requests_per_task: int = 2000
    calls_per_second: float = math.inf
    wave_seconds: float = 30

    def __post_init__(self) -> None:
        if not self.calls_per_second > 0:
            raise ValueError("calls_per_second must be above 0")

    def fetch_day(
        self,
        playlists: DataFrame,
        run_date: date,
        lookback_days: int,
        retry_policy: RetryPolicy = DAILY_RETRY_POLICY,
    ) -> None:
        """Fetch and land the daily job's input for ``playlists`` (channel_id, playlist_id).

        Playlist pages are fetched first, then video items, then reports. A channel with a failed or
        malformed page or item batch cannot be loaded, so later steps skip it.
        """
        spark = playlists.sparkSession
        report_date = run_date - timedelta(lookback_days)
        journal = self._journal(spark, f"day-{run_date}-{lookback_days}")
        playlists = single_id_subjects(
            playlists.select("channel_id", "playlist_id").distinct(), "playlist_id"
        )
        self._fetch(
            build_requests(PLAYLIST, playlists, run_date), retry_policy, journal
        )

        pages = self._decided(PLAYLIST, run_date, journal)
        valid_pages = _exclude_failed_channels(pages, pages).selectExpr(
            "channel_id",
            "asked AS playlist_id",
            "page_no",
            "entries.video_id AS video_ids",
        )
        batches = batch_video_ids(valid_pages)
        self._fetch(build_requests(VIDEOS, batches, run_date), retry_policy, journal)

        items = self._decided(VIDEOS, run_date, journal)
        batches = _exclude_failed_channels(batches, items)
        report_requests = build_requests(VIDEO_REPORT, batches, report_date)
        videos = single_id_subjects(explode_video_batches(batches), "video_id")
        traffic_requests = build_requests(TRAFFIC_REPORT, videos, report_date)
        self._fetch(
            union_by_name([report_requests, traffic_requests]), retry_policy, journal
        )
        scope = {
            PLAYLIST: ([run_date], valid_pages),
            VIDEOS: ([run_date], valid_pages),
            VIDEO_REPORT: ([report_date], _exclude_failed_channels(valid_pages, items)),
        }
        self._finish(
            journal,
            scope,
            union_by_name(
                df.select(*REQUEST_KEY_COLUMNS)
                for df in (pages, items, report_requests)
            ),
        )

    def fetch_backfill(
        self,
        pages: DataFrame,
        traffic_keys: DataFrame,
        period: DayRange,
        retry_policy: RetryPolicy = BACKFILL_RETRY_POLICY,
    ) -> DataFrame:
        """Land a period's video reports for all listed videos, plus the selected traffic reports.

        ``pages`` has channel_id, playlist_id, page_no and video_ids; ``traffic_keys`` has video_id
        and activity_date. Only the owning channel can query a video, so videos in ``traffic_keys``
        that are not in any playlist are skipped. Returns the IDs of those unmatched videos.
        """
        journal = self._journal(
            pages.sparkSession, f"backfill-{period.start}-{period.end}"
        )
        batches = batch_video_ids(pages)
        listed_videos = explode_video_batches(batches)
        matched_videos = single_id_subjects(
            listed_videos.join(traffic_keys, "video_id"), "video_id"
        )
        report_requests = build_requests(
            VIDEO_REPORT, batches, F.explode(period.as_array())
        )
        traffic_requests = build_requests(
            TRAFFIC_REPORT, matched_videos, F.col("activity_date")
        )
        self._fetch(
            union_by_name([report_requests, traffic_requests]), retry_policy, journal
        )
        self._finish(journal, {VIDEO_REPORT: (period.days, pages)}, report_requests)
        return (
            traffic_keys.select("video_id")
            .distinct()
            .join(listed_videos, "video_id", "left_anti")
        )

    def _caller(self, retry_policy: RetryPolicy) -> calls.ApiClient:
        rate_limiter = calls.RateLimiter(self.concurrency / self.calls_per_second)
        return calls.ApiClient(self.transport, retry_policy, rate_limiter)

    def _equipped(self, requests: DataFrame) -> DataFrame:
        """Hook for subclasses to add any extra columns that their API client needs."""
        return requests

    def _journal(self, spark: SparkSession, name: str) -> Warehouse:
        """Return the journal of the unfinished fetch with this name, or a new journal."""
        folders.make_dirs(spark, folder := f"{self.landing}/_fetches/{name}")
        run_number = max(map(int, folders.list_dir(spark, folder)), default=1)
        run_number += folders.exists(spark, f"{folder}/{run_number}/finished")
        return Warehouse(spark, f"{folder}/{run_number}")

    def _decided(self, kind: str, day: date, journal: Warehouse) -> DataFrame:
        """Return the outcomes and video IDs of catalog requests from this fetch only."""
        responses = read_landed(journal.spark, self.landing, [day])
        resolved = resolve_requests(responses, kind, ["video_id"])
        return checkpoint(
            resolved.join(
                journal.read(COMPLETED_REQUESTS, [day]), list(REQUEST_KEY_COLUMNS)
            )
        )

    def _fetch(
        self, requests: DataFrame, retry_policy: RetryPolicy, journal: Warehouse
    ) -> None:
        spark = requests.sparkSession
        original_key = F.expr(f"IF(kind = '{PLAYLIST}', asked, request_key)")
        completed = journal.read(COMPLETED_REQUESTS).withColumn(
            "request_key", original_key
        )
        remaining = checkpoint(
            requests.join(completed, list(_REQUEST_COLUMNS), "left_anti")
        )
        num_buckets = math.ceil(
            remaining.count() / (self.concurrency * self.requests_per_task)
        )
        remaining = self._equipped(remaining).withColumn(
            "lot", F.pmod(F.xxhash64(*REQUEST_KEY_COLUMNS), F.lit(max(num_buckets, 1)))
        )
        queue = Warehouse(spark, new_scratch_path(spark))
        queue_table = Table("requests", dict(remaining.dtypes), partition="lot")
        columns = COMPLETED_REQUESTS.columns | RESPONSES.columns
        response_ddl = ", ".join(
            f"{n} {t}" for n, t in columns.items() if n != "response_id"
        )
        pending_buckets = sorted(queue.append(queue_table, remaining).partitions)
        wave_size = 1
        while pending_buckets:
            wave = pending_buckets[:wave_size]
            pending_buckets = pending_buckets[wave_size:]
            start_time = monotonic()
            # Checkpoint the responses so that losing an executor does not repeat completed calls.
            responses = checkpoint(
                queue.read(queue_table, wave)
                .drop("lot")
                .repartition(self.concurrency, *REQUEST_KEY_COLUMNS)
                .sortWithinPartitions("channel_id")
                .mapInPandas(self._caller(retry_policy).answer_all, response_ddl)
                .withColumn(
                    "response_id",
                    F.xxhash64(*REQUEST_KEY_COLUMNS, "attempt", "fetched_at"),
                )
            )
            growth_factor = min(
                WAVE_GROWTH, self.wave_seconds / (monotonic() - start_time)
            )
            wave_size = max(1, int(wave_size * growth_factor))
            land(responses, self.landing)
            journal.append(
                COMPLETED_REQUESTS, responses.where("attempt = 1"), rebalance=False
            )

    def _finish(
        self,
        journal: Warehouse,
        scope: dict[str, tuple[list[date], DataFrame]],
        current_requests: DataFrame,
    ) -> None:
        """Tombstone earlier requests not in ``current_requests`` and mark the journal finished.

        ``scope`` maps each request kind to the dates and channels that were refetched. Without
        tombstones, the stale last batch of a catalog that has shrunk would load duplicate videos.
        """
        landed_responses = union_by_name(
            read_landed(journal.spark, self.landing, days).where(F.col("kind") == kind)
            for kind, (days, _) in scope.items()
        )
        refetched_channels = union_by_name(
            channels.select(F.lit(kind).alias("kind"), "channel_id")
            for kind, (_, channels) in scope.items()
        )
        stale_requests = (
            landed_responses.groupBy(*REQUEST_KEY_COLUMNS)
            .agg(F.expr("max(struct(fetched_at, attempt)) AS last"))
            .where("last.attempt > 0")
            .join(
                current_requests.select(*REQUEST_KEY_COLUMNS),
                list(REQUEST_KEY_COLUMNS),
                "left_anti",
            )
            .join(
                prepare_for_skew_join(refetched_channels.distinct()),
                ["kind", "channel_id"],
                "left_semi",
            )
        )
        tombstones = stale_requests.selectExpr(
            *REQUEST_KEY_COLUMNS,
            "0 AS attempt",
            "last.fetched_at + INTERVAL 1 MICROSECOND AS fetched_at",
            "200 AS status",
            "string(NULL) AS error",
            f"'{SUPERSEDED_BODY}' AS body",
        ).withColumn(
            "response_id", F.xxhash64(*REQUEST_KEY_COLUMNS, "attempt", "fetched_at")
        )
        land(tombstones, self.landing)
        folders.make_dirs(journal.spark, f"{journal.root}/finished")


@dataclass(frozen=True)
class ReplayFetcher(Fetcher):
    """Replays recorded API responses instead of calling the network, for dry runs.

    Each request is joined to its recorded ``replies``. A call with no recording times out.
    """

    replies: DataFrame = field(kw_only=True)

    def _caller(self, retry_policy: RetryPolicy) -> calls.ApiClient:
        return calls.ReplayApiClient(None, retry_policy)

    def _equipped(self, requests: DataFrame) -> DataFrame:
        subject = F.expr(
            f"IF(kind = '{PLAYLIST}', substring_index(asked, ':', 1), asked)"
        )
        join_keys = ["kind", "channel_id", "data_date", "subject"]
        recorded_responses = (
            self.replies.withColumn("subject", subject)
            .groupBy(*join_keys)
            .agg(
                F.expr(
                    "to_json(collect_set(struct(asked, attempt, status, error, body)))"
                )
            )
            .toDF(*join_keys, "replies")
        )
        joined = requests.withColumn("subject", subject).join(
            recorded_responses, join_keys, "left"
        )
        return joined.drop("subject").fillna({"replies": "[]"})


def _exclude_failed_channels(df: DataFrame, resolved_requests: DataFrame) -> DataFrame:
    failed_channels = prepare_for_skew_join(
        resolved_requests.where(IS_NOT_OK).select("channel_id").distinct()
    )
    return df.join(failed_channels, "channel_id", "left_anti")
