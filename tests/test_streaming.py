"""Streaming results are independent of arrival order, batching, restarts and replays."""

import random
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    arrow_table,
    at,
    frame,
    log_entry,
    march_date,
    page,
)
from tests.comparing import file_names, collect_sorted_rows
from tests.odd_data import EdgeCaseGenerator
from viewledger.schemas import RESPONSES, RUN_LOGS, STATS, TRAFFIC
from viewledger.sources.dataset import stream_table
from viewledger.streaming import fetches, run_status, totals

STREAMS = {
    "traffic_totals": (TRAFFIC, totals.start_traffic_totals, totals.TRAFFIC_TOTALS),
    "video_counters": (STATS, totals.start_video_counters, totals.VIDEO_COUNTERS.table),
    "request_failures": (
        RESPONSES,
        fetches.start_request_failures,
        fetches.REQUEST_FAILURES,
    ),
    "fetch_sessions": (RESPONSES, fetches.start_fetch_sessions, fetches.FETCH_SESSIONS),
    "run_status": (RUN_LOGS, run_status.start_run_status, run_status.RUN_STATUS),
}
TIMED_STREAMS = ("request_failures", "fetch_sessions", "run_status")


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory) -> str:
    return EdgeCaseGenerator(seed=2).write(tmp_path_factory.mktemp("odd"))


def split_shuffled_rows(data_dir: str, table, num_splits: int):
    rows = pq.read_table(f"{data_dir}/{table.name}.parquet")
    indices = random.Random(0).sample(range(len(rows)), len(rows))
    return [rows.take(indices[n::num_splits]) for n in range(num_splits)]


class StreamHarness:
    """Write input files for a streaming query and run it until all of them are processed."""

    def __init__(self, name: str, warehouse, source_dir: Path, **options) -> None:
        self.source, start_query, self.kept = STREAMS[name]
        self._start = partial(start_query, **options)
        self._warehouse = warehouse
        self._folder = source_dir
        (source_dir / self.source.name).mkdir()

    def deliver(self, *batches) -> None:
        input_dir = self._folder / self.source.name
        for batch in batches:
            pq.write_table(
                batch, input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
            )
        stream_df = stream_table(
            self._warehouse.spark, str(self._folder), self.source, 1
        )
        self._start(stream_df, self._warehouse).awaitTermination()

    def result(self):
        if self.kept is totals.VIDEO_COUNTERS.table:
            return totals.VIDEO_COUNTERS.read(self._warehouse).drop("previous_views")
        return self._warehouse.read(self.kept).drop("period")


def test_late_response_merges_sessions_across_days(warehouse, tmp_path):
    def build_responses(*timestamps):
        return arrow_table(RESPONSES, [page(1, "", fetched_at=ts) for ts in timestamps])

    harness = StreamHarness("fetch_sessions", warehouse, tmp_path)
    long_session_times = [at(3, 23, seconds=600 * n) for n in range(2 * 144 + 6)]
    harness.deliver(
        build_responses(at(1), *long_session_times), build_responses(at(6, seconds=600))
    )
    assert collect_sorted_rows(
        harness.result(), "session_start", "responses", "over_limit"
    ) == [
        (at(1), 1, False),
        (at(3, 23), 294, True),
        (at(6, seconds=600), 1, False),
    ]
    first_partition = f"period={(march_date(1) - date(1970, 1, 1)).days}"
    unaffected_files = {
        name for name in file_names(warehouse.root) if first_partition in name
    }
    harness.deliver(build_responses(at(6)))
    assert collect_sorted_rows(
        harness.result(), "session_start", "session_end", "responses"
    ) == [
        (at(1), at(1), 1),
        (at(3, 23), at(6, seconds=600), 296),
    ]
    assert unaffected_files and unaffected_files <= file_names(warehouse.root)


def test_late_response_rewrites_only_its_partition(warehouse, tmp_path):
    harness = StreamHarness("fetch_sessions", warehouse, tmp_path)
    harness.deliver(
        arrow_table(RESPONSES, [page(1, "", fetched_at=at(n, 6)) for n in range(1, 21)])
    )
    files_before = file_names(warehouse.path(harness.kept))
    harness.deliver(arrow_table(RESPONSES, [page(1, "", fetched_at=at(1, 6, -30))]))
    assert (
        len(files_before) == 20
        and len(files_before - file_names(warehouse.path(harness.kept))) == 1
    )
    assert collect_sorted_rows(harness.result(), "session_start", "responses")[:2] == [
        (at(1, 6, -30), 2),
        (at(2, 6), 1),
    ]


def test_late_completion_event_clears_timeout_alert(warehouse, tmp_path):
    harness = StreamHarness("run_status", warehouse, tmp_path)
    harness.deliver(
        arrow_table(RUN_LOGS, [log_entry(at(2, seconds=-40), "Pipeline started", "r")])
    )
    alerts_df = warehouse.read(run_status.RUN_ALERTS)
    assert collect_sorted_rows(alerts_df, "outcome", "due_at") == [
        ("timed_out", at(2, seconds=500))
    ]
    harness.deliver(
        arrow_table(RUN_LOGS, [log_entry(at(2, seconds=500), "Pipeline complete", "r")])
    )
    assert collect_sorted_rows(harness.result(), "outcome") == [("complete",)]
    assert warehouse.read(run_status.RUN_ALERTS).count() == 0
