from contextlib import contextmanager
from itertools import permutations

import pytest

from tests.building import (
    at,
    failed_response,
    frame,
    load,
    march_date,
    row,
    traffic,
    traffic_report,
)
from tests.comparing import file_names, collect_sorted_rows
from viewledger.functions.dates import DayRange
from viewledger.operators.frames import distinct_values
from viewledger.plans import merges
from viewledger.schemas import LOAD_LINES, METADATA, RESPONSES, STATS, TRAFFIC
from viewledger.sources.warehouse import Warehouse


def partition_files(warehouse, day: int) -> set[str]:
    return {name for name in file_names(warehouse.root) if str(march_date(day)) in name}


def test_revised_traffic_replaces_only_videos_with_valid_report(spark, warehouse):
    existing_rows = [
        traffic(video_id, 1, source, 1) for video_id in "abc" for source in ("X", "Y")
    ]
    existing_rows += [traffic("a", 2, "X", 1), traffic("a", 3, "X", 1)]
    warehouse.append(TRAFFIC, frame(spark, TRAFFIC, existing_rows))
    files_before = partition_files(warehouse, 3)
    response_rows = [
        traffic_report(1, "a", 9, 9),
        failed_response("traffic_report", 1, "b"),
        traffic_report(1, "c"),
        traffic_report(2, "a"),
        failed_response("traffic_report", 3, "a"),
    ]
    responses_df = frame(spark, RESPONSES, response_rows)
    period = DayRange(march_date(1), march_date(3))
    for _ in range(2):
        merged_df = merges.merge_revised_traffic(warehouse, responses_df, period)
        assert collect_sorted_rows(
            merged_df, "day(snapshot_date)", "video_id", "views", "origin"
        ) == [
            *[(1, "a", 9, "revised")] * 2,
            *[(1, "b", 1, "stored")] * 2,
            (3, "a", 1, "stored"),
        ]
    assert partition_files(warehouse, 3) == files_before
    assert warehouse.read(TRAFFIC).columns == list(TRAFFIC.columns)


def test_upsert_replaces_entire_row_with_latest_accepted_line(spark, warehouse):
    existing_rows = [
        row(video_id, 1, view_count=1, like_count=1) for video_id in "aabb"
    ] + [row("a", 2)]
    warehouse.append(STATS, frame(spark, STATS, existing_rows))
    files_before = partition_files(warehouse, 2)
    lines = [
        *load(9, STATS, row("a", 1, view_count=2), submitted_at=at(31)),
        *load(1, STATS, row("a", 1, view_count=3), row("A", 1, view_count=3.0)),
        *load(2, STATS, row("a", 1, view_count=4), row("a", 1, view_count=5)),
        *load(3, STATS, row("a", 1, view_count=6), row("b", 1, view_count="many")),
    ]
    merged_df = merges.upsert_stats(warehouse, frame(spark, LOAD_LINES, lines))
    columns = ("day(snapshot_date)", "video_id", "view_count", "like_count")
    expected = [
        (1, "A", 3, None, "inserted"),
        (1, "a", 5, None, "updated"),
        *[(1, "b", 1, 1, "kept")] * 2,
        (2, "a", None, None, "kept"),
    ]
    assert collect_sorted_rows(merged_df, *columns, "merge_action") == expected
    rerun_df = merges.upsert_stats(warehouse, frame(spark, LOAD_LINES, lines))
    assert collect_sorted_rows(rerun_df, *columns) == [
        values[:-1] for values in expected
    ]
    assert partition_files(warehouse, 2) == files_before
    next_merge_df = merges.upsert_stats(
        warehouse, frame(spark, LOAD_LINES, load(4, STATS, row("c", 1)))
    )
    assert collect_sorted_rows(
        next_merge_df.filter("merge_action <> 'kept'"), "video_id"
    ) == [("c",)]


def test_catalog_merge_is_order_independent(spark, tmp_path):
    batches = [
        [row("a", 1, title="z", tags="old"), row("gone", 2, title="Gone")],
        [row("a", 3, title="first copy")],
        [row("a", 3, title="second copy", category_id="22")],
    ]
    columns = (
        "video_id",
        "title",
        "tags",
        "category_id",
        "day(first_seen)",
        "day(last_seen)",
    )
    for i, batch_order in enumerate(permutations(batches)):
        warehouse = Warehouse(spark, str(tmp_path / str(i)))
        for snapshots in (*batch_order, batch_order[0]):
            merges.merge_into_current_catalog(
                warehouse, frame(spark, METADATA, snapshots)
            )
        assert collect_sorted_rows(
            merges.read_current_catalog(warehouse), *columns, "is_listed"
        ) == [
            ("a", "second copy", None, "22", 1, 3, True),
            ("gone", "Gone", None, None, 2, 2, False),
        ]


def test_failed_merge_leaves_catalog_unchanged(spark, warehouse):
    merges.merge_into_current_catalog(warehouse, frame(spark, METADATA, [row("a", 1)]))
    null_id_df = frame(spark, METADATA, [row("a", 2), row(None, 2)])
    with pytest.raises(Exception, match="must not be null"):
        merges.merge_into_current_catalog(warehouse, null_id_df)
    assert collect_sorted_rows(merges.read_current_catalog(warehouse), "last_seen") == [
        (march_date(1),)
    ]


@pytest.fixture
def stop_inside_the_commit(monkeypatch):
    """Return a context manager that fails a write between deleting and rewriting its partitions."""

    def clear_partitions_and_fail(warehouse, table, df, partitions):
        warehouse._clear(table, {*partitions, *distinct_values(df, table.partition)})
        raise OSError("stopped")

    @contextmanager
    def interrupt_commit():
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(Warehouse, "_overwrite", clear_partitions_and_fail)
            yield

    return interrupt_commit


def test_next_merge_recovers_interrupted_merge(
    spark, warehouse, stop_inside_the_commit
):
    def make_snapshot(video_id: str):
        return frame(spark, METADATA, [row(video_id, 1)])

    def merge_catalog():
        merges.merge_into_current_catalog(warehouse, make_snapshot("new"))
        return merges.read_current_catalog(warehouse)

    warehouse.import_history(
        {t: frame(spark, t, [row("kept", 1)]) for t in (STATS, TRAFFIC)}
    )
    merges.merge_into_current_catalog(warehouse, make_snapshot("kept"))
    reports_df = frame(spark, RESPONSES, [traffic_report(1, "new", 1)])
    lines_df = frame(spark, LOAD_LINES, load(1, STATS, row("new", 1)))
    for merge in (
        lambda: merges.merge_revised_traffic(
            warehouse, reports_df, DayRange(march_date(1), march_date(1))
        ),
        lambda: merges.upsert_stats(warehouse, lines_df),
        merge_catalog,
    ):
        with stop_inside_the_commit():
            merge()
        assert collect_sorted_rows(merge(), "video_id") == [("kept",), ("new",)]


def test_interrupted_merge_does_not_overwrite_later_load(
    spark, warehouse, stop_inside_the_commit
):
    def upsert(video_id: str):
        return merges.upsert_stats(
            warehouse, frame(spark, LOAD_LINES, load(1, STATS, row(video_id, 1)))
        )

    with stop_inside_the_commit():
        upsert("stopped")
    warehouse.replace(STATS, frame(spark, STATS, [row("loaded", 1)]))
    assert collect_sorted_rows(upsert("merged"), "video_id") == [
        ("loaded",),
        ("merged",),
    ]


def test_small_merges_do_not_rewrite_catalog_or_accumulate_files(spark, warehouse):
    def merge(video_numbers: range, day: int) -> None:
        rows = [
            row(f"v{number}", day, title=f"{number} {day}") for number in video_numbers
        ]
        merges.merge_into_current_catalog(warehouse, frame(spark, METADATA, rows))

    merge(range(20_000), 1)
    base_files = file_names(warehouse.root)
    for day in range(2, 10):
        merge(range(50 * day, 50 * day + 100), day)
    files = file_names(warehouse.root)
    assert base_files <= files and len(files - base_files) <= 3
    catalog_df = merges.read_current_catalog(warehouse)
    counts = collect_sorted_rows(
        catalog_df,
        "count(*)",
        "count_if(last_seen > first_seen)",
        "count_if(is_listed)",
    )
    assert counts == [(20_000, 450, 100)]
