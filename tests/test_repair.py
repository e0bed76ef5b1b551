"""Test duplicate key repair: deduplicated output, archived rows and recovery from failures."""

import pytest

from tests.building import frame, march_date, row, traffic
from tests.comparing import file_names, collect_sorted_rows
from viewledger import cli
from viewledger.insights.queries import video_daily_facts
from viewledger.operators import groups
from viewledger.plans import repair
from viewledger.plans.repair import one_per_key, repair_keys, replaced_rows
from viewledger.quality.consistency import duplicate_keys
from viewledger.schemas import METADATA, STATS, TRAFFIC
from viewledger.sources.dataset import read_by_table

COUNTER_COLUMNS = ("video_id", "day(snapshot_date)", "view_count", "like_count")
DUPLICATE_ROWS = [
    ("a", 1, 5, 9),
    ("a", 1, 7, None),
    ("b", 1, 2, None),
    ("b", 1, 2, None),
]
UNIQUE_ROWS = [("c", 1, 1, None), ("c", 2, 3, None)]
MERGED_ROWS = [("a", 1, 7, 9), ("b", 1, 2, None)]


def append_stats(warehouse, *rows: tuple) -> None:
    records = (
        row(id_, day, view_count=views, like_count=likes)
        for id_, day, views, likes in rows
    )
    warehouse.append(STATS, frame(warehouse.spark, STATS, records))


@pytest.fixture
def faulty(warehouse):
    append_stats(warehouse, *DUPLICATE_ROWS, *UNIQUE_ROWS)
    return warehouse


def assert_is_repaired(warehouse) -> None:
    assert (
        collect_sorted_rows(warehouse.read(STATS), *COUNTER_COLUMNS)
        == MERGED_ROWS + UNIQUE_ROWS
    )
    assert (
        collect_sorted_rows(replaced_rows(warehouse, STATS), *COUNTER_COLUMNS)
        == DUPLICATE_ROWS
    )


def test_repair_rewrites_only_partitions_with_duplicates_and_is_idempotent(faulty):
    clean_partition_files = faulty.file_names(STATS, march_date(2))
    assert collect_sorted_rows(repair_keys(faulty)) == [
        (STATS.name, march_date(1), 5, 1, 3, 10),
        (STATS.name, march_date(2), 1, 0, 1, 3),
    ]
    assert_is_repaired(faulty)
    assert faulty.file_names(STATS, march_date(2)) == clean_partition_files

    files_before = file_names(faulty.root)
    rerun_summary = collect_sorted_rows(
        repair_keys(faulty), "rows_before", "conflicting_keys", "rows_after"
    )
    assert (
        rerun_summary == [(1, 0, 1), (3, 0, 3)]
        and file_names(faulty.root) == files_before
    )


def test_keys_match_exactly_and_strings_compare_by_code_point(spark, warehouse):
    sources = [None, None, "", "\xe9", "e\u0301", "X", "x", "x "]
    traffic_rows = [
        traffic("a", 1, source, views) for views, source in enumerate(sources)
    ]
    metadata_rows = [
        row("a", 1, title=title) for title in ("\uffff", "\U0001f600", None)
    ]
    warehouse.append(TRAFFIC, frame(spark, TRAFFIC, traffic_rows))
    warehouse.append(METADATA, frame(spark, METADATA, [*metadata_rows, row("A", 1)]))
    repair_keys(warehouse, tables=[TRAFFIC, METADATA])
    assert collect_sorted_rows(warehouse.read(TRAFFIC), "views") == [
        (views,) for views in range(1, 8)
    ]
    assert collect_sorted_rows(replaced_rows(warehouse, TRAFFIC), "views") == [
        (0,),
        (1,),
    ]
    repaired_metadata = collect_sorted_rows(
        warehouse.read(METADATA), "video_id", "title"
    )
    assert repaired_metadata == [("A", None), ("a", "\U0001f600")]


@pytest.mark.parametrize("afterwards", [False, True])
def test_rerun_recovers_failed_write_without_archiving_rows_twice(
    faulty, failing_writes, afterwards
):
    with failing_writes(STATS, afterwards), pytest.raises(OSError):
        repair_keys(faulty, tables=[STATS])
    expected_rows = MERGED_ROWS if afterwards else DUPLICATE_ROWS
    assert (
        collect_sorted_rows(faulty.read(STATS), *COUNTER_COLUMNS)
        == expected_rows + UNIQUE_ROWS
    )
    assert (
        collect_sorted_rows(replaced_rows(faulty, STATS), *COUNTER_COLUMNS)
        == DUPLICATE_ROWS
    )
    repair_keys(faulty, tables=[STATS])
    assert_is_repaired(faulty)


@pytest.mark.parametrize("step", ["_write_editions", "one_per_key"])
def test_failure_before_rewrite_preserves_original_rows(faulty, monkeypatch, step):
    def raise_disk_full(*_, **__):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(repair, step, raise_disk_full)
        repair_keys(faulty, tables=[STATS])
    assert (
        collect_sorted_rows(faulty.read(STATS), *COUNTER_COLUMNS)
        == DUPLICATE_ROWS + UNIQUE_ROWS
    )
    repair_keys(faulty, tables=[STATS])
    assert_is_repaired(faulty)


@pytest.mark.parametrize(("filter_words", "merges_all"), [(2**19, False), (1, True)])
def test_only_candidate_duplicates_are_merged(
    warehouse, monkeypatch, filter_words, merges_all
):
    def count_and_merge(df, table):
        input_counts.append(df.count())
        return one_per_key(df, table)

    # Use enough duplicate keys to saturate a one-word Bloom filter.
    input_counts = []
    stats = [(f"v{number:04d}", 1, number, None) for number in range(3000)]
    append_stats(warehouse, *stats, *stats[:1000])
    monkeypatch.setattr(groups, "FILTER_WORDS", filter_words)
    monkeypatch.setattr(repair, "one_per_key", count_and_merge)
    repair_keys(warehouse, tables=[STATS])
    assert input_counts == [4000 if merges_all else 2000]
    assert collect_sorted_rows(warehouse.read(STATS), *COUNTER_COLUMNS) == stats
    assert collect_sorted_rows(
        replaced_rows(warehouse, STATS), *COUNTER_COLUMNS
    ) == sorted(stats[:1000] * 2)


def test_second_repair_of_partition_preserves_previously_archived_rows(faulty):
    repair_keys(faulty, tables=[STATS])
    append_stats(faulty, ("a", 1, 8, 0))
    repair_keys(faulty, tables=[STATS])
    replaced_df = replaced_rows(faulty, STATS)
    assert collect_sorted_rows(replaced_df.groupBy("edition").count(), "count") == [
        (2,),
        (4,),
    ]
    assert collect_sorted_rows(faulty.read(STATS), *COUNTER_COLUMNS)[0] == (
        "a",
        1,
        8,
        9,
    )


def test_cli_repairs_only_requested_dates(faulty, capsys):
    append_stats(faulty, UNIQUE_ROWS[1])
    cli.main(f"repair-keys --root {faulty.root} --dates 2025-03-02 2025-03-03".split())
    assert "2025-03-01" not in capsys.readouterr().out
    assert (
        collect_sorted_rows(faulty.read(STATS), *COUNTER_COLUMNS)
        == DUPLICATE_ROWS + UNIQUE_ROWS
    )
    assert (
        collect_sorted_rows(replaced_rows(faulty, STATS), *COUNTER_COLUMNS)
        == [UNIQUE_ROWS[1]] * 2
    )
    assert replaced_rows(faulty, TRAFFIC).count() == 0


@pytest.mark.parametrize("crowded_groups", [0, 1, 5])
def test_filter_to_groups_handles_skewed_groups(spark, monkeypatch, crowded_groups):
    monkeypatch.setattr(groups, "CROWDED_ROWS", 2)
    monkeypatch.setattr(groups, "MAX_CROWDED_GROUPS", crowded_groups)
    names = ["a"] * 3 + ["b"] * 2 + ["c"] + [None] * 3
    df = spark.createDataFrame(list(enumerate(names)), "place int, name string")
    filtered_df = groups.filter_to_groups(
        df, df.groupBy("name").count().filter("count > 1")
    )
    assert collect_sorted_rows(filtered_df) == [
        (i, name) for i, name in enumerate(names) if name != "c"
    ]
