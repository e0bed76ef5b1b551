import os
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.building import frame, march_date, row
from tests.comparing import file_names, collect_sorted_rows
from viewledger.plans.maintenance import clear_date
from viewledger.runtime import run_concurrently, new_scratch_path, get_shared_dir
from viewledger.schemas import METADATA, STATS
from viewledger.sources.dataset import publish, read_table
from viewledger.sources.warehouse import Warehouse, WriteResult

COMPARED_COLUMNS = ("day(snapshot_date)", "video_id")


@pytest.fixture(params=["by path", "in the catalog"])
def stocked(request, spark, tmp_path) -> Warehouse:
    dataset = f"test_{uuid.uuid4().hex}" if request.param == "in the catalog" else None
    warehouse = Warehouse(spark, str(tmp_path / "it's a warehouse"), dataset)
    warehouse.create_tables()
    warehouse.append(
        STATS, frame(spark, STATS, [row("a", 1), row("b", 2), row("c", 3)])
    )
    return warehouse


def content(warehouse: Warehouse) -> list[tuple]:
    rows_from_path = collect_sorted_rows(warehouse.read(STATS), *COMPARED_COLUMNS)
    if table_name := warehouse.catalog_name(STATS):
        assert (
            collect_sorted_rows(warehouse.spark.table(table_name), *COMPARED_COLUMNS)
            == rows_from_path
        )
    return rows_from_path


def test_unwritten_table_is_empty_with_declared_schema(stocked, warehouse):
    for empty_df in (stocked.read(METADATA), warehouse.read(METADATA)):
        assert empty_df.dtypes == list(METADATA.columns.items())
        assert empty_df.count() == 0


def test_create_tables_is_idempotent(stocked):
    before = content(stocked), file_names(stocked.root)
    stocked.create_tables()
    assert (content(stocked), file_names(stocked.root)) == before


def test_new_dataset_discovers_existing_data_under_relative_root(spark, stocked):
    new_warehouse = Warehouse(
        spark, os.path.relpath(stocked.root), f"test_{uuid.uuid4().hex}"
    )
    new_warehouse.create_tables()
    assert content(new_warehouse) == [(1, "a"), (2, "b"), (3, "c")]


def test_rejects_dataset_registered_to_different_root(spark, tmp_path):
    dataset = f"test_{uuid.uuid4().hex}"
    Warehouse(spark, str(tmp_path / "first"), dataset).create_tables()
    with pytest.raises(ValueError, match="another warehouse"):
        Warehouse(spark, str(tmp_path / "second"), dataset).create_tables()


def test_replace_overwrites_only_target_partitions_and_clears_those_without_rows(
    spark, stocked
):
    content(stocked)
    unaffected_files = {
        name for name in file_names(stocked.root) if str(march_date(3)) in name
    }
    new_df = frame(spark, STATS, [row("x", 1), row("x", 1), row("y", 4)])
    for _ in range(2):
        result = stocked.replace(
            STATS, new_df, [march_date(1), march_date(2), march_date(4), march_date(5)]
        )
        assert result == WriteResult(3, frozenset({march_date(1), march_date(4)}))
        assert content(stocked) == [(1, "x"), (1, "x"), (3, "c"), (4, "y")]
    assert unaffected_files and unaffected_files <= file_names(stocked.root)


@pytest.mark.parametrize("column", ["video_id", "snapshot_date"])
def test_null_key_fails_write_and_preserves_existing_rows(spark, stocked, column):
    df = frame(spark, STATS, [row("x", 1), {**row("y", 2), column: None}])
    with pytest.raises(Exception, match=f"{column} must not be null"):
        stocked.replace(STATS, df, [march_date(1), march_date(2), march_date(3)])
    assert content(stocked) == [(1, "a"), (2, "b"), (3, "c")]


def test_clear_date_deletes_one_partition_and_is_idempotent(stocked):
    expected_files = {
        name for name in file_names(stocked.root) if str(march_date(2)) not in name
    }
    for day in (2, 2, 9):
        clear_date(stocked, march_date(day))
        assert file_names(stocked.root) == expected_files
    assert content(stocked) == [(1, "a"), (3, "c")]


def test_latest_day_updates_as_partitions_are_cleared(stocked):
    stocked.clear(STATS, [march_date(3)])
    assert collect_sorted_rows(stocked.read_latest(STATS), *COMPARED_COLUMNS) == [
        (2, "b")
    ]
    stocked.clear(STATS, [march_date(1), march_date(2)])
    assert stocked.latest_day(STATS) is None
    assert content(stocked) == []


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_writes_ignore_session_partition_overwrite_mode(
    spark, settings, stocked, tmp_path, mode
):
    settings({"spark.sql.sources.partitionOverwriteMode": mode})
    publish(stocked.read(STATS), str(tmp_path), "edition", "snapshot_date")
    stocked.replace(STATS, frame(spark, STATS, [row("x", 1)]), [march_date(2)])
    published_df = publish(
        stocked.read(STATS), str(tmp_path), "edition", "snapshot_date"
    )
    assert (
        collect_sorted_rows(published_df, *COMPARED_COLUMNS)
        == content(stocked)
        == [(1, "x"), (3, "c")]
    )


def test_warehouse_supports_read_table_and_date_filtering(spark, stocked):
    assert read_table(spark, stocked.root, STATS).count() == 3
    assert collect_sorted_rows(
        stocked.read(STATS, [march_date(2), march_date(9)]), *COMPARED_COLUMNS
    ) == [(2, "b")]


def test_append_does_not_commit_leftover_files_from_killed_job(spark, warehouse):
    stale_task_dir = f"{warehouse.path(STATS)}/_temporary/0/task_0_0000_m_000000"
    frame(spark, STATS, [row("lost", 1)]).write.partitionBy("snapshot_date").parquet(
        stale_task_dir
    )
    warehouse.append(STATS, frame(spark, STATS, [row("a", 1)]))
    assert collect_sorted_rows(warehouse.read(STATS), *COMPARED_COLUMNS) == [(1, "a")]


def test_rejects_invalid_dataset_name(spark):
    with pytest.raises(ValueError):
        Warehouse(spark, "anywhere", "two words")


def make_fake_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=str,
        getLocalProperty=lambda name: None,
    )
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    assert new_scratch_path(make_fake_session("yarn", "hdfs:///shared/")).startswith(
        "hdfs:///shared/v"
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    assert Path(get_shared_dir(make_fake_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn", None))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


@pytest.mark.parametrize(("rows_per_task", "files"), [(10_000, 4), (20, 2)])
def test_import_history_shuffles_only_to_avoid_small_files(
    spark, warehouse, rows_per_task, files
):
    history_df = spark.range(0, 2 * rows_per_task, 1, 2).selectExpr(
        "date_add(DATE '2025-03-01', int(id % 2)) AS snapshot_date",
        "string(id) AS video_id",
        *(f"id AS {name}" for name in STATS.columns if name.endswith("_count")),
    )
    for _ in range(2):
        warehouse.import_history({STATS: history_df})
    assert len(file_names(warehouse.path(STATS))) == files
    assert collect_sorted_rows(warehouse.read(STATS)) == collect_sorted_rows(history_df)
