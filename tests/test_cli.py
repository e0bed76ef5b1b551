"""Tests for the CLI commands, in typical order of use."""

import json
import uuid

import pytest

from tests.building import frame, march_date, row
from tests.comparing import collect_sorted_rows
from tests.service import FakeService
from viewledger import cli
from viewledger.schemas import ANALYTICS, STATS
from viewledger.streaming.fetches import FETCH_SESSIONS
from viewledger.streaming.totals import VIDEO_COUNTERS


@pytest.fixture
def run(warehouse, landing, tmp_path, capsys):
    """Return a CLI runner that expands {root}, {landing} and {output} to the flag and its path."""
    paths = {"root": warehouse.root, "landing": landing, "output": tmp_path / "output"}
    options = {name: f"--{name} {path}" for name, path in paths.items()}

    def run_command(command: str) -> str:
        cli.main(command.format(**options).split())
        return capsys.readouterr().out

    return run_command


def test_fetch_and_load_then_fetch_and_backfill(warehouse, tmp_path, monkeypatch, run):
    monkeypatch.setattr(cli, "HttpTransport", lambda *_: FakeService({"p": 3}))
    # The API key and URLs are dummy values.
    (tmp_path / "key").write_text("made-up-key")
    (tmp_path / "playlists.csv").write_text("channel_id,playlist_id\nc1,p\n")
    common_args = (
        f"{{landing}} {{root}} --api-key-file {tmp_path}/key --token-folder {tmp_path}"
    )
    common_args += (
        " --catalog-url https://catalog.example --activity-url https://activity.example"
    )
    run(
        f"fetch-and-load {common_args} {{output}} --playlists {tmp_path}/playlists.csv --date 2025-03-10"
    )
    run(f"fetch-and-backfill {common_args} --start 2025-03-01 --end 2025-03-02")
    daily_counts_df = warehouse.read(ANALYTICS).groupBy("snapshot_date").count()
    assert collect_sorted_rows(daily_counts_df) == [
        (march_date(day), 3) for day in (1, 2, 10)
    ]
    assert len(list((tmp_path / "output").iterdir())) == 9


def test_load_files(spark, warehouse, tmp_path, run):
    for name, views in [("first", 1), ("correction", 2)]:
        (tmp_path / name).write_text(
            json.dumps(row("a", 1, view_count=views), default=str)
        )
    assert "loaded" in run(
        f"load-files {{root}} --table {STATS.name} --files {tmp_path}/first"
    )
    run(f"upsert-stats {{root}} --files {tmp_path}/correction")
    run(f"export {{root}} --table {STATS.name} {{output}}")
    exported_df = spark.read.json(
        str(tmp_path / "output" / STATS.name), recursiveFileLookup=True
    )
    assert collect_sorted_rows(exported_df, "snapshot_date", "view_count") == [
        (str(march_date(1)), 2)
    ]


def test_help_includes_query_descriptions(run, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    assert "view_growth: The ten videos" in capsys.readouterr().out


def test_rejects_invalid_date_format(run):
    with pytest.raises(SystemExit):
        run("backfill {landing} {root} --start 03/01/2025 --end 2025-03-02")
