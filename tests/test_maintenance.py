"""Tests for rebuilds, erasure, archiving and lookups. All files and personal data are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import collect_sorted, create_session, get_stage_metrics
from tests.rows import feed, make_run
from tests.test_bronze import SWAPPED_HEADER, write_landing_file, collect_bronze_rows
from tillwater.model import ORDERS, PRODUCTS, SHIPMENTS
from tillwater.plans import archive
from tillwater.plans.archive import archive_loaded_files, build_archive_report
from tillwater.plans.bronze import ingest_new_files
from tillwater.plans.lake import Lake
from tillwater.runtime import small_frame
from tillwater.sources.files import Location


def test_archives_only_loaded_expired_files_without_reingesting(lake, stops):
    expired_file = write_landing_file(
        lake, "incremental/s_20250101000000.csv", "old", "old", ending="\r\n"
    )
    content = expired_file.read_bytes()
    write_landing_file(lake, "incremental/s_20250106000000_1.csv", "recent")
    write_landing_file(
        lake, "incremental/s_20250101000000_2.csv", "refused", header=SWAPPED_HEADER
    )
    ingest_new_files(lake, SHIPMENTS, make_run(20))
    write_landing_file(lake, "incremental/s_20250101000000_3.csv", "waiting")
    stops.run(lake, lambda: archive_loaded_files(lake, make_run(20)))

    report_df = build_archive_report(lake, make_run(20))
    assert collect_sorted(
        report_df, "action", "lines_in_landing", "lines_in_archive"
    ) == [
        ("archived", 0, 3),
        *[("not_loaded", 2, 0)] * 2,
        ("recent", 2, 0),
    ]
    (path,) = collect_sorted(lake.archived.read().where("verified"), "path")
    assert (
        not expired_file.exists()
        and Path(str(lake.root), "archive", path).read_bytes() == content
    )
    ingest_new_files(lake, SHIPMENTS, make_run(21))
    assert collect_bronze_rows(lake) == ["old", "old", "recent", "waiting"]


def test_file_modified_during_archiving_is_moved_back_to_landing(lake, monkeypatch):
    path = write_landing_file(lake, "incremental/s_20250101000000.csv", "S1")
    original_move = archive.move_files
    ingest_new_files(lake, SHIPMENTS, make_run(20))

    def corrupt_and_move(*args):
        if path.exists():
            path.write_text("damaged")
        original_move(*args)

    monkeypatch.setattr(archive, "move_files", corrupt_and_move)
    with pytest.raises(ValueError, match="differs"):
        archive_loaded_files(lake, make_run(20))
    assert path.exists()


@pytest.mark.parametrize("mounted", [False, True])
def test_move_files_is_distributed_and_idempotent_on_any_filesystem(
    spark, tmp_path, monkeypatch, mounted
):
    session = create_session(
        spark, {"fs.viewfs.mounttable.moves.link./lake": tmp_path.as_uri()}
    )
    lake = Lake(session, "viewfs://moves/lake" if mounted else str(tmp_path))
    paths = [f"landing/{i % 3}/é %41 {i}.csv" for i in range(40)]
    for path in paths:
        (lake.root / path).write_text(path)
    files_df = small_frame(session, [(path,) for path in paths], {"path": "string"})

    monkeypatch.setattr(
        Location, "publish_as", lambda *_: pytest.fail("renamed outside a task")
    )
    archive.move_files(files_df.limit(5), *archive.get_landing_and_archive_zones(lake))
    stages = get_stage_metrics(
        spark,
        lambda: archive.move_files(
            files_df, *archive.get_landing_and_archive_zones(lake)
        ),
    )
    assert any(
        s.shuffleReadRecords() == len(paths) and s.numTasks() > 1 for s in stages
    )
    assert [(tmp_path / "archive" / path).read_text() for path in paths] == paths
    assert not any(entry.is_file() for entry in (tmp_path / "landing").rglob("*"))


def test_move_files_never_overwrites_archived_file(spark, lake):
    path = "landing/s.csv"
    landing_file = lake.root / path
    archived_file = lake.root / "archive" / path
    landing_file.write_text("new")
    archived_file.write_text("old")
    with pytest.raises(FileExistsError, match=path):
        archive.move_files(
            small_frame(spark, [(path,)], {"path": "string"}),
            *archive.get_landing_and_archive_zones(lake),
        )
    assert (landing_file.read_text(), archived_file.read_text()) == ("new", "old")
