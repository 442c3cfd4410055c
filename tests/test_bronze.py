"""Tests for Bronze ingestion of landing files. All data, including malformed lines, is synthetic."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import collect_sorted, create_session, get_stage_metrics
from tests.rows import day, feed, make_run
from tillwater.model import SHIPMENTS
from tillwater.plans.bronze import ingest_new_files, load_initial, get_rejected_files
from tillwater.plans.lake import Lake
from tillwater.sources import streams
from tillwater.sources.table import Snapshot

HEADER = "shipment_event_id,order_id,event_ts,status,carrier"
SWAPPED_HEADER = "order_id,shipment_event_id,event_ts,status,carrier"


def write_landing_file(lake, name, *event_ids, header=HEADER, ending="\n"):
    path = Path(str(lake.root), "landing/shipments", name)
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [
        header,
        *(f"{event_id},O1,2025-01-04,PICKED_UP,Swift" for event_id in event_ids),
    ]
    path.write_bytes("".join(line + ending for line in lines).encode())
    return path


def collect_bronze_rows(lake, *columns):
    return collect_sorted(lake.bronze(SHIPMENTS).read(), "shipment_event_id", *columns)


def test_initial_load_rejects_file_until_header_is_valid(lake):
    write_landing_file(
        lake, "initial/a.csv", "S1", "S1", header=HEADER.upper(), ending="\r\n"
    )
    write_landing_file(lake, "initial/b.csv", "S2", header=SWAPPED_HEADER)
    load_initial(lake, SHIPMENTS, make_run(20))
    assert (
        collect_bronze_rows(lake, "carrier", "_source_file")
        == [("S1", "Swift", "shipments_initial.csv")] * 2
    )
    assert collect_sorted(
        get_rejected_files(lake, SHIPMENTS), "delivery", "header"
    ) == [("landing/shipments/initial/b.csv", SWAPPED_HEADER)]

    write_landing_file(lake, "initial/b.csv", "S2")
    load_initial(lake, SHIPMENTS, make_run(21))
    assert collect_bronze_rows(lake) == ["S1", "S1", "S2"]
    assert get_rejected_files(lake, SHIPMENTS).isEmpty()


def test_header_validation_applies_to_all_splits_of_a_file(spark, tmp_path):
    lake = Lake(
        create_session(spark, {"spark.sql.files.maxPartitionBytes": "2000"}),
        str(tmp_path),
    )
    event_ids = [f"S{i:03}" for i in range(300)]
    write_landing_file(lake, "initial/good.csv", *event_ids)
    write_landing_file(lake, "initial/bad.csv", *event_ids, header=SWAPPED_HEADER)
    load_initial(lake, SHIPMENTS, make_run(20))
    assert collect_bronze_rows(lake) == event_ids


def test_each_file_is_ingested_once_with_audit_columns(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "a lake"))
    write_landing_file(lake, "incremental/a.csv", "S1")
    ingest_new_files(lake, SHIPMENTS, make_run(20))
    version = lake.bronze(SHIPMENTS).snapshot().version
    ingest_new_files(lake, SHIPMENTS, make_run(21))
    assert lake.bronze(SHIPMENTS).snapshot().version == version

    write_landing_file(lake, "incremental/b +50%.csv", "S2")
    ingest_new_files(lake, SHIPMENTS, make_run(22))
    assert collect_bronze_rows(lake, "_ingested_at", "_source_file") == [
        ("S1", day(20), "landing/shipments/incremental/a.csv"),
        ("S2", day(22), "landing/shipments/incremental/b +50%.csv"),
    ]


def test_new_files_are_validated_and_loaded_regardless_of_modification_time(lake):
    write_landing_file(lake, "incremental/a.csv", "S1")
    ingest_new_files(lake, SHIPMENTS, make_run(20))
    os.utime(write_landing_file(lake, "incremental/good.csv", "S2"), (5, 5))
    os.utime(
        write_landing_file(lake, "incremental/bad.csv", "S3", header=SWAPPED_HEADER),
        (9, 9),
    )
    write_landing_file(lake, "incremental/blank-start.csv", "S4", header=f"\n{HEADER}")
    write_landing_file(lake, "incremental/no-rows.csv", header="nonsense")
    ingest_new_files(lake, SHIPMENTS, make_run(21))
    assert collect_bronze_rows(lake) == ["S1", "S2"]
    assert collect_sorted(get_rejected_files(lake, SHIPMENTS), "header") == [
        "",
        "nonsense",
        SWAPPED_HEADER,
    ]


@pytest.mark.parametrize(
    "stored", [False, True], ids=["before_the_write", "after_the_write"]
)
def test_ingestion_is_exactly_once_after_mid_batch_failure(lake, monkeypatch, stored):
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 1)
    for event_id in ("S1", "S2", "S3"):
        write_landing_file(lake, f"incremental/{event_id}.csv", event_id)
    original_commit = Snapshot.commit

    def failing_commit(snapshot, mode, folder, marks=None):
        if not marks:
            return original_commit(snapshot, mode, folder)
        if stored:
            original_commit(snapshot, mode, folder, marks)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Snapshot, "commit", failing_commit)
        ingest_new_files(lake, SHIPMENTS, make_run(20))
    assert len(collect_bronze_rows(lake)) == stored
    ingest_new_files(lake, SHIPMENTS, make_run(20))
    assert collect_bronze_rows(lake) == ["S1", "S2", "S3"]


def test_initial_load_does_not_overwrite_streamed_rows(lake):
    write_landing_file(lake, "incremental/a.csv", "S1")
    ingest_new_files(lake, SHIPMENTS, make_run(20))
    with pytest.raises(ValueError, match="incremental"):
        load_initial(lake, SHIPMENTS, make_run(21))
    assert collect_bronze_rows(lake) == ["S1"]


@pytest.mark.parametrize(
    "kind, load", [("initial", load_initial), ("incremental", ingest_new_files)]
)
def test_parser_is_selected_per_delivery_in_mixed_format_folder(
    spark, lake, kind, load
):
    multiline_df = feed(
        spark, SHIPMENTS, {"shipment_event_id": "own", "carrier": "two\nlines"}
    )
    lake.landing(SHIPMENTS, kind).write(
        multiline_df.select(*SHIPMENTS.columns), "own.csv"
    )
    write_landing_file(lake, f"{kind}/stray.csv", '"open', "after")
    write_landing_file(lake, f"{kind}/crlf.csv", "crlf", ending="\r\n")
    write_landing_file(lake, f"{kind}/tab.csv", header=f"{HEADER}\n\t\n  \n{HEADER}")
    load(lake, SHIPMENTS, make_run(20))
    assert collect_bronze_rows(lake, "carrier") == [
        ("\t", None),
        ('"open', "Swift"),
        ("after", "Swift"),
        ("crlf", "Swift"),
        ("own", "two\nlines"),
        ("shipment_event_id", "carrier"),
    ]


def test_initial_load_scans_input_once(spark, lake):
    file_size = (
        write_landing_file(lake, "initial/a.csv", *["S" * 200] * 5000).stat().st_size
    )
    stages = get_stage_metrics(
        spark, lambda: load_initial(lake, SHIPMENTS, make_run(20))
    )
    assert file_size <= sum(stage.inputBytes() for stage in stages) < 1.5 * file_size


def test_batch_above_broadcast_threshold_gets_lineage_from_file_listing(
    spark, tmp_path
):
    lake = Lake(
        create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "9k"}),
        str(tmp_path),
    )
    write_landing_file(lake, "incremental/a b.csv", *["S1"] * 1000)
    ingest_new_files(lake, SHIPMENTS, make_run(20))
    assert (
        collect_bronze_rows(lake, "_source_file")
        == [("S1", "landing/shipments/incremental/a b.csv")] * 1000
    )
