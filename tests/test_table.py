"""Test table storage: merges, change tracking and write failures."""

from functools import partial
from random import Random

import pytest

from tests.helpers import collect_multiset, collect_sorted
from tillwater.operators.versions import validate_unique_keys
from tillwater.plans.lake import Lake
from tillwater.runtime import small_frame
from tillwater.sources.table import APPEND

COLUMNS = {"id": "int", "text": "string"}


@pytest.fixture
def table(lake):
    return lake.table("things", COLUMNS, "id")


@pytest.fixture
def rows(spark):
    return partial(small_frame, spark, columns=COLUMNS)


def test_missing_or_new_table_is_empty_with_declared_schema(table):
    assert (dict(table.read().dtypes), table.read().count()) == (COLUMNS, 0)
    table.create()
    table.create()
    assert (table.snapshot().version, table.read().count()) == (1, 0)


def test_columns_are_matched_by_name(spark, table):
    table.append(spark.sql("SELECT 'a' AS TEXT, true AS surplus, 1L AS Id"))
    assert collect_multiset(table.read()) == {(1, "a"): 1}


def test_insert_only_merge_preserves_existing_rows(table, rows):
    table.insert_missing(rows([(1, "first"), (1, "first")]))
    table.insert_missing(rows([(1, "second"), (2, "second")]))
    assert collect_sorted(table.read(), "id", "text") == [(1, "first"), (2, "second")]


def test_table_can_be_overwritten_by_query_on_itself(table, rows):
    table.append(rows([(1, "a"), (2, "b")]))
    original_df = table.read()
    table.replace(original_df.where("id = 2"))
    assert (collect_sorted(table.read(), "id"), collect_sorted(original_df, "id")) == (
        [2],
        [1, 2],
    )
    assert table.snapshot().replaced_since(1)


def test_upserts_and_deletes_match_dict_model_across_compaction(either_spark, tmp_path):
    table = Lake(either_spark, str(tmp_path / "a lake")).table("things", COLUMNS, "id")
    rng, expected, rows = (
        Random(2),
        {},
        partial(small_frame, either_spark, columns=COLUMNS),
    )
    for version in range(1, 16):
        upserts = dict.fromkeys(rng.sample(range(30), 5), f"{version:02}")
        deleted_keys = rng.sample(range(30), 3)
        table.upsert(
            rows(list(upserts.items())),
            delete=rows([(key, None) for key in deleted_keys]),
        )
        expected = {
            key: text for key, text in expected.items() if key not in deleted_keys
        } | upserts
        if version == 13:
            assert len(table.snapshot().segments) == 13
            table.compact()

    snapshot = table.snapshot()
    assert len(snapshot.segments) == 3
    assert collect_sorted(snapshot.read(), "id", "text") == sorted(expected.items())
    changed_keys = sorted(key for key, text in expected.items() if int(text) > 10)
    assert collect_sorted(snapshot.changed_since(10), "id") == changed_keys
    assert not snapshot.replaced_since(10)


def test_matching_uses_only_current_row_values(table, rows):
    table.upsert(rows([(1, "wanted"), (2, "wanted"), (3, "other")]))
    snapshot = table.upsert(rows([(1, "other"), (3, "wanted")]))
    assert collect_sorted(
        snapshot.matching(rows([(0, "wanted")]).select("text")), "id"
    ) == [2, 3]


def test_compaction_preserves_rows_and_marks_and_reports_no_changes(table, rows):
    table.append(rows([(1, "a")]), {"position": 7})
    before = table.upsert(rows([(1, "b")]))
    after = table.compact()
    assert (collect_multiset(after.read()), after.marks) == (
        {(1, "b"): 1},
        {"position": 7},
    )
    assert after.changed_since(before.version).isEmpty()
    assert table.compact().version == after.version


def test_failed_write_leaves_rows_and_marks_unchanged(spark, table, rows):
    table.append(rows([(1, "a")]), {"position": 1})
    failing_df = spark.range(100).selectExpr(
        "id", "if(id < 99, 'b', raise_error('lost')) AS text"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, {"position": 2})
    assert (collect_multiset(table.read()), table.snapshot().marks) == (
        {(1, "a"): 1},
        {"position": 1},
    )


def test_concurrent_commit_from_stale_snapshot_fails(table, rows):
    stale_snapshot = table.snapshot()
    table.append(rows([(1, "quick")]))
    with pytest.raises(FileExistsError):
        stale_snapshot.commit(APPEND, table.stage(rows([(2, "slow")])))
    assert collect_sorted(table.read(), "text") == ["quick"]


def test_upsert_requires_key(lake, rows):
    with pytest.raises(ValueError, match="no key"):
        lake.table("keyless", COLUMNS).upsert(rows([]))


def test_attach_reads_data_in_place_and_rejects_keyed_tables(lake, table, rows):
    data_path = str(table.stage(rows([(1, "a"), (2, "b")])))
    assert collect_sorted(
        lake.table("keyless", COLUMNS).attach(data_path, "id > 1").read(), "id"
    ) == [2]
    with pytest.raises(ValueError, match="has a key"):
        table.attach(data_path)


def test_empty_write_is_metadata_only_unless_overwriting(table, rows):
    table.append(rows([(1, "a")]))
    table.append(rows([]))
    snapshot = table.upsert(rows([]), {"position": 2})
    assert (snapshot.version, snapshot.data_version, snapshot.marks) == (
        3,
        1,
        {"position": 2},
    )
    assert table.replace(rows([])).replaced_since(3)


def test_only_folders_unreferenced_by_segments_or_marks_are_superseded(table, rows):
    (replaced_segment,) = table.append(rows([(1, "a")])).segments
    pending_dir = table.stage(rows([(2, "b")]), "text") / "text=b"
    table.replace(rows([(3, "c")]), {"waiting": table.path_of(pending_dir)})
    assert list(map(table.path_of, table.superseded_folders())) == [
        replaced_segment.path
    ]


def test_validate_unique_keys_rejects_null_or_duplicate_keys(rows):
    for invalid_rows in ([(1, "a"), (1, "b")], [(None, "a")]):
        with pytest.raises(ValueError, match="one row per key"):
            validate_unique_keys(rows(invalid_rows), ["id"])
    assert collect_multiset(validate_unique_keys(rows([(1, "c")]), ["id"])) == {
        (1, "c"): 1
    }
