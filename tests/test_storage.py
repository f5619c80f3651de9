"""Tests for table publishing, stores and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tallymill.runtime import materialize, get_checkpoint_dir
from tallymill.sources.files import resolve_file_system
from tallymill.sources.publishing import (
    Snapshot,
    resolve_current_paths,
    get_latest_snapshot,
    publish_snapshot,
    list_stale_folders,
)
from tallymill.sources.store import Store, Table
from tallymill.sources.tables import read_table, write_table
from tests.samples import make_df
from tests.support import assert_same_rows, get_physical_plan

NOTES = Table("notes", "key int, note string, shard int", partition_by="shard")
KEYED_NOTES = Table("notes", NOTES.schema, partition_by="shard", key=("shard", "key"))


def make_notes_df(spark, *rows):
    return make_df(spark, list(rows), NOTES.schema)


@pytest.mark.parametrize("partition_by", [None, "shard"])
def test_overwrite_exposes_only_new_rows_to_external_readers(
    spark, tmp_path, partition_by
):
    table_dir = tmp_path / "notes"
    make_notes_df(spark, (1, "old", 7)).write.parquet(str(table_dir))
    write_table(
        make_notes_df(spark, (2, "new", 0), (3, "new", 1)), table_dir, partition_by
    )
    assert_same_rows(spark.read.parquet(str(table_dir)), [(2, "new", 0), (3, "new", 1)])
    assert sorted(pq.read_table(table_dir)["key"].to_pylist()) == [2, 3]
    (stale_dir,) = list_stale_folders(spark, table_dir)
    assert_same_rows(spark.read.parquet(stale_dir), [(1, "old", 7)])


def test_write_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("someone else's file")
    with pytest.raises(ValueError, match="keep.txt"):
        write_table(spark.range(5), tmp_path)
    assert (tmp_path / "keep.txt").exists()


def test_failed_write_preserves_existing_table(spark, tmp_path):
    write_table(spark.range(1), tmp_path)
    with pytest.raises(PySparkException):
        write_table(
            spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id) AS id"),
            tmp_path,
        )
    assert_same_rows(read_table(spark, tmp_path), [(0,)])


def test_uncommitted_changes_are_invisible_to_other_readers(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.append(NOTES, make_notes_df(spark, (1, "a", 0)))
    assert store.read(NOTES).count() == 1
    assert Store(spark, tmp_path).read(NOTES).isEmpty()
    assert resolve_current_paths(spark, tmp_path / "notes") == []
    store.commit()
    assert_same_rows(Store(spark, tmp_path).read(NOTES), [(1, "a", 0)])


@pytest.mark.parametrize("is_small", [True, False])
def test_revisions_move_update_and_delete_rows_without_rewriting_files(
    spark, tmp_path, monkeypatch, is_small
):
    monkeypatch.setattr("tallymill.operators.joins.fits_broadcast", lambda _: is_small)
    store = Store(spark, tmp_path)
    store.append(
        NOTES,
        make_notes_df(
            spark, (1, "moves", 0), (2, "stays", 1), (3, "changes", 2), (4, "goes", 2)
        ),
    )
    store.revise(
        KEYED_NOTES,
        make_notes_df(spark, (1, "moved", 1), (3, "changed", 2)),
        make_notes_df(spark, (1, None, 0)),
    )
    deletes_df = make_notes_df(spark, (3, None, 2), (4, None, 2), (9, None, 9))
    store.revise(
        KEYED_NOTES,
        make_notes_df(spark, (3, "changed again", 2), (None, "new", None)),
        deletes_df,
    )
    store.commit()
    expected = [
        (1, "moved", 1),
        (2, "stays", 1),
        (3, "changed again", 2),
        (None, "new", None),
    ]
    assert_same_rows(store.read(KEYED_NOTES), expected)
    assert_same_rows(read_table(spark, tmp_path / "notes"), expected)
    assert list_stale_folders(spark, tmp_path) == []


@pytest.mark.parametrize(
    ("unique", "bulk_size", "scans"), [(True, 5, 1), (True, 5_000, 3), (False, 5, 3)]
)
def test_large_revisions_of_unique_rows_are_read_in_one_scan(
    spark, tmp_path, unique, bulk_size, scans
):
    table = Table("notes", NOTES.schema, "shard", KEYED_NOTES.key, unique)
    store = Store(spark, tmp_path)
    unchanged_rows = [(key, f"note {key}", 0) for key in range(3, bulk_size)] * (
        2 - unique
    )
    store.append(
        table,
        make_notes_df(
            spark, (None, "old", 0), (1, "goes", 0), (2, "returns", 0), *unchanged_rows
        ),
    )
    store.revise(
        table,
        make_notes_df(spark, (None, "new", 0)),
        make_notes_df(spark, (None, None, 0), (1, None, 0), (2, None, 0)),
    )
    store.revise(table, make_notes_df(spark, (2, "back", 0)))
    assert get_physical_plan(store.read(table)).count("FileScan") == scans
    assert_same_rows(
        store.read(table), [(None, "new", 0), (2, "back", 0), *unchanged_rows]
    )
    assert_same_rows(
        store.read(table, only=lambda df: df.filter("note in ('old', 'back')")),
        [(2, "back", 0)],
    )


def test_revisions_are_compacted_when_larger_than_half_the_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallymill.sources.store._TOLERATED_BYTES", 0)
    store = Store(spark, tmp_path)
    bulk_rows = [(key, f"note {key}", 1) for key in range(2, 5_000)]
    store.append(
        KEYED_NOTES, make_notes_df(spark, (0, "old", 0), (1, "old", 1), *bulk_rows)
    )
    store.revise(KEYED_NOTES, make_notes_df(spark, (0, "new", 0), (1, "new", 1)))
    store.commit()
    assert sorted(
        Path(path).name for path in resolve_current_paths(spark, tmp_path)
    ) == ["shard=0", "shard=1", "shard=1"]
    assert_same_rows(
        store.read(KEYED_NOTES), [(0, "new", 0), (1, "new", 1), *bulk_rows]
    )


def test_next_job_completes_file_move_interrupted_after_commit(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path)
    staging_dir = store.draft()
    make_notes_df(spark, (1, "a", 0)).write.partitionBy("shard").parquet(staging_dir)
    store.hand_over(staging_dir, NOTES)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tallymill.sources.store.move_files", lambda *_: 1 / 0)
        store.commit()
    assert_same_rows(Store(spark, tmp_path).read_plain(NOTES), [(1, "a", 0)])
    assert pq.read_table(tmp_path / "notes").num_rows == 1


def test_finds_latest_snapshot_for_any_snapshot_count(tmp_path):
    for version in range(1, 35):
        assert get_latest_snapshot(str(tmp_path)).number == version - 1
        publish_snapshot(str(tmp_path), Snapshot(version))


@pytest.mark.parametrize("table", [NOTES, Table("notes", NOTES.schema)])
def test_small_appends_are_compacted_without_data_loss(
    spark, tmp_path, monkeypatch, table
):
    monkeypatch.setattr("tallymill.sources.store._MOST_FOLDERS", 2)
    store = Store(spark, tmp_path)
    rows = [(key, "note", 0) for key in range(4)]
    for row in rows:
        store.append(table, make_notes_df(spark, row))
    store.commit()
    assert len(resolve_current_paths(spark, tmp_path)) == 2
    assert_same_rows(store.read(table), rows)


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit()
    with pytest.raises(RuntimeError, match="Another job"):
        second_writer.commit()


def test_materialize_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_count = len(list(checkpoint_dir.glob("*/rdd-*")))
    materialize(spark.range(3))
    assert get_checkpoint_dir(spark) == str(checkpoint_dir)
    assert len(list(checkpoint_dir.glob("*/rdd-*"))) == initial_count + 1


def test_cluster_requires_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(conf={}, sparkContext=mock_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


@pytest.mark.parametrize(
    "path", ["/data/a b#c", "file:/data/a b#c", "file:///data/a b#c"]
)
def test_local_path_resolution_matches_spark(path):
    assert resolve_file_system(path)[1] == "/data/a b#c"
