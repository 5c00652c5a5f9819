"""Test that table writes are atomic and that scratch files stay on the shared file system."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from starmart.storage.files import HadoopFileSystem
from starmart.storage.plain import overwrite_table
from starmart.storage.scratch import (
    interim_tables,
    materialize,
    get_scratch_root,
    scratch_scope,
)
from starmart.storage.table import BY_MONTH, TableNotFoundError, IdempotencyKey, Table
from tests.comparison import assert_same_rows
from tests.samples import make_failing_df, frame

STORED_ROWS = [("a", 2010, 1), ("b", 2010, 2), ("c", 2011, 1)]


@pytest.fixture
def rows(spark):
    return lambda *values: frame(
        spark, values, "name string, year int, month int"
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, rows):
    populated_table = Table(spark, str(tmp_path / "table"), BY_MONTH)
    populated_table.overwrite(rows(*STORED_ROWS))
    return populated_table


def test_table_does_not_exist_until_draft_is_published(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "table"))
    draft = table.draft(rows(*STORED_ROWS))
    with pytest.raises(TableNotFoundError):
        table.read()
    draft.publish()
    assert_same_rows(table.read(), STORED_ROWS)


def test_replacing_partition_does_not_affect_other_files_or_open_readers(table, rows):
    snapshot_df = table.read()
    table.replace([(2010, 2)], rows(("d", 2010, 2)))
    assert_same_rows(table.read(), [STORED_ROWS[0], ("d", 2010, 2), STORED_ROWS[2]])
    assert len(set(snapshot_df.inputFiles()) & set(table.read().inputFiles())) == 2
    assert_same_rows(snapshot_df, STORED_ROWS)
    assert [folder.split("/")[-2:] for folder in table.unused_folders()] == [
        ["year=2010", "month=2"]
    ]


def test_reading_selected_partitions_uses_partition_pruning(table, plan_of):
    selected_df = table.read([(2010, 1), (2011, 1), (2011, 2)])
    assert_same_rows(selected_df, [STORED_ROWS[0], STORED_ROWS[2]])
    assert "PartitionFilters: [concat_ws" in plan_of(selected_df)


def test_failed_write_leaves_table_unchanged(table, rows):
    with pytest.raises(Exception, match="executor lost"):
        table.overwrite(make_failing_df(rows(("d", 2012, 1))), IdempotencyKey("feed"))
    assert_same_rows(table.read(), STORED_ROWS)
    assert not table.has_applied(IdempotencyKey("feed"))


def test_partitioning_and_idempotency_keys_persist_after_reopen_and_compaction(
    spark, table, rows
):
    table.append(rows(("d", 2010, 1)), IdempotencyKey("feed", 3))
    reopened = Table(spark, table.location)
    reopened.compact()
    reopened.append(rows(("d", 2010, 1)), IdempotencyKey("feed", 3))
    assert reopened.partition_by == BY_MONTH
    assert_same_rows(reopened.read(), [*STORED_ROWS, ("d", 2010, 1)])
    assert len(reopened.read().inputFiles()) == 3


def test_concurrent_write_conflict_rejects_stale_commit(table, rows):
    stale_draft = table.draft(rows(("slow", 2010, 1)))
    table.overwrite(rows(("fast", 2010, 1)))
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert_same_rows(table.read(), [("fast", 2010, 1)])


def test_append_rejects_schema_mismatch(table, rows):
    with pytest.raises(ValueError, match="holds"):
        table.append(rows(*STORED_ROWS).withColumnRenamed("name", "label"))


def test_overwrite_rejects_directory_with_unrelated_files(rows, tmp_path):
    (tmp_path / "fact").mkdir()
    (tmp_path / "fact" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        overwrite_table(rows(*STORED_ROWS), str(tmp_path), "fact")
    assert (tmp_path / "fact" / "notes.txt").exists()


def test_interim_tables_are_deleted_on_context_exit(spark, rows):
    with interim_tables(spark) as materialize_interim:
        (file,) = materialize_interim(rows(*STORED_ROWS), "test").inputFiles()
        assert HadoopFileSystem(spark, file).exists(file)
    assert not HadoopFileSystem(spark, file).exists(file)


def test_scratch_scope_deletes_only_files_materialized_within_it(spark, rows):
    def write_scratch_file():
        return materialize(rows(*STORED_ROWS), "test").inputFiles()[0]

    unscoped_file = write_scratch_file()
    exists = HadoopFileSystem(spark, unscoped_file).exists
    with scratch_scope(spark):
        with pytest.raises(OSError, match="power cut"), scratch_scope(spark):
            inner_file = write_scratch_file()
            raise OSError("power cut")
        outer_file = write_scratch_file()
        assert exists(outer_file) and not exists(inner_file)
    assert (
        exists(unscoped_file)
        and exists(write_scratch_file())
        and not exists(outer_file)
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, rows):
    files = materialize(rows(*STORED_ROWS), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
