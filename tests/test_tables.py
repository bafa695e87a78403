"""Tests for table storage: atomic writes, batch replays, failed writes and scratch directories."""

import json
from dataclasses import asdict
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallylake import scratch
from tallylake.sources import files
from tallylake.sources.table import (
    Batch,
    Commit,
    ConcurrentWriteError,
    StateTable,
    Table,
)
from tests.support import (
    list_data_files,
    write_source_file,
    collect_rows,
    collect_sorted_values,
)


@pytest.fixture
def table(spark, target) -> Table:
    return Table(spark, target, spark.range(0).schema)


def test_replace_preserves_snapshot_for_existing_readers(spark, table):
    assert table.read().count() == 0
    table.append(spark.range(2))
    table.append(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert (
        collect_sorted_values(snapshot_df, "id"),
        collect_sorted_values(table.read(), "id"),
    ) == ([0, 0, 1], [5])
    assert len(table.superseded_folders()) == 2


def test_replayed_batch_is_skipped_after_compaction(spark, table):
    table.append(spark.range(1), Batch("query", 1))
    table.append(spark.range(1, 2), Batch("query", 11))
    table.compact()
    table.append(spark.range(1), Batch("query", 1))
    assert collect_sorted_values(table.read(), "id") == [0, 1]
    assert len(table.head().live_folders) == 1
    table.append(spark.range(2, 3), Batch("another query", 1))
    assert collect_sorted_values(table.read(), "id") == [0, 1, 2]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) as id")
        )
    assert collect_sorted_values(table.read(), "id") == [0]
    table.replace(spark.range(2))
    assert collect_sorted_values(table.read(), "id") == [0, 1]


def test_read_ignores_uncommitted_files(spark, table):
    for i in range(3):
        table.stage(spark.range(7, 9))
        assert collect_sorted_values(table.read(), "id") == list(range(i))
        table.append(spark.range(i, i + 1))
    assert collect_sorted_values(table.read(), "id") == [0, 1, 2]
    assert len(table.superseded_folders()) == 3


@pytest.fixture
def meanwhile(monkeypatch):
    """Return a helper that injects a concurrent write just before the next write stages its files."""

    def inject_write(concurrent_write):
        original_stage = Table.stage

        def stage_after_concurrent_write(table, df):
            monkeypatch.setattr(Table, "stage", original_stage)
            concurrent_write()
            return original_stage(table, df)

        monkeypatch.setattr(Table, "stage", stage_after_concurrent_write)

    return inject_write


def test_compaction_preserves_concurrently_appended_rows(spark, table, meanwhile):
    table.append(spark.range(1))
    table.append(spark.range(1, 2))
    meanwhile(lambda: table.append(spark.range(2, 3)))
    with pytest.raises(ConcurrentWriteError):
        table.compact()
    table.compact()
    assert (
        collect_sorted_values(table.read(), "id") == [0, 1, 2]
        and len(table.head().live_folders) == 1
    )


def test_upsert_does_not_overwrite_concurrent_upsert(spark, table, meanwhile):
    state = StateTable(table, ["id"], lambda df: df.distinct(), buckets=1)
    state.upsert(spark.range(1))
    meanwhile(lambda: state.upsert(spark.range(1, 2)))
    with pytest.raises(ConcurrentWriteError):
        state.upsert(spark.range(2, 3))
    state.upsert(spark.range(2, 3))
    assert collect_sorted_values(state.read(), "id") == [0, 1, 2]


def test_concurrent_appends_of_same_batch_commit_once(spark, table, meanwhile):
    meanwhile(lambda: table.append(spark.range(1), Batch("query", 0)))
    with pytest.raises(ConcurrentWriteError):
        table.append(spark.range(1), Batch("query", 0))
    assert collect_sorted_values(table.read(), "id") == [0]


def test_stale_append_does_not_overwrite_newer_commit(spark, table):
    staged_write = table.stage(spark.range(1))
    table.append(spark.range(1, 2))
    with pytest.raises(ConcurrentWriteError):
        table.publish(staged_write, "append")
    assert collect_sorted_values(table.read(), "id") == [1]


def test_append_does_not_scan_full_commit_log(spark, table, monkeypatch):
    table.append(spark.range(1))
    for version in range(2, 10_001):
        entry = json.dumps(asdict(Commit(version, folder=version)))
        Path(table.log_path, f"{version:09d}.json").write_text(entry)
    checked_paths, exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda session, path: checked_paths.append(path) or exists(session, path),
    )
    monkeypatch.setattr(
        files, "glob", lambda *args: pytest.fail("A folder was listed.")
    )
    table.append(spark.range(1), Batch("query", 0))
    assert len(checked_paths) < 100
    assert table.head().version == 10_001


def test_directory_with_unrelated_files_is_rejected_and_left_unchanged(spark, table):
    write_source_file(Path(table.path, "notes.txt"), "keep me")
    with pytest.raises(ValueError, match="not written as part of this table"):
        table.replace(spark.range(1))
    assert [path.name for path in list_data_files(table.path)] == ["notes.txt"]


def test_upsert_rewrites_only_affected_buckets_and_deduplicates_keys(spark, target):
    batches = [
        spark.range(end).withColumn("v", lit(v))
        for end, v in [(100, 5), (1, 9), (0, 9), (3, 7), (120, 6)]
    ]
    table = Table(spark, target, batches[0].schema)
    state = StateTable(
        table, ["id"], lambda df: df.groupBy("id").agg(F.max("v").alias("v")), buckets=8
    )
    expected = {}
    for batch in batches:
        state.upsert(batch)
        expected |= {
            key: max(value, expected.get(key, 0)) for key, value in collect_rows(batch)
        }
        assert sorted(
            collect_rows(spark.read.parquet(*state.read().inputFiles()))
        ) == sorted(expected.items())
        assert (
            len(list(Path(table.folder_path(table.head().folder)).glob("bucket=*")))
            <= batch.count()
        )
    assert len(table.superseded_folders()) == 4


def test_working_tables_are_deleted_on_context_exit(spark):
    with scratch.working_tables(spark) as materialize:
        [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert files.exists(spark, file)
    assert not files.exists(spark, file)


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session)
