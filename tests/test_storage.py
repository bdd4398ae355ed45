"""Tests for versioned tables, upsert tables and scratch storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from halfstar.sources import files
from halfstar.sources.keyed import UpsertTable
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.scratch import (
    RollingCheckpoint,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from tests.support import assert_same_rows


def get_input_files(df):
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_failed_write_preserves_previous_version(spark, out):
    table = out.table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(100).filter(
                (col("id") < 90) | raise_error("disk on fire").isNull()
            )
        )
    assert_same_rows(table.read(), [(0,), (1,), (2,)])
    assert table.stale_folders() == []
    assert_same_rows(table.replace(spark.range(1)), [(0,)])
    assert len(table.stale_folders()) == 2


def test_readers_have_snapshot_isolation(spark, out):
    table = out.table("numbers")
    snapshot_df = table.replace(spark.range(2))
    table.replace(snapshot_df.select((col("id") + 10).alias("id")))
    assert_same_rows(snapshot_df, [(0,), (1,)])
    assert_same_rows(table.read(), [(10,), (11,)])


def test_append_is_idempotent_per_batch(spark, out):
    table = out.table("numbers")
    for batch_id in (0, 1, 1, 0):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(table.read(), [(0,), (1,)])


def test_empty_partitioned_table_preserves_schema(table, out):
    out.table("empty").replace(
        table("side string, key bigint", []), partition_by="side"
    )
    assert out.table("empty").read().dtypes == [("side", "string"), ("key", "bigint")]


def test_reading_missing_table_raises(out):
    with pytest.raises(FileNotFoundError):
        out.table("nothing").read()


def test_existing_tables_are_reused_only_on_resume(spark, out):
    out.make("numbers", lambda: spark.range(1))
    assert (
        replace(out, resume=True)
        .make("numbers", lambda: pytest.fail("made again"))
        .count()
        == 1
    )
    assert out.make("numbers", lambda: spark.range(2)).count() == 2


def test_resume_rebuilds_tables_that_predate_interrupted_run(spark, out):
    out.make_all(first=lambda: spark.range(1), second=lambda: spark.range(1))
    OutputFolder(spark, out.path).make("first", lambda: spark.range(2))
    resumed_out = OutputFolder(spark, out.path, resume=True)
    tables = resumed_out.make_all(
        first=lambda: spark.range(3), second=lambda: spark.range(3)
    )
    assert [df.count() for df in tables] == [2, 3]


@pytest.mark.parametrize("compact_after", [2, 32])
def test_upsert_keeps_latest_row_per_key_including_null_keys(table, out, compact_after):
    upsert_table = UpsertTable(out.table("values"), ["key"], compact_after)
    upsert_table.replace(
        table("key string, value int", [("a", 1), ("b", 1), (None, 1)])
    )
    for rows in ([("a", 3), ("c", 3)], [("a", 2), (None, 2)], [("c", None)]):
        upsert_table.upsert(table("key string, value int", rows))
    assert_same_rows(upsert_table.read(), [("a", 2), ("b", 1), ("c", None), (None, 2)])
    assert len(upsert_table.stored.folders()) == min(4, compact_after)


def test_add_is_idempotent_per_batch_after_compaction(table, out):
    upsert_table = UpsertTable(out.table("values"), ["key"], compact_after=1)
    for batch_id in (0, 0, 1, 1, 2, 2):
        upsert_table.add(
            table("key string, n bigint", [(None, 1), (str(batch_id), 10)]), batch_id
        )
    assert_same_rows(upsert_table.read(), [(None, 3), ("0", 10), ("1", 10), ("2", 10)])


def test_only_last_page_of_long_commit_log_is_listed(spark, out, monkeypatch):
    table = out.table("numbers")
    for version in range(1, 3_001):
        page_dir = Path(
            table.path, f"_commits-{(version - 1) // 32}".removesuffix("-0")
        )
        page_dir.mkdir(parents=True, exist_ok=True)
        (page_dir / f"{version:08d}-append-00000000-batch-{version}").touch()
    listed_paths = []
    original_list_names = files.list_names
    monkeypatch.setattr(
        files,
        "list_names",
        lambda *args: listed_paths.append(args[1]) or original_list_names(*args),
    )

    table.replace(spark.range(1))
    for batch_id in (3_000, 3_001):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)

    assert_same_rows(table.read(), [(0,), (3_001,)])
    assert table.version() == 3_002
    assert len(set(listed_paths)) == 1


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = get_input_files(materialize(spark.range(3)))
        assert all(path.exists() for path in scoped_files)
    assert not any(path.exists() for path in scoped_files)
    assert outer_df.count() == 3


def test_rolling_checkpoint_retains_only_latest_state(spark):
    checkpoint = RollingCheckpoint(spark)
    first_df = checkpoint.advance(spark.range(2))
    first_files = get_input_files(first_df)
    assert_same_rows(
        checkpoint.advance(first_df.select((col("id") + 1).alias("id"))), [(1,), (2,)]
    )
    assert not any(path.exists() for path in first_files)


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))
