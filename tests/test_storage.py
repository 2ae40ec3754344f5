from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, make_df
from tillhouse.storage.workspace import CHECKPOINT_SETTING, new_workspace

TABLE_SCHEMA = "month string, pieces int"


def monthly(lake, initial_df=None):
    return lake.table("monthly", TABLE_SCHEMA, F.col("month"), initial_df)


def test_rewrite_preserves_files_in_unaffected_partitions(spark, lake):
    monthly(lake).append(
        make_df(spark, TABLE_SCHEMA, [("jan", 1), ("feb", 2), ("mar", 3), (None, 4)])
    )
    january_files = monthly(lake).read(["jan"]).inputFiles()
    affected_df = make_df(spark, "month string", [("feb",), ("mar",), (None,)])
    monthly(lake).rewrite(
        lambda df: df.where("pieces <> 3").replace("feb", "jan"), lambda: affected_df
    )
    assert to_multiset(monthly(lake).read()) == to_multiset(
        [("jan", 1), ("jan", 2), (None, 4)]
    )
    assert set(january_files) < set(monthly(lake).read(["jan"]).inputFiles())


def test_failed_write_leaves_rows_and_progress_markers_unchanged(spark, lake):
    table = monthly(lake)
    table.overwrite(make_df(spark, TABLE_SCHEMA, [("jan", 1)]), {"batch": 1})
    with pytest.raises(Exception, match="made up failure"):
        table.overwrite(
            table.read().withColumn("pieces", F.raise_error("made up failure")),
            {"batch": 2},
        )
    assert (to_multiset(monthly(lake).read()), monthly(lake).mark("batch")) == (
        to_multiset([("jan", 1)]),
        1,
    )


def test_initial_rows_are_treated_as_older_than_appended_rows(spark, lake):
    initial_df = make_df(spark, TABLE_SCHEMA, [("jan", 1)])
    assert to_multiset(monthly(lake, initial_df).read()) == to_multiset([("jan", 1)])
    assert (
        monthly(lake, initial_df).read(["feb"]).isEmpty()
        and monthly(lake, initial_df).read([]).isEmpty()
    )
    monthly(lake, initial_df).append(make_df(spark, "month string", [("feb",)]))
    assert to_multiset(monthly(lake, initial_df).read()) == to_multiset(
        [("jan", 1), ("feb", None)]
    )
    assert to_multiset(monthly(lake, initial_df).read(after=0)) == to_multiset(
        [("feb", None)]
    )


def test_cleared_table_stays_empty_and_lists_orphan_dirs_without_deleting_them(
    spark, lake
):
    initial_df = make_df(spark, TABLE_SCHEMA, [("jan", 1)])
    monthly(lake, initial_df).ensure()
    assert monthly(lake).unused_folders() == []
    monthly(lake, initial_df).clear()
    assert monthly(lake, initial_df).read().isEmpty()
    (orphan_dir,) = monthly(lake).unused_folders()
    assert Path(orphan_dir.removeprefix("file:")).is_dir()


def test_compaction_merges_small_writes_and_skips_large_ones(spark, lake):
    table = lake.table("log", "id bigint")
    table.append(spark.range(100_000))
    large_files = set(table.read().inputFiles())
    for i in range(8):
        table.append(spark.range(-i - 1, -i, numPartitions=1))
        table.compact(lambda df: df.coalesce(1))
    assert (
        large_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) <= len(large_files) + 2
    )
    assert table.read().distinct().count() == table.read().count() == 100_008


def test_concurrent_writer_is_rejected(spark, lake):
    first_writer = monthly(lake)
    second_writer = monthly(lake)
    first_writer.append(make_df(spark, TABLE_SCHEMA, [("jan", 1)]))
    with pytest.raises(FileExistsError):
        second_writer.append(make_df(spark, TABLE_SCHEMA, [("feb", 2)]))
    assert to_multiset(lake.table("monthly").read()) == to_multiset([("jan", 1)])


def test_missing_table_requires_schema(lake):
    with pytest.raises(FileNotFoundError):
        lake.table("monthly")


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    workspace = new_workspace(
        make_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"}), "x"
    )
    assert workspace.startswith("hdfs:///shared/tillhouse/x-")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_workspace(make_cluster_session({}), "x")
