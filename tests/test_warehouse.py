"""Tests for warehouse transactions, appends, upserts and compaction."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fundnav.session import get_shared_dir
from fundnav.sources import warehouse as storage
from fundnav.sources.warehouse import TOMBSTONE_COLUMN, Warehouse
from tests.compare import values


def test_readers_see_only_committed_changes(spark, warehouse_dir):
    with Warehouse(spark, warehouse_dir).transaction() as warehouse:
        warehouse.replace("layer/a", spark.range(1))
    snapshot_df = warehouse.read("layer/a")
    with warehouse.transaction():
        warehouse.replace_all({"layer/a": spark.range(2), "layer/b": spark.range(0)})
        assert values(warehouse.read("layer/a"), "id") == [0, 1]
        assert list(Warehouse(spark, warehouse_dir)) == ["layer/a"]
        assert values(Warehouse(spark, warehouse_dir).read("layer/a"), "id") == [0]
    assert values(Warehouse(spark, warehouse_dir).read("layer/a"), "id") == [0, 1]
    assert values(Warehouse(spark, warehouse_dir).read("layer/b"), "id") == []
    assert values(snapshot_df, "id") == [0]


def test_failed_write_rolls_back_transaction(spark, warehouse_dir):
    with Warehouse(spark, warehouse_dir).transaction() as warehouse:
        warehouse.replace("layer/a", spark.range(1))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"), warehouse.transaction():
        warehouse.replace("layer/a", spark.range(5))
        warehouse.progress["position"] = 1
        warehouse.append(
            "layer/b", spark.range(8).select((1 / (F.col("id") - 7)).alias("id"))
        )
    for reader in (warehouse, Warehouse(spark, warehouse_dir)):
        assert (
            list(reader),
            values(reader.read("layer/a"), "id"),
            reader.progress,
        ) == (["layer/a"], [0], {})


def test_second_concurrent_commit_fails(spark, warehouse_dir):
    with pytest.raises(FileExistsError), Warehouse(
        spark, warehouse_dir
    ).transaction() as slow_writer:
        slow_writer.progress["writer"] = 1
        with Warehouse(spark, warehouse_dir).transaction() as fast_writer:
            fast_writer.progress["writer"] = 2
    assert Warehouse(spark, warehouse_dir).progress == {"writer": 2}


def test_write_requires_transaction(spark, warehouse_dir):
    with pytest.raises(RuntimeError, match="transaction"):
        Warehouse(spark, warehouse_dir).replace("layer/a", spark.range(1))


def test_append_and_upsert_reject_schema_mismatch(spark, warehouse_dir):
    with Warehouse(spark, warehouse_dir).transaction() as warehouse:
        warehouse.replace("layer/a", spark.range(1))
        with pytest.raises(ValueError, match="has the columns"):
            warehouse.append("layer/a", spark.range(1).toDF("other"))
        with pytest.raises(ValueError, match="has the columns"):
            warehouse.upsert(
                "layer/a", spark.range(1).select(F.col("id").cast("string")), ["id"]
            )


def test_appends_are_partitioned_and_preserve_column_order(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    for start in (0, 2):
        with warehouse.transaction():
            batch_df = spark.range(start, start + 2).select(
                (F.col("id") % 2).alias("parity"), "id"
            )
            assert values(
                warehouse.append("raw/a", batch_df, partition_by="parity"), "id"
            ) == [start, start + 1]
    assert sorted(map(tuple, warehouse.read("raw/a").collect())) == [
        (0, 0),
        (0, 2),
        (1, 1),
        (1, 3),
    ]
    with pytest.raises(ValueError, match="compact"):
        warehouse.folder("raw/a")
    with warehouse.transaction():
        warehouse.compact("raw/a")
    assert values(
        spark.read.parquet(warehouse.folder("raw/a") + "/parity=1"), "id"
    ) == [1, 3]


def test_repeated_appends_are_compacted(spark, warehouse_dir, monkeypatch):
    monkeypatch.setattr(storage, "APPENDS_PER_FOLDER", 2)
    warehouse = Warehouse(spark, warehouse_dir)
    folder_counts = []
    for row_id in range(5):
        with warehouse.transaction():
            assert values(
                warehouse.append("raw/a", spark.range(row_id, row_id + 1)), "id"
            ) == [row_id]
            warehouse.append("raw/a", spark.range(0))
        folder_counts.append(
            len({Path(file).parent for file in warehouse.read("raw/a").inputFiles()})
        )
    assert folder_counts == [1, 1, 2, 1, 2] and values(
        warehouse.read("raw/a"), "id"
    ) == [0, 1, 2, 3, 4]


def test_compaction_rewrites_only_partition_over_upsert_limit(
    spark, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_PENDING_UPSERTS", 1)
    with Warehouse(spark, warehouse_dir).transaction() as warehouse:
        initial_files = set(
            warehouse.upsert(
                "live/a", spark.range(4), ["id"], split_by="id % 2"
            ).inputFiles()
        )
        for odd_id in (5, 7):
            warehouse.upsert("live/a", spark.range(odd_id, odd_id + 1), ["id"])
    assert values(warehouse.read("live/a"), "id") == [0, 1, 2, 3, 5, 7]
    assert {
        Path(file).parent.name
        for file in initial_files & set(warehouse.read("live/a").inputFiles())
    } == {"_part=0"}


@pytest.mark.parametrize("split_by", [None, "key % 2"])
def test_upserts_are_last_write_wins_across_compactions(
    spark, warehouse_dir, monkeypatch, split_by
):
    monkeypatch.setattr(storage, "MAX_PENDING_UPSERTS", 2)
    batches = [
        [(1, "a", False), (None, "b", False), (9, "never", True)],
        [(1, None, False), (2, "c", False)],
        [(2, "c", True), (None, "d", False)],
        [(2, "e", False), (1, None, True)],
        [(None, "d", True)],
    ]
    warehouse, expected = Warehouse(spark, warehouse_dir), {}
    for batch in batches:
        changes_df = spark.createDataFrame(
            batch, f"key int, value string, {TOMBSTONE_COLUMN} boolean"
        )
        with warehouse.transaction():
            warehouse.upsert("live/a", changes_df, ["key"], split_by)
        expected |= {key: (value, is_deleted) for key, value, is_deleted in batch}
        actual = values(warehouse.read("live/a"), "key", "value")
        assert dict(actual) == {
            key: value
            for key, (value, is_deleted) in expected.items()
            if not is_deleted
        }
        assert len(actual) == len(dict(actual))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_mock_session(checkpoint_dir):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert get_shared_dir(make_mock_session("hdfs:///shared/")) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session(None))
