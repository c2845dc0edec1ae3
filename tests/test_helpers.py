"""Stored tables, versions of snapshot tables and the work folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.operators.keyed import ORDER, KeyedTable, SnapshotTable
from quarry.session import scratch_path, work_root
from quarry.sources.tables import WorkTables, stored


def test_spark_broadcasts_a_small_stored_table(spark):
    big = spark.range(10_000_000).withColumnRenamed("id", "k")
    small = stored(spark.range(3).withColumnRenamed("id", "k"), "small")
    joined = big.join(small, "k")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().sparkPlan().toString()
    assert joined.count() == 3


def test_old_versions_are_removed(spark, tmp_folder):
    before = SnapshotTable(spark, f"{tmp_folder}/t")
    before.commit(spark.range(1))
    table = SnapshotTable(spark, f"{tmp_folder}/t", keep_versions=2)
    for n in range(2, 6):
        table.commit(spark.range(n))
    versions = sorted(d for d in os.listdir(f"{tmp_folder}/t") if d.startswith("snapshot"))
    assert [int(v[-2:]) for v in versions] == [0, 3, 4]  # the first is another writer's
    assert SnapshotTable(spark, f"{tmp_folder}/t").read().count() == 5
    assert table.read(3).count() == 4


def test_rows_of_a_later_batch_stay(spark, tmp_folder):
    table = KeyedTable(spark, tmp_folder + "/t", ["k"])
    table.initialize(spark.createDataFrame([(0, "seed"), (1, "seed")], "k int, v string"))
    for order, keys in ((5, (1, 2)), (3, (1, 2, 3)), (9, (3,))):
        rows = [(k, f"batch {order}", order) for k in keys]
        batch = spark.range(1).select(F.lit(str(order)).alias("batch"))
        table.replace_rows(spark.createDataFrame(rows, f"k int, v string, {ORDER} int"), batch)
    assert table.read().columns == ["k", "v"]
    assert sorted(map(tuple, table.read().collect())) == [(0, "seed"), (1, "batch 5"), (2, "batch 5"), (3, "batch 9")]


def test_scratch_paths_are_fresh_and_under_the_work_root(spark):
    root = work_root(spark)
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_work_tables_hold_one_table_for_each_name(spark):
    numbers = spark.range(3)
    with WorkTables(spark) as tables:
        first = tables.store(numbers, "numbers")
        second = tables.store(first.filter("id > 0"), "numbers")
        assert [r.id for r in second.orderBy("id").collect()] == [1, 2]
        held = [tables.paths["numbers"], tables.store(numbers, "others").inputFiles()[0].removeprefix("file://")]
        assert not os.path.exists(first.inputFiles()[0].removeprefix("file://")) and all(map(os.path.exists, held))
    assert not any(map(os.path.exists, held))
