"""Tables split by key: merges, untouched parts, interrupted changes and lookups."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from quarry.operators import parted
from quarry.operators.parted import ORDER, PartedTable

ROWS = "id long, name string"


def table_of(spark, folder, n=200, parts=8):
    table = PartedTable(spark, f"{folder}/table", "id", parts=parts)
    table.initialize(spark.createDataFrame([(i, f"old{i}") for i in range(n)], ROWS))
    return table


def batch(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "batch string")


def files(folder):
    return {str(p): p.stat().st_mtime_ns for p in Path(folder, "table", "rows").rglob("part-*.parquet")}


def test_small_change_rewrites_only_its_parts(spark, tmp_folder):
    table = table_of(spark, tmp_folder)
    before = files(tmp_folder)
    assert table.replace_rows(spark.createDataFrame([(7, "new"), (None, "no key")], ROWS), batch(spark, "a")) == 1
    after = files(tmp_folder)
    gone = {Path(p).parent.name for p in before.keys() - after.keys()}
    assert len(gone) == 1 and all(after[p] == before[p] for p in before.keys() & after.keys())
    assert rows_of(table.read()) == rows_of(spark.createDataFrame([(i, "new" if i == 7 else f"old{i}") for i in range(200)], ROWS))
    assert os.listdir(f"{tmp_folder}/table/changes") == []


def test_changes_in_any_order_equal_a_dictionary(spark, tmp_folder):
    rng = random.Random(4)
    table = table_of(spark, tmp_folder, 40)
    want = {i: (-1, f"old{i}") for i in range(40)}
    for number in rng.sample(range(6), 6):
        rows = {rng.randrange(60): f"{number}-{i}" for i in range(12)}
        new = spark.createDataFrame([(k, v, number) for k, v in rows.items()], f"{ROWS}, {ORDER} long")
        table.replace_rows(new, batch(spark, str(number)))
        for k, v in rows.items():
            want[k] = max(want.get(k, (-1, "")), (number, v))
    again = PartedTable(spark, f"{tmp_folder}/table", "id", parts=3)  # keeps its eight parts
    assert rows_of(again.read()) == sorted(((k, v) for k, (_, v) in want.items()), key=repr)
    assert again.unapplied(batch(spark, "5", "6"), "batch").collect() == [("6",)]


@pytest.mark.parametrize("fails_at", ["before", "after"])
def test_interrupted_change_is_finished_by_the_next_use(spark, tmp_folder, monkeypatch, fails_at):
    table = table_of(spark, tmp_folder)
    put = PartedTable._put_in_place

    def stop(self):
        if fails_at == "after":  # all parts are in place, but nothing is logged
            self.spark.read.parquet(self._change(self._number)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                parted.PART
            ).parquet(f"{self.root}/rows")
        raise OSError("stopped")

    monkeypatch.setattr(PartedTable, "_put_in_place", stop)
    with pytest.raises(OSError, match="stopped"):
        table.replace_rows(spark.createDataFrame([(3, "new"), (999, "new")], ROWS), batch(spark, "a"))
    monkeypatch.setattr(PartedTable, "_put_in_place", put)
    again = PartedTable(spark, f"{tmp_folder}/table", "id")
    assert again.unapplied(batch(spark, "a", "b"), "batch").collect() == [("b",)]
    assert rows_of(again.read().where("name = 'new'")) == [(3, "new"), (999, "new")]
    assert again.read().count() == 201


def test_lookups_read_one_part(spark, tmp_folder):
    table = table_of(spark, tmp_folder)
    found = table.find_one(17)
    assert found.collect() == [(17, "old17")]
    assert "PartitionFilters: [isnotnull(part" in found._jdf.queryExecution().executedPlan().toString().replace("#", " ").replace("part ", "part")
    assert found.select(F.input_file_name()).distinct().count() == 1
    keys = spark.createDataFrame([("3",), ("3",), ("4000",), (None,)], "key string")
    assert table.find(keys).collect() == [(3, "old3")]


def test_empty_table_takes_rows(spark, tmp_folder):
    table = table_of(spark, tmp_folder, 0)
    assert table.read().count() == 0
    table.replace_rows(spark.createDataFrame([(1, "a")], ROWS), batch(spark))
    table.replace_rows(spark.createDataFrame([], ROWS), batch(spark, "nothing"))
    assert table.read().collect() == [(1, "a")]
