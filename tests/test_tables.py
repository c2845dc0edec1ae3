"""Stored intermediate tables."""

from __future__ import annotations

import time

from quarry.sources.tables import SHUFFLE_CLEANUP, WorkTables, stored


def test_storing_a_table_leaves_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before, setting = shuffle_files(), spark.conf.get(SHUFFLE_CLEANUP)
    rows = spark.range(1000)
    with WorkTables(spark) as tables:
        assert tables.store(rows.repartition(3, "id"), "shuffled").count() == 1000
        assert stored(rows.repartition(5, "id"), "shuffled").count() == 1000
        for _ in range(50):
            left = {name for name in shuffle_files() - before if name.endswith(".data")}
            if len(left) <= 2:
                break
            time.sleep(0.1)
    # Only the two counts above, which store nothing, may have left theirs.
    assert len({name.split("_")[1] for name in left}) <= 2
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
