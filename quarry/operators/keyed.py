"""Keyed tables stored as complete Parquet snapshots with a log of applied batches.

Each change writes a new snapshot folder ``snapshot-<version>`` and then
appends the ids of the batches it applied to ``log/``.  The log append is the
commit: readers take the highest logged version, a crash before it leaves an
orphan folder that the next attempt overwrites, and a batch whose id is
already logged is skipped, which makes replays and re-run micro-batches
harmless.  One writer at a time is assumed.

Merging a batch into the stored rows is an anti-join plus a union: the stored
table is scanned, never aggregated.  The batch is stored first, so that Spark
knows its size and need not shuffle the stored rows for a small one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import remove_folder, scratch_path

LOG_SCHEMA = "version BIGINT, batch STRING"

#: Column of a keyed table with the order of the batch that each row came from; readers don't see it.
ORDER = "_batch_order"


class SnapshotTable:
    """A table whose every version is a complete Parquet snapshot.

    With ``keep_versions`` a commit removes the snapshots that this object wrote before the
    last so many.  Those of earlier runs stay, as does what a slow reader of a kept version
    needs.
    """

    def __init__(self, spark: SparkSession, root: str, keep_versions: int | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep_versions = keep_versions
        self._version: int | None = None
        self._written: list[int] = []

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    def snapshot_path(self, version: int) -> str:
        return f"{self.root}/snapshot-{version:012d}"

    def log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return None

    def version(self) -> int | None:
        """Highest committed version, or None for a table never written.

        Read from the log once, then tracked by this object's own commits.
        """
        if self._version is not None:
            return self._version
        log = self.log()
        if log is None:
            return None
        row = log.agg(F.max("version")).first()
        self._version = None if row is None or row[0] is None else int(row[0])
        return self._version

    def read(self, version: int | None = None) -> DataFrame:
        v = self.version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        return self.spark.read.parquet(self.snapshot_path(v))

    def applied_batches(self) -> DataFrame:
        """Ids of every batch applied so far, one column ``batch``."""
        log = self.log()
        if log is None:
            return self.spark.range(0).select(F.lit(None).cast("string").alias("batch"))
        return log.where(F.col("batch").isNotNull()).select("batch").distinct()

    def unapplied(self, rows: DataFrame, batch: str) -> DataFrame:
        """Rows of ``rows`` whose batch id (column ``batch``) has not been applied."""
        applied = self.applied_batches().withColumnRenamed("batch", "_applied")
        return rows.join(applied, rows[batch] == applied["_applied"], "left_anti")

    def commit(self, state: DataFrame, batches: DataFrame | None = None) -> int:
        """Write ``state`` as the next version and log ``batches`` (column ``batch``)."""
        current = self.version()
        version = 0 if current is None else current + 1
        state.write.mode("overwrite").parquet(self.snapshot_path(version))
        marker = self.spark.range(1).select(
            F.lit(version).cast("bigint").alias("version"), F.lit(None).cast("string").alias("batch")
        )
        entries = marker
        if batches is not None:
            entries = marker.unionByName(
                batches.select(F.lit(version).cast("bigint").alias("version"), F.col("batch").cast("string"))
            )
        entries.coalesce(1).write.mode("append").parquet(self.log_path)
        self._version = version
        self._written.append(version)
        while self.keep_versions and len(self._written) > self.keep_versions:
            remove_folder(self.spark, self.snapshot_path(self._written.pop(0)))
        return version

    def initialize(self, seed: DataFrame, batch: str = "seed") -> int:
        """Store ``seed`` as version 0 unless the table already exists."""
        current = self.version()
        if current is not None:
            return current
        return self.commit(seed, self.spark.range(1).select(F.lit(batch).alias("batch")))


class KeyedTable(SnapshotTable):
    """A snapshot table with one row per key.

    With ``null_keys=False`` rows with a null key are rejected; otherwise a
    null key part is a value of its own and matches only itself.
    """

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str], null_keys: bool = False, keep_versions: int | None = None
    ) -> None:
        super().__init__(spark, root, keep_versions)
        self.keys = list(keys)
        self.null_keys = null_keys

    def read(self, version: int | None = None) -> DataFrame:
        return super().read(version).drop(ORDER)

    def commit(self, state: DataFrame, batches: DataFrame | None = None) -> int:
        """Write ``state`` sorted by key inside each file, then log ``batches``.

        The sort is local to each task (no shuffle); it keeps each Parquet row
        group's key range narrow, so a pushed-down key lookup skips almost all
        row groups.
        """
        return super().commit(state.sortWithinPartitions(*self.keys), batches)

    def _same_key(self) -> Column:
        """Condition of a join between ``stored`` and ``new`` rows."""
        pairs = [(F.col(f"stored.{k}"), F.col(f"new.{k}")) for k in self.keys]
        return reduce(and_, [a.eqNullSafe(b) if self.null_keys else a == b for a, b in pairs])

    def replace_rows(self, winners: DataFrame, batches: DataFrame) -> int:
        """New version where each key of ``winners`` replaces the stored row whole.

        ``winners`` must hold one row per key and the table's columns; keys it
        lacks keep their stored rows.  If it has the column ``ORDER``, a stored
        row of a higher order stays, so batches may be applied in any order.
        """
        if not self.null_keys:
            for k in self.keys:
                winners = winners.where(F.col(k).isNotNull())
        current = super().read()
        columns = [c for c in current.columns if c != ORDER]
        ordered = ORDER in winners.columns
        path = scratch_path(self.spark, "changes")
        winners.select(*columns, *([ORDER] if ordered else [])).write.parquet(path)
        stored, new = current.alias("stored"), self.spark.read.parquet(path).alias("new")
        if ordered and ORDER in current.columns:
            stays = F.coalesce(F.col(f"stored.{ORDER}") > F.col(f"new.{ORDER}"), F.lit(False))
            newer = stored.join(new, self._same_key() & stays, "left_semi").select(*self.keys)
            kept = stored.join(new, self._same_key() & ~stays, "left_anti")
            new = new.join(newer.alias("stored"), self._same_key(), "left_anti")
        else:
            kept = stored.join(new, self._same_key(), "left_anti")
        version = self.commit(kept.unionByName(new, allowMissingColumns=True), batches)
        remove_folder(self.spark, path)
        return version

    def add_values(self, increments: DataFrame, values: Sequence[str], batches: DataFrame) -> int:
        """New version where ``values`` of ``increments`` are added to the stored rows per key.

        Keys not stored yet are inserted; the stored table and the increments
        are combined by one aggregation over their union.
        """
        current = self.read()
        combined = current.unionByName(increments.select(*current.columns))
        summed = combined.groupBy(*self.keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])
        return self.commit(summed.select(*current.columns), batches)
