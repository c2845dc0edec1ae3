"""Keyed tables of which a change rewrites only a small part.

Rows lie in folders ``rows/part=<n>``, by a hash of their key.  A change reads the parts that
hold its keys, merges its rows into them and replaces these folders (Spark's dynamic partition
overwrite); all other files stay as they are.  A lookup reads only the parts of its keys, and
Bloom filters in the files let it skip most of their row groups.

The merged parts are first written to ``changes/<number>``, and the number is logged once they
are in place.  A finished change that isn't logged was interrupted; the next use of the table
puts it in place again, which changes nothing if it already was.  One writer at a time is
assumed, and readers should not read while it replaces parts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.keyed import ORDER
from quarry.session import is_written, remove_folder

PART = "part"
#: Rows of a part are merged by one task, so there should be enough parts for each to have some hundred megabytes.
PARTS = 32
LOG_SCHEMA = "number BIGINT, parts INT, batch STRING"


class PartedTable:
    """A table with one row per value of ``key``, split into ``parts`` by its hash.

    ``order`` is the type of ``ORDER`` values, by which rows of later batches replace those of
    earlier ones.  A table keeps the number of parts it was created with.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, order: str = "bigint", parts: int = PARTS) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.order = order
        self.parts = parts
        self._number: int | None = None

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log")
        except AnalysisException:
            return None

    def _part(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int")

    def _change(self, number: int) -> str:
        return f"{self.root}/changes/{number:012d}"

    def _next_change(self) -> int:
        """The number of the next change; an interrupted one is finished first."""
        if self._number is None:
            log = self._log()
            last = log.agg(F.max("number"), F.max("parts")).first() if log is not None else (None, None)
            self._number = 0 if last[0] is None else last[0] + 1
            self.parts = last[1] or self.parts
            if is_written(self.spark, self._change(self._number)):
                self._put_in_place()
        return self._number

    def _put_in_place(self) -> None:
        change = self._change(self._number)
        merged = self.spark.read.parquet(change)
        # Sorted by part, so that each task has one file open at a time.
        merged.sortWithinPartitions(PART, self.key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option(
            f"parquet.bloom.filter.enabled#{self.key}", "true"
        ).partitionBy(PART).parquet(f"{self.root}/rows")
        batches = self.spark.read.schema("batch STRING").parquet(f"{change}-batches")
        entries = batches.select(F.lit(self._number).cast("bigint").alias("number"), F.lit(self.parts).alias("parts"), "batch")
        entries.write.mode("append").parquet(f"{self.root}/log")
        self._number += 1

    def _write_change(self, rows: DataFrame, batches: DataFrame) -> None:
        """Write ``rows`` (all rows of the parts they are in) as the next change and put them in place."""
        change = self._change(self._number)
        marked = batches.select(F.col("batch").cast("string")).union(self.spark.range(1).select(F.lit(None).cast("string")))
        marked.coalesce(1).write.mode("overwrite").parquet(f"{change}-batches")
        rows.write.mode("overwrite").parquet(change)
        self._put_in_place()
        remove_folder(self.spark, change)
        remove_folder(self.spark, f"{change}-batches")

    def exists(self) -> bool:
        return self._next_change() > 0

    def initialize(self, seed: DataFrame) -> None:
        """Store ``seed``, which has one row per key, unless the table already exists."""
        if self.exists():
            return
        rows = seed.withColumn(ORDER, F.lit(None).cast(self.order)).withColumn(PART, self._part(F.col(self.key)))
        # A part without rows has no folder, and an empty table no files; the schema is kept beside them.
        rows.limit(0).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/schema")
        self._write_change(rows.repartition(PART), self.spark.createDataFrame([], "batch string"))

    def _rows(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"no table under {self.root}")
        schema = self.spark.read.parquet(f"{self.root}/schema").schema
        return self.spark.read.schema(schema).parquet(f"{self.root}/rows")

    def read(self) -> DataFrame:
        return self._rows().drop(ORDER, PART)

    def find(self, keys: DataFrame) -> DataFrame:
        """The rows whose key is in column ``key`` of ``keys``; parts without such keys are not read."""
        rows = self._rows()
        asked = keys.select(F.col("key").cast(rows.schema[self.key].dataType).alias("_asked")).distinct()
        asked = asked.withColumn("_part", self._part(F.col("_asked")))
        found = rows.join(asked, (F.col(PART) == F.col("_part")) & (F.col(self.key) == F.col("_asked")))
        return found.drop(ORDER, PART, "_asked", "_part")

    def find_one(self, key: object) -> DataFrame:
        """The row of one key; the hash of a literal is known to the planner, so one part is read."""
        rows = self._rows()
        value = F.lit(key).cast(rows.schema[self.key].dataType)
        return rows.where((F.col(PART) == self._part(value)) & (F.col(self.key) == value)).drop(ORDER, PART)

    def unapplied(self, rows: DataFrame, batch: str) -> DataFrame:
        """Rows of ``rows`` whose batch id (column ``batch``) has not been applied."""
        self._next_change()
        log = self._log()
        if log is None:
            return rows
        applied = log.where(F.col("batch").isNotNull()).select(F.col("batch").alias("_applied")).distinct()
        return rows.join(applied, rows[batch] == applied["_applied"], "left_anti")

    def replace_rows(self, winners: DataFrame, batches: DataFrame) -> int:
        """Put each row of ``winners`` (one per key) in place of the stored row with its key.

        If ``winners`` has the column ``ORDER``, a stored row of a higher order stays, so batches
        may be applied in any order.  Rows with a null key are left out.  ``batches`` (column
        ``batch``) are logged as applied.  Returns the number of parts rewritten.
        """
        stored = self._rows()
        columns = [c for c in stored.columns if c != PART]
        order = F.col(ORDER) if ORDER in winners.columns else F.lit(None)
        new = winners.where(F.col(self.key).isNotNull()).withColumn(ORDER, order.cast(self.order))
        new = new.select(*columns, self._part(F.col(self.key)).alias(PART)).persist()
        try:
            touched = [r[PART] for r in new.select(PART).distinct().collect()]  # at most ``parts`` numbers
            both = stored.where(F.col(PART).isin(touched)).withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
            # Spread by part alone: the merge and the files both need each part in one task.
            rank = F.struct(F.col(ORDER), F.col("_new")) if ORDER in winners.columns else F.col("_new")
            merged = both.repartition(PART).groupBy(PART, self.key).agg(F.max_by(F.struct(*columns), rank).alias("row"))
            self._write_change(merged.select("row.*", PART), batches)
        finally:
            new.unpersist()
        return len(touched)
