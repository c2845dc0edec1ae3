"""Parquet tables: those kept one per ``<name>.parquet`` in a folder, and stored intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import remove_folder, scratch_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``.

    Column pruning and filters of the caller reach the Parquet scan, so only the
    columns a job uses are read.
    """
    return spark.read.parquet(table_path(folder, name))


def _write(df: DataFrame, path: str) -> None:
    """Write ``df``; what its shuffles left on the executors' disks is deleted at once, not when memory runs short."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP)
        else:
            conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the session's work folder, and read back.

    Spark knows the size of a stored table, so it broadcasts one in a join exactly when it
    is small enough.
    """
    path = scratch_path(df.sparkSession, name)
    _write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkTables:
    """Intermediate tables of one job, deleted at the end of its ``with`` block.

    Each name holds one table: storing a name again deletes the table it had, once the new one
    is written.  What outlives the block must be stored by :func:`stored`.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.paths: dict[str, str] = {}

    def __enter__(self) -> WorkTables:
        return self

    def __exit__(self, *error: object) -> None:
        self.drop(*self.paths)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written to a new folder and read back."""
        path = scratch_path(self.spark, name)
        _write(df, path)
        self.drop(name)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for path in [self.paths.pop(name) for name in names if name in self.paths]:
            remove_folder(self.spark, path)
