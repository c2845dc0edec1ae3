"""Fetching addressed files: from a mirror table by join, or over HTTP on executors.

A *mirror* is a table that already holds the published files (a download
folder, an object-store copy or a catalogue of served keys).  Resolving
addresses against it is a join, so it runs as ordinary shuffles and scans.
The HTTP path spreads addresses over partitions and fetches them inside
``mapInPandas`` tasks; the partition count bounds concurrency.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.files import base_name
from quarry.operators import pyexec
from quarry.sources.tables import stored


def status_columns(found: Column, missing_error: str = "not found") -> list[Column]:
    """``status, available, error`` from a boolean 'the file was found'."""
    status = F.when(found, F.lit(200)).otherwise(F.lit(404)).cast("int")
    return [
        status.alias("status"),
        (status == 200).alias("available"),
        F.when(status == 200, F.lit(None).cast("string")).otherwise(F.lit(f"HTTP 404: {missing_error}")).alias("error"),
    ]


def availability_by_key(requests: DataFrame, served: DataFrame, key: str) -> DataFrame:
    """Mark each request row available when ``served`` holds at least one row with its key.

    ``served`` is reduced to its distinct keys before the join, so a key that
    holds most of the served rows costs one row.  Requests keep all columns and gain
    ``status, available, error``.
    """
    keys = served.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_served", F.lit(True))
    joined = requests.join(stored(keys, "served-keys"), key, "left")
    return joined.select(*requests.columns, *status_columns(F.col("_served").isNotNull()))


def latest_by_name(listing: DataFrame, name: str = "file_name") -> DataFrame:
    """For every file name in a ``path, modificationTime`` listing, the winning path.

    Several copies of one name: the latest ``modificationTime`` wins, then the
    greatest path.  Returns ``<name>, path``.
    """
    named = listing.select(base_name("path").alias(name), "path", "modificationTime")
    best = named.groupBy(name).agg(F.max(F.struct("modificationTime", "path")).alias("_w"))
    return best.select(name, F.col("_w.path").alias("path"))


def resolve_from_mirror(
    requests: DataFrame, listing: DataFrame, body: Sequence[str | Column] = ("content",), name: str = "file_name"
) -> DataFrame:
    """Answer each distinct ``url, file_name`` from a mirror listing.

    A url is found when the listing has a file whose last path segment equals
    its ``file_name``.  Output ``url, file_name, status, available, error`` and
    the columns ``body`` of the listing (null unless found).  These are computed
    beside the scan: a caller that needs only measures of the bodies, such as
    :func:`quarry.functions.files.body_measures`, never moves the bodies.
    Without ``body`` no body is read.
    """
    urls = requests.select("url", name).where(F.col("url").isNotNull()).distinct()
    resolved = urls.join(latest_by_name(listing, name), name, "left")
    cols = [F.col("url"), F.col(name), *status_columns(F.col("path").isNotNull())]
    if not body:
        return resolved.select(*cols)
    resolved = stored(resolved, "resolved-addresses")
    bodies = listing.select("path", *body)
    found = bodies.join(resolved.where(F.col("path").isNotNull()), "path")
    missing = resolved.where(F.col("path").isNull()).select(*cols)
    return found.select(*cols, *bodies.columns[1:]).unionByName(missing, allowMissingColumns=True)


def fetch_http(
    requests: DataFrame, partitions: int | None = None, timeout: float = 60.0, with_body: bool = True, per_host: int | None = None
) -> DataFrame:
    """GET every distinct ``url`` on the executors, spread over ``partitions`` tasks.

    Without ``partitions`` there are as many tasks as the session has shuffle partitions.
    With ``per_host``, no host gets more than so many requests at a time: its addresses are
    dealt to as many groups, and one task works through a group.
    Output ``url, status, available, content, error``.  Failures are rows, not
    job errors.  Every action re-runs the fetches, so store the result once
    (see ``quarry.plans.feeds``) before using it twice.
    """
    tasks = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = requests.select("url").where(F.col("url").isNotNull()).distinct()
    group = [F.try_parse_url("url", F.lit("HOST")), F.pmod(F.xxhash64("url"), F.lit(per_host))] if per_host else []
    urls = urls.repartition(tasks, *group)
    fetched = urls.mapInPandas(
        pyexec.fetch_urls(timeout, with_body), "url string, status int, content binary, error string"
    )
    return fetched.select(
        "url",
        "status",
        (F.col("status") == 200).alias("available"),
        "content",
        "error",
    )


def fetch_persistently(
    requests: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    root: str,
    attempts: int = 3,
    wait: float = 30.0,
    again: Sequence[int | None] = (503, 429, None),
) -> DataFrame:
    """Fetch every distinct ``url, file_name``, repeating requests that failed for the moment.

    ``fetch`` answers a table of requests with ``url, status, content, error``, as
    :func:`fetch_http` does.  Addresses whose status is in ``again`` (None: no answer) are asked
    again together, ``wait`` seconds later and then after twice as long each time, ``attempts``
    times at most.  Each round's answers are stored under ``root`` before the next begins, so
    nothing is fetched twice for a later failure.  Returns the last answer of each address:
    ``url, file_name, attempts, status, content, error``.
    """
    spark = requests.sparkSession
    pending = requests.select("url", "file_name").where(F.col("url").isNotNull()).distinct()
    momentary = F.col("status").isin([s for s in again if s is not None])
    momentary = F.coalesce(momentary, F.lit(None in again))
    rounds: list[DataFrame] = []
    for attempt in range(1, attempts + 1):
        names = stored(pending, "pending-addresses")
        answers = fetch(names).select("url", "status", "content", "error").join(names, "url")
        path = f"{root.rstrip('/')}/attempt-{attempt}"
        answers.select("url", "file_name", F.lit(attempt).alias("attempts"), "status", "content", "error").write.mode("overwrite").parquet(path)
        answered = spark.read.parquet(path)
        pending = answered.where(momentary).select("url", "file_name")
        if attempt == attempts or pending.isEmpty():
            return reduce(DataFrame.unionByName, rounds, answered)
        rounds.append(answered.where(~momentary))
        time.sleep(wait * 2 ** (attempt - 1))
    raise ValueError("at least one attempt is needed")
