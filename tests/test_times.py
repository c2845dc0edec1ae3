"""Time expressions: compact date-times, ISO instants and epoch buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.times import bucket_start, compact_datetime, epoch_seconds_instant, iso_instant, utc_day


def test_compact_datetimes(spark):
    values = [20261201194500, 2026120119450, 202612011945001, 20260230000000, 20261201240000, None]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = [r.t for r in df.select(compact_datetime("v").alias("t")).collect()]
    assert got == [dt.datetime(2026, 12, 1, 19, 45), None, None, None, None, None]


def test_iso_instants_need_an_offset(spark):
    texts = ["2026-12-05T18:05:07.857Z", "2026-12-05T19:05:07+01:00", "2026-12-05T18:05:07", "2026-12-05 18:05:07Z", "soon", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.i for r in df.select(iso_instant("t").alias("i")).collect()]
    assert got == [dt.datetime(2026, 12, 5, 18, 5, 7, 857000), dt.datetime(2026, 12, 5, 18, 5, 7), None, None, None, None]


def test_buckets_days_and_epoch_seconds(spark):
    df = spark.createDataFrame([(1764974699,), (1764974700,), (-1,)], "s bigint")
    rows = df.select(
        epoch_seconds_instant("s").alias("ts"),
    ).select("ts", bucket_start("ts", 900).alias("b"), utc_day("ts").alias("d")).collect()
    assert [r.b for r in rows] == [dt.datetime(2025, 12, 5, 22, 30), dt.datetime(2025, 12, 5, 22, 45), dt.datetime(1969, 12, 31, 23, 45)]
    assert [r.d for r in rows] == [dt.date(2025, 12, 5), dt.date(2025, 12, 5), dt.date(1969, 12, 31)]
    assert spark.range(1).select(epoch_seconds_instant(F.lit(10**15)).alias("x")).first().x is None


def test_iso_forms_and_second_sixty(spark):
    from pyspark.sql import functions as F

    from quarry.functions.times import compact_datetime, iso_instant

    same = ["2026-12-05T18:05:00Z", "2026-12-05T19:05+0100", "2026-12-05T19:05:00.000000999+01", "2026-12-05T18:05:00.0+00:00"]
    bad = ["2026-12-05T18:05:00", "2026-12-05T18:05.5Z", "2026-12-05T18:05:00Z\n", "2026-13-05T18:05:00Z", ""]
    df = spark.createDataFrame([(t,) for t in same + bad], "t string")
    found = [r[0] for r in df.select(F.unix_micros(iso_instant("t"))).collect()]
    assert found == [1796493900000000] * len(same) + [None] * len(bad)
    compact = spark.createDataFrame([("20261205180560",), ("20261205180559",)], "t string").select(compact_datetime("t")).collect()
    assert compact[0][0] is None and compact[1][0] is not None
