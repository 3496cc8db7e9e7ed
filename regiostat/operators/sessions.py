"""Sessions: runs of rows of one key without a long pause between them.

A key may hold a large share of all rows, so time is cut into buckets and
windows run per (key, bucket).  That leaves pieces of sessions; a second window
per key joins the pieces that touch across buckets.  Rows of one key and
moment are counted together before the first shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _joined(pieces: DataFrame, gap_us: int, *within: str) -> DataFrame:
    """Join pieces (``start``, ``end``, ``rows``) at most ``gap_us`` apart, per ``within``."""
    order = Window.partitionBy(*within).orderBy("start")
    pause = F.col("start") - F.lag("end").over(order)
    number = F.sum((F.coalesce(pause, F.lit(0)) > gap_us).cast("int")).over(order)
    return (pieces.withColumn("new", number).groupBy(*within, "new")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.sum("rows").alias("rows")).drop("new"))


def gap_sessions(df: DataFrame, key: str, ts: str, gap_seconds: int,
                 bucket_seconds: int = 7 * 86400) -> DataFrame:
    """Sessions of rows per ``key`` (null is a key) split by gaps over ``gap_seconds``.

    Returns ``key``, ``session_start``, ``session_end`` (timestamps) and
    ``rows``.  Rows without a time form one session per key, with null times.
    """
    gap_us = gap_seconds * 1_000_000
    moment = F.unix_micros(F.col(ts))
    moments = (df.groupBy(F.col(key).alias("key"), moment.alias("start"))
               .agg(F.count(F.lit(1)).alias("rows"))
               .select("key", "start", F.col("start").alias("end"), "rows",
                       F.floor(F.col("start") / (bucket_seconds * 1_000_000)).alias("bucket")))
    timed = _joined(_joined(moments.where("start is not null"), gap_us, "key", "bucket"),
                    gap_us, "key")
    return timed.unionByName(moments.where("start is null").drop("bucket")).select(
        F.col("key").alias(key), F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"), "rows")
