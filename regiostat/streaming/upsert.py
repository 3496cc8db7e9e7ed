"""Idempotent upserts of monthly parcel batches into a keyed totals table.

The target keeps what each month contributes to each key.  Merging a month
replaces its contribution, so a month merged again changes nothing unless its
rows have changed, and rows that arrive after their month was first merged are
counted when it is merged again.  Only the merged months are written.

A merge appends one log record that names its months and their files.  The
record is the commit: a merge stopped before it leaves the target as it was.
Readers take each month from the newest record that names it and add the
months up per key.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.sources.tables import read_or_empty
from regiostat.streaming.parcels import PARCEL_KEYS, parcel_key_columns

_LOG_SCHEMA = "version long, path string, batch string, committed_at double"
_PART_SCHEMA = ("parish_code string, land_class_key string, year double, rows long, "
                "area_km2 double, last_batch timestamp, batch string, part string")


def utc_month_start(ts: Column, session_time_zone: str) -> Column:
    """00:00 UTC on the first day of the UTC calendar month of ``ts``."""
    utc_wall = F.convert_timezone(F.lit(session_time_zone), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.make_timestamp(F.year(utc_wall), F.month(utc_wall), F.lit(1), F.lit(0), F.lit(0),
                            F.lit(0), F.lit("UTC"))


def _newest_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """Per merged month, the folder that holds its contribution."""
    log = read_or_empty(spark, f"{root.rstrip('/')}/_log/*", _LOG_SCHEMA).collect()
    return {r["batch"]: r["path"] for r in sorted(log, key=lambda r: r["version"])}


def merged_batches(spark: SparkSession, root: str) -> set:
    """Month starts (as ISO text) of every batch already merged."""
    return set(_newest_parts(spark, root))


def current_target(spark: SparkSession, root: str) -> DataFrame:
    """The target: totals per key over all merged months (empty before the first merge)."""
    newest = _newest_parts(spark, root)
    if newest:
        # One row per merged month.
        current = F.broadcast(spark.createDataFrame(
            [(path.rsplit("/", 1)[1], batch) for batch, path in newest.items()],
            "part string, batch string"))
        parts = spark.read.schema(_PART_SCHEMA).parquet(*sorted(set(newest.values()))) \
            .join(current, ["part", "batch"], "left_semi")
    else:
        parts = spark.createDataFrame([], _PART_SCHEMA)
    return parts.groupBy(*PARCEL_KEYS).agg(F.sum("rows").alias("rows"),
                                           F.sum("area_km2").alias("area_km2"),
                                           F.max("last_batch").alias("last_batch"))


def merge_parcel_batches(parcels: DataFrame, root: str, batches: list[str] | None = None
                         ) -> DataFrame:
    """Merge monthly batches of ``parcels`` into the target at ``root``, and return it.

    A batch is all rows received in a UTC month, so ``parcels`` must hold all
    rows known of the months it is merged for.  ``batches`` names those months
    (ISO text, ``YYYY-MM-01 00:00:00``; by default all in ``parcels``).  Rows
    without a time of arrival form a batch named ``unknown``.
    """
    spark = parcels.sparkSession
    root = root.rstrip("/")
    tz = spark.conf.get("spark.sql.session.timeZone")
    month = utc_month_start(F.col("received_at"), tz)
    name = F.date_format(F.convert_timezone(F.lit(tz), F.lit("UTC"), month.cast("timestamp_ntz")),
                         "yyyy-MM-dd HH:mm:ss")
    tagged = parcels.withColumns({"last_batch": month,
                                  "batch": F.coalesce(name, F.lit("unknown"))})
    if batches is not None:
        tagged = tagged.where(F.col("batch").isin(*batches))
    parts = tagged.groupBy(*parcel_key_columns(), "last_batch", "batch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("area_km2"), F.lit(0.0)).alias("area_km2"))
    part = uuid.uuid4().hex
    path = f"{root}/parts/{part}"
    parts.select(*PARCEL_KEYS, "rows", "area_km2", "last_batch", "batch",
                 F.lit(part).alias("part")).write.parquet(path)
    # The number of months is bounded by the arrival span, so the list is small.
    months = sorted(r[0] for r in spark.read.schema(_PART_SCHEMA).parquet(path)
                    .select("batch").distinct().collect())
    if months:
        now = time.time()
        spark.createDataFrame([(time.time_ns(), path, m, now) for m in months], _LOG_SCHEMA) \
            .coalesce(1).write.parquet(f"{root}/_log/{time.time_ns():020d}-{uuid.uuid4().hex}")
    return current_target(spark, root)
