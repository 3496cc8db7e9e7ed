"""How the land-use totals of published warehouse versions came about."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiostat.streaming.parcels import PARCEL_KEYS, parcel_key_columns

#: Published loads whose calendar is sent to every executor (under 100 bytes each); with more,
#: parcels are shuffled to it.
BROADCAST_LOADS = 100_000


def load_calendar(versions: DataFrame) -> DataFrame:
    """``day`` and ``loads``: the published loads that can be the first after a moment of that day.

    Those are the loads started that day and the next one after them, sorted by
    start and version.  Days before the first load and after the last are left out.
    """
    loads = (versions.where("published_at is not null and started_at is not null")
             .groupBy(F.to_date("started_at").alias("last"))
             .agg(F.array_sort(F.collect_set(F.struct("started_at", "version"))).alias("loads")))
    by_day = Window.orderBy("last")  # one row per day with a load
    spans = loads.select("last", "loads", F.lead(F.col("loads")[0]).over(by_day).alias("next"),
                         F.date_add(F.lag("last").over(by_day), 1).alias("first"))
    day = F.explode(F.sequence(F.coalesce("first", "last"), "last")).alias("day")
    return spans.select("*", day).select(
        "day", F.when(F.col("day") < F.col("last"), F.slice("loads", 1, 1))
        .otherwise(F.concat("loads", F.array("next"))).alias("loads"))


def land_use_history(parcels: DataFrame, versions: DataFrame) -> DataFrame:
    """Land-use totals per parish, class, year and version that added rows to them.

    A version holds the parcels received until its load started.  ``replaced_by``
    names the next version that added rows to the same totals.  Parcels without
    a time of arrival, or received after the last load started, are in no version.
    """
    calendar = load_calendar(versions)
    if versions.count() <= BROADCAST_LOADS:
        calendar = F.broadcast(calendar)
    first_day = calendar.agg(F.min("day")).scalar()
    added = (parcels.where("received_at is not null")
             .select(*parcel_key_columns(), "area_km2", "received_at",
                     F.greatest(F.to_date("received_at"), first_day).alias("day"))
             .join(calendar, "day")
             .withColumn("load", F.get(F.filter("loads", lambda x: x["started_at"] >= F.col("received_at")),
                                       F.lit(0)))
             .where("load is not null")
             .groupBy(*PARCEL_KEYS, "load")
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("area_km2").alias("area_km2")))
    in_order = Window.partitionBy(*PARCEL_KEYS).orderBy("load")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.select(
        *PARCEL_KEYS, F.col("load.version").alias("version"),
        F.lead("load.version").over(in_order).alias("replaced_by"),
        F.sum("rows").over(so_far).alias("rows"),
        F.coalesce(F.sum("area_km2").over(so_far), F.lit(0.0)).alias("area_km2"))
