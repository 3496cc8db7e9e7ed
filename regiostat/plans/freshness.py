"""How current published warehouse versions are, from the logs of loads and input writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiostat.plans.warehouse import TABLES, closure
from regiostat.schemas import WAREHOUSE_INPUTS

#: Raw inputs that each table reads itself, besides those of the tables it is built from.
#: Years and districts are taken from labelled crime rows, which also need the catalog.
READS = {
    "population_long": ("parish_population",),
    "crime_labelled": ("crime_counts", "crime_catalog"),
    "geography": ("indicator_readings", "crime_counts", "crime_catalog", "parish_areas"),
    "dim_year": ("crime_counts", "crime_catalog"),
    "dim_crime": ("crime_catalog",),
    "dim_indicator": ("indicator_catalog",),
    "dim_post": ("police_staffing",),
    "parcel_totals": ("land_parcels",),
    "fact_demography": ("indicator_readings",),
    "fact_security": ("police_staffing",),
}


def tables_reading(input_table: str) -> list[str]:
    """Warehouse tables that a change of an input can change, in alphabetical order."""
    return sorted(t for t in TABLES
                  if any(input_table in READS.get(part, ()) for part in closure([t])))


def warehouse_freshness(versions: DataFrame, writes: DataFrame) -> DataFrame:
    """Per published version and input: its last change, and what a new load would change.

    A version holds its inputs as they stood when its load started.  A write
    changes its input unless the checksum stays the same; content restored
    since the load is no change.  Versions and writes are sorted together by
    time, so each version finds its write without a join.
    """
    by_time = Window.partitionBy("input_table").orderBy("written_at")
    before = F.lag(F.struct("checksum")).over(by_time)
    log = (writes.where(F.col("input_table").isin(*WAREHOUSE_INPUTS))
           .select("input_table", "written_at", "checksum").distinct()
           .withColumn("changed_at", F.when(before.isNull() | ~before["checksum"].eqNullSafe(
               F.col("checksum")), F.col("written_at")))
           .select("input_table", F.col("written_at").alias("at"), F.lit(0).alias("is_load"),
                   F.struct("checksum").alias("content"), "changed_at"))
    loads = (versions.where(F.col("published_at").isNotNull())
             .select(F.explode(F.array(*map(F.lit, WAREHOUSE_INPUTS))).alias("input_table"),
                     F.col("started_at").alias("at"), F.lit(1).alias("is_load"), "version"))
    so_far = (Window.partitionBy("input_table").orderBy("at", "is_load")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (log.unionByName(loads, allowMissingColumns=True)
            .withColumn("held", F.last("content", ignorenulls=True).over(so_far))
            .withColumn("newest", F.last("content", ignorenulls=True).over(whole))
            .withColumn("last_changed", F.max("changed_at").over(so_far))
            .where("is_load = 1"))
    since = F.col("newest").isNotNull() & ~F.col("newest").eqNullSafe(F.col("held"))
    tables = F.create_map(*[x for name in WAREHOUSE_INPUTS for x in
                            (F.lit(name), F.array(*map(F.lit, tables_reading(name))))])
    return rows.select("version", "input_table", "last_changed", since.alias("changed_since"),
                       F.when(since, tables[F.col("input_table")])
                       .otherwise(F.array().cast("array<string>")).alias("tables_to_change"))


def tables_to_refresh(versions: DataFrame, writes: DataFrame) -> set[str]:
    """Tables whose inputs changed since the newest published load; all if there is none."""
    stored = (versions.where(F.col("published_at").isNotNull())
              .orderBy(F.desc("started_at"), F.desc("version")).limit(1))
    if stored.isEmpty():
        return set(TABLES)
    changed = warehouse_freshness(stored, writes).select(F.explode("tables_to_change")).distinct()
    return {r[0] for r in changed.collect()}  # at most one row per warehouse table
