"""Adding rows to tables that are already loaded, without touching what they hold.

Stored rows and their keys never change: new members are numbered from the
largest stored key on, and new rows are written as further files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.functions.text import fold_key
from regiostat.operators.keys import surrogate_key
from regiostat.plans import facts, staging
from regiostat.schemas import WAREHOUSE_SCHEMAS
from regiostat.sources import sinks
from regiostat.sources.tables import read_or_empty

_YEAR_LOG = "year int, part string"


def add_missing_crime_types(path: str, crime_counts: DataFrame, crime_catalog: DataFrame
                            ) -> DataFrame:
    """Append a crime type for every code that the catalog lacks to the dimension at ``path``.

    Codes are compared ignoring case and trailing spaces; the new type is
    described by the code in its smallest spelling.  Null codes add nothing.
    Returns the whole stored dimension.
    """
    spark, schema = crime_counts.sparkSession, WAREHOUSE_SCHEMAS["dim_crime"]
    known = crime_catalog.select(fold_key("crime_code").alias("__code")).distinct()
    missing = (crime_counts.where(F.col("crime_code").isNotNull())
               .groupBy(fold_key("crime_code").alias("__code"))
               .agg(F.min("crime_code").alias("description"))
               .join(known, "__code", "left_anti").select("description"))
    largest = spark.read.schema(schema).parquet(path).agg(F.max("crime_sk")).first()[0] or 0
    numbered = surrogate_key(missing, "crime_sk", ["description"])
    sinks.append_by_name(numbered.select(F.col("crime_sk") + largest, "description"), path,
                         ["crime_sk", "description"], schema)
    return spark.read.schema(schema).parquet(path)


def newest_year(crime_counts: DataFrame) -> int | None:
    """Largest whole-number year of the crime rows."""
    year = crime_counts.where(F.col("year") == F.floor("year")).agg(F.max("year")).first()[0]
    return None if year is None else int(year)


class CrimeStore:
    """A stored crime fact with its dimensions, to which years are added one by one.

    The log under ``<root>/years`` names the files that each added year wrote.
    Readers follow it, so files of an interrupted addition are never seen, and
    a year that is in the log isn't added again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def create(self, tables: dict[str, DataFrame]) -> "CrimeStore":
        """Store the first load: ``dim_crime``, ``dim_municipality``, ``dim_year``, ``fact_crime``."""
        for name, df in tables.items():
            sinks.append_by_position(df, f"{self.root}/{name}/first", WAREHOUSE_SCHEMAS[name])
        return self

    def _log(self) -> dict[int, str]:
        return {r["year"]: r["part"] for r in
                read_or_empty(self.spark, f"{self.root}/years/*", _YEAR_LOG).collect()}

    def table(self, name: str) -> DataFrame:
        parts = ["first"]
        if name in ("dim_year", "fact_crime"):
            parts += self._log().values()
        return self.spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(
            *[f"{self.root}/{name}/{part}" for part in parts])

    def add_year(self, year: int, crime_counts: DataFrame, crime_catalog: DataFrame) -> None:
        """Add the rows of ``year``, keyed by the stored dimensions; nothing if it was added before."""
        if year in self._log():
            return
        part = f"{year}-{uuid.uuid4().hex}"
        stored = self.table("dim_year")
        known, largest = stored.agg(F.count(F.when(F.col("year") == year, 1)),
                                    F.max("year_sk")).first()
        members = self.spark.createDataFrame([] if known else [((largest or 0) + 1, year)],
                                             "year_sk int, year int")
        sinks.append_by_position(members, f"{self.root}/dim_year/{part}",
                                 WAREHOUSE_SCHEMAS["dim_year"])
        rows = staging.crime_labelled(crime_counts.where(F.col("year") == year), crime_catalog)
        fact = facts.fact_crime(rows, self.table("dim_crime"), self.table("dim_municipality"),
                                stored.union(members))
        sinks.append_by_position(fact, f"{self.root}/fact_crime/{part}",
                                 WAREHOUSE_SCHEMAS["fact_crime"])
        self.spark.createDataFrame([(year, part)], _YEAR_LOG).coalesce(1).write.parquet(
            f"{self.root}/years/{part}")
