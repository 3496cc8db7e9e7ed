"""Dimension builders.

Each dimension is first built as a set of members (``*_members``), then
numbered with ``surrogate_key`` in a stated order, so a rebuild over the same
inputs gives the same keys.  Member builders are useful on their own: checks
that only count members need no keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.functions.numeric import exact_sum
from regiostat.functions.text import fold_key, trimmed
from regiostat.operators.dedup import distinct_folded
from regiostat.operators.keys import surrogate_key
from regiostat.operators.relational import add_members, union_distinct
from regiostat.plans.staging import FORECAST_YEARS

#: The unknown municipality: place not stated.
UNKNOWN_MUNICIPALITY = ("9999", "N.E.", "N.E.", 0.0)


def year_members(crime_rows: DataFrame, extra_years=FORECAST_YEARS) -> DataFrame:
    """Distinct crime years (null included) plus the forecast years.

    Distinct on the double value, then truncated to int.  A partial
    aggregation collapses the years inside each map task, so the shuffle
    carries a handful of rows whatever the input size.
    """
    spark = crime_rows.sparkSession
    extra = spark.createDataFrame([(float(y),) for y in extra_years], "year double")
    members = union_distinct(crime_rows.select("year"), extra)
    return members.select(F.col("year").alias("__raw"), F.col("year").cast("int").alias("year"))


def dim_year(crime_rows: DataFrame, extra_years=FORECAST_YEARS) -> DataFrame:
    members = year_members(crime_rows, extra_years)
    keyed = surrogate_key(members, "year_sk", ["year", "__raw"])
    return keyed.select("year_sk", "year")


def crime_members(crime_catalog: DataFrame) -> DataFrame:
    return crime_catalog.select("crime_class", "crime_subclass", "description")


def dim_crime(crime_catalog: DataFrame) -> DataFrame:
    """One member per catalog row (no de-duplication); code and name dropped."""
    return surrogate_key(crime_members(crime_catalog), "crime_sk",
                         ["crime_class", "crime_subclass", "description"])


def indicator_members(indicator_catalog: DataFrame) -> DataFrame:
    return indicator_catalog.select("indicator", "description")


def dim_indicator(indicator_catalog: DataFrame) -> DataFrame:
    return surrogate_key(indicator_members(indicator_catalog), "indicator_sk",
                         ["indicator", "description"])


def municipality_members(geography: DataFrame) -> DataFrame:
    """Municipalities with the exact sum of their 2-decimal parish areas, plus 9999."""
    grouped = (geography
               .groupBy(fold_key("mun_code").alias("__m"), fold_key("district").alias("__d"),
                        fold_key("municipality").alias("__n"))
               .agg(F.min("mun_code").alias("mun_code"), F.min("district").alias("district"),
                    F.min("municipality").alias("municipality"), exact_sum("area").alias("area"))
               .select("mun_code", "district", "municipality", "area"))
    return add_members(grouped, [UNKNOWN_MUNICIPALITY], ["mun_code", "district", "municipality"])


def dim_municipality(geography: DataFrame) -> DataFrame:
    return surrogate_key(municipality_members(geography), "mun_sk",
                         ["mun_code", "district", "municipality", "area"])


def parish_members(geography: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Every geography row with each municipality member of the same code."""
    lookup = municipalities.select(trimmed("mun_code").alias("__mun"), "mun_sk") \
        .where(F.col("__mun").isNotNull())
    return (geography.withColumn("__mun", trimmed("mun_code"))
            .join(lookup, "__mun", "left")
            .select("mun_sk", "parish_code", "parish", "area"))


def dim_parish(geography: DataFrame, dim_municipality_: DataFrame) -> DataFrame:
    return surrogate_key(parish_members(geography, dim_municipality_), "parish_sk",
                         ["parish_code", "mun_sk", "parish", "area"])


POST_COLUMNS = ["post_code", "parish_code", "jurisdiction", "command", "detachment", "post",
                "longitude", "latitude"]


def post_members(police_staffing: DataFrame) -> DataFrame:
    """One member per staffing row: a post serving n parishes has n members."""
    return police_staffing.select(*POST_COLUMNS)


def dim_post(police_staffing: DataFrame) -> DataFrame:
    return surrogate_key(post_members(police_staffing), "post_sk", POST_COLUMNS)


def land_class_members(land_parcels: DataFrame) -> DataFrame:
    """Distinct land-use classes ignoring case and trailing spaces (null is one)."""
    return distinct_folded(land_parcels.select("land_class"), ["land_class"])


def dim_land_class(land_parcels: DataFrame) -> DataFrame:
    return surrogate_key(land_class_members(land_parcels), "land_class_sk", ["land_class"])


def dim_land_class_from_totals(totals: DataFrame) -> DataFrame:
    """The class dimension from parcel totals (keyed by folded class, with spellings)."""
    members = totals.groupBy("__class").agg(F.min("land_class").alias("land_class")) \
        .select("land_class")
    return surrogate_key(members, "land_class_sk", ["land_class"])
