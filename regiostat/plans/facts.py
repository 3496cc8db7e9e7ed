"""Fact builders: swap natural keys for dimension keys.

Dimensions are small next to the facts, so each lookup is a hash join whose
build side is a dimension; Spark broadcasts it when its statistics say it
is small.  Lookups keep unmatched rows with null keys (as left joins do)
so that validation can see and report them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.functions.numeric import density, headcount_number, rate_per_thousand
from regiostat.functions.text import fold_key, name_key, trimmed
from regiostat.operators.lookups import join_on_constant
from regiostat.operators.relational import sum_to_grain
from regiostat.plans.staging import CENSUS_YEAR

#: The place-not-stated municipality code, excluded from the crime fact.
UNKNOWN_MUN_CODE = "9999"
#: Territory of the mainland rows that the crime fact keeps.
MAINLAND = "continente"


def _year_lookup(dim_year: DataFrame) -> DataFrame:
    return dim_year.select(F.col("year").cast("double").alias("__year"), "year_sk") \
        .where(F.col("__year").isNotNull())


def parcel_totals(land_parcels: DataFrame) -> DataFrame:
    """Parcel area per natural key: trimmed parish code, folded class and year.

    One partial aggregation over the largest table; it shrinks the parcels
    to one row per key before any shuffle, so a parish holding a large share
    of the parcels costs nothing extra.  It also keeps each key's smallest
    class spelling, so the class dimension and the land-use fact can both be
    built from it with a single scan of the parcels.
    """
    return (land_parcels
            .groupBy(trimmed("parish_code").alias("__parish"),
                     fold_key("land_class").alias("__class"),
                     F.col("year").alias("__year"))
            .agg(F.sum("area_km2").alias("area_km2"), F.min("land_class").alias("land_class")))


def fact_land_use_from_totals(totals: DataFrame, dim_parish: DataFrame,
                              dim_land_class: DataFrame, dim_year: DataFrame) -> DataFrame:
    """Land-use fact from parcel totals: look up the keys and sum again per key.

    Sums distribute over the lookups' fan-out, so this equals joining every
    parcel row to the dimensions.
    """
    parishes = dim_parish.select(trimmed("parish_code").alias("__parish"), "parish_sk") \
        .where(F.col("__parish").isNotNull())
    classes = dim_land_class.select(fold_key("land_class").alias("__class"), "land_class_sk") \
        .where(F.col("__class").isNotNull())
    keyed = (totals.select("__parish", "__class", "__year", "area_km2")
             .join(parishes, "__parish", "left")
             .join(classes, "__class", "left")
             .join(_year_lookup(dim_year), "__year", "left"))
    return sum_to_grain(keyed, ["parish_sk", "land_class_sk", "year_sk"], "area_km2")


def fact_land_use(land_parcels: DataFrame, dim_parish: DataFrame, dim_land_class: DataFrame,
                  dim_year: DataFrame) -> DataFrame:
    """Parcel km2 summed per parish, land-use class and year key."""
    return fact_land_use_from_totals(parcel_totals(land_parcels), dim_parish, dim_land_class,
                                     dim_year)


def fact_crime(crime_rows: DataFrame, dim_crime: DataFrame, dim_municipality: DataFrame,
               dim_year: DataFrame) -> DataFrame:
    """Every mainland labelled crime row keyed by type, municipality and year.

    Types match by description, municipalities by name ignoring case,
    accents and trailing spaces.  Rows matching no municipality, or only the
    unknown one, are dropped; events are truncated to int.  No aggregation.
    """
    rows = crime_rows.where(fold_key("territory") == MAINLAND)
    crimes = dim_crime.select(fold_key("description").alias("__desc"), "crime_sk") \
        .where(F.col("__desc").isNotNull())
    municipalities = (dim_municipality
                      .where(trimmed("mun_code").isNull() | (trimmed("mun_code") != UNKNOWN_MUN_CODE))
                      .select(name_key("municipality").alias("__name"), "mun_sk")
                      .where(F.col("__name").isNotNull()))
    keyed = (rows.withColumn("__desc", fold_key("description"))
             .withColumn("__name", name_key("municipality"))
             .withColumn("__year", F.col("year"))
             .join(crimes, "__desc", "left")
             .join(municipalities, "__name", "inner")
             .join(_year_lookup(dim_year), "__year", "left"))
    return keyed.select("crime_sk", "mun_sk", "year_sk",
                        F.col("events").cast("int").alias("events"))


def fact_demography(indicator_readings: DataFrame, dim_indicator: DataFrame,
                    dim_municipality: DataFrame, dim_year: DataFrame,
                    year: int = CENSUS_YEAR) -> DataFrame:
    """Every indicator reading keyed by indicator, municipality code and a fixed year."""
    indicators = dim_indicator.select(fold_key("indicator").alias("__ind"), "indicator_sk") \
        .where(F.col("__ind").isNotNull())
    municipalities = dim_municipality.select(trimmed("mun_code").alias("__mun"), "mun_sk") \
        .where(F.col("__mun").isNotNull())
    keyed = (indicator_readings
             .withColumn("__ind", fold_key("indicator"))
             .withColumn("__mun", trimmed("mun_code"))
             .join(indicators, "__ind", "left")
             .join(municipalities, "__mun", "left"))
    keyed = join_on_constant(keyed, dim_year, F.col("year"), year, ["year_sk"])
    return keyed.select("indicator_sk", "mun_sk", "year_sk", "value")


def security_rows(population: DataFrame, dim_parish: DataFrame, dim_post: DataFrame,
                  dim_year: DataFrame, police_staffing: DataFrame) -> DataFrame:
    """Keys, population, parish area and headcount text per parish, post and year.

    Posts and staffing rows are both looked up by parish code, independently,
    so a parish with k staffing rows gives k * k rows per year, which the
    primary-key check then reports.  One headcount serves all three years.
    """
    parishes = dim_parish.select(trimmed("parish_code").alias("__code"), "parish_sk", "area") \
        .where(F.col("__code").isNotNull())
    posts = dim_post.select(trimmed("parish_code").alias("__code"), "post_sk") \
        .where(F.col("__code").isNotNull())
    staff = police_staffing.select(trimmed("parish_code").alias("__code"), "headcount") \
        .where(F.col("__code").isNotNull())
    years = dim_year.select(F.col("year").alias("__y"), "year_sk").where(F.col("__y").isNotNull())
    keyed = (population.withColumn("__code", trimmed("geo_code")).withColumn("__y", F.col("year"))
             .join(parishes, "__code", "left")
             .join(posts, "__code", "left")
             .join(years, "__y", "left")
             .join(staff, "__code", "left"))
    return keyed.select("parish_sk", "post_sk", "year_sk", "population", "area", "headcount")


def security_ratios() -> tuple[Column, Column]:
    """Density and police per 1,000 inhabitants over :func:`security_rows`.

    A zero area or population, or a headcount that is not a number, raises.
    """
    population = F.col("population")
    return (density(population, F.col("area")).alias("density"),
            rate_per_thousand(headcount_number("headcount"), population).alias("police_per_1000"))


def fact_security(population: DataFrame, dim_parish: DataFrame, dim_post: DataFrame,
                  dim_year: DataFrame, police_staffing: DataFrame) -> DataFrame:
    """Population, density and police per 1,000 inhabitants per parish, post and year."""
    return security_rows(population, dim_parish, dim_post, dim_year, police_staffing).select(
        "parish_sk", "post_sk", "year_sk", "population", *security_ratios())
