"""Staging transforms: clean and conform the raw inputs.

* ``population_long`` repairs parish codes and turns the yearly population
  columns into rows.
* ``crime_labelled`` replaces each crime code with its description.
* ``geography`` lists districts, municipalities and parishes with areas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.functions.text import (
    code_length, code_prefix, fold_key, name_key, restore_leading_zero, trimmed,
)
from regiostat.operators.dedup import distinct_folded
from regiostat.operators.relational import filter_folded_equals
from regiostat.operators.reshape import unpivot_years

#: Years of the population table: the 2011 census and two forecasts.
CENSUS_YEAR = 2011
FORECAST_YEARS = (2030, 2040)


def population_long(parish_population: DataFrame) -> DataFrame:
    """One row per repaired parish code, name, year and population.

    Codes of length 3 or 5 get their lost leading zero back.  The census
    value is kept as it is and the forecasts are rounded; equal rows (names
    ignoring case and trailing spaces) are kept once, and only then is the
    population converted to int, truncating the census value.
    """
    src = parish_population.select(
        restore_leading_zero("geo_code").alias("geo_code"), "name",
        "pop_2011", "pop_2030", "pop_2040")
    long = unpivot_years(src, ["geo_code", "name"], {
        CENSUS_YEAR: F.col("pop_2011"),
        FORECAST_YEARS[0]: F.round("pop_2030", 0),
        FORECAST_YEARS[1]: F.round("pop_2040", 0),
    })
    distinct = distinct_folded(long, ["name"])
    return distinct.select("geo_code", "name", "year",
                           F.col("value").cast("int").alias("population"))


def crime_labelled(crime_counts: DataFrame, crime_catalog: DataFrame) -> DataFrame:
    """Crime rows with their code replaced by the matching type's description.

    Codes match ignoring case and trailing spaces.  An unknown or null code
    keeps the row with a null description; a code listed k times gives k rows.
    """
    catalog = crime_catalog.select(fold_key("crime_code").alias("__code"), "description") \
        .where(F.col("__code").isNotNull())
    rows = crime_counts.withColumn("__code", fold_key("crime_code"))
    return (rows.join(catalog, "__code", "left")
                .select("territory", "district", "municipality", "year", "events", "description"))


def area_municipalities(indicator_readings: DataFrame) -> DataFrame:
    """Readings of the 'Area' indicator: the list of known municipalities."""
    return filter_folded_equals(indicator_readings, "indicator", "Area")


def geography(indicator_readings: DataFrame, crime_rows: DataFrame,
              population: DataFrame, parish_areas: DataFrame) -> DataFrame:
    """District, municipality and parish list with parish areas (2 places).

    Every 'Area' reading is combined with the districts of crime rows whose
    municipality name matches (ignoring case, accents and trailing spaces),
    with the population rows whose code extends its municipality code, and
    with their parish areas.  Each side is reduced to its distinct values
    before joining; the final distinct makes that equivalent to joining the
    full tables, without multiplying crime rows by parishes.
    """
    municipalities = (area_municipalities(indicator_readings)
                      .select("mun_code", "municipality").distinct()
                      .withColumn("__name", name_key("municipality"))
                      .withColumn("__mun", trimmed("mun_code")))
    districts = (crime_rows.select(name_key("municipality").alias("__name"),
                                   fold_key("district").alias("__district"), "district")
                 .where(F.col("__name").isNotNull())
                 .groupBy("__name", "__district").agg(F.min("district").alias("district"))
                 .drop("__district"))
    parishes = (population.where(code_length("geo_code") > 4)
                .select(code_prefix("geo_code", 4).alias("__mun"),
                        F.col("geo_code").alias("parish_code"),
                        fold_key("name").alias("__parish"), F.col("name").alias("parish"))
                .groupBy("__mun", "parish_code", "__parish")
                .agg(F.min("parish").alias("parish")).drop("__parish"))
    areas = (parish_areas.select(F.col("parish_code").alias("__code"),
                                 F.round("area", 2).alias("area"))
             .where(F.col("__code").isNotNull()).distinct())
    rows = (municipalities
            .join(districts, "__name", "left")
            .join(parishes, "__mun", "left")
            .join(areas, F.col("parish_code") == F.col("__code"), "left")
            .select(code_prefix("mun_code", 2).alias("district_code"), "district", "mun_code",
                    "municipality", "parish_code", "parish", "area"))
    return distinct_folded(rows, ["district_code", "district", "mun_code", "municipality",
                                  "parish_code", "parish"])
