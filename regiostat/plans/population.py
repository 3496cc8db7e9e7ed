"""Population reports over the repaired, long population table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiostat.functions.numeric import exact_sum, ratio_or_null
from regiostat.functions.text import code_length, code_prefix, restore_leading_zero, trimmed
from regiostat.plans.staging import CENSUS_YEAR, FORECAST_YEARS, area_municipalities


def parish_rows(population: DataFrame) -> DataFrame:
    """Population rows of parishes: those whose repaired code has 6 characters."""
    return population.where(code_length("geo_code") == 6) \
        .withColumn("parish_code", trimmed("geo_code"))


def parish_year_population(population: DataFrame) -> DataFrame:
    """Largest population per parish code and year."""
    return (parish_rows(population).groupBy("parish_code", "year")
            .agg(F.max("population").alias("population")))


def parish_area(parish_areas: DataFrame) -> DataFrame:
    """Largest declared area per parish code, rounded to 2 places."""
    return (parish_areas.where(F.col("parish_code").isNotNull())
            .groupBy(trimmed("parish_code").alias("parish_code"))
            .agg(F.round(F.max("area"), 2).alias("area")))


def population_code_audit(parish_population: DataFrame) -> DataFrame:
    """Rows and distinct repaired codes per kind: parish, municipality or other."""
    code = restore_leading_zero("geo_code")
    kind = (F.when(code.rlike(r"^[0-9]{6}\z"), "parish")
            .when(code.rlike(r"^[0-9]{4}\z"), "municipality").otherwise("other"))
    counted = (parish_population.select(kind.alias("kind"), code.alias("__code"))
               .groupBy("kind")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct("__code").alias("distinct_codes")))
    kinds = parish_population.sparkSession.createDataFrame(
        [("parish",), ("municipality",), ("other",)], "kind string")
    return (kinds.join(counted, "kind", "left")
            .select("kind", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("distinct_codes", F.lit(0)).cast("long").alias("distinct_codes")))


def parish_density_ranking(population: DataFrame, parish_areas: DataFrame) -> DataFrame:
    """Parishes ranked within their municipality by 2011 density (dense rank, highest first)."""
    pop = (parish_rows(population).where(F.col("year") == CENSUS_YEAR)
           .groupBy("parish_code").agg(F.max("population").alias("population")))
    parishes = parish_rows(population).select("parish_code").distinct()
    rows = (parishes.join(pop, "parish_code", "left")
            .join(parish_area(parish_areas), "parish_code", "left")
            .where(F.col("population").isNotNull() & F.col("area").isNotNull()
                   & (F.col("area") != 0))
            .withColumn("density", F.round(F.col("population") / F.col("area"), 2))
            .withColumn("mun_code", code_prefix("parish_code", 4)))
    w = Window.partitionBy("mun_code").orderBy(F.col("density").desc())
    return rows.select("mun_code", "parish_code", "population", "area", "density",
                       F.dense_rank().over(w).alias("density_rank"))


def parishes_without_post(population: DataFrame, police_staffing: DataFrame) -> DataFrame:
    """Parishes with population that no police staffing row serves."""
    parishes = (parish_rows(population).groupBy("parish_code")
                .agg(F.min("name").alias("name"),
                     F.max(F.when(F.col("year") == CENSUS_YEAR, F.col("population")))
                     .alias("population_2011")))
    served = police_staffing.select(trimmed("parish_code").alias("parish_code")) \
        .where(F.col("parish_code").isNotNull()).distinct()
    return parishes.join(served, "parish_code", "left_anti") \
        .select("parish_code", "name", "population_2011")


def population_forecast_change(population: DataFrame) -> DataFrame:
    """Municipal 2011 population, forecasts, and the percentage change of each forecast."""
    per_year = parish_year_population(population) \
        .withColumn("mun_code", code_prefix("parish_code", 4))
    y30, y40 = FORECAST_YEARS
    totals = per_year.groupBy("mun_code").agg(
        F.sum(F.when(F.col("year") == CENSUS_YEAR, F.col("population"))).cast("long").alias("pop_2011"),
        F.sum(F.when(F.col("year") == y30, F.col("population"))).cast("long").alias("pop_2030"),
        F.sum(F.when(F.col("year") == y40, F.col("population"))).cast("long").alias("pop_2040"))

    def change(col: str):
        return F.round(ratio_or_null((F.col(col) - F.col("pop_2011")).cast("double"),
                                     F.col("pop_2011")) * 100, 2)

    return totals.select("mun_code", "pop_2011", "pop_2030", "pop_2040",
                         change("pop_2030").alias("change_2030_pct"),
                         change("pop_2040").alias("change_2040_pct"))


def area_consistency_check(indicator_readings: DataFrame, population: DataFrame,
                           parish_areas: DataFrame) -> DataFrame:
    """Each municipality's 'Area' reading against the sum of its rounded parish areas."""
    readings = (area_municipalities(indicator_readings).groupBy("mun_code")
                .agg(F.max("value").alias("indicator_area")))
    codes = parish_rows(population).select(F.col("parish_code").alias("__code")).distinct()
    terms = (parish_areas.join(codes, F.col("parish_code") == F.col("__code"), "left_semi")
             .select(code_prefix("parish_code", 4).alias("__mun"),
                     F.round("area", 2).alias("__area")))
    sums = terms.groupBy("__mun").agg(exact_sum("__area").alias("parish_area_sum"))
    joined = readings.join(sums, readings["mun_code"] == sums["__mun"], "left")
    return joined.select("mun_code", "indicator_area", "parish_area_sum",
                         (F.col("indicator_area") - F.col("parish_area_sum")).alias("difference"))
