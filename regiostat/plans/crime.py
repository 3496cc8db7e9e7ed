"""Crime reports over the crime fact and the raw crime rows.

The reports read the fact through its dimensions; every aggregation groups
first and joins the small aggregated result afterwards, so the crime rows
are shuffled once, as partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiostat.functions.numeric import ratio_or_null
from regiostat.functions.text import code_length, code_prefix, fold_key, name_key
from regiostat.plans.facts import MAINLAND
from regiostat.plans.population import parish_area, parish_rows
from regiostat.plans.staging import CENSUS_YEAR, area_municipalities


def _fact_rows(fact_crime: DataFrame, dim_municipality: DataFrame, dim_year: DataFrame,
               dim_crime: DataFrame | None = None) -> DataFrame:
    """Crime fact rows with a year key, with their members' attributes."""
    rows = (fact_crime.where(F.col("year_sk").isNotNull())
            .join(dim_municipality.select("mun_sk", "mun_code", "district", "municipality"),
                  "mun_sk", "left")
            .join(dim_year.select("year_sk", "year"), "year_sk", "left"))
    if dim_crime is not None:
        rows = rows.join(dim_crime.select("crime_sk", "crime_class"), "crime_sk", "left")
    return rows


def _events_sum() -> F.Column:
    return F.coalesce(F.sum("events"), F.lit(0)).cast("long").alias("events")


def census_population_by_municipality(population: DataFrame) -> DataFrame:
    """2011 population summed over the 6-character parish codes of each municipality."""
    return (population.where((code_length("geo_code") == 6) & (F.col("year") == CENSUS_YEAR))
            .groupBy(code_prefix("geo_code", 4).alias("__mun"))
            .agg(F.sum("population").cast("long").alias("population_2011")))


def crime_rate_per_1000(fact_crime: DataFrame, dim_municipality: DataFrame, dim_year: DataFrame,
                        population: DataFrame) -> DataFrame:
    """Crime events per 1,000 inhabitants (2011 census) per municipality code and year."""
    events = (_fact_rows(fact_crime, dim_municipality, dim_year)
              .groupBy("mun_code", "year").agg(_events_sum()))
    pop = census_population_by_municipality(population)
    joined = events.join(pop, events["mun_code"] == pop["__mun"], "left")
    rate = F.round(ratio_or_null(F.col("events").cast("double"), F.col("population_2011")) * 1000, 2)
    return joined.select("mun_code", "year", "events", "population_2011",
                         rate.alias("rate_per_1000"))


def top_municipalities_by_crime_rate(rates: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` municipalities with the highest rate in each year."""
    w = Window.partitionBy("year").orderBy(F.col("rate_per_1000").desc(), F.col("mun_code").asc())
    ranked = rates.where(F.col("rate_per_1000").isNotNull()) \
        .withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top) \
        .select("year", "rank", "mun_code", "rate_per_1000", "events")


def crime_trend_yoy(fact_crime: DataFrame, dim_crime: DataFrame, dim_municipality: DataFrame,
                    dim_year: DataFrame) -> DataFrame:
    """Yearly events per municipality and crime class with the change from the year before."""
    yearly = (_fact_rows(fact_crime, dim_municipality, dim_year, dim_crime)
              .groupBy("mun_code", "crime_class", "year").agg(_events_sum()))
    w = Window.partitionBy("mun_code", "crime_class").orderBy("year")
    previous = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("events").over(w))
    with_prev = yearly.withColumn("previous_events", previous)
    change = F.round(ratio_or_null((F.col("events") - F.col("previous_events")).cast("double"),
                                   F.col("previous_events")) * 100, 2)
    return with_prev.select("mun_code", "crime_class", "year", "events", "previous_events",
                            change.alias("change_pct"))


def district_crime_rollup(fact_crime: DataFrame, dim_municipality: DataFrame,
                          dim_year: DataFrame) -> DataFrame:
    """Events per year at municipality, district and all-municipality level.

    One ``rollup`` (a single Expand and aggregation); grouping ids tell a
    rolled-up null from a null district or municipality in the data.
    """
    rows = _fact_rows(fact_crime, dim_municipality, dim_year)
    rolled = (rows.rollup("year", "district", "municipality")
              .agg(_events_sum(), F.grouping_id().alias("__g")))
    level = (F.when(F.col("__g") == 0, "municipality").when(F.col("__g") == 1, "district")
             .when(F.col("__g") == 3, "all"))
    return (rolled.where(F.col("__g").isin(0, 1, 3))
            .select(level.alias("level"), "district", "municipality", "year", "events"))


def crime_class_share(fact_crime: DataFrame, dim_crime: DataFrame, dim_municipality: DataFrame,
                      dim_year: DataFrame) -> DataFrame:
    """Each crime class's share of a district's yearly events, to 4 places."""
    grouped = (_fact_rows(fact_crime, dim_municipality, dim_year, dim_crime)
               .groupBy("district", "year", "crime_class").agg(_events_sum()))
    total = F.sum("events").over(Window.partitionBy("district", "year"))
    share = F.round(ratio_or_null(F.col("events").cast("double"), total), 4)
    return grouped.select("district", "year", "crime_class", "events", share.alias("share"))


def crime_events_by_territory(crime_counts: DataFrame) -> DataFrame:
    """Row and event totals by territory (ignoring case and trailing spaces) and year."""
    return (crime_counts.groupBy(fold_key("territory").alias("__t"), "year")
            .agg(F.min("territory").alias("territory"), F.count(F.lit(1)).alias("rows"),
                 F.sum("events").alias("events"))
            .select("territory", "year", "rows", "events"))


def municipality_name_variants(crime_counts: DataFrame) -> DataFrame:
    """Municipality names written in more than one way (case, accents, trailing spaces)."""
    spellings = (crime_counts.where(F.col("municipality").isNotNull())
                 .select(name_key("municipality").alias("match_key"), "municipality").distinct())
    return (spellings.groupBy("match_key")
            .agg(F.array_sort(F.collect_list("municipality")).alias("spellings"),
                 F.count(F.lit(1)).alias("variants"))
            .where(F.col("variants") >= 2))


def known_names(indicator_readings: DataFrame) -> DataFrame:
    """Name keys (and codes) of municipalities that have an 'Area' reading."""
    return (area_municipalities(indicator_readings)
            .select(name_key("municipality").alias("__name"), "mun_code"))


def unmatched_crime_places(crime_counts: DataFrame, indicator_readings: DataFrame) -> DataFrame:
    """Crime-row municipality spellings that match no known municipality."""
    known = known_names(indicator_readings).select("__name") \
        .where(F.col("__name").isNotNull()).distinct()
    unmatched = (crime_counts.withColumn("__name", name_key("municipality"))
                 .join(known, "__name", "left_anti"))
    return (unmatched.groupBy("municipality")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("events").alias("events")))


def crime_series_gaps(crime_counts: DataFrame, indicator_readings: DataFrame) -> DataFrame:
    """Years missing from each municipality's yearly series per crime code.

    The span runs from the smallest to the largest crime year of all rows.
    Each (municipality, code) group keeps only its set of distinct years
    (bounded by the span), and the gaps are an array difference with the
    span's year sequence.
    """
    known = known_names(indicator_readings).where(F.col("__name").isNotNull()).distinct()
    mainland = (crime_counts
                .where((fold_key("territory") == MAINLAND) & F.col("crime_code").isNotNull())
                .select(name_key("municipality").alias("__name"), "crime_code", "year"))
    present = (mainland.join(known, "__name")
               .groupBy("mun_code", "crime_code")
               .agg(F.collect_set(F.when(F.col("year") == F.floor("year"),
                                         F.col("year").cast("int"))).alias("__years")))
    span = crime_counts.agg(F.min("year").cast("int").alias("__lo"),
                            F.max("year").cast("int").alias("__hi")).withColumn("__one", F.lit(1))
    gaps = (present.withColumn("__one", F.lit(1)).join(F.broadcast(span), "__one")
            .withColumn("missing_years",
                        F.array_except(F.sequence("__lo", "__hi"), F.col("__years")))
            .withColumn("missing", F.size("missing_years")))
    return gaps.where(F.col("missing") > 0).select("mun_code", "crime_code", "missing_years",
                                                   "missing")


def crime_indicator_correlation(rates: DataFrame, indicator_readings: DataFrame) -> DataFrame:
    """Pearson correlation of each indicator with the 2011 crime rate across municipalities."""
    x = rates.where(F.col("year") == CENSUS_YEAR).select(
        F.col("mun_code").alias("__mun"), F.col("rate_per_1000").alias("__x"))
    y = (indicator_readings
         .groupBy(fold_key("indicator").alias("__ind"), F.col("mun_code").alias("__mun"))
         .agg(F.avg("value").alias("__y"), F.min("indicator").alias("__spelling")))
    pairs = y.join(x, "__mun", "left")
    both = F.col("__x").isNotNull() & F.col("__y").isNotNull()
    stats = pairs.groupBy("__ind").agg(
        F.min("__spelling").alias("indicator"),
        F.count(F.when(both, 1)).alias("municipalities"),
        F.corr("__x", "__y").alias("__r"),
        F.var_pop(F.when(both, F.col("__x"))).alias("__vx"),
        F.var_pop(F.when(both, F.col("__y"))).alias("__vy"))
    valid = (F.col("municipalities") >= 3) & (F.col("__vx") > 0) & (F.col("__vy") > 0)
    return stats.select("indicator", "municipalities",
                        F.when(valid, F.col("__r")).alias("correlation"))



#: Population-density bands (inhabitants per km2): label and lower bound, ascending.
DENSITY_BANDS = (("under 100", 0.0), ("100 to 500", 100.0), ("500 to 2000", 500.0),
                 ("2000 and over", 2000.0))


def density_band(density: F.Column) -> F.Column:
    """Label of the density band a value falls in (null stays null)."""
    label = F.lit(None).cast("string")
    for name, lower in DENSITY_BANDS:
        label = F.when(density >= lower, F.lit(name)).otherwise(label)
    return label


def crime_rate_by_density_band(rates: DataFrame, population: DataFrame,
                               parish_areas: DataFrame) -> DataFrame:
    """Crime per 1,000 inhabitants of mainland municipalities grouped by density band.

    A municipality's density is its 2011 population over the summed area of
    its parishes (largest declared area per parish, rounded to 2 places);
    municipalities without population or area are left out.
    """
    codes = parish_rows(population).select("parish_code").distinct()
    areas = (codes.join(parish_area(parish_areas), "parish_code")
             .groupBy(code_prefix("parish_code", 4).alias("mun_code"))
             .agg(F.sum(F.col("area").cast("decimal(18,2)")).cast("double").alias("__area")))
    rows = (rates.where(F.col("population_2011").isNotNull() & (F.col("population_2011") > 0))
            .join(areas, "mun_code")
            .where(F.col("__area") > 0)
            .withColumn("density_band",
                        density_band(F.col("population_2011") / F.col("__area"))))
    grouped = rows.groupBy("year", "density_band").agg(
        F.count(F.lit(1)).alias("municipalities"),
        F.sum("events").cast("long").alias("events"),
        F.sum("population_2011").cast("long").alias("population"))
    return grouped.select("year", "density_band", "municipalities", "events", "population",
                          F.round(F.col("events") / F.col("population") * 1000, 2)
                          .alias("rate_per_1000"))
