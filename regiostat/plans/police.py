"""Police staffing reports: headcounts, posts, coverage and service areas.

Staffing rows repeat a post's headcount on every parish it serves, so every
figure here counts each post once: headcounts are reduced per post first and
only then summed over the places the post serves.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.functions.numeric import NUMBER_PATTERN, exact_sum, headcount_number, ratio_or_null
from regiostat.functions.text import code_prefix, trimmed
from regiostat.operators.graph import propagate_min_label
from regiostat.plans.geospatial import EARTH_RADIUS_KM, haversine_km
from regiostat.plans.population import parish_area, parish_year_population
from regiostat.session import materialize

HEADCOUNT_KINDS = ("null", "blank", "number", "invalid")


def headcount_profile(police_staffing: DataFrame) -> DataFrame:
    """Rows per headcount kind: null, blank, number or invalid (all four listed)."""
    text = F.trim("headcount")
    kind = (F.when(F.col("headcount").isNull(), "null").when(text == "", "blank")
            .when(text.rlike(NUMBER_PATTERN), "number").otherwise("invalid"))
    counted = police_staffing.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("rows"))
    kinds = police_staffing.sparkSession.createDataFrame([(k,) for k in HEADCOUNT_KINDS],
                                                         "kind string")
    return kinds.join(counted, "kind", "left") \
        .select("kind", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def post_headcounts(police_staffing: DataFrame) -> DataFrame:
    """Each post's headcount: the largest number among its rows (blank is 0, null ignored)."""
    return (police_staffing.where(F.col("post_code").isNotNull())
            .groupBy("post_code")
            .agg(F.max(headcount_number("headcount", strict=False)).alias("headcount")))


def post_service_summary(police_staffing: DataFrame) -> DataFrame:
    """Per post: rows, parishes and municipalities served, distinct headcount texts."""
    return (police_staffing.where(F.col("post_code").isNotNull())
            .groupBy("post_code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("parish_code").alias("parishes"),
                 F.count_distinct(code_prefix("parish_code", 4)).alias("municipalities"),
                 F.count_distinct(F.trim("headcount")).alias("headcount_values")))


def police_coverage_by_district(population: DataFrame, police_staffing: DataFrame) -> DataFrame:
    """Officers per 1,000 inhabitants by district and year, each post counted once."""
    pop = (parish_year_population(population)
           .groupBy(code_prefix("parish_code", 2).alias("district_code"), "year")
           .agg(F.sum("population").cast("long").alias("population")))
    post_districts = (police_staffing
                      .where(F.col("post_code").isNotNull() & F.col("parish_code").isNotNull())
                      .select("post_code", code_prefix(trimmed("parish_code"), 2)
                              .alias("district_code"))
                      .distinct())
    staff = (post_districts.join(post_headcounts(police_staffing), "post_code")
             .groupBy("district_code").agg(F.sum("headcount").alias("headcount")))
    joined = pop.join(staff, "district_code", "left") \
        .withColumn("headcount", F.coalesce(F.col("headcount"), F.lit(0.0)).cast("long"))
    rate = F.round(ratio_or_null(F.col("headcount").cast("double"), F.col("population")) * 1000, 2)
    return joined.select("district_code", "year", "population", "headcount",
                         rate.alias("police_per_1000"))


def security_by_municipality(population: DataFrame, parish_areas: DataFrame,
                             police_staffing: DataFrame) -> DataFrame:
    """Municipal population, density and officers per 1,000 inhabitants by year."""
    parishes = parish_year_population(population) \
        .withColumn("mun_code", code_prefix("parish_code", 4))
    totals = (parishes.join(parish_area(parish_areas), "parish_code", "left")
              .groupBy("mun_code", "year")
              .agg(F.sum("population").cast("long").alias("population"),
                   exact_sum("area").alias("area")))
    served = parishes.select("parish_code", "mun_code").distinct()
    posts = (police_staffing.where(F.col("post_code").isNotNull())
             .select("post_code", trimmed("parish_code").alias("parish_code"))
             .join(served, "parish_code")
             .select("mun_code", "post_code").distinct())
    staff = (posts.join(post_headcounts(police_staffing), "post_code")
             .groupBy("mun_code").agg(F.sum("headcount").alias("headcount")))
    joined = totals.join(staff, "mun_code", "left") \
        .withColumn("headcount", F.coalesce(F.col("headcount"), F.lit(0.0)).cast("long"))
    pop = F.col("population").cast("double")
    return joined.select(
        "mun_code", "year", "population", "area",
        F.round(ratio_or_null(pop, F.col("area")), 2).alias("density"),
        "headcount",
        F.round(ratio_or_null(F.col("headcount").cast("double"), pop) * 1000, 2)
        .alias("police_per_1000"))


def post_service_areas(police_staffing: DataFrame) -> DataFrame:
    """Groups of parishes and posts linked by shared service (connected components).

    Each component is named by its smallest parish code.
    """
    rows = police_staffing.select(trimmed("parish_code").alias("parish"),
                                  F.col("post_code").alias("post"))
    parish_nodes = rows.where(F.col("parish").isNotNull()).select(
        F.lit("parish").alias("node_type"), F.col("parish").alias("code")).distinct()
    post_nodes = rows.where(F.col("post").isNotNull()).select(
        F.lit("post").alias("node_type"), F.col("post").alias("code")).distinct()
    nodes = parish_nodes.union(post_nodes) \
        .withColumn("node", F.concat_ws(":", "node_type", "code"))
    edges = (rows.where(F.col("parish").isNotNull() & F.col("post").isNotNull())
             .select(F.concat(F.lit("parish:"), "parish").alias("src"),
                     F.concat(F.lit("post:"), "post").alias("dst")).distinct())
    labels = nodes.select("node", F.when(F.col("node_type") == "parish", F.col("code"))
                          .alias("label"))
    components = propagate_min_label(edges, labels)
    tagged = nodes.join(components, "node").withColumnRenamed("label", "component")
    sizes = (tagged.groupBy("component")
             .agg(F.count(F.when(F.col("node_type") == "parish", 1)).alias("parishes"),
                  F.count(F.when(F.col("node_type") == "post", 1)).alias("posts")))
    # A post whose rows never name a parish has no parish to name its component.
    alone = tagged.where(F.col("component").isNull()) \
        .select("node_type", F.col("code").alias("node"), "component",
                F.lit(0).cast("long").alias("parishes"), F.lit(1).cast("long").alias("posts"))
    named = tagged.where(F.col("component").isNotNull()).join(sizes, "component") \
        .select("node_type", F.col("code").alias("node"), "component", "parishes", "posts")
    return named.unionByName(alone)


def positions(table: DataFrame, key: str) -> DataFrame:
    """Distinct valid positions of each ``key``: latitude and longitude in degrees."""
    return (table.where(F.col(key).isNotNull() & F.col("latitude").between(-90, 90)
                        & F.col("longitude").between(-180, 180))
            .select(key, "latitude", "longitude").distinct())


def nearest_police_post(parish_locations: DataFrame, police_staffing: DataFrame) -> DataFrame:
    """Per parish: the nearest post, its distance, and that of the nearest post serving the parish.

    Each parish is compared with all posts inside tasks that hold the positions
    of all of them: a few per post of a country.
    """
    code = trimmed("parish_code")
    parishes = positions(parish_locations.withColumn("parish_code", code), "parish_code")
    posts = materialize(positions(police_staffing, "post_code"), "post-positions")
    every = posts.toPandas()
    every = every.iloc[sorted(range(len(every)), key=lambda i: every["post_code"][i].encode())]
    codes = every["post_code"].to_numpy()
    lat, lon = (np.radians(every[c].to_numpy(float)) for c in ("latitude", "longitude"))

    def search(batches):
        for batch in batches:
            found = []
            for own_lat, own_lon in np.radians(batch[["latitude", "longitude"]].to_numpy(float)):
                half = (np.sin((lat - own_lat) / 2) ** 2
                        + np.cos(lat) * np.cos(own_lat) * np.sin((lon - own_lon) / 2) ** 2)
                first = int(half.argmin()) if len(half) else None
                found.append((None, None) if first is None else (
                    codes[first], 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(half[first])))))
            yield batch[["parish_code"]].assign(post=[f[0] for f in found], km=[f[1] for f in found])

    nearest = (parishes.mapInPandas(search, "parish_code string, post string, km double")
               .groupBy("parish_code").agg(F.min(F.struct("km", "post")).alias("nearest")))
    own = (police_staffing.select(code.alias("parish_code"), "post_code").distinct()
           .join(posts.toDF("post_code", "post_lat", "post_lon"), "post_code")
           .join(parishes, "parish_code")
           .groupBy("parish_code").agg(F.min(haversine_km(
               F.col("latitude"), F.col("longitude"), F.col("post_lat"), F.col("post_lon")))
               .alias("serving_km")))
    return nearest.join(own, "parish_code", "left").select(
        "parish_code", F.col("nearest.post").alias("nearest_post"),
        F.col("nearest.km").alias("nearest_km"), "serving_km")
