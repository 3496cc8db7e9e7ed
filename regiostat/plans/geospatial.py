"""Geospatial crime model: spatial autocorrelation of municipal crime rates.

For each mainland municipality and crime year the model places the
municipality at the centroid of the police posts that serve its parishes,
takes its crime rate per 1,000 inhabitants (2011 census) and its built-up
share of surveyed land, and compares the rate with that of its neighbours:
municipalities whose centroid lies within ``radius_km``.  The result is a
local Moran's I per municipality and year (standardized rate times the mean
standardized rate of its neighbours) and the usual cluster label:
'high-high' (a hot spot), 'low-low' (a cold spot), 'high-low' or
'low-high' (outliers).

Neighbour search is a range join done as an equi-join: centroids are put in
grid cells about ``radius_km`` wide, each centroid is joined with the
centroids of its own and the eight surrounding cells, and only pairs within
the radius are kept.  No cross join is formed, and the pairs per
municipality are bounded by the density of places, not by the data volume.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.functions.numeric import ratio_or_null
from regiostat.functions.text import code_length, code_prefix, fold_key, trimmed

#: Land-use classes (folded) that count as built-up surface.
BUILT_UP_CLASSES = ("urbano", "industrial", "equipamentos", "vias e redes", "pedreiras e aterros")

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = 111.32


def municipality_centroids(police_staffing: DataFrame) -> DataFrame:
    """Mean position of the distinct posts serving each municipality's parishes."""
    posts = (police_staffing
             .where(F.col("post_code").isNotNull() & F.col("longitude").isNotNull()
                    & F.col("latitude").isNotNull() & (code_length("parish_code") == 6))
             .select(code_prefix(trimmed("parish_code"), 4).alias("mun_code"), "post_code",
                     "longitude", "latitude")
             .distinct())
    return posts.groupBy("mun_code").agg(F.avg("longitude").alias("longitude"),
                                         F.avg("latitude").alias("latitude"),
                                         F.count_distinct("post_code").alias("posts"))


def built_up_share(land_parcels: DataFrame) -> DataFrame:
    """Share of surveyed parcel area that is built-up, per municipality (all surveys)."""
    built = F.coalesce(fold_key("land_class").isin(*BUILT_UP_CLASSES), F.lit(False))
    per_mun = (land_parcels.where(code_length("parish_code") == 6)
               .groupBy(code_prefix(trimmed("parish_code"), 4).alias("mun_code"))
               .agg(F.sum(F.when(built, F.col("area_km2"))).alias("__built"),
                    F.sum("area_km2").alias("__total")))
    return per_mun.select("mun_code", F.round(ratio_or_null(F.coalesce("__built", F.lit(0.0)),
                                                            F.col("__total")), 4)
                          .alias("built_up_share"))


def haversine_km(lat1, lon1, lat2, lon2):
    """Great-circle distance of two positions given in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def neighbour_pairs(centroids: DataFrame, radius_km: float) -> DataFrame:
    """Pairs of distinct municipalities whose centroids are within ``radius_km``.

    Cells are ``radius_km`` tall and at least ``radius_km`` wide at every
    latitude in the data (their width in degrees uses the largest absolute
    latitude), so any pair within the radius sits in the same or adjacent
    cells.
    """
    max_lat = centroids.agg(F.max(F.abs("latitude"))).first()[0] or 0.0
    lat_step = radius_km / KM_PER_DEGREE
    lon_step = radius_km / (KM_PER_DEGREE * max(math.cos(math.radians(min(max_lat, 89.0))), 1e-6))
    cells = centroids.select("mun_code", "longitude", "latitude",
                             F.floor(F.col("latitude") / lat_step).alias("cy"),
                             F.floor(F.col("longitude") / lon_step).alias("cx"))
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                        for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    probes = (cells.select(F.col("mun_code").alias("a"), F.col("longitude").alias("a_lon"),
                           F.col("latitude").alias("a_lat"), "cy", "cx",
                           F.explode(offsets).alias("o"))
              .select("a", "a_lon", "a_lat", (F.col("cy") + F.col("o.dy")).alias("cy"),
                      (F.col("cx") + F.col("o.dx")).alias("cx")))
    others = cells.select(F.col("mun_code").alias("b"), F.col("longitude").alias("b_lon"),
                          F.col("latitude").alias("b_lat"), "cy", "cx")
    pairs = probes.join(others, ["cy", "cx"]).where(F.col("a") != F.col("b"))
    distance = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    return pairs.where(distance <= radius_km).select("a", "b", distance.alias("distance_km"))


def geospatial_model(rates: DataFrame, police_staffing: DataFrame, land_parcels: DataFrame,
                     radius_km: float = 25.0) -> DataFrame:
    """Local Moran's I of crime rates per municipality and year, with cluster labels.

    ``rates`` has mun_code, year, events, population_2011 and rate_per_1000
    (the crime rate report).
    """
    centroids = municipality_centroids(police_staffing)
    rated = (rates.where(F.col("rate_per_1000").isNotNull() & F.col("mun_code").isNotNull())
             .join(centroids, "mun_code"))
    stats = rated.groupBy("year").agg(F.avg("rate_per_1000").alias("__mean"),
                                      F.stddev_pop("rate_per_1000").alias("__sd"))
    z = F.when(F.col("__sd") > 0, (F.col("rate_per_1000") - F.col("__mean")) / F.col("__sd"))
    scored = rated.join(stats, "year").withColumn("rate_z", z)

    pairs = neighbour_pairs(centroids, radius_km)
    neighbour_scores = scored.select(F.col("mun_code").alias("b"), "year",
                                     F.col("rate_z").alias("__bz"),
                                     F.col("rate_per_1000").alias("__brate"),
                                     F.col("population_2011").alias("__bpop"))
    lag = (pairs.join(neighbour_scores, "b")
           .groupBy(F.col("a").alias("mun_code"), "year")
           .agg(F.count(F.lit(1)).alias("neighbours"), F.avg("__bz").alias("lag_z"),
                (F.sum(F.col("__brate") * F.col("__bpop")) / F.sum("__bpop"))
                .alias("neighbour_rate")))
    out = (scored.join(lag, ["mun_code", "year"], "left")
           .join(built_up_share(land_parcels), "mun_code", "left"))
    moran = F.col("rate_z") * F.col("lag_z")
    cluster = (F.when(F.col("lag_z").isNull() | F.col("rate_z").isNull(), None)
               .when((F.col("rate_z") >= 0) & (F.col("lag_z") >= 0), "high-high")
               .when((F.col("rate_z") < 0) & (F.col("lag_z") < 0), "low-low")
               .when(F.col("rate_z") >= 0, "high-low").otherwise("low-high"))
    return out.select(
        "mun_code", "year", "events", "population_2011", "rate_per_1000",
        F.round("longitude", 6).alias("longitude"), F.round("latitude", 6).alias("latitude"),
        "built_up_share", F.coalesce("neighbours", F.lit(0)).cast("long").alias("neighbours"),
        F.round("neighbour_rate", 2).alias("neighbour_rate"),
        F.round("rate_z", 4).alias("rate_z"), F.round("lag_z", 4).alias("lag_z"),
        F.round(moran, 4).alias("local_moran"), cluster.alias("cluster"))
