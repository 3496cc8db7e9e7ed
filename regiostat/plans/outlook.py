"""Models of municipal crime rates: their trend, and what goes with high rates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiostat.functions.text import fold_key
from regiostat.plans.staging import CENSUS_YEAR, FORECAST_YEARS
from regiostat.session import materialize

#: Past years that a trend needs at least.
LEAST_YEARS = 3
#: Weight of the squared coefficients against the mean squared error.
PENALTY = 0.01


def crime_forecast(trend: DataFrame, populations: DataFrame) -> DataFrame:
    """Expected events per municipality, crime class and forecast year.

    A straight line is fitted by least squares to the past rates per 1,000
    inhabitants of 2011 and read off in the forecast year (0 if negative).
    Absent years are no zeros.  Rates are null with fewer than
    :data:`LEAST_YEARS` years or without a 2011 population.
    """
    x = F.col("year") - CENSUS_YEAR
    lines = trend.groupBy("mun_code", "crime_class").agg(
        F.count("year").alias("past_years"), F.regr_slope("events", x).alias("slope"),
        F.regr_intercept("events", x).alias("start"))
    known = lines.join(populations.select("mun_code", "pop_2011", *[
        f"pop_{y}" for y in FORECAST_YEARS]), "mun_code", "left")
    ahead = F.explode(F.array(*[
        F.struct(F.lit(y).cast("int").alias("year"), F.col(f"pop_{y}").alias("population"))
        for y in FORECAST_YEARS]))
    events = F.col("start") + F.col("slope") * (F.col("ahead.year") - CENSUS_YEAR)
    rate = F.when((F.col("past_years") >= LEAST_YEARS) & (F.col("pop_2011") != 0),
                  F.greatest(events / F.col("pop_2011") * 1000, F.lit(0.0)))
    return (known.withColumn("ahead", ahead).withColumn("expected_rate", rate)
            .select("mun_code", "crime_class", "ahead.year", "past_years", "expected_rate",
                    (F.col("expected_rate") * F.col("ahead.population") / 1000)
                    .alias("expected_events")))


def _scaled_features(rates: DataFrame, indicator_readings: DataFrame, security: DataFrame
                     ) -> tuple[DataFrame, list, int]:
    """Indicators, population density and crime rate of 2011 per municipality, standardised.

    Returns the values (``mun_code``, ``number`` of the feature, ``z``; missing
    ones, which count as the mean, have no row), the features in order of their
    numbers, and the number of municipalities.  The crime rate is the feature
    without a name and comes first; features equal everywhere are left out.
    """
    cases = rates.where((F.col("year") == CENSUS_YEAR) & F.col("rate_per_1000").isNotNull()) \
        .select("mun_code", F.col("rate_per_1000").alias("value"))
    total = cases.count()
    key = fold_key("indicator")
    names = (indicator_readings.where(F.col("indicator").isNotNull())
             .groupBy(key.alias("key")).agg(F.min("indicator").alias("predictor")))
    readings = (indicator_readings.groupBy(key.alias("key"), "mun_code")
                .agg(F.avg("value").alias("value")).join(names, "key")
                .select("predictor", "mun_code", "value"))
    densities = security.where(F.col("year") == CENSUS_YEAR).select(
        F.lit("population density").alias("predictor"), "mun_code", F.col("density").alias("value"))
    values = (readings.union(densities).join(cases.select("mun_code"), "mun_code", "left_semi")
              .select("predictor", "mun_code", "value")
              .union(cases.select(F.lit(None).cast("string"), "mun_code", "value"))
              .where(F.col("value").isNotNull()))
    spread = values.groupBy("predictor").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.sqrt(F.var_pop("value") * F.count(F.lit(1)) / F.lit(max(total, 1))).alias("deviation"),
        F.min("value").alias("low"), F.max("value").alias("high")).where("low < high").collect()
    spread.sort(key=lambda r: (r["predictor"] is not None, r["predictor"]))
    scales = rates.sparkSession.createDataFrame(
        [(i, r["predictor"], r["mean"], r["deviation"]) for i, r in enumerate(spread)],
        "number int, name string, mean double, deviation double")
    scaled = values.join(F.broadcast(scales), F.col("predictor").eqNullSafe(F.col("name"))).select(
        "mun_code", "number", ((F.col("value") - F.col("mean")) / F.col("deviation")).alias("z"))
    return scaled, spread, total


def crime_rate_drivers(rates: DataFrame, indicator_readings: DataFrame, security: DataFrame
                       ) -> DataFrame:
    """How indicators and population density together explain the 2011 crime rates.

    A ridge regression over municipalities on standardised values; a missing
    value counts as the predictor's mean.  Spark sums the products of every two
    predictors; the driver solves the equations, one per indicator.
    """
    spark = rates.sparkSession
    result = "predictor string, municipalities long, weight double, r_squared double"
    scaled, spread, total = _scaled_features(rates, indicator_readings, security)
    if len(spread) < 2 or spread[0]["predictor"] is not None:
        return spark.createDataFrame([], result)
    other = scaled.select("mun_code", F.col("number").alias("other"), F.col("z").alias("y"))
    products = np.zeros((len(spread), len(spread)))
    for r in (scaled.join(other, "mun_code").groupBy("number", "other")
              .agg((F.sum(F.col("z") * F.col("y")) / total).alias("product")).collect()):
        products[r["number"], r["other"]] = r["product"]
    among, target = products[1:, 1:], products[1:, 0]
    weights = np.linalg.solve(among + PENALTY * np.eye(len(target)), target)
    explained = float(2 * weights @ target - weights @ among @ weights)
    return spark.createDataFrame([(r["predictor"], r["n"], float(w), explained)
                                  for r, w in zip(spread[1:], weights)], result)


def similar_municipalities(rates: DataFrame, indicator_readings: DataFrame, security: DataFrame,
                           peers: int = 5) -> DataFrame:
    """Each municipality's 2011 crime rate beside the mean of the municipalities most like it.

    Likeness is the distance of their standardised indicators and population
    density.  Every municipality is compared with all others inside tasks that
    hold the features of all of them: one row per municipality of a country.
    """
    scaled, spread, _ = _scaled_features(rates, indicator_readings, security)
    cases = rates.where((F.col("year") == CENSUS_YEAR) & F.col("rate_per_1000").isNotNull()) \
        .select("mun_code", "rate_per_1000")
    named = [i for i, r in enumerate(spread) if r["predictor"] is not None]
    features = (scaled.where(F.col("number").isin(named)).groupBy("mun_code")
                .agg(F.map_from_entries(F.collect_list(F.struct("number", "z"))).alias("z")))
    rows = materialize(cases.join(features, "mun_code", "left").select(
        "mun_code", "rate_per_1000", F.array(*[
            F.coalesce(F.try_element_at("z", F.lit(i)), F.lit(0.0)) for i in named],
            F.lit(0.0)).alias("place")), "municipality-features")
    every = rows.toPandas().sort_values("mun_code", ignore_index=True)
    codes, known = every["mun_code"].tolist(), every["rate_per_1000"].to_numpy()
    places = np.stack(every["place"]) if len(every) else np.zeros((0, 1))

    def compare(batches):
        for batch in batches:
            found = []
            for code, place in zip(batch["mun_code"], batch["place"]):
                gap = np.sqrt(((places - place) ** 2).sum(axis=1))
                nearest = [i for i in np.argsort(gap, kind="stable") if codes[i] != code][:peers]
                found.append(([codes[i] for i in nearest],
                              float(known[nearest].mean()) if nearest else None))
            out = batch[["mun_code", "rate_per_1000"]].copy()
            out["peers"], out["peer_rate"] = [f[0] for f in found], [f[1] for f in found]
            yield out

    return rows.mapInPandas(compare, "mun_code string, rate_per_1000 double, peers array<string>, "
                                     "peer_rate double") \
        .withColumn("difference", F.col("rate_per_1000") - F.col("peer_rate"))


def police_staffing_plan(forecast: DataFrame, security: DataFrame) -> DataFrame:
    """Today's officers spread over municipalities in proportion to the crime expected there.

    Shares are rounded down; who is left over goes to the largest fractions,
    so that every year's plan has as many officers as there are.
    """
    expected = (forecast.where(F.col("expected_events").isNotNull()).groupBy("mun_code", "year")
                .agg(F.sum("expected_events").alias("expected_events")))
    staffed = expected.join(security.select("mun_code", "year", "headcount"), ["mun_code", "year"],
                            "left")
    year = Window.partitionBy("year")
    officers, events = F.sum("headcount").over(year), F.sum("expected_events").over(year)
    shared = staffed.withColumn("share", F.when(events > 0, officers * F.col("expected_events") / events)) \
        .withColumn("officers", officers).withColumn("whole", F.floor("share"))
    left = F.col("officers") - F.sum("whole").over(year)
    place = F.row_number().over(year.orderBy(F.desc(F.col("share") - F.col("whole")), "mun_code"))
    planned = F.col("whole") + (F.col("place") <= F.col("left")).cast("long")
    return (shared.withColumns({"left": left, "place": place}).withColumn("planned", planned)
            .select("mun_code", "year", "expected_events", "headcount", "planned",
                    (F.col("planned") - F.col("headcount")).alias("change")))
