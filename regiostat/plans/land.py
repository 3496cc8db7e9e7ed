"""Land-use parcel reports.

``land_parcels`` is the table that grows with the data, and one parish can
hold a large share of its rows.  Every report here aggregates parcels per
natural key first (partial aggregation before the shuffle, so a hot parish
costs one row per map task), then joins the small result to anything else.
Lookups of parcels against the fixed geography are hash joins whose build
side is that small geography.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.functions.numeric import ratio_or_null
from regiostat.functions.text import code_length, code_prefix, fold_key, is_blank, trimmed
from regiostat.operators.sessions import gap_sessions
from regiostat.plans.population import parish_rows

#: Survey years of the land-use census.
SURVEY_YEARS = (2011, 2015, 2018, 2021)

MICROS_PER_DAY = 86_400_000_000


def _class_groups(df: DataFrame, keys: list[Column | str], measures: list[Column]) -> DataFrame:
    """Group parcels by ``keys`` plus the folded class, showing its smallest spelling."""
    return (df.groupBy(*keys, fold_key("land_class").alias("__class"))
            .agg(F.min("land_class").alias("land_class"), *measures))


def _km2() -> Column:
    return F.coalesce(F.sum("area_km2"), F.lit(0.0)).alias("km2")


def land_use_change(land_parcels: DataFrame, first_year: int = 2011,
                    last_year: int = 2021) -> DataFrame:
    """Area per parish and class in two surveys and the change between them."""
    rows = land_parcels.where((code_length("parish_code") == 6)
                              & F.col("year").isin(float(first_year), float(last_year)))
    grouped = _class_groups(rows, [trimmed("parish_code").alias("parish_code")], [
        F.coalesce(F.sum(F.when(F.col("year") == first_year, F.col("area_km2"))), F.lit(0.0))
        .alias("km2_2011"),
        F.coalesce(F.sum(F.when(F.col("year") == last_year, F.col("area_km2"))), F.lit(0.0))
        .alias("km2_2021")])
    return grouped.select("parish_code", "land_class", "km2_2011", "km2_2021",
                          (F.col("km2_2021") - F.col("km2_2011")).alias("change_km2"))


def land_use_share_by_municipality(land_parcels: DataFrame) -> DataFrame:
    """Area of each class and its share of the municipality's parcel area per year."""
    rows = land_parcels.where(code_length("parish_code") == 6)
    grouped = _class_groups(rows, [code_prefix(trimmed("parish_code"), 4).alias("mun_code"),
                                   "year"], [_km2()])
    total = F.sum("km2").over(Window.partitionBy("mun_code", "year"))
    return grouped.select("mun_code", "land_class", "year", "km2",
                          F.round(ratio_or_null(F.col("km2"), total), 4).alias("share"))


def parcel_cover_vs_parish_area(land_parcels: DataFrame, parish_areas: DataFrame) -> DataFrame:
    """Surveyed parcel area per parish and year against the parish's declared area."""
    cover = (land_parcels.where(F.col("year").isNotNull() & (code_length("parish_code") == 6))
             .groupBy(trimmed("parish_code").alias("parish_code"), "year")
             .agg(F.coalesce(F.sum("area_km2"), F.lit(0.0)).alias("parcel_km2")))
    declared = (parish_areas.where(F.col("parish_code").isNotNull())
                .groupBy(trimmed("parish_code").alias("parish_code"))
                .agg(F.max("area").alias("parish_area")))
    joined = cover.join(declared, "parish_code", "left")
    return joined.select("parish_code", "year", "parcel_km2", "parish_area",
                         F.round(ratio_or_null(F.col("parcel_km2"), F.col("parish_area")), 4)
                         .alias("cover_ratio"))


def year_start(year: Column, offset: int) -> Column:
    """1 January 00:00 UTC of ``year + offset``."""
    return F.make_timestamp(year.cast("int") + offset, F.lit(1), F.lit(1), F.lit(0), F.lit(0),
                            F.lit(0), F.lit("UTC"))


def is_late(year: Column, received_at: Column) -> Column:
    """Received at or after 1 January of the second year after the survey (null year: never)."""
    return F.coalesce(received_at >= year_start(year, 2), F.lit(False))


def late_parcel_report(land_parcels: DataFrame) -> DataFrame:
    """Per survey year: rows, late rows and the longest arrival delay in whole days."""
    rows = land_parcels.where(F.col("year").isNotNull())
    delay_us = F.unix_micros("received_at") - F.unix_micros(year_start(F.col("year"), 1))
    delay_days = F.floor(delay_us / F.lit(MICROS_PER_DAY))
    return (rows.groupBy("year")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(is_late(F.col("year"), F.col("received_at")), 1)).alias("late_rows"),
                 F.max(delay_days).cast("long").alias("max_delay_days")))


def approx_parcel_size_quantiles(land_parcels: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile parcel size per class key and year.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    the groups are summarised map-side and only summaries are shuffled; its
    rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("area_km2", [0.5, 0.9], accuracy)
    grouped = (land_parcels.groupBy(fold_key("land_class").alias("land_class_key"), "year")
               .agg(F.count("area_km2").alias("parcels"), q.alias("__q")))
    return grouped.select("land_class_key", "year", "parcels",
                          F.col("__q")[0].alias("p50_km2"), F.col("__q")[1].alias("p90_km2"))


def approx_top_parishes(land_parcels: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` parish codes with the most parcel rows.

    The number of distinct parish codes is bounded by the geography, so the
    counts are computed exactly with a partially aggregated group-by (exact
    counts satisfy any error bound); the top rows are then taken with a
    per-partition top-k and a final merge.
    """
    counts = (land_parcels.where(F.col("parish_code").isNotNull())
              .groupBy("parish_code").agg(F.count(F.lit(1)).alias("approx_rows")))
    best = counts.orderBy(F.col("approx_rows").desc(), F.col("parish_code").asc()).limit(top)
    w = Window.orderBy(F.col("approx_rows").desc(), F.col("parish_code").asc())
    return best.select(F.row_number().over(w).alias("rank"), "parish_code", "approx_rows")


def parcel_audit_sample(land_parcels: DataFrame, fraction: float = 0.01, seed: int = 20110101
                        ) -> DataFrame:
    """Each parcel row with probability ``fraction``, decided by a hash of its place.

    A row's place is its file and position there, so the same seed and files
    give the same sample however the files are split into tasks.
    ``land_parcels`` must be read from Parquet files.
    """
    draw = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return land_parcels.where(F.shiftrightunsigned(draw, 11) < fraction * 2 ** 53)


def submission_sessions(land_parcels: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Arrival sessions per parish code, split by gaps over ``gap_minutes``."""
    return gap_sessions(land_parcels, "parish_code", "received_at", gap_minutes * 60)


def quarantine_reason(known: Column) -> Column:
    """The first reason a parcel cannot be loaded, or null when it can.

    ``known`` is true when the parcel's trimmed code is a known parish.
    """
    return (F.when(F.col("parish_code").isNull() | ~F.coalesce(known, F.lit(False)),
                   "unknown_parish")
            .when(F.col("land_class").isNull() | is_blank("land_class"), "no_class")
            .when(F.col("year").isNull() | ~F.col("year").isin(*[float(y) for y in SURVEY_YEARS]),
                  "bad_year")
            .when(F.col("area_km2").isNull() | (F.col("area_km2") < 0), "no_area"))


def classify_parcels(land_parcels: DataFrame, population: DataFrame) -> DataFrame:
    """All parcel columns plus ``reason`` (null for loadable rows)."""
    known = parish_rows(population).select(F.col("parish_code").alias("__known")).distinct() \
        .withColumn("__is_known", F.lit(True))
    tagged = land_parcels.join(known, trimmed(land_parcels["parish_code"]) == F.col("__known"),
                               "left")
    return tagged.select(*land_parcels.columns, quarantine_reason(F.col("__is_known"))
                         .alias("reason"))


def quarantine_land_parcels(land_parcels: DataFrame, population: DataFrame) -> DataFrame:
    """Parcels that cannot be loaded, with the first reason why."""
    return classify_parcels(land_parcels, population).where(F.col("reason").isNotNull())


def write_parcel_split(land_parcels: DataFrame, population: DataFrame, target: str
                       ) -> tuple[DataFrame, DataFrame]:
    """Write loadable parcels and quarantined parcels (with reasons) in one pass.

    The classification is computed once and written once, partitioned by
    outcome; returns the written clean and quarantined rows.  Either may be
    empty.
    """
    classified = classify_parcels(land_parcels, population) \
        .withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    classified.write.partitionBy("outcome").parquet(target)
    written = land_parcels.sparkSession.read.schema(classified.schema).parquet(target)
    return (written.where("outcome = 'clean'").drop("outcome", "reason"),
            written.where("outcome = 'quarantine'").drop("outcome"))


def land_area_conservation(parcel_totals: DataFrame, fact_land_use: DataFrame,
                           dim_year: DataFrame) -> DataFrame:
    """Per parcel year: input km2, km2 that reached the fact with full keys, and the gap.

    ``parcel_totals`` are the sums the fact was built from, which hold every parcel's area.
    """
    inputs = parcel_totals.groupBy(F.col("__year").alias("year")).agg(
        F.coalesce(F.sum("area_km2"), F.lit(0.0)).alias("input_km2"))
    loaded = (fact_land_use.where(F.col("parish_sk").isNotNull()
                                  & F.col("land_class_sk").isNotNull())
              .join(dim_year.select("year_sk", F.col("year").cast("double").alias("__y")),
                    "year_sk")
              .groupBy("__y").agg(F.sum("area_km2").alias("__loaded")))
    joined = inputs.join(loaded, inputs["year"] == loaded["__y"], "left")
    loaded_km2 = F.coalesce(F.col("__loaded"), F.lit(0.0))
    return joined.select("year", "input_km2", loaded_km2.alias("loaded_km2"),
                         (F.col("input_km2") - loaded_km2).alias("difference"))


def repair_codes(parcels: DataFrame) -> DataFrame:
    """Put back the zero that parish and municipality codes lost in front."""
    code = F.col("parish_code")
    return parcels.withColumn("parish_code", F.when(
        F.length(F.rtrim(code)).isin(3, 5), F.concat(F.lit("0"), code)).otherwise(code))


def repair_hectares(parcels: DataFrame) -> DataFrame:
    """Set hectares to 100 times the square kilometres wherever these are known."""
    return parcels.withColumn("area_ha", F.coalesce(F.col("area_km2") * 100, F.col("area_ha")))
