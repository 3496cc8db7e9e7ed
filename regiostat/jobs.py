"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the inputs it needs (``<base_dir>/<table>.parquet``) with
their declared schemas and returns a lazy DataFrame; nothing is collected.
The builders they call take DataFrames, so the same logic runs on any
source.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.plans import (
    additions, clean_load, crime, freshness, geospatial, history, indicators, land, outlook, police, population, quality,
    sheets, warehouse,
)
from regiostat.plans.warehouse import Warehouse
from regiostat.schemas import LOG_SCHEMAS, SHEET_ROWS, WAREHOUSE_SCHEMAS
from regiostat.session import new_scratch_path, warehouse_root
from regiostat.sources import sinks
from regiostat.sources.tables import Inputs, scan_table, stream_location, table_path
from regiostat.streaming import parcels as parcels_stream
from regiostat.streaming import upsert


def _warehouse_dir(spark: SparkSession) -> str:
    return warehouse_root(spark).rstrip("/")


def _warehouse(spark: SparkSession, base_dir: str, *needs: str) -> Warehouse:
    """A warehouse over ``base_dir`` with the tables ``needs`` depend on built."""
    return Warehouse(Inputs(spark, base_dir)).prepare(*needs)


def load_log(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The log of warehouse loads (``warehouse_versions``) or of input writes (``input_writes``)."""
    return scan_table(spark, table_path(base_dir, name), LOG_SCHEMAS[name])


# --- staging -----------------------------------------------------------------

def population_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parish populations with repaired codes, one row per year (2011, 2030, 2040)."""
    return _warehouse(spark, base_dir, "population_long").population_long


def crime_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crime rows with each crime code replaced by its type's description.

    The labelled rows are written as a new version of the staging table
    ``<spark.sql.warehouse.dir>/staging/crime_labelled``; the raw crime rows
    are never modified.
    """
    labelled = _warehouse(spark, base_dir, "crime_labelled").crime_labelled
    path = sinks.write_version(labelled, f"{_warehouse_dir(spark)}/staging/crime_labelled")
    return spark.read.parquet(path)


def geography(spark: SparkSession, base_dir: str) -> DataFrame:
    """Districts, municipalities and parishes with parish areas."""
    return _warehouse(spark, base_dir, "geography").geography


# --- dimensions --------------------------------------------------------------

def dim_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year dimension: crime years plus the forecast years."""
    return _warehouse(spark, base_dir, "dim_year").dim_year


def dim_crime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crime type dimension, one member per catalog row."""
    return _warehouse(spark, base_dir, "dim_crime").dim_crime


def dim_indicator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Socioeconomic indicator dimension, one member per catalog row."""
    return _warehouse(spark, base_dir, "dim_indicator").dim_indicator


def dim_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipality dimension with summed parish areas and the unknown member."""
    return _warehouse(spark, base_dir, "dim_municipality").dim_municipality


def dim_parish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parish dimension linked to the municipality dimension."""
    return _warehouse(spark, base_dir, "dim_parish").dim_parish


def dim_post(spark: SparkSession, base_dir: str) -> DataFrame:
    """Police post dimension, one member per staffing row."""
    return _warehouse(spark, base_dir, "dim_post").dim_post


def dim_land_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land-use class dimension from the distinct parcel classes."""
    return _warehouse(spark, base_dir, "dim_land_class").dim_land_class


# --- facts -------------------------------------------------------------------

def fact_land_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcel km2 per parish, land-use class and year key."""
    return _warehouse(spark, base_dir, "fact_land_use").fact_land_use


def fact_crime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mainland crime rows keyed by crime type, municipality and year."""
    return _warehouse(spark, base_dir, "fact_crime").fact_crime


def fact_demography(spark: SparkSession, base_dir: str) -> DataFrame:
    """2011 indicator values keyed by indicator, municipality and year."""
    return _warehouse(spark, base_dir, "fact_demography").fact_demography


def fact_security(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population, density and police per 1,000 inhabitants per parish, post and year."""
    return _warehouse(spark, base_dir, "fact_security").fact_security


# --- warehouse load ----------------------------------------------------------

def build_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load, validate and publish all fourteen tables together, or none.

    Publishes under ``<spark.sql.warehouse.dir>/regional_warehouse``; returns
    one row per table with its row count, violations and whether it was
    published.
    """
    return warehouse.run_load(spark, base_dir)


def publish_clean_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish all sound rows of the warehouse; count those set aside by key and reason.

    Publishes under ``<spark.sql.warehouse.dir>/clean_warehouse``, where the
    table ``quarantine`` holds the rows set aside with their measures.
    """
    return clean_load.publish_clean(spark, base_dir, f"{_warehouse_dir(spark)}/clean_warehouse")


def append_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored crime dimension after adding a type for every code the catalog lacks."""
    w = _warehouse(spark, base_dir, "dim_crime")
    path = f"{_warehouse_dir(spark)}/crime_types/{uuid.uuid4().hex}"
    sinks.append_by_position(w.dim_crime, path, WAREHOUSE_SCHEMAS["dim_crime"])
    return additions.add_missing_crime_types(path, w.inputs.crime_counts, w.inputs.crime_catalog)


def append_crime_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The crime fact after its newest year was added to a warehouse loaded without it."""
    inputs = Inputs(spark, base_dir)
    every_row = inputs.crime_counts
    year = additions.newest_year(every_row)
    if year is not None:
        inputs.crime_counts = every_row.where(~F.col("year").eqNullSafe(F.lit(float(year))))
    tables = ("dim_crime", "dim_municipality", "dim_year", "fact_crime")
    w = Warehouse(inputs).prepare(*tables)
    store = additions.CrimeStore(spark, f"{_warehouse_dir(spark)}/crime_years/{uuid.uuid4().hex}")
    store.create({name: w.table(name) for name in tables})
    if year is not None:
        store.add_year(year, every_row, inputs.crime_catalog)
    return store.table("fact_crime")


def warehouse_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per published version and input: its last change, and the tables a new load would change."""
    return freshness.warehouse_freshness(load_log(spark, base_dir, "warehouse_versions"),
                                         load_log(spark, base_dir, "input_writes"))


# --- crime reports -----------------------------------------------------------

_RATE_NEEDS = ("fact_crime", "dim_municipality", "dim_year", "population_long")


def _rates(w: Warehouse) -> DataFrame:
    return crime.crime_rate_per_1000(w.fact_crime, w.dim_municipality, w.dim_year,
                                     w.population_long)


def crime_rate_per_1000(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crime events per 1,000 inhabitants (2011 census) per municipality and year."""
    return _rates(_warehouse(spark, base_dir, *_RATE_NEEDS))


def top_municipalities_by_crime_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten mainland municipalities with the highest crime rate in each year."""
    return crime.top_municipalities_by_crime_rate(_rates(_warehouse(spark, base_dir, *_RATE_NEEDS)))


def crime_trend_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly events per municipality and crime class, with the change from the year before."""
    w = _warehouse(spark, base_dir, "fact_crime", "dim_crime")
    return crime.crime_trend_yoy(w.fact_crime, w.dim_crime, w.dim_municipality, w.dim_year)


def district_crime_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mainland events by year per municipality, per district and overall."""
    w = _warehouse(spark, base_dir, "fact_crime")
    return crime.district_crime_rollup(w.fact_crime, w.dim_municipality, w.dim_year)


def crime_class_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each crime class's share of a district's yearly mainland events."""
    w = _warehouse(spark, base_dir, "fact_crime")
    return crime.crime_class_share(w.fact_crime, w.dim_crime, w.dim_municipality, w.dim_year)


def crime_events_by_territory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw crime rows and events by territory and year, islands and unknown places included."""
    return crime.crime_events_by_territory(Inputs(spark, base_dir).crime_counts)


def municipality_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipality names spelled in more than one way in the crime rows."""
    return crime.municipality_name_variants(Inputs(spark, base_dir).crime_counts)


def unmatched_crime_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crime-row municipality spellings whose events would be lost from the crime fact."""
    inputs = Inputs(spark, base_dir)
    return crime.unmatched_crime_places(inputs.crime_counts, inputs.indicator_readings)


def crime_series_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing years in each municipality's yearly series per crime code."""
    inputs = Inputs(spark, base_dir)
    return crime.crime_series_gaps(inputs.crime_counts, inputs.indicator_readings)


def crime_indicator_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of each socioeconomic indicator with the 2011 crime rate."""
    w = _warehouse(spark, base_dir, *_RATE_NEEDS)
    return crime.crime_indicator_correlation(_rates(w), w.inputs.indicator_readings)


def crime_rate_by_density_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crime per 1,000 inhabitants of mainland municipalities by population-density band."""
    w = _warehouse(spark, base_dir, *_RATE_NEEDS)
    return crime.crime_rate_by_density_band(_rates(w), w.population_long, w.inputs.parish_areas)


def crime_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected crime events per municipality and class in the forecast years."""
    w = _warehouse(spark, base_dir, "fact_crime", "dim_crime", "population_long")
    trend = crime.crime_trend_yoy(w.fact_crime, w.dim_crime, w.dim_municipality, w.dim_year)
    return outlook.crime_forecast(trend, population.population_forecast_change(w.population_long))


def crime_rate_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How indicators and population density together explain the 2011 crime rates."""
    w = _warehouse(spark, base_dir, *_RATE_NEEDS)
    return outlook.crime_rate_drivers(
        _rates(w), w.inputs.indicator_readings,
        police.security_by_municipality(w.population_long, w.inputs.parish_areas,
                                        w.inputs.police_staffing))


def similar_municipalities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipal crime rates of 2011 beside those of the five most similar municipalities."""
    w = _warehouse(spark, base_dir, *_RATE_NEEDS)
    return outlook.similar_municipalities(
        _rates(w), w.inputs.indicator_readings,
        police.security_by_municipality(w.population_long, w.inputs.parish_areas,
                                        w.inputs.police_staffing))


def police_staffing_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Police officers per municipality in the forecast years, if staffing followed crime."""
    w = _warehouse(spark, base_dir, "fact_crime", "dim_crime", "population_long")
    trend = crime.crime_trend_yoy(w.fact_crime, w.dim_crime, w.dim_municipality, w.dim_year)
    forecast = outlook.crime_forecast(trend, population.population_forecast_change(w.population_long))
    return outlook.police_staffing_plan(forecast, police.security_by_municipality(
        w.population_long, w.inputs.parish_areas, w.inputs.police_staffing))


def nearest_police_post(spark: SparkSession, base_dir: str) -> DataFrame:
    """The police post nearest to each parish, and how far the one that serves it is."""
    inputs = Inputs(spark, base_dir)
    return police.nearest_police_post(inputs.parish_locations, inputs.police_staffing)


def geospatial_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spatial clusters of municipal crime rates (local Moran's I per year)."""
    w = _warehouse(spark, base_dir, *_RATE_NEEDS)
    return geospatial.geospatial_model(_rates(w), w.inputs.police_staffing, w.inputs.land_parcels)


# --- population and police reports -----------------------------------------

def population_code_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population codes after repair: parish rows, municipal totals and malformed codes."""
    return population.population_code_audit(Inputs(spark, base_dir).parish_population)


def parish_density_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parishes ranked within their municipality by 2011 density."""
    w = _warehouse(spark, base_dir, "population_long")
    return population.parish_density_ranking(w.population_long, w.inputs.parish_areas)


def parishes_without_post(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parishes with population that no police post serves."""
    w = _warehouse(spark, base_dir, "population_long")
    return population.parishes_without_post(w.population_long, w.inputs.police_staffing)


def population_forecast_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipal 2011 population, forecasts and their percentage change."""
    return population.population_forecast_change(
        _warehouse(spark, base_dir, "population_long").population_long)


def area_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each municipality's 'Area' reading against its summed rounded parish areas."""
    w = _warehouse(spark, base_dir, "population_long")
    return population.area_consistency_check(w.inputs.indicator_readings, w.population_long,
                                             w.inputs.parish_areas)


def indicator_district_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per district and indicator: municipalities reporting, mean, minimum and maximum."""
    return indicators.indicator_district_summary(Inputs(spark, base_dir).indicator_readings)


def headcount_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staffing rows by kind of headcount text: null, blank, number or invalid."""
    return police.headcount_profile(Inputs(spark, base_dir).police_staffing)


def post_service_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per police post: rows, parishes and municipalities served, headcount consistency."""
    return police.post_service_summary(Inputs(spark, base_dir).police_staffing)


def post_service_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of parishes and posts joined by shared service."""
    return police.post_service_areas(Inputs(spark, base_dir).police_staffing)


def police_coverage_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Officers per 1,000 inhabitants by district and year, each post once."""
    w = _warehouse(spark, base_dir, "population_long")
    return police.police_coverage_by_district(w.population_long, w.inputs.police_staffing)


def security_by_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipal population, density and officers per 1,000 inhabitants by year."""
    w = _warehouse(spark, base_dir, "population_long")
    return police.security_by_municipality(w.population_long, w.inputs.parish_areas,
                                           w.inputs.police_staffing)


# --- land reports ------------------------------------------------------------

def land_use_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parish area per land-use class in 2011 and 2021 and the change."""
    return land.land_use_change(Inputs(spark, base_dir).land_parcels)


def land_use_share_by_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each class's area and share of the municipality's parcel area per year."""
    return land.land_use_share_by_municipality(Inputs(spark, base_dir).land_parcels)


def parcel_cover_vs_parish_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surveyed parcel area per parish and year against the declared parish area."""
    inputs = Inputs(spark, base_dir)
    return land.parcel_cover_vs_parish_area(inputs.land_parcels, inputs.parish_areas)


def late_parcel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late parcels and the longest arrival delay per survey year."""
    return land.late_parcel_report(Inputs(spark, base_dir).land_parcels)


def approx_parcel_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile parcel size per class and year."""
    return land.approx_parcel_size_quantiles(Inputs(spark, base_dir).land_parcels)


def approx_top_parishes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty parish codes with the most parcel rows."""
    return land.approx_top_parishes(Inputs(spark, base_dir).land_parcels)


def parcel_audit_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded one-percent sample of land parcels for field audit."""
    return land.parcel_audit_sample(Inputs(spark, base_dir).land_parcels)


def submission_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcel arrival sessions per parish, split by gaps of more than 30 minutes."""
    return land.submission_sessions(Inputs(spark, base_dir).land_parcels)


def concurrent_parcel_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored parcels after two repairs that ran at the same time: codes and hectares.

    Both start from the same version of a new table under
    ``<spark.sql.warehouse.dir>/parcels``; the one that is recorded second is
    repeated on the other's result.  Replaced versions are removed.
    """
    root = f"{_warehouse_dir(spark)}/parcels/{uuid.uuid4().hex}"
    sinks.write_version(Inputs(spark, base_dir).land_parcels, root)
    start = sinks.newest_version(spark, root)
    with ThreadPoolExecutor(max_workers=2) as pool:
        repairs = [pool.submit(sinks.rewrite_table, spark, root, repair, start)
                   for repair in (land.repair_codes, land.repair_hectares)]
        for repair in repairs:
            repair.result()
    sinks.remove_replaced(spark, root)
    return sinks.read_versioned(spark, root)


def land_use_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land-use totals as each published warehouse version held them, where it added parcels."""
    return history.land_use_history(Inputs(spark, base_dir).land_parcels,
                                    load_log(spark, base_dir, "warehouse_versions"))


def quarantine_land_parcels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcels that cannot be loaded, each with the first reason why.

    Loadable parcels and quarantined parcels are written in one pass under a
    new folder of ``<spark.sql.warehouse.dir>/parcel_split``; the quarantine
    table is returned.
    """
    w = _warehouse(spark, base_dir, "population_long")
    target = f"{_warehouse_dir(spark)}/parcel_split/{uuid.uuid4().hex}"
    return land.write_parcel_split(w.inputs.land_parcels, w.population_long, target)[1]


def land_area_conservation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per survey year, parcel area against the area that reached the land-use fact."""
    w = _warehouse(spark, base_dir, "fact_land_use")
    return land.land_area_conservation(w.parcel_totals, w.fact_land_use, w.dim_year)


# --- data quality ------------------------------------------------------------

def check_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values longer than their declared width, per text column of the raw inputs."""
    return quality.check_lengths(Inputs(spark, base_dir))


def load_raw_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows read per raw input with its declared schema, and rows breaking widths."""
    return quality.load_raw_inputs(Inputs(spark, base_dir))


def duplicate_input_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly repeated rows in every raw input table."""
    return quality.duplicate_input_rows(Inputs(spark, base_dir))


def check_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null and repeated primary keys in each built dimension and fact."""
    return quality.check_primary_keys(_warehouse(spark, base_dir, *warehouse.TABLES))


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan and null foreign keys on the thirteen warehouse links."""
    return quality.check_foreign_keys(_warehouse(spark, base_dir, *warehouse.TABLES))


def check_lookup_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup values matching more than one dimension member."""
    return quality.check_lookup_fanout(_warehouse(spark, base_dir, "geography"))


# --- sheets ------------------------------------------------------------------

def sheet_scan_except(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of every exported sheet except the reserved ones."""
    return sheets.sheets_except(Inputs(spark, base_dir).sheet_cells)


def load_sheet_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Figures of all exported sheets under their column headers.

    Cells that are no numbers are written beside them, under a new folder of
    ``<spark.sql.warehouse.dir>/sheet_numbers``.
    """
    target = f"{_warehouse_dir(spark)}/sheet_numbers/{uuid.uuid4().hex}"
    cells = sheets.sheets_except(Inputs(spark, base_dir).sheet_cells)
    return sheets.write_sheet_numbers(cells, target)[0]


def append_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of all exported sheets in one stored table, columns matched by position."""
    path = f"{_warehouse_dir(spark)}/sheet_rows/{uuid.uuid4().hex}"
    cells = sheets.sheets_except(Inputs(spark, base_dir).sheet_cells)
    sinks.append_by_position(sheets.sheet_rows(cells), path, SHEET_ROWS)
    return spark.read.schema(SHEET_ROWS).parquet(path)


def sheet_last_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last filled row of every column of every sheet."""
    return sheets.sheet_last_rows(Inputs(spark, base_dir).sheet_cells)


def sheet_header_widths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header width (last filled column of row 1) of every sheet."""
    return sheets.sheet_header_widths(Inputs(spark, base_dir).sheet_cells)


# --- streaming ---------------------------------------------------------------

#: Session setting: the shared folder where the streaming jobs keep results and progress.
STREAMS_SETTING = "spark.regiostat.streams.dir"


def _parcel_source(spark: SparkSession, base_dir: str, job: str) -> dict[str, str | None]:
    """Where a streaming job reads parcels, and keeps its results and progress.

    With :data:`STREAMS_SETTING` set, a job called again on the same table goes on
    where it stopped and reads new files only.  Without it, every call starts anew.
    """
    path = table_path(base_dir, "land_parcels")
    folder, name = stream_location(spark, path)
    kept = spark.conf.get(STREAMS_SETTING, None)
    own = f"{kept.rstrip('/')}/{job}/{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}" if kept else None
    return {"source": folder, "file_glob": name, "sink": own and f"{own}/result",
            "checkpoint": own and f"{own}/progress"}


def streaming_land_use_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running parcel totals per parish, class and year, computed as a stream."""
    return parcels_stream.streaming_land_use_totals(
        spark, **_parcel_source(spark, base_dir, "land-use-totals"))


def daily_parcel_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcel arrivals, area and late arrivals per UTC day, computed as a stream."""
    return parcels_stream.daily_parcel_arrivals(
        spark, **_parcel_source(spark, base_dir, "daily-arrivals"))


def deduplicated_parcels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct parcel row once, from the arriving stream."""
    return parcels_stream.deduplicated_parcels(
        spark, **_parcel_source(spark, base_dir, "distinct-parcels"))


def merge_parcel_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the parcel batches of all months, in one write, into a new keyed totals table."""
    root = new_scratch_path(spark, "parcel-totals")
    return upsert.merge_parcel_batches(Inputs(spark, base_dir).land_parcels, root)
