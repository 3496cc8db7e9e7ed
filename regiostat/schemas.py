"""Declared schemas of the raw inputs and the warehouse tables.

Codes are text and keep their leading zeros, so inputs are always read with
these schemas and never with type inference.  Text columns carry a declared
width; values longer than it (after removing trailing spaces) are violations
that the checks report.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
DBL = T.DoubleType()
INT = T.IntegerType()
LONG = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


#: The eight raw inputs of the warehouse load, plus parish positions and exported sheet cells.
INPUT_SCHEMAS: dict[str, T.StructType] = {
    "crime_counts": _struct(("territory", STR), ("district", STR), ("municipality", STR),
                            ("year", DBL), ("events", DBL), ("crime_code", STR)),
    "crime_catalog": _struct(("crime_class", STR), ("crime_subclass", STR), ("crime_name", STR),
                             ("description", STR), ("crime_code", STR)),
    "indicator_readings": _struct(("municipality", STR), ("mun_code", STR), ("indicator", STR),
                                  ("value", DBL)),
    "indicator_catalog": _struct(("indicator", STR), ("description", STR)),
    "parish_population": _struct(("geo_code", STR), ("name", STR), ("pop_2011", DBL),
                                 ("pop_2030", DBL), ("pop_2040", DBL)),
    "parish_areas": _struct(("parish_code", STR), ("area", DBL)),
    "police_staffing": _struct(("parish_code", STR), ("jurisdiction", STR), ("command", STR),
                               ("detachment", STR), ("post", STR), ("post_code", STR),
                               ("headcount", STR), ("longitude", DBL), ("latitude", DBL)),
    "land_parcels": _struct(("parish_code", STR), ("land_class", STR), ("area_km2", DBL),
                            ("area_ha", DBL), ("year", DBL), ("received_at", T.TimestampType())),
    "parish_locations": _struct(("parish_code", STR), ("latitude", DBL), ("longitude", DBL)),
    "sheet_cells": _struct(("workbook", STR), ("sheet", STR), ("row_no", LONG), ("col_no", INT),
                           ("value", STR)),
}

#: Logs of warehouse loads and of writes to their inputs.
LOG_SCHEMAS: dict[str, T.StructType] = {
    "warehouse_versions": _struct(("version", STR), ("started_at", T.TimestampType()),
                                  ("published_at", T.TimestampType())),
    "input_writes": _struct(("input_table", STR), ("written_at", T.TimestampType()),
                            ("checksum", STR)),
}

#: A worksheet row with its values by column position.
SHEET_ROWS = _struct(("workbook", STR), ("sheet", STR), ("row_no", LONG),
                     ("values", T.ArrayType(STR)))

#: The inputs of the warehouse load, in load order.
WAREHOUSE_INPUTS = (
    "crime_counts", "crime_catalog", "indicator_readings", "indicator_catalog",
    "parish_population", "parish_areas", "police_staffing", "land_parcels",
)

#: Default width of a text column.
DEFAULT_WIDTH = 255

#: Declared text widths of the raw inputs that differ from the default.
INPUT_WIDTHS: dict[tuple[str, str], int] = {
    ("indicator_readings", "mun_code"): 4,
    ("parish_population", "geo_code"): 6,
    ("police_staffing", "parish_code"): 6,
    ("police_staffing", "jurisdiction"): 6,
    ("police_staffing", "post_code"): 11,
}

#: Declared text widths of warehouse columns that differ from the default.
WAREHOUSE_WIDTHS: dict[str, int] = {
    "district_code": 2,
    "mun_code": 4,
    "parish_code": 6,
    "geo_code": 6,
    "post_code": 11,
}

#: Warehouse tables with their columns and types, in declared order.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "population_long": _struct(("geo_code", STR), ("name", STR), ("year", INT), ("population", INT)),
    "crime_labelled": _struct(("territory", STR), ("district", STR), ("municipality", STR),
                              ("year", DBL), ("events", DBL), ("description", STR)),
    "geography": _struct(("district_code", STR), ("district", STR), ("mun_code", STR),
                         ("municipality", STR), ("parish_code", STR), ("parish", STR), ("area", DBL)),
    "dim_parish": _struct(("parish_sk", INT), ("mun_sk", INT), ("parish_code", STR), ("parish", STR),
                          ("area", DBL)),
    "dim_municipality": _struct(("mun_sk", INT), ("mun_code", STR), ("district", STR),
                                ("municipality", STR), ("area", DBL)),
    "dim_post": _struct(("post_sk", INT), ("post_code", STR), ("parish_code", STR),
                        ("jurisdiction", STR), ("command", STR), ("detachment", STR), ("post", STR),
                        ("longitude", DBL), ("latitude", DBL)),
    "dim_crime": _struct(("crime_sk", INT), ("crime_class", STR), ("crime_subclass", STR),
                         ("description", STR)),
    "dim_indicator": _struct(("indicator_sk", INT), ("indicator", STR), ("description", STR)),
    "dim_year": _struct(("year_sk", INT), ("year", INT)),
    "dim_land_class": _struct(("land_class_sk", INT), ("land_class", STR)),
    "fact_security": _struct(("parish_sk", INT), ("post_sk", INT), ("year_sk", INT),
                             ("population", INT), ("density", DBL), ("police_per_1000", DBL)),
    "fact_crime": _struct(("crime_sk", INT), ("mun_sk", INT), ("year_sk", INT), ("events", INT)),
    "fact_demography": _struct(("indicator_sk", INT), ("mun_sk", INT), ("year_sk", INT),
                               ("value", DBL)),
    "fact_land_use": _struct(("parish_sk", INT), ("land_class_sk", INT), ("year_sk", INT),
                             ("area_km2", DBL)),
}

#: Primary keys: a dimension's surrogate key, a fact's three dimension keys.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "dim_parish": ("parish_sk",),
    "dim_municipality": ("mun_sk",),
    "dim_post": ("post_sk",),
    "dim_crime": ("crime_sk",),
    "dim_indicator": ("indicator_sk",),
    "dim_year": ("year_sk",),
    "dim_land_class": ("land_class_sk",),
    "fact_security": ("parish_sk", "post_sk", "year_sk"),
    "fact_crime": ("crime_sk", "mun_sk", "year_sk"),
    "fact_demography": ("indicator_sk", "mun_sk", "year_sk"),
    "fact_land_use": ("parish_sk", "land_class_sk", "year_sk"),
}

#: The thirteen foreign-key links: (child table, column, parent table, parent key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("fact_security", "parish_sk", "dim_parish", "parish_sk"),
    ("fact_security", "post_sk", "dim_post", "post_sk"),
    ("fact_security", "year_sk", "dim_year", "year_sk"),
    ("fact_crime", "crime_sk", "dim_crime", "crime_sk"),
    ("fact_crime", "mun_sk", "dim_municipality", "mun_sk"),
    ("fact_crime", "year_sk", "dim_year", "year_sk"),
    ("fact_demography", "indicator_sk", "dim_indicator", "indicator_sk"),
    ("fact_demography", "mun_sk", "dim_municipality", "mun_sk"),
    ("fact_demography", "year_sk", "dim_year", "year_sk"),
    ("fact_land_use", "parish_sk", "dim_parish", "parish_sk"),
    ("fact_land_use", "land_class_sk", "dim_land_class", "land_class_sk"),
    ("fact_land_use", "year_sk", "dim_year", "year_sk"),
    ("dim_parish", "mun_sk", "dim_municipality", "mun_sk"),
)


def text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def input_width(table: str, column: str) -> int:
    return INPUT_WIDTHS.get((table, column), DEFAULT_WIDTH)


def warehouse_width(column: str) -> int:
    return WAREHOUSE_WIDTHS.get(column, DEFAULT_WIDTH)
