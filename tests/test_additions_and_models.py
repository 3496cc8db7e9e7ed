"""Appends to stored tables, freshness of versions and models of crime rates.

All rows are made up for the tests; expected rows are worked out by hand, and
the regression is compared with a plain solution in numpy.
"""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
import pytest

from regiostat.plans import additions, freshness, outlook, sheets
from regiostat.schemas import INPUT_SCHEMAS, LOG_SCHEMAS, SHEET_ROWS, WAREHOUSE_SCHEMAS
from regiostat.sources import sinks
from tests.compare import assert_same_rows


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_types_are_added_for_codes_that_the_catalog_lacks(spark, scratch):
    counts = spark.createDataFrame(
        [("t", "d", "m", 2011.0, 1.0, code) for code in ("C1", "c1 ", "x9", "X9 ", "B2", None)],
        INPUT_SCHEMAS["crime_counts"])
    catalog = spark.createDataFrame([("P", "F", "n", "X9", "C1")], INPUT_SCHEMAS["crime_catalog"])
    path = f"{scratch}/types-{uuid.uuid4().hex}"
    stored = spark.createDataFrame([(4, "P", "F", "X9")], WAREHOUSE_SCHEMAS["dim_crime"])
    sinks.append_by_position(stored, path, WAREHOUSE_SCHEMAS["dim_crime"])
    assert_same_rows(rows_of(additions.add_missing_crime_types(path, counts, catalog)),
                     [(4, "P", "F", "X9"), (5, None, None, "B2"), (6, None, None, "X9 ")])
    again = additions.add_missing_crime_types(path, counts.where("false"), catalog)
    assert again.count() == 3


@pytest.mark.parametrize("years,key", [([2011], 2), ([2011, 2012], 2)])
def test_a_year_is_added_once(spark, scratch, years, key):
    counts = spark.createDataFrame(
        [("Continente", "d", "ALFA", 2012.0, 3.7, "C1"), ("Continente", "d", "Alfa", 2012.0, 3.7, "C1"),
         ("Continente", "d", "Alfa", 2012.5, 9.0, "C1"), ("Continente", "d", None, None, 9.0, "C1")],
        INPUT_SCHEMAS["crime_counts"])
    catalog = spark.createDataFrame([("P", "F", "n", "Furto", "C1")], INPUT_SCHEMAS["crime_catalog"])
    assert additions.newest_year(counts) == 2012
    assert additions.newest_year(counts.where("year is null")) is None

    def table(name, rows):
        return spark.createDataFrame(rows, WAREHOUSE_SCHEMAS[name])

    store = additions.CrimeStore(spark, f"{scratch}/years-{uuid.uuid4().hex}").create({
        "dim_crime": table("dim_crime", [(1, "P", "F", "Furto")]),
        "dim_municipality": table("dim_municipality", [(7, "0101", "d", "Alfa", 1.0)]),
        "dim_year": table("dim_year", [(i + 1, y) for i, y in enumerate(years)]),
        "fact_crime": table("fact_crime", [(1, 7, 1, 5)])})
    for _ in range(2):
        store.add_year(2012, counts, catalog)
        assert_same_rows(rows_of(store.table("fact_crime")), [(1, 7, 1, 5), (1, 7, key, 3), (1, 7, key, 3)])
        assert_same_rows(rows_of(store.table("dim_year")), [(1, 2011), (2, 2012)])


def test_sheet_rows_are_as_wide_as_their_sheet(spark):
    cells = spark.createDataFrame(
        [("b", "s", 1, 3, "header"), ("b", "s", 2, 1, "x"), ("b", "s", 2, 1, "x"), ("b", "s", 4, 2, None),
         ("b", "S", 2, 1, "y"), ("b", "only a header", 1, 1, "h")], INPUT_SCHEMAS["sheet_cells"])
    got = sheets.sheet_rows(cells)
    assert [f.name for f in SHEET_ROWS] == got.columns
    assert sorted(rows_of(got)) == [("b", "S", 2, ["y"]), ("b", "s", 2, ["x", None, None]),
                                    ("b", "s", 4, [None, None, None])]


def test_restored_content_is_no_change(spark):
    def day(n):
        return dt.datetime(2020, 1, n)

    writes = spark.createDataFrame(
        [("police_staffing", day(1), "a"), ("police_staffing", day(1), "a"),
         ("police_staffing", day(3), "a"), ("police_staffing", day(5), "b"),
         ("police_staffing", day(7), "a"), ("land_parcels", day(9), "p"), ("sheet_cells", day(1), "s")],
        LOG_SCHEMAS["input_writes"])
    versions = spark.createDataFrame(
        [("v1", day(3), day(4)), ("v2", day(6), day(6)), ("failed", day(6), None)],
        LOG_SCHEMAS["warehouse_versions"])
    got = {(r[0], r[1]): tuple(r)[2:] for r in freshness.warehouse_freshness(versions, writes).collect()}
    assert len(got) == 16
    assert got["v1", "police_staffing"] == (day(1), False, [])
    assert got["v2", "police_staffing"] == (day(5), True, ["dim_post", "fact_security"])
    assert got["v2", "land_parcels"] == (None, True, ["dim_land_class", "fact_land_use"])
    assert got["v1", "crime_counts"] == (None, False, [])


def test_forecasts_follow_a_straight_line(spark):
    trend = spark.createDataFrame(
        [("01", "A", 2011, 10), ("01", "A", 2012, 12), ("01", "A", 2014, 16), ("01", None, 2011, 9),
         ("01", None, 2012, 5), ("01", None, 2013, 1), ("01", "few", 2011, 1), ("01", "few", 2012, 1),
         ("02", "A", 2011, 1), ("02", "A", 2012, 1), ("02", "A", 2013, 1)],
        "mun_code string, crime_class string, year int, events long")
    people = spark.createDataFrame([("01", 1000, 2000, None)],
                                   "mun_code string, pop_2011 long, pop_2030 long, pop_2040 long")
    assert_same_rows(rows_of(outlook.crime_forecast(trend, people)), [
        ("01", "A", 2030, 3, 48.0, 96.0), ("01", "A", 2040, 3, 68.0, None),
        ("01", None, 2030, 3, 0.0, 0.0), ("01", None, 2040, 3, 0.0, None),
        ("01", "few", 2030, 2, None, None), ("01", "few", 2040, 2, None, None),
        ("02", "A", 2030, 3, None, None), ("02", "A", 2040, 3, None, None)])


def test_drivers_equal_a_plain_ridge_regression(spark):
    rate = [3.0, 1.0, 4.0, 1.5, 5.0]
    x = [1.0, 2.0, None, 4.0, 6.0]
    density = [2.0, 7.0, 1.0, 8.0, 2.5]
    codes = [f"0{i}" for i in range(5)]
    rates = spark.createDataFrame([(c, 2011, r) for c, r in zip(codes, rate)] + [("09", 2011, None)],
                                  "mun_code string, year int, rate_per_1000 double")
    readings = spark.createDataFrame(
        [("m", c, "Jobs" if i % 2 else "JOBS ", v) for i, (c, v) in enumerate(zip(codes, x))]
        + [("m", c, "same", 5.0) for c in codes] + [("m", "09", "Jobs", 99.0), ("m", "00", None, 1.0)],
        INPUT_SCHEMAS["indicator_readings"])
    security = spark.createDataFrame([(c, 2011, d) for c, d in zip(codes, density)],
                                     "mun_code string, year int, density double")
    filled = np.array([[3.25 if v is None else v for v in x], density]).T
    z = (filled - filled.mean(axis=0)) / filled.std(axis=0)
    y = (np.array(rate) - np.mean(rate)) / np.std(rate)
    weights = np.linalg.solve(z.T @ z / 5 + 0.01 * np.eye(2), z.T @ y / 5)
    fit = 1 - np.mean((y - z @ weights) ** 2)
    got = rows_of(outlook.crime_rate_drivers(rates, readings, security))
    assert_same_rows(got, [("JOBS ", 4, weights[0], fit), ("population density", 5, weights[1], fit)])
    assert outlook.crime_rate_drivers(rates.where("false"), readings, security).count() == 0
