"""A small hand-made data set with every warehouse table worked out by hand.

All places, names and numbers are made up for the test.  The rows exercise
the behaviours the load must keep: codes repaired before de-duplication,
census values truncated but forecasts rounded, names matched ignoring case,
accents and trailing spaces, a municipality without parishes, an unknown
crime code, an unmatched place, and the place-not-stated member.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from regiostat import jobs
from regiostat.schemas import INPUT_SCHEMAS
from tests.compare import assert_same_rows

T0 = dt.datetime(2012, 3, 1, 12, 0, 0)

INPUTS = {
    "crime_counts": [
        ("Continente", "Aveiro", "AGUEDA", 2011.0, 12.9, "C1"),
        ("Continente", "Aveiro", "Águeda", 2012.0, 7.0, "C2"),
        ("continente", "Lisboa", "Lisboa ", 2011.0, 100.0, "C1"),
        ("Continente", "Évora", "Evora", 2012.0, None, "C1"),
        ("Continente", "N.E.", "N.E.", 2011.0, 5.0, "C1"),
        ("Continente", "Faro", "Nenhures", 2011.0, 3.0, "C2"),
        ("Madeira", "Madeira", "Funchal", 2013.0, 9.0, "C9"),
    ],
    "crime_catalog": [
        ("Património", "Furto", "F1", "Furto em residência", "C1"),
        ("Pessoas", "Ofensa", "O1", "Ofensa simples", "C2"),
    ],
    "indicator_readings": [
        ("Águeda", "0101", "Area", 99.0), ("Águeda", "0101", "Desemp", 10.1),
        ("Lisboa", "1106", "Area", 85.0), ("Évora", "0705", "Area", 1307.0),
    ],
    "indicator_catalog": [("Area", "Área total"), ("Desemp", "Taxa de desemprego")],
    "parish_population": [
        ("10101", "Alfa", 1000.9, 1100.5, 1200.4),
        ("010101", "Alfa", 1000.9, 1100.5, 1200.4),
        ("10102", "Beta", 500.0, 450.49, None),
        ("110601", "Gama", 3000.0, 2999.5, 2500.0),
    ],
    "parish_areas": [("010101", 12.344), ("010102", 7.126), ("110601", 2.5)],
    "police_staffing": [
        ("010101", "Rural", "Aveiro", "D1", "Posto A", "P01", "10", -8.44, 40.57),
        ("010102", "Rural", "Aveiro", "D1", "Posto A", "P01", "10", -8.44, 40.57),
        ("110601", "Urbana", "Lisboa", "D2", "Posto B", "P02", "25", -9.14, 38.72),
    ],
    "land_parcels": [
        ("010101", "Floresta", 1.5, 150.0, 2011.0, T0),
        ("010101", "Floresta", 2.25, 225.0, 2011.0, T0 + dt.timedelta(minutes=10)),
        ("010101", "Urbano", 0.5, 50.0, 2012.0, T0 + dt.timedelta(hours=5)),
        ("110601", "Urbano", 2.0, 200.0, 2011.0, T0 + dt.timedelta(days=1)),
    ],
    "sheet_cells": [("book.xlsx", "2011", 1, 1, "Ano")],
}

EXPECTED = {
    "population_long": [
        ("010101", "Alfa", 2011, 1000), ("010101", "Alfa", 2030, 1101),
        ("010101", "Alfa", 2040, 1200), ("010102", "Beta", 2011, 500),
        ("010102", "Beta", 2030, 450), ("010102", "Beta", 2040, None),
        ("110601", "Gama", 2011, 3000), ("110601", "Gama", 2030, 3000),
        ("110601", "Gama", 2040, 2500)],
    "crime_labelled": [
        ("Continente", "Aveiro", "AGUEDA", 2011.0, 12.9, "Furto em residência"),
        ("Continente", "Aveiro", "Águeda", 2012.0, 7.0, "Ofensa simples"),
        ("continente", "Lisboa", "Lisboa ", 2011.0, 100.0, "Furto em residência"),
        ("Continente", "Évora", "Evora", 2012.0, None, "Furto em residência"),
        ("Continente", "N.E.", "N.E.", 2011.0, 5.0, "Furto em residência"),
        ("Continente", "Faro", "Nenhures", 2011.0, 3.0, "Ofensa simples"),
        ("Madeira", "Madeira", "Funchal", 2013.0, 9.0, None)],
    "geography": [
        ("01", "Aveiro", "0101", "Águeda", "010101", "Alfa", 12.34),
        ("01", "Aveiro", "0101", "Águeda", "010102", "Beta", 7.13),
        ("07", "Évora", "0705", "Évora", None, None, None),
        ("11", "Lisboa", "1106", "Lisboa", "110601", "Gama", 2.5)],
    "dim_year": [(1, 2011), (2, 2012), (3, 2013), (4, 2030), (5, 2040)],
    "dim_crime": [(1, "Património", "Furto", "Furto em residência"),
                  (2, "Pessoas", "Ofensa", "Ofensa simples")],
    "dim_indicator": [(1, "Area", "Área total"), (2, "Desemp", "Taxa de desemprego")],
    "dim_municipality": [
        (1, "0101", "Aveiro", "Águeda", 19.47), (2, "0705", "Évora", "Évora", None),
        (3, "1106", "Lisboa", "Lisboa", 2.5), (4, "9999", "N.E.", "N.E.", 0.0)],
    "dim_parish": [
        (1, 2, None, None, None), (2, 1, "010101", "Alfa", 12.34),
        (3, 1, "010102", "Beta", 7.13), (4, 3, "110601", "Gama", 2.5)],
    "dim_post": [
        (1, "P01", "010101", "Rural", "Aveiro", "D1", "Posto A", -8.44, 40.57),
        (2, "P01", "010102", "Rural", "Aveiro", "D1", "Posto A", -8.44, 40.57),
        (3, "P02", "110601", "Urbana", "Lisboa", "D2", "Posto B", -9.14, 38.72)],
    "dim_land_class": [(1, "Floresta"), (2, "Urbano")],
    "fact_land_use": [(2, 1, 1, 3.75), (2, 2, 2, 0.5), (4, 2, 1, 2.0)],
    "fact_crime": [(1, 1, 1, 12), (1, 2, 2, None), (1, 3, 1, 100), (2, 1, 2, 7)],
    "fact_demography": [(1, 1, 1, 99.0), (1, 2, 1, 1307.0), (1, 3, 1, 85.0), (2, 1, 1, 10.1)],
    "fact_security": [
        (2, 1, 1, 1000, 81.04, 10.0), (2, 1, 4, 1101, 89.22, 9.08),
        (2, 1, 5, 1200, 97.24, 8.33), (3, 2, 1, 500, 70.13, 20.0),
        (3, 2, 4, 450, 63.11, 22.22), (3, 2, 5, None, None, None),
        (4, 3, 1, 3000, 1200.0, 8.33), (4, 3, 4, 3000, 1200.0, 8.33),
        (4, 3, 5, 2500, 1000.0, 10.0)],
}


def write_inputs(spark, folder: str, inputs: dict) -> str:
    for name, rows in inputs.items():
        spark.createDataFrame(rows, INPUT_SCHEMAS[name]).coalesce(1) \
            .write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def golden_dir(spark, scratch):
    return write_inputs(spark, f"{scratch}/golden-{uuid.uuid4().hex}", INPUTS)


@pytest.mark.parametrize("table", sorted(EXPECTED))
def test_golden_table(spark, golden_dir, table):
    df = getattr(jobs, table)(spark, golden_dir)
    assert_same_rows(df.collect(), EXPECTED[table], table)


def test_golden_load_is_valid_and_published(spark, golden_dir, scratch):
    from regiostat.plans.warehouse import published_tables, run_load

    root = f"{scratch}/golden-load-{uuid.uuid4().hex}"
    report = {r["table_name"]: r for r in run_load(spark, golden_dir, root=root).collect()}
    assert len(report) == 14
    assert all(r["violations"] == 0 for r in report.values())
    assert all(r["published"] for r in report.values())
    assert report["fact_security"]["rows"] == 9
    assert published_tables(spark, root) is not None
