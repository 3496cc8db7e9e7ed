"""Reports over a few made-up places, against rows worked out by hand."""

from __future__ import annotations

import pytest

from regiostat import jobs
from regiostat.plans import crime, population
from tests.compare import assert_same_rows
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def places(spark):
    """Two districts; the last municipality has no name, one fact row has no year."""
    make = spark.createDataFrame
    return {
        "municipality": make([(1, "0101", "D1", "A"), (2, "0102", "D1", "B"), (3, "0201", "D2", None)],
                             "mun_sk int, mun_code string, district string, municipality string"),
        "year": make([(1, 2010), (2, 2011), (3, 2012), (4, 2014)], "year_sk int, year int"),
        "crime": make([(1, "theft"), (2, "fire")], "crime_sk int, crime_class string"),
        "fact": make([(1, 1, 1, 10), (1, 1, 2, 15), (2, 1, 2, 5), (1, 1, 3, 3), (1, 2, 2, None),
                      (1, 3, 2, 0), (1, 3, 3, 4), (1, 3, 4, 2), (1, 1, None, 99)],
                     "crime_sk int, mun_sk int, year_sk int, events int"),
        "population": make([("010101", "p", 2011, 1000), ("010102", "q", 2011, 1000),
                            ("0101", "ALL", 2011, 9999), ("010201", "r", 2011, 0),
                            ("010101", "p", 2030, 1100), ("010102", "q", 2030, 900),
                            ("010201", "r", 2030, 50), ("010101", "p", 2040, 900),
                            ("010102", "q", 2040, None)],
                           "geo_code string, name string, year int, population int"),
    }


def test_crime_rates_and_their_leaders(places):
    rates = crime.crime_rate_per_1000(places["fact"], places["municipality"], places["year"],
                                      places["population"])
    assert_same_rows(rates.collect(), [
        ("0101", 2010, 10, 2000, 5.0), ("0101", 2011, 20, 2000, 10.0), ("0101", 2012, 3, 2000, 1.5),
        ("0102", 2011, 0, 0, None), ("0201", 2011, 0, None, None), ("0201", 2012, 4, None, None),
        ("0201", 2014, 2, None, None)])
    assert_same_rows(crime.top_municipalities_by_crime_rate(rates).collect(), [
        (2010, 1, "0101", 5.0, 10), (2011, 1, "0101", 10.0, 20), (2012, 1, "0101", 1.5, 3)])


def test_trend_skips_gaps_and_zero_years(places):
    got = crime.crime_trend_yoy(places["fact"], places["crime"], places["municipality"], places["year"])
    assert_same_rows(got.collect(), [
        ("0101", "theft", 2010, 10, None, None), ("0101", "theft", 2011, 15, 10, 50.0),
        ("0101", "theft", 2012, 3, 15, -80.0), ("0101", "fire", 2011, 5, None, None),
        ("0102", "theft", 2011, 0, None, None), ("0201", "theft", 2011, 0, None, None),
        ("0201", "theft", 2012, 4, 0, None), ("0201", "theft", 2014, 2, None, None)])


def test_district_totals_and_class_shares(places):
    got = crime.district_crime_rollup(places["fact"], places["municipality"], places["year"])
    assert_same_rows(got.collect(), [
        *[("all", None, None, y, n) for y, n in ((2010, 10), (2011, 20), (2012, 7), (2014, 2))],
        *[("district", "D1", None, y, n) for y, n in ((2010, 10), (2011, 20), (2012, 3))],
        *[("municipality", "D1", "A", y, n) for y, n in ((2010, 10), (2011, 20), (2012, 3))],
        ("municipality", "D1", "B", 2011, 0),
        *[(level, "D2", None, y, n) for level in ("district", "municipality")
          for y, n in ((2011, 0), (2012, 4), (2014, 2))]])
    got = crime.crime_class_share(places["fact"], places["crime"], places["municipality"], places["year"])
    assert_same_rows(got.collect(), [
        ("D1", 2010, "theft", 10, 1.0), ("D1", 2011, "theft", 15, 0.75), ("D1", 2011, "fire", 5, 0.25),
        ("D1", 2012, "theft", 3, 1.0), ("D2", 2011, "theft", 0, None), ("D2", 2012, "theft", 4, 1.0),
        ("D2", 2014, "theft", 2, 1.0)])


def test_population_reports(spark, places):
    people = places["population"]
    assert_same_rows(population.population_forecast_change(people).collect(), [
        ("0101", 2000, 2000, 900, 0.0, -55.0), ("0102", 0, 50, None, None, None)])
    served = spark.createDataFrame([("010101 ",), ("010201",), (None,)], "parish_code string")
    assert_same_rows(population.parishes_without_post(people, served).collect(), [("010102", "q", 1000)])
    areas = spark.createDataFrame([("010101", 10.0), ("010102", 20.0), ("010201", 0.0)],
                                  "parish_code string, area double")
    assert_same_rows(population.parish_density_ranking(people, areas).collect(), [
        ("0101", "010101", 1000, 10.0, 100.0, 1), ("0101", "010102", 1000, 20.0, 50.0, 2)])


def test_land_area_of_each_year_is_all_accounted_for(spark, odd_dir):
    got = jobs.land_area_conservation(spark, odd_dir).collect()
    want = duck_for(odd_dir).execute(
        "SELECT year, coalesce(sum(area_km2), 0) FROM land_parcels GROUP BY year").fetchall()
    assert_same_rows([r[:2] for r in got if r["year"] is not None],
                     [r for r in want if r[0] is not None])
    assert all(abs(r["input_km2"] - r["loaded_km2"] - r["difference"]) < 1e-9 for r in got)
