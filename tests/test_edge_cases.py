"""One change to the golden inputs at a time, and what the load must do about it.

All rows are made up for the test (see test_golden_warehouse).
"""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from regiostat import jobs
from regiostat.plans.warehouse import run_load
from tests.test_golden_warehouse import INPUTS, write_inputs


def _with(**changes):
    return {**INPUTS, **changes}


def _folder(spark, scratch, inputs):
    return write_inputs(spark, f"{scratch}/edge-{uuid.uuid4().hex}", inputs)


def _report(spark, scratch, base):
    root = f"{scratch}/edge-load-{uuid.uuid4().hex}"
    return {r["table_name"]: (r["rows"], r["violations"], r["published"])
            for r in run_load(spark, base, root=root).collect()}


def test_short_population_code_is_padded_but_not_a_parish(spark, scratch):
    base = _folder(spark, scratch, _with(parish_population=INPUTS["parish_population"] + [
        ("101", "Delta", 10.0, 10.0, 10.0)]))
    codes = {r["geo_code"] for r in jobs.population_long(spark, base).collect()}
    assert "0101" in codes
    assert "0101" not in {r["parish_code"] for r in jobs.geography(spark, base).collect()}
    report = _report(spark, scratch, base)
    assert report["fact_security"][1] > 0 and not report["fact_security"][2]


def test_census_fractions_leave_two_equal_rows_and_a_duplicate_key(spark, scratch):
    rows = list(INPUTS["parish_population"])
    rows[1] = ("010101", "Alfa", 1000.1, 1100.5, 1200.4)
    base = _folder(spark, scratch, _with(parish_population=rows))
    alfa_2011 = [r for r in jobs.population_long(spark, base).collect()
                 if r["geo_code"] == "010101" and r["year"] == 2011]
    assert [r["population"] for r in alfa_2011] == [1000, 1000]
    assert _report(spark, scratch, base)["fact_security"][1] > 0


def test_second_post_multiplies_security_rows(spark, scratch):
    staffing = INPUTS["police_staffing"] + [
        ("010101", "Rural", "Aveiro", "D9", "Posto C", "P03", "4", -8.4, 40.5)]
    base = _folder(spark, scratch, _with(police_staffing=staffing))
    rows = jobs.fact_security(spark, base).where(F.col("parish_sk") == 2).collect()
    assert len(rows) == 12  # two posts times two staffing rows, three years
    assert _report(spark, scratch, base)["fact_security"][1] > 0


def test_zero_rounded_area_stops_the_security_fact(spark, scratch):
    areas = [("010101", 0.004), ("010102", 7.126), ("110601", 2.5)]
    base = _folder(spark, scratch, _with(parish_areas=areas))
    with pytest.raises(PySparkException):
        jobs.fact_security(spark, base).collect()


def test_shared_description_doubles_crime_rows_without_a_key_violation(spark, scratch):
    catalog = [("Património", "Furto", "F1", "Furto em residência", "C1"),
               ("Pessoas", "Ofensa", "O1", "Furto em residência", "C2")]
    base = _folder(spark, scratch, _with(crime_catalog=catalog))
    assert jobs.fact_crime(spark, base).count() == 8
    pk = {r["table_name"]: r for r in jobs.check_primary_keys(spark, base).collect()}
    assert pk["dim_crime"]["duplicate_key_rows"] == 0
    fanout = [r for r in jobs.check_lookup_fanout(spark, base).collect()
              if r["lookup"] == "crime_description"]
    assert [(r["lookup_value"], r["members"]) for r in fanout] == [("Furto em residência", 2)]


def test_name_in_two_districts_duplicates_municipality_and_parishes(spark, scratch):
    crimes = INPUTS["crime_counts"] + [("Açores", "Ilha", "LISBOA", 2011.0, 1.0, "C1")]
    base = _folder(spark, scratch, _with(crime_counts=crimes))
    lisbon = [r for r in jobs.dim_municipality(spark, base).collect() if r["mun_code"] == "1106"]
    assert len(lisbon) == 2
    gama = [r for r in jobs.dim_parish(spark, base).collect() if r["parish_code"] == "110601"]
    assert len(gama) == 4


def test_missing_census_year_leaves_null_year_keys(spark, scratch):
    crimes = [r for r in INPUTS["crime_counts"] if r[3] != 2011.0]
    base = _folder(spark, scratch, _with(crime_counts=crimes))
    assert 2011 not in {r["year"] for r in jobs.dim_year(spark, base).collect()}
    report = _report(spark, scratch, base)
    for fact in ("fact_security", "fact_demography", "fact_land_use"):
        assert report[fact][1] > 0


def test_unknown_land_year_and_unrepaired_code_give_null_keys(spark, scratch):
    parcels = INPUTS["land_parcels"] + [
        ("010101", "Urbano", 1.0, 100.0, 1990.0, INPUTS["land_parcels"][0][5]),
        ("10101", "URBANO ", 1.0, 100.0, 2011.0, INPUTS["land_parcels"][0][5])]
    base = _folder(spark, scratch, _with(land_parcels=parcels))
    assert jobs.dim_land_class(spark, base).count() == 2
    facts = jobs.fact_land_use(spark, base).collect()
    assert any(r["year_sk"] is None for r in facts)
    assert any(r["parish_sk"] is None for r in facts)
    assert _report(spark, scratch, base)["fact_land_use"][1] > 0


def test_overlong_code_is_a_width_violation(spark, scratch):
    base = _folder(spark, scratch, _with(parish_population=INPUTS["parish_population"] + [
        ("0101011", "Longa", 1.0, 1.0, 1.0)]))
    widths = {(r["table_name"], r["column_name"]): r["violations"]
              for r in jobs.check_lengths(spark, base).collect()}
    assert widths[("parish_population", "geo_code")] == 1
    report = _report(spark, scratch, base)
    assert report["geography"][1] > 0 and not report["geography"][2]
