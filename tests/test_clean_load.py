"""Publishing from faulty inputs, concurrent rewrites, and figures read from sheets.

All rows are made up for the tests.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from regiostat.operators.checks import link_counts
from regiostat.plans import clean_load, facts, land, sheets
from regiostat.plans.warehouse import published_tables, read_published
from regiostat.sources import sinks
from tests.compare import assert_same_rows
from tests.test_golden_warehouse import INPUTS, write_inputs


def aside(df):
    return sorted(((r["table_name"], r["reason"], r["rows"]) for r in df.collect()))


def test_faulty_rows_are_set_aside_and_the_rest_is_published(spark, scratch):
    folder = f"{scratch}/clean-{uuid.uuid4().hex}"
    faulty = dict(INPUTS)
    # Parish 010102 has no people in 2011; 110601 an unreadable headcount; 999999 no parish.
    faulty["parish_population"] = [
        ("10101", "Alfa", 1000.9, 1100.5, 1200.4), ("10102", "Beta", 0.0, 450.49, None),
        ("110601", "Gama", 3000.0, 2999.5, 2500.0)]
    faulty["police_staffing"] = [
        *INPUTS["police_staffing"][:2],
        ("110601", "Urbana", "Lisboa " * 50, "D2", "Posto B", "P02", "about 25", -9.14, 38.72)]
    faulty["crime_counts"] = [*INPUTS["crime_counts"], INPUTS["crime_counts"][0]]
    faulty["land_parcels"] = [*INPUTS["land_parcels"],
                              ("999999", "Urbano", 7.0, 700.0, 2011.0, INPUTS["land_parcels"][0][5])]
    base = write_inputs(spark, f"{folder}/in", faulty)
    root = f"{folder}/out"
    found = aside(clean_load.publish_clean(spark, base, root))
    assert found == [("fact_crime", "duplicate_key", 2), ("fact_land_use", "null_key", 1),
                     ("fact_security", "bad_value", 1), ("fact_security", "bad_value", 1),
                     ("fact_security", "bad_value", 1), ("fact_security", "bad_value", 1)]
    published = read_published(spark, root, "fact_security")
    assert published.where("population is null").count() == 1  # Beta in 2040
    assert published.count() == 5
    assert read_published(spark, root, "fact_crime").count() == 3
    assert read_published(spark, root, "dim_post").agg(F.max(F.length("command"))).first()[0] == 255
    kept = read_published(spark, root, "quarantine").where("table_name = 'fact_security'")
    assert kept.where("measures['headcount'] = 'about 25'").count() == 3
    lost = read_published(spark, root, "quarantine").where("table_name = 'fact_land_use'").first()
    assert (lost["key_1"], lost["measures"]["area_km2"]) == (None, "7.0")


def test_a_failed_load_leaves_the_last_version(spark, scratch, monkeypatch):
    folder = f"{scratch}/clean-{uuid.uuid4().hex}"
    base = write_inputs(spark, f"{folder}/in", INPUTS)
    clean_load.publish_clean(spark, base, f"{folder}/out")
    before = published_tables(spark, f"{folder}/out")
    assert len(before) == 12

    def fail(*args):
        raise OSError("made up")

    monkeypatch.setattr(facts, "security_rows", fail)
    with pytest.raises(OSError):
        clean_load.publish_clean(spark, base, f"{folder}/out")
    assert published_tables(spark, f"{folder}/out") == before


def test_concurrent_rewrites_are_both_kept(spark, scratch):
    root = f"{scratch}/versions-{uuid.uuid4().hex}"
    rows = [("10101", 1.0, 5.0), ("101 ", None, 7.0), ("110601", 2.5, None), (None, 3.0, 1.0)]
    first = sinks.write_version(
        spark.createDataFrame(rows, "parish_code string, area_km2 double, area_ha double"), root)
    start = sinks.newest_version(spark, root)
    with ThreadPoolExecutor(max_workers=2) as pool:
        for done in [pool.submit(sinks.rewrite_table, spark, root, r, start)
                     for r in (land.repair_codes, land.repair_hectares)]:
            done.result()
    want = [("010101", 1.0, 100.0), ("0101 ", None, 7.0), ("110601", 2.5, 250.0), (None, 3.0, 300.0)]
    assert_same_rows([tuple(r) for r in sinks.read_versioned(spark, root).collect()], want)
    assert sinks.newest_version(spark, root)[0] == 3
    sinks.remove_replaced(spark, root)
    assert_same_rows([tuple(r) for r in sinks.read_versioned(spark, root).collect()], want)
    files, path = sinks._file_system(spark, first)
    assert not files.exists(path)
    left = {s.getPath().getName()[:5] for s in files.listStatus(path.getParent())}
    assert len([s for s in files.listStatus(path.getParent()) if s.getPath().getName()[:4] == "data"]) == 1
    assert left <= {"data-", "_vers", "_pend"}


def test_sheet_numbers(spark, scratch):
    header = [("b", "s", 1, 1, "Ano"), ("b", "s", 1, 2, None)]
    values = ["12", " -3,5 ", "1.234", "-", " ", None, "", "1.2.3", "n/a", "+4", ".5", "1\n", "٣"]
    cells = spark.createDataFrame(
        header + [("b", "s", i, 1 + i % 3, v) for i, v in enumerate(values, 2)],
        "workbook string, sheet string, row_no long, col_no int, value string")
    numbers, other = sheets.write_sheet_numbers(cells, f"{scratch}/numbers-{uuid.uuid4().hex}")
    assert sorted((r["row_no"], r["header"], r["number"]) for r in numbers.collect()) == [
        (2, None, 12.0), (3, "Ano", -3.5), (4, None, 1.234)]
    assert {r["value"] for r in other.collect()} == {"1.2.3", "n/a", "+4", ".5", "1\n", "٣"}


def test_link_counts_of_several_keys(spark):
    child = spark.createDataFrame([(1, 5), (1, None), (2, 6), (3, 5)], "a int, b int")
    one = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    two = spark.createDataFrame([(6,)], "k int")
    got = {r["column_name"]: (r["orphans"], r["null_keys"])
           for r in link_counts(child, {"a": (one, "k"), "b": (two, "k")}).collect()}
    assert got == {"a": (1, 0), "b": (2, 1)}
