"""The versioned load: all-or-nothing publishing, no-op reruns, resumed loads."""

from __future__ import annotations

import uuid

import pytest

from regiostat.plans.warehouse import (
    TABLES, closure, published_tables, read_published, run_load,
)
from tests.compare import assert_same_rows
from tests.test_golden_warehouse import INPUTS, write_inputs


class Stop(Exception):
    pass


def _report(df):
    return {r["table_name"]: (r["rows"], r["violations"], r["published"]) for r in df.collect()}


@pytest.fixture()
def folder(scratch):
    return f"{scratch}/load-{uuid.uuid4().hex}"


def test_invalid_load_publishes_nothing_and_keeps_previous_version(spark, folder):
    good = write_inputs(spark, f"{folder}/good", INPUTS)
    root = f"{folder}/warehouse"
    run_load(spark, good, root=root)
    first = published_tables(spark, root)
    assert first is not None

    # Without the staffing row of parish 110601 its security rows get a null post key.
    broken = dict(INPUTS, police_staffing=INPUTS["police_staffing"][:2])
    bad = write_inputs(spark, f"{folder}/bad", broken)
    report = _report(run_load(spark, bad, root=root))
    assert report["fact_security"][1] > 0
    assert not any(published for _, _, published in report.values())
    assert published_tables(spark, root) == first
    assert read_published(spark, root, "dim_post").count() == 3


def test_rerun_after_success_changes_nothing(spark, folder):
    good = write_inputs(spark, f"{folder}/good", INPUTS)
    root = f"{folder}/warehouse"
    first = _report(run_load(spark, good, root=root))
    tables = published_tables(spark, root)
    second = _report(run_load(spark, good, root=root))
    assert first == second
    assert published_tables(spark, root) == tables


@pytest.mark.parametrize("stop_after", [1, 5, 9, 13])
def test_interrupted_load_resumes_to_the_same_tables(spark, folder, stop_after):
    good = write_inputs(spark, f"{folder}/good", INPUTS)
    clean_root = f"{folder}/clean"
    clean = _report(run_load(spark, good, root=clean_root))

    root = f"{folder}/resumed"
    finished = []

    def stop(name):
        finished.append(name)
        if len(finished) >= stop_after:
            raise Stop(name)

    with pytest.raises(Stop):
        run_load(spark, good, root=root, on_step=stop)
    assert published_tables(spark, root) is None
    resumed = _report(run_load(spark, good, root=root))
    assert resumed == clean
    for table in TABLES:
        assert_same_rows(read_published(spark, root, table).collect(),
                         read_published(spark, clean_root, table).collect(), table)


def test_reports_can_read_the_published_warehouse(spark, folder):
    from regiostat.plans import crime
    from regiostat.plans.warehouse import Warehouse

    good = write_inputs(spark, f"{folder}/good", INPUTS)
    root = f"{folder}/warehouse"
    run_load(spark, good, root=root)
    published = Warehouse.published(spark, good, root)
    built = Warehouse(published.inputs)
    for w in (published, built):
        assert w.dim_parish.count() == 4
    rates = [crime.crime_rate_per_1000(w.fact_crime, w.dim_municipality, w.dim_year,
                                       w.population_long).collect() for w in (published, built)]
    assert_same_rows(rates[0], rates[1], "rates")


def test_a_resumed_load_leaves_what_finished_tables_are_built_from():
    done = set(TABLES) - {"fact_crime"}
    assert "parcel_totals" in closure(TABLES)
    assert "parcel_totals" not in closure(TABLES, done.__contains__)
    assert set(closure(TABLES, done.__contains__)) == set(TABLES)
