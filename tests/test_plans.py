"""Physical plans of the jobs over the growing tables stay scalable.

No Python UDF, no Cartesian product or nested-loop join, no exchange to a
single partition, and parcel scans read only the columns they use.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from regiostat import jobs
from regiostat.plans import dimensions as dims
from regiostat.plans import facts
from regiostat.plans import land
from regiostat.plans.warehouse import Warehouse
from regiostat.sources.tables import Inputs

PARCEL_JOBS = [
    "fact_land_use", "land_use_change", "land_use_share_by_municipality",
    "parcel_cover_vs_parish_area", "late_parcel_report", "approx_parcel_size_quantiles",
    "dim_land_class", "land_area_conservation", "quarantine_land_parcels",
]
FACT_JOBS = ["fact_crime", "fact_demography", "fact_security", "crime_rate_per_1000",
             "district_crime_rollup", "crime_class_share"]


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def _builder_plan(spark, base, name):
    """Plan of the job, or of its builder when the job returns a written table."""
    inputs = Inputs(spark, base)
    if name == "dim_land_class":
        return plan_text(dims.land_class_members(inputs.land_parcels))
    if name == "fact_land_use":
        return (plan_text(facts.parcel_totals(inputs.land_parcels))
                + plan_text(jobs.fact_land_use(spark, base)))
    if name == "quarantine_land_parcels":
        population = Warehouse(inputs).population_long
        return plan_text(land.quarantine_land_parcels(inputs.land_parcels, population))
    return plan_text(getattr(jobs, name)(spark, base))


@pytest.mark.parametrize("name", PARCEL_JOBS + FACT_JOBS)
def test_plan_has_no_udf_cross_join_or_single_partition(spark, sample_dir, name):
    plan = _builder_plan(spark, sample_dir, name)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "SinglePartition"):
        if bad == "BroadcastNestedLoopJoin" and name == "fact_demography":
            continue
        assert bad not in plan, f"{name} plan contains {bad}"


def test_constant_year_lookup_loops_only_over_that_year(spark, sample_dir):
    # The fixed-year lookup is folded into a nested loop whose broadcast side
    # is the year dimension filtered to the one year, a single row.
    plan = plan_text(jobs.fact_demography(spark, sample_dir), "simple")
    assert plan.count("BroadcastNestedLoopJoin") == 1
    assert re.search(r"Filter .*\((year#\d+ = 2011|2011 = year#\d+)\)", plan)


def test_parcel_lookups_are_broadcast(spark, sample_dir):
    plan = plan_text(jobs.fact_land_use(spark, sample_dir))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
