"""Every job with reference SQL returns the same rows as that SQL (run in DuckDB)."""

from __future__ import annotations

import pytest

from regiostat import jobs
from regiostat.oracles import oracle_queries
from tests.compare import assert_same_rows
from tests.conftest import duck_for

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, base)
    expected = duck_for(base).execute(oracle_queries()[name]).fetchall()
    assert_same_rows(df.collect(), expected, f"{name} on {folder}")
