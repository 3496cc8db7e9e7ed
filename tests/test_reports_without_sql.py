"""Jobs whose results plain SQL cannot state exactly, checked by their guarantees."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from regiostat import jobs
from tests.conftest import duck_for

FOLDERS = ["sample_dir", "odd_dir"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_lie_within_the_rank_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {(r["land_class_key"], r["year"]): r
           for r in jobs.approx_parcel_size_quantiles(spark, base).collect()}
    rows = duck_for(base).execute(
        "SELECT lower(rtrim(land_class)), year, list_sort(list(area_km2) FILTER "
        "(WHERE area_km2 IS NOT NULL)) FROM land_parcels GROUP BY 1, 2").fetchall()
    assert len(rows) == len(got)
    for key, year, values in rows:
        values = values or []
        r = got[(key, year)]
        n = len(values)
        assert r["parcels"] == n
        for q, p in ((0.5, r["p50_km2"]), (0.9, r["p90_km2"])):
            if n == 0:
                assert p is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == p]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_parishes_are_the_most_frequent(spark, request, folder):
    base = request.getfixturevalue(folder)
    con = duck_for(base)
    total = con.execute("SELECT count(*) FROM land_parcels").fetchone()[0]
    true = dict(con.execute("SELECT parish_code, count(*) FROM land_parcels "
                            "WHERE parish_code IS NOT NULL GROUP BY 1").fetchall())
    got = jobs.approx_top_parishes(spark, base).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, min(20, len(true)) + 1))
    for r in got:
        assert abs(r["approx_rows"] - true[r["parish_code"]]) <= 0.001 * total
    twentieth = sorted(true.values(), reverse=True)[min(20, len(true)) - 1]
    must = {c for c, n in true.items() if n > twentieth + 0.002 * total}
    assert must <= {r["parish_code"] for r in got}
    assert got[0]["parish_code"] == max(true, key=true.get)


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_sample_is_a_repeatable_bounded_subsample(spark, request, folder):
    base = request.getfixturevalue(folder)
    parcels = spark.read.parquet(f"{base}/land_parcels.parquet")
    first = jobs.parcel_audit_sample(spark, base)
    second = jobs.parcel_audit_sample(spark, base)
    n, k = parcels.count(), first.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert first.exceptAll(parcels).count() == 0
    assert sorted(map(tuple, first.collect()), key=repr) == \
        sorted(map(tuple, second.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_service_areas_match_union_find(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = duck_for(base).execute(
        "SELECT rtrim(parish_code), post_code FROM police_staffing").fetchall()
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    nodes = set()
    for parish, post in rows:
        if parish is not None:
            nodes.add(("parish", parish))
            find(("parish", parish))
        if post is not None:
            nodes.add(("post", post))
            find(("post", post))
        if parish is not None and post is not None:
            a, b = find(("parish", parish)), find(("post", post))
            if a != b:
                parent[a] = b
    groups: dict = {}
    for node in nodes:
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        parishes = sorted(c for t, c in members if t == "parish")
        posts = [c for t, c in members if t == "post"]
        for t, c in members:
            want[(t, c)] = (parishes[0] if parishes else None, len(parishes), len(posts))
    got = {(r["node_type"], r["node"]): (r["component"], r["parishes"], r["posts"])
           for r in jobs.post_service_areas(spark, base).collect()}
    assert got == want


def test_geospatial_model_labels_follow_the_scores(spark, sample_dir):
    df = jobs.geospatial_model(spark, sample_dir)
    rows = df.collect()
    assert rows
    assert df.select("mun_code", "year").distinct().count() == len(rows)
    for r in rows:
        if r["cluster"] is None:
            continue
        hi, lag_hi = r["rate_z"] >= 0, r["lag_z"] >= 0
        assert r["cluster"] == {(True, True): "high-high", (False, False): "low-low",
                                (True, False): "high-low", (False, True): "low-high"}[
            (hi, lag_hi)]
        assert r["neighbours"] > 0
    per_year = df.groupBy("year").agg(F.avg("rate_z").alias("m")).collect()
    assert all(abs(r["m"]) < 1e-3 for r in per_year)
