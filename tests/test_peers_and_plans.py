"""Similar municipalities, staffing plans and nearest posts on small made-up tables."""

from __future__ import annotations

import math

import pytest

from regiostat.plans import outlook, police

RATES = "mun_code string, year int, rate_per_1000 double"
READINGS = "municipality string, mun_code string, indicator string, value double"
SECURITY = "mun_code string, year int, density double, headcount long"


def test_peers_are_the_nearest_by_scaled_features(spark):
    rates = [(c, 2011, r) for c, r in zip("abcdef", (1.0, 2.0, 3.0, 4.0, 5.0, 6.0))]
    rates += [("a", 2012, 50.0), ("g", 2011, None)]
    # "jobs" is far larger than "schools"; scaling makes them count alike.  f lacks both.
    readings = [(None, c, "jobs", 1e6 * x) for c, x in zip("abcde", (1, 1, 2, 5, 5))]
    readings += [(None, c, "Schools ", y) for c, y in zip("abcde", (1.0, 1.0, 1.0, 3.0, 4.0))]
    readings += [(None, c, "flat", 7.0) for c in "abc"]
    security = [(c, 2011, 10.0, 1) for c in "abcdef"]
    got = {r["mun_code"]: r for r in outlook.similar_municipalities(
        spark.createDataFrame(rates, RATES), spark.createDataFrame(readings, READINGS),
        spark.createDataFrame(security, SECURITY), peers=2).collect()}
    assert set(got) == set("abcdef")
    assert got["a"]["peers"] == ["b", "c"] and got["b"]["peers"] == ["a", "c"]
    assert got["d"]["peers"] == ["e", "f"]
    assert got["c"]["peers"] == ["a", "b"]  # equally far: the smaller code first
    assert got["a"]["peer_rate"] == 2.5 and got["a"]["difference"] == -1.5


def test_a_single_municipality_has_no_peers(spark):
    (row,) = outlook.similar_municipalities(
        spark.createDataFrame([("a", 2011, 1.0)], RATES), spark.createDataFrame([], READINGS),
        spark.createDataFrame([], SECURITY)).collect()
    assert tuple(row) == ("a", 1.0, [], None, None)


def test_plan_keeps_the_number_of_officers(spark):
    forecast = spark.createDataFrame(
        [("a", "x", 2030, 10.0), ("a", None, 2030, 10.0), ("b", "x", 2030, 20.0), ("c", "x", 2030, 20.0),
         ("d", "x", 2030, None), ("a", "x", 2040, 0.0)],
        "mun_code string, crime_class string, year int, expected_events double")
    security = spark.createDataFrame(
        [("a", 2030, 1.0, 7), ("b", 2030, 1.0, 0), ("c", 2030, 1.0, 1), ("d", 2030, 1.0, 90),
         ("a", 2040, 1.0, 7)], SECURITY)
    got = sorted(tuple(r) for r in outlook.police_staffing_plan(forecast, security).collect())
    assert got == [("a", 2030, 20.0, 7, 3, -4), ("a", 2040, 0.0, 7, None, None),
                   ("b", 2030, 20.0, 0, 3, 3), ("c", 2030, 20.0, 1, 2, 1)]


def test_nearest_and_serving_posts(spark):
    places = spark.createDataFrame(
        [("p1 ", 0.0, 0.0), ("p1", 0.0, 10.0), ("p2", 50.0, 179.5), ("p3", 95.0, 0.0), (None, 1.0, 1.0)],
        "parish_code string, latitude double, longitude double")
    posts = spark.createDataFrame(
        [("p1", "far", 20.0, 0.0), ("x", "b", 0.0, 11.0), ("x", "a", 0.0, 11.0), ("p2 ", "none", None, 1.0),
         ("x", "c", 50.0, -179.5), ("x", None, 0.0, 0.0)],
        "parish_code string, post_code string, latitude double, longitude double")
    got = {r["parish_code"]: r for r in police.nearest_police_post(places, posts).collect()}
    degree = 6371 * math.pi / 180
    assert set(got) == {"p1", "p2"}
    assert got["p1"]["nearest_post"] == "a"
    assert got["p1"]["nearest_km"] == pytest.approx(degree)
    assert got["p1"]["serving_km"] == pytest.approx(20 * degree)
    assert got["p2"]["nearest_post"] == "c" and got["p2"]["serving_km"] is None
    assert got["p2"]["nearest_km"] < 80
    alone = police.nearest_police_post(places, posts.where("post_code = 'none'")).collect()
    assert {tuple(r)[1:] for r in alone} == {(None, None, None)} and len(alone) == 2
