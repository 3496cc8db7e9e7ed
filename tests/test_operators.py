"""Operators checked against brute-force versions on small, made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from regiostat.functions.numeric import density, headcount_number, rate_per_thousand
from regiostat.functions.text import name_key, restore_leading_zero
from regiostat.operators.checks import foreign_key_counts, length_counts, primary_key_counts
from regiostat.operators.graph import connected_components
from regiostat.operators.keys import surrogate_key
from regiostat.operators.sessions import gap_sessions
from tests.compare import assert_same_rows


# --- text and numbers ---------------------------------------------------------

def test_restore_leading_zero_only_for_lengths_three_and_five(spark):
    rows = [("1",), ("11",), ("101",), ("0101",), ("10101",), ("010101",), (None,), ("101  ",)]
    got = spark.createDataFrame(rows, "c string") \
        .select(restore_leading_zero("c").alias("c")).collect()
    assert [r["c"] for r in got] == ["1", "11", "0101", "0101", "010101", "010101", None,
                                     "0101  "]


def test_name_key_ignores_case_accents_and_trailing_spaces(spark):
    rows = [("Évora",), ("EVORA",), ("evora  ",), ("Águeda",), ("AGUEDA",), (None,)]
    got = spark.createDataFrame(rows, "c string").select(name_key("c").alias("k")).collect()
    assert [r["k"] for r in got] == ["evora", "evora", "evora", "agueda", "agueda", None]


def test_headcount_text_blank_is_zero_and_garbage_raises(spark):
    ok = spark.createDataFrame([(" 12 ",), ("",), ("  ",), (None,), ("7.5",)], "h string")
    assert [r[0] for r in ok.select(headcount_number("h")).collect()] == [12.0, 0.0, 0.0, None,
                                                                          7.5]
    # Texts that a plain cast would accept but that are not staff counts.
    for bad in ["n/d", "NaN", "12d", "1e3"]:
        df = spark.createDataFrame([(bad,)], "h string")
        with pytest.raises(PySparkException):
            df.select(headcount_number("h")).collect()
        assert df.select(headcount_number("h", strict=False)).first()[0] is None


def test_ratios_round_half_away_and_zero_divisor_raises(spark):
    df = spark.createDataFrame([(1000, 12.34, "10")], "p int, a double, h string")
    row = df.select(density(F.col("p"), F.col("a")),
                    rate_per_thousand(headcount_number("h"), F.col("p"))).first()
    assert tuple(row) == (81.04, 10.0)
    zero = spark.createDataFrame([(1000, 0.0)], "p int, a double")
    with pytest.raises(PySparkException):
        zero.select(density(F.col("p"), F.col("a"))).collect()


# --- surrogate keys -----------------------------------------------------------

@pytest.mark.parametrize("num_partitions", [None, 7])
def test_surrogate_keys_follow_the_order_under_any_partitioning(spark, num_partitions):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, "a", "b", "B", "é", "z"]), rnd.randint(0, 40) if rnd.random() > .1
             else None, rnd.random()) for _ in range(3000)]
    df = spark.createDataFrame(rows, "s string, n int, x double").repartition(13)
    keyed = surrogate_key(df, "sk", ["s", "n", "x"],
                          num_partitions=num_partitions).collect()
    assert sorted(r["sk"] for r in keyed) == list(range(1, len(rows) + 1))

    def order(r):
        return ((r["s"] is not None, (r["s"] or "").encode()), (r["n"] is not None, r["n"] or 0),
                r["x"])
    by_key = [(r["s"], r["n"], r["x"]) for r in sorted(keyed, key=lambda r: r["sk"])]
    assert by_key == [(r["s"], r["n"], r["x"]) for r in sorted(keyed, key=order)]


# --- sessions -----------------------------------------------------------------

def _brute_sessions(rows, gap):
    out = []
    by_key: dict = {}
    for key, ts in rows:
        by_key.setdefault(key, []).append(ts)
    for key, times in by_key.items():
        times.sort()
        start = prev = times[0]
        count = 1
        for t in times[1:]:
            if t - prev > gap:
                out.append((key, start, prev, count))
                start, count = t, 0
            count += 1
            prev = t
        out.append((key, start, prev, count))
    return out


def test_gap_sessions_match_brute_force_with_a_hot_key(spark):
    rnd = random.Random(11)
    base = dt.datetime(2015, 1, 1)
    rows = []
    for _ in range(4000):
        # One key gets most rows, so it spans many range partitions.
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None, "c "])
        rows.append((key, base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 20))))
    rows += [("a", base), ("a", base)]  # exact repeats
    rows += [("edge", base), ("edge", base + dt.timedelta(minutes=30)),
             ("edge", base + dt.timedelta(minutes=60, microseconds=1))]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    got = gap_sessions(df, "k", "ts", 30 * 60, bucket_seconds=3600).collect()
    want = _brute_sessions(rows, dt.timedelta(minutes=30))
    assert_same_rows(got, want, "sessions")


# --- connected components -------------------------------------------------------

def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(f"n{rnd.randint(0, 300):03d}", f"n{rnd.randint(0, 300):03d}") for _ in range(250)]
    edges += [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(1200)]  # a long chain
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    members: dict = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = [(n, min(members[find(n)])) for n in nodes]
    df = spark.createDataFrame(edges, "src string, dst string")
    assert_same_rows(connected_components(df).collect(), want, "components")


# --- checks -------------------------------------------------------------------

def test_checks_count_injected_violations(spark):
    child = spark.createDataFrame([(1, 1), (2, None), (2, 9), (None, 1), (3, 1)], "k int, fk int")
    parent = spark.createDataFrame([(1,), (2,)], "pk int")
    pk = primary_key_counts(child, ["k"]).first()
    assert (pk["null_key_rows"], pk["duplicate_key_rows"]) == (1, 2)
    fk = foreign_key_counts(child, "fk", parent, "pk").first()
    assert (fk["orphans"], fk["null_keys"]) == (1, 1)
    texts = spark.createDataFrame([("abcd",), ("abc  ",), (None,), ("ab",)], "c string")
    row = length_counts(texts, {"c": 3}).first()
    assert (row["column_name"], row["declared_width"], row["violations"]) == ("c", 3, 1)


def test_check_rows_name_the_offenders(spark):
    from regiostat.operators.checks import foreign_key_orphans, primary_key_violations

    child = spark.createDataFrame([(1, 1), (2, None), (2, 9), (None, 1), (3, 1)], "k int, fk int")
    parent = spark.createDataFrame([(1,), (2,)], "pk int")
    bad_keys = sorted((r["k"] is None, r["k"] or 0, r["rows"])
                      for r in primary_key_violations(child, ["k"]).collect())
    assert bad_keys == [(False, 2, 2), (True, 0, 1)]
    assert [tuple(r) for r in foreign_key_orphans(child, "fk", parent, "pk")
            .select("k", "fk").collect()] == [(2, 9)]


def test_scratch_paths_are_unique(spark):
    from regiostat.session import new_scratch_path
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")
    assert uuid.UUID(new_scratch_path(spark, "x").rsplit("-", 1)[1])


# --- neighbour search -------------------------------------------------------------

def test_grid_neighbour_pairs_match_all_pairs(spark):
    import math

    from regiostat.plans.geospatial import EARTH_RADIUS_KM, neighbour_pairs

    rnd = random.Random(3)
    points = [(f"m{i:03d}", rnd.uniform(-9.5, -6.2), rnd.uniform(37.0, 42.0)) for i in range(250)]

    def km(a, b):
        la1, lo1, la2, lo2 = map(math.radians, (a[2], a[1], b[2], b[1]))
        h = (math.sin((la2 - la1) / 2) ** 2
             + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2)
        return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))

    want = [(a[0], b[0]) for a in points for b in points if a != b and km(a, b) <= 30.0]
    df = spark.createDataFrame(points, "mun_code string, longitude double, latitude double")
    got = [(r["a"], r["b"]) for r in neighbour_pairs(df, 30.0).collect()]
    assert sorted(got) == sorted(want)
    assert len(want) > 100
