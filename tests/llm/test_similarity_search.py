"""The dual-tree search against every inner product, and its bounds on clustered rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from regiostat.llm import similarity_search as search


def brute(rows, k, scale):
    whole = []
    for number, vector in rows:
        if number is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole.append((number, [math.floor(x * scale) for x in vector]))
    out = []
    for i, (query, a) in enumerate(whole):
        if query % 5 == 0:
            others = sorted((-sum(x * y for x, y in zip(a, b)), number)
                            for j, (number, b) in enumerate(whole) if j != i)
            out += [(query, place, number, -score)
                    for place, (score, number) in enumerate(others[:k], 1)]
    return sorted(out)


def found(spark, rows, k=5, scale=256.0):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = search.largest_products(df, F.col("vec_id") % 5 == 0, k, scale)
    return sorted(tuple(r) for r in got.collect())


def clustered(n, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    rows = centres[rng.integers(0, 6, n)] + 0.02 * rng.normal(size=(n, 8))
    return [(int(i), rows[i].tolist()) for i in range(n)]


@pytest.mark.parametrize("block", [20, 8192])
def test_equals_every_product(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_ROWS", block)
    rows = clustered(300, seed=1)
    rows += [(1000 + i, rows[5][1]) for i in range(120)]  # copies of a query's vector
    rows += [(10, rows[7][1]), (10, rows[7][1]), (0, [1.0]), (2001, []), (2005, [0.0] * 8)]
    assert found(spark, rows) == brute(rows, 5, 256.0)


def test_queries_meet_all_rows_when_tasks_are_not_merged(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_ROWS", 20)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        rows = clustered(300, seed=2)
        assert found(spark, rows) == brute(rows, 5, 256.0)
    finally:
        spark.conf.set(merging, before)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, None), (2, [nan, 1.0]), (3, [inf, 1.0]), (5, [None, 1.0]),
            (None, [1.0, 1.0]), (6, [-0.001, 0.5]), (10, [1.0, 2.0])]
    assert found(spark, rows) == brute(rows, 5, 256.0)
    assert found(spark, rows[:1]) == []
    assert found(spark, []) == []
    assert found(spark, [(0, [1e300]), (5, [2.0]), (6, [3.0])]) == [(5, 1, 6, 512 * 768)]


def test_far_groups_are_dropped():
    rng = np.random.default_rng(3)
    rows = np.repeat(np.eye(16) * 1000, 20, axis=0) + rng.normal(size=(320, 16))
    tree = search.Tree(rows.round(), 16)
    leaf = tree.nearest(rows)
    gap = np.linalg.norm(rows - tree.centres[leaf], axis=1)
    radius = np.array([gap[leaf == i].max() for i in range(16)])
    left = tree.pairs(radius, radius, np.full(16, 900_000.0))
    assert sorted(map(tuple, left)) == [(i, i) for i in range(16)]
    assert len(tree.pairs(radius, radius, np.full(16, -np.inf))) == 256
