"""Relational helpers and table writers, on small made-up rows."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.operators.relational import (
    add_members, conform_types, filter_folded_equals, filter_known_members, join_fanout,
    join_mixed_numeric, join_on_code_prefix, join_on_name, resolve_dimension_keys, sort_rows,
    sum_to_parent, union_distinct,
)
from regiostat.sources.sinks import (
    append_by_name, append_by_position, current_version, read_versioned, rewrite_table,
    write_version,
)
from tests.compare import assert_same_rows


def test_folded_filters(spark):
    df = spark.createDataFrame([("Area",), ("AREA ",), ("area",), ("Areas",), (None,)], "i string")
    assert filter_folded_equals(df, "i", "Area").count() == 3
    members = spark.createDataFrame([("0101",), ("9999",), ("9999 ",), (None,)], "c string")
    assert [r[0] for r in filter_known_members(members, "c", "9999").collect()] == ["0101"]


def test_name_and_prefix_joins_keep_unmatched_rows(spark):
    left = spark.createDataFrame([("Évora",), ("Nenhures",), (None,)], "m string")
    right = spark.createDataFrame([("EVORA ", "Alentejo")], "name string, region string")
    got = join_on_name(left, right, "m", "name", ["region"]).collect()
    assert_same_rows(got, [("Évora", "Alentejo"), ("Nenhures", None), (None, None)], "names")

    parents = spark.createDataFrame([("0101",), ("0705",)], "code string")
    children = spark.createDataFrame([("010101",), ("010102",), ("0101",), ("101",)],
                                     "child string")
    got = join_on_code_prefix(parents, children, "code", "child", 4, ["child"]).collect()
    assert_same_rows(got, [("0101", "010101"), ("0101", "010102"), ("0705", None)], "prefix")


def test_numeric_and_fanout_joins(spark):
    facts = spark.createDataFrame([(2011.0,), (2011.5,), (None,)], "y double")
    years = spark.createDataFrame([(1, 2011)], "year_sk int, year int")
    got = join_mixed_numeric(facts, years, "y", "year", ["year_sk"]).collect()
    assert_same_rows(got, [(2011.0, 1), (2011.5, None), (None, None)], "years")

    pop = spark.createDataFrame([("p1",), ("p2",)], "code string")
    posts = spark.createDataFrame([("p1", 1), ("p1", 2)], "code string, post int")
    staff = spark.createDataFrame([("p1", "10"), ("p1", "12")], "code string, head string")
    got = join_fanout(pop, "code", (posts, "code", ["post"]), (staff, "code", ["head"]))
    assert got.where(F.col("code") == "p1").count() == 4
    assert got.where(F.col("code") == "p2").count() == 1


def test_star_join_sums_and_unions(spark):
    rows = spark.createDataFrame([("a", 1.25), ("b", 2.5), ("z", 1.0)], "k string, v double")
    dim = spark.createDataFrame([(7, "a"), (8, "b")], "sk int, k string")
    keyed = resolve_dimension_keys(rows, (F.col("k"), dim, F.col("k"), "sk"))
    assert sorted((r["k"], r["sk"]) for r in keyed.collect()) == [("a", 7), ("b", 8), ("z", None)]
    sums = sum_to_parent(keyed, ["sk"], "v", exact_scale=2).collect()
    assert_same_rows(sums, [(7, 1.25), (8, 2.5), (None, 1.0)], "sums")
    u = union_distinct(rows, rows.limit(1), spark.createDataFrame([("q", 0.0)], rows.schema))
    assert u.count() == 4
    added = add_members(rows, [("A ", 1.25), ("y", 3.0)], ["k"])
    assert added.count() == 4
    ordered = sort_rows(spark.createDataFrame([("b",), (None,), ("a",)], "k string"), ["k"])
    assert [r[0] for r in ordered.collect()] == [None, "a", "b"]


def test_conform_types_matches_by_position_and_truncates(spark):
    df = spark.createDataFrame([("x", 2.7, "12"), ("y", -2.7, None)], "a string, b double, c string")
    target = T.StructType([T.StructField("name", T.StringType()),
                           T.StructField("count", T.IntegerType()),
                           T.StructField("value", T.DoubleType())])
    got = conform_types(df, target)
    assert got.columns == ["name", "count", "value"]
    assert [tuple(r) for r in got.collect()] == [("x", 2, 12.0), ("y", -2, None)]
    with pytest.raises(ValueError):
        conform_types(df.select("a"), target)


def test_appends_and_versioned_rewrite(spark, scratch):
    root = f"{scratch}/sinks-{uuid.uuid4().hex}"
    schema = T.StructType([T.StructField("sk", T.IntegerType()),
                           T.StructField("name", T.StringType()),
                           T.StructField("area", T.DoubleType())])
    rows = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "whatever string, other double")
    append_by_position(rows, f"{root}/t", schema, skip=("sk",))
    append_by_name(spark.createDataFrame([(3.5, "c")], "x double, y string"), f"{root}/t",
                   ["area", "name"], schema)
    table = spark.read.parquet(f"{root}/t")
    assert_same_rows(table.select("name", "area").collect(),
                     [("a", 1.0), ("b", 2.0), ("c", 3.5)], "appends")

    first = write_version(table.select("name", "area"), f"{root}/v")
    second = rewrite_table(spark, f"{root}/v", lambda df: df.where(F.col("area") > 1.5))
    assert first != second and current_version(spark, f"{root}/v") == second
    assert read_versioned(spark, f"{root}/v").count() == 2
    assert spark.read.parquet(first).count() == 3
