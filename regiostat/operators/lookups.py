"""Lookups: left joins that fetch an attribute or a dimension key.

All of them are equi-joins on plain column expressions (folded names, code
prefixes, widened years, constants), never theta or cross joins, so Spark can
pick a broadcast hash join when the lookup side is small by its size
statistics (``spark.sql.autoBroadcastJoinThreshold``), and adaptive execution
falls back to a shuffle join, with skew splitting, when it is not.  An
unmatched row keeps its place with null attributes; a value matching k
lookup rows gives k rows, exactly as a SQL left join does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_lookup(df: DataFrame, lookup: DataFrame, left_key: Column, right_key: Column,
                take: list[str | Column]) -> DataFrame:
    """Left join ``df`` to ``lookup`` on ``left_key == right_key`` and add ``take``.

    ``take`` columns are evaluated on the lookup side and must not clash with
    ``df``'s columns.
    """
    right = lookup.select(right_key.alias("__rk"), *take)
    added = [c for c in right.columns if c != "__rk"]
    joined = df.withColumn("__lk", left_key).join(right, F.col("__lk") == F.col("__rk"), "left")
    return joined.select(*df.columns, *added)


def join_on_constant(df: DataFrame, lookup: DataFrame, lookup_key: Column, value,
                     take: list[str | Column]) -> DataFrame:
    """Give every row the lookup member(s) whose key equals a literal.

    Written as an equi-join on a constant column, so a missing member leaves
    the rows with nulls (a cross join would drop them).
    """
    return join_lookup(df, lookup, F.lit(value), lookup_key, take)

