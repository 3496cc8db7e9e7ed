"""Relational building blocks of the load, with SQL's semantics made explicit.

Each wraps one DataFrame idiom whose behaviour is easy to get subtly wrong:
folded comparisons, left joins that must keep unmatched rows, joins that
multiply rows, unions that remove duplicates, and conversions that truncate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.functions.text import fold_key, name_key, parent_code, trimmed
from regiostat.operators.dedup import distinct_folded
from regiostat.operators.lookups import join_lookup


def filter_folded_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` ignoring case and trailing spaces."""
    return df.where(fold_key(column) == value.rstrip(" ").lower())


def filter_known_members(df: DataFrame, code_col: str, unknown_code: str) -> DataFrame:
    """Drop rows with no member (null key) and rows of the unknown member."""
    code = trimmed(code_col)
    return df.where(F.col(code_col).isNotNull() & (code != unknown_code))


def join_on_name(df: DataFrame, other: DataFrame, left: str, right: str,
                 take: list[str | Column]) -> DataFrame:
    """Left join on names compared ignoring case, accents and trailing spaces."""
    return join_lookup(df, other.where(F.col(right).isNotNull()), name_key(left),
                       name_key(right), take)


def join_on_code_prefix(parents: DataFrame, children: DataFrame, parent_col: str,
                        child_col: str, width: int, take: list[str | Column]) -> DataFrame:
    """Attach to each parent the children whose code starts with the parent's code.

    Child codes of ``width`` characters or fewer never match.  The prefix is
    computed as a column, so this is an equi-join, not a ``startswith`` scan.
    """
    return join_lookup(parents, children, trimmed(parent_col),
                       parent_code(child_col, child_min_length=width + 1, width=width), take)


def join_mixed_numeric(df: DataFrame, dim: DataFrame, left: str, right: str,
                       take: list[str | Column]) -> DataFrame:
    """Left join a double column to an int column by widening the int.

    So 2011.0 matches 2011 and 2011.5 matches nothing.
    """
    return join_lookup(df, dim, F.col(left).cast("double"), F.col(right).cast("double"), take)


def join_fanout(df: DataFrame, key: str, *lookups: tuple[DataFrame, str, list[str | Column]]
                ) -> DataFrame:
    """Join several lookups independently on one non-unique key.

    A key with k rows in one lookup and m in another gives k * m rows, as
    chained SQL left joins do.
    """
    out = df
    for lookup, lookup_key, take in lookups:
        out = join_lookup(out, lookup, trimmed(key), trimmed(lookup_key), take)
    return out


def resolve_dimension_keys(df: DataFrame, *lookups: tuple[Column, DataFrame, Column, str]
                           ) -> DataFrame:
    """Star join: swap natural keys for surrogate keys, one left join per dimension.

    Each lookup is (natural key of ``df``, dimension, its natural key,
    surrogate key column).  Unmatched natural keys give null surrogate keys.
    """
    out = df
    for left_key, dim, right_key, surrogate in lookups:
        out = join_lookup(out, dim.where(right_key.isNotNull()), left_key, right_key,
                          [surrogate])
    return out


def sum_to_parent(df: DataFrame, parent_cols: list[str | Column], measure: str,
                  exact_scale: int | None = None) -> DataFrame:
    """Sum ``measure`` per parent; nulls skipped, an all-null group gives null.

    With ``exact_scale`` the values are summed as decimals of that scale, so
    the total does not depend on partition order.
    """
    value = F.col(measure)
    if exact_scale is not None:
        total = F.sum(value.cast(f"decimal(18,{exact_scale})")).cast("double")
    else:
        total = F.sum(value)
    return df.groupBy(*parent_cols).agg(total.alias(measure))


def sum_to_grain(df: DataFrame, key_cols: list[str], measure: str) -> DataFrame:
    """Sum ``measure`` per key after lookups; null keys form one group each."""
    return df.groupBy(*key_cols).agg(F.sum(measure).alias(measure))


def sort_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Ascending order with nulls first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Positional union that removes duplicate rows (SQL ``UNION``)."""
    return reduce(lambda a, b: a.union(b), dfs).distinct()


def add_members(df: DataFrame, rows: list[tuple], text_cols: list[str] | None = None
                ) -> DataFrame:
    """Union literal member rows into a dimension unless equal rows exist.

    With ``text_cols`` the comparison folds those columns (case, trailing spaces).
    """
    extra = df.sparkSession.createDataFrame(rows, df.schema)
    union = df.unionByName(extra)
    return distinct_folded(union, text_cols) if text_cols else union.distinct()


def conform_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match columns by position to ``schema`` names and cast each explicitly.

    A double going to an integer column is truncated toward zero, as an
    implicit SQL conversion does; text going to a number must be a number.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns for {len(schema.fields)} target columns")
    return df.select(*[F.col(f"`{source}`").cast(field.dataType).alias(field.name)
                       for source, field in zip(df.columns, schema.fields)])
