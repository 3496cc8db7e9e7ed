"""Integrity checks that stand in for database constraints.

Each check is one aggregation over the table it inspects and returns counts
(or the offending rows), so a load can be validated before anything is
published.  A null foreign key is not an orphan, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.functions.text import trimmed


def primary_key_counts(df: DataFrame, key: list[str] | tuple[str, ...]) -> DataFrame:
    """One row: rows with a null key part, and rows whose full key repeats.

    Duplicates count every row of a repeated key, not only the surplus.
    """
    key = list(key)
    any_null = F.greatest(*[F.col(c).isNull().cast("int") for c in key]) == 1 if len(key) > 1 \
        else F.col(key[0]).isNull()
    grouped = (df.select(*key).groupBy(*key)
               .agg(F.count(F.lit(1)).alias("__n"))
               .withColumn("__null", any_null))
    return grouped.agg(
        F.coalesce(F.sum(F.when(F.col("__null"), F.col("__n"))), F.lit(0)).cast("long")
        .alias("null_key_rows"),
        F.coalesce(F.sum(F.when(~F.col("__null") & (F.col("__n") > 1), F.col("__n"))), F.lit(0))
        .cast("long").alias("duplicate_key_rows"))


def primary_key_violations(df: DataFrame, key: list[str] | tuple[str, ...]) -> DataFrame:
    """Key groups that are repeated or have a null part, with their row counts."""
    key = list(key)
    any_null = None
    for c in key:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
              .where(any_null | (F.col("rows") > 1)))


def link_counts(child: DataFrame, links: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per foreign key of ``child``: orphan keys (not null, absent from the parent) and null keys.

    ``links`` maps a key column to its parent table and the key there.  The
    child is read once, whatever the number of links.
    """
    counts = []
    tagged = child.select(*links)
    for fk, (parent, pk) in links.items():
        keys = parent.select(F.col(pk).alias(f"__{fk}")).where(F.col(f"__{fk}").isNotNull()).distinct()
        tagged = tagged.join(keys, F.col(fk) == F.col(f"__{fk}"), "left")
        counts.append(F.struct(
            F.lit(fk).alias("column_name"),
            F.count(F.when(F.col(fk).isNotNull() & F.col(f"__{fk}").isNull(), 1)).alias("orphans"),
            F.count(F.when(F.col(fk).isNull(), 1)).alias("null_keys")))
    return tagged.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def foreign_key_counts(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """One row: orphan keys (not null, absent from the parent) and null keys."""
    return link_counts(child, {fk: (parent, pk)}).select("orphans", "null_keys")


def foreign_key_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-null key is absent from the parent."""
    parent_keys = parent.select(F.col(pk).alias("__pk")).distinct()
    return (child.where(F.col(fk).isNotNull())
                 .join(parent_keys, F.col(fk) == F.col("__pk"), "left_anti"))


def too_long(column: str, width: int):
    """True when a text, trailing spaces removed, has more than ``width`` characters."""
    return F.length(trimmed(column)) > F.lit(width)


def length_counts(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """One row per text column: (column_name, declared_width, violations).

    All columns of the table are counted in a single pass.
    """
    if not widths:
        return df.sparkSession.createDataFrame([], "column_name string, declared_width int, violations long")
    aggs = [F.count(F.when(too_long(c, w), 1)).cast("long").alias(c) for c, w in widths.items()]
    counted = df.agg(*aggs)
    stack = ", ".join(f"'{c}', {w}, `{c}`" for c, w in widths.items())
    return counted.selectExpr(
        f"stack({len(widths)}, {stack}) as (column_name, declared_width, violations)")


def rows_with_long_text(df: DataFrame, widths: dict[str, int]):
    """A boolean column: the row has at least one text longer than its width."""
    cond = None
    for c, w in widths.items():
        one = F.coalesce(too_long(c, w), F.lit(False))
        cond = one if cond is None else (cond | one)
    return cond if cond is not None else F.lit(False)
