"""Repeatable surrogate keys numbered 1 to n in a stated order.

``row_number()`` over an unpartitioned window would pull the whole table
into one task.  Instead rows are range-partitioned on the ordering columns
and sorted inside each partition, so partition ``i`` holds only rows that
sort before those of partition ``i + 1``.  Each row's position inside its
partition is taken from ``monotonically_increasing_id`` (partition index in
the high bits, position in the low 33 bits).  That staged table is written
once to the checkpoint folder, which fixes its content; the per-partition row
counts (one row per partition, so small by construction) then give each
partition its offset, and ``key = offset + position + 1``.

Rows equal in every ordering column take their numbers in some order among
themselves; the dimensions order by all their columns, so such rows are
identical and interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.session import materialize

_POSITION_BITS = 33


def _ordering(cols: list[str | Column]) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.col(c).asc_nulls_first() if isinstance(c, str) else c)
    return out


def surrogate_key(df: DataFrame, key: str, order_by: list[str | Column],
                  num_partitions: int | None = None, key_type: str = "int") -> DataFrame:
    """Add ``key`` numbering rows 1..n in ``order_by`` order (ascending, nulls first).

    Returns the key column first, then the columns of ``df``.  Without
    ``num_partitions`` adaptive execution sizes the partitions.
    """
    ordering = _ordering(order_by)
    counted = [] if num_partitions is None else [num_partitions]
    staged = (df.repartitionByRange(*counted, *ordering)
                .sortWithinPartitions(*ordering)
                .withColumn("__row", F.monotonically_increasing_id()))
    staged = materialize(staged, f"keys-{key}")
    part = F.shiftright(F.col("__row"), _POSITION_BITS)
    position = F.col("__row").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = staged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0))
                            .alias("__offset"))
    keyed = (staged.withColumn("__part", part)
             .join(F.broadcast(offsets), "__part")
             .withColumn(key, (F.col("__offset") + position + 1).cast(key_type)))
    return keyed.select(key, *df.columns)
