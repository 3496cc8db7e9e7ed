"""Keeping the rows of a large table whose key is in another table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.session import materialize

#: Keys sent to every executor at most (8 bytes each); more are joined by a shuffle.
BROADCAST_KEYS = 2_000_000


def rows_with_keys(df: DataFrame, keys: DataFrame, column: str, kept: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``keys`` (or isn't, if not ``kept``).

    ``keys`` has one ``long`` column named ``column``.  Up to
    :data:`BROADCAST_KEYS` keys are broadcast, so that ``df`` stays where it
    is read; beyond that Spark joins the tables by a shuffle.
    """
    keys = materialize(keys.select(column).distinct(), "keys")
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return df.join(keys, column, "left_semi" if kept else "left_anti")
