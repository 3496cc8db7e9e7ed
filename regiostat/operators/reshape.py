"""Reshaping between one-column-per-year and one-row-per-year tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_years(df: DataFrame, ids: list[str], year_values: dict[int, Column],
                  year_col: str = "year", value_col: str = "value") -> DataFrame:
    """One row per input row and year, with that year's value (nulls kept).

    Planned as a single scan and an ``Expand``, however many years there are.
    """
    names = {year: f"__y{year}" for year in year_values}
    wide = df.select(*ids, *[expr.cast("double").alias(names[y]) for y, expr in year_values.items()])
    long = wide.unpivot(ids, list(names.values()), "__year", value_col)
    year_of = F.create_map(*[x for y, n in names.items() for x in (F.lit(n), F.lit(y))])
    return long.select(*ids, year_of[F.col("__year")].cast("int").alias(year_col), value_col)
