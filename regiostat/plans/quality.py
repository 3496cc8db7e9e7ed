"""Data-quality jobs over the raw inputs and the built warehouse.

Checks report counts instead of failing, so a team can see what a load
would reject before running it.  Each table is inspected by one aggregation
pass; per-table results are small and are unioned at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.functions.text import fold_key, name_key, trimmed
from regiostat.operators.checks import (
    length_counts, link_counts, primary_key_counts, rows_with_long_text,
)
from regiostat.plans import dimensions as dims
from regiostat.schemas import (
    FOREIGN_KEYS, INPUT_SCHEMAS, PRIMARY_KEYS, WAREHOUSE_INPUTS, input_width, text_columns,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def input_widths(table: str) -> dict[str, int]:
    return {c: input_width(table, c) for c in text_columns(INPUT_SCHEMAS[table])}


def links_of(child: str, table) -> dict:
    """Foreign keys of a warehouse table with their parents, as ``link_counts`` takes them."""
    return {fk: (table(parent), pk) for owner, fk, parent, pk in FOREIGN_KEYS if owner == child}


def check_lengths(inputs) -> DataFrame:
    """Per text column of the eight inputs: its declared width and the values longer than it."""
    frames = []
    for table in WAREHOUSE_INPUTS:
        widths = input_widths(table)
        if widths:
            frames.append(length_counts(inputs[table], widths)
                          .select(F.lit(table).alias("table_name"), "column_name",
                                  F.col("declared_width").cast("int").alias("declared_width"),
                                  "violations"))
    return _union(frames)


def load_raw_inputs(inputs) -> DataFrame:
    """Per input: rows read with the declared schema and rows breaking a declared width."""
    frames = []
    for table in WAREHOUSE_INPUTS:
        df = inputs[table]
        frames.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(rows_with_long_text(df, input_widths(table)), 1))
            .alias("width_violations"))
            .select(F.lit(table).alias("table_name"), "rows", "width_violations"))
    return _union(frames)


def duplicate_input_rows(inputs, tables: tuple[str, ...] = (*WAREHOUSE_INPUTS, "sheet_cells")
                         ) -> DataFrame:
    """Per table: rows, distinct rows and the repeats a load would carry along.

    Distinct rows are counted by grouping on every column, which collapses
    copies map-side before the shuffle.
    """
    frames = []
    for table in tables:
        df = inputs[table]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        frames.append(copies.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
                                 F.count(F.lit(1)).alias("distinct_rows"))
                      .select(F.lit(table).alias("table_name"), "rows", "distinct_rows",
                              (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")))
    return _union(frames)


def check_primary_keys(warehouse) -> DataFrame:
    """Per dimension and fact: rows with a null key part and rows of repeated keys."""
    frames = [primary_key_counts(warehouse.table(t), key)
              .select(F.lit(t).alias("table_name"), "null_key_rows", "duplicate_key_rows")
              for t, key in PRIMARY_KEYS.items()]
    return _union(frames)


def check_foreign_keys(warehouse) -> DataFrame:
    """Per warehouse link: orphan keys and null keys.  Each linking table is read once."""
    frames = [link_counts(warehouse.table(child), links_of(child, warehouse.table))
              .select(F.concat(F.lit(f"{child}."), "column_name").alias("link"), "orphans", "null_keys")
              for child in dict.fromkeys(link[0] for link in FOREIGN_KEYS)]
    return _union(frames)


def _fanout(lookup: str, df: DataFrame, column: str, key) -> DataFrame:
    return (df.where(F.col(column).isNotNull())
            .groupBy(key(column).alias("__k"))
            .agg(F.min(column).alias("lookup_value"), F.count(F.lit(1)).alias("members"))
            .where(F.col("members") >= 2)
            .select(F.lit(lookup).alias("lookup"), "lookup_value", "members"))


def check_lookup_fanout(warehouse) -> DataFrame:
    """Lookup values that match two or more dimension members (or staffing rows).

    Such values multiply fact rows without breaking any key.  Member counts
    need no surrogate keys, so the members are counted before numbering.
    """
    inputs = warehouse.inputs
    municipalities = dims.municipality_members(warehouse.geography)
    parish_members = dims.parish_members(
        warehouse.geography, municipalities.withColumn("mun_sk", F.lit(0)))
    return _union([
        _fanout("crime_description", dims.crime_members(inputs.crime_catalog), "description",
                fold_key),
        _fanout("municipality_name", municipalities, "municipality", name_key),
        _fanout("mun_code", municipalities, "mun_code", trimmed),
        _fanout("post_parish", dims.post_members(inputs.police_staffing), "parish_code", trimmed),
        _fanout("staffing_parish", inputs.police_staffing, "parish_code", trimmed),
        _fanout("parish_code", parish_members, "parish_code", trimmed),
    ])
