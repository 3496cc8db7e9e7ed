"""Dealing records to weighted shards by rendezvous hashing.

Every shard draws a score for a record from a hash of (key, shard); the
highest score wins.  The choice depends on the key and the shards alone, so
reruns agree, and adding a shard moves only the records that it wins.  A
shard's chance is proportional to its weight.

Each shard's records are also numbered without gaps.  Numbering runs in
``cells`` of a shard, split by a hash of the record, so that no task sorts a
whole shard; a cell starts where the cells before it end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Records in a cell, about.
CELL_ROWS = 100_000


def winning_shard(key: Column, weights: list[float]) -> Column:
    """The shard, from 0, that wins the key.  A null key is a key like any other."""
    scores = []
    for shard, weight in enumerate(weights):
        draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (draw + 0.5) / F.lit(float(2 ** 53))
        scores.append(F.struct((-F.lit(float(weight)) / F.log(uniform)).alias("score"),
                               F.lit(shard).alias("shard")))
    return F.greatest(*scores)["shard"] if len(scores) > 1 else F.lit(0)


def assign_shards(docs: DataFrame, weights: list[float], key_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Deal ``docs`` to one shard per weight (positive numbers).

    Returns per row: the key, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard``, ``slot`` (place in the shard, gapless from 0)
    and ``grown_shard`` (the shard if one more of average weight were added).
    A null text counts as empty.  Rows with equal keys, null ones included,
    share a shard.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    rows = docs.select(
        F.col(key_col), F.octet_length(text).cast("long").alias("__bytes"),
        F.crc32(text.cast("binary")).alias("__crc"), F.xxhash64(text).alias("__hash")).toDF(
            "key", "bytes", "text_crc32", "hash")
    rows = rows.withColumns({"shard": winning_shard(F.col("key"), weights),
                             "grown_shard": winning_shard(F.col("key"), grown)})
    cells = F.greatest(F.lit(1), F.ceil(F.col("n") / CELL_ROWS))
    per_shard = rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", cells.alias("cells"))
    spread = (rows.join(F.broadcast(per_shard), "shard")
              .withColumn("cell", F.pmod(F.xxhash64("key", "hash", F.lit(1)), "cells")))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (spread.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key", "hash"))
    return (spread.withColumn("place", place).join(starts, ["shard", "cell"])
            .select(F.col("key").alias(key_col), (F.col("bytes") + 1).alias("size"), "text_crc32",
                    "shard", (F.col("start") + F.col("place") - 1).alias("slot"), "grown_shard"))
