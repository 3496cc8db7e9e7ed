"""Exact copies of texts, found through an extendible-hash index on shared files.

A directory maps the leading bits of a text's 64-bit key to buckets.  It doubles
(looks at one more bit) where a bucket is overfull, so buckets are key ranges of
bounded size whatever the data.  One task owns a bucket at a time: it compares
the bytes of texts whose keys are equal and chains those that differ.  The index
holds one entry per distinct text: its key and place in the chain, its SHA-256,
how many rows have it and which of them stays.

Only texts whose key occurs more than once are sent to the owners; all others
are known to be single.  Tasks merge the equal texts of a batch before they send
them, so a text that fills a third of the table costs a row per batch.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from regiostat.session import materialize

#: Entries in a bucket at most, unless all share one key.
BUCKET_ENTRIES = 20_000
#: Repeated keys sent to every executor at most, each with its bucket (20 bytes);
#: with more, texts are joined to them by a shuffle.
BROADCAST_KEYS = 1_000_000


def with_buckets(entries: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Add ``depth`` and ``prefix`` (leading ``depth`` bits of ``key``), which name the bucket.

    Starts with as many buckets as the entries fill and splits overfull ones
    bit by bit.  A bucket that holds a single key can't be split and may be
    larger.
    """
    total = entries.count()
    depth = max(1, math.ceil(math.log2(max(total, 1) / capacity + 1)))
    open_, done = entries, None
    while True:
        prefix = F.shiftrightunsigned("key", 64 - depth)
        counts = (open_.groupBy(prefix.alias("prefix"))
                  .agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("low"),
                       F.max("key").alias("high"))
                  .select("prefix", ((F.col("n") > capacity) & (F.col("low") < F.col("high")))
                          .alias("split")))
        dealt = materialize(open_.withColumn("prefix", prefix).join(counts, "prefix")
                            .withColumn("depth", F.lit(depth)), "index-buckets")
        fits = dealt.where("not split").drop("split")
        done = fits if done is None else done.unionByName(fits)
        open_ = dealt.where("split").select(*entries.columns)
        if depth == 64 or open_.isEmpty():
            return done
        depth += 1


def _merged(batches):
    """Equal texts of each batch as one row, with their number and the one that stays."""
    whole = pc.ScalarAggregateOptions(skip_nulls=False, min_count=0)
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        order = pc.sort_indices(rows, [("id", "ascending"), ("row", "ascending")],
                                null_placement="at_start")
        found = rows.take(order).group_by(["depth", "prefix", "key", "text"], use_threads=False) \
            .aggregate([("id", "last", whole), ("row", "last", whole), ("row", "count", None)])
        yield from found.rename_columns(
            [{"id_last": "id", "row_last": "row", "row_count": "rows"}.get(c, c)
             for c in found.column_names]).select([*batch.schema.names, "rows"]).to_batches()


def build_index(rows: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Entries ``key, link, digest, rows, best``, one per distinct text.

    ``rows`` has ``key``, ``digest``, ``text``, ``id`` and ``row`` (unique), and
    is read twice.  ``link`` is the entry's place in the chain of its key, from
    0; ``best`` the id and row that stay.
    """
    keys = rows.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.min("digest").alias("digest"),
                                   F.max(F.struct("id", "row")).alias("best"))
    keys = with_buckets(materialize(keys, "index-keys"), capacity)
    single = keys.where("rows = 1").select("key", F.lit(0).alias("link"), "digest", "rows", "best")
    repeated = keys.where("rows > 1").select("depth", "prefix", "key")
    if repeated.count() <= BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
    sent = rows.join(repeated, "key").select("depth", "prefix", "key", "text", "id", "row")
    merged = sent.mapInArrow(_merged, StructType([*sent.schema.fields, StructField("rows", LongType())]))
    chain = Window.partitionBy("depth", "prefix", "key").orderBy("digest")
    # Owners get whole buckets, so neither the comparison nor the chaining shuffles again.
    chained = (merged.repartition("depth", "prefix").groupBy("depth", "prefix", "key", "text")
               .agg(F.sum("rows").alias("rows"), F.max(F.struct("id", "row")).alias("best"))
               .select("depth", "prefix", "key", F.sha2("text", 256).alias("digest"), "rows", "best")
               .select("key", (F.row_number().over(chain) - 1).alias("link"), "digest", "rows", "best"))
    return materialize(single.unionByName(chained), "copy-index")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 key_bits: int = 64, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Mark exact copies; of equal texts the row with the largest id stays.

    Returns per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` (lowercase hex).  A null text counts as empty, and
    empty texts are equal.  A null id is smaller than any other; of rows equal
    in id and text one stays.  An empty table gives an empty result.
    ``key_bits`` shortens the keys, which makes collisions more frequent.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = F.shiftleft(F.xxhash64(text), 64 - key_bits)
    rows = materialize(
        docs.select(F.col(id_col).alias("id"), key.alias("key"), F.sha2(text, 256).alias("digest"),
                    text.alias("text"), F.monotonically_increasing_id().alias("row")), "copy-rows")
    index = build_index(rows, capacity)
    return (rows.drop("text").join(index, ["key", "digest"])
            .select(F.col("id").alias(id_col), F.col("best.id").alias("keep_id"),
                    F.col("rows").alias("group_size"),
                    (F.col("row") == F.col("best.row")).alias("kept"),
                    F.col("digest").alias("text_sha256")))
