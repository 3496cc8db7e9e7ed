"""Mixing sources to target weights by nested hash thresholds.

A source is taken as a whole as often as its target allows; of the rest of
the budget, the documents whose hash lies below a threshold are taken once
more.  Thresholds come from histograms, never from a sort: words are summed by
source and leading hash bits, the bucket in which the budget runs out is
found, and only that bucket is split by the next bits, until single hashes
are left.  Everything is an aggregate or an equi-join, and a source of any
size is reduced to at most :data:`BUCKETS` sums per level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.operators.keys import surrogate_key
from regiostat.session import materialize

_LEVEL_BITS = 12
_LEVELS = 5
#: Sums kept per source and level.
BUCKETS = 1 << _LEVEL_BITS


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, newline, \\v, \\f and carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[float], share: float, most: float
                   ) -> DataFrame:
    """Words to take per source: ``source``, ``source_size``, ``target``.

    ``sources`` has ``source`` and ``source_size``.  Sources in order of code
    points, null last, carry the weights in turn and share ``share`` times all
    words.  None gets over ``most`` times its own words; what is above goes to
    the others by weight, until none is above.
    """
    ranked = surrogate_key(sources, "rank", [F.col("source").asc_nulls_last()], key_type="long")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = materialize(ranked.select("source", "source_size", weight.alias("weight"),
                                       (F.col("source_size") * most).alias("cap")), "sources")
    budget = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("cap") <= F.col("weight") * level
        left, weighing = ranked.agg(F.sum(F.when(full, F.col("cap")).otherwise(0.0)),
                                    F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not weighing or (budget - left) / weighing <= level:
            break
        level = (budget - left) / weighing
    return ranked.select("source", F.col("source_size"),
                         F.least("cap", F.col("weight") * level).alias("target"))


def _digit(level: int) -> Column:
    """The hash's bits of a level, leading bits first."""
    return F.shiftright("hash", _LEVEL_BITS * (_LEVELS - 1 - level)).bitwiseAND(F.lit(BUCKETS - 1))


def _hash(key_col: str, text_col: str, source_col: str, seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(key_col, F.col(text_col).cast("string"), source_col, F.lit(seed)),
        64 - _LEVEL_BITS * _LEVELS)


def _thresholds(rows: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Per source ``s``: ``source_size``, ``target``, ``whole`` copies and ``limit``.

    Rows whose hash lies below the limit are taken once more.  ``rows`` has
    ``source``, ``size`` and ``hash``.
    """
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))) \
        .otherwise(0)
    open_ = targets.withColumn("whole", whole).withColumns({
        "budget": F.col("target") - F.col("whole") * F.col("source_size"),
        "prefix": F.lit(0).cast("long")})
    for level in range(_LEVELS):
        # Words per bucket among the rows whose leading bits equal the threshold's.
        sums = (rows.join(open_.select(F.col("source").alias("s"), "prefix"),
                          F.col("source").eqNullSafe(F.col("s"))
                          & (F.shiftright("hash", _LEVEL_BITS * (_LEVELS - level))
                             == F.col("prefix")))
                .groupBy("source", _digit(level).alias("digit")).agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("digit"))
        spent = (sums.withColumn("upto", upto)
                 .join(open_.select(F.col("source").alias("s"), "budget"),
                       F.col("source").eqNullSafe(F.col("s")))
                 .withColumn("fits", F.col("upto") <= F.col("budget"))
                 .groupBy("s").agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("upto"))), F.lit(0))
                                   .alias("spent"),
                                   F.min(F.when(~F.col("fits"), F.struct("digit", "words")))
                                   .alias("edge")))
        # A source whose budget holds all its rows ends beyond the last bucket.
        open_ = materialize(
            open_.join(spent, F.col("source").eqNullSafe(F.col("s")), "left")
            .select("source", "source_size", "target", "whole",
                    (F.col("budget") - F.coalesce("spent", F.lit(0))).alias("budget"),
                    (F.col("prefix") * BUCKETS + F.coalesce("edge.digit", F.lit(BUCKETS - 1)))
                    .alias("prefix"), F.coalesce("edge.words", F.lit(0)).alias("words")),
            "thresholds")
    takes_edge = (F.col("words") > 0) & (2 * F.col("budget") >= F.col("words"))
    return open_.select(F.col("source").alias("s"), "source_size", "target", "whole",
                        (F.col("prefix") + takes_edge.cast("long")).alias("limit"))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0,
                key_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 0) -> DataFrame:
    """How often to take each document so that sources meet their targets.

    Returns per row: the key, ``size`` (words), ``source_size``, ``target``
    (of its source, see :func:`source_targets`), ``copies`` and ``taken``
    (``size * copies``, at most ``most`` times ``size`` rounded up).  A source
    misses its target by at most half of the document on the threshold.  The
    choice depends on key, text, source and ``seed`` only, so reruns agree;
    rows equal in all of these are taken equally often, and a group of them on
    the threshold counts as one document.  A null source is a source; a text
    without words has size 0 and is taken as often as its source as a whole.
    An empty table gives an empty result.
    """
    rows = materialize(docs.select(
        F.col(key_col).alias("key"), F.col(source_col).alias("source"),
        word_count(F.col(text_col).cast("string")).alias("size"),
        _hash(key_col, text_col, source_col, seed).alias("hash")), "sized-documents")
    copies = F.col("whole") + (F.col("hash") < F.col("limit")).cast("long")
    return (rows.join(_thresholds(rows, weights, share, most), F.col("source").eqNullSafe(F.col("s")))
            .select(F.col("key").alias(key_col), "size", "source_size", "target",
                    copies.alias("copies"), (F.col("size") * copies).alias("taken")))


def take_copies(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0,
                key_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 0) -> DataFrame:
    """The rows of ``docs`` themselves, each as often as :func:`mix_sources` takes it."""
    rows = materialize(docs.select(
        F.col(source_col).alias("source"),
        word_count(F.col(text_col).cast("string")).alias("size"),
        _hash(key_col, text_col, source_col, seed).alias("hash")), "sized-documents")
    limits = materialize(_thresholds(rows, weights, share, most).select(
        F.col("s").alias("__source"), F.col("whole").alias("__whole"), F.col("limit").alias("__limit")), "mix-limits")
    taken = F.col("__whole") + (F.col("__hash") < F.col("__limit")).cast("long")
    return (docs.withColumn("__hash", _hash(key_col, text_col, source_col, seed))
            .join(limits, F.col(source_col).eqNullSafe(F.col("__source")))
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(1), taken.cast("int"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
