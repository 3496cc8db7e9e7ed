"""From raw documents to dealt training text, in five stages.

Each stage takes a session, the documents its predecessor kept and the folder
of input tables, and returns a table that is written before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm import decontaminate, mixing, quality, set_join, sharding
from regiostat.llm.lookup import rows_with_keys
from regiostat.llm.queries import LEAST_QUALITY, SHARDS, SOURCE_WEIGHTS
from regiostat.session import materialize


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good enough quality, judged by what the labels call good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = quality.score_quality(docs, quality.fit(docs, labels), output="__quality")
    return scored.where(F.col("__quality") >= LEAST_QUALITY).drop("__quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree by 80 %."""
    return set_join.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontaminate.contaminated(docs, benchmark).select(F.col("text_key").alias("__text_key"))
    keyed = docs.withColumn("__text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    return rows_with_keys(keyed, found, "__text_key", kept=False).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.take_copies(docs, SOURCE_WEIGHTS)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard, as column ``shard`` (``shard_``, if they have one already)."""
    name = "shard"
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    return docs.withColumn(name, sharding.winning_shard(F.col("doc_id"), [1.0] * SHARDS))


STAGES = [
    ("quality classifier", drop_junk),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
