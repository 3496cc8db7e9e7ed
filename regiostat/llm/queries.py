"""The operators over whole tables: each takes a session and the folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm import (
    decontaminate, exact_copies, language_model, line_dedup, mixing, quality, secret_scan, set_join,
    sharding, similarity_search, token_alignment, warc,
)

SHARDS = 16
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
#: Documents scoring below this are taken as junk.
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A row's fold, from a checksum of its key as text (a null key: fold 0)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(0)) % folds


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the edits between them."""
    return decontaminate.contaminated(_table(spark, base_dir, "documents"),
                                      _table(spark, base_dir, "benchmark")).drop("text_key")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with the group they are in when 90 % of three-word shingles must agree."""
    return set_join.near_duplicates(_table(spark, base_dir, "documents"), words=3, percent=90)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of one and a half epochs takes from each document."""
    return mixing.mix_sources(_table(spark, base_dir, "documents"), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def page_text_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text of web pages without the lines that their site repeats."""
    return line_dedup.drop_boilerplate(_table(spark, base_dir, "pages"),
                                       F.expr("try_parse_url(url, 'HOST')"),
                                       line_dedup.html_lines(F.col("html")))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages as read back from the archives they were written to."""
    return warc.archive_pages(_table(spark, base_dir, "pages")).select(
        F.col("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        "refers_to")


def copied_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with the row that stays of those with the same text."""
    return exact_copies.exact_copies(_table(spark, base_dir, "documents"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where documents contain passwords, keys and tokens."""
    return secret_scan.scan_secrets(_table(spark, base_dir, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex",
        F.sha2(F.col("known"), 256).alias("base_sha256"), "spans", "n_random")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents dealt to equal shards, with the shard they would have were there one more."""
    return sharding.assign_shards(_table(spark, base_dir, "documents"), [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of documents, learned from the labels of four folds in five."""
    docs = _table(spark, base_dir, "documents")
    labels = _table(spark, base_dir, "labels").where(_fold("doc_id", 5) != 0)
    return quality.score_quality(docs.select("doc_id", "text"), quality.fit(docs, labels)).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of documents under a model learned from six folds in seven."""
    docs = _table(spark, base_dir, "documents")
    scored = language_model.score_texts(
        docs.select(F.struct("doc_id", (_fold("doc_id", 7) == 2).alias("held_out")).alias("key"),
                    "text"), docs.where(_fold("doc_id", 7) != 2), id_col="key")
    return scored.select("key.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five rows with the largest products for every fiftieth embedding."""
    return similarity_search.largest_products(
        _table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256.0).select(
            "query_id", "rank", F.col("id").alias("vec_id"), "score")


def aligned_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies meet in each document.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align(_table(spark, base_dir, "documents"),
                                    os.path.join(folder, "byte_bpe_50k.json"),
                                    os.path.join(folder, "piece_bpe_32k.model"))
    written = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.count_links(aligned.withColumn("groups_sha256", written).drop("groups")) \
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
