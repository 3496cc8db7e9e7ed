"""The corpus pipeline: every stage keeps the documents' own columns, whatever their names."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from regiostat.session import materialize


def test_stages_keep_all_columns_and_their_values(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumns(
        {c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in ("s", "shard", "hash")})
    own = docs.columns
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        before = ids
        docs = materialize(stage(spark, docs, sample_dir), "stage")
        rows = docs.select("doc_id", "s", "shard", "hash").collect()
        ids = {r["doc_id"] for r in rows}
        assert ids and ids <= before, name
        assert all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in ("s", "shard", "hash")), name
        assert docs.columns[:len(own)] == own, name
    assert docs.columns[len(own):] == ["shard_"]
    assert docs.where("shard_ not between 0 and 15").count() == 0
