"""Session helpers: building a session, and the shared folders jobs write to.

Jobs never pick a machine-local temporary folder.  Intermediate tables that
cut lineage go under the folder the cluster names in ``spark.checkpoint.dir``;
published warehouse versions go under ``spark.sql.warehouse.dir``.  Both are
read from the session.  When ``spark.checkpoint.dir`` is unset (a laptop or a
test), a folder inside the warehouse directory is used instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings a session for these jobs should carry.  Shuffle partitions are a
#: starting point only: adaptive execution coalesces small ones and splits
#: skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "regiostat",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def warehouse_root(spark: SparkSession) -> str:
    """The session's managed-table folder (shared storage on a cluster)."""
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage-cutting tables.

    Reads ``spark.checkpoint.dir`` (or a folder already registered with the
    context); only when neither exists does it fall back to a folder inside
    the warehouse directory and register that with the context, so that
    ``DataFrame.checkpoint`` works too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getCheckpointDir()
    if not configured:
        spark.sparkContext.setCheckpointDir(_join(warehouse_root(spark), "_checkpoints"))
        configured = spark.sparkContext.getCheckpointDir()
    return configured


def use_checkpoint_dir_if_unset(spark: SparkSession, folder: str) -> str:
    """Register ``folder`` for checkpoints unless the session already names one."""
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(folder)
    return checkpoint_root(spark)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint root, unique to this call."""
    return _join(checkpoint_root(spark), "regiostat", f"{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the checkpoint root and read it back.

    Cuts lineage, so later actions neither recompute nor re-randomize what
    came before (an executor lost later re-reads files instead of replaying
    shuffles), and the result has fixed content for every consumer.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
