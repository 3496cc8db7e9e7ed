"""Writing tables: appends that follow SQL INSERT rules, and versioned rewrites.

A table here is a folder of Parquet files.  Appends add files and never
touch existing ones.  A rewrite never overwrites what it reads: it writes
the new content as a new version folder and then records that version in the
table's version log, which is what readers follow.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.operators.relational import conform_types
from regiostat.sources.tables import read_or_empty

_VERSION_LOG = "version long, path string, written_at double"
#: Version folders written by this process.
_written: set[str] = set()
_renaming = threading.Lock()


def append_by_position(df: DataFrame, path: str, schema: T.StructType,
                       skip: tuple[str, ...] = ()) -> None:
    """Append ``df`` to the table at ``path``, matching columns by position.

    Aliases in ``df`` are ignored; ``skip`` names target columns the
    table fills itself (a generated key), which ``df`` does not provide.
    """
    target = T.StructType([f for f in schema.fields if f.name not in skip])
    conform_types(df, target).write.mode("append").parquet(path)


def append_by_name(df: DataFrame, path: str, columns: list[str], schema: T.StructType) -> None:
    """Append ``df`` into the listed target ``columns``; other columns get nulls."""
    named = df.toDF(*columns)
    by_name = conform_types(
        named.select(*[named[f.name] if f.name in columns else
                       F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]),
        schema)
    by_name.write.mode("append").parquet(path)


def _versions(spark: SparkSession, root: str) -> list:
    return read_or_empty(spark, f"{root}/_versions/*", _VERSION_LOG).collect()


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest version of a versioned table, or None."""
    return _newest(spark, root.rstrip("/"))[1]


def read_versioned(spark: SparkSession, root: str) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no version of {root}")
    return spark.read.parquet(path)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and ``path`` as it names it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a version folder that this process wrote; any other is left alone."""
    if path in _written:
        files, where = _file_system(spark, path)
        files.delete(where, True)
        _written.discard(path)


def _record(spark: SparkSession, root: str, number: int, path: str) -> bool:
    """Make ``path`` version ``number``, unless another writer took that number first.

    The record is written aside and then renamed, which fails if the name is taken.
    """
    aside = f"{root}/_pending/{uuid.uuid4().hex}"
    spark.createDataFrame([(number, path, time.time())], _VERSION_LOG).coalesce(1).write.parquet(aside)
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    _, source = _file_system(spark, aside)
    _, target = _file_system(spark, f"{root}/_versions/{number:06d}")
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), conf)
    plain = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    files, folder = _file_system(spark, f"{root}/_versions")
    files.mkdirs(folder)
    with _renaming:  # local disks check for the name and rename in two steps
        try:
            context.rename(source, target, plain)
            return True
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
                raise
    files.delete(source, True)
    return False


def _newest(spark: SparkSession, root: str) -> tuple[int, str | None]:
    versions = _versions(spark, root)
    last = max(versions, key=lambda r: r["version"]) if versions else None
    return (last["version"], last["path"]) if last else (0, None)


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root`` and record it."""
    spark, root = df.sparkSession, root.rstrip("/")
    path = f"{root}/data-{uuid.uuid4().hex}"
    df.write.parquet(path)
    _written.add(path)
    while not _record(spark, root, _newest(spark, root)[0] + 1, path):
        pass
    return path


def rewrite_table(spark: SparkSession, root: str, transform: Callable[[DataFrame], DataFrame],
                  start: tuple[int, str] | None = None) -> str:
    """Replace a versioned table with a transform of itself, as a new version.

    If another rewrite was recorded since the version that this one read, it is
    repeated on the newer one, so that neither is lost.  ``start`` names the
    version to begin with (from :func:`newest_version`).
    """
    root = root.rstrip("/")
    while True:
        number, current = start or newest_version(spark, root)
        path = f"{root}/data-{uuid.uuid4().hex}"
        transform(spark.read.parquet(current)).write.parquet(path)
        _written.add(path)
        if _record(spark, root, number + 1, path):
            return path
        _remove_own(spark, path)
        start = None


def newest_version(spark: SparkSession, root: str) -> tuple[int, str]:
    """Number and path of the newest version."""
    number, path = _newest(spark, root)
    if path is None:
        raise FileNotFoundError(f"no version of {root}")
    return number, path


def remove_replaced(spark: SparkSession, root: str) -> None:
    """Remove the replaced versions that this process wrote, once nothing reads them any more."""
    current = newest_version(spark, root)[1]
    for version in _versions(spark, root):
        if version["path"] != current:
            _remove_own(spark, version["path"])
