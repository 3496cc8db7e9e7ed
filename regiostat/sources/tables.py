"""Reading the raw inputs with their declared schemas.

Each input is a Parquet table (a file or a folder of files) named after the
table inside a base folder.  The schema is always given, never inferred, so a
code such as ``010101`` stays text.  Only the columns a job uses are read:
the projection and any filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from regiostat.schemas import INPUT_SCHEMAS


def table_file(name: str) -> str:
    return f"{name}.parquet"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{table_file(name)}"


def is_single_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names one data file rather than a folder of files.

    Decided from a ``binaryFile`` listing, which works on any file system
    and never reads file contents.
    """
    listed = [r[0] for r in spark.read.format("binaryFile").load(path)
              .select("path").limit(2).collect()]
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return len(listed) == 1 and listed[0].rstrip("/").rsplit("/", 1)[-1] == name


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder to stream from and file-name filter, for a table that is a file or a folder.

    A file-based stream reads a folder; a single-file table is read through
    its parent folder with a filter on its file name.
    """
    if is_single_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return parent, name
    return path, None


def scan_table(spark: SparkSession, path: str, schema, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read a fixed-schema table from ``path`` in ``fmt`` (parquet, csv, json, orc)."""
    reader = spark.read.schema(schema).format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named input from ``base_dir`` with its declared schema."""
    return scan_table(spark, table_path(base_dir, name), INPUT_SCHEMAS[name])


class Inputs:
    """The raw inputs under one base folder, read on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_input(self.spark, self.base_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_SCHEMAS:
            return self[name]
        raise AttributeError(name)


def read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one where nothing has been written yet.

    Any other error of the read is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
