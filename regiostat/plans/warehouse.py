"""The warehouse load: staging tables, seven dimensions and four facts.

``Warehouse`` wires the builders together lazily and builds each table once
per instance.  ``build_warehouse`` runs the whole load as a sequence of
steps that each write one table into a new attempt folder, validates keys
and widths, and publishes all fourteen tables together by appending one
commit record, or publishes nothing.

Publishing never overwrites anything:

* ``<root>/loads/<fingerprint>/attempt-<id>/<table>`` holds a table written
  by one step of one attempt;
* ``<root>/loads/<fingerprint>/_steps`` records finished steps, so a load
  stopped at any point resumes from the steps it completed, and their
  outputs (whose keys are repeatable) are reused as they are;
* ``<root>/_commits`` holds one record per published load; readers take the
  newest one, so the previous version stays readable until a new load is
  complete and valid.

The fingerprint identifies the eight inputs by their data files (path,
size, modification time), so running the load again over unchanged inputs
finds its commit and changes nothing, while any rewritten input starts a new
load.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
import threading
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from regiostat import __version__
from regiostat.operators.checks import link_counts, primary_key_counts, rows_with_long_text
from regiostat.operators.relational import conform_types
from regiostat.plans import dimensions as dims
from regiostat.plans import facts
from regiostat.plans import quality
from regiostat.plans import staging
from regiostat.schemas import (
    PRIMARY_KEYS, WAREHOUSE_INPUTS, WAREHOUSE_SCHEMAS, text_columns,
    warehouse_width,
)
from regiostat.session import materialize, warehouse_root
from regiostat.sources.tables import Inputs, read_or_empty, table_path

#: Tables of a load, in the order the steps build them.
TABLES = (
    "population_long", "crime_labelled", "geography",
    "dim_year", "dim_crime", "dim_indicator", "dim_municipality", "dim_parish", "dim_post",
    "dim_land_class",
    "fact_land_use", "fact_crime", "fact_demography", "fact_security",
)


#: Tables each table is built from (besides the raw inputs).
DEPENDS: dict[str, tuple[str, ...]] = {
    "population_long": (),
    "crime_labelled": (),
    "geography": ("population_long",),
    "dim_year": (),
    "dim_crime": (),
    "dim_indicator": (),
    "dim_municipality": ("geography",),
    "dim_parish": ("geography", "dim_municipality"),
    "dim_post": (),
    "parcel_totals": (),
    "dim_land_class": ("parcel_totals",),
    "fact_land_use": ("parcel_totals", "dim_parish", "dim_land_class", "dim_year"),
    "fact_crime": ("crime_labelled", "dim_crime", "dim_municipality", "dim_year"),
    "fact_demography": ("dim_indicator", "dim_municipality", "dim_year"),
    "fact_security": ("population_long", "dim_parish", "dim_post", "dim_year"),
}

# Geography and the year dimension read the raw crime rows: labelling keeps
# every row with its district and year, so the result is the same without
# the catalog join.
_BUILDERS: dict[str, Callable[["Warehouse"], DataFrame]] = {
    "population_long": lambda w: staging.population_long(w.inputs.parish_population),
    "crime_labelled": lambda w: staging.crime_labelled(w.inputs.crime_counts,
                                                       w.inputs.crime_catalog),
    "geography": lambda w: staging.geography(w.inputs.indicator_readings, w.inputs.crime_counts,
                                             w.population_long, w.inputs.parish_areas),
    "dim_year": lambda w: dims.dim_year(w.inputs.crime_counts),
    "dim_crime": lambda w: dims.dim_crime(w.inputs.crime_catalog),
    "dim_indicator": lambda w: dims.dim_indicator(w.inputs.indicator_catalog),
    "dim_municipality": lambda w: dims.dim_municipality(w.geography),
    "dim_parish": lambda w: dims.dim_parish(w.geography, w.dim_municipality),
    "dim_post": lambda w: dims.dim_post(w.inputs.police_staffing),
    "parcel_totals": lambda w: facts.parcel_totals(w.inputs.land_parcels),
    "dim_land_class": lambda w: dims.dim_land_class_from_totals(w.parcel_totals),
    "fact_land_use": lambda w: facts.fact_land_use_from_totals(w.parcel_totals, w.dim_parish,
                                                               w.dim_land_class, w.dim_year),
    "fact_crime": lambda w: facts.fact_crime(w.crime_labelled, w.dim_crime, w.dim_municipality,
                                             w.dim_year),
    "fact_demography": lambda w: facts.fact_demography(w.inputs.indicator_readings,
                                                       w.dim_indicator, w.dim_municipality,
                                                       w.dim_year),
    "fact_security": lambda w: facts.fact_security(w.population_long, w.dim_parish, w.dim_post,
                                                   w.dim_year, w.inputs.police_staffing),
}


def closure(names, exists: Callable[[str], bool] = lambda name: False) -> list[str]:
    """``names`` and everything they are built from, in build order.

    What only tables that exist already are built from is left out.
    """
    seen: list[str] = []

    def visit(name: str) -> None:
        for dep in () if exists(name) else DEPENDS[name]:
            visit(dep)
        if name not in seen:
            seen.append(name)

    for name in names:
        visit(name)
    return seen


class Warehouse:
    """Warehouse tables over one set of inputs, each built once per instance.

    Staging tables and dimensions are built from the fixed-size reference
    tables (geography, catalogs, staffing), so they stay small whatever the
    volume of parcels.  By default each of them is written once to the
    checkpoint folder and read back (``store``): that cuts its lineage, so
    every table and report built from this instance reads the same rows and
    the same keys instead of recomputing them.  Facts are kept lazy.

    ``source`` returns a table when it already exists (a resumed load reads
    the steps it finished instead of rebuilding them).  ``prepare`` builds
    independent tables concurrently: each is a small Spark job, and running
    them side by side keeps the cluster busy.  Access is thread-safe.
    """

    #: Small tables written once per instance and shared by everything built from it.
    STAGED = frozenset({"population_long", "geography", "parcel_totals", "dim_year", "dim_crime",
                        "dim_indicator", "dim_municipality", "dim_parish", "dim_post",
                        "dim_land_class"})

    def __init__(self, inputs: Inputs, source: Callable[[str], DataFrame | None] | None = None,
                 store: Callable[[str, DataFrame], DataFrame] | None = None):
        self.inputs = inputs
        self._source = source or (lambda name: None)
        self._store = store or self._stage_small
        self._tables: dict[str, DataFrame] = {}
        self._locks = {name: threading.Lock() for name in _BUILDERS}

    @classmethod
    def published(cls, spark: SparkSession, input_dir: str, root: str | None = None
                  ) -> "Warehouse":
        """The newest published load under ``root``: reports read its tables as written.

        Raw inputs (for reports that also read them) come from ``input_dir``.
        """
        tables = published_tables(spark, (root or default_root(spark)).rstrip("/"))
        if tables is None:
            raise FileNotFoundError(f"no published warehouse under {root}")
        return cls(Inputs(spark, input_dir), source=lambda name:
                   spark.read.parquet(tables[name]) if name in tables else None)

    def _stage_small(self, name: str, df: DataFrame) -> DataFrame:
        return materialize(df, name) if name in self.STAGED else df

    def table(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._tables:
                existing = self._source(name)
                if existing is None:
                    existing = self._store(name, _BUILDERS[name](self))
                self._tables[name] = existing
            return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in _BUILDERS:
            return self.table(name)
        raise AttributeError(name)

    def prepare(self, *names: str, parallelism: int = 8) -> "Warehouse":
        """Build ``names`` and what they depend on, independent tables concurrently.

        Tables that exist already are read, and what only they depend on is
        left alone.  When one table fails, those not yet begun are given up.
        """
        needed = closure(names, lambda name: self._source(name) is not None)
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(needed)))) as pool:
            futures = [pool.submit(self.table, name) for name in needed]
            try:
                for future in as_completed(futures):
                    future.result()
            except BaseException:
                pool.shutdown(wait=False, cancel_futures=True)
                raise
        return self


# ---------------------------------------------------------------------------
# Validation


def _table_violations(name: str, tables: dict[str, DataFrame]) -> int:
    df = tables[name]
    total = 0
    if name in PRIMARY_KEYS:
        row = primary_key_counts(df, PRIMARY_KEYS[name]).first()
        total += row["null_key_rows"] + row["duplicate_key_rows"]
    links = quality.links_of(name, tables.__getitem__)
    if links:
        total += link_counts(df, links).agg(F.sum("orphans")).first()[0]
    widths = {c: warehouse_width(c) for c in text_columns(WAREHOUSE_SCHEMAS[name])}
    if widths:
        total += df.where(rows_with_long_text(df, widths)).count()
    return int(total)


def violation_counts(tables: dict[str, DataFrame], parallelism: int = 8) -> dict[str, int]:
    """Per table: primary-key, foreign-key and width violations, summed.

    Each table's checks are small aggregations over written tables; tables
    are checked concurrently.
    """
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {name: pool.submit(_table_violations, name, tables) for name in TABLES}
        return {name: f.result() for name, f in futures.items()}


# ---------------------------------------------------------------------------
# Versioned, resumable publishing

_STEP_SCHEMA = "table_name string, path string, rows long, finished_at double"
_COMMIT_SCHEMA = "fingerprint string, committed_at double, tables string, report string"
_REPORT_SCHEMA = "table_name string, rows long, violations long, published boolean"


def input_fingerprint(inputs: Inputs, parallelism: int = 8) -> str:
    """Identify the load's inputs by their data files: path, size and modification time.

    The files are listed by a ``binaryFile`` scan that never reads their
    content, so the cost grows with the number of files, not with the data;
    rewriting or adding any input file changes the fingerprint.
    """
    spark = inputs.spark

    def one(name: str) -> str:
        files = (spark.read.format("binaryFile")
                 .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
                 .load(table_path(inputs.base_dir, name))
                 .select("path", "length", "modificationTime"))
        row = files.agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.xxhash64("path", "length", "modificationTime")
                              .cast("decimal(38,0)")).alias("h")).first()
        return f"{name}:{row['n']}:{row['h']}"

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(one, WAREHOUSE_INPUTS))
    # The library version is part of the identity: a new version never reuses
    # tables that an older one built.
    return uuid.uuid5(uuid.NAMESPACE_OID, "|".join([__version__, *parts])).hex


def _append_record(spark: SparkSession, path: str, rows: list[tuple], schema: str) -> None:
    """Add records as a new folder of their own under ``path``.

    Concurrent writers never share an output folder, and a record appears
    only when its write job commits.
    """
    spark.createDataFrame(rows, schema).coalesce(1).write \
        .parquet(f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex}")


def default_root(spark: SparkSession) -> str:
    return f"{warehouse_root(spark).rstrip('/')}/regional_warehouse"


def published_tables(spark: SparkSession, root: str) -> dict[str, str] | None:
    """Paths of the newest published version, or None if nothing is published."""
    commits = read_or_empty(spark, f"{root}/_commits/*", _COMMIT_SCHEMA)
    latest = commits.orderBy(F.col("committed_at").desc()).limit(1).collect()
    return json.loads(latest[0]["tables"]) if latest else None


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table of the newest published version."""
    tables = published_tables(spark, root)
    if tables is None:
        raise FileNotFoundError(f"no published warehouse under {root}")
    return spark.read.parquet(tables[table])


def publish(spark: SparkSession, root: str, fingerprint: str, tables: dict[str, str],
            report: list[tuple]) -> None:
    """Make written tables the newest version under ``root``, all with one record."""
    _append_record(spark, f"{root}/_commits",
                   [(fingerprint, time.time(), json.dumps(tables), json.dumps(report))],
                   _COMMIT_SCHEMA)


def run_load(spark: SparkSession, input_dir: str, root: str | None = None,
             on_step: Callable[[str], None] | None = None) -> DataFrame:
    """Load, validate and publish the warehouse; return one report row per table.

    ``on_step`` is called with each table's name once its step is recorded
    (for progress reporting).  If the load stops, calling this again with the
    same inputs resumes it; once a load is published, calling it again
    returns the published report without writing anything.
    """
    root = (root or default_root(spark)).rstrip("/")
    inputs = Inputs(spark, input_dir)
    fingerprint = input_fingerprint(inputs)

    commits = read_or_empty(spark, f"{root}/_commits/*", _COMMIT_SCHEMA) \
        .where(F.col("fingerprint") == fingerprint).limit(1).collect()
    if commits:
        return spark.createDataFrame(json.loads(commits[0]["report"]), _REPORT_SCHEMA)

    load_dir = f"{root}/loads/{fingerprint}"
    steps_path = f"{load_dir}/_steps"
    done = {r["table_name"]: (r["path"], r["rows"])
            for r in read_or_empty(spark, f"{steps_path}/*", _STEP_SCHEMA).collect()}
    attempt = f"{load_dir}/attempt-{uuid.uuid4().hex}"
    paths = {name: path for name, (path, _) in done.items()}
    rows = {name: int(count) for name, (_, count) in done.items()}
    lock = threading.Lock()

    def source(name: str) -> DataFrame | None:
        return spark.read.parquet(paths[name]) if name in done else None

    def store(name: str, df: DataFrame) -> DataFrame:
        path = f"{attempt}/{name}"
        if name not in TABLES:
            # Recorded like the tables, so that a resumed load needn't build it again.
            df.write.parquet(path)
            _append_record(spark, steps_path, [(name, path, 0, time.time())], _STEP_SCHEMA)
            return spark.read.parquet(path)
        schema = WAREHOUSE_SCHEMAS[name]
        # The row count is observed while the table is written, not by a second scan.
        observed = Observation(f"{name}-{uuid.uuid4().hex}")
        conform_types(df.select(*schema.fieldNames()), schema) \
            .observe(observed, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        written = spark.read.parquet(path)
        count = int(observed.get["rows"])
        _append_record(spark, steps_path, [(name, path, count, time.time())], _STEP_SCHEMA)
        with lock:
            paths[name] = path
            rows[name] = count
        if on_step is not None:
            on_step(name)
        return written

    warehouse = Warehouse(inputs, source, store).prepare(*TABLES)
    violations = violation_counts({name: warehouse.table(name) for name in TABLES})
    ok = all(v == 0 for v in violations.values())
    report = [(name, rows[name], violations[name], ok) for name in TABLES]
    if ok:
        publish(spark, root, fingerprint, {name: paths[name] for name in TABLES}, report)
    return spark.createDataFrame(report, _REPORT_SCHEMA)
