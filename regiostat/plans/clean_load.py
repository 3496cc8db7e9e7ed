"""Publishing a warehouse from inputs with faults: bad fact rows go to a quarantine table.

Where ``run_load`` publishes nothing if a single row is invalid, this load
sets aside the fact rows that break a key or a ratio and publishes the rest.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.functions.numeric import is_number_text
from regiostat.functions.text import trimmed
from regiostat.operators.relational import conform_types
from regiostat.plans import facts
from regiostat.plans.warehouse import DEPENDS, Warehouse, publish, published_tables
from regiostat.schemas import PRIMARY_KEYS, WAREHOUSE_SCHEMAS, text_columns, warehouse_width
from regiostat.session import materialize
from regiostat.sources.tables import Inputs

DIMENSIONS = ("dim_year", "dim_crime", "dim_indicator", "dim_municipality", "dim_parish", "dim_post",
              "dim_land_class")
FACTS = ("fact_land_use", "fact_crime", "fact_demography", "fact_security")


def cut_to_width(df: DataFrame) -> DataFrame:
    """Cut text that is longer than its column's declared width, not counting trailing spaces."""
    def cut(name: str) -> Column:
        width = warehouse_width(name)
        return F.when(F.length(trimmed(name)) > width, F.left(F.col(name), F.lit(width))) \
            .otherwise(F.col(name))

    return df.withColumns({c: cut(c) for c in text_columns(df.schema)})


def _security(w: Warehouse) -> DataFrame:
    """The security fact's rows, with null ratios and ``bad`` set where they can't be computed."""
    rows = facts.security_rows(w.population_long, w.dim_parish, w.dim_post, w.dim_year,
                               w.inputs.police_staffing)
    no_number = (F.trim("headcount") != "") & ~is_number_text("headcount")
    bad = F.coalesce(F.col("population") == 0, F.lit(False)) | \
        F.coalesce(F.col("area") == 0, F.lit(False)) | F.coalesce(no_number, F.lit(False))
    density, rate = facts.security_ratios()
    return rows.withColumn("bad", bad).select(
        "parish_sk", "post_sk", "year_sk", "population",
        F.when(~F.col("bad"), density).alias("density"),
        F.when(~F.col("bad"), rate).alias("police_per_1000"), "bad",
        F.create_map(F.lit("area"), F.col("area").cast("string"), F.lit("headcount"), "headcount")
        .alias("source"))


def judged_rows(name: str, rows: DataFrame) -> DataFrame:
    """A fact's rows with the first ``reason`` to set them aside (null: publish).

    ``rows`` may have ``bad``, true where a measure can't be computed.
    """
    keys = list(PRIMARY_KEYS[name])
    missing = F.lit(False)
    for key in keys:
        missing = missing | F.col(key).isNull()
    bad = F.col("bad") if "bad" in rows.columns else F.lit(False)
    first = materialize(rows.withColumn("reason", F.when(bad, "bad_value").when(missing, "null_key")),
                        name)
    repeated = (first.where("reason is null").groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
                .where("n > 1").select(*keys, F.lit("duplicate_key").alias("repeated")))
    return first.join(repeated, keys, "left") \
        .withColumn("reason", F.coalesce("reason", "repeated")).drop("repeated")


def _members_path(path: str) -> str:
    """Where the members of a dimension stored at ``path`` are kept with their whole text.

    Facts find their members by names that may be longer than the published columns.
    """
    folder, name = path.rsplit("/", 1)
    return f"{folder}/members/{name}"


def _write_tables(w: Warehouse, names: list[str], folder: str
                  ) -> tuple[dict[str, str], list[DataFrame]]:
    """Write tables to ``folder``; returns their paths and the fact rows to set aside."""
    others = [n for n in names if n != "fact_security"]
    w.prepare(*others, *(DEPENDS["fact_security"] if "fact_security" in names else ()))

    def write(name: str) -> tuple[str, DataFrame | None]:
        path, schema, aside = f"{folder}/{name}", WAREHOUSE_SCHEMAS[name], None
        rows = w.table(name) if name != "fact_security" else _security(w)
        if name in FACTS:
            keys = PRIMARY_KEYS[name]
            judged = judged_rows(name, rows)
            measures = [c for c in schema.fieldNames() if c not in keys]
            values = F.create_map(*[x for c in measures for x in (F.lit(c), F.col(c).cast("string"))])
            if "source" in judged.columns:
                values = F.map_concat(values, "source")
            aside = judged.where("reason is not null").select(
                F.lit(name).alias("table_name"),
                *[F.col(k).cast("int").alias(f"key_{i}") for i, k in enumerate(keys, 1)],
                "reason", values.alias("measures"))
            rows = judged.where("reason is null")
        else:
            rows.write.parquet(_members_path(path))
        conform_types(cut_to_width(rows.select(*schema.fieldNames())), schema).write.parquet(path)
        return path, aside

    with ThreadPoolExecutor(max_workers=8) as pool:
        written = dict(zip(names, pool.map(write, names)))
    return ({name: path for name, (path, _) in written.items()},
            [aside for _, aside in written.values() if aside is not None])


def publish_clean(spark: SparkSession, input_dir: str, root: str) -> DataFrame:
    """Publish the dimensions and all sound fact rows; return what was set aside, by key and reason.

    The tables, and the rows set aside as table ``quarantine``, become readable
    together by one record under ``root``.  If the load fails before that,
    the version published last stays the newest.
    """
    version = uuid.uuid4().hex
    folder = f"{root}/versions/{version}"
    paths, aside = _write_tables(Warehouse(Inputs(spark, input_dir)), [*DIMENSIONS, *FACTS], folder)
    quarantine = f"{folder}/quarantine"
    reduce(DataFrame.union, aside).write.parquet(quarantine)
    publish(spark, root, version, paths | {"quarantine": quarantine}, [])
    return (spark.read.parquet(quarantine)
            .groupBy("table_name", "key_1", "key_2", "key_3", "reason")
            .agg(F.count(F.lit(1)).alias("rows")))


def refresh_changed(spark: SparkSession, input_dir: str, root: str, changed: set[str]) -> DataFrame:
    """Build the ``changed`` tables anew and publish them with the others as they are stored.

    The new version names the files of the tables taken over, so these are
    neither built nor copied; rows set aside are kept or replaced with their
    table.  Without a published version every table is built.  If the refresh
    fails, the version published last stays the newest.  Returns for each table
    whether it was rebuilt, and its rows.
    """
    stored = published_tables(spark, root) or {}
    names = [*DIMENSIONS, *FACTS]
    kept = {n: stored[n] for n in names if n in stored and n not in changed}
    version = uuid.uuid4().hex
    folder = f"{root}/versions/{version}"
    w = Warehouse(Inputs(spark, input_dir), source=lambda name: (
        spark.read.parquet(_members_path(kept[name])) if name in kept and name in DIMENSIONS else None))
    built, aside = _write_tables(w, [n for n in names if n not in kept], folder)
    paths = kept | built
    if "quarantine" in stored:
        before = spark.read.parquet(stored["quarantine"])
        aside.append(before.where(F.col("table_name").isin(*kept)))
    quarantine = f"{folder}/quarantine"
    reduce(DataFrame.union, aside).write.parquet(quarantine)
    publish(spark, root, version, paths | {"quarantine": quarantine}, [])
    return reduce(DataFrame.union, [
        spark.read.parquet(paths[n]).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(n).alias("table_name"), F.lit(n in built).alias("rebuilt"), "rows")
        for n in names])
