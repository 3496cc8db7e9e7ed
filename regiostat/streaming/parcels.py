"""Structured Streaming jobs over arriving land parcels.

Parcels arrive as Parquet files in a folder; each job reads them with
``readStream`` and a fixed schema and keeps its progress and state in a
checkpoint folder, so a restarted job resumes where it stopped.

Aggregates are emitted in ``update`` mode through ``foreachBatch``: every
micro-batch appends the groups it changed, tagged with the batch id, to a
Parquet sink.  The current result is, per group, the row of the newest
batch.  A batch replayed after a failure writes the same rows again under
the same id, which leaves that result unchanged, so the sink is exactly-once
in effect without deleting anything.  Deduplication emits plain rows in
``append`` mode to Spark's file sink, whose commit log makes it exactly-once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.functions.text import fold_key, trimmed
from regiostat.plans.land import is_late
from regiostat.schemas import INPUT_SCHEMAS
from regiostat.session import new_scratch_path
from regiostat.sources.tables import read_or_empty

PARCEL_KEYS = ["parish_code", "land_class_key", "year"]


def parcel_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                  file_glob: str | None = None) -> DataFrame:
    """Parcels arriving as Parquet files in the folder ``source``, with a fixed schema.

    ``file_glob`` keeps only matching file names (for a folder shared with
    other tables).
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS["land_parcels"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def parcel_key_columns() -> list[Column]:
    return [trimmed("parish_code").alias("parish_code"),
            fold_key("land_class").alias("land_class_key"), F.col("year")]


def running_totals(parcels: DataFrame) -> DataFrame:
    """Rows and km2 per (trimmed code, class key, year); works on a stream or a table."""
    return (parcels.groupBy(*parcel_key_columns())
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("area_km2").alias("__km2"))
            .select(*PARCEL_KEYS, "rows", F.coalesce("__km2", F.lit(0.0)).alias("area_km2")))


def daily_arrivals(parcels: DataFrame) -> DataFrame:
    """Rows, km2 and late rows per UTC day of arrival; works on a stream or a table."""
    late = is_late(F.col("year"), F.col("received_at"))
    return (parcels.groupBy(F.window("received_at", "1 day").alias("__w"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("area_km2").alias("__km2"),
                 F.count(F.when(late, 1)).alias("late_rows"))
            .select(F.col("__w.start").alias("window_start"), "rows",
                    F.coalesce("__km2", F.lit(0.0)).alias("area_km2"), "late_rows"))


def start_update_sink(aggregate: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None):
    """Start a streaming aggregate that appends changed groups per batch to ``sink``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(sink)

    writer = (aggregate.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_update_sink(spark: SparkSession, sink: str, keys: list[str], values: list[str],
                     schema: str) -> DataFrame:
    """Current result of an update sink: per key, the values of the newest batch.

    A sink that no batch has written to yet is an empty result.
    """
    rows = read_or_empty(spark, sink, f"{schema}, batch_id long")
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return rows.groupBy(*keys).agg(latest.alias("__v")).select(*keys, "__v.*")


_TOTALS_SCHEMA = "parish_code string, land_class_key string, year double, rows long, area_km2 double"
_DAILY_SCHEMA = "window_start timestamp, rows long, area_km2 double, late_rows long"


def _run(spark, aggregate, label, keys, values, schema, sink=None, checkpoint=None):
    sink = sink or new_scratch_path(spark, f"{label}-sink")
    checkpoint = checkpoint or new_scratch_path(spark, f"{label}-checkpoint")
    query = start_update_sink(aggregate, sink, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_update_sink(spark, sink, keys, values, schema)


def start_land_use_totals(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          processing_time: str = "1 minute",
                          max_files_per_trigger: int | None = None,
                          file_glob: str | None = None):
    """Keep the running totals up to date as parcel files arrive; returns the query.

    Runs until stopped.  ``read_land_use_totals`` gives the current totals
    at any time, and a restart with the same checkpoint resumes exactly.
    """
    stream = parcel_stream(spark, source, max_files_per_trigger, file_glob)
    return start_update_sink(running_totals(stream), sink, checkpoint, available_now=False,
                             processing_time=processing_time)


def read_land_use_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Current running totals written by ``start_land_use_totals``."""
    return read_update_sink(spark, sink, PARCEL_KEYS, ["rows", "area_km2"], _TOTALS_SCHEMA)


def streaming_land_use_totals(spark: SparkSession, source: str, sink: str | None = None,
                              checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None,
                              file_glob: str | None = None) -> DataFrame:
    """Process all parcels available under ``source`` and return the running totals."""
    stream = parcel_stream(spark, source, max_files_per_trigger, file_glob)
    return _run(spark, running_totals(stream), "land-use-totals", PARCEL_KEYS,
                ["rows", "area_km2"], _TOTALS_SCHEMA, sink, checkpoint)


def daily_parcel_arrivals(spark: SparkSession, source: str, sink: str | None = None,
                          checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None,
                          file_glob: str | None = None) -> DataFrame:
    """Process all parcels available under ``source`` and return per-day arrival counts."""
    stream = parcel_stream(spark, source, max_files_per_trigger, file_glob)
    return _run(spark, daily_arrivals(stream), "daily-arrivals", ["window_start"],
                ["rows", "area_km2", "late_rows"], _DAILY_SCHEMA, sink, checkpoint)


def deduplicated_parcels(spark: SparkSession, source: str, sink: str | None = None,
                         checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None,
                         watermark_delay: str | None = None,
                         file_glob: str | None = None) -> DataFrame:
    """Pass each distinct parcel row on once, remembering seen rows across restarts.

    Without ``watermark_delay`` every distinct row stays in the state store
    (exact whatever the arrival order; use the RocksDB state store for large
    state).  With a delay such as ``"7 days"``, repeats are assumed to arrive
    within that long of the original's ``received_at`` and state older than
    the watermark is dropped, which bounds the state.
    """
    stream = parcel_stream(spark, source, max_files_per_trigger, file_glob)
    columns = stream.columns
    if watermark_delay:
        distinct = stream.withWatermark("received_at", watermark_delay) \
            .dropDuplicatesWithinWatermark(columns)
    else:
        distinct = stream.dropDuplicates(columns)
    sink = sink or new_scratch_path(spark, "dedup-sink")
    checkpoint = checkpoint or new_scratch_path(spark, "dedup-checkpoint")
    query = (distinct.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", sink)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(INPUT_SCHEMAS["land_parcels"]).parquet(sink)
