"""Refreshing a published warehouse, the history of its totals, and streams that resume.

All rows are made up for the tests.
"""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from regiostat import jobs
from regiostat.plans import clean_load, facts, history
from regiostat.plans.freshness import tables_to_refresh
from regiostat.plans.warehouse import TABLES, published_tables, read_published
from regiostat.schemas import INPUT_SCHEMAS, LOG_SCHEMAS
from tests.compare import assert_same_rows
from tests.test_golden_warehouse import INPUTS, write_inputs


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_only_changed_tables_are_built_again(spark, scratch, monkeypatch):
    folder = f"{scratch}/refresh-{uuid.uuid4().hex}"
    root = f"{folder}/out"
    # A crime type whose name is longer than its published column.
    long = {**INPUTS, "crime_catalog": [tuple(v + " x" * 200 if v == INPUTS["crime_catalog"][0][1] else v
                                              for v in r) for r in INPUTS["crime_catalog"]]}
    clean_load.publish_clean(spark, write_inputs(spark, f"{folder}/old", long), root)
    before = published_tables(spark, root)
    new = {**long, "crime_counts": [*long["crime_counts"], long["crime_counts"][0]]}
    base = write_inputs(spark, f"{folder}/new", new)

    def fail(*args):
        raise OSError("made up")

    with monkeypatch.context() as broken:
        broken.setattr(facts, "fact_crime", fail)
        with pytest.raises(OSError):
            clean_load.refresh_changed(spark, base, root, {"fact_crime"})
    assert published_tables(spark, root) == before

    report = clean_load.refresh_changed(spark, base, root, {"fact_crime"}).collect()
    assert len(report) == 11 and {r["table_name"] for r in report if r["rebuilt"]} == {"fact_crime"}
    after = published_tables(spark, root)
    assert {n for n in after if after[n] != before[n]} == {"fact_crime", "quarantine"}
    clean_load.publish_clean(spark, base, f"{folder}/full")
    for r in report:
        want = rows_of(read_published(spark, f"{folder}/full", r["table_name"]))
        assert r["rows"] == len(want)
        assert_same_rows(rows_of(read_published(spark, root, r["table_name"])), want)
    aside = [read_published(spark, x, "quarantine").withColumn("measures", F.to_json("measures"))
             for x in (root, f"{folder}/full")]
    assert_same_rows(*map(rows_of, aside))


def test_everything_is_refreshed_without_a_published_version(spark):
    versions = spark.createDataFrame([("a", datetime(2024, 1, 1), None)],
                                     LOG_SCHEMAS["warehouse_versions"])
    writes = spark.createDataFrame(
        [("land_parcels", datetime(2024, 1, 1), "x"), ("land_parcels", datetime(2024, 3, 1), "y")],
        LOG_SCHEMAS["input_writes"])
    assert tables_to_refresh(versions, writes) == set(TABLES)
    loaded = versions.withColumn("published_at", F.col("started_at"))
    assert tables_to_refresh(loaded, writes) == {"dim_land_class", "fact_land_use"}


def test_history_of_totals(spark, monkeypatch):
    def at(day, hour=0):
        return datetime(2024, 1, day, hour)

    versions = spark.createDataFrame(
        [("v2", at(5, 12), at(6)), ("v1", at(5, 6), at(6)), ("v1b", at(5, 6), at(6)),
         ("v3", at(9), at(9)), ("open", at(7), None), ("v3", at(9), at(9))],
        LOG_SCHEMAS["warehouse_versions"])
    arrivals = [("a ", "Mato", 1.0, at(1)), ("a", "mato ", None, at(5, 6)), ("a", "MATO", 2.0, at(5, 7)),
                ("a", "mato", 4.0, at(5, 13)), ("a", "mato", 8.0, at(9, 1)), ("a", "mato", 8.0, None),
                (None, None, None, at(6)), ("b", "x", 3.0, at(5, 12)), ("b", "x", 3.0, at(5, 12))]
    parcels = spark.createDataFrame([(p, c, a, 2020.0, t) for p, c, a, t in arrivals],
                                    "parish_code string, land_class string, area_km2 double, "
                                    "year double, received_at timestamp")
    want = [("a", "mato", 2020.0, "v1", "v2", 2, 1.0), ("a", "mato", 2020.0, "v2", "v3", 3, 3.0),
            ("a", "mato", 2020.0, "v3", None, 4, 7.0), (None, None, 2020.0, "v3", None, 1, 0.0),
            ("b", "x", 2020.0, "v2", None, 2, 6.0)]
    assert_same_rows(rows_of(history.land_use_history(parcels, versions)), want)
    monkeypatch.setattr(history, "BROADCAST_LOADS", 0)
    assert_same_rows(rows_of(history.land_use_history(parcels, versions)), want)
    assert history.land_use_history(parcels, versions.limit(0)).count() == 0


def test_streaming_jobs_go_on_where_they_stopped(spark, scratch):
    base = f"{scratch}/stream-{uuid.uuid4().hex}"
    parcels = spark.createDataFrame(INPUTS["land_parcels"], INPUT_SCHEMAS["land_parcels"]).coalesce(1)
    parcels.write.parquet(f"{base}/land_parcels.parquet")
    parcels.write.mode("append").parquet(f"{base}/land_parcels.parquet")
    streams = (jobs.streaming_land_use_totals, jobs.daily_parcel_arrivals, jobs.deduplicated_parcels)
    spark.conf.set(jobs.STREAMS_SETTING, f"{base}/streams")
    try:
        for job in streams:
            job(spark, base)
        parcels.write.mode("append").parquet(f"{base}/land_parcels.parquet")
        resumed = [rows_of(job(spark, base)) for job in streams]
        batches = spark.read.parquet(f"{base}/streams/land-use-totals/*/result")
        assert batches.select("batch_id").distinct().count() == 2
    finally:
        spark.conf.unset(jobs.STREAMS_SETTING)
    for job, got in zip(streams, resumed):
        assert_same_rows(got, rows_of(job(spark, base)))
