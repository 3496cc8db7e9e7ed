"""Streaming jobs, the monthly upsert and the written splits, on made-up parcels."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from regiostat.plans.land import write_parcel_split
from regiostat.plans.sheets import scan_sheet_folder
from regiostat.schemas import INPUT_SCHEMAS
from regiostat.streaming import parcels as stream
from regiostat.streaming.upsert import current_target, merge_parcel_batches
from tests.compare import assert_same_rows

BASE = dt.datetime(2012, 1, 30, 22, 0)


def _parcels(n: int, seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        year = rnd.choice([2011.0, 2015.0, None, 1990.0])
        rows.append((rnd.choice(["010101", "010102", "10103", None, "010101"]),
                     rnd.choice(["Floresta", "FLORESTA ", "Urbano", None]),
                     rnd.choice([0.5, 1.25, None, 2.0]), 10.0, year,
                     BASE + dt.timedelta(hours=7 * i + rnd.randint(0, 5))))
    return rows


@pytest.fixture()
def folder(scratch):
    return f"{scratch}/stream-{uuid.uuid4().hex}"


def _write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, INPUT_SCHEMAS["land_parcels"]).coalesce(1) \
            .write.parquet(f"{folder}/arrivals/part{i:03d}")
    return f"{folder}/arrivals"


def _arrived(spark, source):
    return spark.read.schema(INPUT_SCHEMAS["land_parcels"]).parquet(f"{source}/*")


def test_running_totals_equal_batch_totals_across_a_restart(spark, folder):
    rows = _parcels(300, 1)
    first, second = rows[:200], rows[200:] + rows[:20]  # repeats arrive again later
    source = _write_batches(spark, folder, [first[:100], first[100:]])
    sink, ckpt = f"{folder}/sink", f"{folder}/ckpt"
    stream.streaming_land_use_totals(spark, f"{source}/*", sink, ckpt, max_files_per_trigger=1)
    spark.createDataFrame(second, INPUT_SCHEMAS["land_parcels"]).coalesce(1) \
        .write.parquet(f"{source}/part999")
    got = stream.streaming_land_use_totals(spark, f"{source}/*", sink, ckpt,
                                           max_files_per_trigger=1)
    want = stream.running_totals(_arrived(spark, source))
    assert_same_rows(got.collect(), want.collect(), "totals")


def test_daily_arrivals_equal_batch_counts(spark, folder):
    source = _write_batches(spark, folder, [_parcels(150, 2), _parcels(80, 3)])
    got = stream.daily_parcel_arrivals(spark, f"{source}/*", max_files_per_trigger=1)
    want = stream.daily_arrivals(_arrived(spark, source))
    assert_same_rows(got.collect(), want.collect(), "daily")


def test_deduplication_remembers_rows_across_restarts(spark, folder):
    rows = _parcels(120, 4)
    source = _write_batches(spark, folder, [rows[:60] + rows[:5], rows[60:]])
    sink, ckpt = f"{folder}/sink", f"{folder}/ckpt"
    stream.deduplicated_parcels(spark, f"{source}/*", sink, ckpt, max_files_per_trigger=1)
    spark.createDataFrame(rows[:30], INPUT_SCHEMAS["land_parcels"]).coalesce(1) \
        .write.parquet(f"{source}/part999")
    got = stream.deduplicated_parcels(spark, f"{source}/*", sink, ckpt)
    assert_same_rows(got.collect(), _arrived(spark, source).distinct().collect(), "dedup")


def test_monthly_merge_is_idempotent_and_order_free(spark, folder):
    parcels = spark.createDataFrame(_parcels(400, 5), INPUT_SCHEMAS["land_parcels"])
    all_at_once = merge_parcel_batches(parcels, f"{folder}/once").collect()

    root = f"{folder}/monthly"
    months = sorted(r[0] for r in parcels.select(
        F.date_format(F.date_trunc("month", "received_at"), "yyyy-MM-dd HH:mm:ss")).distinct()
        .collect())
    assert len(months) > 3
    for month in months:
        merge_parcel_batches(parcels, root, batches=[month])
    one_by_one = current_target(spark, root).collect()
    assert_same_rows(one_by_one, all_at_once, "monthly")

    again = merge_parcel_batches(parcels, root, batches=[months[1]]).collect()
    assert_same_rows(again, one_by_one, "re-merge")
    part = parcels.where("year = 2011 or year is null")
    early = f"{folder}/early"
    merge_parcel_batches(part, early)
    merge_parcel_batches(parcels, early, batches=months[:2])
    assert_same_rows(merge_parcel_batches(parcels, early).collect(), one_by_one, "late rows")
    expected_rows = sum(r["rows"] for r in one_by_one)
    assert expected_rows == parcels.count()


def test_parcel_split_writes_clean_and_quarantined_rows(spark, folder):
    parcels = spark.createDataFrame(_parcels(200, 6), INPUT_SCHEMAS["land_parcels"])
    population = spark.createDataFrame([("010101", "A", 2011, 10), ("010102", "B", 2011, 5)],
                                       "geo_code string, name string, year int, population int")
    c, q = write_parcel_split(parcels, population, f"{folder}/split")
    for some, name in ((c, "clean"), (q, "bad")):
        again = write_parcel_split(some.select(*parcels.columns), population, f"{folder}/{name}")
        assert [part.count() for part in again] == [c.count() * (name == "clean"),
                                                    q.count() * (name == "bad")]
    assert c.count() + q.count() == 200
    assert c.where(F.col("reason").isNotNull()).count() == 0
    assert set(r[0] for r in q.select("reason").distinct().collect()) <= {
        "unknown_parish", "no_class", "bad_year", "no_area"}


def test_sheet_folder_scan_skips_reserved_sheets(spark, folder):
    os.makedirs(f"{folder}/sheets")
    for name in ["2011", "2012", "log", "Sheet1", "Data_2011"]:
        with open(f"{folder}/sheets/{name}.csv", "w", encoding="utf-8") as fh:
            fh.write("ano,valor\n2011,1\n")
    df = scan_sheet_folder(spark, f"{folder}/sheets", "ano string, valor string")
    assert sorted(r[0] for r in df.select("sheet").distinct().collect()) == [
        "2011", "2012", "Data_2011"]


def test_stream_jobs_read_a_folder_shaped_table_once(spark, scratch):
    from regiostat import jobs
    from tests.test_golden_warehouse import INPUTS, write_inputs

    base = write_inputs(spark, f"{scratch}/folder-tables-{uuid.uuid4().hex}", INPUTS)
    parcels = spark.read.parquet(f"{base}/land_parcels.parquet")
    assert_same_rows(jobs.streaming_land_use_totals(spark, base).collect(),
                     stream.running_totals(parcels).collect(), "totals")
    assert jobs.deduplicated_parcels(spark, base).count() == parcels.distinct().count()


def test_continuous_totals_stream_can_be_stopped_and_read(spark, folder):
    rows = _parcels(90, 7)
    source = _write_batches(spark, folder, [rows[:45], rows[45:]])
    sink, ckpt = f"{folder}/sink", f"{folder}/ckpt"
    query = stream.start_land_use_totals(spark, f"{source}/*", sink, ckpt,
                                         processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = stream.read_land_use_totals(spark, sink)
    assert_same_rows(got.collect(), stream.running_totals(_arrived(spark, source)).collect(),
                     "continuous")
