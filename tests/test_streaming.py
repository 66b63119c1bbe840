"""Streaming jobs on hand-built files: restart from a checkpoint, dedup across batches."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, compare_with_sql, data_dir
from tarmac.plans import cleaning, streams
from tarmac.streaming import arrival, silver_stream


def test_cleaning_stream_restarts_and_drops_repeats(spark):
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "delay_stats.parquet"))
    rows = raw.orderBy("year", "month", "carrier", "airport", "arr_flights").limit(40).collect()
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, sink, ckpt = (os.path.join(root, x) for x in ("source", "sink", "checkpoint"))
    os.makedirs(source)

    def deliver(part, name):
        tmp = os.path.join(root, "tmp-" + name)
        spark.createDataFrame(part, raw.schema).coalesce(1).write.parquet(tmp)
        shutil.copyfile(glob.glob(os.path.join(tmp, "*.parquet"))[0], os.path.join(source, name + ".parquet"))

    deliver(rows[:30], "f1")
    first = silver_stream.stream_to_silver(spark, source, sink, ckpt).count()
    # A later file repeats ten earlier rows and brings ten new ones.
    deliver(rows[20:40], "f2")
    out = silver_stream.stream_to_silver(spark, source, sink, ckpt)
    expected = silver_stream.clean_stream(spark.createDataFrame(rows, raw.schema))
    assert first <= 30
    assert_same_rows(out.collect(), expected.collect(), columns=out.columns)


def test_results_do_not_depend_on_shuffle_partitions(spark):
    d = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(cleaning.raw_to_silver(spark, d).collect())
        assert_same_rows(results[0], results[1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_rows(spark, folder):
    d = data_dir(folder)
    compare_with_sql(streams.stream_late_rows(spark, d), streams.STREAM_LATE_ROWS_SQL, d)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latest_month_totals(spark, folder):
    d = data_dir(folder)
    compare_with_sql(streams.stream_latest_month_totals(spark, d), streams.STREAM_LATEST_MONTH_TOTALS_SQL, d)


def test_month_totals_restart_and_take_files_in_any_order(spark):
    d, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="stream-test-")
    raw, files = (spark.read.parquet(os.path.join(d, f"{name}.parquet")) for name in ("delay_stats", "raw_files"))
    source, out, checkpoint = (os.path.join(root, x) for x in ("source", "out", "checkpoint"))
    for part in (1, 0):
        raw.where(raw["file_id"] % 2 == part).coalesce(1).write.mode("append").parquet(source)
        arrival.latest_month_totals(spark, source, files, out, checkpoint)
    restarted = arrival.latest_month_totals(spark, source, files, out, checkpoint)
    compare_with_sql(restarted, streams.STREAM_LATEST_MONTH_TOTALS_SQL, d)


def test_late_rows_of_a_file_that_comes_in_two_batches(spark):
    d, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="stream-test-")
    raw, files = (spark.read.parquet(os.path.join(d, f"{name}.parquet")) for name in ("delay_stats", "raw_files"))
    source, out, checkpoint = (os.path.join(root, x) for x in ("source", "out", "checkpoint"))
    known = files.orderBy("received_at", "file_id").collect()
    split = known[len(known) // 2]["file_id"]
    rank = F.array_position(F.array(*[F.lit(f["file_id"]) for f in known]), F.col("file_id"))
    half = F.col("year") * 12 + F.col("month") > raw.where(F.col("file_id") == split).agg(F.median(F.col("year") * 12 + F.col("month"))).first()[0]
    second = (rank > len(known) // 2 + 1) | ((F.col("file_id") == split) & ~half)
    assert raw.where(F.col("file_id") == split).select(second).distinct().count() == 2
    for part in (~second, second):  # the file's newest months come first
        raw.where(part).coalesce(1).write.mode("append").parquet(source)
        found = arrival.late_rows(spark, source, files, out, checkpoint)
    compare_with_sql(found, streams.STREAM_LATE_ROWS_SQL, d)


def test_month_totals_read_only_the_years_of_a_batch(spark):
    d, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="stream-test-")
    raw, files = (spark.read.parquet(os.path.join(d, f"{name}.parquet")) for name in ("delay_stats", "raw_files"))
    source, out, checkpoint = (os.path.join(root, x) for x in ("source", "out", "checkpoint"))
    raw.where("year < 2010").coalesce(1).write.parquet(source)
    arrival.latest_month_totals(spark, source, files, out, checkpoint)
    for gone in glob.glob(os.path.join(out, "delivered", "batch_id=0", "__year=2004", "*.parquet")):
        with open(gone, "wb") as f:
            f.write(b"unreadable")  # a later batch without 2004 must not need it
    raw.where("year < 0").coalesce(1).write.mode("append").parquet(source)  # no rows
    arrival.latest_month_totals(spark, source, files, out, checkpoint)
    raw.where("year >= 2010").coalesce(1).write.mode("append").parquet(source)
    compare_with_sql(arrival.latest_month_totals(spark, source, files, out, checkpoint), streams.STREAM_LATEST_MONTH_TOTALS_SQL, d)


def test_months_of_a_batch_are_sent_to_the_rows(spark):
    rows = spark.range(100_000).selectExpr("id", "2020 + id % 2 AS year", "nullif(id % 12, 0) AS month", "id % 5000 div 4999 AS batch_id", "2020 + id % 2 AS __year")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")
    try:
        found = arrival.rows_of_touched_months(rows, 1)
        plan = found._jdf.queryExecution().executedPlan().toString()
        months = {(r["year"], r["month"]) for r in rows.where("batch_id = 1").collect()}
        assert {r["id"] for r in found.collect()} == {r["id"] for r in rows.collect() if (r["year"], r["month"]) in months}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
