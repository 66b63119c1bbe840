"""Delivered files in arrival order: late rows against an event-time watermark,
and monthly totals where a re-delivered key replaces its earlier values.

The stream reads the table of delivered rows; inside a micro-batch, files are ordered
by the manifest's arrival time (ties by file id), and rows of files that the manifest
does not know are left out.  Each micro-batch writes only folders named after its batch
id, so a batch replayed after a failure rewrites the same folders and nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.clean import period_date
from tarmac.operators.quality import latest_delivery
from tarmac.plans.silver import clean_rows
from tarmac.session import stage
from tarmac.streaming.sources import parquet_stream, path_status


def _watermarks(newest: DataFrame, manifest: DataFrame, delay_months: int) -> DataFrame:
    """Per file, the newest event date of all files that arrived before it, minus the delay.

    ``newest`` has ``file_id`` and ``newest``, a row per file and micro-batch at most.
    """
    files = newest.groupBy("file_id").agg(F.max("newest").alias("newest")).join(manifest.select("file_id", "received_at"), "file_id")
    before = Window.orderBy("received_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file_id", F.add_months(F.max("newest").over(before), -delay_months).alias("watermark"))


def late_rows(spark: SparkSession, source: str, manifest: DataFrame, out: str, checkpoint: str,
              delay_months: int = 3, files_per_batch: int | None = None) -> DataFrame:
    """Rows whose event month is before the watermark when their file is processed.

    A file's watermark is the latest event date of every file that arrived before it
    minus ``delay_months``.  Late rows go to their own output (``out/late``)
    instead of being dropped; each micro-batch keeps its files' latest event dates in
    ``out/state``.  ``source`` must offer rows in the arrival order of their files, but a
    file's rows may come in several micro-batches: they never raise their own watermark.
    """
    state, late_dir = os.path.join(out, "state"), os.path.join(out, "late")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("__ev", period_date(F.col("year"), F.col("month"), lenient=True))
        rows.groupBy("file_id").agg(F.max("__ev").alias("newest")).write.mode("overwrite").parquet(
            os.path.join(state, f"batch_id={batch_id}"))
        newest = batch.sparkSession.read.parquet(state).where(F.col("batch_id") <= batch_id)
        (rows.join(_watermarks(newest, manifest, delay_months), "file_id").where(F.col("__ev") < F.col("watermark"))
         .select("file_id", "year", "month", "carrier", "airport", F.col("watermark").cast("date").alias("watermark"))
         .write.mode("overwrite").parquet(os.path.join(late_dir, f"batch_id={batch_id}")))

    q = (parquet_stream(spark, source, max_files_per_trigger=files_per_batch).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(handle).trigger(availableNow=True).start())
    q.awaitTermination()
    if path_status(spark, late_dir) is None:
        return spark.createDataFrame([], "file_id bigint, year bigint, month bigint, carrier string, airport string, watermark date")
    return spark.read.parquet(late_dir).drop("batch_id")


def latest_month_totals(spark: SparkSession, source: str, manifest: DataFrame, out: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Per carrier and month totals of the current rows, kept as files stream in.

    Each batch appends its rows to ``out/delivered``, in folders by year, and recomputes the
    months that it touches from the latest delivery of each natural key, whatever order files
    came in; it reads only the years of those months.  A month's totals are those of the last
    batch that touched it.
    """
    delivered, totals = os.path.join(out, "delivered"), os.path.join(out, "totals")
    month = ["year", "month"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        by_year = batch.withColumn("__year", F.coalesce("year", F.lit(0)))
        by_year.write.mode("overwrite").partitionBy("__year").parquet(os.path.join(delivered, f"batch_id={batch_id}"))
        # A batch without rows leaves no file to take the columns from.
        so_far = s.read.schema(by_year.schema.add("batch_id", "long")).parquet(delivered)
        month_totals(latest_delivery(rows_of_touched_months(so_far, batch_id), manifest).drop("file_id")).write.mode("overwrite").parquet(
            os.path.join(totals, f"batch_id={batch_id}"))

    q = (parquet_stream(spark, source, max_files_per_trigger=files_per_batch).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(handle).trigger(availableNow=True).start())
    q.awaitTermination()
    written = spark.read.parquet(totals)
    last = written.groupBy(*month).agg(F.max("batch_id").alias("last"))
    newest = [written[c].eqNullSafe(last[c]) for c in month] + [written["batch_id"] == last["last"]]
    return written.join(last, newest, "left_semi").select("carrier", *month, "flights", "delayed", "delay_minutes")


def rows_of_touched_months(delivered: DataFrame, batch_id: int) -> DataFrame:
    """All rows delivered up to this batch in the months that it touches, without their batch and year folder.

    The list of months is stored before the join, so that Spark knows how short it is and sends it
    to the rows; otherwise every row would be shuffled to find its month.
    """
    month = ["year", "month"]
    touched = stage(delivered.where(F.col("batch_id") == batch_id).select("__year", *month).distinct(), "touched-months")
    years = [r["__year"] for r in touched.select("__year").distinct().collect()]
    rows = delivered.where((F.col("batch_id") <= batch_id) & F.col("__year").isin(years)).drop("batch_id", "__year")
    return rows.join(touched, [rows[c].eqNullSafe(touched[c]) for c in month], "left_semi")


def month_totals(rows: DataFrame) -> DataFrame:
    """Flights, late flights and delay minutes per cleaned carrier and month."""
    silver = clean_rows(rows)
    return silver.groupBy("carrier", "year", "month").agg(
        F.sum("arr_flights").cast("bigint").alias("flights"),
        F.sum("arr_del15").cast("bigint").alias("delayed"),
        F.sum("arr_delay").alias("delay_minutes"))
