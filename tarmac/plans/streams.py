"""Streaming jobs over the raw on-time table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tarmac import schema
from tarmac.plans.common import RAW_TABLE
from tarmac.plans.loading import LATEST_REVISION_SILVER_SQL
from tarmac.plans.reference_sql import with_silver
from tarmac.session import scratch_dir
from tarmac.sources.tables import load_table
from tarmac.streaming import arrival, silver_stream


def _run_dir(spark: SparkSession, label: str) -> str:
    return os.path.join(scratch_dir(spark), "tarmac", f"{label}-{uuid.uuid4().hex}")


def stream_raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw table read as a stream into an append-only silver sink."""
    root = _run_dir(spark, "stream-silver")
    return silver_stream.stream_to_silver(spark, os.path.join(data_dir, f"{RAW_TABLE}.parquet"),
                                          os.path.join(root, "sink"), os.path.join(root, "checkpoint"))


def stream_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of distinct raw records per reporting month, from a stream."""
    root = _run_dir(spark, "stream-counts")
    return silver_stream.stream_monthly_counts(spark, os.path.join(data_dir, f"{RAW_TABLE}.parquet"),
                                               os.path.join(root, "sink"), os.path.join(root, "checkpoint"))


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows older than three months before the newest month that had arrived before their file."""
    root = _run_dir(spark, "stream-late-rows")
    return arrival.late_rows(spark, os.path.join(data_dir, f"{RAW_TABLE}.parquet"), load_table(spark, data_dir, "raw_files"),
                             os.path.join(root, "out"), os.path.join(root, "checkpoint"), delay_months=3)


def stream_latest_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, late flights and delay minutes per carrier and month, from each key's latest delivery."""
    root = _run_dir(spark, "stream-month-totals")
    return arrival.latest_month_totals(spark, os.path.join(data_dir, f"{RAW_TABLE}.parquet"), load_table(spark, data_dir, "raw_files"),
                                       os.path.join(root, "out"), os.path.join(root, "checkpoint"))


# Reference SQL (DuckDB) stating what the jobs above return.
_RAW_NAN = ", ".join(
    c if c in ("year", "month", "carrier", "carrier_name", "airport", "airport_name", "arr_cancelled")
    else f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in schema.RAW_COLUMNS)

STREAM_MONTHLY_COUNTS_SQL = f"""
SELECT year, month, count(*) AS total FROM (SELECT DISTINCT {_RAW_NAN} FROM delay_stats) GROUP BY year, month
"""

STREAM_RAW_TO_SILVER_SQL = with_silver(
    "SELECT " + ", ".join(c for c in schema.SILVER_COLUMNS if c not in ("is_outlier_arr_delay", "flight_date"))
    + ", flight_date FROM silver")

STREAM_LATE_ROWS_SQL = """
WITH f AS (SELECT file_id, row_number() OVER (ORDER BY received_at, file_id) AS seq FROM raw_files),
r AS (SELECT d.*, f.seq, CASE WHEN d.month BETWEEN 1 AND 12 AND d.year BETWEEN 1 AND 9999
                              THEN make_date(CAST(d.year AS INTEGER), CAST(d.month AS INTEGER), 1) END AS ev
      FROM delay_stats d JOIN f USING (file_id)),
m AS (SELECT seq, max(ev) AS max_event FROM r GROUP BY seq),
w AS (SELECT seq, CAST(max(max_event) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       - INTERVAL 3 MONTH AS DATE) AS watermark FROM m)
SELECT r.file_id, r.year, r.month, r.carrier, r.airport, w.watermark FROM r JOIN w USING (seq) WHERE r.ev < w.watermark
"""

STREAM_LATEST_MONTH_TOTALS_SQL = f"""
SELECT carrier, year, month, CAST(sum(arr_flights) AS BIGINT) AS flights, CAST(sum(arr_del15) AS BIGINT) AS delayed,
       sum(arr_delay) AS delay_minutes
FROM ({LATEST_REVISION_SILVER_SQL}) GROUP BY carrier, year, month
"""
