"""Shared inputs of the jobs: the raw on-time rows and their cleaned forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.silver import SilverRun, clean_rows, raw_to_silver
from tarmac.sources.tables import load_table

RAW_TABLE = "delay_stats"
FILE_ID = "file_id"


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw on-time rows as delivered, without the file id."""
    return load_table(spark, data_dir, RAW_TABLE).drop(FILE_ID)


def silver_run(spark: SparkSession, data_dir: str) -> SilverRun:
    """The full raw-to-silver cleaning of the raw rows, with its audit."""
    return raw_to_silver(raw_rows(spark, data_dir))


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows without the outlier flag, for reports on silver measures."""
    return clean_rows(raw_rows(spark, data_dir))
