"""Streaming readers over Parquet folders or single Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def path_status(spark: SparkSession, path: str):
    """Hadoop's status of a path in any store, or None where nothing is there."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def parquet_stream(spark: SparkSession, path: str, schema: StructType | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files, or a single file.

    Files are taken oldest modification time first; ``max_files_per_trigger=1``
    makes every file its own micro-batch.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    status = path_status(spark, path)
    if status is None or status.isDirectory():
        return reader.parquet(path)
    # A single file: a one-file glob under its folder.
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("basePath", folder).parquet(os.path.join(folder, name[:-1] + f"[{name[-1]}]"))
