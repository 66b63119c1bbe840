"""Read the input tables of a dataset folder by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``.

    Reading by path keeps Catalyst's column pruning and filter pushdown: a job
    that selects two columns reads two columns.
    """
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
