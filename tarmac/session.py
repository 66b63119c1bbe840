"""Session helpers: building a session for command-line use and finding scratch space.

The library never assumes it owns the session: results must not depend on the
ANSI or time-zone settings, so expressions use ``try_*`` forms and explicit UTC.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "tarmac") -> SparkSession:
    """A session configured for these jobs: adaptive execution, UTC, Arrow, streaming state on disk."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return spark


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  Only a local-mode session
    without the setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tarmac jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-"))
        path = sc.getCheckpointDir()
    return path


_STAGED: list[str] = []

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the scratch folder and read it back.

    Cuts the lineage at an expensive point (a deduplicating shuffle, say) so that
    several later passes read the columns they need instead of recomputing it,
    and so that a lost executor costs a re-read rather than a recompute.  The written
    table replaces the shuffle files behind it, so Spark drops those at once instead of
    keeping them until the session's next garbage collection.
    """
    spark = df.sparkSession
    path = os.path.join(scratch_dir(spark), "tarmac", f"{label}-{uuid.uuid4().hex}")
    _STAGED.append(path)
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.parquet(path)


def release_staged(spark: SparkSession) -> int:
    """Delete the staged folders this process wrote, and nothing else.

    Call it once the results that read them have been consumed (written or
    collected): DataFrames built on a released folder can no longer run.
    Returns how many folders were removed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _STAGED:
        p = jvm.org.apache.hadoop.fs.Path(_STAGED.pop())
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            fs.delete(p, True)
            removed += 1
    return removed
