"""Incremental ingest of delivered files into silver, in arrival order, restartable.

State lives in a folder of its own:

* ``bronze/batch=<id>/`` holds the raw rows of the files a batch loaded,
* ``ledger/batch=<id>/`` records which files that batch loaded, written only after
  its bronze rows are complete,
* ``silver/v-<n>/`` holds the silver table, rebuilt from every recorded batch as a
  new version after each run, so outlier quartiles always cover all loaded rows.

A batch id is derived from the files it holds, and both writes of a batch
overwrite their folder, so a run that stops anywhere can simply be started
again: files without a ledger entry are loaded (once), and bronze folders
without a ledger entry are never read.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import quality
from tarmac.plans.silver import SilverRun, raw_to_silver
from tarmac.sinks import versioned


@dataclass
class IngestRun:
    loaded_files: list[int]
    batch_id: str | None
    silver: DataFrame | None
    orphan_rows: DataFrame


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def recorded_files(spark: SparkSession, root: str) -> DataFrame:
    """Files recorded as loaded, with their batch."""
    ledger = os.path.join(root, "ledger")
    if not _exists(spark, ledger):
        return spark.createDataFrame([], "file_id bigint, received_at timestamp, batch string")
    return spark.read.parquet(ledger)


def pending_files(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Manifest files not yet recorded, in arrival order (ties by file id)."""
    done = recorded_files(spark, root).select("file_id")
    return files.join(done, "file_id", "left_anti").orderBy("received_at", "file_id")


def ingest_run(spark: SparkSession, root: str, rows: DataFrame, files: DataFrame,
               max_files: int | None = None) -> IngestRun:
    """Load the next ``max_files`` pending files (all when None) and rebuild silver."""
    pend = pending_files(spark, root, files).select("file_id", "received_at")
    if max_files:
        pend = pend.limit(max_files)
    batch_files = pend.collect()  # one row per file of this batch: a per-file summary
    orphans = quality.manifest_orphans(rows, files).where(F.col("issue") == "rows_without_manifest")
    orphans.write.mode("overwrite").parquet(os.path.join(root, "orphans"))
    if not batch_files:
        return IngestRun([], None, rebuild_silver(spark, root) if uncovered_batches(spark, root) else read_silver(spark, root), orphans)
    ids = [r["file_id"] for r in batch_files]
    batch = hashlib.sha1(",".join(map(str, ids)).encode()).hexdigest()[:16]
    batch = f"b{batch}"  # else an id such as 12e9012 is read back as a number
    chosen = spark.createDataFrame(batch_files, "file_id bigint, received_at timestamp")
    # Spark does not know how few these are, and would shuffle every row for them.
    batch_rows = rows.join(F.broadcast(chosen.select("file_id")), "file_id", "left_semi")
    batch_rows.write.mode("overwrite").parquet(os.path.join(root, "bronze", f"batch={batch}"))
    chosen.write.mode("overwrite").parquet(os.path.join(root, "ledger", f"batch={batch}"))
    silver = rebuild_silver(spark, root)
    return IngestRun(ids, batch, silver, orphans)


def loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of every recorded batch (bronze folders without a ledger entry are ignored)."""
    batches = recorded_files(spark, root).select("batch").distinct()
    bronze = spark.read.parquet(os.path.join(root, "bronze"))
    return bronze.join(batches, "batch", "left_semi").drop("batch")


def rebuild_silver(spark: SparkSession, root: str) -> DataFrame:
    """Recompute silver over all loaded rows and store it as the next silver version.

    The batches it covers are recorded afterwards: a run that stops before that
    leaves them open, and the next run rebuilds silver even if no file is pending.
    """
    covered = recorded_files(spark, root).select("batch").distinct().collect()
    run: SilverRun = raw_to_silver(loaded_rows(spark, root).drop("file_id"))
    silver = spark.read.parquet(versioned.write_version(run.silver, os.path.join(root, "silver")))
    spark.createDataFrame(covered, "batch string").write.mode("append").parquet(os.path.join(root, "covered"))
    return silver


def uncovered_batches(spark: SparkSession, root: str) -> bool:
    """Whether the ledger records batches that no finished silver version covers."""
    recorded = recorded_files(spark, root).select("batch")
    if not _exists(spark, os.path.join(root, "covered")):
        return bool(recorded.head(1))
    covered = spark.read.parquet(os.path.join(root, "covered"))
    return bool(recorded.join(covered, "batch", "left_anti").head(1))


def read_silver(spark: SparkSession, root: str) -> DataFrame | None:
    return versioned.read_current(spark, os.path.join(root, "silver"))


def ingest_all(spark: SparkSession, root: str, rows: DataFrame, files: DataFrame,
               max_files: int | None = None) -> DataFrame:
    """Run until no file is pending; return the silver table."""
    while True:
        run = ingest_run(spark, root, rows, files, max_files)
        if not run.loaded_files:
            return run.silver
