"""An archive of delivered text files, kept line by line exactly as they came."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sinks.versioned import path_exists

LINE_KEY = ("file_name", "line_no")
DIGESTS = "file_name string, n_lines bigint, n_bytes bigint, sha256 string"


def archive_lines(lines: DataFrame, root: str) -> DataFrame:
    """Add the lines that the archive at ``root`` lacks and return all that it holds.

    ``lines`` has the columns file_name, line_no (unique within a file) and line, the bytes without
    the line feed.  A line stored before is not stored again, so a stopped run can be repeated.
    A file that comes again with other bytes fails the run: the archive never changes.
    """
    spark = lines.sparkSession
    lines = lines.select(*LINE_KEY, "line")
    if path_exists(spark, root):
        stored = read_archive(spark, root).select(*LINE_KEY, F.col("line").alias("__stored"), F.lit(True).alias("__known"))
        changed = F.raise_error(F.concat(F.lit("archived file delivered with other content: "), F.col("file_name"))).cast("boolean")
        is_new = F.when(F.col("__known").isNull(), True).when(F.col("line").eqNullSafe(F.col("__stored")), False).otherwise(changed)
        lines = lines.join(stored, list(LINE_KEY), "left").where(is_new).select(*LINE_KEY, "line")
    lines.sortWithinPartitions(*LINE_KEY).write.mode("append").parquet(root)
    return read_archive(spark, root)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """All archived lines, in the form in which they were delivered."""
    return spark.read.schema("file_name string, line_no bigint, line binary").parquet(root)


def file_digests(lines: DataFrame) -> DataFrame:
    """Per file, its number of lines, its length and the SHA-256 digest of its content.

    The content is the lines in order with single line feeds between them.  Spark sorts the
    lines of each file, spilling where needed, and the digest takes them batch by batch, so
    a file may be larger than a task's memory.
    """
    ordered = lines.select(*LINE_KEY, "line").repartition("file_name").sortWithinPartitions(*LINE_KEY)
    return ordered.mapInArrow(_digest_files, DIGESTS)


def _digest_files(batches):
    name, digest, n_lines, n_bytes = None, None, 0, 0
    schema = pa.schema([("file_name", pa.string()), ("n_lines", pa.int64()), ("n_bytes", pa.int64()), ("sha256", pa.string())])
    for batch in batches:
        done = []
        for file_name, line in zip(batch.column("file_name").to_pylist(), batch.column("line").to_pylist()):
            if digest is None or file_name != name:
                if digest is not None:
                    done.append((name, n_lines, n_bytes, digest.hexdigest()))
                name, digest, n_lines, n_bytes = file_name, hashlib.sha256(), 0, 0
            piece = (b"\n" if n_lines else b"") + (line or b"")
            digest.update(piece)
            n_lines, n_bytes = n_lines + 1, n_bytes + len(piece)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*done), schema)], schema=schema)
    if digest is not None:
        last = (name, n_lines, n_bytes, digest.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(last, schema)], schema=schema)
