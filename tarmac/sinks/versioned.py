"""An append-only versioned Parquet table: every replacement is a new version folder.

``<root>/v-00000001/``, ``<root>/v-00000002/``, ... ; a version counts once its
``_SUCCESS`` marker exists, and readers take the highest complete version.  A write
that stops part-way leaves an incomplete folder that no reader sees, and no
replacement ever deletes earlier data.

A version may also be written in parts (one folder per value of a column).  It lists where
each part lies, so a version that changes one part stores that part alone and refers to
earlier versions for the rest.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v-(\d{8})$")
_PARTS, _PART = "parts", "version_part"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """(number, complete) of every version folder under ``root``."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = _VERSION.match(st.getPath().getName())
        if m and st.isDirectory():
            done = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            out.append((int(m.group(1)), done))
    return sorted(out)


def current_path(spark: SparkSession, root: str) -> str | None:
    done = [n for n, ok in versions(spark, root) if ok]
    return os.path.join(root, f"v-{done[-1]:08d}") if done else None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    path = current_path(spark, root)
    if path is None:
        return None
    parts = current_parts(spark, root)
    return spark.read.parquet(*(parts.values() if parts else [path]))


def _next_path(spark: SparkSession, root: str) -> str:
    existing = versions(spark, root)
    return os.path.join(root, f"v-{existing[-1][0] + 1 if existing else 1:08d}")


def _complete(spark: SparkSession, path: str) -> None:
    marker, fs = _fs(spark, os.path.join(path, "_SUCCESS"))
    fs.create(marker, False).close()


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version (never over an existing folder) and return its path."""
    path = _next_path(df.sparkSession, root)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_tables(tables: dict[str, DataFrame], root: str,
                 check: Callable[[dict[str, DataFrame]], None] = lambda written: None) -> dict[str, DataFrame]:
    """Publish several tables together as the next version and return them read back.

    Each table is a folder of the version.  The marker that makes the version count is
    written last, so readers see either all of the new tables or all of the old ones.
    ``check`` gets the written tables before that; if it raises, the version never counts.
    """
    spark = next(iter(tables.values())).sparkSession
    path = _next_path(spark, root)
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(os.path.join(path, name))
    written = {name: spark.read.parquet(os.path.join(path, name)) for name in tables}
    check(written)
    _complete(spark, path)
    return written


def current_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """Where each part of the current version lies, by the name of its folder; empty for a version in one piece."""
    path = current_path(spark, root)
    listed = os.path.join(path, _PARTS) if path else None
    p, fs = _fs(spark, listed or root)
    if not listed or not fs.exists(p):
        return {}
    return {r["part"]: r["folder"] for r in spark.read.parquet(listed).collect()}


def part_name(value) -> str:
    """The folder name of the part that holds rows with this value of the dividing column."""
    return f"{_PART}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def write_parts(df: DataFrame, root: str, by: str,
                check: Callable[[DataFrame], None] = lambda written: None) -> list[str]:
    """Write ``df`` divided by the integer column ``by`` as the next version and return the parts written.

    These parts replace their namesakes; all other parts stay as and where they are.
    ``check`` gets the version read back before it counts; if it raises, it never does.
    """
    spark = df.sparkSession
    parts, path = current_parts(spark, root), _next_path(spark, root)
    rows, fs = _fs(spark, os.path.join(path, "rows"))
    df.withColumn(_PART, df[by]).write.partitionBy(_PART).mode("errorifexists").parquet(rows.toString())
    written = {st.getPath().getName(): st.getPath().toString() for st in fs.listStatus(rows) if st.isDirectory()}
    if not written and not parts:  # an empty table still has columns
        written = {"none": os.path.join(path, "rows", "none")}
        df.limit(0).write.parquet(written["none"])
    check(spark.read.parquet(*(parts | written).values()))
    spark.createDataFrame(sorted((parts | written).items()), "part string, folder string").coalesce(1).write.parquet(os.path.join(path, _PARTS))
    _complete(spark, path)
    return sorted(written)
