"""Store the silver rows as a catalog table laid out for lookups, and read it back.

Layout: files are partitioned by ``year`` (a lookup on one year reads one folder),
rows are range-partitioned and sorted by (year, month, carrier, airport) so that
Parquet min/max statistics skip row groups for month and code lookups, and the
code columns carry Parquet bloom filters.  Range partitioning spreads a hot year
over several writers instead of one.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.clean import quoted
from tarmac.session import scratch_dir

LOOKUP_SORT = ("year", "month", "carrier", "airport")
BLOOM_COLUMNS = ("carrier", "airport")


@dataclass
class StoredTable:
    name: str
    ddl: str
    table: DataFrame


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if absent; a new one goes under ``location`` when given."""
    if spark.catalog.databaseExists(namespace):
        return
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`{where}")


def lookup_layout(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Range-partition and sort rows for lookups by period and codes."""
    cols = [c for c in LOOKUP_SORT if c in df.columns]
    if not cols:
        return df
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *[quoted(c) for c in cols]).sortWithinPartitions(*[quoted(c) for c in cols])


def save_table(df: DataFrame, namespace: str, table: str, partition_by: str | None = "year",
               location: str | None = None) -> StoredTable:
    """Replace the table's rows and schema with ``df`` and return it read back.

    Overwriting through ``saveAsTable`` replaces both rows and schema, also when the
    earlier table had other columns or other years.  The read-back restores the
    frame's column order and types (partitioning moves the partition column last).
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace, location)
    full = f"`{namespace}`.`{table}`"
    writer = lookup_layout(df).write.mode("overwrite").format("parquet")
    for c in BLOOM_COLUMNS:
        if c in df.columns:
            writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    if partition_by and partition_by in df.columns:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(full)
    ddl = spark.sql(f"SHOW CREATE TABLE {full}").first()[0]
    back = spark.table(full)
    back = back.select(*[quoted(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    return StoredTable(full, ddl, back)


def default_location(spark: SparkSession, namespace: str) -> str | None:
    """Where a namespace created by these jobs lives when the caller names no place.

    A persistent catalog uses its own warehouse (None).  A catalog in memory forgets its
    tables when the session ends, but not their files, so each session gets a fresh folder.
    """
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") != "in-memory":
        return None
    base = spark.conf.get("tarmac.warehouse.dir", None)
    if not base:
        base = os.path.join(scratch_dir(spark), "tarmac", f"warehouse-{uuid.uuid4().hex}")
        spark.conf.set("tarmac.warehouse.dir", base)
    return os.path.join(base, f"{namespace}.db")


def read_table(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """A stored table by name, columns in the given order."""
    t = spark.table(name)
    return t.select(*[quoted(c) for c in columns]) if columns else t


def year_lookup(spark: SparkSession, name: str, year: int) -> DataFrame:
    """Rows of one year; the partition filter prunes every other year's folder."""
    return spark.table(name).where(F.col("year") == year)
