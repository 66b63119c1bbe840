"""Jobs over the landing CSV files (held as raw lines in ``csv_lines``)."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema
from tarmac.functions import trimmed_name_col
from tarmac.operators.file_profile import profile_files
from tarmac.operators.reconcile import row_counts
from tarmac.plans.silver import SilverRun, raw_to_silver
from tarmac.session import scratch_dir, stage
from tarmac.sinks import catalog, line_archive
from tarmac.sources import landing
from tarmac.sources.tables import load_table

LINES_TABLE = "csv_lines"
LANDING_TABLE = "silver_from_landing"


@dataclass
class LandingRead:
    decoded: DataFrame
    headers: DataFrame
    width: int
    columns: list[str]


def read_landing(lines: DataFrame) -> LandingRead:
    """Settle the header names of every file (staged: they are small and read often).

    The decoded lines stay lazy: re-deriving them is a scan plus a per-file
    aggregate, cheaper than writing a full copy of the text.
    """
    decoded = landing.decoded_lines(lines)
    fields, width = landing.headers(decoded)
    fields = landing.checked_headers(fields)
    fields = stage(fields, "landing-headers")
    return LandingRead(decoded, fields, width, landing.column_order(fields) if width else [])


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, LINES_TABLE)


def bronze_csv_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep every delivered line unchanged under ``root`` (by default a new scratch folder), and
    give each archived file's length and digest, by which a rebuilt file can be checked."""
    root = root or os.path.join(scratch_dir(spark), "tarmac", f"bronze-{uuid.uuid4().hex}")
    return line_archive.file_digests(line_archive.archive_lines(_lines(spark, data_dir), root))


def csv_encoding_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: 'UTF-8' if its bytes are valid UTF-8, else 'ISO-8859-1'."""
    return landing.file_encodings(_lines(spark, data_dir))


def standardize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's header fields with their standard snake-case names; fails on collisions."""
    fields, _ = landing.headers(landing.decoded_lines(_lines(spark, data_dir)))
    return landing.checked_headers(fields)


def csv_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines whose field count differs from their header's, for quarantine."""
    r = read_landing(_lines(spark, data_dir))
    return landing.malformed_rows(r.decoded, r.headers)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line as text columns aligned by standard header name."""
    r = read_landing(_lines(spark, data_dir))
    return landing.scan(r.decoded, r.headers, r.width, r.columns)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """One inferred type per CSV column over all files together."""
    r = read_landing(_lines(spark, data_dir))
    return landing.infer_types(landing.scan(r.decoded, r.headers, r.width, r.columns), r.columns)


def csv_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each landing file as it stands, under its own trimmed headers."""
    r = read_landing(_lines(spark, data_dir))
    rows = stage(landing.row_values(r.decoded, r.headers, r.width), "landing-values")
    columns = r.headers.withColumn("column_name", trimmed_name_col(F.col("raw_name"), F.col("position")))
    return profile_files(rows, columns, spread=schema.OUTLIER_COLUMN, level="arr_flights")


@dataclass
class LandingLoad:
    table: DataFrame
    read: LandingRead
    run: SilverRun | None
    malformed: DataFrame | None
    ddl: str | None


def load_landing(lines: DataFrame, namespace: str = "silver", table: str = LANDING_TABLE,
                 location: str | None = None) -> LandingLoad:
    """Whole load: read every landing file, clean into silver, store it, check the stored table.

    Over-long rows are set aside (``malformed``), the raw table is typed by the
    inferred column types, cleaned, written over the target table (rows and
    schema), read back and reconciled; a shortfall fails the load.  Beside the table
    stand ``<table>_set_aside`` (over-long rows by file and line), ``<table>_audit``
    and ``<table>_audit_by_column`` (what cleaning changed).
    """
    spark = lines.sparkSession
    r = read_landing(lines)
    place = location or catalog.default_location(spark, namespace)
    if not r.columns:
        stored = catalog.save_table(spark.createDataFrame([], schema.SILVER_DDL), namespace, table, location=place)
        return LandingLoad(stored.table, r, None, None, stored.ddl)
    scanned = stage(landing.scan(r.decoded, r.headers, r.width, r.columns), "landing-scan")
    types = {row["column_name"]: row["inferred_type"] for row in landing.infer_types(scanned, r.columns).collect()}
    raw = landing.typed_scan(scanned, types)
    run = raw_to_silver(raw, standardize=False)
    # a column without any value was dropped; the stored table has it, all NULL
    silver = run.silver.select(*[F.col(c) if c in run.silver.columns else F.lit(None).cast(t).alias(c) for c, t in schema.SILVER_TYPES])
    stored = catalog.save_table(silver, namespace, table, location=place)
    check = row_counts(silver, stored.table).first()
    if not check["matches"]:
        raise RuntimeError(f"stored table holds {check['target_rows']} rows, expected {check['source_rows']}")
    missing = set(schema.SILVER_COLUMNS) ^ set(spark.table(f"{namespace}.{table}").columns)
    if missing:
        raise RuntimeError(f"stored table columns differ: {sorted(missing)}")
    malformed = landing.malformed_rows(r.decoded, r.headers)
    reports = {
        "set_aside": malformed.where("kind = 'long'"),
        "audit": spark.createDataFrame(run.summary(), "metric string, value bigint"),
        "audit_by_column": spark.createDataFrame(run.by_column(), "step string, column_name string, affected bigint"),
    }
    for name, report in reports.items():
        path = os.path.join(place, f"{table}_{name}") if place else None
        report.write.mode("overwrite").saveAsTable(f"{namespace}.{table}_{name}", path=path)
    return LandingLoad(stored.table, r, run, malformed, stored.ddl)


def csv_files_to_silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole load from the landing files to a stored, checked silver table (read back)."""
    return load_landing(_lines(spark, data_dir)).table


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole load again, and what it read, set aside, dropped, removed, filled and clamped.

    The audit is stored beside the silver table as ``<table>_load_audit`` and read back.
    """
    lines = _lines(spark, data_dir)
    load = load_landing(lines)
    encodings = landing.file_encodings(lines).agg(F.count(F.lit(1)), F.count_if(F.col("encoding") == landing.LATIN1)).first()
    wide = F.col("n_fields") - F.col("expected")
    data = landing.data_lines(load.read.decoded, load.read.headers).agg(F.count(F.lit(1)), F.count_if(wide < 0), F.count_if(wide > 0)).first()
    rows = [("read", item, n) for item, n in zip(("files", "latin1_files", "data_rows", "short_rows", "long_rows"), (*encodings, *data))]
    if load.run:
        rows += [("summary", metric, n) for metric, n in load.run.summary()] + load.run.by_column()
    name = f"silver.{LANDING_TABLE}_load_audit"
    place = catalog.default_location(spark, "silver")
    audit = spark.createDataFrame(rows, "section string, item string, value bigint").coalesce(1)
    audit.write.mode("overwrite").saveAsTable(name, path=os.path.join(place, f"{LANDING_TABLE}_load_audit") if place else None)
    return spark.table(name)

# Reference SQL (DuckDB) of the archive's files.
BRONZE_CSV_ARCHIVE_SQL = """
SELECT file_name, count(*) AS n_lines, CAST(sum(octet_length(line)) + count(*) - 1 AS BIGINT) AS n_bytes,
  sha256(unhex(string_agg(hex(line), '0A' ORDER BY line_no))) AS sha256
FROM csv_lines GROUP BY file_name
"""
