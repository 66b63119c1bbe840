"""Loading jobs: store silver, check a stored table, compare and merge loads by key."""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema
from tarmac.operators import clean, profile, quality, reconcile, reference_fill
from tarmac.plans.common import RAW_TABLE, raw_rows, silver_rows, silver_run
from tarmac.plans.reference_sql import silver_sql, ustrip, with_silver
from tarmac.plans.silver import raw_to_silver as clean_to_silver
from tarmac.session import scratch_dir, stage
from tarmac.sinks import catalog, jdbc, versioned
from tarmac.sources.tables import load_table

SILVER_NAMESPACE = "silver"
SILVER_TABLE = "silver_airline_on_time"
STORED_TABLE = "silver_store"

log = logging.getLogger(__name__)


def silver_columns(spark: SparkSession, data_dir: str) -> list[str]:
    """The column names raw-to-silver produces, from one aggregate over the raw rows."""
    raw = clean.standardize_headers(raw_rows(spark, data_dir))
    empty = set(clean.empty_columns(raw))
    cols = [c for c in raw.columns if c not in empty]
    if schema.OUTLIER_COLUMN in cols:
        cols.append(f"is_outlier_{schema.OUTLIER_COLUMN}")
    return cols + ["flight_date"]


def silver_without_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with empty columns dropped: every silver column but the flag."""
    rows = silver_rows(spark, data_dir)
    keep = set(silver_columns(spark, data_dir))
    return rows.select(*[c for c in rows.columns if c in keep])


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the newly cleaned rows against the stored silver table."""
    return reconcile.row_counts(silver_rows(spark, data_dir), load_table(spark, data_dir, STORED_TABLE))


def reconcile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names of the newly cleaned frame against the stored table's."""
    return reconcile.column_differences(spark, silver_columns(spark, data_dir),
                                        load_table(spark, data_dir, STORED_TABLE).columns)


def top_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten cleaned columns with the most NULLs, with percent (blank text is not NULL)."""
    top = profile.null_profile(silver_without_flag(spark, data_dir), 10)
    return profile.ranked(top, [F.col("nulls").desc(), F.col("column_name")])


#: The count columns whose ranges are reported.
RANGE_COLUMNS = ("arr_flights", "carrier_ct", "weather_ct", "nas_ct", "security_ct")


def measure_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of the range-checked count columns of the cleaned rows."""
    return reconcile.measure_ranges(silver_without_flag(spark, data_dir), list(RANGE_COLUMNS))


def validate_load(source: DataFrame, target: DataFrame) -> DataFrame:
    """Checks of a stored table against its source frame, as (check, item, source_value,
    target_value, ok): row counts, column presence, NULL counts and ranges of the
    range-checked columns."""
    spark = source.sparkSession
    counts = reconcile.row_counts(source, target).select(
        F.lit("row_count").alias("check"), F.lit(None).cast("string").alias("item"),
        F.col("source_rows").cast("double").alias("source_value"),
        F.col("target_rows").cast("double").alias("target_value"), F.col("matches").alias("ok"))
    cols = reconcile.column_differences(spark, source.columns, target.columns).select(
        F.lit("column").alias("check"), F.col("column_name").alias("item"),
        F.when(F.col("status") != "extra_in_target", 1.0).otherwise(0.0).alias("source_value"),
        F.when(F.col("status") != "missing_in_target", 1.0).otherwise(0.0).alias("target_value"),
        (F.col("status") == "both").alias("ok"))
    shared = [c for c in source.columns if c in target.columns]
    sn = profile.null_profile(source.select(*shared), None).select("column_name", F.col("nulls").alias("s"))
    tn = profile.null_profile(target.select(*shared), None).select("column_name", F.col("nulls").alias("t"))
    nulls = sn.join(tn, "column_name", "full_outer").select(
        F.lit("nulls").alias("check"), F.col("column_name").alias("item"),
        F.coalesce("s", F.lit(0)).cast("double").alias("source_value"),
        F.coalesce("t", F.lit(0)).cast("double").alias("target_value"),
        (F.coalesce("s", F.lit(0)) == F.coalesce("t", F.lit(0))).alias("ok"))
    checked = reconcile.range_check_columns(source.select(*shared))
    rs = reconcile.measure_ranges(source, checked)
    rt = reconcile.measure_ranges(target, checked)
    ranges = rs.join(rt.select("column_name", F.col("min_value").alias("tmin"), F.col("max_value").alias("tmax")),
                     "column_name")
    rng = ranges.select(F.explode(F.array(
        F.struct(F.lit("range_min").alias("check"), F.col("column_name").alias("item"),
                 F.col("min_value").cast("double").alias("source_value"), F.col("tmin").cast("double").alias("target_value"),
                 ((F.col("min_value") == F.col("tmin")) & (F.col("tmin") >= 0)).alias("ok")),
        F.struct(F.lit("range_max").alias("check"), F.col("column_name").alias("item"),
                 F.col("max_value").cast("double").alias("source_value"), F.col("tmax").cast("double").alias("target_value"),
                 (F.col("max_value") == F.col("tmax")).alias("ok")),
    )).alias("e")).select("e.*")
    return counts.unionByName(cols).unionByName(nulls).unionByName(rng)


def silver_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store silver as the catalog table silver.silver_airline_on_time and read it back."""
    silver = silver_run(spark, data_dir).silver
    stored = catalog.save_table(silver, SILVER_NAMESPACE, SILVER_TABLE,
                                location=catalog.default_location(spark, SILVER_NAMESPACE))
    return stored.table


def validate_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the table stored by an earlier load against the newly cleaned rows; nothing is written."""
    source = stage(silver_run(spark, data_dir).silver, "validate-source")
    return validate_load(source, load_table(spark, data_dir, STORED_TABLE))


def silver_jdbc_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the JDBC table silver.silver_airline_on_time with silver and read it back.

    The database and credentials come from the TARMAC_JDBC_* environment variables.
    """
    return jdbc.load_and_check(silver_run(spark, data_dir).silver)


def load_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, natural keys a new load adds, removes or changes against the stored table."""
    return reconcile.load_changes(load_table(spark, data_dir, STORED_TABLE), silver_rows(spark, data_dir),
                                  list(schema.NATURAL_KEY), list(schema.MEASURE_COLUMNS))


def silver_upsert_by_key(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge newly cleaned rows into the stored table by natural key and return the merged table.

    Stored rows of matched keys are replaced, new keys inserted, the rest kept.  The
    stored table is taken from ``data_dir`` into ``target`` (by default a new folder
    under the scratch space, since the input folder is read-only), merged there in
    place, and read back; the counts of rows replaced, kept and inserted are logged.
    """
    target = target or os.path.join(scratch_dir(spark), "tarmac", f"silver-store-{uuid.uuid4().hex}")
    if versioned.current_path(spark, target) is None:
        versioned.write_parts(load_table(spark, data_dir, STORED_TABLE), target, "year")
    new = silver_run(spark, data_dir).silver.drop("flight_date")
    counts = merge_into_store(spark, target, new, list(schema.NATURAL_KEY)).first()
    log.info("merge by key: %s", counts.asDict())
    return versioned.read_current(spark, target)


def merge_into_store(spark: SparkSession, root: str, new: DataFrame, key: list[str]) -> DataFrame:
    """Merge ``new`` into the versioned table at ``root``: the merge becomes its next version.

    ``key`` includes ``year``, by which the table is stored in parts.  Only years with new rows
    are read and written again; the new version refers to the last one for all others.
    Readers see the merged rows once the version is complete.  Returns the counts of rows
    replaced, kept and inserted.
    """
    stored = versioned.read_current(spark, root)
    if stored is None:
        raise ValueError(f"no stored table under {root}")
    new = stage(new, "merge-new")
    names = {versioned.part_name(r["year"]) for r in new.select("year").distinct().collect()}
    parts = versioned.current_parts(spark, root)
    touched = [folder for name, folder in parts.items() if name in names]
    old = spark.read.schema(stored.schema).parquet(*touched) if touched else stored.limit(0)
    if not parts:  # stored in one piece so far: divided from now on
        old = stored
    old = stage(reconcile.mark_replaced(old, new, key), "merge-stored")  # the counts, the layout and the merge each read it
    counts = reconcile.upsert_counts(old, new, key).withColumn("rows_kept", F.col("rows_kept") + (stored.count() - old.count())).collect()
    if names:
        versioned.write_parts(catalog.lookup_layout(reconcile.upsert_by_key(old, new, key)), root, "year")
    return spark.createDataFrame(counts, "rows_replaced bigint, rows_kept bigint, rows_inserted bigint")


def to_current_schema(stored: DataFrame) -> DataFrame:
    """Rows of the earlier loader with today's columns, types and NULLs; rows in today's form stay as they are.

    That loader wrote missing codes as the text 'NAN' and missing names as 'nan', and no date.
    """
    absent = dict.fromkeys(schema.CODE_COLUMNS, "NAN") | dict.fromkeys(schema.NAME_COLUMNS, "nan")
    dated = clean.derive_period_date(stored)
    return dated.select(*[
        (F.nullif(F.col(c), F.lit(absent[c])) if c in absent else F.col(c).cast(t)).alias(c) for c, t in schema.SILVER_TYPES])


def migrate_store(spark: SparkSession, root: str) -> DataFrame:
    """Bring the versioned table at ``root`` to the current schema, as its next version, and return it read back.

    An invalid period, or a table that reads back with other columns or another number of rows,
    fails the migration, and readers keep the version before it.
    """
    stored = versioned.read_current(spark, root)
    if stored is None:
        raise ValueError(f"no stored table under {root}")
    n_rows = stored.count()

    def whole(written: DataFrame) -> None:
        found = written.count()
        if found != n_rows or tuple(written.dtypes) != schema.SILVER_TYPES:
            raise RuntimeError(f"migration wrote {found} of {n_rows} rows with columns {written.dtypes}")

    versioned.write_parts(catalog.lookup_layout(to_current_schema(stored)), root, "year", check=whole)
    return versioned.read_current(spark, root)


def stored_silver_migration(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Migrate the table stored by the earlier loader so that it can be merged and compared with new loads.

    It is taken from ``data_dir``, which is only read, into ``target`` (by default a new scratch
    folder) and migrated there in place.
    """
    target = target or os.path.join(scratch_dir(spark), "tarmac", f"migrated-store-{uuid.uuid4().hex}")
    if versioned.current_path(spark, target) is None:
        versioned.write_parts(load_table(spark, data_dir, STORED_TABLE), target, "year")
    return migrate_store(spark, target)


def silver_reference_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with missing carriers and names filled from the reference lists; logs how many per column."""
    silver = stage(silver_run(spark, data_dir).silver, "silver-to-fill")  # each list is asked about it before the fill
    filled = stage(reference_fill.fill_from_references(
        silver, load_table(spark, data_dir, "carriers"), load_table(spark, data_dir, "airports")), "reference-filled")
    for r in reference_fill.fill_counts(filled).collect():
        log.info("%s: %d values filled, %d still missing", r["column_name"], r["filled"], r["missing"])
    return filled.select(*silver.columns)


def incremental_file_ingest(spark: SparkSession, data_dir: str, runs: int = 3, root: str | None = None) -> DataFrame:
    """Load the delivered files into silver in arrival order over ``runs`` runs.

    Each run loads only files not recorded before and rebuilds silver over all
    loaded rows; state lives under ``root`` (by default a new scratch folder).
    """
    from tarmac.plans import ingest

    rows = load_table(spark, data_dir, RAW_TABLE)
    files = load_table(spark, data_dir, "raw_files")
    root = root or os.path.join(scratch_dir(spark), "tarmac", f"ingest-{uuid.uuid4().hex}")
    n_files = files.count()
    per_run = max(1, -(-n_files // max(1, runs)))
    return ingest.ingest_all(spark, root, rows, files, max_files=per_run)


def latest_revision_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver built only from each natural key's most recently received file."""
    kept = quality.latest_delivery(load_table(spark, data_dir, RAW_TABLE), load_table(spark, data_dir, "raw_files"))
    return clean_to_silver(kept.drop("file_id")).silver


# Reference SQL (DuckDB) stating what the jobs above return.
RECONCILE_ROW_COUNTS_SQL = with_silver("""
SELECT (SELECT count(*) FROM silver) AS source_rows, (SELECT count(*) FROM silver_store) AS target_rows,
  (SELECT count(*) FROM silver) = (SELECT count(*) FROM silver_store) AS matches,
  abs((SELECT count(*) FROM silver) - (SELECT count(*) FROM silver_store)) AS difference
""")

MEASURE_RANGES_SQL = with_silver(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(min({c}) AS BIGINT) AS min_value, CAST(max({c}) AS BIGINT) AS max_value FROM silver"
    for c in ("arr_flights", "carrier_ct", "weather_ct", "nas_ct", "security_ct")))

TOP_NULL_COLUMNS_SQL = with_silver(
    "SELECT row_number() OVER (ORDER BY nulls DESC, column_name) AS rank, column_name, nulls, 100.0 * nulls / rows AS pct FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows FROM silver"
                         for c in schema.SILVER_COLUMNS)
    + ") WHERE nulls > 0 ORDER BY nulls DESC, column_name LIMIT 10")

_MEAS = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in schema.MEASURE_COLUMNS)
LOAD_CHANGE_REPORT_SQL = with_silver(f"""
, o AS (SELECT DISTINCT year, month, carrier, airport, {_MEAS} FROM silver_store),
n AS (SELECT DISTINCT year, month, carrier, airport, {_MEAS} FROM silver),
ko AS (SELECT DISTINCT year, month, carrier, airport FROM o),
kn AS (SELECT DISTINCT year, month, carrier, airport FROM n),
keys AS (SELECT * FROM ko UNION SELECT * FROM kn),
diff AS (SELECT year, month, carrier, airport FROM ((SELECT * FROM o EXCEPT SELECT * FROM n) UNION ALL (SELECT * FROM n EXCEPT SELECT * FROM o))),
st AS (
  SELECT k.year, CASE
    WHEN NOT EXISTS (SELECT 1 FROM ko WHERE ko.year IS NOT DISTINCT FROM k.year AND ko.month IS NOT DISTINCT FROM k.month AND ko.carrier IS NOT DISTINCT FROM k.carrier AND ko.airport IS NOT DISTINCT FROM k.airport) THEN 'added'
    WHEN NOT EXISTS (SELECT 1 FROM kn WHERE kn.year IS NOT DISTINCT FROM k.year AND kn.month IS NOT DISTINCT FROM k.month AND kn.carrier IS NOT DISTINCT FROM k.carrier AND kn.airport IS NOT DISTINCT FROM k.airport) THEN 'removed'
    WHEN EXISTS (SELECT 1 FROM diff d WHERE d.year IS NOT DISTINCT FROM k.year AND d.month IS NOT DISTINCT FROM k.month AND d.carrier IS NOT DISTINCT FROM k.carrier AND d.airport IS NOT DISTINCT FROM k.airport) THEN 'changed'
    ELSE 'unchanged' END AS status
  FROM keys k)
SELECT year, status, count(*) AS n_keys FROM st GROUP BY year, status
""").replace(")\n\n, o AS", "), o AS")

_LATEST = f"""
WITH j AS (SELECT d.*, f.received_at, upper({ustrip('d.carrier')}) AS kc, upper({ustrip('d.airport')}) AS ka
           FROM delay_stats d JOIN raw_files f USING (file_id)),
w AS (SELECT year AS wy, month AS wm, kc AS wc, ka AS wa, arg_max(file_id, (received_at, file_id)) AS wf
      FROM j GROUP BY year, month, kc, ka),
kept AS (SELECT j.* EXCLUDE (received_at, kc, ka) FROM j JOIN w ON j.year IS NOT DISTINCT FROM w.wy
  AND j.month IS NOT DISTINCT FROM w.wm AND j.kc IS NOT DISTINCT FROM w.wc AND j.ka IS NOT DISTINCT FROM w.wa AND j.file_id = w.wf)
"""
LATEST_REVISION_SILVER_SQL = _LATEST + f", silver AS ({silver_sql('kept')})\nSELECT * FROM silver"

# The incremental ingest ends with raw-to-silver over every row whose file is in the manifest.
INCREMENTAL_FILE_INGEST_SQL = ("WITH loaded AS (SELECT * FROM delay_stats WHERE file_id IN (SELECT file_id FROM raw_files)), "
                               f"silver AS ({silver_sql('loaded')})\nSELECT * FROM silver")
SILVER_CATALOG_LOAD_SQL = with_silver("SELECT * FROM silver")

_STORE_COLS = ", ".join(c for c in schema.SILVER_COLUMNS if c != "flight_date")
_STORE_CAST = ", ".join(
    f"CAST({c} AS INTEGER) AS {c}" if t == "bigint" else c for c, t in schema.SILVER_TYPES if c != "flight_date")
SILVER_UPSERT_BY_KEY_SQL = with_silver(f"""
, new AS (SELECT {_STORE_CAST} FROM silver),
keys AS (SELECT DISTINCT year, month, carrier, airport FROM new)
SELECT {_STORE_COLS} FROM silver_store s
WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.year IS NOT DISTINCT FROM s.year AND k.month IS NOT DISTINCT FROM s.month
  AND k.carrier IS NOT DISTINCT FROM s.carrier AND k.airport IS NOT DISTINCT FROM s.airport)
UNION ALL SELECT {_STORE_COLS} FROM new
""").replace(")\n\n, new AS", "), new AS")

RECONCILE_COLUMNS_SQL = f"""
WITH src AS (SELECT unnest([{", ".join(repr(c) for c in schema.SILVER_COLUMNS)}]) AS column_name),
tgt AS (SELECT column_name FROM (DESCRIBE silver_store))
SELECT column_name, CASE WHEN column_name IN (SELECT column_name FROM tgt) THEN 'both' ELSE 'missing_in_target' END AS status,
  {len(schema.SILVER_COLUMNS)} AS n_source, (SELECT count(*) FROM tgt) AS n_target FROM src
UNION ALL
SELECT column_name, 'extra_in_target', {len(schema.SILVER_COLUMNS)}, (SELECT count(*) FROM tgt) FROM tgt
WHERE column_name NOT IN (SELECT column_name FROM src)
"""

STORED_SILVER_MIGRATION_SQL = "SELECT " + ", ".join(
    "make_date(year, month, 1) AS flight_date" if c == "flight_date"
    else f"nullif({c}, '{'NAN' if c in schema.CODE_COLUMNS else 'nan'}') AS {c}" if t == "string"
    else f"CAST({c} AS {t}) AS {c}" for c, t in schema.SILVER_TYPES) + " FROM silver_store"


def _only(value: str, source: str) -> str:
    return f"(SELECT CASE WHEN count(DISTINCT {value}) = 1 THEN min({value}) END FROM {source} AND {value} <> '')"


_IN_FORCE = "c.valid_from <= flight_date AND (c.valid_to IS NULL OR flight_date < c.valid_to)"
SILVER_REFERENCE_FILL_SQL = with_silver(f"""
, c AS (SELECT upper({ustrip('carrier')}) AS code, {ustrip('carrier_name')} AS name, valid_from, valid_to FROM carriers),
a AS (SELECT upper({ustrip('airport')}) AS code, {ustrip('airport_name')} AS name FROM airports),
one AS (SELECT * REPLACE (CASE WHEN coalesce(carrier, '') <> '' THEN carrier ELSE coalesce(
  {_only('c.code', "c WHERE c.name = carrier_name AND carrier_name <> '' AND " + _IN_FORCE)}, carrier) END AS carrier) FROM silver)
SELECT * REPLACE (
  CASE WHEN coalesce(carrier_name, '') <> '' THEN carrier_name ELSE coalesce(
    {_only('c.name', "c WHERE c.code = carrier AND carrier <> '' AND " + _IN_FORCE)}, carrier_name) END AS carrier_name,
  CASE WHEN coalesce(airport_name, '') <> '' THEN airport_name ELSE coalesce(
    {_only('a.name', "a WHERE a.code = airport AND airport <> ''")}, airport_name) END AS airport_name)
FROM one
""").replace(")\n\n, c AS", "), c AS")
