"""Data-quality jobs over the raw rows, the cleaned rows, the file manifest and the
reference lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac import schema
from tarmac.operators import quality
from tarmac.plans.common import RAW_TABLE, silver_rows
from tarmac.plans.reference_sql import ustrip, with_silver
from tarmac.sources.tables import load_table


def natural_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys occurring more than once after cleaning, and whether their rows differ.

    Distinctness over the cleaned columns equals distinctness over all silver
    columns: the outlier flag and the date are functions of columns compared here.
    """
    return quality.key_conflicts(silver_rows(spark, data_dir), list(schema.NATURAL_KEY))


def delay_sum_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows whose total delay disagrees with the sum of the five causes."""
    return quality.sum_mismatch(silver_rows(spark, data_dir), "arr_delay", [f"{c}_delay" for c in schema.CAUSES])


def code_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier or airport codes reported with more than one name in one month."""
    return quality.code_name_conflicts(
        silver_rows(spark, data_dir),
        {"carrier": ("carrier", "carrier_name"), "airport": ("airport", "airport_name")})


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned carrier and airport codes missing from the reference lists."""
    silver = silver_rows(spark, data_dir)
    carriers = quality.unknown_codes(silver, "carrier", "carrier", load_table(spark, data_dir, "carriers"), "carrier")
    airports = quality.unknown_codes(silver, "airport", "airport", load_table(spark, data_dir, "airports"), "airport")
    return carriers.unionByName(airports)


def quarantine_bad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose text count column cannot be read as a number, with the text."""
    return quality.unreadable_counts(load_table(spark, data_dir, RAW_TABLE), "arr_cancelled")


def carrier_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported carrier names against the reference name valid for the code and month."""
    return quality.name_mismatch(silver_rows(spark, data_dir), load_table(spark, data_dir, "carriers"))


def manifest_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disagreements between delivered rows and the file manifest."""
    return quality.manifest_orphans(load_table(spark, data_dir, RAW_TABLE), load_table(spark, data_dir, "raw_files"))


def rows_outside_file_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose reporting month lies outside their file's declared period."""
    return quality.outside_period(load_table(spark, data_dir, RAW_TABLE), load_table(spark, data_dir, "raw_files"))


def late_file_report(spark: SparkSession, data_dir: str, max_lag_days: int = 60) -> DataFrame:
    """Files that arrived more than ``max_lag_days`` after the end of their period."""
    return quality.late_files(load_table(spark, data_dir, "raw_files"), max_lag_days)


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys delivered by several files: first and last file, and whether values changed."""
    return quality.revision_changes(load_table(spark, data_dir, RAW_TABLE), load_table(spark, data_dir, "raw_files"))


# Reference SQL (DuckDB) stating what the jobs above return.
_NK = "year, month, carrier, airport"

NATURAL_KEY_CONFLICTS_SQL = with_silver(f"""
SELECT {_NK}, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM (SELECT *, count(*) AS n FROM (SELECT * EXCLUDE (is_outlier_arr_delay, flight_date) FROM silver) GROUP BY ALL)
GROUP BY {_NK} HAVING sum(n) >= 2
""")

DELAY_SUM_MISMATCH_SQL = with_silver("""
SELECT year, month, carrier, airport, arr_delay, cause_sum, arr_delay - cause_sum AS difference FROM (
  SELECT *, carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay AS cause_sum FROM silver)
WHERE abs(arr_delay - cause_sum) > 0.5
""")

CODE_NAME_CONFLICTS_SQL = with_silver("""
SELECT 'carrier' AS kind, carrier AS code, year, month, list_sort(list(DISTINCT carrier_name)) AS names
FROM silver WHERE carrier IS NOT NULL AND carrier_name IS NOT NULL GROUP BY carrier, year, month
HAVING count(DISTINCT carrier_name) >= 2
UNION ALL
SELECT 'airport', airport, year, month, list_sort(list(DISTINCT airport_name))
FROM silver WHERE airport IS NOT NULL AND airport_name IS NOT NULL GROUP BY airport, year, month
HAVING count(DISTINCT airport_name) >= 2
""")

REFERENTIAL_INTEGRITY_SQL = with_silver(f"""
SELECT 'carrier' AS kind, carrier AS code, count(*) AS n_rows FROM silver
WHERE carrier IS NULL OR carrier NOT IN (SELECT upper({ustrip('carrier')}) FROM carriers) GROUP BY carrier
UNION ALL
SELECT 'airport', airport, count(*) FROM silver
WHERE airport IS NULL OR airport NOT IN (SELECT upper({ustrip('airport')}) FROM airports) GROUP BY airport
""")

QUARANTINE_BAD_COUNTS_SQL = f"""
SELECT file_id, year, month, carrier, airport, arr_cancelled AS raw_value FROM delay_stats
WHERE arr_cancelled IS NOT NULL
  AND NOT regexp_full_match({ustrip('arr_cancelled')}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
"""

CARRIER_NAME_MISMATCH_SQL = with_silver(f"""
SELECT s.carrier, s.carrier_name AS reported_name, c.carrier_name AS expected_name, count(*) AS n_rows
FROM silver s LEFT JOIN carriers c ON s.carrier = upper({ustrip('c.carrier')})
  AND c.valid_from <= s.flight_date AND (c.valid_to IS NULL OR s.flight_date < c.valid_to)
WHERE s.carrier IS NOT NULL AND s.carrier_name IS NOT NULL
  AND (c.carrier_name IS NULL OR c.carrier_name <> s.carrier_name)
GROUP BY ALL
""")

MANIFEST_ORPHANS_SQL = """
SELECT file_id, 'rows_without_manifest' AS issue, count(*) AS n_rows FROM delay_stats
WHERE file_id NOT IN (SELECT file_id FROM raw_files) GROUP BY file_id
UNION ALL
SELECT file_id, 'manifest_without_rows', 0 FROM raw_files WHERE file_id NOT IN (SELECT file_id FROM delay_stats)
UNION ALL
SELECT DISTINCT supersedes, 'unknown_superseded', 0 FROM raw_files
WHERE supersedes IS NOT NULL AND supersedes NOT IN (SELECT file_id FROM raw_files)
"""

ROWS_OUTSIDE_FILE_PERIOD_SQL = """
SELECT d.file_id, d.year, d.month, d.carrier, d.airport, f.period_start, f.period_end
FROM delay_stats d JOIN raw_files f USING (file_id)
WHERE d.month NOT BETWEEN 1 AND 12 OR d.year IS NULL OR d.month IS NULL
   OR make_date(CAST(d.year AS INTEGER), CAST(d.month AS INTEGER), 1) < f.period_start
   OR make_date(CAST(d.year AS INTEGER), CAST(d.month AS INTEGER), 1) > f.period_end
"""

LATE_FILE_REPORT_SQL = """
SELECT file_id, file_name, period_end, received_at,
  CAST(date_diff('day', period_end, CAST(timezone('UTC', received_at) AS DATE)) AS BIGINT) AS lag_days,
  supersedes IS NOT NULL AS is_revision
FROM raw_files WHERE date_diff('day', period_end, CAST(timezone('UTC', received_at) AS DATE)) > 60
"""

REVISION_CHANGES_SQL = f"""
WITH j AS (
  SELECT d.year, d.month, upper({ustrip('d.carrier')}) AS carrier, upper({ustrip('d.airport')}) AS airport,
         d.file_id, f.received_at, {", ".join(f"CASE WHEN isnan(d.{c}) THEN NULL ELSE d.{c} END AS {c}" if c != "arr_cancelled" else "d.arr_cancelled" for c in schema.MEASURE_COLUMNS)}
  FROM delay_stats d JOIN raw_files f USING (file_id)),
k AS (SELECT {_NK}, count(DISTINCT file_id) AS n_files,
        arg_min(file_id, (received_at, file_id)) AS first_file_id, arg_max(file_id, (received_at, file_id)) AS last_file_id
      FROM j GROUP BY {_NK}),
t AS (SELECT {_NK}, count(*) AS n_tuples FROM (SELECT DISTINCT {_NK}, {", ".join(schema.MEASURE_COLUMNS)} FROM j) GROUP BY {_NK})
SELECT k.year, k.month, k.carrier, k.airport, n_files, first_file_id, last_file_id, n_tuples > 1 AS changed
FROM k JOIN t ON k.year IS NOT DISTINCT FROM t.year AND k.month IS NOT DISTINCT FROM t.month
  AND k.carrier IS NOT DISTINCT FROM t.carrier AND k.airport IS NOT DISTINCT FROM t.airport
WHERE n_files >= 2
"""
