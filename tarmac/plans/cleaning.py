"""Cleaning jobs: the silver table itself, its audit, and the single cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema
from tarmac.operators import clean
from tarmac.operators.clean import quoted
from tarmac.operators.quantiles import exact_quantiles
from tarmac.plans.common import RAW_TABLE, raw_rows, silver_rows, silver_run
from tarmac.plans.reference_sql import SILVER_SQL, cleaning_ctes, nan_null, with_silver
from tarmac.sources.tables import load_table


def raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the raw on-time table: 23 typed, repaired, flagged columns."""
    return silver_run(spark, data_dir).silver


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine run metrics of the raw-to-silver cleaning, as (metric, value)."""
    run = silver_run(spark, data_dir)
    return spark.createDataFrame(run.summary(), "metric string, value bigint")


def audit_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: dropped as empty, nulls filled and negatives clamped by the cleaning."""
    run = silver_run(spark, data_dir)
    return spark.createDataFrame(run.by_column(), "step string, column_name string, affected bigint")


def empty_column_names(df: DataFrame) -> DataFrame:
    """Columns holding no value in any row (NaN is missing, blank text is a value).

    Computed and reshaped inside Spark: one aggregate, then an unpivot.  With zero
    rows nothing is empty.
    """
    counts = clean.non_null_counts(df)
    long = counts.select(
        F.col("__rows"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), quoted(c).alias("n")) for c in df.columns
        ])).alias("e"),
    )
    return long.where((F.col("__rows") > 0) & (F.col("e.n") == 0)).select("e.column_name")


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the raw columns that are empty in every row, so they can be dropped."""
    return empty_column_names(load_table(spark, data_dir, RAW_TABLE))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows (file id left out), each with its number of copies."""
    return clean.count_copies(raw_rows(spark, data_dir), copies="copies")


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row unchanged plus ``is_outlier_arr_delay`` from the raw quartiles.

    1 strictly outside the interquartile fences, 0 inside or on a fence, NULL for
    a missing value.  The fences are two numbers, applied as literals.
    """
    raw = load_table(spark, data_dir, RAW_TABLE)
    col = schema.OUTLIER_COLUMN
    q = exact_quantiles(raw, col, [0.25, 0.75], ["q1", "q3"], stage_input=False).first()
    lower = upper = None
    if q["q1"] is not None:
        iqr = q["q3"] - q["q1"]
        lower, upper = q["q1"] - schema.IQR_MULTIPLIER * iqr, q["q3"] + schema.IQR_MULTIPLIER * iqr
    value = clean.nan_to_null(F.col(col), raw.schema[col].dataType)
    return raw.withColumn(f"is_outlier_{col}", clean.outlier_flag(value, lower, upper))


def monthly_counts(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Cleaned records per reporting month, the earliest ``k`` months (records, not flights)."""
    return (
        silver_rows(spark, data_dir)
        .groupBy("year", "month").agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())
        .limit(k)
    )


def preview(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """First ``k`` silver rows under a total order: key columns first, then all others."""
    silver = silver_run(spark, data_dir).silver
    first = ["year", "month", "carrier", "airport"]
    order = first + [c for c in silver.columns if c not in first]
    return silver.orderBy(*[quoted(c).asc_nulls_last() for c in order]).limit(k)




# Reference SQL (DuckDB) stating what the jobs above return.
RAW_TO_SILVER_SQL = SILVER_SQL

MONTHLY_COUNTS_SQL = with_silver("""
SELECT year, month, COUNT(*) AS total FROM silver GROUP BY year, month
ORDER BY year NULLS LAST, month NULLS LAST LIMIT 12
""")

PREVIEW_SQL = with_silver(f"""
SELECT * FROM silver ORDER BY {", ".join(f"{c} NULLS LAST" for c in ["year", "month", "carrier", "airport"] + [c for c in schema.SILVER_COLUMNS if c not in ("year", "month", "carrier", "airport")])}
LIMIT 5
""")

DROP_DUPLICATE_ROWS_SQL = f"""
SELECT {", ".join(schema.RAW_COLUMNS)}, COUNT(*) AS copies FROM delay_stats GROUP BY ALL
"""

FLAG_OUTLIERS_SQL = """
WITH f AS (SELECT quantile_cont(arr_delay, 0.25) AS q1, quantile_cont(arr_delay, 0.75) AS q3
           FROM delay_stats WHERE NOT isnan(arr_delay))
SELECT d.*, CAST(CASE WHEN d.arr_delay IS NULL OR isnan(d.arr_delay) THEN NULL
  WHEN d.arr_delay < q1 - 1.5 * (q3 - q1) OR d.arr_delay > q3 + 1.5 * (q3 - q1) THEN 1 ELSE 0 END AS BIGINT)
  AS is_outlier_arr_delay
FROM delay_stats d, f
"""

DROP_EMPTY_COLUMNS_SQL = "SELECT column_name FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({nan_null(c) if c not in ('year', 'month', 'carrier', 'carrier_name', 'airport', 'airport_name', 'arr_cancelled') else c}) AS n, count(*) AS rows FROM delay_stats"
    for c in (*schema.RAW_COLUMNS, "file_id")) + ") WHERE n = 0 AND rows > 0"

_FILLED = " + ".join(f"CAST((SELECT count(*) FROM typed WHERE {c} IS NULL) > 0 AS BIGINT)" for c in schema.MEASURE_COLUMNS)
_CLAMPED = " + ".join(f"CAST((SELECT count(*) FROM typed WHERE {c} < 0) > 0 AS BIGINT)" for c in schema.MEASURE_COLUMNS)
AUDIT_SUMMARY_SQL = cleaning_ctes() + f""", silver AS ({SILVER_SQL})
SELECT * FROM (VALUES
  ('rows_in', (SELECT count(*) FROM delay_stats)),
  ('rows_out', (SELECT count(*) FROM dedup)),
  ('duplicates_removed', (SELECT count(*) FROM delay_stats) - (SELECT count(*) FROM dedup)),
  ('columns_in', 22),
  ('columns_out', 23),
  ('columns_dropped', CAST((SELECT count(unnamed_21) FROM dedup) = 0 AS BIGINT)),
  ('outliers', (SELECT sum(is_outlier_arr_delay) FROM silver)),
  ('columns_null_filled', {_FILLED}),
  ('columns_negative_fixed', {_CLAMPED})
) t(metric, value)
"""

AUDIT_BY_COLUMN_SQL = cleaning_ctes() + """
SELECT 'dropped' AS step, 'unnamed_21' AS column_name, (SELECT count(*) FROM dedup) AS affected
WHERE (SELECT count(unnamed_21) FROM dedup) = 0 AND (SELECT count(*) FROM dedup) > 0
""" + "".join(
    f"UNION ALL SELECT 'filled', '{c}', count(*) FROM typed WHERE {c} IS NULL HAVING count(*) > 0\n"
    f"UNION ALL SELECT 'clamped', '{c}', count(*) FROM typed WHERE {c} < 0 HAVING count(*) > 0\n"
    for c in schema.MEASURE_COLUMNS)
