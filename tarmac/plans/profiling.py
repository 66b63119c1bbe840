"""Profiling jobs over the raw table (duplicates included) and the cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema
from tarmac.operators import profile
from tarmac.plans.common import RAW_TABLE, raw_rows, silver_rows, silver_run
from tarmac.plans.reference_sql import nan_null, ustrip, with_silver
from tarmac.session import stage
from tarmac.sources.tables import load_table

HIST_COLUMN = "arr_flights"


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the delivered table, and per column its type and non-null count."""
    return profile.table_profile(load_table(spark, data_dir, RAW_TABLE))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw column (NULL, NaN or blank text), only columns with any."""
    return profile.missing_profile(raw_rows(spark, data_dir))


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows against surplus copies."""
    return profile.duplicate_summary(raw_rows(spark, data_dir))


def column_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of raw ``arr_flights``, the reference line of both histograms."""
    return profile.column_mean(raw_rows(spark, data_dir), HIST_COLUMN)


def histogram_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of raw ``arr_flights``, empty bins included."""
    return profile.histogram(raw_rows(spark, data_dir), HIST_COLUMN, 50, log=False)


def histogram_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty bins of raw ``arr_flights`` equal in log10 space, with the excluded count."""
    return profile.histogram(raw_rows(spark, data_dir), HIST_COLUMN, 50, log=True)


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density curves over both ``arr_flights`` histograms, scaled to their counts."""
    raw = raw_rows(spark, data_dir)
    return profile.density_curve(raw, HIST_COLUMN, log=False).unionByName(
        profile.density_curve(raw, HIST_COLUMN, log=True))


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of raw ``arr_delay``."""
    return profile.box_summary(raw_rows(spark, data_dir), schema.OUTLIER_COLUMN)


def iqr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, fences and outliers of cleaned ``arr_delay``."""
    values = stage(silver_rows(spark, data_dir).select(schema.OUTLIER_COLUMN), "iqr-values")
    return profile.iqr_summary(values, schema.OUTLIER_COLUMN)


def _raw_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(raw_rows(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric raw columns."""
    return _raw_matrix(spark, data_dir).select("col_a", "col_b", "corr")


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unordered pair of numeric raw columns once, with its defined correlation."""
    return profile.correlation_pairs(_raw_matrix(spark, data_dir))


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten raw column pairs with the largest absolute correlation, sign kept."""
    return profile.top_correlations(profile.correlation_pairs(_raw_matrix(spark, data_dir)))


def raw_silver_correlation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's correlation in the raw and in the cleaned table, and the change."""
    raw = profile.correlation_matrix(raw_rows(spark, data_dir))
    silver_df = silver_run(spark, data_dir).silver
    silver = profile.correlation_matrix(silver_df)
    order = {c: i for i, c in enumerate(silver_df.columns)}
    pos = spark.createDataFrame(list(order.items()), "name string, pos int")
    r = raw.select("col_a", "col_b", F.col("corr").alias("corr_raw"))
    s = silver.select("col_a", "col_b", F.col("corr").alias("corr_silver"))
    both = r.join(s, ["col_a", "col_b"], "full_outer")
    pa, pb = pos.alias("pa"), pos.alias("pb")
    both = (both.join(F.broadcast(pa), F.col("col_a") == F.col("pa.name"))
            .join(F.broadcast(pb), F.col("col_b") == F.col("pb.name"))
            .where(F.col("pa.pos") < F.col("pb.pos")))
    return both.where(F.col("corr_raw").isNotNull() | F.col("corr_silver").isNotNull()).select(
        "col_a", "col_b", "corr_raw", "corr_silver", (F.col("corr_silver") - F.col("corr_raw")).alias("delta"))


def raw_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw profile in one long table (section, item, metric, value): missing values,
    duplicates, the box of ``arr_delay``, both ``arr_flights`` histograms, its mean, and
    the correlation of every pair of numeric columns."""
    raw = raw_rows(spark, data_dir)

    def long(df: DataFrame, section: str, item: str, metrics: list[str]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(section).alias("section"), F.col(item).cast("string").alias("item") if item else F.lit(None).cast("string").alias("item"),
                     F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
            for m in metrics
        ])).alias("e")).select("e.*")

    parts = [
        long(profile.missing_profile(raw), "missing", "column_name", ["missing", "pct"]),
        long(profile.duplicate_summary(raw), "duplicates", "", ["unique_rows", "duplicate_rows"]),
        long(profile.box_summary(raw, schema.OUTLIER_COLUMN), "box_arr_delay", "",
             ["q1", "median", "q3", "whisker_lo", "whisker_hi", "n_fliers", "n"]),
        long(profile.histogram(raw, HIST_COLUMN, 50), "histogram_linear", "bin", ["lo_edge", "hi_edge", "n"]),
        long(profile.histogram(raw, HIST_COLUMN, 50, log=True), "histogram_log", "bin",
             ["lo_edge", "hi_edge", "n", "n_excluded"]),
        long(profile.column_mean(raw, HIST_COLUMN), "mean", "column_name", ["n", "mean"]),
        long(profile.correlation_pairs(profile.correlation_matrix(raw))
             .withColumn("pair", F.concat_ws(" ~ ", "col_a", "col_b")), "correlations", "pair", ["corr"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) stating what the jobs above return.
_RAW = [c for c in schema.RAW_COLUMNS]
_RAW_NUMERIC = [c for c in _RAW if c not in ("carrier", "carrier_name", "airport", "airport_name", "arr_cancelled")]
_TEXT = ("carrier", "carrier_name", "airport", "airport_name", "arr_cancelled")


def _missing(c: str) -> str:
    if c in _TEXT:
        return f"{c} IS NULL OR {ustrip(c)} = ''"
    if c in ("year", "month"):
        return f"{c} IS NULL"
    return f"{c} IS NULL OR isnan({c})"


MISSING_PROFILE_SQL = "SELECT column_name, missing, 100.0 * missing / rows AS pct FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_missing(c)}) AS BIGINT) AS missing, "
    f"count(*) AS rows FROM delay_stats" for c in _RAW
) + "\n) WHERE missing > 0 ORDER BY missing, column_name"

DUPLICATE_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS unique_rows, CAST(COALESCE(sum(n - 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT count(*) AS n FROM delay_stats GROUP BY {", ".join(_RAW)})
"""

COLUMN_MEAN_SQL = """
SELECT 'arr_flights' AS column_name, count(arr_flights) AS n, avg(arr_flights) AS mean
FROM delay_stats WHERE NOT isnan(arr_flights)
"""


def _histogram_sql(log: bool) -> str:
    u = "log10(arr_flights)" if log else "arr_flights"
    cond = "arr_flights > 0" if log else "TRUE"
    edge = (lambda e: f"pow(10.0, {e})") if log else (lambda e: e)
    excluded = ", (SELECT count(*) FROM delay_stats WHERE arr_flights <= 0) AS n_excluded" if log else ""
    return f"""
WITH v AS (SELECT {u} AS u FROM delay_stats WHERE arr_flights IS NOT NULL AND NOT isnan(arr_flights) AND {cond}),
s0 AS (SELECT min(u) AS lo0, max(u) AS hi0 FROM v),
s AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi,
             ((CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END) - (CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END)) / 50 AS w
      FROM s0 WHERE lo0 IS NOT NULL),
b0 AS (SELECT u, CAST(least(floor((u - lo) / w), 49) AS BIGINT) AS i0, lo, w FROM v, s),
b AS (SELECT CASE WHEN u < lo + i0 * w THEN i0 - 1 WHEN i0 < 49 AND u >= lo + (i0 + 1) * w THEN i0 + 1 ELSE i0 END AS bin FROM b0),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT g.range AS bin, {edge("lo + g.range * w")} AS lo_edge,
       {edge("CASE WHEN g.range = 49 THEN hi ELSE lo + (g.range + 1) * w END")} AS hi_edge,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS n{excluded}
FROM s, range(50) g LEFT JOIN c ON c.bin = g.range ORDER BY bin
"""


HISTOGRAM_LINEAR_SQL = _histogram_sql(False)
HISTOGRAM_LOG_SQL = _histogram_sql(True)

BOX_SUMMARY_SQL = """
WITH v AS (SELECT arr_delay AS v FROM delay_stats WHERE arr_delay IS NOT NULL AND NOT isnan(arr_delay)),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT q1, median, q3, least(q1, (SELECT min(v) FROM v WHERE v >= lo)) AS whisker_lo,
       greatest(q3, (SELECT max(v) FROM v WHERE v <= hi)) AS whisker_hi,
       (SELECT count(*) FROM v WHERE v < lo OR v > hi) AS n_fliers, (SELECT count(*) FROM v) AS n
FROM f
"""

IQR_SUMMARY_SQL = with_silver("""
, q AS (SELECT quantile_cont(arr_delay, 0.25) AS q1, quantile_cont(arr_delay, 0.75) AS q3 FROM silver)
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
  (SELECT count(*) FROM silver WHERE arr_delay < q1 - 1.5 * (q3 - q1) OR arr_delay > q3 + 1.5 * (q3 - q1)) AS outliers,
  100.0 * (SELECT count(*) FROM silver WHERE arr_delay < q1 - 1.5 * (q3 - q1) OR arr_delay > q3 + 1.5 * (q3 - q1))
    / (SELECT count(*) FROM silver) AS pct
FROM q
""").replace(")\n\n, q AS", "), q AS")


def _corr_sql(pairs_filter: str) -> str:
    cols = _RAW_NUMERIC
    items = ", ".join(
        f"{{'col_a': '{a}', 'col_b': '{b}', 'pa': {i}, 'pb': {j}, 'corr': corr({nan_null(b)}, {nan_null(a)})}}"
        for i, a in enumerate(cols) for j, b in enumerate(cols)
    )
    return f"""
SELECT col_a, col_b, CASE WHEN isnan(corr) THEN NULL ELSE corr END AS corr FROM (
  SELECT unnest(l, recursive := true) FROM (SELECT [{items}] AS l FROM delay_stats)
) WHERE {pairs_filter}
"""


CORRELATION_MATRIX_SQL = _corr_sql("TRUE")
CORRELATION_PAIRS_SQL = "SELECT * FROM (" + _corr_sql("pa < pb") + ") WHERE corr IS NOT NULL"
TOP_CORRELATIONS_SQL = ("SELECT row_number() OVER (ORDER BY abs(corr) DESC, col_a, col_b) AS rank, col_a, col_b, corr, abs(corr) AS abs_corr FROM (" + CORRELATION_PAIRS_SQL
                        + ") ORDER BY abs(corr) DESC, col_a, col_b LIMIT 10")


def _raw_type(c: str) -> str:
    if c in ("year", "month"):
        return "bigint"
    return "string" if c in _TEXT else "double"


def _profile_rows(cols: list[tuple[str, str]], table: str, nan_cols: set[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT CAST({i} AS BIGINT) AS position, '{c}' AS column_name, '{t}' AS data_type, "
        f"count({nan_null(c) if c in nan_cols else c}) AS non_null, count(*) AS n_rows, CAST({len(cols)} AS BIGINT) AS n_columns FROM {table}"
        for i, (c, t) in enumerate(cols))


TABLE_PROFILE_SQL = _profile_rows(
    [*((c, _raw_type(c)) for c in _RAW), ("file_id", "bigint")], "delay_stats", {c for c in _RAW if _raw_type(c) == "double"})


def _drift_sql() -> str:
    silver_numeric = [c for c, t in schema.SILVER_TYPES if t in ("bigint", "double")]
    raw_numeric = set(_RAW_NUMERIC)
    pairs = [(a, b) for i, a in enumerate(silver_numeric) for b in silver_numeric[i + 1:]]
    raw_items = ", ".join(
        f"{{'a': '{a}', 'b': '{b}', 'c': {f'corr({nan_null(b)}, {nan_null(a)})' if a in raw_numeric and b in raw_numeric else 'CAST(NULL AS DOUBLE)'}}}"
        for a, b in pairs)
    silver_items = ", ".join(f"{{'a': '{a}', 'b': '{b}', 'c': corr({b}, {a})}}" for a, b in pairs)
    return with_silver(f"""
, r AS (SELECT unnest(l, recursive := true) FROM (SELECT [{raw_items}] AS l FROM delay_stats)),
s AS (SELECT unnest(l, recursive := true) FROM (SELECT [{silver_items}] AS l FROM silver)),
j AS (SELECT r.a AS col_a, r.b AS col_b, CASE WHEN isnan(r.c) THEN NULL ELSE r.c END AS corr_raw,
             CASE WHEN isnan(s.c) THEN NULL ELSE s.c END AS corr_silver FROM r JOIN s ON r.a = s.a AND r.b = s.b)
SELECT col_a, col_b, corr_raw, corr_silver, corr_silver - corr_raw AS delta FROM j
WHERE corr_raw IS NOT NULL OR corr_silver IS NOT NULL
""").replace(")\n\n, r AS", "), r AS")


RAW_SILVER_CORRELATION_DRIFT_SQL = _drift_sql()


def _density_sql(log: bool) -> str:
    u = "log10(arr_flights)" if log else "arr_flights"
    cond = "arr_flights > 0" if log else "TRUE"
    x = "pow(10.0, gx)" if log else "gx"
    return f"""
SELECT '{'log' if log else 'linear'}' AS scale, point, {x} AS x, density, density * n * (hi - lo) / 50 AS scaled FROM (
  SELECT g.range AS point, lo + g.range * (hi - lo) / 199 AS gx, n, lo, hi,
         sum(exp(-pow(lo + g.range * (hi - lo) / 199 - u, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
  FROM (SELECT {u} AS u FROM delay_stats WHERE arr_flights IS NOT NULL AND NOT isnan(arr_flights) AND {cond}) v,
       (SELECT count(*) AS n, min({u}) AS lo, max({u}) AS hi, stddev_samp({u}) * pow(count(*), -0.2) AS h
        FROM delay_stats WHERE arr_flights IS NOT NULL AND NOT isnan(arr_flights) AND {cond}) st,
       range(200) g
  WHERE n >= 2 AND h > 0
  GROUP BY g.range, n, lo, hi, h)
"""


DENSITY_CURVE_SQL = _density_sql(False) + " UNION ALL " + _density_sql(True)
