"""Delay reports over the cleaned rows: rates, causes, seasonality, trends, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema
from tarmac.operators import analytics, drivers
from tarmac.operators.quantiles import exact_quantiles
from tarmac.plans.common import RAW_TABLE, raw_rows, silver_rows
from tarmac.plans.reference_sql import cleaning_ctes, ustrip, with_silver
from tarmac.plans.silver import unfilled_rows
from tarmac.session import stage
from tarmac.sources.tables import load_table


def carrier_month_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and month: flights, late flights, cancellations, diversions, minutes, rate."""
    return analytics.delay_rate_by(silver_rows(spark, data_dir), ["carrier", "year", "month"])


def airport_month_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival airport and month: the same sums and delay rate."""
    return analytics.delay_rate_by(silver_rows(spark, data_dir), ["airport", "year", "month"])


def cancellation_rate_by_carrier_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and year: cancelled and diverted flights and their shares of arrivals."""
    return analytics.disruption_rates(silver_rows(spark, data_dir), ["carrier", "year"])


def cause_share_by_carrier_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, year and cause: late flights, minutes and share of the minutes."""
    return analytics.cause_shares(silver_rows(spark, data_dir), ["carrier", "year"])


def seasonality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate per calendar month and its ratio to the overall rate."""
    return analytics.seasonality(silver_rows(spark, data_dir))


def yearly_trend_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, the least-squares slope of its yearly delay rate against the year."""
    return analytics.yearly_trend(silver_rows(spark, data_dir))


def rolling_12m_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and month, the delay rate over the twelve months ending there."""
    return analytics.rolling_rate(silver_rows(spark, data_dir), "carrier", 12)


def carrier_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked within each year by delay rate, lowest first, ties sharing a rank."""
    return analytics.rank_by_rate(silver_rows(spark, data_dir), "carrier", "year")


def top_airports_by_delay_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the ten arrival airports with the most delay minutes."""
    return analytics.top_by_minutes(silver_rows(spark, data_dir), "airport", "year", 10)


def delay_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, late flights and minutes by year and carrier, with subtotals and a total."""
    return analytics.totals_rollup(silver_rows(spark, data_dir))


def airport_coverage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and year: airports served, added and dropped since the year before."""
    years = load_table(spark, data_dir, RAW_TABLE).agg(F.min("year"), F.max("year")).first()
    if years[0] is None:
        return spark.createDataFrame([], "carrier string, year bigint, n_airports bigint, n_added bigint, n_dropped bigint")
    return analytics.coverage_changes(silver_rows(spark, data_dir), years[0], years[1])


def region_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate per region (state) and year, through the airport reference list."""
    return analytics.region_rates(silver_rows(spark, data_dir), load_table(spark, data_dir, "airports")).select(
        "state", "year", "flights", "delayed", "n_airports", "delay_rate")


def month_anomaly_flags(spark: SparkSession, data_dir: str, threshold: float = 3.5) -> DataFrame:
    """Carrier-months whose delay rate is far from the carrier's median, by robust z-score.

    z = 0.6745 * (rate - median) / MAD, with exact medians per carrier.
    """
    rates = stage(
        analytics.delay_rate_by(silver_rows(spark, data_dir), ["carrier", "year", "month"])
        .where(F.col("carrier").isNotNull() & F.col("delay_rate").isNotNull())
        .select("carrier", "year", "month", "delay_rate"),
        "carrier-month-rates")
    med = exact_quantiles(rates, "delay_rate", [0.5], ["med"], by=["carrier"], stage_input=False)
    dev = rates.join(med.select("carrier", "med"), "carrier").withColumn(
        "absdev", F.abs(F.col("delay_rate") - F.col("med")))
    mad = exact_quantiles(dev, "absdev", [0.5], ["mad"], by=["carrier"])
    out = dev.join(mad.select("carrier", "mad"), "carrier")
    z = F.when(F.col("mad") != 0, F.lit(0.6745) * (F.col("delay_rate") - F.col("med")) / F.col("mad"))
    return out.select("carrier", "year", "month", "delay_rate", z.alias("z")).withColumn(
        "is_anomaly", F.coalesce(F.abs("z") > threshold, F.lit(False)))


def grouped_outlier_fences(spark: SparkSession, data_dir: str, by: str = "carrier",
                           multiplier: float = schema.IQR_MULTIPLIER) -> DataFrame:
    """Interquartile fences of cleaned ``arr_delay`` per carrier (NULL is a group), with
    the number of rows strictly outside them.

    Exact per-group quartiles come from the grouped rank-bracket refinement, so a
    carrier holding a third of all rows never sorts in one task; the fences (one
    row per group) are joined back NULL-safely to count the outliers.
    """
    col = schema.OUTLIER_COLUMN
    values = stage(silver_rows(spark, data_dir).select(by, col), "group-fence-values")
    q = exact_quantiles(values, col, [0.25, 0.75], ["q1", "q3"], by=[by], stage_input=False)
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(F.col(by).alias("__g"), F.col("n").alias("n_rows"), "q1", "q3",
                      (F.col("q1") - F.lit(multiplier) * iqr).alias("lower"),
                      (F.col("q3") + F.lit(multiplier) * iqr).alias("upper"))
    j = values.join(fences, values[by].eqNullSafe(fences["__g"]), "inner")
    out = j.groupBy(by, "n_rows", "q1", "q3", "lower", "upper").agg(
        F.count_if((F.col(col) < F.col("lower")) | (F.col(col) > F.col("upper"))).alias("n_outliers"))
    return out.select(by, "n_rows", "q1", "q3", "lower", "upper", "n_outliers")


def delay_rate_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Forecast each carrier's monthly delay rate for the ``horizon`` months after its
    last reported month (least-squares trend with calendar-month levels)."""
    monthly = stage(analytics.monthly_rates(silver_rows(spark, data_dir)), "forecast-monthly")
    return analytics.forecast_rates(monthly, horizon)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months missing inside each carrier and airport series."""
    return analytics.reporting_gaps(silver_rows(spark, data_dir), ["carrier", "airport"])


def carrier_rate_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's late flights per year against those usual at the same airports in the same months."""
    return analytics.rate_vs_expected(silver_rows(spark, data_dir))


def delay_driver_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What year, calendar month, carrier and airport each contribute to late flights, all else equal."""
    return drivers.driver_effects(silver_rows(spark, data_dir))


def delay_rate_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's part in the yearly change of the delay rate: its punctuality, and flights that moved."""
    return drivers.rate_change_drivers(silver_rows(spark, data_dir))


def missing_data_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers' yearly figures with unreported measures taken as zero, and with their rows left out."""
    return analytics.missing_policy_impact(unfilled_rows(raw_rows(spark, data_dir)), ["carrier", "year"])


# Reference SQL (DuckDB) stating what the jobs above return.
_SUMS = """CAST(sum(arr_flights) AS BIGINT) AS flights, CAST(sum(arr_del15) AS BIGINT) AS delayed,
CAST(sum(arr_cancelled) AS BIGINT) AS cancelled, CAST(sum(arr_diverted) AS BIGINT) AS diverted,
sum(arr_delay) AS delay_minutes,
CASE WHEN sum(arr_flights) = 0 THEN NULL ELSE sum(arr_del15) / sum(arr_flights) END AS delay_rate"""

CARRIER_MONTH_DELAY_RATE_SQL = with_silver(f"SELECT carrier, year, month, {_SUMS} FROM silver GROUP BY carrier, year, month")
AIRPORT_MONTH_DELAY_RATE_SQL = with_silver(f"SELECT airport, year, month, {_SUMS} FROM silver GROUP BY airport, year, month")

CAUSE_SHARE_BY_CARRIER_YEAR_SQL = with_silver(
    "SELECT carrier, year, cause, late_flights, minutes, CASE WHEN total = 0 THEN NULL ELSE minutes / total END AS share FROM ("
    + " UNION ALL ".join(
        f"SELECT carrier, year, '{c}' AS cause, CAST(sum({c}_ct) AS BIGINT) AS late_flights, sum({c}_delay) AS minutes, "
        f"sum(carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay) AS total "
        f"FROM silver GROUP BY carrier, year" for c in schema.CAUSES)
    + ")")

SEASONALITY_BY_MONTH_SQL = with_silver("""
SELECT month, CAST(sum(arr_flights) AS BIGINT) AS flights, CAST(sum(arr_del15) AS BIGINT) AS delayed,
  CASE WHEN sum(arr_flights) = 0 THEN NULL ELSE sum(arr_del15) / sum(arr_flights) END AS delay_rate,
  CASE WHEN sum(arr_flights) = 0 OR (SELECT sum(arr_del15) FROM silver) = 0 THEN NULL
       ELSE (sum(arr_del15) / sum(arr_flights)) / ((SELECT sum(arr_del15) FROM silver) / (SELECT sum(arr_flights) FROM silver)) END
  AS seasonal_index
FROM silver GROUP BY month
""")

ROLLING_12M_DELAY_RATE_SQL = with_silver("""
, m AS (SELECT carrier, year, month, year * 12 + month - 1 AS mi FROM silver WHERE carrier IS NOT NULL GROUP BY ALL)
SELECT m.carrier, m.year, m.month, CAST(sum(s.arr_flights) AS BIGINT) AS flights_12m, CAST(sum(s.arr_del15) AS BIGINT) AS delayed_12m,
  CASE WHEN sum(s.arr_flights) = 0 THEN NULL ELSE sum(s.arr_del15) / sum(s.arr_flights) END AS rate_12m
FROM m JOIN silver s ON s.carrier = m.carrier AND s.year * 12 + s.month - 1 BETWEEN m.mi - 11 AND m.mi
GROUP BY m.carrier, m.year, m.month
""").replace(")\n\n, m AS", "), m AS")

CARRIER_RANK_BY_YEAR_SQL = with_silver("""
, r AS (SELECT year, carrier, sum(arr_del15) / sum(arr_flights) AS delay_rate FROM silver
        WHERE carrier IS NOT NULL GROUP BY year, carrier HAVING sum(arr_flights) <> 0)
SELECT year, carrier, delay_rate, CAST(1 + (SELECT count(*) FROM r r2 WHERE r2.year = r.year AND r2.delay_rate < r.delay_rate) AS BIGINT) AS rank
FROM r
""").replace(")\n\n, r AS", "), r AS")

DELAY_TOTALS_ROLLUP_SQL = with_silver("""
SELECT 'year_carrier' AS level, year, carrier, CAST(sum(arr_flights) AS BIGINT) AS flights, CAST(sum(arr_del15) AS BIGINT) AS delayed, sum(arr_delay) AS delay_minutes FROM silver GROUP BY year, carrier
UNION ALL SELECT 'year', year, NULL, CAST(sum(arr_flights) AS BIGINT), CAST(sum(arr_del15) AS BIGINT), sum(arr_delay) FROM silver GROUP BY year
UNION ALL SELECT 'all', NULL, NULL, CAST(sum(arr_flights) AS BIGINT), CAST(sum(arr_del15) AS BIGINT), sum(arr_delay) FROM silver
""")

AIRPORT_COVERAGE_CHANGES_SQL = with_silver("""
, s AS (SELECT DISTINCT carrier, airport, year FROM silver WHERE carrier IS NOT NULL AND airport IS NOT NULL AND arr_flights > 0),
yrs AS (SELECT min(year) AS y0, max(year) AS y1 FROM delay_stats),
cy AS (SELECT DISTINCT carrier, year FROM s UNION SELECT DISTINCT carrier, year + 1 FROM s)
SELECT cy.carrier, cy.year,
  (SELECT count(*) FROM s WHERE s.carrier = cy.carrier AND s.year = cy.year) AS n_airports,
  (SELECT count(*) FROM s WHERE s.carrier = cy.carrier AND s.year = cy.year
     AND NOT EXISTS (SELECT 1 FROM s p WHERE p.carrier = s.carrier AND p.airport = s.airport AND p.year = cy.year - 1)) AS n_added,
  (SELECT count(*) FROM s p WHERE p.carrier = cy.carrier AND p.year = cy.year - 1
     AND NOT EXISTS (SELECT 1 FROM s WHERE s.carrier = p.carrier AND s.airport = p.airport AND s.year = cy.year)) AS n_dropped
FROM cy, yrs WHERE cy.year BETWEEN y0 AND y1
""").replace(")\n\n, s AS", "), s AS")

REGION_DELAY_RATE_SQL = with_silver(f"""
SELECT a.state, s.year, CAST(sum(s.arr_flights) AS BIGINT) AS flights, CAST(sum(s.arr_del15) AS BIGINT) AS delayed,
  count(DISTINCT s.airport) AS n_airports,
  CASE WHEN sum(s.arr_flights) = 0 THEN NULL ELSE sum(s.arr_del15) / sum(s.arr_flights) END AS delay_rate
FROM silver s LEFT JOIN airports a ON s.airport = upper({ustrip('a.airport')})
GROUP BY a.state, s.year
""")

MONTH_ANOMALY_FLAGS_SQL = with_silver("""
, r AS (SELECT carrier, year, month, sum(arr_del15) / sum(arr_flights) AS delay_rate FROM silver
        WHERE carrier IS NOT NULL GROUP BY carrier, year, month HAVING sum(arr_flights) <> 0),
m AS (SELECT carrier, quantile_cont(delay_rate, 0.5) AS med FROM r GROUP BY carrier),
d AS (SELECT r.*, m.med, abs(r.delay_rate - m.med) AS dev FROM r JOIN m USING (carrier)),
mad AS (SELECT carrier, quantile_cont(dev, 0.5) AS mad FROM d GROUP BY carrier)
SELECT d.carrier, d.year, d.month, d.delay_rate,
  CASE WHEN mad.mad = 0 THEN NULL ELSE 0.6745 * (d.delay_rate - d.med) / mad.mad END AS z,
  COALESCE(abs(CASE WHEN mad.mad = 0 THEN NULL ELSE 0.6745 * (d.delay_rate - d.med) / mad.mad END) > 3.5, false) AS is_anomaly
FROM d JOIN mad USING (carrier)
""").replace(")\n\n, r AS", "), r AS")

GROUPED_OUTLIER_FENCES_SQL = with_silver("""
, q AS (SELECT carrier, count(*) AS n_rows, quantile_cont(arr_delay, 0.25) AS q1, quantile_cont(arr_delay, 0.75) AS q3
        FROM silver GROUP BY carrier)
SELECT q.carrier, n_rows, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
  (SELECT count(*) FROM silver s WHERE s.carrier IS NOT DISTINCT FROM q.carrier
     AND (s.arr_delay < q1 - 1.5 * (q3 - q1) OR s.arr_delay > q3 + 1.5 * (q3 - q1))) AS n_outliers
FROM q
""").replace(")\n\n, q AS", "), q AS")

YEARLY_TREND_BY_CARRIER_SQL = with_silver("""
SELECT carrier, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year, regr_slope(r, year) AS slope
FROM (SELECT carrier, year, sum(arr_del15) / sum(arr_flights) AS r FROM silver WHERE carrier IS NOT NULL
      GROUP BY carrier, year HAVING sum(arr_flights) <> 0)
GROUP BY carrier
""")

TOP_AIRPORTS_BY_DELAY_MINUTES_SQL = with_silver("""
SELECT year, rank, airport, delay_minutes FROM (
  SELECT year, airport, sum(arr_delay) AS delay_minutes,
         row_number() OVER (PARTITION BY year ORDER BY sum(arr_delay) DESC, airport NULLS LAST) AS rank
  FROM silver GROUP BY year, airport) WHERE rank <= 10
""")

CANCELLATION_RATE_BY_CARRIER_YEAR_SQL = with_silver("""
SELECT carrier, year, CAST(sum(arr_flights) AS BIGINT) AS flights, CAST(sum(arr_cancelled) AS BIGINT) AS cancelled,
  CAST(sum(arr_diverted) AS BIGINT) AS diverted,
  CASE WHEN sum(arr_flights) = 0 THEN NULL ELSE sum(arr_cancelled) / sum(arr_flights) END AS cancel_rate,
  CASE WHEN sum(arr_flights) = 0 THEN NULL ELSE sum(arr_diverted) / sum(arr_flights) END AS divert_rate
FROM silver GROUP BY carrier, year
""")

REPORTING_GAPS_SQL = with_silver("""
SELECT carrier, airport, CAST(flight_date + INTERVAL 1 MONTH AS DATE) AS gap_start,
  CAST(following - INTERVAL 1 MONTH AS DATE) AS gap_end, date_diff('month', flight_date, following) - 1 AS n_months
FROM (SELECT *, lead(flight_date) OVER (PARTITION BY carrier, airport ORDER BY flight_date) AS following
      FROM (SELECT DISTINCT carrier, airport, flight_date FROM silver WHERE carrier IS NOT NULL AND airport IS NOT NULL))
WHERE date_diff('month', flight_date, following) > 1
""")

CARRIER_RATE_VS_EXPECTED_SQL = with_silver("""
, there AS (SELECT airport, year, month, sum(arr_del15) / sum(arr_flights) AS rate FROM silver
            GROUP BY airport, year, month HAVING sum(arr_flights) > 0)
SELECT s.carrier, s.year, CAST(sum(arr_flights) AS BIGINT) AS flights, CAST(sum(arr_del15) AS BIGINT) AS delayed,
  sum(arr_flights * rate) AS expected, sum(arr_del15) / nullif(sum(arr_flights * rate), 0) AS ratio
FROM silver s JOIN there t ON s.airport IS NOT DISTINCT FROM t.airport AND s.year = t.year AND s.month = t.month
GROUP BY s.carrier, s.year
""").replace(")\n\n, there AS", "), there AS")

DELAY_RATE_CHANGE_DRIVERS_SQL = with_silver("""
, g AS (SELECT year, carrier, airport, sum(arr_flights) AS n, sum(arr_del15) / sum(arr_flights) AS r FROM silver
        WHERE arr_flights > 0 GROUP BY ALL),
t AS (SELECT year, sum(n) AS n, sum(n * r) / sum(n) AS r FROM g GROUP BY year),
k AS (SELECT DISTINCT y.year, carrier, airport FROM t y JOIN t p ON p.year = y.year - 1 JOIN g ON g.year IN (y.year, p.year)),
v AS (SELECT k.year, k.carrier, coalesce(a.n, 0) / t1.n AS s1, coalesce(b.n, 0) / t0.n AS s0,
        coalesce(a.r, b.r) AS r1, coalesce(b.r, a.r) AS r0, (t1.r + t0.r) / 2 AS overall
      FROM k JOIN t t1 ON t1.year = k.year JOIN t t0 ON t0.year = k.year - 1
      LEFT JOIN g a ON a.year = k.year AND a.carrier IS NOT DISTINCT FROM k.carrier AND a.airport IS NOT DISTINCT FROM k.airport
      LEFT JOIN g b ON b.year = k.year - 1 AND b.carrier IS NOT DISTINCT FROM k.carrier AND b.airport IS NOT DISTINCT FROM k.airport)
SELECT year, carrier, sum((s0 + s1) / 2 * (r1 - r0)) AS punctuality, sum((s1 - s0) * ((r0 + r1) / 2 - overall)) AS shift
FROM v GROUP BY year, carrier
""").replace(")\n\n, g AS", "), g AS")

MISSING_DATA_POLICY_IMPACT_SQL = cleaning_ctes() + f"""
, m AS (SELECT upper({ustrip('carrier')}) AS carrier, year, greatest(arr_flights, CASE WHEN arr_flights IS NOT NULL THEN 0 END) AS f,
          greatest(arr_del15, CASE WHEN arr_del15 IS NOT NULL THEN 0 END) AS d,
          greatest(arr_delay, CASE WHEN arr_delay IS NOT NULL THEN 0 END) AS minutes,
          arr_flights IS NOT NULL AND arr_del15 IS NOT NULL AND arr_delay IS NOT NULL AS whole FROM typed)
SELECT carrier, year, count(*) AS n_rows, count(*) FILTER (NOT whole) AS n_incomplete,
  coalesce(sum(d), 0) / nullif(sum(f), 0) AS rate_filled, sum(d) FILTER (whole) / nullif(sum(f) FILTER (whole), 0) AS rate_complete,
  coalesce(sum(minutes), 0) / nullif(sum(f), 0) AS minutes_filled, sum(minutes) FILTER (whole) / nullif(sum(f) FILTER (whole), 0) AS minutes_complete
FROM m GROUP BY carrier, year
"""
