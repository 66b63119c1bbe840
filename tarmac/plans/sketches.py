"""Scale-oriented statistics: approximate quantiles, distinct counts and heavy hitters,
stratified samples, and exact quartiles that hold at any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema
from tarmac.operators import sketches
from tarmac.operators.quantiles import approx_quantiles, exact_quantiles
from tarmac.plans.common import silver_rows, silver_run
from tarmac.plans.reference_sql import with_silver
from tarmac.session import stage


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and median of cleaned ``arr_delay`` from one sketch pass (rank error <= 1e-4 n)."""
    return approx_quantiles(silver_rows(spark, data_dir), schema.OUTLIER_COLUMN, [0.25, 0.5, 0.75],
                            ["q1", "median", "q3"], accuracy=10000)


def approx_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct (carrier, airport) pairs with arriving flights, per year.

    HyperLogLog++ at 1% relative standard error (2^14 registers per year): a 3%
    allowance is three standard errors, and small counts are estimated by linear
    counting, nearly exactly.  Halving the error quadruples the registers and
    about triples the cost of merging the per-partition sketches.
    """
    s = silver_rows(spark, data_dir).where(
        F.col("carrier").isNotNull() & F.col("airport").isNotNull() & (F.col("arr_flights") > 0))
    return sketches.approx_distinct(s, ["year"], ["carrier", "airport"], rsd=0.01).select(
        "year", F.col("n").alias("n_pairs"))


def approx_top_airports(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Airports carrying at least ``min_share`` of all arriving flights."""
    return sketches.heavy_hitters(silver_rows(spark, data_dir), "airport", "arr_flights", min_share).select(
        "airport", F.col("est").alias("est_flights"), "share")


def stratified_sample_by_carrier(spark: SparkSession, data_dir: str, p: float = 0.01, m: int = 100) -> DataFrame:
    """A weighted sample of silver rows, stratified by carrier."""
    return sketches.stratified_sample(silver_run(spark, data_dir).silver, "carrier", p, m)


def exact_quartiles_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quartiles of the six delay columns of the cleaned rows.

    The columns are stored side by side once, and each is refined by itself, so that a pass
    reads one column and moves only counts: a few passes whatever its number of distinct values.
    """
    s = stage(silver_rows(spark, data_dir).select(*schema.DELAY_COLUMNS), "delay-columns")
    found = [exact_quantiles(s, c, [0.25, 0.5, 0.75], ["q1", "median", "q3"], stage_input=False).where("n > 0")
             .select(F.lit(c).alias("column_name"), "n", "q1", "median", "q3") for c in schema.DELAY_COLUMNS]
    return reduce(DataFrame.unionByName, found)


EXACT_QUARTILES_LARGE_SQL = with_silver(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q3 FROM silver" for c in schema.DELAY_COLUMNS))
