"""One-pass approximate statistics and sampling for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import stage


def approx_distinct(df: DataFrame, by: list[str], of: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``of`` tuples per group (relative std. error ``rsd``)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(F.struct(*of), rsd).alias("n"))


def heavy_hitters(df: DataFrame, key: str, weight: str, min_share: float) -> DataFrame:
    """Keys whose share of the total weight is at least ``min_share``.

    Per-key sums are one partially-aggregated shuffle (a hot key costs one record
    per map partition) and are staged; the total is read from the staged sums,
    so the raw input is scanned once.  The sums are exact, which meets any error
    allowance.
    """
    sums = stage(df.groupBy(key).agg(F.sum(weight).alias("w")), "key-weights")
    total = sums.agg(F.sum("w")).first()[0] or 0
    if total == 0:
        return sums.where(F.lit(False)).select(key, F.col("w").cast("bigint").alias("est"),
                                               F.lit(None).cast("double").alias("share"))
    return sums.where(F.col(key).isNotNull()).select(
        key, F.col("w").cast("bigint").alias("est"), (F.col("w") / F.lit(float(total))).alias("share")
    ).where(F.col("share") >= min_share)


def stratified_sample(df: DataFrame, stratum: str, p: float = 0.01, m: int = 100, seed: int = 7) -> DataFrame:
    """Sample rows per stratum, with weights that scale the sample back to the strata.

    A stratum of n rows with n*p >= m keeps each row independently with probability
    p (no shuffle); a smaller stratum keeps a uniformly random set of min(n, m)
    rows, ranked by a random key within the stratum (such strata hold fewer than
    m/p rows, so no large group is ever sorted).  The draw is staged once, so the
    weights and the rows come from the same draw even if a task is retried.
    """
    # Stored, so that Spark knows how small the sizes are before it plans to shuffle every row for them.
    sizes = stage(df.groupBy(stratum).agg(F.count(F.lit(1)).alias("__n")), "stratum-sizes")
    big = F.col("__n") * F.lit(p) >= F.lit(m)
    j = df.join(sizes, df[stratum].eqNullSafe(sizes[stratum]), "inner").drop(sizes[stratum])
    j = j.withColumn("__r", F.rand(seed))
    large = j.where(big & (F.col("__r") < F.lit(p)))
    w = Window.partitionBy(stratum).orderBy("__r")
    small = j.where(~big).withColumn("__rk", F.row_number().over(w)).where(F.col("__rk") <= m).drop("__rk")
    drawn = stage(large.unionByName(small), "stratified-sample")
    kept = drawn.groupBy(stratum).agg(F.count(F.lit(1)).alias("__k"))
    out = drawn.join(kept, drawn[stratum].eqNullSafe(kept[stratum]), "inner").drop(kept[stratum])
    return out.select(*df.columns, (F.col("__n").cast("double") / F.col("__k")).alias("weight"))
