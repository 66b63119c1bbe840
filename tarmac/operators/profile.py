"""Profiling operators: shape, missing values, duplicates, histograms, densities, correlations.

Every statistic is a distributed aggregate whose result size depends on the
number of columns or bins, never on the number of rows; where a chart would be
drawn, the operator returns the table of numbers behind it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tarmac.functions import nan_to_null, ustrip
from tarmac.operators.clean import count_copies, nan_as_null, quoted


def table_profile(df: DataFrame) -> DataFrame:
    """Row and column counts, and per column its type and non-null count (NaN is missing)."""
    fields = df.schema.fields
    counts = nan_as_null(df).agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count(quoted(f.name)).alias(f"c{i}") for i, f in enumerate(fields)]
    )
    items = [(f.name, (F.lit(f.dataType.simpleString()), F.col(f"c{i}"))) for i, f in enumerate(fields)]
    structs = [
        F.struct(F.lit(i).cast("bigint").alias("position"), F.lit(n).alias("column_name"),
                 dtype.alias("data_type"), nn.alias("non_null"))
        for i, (n, (dtype, nn)) in enumerate(items)
    ]
    return counts.select("__rows", F.explode(F.array(*structs)).alias("e")).select(
        "e.*", "__rows").select(
        "position", "column_name", "data_type", "non_null",
        F.col("__rows").alias("n_rows"), F.lit(len(fields)).cast("bigint").alias("n_columns"),
    )


def missing_value(c: Column, dtype) -> Column:
    """True when the value is NULL, NaN, or text that is blank after stripping."""
    if isinstance(dtype, StringType):
        return c.isNull() | (ustrip(c) == "")
    return nan_to_null(c, dtype).isNull()


def missing_profile(df: DataFrame) -> DataFrame:
    """Count and percent of missing values per column (blank text is missing); only
    columns with any, ascending by count then name."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[
        F.count_if(missing_value(quoted(f.name), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)
    ])
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing")) for i, f in enumerate(fields)]
    long = agg.select("__rows", F.explode(F.array(*structs)).alias("e"))
    return (
        long.where(F.col("e.missing") > 0)
        .select("e.column_name", "e.missing", (F.lit(100.0) * F.col("e.missing") / F.col("__rows")).alias("pct"))
        .orderBy("missing", "column_name")
    )


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Puts ``rank``, the position from 1, before the columns of a short list of rows."""
    return rows.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "*").orderBy("rank")


def null_profile(df: DataFrame, k: int | None = 10) -> DataFrame:
    """Columns with the most NULLs (NaN counts, blank text does not), with percent;
    columns with none are left out; ties broken by name."""
    fields = df.schema.fields
    agg = nan_as_null(df).agg(F.count(F.lit(1)).alias("__rows"), *[
        F.count_if(quoted(f.name).isNull()).alias(f"m{i}") for i, f in enumerate(fields)
    ])
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("nulls")) for i, f in enumerate(fields)]
    long = agg.select("__rows", F.explode(F.array(*structs)).alias("e"))
    out = (
        long.where(F.col("e.nulls") > 0)
        .select("e.column_name", "e.nulls", (F.lit(100.0) * F.col("e.nulls") / F.col("__rows")).alias("pct"))
        .orderBy(F.col("nulls").desc(), "column_name")
    )
    return out.limit(k) if k else out


def duplicate_summary(df: DataFrame) -> DataFrame:
    """Distinct rows against surplus copies: three equal rows are 1 unique and 2 duplicates.

    Rows compare as read: NULLs equal each other and NaN equals NaN.
    """
    return count_copies(df, "__n").agg(
        F.count(F.lit(1)).alias("unique_rows"),
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def column_mean(df: DataFrame, column: str) -> DataFrame:
    """Number of non-null, non-NaN values and their arithmetic mean."""
    v = nan_to_null(F.col(column), df.schema[column].dataType)
    return df.agg(F.count(v).alias("n"), F.avg(v).alias("mean")).select(
        F.lit(column).alias("column_name"), "n", "mean")


def _scale_values(df: DataFrame, column: str, log: bool) -> Column:
    v = nan_to_null(F.col(column), df.schema[column].dataType).cast("double")
    return F.when(v > 0, F.log10(v)) if log else v


def bin_index(u: Column, lo: Column | float, w: Column | float, bins: int) -> Column:
    """Zero-based bin of ``u`` for edges lo + i*w, comparing with the edges themselves.

    Division alone misplaces values that sit on an edge; the correction compares
    the value with the floating-point edges, as a histogram drawn from explicit
    edges does.  The maximum lands in the last bin.
    """
    lo, w = F.lit(lo) if not isinstance(lo, Column) else lo, F.lit(w) if not isinstance(w, Column) else w
    i0 = F.least(F.floor((u - lo) / w), F.lit(bins - 1)).cast("bigint")
    return (
        F.when(u < lo + i0 * w, i0 - 1)
        .when((i0 < bins - 1) & (u >= lo + (i0 + 1) * w), i0 + 1)
        .otherwise(i0)
    )


def histogram(df: DataFrame, column: str, bins: int = 50, log: bool = False) -> DataFrame:
    """Equal-width bins from the minimum to the maximum (in log10 space when ``log``).

    One aggregate fixes the range (two numbers, applied as literals), a second
    counts values per bin; empty bins come from a join with the bin numbers.
    With ``log``, values of 0 or less are excluded and counted in ``n_excluded``.
    """
    spark = df.sparkSession
    raw = nan_to_null(F.col(column), df.schema[column].dataType).cast("double")
    u = _scale_values(df, column, log)
    stats = df.agg(F.min(u).alias("lo"), F.max(u).alias("hi"),
                   F.count_if(raw <= 0).alias("excluded")).first()
    if stats["lo"] is None:
        cols = "bin bigint, lo_edge double, hi_edge double, n bigint" + (", n_excluded bigint" if log else "")
        return spark.createDataFrame([], cols)
    lo, hi = stats["lo"], stats["hi"]
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    counts = df.select(u.alias("u")).where(F.col("u").isNotNull()).select(
        bin_index(F.col("u"), lo, w, bins).alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    b = F.col("bin")
    e_lo = F.lit(lo) + b * F.lit(w)
    e_hi = F.when(b == bins - 1, F.lit(hi)).otherwise(F.lit(lo) + (b + 1) * F.lit(w))
    if log:
        e_lo, e_hi = F.pow(F.lit(10.0), e_lo), F.pow(F.lit(10.0), e_hi)
    grid = spark.range(bins).select(F.col("id").alias("bin"))
    out = grid.join(counts, "bin", "left").select(
        "bin", e_lo.alias("lo_edge"), e_hi.alias("hi_edge"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    if log:
        out = out.withColumn("n_excluded", F.lit(stats["excluded"]).cast("bigint"))
    return out.orderBy("bin")


def _kde_partials(xs: list[float], h: float):
    """Per-partition Gaussian kernel sums at the grid points, for ``mapInPandas``."""
    import numpy as np
    import pandas as pd

    grid = np.asarray(xs, dtype=float)

    def run(batches):
        acc = np.zeros(len(grid))
        for pdf in batches:
            u = pdf["u"].to_numpy(dtype=float)
            c = pdf["c"].to_numpy(dtype=float)
            for start in range(0, len(u), 2048):
                du = grid[None, :] - u[start:start + 2048, None]
                acc += (c[start:start + 2048, None] * np.exp(-(du * du) / (2.0 * h * h))).sum(axis=0)
        yield pd.DataFrame({"point": np.arange(len(grid), dtype="int64"), "s": acc})

    return run


def density_curve(df: DataFrame, column: str, log: bool = False, points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density (Scott's bandwidth) on a grid from min to max, scaled
    to the counts of the matching histogram.

    Values are collapsed to (value, count) first; each partition then evaluates
    the kernel sums at all grid points with numpy, and the per-partition sums are
    merged by a grouped sum over the grid points.
    """
    spark = df.sparkSession
    label = "log" if log else "linear"
    u = _scale_values(df, column, log)
    vals = df.select(u.alias("u")).where(F.col("u").isNotNull())
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("u").alias("s"),
                  F.min("u").alias("lo"), F.max("u").alias("hi")).first()
    schema = "scale string, point bigint, x double, density double, scaled double"
    n, s = st["n"], st["s"]
    if n < 2 or s is None or s == 0 or math.isnan(s):
        return spark.createDataFrame([], schema)
    lo, hi = st["lo"], st["hi"]
    h = s * n ** (-1.0 / 5.0)
    xs = [lo + j * (hi - lo) / (points - 1) for j in range(points)]
    counted = vals.groupBy("u").agg(F.count(F.lit(1)).cast("double").alias("c"))
    sums = counted.mapInPandas(_kde_partials(xs, h), "point bigint, s double").groupBy("point").agg(F.sum("s").alias("s"))
    norm = n * h * math.sqrt(2 * math.pi)
    width = (hi - lo) / bins
    grid = F.array(*[F.lit(x) for x in xs])
    gx = F.element_at(grid, (F.col("point") + 1).cast("int"))
    x = F.pow(F.lit(10.0), gx) if log else gx
    dens = F.col("s") / F.lit(norm)
    return sums.select(F.lit(label).alias("scale"), "point", x.alias("x"), dens.alias("density"),
                       (dens * F.lit(n * width)).alias("scaled"))


def numeric_column_names(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def co_moments(x):
    """Sums over the rows of ``x`` in which both columns of a pair have a value (NaN is none).

    For every ordered pair (i, j): the count, the sum and sum of squares of column i, the
    cross sum, and the minimum and maximum of column i (an exact zero-variance test).
    """
    import numpy as np

    valid = ~np.isnan(x)
    m, xs = valid.astype(float), np.where(valid, x, 0.0)
    both = [valid & valid[:, [j]] for j in range(x.shape[1])]
    low = np.stack([np.where(b, x, np.inf).min(axis=0, initial=np.inf) for b in both], axis=1)
    high = np.stack([np.where(b, x, -np.inf).max(axis=0, initial=-np.inf) for b in both], axis=1)
    return np.stack([m.T @ m, xs.T @ m, (xs * xs).T @ m, xs.T @ xs]), low, high


def _comoment_partials(k: int, centers: list[float]):
    """Per-partition `co_moments` of centred values, for ``mapInPandas``: one row per pair comes out."""
    import numpy as np
    import pandas as pd

    c = np.asarray(centers, dtype=float)

    def run(batches):
        sums, low, high = np.zeros((4, k, k)), np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for pdf in batches:
            more, lo, hi = co_moments(pdf.to_numpy(dtype=float, na_value=np.nan) - c)
            sums, low, high = sums + more, np.minimum(low, lo), np.maximum(high, hi)
        if not sums[0].any():
            return
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({
            "i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
            **{name: part.ravel() for name, part in zip(("n", "sa", "saa", "sab"), sums)},
            "mn": np.where(np.isinf(low), np.nan, low).ravel(), "mx": np.where(np.isinf(high), np.nan, high).ravel(),
        })

    return run


def coefficient(n: Column, sa: Column, sb: Column, saa: Column, sbb: Column, sab: Column, varied: Column) -> Column:
    """Pearson's coefficient from the sums of a pair; NULL with fewer than two rows or a constant column."""
    va, vb = saa - sa * sa / n, sbb - sb * sb / n
    return F.when((n >= 2) & varied & (va > 0) & (vb > 0), (sab - sa * sb / n) / F.sqrt(va * vb))


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, each pair over
    the rows where both values are present (NaN is missing).

    NULL when fewer than two such rows or when either column is constant there.
    One cheap aggregate gives each column's mean, used as a shift; then every
    partition sums shifted values, squares and cross products for all pairs at
    once with vectorized matrix products (an aggregate of hundreds of separate
    expressions would fall off whole-stage code generation), and the partial sums
    are merged by a grouped sum over pairs.  Work is linear in rows and quadratic
    only in the number of columns.
    """
    spark = df.sparkSession
    cols = columns if columns is not None else numeric_column_names(df)
    k = len(cols)
    schema = "col_a string, col_b string, pa int, pb int, corr double"
    if k == 0:
        return spark.createDataFrame([], schema)
    data = df.select(*[nan_to_null(quoted(c), df.schema[c].dataType).cast("double").alias(f"v{i}")
                       for i, c in enumerate(cols)])
    means = data.agg(*[F.avg(f"v{i}") for i in range(k)]).first()
    centers = [0.0 if m is None else float(m) for m in means]
    parts = data.mapInPandas(
        _comoment_partials(k, centers),
        "i int, j int, n double, sa double, saa double, sab double, mn double, mx double")
    sums = parts.groupBy("i", "j").agg(
        F.sum("n").alias("n"), F.sum("sa").alias("sa"), F.sum("saa").alias("saa"), F.sum("sab").alias("sab"),
        F.min("mn").alias("mn"), F.max("mx").alias("mx"))
    t = sums.select(F.col("j").alias("ti"), F.col("i").alias("tj"), F.col("sa").alias("sb"),
                    F.col("saa").alias("sbb"), F.col("mn").alias("tmn"), F.col("mx").alias("tmx"))
    j = sums.join(t, (sums["i"] == t["ti"]) & (sums["j"] == t["tj"]), "inner")
    varied = (F.col("mn") < F.col("mx")) & (F.col("tmn") < F.col("tmx"))
    corr = coefficient(*map(F.col, ("n", "sa", "sb", "saa", "sbb", "sab")), varied)
    grid = spark.range(k * k).select((F.col("id") / k).cast("int").alias("pa"), (F.col("id") % k).cast("int").alias("pb"))
    name_arr = F.array(*[F.lit(c) for c in cols])
    out = grid.join(j.select(F.col("i").alias("pa"), F.col("j").alias("pb"), corr.alias("corr")), ["pa", "pb"], "left")
    return out.select(F.element_at(name_arr, F.col("pa") + 1).alias("col_a"),
                      F.element_at(name_arr, F.col("pb") + 1).alias("col_b"), "pa", "pb", "corr")


def correlation_pairs(matrix: DataFrame) -> DataFrame:
    """Each unordered pair once (first column earlier in schema order), defined values only."""
    return matrix.where((F.col("pa") < F.col("pb")) & F.col("corr").isNotNull()).select("col_a", "col_b", "corr")


def top_correlations(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs with the largest absolute correlation, sign kept; ties by names."""
    order = [F.col("abs_corr").desc(), F.col("col_a"), F.col("col_b")]
    top = pairs.withColumn("abs_corr", F.abs("corr")).orderBy(*order).limit(k)
    return ranked(top, order)


def box_summary(df: DataFrame, column: str, multiplier: float = 1.5) -> DataFrame:
    """The numbers behind a box plot: quartiles, median, whiskers, fliers and n.

    Whiskers reach the furthest values inside the fences but never into the box;
    the points beyond them are exactly those outside the fences.
    """
    from tarmac.operators.quantiles import exact_quantiles

    q = exact_quantiles(df, column, [0.25, 0.5, 0.75], ["q1", "median", "q3"], stage_input=False).first()
    spark = df.sparkSession
    schema = ("q1 double, median double, q3 double, whisker_lo double, whisker_hi double, "
              "n_fliers bigint, n bigint")
    if q["n"] == 0:
        return spark.createDataFrame([(None, None, None, None, None, 0, 0)], schema)
    iqr = q["q3"] - q["q1"]
    lo, hi = q["q1"] - multiplier * iqr, q["q3"] + multiplier * iqr
    v = nan_to_null(F.col(column), df.schema[column].dataType).cast("double")
    return df.agg(
        F.least(F.lit(q["q1"]), F.min(F.when(v >= lo, v))).alias("whisker_lo"),
        F.greatest(F.lit(q["q3"]), F.max(F.when(v <= hi, v))).alias("whisker_hi"),
        (F.count_if(v < lo) + F.count_if(v > hi)).alias("n_fliers"),
        F.count(v).alias("n"),
    ).select(F.lit(q["q1"]).alias("q1"), F.lit(q["median"]).alias("median"), F.lit(q["q3"]).alias("q3"),
             "whisker_lo", "whisker_hi", "n_fliers", "n")


def iqr_summary(values: DataFrame, column: str, multiplier: float = 1.5) -> DataFrame:
    """Exact quartiles, IQR, fences, and the count and percent of rows strictly outside.

    ``values`` should be cheap to re-read (a scan or a staged table): it is read by
    the quantile passes and once more to count outliers.
    """
    from tarmac.operators.quantiles import exact_quantiles

    q = exact_quantiles(values, column, [0.25, 0.75], ["q1", "q3"], stage_input=False).first()
    v = nan_to_null(F.col(column), values.schema[column].dataType).cast("double")
    if q["n"] == 0:
        return values.sparkSession.createDataFrame(
            [(None, None, None, None, None, 0, None)],
            "q1 double, q3 double, iqr double, lower double, upper double, outliers bigint, pct double")
    iqr = q["q3"] - q["q1"]
    lo, hi = q["q1"] - multiplier * iqr, q["q3"] + multiplier * iqr
    return values.agg(F.count_if((v < lo) | (v > hi)).alias("outliers"), F.count(F.lit(1)).alias("rows")).select(
        F.lit(q["q1"]).alias("q1"), F.lit(q["q3"]).alias("q3"), F.lit(iqr).alias("iqr"),
        F.lit(lo).alias("lower"), F.lit(hi).alias("upper"), "outliers",
        (F.lit(100.0) * F.col("outliers") / F.col("rows")).alias("pct"))
