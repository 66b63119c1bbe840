"""Profiles of many files at once: every figure is grouped by file, so no file costs a job of its own.

The input is one row per data line, (file_name, fields), with the values as text in the file's
own column order, and one row per header field.  Each file is typed and measured alone.  A
file of any size is summed up in parts: only counts, sums and brackets of quantiles meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import ustrip
from tarmac.operators.profile import bin_index, co_moments, coefficient
from tarmac.operators.quantiles import exact_quantiles
from tarmac.session import stage
from tarmac.sources.landing import type_counts, type_of

FILE = "file_name"
NUMERIC = ("bigint", "double")
#: Files whose sums one task holds before it passes them on.
FILES_AT_ONCE = 500


def column_facts(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Adds to each header field (file_name, position) its column's type, missing values and mean.

    A value is missing when it is NULL or blank.  A file without rows has no missing values.
    """
    cells = rows.select(FILE, F.posexplode("fields").alias("position", "v"))
    v = F.col("v")
    counted = cells.groupBy(FILE, "position").agg(
        *[c.alias(k) for k, c in zip("nidb", type_counts(v))],
        F.count_if(v.isNull() | (ustrip(v) == "")).alias("missing"), F.avg(v.try_cast("double")).alias("mean"))
    found = counted.select(FILE, "position", type_of(*map(F.col, "nidb")).alias("type"), "missing", "mean")
    return columns.join(found, [FILE, "position"], "left").withColumn("missing", F.coalesce("missing", F.lit(0)))


def typed_rows(rows: DataFrame, facts: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Each row as typed text (``content``), as ``numbers`` less their column's mean (NULL in columns
    that aren't numeric), and one column per measure, found by standard name."""
    places = [F.max(F.when((F.col("standard_name") == standard) & F.col("type").isin(*NUMERIC), F.col("position"))).alias(f"at_{name}")
              for name, standard in measures.items()]
    files = facts.groupBy(F.col(FILE).alias("of")).agg(
        F.sort_array(F.collect_list(F.struct("position", "type", "mean"))).alias("columns"), *places)
    joined = rows.join(files, F.col(FILE) == F.col("of"))

    def text(v: Column, kind: Column) -> Column:
        number = v.try_cast("double") + F.lit(0.0)  # one zero for both signs
        return (F.when(kind == "bigint", v.try_cast("bigint").cast("string")).when(kind == "double", number.cast("string"))
                .when(kind == "boolean", F.lower(v)).otherwise(v))

    column = lambda i: F.get("columns", i)
    content = F.transform("fields", lambda v, i: text(v, column(i)["type"]))
    centred = F.transform("fields", lambda v, i: F.when(column(i)["type"].isin(*NUMERIC), v.try_cast("double") - column(i)["mean"]))
    values = [F.get("fields", F.col(f"at_{name}")).try_cast("double").alias(name) for name in measures]
    return joined.select(FILE, content.alias("content"), centred.alias("numbers"), *values)


def copies(rows: DataFrame) -> DataFrame:
    """Per file, its distinct rows and the surplus copies."""
    return rows.groupBy(FILE, "content").agg(F.count(F.lit(1)).alias("k")).groupBy(FILE).agg(
        F.count(F.lit(1)).alias("unique_rows"), F.sum(F.col("k") - 1).alias("duplicate_rows"))


def boxes(rows: DataFrame, value: str, multiplier: float = 1.5) -> DataFrame:
    """Per file with values, the numbers behind the box plot of ``value``."""
    q = exact_quantiles(rows, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=[FILE], stage_input=False)
    q = q.where("n > 0").select(F.col(FILE).alias("of"), "q1", "median", "q3")
    v, reach = F.col(value), multiplier * (F.col("q3") - F.col("q1"))
    lo, hi = F.col("q1") - reach, F.col("q3") + reach
    return rows.where(v.isNotNull()).join(q, F.col(FILE) == F.col("of")).groupBy(FILE, "q1", "median", "q3").agg(
        F.least("q1", F.min(F.when(v >= lo, v))).alias("whisker_lo"), F.greatest("q3", F.max(F.when(v <= hi, v))).alias("whisker_hi"),
        F.count_if((v < lo) | (v > hi)).alias("n_fliers"), F.count(v).alias("n"))


def histograms(rows: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """Per file, ``scale`` (linear or log) and ``bin``: the values ``n`` between the file's extremes.

    Values of 0 or less have no place on the log scale.
    """
    v = F.col(value)
    point = lambda scale, u: F.struct(F.lit(scale).alias("scale"), u.alias("u"))
    scaled = rows.select(FILE, F.explode(F.array(point("linear", v), point("log", F.when(v > 0, F.log10(v))))).alias("e"))
    scaled = scaled.select(FILE, "e.scale", "e.u").where("u IS NOT NULL")
    flat = F.when(F.col("lo") == F.col("hi"), 0.5).otherwise(0.0)
    ranges = scaled.groupBy(FILE, "scale").agg(F.min("u").alias("lo"), F.max("u").alias("hi")).select(
        F.col(FILE).alias("of"), F.col("scale").alias("on"), (F.col("lo") - flat).alias("lo"), (F.col("hi") + flat).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    counts = scaled.join(ranges, (F.col(FILE) == F.col("of")) & (F.col("scale") == F.col("on"))).groupBy(
        FILE, "scale", bin_index(F.col("u"), F.col("lo"), width, bins).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select(F.col("of").alias(FILE), F.col("on").alias("scale"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(bins - 1).cast("bigint"))).alias("bin"))
    return grid.join(counts, [FILE, "scale", "bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)))


def correlations(rows: DataFrame) -> DataFrame:
    """Per file, the defined Pearson coefficients (a, b, corr) of column positions a < b in ``numbers``."""
    import numpy as np
    import pyarrow as pa

    names = [FILE, "a", "b", "n", "sa", "sb", "saa", "sbb", "sab", "la", "lb", "ha", "hb"]

    def out(held):
        parts = []
        for file, (sums, low, high) in held.items():
            a, b = np.triu_indices(len(low), 1)
            some = sums[0][a, b] > 0
            a, b = a[some], b[some]
            n, s, q, cross = sums
            parts.append([[file] * len(a), a, b, n[a, b], s[a, b], s[b, a], q[a, b], q[b, a], cross[a, b], low[a, b], low[b, a], high[a, b], high[b, a]])
        columns = [pa.array([f for p in parts for f in p[0]], pa.string()), *[pa.array(np.concatenate([p[i] for p in parts])) for i in range(1, len(names))]]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def run(batches):
        held = {}
        for batch in batches:
            files = batch.column(0).dictionary_encode()
            at, lists = files.indices.to_numpy(), batch.column(1)
            values, begins = lists.flatten().to_numpy(zero_copy_only=False).astype(float), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            order = np.argsort(at, kind="stable")
            for group in np.split(order, np.flatnonzero(np.diff(at[order])) + 1):
                width = begins[group[0] + 1] - begins[group[0]]
                sums, low, high = co_moments(values[begins[group][:, None] + np.arange(width)])
                file = files.dictionary[int(at[group[0]])].as_py()
                if file in held:
                    old = held[file]
                    sums, low, high = old[0] + sums, np.minimum(old[1], low), np.maximum(old[2], high)
                held[file] = sums, low, high
                if len(held) >= FILES_AT_ONCE:
                    yield out(held)
                    held = {}
        if held:
            yield out(held)

    types = ", ".join([f"{FILE} string", "a long", "b long", *[f"{c} double" for c in names[3:]]])
    sums = rows.select(FILE, "numbers").mapInArrow(run, types).groupBy(FILE, "a", "b").agg(
        *[F.sum(c).alias(c) for c in names[3:9]], *[F.min(c).alias(c) for c in ("la", "lb")], *[F.max(c).alias(c) for c in ("ha", "hb")])
    varied = (F.col("la") < F.col("ha")) & (F.col("lb") < F.col("hb"))
    return sums.select(FILE, "a", "b", coefficient(*map(F.col, names[3:9]), varied).alias("corr")).where("corr IS NOT NULL")


def profile_files(rows: DataFrame, columns: DataFrame, spread: str, level: str) -> DataFrame:
    """The profile of each file in one long table (file_name, section, column_name, item, value).

    ``rows`` has (file_name, fields), ``columns`` has each header field's (file_name, position,
    column_name, standard_name).  The box is that of the column whose standard name is
    ``spread``, mean and histograms are those of ``level``.
    """
    facts = stage(column_facts(rows, columns), "file-columns")
    typed = stage(typed_rows(rows, facts, {"spread": spread, "level": level}), "file-rows")
    name_of = lambda standard: facts.where(F.col("standard_name") == standard).select(FILE, "column_name")

    def long(df: DataFrame, section: str | Column, items: dict[str, Column], column: str | None = None) -> DataFrame:
        entry = [F.struct(F.lit(k).alias("item"), v.cast("double").alias("value")) for k, v in items.items()]
        named = F.col(column) if column else F.lit(None).cast("string")
        section = F.lit(section) if isinstance(section, str) else section
        return df.select(FILE, section.alias("section"), named.alias("column_name"), F.explode(F.array(*entry)).alias("e")).select(
            FILE, "section", "column_name", "e.item", "e.value")

    of = lambda *cols: {c: F.coalesce(F.col(c), F.lit(0)) for c in cols}
    shape = facts.groupBy(FILE).agg(F.count(F.lit(1)).alias("columns")).join(copies(typed), FILE, "left")
    counted = F.coalesce(F.col("unique_rows") + F.col("duplicate_rows"), F.lit(0))
    box = boxes(typed, "spread").join(name_of(spread), FILE)
    mean = typed.groupBy(FILE).agg(F.avg("level").alias("mean")).where("mean IS NOT NULL").join(name_of(level), FILE)
    bins = histograms(typed, "level").join(name_of(level), FILE)
    pairs = correlations(typed)
    for side in ("a", "b"):
        pairs = pairs.join(facts.select(FILE, F.col("position").alias(side), F.col("column_name").alias(f"name_{side}")), [FILE, side])
    parts = [
        long(shape, "shape", {"rows": counted, "columns": F.col("columns")}),
        long(shape, "duplicates", of("unique_rows", "duplicate_rows")),
        long(facts.where("missing > 0"), "missing", of("missing"), "column_name"),
        long(box, "box", of("q1", "median", "q3", "whisker_lo", "whisker_hi", "n_fliers", "n"), "column_name"),
        long(mean, "mean", of("mean"), "column_name"),
        bins.select(FILE, F.concat(F.lit("histogram_"), "scale").alias("section"), "column_name", F.col("bin").cast("string").alias("item"), F.col("n").cast("double").alias("value")),
        pairs.select(FILE, F.lit("correlation").alias("section"), F.col("name_a").alias("column_name"), F.col("name_b").alias("item"), F.col("corr").alias("value")),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
