"""Exact and approximate quantiles, globally or per group, at any scale.

``exact_quantiles`` returns pandas' default ("linear") quantile: with sorted values
x0..x(n-1) and h = (n-1)p, q = x(floor h) + (h - floor h) * (x(floor h + 1) - x(floor h)).

Spark's exact ``percentile`` merges every distinct value of a group into one
buffer in one task, which does not hold for arbitrary doubles at scale.  Instead
each needed order statistic is found by rank-bracket refinement:

1. one aggregate gives n, min and max per group;  every needed rank starts with
   the bracket [min, max];
2. while some bracket holds more than ``max_bracket`` rows, one pass histograms
   the rows inside each open bracket into ``buckets`` equal-width buckets (with
   exact counts, min and max per bucket) and the bracket shrinks to the bucket
   that holds the rank; bucket numbers are monotone in the value, so the new
   bracket holds exactly that bucket's rows and the count below stays exact;
3. a last pass collapses each (small) bracket to distinct values with counts and
   reads the ranked value off a running sum.

No step holds more than ``max_bracket`` distinct values, or ``buckets`` rows, of
one group in one task.  Per group, the state is a small staged table joined back
by key; without groups it is a handful of numbers applied as literals.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import nan_to_null
from tarmac.session import stage

_GROUP = "__g"


def _values(df: DataFrame, value: str | Column, by: list[str]) -> DataFrame:
    col = F.col(value) if isinstance(value, str) else value
    dtype = df.select(col.alias("v")).schema["v"].dataType
    v = nan_to_null(col, dtype).cast("double")
    keys = [F.col(c) for c in by] if by else [F.lit(0).alias(_GROUP)]
    return df.select(*keys, v.alias("__v")).where(F.col("__v").isNotNull())


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    by: Sequence[str] = (),
    max_bracket: int = 1_000_000,
    buckets: int = 4096,
    max_rounds: int = 200,
    stage_input: bool = True,
    known: tuple[int, float, float] | None = None,
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``by``.

    Returns one row per group (one row in all when ``by`` is empty): the group
    columns, ``n`` (non-null, non-NaN values) and one column per probability,
    named by ``names`` (default ``q0``, ``q1``, ...).  Quantiles are NULL for a
    group without values.  Group keys compare NULL-safely, so NULL is a group.

    With ``stage_input`` the narrow (group, value) table is written once to the
    scratch folder, so the passes below never recompute an expensive input
    (a deduplicating shuffle, say); turn it off for a plain table scan.  Without
    groups, ``known`` = (count, min, max) of the values, taken from an aggregate
    the caller runs anyway, saves the first pass.
    """
    by = list(by)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    data = _values(df, value, by)
    if stage_input:
        data = stage(data, "quantile-values")
    if not by:
        return _global_quantiles(data, probs, names, max_bracket, buckets, max_rounds, known)
    keys = by
    nk = 2 * len(probs)

    stats = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("__v").alias("mn"), F.max("__v").alias("mx")
    )
    n = F.col("n")
    cols = [*[F.col(k) for k in keys], n]
    for i, p in enumerate(probs):
        h = (n - 1).cast("double") * F.lit(float(p))
        r = F.floor(h).cast("bigint")
        cols += [
            r.alias(f"t{2 * i}"),
            F.least(r + 1, n - 1).alias(f"t{2 * i + 1}"),
            (h - F.floor(h)).alias(f"f{i}"),
        ]
    for k in range(nk):
        cols += [F.col("mn").alias(f"lo{k}"), F.col("mx").alias(f"hi{k}"),
                 F.lit(0).cast("bigint").alias(f"below{k}"), n.alias(f"inside{k}")]
    state = stage(stats.where(n > 0).select(*cols), "quantile-state")

    def _open(k: int) -> Column:
        return (F.col(f"inside{k}") > max_bracket) & (F.col(f"hi{k}") > F.col(f"lo{k}"))

    for _ in range(max_rounds):
        if state.where(F.greatest(*[_open(k) for k in range(nk)])).limit(1).count() == 0:
            break
        state = _narrow(data, state, keys, nk, _open, buckets)
    else:
        raise RuntimeError("quantile brackets did not converge")

    picked = _pick(data, state, keys, nk)
    out = [*[F.col(k) for k in by], F.col("n")]
    for i, name in enumerate(names):
        lo, hi, f = F.col(f"x{2 * i}"), F.col(f"x{2 * i + 1}"), F.col(f"f{i}")
        out.append((lo + f * (hi - lo)).alias(name))
    return picked.select(*out)


def _long_state(state: DataFrame, keys: list[str], nk: int) -> DataFrame:
    """One row per group and needed rank: k, target rank t, values below the bracket."""
    items = [
        F.struct(F.lit(k).alias("k"), F.col(f"t{k}").alias("t"), F.col(f"below{k}").alias("below"),
                 F.col(f"lo{k}").alias("lo"), F.col(f"hi{k}").alias("hi"))
        for k in range(nk)
    ]
    return state.select(*keys, F.explode(F.array(*items)).alias("s")).select(*keys, "s.*")


def _join_state(data: DataFrame, state: DataFrame, keys: list[str]) -> DataFrame:
    """Attach each value's group state (many-to-one, NULL-safe keys)."""
    st = state.select(*[F.col(k).alias(f"__s_{k}") for k in keys], *[c for c in state.columns if c not in keys])
    cond = [data[k].eqNullSafe(st[f"__s_{k}"]) for k in keys]
    return data.join(st, on=cond, how="inner")


def _narrow(data, state, keys, nk, _open, buckets) -> DataFrame:
    j = _join_state(data, state, keys)
    v = F.col("__v")
    items = []
    for k in range(nk):
        lo, hi = F.col(f"lo{k}"), F.col(f"hi{k}")
        b = F.least(F.floor((v - lo) / (hi - lo) * F.lit(float(buckets))), F.lit(buckets - 1)).cast("int")
        items.append(F.when(_open(k) & v.between(lo, hi), F.struct(F.lit(k).alias("k"), b.alias("b"))))
    ex = j.select(*keys, v, F.explode(F.array(*items)).alias("e")).where("e IS NOT NULL")
    hist = ex.groupBy(*keys, F.col("e.k").alias("k"), F.col("e.b").alias("b")).agg(
        F.count(F.lit(1)).alias("c"), F.min("__v").alias("bmn"), F.max("__v").alias("bmx"))
    long = _long_state(state, keys, nk)
    hist = _join_long(hist, long, keys)
    w = Window.partitionBy(*keys, "k").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("c").over(w))
    pick = hist.where((F.col("below") + F.col("cum") - F.col("c") <= F.col("t")) & (F.col("t") < F.col("below") + F.col("cum")))
    upd = pick.groupBy(*keys).agg(*[
        agg for k in range(nk) for agg in (
            F.max(F.when(F.col("k") == k, F.col("bmn"))).alias(f"nlo{k}"),
            F.max(F.when(F.col("k") == k, F.col("bmx"))).alias(f"nhi{k}"),
            F.max(F.when(F.col("k") == k, F.col("below") + F.col("cum") - F.col("c"))).alias(f"nbelow{k}"),
            F.max(F.when(F.col("k") == k, F.col("c"))).alias(f"ninside{k}"),
        )
    ])
    u = upd.select(*[F.col(k).alias(f"__u_{k}") for k in keys], *[c for c in upd.columns if c not in keys])
    cond = [state[k].eqNullSafe(u[f"__u_{k}"]) for k in keys]
    merged = state.join(u, on=cond, how="left")
    cols = [F.col(c) for c in state.columns if not c.startswith(("lo", "hi", "below", "inside"))]
    for k in range(nk):
        for name in ("lo", "hi", "below", "inside"):
            cols.append(F.coalesce(F.col(f"n{name}{k}"), state[f"{name}{k}"]).alias(f"{name}{k}"))
    return stage(merged.select(*cols), "quantile-state")


def _join_long(df: DataFrame, long: DataFrame, keys: list[str]) -> DataFrame:
    ln = long.select(*[F.col(k).alias(f"__l_{k}") for k in keys], F.col("k").alias("__l_k"),
                     "t", "below", "lo", "hi")
    cond = [df[k].eqNullSafe(ln[f"__l_{k}"]) for k in keys] + [df["k"] == ln["__l_k"]]
    return df.join(ln, on=cond, how="inner").drop(*[f"__l_{k}" for k in keys], "__l_k")


def _pick(data: DataFrame, state: DataFrame, keys: list[str], nk: int) -> DataFrame:
    """Read each needed order statistic off the distinct values of its bracket.

    Targets of a group whose brackets coincide (all of them while a group fits in
    one bracket) share one copy of the rows: each row is emitted once per distinct
    bracket, not once per target.
    """
    def same(a: int, b: int) -> Column:
        return ((F.col(f"lo{a}") == F.col(f"lo{b}")) & (F.col(f"hi{a}") == F.col(f"hi{b}"))
                & (F.col(f"below{a}") == F.col(f"below{b}")))

    reps = []
    for k in range(nk):
        rep = F.lit(k)
        for j in reversed(range(k)):
            rep = F.when(same(j, k), F.lit(j)).otherwise(rep)
        reps.append(rep.alias(f"rep{k}"))
    st = state.select("*", *reps)
    j = _join_state(data, st, keys)
    v = F.col("__v")
    items = [F.when((F.col(f"rep{k}") == k) & v.between(F.col(f"lo{k}"), F.col(f"hi{k}")), F.lit(k))
             for k in range(nk)]
    ex = j.select(*keys, v, F.explode(F.array(*items)).alias("k")).where("k IS NOT NULL")
    cand = ex.groupBy(*keys, "k", "__v").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*keys, "k").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cand = cand.withColumn("cum", F.sum("c").over(w))
    cand = _join_state(cand, st, keys)
    k, c, cum = F.col("k"), F.col("c"), F.col("cum")
    hits = []
    for t in range(nk):
        below, target = F.col(f"below{t}"), F.col(f"t{t}")
        hit = (k == F.col(f"rep{t}")) & (below + cum - c <= target) & (target < below + cum)
        hits.append(F.max(F.when(hit, v)).alias(f"x{t}"))
    fcols = ["n"] + [c for c in state.columns if c.startswith("f")]
    return cand.groupBy(*keys, *fcols).agg(*hits)


def _in_bracket(v: Column, brackets: list[tuple], found: Callable[[int, float, float], Column]) -> Column:
    """``found(number, low, high)`` of the bracket that holds the value; NULL outside all.

    Brackets never overlap: they begin as one and each shrinks to a bucket of its own.
    """
    return F.coalesce(*[F.when(v.between(F.lit(b[0]), F.lit(b[1])), found(i, b[0], b[1])) for i, b in enumerate(brackets)])


def _global_quantiles(data: DataFrame, probs, names, max_bracket, buckets, max_rounds, known=None) -> DataFrame:
    """The ungrouped case: the bracket state is a handful of numbers kept as literals.

    Targets that share a bracket (all of them, while the whole input fits in one)
    share one pass; each narrowing pass returns at most ``buckets`` rows per target.
    """
    spark = data.sparkSession
    v = F.col("__v")
    if known is not None:
        st = dict(zip(("n", "mn", "mx"), known))
    else:
        st = data.agg(F.count(F.lit(1)).alias("n"), F.min(v).alias("mn"), F.max(v).alias("mx")).first()
    n = st["n"]
    out_schema = "n bigint, " + ", ".join(f"`{q}` double" for q in names)
    if n == 0:
        return spark.createDataFrame([(0, *[None] * len(names))], out_schema)
    ranks = []
    for p in probs:
        h = (n - 1) * float(p)
        r = int(math.floor(h))
        ranks.append((r, min(r + 1, n - 1), h - math.floor(h)))
    targets = sorted({t for r, r1, _ in ranks for t in (r, r1)})
    state = {t: (st["mn"], st["mx"], 0, n) for t in targets}  # lo, hi, below, inside

    for _ in range(max_rounds):
        open_b = sorted({st for st in state.values() if st[3] > max_bracket and st[1] > st[0]})
        if not open_b:
            break
        place = _in_bracket(v, open_b, lambda _, lo, hi: F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(buckets))))
        hist = (data.select(v, _in_bracket(v, open_b, lambda i, *_: F.lit(i)).alias("k"), F.least(place, F.lit(buckets - 1)).cast("int").alias("b"))
                .where("k IS NOT NULL").groupBy("k", "b")
                .agg(F.count(F.lit(1)).alias("c"), F.min("__v").alias("bmn"), F.max("__v").alias("bmx"))
                .collect())
        for t in targets:
            if state[t] not in open_b:
                continue
            idx, acc = open_b.index(state[t]), state[t][2]
            for row in sorted((r for r in hist if r["k"] == idx), key=lambda r: r["b"]):
                if acc <= t < acc + row["c"]:
                    state[t] = (row["bmn"], row["bmx"], acc, row["c"])
                    break
                acc += row["c"]
    else:
        raise RuntimeError("quantile brackets did not converge")

    brackets = sorted({state[t][:3] for t in targets})
    bid = {b: i for i, b in enumerate(brackets)}
    cand = (data.select(v, _in_bracket(v, brackets, lambda i, *_: F.lit(i)).alias("k")).where("k IS NOT NULL")
            .groupBy("k", "__v").agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy("k").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cand = cand.withColumn("cum", F.sum("c").over(w))
    hit = F.lit(False)
    for t in targets:
        lo, hi, below = state[t][:3]
        i = bid[(lo, hi, below)]
        hit = hit | ((F.col("k") == i) & (F.lit(below) + F.col("cum") - F.col("c") <= t) & (F.lit(t) < F.lit(below) + F.col("cum")))
    rows = cand.where(hit).collect()
    value_at = {}
    for t in targets:
        lo, hi, below = state[t][:3]
        i = bid[(lo, hi, below)]
        for r in rows:
            if r["k"] == i and below + r["cum"] - r["c"] <= t < below + r["cum"]:
                value_at[t] = r["__v"]
    qs = [value_at[r] + f * (value_at[r1] - value_at[r]) for r, r1, f in ranks]
    return spark.createDataFrame([(n, *qs)], out_schema)


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                     accuracy: int = 10000) -> DataFrame:
    """Quantiles from one mergeable sketch pass: each result is a value of the data
    whose rank is within about n/accuracy of the exact rank."""
    dtype = df.schema[value].dataType
    v = nan_to_null(F.col(value), dtype).cast("double")
    q = F.percentile_approx(v, [float(p) for p in probs], accuracy)
    return df.agg(q.alias("q")).select(*[F.col("q")[i].alias(n) for i, n in enumerate(names)])
