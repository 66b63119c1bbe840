"""What drives the share of late flights: effects of several dimensions at once, and the change from year to year."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import stage

#: Dimensions with few levels, solved for together; airports, which may be many, follow from them.
SMALL = ("year", "month", "carrier")
#: Largest relative difference between a level's expected and actual late flights, and passes allowed to reach it.
TOLERANCE = 1e-7
PASSES = 200


def rate_change_drivers(silver: DataFrame) -> DataFrame:
    """Per year and carrier, its part in the change of the overall delay rate since the year before.

    ``punctuality`` is what changed rates contribute, ``shift`` what flights moved between carriers and
    airports do; over a year both add up to the whole change.  Each carrier-airport pair is one group.
    A group without flights in one of the years counts there with no share and the other year's rate.
    """
    sums = [F.sum("arr_flights").alias("n"), F.sum("arr_del15").alias("late")]
    cells = silver.where("arr_flights > 0").groupBy("year", "carrier", "airport").agg(*sums)
    none = F.lit(0).cast("bigint")
    now = F.struct("year", F.col("n").alias("n1"), F.col("late").alias("late1"), none.alias("n0"), none.alias("late0"))
    before = F.struct((F.col("year") + 1).alias("year"), none.alias("n1"), none.alias("late1"), F.col("n").alias("n0"), F.col("late").alias("late0"))
    parts = ["n1", "late1", "n0", "late0"]
    pairs = cells.select("carrier", "airport", F.explode(F.array(now, before)).alias("e")).select("carrier", "airport", "e.*")
    pairs = stage(pairs.groupBy("year", "carrier", "airport").agg(*[F.sum(c).alias(c) for c in parts]), "year-pairs")
    years = pairs.groupBy("year").agg(*[F.sum(c).alias(f"all_{c}") for c in parts]).where("all_n1 > 0 AND all_n0 > 0")
    rate = lambda i: F.try_divide(F.col(f"late{i}"), F.col(f"n{i}"))
    r1, r0 = F.coalesce(rate(1), rate(0)), F.coalesce(rate(0), rate(1))
    s1, s0 = F.col("n1") / F.col("all_n1"), F.col("n0") / F.col("all_n0")
    overall = (F.col("all_late1") / F.col("all_n1") + F.col("all_late0") / F.col("all_n0")) / 2
    return pairs.join(years, "year").groupBy("year", "carrier").agg(
        F.sum((s0 + s1) / 2 * (r1 - r0)).alias("punctuality"), F.sum((s1 - s0) * ((r0 + r1) / 2 - overall)).alias("shift"))


def driver_effects(silver: DataFrame) -> DataFrame:
    """One factor per year, calendar month, carrier and airport: how much more often flights are late there, all else equal.

    Expected late flights of a cell are its flights times the base rate times its four factors.  The
    factors make expected and actual late flights agree at every level (a Poisson regression).
    Given the others, an airport's factor has a closed form, so only the few years, months and carriers
    are solved for by Newton steps.  Each step is one pass over the cells, grouped by airport: at most
    years x months x carriers of them, however many rows there are.
    """
    sums = [F.sum("arr_flights").alias("flights"), F.sum("arr_del15").alias("delayed")]
    cells = stage(silver.where("arr_flights > 0").groupBy(*SMALL, "airport").agg(*sums), "driver-cells")
    level = lambda d: F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("level"))
    totals = [F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed")]
    small = cells.select(F.explode(F.array(*map(level, SMALL))).alias("l"), "flights", "delayed").groupBy("l.dimension", "l.level").agg(*totals).collect()
    spark, columns = silver.sparkSession, "dimension string, level string, flights bigint, delayed bigint, factor double"
    flights = sum(r["flights"] for r in small if r["dimension"] == "year")
    delayed = sum(r["delayed"] for r in small if r["dimension"] == "year")
    if not delayed:
        return spark.createDataFrame([], columns)

    # Levels without late flights have factor 0; their cells expect none and drop out.
    late = [r for r in small if r["delayed"] > 0]
    known = cells
    for d in SMALL:
        numbers = spark.createDataFrame([(r["level"], i) for i, r in enumerate(late) if r["dimension"] == d], f"__level string, __{d} int")
        known = known.join(F.broadcast(numbers), F.col(d).cast("string").eqNullSafe(F.col("__level"))).drop("__level")
    lists = [F.col(f"c.__{d}").alias(d) for d in SMALL] + [F.col("c.flights").alias("flights")]
    by_airport = known.groupBy("airport").agg(F.sum("delayed").alias("delayed"), F.collect_list(F.struct(*[f"__{d}" for d in SMALL], "flights")).alias("c"))
    by_airport = stage(by_airport.where("delayed > 0").select("airport", "delayed", *lists), "driver-cells-by-airport")

    logs = _solve(by_airport, np.array([r["delayed"] for r in late], float), np.array([np.log(r["delayed"] / r["flights"] * flights / delayed) for r in late]))
    found = {(r["dimension"], r["level"]): float(np.exp(x)) for r, x in zip(late, logs)}
    base, rows = 1.0, []
    for d in SMALL:
        levels = [(r, found.get((d, r["level"]), 0.0)) for r in small if r["dimension"] == d]
        mean = sum(r["flights"] * f for r, f in levels) / flights
        base *= mean
        rows += [(d, r["level"], r["flights"], r["delayed"], f / mean) for r, f in levels]
    solved = by_airport.select("airport", "delayed", *SMALL, "flights").mapInArrow(_airport_factors(logs), "__airport string, raw double")
    airports = cells.groupBy("airport").agg(*totals).join(solved, F.col("airport").eqNullSafe(F.col("__airport")), "left")
    airports = stage(airports.select(F.lit("airport").alias("dimension"), F.col("airport").alias("level"), "flights", "delayed", F.coalesce("raw", F.lit(0.0)).alias("factor")), "airport-factors")
    mean = airports.agg(F.sum(F.col("flights") * F.col("factor"))).first()[0] / flights
    rows.append(("all", None, flights, delayed, base * mean))
    return spark.createDataFrame(rows, columns).unionByName(airports.withColumn("factor", F.col("factor") / F.lit(mean)))


def _solve(by_airport: DataFrame, delayed: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Logarithms of the small dimensions' factors, by Newton steps that are halved while they overshoot."""
    n, best, step = len(logs), -np.inf, np.zeros(len(logs))
    for _ in range(PASSES):
        sums = by_airport.mapInArrow(_sums_at(logs), "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
        table = np.zeros((n + 1, n + 1))
        table[sums["i"], sums["j"]] = sums["v"]
        expected, curvature = table[:n, n], table[:n, :n]
        fit = float(delayed @ logs - table[n, n])
        off = np.abs(expected - delayed) / delayed
        if off.max() <= TOLERANCE:
            return logs
        if not fit >= best - 1e-9 * abs(best):
            step = step / 2
            logs = logs - step
            continue
        best = fit
        # The pseudo-inverse ignores directions that change nothing, such as later years against lower months.
        step = np.linalg.pinv(curvature, rcond=1e-12, hermitian=True) @ (delayed - expected)
        step *= min(1.0, 3 / np.abs(step).max())
        logs = logs + step
    raise RuntimeError(f"factors still differ from the late flights by {off.max():.1e} after {PASSES} passes")


def _cells(batch: pa.RecordBatch, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per cell its airport's place in the batch, level numbers and flights times factors; per airport their sum."""
    column = lambda name: batch.column(name).flatten().to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(batch)), batch.column("flights").value_lengths().to_numpy(zero_copy_only=False))
    levels = np.stack([column(d) for d in SMALL])
    weight = column("flights") * np.exp(logs[levels].sum(axis=0))
    return owner, levels, weight, np.bincount(owner, weight, len(batch))


def _sums_at(logs: np.ndarray):
    """Sums over airports as (i, j, value): curvature, expected late flights (j = n) and the fit's last term (i = j = n)."""
    n = len(logs)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((n + 1, n + 1))
        for batch in batches:
            if not len(batch):
                continue
            late = batch.column("delayed").to_numpy().astype(float)
            owner, levels, weight, total = _cells(batch, logs)
            expected = weight * (late / total)[owner]
            shares = np.zeros((len(batch), n))
            for a in levels:
                table[:n, n] += np.bincount(a, expected, n)
                shares += np.bincount(owner * n + a, expected, len(batch) * n).reshape(-1, n)
                for b in levels:
                    table[:n, :n] += np.bincount(a.astype(np.int64) * n + b, expected, n * n).reshape(n, n)
            table[:n, :n] -= shares.T @ (shares / late[:, None])
            table[n, n] += late @ np.log(total)
        i, j = np.nonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(table[i, j])], names=["i", "j", "v"])

    return sums


def _airport_factors(logs: np.ndarray):
    def factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                total = _cells(batch, logs)[3]
                yield pa.RecordBatch.from_arrays([batch.column("airport"), pa.array(batch.column("delayed").to_numpy() / total)], names=["__airport", "raw"])

    return factors
