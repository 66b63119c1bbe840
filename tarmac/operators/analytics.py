"""Delay analytics over silver rows: rates by carrier, airport, month, cause and region.

All are grouped aggregates with map-side partial aggregation, so a hot carrier
(a tenth or a third of all rows) never lands whole in one task.  Windows run only
over already-aggregated tables, partitioned by a key whose size is bounded by the
calendar (months per carrier) or by the reference lists (carriers per year).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac import schema
from tarmac.functions import ustrip


def rate(delayed: Column, flights: Column) -> Column:
    """delayed / flights as a double, NULL when there are no flights."""
    return F.try_divide(delayed.cast("double"), flights.cast("double"))


def _sums() -> list[Column]:
    return [
        F.sum("arr_flights").cast("bigint").alias("flights"),
        F.sum("arr_del15").cast("bigint").alias("delayed"),
        F.sum("arr_cancelled").cast("bigint").alias("cancelled"),
        F.sum("arr_diverted").cast("bigint").alias("diverted"),
        F.sum("arr_delay").alias("delay_minutes"),
    ]


def delay_rate_by(silver: DataFrame, keys: list[str]) -> DataFrame:
    """Flights, late flights, cancellations, diversions, minutes and delay rate per group."""
    return silver.groupBy(*keys).agg(*_sums()).withColumn("delay_rate", rate(F.col("delayed"), F.col("flights")))


def cause_shares(silver: DataFrame, keys: list[str]) -> DataFrame:
    """Per group and cause: late flights, minutes and the cause's share of the minutes.

    Ten sums per group in one aggregate, then five rows per group.
    """
    aggs = []
    for c in schema.CAUSES:
        aggs += [F.sum(f"{c}_ct").cast("bigint").alias(f"{c}__ct"), F.sum(f"{c}_delay").alias(f"{c}__min")]
    g = silver.groupBy(*keys).agg(*aggs)
    total = sum((F.col(f"{c}__min") for c in schema.CAUSES), F.lit(0.0))
    items = [F.struct(F.lit(c).alias("cause"), F.col(f"{c}__ct").alias("late_flights"),
                      F.col(f"{c}__min").alias("minutes")) for c in schema.CAUSES]
    return g.select(*keys, total.alias("__total"), F.explode(F.array(*items)).alias("e")).select(
        *keys, "e.cause", "e.late_flights", "e.minutes",
        F.when(F.col("__total") != 0, F.col("e.minutes") / F.col("__total")).alias("share"))


def seasonality(silver: DataFrame) -> DataFrame:
    """Delay rate per calendar month and its ratio to the overall rate.

    The overall totals come from the twelve monthly rows, not from another pass.
    """
    m = silver.groupBy("month").agg(F.sum("arr_flights").cast("bigint").alias("flights"),
                                     F.sum("arr_del15").cast("bigint").alias("delayed"))
    everything = Window.partitionBy()
    overall = rate(F.sum("delayed").over(everything), F.sum("flights").over(everything))
    r = rate(F.col("delayed"), F.col("flights"))
    return m.select("month", "flights", "delayed", r.alias("delay_rate"),
                    F.when(overall != 0, r / overall).alias("seasonal_index"))


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so that calendar months are consecutive integers."""
    return year * 12 + month - 1


def rolling_rate(silver: DataFrame, key: str = "carrier", months: int = 12) -> DataFrame:
    """Per key and month with rows: sums over that month and the ``months - 1`` before it."""
    m = (silver.where(F.col(key).isNotNull())
         .groupBy(key, "year", "month").agg(F.sum("arr_flights").alias("f"), F.sum("arr_del15").alias("d"))
         .withColumn("mi", month_index(F.col("year"), F.col("month"))))
    w = Window.partitionBy(key).orderBy("mi").rangeBetween(-(months - 1), 0)
    return m.select(key, "year", "month",
                    F.sum("f").over(w).cast("bigint").alias("flights_12m"),
                    F.sum("d").over(w).cast("bigint").alias("delayed_12m")).withColumn(
        "rate_12m", rate(F.col("delayed_12m"), F.col("flights_12m")))


def rank_by_rate(silver: DataFrame, key: str = "carrier", within: str = "year") -> DataFrame:
    """Rank keys within each period by delay rate, lowest first, ties sharing a rank."""
    g = (silver.where(F.col(key).isNotNull()).groupBy(within, key)
         .agg(F.sum("arr_flights").alias("f"), F.sum("arr_del15").alias("d"))
         .where(F.col("f") != 0)
         .withColumn("delay_rate", rate(F.col("d"), F.col("f"))))
    w = Window.partitionBy(within).orderBy("delay_rate")
    return g.select(within, key, "delay_rate", F.rank().over(w).cast("bigint").alias("rank"))


def top_by_minutes(silver: DataFrame, key: str = "airport", within: str = "year", k: int = 10) -> DataFrame:
    """Per period, the ``k`` keys with the most delay minutes (ties by key)."""
    g = silver.groupBy(within, key).agg(F.sum("arr_delay").alias("delay_minutes"))
    w = Window.partitionBy(within).orderBy(F.col("delay_minutes").desc(), F.col(key).asc_nulls_last())
    return g.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k).select(
        within, "rank", key, "delay_minutes")


def totals_rollup(silver: DataFrame) -> DataFrame:
    """Sums by (year, carrier), per-year subtotals and a grand total, told apart by level
    (a NULL carrier is its own group at the finest level)."""
    g = silver.rollup("year", "carrier").agg(
        F.sum("arr_flights").cast("bigint").alias("flights"),
        F.sum("arr_del15").cast("bigint").alias("delayed"),
        F.sum("arr_delay").alias("delay_minutes"),
        F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, "year_carrier").when(F.col("gid") == 1, "year").otherwise("all")
    return g.select(level.alias("level"), "year", "carrier", "flights", "delayed", "delay_minutes")


def coverage_changes(silver: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Per carrier and year: airports served, added since the year before, and dropped.

    Served sets are distinct (carrier, airport, year) keys; a full outer join with the
    same keys shifted one year compares each year with the one before.
    """
    served = (silver.where(F.col("carrier").isNotNull() & F.col("airport").isNotNull() & (F.col("arr_flights") > 0))
              .select("carrier", "airport", "year").distinct())
    prev = served.select("carrier", "airport", (F.col("year") + 1).alias("year"), F.lit(True).alias("in_prev"))
    now = served.withColumn("in_now", F.lit(True))
    j = now.join(prev, ["carrier", "airport", "year"], "full_outer").where(
        F.col("year").between(first_year, last_year))
    in_now, in_prev = F.coalesce("in_now", F.lit(False)), F.coalesce("in_prev", F.lit(False))
    return j.groupBy("carrier", "year").agg(
        F.count_if(in_now).alias("n_airports"),
        F.count_if(in_now & ~in_prev).alias("n_added"),
        F.count_if(in_prev & ~in_now).alias("n_dropped"))


def region_rates(silver: DataFrame, airports: DataFrame) -> DataFrame:
    """Delay rate per region (state) and year; unmatched airports and NULL states form
    the NULL region."""
    ref = airports.select(F.upper(ustrip(F.col("airport"))).alias("__code"), "state")
    j = silver.join(ref, silver["airport"] == ref["__code"], "left")
    return j.groupBy("state", "year").agg(
        F.sum("arr_flights").cast("bigint").alias("flights"),
        F.sum("arr_del15").cast("bigint").alias("delayed"),
        F.countDistinct("airport").alias("n_airports"),
    ).withColumn("delay_rate", rate(F.col("delayed"), F.col("flights")))


def yearly_trend(silver: DataFrame, key: str = "carrier") -> DataFrame:
    """Per key, the least-squares slope of its yearly delay rate against the year."""
    y = (silver.where(F.col(key).isNotNull()).groupBy(key, "year")
         .agg(F.sum("arr_flights").alias("f"), F.sum("arr_del15").alias("d"))
         .withColumn("r", rate(F.col("d"), F.col("f"))).where(F.col("r").isNotNull()))
    x = F.col("year").cast("double")
    return y.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.regr_slope("r", x).alias("slope"))


def monthly_rates(silver: DataFrame, key: str = "carrier") -> DataFrame:
    """Per key and month with flights: the delay rate and a consecutive month index ``t``."""
    return (silver.where(F.col(key).isNotNull())
            .groupBy(key, "year", "month").agg(F.sum("arr_flights").alias("f"), F.sum("arr_del15").alias("d"))
            .withColumn("rate", rate(F.col("d"), F.col("f")))
            .where(F.col("rate").isNotNull())
            .select(key, "year", "month", "rate",
                    month_index(F.col("year"), F.col("month")).cast("double").alias("t")))


def forecast_rates(monthly: DataFrame, horizon: int = 12, key: str = "carrier") -> DataFrame:
    """Forecast the next ``horizon`` monthly rates per key with a least-squares linear
    trend and one level per calendar month (seasonal fixed effects), clipped to [0, 1].

    The slope is the pooled within-month slope, sum of the per-month co-moments
    over sum of the per-month time variances; each calendar month's level is its
    mean rate at its mean time.  Everything is a grouped aggregate per (key, month)
    and per key; forecast months come from ``sequence`` per key.  A key without
    repeated months has no trend (slope 0); a month never seen uses the key's
    overall mean.
    """
    per_month = monthly.groupBy(key, "month").agg(
        F.avg("t").alias("tm"), F.avg("rate").alias("rm"),
        F.regr_sxy("rate", "t").alias("sxy"), F.regr_sxx("rate", "t").alias("sxx"))
    totals = monthly.groupBy(key).agg(
        F.avg("rate").alias("mean_rate"), F.avg("t").alias("mean_t"), F.max("t").alias("last_t"),
        F.count(F.lit(1)).alias("n_months"))
    slopes = per_month.groupBy(key).agg(
        F.coalesce(F.try_divide(F.sum("sxy"), F.sum("sxx")), F.lit(0.0)).alias("slope"))
    trend = totals.join(slopes, key)
    ahead = trend.select(key, "slope", "mean_rate", "mean_t", "n_months", "last_t",
                         F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    ahead = ahead.withColumn("t", F.col("last_t") + F.col("step"))
    ahead = ahead.withColumn("year", F.floor(F.col("t") / 12).cast("bigint")).withColumn(
        "month", (F.col("t") - F.col("year") * 12 + 1).cast("bigint"))
    out = ahead.join(per_month.select(key, "month", "tm", "rm"), [key, "month"], "left")
    trend_value = F.col("mean_rate") + F.col("slope") * (F.col("t") - F.col("mean_t"))
    level = F.coalesce(F.col("rm") + F.col("slope") * (F.col("t") - F.col("tm")), trend_value)
    return out.select(key, "year", "month", F.col("step").cast("bigint").alias("step"),
                      trend_value.alias("trend"), (level - trend_value).alias("seasonal"),
                      F.least(F.greatest(level, F.lit(0.0)), F.lit(1.0)).alias("forecast_rate"),
                      F.col("n_months").cast("bigint").alias("n_months"))


def disruption_rates(silver: DataFrame, keys: list[str]) -> DataFrame:
    """Cancelled and diverted flights per group, as counts and as shares of the
    scheduled arrivals (arriving flights, which include both), NULL without flights."""
    g = silver.groupBy(*keys).agg(
        F.sum("arr_flights").cast("bigint").alias("flights"),
        F.sum("arr_cancelled").cast("bigint").alias("cancelled"),
        F.sum("arr_diverted").cast("bigint").alias("diverted"))
    return g.select(*keys, "flights", "cancelled", "diverted",
                    rate(F.col("cancelled"), F.col("flights")).alias("cancel_rate"),
                    rate(F.col("diverted"), F.col("flights")).alias("divert_rate"))


def reporting_gaps(silver: DataFrame, series: list[str]) -> DataFrame:
    """Runs of months without any row between two months that have one, per ``series``.

    Series with a NULL in their key are left out.  Each series is sorted by its distinct
    months, which partial aggregation finds before the shuffle.
    """
    months = silver.where(F.greatest(*[F.col(c).isNull() for c in series]) == F.lit(False)).select(*series, "flight_date").distinct()
    after = F.lead("flight_date").over(Window.partitionBy(*series).orderBy("flight_date"))
    number = lambda d: F.year(d).cast("bigint") * 12 + F.month(d)
    gaps = months.withColumn("next", after).withColumn("n_months", number(F.col("next")) - number(F.col("flight_date")) - 1)
    return gaps.where("n_months > 0").select(
        *series, F.add_months("flight_date", 1).alias("gap_start"), F.add_months("next", -1).alias("gap_end"), "n_months")


def rate_vs_expected(silver: DataFrame) -> DataFrame:
    """Per carrier and year, late flights against those expected from where and when it flew.

    A carrier's flights at an airport in a month are expected to be late as often as all
    carriers' flights there and then (indirect standardisation).  Airport-months without
    flights are left out; NULL codes are codes like any other.
    """
    cells = silver.groupBy("carrier", "airport", "year", "month").agg(
        F.sum("arr_flights").alias("flights"), F.sum("arr_del15").alias("delayed"))
    there = Window.partitionBy("airport", "year", "month")
    rate = F.sum("delayed").over(there) / F.sum("flights").over(there)
    cells = cells.withColumn("all_flights", F.sum("flights").over(there)).where("all_flights > 0").withColumn("rate", rate)
    totals = cells.groupBy("carrier", "year").agg(
        F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"), F.sum(F.col("flights") * F.col("rate")).alias("expected"))
    return totals.withColumn("ratio", F.when(F.col("expected") != 0, F.col("delayed") / F.col("expected")))


def missing_policy_impact(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Delay rate and minutes per flight, with missing measures taken as 0 and with their rows left out.

    ``rows`` still has NULL where a measure was not reported.  A figure is NULL without flights.
    """
    needed = ("arr_flights", "arr_del15", "arr_delay")
    complete = F.lit(True)
    for c in needed:
        complete = complete & F.col(c).isNotNull()
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_filled") for c in needed]
    sums += [F.sum(F.when(complete, F.col(c))).alias(f"{c}_complete") for c in needed]
    totals = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(~complete).alias("n_incomplete"), *sums)
    per_flight = lambda c, kind: rate(F.col(f"{c}_{kind}"), F.col(f"arr_flights_{kind}"))
    return totals.select(
        *keys, "n_rows", "n_incomplete",
        *[per_flight("arr_del15", k).alias(f"rate_{k}") for k in ("filled", "complete")],
        *[per_flight("arr_delay", k).alias(f"minutes_{k}") for k in ("filled", "complete")])
