"""Reports without reference SQL: forecast recovery and the long raw profile report."""

import math

from pyspark.sql import functions as F

from tests.helpers import data_dir
from tarmac.operators import analytics
from tarmac.plans import profiling


def test_forecast_recovers_trend_plus_season(spark):
    # A made-up carrier whose monthly rate is exactly a line plus a zero-mean monthly offset.
    season = [0.02, -0.01, 0.0, 0.01, -0.02, 0.0, 0.015, -0.015, 0.0, 0.005, -0.005, 0.0]
    rows = []
    for y in (2020, 2021, 2022):
        for m in range(1, 13):
            t = y * 12 + m - 1
            rows.append(("XX", y, m, 0.2 + 0.0005 * (t - 24240) + season[m - 1], float(t)))
    monthly = spark.createDataFrame(rows, "carrier string, year bigint, month bigint, rate double, t double")
    out = analytics.forecast_rates(monthly, 12).orderBy("step").collect()
    assert [(r["year"], r["month"]) for r in out] == [(2023, m) for m in range(1, 13)]
    for r in out:
        t = r["year"] * 12 + r["month"] - 1
        expected = 0.2 + 0.0005 * (t - 24240) + season[r["month"] - 1]
        assert math.isclose(r["forecast_rate"], expected, abs_tol=1e-9)


def test_raw_profile_report_sections_equal_the_single_jobs(spark):
    d = data_dir("sf0.001")
    report = profiling.raw_profile_report(spark, d)
    missing = {r["item"]: r["value"] for r in report.where("section = 'missing' AND metric = 'missing'").collect()}
    assert missing == {r["column_name"]: float(r["missing"]) for r in profiling.missing_profile(spark, d).collect()}
    hist = {int(r["item"]): r["value"] for r in report.where("section = 'histogram_linear' AND metric = 'n'").collect()}
    assert hist == {r["bin"]: float(r["n"]) for r in profiling.histogram_linear(spark, d).collect()}
    box = {r["metric"]: r["value"] for r in report.where("section = 'box_arr_delay'").collect()}
    b = profiling.box_summary(spark, d).first()
    assert all(math.isclose(box[k], float(b[k])) for k in ("q1", "median", "q3", "whisker_lo", "whisker_hi", "n_fliers"))
    pairs = {r["item"]: r["value"] for r in report.where("section = 'correlations' AND metric = 'corr'").collect()}
    single = {f"{r['col_a']} ~ {r['col_b']}": r["corr"] for r in profiling.correlation_pairs(spark, d).collect()}
    assert pairs.keys() == single.keys() and all(math.isclose(pairs[k], single[k], abs_tol=1e-12) for k in pairs)
    assert report.where(F.col("value").isNull()).count() == 0


def test_forecast_beats_carrier_mean_on_held_out_months(spark):
    from tarmac.plans.common import silver_rows

    monthly = analytics.monthly_rates(silver_rows(spark, data_dir("sf0.01")))
    last = monthly.groupBy("carrier").agg(F.max("t").alias("lt"))
    j = monthly.join(last, "carrier")
    train = j.where(F.col("t") <= F.col("lt") - 12).drop("lt")
    held = j.where(F.col("t") > F.col("lt") - 12).drop("lt")
    forecast = analytics.forecast_rates(train, 12).select("carrier", "year", "month", "forecast_rate")
    mean = train.groupBy("carrier").agg(F.avg("rate").alias("mean"))
    scored = held.join(forecast, ["carrier", "year", "month"]).join(mean, "carrier").agg(
        F.avg(F.abs(F.col("rate") - F.col("forecast_rate"))).alias("model"),
        F.avg(F.abs(F.col("rate") - F.col("mean"))).alias("baseline"), F.count(F.lit(1)).alias("n")).first()
    assert scored["n"] > 0 and scored["model"] < scored["baseline"]
