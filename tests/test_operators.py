"""Edge cases of single operators on small hand-built frames (values made up for the tests)."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tarmac.functions import standard_name, ustrip
from tarmac.operators import clean, profile
from tarmac.operators.quantiles import exact_quantiles
from tarmac.plans.silver import raw_to_silver
from tests.helpers import plans_of_writes


def test_standard_names():
    assert standard_name("Unnamed: 21") == "unnamed_21"
    assert standard_name("Arr-Delay") == "arrdelay"
    assert standard_name("__A  b__") == "a_b"
    assert standard_name("Mês") == "mês"
    assert standard_name(standard_name(" Carrier  Name ")) == standard_name(" Carrier  Name ")


def test_standardize_headers_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, a_b int")
    with pytest.raises(ValueError):
        clean.standardize_headers(df)
    with pytest.raises(ValueError):
        clean.standardize_headers(spark.createDataFrame([(1,)], "`%%` int"))


def test_unicode_strip(spark):
    df = spark.createDataFrame([("\taa ",), (" 　x y ",), (None,)], "c string")
    got = [r[0] for r in df.select(F.upper(ustrip(F.col("c")))).collect()]
    assert got == ["AA", "X Y", None]


def test_period_cast(spark):
    df = spark.createDataFrame([("2020.0",), ("2020.5",), ("abc",)], "year string")
    assert [r[0] for r in clean.cast_types(df).collect()] == [2020, None, None]


def test_count_cast_rounds_half_to_even(spark):
    vals = ["0.5", "1.5", "2.5", "-0.5", "-0.6", "1e3", "1d", "1,000", " 7 ", "0x1p3", "inf"]
    df = spark.createDataFrame([(v,) for v in vals], "arr_cancelled string")
    got = [r[0] for r in clean.cast_types(df).collect()]
    assert got == [0, 2, 2, 0, -1, 1000, None, None, 7, None, None]


def test_fill_and_clamp(spark):
    df = spark.createDataFrame([(-1.0, 0.4), (None, None), (2.0, float("nan"))], "nas_delay double, x_ct_share double")
    filled = clean.fill_null_measures(df)
    assert [tuple(r) for r in filled.collect()] == [(-1.0, 0.4), (0.0, 0.0), (2.0, 0.0)]
    clamped = clean.clamp_negatives(df)
    assert [r[0] for r in clamped.collect()] == [0.0, None, 2.0]


def test_empty_columns(spark):
    df = spark.createDataFrame([(None, "  ", float("nan"))], "a double, b string, c double")
    assert clean.empty_columns(df) == ["a", "c"]
    assert clean.empty_columns(df.where("false")) == []


def test_period_date_strict_and_lenient(spark):
    df = spark.createDataFrame([(2020, 13), (None, 1), (2300, 3)], "year bigint, month bigint")
    lenient = [r[0] for r in df.select(clean.period_date(F.col("year"), F.col("month"), lenient=True)).collect()]
    assert lenient == [None, None, dt.date(2300, 3, 1)]
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        with pytest.raises(Exception):
            df.limit(1).select(clean.period_date(F.col("year"), F.col("month"))).collect()
    spark.conf.set("spark.sql.ansi.enabled", "true")


def test_outlier_on_fence_is_not_flagged(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 7)], "arr_delay double")
    q = exact_quantiles(df, "arr_delay", [0.25, 0.75], ["q1", "q3"]).first()
    lo, hi = q["q1"] - 1.5 * (q["q3"] - q["q1"]), q["q3"] + 1.5 * (q["q3"] - q["q1"])
    flags = [r[0] for r in df.select(clean.outlier_flag(F.col("arr_delay"), lo, hi)).collect()]
    assert flags == [0, 0, 0, 0, 0]


def test_quartiles_skip_nulls(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    q = exact_quantiles(df, "v", [0.25, 0.75], ["q1", "q3"]).first()
    assert (q["q1"], q["q3"]) == (1.75, 4.75)


def test_quantile_passes_read_each_value_once(spark, monkeypatch):
    df = spark.range(1000).select((F.col("id") * 7 % 501).cast("double").alias("v"))
    plans, collect = [], type(df).collect

    def noting(self):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return collect(self)

    monkeypatch.setattr(type(df), "collect", noting)
    q = exact_quantiles(df, "v", [0.25, 0.5, 0.75], max_bracket=40, buckets=8, stage_input=False)
    assert len(plans) > 2 and not any("Generate" in p for p in plans)  # no copy of a value per quantile
    assert np.allclose(q.first()[1:], np.quantile(np.arange(1000) * 7 % 501, [0.25, 0.5, 0.75]), rtol=1e-12)


def test_counts_round_ties_to_even_without_decimals(spark):
    from tarmac.functions import to_count

    values = [0.5, 1.5, 2.5, -0.5, -1.5, 0.49999999999999994, 4503599627370497.5, 1e300, float("nan"), None]
    counts = spark.createDataFrame([(v,) for v in values], "v double").select(to_count(F.col("v"), DoubleType()).alias("n"))
    assert [r["n"] for r in counts.collect()] == [0, 2, 2, 0, -2, 0, 4503599627370498, None, None, None]
    assert "bround" not in counts._jdf.queryExecution().executedPlan().toString()  # it goes through a decimal for every value


def test_quantiles_match_numpy_on_heavy_ties_and_narrowing(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([np.zeros(3000), rng.pareto(1.2, 4000) * 100, np.full(500, 7.0)])
    df = spark.createDataFrame([(float(v), int(i % 3)) for i, v in enumerate(vals)], "v double, g int")
    probs = [0.1, 0.25, 0.5, 0.75, 0.99]
    q = exact_quantiles(df, "v", probs, max_bracket=40, buckets=8).first()
    assert np.allclose([q[f"q{i}"] for i in range(5)], np.quantile(vals, probs), rtol=1e-12)
    by = exact_quantiles(df, "v", probs, by=["g"], max_bracket=40, buckets=8).orderBy("g").collect()
    for r in by:
        expected = np.quantile(vals[np.arange(len(vals)) % 3 == r["g"]], probs)
        assert np.allclose([r[f"q{i}"] for i in range(5)], expected, rtol=1e-12)


def test_histogram_matches_numpy(spark):
    vals = [i / 10 for i in range(51)]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "arr_flights double")
    h = profile.histogram(df, "arr_flights", 50).collect()
    counts, edges = np.histogram(vals, bins=50)
    assert [r["n"] for r in h] == list(counts)
    assert sum(r["n"] for r in h) == 51
    assert np.allclose([r["lo_edge"] for r in h], edges[:-1])


def test_log_histogram_excludes_non_positive(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,), (100.0,), (-3.0,)], "arr_flights double")
    h = profile.histogram(df, "arr_flights", 50, log=True).collect()
    assert sum(r["n"] for r in h) == 3 and h[0]["n_excluded"] == 2 and h[-1]["n"] == 1


def test_pairwise_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 1.0, 5.0), (3.0, 7.0, 5.0), (None, 4.0, 5.0), (9.0, None, 5.0)],
                               "a double, b double, k double")
    m = {(r["col_a"], r["col_b"]): r["corr"] for r in profile.correlation_matrix(df).collect()}
    assert math.isclose(m[("a", "b")], 0.777714, rel_tol=1e-5)
    assert m[("a", "b")] == m[("b", "a")]
    assert m[("k", "a")] is None and m[("k", "k")] is None
    assert math.isclose(m[("a", "a")], 1.0)


def test_density_matches_direct_sum(spark):
    vals = [1.0, 2.0, 2.0, 3.5, 10.0]
    df = spark.createDataFrame([(v,) for v in vals], "arr_flights double")
    d = profile.density_curve(df, "arr_flights").orderBy("point").collect()
    a = np.array(vals)
    n, s = len(a), a.std(ddof=1)
    h = s * n ** (-0.2)
    xs = np.linspace(a.min(), a.max(), 200)
    dens = np.exp(-((xs[:, None] - a[None, :]) ** 2) / (2 * h * h)).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert len(d) == 200
    assert np.allclose([r["density"] for r in d], dens, rtol=1e-9)
    assert np.allclose([r["scaled"] for r in d], dens * n * (a.max() - a.min()) / 50, rtol=1e-9)


def test_duplicate_summary_counts_copies(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (3, "b")], "x int, y string")
    r = profile.duplicate_summary(df).first()
    assert (r["unique_rows"], r["duplicate_rows"]) == (3, 3)
    r = profile.duplicate_summary(df.where("false")).first()
    assert (r["unique_rows"], r["duplicate_rows"]) == (0, 0)


def test_golden_raw_to_silver(spark):
    # A made-up narrowed raw table with untidy headers, duplicates, blanks and negatives.
    rows = [
        (2020, 1, "AA", "Alpha Air", "JFK", "New York, NY", "100", "0.5", "10", None),
        (2020, 1, "AA", "Alpha Air", "JFK", "New York, NY", "100", "0.50", "10.0", None),
        (2020, 1, " aa ", " Alpha Air ", "jfk", "New York, NY", "100", "0.5", "10", None),
        (2020, 2, "BB", "Beta Air", "GRU", "São Paulo", "200", "1.5", "20", None),
        (2020, 2, "BB", "Beta Air", "LAX", "Los Angeles", "oops", "2.5", "30", None),
        (2020, 3, "CC", "  ", "LAX", "Los Angeles", None, None, None, None),
        (2020, 3, None, "Gamma Air", "SEA", None, "50", "-0.5", "-5", None),
        (2021, 1, "CC", "Gamma Air", "SEA", "Seattle", "60", "-0.6", "40", None),
        (2021, 12, "DD", "Omega Air", "ORD", "Chicago", "9000", "3.49", "1000", None),
    ]
    ddl = ("`Year` bigint, ` month` bigint, carrier string, `Carrier  Name` string, airport string, "
           "airport_name string, arr_flights string, ` weather_ct` string, ` arr_delay` string, `Unnamed: 9` double")
    raw = spark.createDataFrame(rows, ddl)
    # Typed as the reader would infer: weather_ct and arr_delay hold numbers only.
    raw = raw.withColumn(" weather_ct", F.col("` weather_ct`").cast("double")).withColumn(
        " arr_delay", F.col("` arr_delay`").cast("double"))
    run = raw_to_silver(raw)
    silver = run.silver.orderBy("year", "month", "airport", "arr_flights").collect()
    assert len(silver) == 8
    assert run.rows_in == 9 and run.rows_out == 8 and run.dropped == ["unnamed_9"]
    assert (run.fences.q1, run.fences.q3) == (7.5, 32.5)
    assert sum(r["is_outlier_arr_delay"] for r in silver) == 1
    assert dict(run.summary())["columns_out"] == 11
    assert dict(run.summary())["columns_negative_fixed"] == 2
    assert run.filled == {"arr_flights": 2, "weather_ct": 1, "arr_delay": 1}
    assert run.clamped == {"arr_flights": 0, "weather_ct": 1, "arr_delay": 1}
    sea = [r for r in silver if r["airport"] == "SEA" and r["year"] == 2020][0]
    assert sea["carrier"] is None and sea["airport_name"] is None and sea["weather_ct"] == 0
    assert [r["carrier"] for r in silver if r["year"] == 2020 and r["month"] == 1] == ["AA", "AA"]


def test_trim_headers_and_select_by_type(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "` Year ` int, ` carrier` string, `arr_delay ` double")
    trimmed = clean.trim_headers(df)
    assert trimmed.columns == ["Year", "carrier", "arr_delay"]
    assert clean.select_by_type(trimmed, "numeric").columns == ["Year", "arr_delay"]
    assert clean.select_by_type(trimmed, "categorical").columns == ["carrier"]


def test_merge_matches_stored_rows_once(spark, tmp_path, monkeypatch):
    from tarmac.plans.loading import merge_into_store
    from tarmac.sinks import versioned

    ddl = "year int, month int, carrier string, airport string, arr_flights int"
    versioned.write_parts(spark.createDataFrame([(2020, 1, None, "JFK", 1), (2020, 2, "AA", "JFK", 2)], ddl), str(tmp_path), "year")
    plans = plans_of_writes(monkeypatch)
    counts = merge_into_store(spark, str(tmp_path), spark.createDataFrame([(2020, 1, None, "JFK", 3)], ddl), ["year", "month", "carrier", "airport"]).first()
    assert tuple(counts) == (1, 1, 1)
    assert sum("Join" in plan for plan in plans.values()) == 1
    assert not any("Join" in plan for path, plan in plans.items() if path.endswith("/rows"))
    assert sorted(r["arr_flights"] for r in versioned.read_current(spark, str(tmp_path)).collect()) == [2, 3]


def test_merge_into_store_replaces_matching_keys(spark, tmp_path):
    from tarmac.plans.loading import merge_into_store as upsert_in_place
    from tarmac.sinks import versioned

    key = ["year", "month", "carrier", "airport"]
    ddl = "year int, month int, carrier string, airport string, arr_flights int"
    stored = spark.createDataFrame([(2020, 1, "AA", "JFK", 1), (2020, 1, "AA", "JFK", 2), (2020, 2, "NAN", "SEA", 3),
                                    (2020, 3, None, "ORD", 4)], ddl)
    path = str(tmp_path / "store")
    versioned.write_version(stored, path)
    new = spark.createDataFrame([(2020, 1, "AA", "JFK", 9), (2020, 3, None, "ORD", 8), (2021, 1, "BB", "LAX", 7)], ddl)
    counts = upsert_in_place(spark, path, new, key).first()
    assert (counts["rows_replaced"], counts["rows_kept"], counts["rows_inserted"]) == (3, 1, 3)
    once = rows(versioned.read_current(spark, path))
    assert once == rows(new.union(stored.where("month = 2")))
    for _ in range(2):  # NULL equals NULL, so merging the same rows again changes nothing
        again = upsert_in_place(spark, path, new, key).first()
        assert tuple(again) == (3, 1, 3) and rows(versioned.read_current(spark, path)) == once


def test_merge_writes_only_the_years_it_touches(spark, tmp_path):
    from tarmac.plans.loading import merge_into_store
    from tarmac.sinks import versioned

    ddl, path = "year int, month int, carrier string, airport string, arr_flights int", str(tmp_path / "store")
    stored = spark.createDataFrame([(y, m, "AA", "JFK", m) for y in (2019, 2020, None) for m in (1, 2)], ddl)
    versioned.write_parts(stored.limit(0), path, "year")
    assert versioned.read_current(spark, path).collect() == [] and versioned.read_current(spark, path).dtypes == stored.dtypes
    merge_into_store(spark, path, stored, ["year", "month", "carrier", "airport"])
    before = versioned.current_parts(spark, path)
    counts = merge_into_store(spark, path, spark.createDataFrame([(2020, 2, "AA", "JFK", 9)], ddl), ["year", "month", "carrier", "airport"])
    after = versioned.current_parts(spark, path)
    assert [name for name in after if after[name] != before.get(name)] == [versioned.part_name(2020)] and after.keys() == before.keys()
    assert tuple(counts.first()) == (1, 5, 1)
    assert rows(versioned.read_current(spark, path)) == rows(stored.where("NOT (year <=> 2020 AND month = 2)").union(spark.createDataFrame([(2020, 2, "AA", "JFK", 9)], ddl)))
    merge_into_store(spark, path, stored.limit(0), ["year", "month", "carrier", "airport"])
    assert versioned.current_parts(spark, path) == after


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_copies_compare_nan_as_a_value(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1.0, nan), (1.0, nan), (1.0, None)], "a double, b double")
    got = sorted((r["copies"], r["b"] is None) for r in clean.count_copies(df).collect())
    assert got == [(1, True), (2, False)]
    assert sorted(r["copies"] for r in clean.count_copies(df, nan_is_null=True).collect()) == [3]


def test_codes_and_names_normalized_separately(spark):
    df = spark.createDataFrame([(" aa ", "  Alpha Air\t", "x"), (None, None, " y ")],
                               "carrier string, carrier_name string, other string")
    assert [tuple(r) for r in clean.upper_codes(df).collect()] == [("AA", "  Alpha Air\t", "x"), (None, None, " y ")]
    assert [tuple(r) for r in clean.trim_names(df).collect()] == [(" aa ", "Alpha Air", "x"), (None, None, " y ")]
    assert [tuple(r) for r in clean.normalize_codes(df, null_as_text=True).collect()] == [
        ("AA", "Alpha Air", "x"), ("NAN", "nan", " y ")]


def test_reports_fail_on_an_invalid_period(spark):
    from tarmac.plans.silver import clean_rows

    raw = spark.createDataFrame([(2020, 13, "AA", 10.0, 1.0)], "year bigint, month bigint, carrier string, arr_flights double, arr_del15 double")
    with pytest.raises(Exception):
        clean_rows(raw).groupBy("carrier").count().collect()


def test_release_staged_removes_only_own_folders(spark, tmp_path):
    import os

    from tarmac.session import release_staged, stage

    keep = tmp_path / "keep"
    keep.mkdir()
    staged = stage(spark.range(5).toDF("x"), "release-test")
    assert staged.count() == 5
    path = staged.inputFiles()[0].replace("file:", "").rsplit("/", 1)[0]
    assert os.path.isdir(path)
    assert release_staged(spark) >= 1
    assert not os.path.exists(path) and keep.exists()
