"""Approximate and sampling jobs checked against brute force over the same tables."""

import math

import pytest

from tests.helpers import data_dir, duck
from tarmac.plans import sketches
from tarmac.plans.reference_sql import with_silver

FOLDER = "sf0.001"


@pytest.fixture(scope="module")
def silver_delays(spark):
    con = duck(data_dir(FOLDER))
    return sorted(r[0] for r in con.sql(with_silver("SELECT arr_delay FROM silver")).fetchall())


def test_approx_quartiles_within_rank_error(spark, silver_delays):
    row = sketches.approx_quartiles(spark, data_dir(FOLDER)).first()
    n = len(silver_delays)
    assert row["q1"] <= row["median"] <= row["q3"]
    for p, v in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
        positions = [i for i, x in enumerate(silver_delays) if x == v]
        assert positions, "an approximate quantile must be a value of the data"
        assert min(abs(i - p * (n - 1)) for i in positions) <= 0.001 * n


def test_approx_distinct_pairs_close_to_exact(spark):
    d = data_dir(FOLDER)
    exact = dict(duck(d).sql(with_silver(
        "SELECT year, count(DISTINCT (carrier, airport)) FROM silver WHERE carrier IS NOT NULL "
        "AND airport IS NOT NULL AND arr_flights > 0 GROUP BY year")).fetchall())
    got = {r["year"]: r["n_pairs"] for r in sketches.approx_distinct_pairs(spark, d).collect()}
    assert set(got) == set(exact)
    for y, n in exact.items():
        allowed = 1 if n < 100 else 0.03 * n
        assert abs(got[y] - n) <= allowed


def test_approx_top_airports_lists_every_heavy_airport(spark):
    d = data_dir(FOLDER)
    con = duck(d)
    total = con.sql(with_silver("SELECT sum(arr_flights) FROM silver")).fetchall()[0][0]
    per = dict(con.sql(with_silver("SELECT airport, sum(arr_flights) FROM silver WHERE airport IS NOT NULL GROUP BY airport")).fetchall())
    got = {r["airport"]: r for r in sketches.approx_top_airports(spark, d).collect()}
    for a, f in per.items():
        if f / total >= 0.01:
            assert a in got
        if f / total < 0.009:
            assert a not in got
    for a, r in got.items():
        assert abs(r["est_flights"] - per[a]) <= 0.001 * total
        assert math.isclose(r["share"], r["est_flights"] / total, rel_tol=1e-9)


def test_stratified_sample_sizes_and_weights(spark):
    d = data_dir(FOLDER)
    p, m = 0.01, 100
    con = duck(d)
    sizes = dict(con.sql(with_silver("SELECT carrier, count(*) FROM silver GROUP BY carrier")).fetchall())
    sample = sketches.stratified_sample_by_carrier(spark, d, p, m).collect()
    kept = {}
    for r in sample:
        kept[r["carrier"]] = kept.get(r["carrier"], 0) + 1
    for c, n in sizes.items():
        k = kept.get(c, 0)
        if n * p >= m:
            assert abs(k - n * p) <= 4 * math.sqrt(n * p * (1 - p))
        else:
            assert k == min(n, m)
    for r in sample:
        assert math.isclose(r["weight"], sizes[r["carrier"]] / kept[r["carrier"]])
    assert len(sample[0]) == 24
