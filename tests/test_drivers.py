"""Driver effects and yearly changes of the delay rate keep their sums, on given and on hand-built rows."""

import math

import pytest
from pyspark.sql import functions as F

from tarmac.operators import drivers
from tarmac.plans.common import silver_rows
from tests.helpers import data_dir

ROW = "year bigint, month bigint, carrier string, airport string, arr_flights bigint, arr_del15 bigint"
# Made-up rows: a carrier, a month and an airport without late flights, NULL carriers, a row without flights,
# and a carrier (C) whose flights meet those of others only in part.
ROWS = [
    (2020, 1, "A", "X", 100, 20), (2020, 2, "A", "Y", 50, 5), (2021, 1, "A", "X", 80, 30), (2020, 1, None, "X", 40, 10),
    (2021, 2, None, "Y", 60, 12), (2020, 3, "A", "X", 30, 0), (2021, 1, "B", "X", 70, 0), (2021, 1, "A", "Z", 20, 0),
    (2020, 1, "A", "X", 10, 1), (2021, 2, "A", "Y", 0, 7), (2022, 2, "C", "Y", 50, 9), (2022, 1, "C", "W", 10, 3), (2022, 1, "C", "X", 10, 0)]


def check_effects(silver):
    found = {(r["dimension"], r["level"]): r for r in drivers.driver_effects(silver).collect()}
    rows = [r.asDict() for r in silver.where("arr_flights > 0").select("year", "month", "carrier", "airport", "arr_flights", "arr_del15").collect()]
    expected, actual, flights = {}, {}, {}
    for r in rows:
        keys = [(d, None if r[d] is None else str(r[d])) for d in ("year", "month", "carrier", "airport")]
        late = r["arr_flights"] * math.prod(found[k]["factor"] for k in [*keys, ("all", None)])
        for k in [*keys, ("all", None)]:
            expected[k] = expected.get(k, 0) + late
            actual[k] = actual.get(k, 0) + r["arr_del15"]
            flights[k] = flights.get(k, 0) + r["arr_flights"]
    assert set(found) == set(actual)
    for k, r in found.items():
        assert (r["flights"], r["delayed"]) == (flights[k], actual[k])
        assert math.isclose(expected[k], actual[k], rel_tol=1e-5, abs_tol=1e-9), k
    for d in ("year", "month", "carrier", "airport"):
        assert math.isclose(sum(r["flights"] * r["factor"] for k, r in found.items() if k[0] == d), flights["all", None], rel_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expected_late_flights_agree_at_every_level(spark, folder):
    check_effects(silver_rows(spark, data_dir(folder)))


def test_effects_of_hand_built_rows(spark):
    rows = spark.createDataFrame(ROWS, ROW)
    check_effects(rows)
    check_effects(rows.limit(1))
    check_effects(spark.createDataFrame([(2020, 1, c, a, 10, int(c == a)) for c in "AB" for a in "AB"] + [(2020, 2, "A", "B", 5, 1)], ROW))
    assert drivers.driver_effects(rows.where("arr_del15 = 0")).count() == 0
    assert drivers.driver_effects(rows.limit(0)).count() == 0


def test_yearly_changes_add_up(spark):
    rows = spark.createDataFrame(ROWS + [(2030, 1, "A", "X", 5, 1)], ROW)
    rates = {r["year"]: r["r"] for r in rows.where("arr_flights > 0").groupBy("year").agg((F.sum("arr_del15") / F.sum("arr_flights")).alias("r")).collect()}
    change = drivers.rate_change_drivers(rows).groupBy("year").agg(F.sum(F.col("punctuality") + F.col("shift")).alias("c")).collect()
    assert {r["year"] for r in change} == {2021, 2022}
    assert all(math.isclose(r["c"], rates[r["year"]] - rates[r["year"] - 1], abs_tol=1e-12) for r in change)
