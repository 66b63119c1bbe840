"""The history of silver and the star schema: their laws, on given and on hand-built rows."""

import os

import pytest
from pyspark.sql import functions as F

from tarmac import schema
from tarmac.operators.history import version_history
from tarmac.plans import gold
from tarmac.plans.loading import latest_revision_silver
from tarmac.sinks import versioned
from tests.helpers import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_gives_the_latest_revisions_of_any_date(spark, tmp_path, folder):
    source = data_dir(folder)
    history = gold.silver_version_history(spark, source)
    files = spark.read.parquet(os.path.join(source, "raw_files.parquet"))
    rows = spark.read.parquet(os.path.join(source, "delay_stats.parquet"))
    times = files.selectExpr("percentile_approx(received_at, array(0.1, 0.5, 0.9, 1.0)) AS t").first()["t"]
    rows.write.parquet(str(tmp_path / "delay_stats.parquet"))
    for at in times:
        files.where(F.col("received_at") <= F.lit(at)).write.mode("overwrite").parquet(str(tmp_path / "raw_files.parquet"))
        latest = latest_revision_silver(spark, str(tmp_path)).select(*gold.HISTORY_COLUMNS).distinct()
        valid = history.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
        assert_same_rows(valid.select(*gold.HISTORY_COLUMNS).collect(), latest.collect())


def test_versions_of_hand_built_deliveries(spark):
    # Made-up deliveries: (key, value, file, day); key NULL is a key.
    rows = [("a", 1, 1, 1), ("a", 1, 1, 1), ("a", 1, 2, 2), ("a", 2, 3, 3), ("a", 1, 4, 4), ("a", 2, 4, 4), ("a", 1, 6, 5), ("a", 2, 5, 5), (None, 7, 1, 1), (None, 7, 9, 8), (None, None, 10, 9)]
    out = version_history(spark.createDataFrame(rows, "k string, v int, file int, day int"), ["k"], "file", "day")
    assert {tuple(r) for r in out.collect()} == {
        ("a", 1, 1, 1, 3), ("a", 2, 3, 3, 4), ("a", 1, 4, 4, 5), ("a", 2, 4, 4, 5), ("a", 2, 5, 5, 5), ("a", 1, 6, 5, None), (None, 7, 1, 1, 9), (None, None, 10, 9, None)}


def test_star_schema_keeps_totals_and_keys(spark, tmp_path):
    d, root = data_dir("sf0.001"), str(tmp_path / "gold")
    first = gold.gold_star_schema(spark, d, root)
    sums = [F.sum(c).cast("double").alias(c) for c in schema.MEASURE_COLUMNS]
    assert_same_rows(first.agg(*sums).collect(), latest_revision_silver(spark, d).agg(*sums).collect())
    assert_same_rows(gold.gold_star_schema(spark, d, root).collect(), first.collect())
    path = versioned.current_path(spark, root)
    assert path.endswith("v-00000002") and sorted(n for n in os.listdir(path) if n[0] not in "._") == ["airport", "carrier", "fact", "month"]
    months = spark.read.parquet(os.path.join(path, "month")).agg(F.min("flight_date"), F.max("flight_date"), F.count("*")).first()
    assert months[2] == (months[1].year - months[0].year) * 12 + months[1].month - months[0].month + 1


def test_facts_are_shuffled_once(spark):
    # Made-up rows: a carrier listed twice, an airport that no list knows.
    day = "DATE'2020-01-01'"
    silver = spark.createDataFrame([("AA", "JFK", 2), ("AA", "JFK", 3), ("AA", "XXX", 4), (None, "JFK", 5)], "carrier string, airport string, n bigint")
    silver = silver.selectExpr(f"{day} AS flight_date", "carrier", "airport", *[f"n AS {c}" for c in schema.MEASURE_COLUMNS])
    carriers = spark.sql(f"SELECT * FROM VALUES (7, 'aa ', 'A', {day}, NULL), (8, 'AA', 'A', {day}, NULL) AS t(carrier_id, carrier, carrier_name, valid_from, valid_to)")
    airports = spark.sql("SELECT ' jfk' AS airport, 'Kennedy' AS airport_name, 'New York' AS city, 'NY' AS state")
    fact = gold.star_schema(silver, carriers, airports)["fact"]
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning") == 1
    assert {(r["carrier_id"], r["airport"], r["arr_flights"]) for r in fact.collect()} == {(8, "JFK", 5), (8, None, 4), (None, "JFK", 5)}


def test_a_version_that_fails_its_check_never_counts(spark, tmp_path):
    def refuse(written):
        raise RuntimeError("refused")

    root, table = str(tmp_path / "t"), spark.range(3)
    versioned.write_tables({"a": table}, root)
    with pytest.raises(RuntimeError, match="refused"):
        versioned.write_tables({"a": table}, root, check=refuse)
    assert versioned.current_path(spark, root).endswith("v-00000001")
