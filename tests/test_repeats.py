"""Rows that stand alone are told from those that may repeat, without changing what is found."""

from collections import Counter

from pyspark.sql import functions as F

from tarmac.operators import profile
from tarmac.operators.clean import count_copies, drop_duplicate_rows
from tarmac.operators.repeats import split_by_sharing


def test_only_rows_that_may_repeat_are_set_apart(spark):
    rows = spark.range(10_000).select("id", F.when(F.col("id") < 100, 0).otherwise(F.col("id")).alias("k"))
    alone, rest = split_by_sharing(rows, [F.col("k")])
    alone, rest = {r["id"] for r in alone.collect()}, {r["id"] for r in rest.collect()}
    assert not alone & rest and alone | rest == set(range(10_000))
    assert rest >= set(range(100)) and len(rest) < 150


def test_key_is_shared_only_if_its_rows_differ_in_the_given_column(spark):
    rows = spark.createDataFrame([(None, 1), (None, 1), ("a", 1), ("a", 2), ("b", 3)], "k string, file bigint")
    alone, rest = split_by_sharing(rows, [F.col("k")], F.col("file"))
    assert Counter(map(tuple, alone.collect())) == {(None, 1): 2, ("b", 3): 1}
    assert Counter(map(tuple, rest.collect())) == {("a", 1): 1, ("a", 2): 1}


def test_copies_compare_nulls_nan_and_zeros_as_a_grouping_does(spark):
    nan = float("nan")
    rows = spark.createDataFrame([(None, 1.0), (None, 1.0), ("a", -0.0), ("a", 0.0), ("b", nan), ("b", None), ("c", -0.0)], "k string, v double")
    got = Counter(map(str, count_copies(rows, nan_is_null=True).collect()))
    assert got == Counter(["Row(k=None, v=1.0, copies=2)", "Row(k='a', v=0.0, copies=2)", "Row(k='b', v=None, copies=2)", "Row(k='c', v=0.0, copies=1)"])
    assert drop_duplicate_rows(rows).count() == 4


def test_duplicates_are_counted_without_shuffling_whole_rows(spark):
    nan = float("nan")
    df = spark.createDataFrame([("a", 0.0), ("a", -0.0), ("a", nan), ("a", nan), ("a", nan), (None, None), (None, None), ("b", 1.0)], "c string, v double")
    counted = profile.duplicate_summary(df)
    assert tuple(counted.first()) == (4, 4)
    assert "hashpartitioning(__digest" in counted._jdf.queryExecution().executedPlan().toString()
