"""Source mixes: exact totals, even spread, and the limit on repeats.  All rows are made up for the test."""

from collections import Counter, defaultdict

import pytest

from tarmac.llm import source_mix

SCHEMA = "id long, source string, size long, begin int"


def test_mix(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SLOTS_AT_ONCE", 7)
    sizes = {"a": [50] * 40, "b": [1, 0, 9, 400], None: [3, 2], "none": [0, 0], "unweighted": [8]}
    docs = spark.createDataFrame([(i, s, n, 0) for i, (s, n) in enumerate((s, n) for s, all_n in sizes.items() for n in all_n)], SCHEMA)
    weights = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("none", 1), ("absent", 9)], "source string, weight int")
    mixed = source_mix.mix(docs, weights, "id", slot_words=16)
    rows = {r["mix_row"]: r for r in mixed.rows.collect()}
    pieces = sorted(mixed.pieces.collect())
    assert len(rows) == 48 and all(r["begin"] == 0 for r in rows.values())
    # 2,415 words: "b" stops at 1,230 and null at 15, and "a" takes the rest
    assert {r["source"]: r["target"] for r in rows.values()} == {"a": 1170, "b": 1230, None: 15, "none": 0}
    taken, slots = Counter(), defaultdict(Counter)
    for p in pieces:
        assert 0 <= p["begin"] < p["end"] <= rows[p["mix_row"]]["size"]
        taken[p["mix_row"]] += p["end"] - p["begin"]
        slots[p["slot"]][rows[p["mix_row"]]["source"]] += p["end"] - p["begin"]
    by_source = Counter()
    for row, n in taken.items():
        assert n <= 3 * rows[row]["size"]
        by_source[rows[row]["source"]] += n
    assert by_source == {"a": 1170, "b": 1230, None: 15}
    assert all(len(s) == 1 and s.total() <= 16 for s in slots.values())
    half = sum((slots[k] for k in sorted(slots)[: len(slots) // 2]), Counter())
    assert abs(half["a"] - 585) <= 64 and abs(half["b"] - 615) <= 64
    again = source_mix.mix(docs.repartition(5), weights, "id", slot_words=16)
    ids = lambda m: sorted((r["slot"], r["id"], r["begin"], r["end"]) for r in m.pieces.join(m.rows.drop("begin"), "mix_row").collect())
    assert ids(again) == ids(mixed)


@pytest.mark.parametrize("rows", [[], [(1, "a", 0, 0), (1, None, 0, 0)]])
def test_nothing_to_mix(spark, rows):
    weights = spark.createDataFrame([("a", 1), (None, 2)], "source string, weight int")
    mixed = source_mix.mix(spark.createDataFrame(rows, SCHEMA), weights, "id")
    assert mixed.rows.count() == len(rows) and mixed.pieces.count() == 0


def test_repeated_rows_are_rows_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a", 5, 0)] * 3, SCHEMA)
    mixed = source_mix.mix(docs, spark.createDataFrame([("a", 1)], "source string, weight int"), "id", slot_words=4)
    assert sorted(r["n"] for r in mixed.pieces.selectExpr("mix_row", "end - begin AS d").groupBy("mix_row").sum("d").toDF("r", "n").collect()) == [5, 5, 5]
