"""Periodic runs against a search of every period at every place.  All texts are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import periodic_runs


def brute_runs(words, shortest=6, repeats=4):
    found = []
    for p in range(1, len(words) // repeats + 1):
        begin = 0
        while begin + p < len(words):
            end = begin
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            length = end + p - begin
            smaller = any(all(words[i] == words[i + q] for i in range(begin, begin + length - q)) for q in range(1, p))
            if end > begin and length >= max(shortest, repeats * p) and not smaller:
                found.append((begin, length, p))
            begin = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 8])
def test_runs_of_random_sequences(letters):
    rng = np.random.default_rng(letters)
    for size in [0, 1, 2, 5, 6, 7, 33, 150]:
        for _ in range(15):
            numbers = rng.integers(0, letters, size)
            if size > 20:  # a loop somewhere
                begin, period = rng.integers(0, size // 2), rng.integers(1, 9)
                numbers[begin:] = numbers[begin + np.arange(size - begin) % period]
            assert [tuple(r) for r in periodic_runs.find_runs(numbers)] == brute_runs(numbers.tolist())


def test_runs_need_three_periods():
    with pytest.raises(ValueError):
        periodic_runs.find_runs(np.zeros(9, dtype=np.int64), repeats=2)


@pytest.mark.parametrize("at_once", [periodic_runs.BYTES_AT_ONCE, 1, 60])
def test_texts(spark, monkeypatch, at_once):
    monkeypatch.setattr(periodic_runs, "BYTES_AT_ONCE", at_once)
    texts = [None, "", " \n", "ha " * 7 + "end", "x\ta b c a b c\na b c a b c y", "é ü " * 50_000, "no run here", "ha ha ha", "ha ha ha ha"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, texts[3]])], "id long, text string, runs int").coalesce(1)
    rows = {r["id"]: r["f"] for r in docs.select("id", periodic_runs.periodic_runs(F.col("text")).alias("f")).collect()}
    for i, text in enumerate([*texts, texts[3]]):
        words = [w.decode() for w in (text or "").encode().split()]
        expected = [(0, 100_000, 2)] if i == 5 else brute_runs(words)
        dropped = {k for s, n, p in expected for k in range(s + p, s + n)}
        assert (rows[i]["n_words"], [tuple(r) for r in rows[i]["runs"]]) == (len(words), expected)
        assert rows[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert docs.limit(0).select(periodic_runs.periodic_runs(F.col("text"))).collect() == []
