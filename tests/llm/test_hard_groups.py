"""Groups that grow fast: close fingerprints, query keys that come together, very long chats, clashing columns.

All rows are made up for the test.
"""

import json
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import chat_format, secrets, simhash, url_rules


def test_dense_fingerprints_link_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 50_000)
    largest = []
    merged = simhash._merged
    monkeypatch.setattr(simhash, "_merged", lambda root, i, j: largest.append(len(i)) or merged(root, i, j))
    values = np.sort(np.concatenate([np.arange(2**14, dtype=np.uint64) << np.uint64(20), np.uint64(2**63) + np.array([0, 31, 31 << 6, 31 << 12], dtype=np.uint64)]))
    at = lambda *x: np.array(x, dtype=np.int64)
    root = simhash._join_tries(values, at(0), at(len(values)), at(len(values)), 3)
    assert set(root[: 2**14]) == {0} and root[2**14 :].tolist() == [2**14 + k for k in range(4)]
    assert max(largest) <= 50_000 < sum(largest)


def test_keys_that_come_together_are_mined_as_one(spark):
    keys = "&".join(f"k{i}=1" for i in range(25))
    rows = [(f"http://site{i % 9}.example.org/p?{keys}&id={i}" if i % 5 == 0 else f"http://site{i % 9}.example.org/p?id={i}", i % 5 == 0) for i in range(400)]
    begin = time.monotonic()
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "url string, unwanted boolean"))
    assert time.monotonic() - begin < 60 and mined.rules.count() >= 1
    urls = spark.createDataFrame([(1, "http://other.example.org/?k3=9"), (2, "http://site1.example.org/p?id=5"), (3, None)], "id int, url string")
    assert {r["id"]: r["confidence"] for r in url_rules.match_rules(urls, mined).collect()} == {1: 1.0, 2: None, 3: None}


@pytest.mark.parametrize("role, body, path", [("role", "content", "messages"), ("from", "value", "conversations")])
def test_long_records_read_like_short_ones(spark, monkeypatch, role, body, path):
    records = [json.dumps({path: [{role: "user", body: "é </s>"}, {role: "gpt", body: None}]}), '{"prompt": "a", "response": 5}', '{"prompt": "a"}', "no json", None, "null", "[]"]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "id int, record string")
    read = lambda: sorted(tuple(r) for r in chat_format.format_chats(df).select("id", "formatted").collect())
    short = read()
    monkeypatch.setattr(chat_format, "LONG_RECORD", 0)
    assert read() == short and short[0][1] and short[1][1]


def test_a_chat_of_25_million_characters(spark):
    df = spark.range(1).select(F.concat(F.lit('{"prompt": "'), F.repeat(F.lit("abcde"), 5_000_000), F.lit('", "response": "b"}')).alias("record"))
    row = chat_format.format_chats(df).select(F.length("formatted").alias("n"), F.size(chat_format.read_turns(F.col("formatted"))).alias("turns")).first()
    assert row["n"] > 25_000_000 and row["turns"] == 2


def test_columns_with_the_operators_own_names_pass_through(spark):
    key = "q7Zp3Lx9Vt2Mw8Rk"
    docs = spark.createDataFrame([(1, f"token = '{key}' end", "s", 5, 6, 7, 8), (2, None, "s", 5, 6, 7, 8)], "doc_id long, text string, source string, judged int, near_duplicate_row int, row_number int, print int")
    for result in (secrets.redact(docs, "doc_id", "source"), simhash.keep_one(docs)):
        assert result.columns == docs.columns
        assert [tuple(r)[3:] for r in result.collect()] == [(5, 6, 7, 8)] * 2
