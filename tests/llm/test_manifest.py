"""The manifest against a plain hash tree built from the same rows.  All rows are made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tarmac.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 9, "": 8, "en": 700, "é": 65, "Z": 1}, {"en": 4_700, "de": 513}])
def test_roots_and_paths(spark, sizes):
    rows = [(i * 7 % 9_973, lang, f"text {i}", -1) for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "id long, lang string, text string, position int").withColumn("leaf", manifest.record_digest(F.col("id"), F.col("text")))
    leaf = {i: digest(f"{len(str(i))}:{i}{len(t)}:{t}") for i, _, t, _ in rows}
    roots = {lang: plain_root([leaf[i] for i in sorted(r[0] for r in rows if r[1] == lang)]) for lang in sizes}
    root = plain_root([roots[lang] for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))])
    built = manifest.build(docs, "lang", "id")
    assert built.columns == [*docs.columns, "subroot", "root", "path"]
    found = built.withColumns({"same": manifest.refold(F.col("leaf"), F.col("path")), "other": manifest.refold(F.sha2("leaf", 256), F.col("path"))}).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["leaf"], r["subroot"], r["root"], r["same"]) == (leaf[r["id"]], roots[r["lang"]], root, root)
        assert r["other"] != root


def test_odd_rows(spark):
    schema = "id long, lang string, leaf string"
    assert manifest.build(spark.createDataFrame([], schema), "lang", "id").collect() == []
    twice = spark.createDataFrame([(None, None, digest("a")), (1, None, digest("b")), (1, None, digest("b"))], schema)
    rows = manifest.build(twice, "lang", "id").collect()
    assert {r["root"] for r in rows} == {plain_root([digest("a"), digest("b"), digest("b")])} and len(rows) == 3
    nulls = spark.createDataFrame([("é", None)], "a string, b string").select(manifest.record_digest(F.col("a"), F.col("b"))).first()[0]
    assert nulls == digest("2:é-")
