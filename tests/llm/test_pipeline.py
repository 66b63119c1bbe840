"""The corpus pipeline on a small folder of tables.  All texts, items and credentials are made up for the test."""

import numpy as np

import corpus_pipeline

RNG = np.random.default_rng(17)


def prose(n):
    return " ".join("".join(RNG.choice(list("abcdefghiklmnoprstu"), RNG.integers(3, 9))) for _ in range(n))


def test_each_stage_takes_effect_and_other_columns_stay(spark, tmp_path):
    item, copied, key = prose(40), prose(120), "q7Zp3Lx9Vt2Mw8Rk"
    texts = [prose(90), copied, copied, f"{prose(60)} {item} {prose(30)}", f"{prose(50)} token = '{key}' {prose(20)}", prose(15)]
    docs = [(i, t, "en", "web", len(t), 7, 8) for i, t in enumerate(texts)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long, judged int, near_duplicate_row int"),
        "labels": ([], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # 2 is a copy, 3 holds the item, 5 is too short
    assert {i: r["text"] for i, r in out.items()} == {0: texts[0], 1: copied, 4: texts[4].replace(key, "[secret]")}
    assert all((r["judged"], r["near_duplicate_row"], r["source"]) == (7, 8, "web") and r["n_tokens"] > 0 for r in out.values())
