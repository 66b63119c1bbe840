"""Benchmark leaks against full scoring of every item and passage.  All texts and items are made up for the test."""

import numpy as np
import pytest

from tarmac.llm import decontaminate as d

RNG = np.random.default_rng(11)
WORDS = np.array([f"w{i}" for i in range(300)])


def prose(n):
    return " ".join(WORDS[RNG.zipf(1.2, n) % len(WORDS)])


ITEMS = [(i, prose(int(n))) for i, n in enumerate(RNG.integers(6, 60, 150))]
SHORT = [(900, "zebra"), (901, "blue zebra fish"), (902, "What is w1? Answer: one two three four five six")]


def full_scores(text, items):
    """(item, best score) by BM25 over every passage, verified by word runs."""
    split = [(i, *d.question_and_answer(t)) for i, t in items]
    sets = [set(q + a) for _, q, a in split]
    mean, longest = np.mean([len(q + a) for _, q, a in split]), max(len(q + a) for _, q, a in split)
    words = d._WORD.findall(text.lower())
    width = max(d.PASSAGE_WORDS, 2 * longest)
    found = {}
    for start in range(0, max(1, len(words) - width // 2), width // 2):
        here = words[start : start + width]
        for (i, q, a), terms in zip(split, sets, strict=True):
            every = q + a
            impact = {}
            for t in terms:
                df, tf = sum(t in s for s in sets), every.count(t)
                impact[t] = np.log(1 + (len(items) - df + 0.5) / (df + 0.5)) * tf * (d.K1 + 1) / (tf + d.K1 * (1 - d.B + d.B * len(every) / mean))
            score = sum(impact[t] for t in terms & set(here)) / sum(impact.values())
            size = min(5, len(q))
            share = lambda part: 1.0 if not part else len(d._runs(part, size) & d._runs(here, size)) / len(d._runs(part, size))
            if score >= d.THRESHOLD and min(share(q), share(a)) >= d.OVERLAP:
                found[i] = max(score, found.get(i, 0))
    return found


@pytest.mark.parametrize("index_words", [d.INDEX_WORDS, 700, 1])
def test_same_hits_as_full_scoring(spark, monkeypatch, index_words):
    monkeypatch.setattr(d, "INDEX_WORDS", index_words)
    items = (ITEMS if index_words > 1 else ITEMS[:4]) + SHORT
    edited = ITEMS[3][1].split()
    edited[len(edited) // 2] = "changed"
    texts = [f"{prose(500)} {ITEMS[2][1]} {prose(150)} {ITEMS[0][1]}", " ".join(edited), f"{prose(300)} a blue zebra fish {prose(90)}", f"{prose(90)} zebra", prose(2_000), None, "", SHORT[2][1].upper()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([*items, (7_000, None), (None, " ?"), items[0]], "item_id long, text string")
    rows = d.leaks(docs, benchmark).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = full_scores(texts[r["doc_id"]] or "", items)
        assert {h["item"]: h["score"] for h in r["leaks"]} == pytest.approx(want, abs=1e-4)
    found = {r["doc_id"]: {h["item"] for h in r["leaks"]} for r in rows}
    assert found[2] >= {900, 901} and 900 in found[3] and 2 in found[0] and 902 in found[7]
    assert d.drop_leaks(docs, benchmark).columns == docs.columns
