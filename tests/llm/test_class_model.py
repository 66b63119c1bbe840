"""Class-model scores: probabilities add up, and scores follow from them.  All texts are made up for the test."""

from collections import Counter
from math import log10

import numpy as np
import pytest

from tarmac.llm import class_model as cm

RNG = np.random.default_rng(3)
SCHEMA = "doc_id long, text string, score int"


def sentences(n):
    """Endings tell what follows: words in -o before words in -a, most of them rare."""
    pick = lambda end: f"{''.join(RNG.choice(list('bcdfg'), 3))}{end}"
    return [" ".join(f"{RNG.choice(['el', 'un'])} {pick('oooo')} {pick('aaaa')}" for _ in range(12)) for _ in range(n)]


@pytest.mark.parametrize("sent_words", [cm.SENT_WORDS, 40])
def test_scores(spark, monkeypatch, sent_words):
    monkeypatch.setattr(cm, "SENT_WORDS", sent_words)
    monkeypatch.setattr(cm, "CLUSTERED_WORDS", 6)
    monkeypatch.setattr(cm, "CLASSES", 4)
    train = [*sentences(150), None, "", "EL  un\tel"]
    model = cm.fit(spark.createDataFrame([(i, t, 0) for i, t in enumerate(train)], SCHEMA))
    counts = Counter(w for t in train for w in [*(t or "").lower().split(), cm.END])
    assert (model.tokens, model.distinct) == (sum(counts.values()), len(counts))

    def of(word):
        return int(model.classes[-1] if word == cm.END else model.classes[cm._numbered([word.encode()], model.sent)[0]])

    for before in range(6):  # all known words, and an unseen one of each class but that of the end
        total = sum((n + 1) * 10 ** model.pairs[before, of(w)] for w, n in counts.items()) + sum(10 ** model.pairs[before, c] for c in range(5))
        assert total == pytest.approx(1)
    texts = [*sentences(5), None, "", "never seen", "EL un"]
    rows = {r["doc_id"]: r for r in cm.score(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA), "text", model).collect()}
    for i, text in enumerate(texts):
        words = [*(text or "").lower().split(), cm.END]
        base = sum(log10((counts[w] + 1) / (model.tokens + model.distinct + 1)) for w in words)
        own = sum(log10(counts[w] + 1) + model.pairs[of(a), of(w)] for a, w in zip([cm.END, *words], words))
        r = rows[i]
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in counts for w in words))
        assert (r["base_score"], r["score"]) == (pytest.approx(base), pytest.approx(own))
    assert all(rows[i]["score"] > rows[i]["base_score"] + 5 for i in range(5))


def test_nothing_to_learn_from(spark):
    model = cm.fit(spark.createDataFrame([], SCHEMA))
    row = cm.score(spark.createDataFrame([(1, "a b", 0)], SCHEMA), "text", model).first()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0.0)
