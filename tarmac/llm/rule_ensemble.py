"""Quality classifier: a sparse logistic model over conjunctive rules taken from trees.

Boosted trees split the statistics of labelled texts; every path from a root to a node is
a rule.  A lasso logistic regression keeps the few rules that matter, and the model becomes
one Spark expression, so scoring needs neither a join nor Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import bounded_labels, let
from tarmac.llm.statistics import features, text_statistics
from tarmac.session import stage

#: Labelled texts that the model is fitted on, at most.
TRAINING_ROWS = 20_000
TREES = 12
DEPTH = 3
LASSO = 0.002

#: (feature index, above the cut, cut)
Rule = tuple[tuple[int, bool, float], ...]


@dataclass(frozen=True)
class Model:
    intercept: float
    weights: dict[Rule, float]


def _paths(node, so_far: Rule, found: set[Rule]) -> None:
    if so_far:
        found.add(tuple(sorted(so_far)))
    if node.subtreeDepth() > 0:
        feature, cut = node.split().featureIndex(), node.split().threshold()
        _paths(node.leftChild(), (*so_far, (feature, False, cut)), found)
        _paths(node.rightChild(), (*so_far, (feature, True, cut)), found)


def _fits(rule: Rule, values: Column) -> Column:
    hit = F.lit(True)
    for feature, above, cut in rule:
        value = F.get(values, F.lit(feature))
        hit = hit & (value > cut if above else value <= cut)
    return hit


def fit(labelled: DataFrame) -> Model:
    """Fits on rows with ``x`` (the array of `features`) and ``label`` (1: good).

    With labels of one kind only, or none, every text gets the share of good labels
    (one half without labels).
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not {0, 1} <= set(counts):
        return Model(10.0 if 1 in counts else -10.0 if 0 in counts else 0.0, {})
    rows = labelled.select(array_to_vector("x").alias("features"), "x", F.col("label").cast("double").alias("label")).coalesce(4).cache()
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1, subsamplingRate=0.7).fit(rows)
    found: set[Rule] = set()
    for tree in trees.trees:
        _paths(tree._call_java("rootNode"), (), found)
    rules = sorted(found)
    hits = F.array(*[_fits(rule, F.col("x")).cast("double") for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=100)
    model = lasso.fit(rows.select(array_to_vector(hits).alias("features"), "label"))
    rows.unpersist()
    return Model(model.intercept, {r: w for r, w in zip(rules, model.coefficients.toArray().tolist(), strict=True) if w})


def fit_from(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fits on the labelled texts of ``docs``; ``labels`` has doc_id and quality."""
    known = F.broadcast(bounded_labels(labels, "doc_id", "quality", rows))
    texts = docs.select(F.col("doc_id").alias("key"), "text").join(known, "key")
    return fit(stage(texts.select("label", features(text_statistics(F.col("text"))).alias("x")), "classifier-statistics"))


def score(text: Column, model: Model) -> Column:
    """The probability that a text is good; a null text counts as empty."""

    def logistic(x: Column) -> Column:
        total = F.lit(model.intercept)
        for rule, weight in model.weights.items():
            total = total + F.when(_fits(rule, x), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    return let(features(text_statistics(text)), logistic)
