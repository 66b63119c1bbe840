"""Quality rules: an ordered list of threshold conjunctions learned from labelled texts.

Sequential covering: a rule is grown condition by condition on two thirds of the labelled
rows, by the gain in information about low-quality rows, then pruned on the other third;
the rows it covers are set aside and the next rule is grown on the rest.  The rules become
one ``CASE WHEN`` over the statistics of a text, so applying them needs no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import bounded_labels, fresh, let
from tarmac.llm.statistics import FEATURES, features, text_statistics
from tarmac.session import stage

#: Labelled texts that rules are learned from, at most; rules over ten statistics need no more.
TRAINING_ROWS = 20_000
MAX_RULES = 8
MAX_CONDITIONS = 3
#: A rule must cover so many rows and be right for such a share of them, on the pruning third.
MIN_COVERED = 5
MIN_PRECISION = 0.9
CUTS = 32

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


@dataclass(frozen=True)
class Condition:
    """``feature > cut`` or, if not ``above``, ``feature <= cut``."""

    feature: str
    above: bool
    cut: float

    def on(self, values: Column) -> Column:
        value = F.get(values, F.lit(FEATURES.index(self.feature)))
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.cut:.6g}"


Rule = tuple[Condition, ...]


def _all(rule: Rule, values: Column) -> Column:
    hit = F.lit(True)
    for condition in rule:
        hit = hit & condition.on(values)
    return hit


def first_rule(rules: list[Rule], values: Column) -> Column:
    """The 1-based number of the first rule that fits the array of features; null if none does."""
    decided = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules, 1):
        decided = decided.when(_all(rule, values), F.lit(number))
    return decided


def _grow(rows: DataFrame, cuts: list[list[float]]) -> Rule:
    """Adds the condition with the highest gain until none gains or the rule is pure."""
    rule: Rule = ()
    bad, good = None, None
    while len(rule) < MAX_CONDITIONS:
        inside = rows.filter(_all(rule, F.col("x")))
        counts: dict[tuple[int, int], list[int]] = {}
        for r in inside.select("low", F.posexplode("bins").alias("f", "bin")).groupBy("f", "bin").agg(F.sum("low").alias("bad"), F.count("*").alias("n")).collect():
            counts[r["f"], r["bin"]] = [r["bad"], r["n"] - r["bad"]]
        if bad is None:
            bad, good = (sum(v[k] for (f, _), v in counts.items() if f == 0) for k in (0, 1))
        if not bad or not good:
            break
        before, best = math.log2(bad / (bad + good)), (0.0, None, 0, 0)
        for f, edges in enumerate(cuts):
            b = g = 0
            for k, cut in enumerate(edges):  # bin k holds the values up to edges[k]
                more = counts.get((f, k), (0, 0))
                b, g = b + more[0], g + more[1]
                for above, p, n in ((False, b, g), (True, bad - b, good - g)):
                    if p and (gain := p * (math.log2(p / (p + n)) - before)) > best[0] + 1e-9:
                        best = (gain, Condition(FEATURES[f], above, cut), p, n)
        if best[1] is None:
            break
        rule, bad, good = (*rule, best[1]), best[2], best[3]
    return rule


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The prefix of the rule that is right most often beyond its errors, with its counts."""
    hits = [_all(rule[:k], F.col("x")) for k in range(1, len(rule) + 1)]
    sums = rows.agg(*[F.coalesce(F.sum(F.when(h & (F.col("low") == low), 1)), F.lit(0)) for h in hits for low in (1, 0)]).first()
    scored = [((sums[2 * k] - sums[2 * k + 1]) / max(1, sums[2 * k] + sums[2 * k + 1]), -k) for k in range(len(rule))]
    k = -max(scored)[1]
    return rule[: k + 1], sums[2 * k], sums[2 * k + 1]


def _bin(value: Column, edges: list[float]) -> Column:
    """How many of the edges lie below the value."""
    return F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge < value))


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules that find low-quality rows, in the order in which they are to be tried.

    ``labelled`` has ``x`` (the array of `features`), ``label`` (0: low quality, 1: good) and
    ``key``, which deals rows into growing and pruning thirds.  With no low-quality or no
    good rows there are no rules.
    """
    kinds = {r["label"] for r in labelled.select("label").distinct().collect()}
    if not {0, 1} <= kinds:
        return []
    steps = [k / CUTS for k in range(1, CUTS)]
    found = labelled.agg(*[F.percentile_approx(F.get("x", F.lit(f)), steps, 1000) for f in range(len(FEATURES))]).first()
    cuts = [sorted(set(c)) for c in found]
    bins = F.array(*[_bin(F.get("x", F.lit(f)), edges) for f, edges in enumerate(cuts)])
    rows = stage(
        labelled.select("x", (1 - F.col("label")).alias("low"), bins.alias("bins"), (F.pmod(F.xxhash64("key", F.lit("part")), F.lit(3)) == 0).alias("prune")).coalesce(4),
        "quality-training",
    )
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        left = rows.filter(first_rule(rules, F.col("x")).isNull())
        if not (rule := _grow(left.filter(~F.col("prune")), cuts)):
            break
        rule, right, wrong = _prune(left.filter("prune"), rule)
        if right + wrong < MIN_COVERED or right < MIN_PRECISION * (right + wrong):
            break
        rules.append(rule)
    return rules


def learn_from(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[Rule]:
    """Rules learned from the labelled texts of ``docs``; ``labels`` has doc_id and quality."""
    known = F.broadcast(bounded_labels(labels, "doc_id", "quality", rows))
    texts = docs.select(F.col("doc_id").alias("key"), "text").join(known, "key")
    return learn_rules(stage(texts.select("key", "label", features(text_statistics(F.col("text"))).alias("x")), "quality-statistics"))


def judge(text: Column, rules: list[Rule]) -> Column:
    """Statistics and verdict of a text as one struct; a null text has no words.

    To the fields of `text_statistics` it adds ``base_failed`` (under 20 words, or over 30 % of
    them in repeated windows), ``rule`` (the number of the learned rule that rejects the text,
    else null) and ``kept``.
    """

    def verdict(s: Column) -> Column:
        failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"])
        rule = let(features(s), lambda x: first_rule(rules, x)) if rules else F.lit(None).cast("int")
        return let(rule, lambda r: F.struct(s.alias("counts"), failed.alias("base_failed"), r.alias("rule"), (~failed & r.isNull()).alias("kept")))

    return let(text_statistics(text), verdict)


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is kept, with all their columns."""
    verdict = fresh(docs, "verdict")
    return docs.withColumn(verdict, judge(F.col("text"), rules)).filter(F.col(verdict)["kept"]).drop(verdict)
