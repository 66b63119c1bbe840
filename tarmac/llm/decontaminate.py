"""Benchmark decontamination: texts that hold test items are found by ranked retrieval.

Test items form an inverted index with BM25 impacts, scaled so that an item scores 1 against a
passage that holds all of its words.  Every passage of every text is a query, answered by
block-max WAND: each term lists its items in order, and each block of items knows the term's
highest impact.  Blocks in which a passage's terms cannot reach the threshold together are
skipped.  In the others a pivot moves along the lists: the first item at which the highest
impacts of the lists up to it could add up to the threshold.  Items that reach it are verified:
most word runs of the question part and of the answer part must occur in the passage.

Rarity and mean length come from all items.  A large benchmark is searched in parts, one after
another, and gives the same scores.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import fresh, running_total, whole
from tarmac.session import stage

THRESHOLD = 0.7
OVERLAP = 0.8
SHINGLE_WORDS = 5
#: Blocks of an index, and words of the items that one index holds (a longer item has its own).
BLOCKS = 64
INDEX_WORDS = 250_000
K1, B = 1.2, 0.75
#: Passages have at least so many words and overlap by half.
PASSAGE_WORDS = 200
#: Sums of rounded impacts may miss the threshold by so much.
SLACK = 1e-5

HIT = "struct<item: long, score: double, question: double, answer: double, start: int, end: int>"
_WORD = re.compile(r"\w+")
_ANSWER = re.compile(r"(?i)\banswer\s*:|\?")


def _runs(words: list[str], size: int) -> set[str]:
    return {" ".join(words[i : i + size]) for i in range(len(words) - size + 1)}


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words before and after the last question mark or ``Answer:``.

    Without such a mark, or with a part under five words, the whole item is the question.
    """
    marks = list(_ANSWER.finditer(text))
    cut = marks[-1].end() if marks else len(text)
    question, answer = (_WORD.findall(part.lower()) for part in (text[:cut], text[cut:]))
    return (question, answer) if min(len(question), len(answer)) >= SHINGLE_WORDS else (question + answer, [])


@dataclass(frozen=True)
class Corpus:
    """What scores take from the whole benchmark: items, their mean and greatest length, and how many hold each term."""

    items: int
    mean: float
    longest: int
    holds: dict[str, int]


@dataclass(frozen=True)
class Index:
    """Items by number, each with the run length and the runs of its parts; the lists of term ``t`` are
    ``targets`` and ``weights`` from ``begins[t]`` to ``begins[t + 1]``; ``maxima`` has a row per term."""

    items: list[int | None]
    parts: list[tuple[int, set[str], set[str]]]
    numbers: dict[str, int]
    begins: list[int]
    targets: list[int]
    weights: list[float]
    maxima: np.ndarray
    block: int
    passage: int


def build_index(items: list[tuple[int | None, str]], corpus: Corpus) -> Index:
    """An index of (id, text) pairs; texts without words are left out."""
    split = sorted((x for x in ((i, *question_and_answer(t)) for i, t in items) if x[1]), key=lambda x: len(x[1]) + len(x[2]))
    numbers: dict[str, int] = {}
    postings = []
    for number, (_, question, answer) in enumerate(split):
        words, impacts = question + answer, {}
        for term in set(words):
            times, rarity = words.count(term), np.log(1 + (corpus.items - corpus.holds[term] + 0.5) / (corpus.holds[term] + 0.5))
            impacts[term] = rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * len(words) / corpus.mean))
        total = sum(impacts.values())
        postings += [(numbers.setdefault(term, len(numbers)), number, float(impact / total)) for term, impact in impacts.items()]
    postings.sort()
    of, targets, weights = ([p[i] for p in postings] for i in range(3))
    block = max(1, -(-len(split) // BLOCKS))
    maxima = np.zeros((len(numbers), -(-len(split) // block)), dtype=np.float32)
    np.maximum.at(maxima, (np.array(of, dtype=np.int64), np.array(targets, dtype=np.int64) // block), np.array(weights, dtype=np.float32))
    parts = []
    for _, question, answer in split:
        size = min(SHINGLE_WORDS, len(question))
        parts.append((size, _runs(question, size), _runs(answer, size)))
    begins = np.searchsorted(np.array(of, dtype=np.int64), np.arange(len(numbers) + 1)).tolist()
    return Index([x[0] for x in split], parts, numbers, begins, targets, weights, maxima, block, max(PASSAGE_WORDS, 2 * corpus.longest))


def retrieve(terms: list[int], block: int, index: Index) -> list[tuple[int, float]]:
    """Items of a block that reach the threshold against a passage with these terms, with their scores."""
    first, behind = block * index.block, (block + 1) * index.block
    lists = []  # item at the cursor, cursor, end, highest impact in the block
    for term in terms:
        top = float(index.maxima[term, block])
        if top:
            end = bisect_left(index.targets, behind, index.begins[term], index.begins[term + 1])
            at = bisect_left(index.targets, first, index.begins[term], end)
            lists.append((index.targets[at], at, end, top))
    found = []
    while lists:
        lists.sort()
        bound, pivot = 0.0, None
        for item, _, _, top in lists:
            bound += top
            if bound >= THRESHOLD - SLACK:
                pivot = item
                break
        if pivot is None:
            break
        if lists[0][0] == pivot:  # every list that has the item stands at it
            score = sum(index.weights[at] for item, at, _, _ in lists if item == pivot)
            if score >= THRESHOLD - SLACK:
                found.append((pivot, score))
            pivot += 1
        moved = []
        for item, at, end, top in lists:
            if item < pivot:
                at = bisect_left(index.targets, pivot, at, end)
                if at == end:
                    continue
                item = index.targets[at]
            moved.append((item, at, end, top))
        lists = moved
    return found


def search(text: str, index: Index) -> list[dict]:
    """Verified items in a text, each once, with its best passage (in words)."""
    words = _WORD.findall(text.lower())
    ids = np.fromiter(map(index.numbers.get, words, repeat(-1)), np.int64, len(words))
    (known,) = (ids >= 0).nonzero()
    if not len(known):
        return []
    step, terms = index.passage // 2, len(index.numbers)
    count = max(1, -(-len(words) // step) - 1)
    first = known // step  # a word lies in the passage that begins in its half, and in the one before
    keys = np.concatenate([np.minimum(first, count - 1) * terms + ids[known], np.maximum(first - 1, 0) * terms + ids[known]])
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    found: dict[int, dict] = {}
    for low in range(0, len(keys), 50_000):  # bounds the table of a very long text
        if low:
            low = int(np.searchsorted(keys, keys[low] // terms * terms))
        high = int(np.searchsorted(keys, (keys[min(low + 50_000, len(keys)) - 1] // terms + 1) * terms))
        passage, term = keys[low:high] // terms, keys[low:high] % terms
        begins = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
        open_blocks = np.add.reduceat(index.maxima[term], begins, axis=0) >= THRESHOLD - SLACK
        ends = np.append(begins[1:], len(term))
        for row, block in zip(*open_blocks.nonzero(), strict=True):
            for item, score in retrieve(term[begins[row] : ends[row]].tolist(), int(block), index):
                start = int(passage[begins[row]]) * step
                end = min(start + index.passage, len(words))
                if score <= found.get(item, {"score": -1})["score"]:
                    continue
                size, question, answer = index.parts[item]
                here = _runs(words[start:end], size)
                share = lambda runs, here=here: len(runs & here) / len(runs) if runs else 1.0
                hit = {"item": index.items[item], "score": score, "question": share(question), "answer": share(answer), "start": start, "end": end}
                if min(hit["question"], hit["answer"]) >= OVERLAP:
                    found[item] = hit
    return list(found.values())


def _item_words(text: Column) -> Column:
    return F.pandas_udf(lambda texts: texts.map(lambda t: _WORD.findall(t.lower())), "array<string>")(text)


def leaks(docs: DataFrame, benchmark: DataFrame, name: str = "leaks") -> DataFrame:
    """Adds to each row an array of the ``benchmark`` items (item_id, text) that its ``text`` holds.

    Items without words match nothing; a null text holds nothing.  The column ``name`` is replaced.
    """
    items = benchmark.select("item_id", whole(F.col("text")).alias("text")).distinct()
    items = stage(items.withColumn("words", _item_words(F.col("text"))).filter(F.size("words") > 0), "test-items")
    size = F.size("words").cast("long")
    n, mean, longest = items.agg(F.count("*"), F.avg(size), F.max(size)).first()
    if not n:
        return docs.withColumn(name, F.array().cast(f"array<{HIT}>"))
    holds = items.select(F.explode(F.array_distinct("words")).alias("term")).groupBy("term").count()
    dealt = running_total(items, [], ["item_id", "text"], size, "ahead", "all").withColumn("part", F.floor(F.col("ahead") / INDEX_WORDS))
    dealt, holds = stage(dealt, "test-parts"), stage(holds, "test-terms")
    parts = [r["part"] for r in dealt.select("part").distinct().orderBy("part").collect()]

    def hits(part: int) -> Column:
        mine = dealt.filter(F.col("part") == part)
        terms = mine.select(F.explode("words").alias("term")).distinct().join(holds, "term").collect()
        corpus = Corpus(n, mean, longest, {r["term"]: r["count"] for r in terms})
        index = docs.sparkSession.sparkContext.broadcast(build_index([(r["item_id"], r["text"]) for r in mine.select("item_id", "text").collect()], corpus))
        return F.pandas_udf(lambda texts: texts.map(lambda t: search(t, index.value)), f"array<{HIT}>")(whole(F.col("text")))

    if len(parts) == 1:
        return docs.withColumn(name, hits(parts[0]))
    # each part's hits are stored before the next part is sent out
    row, hit = fresh(docs, "row_number"), fresh(docs, "part_hits")
    rows = stage(docs.drop(name).withColumn(row, F.monotonically_increasing_id()), "searched-texts")
    found = None
    for part in parts:
        more = stage(rows.select(row, hits(part).alias(hit)).filter(F.size(hit) > 0), "part-hits")
        found = more if found is None else found.unionByName(more)
    together = found.groupBy(row).agg(F.flatten(F.collect_list(hit)).alias(name))
    return rows.join(together, row, "left").withColumn(name, F.coalesce(name, F.array().cast(f"array<{HIT}>"))).drop(row)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no test item, with all their columns."""
    name = fresh(docs, "leaks")
    return leaks(docs, benchmark, name).filter(F.size(name) == 0).drop(name)
