"""Language-model scores from word classes.

The most frequent words are sorted into classes by exchange: each word moves to the class that
most raises the likelihood of the corpus's class pairs, until few move.  Every other word gets
the class that its neighbours make likeliest: frequent ones by their own neighbours, rare and
unseen ones by those of all rare words with the same ending.  A word's probability is that of
its class after the previous word's class, times its share of the class, mixed with its share
of the corpus.  Every share is proportional to the word's count plus one, so a text's score is a
sum over its words' counts and its class pairs.  Counts of the most frequent words are sent to
every task; the counts of all other words are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import fresh, whole
from tarmac.session import stage

#: The end of a text, which no word can equal.
END = "\n"
#: Words whose counts and classes every task holds, those of them that exchange sorts, and classes.
SENT_WORDS = 150_000
CLUSTERED_WORDS = 1_000
CLASSES = 32
#: Groups of all other words, by the checksum of their last three bytes.
ENDINGS = 4_096
#: Words whose neighbours, and different words whose counts, one task holds at a time.
WORDS_AT_ONCE = 400_000
COUNTS_AT_ONCE = 250_000
ROUNDS = 6
#: Weight of the class model against plain word shares, and added to each class pair's count.
CLASS_WEIGHT = 0.9
ADDED = 0.5


def _words(text: str) -> list[bytes]:
    return text.encode().lower().split()


def _numbered(words: list[bytes], numbers: dict[bytes, int]) -> np.ndarray:
    """The number of each word; words without one have that of their ending, from ``len(numbers)`` on."""
    ids = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
    (rest,) = (ids < 0).nonzero()
    ids[rest] = [len(numbers) + crc32(words[i][-3:]) % ENDINGS for i in rest]
    return ids


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all rows of ``text``; each text ends with one `END`.

    A-Z are lower-cased; a null text counts as empty.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(_words(text.as_py()))
            counts[END.encode()] += batch.num_rows
            if len(counts) > COUNTS_AT_ONCE:
                yield out(counts)
                counts = Counter()
        if counts:
            yield out(counts)

    return texts.select(whole(F.col("text")).alias("text")).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pairs(texts: DataFrame, words: list[str]) -> np.ndarray:
    """How often each clustered word follows another; the last two rows stand for other words and `END`."""
    size = len(words) + 2
    numbers = texts.sparkSession.sparkContext.broadcast({w.encode(): i for i, w in enumerate(words)})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, dtype=np.int64)
        find = numbers.value.get
        for text in chain.from_iterable(batch.column(0) for batch in batches):
            ids = np.array([size - 1, *map(find, _words(text.as_py()), repeat(size - 2)), size - 1])
            np.add.at(counts, ids[:-1] * size + ids[1:], 1)
        (seen,) = counts.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["pair", "n"])

    found = texts.select(whole(F.col("text")).alias("text")).mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(size * size)
    matrix[found["pair"].to_numpy()] = found["n"].to_numpy()
    return matrix.reshape(size, size)


def exchange(follows: np.ndarray, classes: int, rounds: int = ROUNDS) -> np.ndarray:
    """The class of each row of ``follows``; the last two rows keep classes of their own."""
    size = len(follows)
    of = np.append(np.arange(size - 2) % classes, [classes, classes + 1])
    member = np.eye(classes + 2)[of]
    between = member.T @ follows @ member
    log = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(rounds):
        moved = 0
        for w in range(size - 2):
            old, own = of[w], follows[w, w]
            member[w, old] = 0
            after, before = follows[w] @ member, member.T @ follows[:, w]
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            now, diagonal = log(between), between.diagonal()
            rows = log(between + after) - now
            columns = log(between + before[:, None]) - now
            gain = rows.sum(1) - rows.diagonal() + columns.sum(0) - columns.diagonal() + log(diagonal + after + before + own) - log(diagonal)
            for total, more in ((between.sum(1), after.sum() + own), (between.sum(0), before.sum() + own)):
                gain -= log(total + more) - log(total)
            new = int(gain[:classes].argmax())
            member[w, new] = 1
            between[new] += after
            between[:, new] += before
            between[new, new] += own
            of[w], moved = new, moved + (new != old)
        if moved <= size // 100:
            break
    return of


def _numbers_of(batch: pa.RecordBatch, numbers: dict[bytes, int]) -> Iterator[np.ndarray]:
    """All words of a batch in order, with an end before, between and behind the texts, some texts at a time."""
    end = np.array([len(numbers) + ENDINGS])
    parts, size = [end], 0
    for text in batch.column(0):
        parts += [_numbered(_words(text.as_py()), numbers), end]
        size += len(parts[-2])
        if size >= WORDS_AT_ONCE:
            yield np.concatenate(parts)
            parts, size = [end], 0
    if len(parts) > 1:
        yield np.concatenate(parts)


def _likeliest_classes(texts: DataFrame, numbers, of: np.ndarray, known: int, between: np.ndarray) -> np.ndarray:
    """``of`` (the class of each number) with a class for all numbers from ``known`` on but the end.

    Spark counts how often each of them stands behind and before each class; the class is the one
    under which these neighbours are likeliest.
    """
    width = CLASSES + 2

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids in chain.from_iterable(_numbers_of(batch, numbers.value) for batch in batches):
            near = of[ids]
            rare = (ids >= known) & (ids < len(of) - 1)
            behind, before = rare[1:] & (near[:-1] != CLASSES), rare[:-1] & (near[1:] != CLASSES)
            keys = np.concatenate([ids[1:][behind] * 2 * width + near[:-1][behind], (ids[:-1][before] * 2 + 1) * width + near[1:][before]])
            keys, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys // (2 * width)), pa.array(keys % (2 * width)), pa.array(n)], names=["word", "near", "n"])

    joint = np.log(between + ADDED) - np.log((between + ADDED).sum(1, keepdims=True)) - np.log((between + ADDED).sum(0, keepdims=True))
    gains = np.concatenate([joint, joint.T])[:, : CLASSES + 1]  # a neighbour before or behind, by the word's class

    def likeliest(near: pa.Array, n: pa.Array) -> pa.Array:
        lengths = near.value_lengths().to_numpy()
        begins = np.cumsum(lengths) - lengths
        return pa.array(np.add.reduceat(gains[near.flatten().to_numpy()] * n.flatten().to_numpy()[:, None], begins, axis=0).argmax(1))

    neighbours = texts.select(whole(F.col("text")).alias("text")).mapInArrow(counted, "word long, near long, n long").groupBy("word", "near").agg(F.sum("n").alias("n"))
    listed = neighbours.groupBy("word").agg(F.collect_list(F.struct("near", "n")).alias("all"))
    found = listed.select("word", F.arrow_udf(likeliest, "long")(F.col("all.near"), F.col("all.n")).alias("class")).toArrow()
    of = of.copy()
    of[found["word"].to_numpy()] = found["class"].to_numpy()
    return of


def _class_pairs(texts: DataFrame, numbers, of: np.ndarray) -> np.ndarray:
    """How often each class follows another, over all words."""
    width = CLASSES + 2

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(width * width, dtype=np.int64)
        for ids in chain.from_iterable(_numbers_of(batch, numbers.value) for batch in batches):
            near = of[ids]
            counts += np.bincount(near[:-1] * width + near[1:], minlength=width * width)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(counts)], names=["pair", "n"])

    found = texts.select(whole(F.col("text")).alias("text")).mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(width * width)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(width, width)


@dataclass(frozen=True)
class Model:
    """``counts``: the stored word counts; ``sent``: the numbers of the most frequent words; ``logs``: the
    log10 of their counts plus one, then that of the end; ``classes``: the class of each number;
    ``pairs``: what a class after another adds to a word's log10 probability, beside its count."""

    counts: DataFrame
    tokens: int
    distinct: int
    sent: dict[bytes, int]
    logs: np.ndarray
    classes: np.ndarray
    pairs: np.ndarray


def fit(texts: DataFrame) -> Model:
    """Learns from all rows of ``text``; without rows every text has probability one."""
    counts = stage(count_words(texts), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.filter(F.col("word") != END).orderBy(F.desc("n"), "word").limit(SENT_WORDS).toArrow()
    words, n = top["word"].to_pylist(), top["n"].to_numpy().astype(float)
    ends = sum(r["n"] for r in counts.filter(F.col("word") == END).collect())
    clustered = words[:CLUSTERED_WORDS]
    follows = _pairs(texts, clustered)
    exchanged = exchange(follows, CLASSES)
    member = np.eye(CLASSES + 2)[exchanged]
    sent = {w.encode(): i for i, w in enumerate(words)}
    numbers = texts.sparkSession.sparkContext.broadcast(sent)
    classes = np.full(len(words) + ENDINGS + 1, CLASSES)
    classes[: len(clustered)] = exchanged[:-2]
    classes[-1] = CLASSES + 1
    classes = _likeliest_classes(texts, numbers, classes, len(clustered), member.T @ follows @ member)
    between = _class_pairs(texts, numbers, classes)
    numbers.unpersist()

    # a class's mass: its words' counts plus one each, and one for a word never seen (or for the end)
    mass = between.sum(0) + np.bincount(classes[: len(words)], minlength=CLASSES + 2) + 1
    if len(words) == SENT_WORDS:
        rare = (F.col("n") < int(n[-1])) | ((F.col("n") == int(n[-1])) & (F.col("word") > words[-1]))
        rare_words = counts.filter(rare & (F.col("word") != END)).select(_ending(F.col("word")).alias("ending")).groupBy("ending").count().toArrow()
        np.add.at(mass, classes[len(words) + rare_words["ending"].to_numpy()], rare_words["count"].to_numpy())
    everything = mass.sum()
    share = between + ADDED
    share /= share.sum(1, keepdims=True)
    pairs = np.log10(CLASS_WEIGHT * share / mass + (1 - CLASS_WEIGHT) / everything)
    return Model(counts, total[0], total[1], sent, np.log10(np.append(n + 1, ends + 1)), classes, pairs)


def _ending(word: Column) -> Column:
    """The group of a word that has no number of its own, as in `_numbered`."""
    data = word.cast("binary")
    return F.crc32(F.substring(data, F.greatest(F.octet_length(word) - 2, F.lit(1)), F.lit(3))) % ENDINGS


def score(docs: DataFrame, text: str, model: Model) -> DataFrame:
    """Adds ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to each row, and drops ``text``.

    ``base_score`` is the log10 probability by word shares alone, ``score`` that of the class
    model.  A null text counts as empty.  Columns of these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.sent, model.logs, model.classes, model.pairs))
    ends_known = bool(model.tokens)

    def parts(texts: pd.Series) -> pd.DataFrame:
        numbers, logs, classes, pairs = sent.value
        rows = []
        for t in texts:
            words = _words(t)
            ids = _numbered(words, numbers)
            of = classes[np.concatenate([[-1], ids, [-1]])]
            own = ids < len(numbers)
            rest = Counter(words[i] for i in np.flatnonzero(~own))
            rows.append((len(ids) + 1, int(own.sum()) + ends_known, logs[ids[own]].sum() + logs[-1], pairs[of[:-1], of[1:]].sum(), [w.decode() for w in rest], list(rest.values())))
        return pd.DataFrame(rows, columns=["tokens", "known", "counts", "pairs", "words", "times"])

    row, part = fresh(docs, "row_number"), fresh(docs, "parts")
    schema = "tokens long, known long, counts double, pairs double, words array<string>, times array<long>"
    rows = stage(docs.withColumns({row: F.monotonically_increasing_id(), part: F.pandas_udf(parts, schema)(whole(F.col(text)))}).drop(text), "text-parts")
    other = rows.select(row, F.explode(F.arrays_zip(f"{part}.words", f"{part}.times")).alias("w")).select(row, F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    found = other.join(model.counts, "word").groupBy(row).agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("log"))
    more = found.select(row, F.struct("more", "log").alias(part + "_more"))
    p, m = F.col(part), F.col(part + "_more")
    logs = p["counts"] + F.coalesce(m["log"], F.lit(0.0))
    return (
        rows.join(more, row, "left")
        .withColumns({
            "n_tokens": p["tokens"],
            "n_known": p["known"] + F.coalesce(m["more"], F.lit(0)),
            "base_score": logs - p["tokens"] * float(np.log10(model.tokens + model.distinct + 1)),
            "score": logs + p["pairs"],
        })
        .drop(row, part, part + "_more")
    )
