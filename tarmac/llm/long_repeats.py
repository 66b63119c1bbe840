"""Long repeats: every byte inside a 200-byte string that starts at two or more places.

A suffix array of every byte would be many times the input.  The index here holds one entry per
run of 200-byte windows that share their smallest 32-byte string, about one byte in eighty; equal
windows share that string, so no match is lost.  Runs are matched by equal fingerprints of that
string and of the run's whole text.  New batches of texts get a table of their own, are joined
with each level of existing tables, and levels of equal size merge, so that an index of n batches
has about log n levels.  Where a repeat begins or ends inside a run, the run is compared in short
stretches, and only the stretch that holds the end window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import fresh, whole
from tarmac.session import stage

LENGTH = 200
CORE = 32
#: Texts are read in pieces of so many bytes, which bounds a task's memory for very long ones.
PIECE = 1 << 20
_PLACE = np.uint64(PIECE * 4 - 1)
#: A table given as a whole is added in so many batches.
BATCHES = 3
#: Windows that are compared together where a repeat begins or ends.
STRETCH = 16

NAMES = ["text_key", "start", "windows", "lead", "core", "context"]
SUFFIX = ", ".join(f"{name} long" for name in NAMES)

_random = np.random.default_rng(2024)
_BYTES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Prints:
    """Fingerprints of substrings of a byte array, each in constant time."""

    up = down = np.zeros(0, dtype=np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) >= len(_Prints.up):
            _Prints.up = _powers(_BASE, len(data) + PIECE)
            _Prints.down = _powers(pow(_BASE, -1, 2**64), len(data) + PIECE)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _Prints.up[: len(data)], dtype=np.uint64)])

    def __call__(self, begin: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[begin]) * _Prints.down[begin]
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def _runs(data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of windows, distance to the core, core and context prints of each run; ``room``: where a window may start."""
    prints = _Prints(data)
    n = len(data) - CORE + 1
    cores = prints(slice(0, n), slice(CORE, None))
    smallest = _least((cores & ~_PLACE) | np.arange(n, dtype=np.uint64), LENGTH - CORE + 1) & _PLACE
    (starts,) = room[: len(smallest)].nonzero()
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    at = smallest[starts].astype(np.int64)
    new = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)))
    count = np.diff(np.append(new, len(starts)))
    first = starts[new]
    return first, count, at[new] - first, cores[at[new]].view(np.int64), prints(first, first + count - 1 + LENGTH).view(np.int64)


def _pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of some texts, where windows may start, and for each byte's text: its row and offset there."""
    raw = [np.frombuffer(t.as_buffer(), dtype=np.uint8) for t in texts]
    held: list[tuple[int, int, np.ndarray]] = []
    size = 0

    def together():
        lengths = np.array([len(d) for _, _, d in held])
        ends = np.cumsum(lengths)
        room = np.ones(ends[-1], dtype=bool)
        for end, length in zip(ends, lengths, strict=True):
            room[end - min(length, LENGTH - 1) : end] = False
        return np.concatenate([d for _, _, d in held]), room, ends, np.array([(r, o) for r, o, _ in held])

    for row, data in enumerate(raw):
        for offset in range(0, max(0, len(data) - LENGTH + 1), PIECE):
            part = data[offset : offset + PIECE + LENGTH - 1]
            held.append((row, offset, part))
            size += len(part)
            if size >= PIECE:
                yield together()
                held, size = [], 0
    if held:
        yield together()


def suffixes(texts: DataFrame) -> DataFrame:
    """One row per run of windows in ``text``: ``text_key``, ``start``, ``windows``, ``lead`` (bytes from start to core), ``core``, ``context``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for data, room, ends, places in _pieces(batch.column(1)):
                first, *others = _runs(data, room)
                part = np.searchsorted(ends, first, side="right")
                begin = np.append(0, ends)[part]
                columns = [keys[places[part, 0]], first - begin + places[part, 1], *others]
                yield pa.RecordBatch.from_arrays([pa.array(np.asarray(c, dtype=np.int64)) for c in columns], names=NAMES)

    return texts.select("text_key", F.col("text").cast("binary")).mapInArrow(found, SUFFIX)


def _contexts(counted: DataFrame) -> DataFrame:
    """``context``, how often it occurs, and whether its core has others, from counts by core and context."""
    held = stage(counted, "contexts")
    mixed = held.groupBy("core").agg((F.count("*") > 1).alias("mixed"))
    return held.join(mixed.filter("mixed"), "core", "left").select("context", "n", F.coalesce("mixed", F.lit(False)).alias("mixed"))


@dataclass
class Levels:
    """A family of fingerprint tables; each level has (core, context, n) and a number of batches."""

    levels: list[tuple[int, DataFrame]] = field(default_factory=list)

    def add(self, batch: DataFrame) -> DataFrame:
        """Adds suffixes and returns the cores that now occur more than once because of them."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, one), (_, two) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, stage(one.unionByName(two).groupBy("core", "context").agg(F.sum("n").alias("n")), "suffix-level")))
        new = stage(batch.groupBy("core", "context").agg(F.count("*").alias("n")), "suffix-level")
        hits = new.groupBy("core").agg(F.sum("n").alias("n")).filter("n > 1").select("core")
        for _, level in self.levels:
            hits = hits.unionByName(new.select("core").join(level.select("core"), "core", "left_semi"))
        self.levels.append((1, new))
        return hits

    def contexts(self, cores: DataFrame) -> DataFrame:
        """``context``, how often it occurs, and whether its core has others, for the given distinct cores."""
        every = self.levels[0][1]
        for _, level in self.levels[1:]:
            every = every.unionByName(level)
        return _contexts(every.join(cores, "core", "left_semi").groupBy("core", "context").agg(F.sum("n").alias("n")))


def _prints_of(texts: DataFrame, width: int) -> DataFrame:
    """Prints of the ``asked`` places of each text, in stretches of up to ``width`` windows.

    A place has its first window, its number of windows, and how far the string that aligns equal
    windows lies behind the first.  ``core`` is what all windows of a full stretch share, ``context``
    all that they cover.  A task reads one of equal texts.
    """

    def stretches(data: np.ndarray, first: np.ndarray, count: np.ndarray, lead: np.ndarray) -> tuple[np.ndarray, ...]:
        low, high = (lead - count + 1) // width, lead // width
        number = high - low + 1
        of = np.repeat(np.arange(len(first)), number)
        block = (np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number) + low[of]) * width
        anchor = (first + lead)[of]
        begin = anchor - np.minimum(lead[of], block + width - 1)
        last = anchor - np.maximum((lead - count + 1)[of], block)
        prints = _Prints(data)
        core = prints(anchor - block, anchor - block + LENGTH - width + 1)
        return begin, last - begin + 1, anchor - begin, core.view(np.int64), prints(begin, last + LENGTH).view(np.int64)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for key, text, asked in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                if key in seen:
                    continue
                seen.add(key)
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                first, count, lead = (c.to_numpy(zero_copy_only=False) for c in asked.values.flatten())
                for part in np.unique(first // PIECE):
                    mine, offset = first // PIECE == part, int(part) * PIECE
                    begin, *others = stretches(data[offset : offset + PIECE + 2 * LENGTH], first[mine] - offset, count[mine], lead[mine])
                    columns = [np.full(len(begin), key), begin + offset, *others]
                    yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=NAMES)

    return texts.select("text_key", F.col("text").cast("binary"), "asked").mapInArrow(found, SUFFIX)


def _sort_out(places: DataFrame, contexts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Places whose windows all occur elsewhere, and places to look at more closely.

    The latter are seen once but share their core with others; one copy of each of those
    others comes along to be compared with.
    """
    marks = stage(places.drop("core").join(contexts.filter("n > 1 or mixed"), "context"), "repeated-places")
    place = ["text_key", "start", "windows", "lead"]
    copies = marks.filter("mixed and n > 1").groupBy("context").agg(F.min(F.struct(*place)).alias("one")).select("one.*")
    return marks.filter("n > 1").select(*place), marks.filter("n = 1").select(*place).unionByName(copies)


def _merged(begins: pd.Series, counts: pd.Series) -> pd.DataFrame:
    """Maximal runs of bytes under the windows of each text."""
    rows = []
    for begin, count in zip(begins, counts, strict=True):
        order = np.argsort(begin, kind="stable")
        begin, end = begin[order], np.maximum.accumulate((begin + count - 1 + LENGTH)[order])
        new = np.flatnonzero(np.append(True, begin[1:] > end[:-1]))
        rows.append((begin[new], end[np.append(new[1:], len(end)) - 1]))
    return pd.DataFrame(rows, columns=["begins", "ends"])


def _kept(data: bytes, begins: np.ndarray, ends: np.ndarray) -> bytes:
    """What separate, ordered spans leave of the data."""
    return b"".join(data[a:b] for a, b in zip([0, *ends], [*begins, len(data)], strict=True))


def remove_repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Replaces ``text`` by ``kept`` (binary: the bytes that stay), ``n_bytes`` and ``n_spans``.

    ``n_spans`` counts the maximal removed runs.  Strings are judged on the whole input, so all
    copies go, the first one too.  A null text is empty.  Texts are matched by 64-bit prints.
    """
    key = fresh(docs, "text_key")
    keyed = docs.withColumn("text", whole(F.col("text"))).withColumn(key, F.xxhash64("text"))
    texts = keyed.filter(F.octet_length("text") >= LENGTH).select(F.col(key).alias("text_key"), "text")
    found = stage(suffixes(texts), "suffixes")
    levels, cores = Levels(), None
    for batch in range(batches):
        hits = levels.add(found.filter(F.pmod("text_key", F.lit(batches)) == batch))
        cores = hits if cores is None else cores.unionByName(hits)
    repeated, unclear = _sort_out(found, levels.contexts(stage(cores.distinct(), "repeated-cores")))
    for width in (STRETCH, 1):
        asked = unclear.groupBy("text_key").agg(F.collect_list(F.struct("start", "windows", "lead")).alias("asked"))
        places = stage(_prints_of(texts.join(stage(asked, "unclear-places"), "text_key"), width), "stretches")
        more, unclear = _sort_out(places, _contexts(places.groupBy("core", "context").agg(F.count("*").alias("n"))))
        repeated = repeated.unionByName(more)

    merged = F.pandas_udf(_merged, "begins array<long>, ends array<long>")
    once = repeated.select("text_key", "start", "windows").distinct()  # copies of a text have the same places
    by_text = once.groupBy(F.col("text_key").alias(key)).agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("counts"))
    spans = fresh(docs, "spans")
    removed = stage(by_text.select(key, merged("starts", "counts").alias(spans)), "removed-spans")

    def cut(data: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([t if a is None else _kept(t, a, b) for t, a, b in zip(data, begins, ends, strict=True)], dtype=object)

    kept = F.pandas_udf(cut, "binary")(F.col("text").cast("binary"), F.col(spans)["begins"], F.col(spans)["ends"])
    others = [c for c in docs.columns if c not in ("text", "kept", "n_bytes", "n_spans")]
    n_spans = F.coalesce(F.size(F.col(spans)["begins"]), F.lit(0)).cast("long")
    return keyed.join(removed, key, "left").select(*others, kept.alias("kept"), F.octet_length("text").cast("long").alias("n_bytes"), n_spans.alias("n_spans"))
