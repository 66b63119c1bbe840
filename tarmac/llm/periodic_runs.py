"""Periodic runs: stretches of a text that repeat the same few words over and over.

Every stretch of 1, 2, 4, 8, ... words gets a number, equal stretches the same one, made from the
numbers of its two halves (a dictionary of basic factors).  If a stretch begins again within
its own length, the distance is a period.  Neighbouring places with one distance form a
progression, which is exactly one longest run.  Stretches that occur once are dropped, as
nothing longer that begins there can repeat, so ordinary prose is done after a few lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.llm.frames import whole

#: Words in the shortest run, and how often a run holds its period at least.
SHORTEST = 6
REPEATS = 4
#: Texts are searched together up to so many bytes; a longer one is searched alone.
BYTES_AT_ONCE = 4_000_000

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])


def find_runs(numbers: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> np.ndarray:
    """Longest runs of a sequence as rows (start, length, period), by start, then period.

    The period is the smallest one of the run, which holds it ``repeats`` times (3 or more).
    """
    if repeats < 3:
        raise ValueError("runs must hold their period three times or more")
    at, names, length, found = np.arange(len(numbers)), numbers, 1, []
    while len(at):
        order = np.argsort(names, kind="stable")
        at, names = at[order], names[order]
        again = names[1:] == names[:-1]
        gap = np.where(again, at[1:] - at[:-1], 0)
        near = (gap > length // 2) & (gap <= length)  # shorter periods were found with shorter stretches
        start, period = at[:-1][near], gap[near]
        if len(start):
            order = np.lexsort((start, period))
            start, period = start[order], period[order]
            first = np.flatnonzero(np.append(True, (period[1:] != period[:-1]) | (start[1:] != start[:-1] + 1)))
            last = np.append(first[1:], len(start)) - 1
            found.append(np.stack([start[first], start[last] - start[first] + period[first] + length, period[first]], axis=1))
        repeated = np.append(again, False) | np.append(False, again)
        number = np.full(len(numbers) + length, -1)
        number[at[repeated]] = np.append(0, np.cumsum(~again))[repeated]
        at = np.flatnonzero((number[: len(numbers)] >= 0) & (number[length:] >= 0))
        names = number[at] * (len(numbers) + 1) + number[at + length]
        length *= 2
    runs = np.concatenate(found or [np.zeros((0, 3), dtype=np.int64)])
    runs = runs[runs[:, 1] >= np.maximum(shortest, repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[bytes], shortest: int, repeats: int) -> pa.Array:
    split = [t.split() for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    begins = np.append(0, np.cumsum(sizes))
    words = [w for part in split for w in part]
    coded = pa.array(words, pa.binary()).dictionary_encode()
    # a word has another number in each text, so no run crosses from one to the next
    numbers = coded.indices.to_numpy().astype(np.int64) + np.repeat(np.arange(len(texts)), sizes) * len(coded.dictionary)
    runs = find_runs(numbers, shortest, repeats)
    of = np.searchsorted(begins, runs[:, 0], side="right") - 1
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(steps[:-1]) == 0
    with_runs = set(of.tolist())
    kept = [b" ".join([part[k] for k in np.flatnonzero(keep[begins[i] : begins[i + 1]])] if i in with_runs else part) for i, part in enumerate(split)]
    listed = pa.StructArray.from_arrays([pa.array(runs[:, 0] - begins[of]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(RUN))
    offsets = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(sizes), pa.ListArray.from_arrays(offsets, listed), pa.array(kept, pa.binary()).cast(pa.string())], fields=list(FOUND))


def periodic_runs(text: Column, shortest: int = SHORTEST, repeats: int = REPEATS) -> Column:
    """``n_words``, ``runs`` (start, length, period; in words) and ``collapsed`` of a whole text.

    In ``collapsed`` each run is cut down to its first period, and single blanks part the words.
    A null text counts as empty; a text without words has no runs.
    """

    def found(texts: pa.Array) -> pa.Array:
        parts, held, size = [], [], 0
        for value in texts:
            held.append(value.as_py().encode())
            size += len(held[-1])
            if size >= BYTES_AT_ONCE:
                parts.append(_search(held, shortest, repeats))
                held, size = [], 0
        parts.append(_search(held, shortest, repeats))
        return pa.concat_arrays(parts)

    return F.arrow_udf(found, "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")(whole(text))
