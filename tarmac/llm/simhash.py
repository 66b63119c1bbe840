"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in few bits.

Fingerprints form a binary trie.  It is joined with itself by walking pairs of nodes together,
adding up the bits in which their prefixes differ, and dropping a pair once the sum exceeds
what its depth allows.  The walk runs over rotations of the fingerprint: if two of them differ
in k bits, then for one of k + 1 rotations every prefix of l blocks differs in at most
l * k / (k + 1) bits, so the first block is equal and names the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import components
from tarmac.llm.frames import fresh, whole
from tarmac.session import stage

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Node pairs with more fingerprints than this are split before they become tasks.
TASK_ROWS = 500_000
#: Pairs of fingerprints that are compared, and of nodes that are walked, at a time.
PAIRS_AT_ONCE = 2_000_000
NODES_AT_ONCE = 250_000
#: Levels of the trie that one such split adds.
SPLIT_BITS = 8


def _fingerprint(text: str, size: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False)) if len(words) >= size else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64)
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i : i + 65_536].astype(">u8").view(np.uint8)
        ones += np.unpackbits(part).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a long; a text without words, or null, has 0.

    A-Z are lower-cased; a text shorter than a shingle is one shingle.
    """

    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return F.pandas_udf(prints, "long")(whole(text))


def _allowed(depth: int, distance: int) -> int:
    """Bits in which two prefixes of this depth may differ."""
    blocks = -(-depth * (distance + 1) // BITS)
    return blocks * distance // (distance + 1)


def _join_tries(values: np.ndarray, starts: np.ndarray, middles: np.ndarray, ends: np.ndarray, distance: int) -> np.ndarray:
    """For each row the first one that it is linked to, through others or not.

    Rows differ in at most ``distance`` bits where they link: rows start..middle against
    middle..end, or, where the middle is the end, start..end against itself.  Each part is
    sorted.  Links are merged as they are found, so a group in which most rows are close to
    each other takes no more memory than any other.
    """
    own = middles == ends
    todo = [(0, starts, np.where(own, ends, middles), np.where(own, starts, middles), ends, np.zeros(len(starts), dtype=np.int64))]
    root = np.arange(len(values))
    while todo:
        depth, a0, a1, b0, b1, errors = todo.pop()
        if len(a0) > NODES_AT_ONCE:
            half = len(a0) // 2
            todo += [(depth, a0[:half], a1[:half], b0[:half], b1[:half], errors[:half]), (depth, a0[half:], a1[half:], b0[half:], b1[half:], errors[half:])]
            continue
        live = (a1 > a0) & (b1 > b0) & (errors <= _allowed(depth, distance)) & ~((a0 == b0) & (a1 - a0 < 2))
        a0, a1, b0, b1, errors = (x[live] for x in (a0, a1, b0, b1, errors))
        few = ((a1 - a0) * (b1 - b0) <= 64) | (depth == BITS)
        root = _compare(values, root, a0[few], a1[few], b0[few], b1[few], distance)
        a0, a1, b0, b1, errors = (x[~few] for x in (a0, a1, b0, b1, errors))
        if not len(a0):
            continue
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(BITS - 1 - depth)) & np.uint64(1)).astype(np.int64)])
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = ~((a0 == b0) & (a1 == b1))  # of a node with itself, each mixed pair counts once
        todo.append((
            depth + 1,
            np.concatenate([a0, am, a0, am[other]]),
            np.concatenate([am, a1, am, a1[other]]),
            np.concatenate([b0, bm, bm, b0[other]]),
            np.concatenate([bm, b1, b1, bm[other]]),
            np.concatenate([errors, errors, errors + 1, errors[other] + 1]),
        ))
    return root


def _compare(values: np.ndarray, root: np.ndarray, a0: np.ndarray, a1: np.ndarray, b0: np.ndarray, b1: np.ndarray, distance: int) -> np.ndarray:
    """``root`` with the links between rows a0..a1 and rows b0..b1 merged in."""
    wide = b1 - b0
    until = np.cumsum((a1 - a0) * wide)
    for low in range(0, int(until[-1]) if len(until) else 0, PAIRS_AT_ONCE):
        at = np.arange(low, min(low + PAIRS_AT_ONCE, until[-1]))
        node = np.searchsorted(until, at, side="right")
        at -= np.append(0, until)[node]
        i, j = a0[node] + at // wide[node], b0[node] + at % wide[node]
        near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= distance)
        root = _merged(root, i[near], j[near])
    return root


def _merged(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The first row that each row is linked to, once rows i and j are linked too."""
    while True:
        apart = root[i] != root[j]
        if not apart.any():
            return root
        i, j = i[apart], j[apart]
        least, new = np.minimum(root[i], root[j]), root.copy()
        np.minimum.at(new, root[i], least)
        np.minimum.at(new, root[j], least)
        while (new[new] != new).any():
            new = new[new]
        root = new


def link(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between the distinct fingerprints of ``prints`` (column ``print``).

    Two fingerprints get connected, perhaps through others, exactly if a chain of steps of at
    most ``distance`` bits joins them.  ``distance`` plus one must divide 64.
    """
    if BITS % (distance + 1):
        raise ValueError("distance + 1 must divide 64")
    width = BITS // (distance + 1)

    def rotated(turn: int) -> Column:
        bits = turn * width
        value = F.col("print") if not bits else F.shiftleft("print", bits).bitwiseOR(F.shiftrightunsigned("print", BITS - bits))
        return F.struct(F.lit(turn).alias("turn"), value.alias("value"))

    top = lambda value, depth: F.shiftrightunsigned(value, BITS - depth)
    turned = prints.select("print").distinct().select(F.explode(F.array(*[rotated(t) for t in range(distance + 1)])).alias("r")).select("r.*")
    pairs = stage(turned.select("turn", "value", top(F.col("value"), width).alias("one"), top(F.col("value"), width).alias("two")), "trie-pairs")
    key, ready, depth = ["turn", "one", "two"], [], width
    while True:
        large = pairs.groupBy(*key).count().filter(F.col("count") > TASK_ROWS).select(*key)
        if depth + SPLIT_BITS > 56 or not (large := stage(large, "large-pairs")).head(1):
            ready.append(pairs.withColumn("depth", F.lit(depth)))
            break
        ready.append(pairs.join(large, key, "left_anti").withColumn("depth", F.lit(depth)))
        mine = top(F.col("value"), depth + SPLIT_BITS)
        partner = F.shiftleft(F.when(top(F.col("value"), depth) == F.col("one"), F.col("two")).otherwise(F.col("one")), SPLIT_BITS)
        deeper = pairs.join(large, key, "left_semi").select("turn", "value", mine.alias("mine"), F.explode(F.transform(F.sequence(F.lit(0), F.lit(2**SPLIT_BITS - 1)), lambda c: partner + c)).alias("other"))
        near = deeper.filter(F.bit_count(F.col("mine").bitwiseXOR(F.col("other"))) <= _allowed(depth + SPLIT_BITS, distance))
        pairs = stage(near.select("turn", "value", F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two")), "trie-pairs")
        depth += SPLIT_BITS
    tasks = ready[0]
    for more in ready[1:]:
        tasks = tasks.unionByName(more)
    key = ["depth", *key]

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((5, 0), dtype=np.int64)
        for last in (False, True):
            for batch in batches if not last else [None]:
                rows = held if batch is None else np.concatenate([held, np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns], dtype=np.int64)], axis=1)
                if not rows.shape[1]:
                    continue
                new = np.flatnonzero(np.concatenate([[True], (rows[:4, 1:] != rows[:4, :-1]).any(axis=0)]))
                if batch is None:
                    starts, ends = new, np.append(new[1:], rows.shape[1])
                else:  # the last pair of nodes may go on in the next batch
                    starts, ends = new[:-1], new[1:]
                    held = rows[:, new[-1] :]
                if not len(starts):
                    continue
                values = rows[4].view(np.uint64)
                above = values >> (np.uint64(BITS) - rows[0].astype(np.uint64))
                ones = np.concatenate([[0], np.cumsum(above == rows[2].view(np.uint64))])
                first = ones[ends] - ones[starts]  # rows below the first node; all of them if it is paired with itself
                # longs sort by sign, so the two parts may come in either order
                swapped = (rows[2][starts] != rows[3][starts]) & (above[starts] != rows[2].view(np.uint64)[starts])
                middles = np.where(swapped, ends - first, starts + first)
                root = _join_tries(values, starts, middles, ends, distance)
                moved = np.flatnonzero(root != np.arange(len(root)))
                back = lambda at: _turned_back(values[at], rows[1][at] * width)
                yield pa.RecordBatch.from_arrays([pa.array(back(moved)), pa.array(back(root[moved]))], names=["a", "b"])

    ordered = tasks.select(*key, "value").select(*[F.col(c).cast("long") for c in (*key, "value")]).repartition(*key).sortWithinPartitions(*key, F.col("value") < 0, "value")
    return ordered.mapInArrow(joined, "a long, b long")


def _turned_back(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    right = bits.astype(np.uint64)
    left = (np.uint64(BITS) - right) % np.uint64(BITS)
    return np.where(right == 0, values, (values >> right) | (values << left)).view(np.int64)


def groups(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``print`` and ``root`` of every distinct fingerprint in ``prints`` that links to another one."""
    return components(stage(link(prints, distance), "print-links")).select(F.col("node").alias("print"), "root")


def with_component(docs: DataFrame, key: str, distance: int = MAX_DISTANCE) -> DataFrame:
    """Adds ``component``, the smallest ``key`` reachable over links, to rows with a ``print``.

    Null keys are not counted; a component of null keys only has a null component.  Stored
    tables are joined, so that adaptive execution can split a fingerprint with very many rows.
    """
    least = stage(docs.groupBy("print").agg(F.min(key).alias("least")), "prints")
    rooted = least.join(groups(least, distance), "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component"))
    named = stage(rooted.select("print", "root").join(smallest, "root").select("print", "component"), "print-components")
    return docs.join(named, "print")


def keep_one(docs: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns: the first by doc_id, nulls last.

    Null texts count as empty, so they are copies of each other.
    """
    row, print_ = fresh(docs, "row_number"), fresh(docs, "print")
    rows = stage(docs.withColumns({row: F.monotonically_increasing_id(), print_: fingerprint(F.col("text"))}), "fingerprinted")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    keyed = stage(rows.select(F.col(print_).alias("print"), order.alias("place")), "print-places")
    first = with_component(keyed, "place", distance).filter(F.col("place") == F.col("component")).select(F.col("place.row").alias(row))
    return rows.join(first, row, "left_semi").select(*docs.columns)
