"""Packing: batches of texts of similar length, padded as little as possible.

The lengths of all texts are counted once; dynamic programming over that histogram places
the bucket boundaries where total padding is smallest.  Inside each bucket, texts form
batches of as many rows as the token budget holds at the bucket's padded length.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.frames import fresh, whole

BUCKETS = 12
#: Tokens of a batch with its padding; a longer text forms a batch of its own.
TOKEN_BUDGET = 32_768
#: Rows that are numbered together; only the last batch of each such part can be short.
PART_ROWS = 50_000
#: Lengths are rounded up to one of this many steps per power of two, which bounds the histogram.
STEPS = 32

#: How text is split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_counter(spark: SparkSession, vocabulary: str):
    """A function from a text column to its number of tokens, end of text included.

    ``vocabulary`` is the path of a file of byte-pair ranks (a token in base64 and its rank per
    line), read once and sent to the executors.
    """
    lines = "\n".join(r[0] for r in spark.read.text(vocabulary).collect())
    ranks = spark.sparkContext.broadcast(lines)
    made = {}

    def count(texts: pd.Series) -> pd.Series:
        import tiktoken

        if "encoding" not in made:
            merges = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.value.splitlines() if line)}
            made["encoding"] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        encode = made["encoding"].encode_ordinary
        return texts.map(lambda t: len(encode(t)) + 1)

    counted = F.pandas_udf(count, "long")
    return lambda text: counted(whole(text))


def rounded(length: Column) -> Column:
    """The length, at least 1, rounded up to a multiple of its power of two's 32nd part."""
    n = F.greatest(length.cast("long"), F.lit(1))
    step = F.greatest(F.pow(F.lit(2.0), F.floor(F.log2(n.cast("double"))) - int(np.log2(STEPS))), F.lit(1.0))
    return (F.ceil(n / step) * step).cast("long")


def best_boundaries(histogram: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least total padding."""
    if not histogram:
        return []
    sizes = np.array(sorted(histogram), dtype=np.float64)
    counts = np.array([histogram[int(s)] for s in sizes], dtype=np.float64)
    rows, tokens = np.concatenate([[0], counts.cumsum()]), np.concatenate([[0], (counts * sizes).cumsum()])
    n = len(sizes)
    # padding[i, j]: of sizes i .. j-1 padded to the largest of them
    padding = np.full((n + 1, n + 1), np.inf)
    for j in range(1, n + 1):
        padding[:j, j] = sizes[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
    cost, cuts = padding[0].copy(), []
    cost[0] = 0
    for _ in range(min(buckets, n) - 1):
        total = cost[:, None] + padding
        total[np.arange(n + 1), np.arange(n + 1)] = cost
        cuts.append(total.argmin(axis=0))
        cost = total.min(axis=0)
    ends, j = [], n
    for before in reversed(cuts):
        i = int(before[j])
        if i != j:
            ends.append(j)
            j = i
    return sorted(int(sizes[k - 1]) for k in {*ends, j} if k)


def pack(texts: DataFrame, length: str, budget: int = TOKEN_BUDGET, buckets: int = BUCKETS) -> DataFrame:
    """Adds ``padded_length`` and ``batch`` to every row of ``texts``.

    ``length`` names the column of token counts (null or below 1: 1).  All rows of a batch have
    the same padded length, and their number times that length is within ``budget`` unless the
    batch has one row.  Batches are named ``<padded length>-<part>-<number>``.  Columns of these
    names are replaced.
    """
    size, part, number = (fresh(texts, c) for c in ("size", "part", "number"))
    sized = texts.withColumn(size, rounded(F.coalesce(F.col(length), F.lit(1))))
    histogram = {r[0]: r[1] for r in sized.groupBy(size).count().collect()}
    edges = best_boundaries(histogram, buckets)
    if not edges:
        return texts.withColumns({"padded_length": F.lit(None).cast("long"), "batch": F.lit(None).cast("string")})
    padded, parts, low = F.lit(None).cast("long"), F.lit(1), 0
    for edge in reversed(edges):
        low = max((e for e in edges if e < edge), default=0)
        held = sum(n for s, n in histogram.items() if low < s <= edge)
        padded = F.when(F.col(size) <= edge, F.lit(edge).cast("long")).otherwise(padded)
        parts = F.when(F.col(size) <= edge, F.lit(-(-held // PART_ROWS))).otherwise(parts)
    dealt = sized.withColumns({"padded_length": padded, part: F.floor(F.rand(7) * parts)})
    order = Window.partitionBy("padded_length", part).orderBy(size)
    rows = F.greatest(F.floor(F.lit(budget) / F.col("padded_length")), F.lit(1))
    numbered = dealt.withColumn(number, F.floor((F.row_number().over(order) - 1) / rows))
    return numbered.withColumn("batch", F.concat_ws("-", "padded_length", part, number)).drop(size, part, number)
