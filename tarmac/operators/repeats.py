"""Tell rows that stand alone under their key from those that may share it, without moving whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Digests of shared keys are marked in a bitmap of this many bits, kept as words of 64: at most a million of them.
BITMAP_BITS = 1 << 26


def split_by_sharing(df: DataFrame, key: list[Column], differing: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows that share their ``key`` with no other row, and all the rest.

    With ``differing``, a key counts as shared only if its rows differ in that column, which is
    never NULL.  Only 64-bit digests of the keys are shuffled.  Those that are shared mark bits of
    a bitmap of bounded size, and each row looks up its own bit.  A bit may be marked for another
    key too, so the second part can hold rows that stand alone; rows that share a key are all in it.
    Both parts read ``df`` again: stage an expensive one first.
    """
    digest = F.xxhash64(*key)
    shared = F.count(F.lit(1)) > 1 if differing is None else F.min("__differing") < F.max("__differing")
    digests = df.select(digest.alias("__digest"), *([] if differing is None else [differing.alias("__differing")]))
    marks = digests.groupBy("__digest").agg(shared.alias("__shared")).where("__shared").groupBy(
        _word(F.col("__digest")).alias("__word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit(F.col("__digest")))).alias("__bits"))
    rows = df.withColumn("__digest", digest)
    marked = rows.join(F.broadcast(marks), _word(F.col("__digest")) == F.col("__word"), "left")
    shares = F.coalesce(F.getbit("__bits", _bit(F.col("__digest"))), F.lit(0)) == 1
    return tuple(marked.where(part).drop("__digest", "__word", "__bits") for part in (~shares, shares))


def _word(digest: Column) -> Column:
    return F.shiftright(digest.bitwiseAND(F.lit(BITMAP_BITS - 1)), 6)


def _bit(digest: Column) -> Column:
    return digest.bitwiseAND(F.lit(63)).cast("int")
