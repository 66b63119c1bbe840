"""Mixing sources: which words a training mix takes so that each source has its share throughout.

The mix is a row of slots with equally many words.  The van der Corput sequence spreads the slots:
slot i lies at the point whose binary digits are those of i reversed, and belongs to the source
that covers this point on a line where each source is as long as its target.  So every stretch of
the mix holds the sources in nearly the right shares, and the whole mix holds them exactly.  A
source's own documents are shuffled, laid end to end, as often as its target asks, and cut into
blocks; its first slot takes the first block, and so on.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import fresh, running_total
from tarmac.session import stage

#: Words of a slot, and how often a mix takes a document at most.
SLOT_WORDS = 2_048
MOST_PASSES = 3
#: Slots that one row of the schedule is spread out to at a time.
SLOTS_AT_ONCE = 10_000


@dataclass(frozen=True)
class Mix:
    """``rows``: the documents with ``mix_row`` (a row number), ``source_size`` and ``target`` (of the
    source); ``pieces``: what each ``slot`` takes of them, as words ``begin`` to ``end`` of ``mix_row``."""

    rows: DataFrame
    pieces: DataFrame


def share_out(sources: DataFrame, passes: int = MOST_PASSES) -> DataFrame:
    """Adds ``target`` to each of ``sources`` (size, weight): its part, by weight, of all sizes together.

    No target exceeds ``passes`` times the source's size; what is over goes to the others by weight.
    Each turn is one aggregate, however many sources there are.
    """
    limit, level = F.col("size") * passes, 0.0
    while True:
        full = F.col("weight") * F.lit(level) > limit
        left, weight = sources.agg(F.sum("size") - F.coalesce(F.sum(F.when(full, limit)), F.lit(0)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = float(left) / float(weight) if left and weight else 0.0
        if higher <= level:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit).cast("double"))
        level = higher


def _reversed(number: Column, bits: int) -> Column:
    return F.conv(F.reverse(F.lpad(F.bin(number), bits, "0")), 2, 10).cast("long")


def mix(docs: DataFrame, weights: DataFrame, key: str, size: str = "size", slot_words: int = SLOT_WORDS, passes: int = MOST_PASSES) -> Mix:
    """Schedules the ``size`` words of each row of ``docs`` by ``source``, weighted by ``weights`` (source, weight).

    Null is a source too.  Rows of sources without a weight are left out.  ``key`` decides the
    shuffle, so that every run takes the same words; rows with equal keys come in any order.
    """
    docs = docs.drop("source_size", "target", "mix_row").withColumn("mix_row", F.monotonically_increasing_id())
    begin, shuffled = fresh(docs, "begin"), fresh(docs, "shuffled")
    placed = running_total(docs.withColumn(shuffled, F.xxhash64(key)), ["source"], [shuffled, key], F.col(size), begin, "source_size")
    placed = stage(placed.drop(shuffled), "mix-rows")
    sizes = placed.groupBy("source").agg(F.max("source_size").alias("size"))
    named = weights.select(F.col("source").alias("weighted"), "weight")
    sources = share_out(stage(sizes.join(named, F.col("source").eqNullSafe(F.col("weighted"))).drop("weighted"), "mix-sources"), passes)
    sources = sources.withColumn("words", F.round("target").cast("long")).withColumn("slots", F.ceil(F.col("words") / slot_words))
    sources = stage(running_total(sources, [], ["source"], F.col("slots"), "number", "all_slots"), "mix-shares")

    known = sources.select(F.col("source").alias("of"), "target", "words", "number")
    rows = placed.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    # the source's documents once more for every pass, cut where a slot ends
    start, end = F.col("pass") * F.col("source_size") + F.col(begin), F.col("pass") * F.col("source_size") + F.col(begin) + F.col(size)
    passed = rows.filter(F.col(size) > 0).select("*", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("pass"))
    passed = passed.select("mix_row", "number", start.alias("start"), F.least(end, "words").alias("stop")).filter("start < stop")
    cut = passed.select("*", F.explode(F.sequence(F.floor(F.col("start") / slot_words), F.floor((F.col("stop") - 1) / slot_words))).alias("rank"))
    low, high = F.greatest(F.col("start"), F.col("rank") * slot_words), F.least(F.col("stop"), (F.col("rank") + 1) * slot_words)
    blocks = cut.select("mix_row", "start", "number", "rank", low.alias("low"), high.alias("high"))

    slots = _slots(sources)
    within = lambda place: (F.col(place) - F.col("start")).cast("long")
    pieces = blocks.join(slots, ["number", "rank"]).select("slot", "mix_row", within("low").alias("begin"), within("high").alias("end"))
    return Mix(rows.drop("words", "number", begin), pieces)


def _slots(sources: DataFrame) -> DataFrame:
    """Every ``slot`` with its source's ``number`` and its ``rank`` among the source's slots."""
    total = sources.agg(F.max("all_slots")).first()[0] or 0
    bits = max(1, math.ceil(math.log2(max(1, total))))
    parts = sources.filter("slots > 0").select("number", "slots", F.explode(F.sequence(F.lit(0), F.col("slots") - 1, F.lit(SLOTS_AT_ONCE))).alias("first"))
    last = F.least(F.col("first") + SLOTS_AT_ONCE, "slots") - 1
    points = parts.repartition("number", "first").select("number", F.explode(F.sequence("first", last)).alias("i"))
    slots = points.select("number", _reversed(F.col("number") + F.col("i"), bits).alias("slot"))
    return running_total(slots, ["number"], ["slot"], F.lit(1), "rank", "slots").drop("slots")
