"""Versions of keyed rows: which delivery changed a key's rows, and from when until when they held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.clean import drop_duplicate_rows
from tarmac.operators.repeats import split_by_sharing
from tarmac.session import stage


def _digest(columns: list[str]) -> Column:
    """A digest of a set of distinct rows, the same in any order: their number and the sums of two hashes each."""
    total = lambda *first: F.sum(F.xxhash64(*first, *columns).cast("decimal(38,0)"))
    return F.struct(F.count(F.lit(1)).alias("n"), total().alias("one"), total(F.lit("again")).alias("two"))


def version_history(rows: DataFrame, key: list[str], delivery: str, received: str) -> DataFrame:
    """Each key's versions as rows with ``valid_from`` and ``valid_to`` (exclusive, NULL while current).

    A delivery is the set of distinct rows of one key that share ``delivery`` and its time
    ``received``.  In the order of time, then ``delivery``, one that equals the delivery just
    before it brings no version, while a return to older values does.  Keys compare
    NULL-safely.  Rows of keys delivered once hold from then on and stay where they are; for the
    others, only one digest per delivery is sorted by key, never the rows themselves.
    """
    content = [c for c in rows.columns if c not in (delivery, received)]
    rows = stage(drop_duplicate_rows(stage(rows, "delivered-rows")), "distinct-delivered-rows")
    once, rows = split_by_sharing(rows, [F.col(k) for k in key], F.xxhash64(delivery, received))
    sent = rows.groupBy(*key, delivery, received).agg(_digest(content).alias("digest"))
    in_order = Window.partitionBy(*key).orderBy(received, delivery)
    changed = sent.withColumn("before", F.lag("digest").over(in_order)).where(~F.col("digest").eqNullSafe(F.col("before")))
    versions = changed.withColumn("valid_to", F.lead(received).over(in_order)).select(
        *[F.col(k).alias(f"of_{k}") for k in (*key, delivery)], F.col(received).alias("valid_from"), "valid_to")
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in (*key, delivery)]
    out = [*content, delivery, "valid_from", "valid_to"]
    held = once.withColumns({"valid_from": F.col(received), "valid_to": F.lit(None).cast(once.schema[received].dataType)})
    return held.select(*out).unionByName(rows.join(versions, same).select(*out))
