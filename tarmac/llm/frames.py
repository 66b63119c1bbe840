"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import stage

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def fresh(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it.

    Inside a lambda an outer expression is otherwise computed again for each element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def whole(text: Column) -> Column:
    """The text, null as the empty text."""
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Words of a non-null text in order."""
    return F.array_remove(F.split(text, BLANKS), "")


def held_out(key: Column, folds: int) -> Column:
    """Whether a row belongs to the held-out fold, by the checksum of its key's text.

    A null key counts as the empty text.
    """
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds == 2


def bounded_labels(labels: DataFrame, key: str, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled keys, chosen by hash so that every run takes the same ones.

    Rows without key or label are left out; a key labelled twice counts once, by its
    smallest label.  The result has the columns ``key`` and ``label``.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    return known.groupBy("key").agg(F.min("label").alias("label")).orderBy(F.xxhash64("key"), "key").limit(rows)


def running_total(rows: DataFrame, group: list[str], order: list[str], amount: Column, before: str, total: str) -> DataFrame:
    """Adds ``before``, the sum of ``amount`` over the rows ahead in the same group, and ``total``, the group's sum.

    Groups may be of any size: rows are dealt out in order, each part adds up its own and a
    part's start comes from the sums of the parts ahead.  Null group values form one group.
    ``order`` should tell rows apart; equal ones come in any order.  The rows are stored once.
    """
    part, value, offset = fresh(rows, "part"), fresh(rows, "amount"), fresh(rows, "offset")
    dealt = rows.withColumn(value, amount.cast("long")).repartitionByRange(*group, *order)
    spread = stage(dealt.withColumn(part, F.spark_partition_id()), "in-order")
    sums = spread.groupBy(part, *group).agg(F.sum(value).alias(offset))
    whole_group = Window.partitionBy(*group)
    ahead = (Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col(part).alias("of_part"), *[F.col(g).alias(f"of_{g}") for g in group],
        F.coalesce(F.sum(offset).over(whole_group.orderBy(part).rowsBetween(*ahead)), F.lit(0)).alias(offset),
        F.sum(offset).over(whole_group).alias(total),
    )
    starts = stage(starts, "part-starts")
    same = [F.col(part) == F.col("of_part"), *[F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in group]]
    inside = Window.partitionBy(part, *group).orderBy(*order).rowsBetween(*ahead)
    joined = spread.join(starts, same)
    return joined.withColumn(before, F.col(offset) + F.coalesce(F.sum(value).over(inside), F.lit(0))).select(*rows.columns, before, total)
