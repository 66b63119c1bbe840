"""Cleaning operators: header names, empty columns, duplicates, typing, repair, normalising.

Each operator is a plain DataFrame function; ``tarmac.plans.silver`` chains them in
the order that the raw-to-silver cleaning requires (the order changes results:
deduplication sees values as read, rounding happens before the negative check,
filled zeros enter the quartiles).
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tarmac import schema
from tarmac.functions import nan_to_null, standard_name, to_count, to_delay, to_period, ustrip
from tarmac.operators.repeats import split_by_sharing


def quoted(name: str) -> Column:
    """A column by its exact name, even one holding dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space around column names and change nothing else."""
    return df.toDF(*[c.strip() for c in df.columns])


def standardize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its standard snake-case name.

    Raises ``ValueError`` when two names standardize alike or one becomes empty,
    instead of silently producing an unusable schema.
    """
    new = [standard_name(c) for c in df.columns]
    bad = [c for c, n in zip(df.columns, new) if not n]
    dup = [n for n, k in Counter(new).items() if k > 1]
    if bad or dup:
        raise ValueError(f"header names vanish {bad} or collide {dup} after standardizing")
    return df.toDF(*new)


def numeric_columns(df: DataFrame) -> list[str]:
    """Numeric columns in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def categorical_columns(df: DataFrame) -> list[str]:
    """Text columns in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Only the numeric or only the categorical (text) columns, in schema order."""
    cols = numeric_columns(df) if kind == "numeric" else categorical_columns(df)
    return df.select(*[quoted(c) for c in cols])


def nan_as_null(df: DataFrame) -> DataFrame:
    """NaN in floating columns becomes NULL; every operator reads NaN as missing."""
    return df.select(
        *[nan_to_null(quoted(f.name), f.dataType).alias(f.name) for f in df.schema.fields]
    )


def non_null_counts(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and, per column, its number of non-null values (NaN counts as null)."""
    return nan_as_null(df).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(quoted(c)).alias(c) for c in df.columns],
    )


def empty_columns(df: DataFrame) -> list[str]:
    """Names of the columns holding no value in any row, from one aggregate.

    Blank text is a value, not NULL.  With zero rows nothing counts as empty, so an
    empty input keeps its schema.
    """
    row = non_null_counts(df).first()
    if row["__rows"] == 0:
        return []
    return [c for c in df.columns if row[c] == 0]


def drop_empty_columns(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Drop the empty columns and return their names."""
    empty = empty_columns(df)
    return df.drop(*empty), empty


def count_copies(df: DataFrame, copies: str = "copies", nan_is_null: bool = False) -> DataFrame:
    """One row per distinct row, with the number of input rows equal to it.

    Rows compare on every column exactly as read: NULLs equal each other, NaN
    equals NaN, text must match exactly (``nan_is_null`` first turns NaN into
    NULL, for cleaners that treat NaN as missing).  Rows that no other may equal
    stay where they are; only the rest are shuffled whole.  There, map-side partial
    aggregation collapses repeated rows first, so a row repeated millions of
    times costs one record per input partition, not a hot reducer.
    ``df`` is read three times: stage an expensive one first.
    """
    if nan_is_null:
        df = nan_as_null(df)
    df = _one_zero(df)
    cols = [quoted(c) for c in df.columns]
    alone, rest = split_by_sharing(df, cols)
    return alone.withColumn(copies, F.lit(1).cast("bigint")).unionAll(rest.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies)))


def _one_zero(df: DataFrame) -> DataFrame:
    """Negative zero becomes zero in floating columns, as in the keys of a grouping."""
    return df.select(*[(quoted(f.name) + F.lit(0).cast(f.dataType)).alias(f.name) if isinstance(f.dataType, (DoubleType, FloatType))
                       else quoted(f.name) for f in df.schema.fields])


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows equal in every column (NaN as NULL)."""
    return count_copies(df, "__copies", nan_is_null=True).drop("__copies")


def typed_column(name: str, dtype) -> Column | None:
    """The cast rule for one column by name, or None when the name has no rule."""
    c = quoted(name)
    if name in schema.PERIOD_COLUMNS:
        return to_period(c, dtype)
    if schema.is_count_column(name):
        return to_count(c, dtype)
    if schema.is_delay_column(name):
        return to_delay(c, dtype)
    return None


def cast_types(df: DataFrame) -> DataFrame:
    """Type periods and counts as bigint and delays as double; other columns pass through.

    Text becomes a number only when it is a plain decimal, counts are rounded
    half to even, and nothing raises: what cannot be typed becomes NULL.
    """
    out = []
    for f in df.schema.fields:
        t = typed_column(f.name, f.dataType)
        out.append((t if t is not None else nan_to_null(quoted(f.name), f.dataType)).alias(f.name))
    return df.select(*out)


def repair_columns(df: DataFrame) -> list[str]:
    """Numeric columns whose names put them under the null-fill and clamp rules."""
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and schema.is_repair_column(f.name)
    ]


def _zero(dtype) -> Column:
    return F.lit(0).cast(dtype)


def fill_null_measures(df: DataFrame) -> DataFrame:
    """NULL (and NaN) becomes 0 in every repair-rule column."""
    cols = set(repair_columns(df))
    return df.select(*[
        F.coalesce(nan_to_null(quoted(f.name), f.dataType), _zero(f.dataType)).alias(f.name)
        if f.name in cols else quoted(f.name)
        for f in df.schema.fields
    ])


def clamp_negatives(df: DataFrame) -> DataFrame:
    """Negative values become 0 in every repair-rule column; NULL stays NULL."""
    cols = set(repair_columns(df))
    return df.select(*[
        F.when(quoted(f.name) < 0, _zero(f.dataType)).otherwise(quoted(f.name)).alias(f.name)
        if f.name in cols else quoted(f.name)
        for f in df.schema.fields
    ])


def _map_columns(df: DataFrame, names, fn) -> DataFrame:
    return df.select(*[fn(quoted(f.name)).alias(f.name) if f.name in names else quoted(f.name)
                       for f in df.schema.fields])


def upper_codes(df: DataFrame, null_as_text: bool = False) -> DataFrame:
    """Codes as text, stripped of Unicode white space and upper-cased; NULL stays NULL
    (``null_as_text=True`` writes 'NAN', as a text-casting cleaner would)."""
    def fn(c):
        v = F.upper(ustrip(c.cast("string")))
        return F.coalesce(v, F.lit("NAN")) if null_as_text else v
    return _map_columns(df, schema.CODE_COLUMNS, fn)


def trim_names(df: DataFrame, null_as_text: bool = False) -> DataFrame:
    """Names as text, stripped of Unicode white space, case kept; NULL stays NULL
    (``null_as_text=True`` writes 'nan')."""
    def fn(c):
        v = ustrip(c.cast("string"))
        return F.coalesce(v, F.lit("nan")) if null_as_text else v
    return _map_columns(df, schema.NAME_COLUMNS, fn)


def normalize_codes(df: DataFrame, null_as_text: bool = False) -> DataFrame:
    """Codes stripped and upper-cased, names stripped: both categorical normalizations."""
    return trim_names(upper_codes(df, null_as_text), null_as_text)


def period_date(year: Column, month: Column, lenient: bool = False) -> Column:
    """First day of the month; NULL or an invalid period raises unless ``lenient``.

    The year is taken literally (year 20 is 0020) and the check does not depend
    on the session's ANSI mode.
    """
    valid = year.isNotNull() & month.isNotNull() & year.between(1, 9999) & month.between(1, 12)
    date = F.make_date(year.cast("int"), month.cast("int"), F.lit(1))
    if lenient:
        return F.when(valid, date)
    return F.when(valid, date).otherwise(
        F.raise_error(F.concat(
            F.lit("invalid reporting period year="), F.coalesce(year.cast("string"), F.lit("NULL")),
            F.lit(" month="), F.coalesce(month.cast("string"), F.lit("NULL")),
        )).cast("date")
    )


def derive_period_date(df: DataFrame, lenient: bool = False, name: str = "flight_date") -> DataFrame:
    """Add the first day of the reporting month, keeping ``year`` and ``month``."""
    return df.withColumn(name, period_date(F.col("year"), F.col("month"), lenient))


def outlier_flag(c: Column, lower: float | None, upper: float | None) -> Column:
    """1 when the value lies strictly outside [lower, upper], 0 inside, NULL when NULL."""
    if lower is None or upper is None:
        return F.when(c.isNotNull(), F.lit(0).cast("bigint"))
    return ((c < F.lit(lower)) | (c > F.lit(upper))).cast("bigint")
