"""Lenient number conversions used when typing raw columns.

Every conversion maps NaN to NULL (pandas treats NaN as missing, Spark as a value)
and never raises: unreadable text, fractional periods and counts that do not fit
in 64 bits become NULL whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, NumericType, StringType

from tarmac.functions.text import NUMBER_PATTERN, ustrip


def nan_to_null(c: Column, dtype: DataType) -> Column:
    """NULL in place of NaN for floating columns; other columns unchanged."""
    if isinstance(dtype, FractionalType):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def numeric_value(c: Column, dtype: DataType) -> Column:
    """The column as a double: numbers as they are (NaN as NULL), text only when it
    is a plain decimal number after stripping white space, anything else NULL."""
    if isinstance(dtype, NumericType):
        return nan_to_null(c, dtype).cast("double")
    if isinstance(dtype, StringType):
        s = ustrip(c)
        return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.lit(None).cast("double")


def to_count(c: Column, dtype: DataType) -> Column:
    """An integer count: rounded half to even (``round`` would round half up), then bigint."""
    if isinstance(dtype, NumericType) and not isinstance(dtype, FractionalType):
        return c.cast("bigint")
    return F.rint(numeric_value(c, dtype)).try_cast("bigint")


def to_delay(c: Column, dtype: DataType) -> Column:
    """Delay minutes as a double."""
    return numeric_value(c, dtype)


def to_period(c: Column, dtype: DataType) -> Column:
    """A year or month as bigint; a value that is not a whole number becomes NULL.

    A direct cast of the text '2020.0' to bigint would fail, so text goes through double.
    """
    if isinstance(dtype, NumericType) and not isinstance(dtype, FractionalType):
        return c.cast("bigint")
    d = numeric_value(c, dtype)
    return F.when(d == F.floor(d), d.try_cast("bigint"))
