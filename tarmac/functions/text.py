"""Text functions: Unicode-aware stripping, missing-value tokens, number syntax, header names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() removes it: ASCII tab to carriage return,
# the four information separators 0x1c-0x1f, space, next line, no-break space,
# ogham space mark, the spaces 0x2000-0x200a, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a Java regular-expression class.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)

# Field values that the CSV reader treats as missing (pandas' default NA tokens),
# besides the empty field.
NA_TOKENS = (
    "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# A number written as text: optional sign, digits with at most one decimal point
# (at least one digit), optional exponent.  Hexadecimal, digit-group commas,
# type suffixes such as "1d" and the words inf/nan are not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def ustrip(c: Column) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL.

    Plain ``trim`` removes only ASCII spaces, leaving tabs and no-break spaces;
    trimming a character set needs no regular expression.
    """
    return F.trim(c, F.lit(WHITESPACE_CHARS))


def na_to_null(c: Column, tokens=NA_TOKENS) -> Column:
    """NULL for an empty field or one of the missing-value tokens, else the text unchanged."""
    return F.when((c == "") | c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def is_number_text(c: Column) -> Column:
    """True when the text, stripped of white space, is a plain decimal number."""
    return ustrip(c).rlike(NUMBER_PATTERN)


def standard_name(raw: str) -> str:
    """Standard column name: strip, lower-case, spaces to ``_``, keep only letters,
    digits and ``_``, collapse ``_`` runs and strip outer ``_``.  Idempotent."""
    name = raw.strip().lower().replace(" ", "_")
    name = "".join(ch for ch in name if ch.isalnum() or ch == "_")
    name = re.sub("_+", "_", name)
    return name.strip("_")


def standard_name_col(raw: Column) -> Column:
    """``standard_name`` as a Spark expression, for header rows held in a DataFrame."""
    name = F.replace(F.lower(ustrip(raw)), F.lit(" "), F.lit("_"))
    name = F.regexp_replace(name, r"[^\p{L}\p{N}_]", "")
    name = F.regexp_replace(name, "_+", "_")
    return F.regexp_replace(name, "^_+|_+$", "")


def trimmed_name_col(raw: Column, position: Column) -> Column:
    """A header's text without white space around it, for header rows held in a DataFrame;
    a header without text is named by its position."""
    name = ustrip(raw)
    return F.when(name == "", F.concat(F.lit("Unnamed: "), position.cast("string"))).otherwise(name)
