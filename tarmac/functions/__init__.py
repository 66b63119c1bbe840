"""Scalar Column functions shared by the operators (all JVM-side built-ins)."""

from tarmac.functions.text import (
    NA_TOKENS,
    WHITESPACE_CHARS,
    WHITESPACE_CLASS,
    is_number_text,
    na_to_null,
    standard_name,
    standard_name_col,
    trimmed_name_col,
    ustrip,
)
from tarmac.functions.numeric import (
    nan_to_null,
    numeric_value,
    to_count,
    to_delay,
    to_period,
)
