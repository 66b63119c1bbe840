"""Column roles of the airline on-time tables, decided by column name.

Three different name rules are in use and stay distinct:

* cast rule: a name *ending with* a count suffix is typed as an integer count,
  one ending with ``_delay`` as delay minutes;
* repair rule: a numeric column whose name *contains* any of the six patterns
  gets nulls filled and negatives clamped;
* range-check rule: a numeric column whose name contains ``_delay``, ``_flights``
  or ``_ct`` has its minimum and maximum checked after a load (only the count
  columns of the silver table end up checked, as their names say).
"""

from __future__ import annotations

# Suffixes that make a column an integer count, in the order the rules list them.
COUNT_SUFFIXES = ("_ct", "_flights", "_cancelled", "_diverted", "_del15")
# Suffixes that make a column delay minutes (a double).
DELAY_SUFFIXES = ("_delay",)
# Substrings that make a numeric column subject to null filling and negative clamping.
REPAIR_PATTERNS = ("_delay", "_ct", "_flights", "_cancelled", "_diverted", "_del15")
# Substrings that make a numeric column subject to the post-load range check.
RANGE_CHECK_PATTERNS = ("_delay", "_flights", "_ct")
# Columns holding codes (stripped and upper-cased) and names (stripped only).
CODE_COLUMNS = ("carrier", "airport")
NAME_COLUMNS = ("carrier_name", "airport_name")
PERIOD_COLUMNS = ("year", "month")
# The measure whose outliers are flagged, and the interquartile multiplier.
OUTLIER_COLUMN = "arr_delay"
IQR_MULTIPLIER = 1.5

# The five delay causes, in the order of the source columns.
CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")

# Column order of a raw on-time table as delivered (without the file id).
RAW_COLUMNS = (
    "year", "month", "carrier", "carrier_name", "airport", "airport_name",
    "arr_flights", "arr_del15", "carrier_ct", "weather_ct", "nas_ct", "security_ct",
    "late_aircraft_ct", "arr_cancelled", "arr_diverted", "arr_delay", "carrier_delay",
    "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay", "unnamed_21",
)
COUNT_COLUMNS = (
    "arr_flights", "arr_del15", "carrier_ct", "weather_ct", "nas_ct", "security_ct",
    "late_aircraft_ct", "arr_cancelled", "arr_diverted",
)
DELAY_COLUMNS = (
    "arr_delay", "carrier_delay", "weather_delay", "nas_delay", "security_delay",
    "late_aircraft_delay",
)
MEASURE_COLUMNS = COUNT_COLUMNS + DELAY_COLUMNS
NATURAL_KEY = ("year", "month", "carrier", "airport")

# Column order and types of the silver table.
SILVER_TYPES = (
    ("year", "bigint"), ("month", "bigint"), ("carrier", "string"), ("carrier_name", "string"),
    ("airport", "string"), ("airport_name", "string"),
    *((c, "bigint") for c in COUNT_COLUMNS),
    *((c, "double") for c in DELAY_COLUMNS),
    ("is_outlier_arr_delay", "bigint"), ("flight_date", "date"),
)
SILVER_COLUMNS = tuple(c for c, _ in SILVER_TYPES)
SILVER_DDL = ", ".join(f"{c} {t}" for c, t in SILVER_TYPES)


def is_count_column(name: str) -> bool:
    return name.endswith(COUNT_SUFFIXES)


def is_delay_column(name: str) -> bool:
    return name.endswith(DELAY_SUFFIXES) and not is_count_column(name)


def is_repair_column(name: str) -> bool:
    return any(p in name for p in REPAIR_PATTERNS)


def is_range_check_column(name: str) -> bool:
    return any(p in name for p in RANGE_CHECK_PATTERNS)
