"""Building blocks of the DuckDB reference SQL that tests compare the jobs with.

The statements run over the input tables registered as views under their own
names.  ``SILVER_SQL`` states the raw-to-silver result for tables whose
``unnamed_21`` column is empty (the delivered files always end with that empty
field) and is embedded as a CTE by the reference SQL of the reports.
"""

from __future__ import annotations

from tarmac import schema

# RE2 spelling of the white-space class that tarmac.functions.text strips.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NUMBER_RE2 = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def ustrip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def nan_null(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


def text_number(expr: str) -> str:
    s = ustrip(expr)
    return f"CASE WHEN regexp_full_match({s}, '{NUMBER_RE2}') THEN TRY_CAST({s} AS DOUBLE) END"


def _raw_select() -> str:
    cols = []
    for c in schema.RAW_COLUMNS:
        if c in ("year", "month", "carrier", "carrier_name", "airport", "airport_name", "arr_cancelled"):
            cols.append(c)
        else:
            cols.append(f"{nan_null(c)} AS {c}")
    return ", ".join(cols)


def _typed_select() -> str:
    cols = ["year", "month", "carrier", "carrier_name", "airport", "airport_name"]
    for c in schema.COUNT_COLUMNS:
        src = text_number(c) if c == "arr_cancelled" else c
        cols.append(f"TRY_CAST(round_even({src}, 0) AS BIGINT) AS {c}")
    cols += list(schema.DELAY_COLUMNS)
    return ", ".join(cols)


def _repaired_select() -> str:
    cols = ["year", "month", "carrier", "carrier_name", "airport", "airport_name"]
    for c in schema.MEASURE_COLUMNS:
        zero = "0" if c in schema.COUNT_COLUMNS else "0.0"
        cols.append(f"CASE WHEN COALESCE({c}, {zero}) < 0 THEN {zero} ELSE COALESCE({c}, {zero}) END AS {c}")
    return ", ".join(cols)


def _silver_select() -> str:
    cols = [
        "year", "month", f"upper({ustrip('carrier')}) AS carrier", f"{ustrip('carrier_name')} AS carrier_name",
        f"upper({ustrip('airport')}) AS airport", f"{ustrip('airport_name')} AS airport_name",
        *schema.MEASURE_COLUMNS,
        "CAST(CASE WHEN arr_delay < q1 - 1.5 * (q3 - q1) OR arr_delay > q3 + 1.5 * (q3 - q1) "
        "THEN 1 ELSE 0 END AS BIGINT) AS is_outlier_arr_delay",
        "make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1) AS flight_date",
    ]
    return ", ".join(cols)


def cleaning_ctes(source: str = "delay_stats") -> str:
    """CTEs ``raw_nan``, ``dedup``, ``typed`` and ``repaired`` of the cleaning, for audits."""
    return f"""
WITH raw_nan AS (SELECT {_raw_select()} FROM {source}),
dedup AS (SELECT DISTINCT * FROM raw_nan),
typed AS (SELECT {_typed_select()} FROM dedup),
repaired AS (SELECT {_repaired_select()} FROM typed)
"""


def silver_sql(source: str = "delay_stats") -> str:
    """A SELECT giving the silver rows of ``source`` (a table or CTE name)."""
    return f"""
WITH raw_nan AS (SELECT {_raw_select()} FROM {source}),
dedup AS (SELECT DISTINCT * FROM raw_nan),
typed AS (SELECT {_typed_select()} FROM dedup),
repaired AS (SELECT {_repaired_select()} FROM typed),
fences AS (SELECT quantile_cont(arr_delay, 0.25) AS q1, quantile_cont(arr_delay, 0.75) AS q3 FROM repaired)
SELECT {_silver_select()} FROM repaired, fences
"""


SILVER_SQL = silver_sql()


def with_silver(select: str, source: str = "delay_stats") -> str:
    """``select`` run over a CTE named ``silver`` holding the silver rows."""
    return f"WITH silver AS ({silver_sql(source)})\n{select}"
