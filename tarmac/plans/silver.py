"""The raw-to-silver cleaning of monthly on-time rows, with its audit.

Order matters and is kept exactly: standardize names, drop empty columns, drop
duplicate rows (values as read), type, fill nulls, clamp negatives, flag
outliers of ``arr_delay`` on the repaired values, normalize codes and names, add
the period date.

Plan at scale: the raw scan feeds one deduplicating aggregate (map-side combine,
so hot duplicate groups collapse before the shuffle) which is staged once as
Parquet.  One aggregate over the staged rows gives the empty-column check and
every audit count; the quartiles read only ``arr_delay`` from the staged rows;
the silver rows are a single projection over them with the fences as literals.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import schema
from tarmac.operators import clean
from tarmac.operators.clean import quoted
from tarmac.operators.quantiles import exact_quantiles
from tarmac.session import stage


@dataclass
class Fences:
    """Interquartile fences of one column."""

    q1: float | None
    q3: float | None
    multiplier: float = schema.IQR_MULTIPLIER

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - self.multiplier * self.iqr

    @property
    def upper(self) -> float | None:
        return None if self.q1 is None else self.q3 + self.multiplier * self.iqr


@dataclass
class SilverRun:
    """The silver rows of one run and what the cleaning changed."""

    silver: DataFrame
    rows_in: int
    rows_out: int
    columns_in: int
    dropped: list[str]
    filled: dict[str, int]
    clamped: dict[str, int]
    fences: Fences | None
    outlier_column: str = schema.OUTLIER_COLUMN
    _outliers: int | None = field(default=None, repr=False)

    @property
    def outliers(self) -> int:
        """Rows flagged as outliers (one extra pass over the flag column, on demand)."""
        if self._outliers is None:
            flag = f"is_outlier_{self.outlier_column}"
            if flag not in self.silver.columns:
                self._outliers = 0
            else:
                self._outliers = self.silver.agg(F.coalesce(F.sum(flag), F.lit(0))).first()[0]
        return self._outliers

    def summary(self) -> list[tuple[str, int]]:
        """The nine run metrics, in report order."""
        return [
            ("rows_in", self.rows_in),
            ("rows_out", self.rows_out),
            ("duplicates_removed", self.rows_in - self.rows_out),
            ("columns_in", self.columns_in),
            ("columns_out", len(self.silver.columns)),
            ("columns_dropped", len(self.dropped)),
            ("outliers", int(self.outliers)),
            ("columns_null_filled", sum(1 for v in self.filled.values() if v > 0)),
            ("columns_negative_fixed", sum(1 for v in self.clamped.values() if v > 0)),
        ]

    def by_column(self) -> list[tuple[str, str, int]]:
        """Per column: dropped (affected = the rows remaining), filled and clamped counts."""
        rows = [("dropped", c, self.rows_out) for c in self.dropped]
        rows += [("filled", c, n) for c, n in self.filled.items() if n > 0]
        rows += [("clamped", c, n) for c, n in self.clamped.items() if n > 0]
        return rows


def repaired_frame(df: DataFrame) -> DataFrame:
    """Nulls filled, then negatives clamped, in the repair-rule columns."""
    return clean.clamp_negatives(clean.fill_null_measures(df))


def finish(df: DataFrame, fences: Fences | None, outlier_column: str,
           null_as_text: bool = False, lenient_dates: bool = False) -> DataFrame:
    """Flag outliers, normalize codes and names, add the period date."""
    if outlier_column in df.columns:
        df = df.withColumn(f"is_outlier_{outlier_column}",
                           clean.outlier_flag(quoted(outlier_column), fences.lower, fences.upper))
    df = clean.normalize_codes(df, null_as_text=null_as_text)
    return clean.derive_period_date(df, lenient=lenient_dates)


def raw_to_silver(
    raw: DataFrame,
    outlier_column: str = schema.OUTLIER_COLUMN,
    multiplier: float = schema.IQR_MULTIPLIER,
    standardize: bool = True,
    null_as_text: bool = False,
    lenient_dates: bool = False,
) -> SilverRun:
    """Clean a raw on-time table into silver rows and audit what changed."""
    if standardize:
        raw = clean.standardize_headers(raw)
    columns_in = len(raw.columns)
    deduped = stage(clean.count_copies(raw, copies="__copies", nan_is_null=True), "silver-dedup")
    data_fields = [f for f in deduped.schema.fields if f.name != "__copies"]
    typed = clean.cast_types(deduped.drop("__copies"))
    measured = clean.repair_columns(typed)

    # One aggregate: row counts, empty columns (as read) and every repair count (as typed).
    nn = [F.count(quoted(f.name)).alias(f"nn:{f.name}") for f in data_fields]
    typed_cols = {f.name: clean.typed_column(f.name, f.dataType) for f in data_fields}
    repair = []
    for c in measured:
        t = typed_cols[c]
        repair += [F.count_if(t.isNull()).alias(f"filled:{c}"), F.count_if(t < 0).alias(f"clamped:{c}")]
    # Range of the repaired outlier column, for the quantile search (saves it a pass).
    spread = []
    if outlier_column in typed_cols:
        t = typed_cols[outlier_column]
        r = F.when(F.coalesce(t, F.lit(0)) < 0, F.lit(0)).otherwise(F.coalesce(t, F.lit(0))).cast("double")
        spread = [F.count(r).alias("q:n"), F.min(r).alias("q:min"), F.max(r).alias("q:max")]
    row = deduped.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).alias("rows_in"),
        F.count(F.lit(1)).alias("rows_out"),
        *nn, *repair, *spread,
    ).first()
    rows_out = row["rows_out"]
    dropped = [f.name for f in data_fields if rows_out > 0 and row[f"nn:{f.name}"] == 0]
    kept = [c for c in measured if c not in dropped]
    filled = {c: row[f"filled:{c}"] for c in kept}
    clamped = {c: row[f"clamped:{c}"] for c in kept}

    cleaned = repaired_frame(typed.drop(*dropped))
    fences = None
    if outlier_column in cleaned.columns:
        # The input is a projection of staged rows: cheap to re-read, so not staged again.
        q = exact_quantiles(cleaned, outlier_column, [0.25, 0.75], ["q1", "q3"], stage_input=False,
                            known=(row["q:n"], row["q:min"], row["q:max"])).first()
        fences = Fences(q["q1"], q["q3"], multiplier)
    silver = finish(cleaned, fences, outlier_column, null_as_text, lenient_dates)
    return SilverRun(
        silver=silver, rows_in=row["rows_in"], rows_out=rows_out, columns_in=columns_in,
        dropped=dropped, filled=filled, clamped=clamped, fences=fences,
        outlier_column=outlier_column,
    )


def clean_rows(raw: DataFrame, standardize: bool = True) -> DataFrame:
    """Silver rows without the outlier flag, as one lazy plan with no action.

    For reports that aggregate silver measures: it deduplicates, types, repairs
    and normalizes exactly as ``raw_to_silver`` does, but needs neither the
    empty-column check nor the quartile passes.  Columns of the raw table that
    happen to be empty are kept (all NULL) rather than dropped.  The period check
    is kept in every plan (a filter on the date), so an invalid or NULL period
    fails a report just as it fails the silver table, even when the report does
    not select the date.
    """
    if standardize:
        raw = clean.standardize_headers(raw)
    df = repaired_frame(clean.cast_types(clean.drop_duplicate_rows(raw)))
    df = clean.normalize_codes(df)
    df = clean.derive_period_date(df)
    return df.where(F.col("flight_date").isNotNull())


def unfilled_rows(raw: DataFrame) -> DataFrame:
    """Rows as `clean_rows` gives them, but with missing measures left NULL."""
    df = clean.clamp_negatives(clean.cast_types(clean.drop_duplicate_rows(clean.standardize_headers(raw))))
    return clean.derive_period_date(clean.normalize_codes(df)).where(F.col("flight_date").isNotNull())


def clean_each_row(raw: DataFrame) -> DataFrame:
    """Rows typed, repaired, normalized and dated, each by itself: repeated rows stay, none is flagged."""
    df = repaired_frame(clean.cast_types(clean.nan_as_null(raw)))
    return clean.derive_period_date(clean.normalize_codes(df))
