"""Data-quality checks: conflicting keys and names, sum mismatches, unknown codes,
unreadable counts, manifest agreement, delivery periods and revisions.

Each check is a filter or a grouped aggregate; repeated rows are pre-aggregated
(map-side) before any shuffle on a key, so one hot key or one huge file does not
sit whole in one task.  Joins against the per-file manifest or the reference lists
are plain equi-joins: Spark broadcasts a side only when its measured size is under
the broadcast threshold, and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import schema
from tarmac.functions import is_number_text, ustrip
from tarmac.operators.clean import nan_as_null, period_date, quoted
from tarmac.operators.repeats import split_by_sharing
from tarmac.session import stage


def normalized_code(c: Column) -> Column:
    """A code as the cleaning writes it: stripped of Unicode white space, upper-cased."""
    return F.upper(ustrip(c))


def key_conflicts(silver: DataFrame, key: list[str]) -> DataFrame:
    """Keys occurring more than once, with their row count and distinct-row count."""
    cols = [quoted(c) for c in silver.columns]
    distinct = silver.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return (distinct.groupBy(*key).agg(F.sum("__n").cast("bigint").alias("n_rows"),
                                        F.count(F.lit(1)).alias("n_distinct"))
            .where(F.col("n_rows") >= 2))


def sum_mismatch(silver: DataFrame, total: str, parts: list[str], tolerance: float = 0.5) -> DataFrame:
    """Rows whose total disagrees with the sum of its parts by more than ``tolerance``."""
    cause_sum = sum((F.col(p) for p in parts[1:]), F.col(parts[0]))
    return (silver.select("year", "month", "carrier", "airport", total, cause_sum.alias("cause_sum"))
            .withColumn("difference", F.col(total) - F.col("cause_sum"))
            .where(F.abs("difference") > tolerance))


def code_name_conflicts(silver: DataFrame, kinds: dict[str, tuple[str, str]]) -> DataFrame:
    """Codes reported with two or more distinct names in one month; names sorted by code point."""
    parts = []
    for kind, (code, name) in kinds.items():
        d = (silver.where(F.col(code).isNotNull() & F.col(name).isNotNull())
             .select(F.col(code).alias("code"), "year", "month", F.col(name).alias("name")).distinct())
        parts.append(d.groupBy("code", "year", "month").agg(F.array_sort(F.collect_list("name")).alias("names"))
                     .where(F.size("names") >= 2).select(F.lit(kind).alias("kind"), "code", "year", "month", "names"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unknown_codes(silver: DataFrame, kind: str, code: str, reference: DataFrame, ref_code: str) -> DataFrame:
    """Codes with no entry in the reference list (NULL codes never match), with row counts."""
    counts = silver.groupBy(F.col(code).alias("code")).agg(F.count(F.lit(1)).alias("n_rows"))
    ref = reference.select(normalized_code(F.col(ref_code)).alias("__ref")).distinct()
    missing = counts.join(ref, counts["code"] == ref["__ref"], "left_anti")
    return missing.select(F.lit(kind).alias("kind"), "code", "n_rows")


def unreadable_counts(raw: DataFrame, column: str) -> DataFrame:
    """Raw rows whose text count column holds something other than a plain number."""
    c = F.col(column)
    return raw.where(c.isNotNull() & ~is_number_text(c)).select(
        "file_id", "year", "month", "carrier", "airport", c.alias("raw_value"))


def name_mismatch(silver: DataFrame, carriers: DataFrame) -> DataFrame:
    """Reported carrier names against the reference name valid for that code and month.

    Rows are first collapsed to (code, name, month); the reference list of names
    over time is a small fixed table, broadcast for the range join on validity dates.
    """
    reported = (silver.where(F.col("carrier").isNotNull() & F.col("carrier_name").isNotNull())
                .groupBy("carrier", "carrier_name", "flight_date").agg(F.count(F.lit(1)).alias("n")))
    ref = carriers.select(normalized_code(F.col("carrier")).alias("__code"), F.col("carrier_name").alias("__name"),
                          "valid_from", "valid_to")
    cond = ((reported["carrier"] == ref["__code"]) & (ref["valid_from"] <= reported["flight_date"])
            & (ref["valid_to"].isNull() | (reported["flight_date"] < ref["valid_to"])))
    j = reported.join(ref, cond, "left")
    return (j.where(F.col("__name").isNull() | (F.col("carrier_name") != F.col("__name")))
            .groupBy("carrier", F.col("carrier_name").alias("reported_name"), F.col("__name").alias("expected_name"))
            .agg(F.sum("n").cast("bigint").alias("n_rows")))


def manifest_orphans(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Findings where delivered rows and the file manifest disagree."""
    per_file = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows"))
    ids = files.select(F.col("file_id").alias("__id"))
    no_manifest = per_file.join(ids, per_file["file_id"] == ids["__id"], "left_anti").select(
        "file_id", F.lit("rows_without_manifest").alias("issue"), "n_rows")
    no_rows = files.select("file_id").join(per_file.select("file_id"), "file_id", "left_anti").select(
        "file_id", F.lit("manifest_without_rows").alias("issue"), F.lit(0).cast("bigint").alias("n_rows"))
    sup = files.where(F.col("supersedes").isNotNull()).select(F.col("supersedes").alias("file_id")).distinct()
    unknown = sup.join(ids, sup["file_id"] == ids["__id"], "left_anti").select(
        "file_id", F.lit("unknown_superseded").alias("issue"), F.lit(0).cast("bigint").alias("n_rows"))
    return no_manifest.unionByName(no_rows).unionByName(unknown)


def with_manifest(rows: DataFrame, files: DataFrame, cols: list[str]) -> DataFrame:
    """Rows joined to their manifest entry; rows of unknown files are left out."""
    f = files.select(F.col("file_id").alias("__fid"), *cols)
    return rows.join(f, rows["file_id"] == f["__fid"], "inner").drop("__fid")


def outside_period(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows whose reporting month lies outside their file's declared period."""
    j = with_manifest(rows, files, ["period_start", "period_end"])
    d = period_date(F.col("year"), F.col("month"), lenient=True)
    return j.where(d.isNull() | (d < F.col("period_start")) | (d > F.col("period_end"))).select(
        "file_id", "year", "month", "carrier", "airport", "period_start", "period_end")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def late_files(files: DataFrame, max_lag_days: int = 60) -> DataFrame:
    """Files that arrived more than ``max_lag_days`` after the end of their period."""
    lag = F.datediff(utc_date(F.col("received_at")), F.col("period_end")).cast("bigint")
    return files.select("file_id", "file_name", "period_end", "received_at", lag.alias("lag_days"),
                        F.col("supersedes").isNotNull().alias("is_revision")).where(F.col("lag_days") > max_lag_days)


def normalized_key(df: DataFrame) -> list[Column]:
    return [F.col("year"), F.col("month"), normalized_code(F.col("carrier")).alias("carrier"),
            normalized_code(F.col("airport")).alias("airport")]


def revision_changes(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Natural keys delivered by two or more files: first and last file, and whether
    the re-delivered measures changed."""
    j = with_manifest(nan_as_null(rows), files, ["received_at"])
    keyed = j.select(*normalized_key(j), "file_id", "received_at", *schema.MEASURE_COLUMNS)
    key = list(schema.NATURAL_KEY)
    measures = F.struct(*schema.MEASURE_COLUMNS)
    per_file = keyed.groupBy(*key, "file_id", "received_at").agg(F.min(measures).alias("low"), F.max(measures).alias("high"))
    order = F.struct("received_at", "file_id")
    per_key = per_file.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.min(order).getField("file_id").alias("first_file_id"),
        F.max(order).getField("file_id").alias("last_file_id"),
        (~F.min("low").eqNullSafe(F.max("high"))).alias("changed"))
    return per_key.where(F.col("n_files") >= 2)


def latest_delivery(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of each natural key's most recently received file (ties: larger file id).

    Rows of keys that one file alone delivers are all kept where they are.  For the
    others, the winner per key is a grouped max (partial aggregation, so a hot key
    costs one record per partition), then joined back on key and file.
    """
    j = with_manifest(rows, files, ["received_at"])
    one_file, several = split_by_sharing(j, normalized_key(j), F.col("file_id"))
    keyed = several.select("*", *[c.alias(f"__k{i}") for i, c in enumerate(normalized_key(several))])
    kcols = [f"__k{i}" for i in range(4)]
    win = keyed.groupBy(*kcols).agg(F.max(F.struct("received_at", "file_id")).getField("file_id").alias("__win"))
    w = win.select(*[F.col(k).alias(f"{k}w") for k in kcols], "__win")
    cond = [keyed[k].eqNullSafe(w[f"{k}w"]) for k in kcols] + [keyed["file_id"] == w["__win"]]
    kept = keyed.join(w, cond, "left_semi").drop(*kcols)
    return stage(one_file.unionByName(kept).drop("received_at"), "latest-delivery")
