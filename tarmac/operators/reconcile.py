"""Load checks and merges: compare a new frame with a stored table, and merge by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tarmac import schema
from tarmac.operators.clean import quoted


def row_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source and target row counts, whether they match, and the absolute difference.

    Both sides are counted in one aggregate over a tagged union (no column is read).
    """
    tagged = source.select(F.lit(True).alias("__src")).unionByName(target.select(F.lit(False).alias("__src")))
    counts = tagged.agg(F.count_if(F.col("__src")).alias("source_rows"), F.count_if(~F.col("__src")).alias("target_rows"))
    return counts.select("source_rows", "target_rows",
                         (F.col("source_rows") == F.col("target_rows")).alias("matches"),
                         F.abs(F.col("source_rows") - F.col("target_rows")).alias("difference"))


def column_differences(spark: SparkSession, source_columns: list[str], target_columns: list[str]) -> DataFrame:
    """Every column name of either side with its status; order and type are ignored.

    Built from the two schemas (metadata), not from any row of data.
    """
    src, tgt = list(dict.fromkeys(source_columns)), list(dict.fromkeys(target_columns))
    rows = [(c, "both" if c in tgt else "missing_in_target") for c in src]
    rows += [(c, "extra_in_target") for c in tgt if c not in src]
    out = [(c, s, len(source_columns), len(target_columns)) for c, s in rows]
    return spark.createDataFrame(out, "column_name string, status string, n_source bigint, n_target bigint")


def range_check_columns(df: DataFrame) -> list[str]:
    """The numeric columns whose names put them under the range check."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and schema.is_range_check_column(f.name)]


def measure_ranges(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Minimum and maximum of each range-checked column, one row per column."""
    cols = columns if columns is not None else range_check_columns(df)
    agg = df.agg(*[F.struct(F.lit(c).alias("column_name"), F.min(quoted(c)).cast("bigint").alias("min_value"),
                            F.max(quoted(c)).cast("bigint").alias("max_value")) for c in cols])
    return agg.select(F.explode(F.array(*agg.columns)).alias("e")).select("e.*")


def load_changes(old: DataFrame, new: DataFrame, key: list[str], measures: list[str]) -> DataFrame:
    """Per key, whether a new load adds, removes, changes or keeps it, counted per year.

    A key's content is its set of distinct measure tuples (compared as numbers).
    Both sides are tagged and unioned, and one aggregate over (key, tuple) tells
    which side each distinct tuple is on; no join is needed, NULL keys group
    together, and a repeated tuple costs one record per partition before the
    shuffle.  Per key, a tuple seen on one side only means a change.
    """
    def side(df: DataFrame, is_old: bool) -> DataFrame:
        return df.select(*[quoted(k) for k in key], *[quoted(m).cast("double").alias(m) for m in measures],
                         F.lit(is_old).alias("__old"))

    tuples = side(old, True).unionByName(side(new, False)).groupBy(*key, *measures).agg(
        F.max(F.col("__old").cast("int")).alias("in_old"), F.max((~F.col("__old")).cast("int")).alias("in_new"))
    per_key = tuples.groupBy(*key).agg(
        F.max("in_old").alias("has_old"), F.max("in_new").alias("has_new"),
        F.max((F.col("in_old") != F.col("in_new")).cast("int")).alias("differs"))
    status = (F.when(F.col("has_old") == 0, "added").when(F.col("has_new") == 0, "removed")
              .when(F.col("differs") == 1, "changed").otherwise("unchanged"))
    return per_key.groupBy("year", status.alias("status")).agg(F.count(F.lit(1)).alias("n_keys"))


def mark_replaced(stored: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """``stored`` with ``__hit``, true where ``new`` has a row of the same key (NULL equals NULL).

    Rows marked before are returned as they are: stage them once for both the counts and the merge.
    """
    if "__hit" in stored.columns:
        return stored
    keys = new.select(*[quoted(k).alias(f"__new_{k}") for k in key]).distinct().withColumn("__hit", F.lit(True))
    same = [quoted(k).eqNullSafe(F.col(f"__new_{k}")) for k in key]
    return stored.join(keys, same, "left").select(*[quoted(c) for c in stored.columns], F.coalesce("__hit", F.lit(False)).alias("__hit"))


def upsert_by_key(stored: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Stored rows whose key has no new row, plus every new row, in the stored schema.

    Keys compare exactly and NULL equals NULL, so merging the same rows again changes nothing.
    """
    kept = mark_replaced(stored, new, key).where("NOT __hit").drop("__hit")
    return kept.unionByName(new.select(*[quoted(f.name).cast(f.dataType).alias(f.name) for f in kept.schema.fields]))


def upsert_counts(stored: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """How many stored rows a merge replaces, how many it keeps, and how many it inserts."""
    side = mark_replaced(stored, new, key).select(F.when(F.col("__hit"), "replaced").otherwise("kept").alias("__what"))
    tagged = side.unionByName(new.select(F.lit("inserted").alias("__what")))
    return tagged.agg(*[F.count_if(F.col("__what") == w).alias(f"rows_{w}") for w in ("replaced", "kept", "inserted")])
