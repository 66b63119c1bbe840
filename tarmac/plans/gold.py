"""Jobs over delivered revisions: the history of silver, and the star schema behind the dashboard."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema
from tarmac.operators.history import version_history
from tarmac.operators.quality import normalized_code, with_manifest
from tarmac.plans.common import RAW_TABLE
from tarmac.plans.loading import LATEST_REVISION_SILVER_SQL, SILVER_NAMESPACE, latest_revision_silver
from tarmac.plans.reference_sql import ustrip
from tarmac.plans.silver import clean_each_row
from tarmac.session import scratch_dir, stage
from tarmac.sinks import catalog, versioned
from tarmac.sources.tables import load_table

HISTORY_TABLE = "silver_version_history"
HISTORY_COLUMNS = tuple(c for c in schema.SILVER_COLUMNS if c != f"is_outlier_{schema.OUTLIER_COLUMN}")


def silver_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered version of each natural key with the time it held, stored and read back.

    The rows valid at a time are those that the latest revisions received by then give.
    """
    delivered = with_manifest(load_table(spark, data_dir, RAW_TABLE), load_table(spark, data_dir, "raw_files"), ["received_at"])
    rows = clean_each_row(delivered).select(*HISTORY_COLUMNS, "file_id", "received_at")
    history = version_history(rows, list(schema.NATURAL_KEY), "file_id", "received_at")
    stored = catalog.save_table(history, SILVER_NAMESPACE, HISTORY_TABLE, location=catalog.default_location(spark, SILVER_NAMESPACE))
    return stored.table


def carrier_at(facts: DataFrame, carriers: DataFrame) -> DataFrame:
    """``carrier``, ``flight_date`` and the ``carrier_id`` in force then, for the pairs in ``facts`` that have one.

    Of several entries the one valid latest counts, then the largest id.
    """
    names = carriers.select(normalized_code(F.col("carrier")).alias("code"), "carrier_id", "valid_from", "valid_to")
    date = F.col("flight_date")
    held = (F.col("carrier") == F.col("code")) & (F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (date < F.col("valid_to")))
    pairs = facts.select("carrier", "flight_date").distinct()
    return pairs.join(names, held).groupBy("carrier", "flight_date").agg(
        F.max(F.struct("valid_from", "carrier_id")).getField("carrier_id").alias("carrier_id"))


def star_schema(silver: DataFrame, carriers: DataFrame, airports: DataFrame) -> dict[str, DataFrame]:
    """The fact table of monthly sums with its month, carrier and airport dimensions.

    Codes that the reference lists don't know become NULL keys, so that every total stays whole.
    The short lists of keys are stored first: Spark then knows their size and sends them to the
    rows, which are shuffled once, for the sums.
    """
    sums = [F.sum(c).alias(c) for c in schema.MEASURE_COLUMNS]
    pairs = stage(silver.select("carrier", "flight_date").distinct(), "carrier-months")
    held = stage(carrier_at(pairs, carriers), "carriers-held")
    places = airports.select(normalized_code(F.col("airport")).alias("airport"), "airport_name", "city", "state").where("airport IS NOT NULL")
    airport = stage(places.groupBy("airport").agg(F.min(F.struct("airport_name", "city", "state")).alias("a")).select("airport", "a.*"), "airports")
    known = airport.select("airport", F.col("airport").alias("place"))
    fact = silver.join(held, ["carrier", "flight_date"], "left").join(known, "airport", "left").groupBy(
        "flight_date", "carrier_id", F.col("place").alias("airport")).agg(*sums)
    ends = pairs.agg(F.min("flight_date").alias("first"), F.max("flight_date").alias("last")).where("first IS NOT NULL")
    month = ends.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("flight_date"))
    entry = F.struct(normalized_code(F.col("carrier")).alias("carrier"), "carrier_name", "valid_from", "valid_to")
    return {
        "fact": fact.sortWithinPartitions("flight_date", "airport"),
        "month": month.select("flight_date", F.year("flight_date").alias("year"), F.quarter("flight_date").alias("quarter"), F.month("flight_date").alias("month")),
        "carrier": carriers.groupBy("carrier_id").agg(F.min(entry).alias("c")).select("carrier_id", "c.*"),
        "airport": airport,
    }


def unknown_keys(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Per dimension, how many of the fact table's non-null keys it lacks."""
    lacking = {}
    for name, key in (("month", "flight_date"), ("carrier", "carrier_id"), ("airport", "airport")):
        used = tables["fact"].select(key).where(F.col(key).isNotNull()).distinct()
        lacking[name] = used.join(tables[name], key, "left_anti").count()
    return lacking


def gold_star_schema(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The gold layer built from current revisions; returns the stored fact table.

    All four tables are published together under ``root`` (by default a new scratch folder).
    """
    root = root or os.path.join(scratch_dir(spark), "tarmac", f"gold-{uuid.uuid4().hex}")
    tables = star_schema(latest_revision_silver(spark, data_dir), load_table(spark, data_dir, "carriers"), load_table(spark, data_dir, "airports"))
    stored = versioned.write_tables(tables, root, check=lambda written: _all_known(unknown_keys(written)))
    return stored["fact"]


def _all_known(lacking: dict[str, int]) -> None:
    if any(lacking.values()):
        raise RuntimeError(f"fact keys missing from their dimensions: {lacking}")


# Reference SQL (DuckDB) stating what the star schema job returns.
_SUMS = ", ".join(f"CAST(sum({c}) AS {'DOUBLE' if c in schema.DELAY_COLUMNS else 'BIGINT'}) AS {c}" for c in schema.MEASURE_COLUMNS)
GOLD_STAR_SCHEMA_SQL = f"""
WITH latest AS ({LATEST_REVISION_SILVER_SQL}),
keyed AS (SELECT latest.* EXCLUDE (airport),
  (SELECT arg_max(carrier_id, (valid_from, carrier_id)) FROM carriers c WHERE upper({ustrip('c.carrier')}) = latest.carrier
   AND c.valid_from <= flight_date AND (c.valid_to IS NULL OR flight_date < c.valid_to)) AS carrier_id,
  (SELECT any_value(upper({ustrip('a.airport')})) FROM airports a WHERE upper({ustrip('a.airport')}) = latest.airport) AS airport
  FROM latest)
SELECT flight_date, carrier_id, airport, {_SUMS} FROM keyed GROUP BY flight_date, carrier_id, airport
"""
