"""Fill missing codes and names from reference lists, where the lists leave no doubt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import ustrip
from tarmac.operators.quality import normalized_code

#: The columns that may be filled, in the order in which they are.
FILLED_COLUMNS = ("carrier", "carrier_name", "airport_name")


def is_missing(c: Column) -> Column:
    """NULL or empty text."""
    return F.coalesce(c, F.lit("")) == ""


def _only_value(offers: DataFrame, by: list[str]) -> DataFrame:
    """``by`` and ``offered`` where the offers agree on one non-empty value."""
    some = offers.where(~is_missing(F.col("offered")))
    return some.groupBy(*by).agg(F.min("offered").alias("offered"), F.max("offered").alias("__other")).where("offered = __other").drop("__other")


def _fill(rows: DataFrame, column: str, offers: DataFrame, by: list[str]) -> DataFrame:
    """Fill ``column`` where it is missing and ``offers`` has a value; ``__filled_<column>`` tells where.

    Only rows with a gap are joined; all others stay where they are.
    """
    gap = is_missing(F.col(column))
    whole, rows = rows.where(~gap).withColumn(f"__filled_{column}", F.lit(False)), rows.where(gap)
    named = offers.select(*[F.col(k).alias(f"__{k}") for k in by], F.col("offered").alias("__offered"))
    joined = rows.join(named, [F.col(k) == F.col(f"__{k}") for k in by], "left")
    found = F.col("__offered").isNotNull()
    return whole.unionByName(joined.withColumns({
        column: F.when(found, F.col("__offered")).otherwise(F.col(column)), f"__filled_{column}": found,
    }).drop("__offered", *[f"__{k}" for k in by]))


def _listed_then(rows: DataFrame, carriers: DataFrame, known: str, wanted: str) -> DataFrame:
    """The one value of ``wanted`` listed for each pair of ``known`` and date that needs it."""
    asked = rows.where(is_missing(F.col(wanted)) & ~is_missing(F.col(known))).select(known, "flight_date").distinct()
    listed = carriers.select(F.col(known).alias("__listed"), F.col(wanted).alias("offered"), "valid_from", "valid_to")
    date = F.col("flight_date")
    held = (F.col(known) == F.col("__listed")) & (F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (date < F.col("valid_to")))
    return _only_value(asked.join(listed, held), [known, "flight_date"])


def fill_from_references(silver: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Silver rows with missing carriers, then carrier names, then airport names filled.

    A carrier follows from its name on the row's date, a name from the code.  Values present never
    change, and where a list offers none or several, the gap stays.  A boolean column
    ``__filled_<column>`` per filled column tells which rows changed.
    """
    carriers = carriers.select(
        normalized_code(F.col("carrier")).alias("carrier"), ustrip(F.col("carrier_name")).alias("carrier_name"), "valid_from", "valid_to")
    airports = airports.select(normalized_code(F.col("airport")).alias("airport"), ustrip(F.col("airport_name")).alias("offered"))
    rows = _fill(silver, "carrier", _listed_then(silver, carriers, "carrier_name", "carrier"), ["carrier_name", "flight_date"])
    rows = _fill(rows, "carrier_name", _listed_then(rows, carriers, "carrier", "carrier_name"), ["carrier", "flight_date"])
    return _fill(rows, "airport_name", _only_value(airports.where(~is_missing(F.col("airport"))), ["airport"]), ["airport"])


def fill_counts(filled: DataFrame) -> DataFrame:
    """Per column, how many values were filled and how many are still missing."""
    both = [F.struct(F.lit(c).alias("column_name"), F.count_if(f"__filled_{c}").alias("filled"), F.count_if(is_missing(F.col(c))).alias("missing"))
            for c in FILLED_COLUMNS]
    return filled.agg(F.array(*both).alias("counts")).select(F.explode("counts").alias("c")).select("c.*")
