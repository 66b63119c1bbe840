"""The archive of delivered lines, migration of the stored table, and filling from reference lists."""

import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tarmac import schema
from tarmac.operators.reference_fill import fill_counts, fill_from_references
from tarmac.plans import loading
from tarmac.sinks import line_archive, versioned
from tarmac.sources.tables import load_table
from tests.helpers import assert_same_rows, data_dir

LINES = "file_name string, line_no bigint, line binary"


def test_archive_keeps_bytes_and_stores_nothing_twice(spark, tmp_path):
    # Made-up files: empty lines, carriage returns, bytes that are no text, names that differ by case and a space.
    files = {"a.csv": b"x\r\n\n\xff\x00,\xe9\n", "A.csv": b"", "a.csv ": b"\n".join(b"%d" % (i % 7) for i in range(25_000))}
    rows = [(name, i + 1, bytearray(line)) for name, content in files.items() for i, line in enumerate(content.split(b"\n"))]
    lines, root = spark.createDataFrame(rows, LINES), str(tmp_path / "bronze")
    line_archive.archive_lines(lines.where("file_name = 'a.csv' OR line_no % 3 = 0"), root)  # as a stopped run might leave it
    for delivered in (lines, lines.orderBy(F.desc("line_no")).repartition(5)):
        stored = line_archive.archive_lines(delivered, root)
        assert stored.count() == len(rows)
        assert {tuple(r) for r in line_archive.file_digests(stored).collect()} == {
            (name, content.count(b"\n") + 1, len(content), hashlib.sha256(content).hexdigest()) for name, content in files.items()}
    with pytest.raises(PySparkException, match="other content"):
        line_archive.archive_lines(spark.createDataFrame([("a.csv", 1, bytearray(b"y"))], LINES), root)
    assert line_archive.file_digests(stored.limit(0)).count() == 0


def test_migrating_again_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "store")
    first = loading.stored_silver_migration(spark, data_dir("sf0.001"), root)
    assert tuple(first.dtypes) == schema.SILVER_TYPES
    assert_same_rows(loading.migrate_store(spark, root).collect(), first.collect())
    old = load_table(spark, data_dir("sf0.001"), "silver_store")
    sums = [F.sum(c).cast("double").alias(c) for c in schema.MEASURE_COLUMNS]
    assert_same_rows(first.agg(F.count("*"), *sums).collect(), old.agg(F.count("*"), *sums).collect())


def test_an_invalid_period_leaves_the_stored_table(spark, tmp_path):
    root = str(tmp_path / "store")
    old = load_table(spark, data_dir("sf0.001"), "silver_store").limit(20)
    versioned.write_parts(old.withColumn("month", F.lit(13)), root, "year")
    with pytest.raises(PySparkException, match="invalid reporting period"):
        loading.migrate_store(spark, root)
    assert versioned.current_path(spark, root).endswith("v-00000001")
    assert "flight_date" not in versioned.read_current(spark, root).columns


def test_only_undoubted_values_are_filled(spark):
    # Made-up lists: "Twin" stands for two codes, B changed its name in 2020, Q has two names at once.
    carriers = spark.createDataFrame([
        (" a ", "Alpha ", "2000-01-01", None), ("B", "Beta", "2000-01-01", "2020-01-01"), ("B", "Beta New", "2020-01-01", None),
        ("T1", "Twin", "2000-01-01", None), ("T2", "Twin", "2000-01-01", None), ("Q", "One", "2000-01-01", None), ("Q", "Two", "2000-01-01", None),
        ("", "Blank", "2000-01-01", None), ("N", None, "2000-01-01", None)], "carrier string, carrier_name string, f string, t string").select(
        "carrier", "carrier_name", F.to_date("f").alias("valid_from"), F.to_date("t").alias("valid_to"))
    airports = spark.createDataFrame([("x", " Field X"), ("Y", None), ("", "Nowhere")], "airport string, airport_name string")
    cases = [  # carrier, name, airport, airport name, year; then carrier, name and airport name expected
        ((None, "Alpha", "X", None, 2019), ("A", "Alpha", "Field X")), (("", "Beta", "X", "Old", 2019), ("B", "Beta", "Old")),
        ((None, "Beta", "Y", None, 2020), (None, "Beta", None)), (("B", None, "Z", "", 2020), ("B", "Beta New", "")),
        ((None, "Twin", "", None, 2019), (None, "Twin", None)), (("Q", "", None, None, 2019), ("Q", "", None)),
        ((None, "Blank", "X", "", 2019), (None, "Blank", "Field X")), ((None, None, "X", "x", 2019), (None, None, "x")),
        (("A", "Other", "X", "x", 2019), ("A", "Other", "x")), (("N", None, "X", "x", 1999), ("N", None, "x"))]
    rows = spark.createDataFrame([(i, *given) for i, (given, _) in enumerate(cases)] * 2,
                                 "id int, carrier string, carrier_name string, airport string, airport_name string, year int")
    rows = rows.withColumn("flight_date", F.make_date("year", F.lit(1), F.lit(1)))
    filled = fill_from_references(rows, carriers, airports)
    assert sorted((r["id"], (r["carrier"], r["carrier_name"], r["airport_name"])) for r in filled.collect()) == sorted(
        ((i, out) for i, (_, out) in enumerate(cases) for _ in range(2)), key=lambda x: x[0])
    assert {r["column_name"]: (r["filled"], r["missing"]) for r in fill_counts(filled).collect()} == {
        "carrier": (4, 8), "carrier_name": (2, 6), "airport_name": (4, 8)}
    again = fill_from_references(filled.select(rows.columns), carriers, airports)
    assert_same_rows(again.select(rows.columns).collect(), filled.select(rows.columns).collect())
