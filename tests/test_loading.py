"""Load jobs: restartable ingest, catalog reloads, lookup pruning, validation, files on disk."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, data_dir, duck, plans_of_writes
from tarmac.plans import ingest, landing, loading
from tarmac.plans.reference_sql import silver_sql
from tarmac.sinks import catalog
from tarmac.sources import landing as landing_source
from tarmac.sources.tables import load_table

FOLDER = "sf0.001"


def _expected_ingest(d):
    sql = ("WITH loaded AS (SELECT * FROM delay_stats WHERE file_id IN (SELECT file_id FROM raw_files)), "
           f"s AS ({silver_sql('loaded')}) SELECT * FROM s")
    return duck(d).sql(sql).fetchall()


def test_ingest_survives_a_stop_between_bronze_and_ledger(spark):
    d = data_dir(FOLDER)
    rows, files = load_table(spark, d, "delay_stats"), load_table(spark, d, "raw_files")
    root = tempfile.mkdtemp(prefix="ingest-test-")
    first = ingest.ingest_run(spark, root, rows, files, max_files=1)
    assert len(first.loaded_files) == 1
    # A run that stopped after writing its bronze rows but before recording them:
    pend = ingest.pending_files(spark, root, files).limit(1).select("file_id").collect()[0][0]
    rows.where(F.col("file_id") == pend).write.mode("overwrite").parquet(os.path.join(root, "bronze", "batch=interrupted"))
    assert ingest.loaded_rows(spark, root).where(F.col("file_id") == pend).count() == 0
    silver = ingest.ingest_all(spark, root, rows, files, max_files=2)
    recorded = [r["file_id"] for r in ingest.recorded_files(spark, root).collect()]
    assert len(recorded) == len(set(recorded)) == files.count()
    assert_same_rows(silver.collect(), _expected_ingest(d), columns=silver.columns)
    again = ingest.ingest_run(spark, root, rows, files)
    assert again.loaded_files == []


def test_ingest_survives_a_stop_between_ledger_and_silver(spark, monkeypatch):
    d = data_dir(FOLDER)
    rows, files = load_table(spark, d, "delay_stats"), load_table(spark, d, "raw_files")
    root = tempfile.mkdtemp(prefix="ingest-test-")

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as stopped:
        stopped.setattr(ingest, "rebuild_silver", stop)
        with pytest.raises(InterruptedError):
            ingest.ingest_run(spark, root, rows, files)
    silver = ingest.ingest_all(spark, root, rows, files)  # no file is pending any more
    assert_same_rows(silver.collect(), _expected_ingest(d), columns=silver.columns)


def test_ingest_takes_a_batch_without_shuffling_all_rows(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "file_id bigint, carrier string")
    files = spark.sql("SELECT id AS file_id, timestamp_seconds(id) AS received_at, CAST(NULL AS bigint) AS supersedes FROM range(1, 3)")
    monkeypatch.setattr(ingest, "rebuild_silver", lambda spark, root: None)
    plans = plans_of_writes(monkeypatch)
    ingest.ingest_run(spark, str(tmp_path), rows, files, max_files=1)
    batch, = [plan for path, plan in plans.items() if "bronze" in path]
    assert "Join" in batch and "Exchange hashpartitioning" not in batch
    assert ingest.loaded_rows(spark, str(tmp_path)).count() == 2


def test_catalog_load_twice_and_year_lookup(spark):
    d = data_dir(FOLDER)
    first = loading.silver_catalog_load(spark, d).collect()
    second = loading.silver_catalog_load(spark, d)
    assert second.columns[:2] == ["year", "month"] and dict(second.dtypes)["year"] == "bigint"
    assert_same_rows(second.collect(), first, columns=second.columns)
    name = f"{loading.SILVER_NAMESPACE}.{loading.SILVER_TABLE}"
    year = first[0]["year"]
    lookup = catalog.year_lookup(spark, name, year)
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and f"(year#" in plan
    assert lookup.count() == sum(1 for r in first if r["year"] == year)
    ddl = spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
    assert "flight_date DATE" in ddl and "PARTITIONED BY (year)" in ddl


def test_reload_replaces_schema(spark):
    df1 = spark.createDataFrame([(2019, "a", 1), (2020, "b", 2)], "year bigint, code string, x int")
    df2 = spark.createDataFrame([(2021, "c")], "year bigint, renamed string")
    loc = os.path.join(tempfile.mkdtemp(prefix="catalog-test-"), "t.db")
    catalog.save_table(df1, "tarmac_test", "t", location=loc)
    back = catalog.save_table(df2, "tarmac_test", "t", location=loc).table
    assert back.columns == ["year", "renamed"] and [tuple(r) for r in back.collect()] == [(2021, "c")]


def test_validation_passes_an_equal_table_and_reports_damage(spark):
    source = loading.silver_run(spark, data_dir(FOLDER)).silver.cache()
    assert all(r["ok"] for r in loading.validate_load(source, source).collect())
    damaged = source.where("month <> 1").drop("airport_name").withColumn("carrier_ct", source["carrier_ct"] + 1)
    wrong = {(r["check"], r["item"]) for r in loading.validate_load(source, damaged).collect() if not r["ok"]}
    assert {("row_count", None), ("column", "airport_name"), ("range_min", "carrier_ct")} <= wrong
    source.unpersist()


def test_validation_leaves_the_stored_table_alone(spark):
    report = {r["check"]: r for r in loading.validate_load_report(spark, data_dir(FOLDER)).where("check = 'row_count'").collect()}
    assert report["row_count"]["target_value"] == spark.read.parquet(f"{data_dir(FOLDER)}/silver_store.parquet").count()


def test_type_inference_brute_force(spark):
    import re

    d = data_dir(FOLDER)
    scanned = landing.csv_scan(spark, d).drop("file_name", "line_no")
    rows = scanned.collect()
    got = {r["column_name"]: r["inferred_type"] for r in landing.csv_type_inference(spark, d).collect()}
    for c in scanned.columns:
        vals = [r[c] for r in rows if r[c] is not None]
        if not vals:
            expected = "double"
        elif all(re.fullmatch(r"[+-]?[0-9]+", v) and -2**63 <= int(v) < 2**63 for v in vals):
            expected = "bigint"
        elif all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v)
                 or re.fullmatch(r"(?i)[+-]?(inf|infinity)", v) for v in vals):
            expected = "double"
        elif all(v in ("True", "TRUE", "true", "False", "FALSE", "false") for v in vals):
            expected = "boolean"
        else:
            expected = "string"
        assert got[c] == expected, c


def test_files_on_disk_read_like_the_lines_table(spark):
    d = data_dir(FOLDER)
    lines = load_table(spark, d, "csv_lines").orderBy("file_name", "line_no").collect()
    folder = tempfile.mkdtemp(prefix="landing-test-")
    files = {}
    for r in lines:
        files.setdefault(r["file_name"], []).append(bytes(r["line"]))
    for name, content in files.items():
        with open(os.path.join(folder, os.path.basename(name)), "wb") as fh:
            fh.write(b"\n".join(content) + b"\n")
    read = landing_source.read_landing_files(spark, folder).collect()
    got = {(os.path.basename(r["file_name"]), r["line_no"]): bytes(r["line"]) for r in read}
    expected = {(os.path.basename(r["file_name"]), r["line_no"]): bytes(r["line"]) for r in lines}
    assert got == expected


def test_line_ends_of_files_on_disk(spark, tmp_path):
    contents = {"empty": b"", "feed": b"\n", "open": b"a\n\xe9", "closed": b"a\r\nb\n", "blank": b"a\n\n", "one": b"x"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    got = {name: [] for name in contents}
    for r in landing_source.read_landing_files(spark, str(tmp_path)).orderBy("line_no").collect():
        got[os.path.basename(r["file_name"])].append((r["line_no"], bytes(r["line"])))
    want = {name: content.removesuffix(b"\n").split(b"\n") if content else [] for name, content in contents.items()}
    assert got == {name: [*enumerate(lines, 1)] for name, lines in want.items()}


def test_landing_load_equals_silver_of_the_scan(spark):
    d = data_dir(FOLDER)
    out = landing.csv_files_to_silver_table(spark, d)
    scanned = landing.csv_scan(spark, d).drop("file_name", "line_no")
    types = {r["column_name"]: r["inferred_type"] for r in landing.csv_type_inference(spark, d).collect()}
    from tarmac.plans.silver import raw_to_silver
    from tarmac.sources.landing import typed_scan

    expected = raw_to_silver(typed_scan(scanned, types), standardize=False).silver
    assert out.columns == expected.columns and out.dtypes == expected.dtypes
    assert_same_rows(out.collect(), expected.collect(), columns=out.columns)
