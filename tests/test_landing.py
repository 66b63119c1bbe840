"""Landing CSV jobs against a brute-force reading with Python's csv module."""

import csv
import io

import pytest

from tests.helpers import data_dir, duck
from tarmac.functions import NA_TOKENS, standard_name
from tarmac.plans import landing
from tarmac.schema import RAW_COLUMNS, SILVER_TYPES

FOLDERS = ["sf0.001", "odd"]


def _files(folder):
    con = duck(data_dir(folder))
    rows = con.sql("SELECT file_name, line_no, line FROM csv_lines ORDER BY file_name, line_no").fetchall()
    files = {}
    for name, no, line in rows:
        files.setdefault(name, []).append((no, bytes(line)))
    return files


def _decode(lines):
    blob = b"\n".join(b for _, b in lines)
    try:
        blob.decode("utf-8")
        enc = "UTF-8"
    except UnicodeDecodeError:
        enc = "ISO-8859-1"
    return enc, [(no, b.decode(enc).removesuffix("\r")) for no, b in lines]


def _fields(text):
    return next(csv.reader(io.StringIO(text), quotechar='"', doublequote=True))


@pytest.fixture(scope="module", params=FOLDERS)
def brute(request):
    files = _files(request.param)
    out = {"encodings": {}, "headers": {}, "rows": {}, "malformed": {}}
    for name, lines in files.items():
        enc, decoded = _decode(lines)
        out["encodings"][name] = enc
        header = _fields(decoded[0][1])
        names = [standard_name(h if h else f"Unnamed: {i}") for i, h in enumerate(header)]
        out["headers"][name] = (header, names)
        for no, text in decoded[1:]:
            if text == "":
                continue
            f = _fields(text)
            if len(f) != len(header):
                out["malformed"][(name, no)] = (len(f), len(header))
            if len(f) > len(header):
                continue
            f = f + [None] * (len(header) - len(f))
            out["rows"][(name, no)] = {n: (None if v is None or v == "" or v in NA_TOKENS else v) for n, v in zip(names, f)}
    return request.param, out


def test_encodings(spark, brute):
    folder, b = brute
    got = {r["file_name"]: r["encoding"] for r in landing.csv_encoding_fallback(spark, data_dir(folder)).collect()}
    assert got == b["encodings"]


def test_headers(spark, brute):
    folder, b = brute
    got = {}
    for r in landing.standardize_headers(spark, data_dir(folder)).collect():
        got.setdefault(r["file_name"], {})[r["position"]] = (r["raw_name"], r["standard_name"])
    for name, (raw, std) in b["headers"].items():
        assert [got[name][i] for i in range(len(raw))] == list(zip(raw, std))


def test_scan_and_malformed(spark, brute):
    folder, b = brute
    rows = landing.csv_scan(spark, data_dir(folder)).collect()
    got = {(r["file_name"], r["line_no"]): r.asDict() for r in rows}
    assert set(got) == set(b["rows"])
    for k, expected in b["rows"].items():
        for col, v in expected.items():
            assert got[k][col] == v, (k, col)
    bad = {(r["file_name"], r["line_no"]): (r["n_fields"], r["expected"])
           for r in landing.csv_malformed_rows(spark, data_dir(folder)).collect()}
    assert bad == b["malformed"]


def test_files_to_silver_matches_silver_of_scan(spark, brute):
    folder, b = brute
    d = data_dir(folder)
    out = landing.csv_files_to_silver_table(spark, d)
    assert out.columns[-2:] == ["is_outlier_arr_delay", "flight_date"]
    n_unique = len({tuple(sorted((k, v) for k, v in r.items())) for r in b["rows"].values()})
    assert n_unique > 0 and out.count() == n_unique


def test_load_audit_adds_up(spark, brute):
    folder, b = brute
    found = {(r["section"], r["item"]): r["value"] for r in landing.csv_load_audit(spark, data_dir(folder)).collect()}
    read = {item: n for (section, item), n in found.items() if section == "read"}
    kinds = [n > expected for n, expected in b["malformed"].values()]
    assert read == {
        "files": len(b["encodings"]), "latin1_files": sum(e != "UTF-8" for e in b["encodings"].values()),
        "data_rows": len(b["rows"]) + sum(kinds), "short_rows": kinds.count(False), "long_rows": kinds.count(True)}
    stored = spark.table(f"silver.{landing.LANDING_TABLE}")
    assert found["summary", "rows_in"] == read["data_rows"] - read["long_rows"]
    assert found["summary", "rows_out"] == found["summary", "rows_in"] - found["summary", "duplicates_removed"] == stored.count()
    assert spark.table(f"silver.{landing.LANDING_TABLE}_load_audit").count() == len(found)
    assert sum(section == "filled" for section, _ in found) == found["summary", "columns_null_filled"]


def test_files_with_an_empty_measure_column_load(spark):
    # Made-up file whose security_ct and carrier_name hold no value.
    names = [c for c in RAW_COLUMNS if c != "unnamed_21"]
    value = lambda c, month: {"year": "2020", "month": str(month), "carrier": "AA", "airport": "JFK", "security_ct": "", "carrier_name": "NA"}.get(c, "5")
    lines = [",".join(names).encode() + b","] + [",".join(value(c, m) for c in names).encode() + b"," for m in (1, 2)]
    table = landing.load_landing(_lines_frame(spark, {"a.csv": lines}), table="silver_empty_column").table
    assert dict(table.dtypes) == dict(SILVER_TYPES)
    assert [(r["month"], r["security_ct"], r["carrier_name"], r["weather_ct"]) for r in table.orderBy("month").collect()] == [(1, None, None, 5), (2, None, None, 5)]


def _lines_frame(spark, files):
    rows = [(name, i + 1, bytearray(line)) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line binary")


def test_hand_built_files(spark):
    from tarmac.plans.landing import read_landing
    from tarmac.sources import landing as src

    # Made-up landing files: CR line ends, a Latin-1 file with a non-ASCII name, quoting,
    # missing-value tokens, a blank line, a short and an over-long row.
    files = {
        "a.csv": [b"Year, Carrier Name,airport,\r", b'2020,"Alpha, ""A"" Air",JFK,\r', b"\r",
                  b"2021,NA,LAX\r", b"2022,x,y,z,w\r"],
        "são.csv": ["year,carrier_name,airport,".encode("latin-1"), "2020,São Air,GRU,".encode("latin-1"),
                    b"2021,#N/A"],
    }
    r = read_landing(_lines_frame(spark, files))
    enc = {row["file_name"]: row["encoding"] for row in src.file_encodings(_lines_frame(spark, files)).collect()}
    assert enc == {"a.csv": "UTF-8", "são.csv": "ISO-8859-1"}
    assert r.columns == ["year", "carrier_name", "airport", "unnamed_3"]
    rows = {(x["file_name"], x["line_no"]): x for x in src.scan(r.decoded, r.headers, r.width, r.columns).collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 4), ("são.csv", 2), ("são.csv", 3)}
    assert rows[("a.csv", 2)]["carrier_name"] == 'Alpha, "A" Air' and rows[("a.csv", 2)]["unnamed_3"] is None
    assert rows[("a.csv", 4)]["carrier_name"] is None
    assert rows[("são.csv", 2)]["carrier_name"] == "São Air"
    assert rows[("são.csv", 3)]["carrier_name"] is None and rows[("são.csv", 3)]["airport"] is None
    bad = {(x["file_name"], x["line_no"]): x["kind"] for x in src.malformed_rows(r.decoded, r.headers).collect()}
    assert bad == {("a.csv", 4): "short", ("a.csv", 5): "long", ("são.csv", 3): "short"}


def test_colliding_headers_fail(spark):
    from tarmac.sources import landing as src

    files = {"c.csv": [b"A b,a_b,x", b"1,2,3"]}
    fields, _ = src.headers(src.decoded_lines(_lines_frame(spark, files)))
    with pytest.raises(Exception):
        src.checked_headers(fields).collect()
