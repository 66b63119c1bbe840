"""The profile of each landing file against pandas reading that file alone."""

import csv
import io
import math

import numpy as np
import pandas as pd
import pytest

from tarmac.functions import NA_TOKENS, standard_name
from tarmac.plans import landing
from tests.helpers import data_dir, duck


def _read(blob: bytes) -> pd.DataFrame:
    """One file as text columns under trimmed headers, over-long rows left out."""
    try:
        text = blob.decode("utf-8")
    except UnicodeDecodeError:
        text = blob.decode("latin-1")
    lines = [next(csv.reader(io.StringIO(x.removesuffix("\r")))) for x in text.split("\n") if x.removesuffix("\r")]
    header = [h.strip() or f"Unnamed: {i}" for i, h in enumerate(lines[0])]
    rows = [[None if v == "" or v in NA_TOKENS else v for v in r] + [None] * (len(header) - len(r)) for r in lines[1:] if len(r) <= len(header)]
    return pd.DataFrame(rows, columns=header, dtype=object)


def _typed(c: pd.Series) -> pd.Series:
    try:
        return c.astype(float)
    except ValueError:
        return c


def expected(blob: bytes) -> dict:
    raw = _read(blob)
    df = raw.apply(_typed)
    out = {("shape", None, "rows"): len(df), ("shape", None, "columns"): len(df.columns)}
    copies = int(df.duplicated().sum()) if len(df) else 0
    out |= {("duplicates", None, "unique_rows"): len(df) - copies, ("duplicates", None, "duplicate_rows"): copies}
    for c in df:
        missing = sum(v is None or v.strip() == "" for v in raw[c])
        if missing:
            out["missing", c, "missing"] = missing
    by_standard = {standard_name(c): c for c in df}
    numeric = [c for c in df if df[c].dtype == float]
    delay, flights = by_standard.get("arr_delay"), by_standard.get("arr_flights")
    if delay in numeric and len(v := df[delay].dropna()):
        q1, median, q3 = np.percentile(v, [25, 50, 75])
        inside = v[(v >= q1 - 1.5 * (q3 - q1)) & (v <= q3 + 1.5 * (q3 - q1))]
        box = {"q1": q1, "median": median, "q3": q3, "whisker_lo": min(q1, inside.min()), "whisker_hi": max(q3, inside.max()), "n_fliers": len(v) - len(inside), "n": len(v)}
        out |= {("box", delay, k): x for k, x in box.items()}
    if flights in numeric and len(v := df[flights].dropna()):
        out["mean", flights, "mean"] = v.mean()
        for scale, u in (("linear", v), ("log", np.log10(v[v > 0]))):
            if len(u):
                out |= {(f"histogram_{scale}", flights, str(i)): n for i, n in enumerate(np.histogram(u, 50)[0])}
    for i, a in enumerate(numeric):
        for b in numeric[i + 1 :]:
            both = df[[a, b]].dropna()
            if len(both) > 1 and both[a].nunique() > 1 and both[b].nunique() > 1:
                out["correlation", a, b] = both[a].corr(both[b])
    return out


def _compare(report, files: dict[str, bytes]):
    found = {}
    for r in report.collect():
        key = r["section"], r["column_name"], r["item"]
        assert key not in found.setdefault(r["file_name"], {})
        found[r["file_name"]][key] = r["value"]
    assert set(found) == set(files)
    for name, blob in files.items():
        right = expected(blob)
        assert set(found[name]) == set(right)
        for key, value in right.items():
            assert math.isclose(found[name][key], value, rel_tol=1e-7, abs_tol=1e-7), (name, key, found[name][key], value)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_file_is_profiled_alone(spark, folder):
    lines = duck(data_dir(folder)).sql("SELECT file_name, line FROM csv_lines ORDER BY file_name, line_no").fetchall()
    files = {}
    for name, line in lines:
        files[name] = files[name] + b"\n" + bytes(line) if name in files else bytes(line)
    _compare(landing.csv_profile_report(spark, data_dir(folder)), files)


def test_hand_built_files(spark, tmp_path):
    # Made-up files: other column orders, a text column where numbers are due, no data rows, 12 beside 12.0, signed zeros.
    files = {
        "a.csv": b" Arr Flights ,ARR_DELAY,x,\n12,1,-0.0,\n12.0,1.0,0,\n0,90,5,\n7,2,5,1,2\n-3, ,5,",
        "b.csv": "arr_delay,Größe,arr_flights\n1,2,oops\n4,3,8\n9,1,9".encode("latin-1"),
        "c.csv": b"arr_flights,arr_delay",
        "d.csv": b"arr_flights,flag\n5,True\n5,true",
    }
    rows = [(name, i + 1, bytearray(line)) for name, blob in files.items() for i, line in enumerate(blob.split(b"\n"))]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line binary").write.parquet(str(tmp_path / "csv_lines.parquet"))
    report = landing.csv_profile_report(spark, str(tmp_path))
    flags = report.where("file_name = 'd.csv' AND section = 'duplicates'")
    assert {r["item"]: r["value"] for r in flags.collect()} == {"unique_rows": 1, "duplicate_rows": 1}
    del files["d.csv"]
    _compare(report.where("file_name <> 'd.csv'"), files)
