"""Landing CSV files held as raw lines: decode, split, align by header, infer types.

Input is a table of (file_name, line_no, line bytes).  Everything stays row-parallel:

* the encoding is decided per whole file by one grouped ``bool_and`` of
  ``is_valid_utf8`` (a line feed is ASCII, so a file is valid UTF-8 exactly when
  every line is), and joined back as a per-file table;
* each line is decoded with its file's encoding, a trailing carriage return
  removed, and split by ``from_csv`` (double quotes, doubled inner quotes);
* a field count that honours quotes comes from deleting quoted spans and
  counting the commas left, so short and over-long rows are told apart;
* values are aligned to columns by each file's standardized header names.

Nothing is read through the driver except the header names (schema metadata).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import NA_TOKENS, na_to_null, standard_name_col

UTF8, LATIN1 = "UTF-8", "ISO-8859-1"
#: A comma and the field behind it; only a field that begins with a quote may hold commas.
_FIELD = r',(?:"[^"]*(?:""[^"]*)*"[^,]*|[^,]*)'
# Type literals as the CSV reader infers them.
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"(?i)^[+-]?(inf|infinity)$"
BOOLEAN_VALUES = ("True", "TRUE", "true", "False", "FALSE", "false")


def file_encodings(lines: DataFrame) -> DataFrame:
    """One row per file: 'UTF-8' when all its bytes are valid UTF-8, else 'ISO-8859-1'."""
    ok = F.bool_and(F.expr("is_valid_utf8(line)"))
    return lines.groupBy("file_name").agg(F.when(ok, F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding"))


def decoded_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, text): each line decoded with its file's encoding."""
    enc = file_encodings(lines)
    j = lines.join(enc, "file_name")
    text = F.when(F.col("encoding") == UTF8, F.decode("line", UTF8)).otherwise(F.decode("line", LATIN1))
    return j.select("file_name", "line_no", F.regexp_replace(text, "\r$", "").alias("text"))


def field_count(text: Column) -> Column:
    """Number of comma-separated fields, commas inside double-quoted fields not counting."""
    return F.regexp_count(F.concat(F.lit(","), text), F.lit(_FIELD)).cast("bigint")


def split_fields(text: Column, width: int) -> Column:
    """The first ``width`` fields of a line as an array of strings (NULL past the end)."""
    ddl = ", ".join(f"c{i} string" for i in range(max(width, 1)))
    s = F.from_csv(text, ddl, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    return F.array(*[s.getField(f"c{i}") for i in range(max(width, 1))])


def headers(decoded: DataFrame) -> tuple[DataFrame, int]:
    """Header fields per file: (file_name, position, raw_name, standard_name), and the widest header."""
    h = decoded.where(F.col("line_no") == 1).withColumn("n", field_count(F.col("text")))
    width = h.agg(F.max("n")).first()[0] or 0
    if width == 0:
        return h.select("file_name", F.lit(0).cast("bigint").alias("position"),
                        F.lit("").alias("raw_name"), F.lit("").alias("standard_name")).where(F.lit(False)), 0
    fields = h.select("file_name", "n", F.posexplode(split_fields(F.col("text"), width)).alias("position", "raw"))
    fields = fields.where(F.col("position") < F.col("n"))
    raw = F.coalesce(F.col("raw"), F.lit(""))
    named = F.when(raw == "", F.concat(F.lit("Unnamed: "), F.col("position").cast("string"))).otherwise(raw)
    out = fields.select("file_name", F.col("position").cast("bigint").alias("position"),
                        raw.alias("raw_name"), standard_name_col(named).alias("standard_name"))
    return out, width


def checked_headers(header_fields: DataFrame) -> DataFrame:
    """Header fields, failing the job when a file's names collide or one vanishes."""
    w = Window.partitionBy("file_name", "standard_name")
    bad = (F.col("standard_name") == "") | (F.count(F.lit(1)).over(w) > 1)
    msg = F.concat(F.lit("header names collide or vanish in "), F.col("file_name"), F.lit(": "), F.col("raw_name"))
    return header_fields.withColumn(
        "standard_name", F.when(bad, F.raise_error(msg).cast("string")).otherwise(F.col("standard_name")))


def column_order(header_fields: DataFrame) -> list[str]:
    """Standard names of all files, by first position then name (schema metadata only)."""
    rows = (header_fields.groupBy("standard_name").agg(F.min("position").alias("p"))
            .orderBy("p", "standard_name").collect())
    return [r["standard_name"] for r in rows]


def data_lines(decoded: DataFrame, header_fields: DataFrame) -> DataFrame:
    """Non-blank data lines with their field count and their file's header width."""
    expected = header_fields.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("expected"),
        F.map_from_entries(F.collect_list(F.struct("standard_name", "position"))).alias("positions"))
    d = decoded.where((F.col("line_no") > 1) & (F.col("text") != ""))
    return d.join(expected, "file_name").withColumn("n_fields", field_count(F.col("text")))


def malformed_rows(decoded: DataFrame, header_fields: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their header's."""
    d = data_lines(decoded, header_fields)
    return d.where(F.col("n_fields") != F.col("expected")).select(
        "file_name", "line_no", "n_fields", F.col("expected").cast("bigint").alias("expected"),
        F.when(F.col("n_fields") < F.col("expected"), "short").otherwise("long").alias("kind"))


def scan(decoded: DataFrame, header_fields: DataFrame, width: int, columns: list[str],
         na_tokens=NA_TOKENS) -> DataFrame:
    """One row per data line (over-long lines left out), values as text aligned by name.

    Short lines get NULL for their missing fields; empty fields and missing-value
    tokens are NULL; other text is kept exactly, spaces included.
    """
    d = data_lines(decoded, header_fields).where(F.col("n_fields") <= F.col("expected"))
    d = d.withColumn("__f", split_fields(F.col("text"), width))
    cols = []
    for name in columns:
        pos = F.element_at(F.col("positions"), F.lit(name))
        v = F.when(pos.isNotNull() & (pos < F.col("n_fields")), F.element_at(F.col("__f"), (pos + 1).cast("int")))
        cols.append(na_to_null(v, na_tokens).alias(name))
    return d.select("file_name", "line_no", *cols)


def row_values(decoded: DataFrame, header_fields: DataFrame, width: int) -> DataFrame:
    """(file_name, line_no, fields): each data line's values in its own file's column order.

    As in `scan`, over-long lines are left out, missing fields and missing-value tokens are NULL.
    """
    d = data_lines(decoded, header_fields).where(F.col("n_fields") <= F.col("expected"))
    d = d.withColumn("__f", F.slice(split_fields(F.col("text"), width), F.lit(1), F.col("expected").cast("int")))
    return d.select("file_name", "line_no", F.transform(
        "__f", lambda v, i: F.when(i < F.col("n_fields"), na_to_null(v))).alias("fields"))


def type_counts(v: Column) -> list[Column]:
    """How many values there are, and how many of them break each candidate type: bigint, double, boolean."""
    breaks = [v.rlike(INT_PATTERN) & v.try_cast("bigint").isNotNull(),
              v.rlike(DECIMAL_PATTERN) | v.rlike(INFINITY_PATTERN), v.isin(*BOOLEAN_VALUES)]
    return [F.count(v), *[F.count_if(v.isNotNull() & ~b) for b in breaks]]


def type_of(n: Column, not_int: Column, not_decimal: Column, not_boolean: Column) -> Column:
    """The type that follows from `type_counts`; without any value it is double."""
    return (F.when(n == 0, "double").when(not_int == 0, "bigint").when(not_decimal == 0, "double")
            .when(not_boolean == 0, "boolean").otherwise("string"))


def infer_types(scanned: DataFrame, columns: list[str]) -> DataFrame:
    """One type per column over all files: bigint, double, boolean or string.

    One aggregate counts, per column, the values that break each candidate type;
    a column without any value is double, and one junk value makes it string.
    """
    aggs = [count.alias(f"{c}:{k}") for c in columns for k, count in zip("nidb", type_counts(F.col(f"`{c}`")))]
    row = scanned.agg(*aggs) if aggs else None
    items = []
    for i, c in enumerate(columns):
        t = type_of(*(F.col(f"`{c}:{k}`") for k in "nidb"))
        items.append(F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), t.alias("inferred_type")))
    return row.select(F.explode(F.array(*items)).alias("e")).select("e.column_name", "e.inferred_type")


def typed_scan(scanned: DataFrame, types: dict[str, str]) -> DataFrame:
    """The scanned text cast to the inferred types (a value is NULL only if it was)."""
    return scanned.select(*[
        (F.col(f"`{c}`") if t == "string" else F.col(f"`{c}`").try_cast(t)).alias(c) for c, t in types.items()
    ])


def read_landing_files(spark, paths) -> DataFrame:
    """Raw lines of CSV files on disk as (file_name, line_no, line bytes).

    Each file arrives whole as one binary record (one task per file, which suits
    monthly delivery files), is mapped byte-for-byte onto text through Latin-1 so
    that no byte sequence can fail, split on line feeds and mapped back to the
    original bytes.  The result feeds ``decoded_lines`` like the lines table does.
    """
    files = spark.read.format("binaryFile").load(paths).where(F.octet_length("content") > 0)
    text = F.decode(F.col("content"), LATIN1)
    # A final line feed ends the last line; it does not start an empty one.
    ended = F.when(F.endswith(text, F.lit("\n")), F.left(text, F.length(text) - 1)).otherwise(text)
    lines = files.select(F.col("path").alias("file_name"), F.posexplode(F.split(ended, "\n")).alias("i", "t"))
    return lines.select("file_name", (F.col("i") + 1).cast("bigint").alias("line_no"),
                        F.encode(F.col("t"), LATIN1).alias("line"))
