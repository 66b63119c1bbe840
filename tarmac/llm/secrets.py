"""Secret scans: credentials in texts, judged by who else owns the same value.

A value that many owners have is an example copied from documentation; one that a single
owner has and that looks random is taken for a live credential.  Candidates are hashed, the
hashes are counted over all texts by repository and owner, and the counts go back to the spans.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import fresh, whole
from tarmac.session import stage

_VALUE = r"[A-Za-z0-9+/_.=-]+"
#: Kinds that are always reported: pattern, shortest value, words of which a text must hold one.
BASE = {
    "assign": (re.compile(r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?(" + _VALUE + ")", re.A), 12, ("password", "passwd", "secret", "token", "api")),
    "access": (re.compile("AKIA[A-Z0-9]+"), 18, ("akia",)),
    "hex": (re.compile("[0-9a-f]{16,}"), 16, ()),
}
#: Kinds that are reported only if the value looks live.
MORE = {
    "issued": (re.compile(r"gh[pousr]_[A-Za-z0-9]{20,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{30,}"), 16, ("gh", "xox", "sk_live_", "aiza")),
    "signed": (re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"), 20, ("eyj",)),
}
KINDS = (*BASE, *MORE)
#: From so many owners on, a value is an example.
COPIED_OWNERS = 3
#: Bits per character that a random value has at least.
MIN_ENTROPY = 2.8

SPAN = "struct<kind: string, start: int, end: int, value_start: int, hash: string, random: boolean>"


def _entropy(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def _spans(text: str) -> list[dict]:
    low, found = text.lower(), []
    for kind, (pattern, shortest, hints) in (BASE | MORE).items():
        if hints and not any(h in low for h in hints):
            continue
        for m in pattern.finditer(text):
            group = m.lastindex or 0
            value = m[group]
            if len(value) >= shortest:
                random = _entropy(value) >= MIN_ENTROPY and "example" not in value.lower()
                found.append({"kind": kind, "start": m.start(), "end": m.end(), "value_start": m.start(group), "hash": hashlib.sha256(value.encode()).hexdigest()[:32], "random": random})
    return found


def scan(text: Column) -> Column:
    """Candidate spans of a whole text, in code points; a null text has none."""

    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(_spans)

    return F.pandas_udf(spans, f"array<{SPAN}>")(whole(text))


def judge(scanned: DataFrame, spans: str, repository: str, owner: str) -> DataFrame:
    """Gives each candidate in the column ``spans`` its ``verdict`` from the whole corpus.

    ``copied``: at least three owners have the value; ``live``: fewer have it and it looks
    random; ``weak``: neither.  Null repositories and owners count as one each.  Candidates of
    the kinds in `MORE` stay only if live.  All rows and other columns stay; the spans are
    ordered by start, then kind.
    """
    row = fresh(scanned, "row_number")
    rows = stage(scanned.withColumn(row, F.monotonically_increasing_id()), "secret-candidates")
    found = rows.select(row, F.col(repository).alias("repository"), F.col(owner).alias("owner"), F.explode(spans).alias("span"))
    owned = found.groupBy(F.col("span.hash").alias("hash"), "owner", "repository").agg(F.lit(1).alias("one"))
    spread = owned.groupBy("hash", "owner").count().groupBy("hash").agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    known = found.withColumn("hash", F.col("span.hash")).join(stage(spread, "secret-owners"), "hash")
    verdict = F.when(F.col("owners") >= COPIED_OWNERS, "copied").when(F.col("span.random"), "live").otherwise("weak")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("span.kind")).cast("int")
    judged = known.select(row, F.struct(F.col("span.start"), order.alias("order"), "span.kind", "span.end", "span.value_start", verdict.alias("verdict"), "owners", "repositories").alias("s"))
    kept = judged.filter(F.col("s.kind").isin(*BASE) | (F.col("s.verdict") == "live"))
    judged_spans = fresh(rows, "judged")
    by_row = kept.groupBy(row).agg(F.sort_array(F.collect_list("s")).alias(judged_spans))
    some = rows.filter(F.size(spans) > 0).join(by_row, row, "left").withColumn(spans, F.col(judged_spans)).drop(judged_spans)
    none = rows.filter(F.size(spans) == 0).withColumn(spans, F.lit(None).cast(some.schema[spans].dataType))
    return none.unionByName(some).withColumn(spans, F.coalesce(spans, F.array().cast(some.schema[spans].dataType))).drop(row)


def redact(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """The same rows and columns, with the values of live credentials in ``text`` masked.

    A null text holds none and stays null.
    """
    spans = fresh(docs, "secrets")
    judged = judge(docs.withColumn(spans, scan(F.col("text"))), spans, repository, owner)
    live = F.filter(spans, lambda s: s["verdict"] == "live")

    def mask(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        def one(text, begin, end):
            parts, done = [], 0
            for a, b in sorted(zip(begin, end, strict=True)):
                if a >= done:  # else it overlaps the value before, which several kinds may find
                    parts += [text[done:a], "[secret]"]
                done = max(done, b)
            return "".join([*parts, text[done:]])

        return pd.Series([one(*x) for x in zip(texts, starts, ends, strict=True)], dtype=object)

    masked = F.pandas_udf(mask, "string")(F.col("text"), F.transform(live, lambda s: s["value_start"]), F.transform(live, lambda s: s["end"]))
    clean = judged.filter(F.size(live) == 0)
    return clean.unionByName(judged.filter(F.size(live) > 0).withColumn("text", masked)).select(*docs.columns)
