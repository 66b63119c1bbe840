"""Jobs over a small folder of tables against plain Python versions of what they return.

All texts, credentials, addresses and chats are made up for the test.
"""

import base64
import hashlib
import json
import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tarmac.llm import length_buckets, queries, rule_ensemble
from tarmac.llm.statistics import features, text_statistics

RNG = np.random.default_rng(23)
PIECES = [
    "token", "Secret", "PASSWORD", "passwd", "api_key", "ApiKey", "api__key", "=", ":", " ", "  ", '"', "'", "é", "\n", "AKIA", "AKIAQ7Z2M9", "X4B6N8V1C3", "akia",
    "3f9a0c7b", "e1d52846", "Ab9/_.=-", "kJ3xQv9T", "plain", "#", "漢",
]


def pieced(n):
    return "".join(RNG.choice(PIECES, n))


def prose(n):
    return " ".join("".join(RNG.choice(list("abcdefghiklmnoprstu"), RNG.integers(2, 8))) for _ in range(n))


LOOP = prose(8)
TEXTS = [
    None, "", " \t\r\n", "One", "Two  WORDS", "É é\x0bß\x0c漢", *[pieced(60) for _ in range(120)], *[prose(int(n)) for n in (19, 20, 21, 3_000)],
    *[f"{prose(n)} {LOOP} {prose(5)} {LOOP}" for n in (20, 31, 32, 33, 34, 60)], f"{LOOP} " * 9,
]
URLS = [
    None, "", "no scheme/en/", "http://", "https://Example.COM/en/a?x=/fr/", "http://www.example.com/en/1", "http://www.example.com/EN/1", "http://a.www.example.com/en/", "http://notexample.com/en/",
    "http://example.com/english", "ftp://b.net/es/x#y", "http://net/fr/", "http://b.net/de/", "http://b.internet/fr/", "http://b.net?/es/", "http://b.org/a://c.net/es/", "//b.net/es/", "http://b.net:80/es/", "x\ny://b.NET/fr/\nz",
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    contents = {
        "documents": ([(i, t, "en", f"src{i % 5}", len(t or "")) for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([], "doc_id long, quality int, toxic int"),
        "pages": ([(i, u, None) for i, u in enumerate(URLS)], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in contents.items():
        spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def run_end(text, i, allowed):
    while i < len(text) and text[i] in allowed:
        i += 1
    return i


UPPER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"


def assigned_end(text, i):
    """Where an assignment that starts at ``i`` ends, and its value's length; None if none starts there."""
    name = next((k for k in ("password", "passwd", "secret", "token", "api_key", "apikey") if lowered(text[i : i + len(k)]) == k), None)
    if name is None:
        return None
    i += len(name)
    i = run_end(text, i + (text[i : i + 1] in ("'", '"')), " ")
    if text[i : i + 1] not in (":", "="):
        return None
    i = run_end(text, i + 1, " ")
    i += text[i : i + 1] in ("'", '"')
    end = run_end(text, i, UPPER + UPPER.lower() + DIGITS + "+/_.=-")
    return (end, end - i) if end > i else None


def access_end(text, i):
    end = run_end(text, i + 4, UPPER + DIGITS)
    return (end, end - i) if text.startswith("AKIA", i) and end > i + 4 else None


def hex_end(text, i):
    end = run_end(text, i, DIGITS + "abcdef")
    return (end, end - i) if end > i else None


def spans(text):
    found = []
    for order, (kind, match, shortest) in enumerate([("assign", assigned_end, 12), ("access", access_end, 18), ("hex", hex_end, 16)]):
        i = 0
        while i < len(text):
            hit = match(text, i)
            if hit and hit[1] >= shortest:
                found.append((i, order, f"{kind}:{i}:{hit[0]}"))
            i = hit[0] if hit else i + 1
    return [s for _, _, s in sorted(found)]


def test_secret_spans(spark, tables):
    rows = {r["doc_id"]: r for r in queries.secret_spans(spark, tables).collect()}
    assert len(rows) == len(TEXTS)
    kinds = set()
    for i, text in enumerate(TEXTS):
        want = spans(text or "")
        counts = tuple(sum(s.startswith(kind) for s in want) for kind in ("assign", "access", "hex"))
        kinds |= {k for k, n in enumerate(counts) if n}
        assert tuple(rows[i][f"n_{kind}"] for kind in ("assign", "access", "hex")) == counts
        assert rows[i]["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [s for s in rows[i]["spans"].split(",") if s.split(":")[0] in ("assign", "access", "hex")] == want
    assert kinds == {0, 1, 2}


def test_fingerprints_and_their_components(spark, tables):
    def fingerprint(text):
        w = words(lowered(text or ""))
        shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or [" ".join(w)] * bool(w)
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in TEXTS]
    component = list(range(len(prints)))
    for _ in prints:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    rows = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.simhash_components(spark, tables).collect()}
    assert rows == {i: (f"{p:016x}", component[i]) for i, p in enumerate(prints)}


def test_base_verdict_on_quality(spark, tables):
    def repeated(w):
        windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        seen = Counter(windows)
        return len({i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(8)})

    rows = {r["doc_id"]: r for r in queries.quality_verdicts(spark, tables).collect()}
    for i, text in enumerate(TEXTS):
        w = words(text)
        failed = len(w) < 20 or 100 * repeated(w) > 30 * len(w)
        # without labels there are no learned rules
        assert (rows[i]["n_words"], rows[i]["base_failed"], rows[i]["kept"]) == (len(w), failed, not failed)
    assert {r["base_failed"] for r in rows.values() if r["n_words"] >= 20} == {True, False}


def test_site_rules(spark, tables):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]

    def judged(url):
        _, found, rest = (url or "").partition("://")
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = lowered(rest[:end]), rest[end:].split("?")[0].split("#")[0]
        if not found:
            host = path = ""
        labels = host.split(".")
        fits = [r for r in rules if labels[-len(r[1].split(".")) :] == r[1].split(".") and path.startswith(r[2])]
        best = max(fits, key=lambda r: len(r[1] + r[2]), default=None)
        return host, path, best and best[1] + best[2], best[0] if best else "allow"

    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in queries.url_verdicts(spark, tables).collect()}
    assert rows == {i: judged(u) for i, u in enumerate(URLS)}
    assert {r[2] for r in rows.values()} == {None, *(host + path for _, host, path in rules)}


def test_token_counts(spark, tmp_path):
    merges = [b"th", b"the", b" t", b" the", b"an", b"and", b"\xc3\xa9", b"aa", b"aaaa"]
    ranks = {t: i for i, t in enumerate([*(bytes([b]) for b in range(256)), *merges])}
    vocabulary = tmp_path / "ranks"
    vocabulary.write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for t, i in ranks.items()))

    def pairs_merged(parts):
        while True:
            best = min((ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate([*zip(parts, parts[1:]), (b"", b"none such")]))
            if best[0] == math.inf:
                return len(parts)
            i = best[1]
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]]

    pieces = {"the and then": ["the", " and", " then"], "aaaaaaa é": ["aaaaaaa", " é"], "the42!!": ["the", "42", "!!"], "": [], None: [], "a  the": ["a", " ", " the"]}
    df = spark.createDataFrame([(t,) for t in pieces], "text string")
    count = length_buckets.token_counter(spark, f"file://{vocabulary}")
    found = {r["text"]: r["n"] for r in df.select("text", count(F.col("text")).alias("n")).collect()}
    assert found == {t: 1 + sum(pairs_merged([bytes([b]) for b in p.encode()]) for p in split) for t, split in pieces.items()}


def test_rule_scores(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = rule_ensemble.Model(-0.4, {((0, True, 19.0),): 1.5, ((0, False, 25.0), (2, True, 0.0)): -2.25, ((7, True, 0.2), (0, True, 30.0)): -0.5})
    rows = docs.select(features(text_statistics(F.col("text"))).alias("x"), rule_ensemble.score(F.col("text"), model).alias("p")).collect()
    for x, p in rows:
        total = -0.4 + sum(w for rule, w in model.weights.items() if all((x[f] > cut) == above for f, above, cut in rule))
        assert p == pytest.approx(1 / (1 + math.exp(-total)))
    assert len({round(p, 6) for _, p in rows}) >= 4


def test_chats_of_control_strings_read_back(spark):
    pieces = ["</s>", "<s>", "[INST]", "[/INST]", "<|", "|>", "\\", "\n", "user", "assistant", "<", "|", " ", "é", "x"]
    chats = [[(role, "".join(RNG.choice(pieces, RNG.integers(0, 12)))) for role in RNG.choice(["system", "user", "assistant"], RNG.integers(1, 7))] for _ in range(150)]
    records = [(i, json.dumps({"messages": [{"role": r, "content": t} for r, t in chat]})) for i, chat in enumerate(chats)]
    rows = {r["conv_id"]: r for r in queries.chat_digests(spark.createDataFrame(records, "conv_id long, record string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, chat in enumerate(chats):
        learned = "".join(t for r, t in chat if r == "assistant")
        want = len(chat), digest("".join(f"{r}\n{t}\n" for r, t in chat)), len(learned), digest(learned)
        assert tuple(rows[i])[1:5] == want
