"""Jobs over a folder of tables: each applies one text operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import chat_format, class_model, decontaminate, length_buckets, long_repeats, manifest, periodic_runs, quality_rules, rule_ensemble, secrets, simhash, source_mix, url_rules
from tarmac.llm.frames import held_out, running_total, whole, words
from tarmac.session import stage
from tarmac.sources.tables import load_table

GOOD_SCORE = 0.7

SITE_RULES = [
    url_rules.SiteRule("allow", "com"),
    url_rules.SiteRule("block", "example.com", "/en/"),
    url_rules.SiteRule("allow", "www.example.com", "/en/"),
    url_rules.SiteRule("block", "net", "/es/"),
    url_rules.SiteRule("block", "net", "/fr/"),
]


def vocabulary_file() -> str:
    """The byte-pair ranks in the folder that ``TOKENIZER_DIR`` names."""
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the learned rules keep it."""
    docs = load_table(spark, data_dir, "documents")
    rules = quality_rules.learn_from(docs, load_table(spark, data_dir, "labels"))
    judged = docs.select("doc_id", quality_rules.judge(F.col("text"), rules).alias("v"))
    counts = [F.col(f"v.counts.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "v.base_failed", "v.kept", "v.rule")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good, by a model that never saw the held-out fold."""
    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    model = rule_ensemble.fit_from(docs, labels.filter(~held_out(F.col("doc_id"), 4)))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), rule_ensemble.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, padded length and training batch."""
    count = length_buckets.token_counter(spark, vocabulary_file())
    counted = load_table(spark, data_dir, "documents").select("doc_id", count(F.col("text")).alias("n_tokens"))
    return length_buckets.pack(stage(counted, "token-counts"), "n_tokens")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed: by the longest site rule that fits, else by mined token rules.

    The number in a page's path names its document; pages of low-quality documents are unwanted.
    """
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    labels = load_table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 0).alias("unwanted"))
    named = pages.withColumn("doc_id", F.regexp_extract(F.col("url"), r"://[^?#]*/(\d{1,18})\b", 1).try_cast("long"))
    judged = url_rules.match_rules(pages, url_rules.mine_rules(named.join(labels, "doc_id")))
    host, path = url_rules.host_and_path(F.col("url"))
    rule, verdict = url_rules.longest_rule(F.col("host"), F.col("path"), SITE_RULES)
    mined = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    parts = judged.select("page_id", host.alias("host"), path.alias("path"), "confidence")
    return parts.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, mined).alias("verdict"), "confidence")


def chat_digests(records: DataFrame) -> DataFrame:
    """Formats each chat record and digests what can be read back from the training text.

    ``records`` has ``conv_id`` and ``record`` (JSON).  ``turns_sha256`` covers each turn's role and
    text, with a newline after either.
    """
    chats = chat_format.format_chats(records).select("conv_id", "formatted", "pieces")
    learned = F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: chat_format.unescape(p["text"])), "")
    read = chats.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, where they are, and how many look live."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "source", secrets.scan(F.col("text")).alias("spans"))
    judged = secrets.judge(docs, "spans", "doc_id", "source")
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda field, *values: F.filter("spans", lambda s: s[field].isin(*values))
    return judged.select(
        "doc_id",
        *[F.size(of("kind", kind)).cast("long").alias(f"n_{kind}") for kind in secrets.BASE],
        F.sha2(named(of("kind", *secrets.BASE)), 256).alias("base_sha256"),
        named(F.col("spans")).alias("spans"),
        F.size(of("verdict", "live")).cast("long").alias("n_live"),
        F.size(of("verdict", "copied")).cast("long").alias("n_copied"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id among its near-duplicates."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", simhash.fingerprint(F.col("text")).alias("print"))
    grouped = simhash.with_component(stage(docs, "fingerprints"), "doc_id")
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, once per item, with score and overlaps."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.leaks(docs, load_table(spark, data_dir, "benchmark")).select("doc_id", F.explode("leaks").alias("hit"))
    return found.select("doc_id", F.col("hit.item").alias("item_id"), "hit.score", F.col("hit.question").alias("question_overlap"), F.col("hit.answer").alias("answer_overlap"))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document by word classes and by word shares, learned without the held-out fold."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", held_out(F.col("doc_id"), 7).alias("held_out"), "text")
    model = class_model.fit(docs.filter(~F.col("held_out")))
    scored = class_model.score(docs, "text", model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def long_repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    kept = long_repeats.remove_repeats(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    docs = load_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "source", F.size(words(whole(F.col("text")))).cast("long").alias("size"))
    names = load_table(spark, data_dir, "documents").select("source").distinct().withColumn("unnamed", F.col("source").isNull())
    weights = running_total(names, [], ["unnamed", "source"], F.lit(1), "place", "places").select("source", (F.col("place") % 3 + 1).alias("weight"))
    mixed = source_mix.mix(docs, weights, "doc_id")
    taken = mixed.pieces.groupBy("mix_row").agg(F.sum(F.col("end") - F.col("begin")).alias("taken"))
    return mixed.rows.join(taken, "mix_row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the longest one, and digests of all runs and of the collapsed text."""
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("f"))
    runs = F.col("f.runs")
    best = F.array_max(F.transform(runs, lambda r: F.struct(r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    listed = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    part = found.select("doc_id", "f", best.alias("best"), listed.alias("listed"))
    length, period = F.col("best.length"), -F.col("best.shorter")
    return part.select(
        "doc_id", F.size("f.runs").cast("long").alias("n_runs"), (-F.col("best.before")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2("listed", 256).alias("runs_sha256"), F.sha2("f.collapsed", 256).alias("collapsed_sha256"),
    )


def manifest_checks(leaves: DataFrame) -> DataFrame:
    """Builds the manifest of ``leaves`` (doc_id, lang, leaf) and checks each row's digest as ``found`` now."""
    built = manifest.build(leaves, "lang", "doc_id")
    folded = built.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.proof(F.col("path")), 256).alias("proof_sha256"), manifest.refold(F.col("found"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
