"""URL filters: stated host and path rules, and token combinations mined from labelled pages.

Frequent-pattern growth finds sets of URL tokens that go with unwanted pages.  Rules with
enough support and confidence are kept if they hold on other labelled pages too, unless a
shorter rule says as much, and are indexed by their rarest token.  Matching looks up each
distinct token set once, not each page.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.frames import fresh, held_out, whole
from tarmac.session import stage

UNWANTED = "label:unwanted"
#: Share of the labelled pages that a token combination must occur in, and be right for.
MIN_SUPPORT = 0.002
#: So many of them at least, since a few pages agree by chance.
MIN_PAGES = 10
MIN_CONFIDENCE = 0.6


@dataclass(frozen=True)
class SiteRule:
    """Allows or blocks a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return ascii_lower(F.regexp_extract(whole(url), pattern, 1)), F.regexp_extract(whole(url), pattern, 2)


def longest_rule(host: Column, path: Column, rules: list[SiteRule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, else nulls."""
    name = verdict = F.when(F.lit(False), F.lit(""))
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        name, verdict = name.when(fits, F.lit(rule.host + rule.path)), verdict.when(fits, F.lit(rule.verdict))
    return name, verdict


def tokens(url: Column) -> Column:
    """Distinct tokens of a URL, sorted: parts of the host, folders, file type, query keys; no bare numbers."""
    host, path = host_and_path(url)
    query = F.regexp_extract_all(whole(url), F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    marked = lambda kind, items: F.transform(F.filter(items, lambda t: (t != "") & ~t.rlike(r"^\d+(\.\w+)?$")), lambda t: F.concat(F.lit(kind), t))
    ending = F.array(F.regexp_extract(path, r"\.(\w+)$", 1))
    return F.array_sort(F.array_distinct(F.concat(marked("host:", F.split(host, "[.-]")), marked("path:", F.split(path, "/")), marked("type:", ending), marked("query:", query))))


@dataclass(frozen=True)
class MinedRules:
    """``rules``: ``antecedent`` (token set), ``confidence`` and ``anchor`` (its rarest token);
    ``names``: the ``name`` under which rules mention a ``token``."""

    rules: DataFrame
    names: DataFrame


def _renamed(sets: DataFrame, key: str, taken: str, names: DataFrame) -> DataFrame:
    """``key`` and ``t``, the names of the tokens in ``taken``; tokens without a name are left out."""
    return sets.select(key, F.explode(taken).alias("token")).join(names, "token").groupBy(key).agg(F.array_sort(F.collect_set("name")).alias("t"))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> MinedRules:
    """Rules for unwanted pages.

    ``labelled`` has ``url`` and ``unwanted`` (boolean; null counts as false).  Rules are mined
    from three quarters of the URLs and must be as sure as ``min_confidence`` on the others too.
    Tokens that always occur together (the many keys of one kind of query, say) would form a
    rule with each of their combinations; they are mined as one, which any of them stands for.
    """
    known = labelled.select(F.monotonically_increasing_id().alias("page"), tokens(F.col("url")).alias("all"), F.coalesce("unwanted", F.lit(False)).alias("unwanted"), held_out(F.col("url"), 4).alias("held_out"))
    known = stage(known, "url-tokens")
    pages = max(1, known.filter("NOT held_out").count())
    support = min(1.0, max(min_support, MIN_PAGES / pages))
    places = known.filter("NOT held_out").select(F.explode("all").alias("token"), F.xxhash64("page").cast("decimal(38,0)").alias("place"))
    together = places.groupBy("token").agg(F.count("*").alias("n"), F.sum("place").alias("places")).filter(F.col("n") >= support * pages * (1 - 1e-9))
    names = stage(together.withColumn("name", F.min("token").over(Window.partitionBy("n", "places"))).select("token", "name"), "url-names")
    known = known.drop("all").join(_renamed(known, "page", "all", names), "page", "left").withColumn("t", F.coalesce("t", F.array().cast("array<string>")))
    known = stage(known.withColumn("items", F.when(F.col("unwanted"), F.array_append("t", UNWANTED)).otherwise(F.col("t"))), "url-baskets")
    baskets = known.filter(~F.col("held_out"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    enough = F.round(F.col("support") * pages) >= MIN_PAGES
    mined = stage(model.associationRules.filter((F.col("consequent")[0] == UNWANTED) & enough).select(F.array_sort("antecedent").alias("antecedent"), "confidence"), "url-rules")
    frequency = baskets.select(F.explode("items").alias("token")).groupBy("token").count()
    rarest = mined.withColumn("token", F.explode("antecedent")).join(frequency, "token").groupBy("antecedent", "confidence").agg(F.min_by("token", F.struct("count", "token")).alias("anchor"))
    index = stage(rarest, "url-index")
    others = known.filter("held_out").groupBy("t").agg(F.count("*").alias("n"), F.count_if("unwanted").alias("right"))
    hits = others.withColumn("anchor", F.explode("t")).join(index, "anchor").filter(F.size(F.array_except("antecedent", "t")) == 0)
    confirmed = hits.groupBy("antecedent").agg((F.sum("right") / F.sum("n")).alias("share")).filter(F.col("share") >= min_confidence)
    found = stage(index.join(confirmed, "antecedent", "left_semi"), "url-confirmed")
    shorter = found.select(F.col("antecedent").alias("part"), F.col("confidence").alias("as_sure"), F.col("antecedent")[0].alias("token"))
    said = (
        found.withColumn("token", F.explode("antecedent"))
        .join(shorter, "token")
        .filter((F.size("part") < F.size("antecedent")) & (F.size(F.array_except("part", "antecedent")) == 0) & (F.col("as_sure") >= F.col("confidence")))
        .select("antecedent")
        .distinct()
    )
    return MinedRules(stage(found.join(said, "antecedent", "left_anti"), "url-kept"), names)


def match_rules(urls: DataFrame, mined: MinedRules) -> DataFrame:
    """Adds ``confidence`` to each row of ``urls``: that of the surest rule its ``url`` fits, else null."""
    taken, key = fresh(urls, "tokens"), fresh(urls, "token_set")
    keyed = urls.drop("confidence").withColumn(taken, tokens(F.col("url"))).withColumn(key, F.sha2(F.array_join(taken, "\n"), 256))
    sets = _renamed(keyed.groupBy(key).agg(F.first(taken).alias(taken)), key, taken, mined.names)
    hits = sets.withColumn("anchor", F.explode("t")).join(mined.rules, "anchor").filter(F.size(F.array_except("antecedent", "t")) == 0)
    return keyed.join(hits.groupBy(key).agg(F.max("confidence").alias("confidence")), key, "left").drop(taken, key)
