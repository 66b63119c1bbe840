"""From raw documents to training batches: filter, deduplicate, decontaminate, mask secrets, pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import decontaminate, length_buckets, quality_rules, secrets, simhash
from tarmac.llm.queries import vocabulary_file
from tarmac.session import stage
from tarmac.sources.tables import load_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the rules learned from the labels keep."""
    return quality_rules.keep_good(docs, quality_rules.learn_from(docs, load_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most three bits."""
    return simhash.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, load_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with live credentials masked in their text."""
    return secrets.redact(docs, "doc_id", "source")


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their token count, padded length and training batch."""
    count = length_buckets.token_counter(spark, vocabulary_file())
    counted = stage(docs.withColumn("n_tokens", count(F.col("text"))), "token-counts")
    return length_buckets.pack(counted, "n_tokens")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies every stage to the documents of ``data_dir``; each result is stored and read again."""
    docs = load_table(spark, data_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
