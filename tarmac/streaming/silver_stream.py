"""Raw rows cleaned as they stream in, and running counts of distinct records per month.

Both deduplicate across micro-batches with streaming state keyed by the whole
raw row, so a row repeated in a later file is dropped.  That state holds one
entry per distinct raw row; on a cluster it belongs in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).  A restart resumes from the
checkpoint: processed files and the dedup state are not redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import clean
from tarmac.plans.silver import repaired_frame
from tarmac.streaming.sources import parquet_stream


def clean_stream(raw: DataFrame) -> DataFrame:
    """Streaming silver rows: deduplicated, typed, repaired, normalized, dated.

    The outlier flag needs quartiles over the whole table, which an append-only
    sink cannot revise; it is left to the batch job over the sink.
    """
    raw = clean.standardize_headers(raw)
    if "file_id" in raw.columns:
        raw = raw.drop("file_id")
    deduped = clean.nan_as_null(raw).dropDuplicates()
    df = repaired_frame(clean.cast_types(deduped))
    df = clean.normalize_codes(df)
    return clean.derive_period_date(df).drop("unnamed_21")


def stream_to_silver(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Run the cleaning stream over everything available at ``source`` and return the sink."""
    q = (clean_stream(parquet_stream(spark, source)).writeStream.format("parquet")
         .option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(sink)


def monthly_record_counts(raw: DataFrame) -> DataFrame:
    """Running count of distinct raw records per reporting month."""
    if "file_id" in raw.columns:
        raw = raw.drop("file_id")
    return clean.nan_as_null(raw).dropDuplicates().groupBy("year", "month").agg(F.count(F.lit(1)).alias("total"))


def stream_monthly_counts(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Keep the per-month counts current in ``sink``; each micro-batch rewrites the
    months it changed (update mode through ``foreachBatch``)."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    q = (monthly_record_counts(parquet_stream(spark, source)).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint).foreachBatch(upsert)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return latest_counts(spark, sink)


def latest_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The newest count of each month over all update batches written so far."""
    updates = spark.read.parquet(sink)
    latest = updates.groupBy("year", "month").agg(
        F.max(F.struct("batch_id", "total")).getField("total").alias("total"))
    return latest
