"""Running event counts per tag with exact distinct accounts.

Spark keeps the per (tag, account) row counts in its checkpointed state store;
each micro-batch emits the pairs whose count changed (update mode) and
``foreachBatch`` writes them into a folder named for the batch, overwritten on
replay. A pair's count only grows, so the current table takes each pair's
largest count and sums per tag. The state and the stored pairs are bounded by the
number of distinct (tag, account) pairs, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerlens.session import path_exists


def start_tag_counts(events: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the query; ``events`` is a streaming frame of raw events."""
    pairs = events.groupBy("event", "account_id").agg(F.count(F.lit(1)).alias("n_events"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/pairs/batch_id={batch_id}")

    writer = pairs.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def tag_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts: one row per tag exactly as stored, with rows and distinct accounts."""
    path = f"{out_dir}/pairs"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "event string, n_events bigint, n_accounts bigint")
    pairs = spark.read.option("basePath", path).parquet(path)
    latest = pairs.groupBy("event", "account_id").agg(F.max("n_events").alias("n_events"))
    return latest.groupBy("event").agg(
        F.sum("n_events").cast("long").alias("n_events"),
        F.count(F.lit(1)).cast("long").alias("n_accounts"),
    )
