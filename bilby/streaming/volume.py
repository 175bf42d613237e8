"""Running count of topic tweets per UTC hour over a stream of log records.

Counts are kept in the checkpointed state store and emitted in update mode; each
micro-batch's changed windows are written under their batch id, so a retried batch
overwrites its own output and a restart never counts a record twice. A year has 8,760
hours, so all counts stay in state and a record counts however late it arrives.
The final count of a window is its row from the latest batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bilby.functions.text import contains_any
from bilby.functions.times import parse_tweet_time
from bilby.streaming.ingest import record_stream


def hourly_topic_counts(records: DataFrame, topic_terms) -> DataFrame:
    """Streaming-safe aggregate of topic records per hour window."""
    rows = (records.filter(contains_any("text", topic_terms))
                   .withColumn("created_utc", parse_tweet_time("created_at"))
                   .filter(F.col("created_utc").isNotNull()))
    return (rows.groupBy(F.window("created_utc", "1 hour").alias("w"))
                .agg(F.count(F.lit(1)).alias("tweets"))
                .select(F.col("w.start").alias("window_start"), "tweets"))


def start_topic_volume(spark: SparkSession, source_dir: str, topic_terms, sink_dir: str, checkpoint: str,
                       files_per_trigger: int = 7, available_now: bool = True):
    counts = hourly_topic_counts(record_stream(spark, source_dir, files_per_trigger), topic_terms)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # a replayed batch rewrites only its own folder, which this stream created
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
             .parquet(os.path.join(sink_dir, f"batch_id={batch_id}"))

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (counts.writeStream.outputMode("update").foreachBatch(write_batch)
                  .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_topic_volume(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Latest count per window across the written batches."""
    rows = spark.read.parquet(sink_dir)
    w = Window.partitionBy("window_start").orderBy(F.col("batch_id").desc())
    return (rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
                .select("window_start", "tweets"))
