"""Counting detail lines per fetch hour as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelens.functions.columns import lag_micros
from tubelens.streaming.sources import answer_stream

LATE_MICROS = 6 * 3600 * 1_000_000


def hour_counts(lines: DataFrame) -> DataFrame:
    """Per UTC fetch hour: lines and lines that landed more than six hours late."""
    late = lag_micros(F.col("landed_at"), F.col("fetched_at")) > LATE_MICROS
    return (lines.groupBy(F.window("fetched_at", "1 hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(late, 1)).alias("late_lines"))
            .select(F.col("hour.start").alias("hour_start"), "lines", "late_lines"))


def start_hour_counts(spark: SparkSession, folder: str, table: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the counting stream; every batch rewrites the (small) hour table.

    No watermark is set: a line that lands days late still adds to its hour,
    and the state holds one row per hour seen.  Counts live in the state store
    under ``checkpoint``, so a restart neither loses nor double counts lines.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    stream = answer_stream(spark, folder, "video_responses", max_files_per_trigger)
    writer = (hour_counts(stream).writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def fetch_hour_counts_stream(spark: SparkSession, folder: str, table: str, checkpoint: str) -> DataFrame:
    query = start_hour_counts(spark, folder, table, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(table)
