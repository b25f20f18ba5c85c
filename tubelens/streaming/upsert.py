"""Keeping the video table current from a stream of detail answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tubelens import schemas
from tubelens.plans.merge import video_updates
from tubelens.sinks.upsert import read_standing, upsert_latest
from tubelens.streaming.sources import answer_stream


def start_video_upsert(spark: SparkSession, folder: str, table: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Stream the detail answers of the landing in ``folder`` into ``table`` by key.

    Each batch is reduced to its newest answer with items per video and merged
    by key (newest ``fetched_at`` wins).  The merge is idempotent, so a batch
    replayed after a restart from ``checkpoint`` changes nothing twice.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(video_updates(batch), table, "id")

    stream = answer_stream(spark, folder, "video_responses", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def video_answers_stream_upsert(spark: SparkSession, folder: str, table: str, checkpoint: str) -> DataFrame:
    """Process all landed detail answers as a stream and return the video table."""
    query = start_video_upsert(spark, folder, table, checkpoint)
    query.awaitTermination()
    standing = read_standing(spark, table)
    if standing is None:  # no answer had an item
        return video_updates(spark.createDataFrame([], schemas.VIDEO_RESPONSES))
    return standing
