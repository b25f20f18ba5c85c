"""Maintaining the monthly report while answers keep landing.

The four answer tables are read as one stream (a union of four file streams).
Every micro-batch is applied to the stored report like a night's lines (see
``plans.nightly``): its work follows the batch, not the standing state.  Lines
may arrive in any order: a detail may land before its status or page, and a
late retry never replaces a newer answer.  A batch replayed after a restart is
skipped if it was published, and applied anew if it was not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelens import schemas
from tubelens.operators.metrics import newest_month_first
from tubelens.plans.nightly import apply_lines, stored_report
from tubelens.sinks.snapshots import Store
from tubelens.sinks.tables import materialize
from tubelens.sources.landing import ANSWER_TABLES, Landing
from tubelens.streaming.sources import answer_stream


def _envelope(stream: DataFrame, table: str) -> DataFrame:
    token = F.col("page_token") if table == "playlist_pages" else F.lit(None).cast("string")
    return stream.select(F.lit(table).alias("source"), "request_id", token.alias("page_token"),
                         "fetched_at", "landed_at", F.col("response").alias(table))


def batch_lines(batch: DataFrame, requests: DataFrame) -> Landing:
    """The lines of one micro-batch as a landing."""
    def table(name: str) -> DataFrame:
        token = ["page_token"] if name == "playlist_pages" else []
        return batch.where(F.col("source") == name).select(
            "request_id", *token, "fetched_at", "landed_at", F.col(name).alias("response"))

    return Landing(channel_requests=requests, **{name: table(name) for name in ANSWER_TABLES})


def start_monthly_report(spark: SparkSession, folder: str, requests: DataFrame, report: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream over the four answer tables of the landing in ``folder``; the report's store is ``report``."""
    streams = [_envelope(answer_stream(spark, folder, t, max_files_per_trigger), t) for t in ANSWER_TABLES]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_lines(Store(spark, report), batch_lines(materialize(batch), requests), f"{checkpoint} {batch_id}")

    writer = unioned.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_metrics_stream(spark: SparkSession, folder: str, report: str, checkpoint: str) -> DataFrame:
    """Run the stream over everything landed so far and return the report stored below ``report``."""
    requests = spark.read.schema(schemas.CHANNEL_REQUESTS).parquet(f"{folder}/channel_requests.parquet")
    start_monthly_report(spark, folder, requests, report, checkpoint).awaitTermination()
    return newest_month_first(stored_report(Store(spark, report)))
