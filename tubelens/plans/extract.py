"""Building and staging the three flat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelens.operators.channels import channel_rows, found_answers
from tubelens.operators.playlists import listed_pairs
from tubelens.operators.videos import PROCESSED, current_status, current_video_answers, pair_rows
from tubelens.sinks.tables import materialize, replace_tables, row_counts
from tubelens.sources.landing import Landing

STAGED_ORDER = ("channel_data", "video_data", "channel_to_video")


def listed_answers(landing: Landing) -> DataFrame:
    """Every listed (channel_id, video_id) with its current status and, if processed, its current detail answer.

    ``has_status`` and ``has_detail`` are null where no line ever landed.  The
    completeness check and the staged tables both come from these rows, so the
    large answer tables are read and brought together once.
    """
    status = current_status(landing).select("video_id", "upload_status", F.lit(True).alias("has_status"))
    details = current_video_answers(landing).drop("tags").withColumns(
        {"has_detail": F.lit(True), "upload_status": F.lit(PROCESSED)})
    return (listed_pairs(landing).join(status, "video_id", "left")
            .join(details, ["video_id", "upload_status"], "left"))


def videos_of_pairs(pairs: DataFrame) -> DataFrame:
    """The video table's rows from materialised pairs: one per video with details."""
    return (pairs.where(F.col("item_count") > 0).dropDuplicates(["video_id"])
            .select(F.col("item_id").alias("id"), "title", "published_at", "duration",
                    "view_count", "like_count", "comment_count"))


def any_channel_found(landing: Landing) -> bool:
    """True when at least one requested channel is found (a run may write)."""
    return not found_answers(landing).isEmpty()


def stage_tables(landing: Landing, target: str, jdbc_options: dict | None = None,
                 listed: DataFrame | None = None) -> dict[str, DataFrame] | None:
    """Replace the three staged tables at ``target``; None when no channel is found.

    All three tables are materialised first, so malformed counts (which raise)
    or any other failure stop the job before a single table is dropped.  They
    are then written in the order channel_data, video_data, channel_to_video;
    in a folder they appear together (see ``replace_tables``).  ``listed`` are
    the rows of ``listed_answers``, if the caller has them.
    Returns the materialised frames, with the ``pairs`` that the last two
    come from and the channels' ``names`` by the id asked for.
    """
    if not any_channel_found(landing):
        return None
    processed = (listed or listed_answers(landing)).where(F.col("upload_status") == PROCESSED)
    pairs = materialize(pair_rows(processed, keep=("item_id", "item_count")))
    channels = materialize(channel_rows(found_answers(landing), keep=("request_id",)))
    tables = {"channel_data": channels.drop("request_id"),
              "video_data": materialize(videos_of_pairs(pairs)),
              "channel_to_video": pairs.select("channel_id", "video_id"),
              "pairs": pairs, "names": channels.select(F.col("request_id").alias("id"), "name")}
    replace_tables({name: tables[name] for name in STAGED_ORDER}, target, jdbc_options)
    return tables


def empty_counts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(name, 0) for name in STAGED_ORDER], "table string, row_count bigint")


def extract_tables(spark: SparkSession, landing: Landing, target: str,
                   jdbc_options: dict | None = None) -> DataFrame:
    """Stage the three tables and return ``table, row_count`` read back from the target."""
    if stage_tables(landing, target, jdbc_options) is None:
        return empty_counts(spark)
    return row_counts(spark, target, list(STAGED_ORDER))


def staged_row_counts(spark: SparkSession, target: str) -> DataFrame:
    return row_counts(spark, target, list(STAGED_ORDER)).select(
        "table", F.col("row_count").cast("bigint"))
