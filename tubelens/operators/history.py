"""Answers over time: growth between answers, status changes, channel versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubelens.functions.columns import count_value, field, first_item, item_count
from tubelens.sources.landing import Landing


def _answers_with_items(df: DataFrame, **fields: str) -> DataFrame:
    item = first_item()
    return (df.where(item_count("id") > 0)
              .select("request_id", "fetched_at", *[field(item, p).alias(n) for n, p in fields.items()]))


def video_view_growth(landing: Landing) -> DataFrame:
    """Videos answered at two or more times, views at the first and latest answer."""
    answers = (_answers_with_items(landing.video_responses, views_text="statistics.viewCount")
               .where(F.col("views_text").isNotNull())
               .withColumn("views", count_value(F.col("views_text"), "viewCount")))
    return (answers.groupBy("request_id")
            .agg(F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"),
                 F.min_by("views", "fetched_at").alias("first_views"),
                 F.max_by("views", "fetched_at").alias("last_views"),
                 F.countDistinct("fetched_at").alias("answers"))
            .where(F.col("answers") >= 2)
            .select(F.col("request_id").alias("video_id"), "first_fetched_at", "last_fetched_at",
                    "first_views", "last_views",
                    (F.col("last_views") - F.col("first_views")).alias("growth"), "answers"))


def channel_stat_growth(landing: Landing) -> DataFrame:
    """Channels answered at two or more times, counts at the first and latest answer."""
    answers = _answers_with_items(landing.channel_responses,
                                  subs_text="statistics.subscriberCount",
                                  views_text="statistics.viewCount").select(
        "request_id", "fetched_at",
        count_value(F.col("subs_text"), "subscriberCount").alias("subscribers"),
        count_value(F.col("views_text"), "viewCount").alias("views"))
    return (answers.groupBy("request_id")
            .agg(F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"),
                 F.min_by("subscribers", "fetched_at").alias("first_subscribers"),
                 F.max_by("subscribers", "fetched_at").alias("last_subscribers"),
                 F.min_by("views", "fetched_at").alias("first_views"),
                 F.max_by("views", "fetched_at").alias("last_views"),
                 F.countDistinct("fetched_at").alias("answers"))
            .where(F.col("answers") >= 2)
            .select(F.col("request_id").alias("channel_id"), "first_fetched_at", "last_fetched_at",
                    "first_subscribers", "last_subscribers", "first_views", "last_views", "answers"))


def status_transitions(landing: Landing) -> DataFrame:
    """Videos whose answers carry two or more distinct upload statuses."""
    answers = _answers_with_items(landing.status_responses, status="status.uploadStatus")
    return (answers.groupBy("request_id")
            .agg(F.min_by("status", "fetched_at").alias("first_status"),
                 F.max_by("status", "fetched_at").alias("current_status"),
                 F.countDistinct("fetched_at").alias("answers"),
                 F.size(F.collect_set("status")).alias("statuses"))
            .where(F.col("statuses") >= 2)
            .select(F.col("request_id").alias("video_id"), "first_status", "current_status", "answers"))


def channel_versions(responses: DataFrame) -> DataFrame:
    """One row per (channel, distinct fetch time) of answers with items."""
    answers = _answers_with_items(responses, title="snippet.title",
                                  subs_text="statistics.subscriberCount",
                                  views_text="statistics.viewCount",
                                  videos_text="statistics.videoCount")
    return (answers.dropDuplicates(["request_id", "fetched_at"])
            .select(F.col("request_id").alias("channel_id"), F.col("fetched_at").alias("valid_from"),
                    F.col("title").alias("name"),
                    count_value(F.col("subs_text"), "subscriberCount").alias("subscriber_count"),
                    count_value(F.col("views_text"), "viewCount").alias("view_count"),
                    count_value(F.col("videos_text"), "videoCount").alias("video_count")))


HISTORY_COLUMNS = ["channel_id", "valid_from", "valid_to", "name", "subscriber_count",
                   "view_count", "video_count"]


def close_periods(versions: DataFrame) -> DataFrame:
    """Set each version's ``valid_to`` to the channel's next later ``valid_from``."""
    w = Window.partitionBy("channel_id").orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(w)).select(*HISTORY_COLUMNS)


def channel_history(landing: Landing) -> DataFrame:
    """Every distinct channel answer as a dated version with its validity period."""
    return close_periods(channel_versions(landing.channel_responses))


def append_channel_history(history: DataFrame, new_responses: DataFrame) -> DataFrame:
    """Add versions from newly landed lines to a stored history.

    Only channels with a new version are re-windowed; other channels keep
    their stored rows unchanged.
    """
    new = channel_versions(new_responses).join(
        history.select("channel_id", "valid_from"), ["channel_id", "valid_from"], "left_anti")
    touched = new.select("channel_id").distinct()
    kept = history.join(touched, "channel_id", "left_anti").select(*HISTORY_COLUMNS)
    redo = (history.join(touched, "channel_id", "left_semi").drop("valid_to")
            .unionByName(new))
    return kept.unionByName(close_periods(redo))
