"""Channel lookups: requested ids, current answers, found and missing channels.

A requested id is the exact text of ``channel_requests.channel_id`` (case and
white space matter).  A channel is *found* when the current answer for its id
(latest ``fetched_at``) has at least one item; its first item is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelens.functions.columns import (count_value, field, first_item, item_count,
                                        published_date)
from tubelens.functions.current import latest_per_key
from tubelens.sources.landing import Landing


def requested_ids(landing: Landing) -> DataFrame:
    """Distinct requested channel ids: ``channel_id``."""
    return (landing.channel_requests.select("channel_id")
            .where(F.col("channel_id").isNotNull()).distinct())


def channel_answer_fields(responses: DataFrame, *keep: str) -> DataFrame:
    """Project channel answer lines to the leaves the jobs read, and the columns to ``keep``."""
    item = first_item()
    return responses.select(
        "request_id", "fetched_at",
        item_count("id").alias("item_count"),
        field(item, "id").alias("item_id"),
        field(item, "snippet.title").alias("title"),
        field(item, "snippet.publishedAt").alias("published_text"),
        field(item, "statistics.videoCount").alias("video_count_text"),
        field(item, "statistics.subscriberCount").alias("subscriber_count_text"),
        field(item, "statistics.viewCount").alias("view_count_text"),
        field(item, "contentDetails.relatedPlaylists.uploads").alias("playlist_id"),
        *keep,
    )


def current_channel_answers(landing: Landing) -> DataFrame:
    """Current answer per channel ``request_id`` (any id, requested or not)."""
    return latest_per_key(channel_answer_fields(landing.channel_responses), ["request_id"])


def requested_current_answers(landing: Landing) -> DataFrame:
    """Current answers of requested ids; ids with no line are absent."""
    return current_channel_answers(landing).join(
        requested_ids(landing).withColumnRenamed("channel_id", "request_id"),
        "request_id", "left_semi")


def found_answers(landing: Landing) -> DataFrame:
    """Current answers with items, for requested ids only."""
    return requested_current_answers(landing).where(F.col("item_count") > 0)


def channel_scan(landing: Landing) -> DataFrame:
    """Per requested id with any line: its current answer's time and item count."""
    return requested_current_answers(landing).select(
        F.col("request_id").alias("channel_id"), "fetched_at", "item_count")


def found_channels(landing: Landing) -> DataFrame:
    """Requested ids whose current answer holds a channel."""
    return found_answers(landing).select(F.col("request_id").alias("channel_id"))


def missing_channels(landing: Landing) -> DataFrame:
    """Requested ids not found; ``landed`` tells whether any line exists."""
    answers = current_channel_answers(landing).select(
        F.col("request_id").alias("channel_id"), "item_count", F.lit(True).alias("has_line"))
    return (requested_ids(landing).join(answers, "channel_id", "left")
            .where(F.coalesce(F.col("item_count"), F.lit(0)) == 0)
            .select("channel_id", F.coalesce(F.col("has_line"), F.lit(False)).alias("landed")))


def uploads_playlist(landing: Landing) -> DataFrame:
    """Uploads playlist id of each found channel: ``channel_id, playlist_id``."""
    return found_answers(landing).select(F.col("request_id").alias("channel_id"), "playlist_id")


def channel_rows(answers: DataFrame, id_column: str = "item_id",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed channel rows from projected answer lines (see channel_answer_fields).

    ``id_column`` names the answer column used as ``id``; ``keep`` columns are
    carried along after the six table columns.
    """
    return answers.select(
        F.col(id_column).alias("id"),
        F.col("title").alias("name"),
        published_date(F.col("published_text")).alias("published_at"),
        count_value(F.col("video_count_text"), "videoCount").alias("video_count"),
        count_value(F.col("subscriber_count_text"), "subscriberCount").alias("subscriber_count"),
        count_value(F.col("view_count_text"), "viewCount").alias("view_count"),
        *keep,
    )


def channel_data(landing: Landing) -> DataFrame:
    """The staged channel table: one typed row per found requested channel."""
    return channel_rows(found_answers(landing))


def channels_asked_for(landing: Landing) -> DataFrame:
    """Typed rows of found requested channels, with ``id`` the id asked for.

    Playlists, pairs and reports know a channel by that id, whatever id the
    item inside its answer names.
    """
    return channel_rows(found_answers(landing), "request_id")


def nonempty_guard(landing: Landing) -> DataFrame:
    """One row: how many requested channels were found and whether a run may write."""
    return found_answers(landing).agg(F.count(F.lit(1)).alias("found_channels")).select(
        "found_channels", (F.col("found_channels") > 0).alias("will_write"))


def near_miss_requests(landing: Landing) -> DataFrame:
    """Unfound requested ids equal to a found id after trimming and lower-casing.

    Both sides are keyed by the normalised text, so this is an equi-join, not a
    comparison of all pairs.
    """
    def norm(c):
        # Leading and trailing white space removed, then Unicode lower case.
        return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+\z", ""))

    missing = missing_channels(landing).select(
        F.col("channel_id").alias("requested_id"), norm(F.col("channel_id")).alias("key"))
    found = found_channels(landing).select("channel_id", norm(F.col("channel_id")).alias("key"))
    return (missing.join(found, "key", "inner")
            .where(F.col("requested_id") != F.col("channel_id"))
            .select("requested_id", "channel_id"))


def channel_name_collisions(landing: Landing) -> DataFrame:
    """Non-null names held by two or more distinct found channel ids."""
    return (channel_data(landing).where(F.col("name").isNotNull())
            .groupBy("name").agg(F.countDistinct("id").alias("channels"))
            .where(F.col("channels") >= 2))
