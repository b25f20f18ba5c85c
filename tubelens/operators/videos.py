"""Videos: upload status, the channel-to-video bridge, details and video table.

A listed video is *processed* when the first item of its current status answer
says exactly ``processed`` (case matters).  Its details come from the first
item of its current detail answer; a processed video whose current detail
answer is empty stays in the bridge but has no video row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubelens.functions.columns import (count_value, day_count, duration_seconds, engagement_rate,
                                        field, first_item, full_duration_seconds, item_count,
                                        published_date)
from tubelens.functions.current import latest_per_key
from tubelens.operators.channels import channel_data, channels_asked_for
from tubelens.operators.playlists import channel_items, listed_pairs, playlist_items
from tubelens.sources.landing import Landing

PROCESSED = "processed"


# ---- status -----------------------------------------------------------------

def status_fields(responses: DataFrame, *keep: str) -> DataFrame:
    return responses.select(
        F.col("request_id").alias("video_id"), "fetched_at",
        item_count("id").alias("item_count"),
        field(first_item(), "status.uploadStatus").alias("upload_status"), *keep)


def current_status(landing: Landing) -> DataFrame:
    """Current status answer per video id: video_id, fetched_at, item_count, upload_status."""
    return latest_per_key(status_fields(landing.status_responses), ["video_id"])


def listed_videos(landing: Landing) -> DataFrame:
    """Distinct non-null video ids listed on found channels' current pages."""
    return (playlist_items(landing).where(F.col("video_id").isNotNull())
            .select("video_id").distinct())


def video_status(landing: Landing) -> DataFrame:
    """Upload status of each listed video, verbatim; ``landed`` if any status line exists."""
    status = current_status(landing).select("video_id", "upload_status",
                                            F.lit(True).alias("has_line"))
    return (listed_videos(landing).join(status, "video_id", "left")
            .select("video_id", "upload_status",
                    F.coalesce(F.col("has_line"), F.lit(False)).alias("landed")))


def processed_videos(landing: Landing) -> DataFrame:
    """Listed videos whose current upload status is exactly ``processed``."""
    return video_status(landing).where(F.col("upload_status") == PROCESSED).select("video_id")


def channel_to_video(landing: Landing) -> DataFrame:
    """Distinct (channel_id, video_id) of found channels' processed videos.

    Joined on the video id, which spreads evenly, so the one very large channel
    does not land in a single task.
    """
    processed = current_status(landing).where(F.col("upload_status") == PROCESSED).select("video_id")
    # Semi-join first, then de-duplicate: the join's hash partitioning on the
    # video id already satisfies the distinct, so no further shuffle is needed.
    listed = channel_items(landing).where(F.col("video_id").isNotNull()).select("channel_id", "video_id")
    return listed.join(processed, "video_id", "left_semi").select("channel_id", "video_id").distinct()


# ---- details ----------------------------------------------------------------

def video_answer_fields(responses: DataFrame, *keep: str) -> DataFrame:
    """Project detail lines to the leaves the jobs read (never the description), and the columns to ``keep``."""
    item = first_item()
    return responses.select(
        F.col("request_id").alias("video_id"), "fetched_at",
        item_count("id").alias("item_count"),
        field(item, "id").alias("item_id"),
        field(item, "snippet.channelId").alias("detail_channel_id"),
        field(item, "snippet.title").alias("title"),
        field(item, "snippet.publishedAt").alias("published_text"),
        field(item, "snippet.tags").alias("tags"),
        field(item, "snippet.categoryId").alias("category_id"),
        field(item, "statistics.viewCount").alias("view_count_text"),
        field(item, "statistics.likeCount").alias("like_count_text"),
        field(item, "statistics.commentCount").alias("comment_count_text"),
        field(item, "contentDetails.duration").alias("duration_text"),
        *keep,
    )


def current_video_answers(landing: Landing) -> DataFrame:
    """Current detail answer per video id (any id)."""
    return latest_per_key(video_answer_fields(landing.video_responses), ["video_id"])


def detailed_answers(landing: Landing) -> DataFrame:
    """Current detail answers that hold an item."""
    return current_video_answers(landing).where(F.col("item_count") > 0)


def staged_answers(landing: Landing) -> DataFrame:
    """Current detail answers (with an item) of videos in the bridge."""
    bridge_videos = channel_to_video(landing).select("video_id")
    return detailed_answers(landing).join(bridge_videos, "video_id", "left_semi")


def video_rows(answers: DataFrame, id_column: str = "item_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed video rows (the staged video table's columns) from projected answers.

    ``id_column`` names the answer column used as ``id``; ``keep`` columns are
    carried along after the seven table columns.
    """
    return answers.select(
        F.col(id_column).alias("id"),
        "title",
        published_date(F.col("published_text")).alias("published_at"),
        duration_seconds(F.col("duration_text")).alias("duration"),
        count_value(F.col("view_count_text"), "viewCount").alias("view_count"),
        count_value(F.col("like_count_text"), "likeCount").alias("like_count"),
        count_value(F.col("comment_count_text"), "commentCount").alias("comment_count"),
        *keep,
    )


def video_data(landing: Landing) -> DataFrame:
    """The staged video table: one typed row per processed video with details."""
    return video_rows(staged_answers(landing))


def paired_answers(landing: Landing, how: str = "inner") -> DataFrame:
    """Channel-video pairs with the current detail answer of the video asked for.

    Details belong to the id they were requested under, whatever id the item
    inside the answer names, so no pair is lost or doubled.  The join runs on
    the evenly spread video id; aggregate or rank per channel straight after
    it, before any join on the channel, and the largest channel never gathers
    in one task.
    """
    return channel_to_video(landing).join(detailed_answers(landing), "video_id", how)


def pair_rows(answers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed video fields of each (channel_id, video_id) pair, and the ``keep`` columns."""
    return video_rows(answers, "video_id", ("channel_id", *keep)).withColumnRenamed("id", "video_id")


def staged_pairs(landing: Landing, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per channel-video pair whose video has details."""
    return pair_rows(paired_answers(landing), keep)


def video_scan(landing: Landing) -> DataFrame:
    """Current detail answer time and item count of each processed video with a line."""
    return (processed_videos(landing)
            .join(current_video_answers(landing), "video_id", "inner")
            .select("video_id", "fetched_at", "item_count"))


def response_fields(landing: Landing) -> DataFrame:
    """First item of every current detail answer as typed columns."""
    return detailed_answers(landing).select(
        "video_id", "item_id", F.col("detail_channel_id").alias("channel_id"), "title",
        "published_text",
        F.when(F.col("tags").isNotNull(), F.size("tags")).alias("tag_count"),
        count_value(F.col("view_count_text"), "viewCount").alias("view_count"),
        count_value(F.col("like_count_text"), "likeCount").alias("like_count"),
        count_value(F.col("comment_count_text"), "commentCount").alias("comment_count"),
        "duration_text")


def video_duration_seconds(landing: Landing) -> DataFrame:
    """Duration text of every current detail answer and its seconds (staging rule)."""
    return detailed_answers(landing).select(
        "video_id", "duration_text", duration_seconds(F.col("duration_text")).alias("seconds"))


def engagement_rates(landing: Landing) -> DataFrame:
    """Per staged video: (likes + comments) / views to three decimals, half to even."""
    return video_data(landing).select(
        F.col("id").alias("video_id"),
        engagement_rate(F.col("like_count"), F.col("comment_count"), F.col("view_count")).alias("rate"))


def publish_year_month(landing: Landing) -> DataFrame:
    """Year and month of each staged video's publication date."""
    return video_data(landing).select(
        F.col("id").alias("video_id"),
        F.year("published_at").alias("year"), F.month("published_at").alias("month"))


# ---- joins of the staged tables ----------------------------------------------

def join_channel_bridge(channels: DataFrame, bridge: DataFrame) -> DataFrame:
    """Inner join of channel rows to bridge pairs on ``id = channel_id``."""
    return channels.join(bridge, channels.id == bridge.channel_id, "inner").select(
        channels.id, "name", "published_at", "video_count", "subscriber_count", "view_count",
        bridge.channel_id, bridge.video_id)


def channel_bridge(landing: Landing) -> DataFrame:
    return join_channel_bridge(channel_data(landing), channel_to_video(landing))


def channel_video_detail(landing: Landing) -> DataFrame:
    """One wide row per channel-video pair with channel fields, video fields and rate."""
    channels = channels_asked_for(landing).select(
        F.col("id").alias("channel_id"), F.col("name").alias("channel_name"),
        F.col("view_count").alias("channel_view_count"))
    return staged_pairs(landing).join(channels, "channel_id", "inner").select(
        "channel_id", "channel_name", "channel_view_count", "video_id", "title", "published_at",
        "duration", "view_count", "like_count", "comment_count",
        engagement_rate(F.col("like_count"), F.col("comment_count"), F.col("view_count")).alias("rate"),
        F.year("published_at").alias("year"), F.month("published_at").alias("month"))


# ---- checks and breakdowns over videos --------------------------------------

def upload_status_counts(landing: Landing) -> DataFrame:
    """Per found channel and verbatim upload status: listed (channel, video) pairs."""
    status = current_status(landing).select("video_id", "upload_status")
    return (listed_pairs(landing).join(status, "video_id", "left")
            .groupBy("channel_id", "upload_status").agg(F.count(F.lit(1)).alias("videos")))


def video_owner_mismatch(landing: Landing) -> DataFrame:
    """Bridge pairs whose detail item names another (or no) channel."""
    details = detailed_answers(landing).select("video_id", "detail_channel_id")
    return (channel_to_video(landing).join(details, "video_id", "inner")
            .where(F.col("detail_channel_id").isNull()
                   | (F.col("detail_channel_id") != F.col("channel_id")))
            .select("channel_id", "video_id", "detail_channel_id"))


def tag_counts(landing: Landing) -> DataFrame:
    """Per exact tag text: number of staged videos whose tag list has it."""
    return (staged_answers(landing)
            .select("video_id", F.explode(F.array_distinct("tags")).alias("tag"))
            .where(F.col("tag").isNotNull())
            .groupBy("tag").agg(F.count(F.lit(1)).alias("videos")))


def category_counts(landing: Landing) -> DataFrame:
    """Per found channel and category id: staged videos and their total views."""
    return (staged_pairs(landing, keep=("category_id",)).groupBy("channel_id", "category_id")
            .agg(F.count(F.lit(1)).alias("videos"), F.sum("view_count").alias("total_views")))


def channel_category_trends(landing: Landing) -> DataFrame:
    """Per found channel, category id and publication month: staged videos and views.

    ``videos_change`` is the difference in videos from the previous month in
    which the same channel published videos of that category (null for its
    first such month), so growing and fading categories stand out.  Undated
    videos are left out.  Each staged row carries its own category, and pairs
    are summed on the video-id join before any channel-keyed step; the window
    then runs over the small monthly rows only.
    """
    monthly = (staged_pairs(landing, keep=("category_id",)).where(F.col("published_at").isNotNull())
               .groupBy("channel_id", "category_id", F.year("published_at").alias("year"),
                        F.month("published_at").alias("month"))
               .agg(F.count(F.lit(1)).alias("videos"), F.sum("view_count").alias("total_views")))
    earlier = Window.partitionBy("channel_id", "category_id").orderBy("year", "month")
    return monthly.withColumn("videos_change", F.col("videos") - F.lag("videos").over(earlier))


WHITESPACE = "[ \\t\\n\\r]"


def title_whitespace_issues(landing: Landing) -> DataFrame:
    """Staged videos whose title starts or ends with space, tab, LF or CR."""
    lead = F.col("title").rlike("^" + WHITESPACE)
    trail = F.col("title").rlike(WHITESPACE + "\\z")
    return (video_data(landing).where(F.col("title").isNotNull() & (lead | trail))
            .select(F.col("id").alias("video_id"), "title",
                    F.regexp_replace("title", f"^{WHITESPACE}+|{WHITESPACE}+\\z", "").alias("trimmed"),
                    F.when(lead & trail, F.lit("both")).when(lead, F.lit("leading"))
                    .otherwise(F.lit("trailing")).alias("side")))


def duration_day_part_videos(landing: Landing) -> DataFrame:
    """Staged videos whose duration has a non-zero day part, with both readings."""
    whole = F.col("duration_text").rlike(
        r"^P(\d+Y)?(\d+M)?(\d+W)?(\d+D)?(T(?=\d)(\d+H)?(\d+M)?(\d+([.,]\d+)?S)?)?$")
    return (staged_answers(landing).where(whole & (day_count(F.col("duration_text")) > 0))
            .select(F.col("item_id").alias("video_id"), "duration_text",
                    duration_seconds(F.col("duration_text")).alias("seconds"),
                    full_duration_seconds(F.col("duration_text")).alias("full_seconds")))


def publish_date_mismatch(landing: Landing) -> DataFrame:
    """Bridge pairs whose playlist listing date differs from the detail date."""
    listings = (channel_items(landing)
                .select("channel_id", "video_id",
                        published_date(F.col("listed_published_text")).alias("listing_date"))
                .where(F.col("listing_date").isNotNull()))
    details = staged_pairs(landing).where(F.col("published_at").isNotNull()).select(
        "channel_id", "video_id", F.col("published_at").alias("detail_date"))
    return (listings.join(details, ["channel_id", "video_id"], "inner")
            .where(F.col("listing_date") != F.col("detail_date"))
            .groupBy("channel_id", "video_id", "detail_date")
            .agg(F.min("listing_date").alias("listing_date"))
            .select("channel_id", "video_id", "listing_date", "detail_date"))


def channel_funnel(landing: Landing) -> DataFrame:
    """Per found channel: listed, with a status item, processed, with details."""
    from tubelens.operators.channels import found_channels

    status = current_status(landing).select(
        "video_id", (F.col("item_count") > 0).alias("with_status"),
        (F.col("upload_status") == PROCESSED).alias("processed"))
    details = detailed_answers(landing).select("video_id", F.lit(True).alias("with_details"))
    per_video = (listed_pairs(landing)
                 .join(status, "video_id", "left")
                 .join(details, "video_id", "left"))
    counts = per_video.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count(F.when(F.col("with_status"), 1)).alias("with_status"),
        F.count(F.when(F.col("processed"), 1)).alias("processed"),
        F.count(F.when(F.col("processed") & F.col("with_details"), 1)).alias("with_details"))
    zero = F.lit(0).cast("bigint")
    return (found_channels(landing).join(counts, "channel_id", "left")
            .select("channel_id",
                    *[F.coalesce(F.col(c), zero).alias(c)
                      for c in ("listed", "with_status", "processed", "with_details")]))
