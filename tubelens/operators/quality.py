"""Checks on a landing: gaps, malformed values, repeats and landing delays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelens.functions.columns import (count_value, field, first_item, is_count_text, item_count,
                                        lag_micros, published_date, utc_date)
from tubelens.functions.current import latest_per_key
from tubelens.operators.channels import channels_asked_for, current_channel_answers, requested_ids
from tubelens.operators.videos import (channel_to_video, current_video_answers, listed_videos,
                                       processed_videos)
from tubelens.sources.landing import Landing

# The count fields checked and read, per source, as (field name, path in the item).
CHANNEL_COUNT_FIELDS = ("videoCount", "subscriberCount", "viewCount")
VIDEO_COUNT_FIELDS = ("viewCount", "likeCount", "commentCount")

SOURCE_TABLES = {
    "channel": "channel_responses",
    "playlist": "playlist_pages",
    "status": "status_responses",
    "video": "video_responses",
}
# The item leaf used to count items in each answer table.
ITEM_LEAF = {
    "channel": "id",
    "playlist": "contentDetails.videoId",
    "status": "id",
    "video": "id",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _count_texts(landing: Landing) -> DataFrame:
    """Long form of count texts in current answers with items: source, id, field, text."""
    def long_form(df: DataFrame, source: str, fields: tuple[str, ...]) -> DataFrame:
        item = first_item()
        cur = latest_per_key(
            df.select("request_id", "fetched_at", item_count("id").alias("item_count"),
                      *[field(item, f"statistics.{f}").alias(f) for f in fields]),
            ["request_id"]).where(F.col("item_count") > 0)
        pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields])
        return (cur.select(F.lit(source).alias("source"), F.col("request_id").alias("id"),
                           F.inline(pairs))
                .where(F.col("text").isNotNull()))

    return _union([long_form(landing.channel_responses, "channel", CHANNEL_COUNT_FIELDS),
                   long_form(landing.video_responses, "video", VIDEO_COUNT_FIELDS)])


def malformed_counts(landing: Landing) -> DataFrame:
    """Count texts that are not ASCII digits fitting 64 bits (they would fail a run)."""
    return (_count_texts(landing).where(~is_count_text(F.col("text")))
            .select("source", "id", "field", F.col("text").alias("value")))


def cast_counts(landing: Landing) -> DataFrame:
    """Every non-null count of current answers as bigint; malformed text fails the job."""
    return _count_texts(landing).select(
        "source", "id", "field", count_value(F.col("text"), "count").alias("value"))


def _published_texts(landing: Landing) -> DataFrame:
    """source, id, published_text over current channel and video answers with items."""
    def one(df: DataFrame, source: str) -> DataFrame:
        cur = latest_per_key(
            df.select("request_id", "fetched_at", item_count("id").alias("item_count"),
                      field(first_item(), "snippet.publishedAt").alias("published_text")),
            ["request_id"]).where(F.col("item_count") > 0)
        return cur.select(F.lit(source).alias("source"), F.col("request_id").alias("id"),
                          "published_text")

    return _union([one(landing.channel_responses, "channel"), one(landing.video_responses, "video")])


def published_dates(landing: Landing) -> DataFrame:
    """Publication text and the calendar date written in it, per current answer."""
    return _published_texts(landing).select(
        "source", "id", "published_text",
        published_date(F.col("published_text")).alias("published_date"))


def invalid_timestamps(landing: Landing) -> DataFrame:
    """Non-null publishedAt texts whose first ten characters are not a date."""
    return (_published_texts(landing)
            .where(F.col("published_text").isNotNull()
                   & published_date(F.col("published_text")).isNull())
            .select("source", "id", F.col("published_text").alias("value")))


def unlanded_channels(landing: Landing) -> DataFrame:
    """Requested channels without any channel answer, as ``kind, id``."""
    return (requested_ids(landing)
            .join(landing.channel_responses.select(F.col("request_id").alias("channel_id")),
                  "channel_id", "left_anti")
            .select(F.lit("channel").alias("kind"), F.col("channel_id").alias("id")))


def unlanded_requests(landing: Landing) -> DataFrame:
    """Lookups a complete run needs whose answers never landed."""
    status = (listed_videos(landing)
              .join(landing.status_responses.select(F.col("request_id").alias("video_id")),
                    "video_id", "left_anti")
              .select(F.lit("status").alias("kind"), F.col("video_id").alias("id")))
    detail = (processed_videos(landing)
              .join(landing.video_responses.select(F.col("request_id").alias("video_id")),
                    "video_id", "left_anti")
              .select(F.lit("detail").alias("kind"), F.col("video_id").alias("id")))
    return _union([unlanded_channels(landing), status, detail])


def video_count_reconciliation(landing: Landing) -> DataFrame:
    """Each found channel's declared video count beside the processed videos found."""
    found = channel_to_video(landing).groupBy("channel_id").agg(F.count(F.lit(1)).alias("found"))
    return (channels_asked_for(landing).select(F.col("id").alias("channel_id"), F.col("video_count").alias("declared"))
            .join(found, "channel_id", "left")
            .select("channel_id", "declared", F.coalesce(F.col("found"), F.lit(0).cast("bigint")).alias("found")))


def _envelopes(landing: Landing, *extra: str) -> DataFrame:
    """All lines of the four answer tables in one shape.

    Columns: source, request_id, page_token (null outside playlists),
    fetched_at, landed_at, item_count, plus ``extra`` columns of the lines.
    """
    frames = []
    for source, table in SOURCE_TABLES.items():
        df = landing.table(table)
        token = F.col("page_token") if source == "playlist" else F.lit(None).cast("string")
        frames.append(df.select(F.lit(source).alias("source"), "request_id",
                                token.alias("page_token"), "fetched_at", "landed_at",
                                item_count(ITEM_LEAF[source]).alias("item_count"), *extra))
    return _union(frames)


def current_answers(landing: Landing) -> DataFrame:
    """Per (source, request, token): current fetch time, lines, answers, items."""
    keys = ["source", "request_id", "page_token"]
    per_answer = (_envelopes(landing).groupBy(*keys, "fetched_at")
                  .agg(F.count(F.lit(1)).alias("lines"), F.max("item_count").alias("item_count")))
    return per_answer.groupBy(*keys).agg(
        F.max("fetched_at").alias("current_fetched_at"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("answers"),
        F.max_by("item_count", "fetched_at").alias("current_items"))


def repeated_lines(landing: Landing) -> DataFrame:
    """Lines stored more than once, verbatim, per answer table.

    Lines with equal keys and equal ``fetched_at`` are copies of one answer, so
    the answers themselves are not read.
    """
    frames = []
    for source, table in SOURCE_TABLES.items():
        df = landing.table(table)
        token = F.col("page_token") if source == "playlist" else F.lit(None).cast("string")
        frames.append(df.select(F.lit(source).alias("source"), "request_id",
                                token.alias("page_token"), "fetched_at", "landed_at"))
    return (_union(frames)
            .groupBy("source", "request_id", "page_token", "fetched_at", "landed_at")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("source", "request_id", "page_token", "fetched_at", "copies"))


HOUR_MICROS = 3600 * 1_000_000


def landing_lag_summary(landing: Landing) -> DataFrame:
    """Per answer table and UTC fetch day: lines, late lines, largest lag."""
    lag = lag_micros(F.col("landed_at"), F.col("fetched_at"))
    return (_envelopes(landing)
            .select("source", utc_date(F.col("fetched_at")).alias("fetch_day"), lag.alias("lag"))
            .groupBy("source", "fetch_day")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("lag") > HOUR_MICROS, 1)).alias("late_lines"),
                 F.floor(F.max("lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds")))


def landing_freshness(landing: Landing) -> DataFrame:
    """Per answer table: lines, distinct requests, empty answers and time range."""
    per_request = (_envelopes(landing)
                   .groupBy("source", "request_id", "page_token")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.count(F.when(F.coalesce(F.col("item_count"), F.lit(0)) == 0, 1)).alias("empty"),
                        F.min("fetched_at").alias("first_fetched_at"),
                        F.max("fetched_at").alias("last_fetched_at"),
                        F.max("landed_at").alias("last_landed_at")))
    return per_request.groupBy("source").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("empty").cast("bigint").alias("empty_answers"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        F.max("last_landed_at").alias("last_landed_at"))


def quarantine_reasons(landing: Landing) -> DataFrame:
    """Lines with items that cannot be used, with every reason that applies.

    Reasons: ``id_mismatch`` (item id null or not the requested id),
    ``bad_count`` (a count that is not ASCII digits fitting 64 bits) and
    ``bad_date`` (a publishedAt whose first ten characters are not a date).
    """
    item = first_item()

    def reasons(df: DataFrame, source: str, counts: tuple[str, ...], dated: bool) -> DataFrame:
        texts = [field(item, f"statistics.{f}") for f in counts]
        bad_count = reduce(lambda a, b: a | b,
                           [t.isNotNull() & ~is_count_text(t) for t in texts], F.lit(False))
        published = field(item, "snippet.publishedAt")
        bad_date = (published.isNotNull() & published_date(published).isNull()) if dated else F.lit(False)
        item_id = field(item, "id")
        flags = F.array(
            F.when(item_id.isNull() | (item_id != F.col("request_id")), F.lit("id_mismatch")),
            F.when(bad_count, F.lit("bad_count")),
            F.when(bad_date, F.lit("bad_date")))
        return (df.where(item_count("id") > 0)
                .select(F.lit(source).alias("source"), "request_id", "fetched_at",
                        F.explode(flags).alias("reason"))
                .where(F.col("reason").isNotNull()))

    return _union([
        reasons(landing.channel_responses, "channel", CHANNEL_COUNT_FIELDS, True),
        reasons(landing.status_responses, "status", (), False),
        reasons(landing.video_responses, "video", VIDEO_COUNT_FIELDS, True),
    ]).distinct()
