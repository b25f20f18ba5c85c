"""Uploads playlists: current pages, listed items, gaps and page order.

A playlist is a chain of pages linked by tokens: the first page is requested
with a null token and each page names the token of the next one.  Only the
uploads playlists of found requested channels are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelens.functions.columns import item_count
from tubelens.functions.current import latest_per_key
from tubelens.operators.channels import uploads_playlist
from tubelens.sources.landing import Landing


def found_playlists(landing: Landing) -> DataFrame:
    """``channel_id, playlist_id`` of found channels that name a playlist."""
    return uploads_playlist(landing).where(F.col("playlist_id").isNotNull())


def page_fields(pages: DataFrame, *keep: str) -> DataFrame:
    """Project page lines to the fields the jobs read, and the columns to ``keep``."""
    return pages.select(
        F.col("request_id").alias("playlist_id"), "page_token", "fetched_at",
        F.col("response.nextPageToken").alias("next_page_token"),
        F.col("response.pageInfo.totalResults").alias("declared_total"),
        item_count("contentDetails.videoId").alias("item_count"),
        F.col("response.items.contentDetails").alias("items"),
        *keep,
    )


def current_pages(landing: Landing) -> DataFrame:
    """Current line per (playlist, token) of found channels' uploads playlists.

    The semi-join against the found playlist ids runs before the per-page
    window, so pages of other playlists are never shuffled.
    """
    wanted = found_playlists(landing).select("playlist_id").distinct()
    pages = page_fields(landing.playlist_pages).join(wanted, "playlist_id", "left_semi")
    return latest_per_key(pages, ["playlist_id", "page_token"])


def _explode_items(pages: DataFrame, *keep: str) -> DataFrame:
    return (pages.select(*keep, "page_token", F.explode("items").alias("item"))
            .select(*keep, "page_token",
                    F.col("item.videoId").alias("video_id"),
                    F.col("item.videoPublishedAt").alias("listed_published_text")))


def playlist_items(landing: Landing) -> DataFrame:
    """One row per item on the current pages: ``playlist_id, page_token, video_id``."""
    return _explode_items(current_pages(landing), "playlist_id").select(
        "playlist_id", "page_token", "video_id")


def channel_items(landing: Landing) -> DataFrame:
    """Items of current pages tagged with the channel owning the playlist.

    Columns: channel_id, playlist_id, page_token, video_id, listed_published_text.
    The playlist-to-channel map has one row per found channel; adaptive
    execution broadcasts it once its measured size is small and otherwise
    splits the partition of the one very long playlist.
    """
    pages = current_pages(landing).join(found_playlists(landing), "playlist_id", "inner")
    return _explode_items(pages, "channel_id", "playlist_id")


def listed_pairs(landing: Landing) -> DataFrame:
    """Distinct ``channel_id, video_id`` listed for found channels."""
    return (channel_items(landing).where(F.col("video_id").isNotNull())
            .select("channel_id", "video_id").distinct())


def playlist_page_gaps(landing: Landing) -> DataFrame:
    """Missing and orphan pages of found channels' uploads playlists.

    Expected pairs are the null first-page token of each playlist plus every
    non-empty ``nextPageToken`` on a current page; landed pairs are the
    (playlist, token) of all its lines.  Both sets are tagged and grouped in
    one aggregation (nulls group together), and pairs in only one set are kept.
    """
    playlists = found_playlists(landing).select("playlist_id").distinct()
    heads = playlists.select("playlist_id", F.lit(None).cast("string").alias("page_token"))
    linked = (current_pages(landing)
              .where(F.col("next_page_token").isNotNull() & (F.col("next_page_token") != ""))
              .select("playlist_id", F.col("next_page_token").alias("page_token")))
    expected = heads.unionByName(linked).withColumn("expected", F.lit(1)).withColumn("landed", F.lit(0))
    landed = (landing.playlist_pages
              .select(F.col("request_id").alias("playlist_id"), "page_token")
              .join(playlists, "playlist_id", "left_semi")
              .withColumn("expected", F.lit(0)).withColumn("landed", F.lit(1)))
    both = (expected.unionByName(landed)
            .groupBy("playlist_id", "page_token")
            .agg(F.max("expected").alias("expected"), F.max("landed").alias("landed")))
    return (both.where(F.col("expected") != F.col("landed"))
            .select("playlist_id", "page_token",
                    F.when(F.col("expected") == 1, F.lit("missing"))
                    .otherwise(F.lit("orphan")).alias("problem")))


def repeated_listings(landing: Landing) -> DataFrame:
    """(playlist, video) pairs listed more than once on current pages."""
    return (playlist_items(landing).groupBy("playlist_id", "video_id")
            .agg(F.count(F.lit(1)).alias("listings"))
            .where(F.col("listings") > 1))


def playlist_item_totals(landing: Landing) -> DataFrame:
    """Declared total of each playlist beside the items its pages list."""
    pages = current_pages(landing)
    per_playlist = (pages.groupBy("playlist_id").agg(
        F.max(F.when(F.col("page_token").isNull(), F.lit(1)).otherwise(F.lit(0))).alias("has_first"),
        F.max(F.when(F.col("page_token").isNull(), F.col("declared_total"))).alias("declared_total"),
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.coalesce(F.col("item_count"), F.lit(0))).cast("bigint").alias("listed_items"))
        .where(F.col("has_first") == 1))
    distinct_videos = (playlist_items(landing).where(F.col("video_id").isNotNull())
                       .groupBy("playlist_id")
                       .agg(F.countDistinct("video_id").alias("distinct_videos")))
    return (per_playlist.join(distinct_videos, "playlist_id", "left")
            .select("playlist_id", "declared_total", "pages", "listed_items",
                    F.coalesce(F.col("distinct_videos"), F.lit(0)).cast("bigint").alias("distinct_videos")))


def playlist_page_order(landing: Landing) -> DataFrame:
    """Number each playlist's pages by following tokens from the first page.

    A chain can hold hundreds of thousands of pages, so it is never walked in
    one task.  Instead the successor links are doubled: level i maps each page
    to the page 2**i steps ahead together with the items on the pages it skips
    (one self-join per level).  Starting from the first pages, positions are
    then filled in from the highest level down, one join per level, keeping the
    lowest position per page so a loop ends at the first page already reached.
    All work is joins over the page table; the Python loop only runs over the
    log2(longest chain) levels, and each level is checkpointed to cut lineage.
    """
    pages = (current_pages(landing)
             .select("playlist_id", "page_token", "next_page_token",
                     F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("items"))
             .checkpoint(eager=True))
    longest = pages.groupBy("playlist_id").count().agg(F.max("count")).first()[0] or 0
    levels = max(int(longest).bit_length(), 1)

    links = pages.where(F.col("next_page_token").isNotNull() & (F.col("next_page_token") != ""))
    targets = pages.select("playlist_id", F.col("page_token").alias("to_token"))
    jump = (links.join(targets, (links.playlist_id == targets.playlist_id)
                       & (links.next_page_token == targets.to_token), "inner")
            .select(links.playlist_id, links.page_token, "to_token", F.col("items").alias("skipped"))
            .checkpoint(eager=True))
    jumps = [jump]
    for _ in range(1, levels):
        a, b = jump.alias("a"), jump.alias("b")
        jump = (a.join(b, (F.col("a.playlist_id") == F.col("b.playlist_id"))
                       & (F.col("a.to_token") == F.col("b.page_token")), "inner")
                .select(F.col("a.playlist_id"), F.col("a.page_token"), F.col("b.to_token"),
                        (F.col("a.skipped") + F.col("b.skipped")).alias("skipped"))
                .checkpoint(eager=True))
        jumps.append(jump)

    known = pages.where(F.col("page_token").isNull()).select(
        "playlist_id", "page_token", F.lit(0).cast("bigint").alias("pos"),
        F.lit(0).cast("bigint").alias("items_before"))
    for level in range(levels - 1, -1, -1):
        j = jumps[level]
        step = (known.join(j, (known.playlist_id == j.playlist_id)
                           & known.page_token.eqNullSafe(j.page_token), "inner")
                .select(known.playlist_id, F.col("to_token").alias("page_token"),
                        (F.col("pos") + F.lit(2 ** level)).alias("pos"),
                        (F.col("items_before") + F.col("skipped")).alias("items_before")))
        known = (known.unionByName(step)
                 .groupBy("playlist_id", "page_token")
                 .agg(F.min("pos").alias("pos"), F.min_by("items_before", "pos").alias("items_before"))
                 .checkpoint(eager=True))
    return known.select("playlist_id", "page_token", (F.col("pos") + 1).alias("page_no"),
                        "items_before")
