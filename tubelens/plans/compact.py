"""A smaller landing with only the current answers that the requested channels need.

The tables are compacted in the order in which they lead to each other: found
channels name the playlists, their pages the videos, and the videos' statuses
the details.  Each step reads the compacted tables before it, and a line's
answer is stored unaltered.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelens import schemas
from tubelens.functions.current import latest_per_key
from tubelens.operators.channels import requested_ids
from tubelens.operators.playlists import found_playlists
from tubelens.operators.videos import listed_videos, processed_videos
from tubelens.sources.landing import Landing

# Source name, table, key of a request, and the ids that are needed by the tables before.
STEPS = (
    ("channel", "channel_responses", ["request_id"], requested_ids),
    ("playlist", "playlist_pages", ["request_id", "page_token"], lambda landing: found_playlists(landing).select("playlist_id")),
    ("status", "status_responses", ["request_id"], listed_videos),
    ("video", "video_responses", ["request_id"], processed_videos),
)


def account(lines: DataFrame, keys: list[str], needed: DataFrame) -> DataFrame:
    """One row: how many lines there are and what becomes of them."""
    copies = lines.groupBy(*keys, "fetched_at").agg(F.count("*").alias("copies"))
    requests = copies.groupBy(*keys).agg(F.sum("copies").alias("lines"),
                                         F.max(F.struct("fetched_at", "copies"))["copies"].alias("current"))
    marked = requests.join(needed.withColumn("needed", F.lit(True)), "request_id", "left")
    total = {"lines": F.sum("lines"), "kept": F.count("needed"),
             "repeated": F.sum(F.when(F.col("needed"), F.col("current") - 1)),
             "replaced": F.sum(F.when(F.col("needed"), F.col("lines") - F.col("current"))),
             "unneeded": F.sum(F.when(F.col("needed").isNull(), F.col("lines")))}
    return marked.agg(*[F.coalesce(value, F.lit(0)).cast("bigint").alias(name) for name, value in total.items()])


def compact_landing(landing: Landing, folder: str) -> DataFrame:
    """Write the compacted landing to ``folder`` (which must be new) and account for every line.

    Returns per source: lines, kept, repeated (further copies of kept lines),
    replaced (earlier answers to needed requests) and unneeded; the last four
    add up to the first.  Requests are copied as they are, so the folder is a
    landing of its own.
    """
    spark, counts = landing.channel_requests.sparkSession, []
    landing.channel_requests.write.parquet(f"{folder}/channel_requests.parquet")
    compact = landing
    for source, table, keys, needs in STEPS:
        needed = needs(compact).toDF("request_id").distinct().checkpoint()
        lines, path = landing.table(table), f"{folder}/{table}.parquet"
        latest_per_key(lines.join(needed, "request_id", "left_semi"), keys).select(*lines.columns).write.parquet(path)
        compact = replace(compact, **{table: spark.read.schema(schemas.LANDED[table]).parquet(path)})
        counts.append(account(lines, keys, needed).select(F.lit(source).alias("source"), "*"))
    return reduce(DataFrame.union, counts)
