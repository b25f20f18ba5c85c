"""Quantiles, distinct tags and heavy tags, bounded in memory on any channel size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelens.operators.videos import paired_answers, staged_answers, staged_pairs
from tubelens.sources.landing import Landing


def view_count_quantiles(landing: Landing, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of views per channel.

    ``percentile_approx`` keeps a Greenwald-Khanna sketch per group and merges
    partial sketches map-side, so a channel owning a tenth of all videos costs
    one bounded sketch per task, not a sort of its views.  Rank error is at
    most n / ``accuracy``.
    """
    return (staged_pairs(landing).where(F.col("view_count").isNotNull())
            .groupBy("channel_id")
            .agg(F.count(F.lit(1)).alias("videos"),
                 F.percentile_approx("view_count", [0.5, 0.9, 0.99], accuracy).alias("q"))
            .select("channel_id", "videos",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_distinct_tags(landing: Landing, precision: int = 14) -> DataFrame:
    """Estimated number of distinct tags on each channel's staged videos.

    The sketch keeps small sets exact and has 2 ** ``precision`` registers beyond.

    Videos are counted exactly from the first position of each exploded tag
    list, so no exact distinct count over the channel is needed.
    """
    exploded = paired_answers(landing).select("channel_id", F.posexplode_outer("tags").alias("pos", "tag"))
    return (exploded.groupBy("channel_id")
            .agg(F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("videos"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("tag", precision)), F.lit(0).cast("long"))
                 .alias("distinct_tags")))


def heavy_tags(landing: Landing, share: float = 0.01) -> DataFrame:
    """Tags on at least ``share`` of all staged videos, with the number of videos carrying them.

    Every video adds one null mark to its tags, so a single grouping counts
    the tags and the videos.  It adds up within tasks first and spills to
    disk, so no number of tags or videos exhausts memory.
    """
    own = F.filter(F.array_distinct("tags"), lambda tag: tag.isNotNull())
    mark = F.array(F.lit(None).cast("string"))
    counts = (staged_answers(landing)
              .select(F.explode(F.when(F.col("tags").isNull(), mark).otherwise(F.concat(own, mark))).alias("tag"))
              .groupBy("tag").agg(F.count(F.lit(1)).alias("videos")).checkpoint())
    marks = counts.where(F.col("tag").isNull()).first()
    return counts.where(F.col("tag").isNotNull() & (F.col("videos") >= share * (marks["videos"] if marks else 0)))
