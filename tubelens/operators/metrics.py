"""The monthly report and the measures built on it.

Per channel name and publication month: how many processed videos, their total
views and their mean engagement rate.  Rates are whole thousandths (rounded
half to even) before they are averaged, and means are taken as exact integer
sums divided once, so results do not depend on partitioning.

Aggregation runs in two steps.  Channel-video pairs first meet their details on
the video id and are summed per (channel id, year, month); only those partial
sums meet the channel table to pick up names.  The one very large channel is
therefore collapsed by map-side partial aggregation before it reaches any
channel-keyed shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubelens.functions.columns import mean_rate, rate_thousandths
from tubelens.operators.channels import channels_asked_for
from tubelens.operators.playlists import current_pages, found_playlists
from tubelens.operators.videos import staged_pairs
from tubelens.sources.landing import Landing

MEASURES = ("number_of_videos", "total_view_count", "engagement_rate")


def thousandths() -> Column:
    """A pair's engagement rate in whole thousandths."""
    return rate_thousandths(F.col("like_count"), F.col("comment_count"), F.col("view_count"))


def channel_month_partials(pairs: DataFrame) -> DataFrame:
    """Partial sums per (channel_id, year, month) over pairs with a dated video.

    Columns: channel_id, year, month, videos, views, sum_m, count_m.
    """
    return (pairs.where(F.col("published_at").isNotNull())
            .select("channel_id", F.year("published_at").alias("year"),
                    F.month("published_at").alias("month"), "view_count", thousandths().alias("m"))
            .groupBy("channel_id", "year", "month")
            .agg(F.count(F.lit(1)).alias("videos"),
                 F.sum("view_count").alias("views"),
                 F.sum("m").alias("sum_m"),
                 F.count("m").alias("count_m")))


def named_partials(channels: DataFrame, pairs: DataFrame) -> DataFrame:
    """Channel-month partials with the channel's name (null names kept)."""
    names = channels.select(F.col("id").alias("channel_id"), "name")
    return channel_month_partials(pairs).join(names, "channel_id", "inner")


def finish(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Combine partial sums over ``keys`` into the three report measures."""
    return (partials.groupBy(*keys)
            .agg(F.sum("videos").cast("bigint").alias("number_of_videos"),
                 F.sum("views").cast("bigint").alias("total_view_count"),
                 F.sum("sum_m").alias("sum_m"), F.sum("count_m").alias("count_m"))
            .select(*keys, "number_of_videos", "total_view_count",
                    mean_rate(F.col("sum_m"), F.col("count_m")).alias("engagement_rate")))


def newest_month_first(report: DataFrame) -> DataFrame:
    return report.orderBy(F.col("year").desc(), F.col("month").desc(), F.col("name").asc())


def report_from_pairs(channels: DataFrame, pairs: DataFrame) -> DataFrame:
    """The monthly report, in no order, from channel rows and pairs (names merge by exact text)."""
    partials = named_partials(channels, pairs).where(F.col("name").isNotNull())
    return finish(partials, ["name", "year", "month"])


def monthly_report(landing: Landing) -> DataFrame:
    """The monthly report in no order, for jobs that go on from it."""
    return report_from_pairs(channels_asked_for(landing), staged_pairs(landing))


def monthly_metrics(landing: Landing) -> DataFrame:
    """Monthly report per channel name and publication month, newest month first."""
    return newest_month_first(monthly_report(landing))


def monthly_metrics_by_channel_id(landing: Landing) -> DataFrame:
    """The monthly report keyed by channel id (names shared by channels stay apart)."""
    partials = named_partials(channels_asked_for(landing), staged_pairs(landing))
    return (finish(partials, ["channel_id", "name", "year", "month"])
            .select("channel_id", "name", "year", "month", *MEASURES))


def yearly_metrics(landing: Landing) -> DataFrame:
    """The report's measures per channel name and publication year."""
    partials = named_partials(channels_asked_for(landing), staged_pairs(landing))
    return finish(partials.where(F.col("name").isNotNull()), ["name", "year"])


def platform_monthly_totals(landing: Landing) -> DataFrame:
    """Per publication month over all found channels (names play no part)."""
    partials = named_partials(channels_asked_for(landing), staged_pairs(landing))
    totals = (partials.groupBy("year", "month")
              .agg(F.count(F.lit(1)).alias("channels"),
                   F.sum("videos").cast("bigint").alias("number_of_videos"),
                   F.sum("views").cast("bigint").alias("total_view_count"),
                   F.sum("sum_m").alias("sum_m"), F.sum("count_m").alias("count_m")))
    return (totals.select("year", "month", "channels", "number_of_videos", "total_view_count",
                          mean_rate(F.col("sum_m"), F.col("count_m")).alias("engagement_rate"))
            .orderBy(F.col("year").desc(), F.col("month").desc()))


def channel_summary(landing: Landing) -> DataFrame:
    """Per found channel: videos with details, views, mean rate and date range."""
    pairs = staged_pairs(landing).withColumn("m", thousandths())
    per_channel = pairs.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("view_count").cast("bigint").alias("total_views"),
        F.sum("m").alias("sum_m"), F.count("m").alias("count_m"),
        F.min("published_at").alias("first_video_date"),
        F.max("published_at").alias("last_video_date"))
    channels = channels_asked_for(landing).select(F.col("id").alias("channel_id"), "name")
    return (channels.join(per_channel, "channel_id", "left")
            .select("channel_id", "name",
                    F.coalesce(F.col("videos"), F.lit(0).cast("bigint")).alias("videos"),
                    "total_views",
                    mean_rate(F.col("sum_m"), F.col("count_m")).alias("engagement_rate"),
                    "first_video_date", "last_video_date"))


def monthly_engagement_rank(landing: Landing) -> DataFrame:
    """Rank of each name within its month by engagement rate (ties share a rank).

    Names with equal rates are counted first, then the counts are summed over
    bands of a thousandth and inside each band, so no task sorts a whole
    month's names.
    """
    month, rate = ["year", "month"], "engagement_rate"
    report = (monthly_report(landing).where(F.col(rate).isNotNull())
              .select("name", *month, rate).checkpoint())
    rates = (report.groupBy(*month, rate).agg(F.count(F.lit(1)).alias("names"))
             .withColumn("band", F.floor(F.col(rate) * 1000)))

    def higher(keys: list[str], by: str) -> Column:
        w = Window.partitionBy(*keys).orderBy(F.col(by).desc()).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("names").over(w), F.lit(0))

    bands = (rates.groupBy(*month, "band").agg(F.sum("names").alias("names"))
             .select(*month, "band", higher(month, "band").alias("above")))
    ranks = rates.join(bands, [*month, "band"]).select(
        *month, rate, (1 + F.col("above") + higher([*month, "band"], rate)).cast("int").alias("rank"))
    return report.join(ranks, [*month, rate]).select("name", *month, rate, "rank")


def cumulative_monthly_views(landing: Landing) -> DataFrame:
    """Running totals of views and videos per name over its report months."""
    w = (Window.partitionBy("name").orderBy("year", "month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly_report(landing).select(
        "name", "year", "month", "total_view_count",
        F.when(F.count("total_view_count").over(w) > 0,
               F.sum(F.coalesce(F.col("total_view_count"), F.lit(0))).over(w)).cast("bigint")
        .alias("cumulative_views"),
        F.sum("number_of_videos").over(w).cast("bigint").alias("cumulative_videos"))


def monthly_views_change(landing: Landing) -> DataFrame:
    """Change in views and videos from the same name's previous report month."""
    w = Window.partitionBy("name").orderBy("year", "month")
    return monthly_report(landing).select(
        "name", "year", "month",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("month").over(w).alias("prev_month"),
        (F.col("total_view_count") - F.lag("total_view_count").over(w)).alias("view_change"),
        (F.col("number_of_videos") - F.lag("number_of_videos").over(w)).alias("video_change"))


def channel_duration_totals(landing: Landing) -> DataFrame:
    """Per channel with staged videos: how many, how many with a duration, seconds."""
    return (staged_pairs(landing).groupBy("channel_id")
            .agg(F.count(F.lit(1)).alias("videos"),
                 F.count("duration").alias("with_duration"),
                 F.sum("duration").cast("bigint").alias("total_seconds"),
                 F.max("duration").alias("max_seconds")))


def top_videos_per_channel(landing: Landing, k: int = 10) -> DataFrame:
    """The k most viewed staged videos per channel (ties by video id).

    ``row_number() <= k`` lets Spark keep only the top k per partition before
    the shuffle, so the very large channel sends at most k rows per task.
    """
    w = Window.partitionBy("channel_id").orderBy(F.col("view_count").desc(), F.col("video_id").asc())
    return (staged_pairs(landing).where(F.col("view_count").isNotNull())
            .select("channel_id", "video_id", "title", "view_count",
                    F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k)
            .select("channel_id", F.col("rank").cast("int").alias("rank"), "video_id", "title",
                    "view_count"))


def report_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Report groups whose measures differ between two reports, with both readings.

    ``change`` is ``added`` for a group only the later report has, ``removed``
    for one only the earlier report has and ``changed`` otherwise.  Measures
    are compared null-safely.  Both sides are aggregated reports, so the full
    outer join on the group key is small whatever the size of the landing.
    """
    keys = ["name", "year", "month"]
    before = earlier.select(*keys, *[F.col(m).alias(f"{m}_before") for m in MEASURES])
    after = later.select(*keys, *[F.col(m).alias(f"{m}_after") for m in MEASURES])
    differs = reduce(lambda a, b: a | b,
                     [~F.col(f"{m}_before").eqNullSafe(F.col(f"{m}_after")) for m in MEASURES])
    change = (F.when(F.col("number_of_videos_before").isNull(), F.lit("added"))
              .when(F.col("number_of_videos_after").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    return (before.join(after, keys, "full_outer").where(differs)
            .select(*keys, change.alias("change"),
                    *[f"{m}_{side}" for m in MEASURES for side in ("before", "after")]))


def late_line_impact(landing: Landing, cutoff) -> DataFrame:
    """Report groups a run at ``cutoff`` would have reported differently.

    Compares the report over the lines landed up to ``cutoff`` with the report
    over the whole landing, newest month first: the groups that late lines
    (retries, late pages, late details) added, removed or changed.
    """
    earlier = monthly_report(landing.landed_until(cutoff))
    return newest_month_first(report_changes(earlier, monthly_report(landing)))


def rising_videos(landing: Landing, k: int = 10) -> DataFrame:
    """The k staged videos of each channel with the most views per day since publication.

    Age is counted in whole days from the publication date to the day (UTC)
    of the current detail answer's fetch, and at least one day, so a video
    fetched on its publication day has its views as its rate.  Both day
    numbers are epoch days, so the session time zone does not matter.  Ties
    go to the smaller video id.  As in ``top_videos_per_channel``, the
    ``row_number() <= k`` filter lets Spark keep only the top k per partition
    before the channel-keyed shuffle.
    """
    rated = (staged_pairs(landing, keep=("fetched_at",))
             .where(F.col("view_count").isNotNull() & F.col("published_at").isNotNull())
             .withColumn("age_days", (F.floor(F.unix_seconds("fetched_at") / 86400)
                                      - F.unix_date("published_at")).cast("bigint"))
             .withColumn("views_per_day",
                         F.col("view_count") / F.greatest(F.col("age_days"), F.lit(1))))
    w = Window.partitionBy("channel_id").orderBy(F.col("views_per_day").desc(), F.col("video_id").asc())
    return (rated.select("channel_id", "video_id", "title", "view_count", "age_days", "views_per_day",
                         F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k)
            .select("channel_id", F.col("rank").cast("int").alias("rank"), "video_id", "title",
                    "view_count", "age_days", "views_per_day"))


# Duration bands in seconds: under 4 minutes, 4 to 20 minutes, over 20 minutes.
SHORT_SECONDS, LONG_SECONDS = 240, 1200


def duration_band_engagement(landing: Landing) -> DataFrame:
    """Per found channel and duration band: staged videos, their views and mean engagement.

    Bands are ``under_4_min`` (< 240 s), ``4_to_20_min`` (240 to 1200 s) and
    ``over_20_min`` (> 1200 s), by the duration rule of the video table; a
    video without a duration has a null band.  The mean is the report's
    exact mean of rounded thousandths.  The grouping is partial-aggregated
    before its shuffle, so the very large channel sends one row per band and
    task.
    """
    seconds = F.col("duration")
    band = (F.when(seconds < SHORT_SECONDS, F.lit("under_4_min"))
            .when(seconds <= LONG_SECONDS, F.lit("4_to_20_min"))
            .when(seconds > LONG_SECONDS, F.lit("over_20_min")))
    return (staged_pairs(landing)
            .select("channel_id", band.alias("band"), "view_count", thousandths().alias("m"))
            .groupBy("channel_id", "band")
            .agg(F.count(F.lit(1)).alias("videos"), F.sum("view_count").alias("total_views"),
                 F.sum("m").alias("sum_m"), F.count("m").alias("count_m"))
            .select("channel_id", "band", "videos", "total_views",
                    mean_rate(F.col("sum_m"), F.col("count_m")).alias("engagement_rate")))


def publish_weekday_engagement(landing: Landing) -> DataFrame:
    """Per found channel and weekday of publication: staged videos, views and mean engagement.

    ``weekday`` is the ISO day number of the publication date (1 = Monday,
    7 = Sunday); undated videos are left out.  The mean is the report's exact
    mean of rounded thousandths, and the grouping is partial-aggregated
    before its shuffle.
    """
    return (staged_pairs(landing).where(F.col("published_at").isNotNull())
            .select("channel_id", (F.weekday("published_at") + 1).alias("weekday"),
                    "view_count", thousandths().alias("m"))
            .groupBy("channel_id", "weekday")
            .agg(F.count(F.lit(1)).alias("videos"), F.sum("view_count").alias("total_views"),
                 F.sum("m").alias("sum_m"), F.count("m").alias("count_m"))
            .select("channel_id", "weekday", "videos", "total_views",
                    mean_rate(F.col("sum_m"), F.col("count_m")).alias("engagement_rate")))


def monthly_new_channels(landing: Landing) -> DataFrame:
    """Per month, how many found channels published their first dated staged video then."""
    firsts = (staged_pairs(landing).where(F.col("published_at").isNotNull())
              .groupBy("channel_id").agg(F.min("published_at").alias("first")))
    return (firsts.groupBy(F.year("first").alias("year"), F.month("first").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_channels"))
            .orderBy(F.col("year").desc(), F.col("month").desc()))


def upload_gaps(landing: Landing) -> DataFrame:
    """Per found channel with dated staged videos: how regularly it publishes and how long it is silent.

    Several videos on a day count as one upload day, so the window sees at
    most one row per channel and day, however many videos a channel has.
    ``silent_days`` runs from the last upload to the day (UTC) on which the
    channel's playlist was last fetched.  Of equally long gaps the earliest
    counts.
    """
    days = (staged_pairs(landing).where(F.col("published_at").isNotNull())
            .select("channel_id", F.col("published_at").alias("day")).distinct())
    following = F.lead("day").over(Window.partitionBy("channel_id").orderBy("day"))
    gaps = days.withColumn("gap", F.datediff(following, "day"))
    longest = F.min(F.when(F.col("gap").isNotNull(), F.struct((-F.col("gap")).alias("back"), "day")))
    rhythm = gaps.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("upload_days"), F.max("day").alias("last_upload"),
        F.avg("gap").alias("mean_gap_days"), longest.alias("longest"))
    fetched = current_pages(landing).groupBy("playlist_id").agg(F.max("fetched_at").alias("fetched_at"))
    seen = found_playlists(landing).join(fetched, "playlist_id").select("channel_id", "fetched_at")
    names = channels_asked_for(landing).select(F.col("id").alias("channel_id"), "name")
    return rhythm.join(names, "channel_id").join(seen, "channel_id").select(
        "channel_id", "name", "upload_days", "last_upload", "mean_gap_days",
        (-F.col("longest.back")).alias("longest_gap_days"), F.col("longest.day").alias("longest_gap_start"),
        (F.floor(F.unix_seconds("fetched_at") / 86400) - F.unix_date("last_upload")).cast("int")
        .alias("silent_days"))
