"""Incremental upkeep: upserting standing tables, the stored report and the channel history.

Each job first builds its standing table from the lines landed up to a
cutoff, then applies the lines landed after it.  The result always equals a
build from all lines at once, whatever the cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelens.functions.current import latest_per_key
from tubelens.operators.channels import channel_answer_fields, channel_rows
from tubelens.operators.metrics import newest_month_first
from tubelens.operators.videos import video_answer_fields, video_rows
from tubelens.plans.nightly import apply_lines, stored_report
from tubelens.sinks.snapshots import Store
from tubelens.sinks.tables import materialize
from tubelens.sinks.upsert import read_standing, upsert_latest
from tubelens.sources.landing import Landing


def video_updates(responses: DataFrame) -> DataFrame:
    """Typed video rows of the newest detail lines with items, keyed by request id, with fetch time.

    Counts are read after the newest line is picked: a malformed one in a
    replaced answer does no harm.
    """
    answers = video_answer_fields(responses).where(F.col("item_count") > 0)
    return video_rows(latest_per_key(answers, ["video_id"]), id_column="video_id", keep=("fetched_at",))


def channel_updates(responses: DataFrame) -> DataFrame:
    """Typed channel rows of the newest channel lines with items, keyed by request id, with fetch time."""
    answers = channel_answer_fields(responses).where(F.col("item_count") > 0)
    return channel_rows(latest_per_key(answers, ["request_id"]), id_column="request_id", keep=("fetched_at",))


def upsert_from_cutoff(landing: Landing, table: str, to_rows, path: str, cutoff) -> DataFrame:
    """Build the standing table from lines landed up to ``cutoff``, then upsert the rest."""
    spark = landing.channel_requests.sparkSession
    upsert_latest(to_rows(landing.landed_until(cutoff).table(table)), path, "id")
    later = to_rows(landing.landed_after(cutoff).table(table))
    if not later.isEmpty():
        upsert_latest(later, path, "id")
    standing = read_standing(spark, path)
    return later.limit(0) if standing is None else standing


def video_data_merge(landing: Landing, cutoff, path: str) -> DataFrame:
    """Standing video table keyed by video id, newest answer with items winning."""
    return upsert_from_cutoff(landing, "video_responses", video_updates, path, cutoff)


def channel_data_merge(landing: Landing, cutoff, path: str) -> DataFrame:
    """Standing channel table keyed by channel id, newest answer with items winning."""
    return upsert_from_cutoff(landing, "channel_responses", channel_updates, path, cutoff)


# ---- monthly report -----------------------------------------------------------

def monthly_metrics_merge(landing: Landing, cutoff, folder: str) -> DataFrame:
    """Store the report of the lines landed up to ``cutoff``, then apply the later lines to it."""
    store = Store(landing.channel_requests.sparkSession, folder)
    apply_lines(store, landing.landed_until(cutoff), "up to the cutoff")
    apply_lines(store, landing.landed_after(cutoff), "after the cutoff")
    return newest_month_first(stored_report(store))


# ---- channel history ------------------------------------------------------------

def channel_history_from_cutoff(landing: Landing, cutoff, folder: str) -> DataFrame:
    """Store the history of lines landed up to ``cutoff``, then append the later lines.

    The append adds new versions and closes each touched channel's previous
    version; channels without new versions keep their stored rows.  The stored
    result equals the history built from all lines at once.
    """
    from tubelens.operators.history import append_channel_history, channel_history

    spark: SparkSession = landing.channel_requests.sparkSession
    first, second = f"{folder}/history-0", f"{folder}/history-1"
    materialize(channel_history(landing.landed_until(cutoff))).write.mode("overwrite").parquet(first)
    appended = append_channel_history(spark.read.parquet(first),
                                      landing.landed_after(cutoff).channel_responses)
    materialize(appended).write.mode("overwrite").parquet(second)
    return spark.read.parquet(second)
