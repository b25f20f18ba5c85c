"""Runnable jobs: each takes a session and the folder holding a landing.

Every function reads the landed tables from ``folder`` (``<table>.parquet``)
and returns a DataFrame.  Jobs that store tables write below the session's
output folder (``tubelens.output.dir``, else beside the shared checkpoint
folder), each call in a folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelens.operators import channels, history, metrics, playlists, quality, similar, sketches, videos
from tubelens.plans import extract, merge, pipeline
from tubelens.session import output_root
from tubelens.sinks import tables as sink
from tubelens.sources.landing import Landing, read_landing, union_landings


def _landing(spark: SparkSession, folder: str) -> Landing:
    return read_landing(spark, folder)


def _run_folder(spark: SparkSession, job: str) -> str:
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def _middle_landing_time(df: DataFrame):
    """A cutoff inside the landing period: the approximate median ``landed_at``."""
    micros = df.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    return F.timestamp_micros(F.lit(micros or 0))


# ---- the report and the staged tables ----------------------------------------

def monthly_metrics(spark, folder):
    return metrics.monthly_metrics(_landing(spark, folder))


def channel_data(spark, folder):
    return channels.channel_data(_landing(spark, folder))


def video_data(spark, folder):
    return videos.video_data(_landing(spark, folder))


def channel_to_video(spark, folder):
    return videos.channel_to_video(_landing(spark, folder))


def extract_tables(spark, folder):
    return extract.extract_tables(spark, _landing(spark, folder), _run_folder(spark, "extract_tables"))


def staging_sink(spark, folder):
    target = _run_folder(spark, "staging_sink")
    staged = extract.stage_tables(_landing(spark, folder), target)
    if staged is None:
        return extract.empty_counts(spark)
    return extract.staged_row_counts(spark, target)


def result_sink(spark, folder, table: str = "monthly_metrics"):
    report = metrics.monthly_metrics(_landing(spark, folder))
    return pipeline.write_report(report, _run_folder(spark, "result_sink"), table)


def etl_run(spark, folder):
    return pipeline.run(spark, _landing(spark, folder), _run_folder(spark, "etl_run"))


def nonempty_guard(spark, folder):
    return channels.nonempty_guard(_landing(spark, folder))


def monthly_metrics_by_channel_id(spark, folder):
    return metrics.monthly_metrics_by_channel_id(_landing(spark, folder))


# ---- scans and lookups --------------------------------------------------------

def channel_scan(spark, folder):
    return channels.channel_scan(_landing(spark, folder))


def found_channels(spark, folder):
    return channels.found_channels(_landing(spark, folder))


def missing_channels(spark, folder):
    return channels.missing_channels(_landing(spark, folder))


def uploads_playlist(spark, folder):
    return channels.uploads_playlist(_landing(spark, folder))


def playlist_items(spark, folder):
    return playlists.playlist_items(_landing(spark, folder))


def playlist_page_gaps(spark, folder):
    return playlists.playlist_page_gaps(_landing(spark, folder))


def video_status(spark, folder):
    return videos.video_status(_landing(spark, folder))


def processed_videos(spark, folder):
    return videos.processed_videos(_landing(spark, folder))


def video_scan(spark, folder):
    return videos.video_scan(_landing(spark, folder))


def unlanded_requests(spark, folder):
    return quality.unlanded_requests(_landing(spark, folder))


# ---- columns ------------------------------------------------------------------

def video_duration_seconds(spark, folder):
    return videos.video_duration_seconds(_landing(spark, folder))


def engagement_rate(spark, folder):
    return videos.engagement_rates(_landing(spark, folder))


def malformed_counts(spark, folder):
    return quality.malformed_counts(_landing(spark, folder))


def invalid_timestamps(spark, folder):
    return quality.invalid_timestamps(_landing(spark, folder))


def published_date(spark, folder):
    return quality.published_dates(_landing(spark, folder))


def publish_year_month(spark, folder):
    return videos.publish_year_month(_landing(spark, folder))


def cast_counts(spark, folder):
    return quality.cast_counts(_landing(spark, folder))


def response_fields(spark, folder):
    return videos.response_fields(_landing(spark, folder))


def select_parts(spark, folder, parts: str = "snippet,statistics"):
    from tubelens.operators.parts import select_parts as keep_parts
    return keep_parts(_landing(spark, folder).video_responses, parts)


# ---- joins and checks ---------------------------------------------------------

def video_count_reconciliation(spark, folder):
    return quality.video_count_reconciliation(_landing(spark, folder))


def channel_video_detail(spark, folder):
    return videos.channel_video_detail(_landing(spark, folder))


def join_channel_bridge(spark, folder):
    return videos.channel_bridge(_landing(spark, folder))


def channel_name_collisions(spark, folder):
    return channels.channel_name_collisions(_landing(spark, folder))


def upload_status_counts(spark, folder):
    return videos.upload_status_counts(_landing(spark, folder))


def repeated_listings(spark, folder):
    return playlists.repeated_listings(_landing(spark, folder))


def video_owner_mismatch(spark, folder):
    return videos.video_owner_mismatch(_landing(spark, folder))


def current_answers(spark, folder):
    return quality.current_answers(_landing(spark, folder))


def near_miss_requests(spark, folder):
    return channels.near_miss_requests(_landing(spark, folder))


def union_channel_batches(spark, folder):
    """channel_to_video over a landing read as two batches.

    The landing is split at its middle ``landed_at``, the way two fetch runs
    would have delivered it, and the batches are appended back into one landing.
    """
    whole = _landing(spark, folder)
    cuts = [_middle_landing_time(whole.video_responses)]
    parts = [whole.landed_until(cuts[0]), whole.landed_after(cuts[0])]
    return videos.channel_to_video(union_landings(parts))


def quarantine_bad_answers(spark, folder):
    from tubelens.plans.quarantine import quarantine
    return quarantine(_landing(spark, folder), _run_folder(spark, "quarantine_bad_answers"))


# ---- incremental ----------------------------------------------------------------

def video_data_merge(spark, folder):
    landing = _landing(spark, folder)
    return merge.video_data_merge(landing, _middle_landing_time(landing.video_responses),
                                  _run_folder(spark, "video_data_merge"))


def channel_data_merge(spark, folder):
    landing = _landing(spark, folder)
    return merge.channel_data_merge(landing, _middle_landing_time(landing.channel_responses),
                                    _run_folder(spark, "channel_data_merge"))


def late_line_impact(spark, folder):
    landing = _landing(spark, folder)
    return metrics.late_line_impact(landing, _middle_landing_time(landing.video_responses))


def monthly_metrics_merge(spark, folder):
    landing = _landing(spark, folder)
    return merge.monthly_metrics_merge(landing, _middle_landing_time(landing.video_responses),
                                       _run_folder(spark, "monthly_metrics_merge"))


def nightly_report_update(spark, folder):
    from tubelens.plans.nightly import nightly_report_update as run
    return run(spark, _landing(spark, folder), _run_folder(spark, "nightly_report_update"))


def compact_landing(spark, folder):
    from tubelens.plans.compact import compact_landing as run
    return run(_landing(spark, folder), _run_folder(spark, "compact_landing"))


# ---- landing health ----------------------------------------------------------------

def landing_lag_summary(spark, folder):
    return quality.landing_lag_summary(_landing(spark, folder))


def repeated_lines(spark, folder):
    return quality.repeated_lines(_landing(spark, folder))


def landing_freshness(spark, folder):
    return quality.landing_freshness(_landing(spark, folder))


def video_data_by_month(spark, folder):
    from tubelens.sinks.partitioned import write_by_month
    return write_by_month(videos.video_data(_landing(spark, folder)),
                          _run_folder(spark, "video_data_by_month"))


# ---- analysis ------------------------------------------------------------------------

def channel_summary(spark, folder):
    return metrics.channel_summary(_landing(spark, folder))


def top_videos_per_channel(spark, folder):
    return metrics.top_videos_per_channel(_landing(spark, folder))


def rising_videos(spark, folder):
    return metrics.rising_videos(_landing(spark, folder))


def duration_band_engagement(spark, folder):
    return metrics.duration_band_engagement(_landing(spark, folder))


def publish_weekday_engagement(spark, folder):
    return metrics.publish_weekday_engagement(_landing(spark, folder))


def yearly_metrics(spark, folder):
    return metrics.yearly_metrics(_landing(spark, folder))


def monthly_engagement_rank(spark, folder):
    return metrics.monthly_engagement_rank(_landing(spark, folder))


def monthly_new_channels(spark, folder):
    return metrics.monthly_new_channels(_landing(spark, folder))


def upload_gaps(spark, folder):
    return metrics.upload_gaps(_landing(spark, folder))


def cumulative_monthly_views(spark, folder):
    return metrics.cumulative_monthly_views(_landing(spark, folder))


def monthly_views_change(spark, folder):
    return metrics.monthly_views_change(_landing(spark, folder))


def channel_duration_totals(spark, folder):
    return metrics.channel_duration_totals(_landing(spark, folder))


def tag_counts(spark, folder):
    return videos.tag_counts(_landing(spark, folder))


def video_view_growth(spark, folder):
    return history.video_view_growth(_landing(spark, folder))


def channel_stat_growth(spark, folder):
    return history.channel_stat_growth(_landing(spark, folder))


def status_transitions(spark, folder):
    return history.status_transitions(_landing(spark, folder))


def view_count_quantiles(spark, folder):
    return sketches.view_count_quantiles(_landing(spark, folder))


def approx_distinct_tags(spark, folder):
    return sketches.approx_distinct_tags(_landing(spark, folder))


def heavy_tags(spark, folder):
    return sketches.heavy_tags(_landing(spark, folder))


def playlist_page_order(spark, folder):
    return playlists.playlist_page_order(_landing(spark, folder))


def playlist_item_totals(spark, folder):
    return playlists.playlist_item_totals(_landing(spark, folder))


def publish_date_mismatch(spark, folder):
    return videos.publish_date_mismatch(_landing(spark, folder))


def title_whitespace_issues(spark, folder):
    return videos.title_whitespace_issues(_landing(spark, folder))


def duration_day_part_videos(spark, folder):
    return videos.duration_day_part_videos(_landing(spark, folder))


def channel_funnel(spark, folder):
    return videos.channel_funnel(_landing(spark, folder))


def channel_history(spark, folder):
    landing = _landing(spark, folder)
    return merge.channel_history_from_cutoff(landing, _middle_landing_time(landing.channel_responses),
                                             _run_folder(spark, "channel_history"))


def platform_monthly_totals(spark, folder):
    return metrics.platform_monthly_totals(_landing(spark, folder))


def category_counts(spark, folder):
    return videos.category_counts(_landing(spark, folder))


def channel_category_trends(spark, folder):
    return videos.channel_category_trends(_landing(spark, folder))


def similar_channels(spark, folder):
    return similar.similar_channels(_landing(spark, folder))


# ---- streaming ---------------------------------------------------------------------

def _stream_work(spark: SparkSession, job: str) -> tuple[str, str]:
    """An output folder and a checkpoint folder (below the shared checkpoint root)."""
    from tubelens.session import checkpoint_root
    run = uuid.uuid4().hex
    return _run_folder(spark, job), f"{checkpoint_root(spark)}/{job}/{run}"


def video_answers_stream_upsert(spark, folder):
    from tubelens.streaming.upsert import video_answers_stream_upsert as run
    out, checkpoint = _stream_work(spark, "video_answers_stream_upsert")
    return run(spark, folder, f"{out}/video_table", checkpoint)


def fetch_hour_counts_stream(spark, folder):
    from tubelens.streaming.hour_counts import fetch_hour_counts_stream as run
    out, checkpoint = _stream_work(spark, "fetch_hour_counts_stream")
    return run(spark, folder, f"{out}/hour_counts", checkpoint)


def monthly_metrics_stream(spark, folder):
    from tubelens.streaming.monthly import monthly_metrics_stream as run
    out, checkpoint = _stream_work(spark, "monthly_metrics_stream")
    return run(spark, folder, out, checkpoint)
