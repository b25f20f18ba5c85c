"""Physical plans: no Cartesian products, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from tubelens import jobs

LAZY_JOBS = [
    "monthly_new_channels", "upload_gaps",
    "monthly_metrics", "channel_data", "video_data", "channel_to_video", "monthly_metrics_by_channel_id",
    "channel_video_detail", "playlist_page_gaps", "unlanded_requests", "current_answers",
    "top_videos_per_channel", "tag_counts", "view_count_quantiles", "approx_distinct_tags",
    "channel_funnel", "publish_date_mismatch", "near_miss_requests", "repeated_lines",
    "channel_history", "status_transitions", "category_counts",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def plan_lines(df) -> list[str]:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().splitlines()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_shape(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The long descriptions are never read, except where whole lines are compared.
    if name != "repeated_lines":
        assert "description" not in plan


def test_flagship_reads_only_needed_leaves(spark, sf0001):
    plan = plan_text(jobs.monthly_metrics(spark, sf0001))
    assert "tags" not in plan and "categoryId" not in plan
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", [
    "channel_summary", "channel_duration_totals", "top_videos_per_channel", "view_count_quantiles",
    "duration_band_engagement", "publish_weekday_engagement",
])
def test_large_channel_shrinks_before_it_is_shuffled(spark, sf0001, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = plan_lines(getattr(jobs, name)(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    below = [after for line, after in zip(lines, lines[1:]) if "Exchange hashpartitioning(channel_id" in line]
    assert any("partial_" in line or "WindowGroupLimit" in line for line in below)
