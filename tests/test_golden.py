"""The end-to-end golden case and its variants, on a small invented landing."""

from __future__ import annotations

import pytest

from tests import landing_rows as rows
from tubelens.operators import channels, metrics, playlists, quality, videos
from tubelens.plans import extract, pipeline
from tubelens.sources.landing import read_landing

GOLDEN_REPORT = [
    ("Alpha", 2023, 2, 1, 400, 0.507),
    ("Alpha", 2023, 1, 3, 1216, 0.232 / 3),
    ("Beta", 2023, 1, 2, 3000000000, 0.011),
    ("Beta", 2022, 12, 1, 50, 0.1),
]


def landing(spark, tmp_path, tables=None):
    folder = rows.write(str(tmp_path / "landing"), tables or rows.golden())
    return read_landing(spark, folder, fmt="json")


def report_rows(df):
    return [(r.name, r.year, r.month, r.number_of_videos, r.total_view_count,
             None if r.engagement_rate is None else round(r.engagement_rate, 12)) for r in df.collect()]


def expected(report):
    return [r[:5] + (None if r[5] is None else round(r[5], 12),) for r in report]


def test_golden_report_in_order(spark, tmp_path):
    assert report_rows(metrics.monthly_metrics(landing(spark, tmp_path))) == expected(GOLDEN_REPORT)


def test_golden_staged_tables(spark, tmp_path):
    lnd = landing(spark, tmp_path)
    chan = {r.id: r for r in channels.channel_data(lnd).collect()}
    assert sorted(chan) == ["chA", "chB", "chC"]
    assert chan["chB"].subscriber_count is None and chan["chB"].view_count == 4000000000
    vids = {r.id: r for r in videos.video_data(lnd).collect()}
    assert sorted(vids) == ["v1", "v2", "v3", "v5", "v6", "v7", "v8"]
    assert vids["v3"].title is None
    assert {k: v.duration for k, v in vids.items()} == {
        "v1": 3723, "v2": 900, "v3": 45, "v5": 7200, "v6": 0, "v7": 7384, "v8": 3605}
    rates = {r.video_id: r.rate for r in videos.engagement_rates(lnd).collect()}
    assert rates == {"v1": 0.11, "v2": 0.062, "v3": 0.507, "v5": 0.011, "v6": None, "v7": 0.06, "v8": 0.1}
    assert [r.channel_id for r in channels.missing_channels(lnd).collect()] == ["chX"]
    assert playlists.playlist_page_gaps(lnd).count() == 0
    recon = {r.channel_id: (r.declared, r.found) for r in quality.video_count_reconciliation(lnd).collect()}
    assert recon == {"chA": (3, 3), "chB": (3, 3), "chC": (1, 1)}


def _report_after(spark, tmp_path, change):
    return report_rows(metrics.monthly_metrics(landing(spark, tmp_path, rows.variant(change))))


def test_missing_date_drops_row(spark, tmp_path):
    def change(t):
        del rows.find(t["video_responses"], "v8")["response"]["items"][0]["snippet"]["publishedAt"]
    assert _report_after(spark, tmp_path, change) == expected(GOLDEN_REPORT[:3])


def test_like_on_zero_view_video_changes_nothing(spark, tmp_path):
    def change(t):
        rows.find(t["video_responses"], "v6")["response"]["items"][0]["statistics"]["likeCount"] = "1"
    assert _report_after(spark, tmp_path, change) == expected(GOLDEN_REPORT)


def test_zero_views_give_null_rate(spark, tmp_path):
    def change(t):
        rows.find(t["video_responses"], "v3")["response"]["items"][0]["statistics"]["viewCount"] = "0"
    got = _report_after(spark, tmp_path, change)
    assert got[0] == ("Alpha", 2023, 2, 1, 0, None)


def test_repeated_request_changes_nothing(spark, tmp_path):
    def change(t):
        t["channel_requests"].append({"channel_id": "chA", "requested_at": rows.FETCHED})
    assert _report_after(spark, tmp_path, change) == expected(GOLDEN_REPORT)


def test_missing_title_drops_channel(spark, tmp_path):
    def change(t):
        del rows.find(t["channel_responses"], "chB")["response"]["items"][0]["snippet"]["title"]
    assert _report_after(spark, tmp_path, change) == expected(GOLDEN_REPORT[:2])


def test_missing_like_count_keeps_video(spark, tmp_path):
    def change(t):
        del rows.find(t["video_responses"], "v1")["response"]["items"][0]["statistics"]["likeCount"]
    got = _report_after(spark, tmp_path, change)
    assert got[1] == ("Alpha", 2023, 1, 3, 1216, round(0.122 / 2, 12))


def test_newer_retry_wins_and_late_older_line_does_not(spark, tmp_path):
    def change(t):
        newer = rows.find(t["video_responses"], "v1")
        retry = {**newer, "fetched_at": "2026-11-03T10:00:00Z"}
        retry = __import__("copy").deepcopy(retry)
        retry["response"]["items"][0]["statistics"]["viewCount"] = "2000"
        older = __import__("copy").deepcopy(newer)
        older["fetched_at"] = "2026-11-01T10:00:00Z"
        older["landed_at"] = "2026-11-04T10:00:00Z"
        older["response"]["items"][0]["statistics"]["viewCount"] = "5"
        t["video_responses"] += [retry, older, __import__("copy").deepcopy(retry)]
    got = _report_after(spark, tmp_path, change)
    assert got[1][4] == 2216


def test_page_gaps_block_the_run(spark, tmp_path):
    def drop_page(t):
        t["playlist_pages"] = [p for p in t["playlist_pages"] if p.get("page_token") != "t1"]

    def orphan(t):
        t["playlist_pages"].append({**rows.find(t["playlist_pages"], "plB"), "page_token": "zz"})

    lnd = landing(spark, tmp_path / "a", rows.variant(drop_page))
    assert [tuple(r) for r in playlists.playlist_page_gaps(lnd).collect()] == [("plA", "t1", "missing")]
    target = str(tmp_path / "out")
    assert pipeline.run(spark, lnd, target).count() == 0
    assert not (tmp_path / "out").exists()
    lnd = landing(spark, tmp_path / "b", rows.variant(orphan))
    assert [tuple(r) for r in playlists.playlist_page_gaps(lnd).collect()] == [("plB", "zz", "orphan")]


def test_run_writes_four_tables_and_reruns_the_same(spark, tmp_path):
    lnd = landing(spark, tmp_path)
    target = str(tmp_path / "out")
    first = report_rows(pipeline.run(spark, lnd, target))
    assert first == expected(GOLDEN_REPORT)
    second = report_rows(pipeline.run(spark, lnd, target))
    assert second == first
    counts = {r.table: r.row_count for r in extract.staged_row_counts(spark, target).collect()}
    assert counts == {"channel_data": 3, "video_data": 7, "channel_to_video": 7}


def test_malformed_count_fails_before_any_write(spark, tmp_path):
    lnd = landing(spark, tmp_path)
    target = str(tmp_path / "out")
    pipeline.run(spark, lnd, target)
    before = report_rows(spark.read.parquet(target + "/monthly_metrics"))

    def change(t):
        rows.find(t["video_responses"], "v1")["response"]["items"][0]["statistics"]["viewCount"] = "abc"
    bad = landing(spark, tmp_path / "bad", rows.variant(change))
    assert [r.value for r in quality.malformed_counts(bad).collect()] == ["abc"]
    with pytest.raises(Exception):
        pipeline.run(spark, bad, target)
    assert report_rows(spark.read.parquet(target + "/monthly_metrics")) == before


def test_no_channel_found_writes_nothing(spark, tmp_path):
    def change(t):
        t["channel_requests"] = [{"channel_id": "chX", "requested_at": rows.FETCHED}]
    lnd = landing(spark, tmp_path, rows.variant(change))
    guard = channels.nonempty_guard(lnd).collect()[0]
    assert (guard.found_channels, guard.will_write) == (0, False)
    target = str(tmp_path / "out")
    counts = {r.table: r.row_count for r in extract.extract_tables(spark, lnd, target).collect()}
    assert counts == {"channel_data": 0, "video_data": 0, "channel_to_video": 0}
    assert not (tmp_path / "out").exists()


def test_category_trends_compare_with_previous_month(spark, tmp_path):
    def change(t):
        for vid, category in [("v1", "10"), ("v2", "10"), ("v3", "10"), ("v5", "20")]:
            rows.find(t["video_responses"], vid)["response"]["items"][0]["snippet"]["categoryId"] = category
    lnd = landing(spark, tmp_path, rows.variant(change))
    got = {(r.channel_id, r.category_id, r.year, r.month): (r.videos, r.total_views, r.videos_change)
           for r in videos.channel_category_trends(lnd).collect()}
    assert {k: v for k, v in got.items() if k[0] == "chA"} == {
        ("chA", "10", 2023, 1): (2, 1016, None), ("chA", "10", 2023, 2): (1, 400, -1)}
    # v6 and v8 carry no category; they form one null-category series.
    assert {k: v for k, v in got.items() if k[0] == "chB"} == {
        ("chB", "20", 2023, 1): (1, 3000000000, None),
        ("chB", None, 2022, 12): (1, 50, None), ("chB", None, 2023, 1): (1, 0, 0)}


def test_rising_videos_count_at_least_one_day(spark, tmp_path):
    import datetime as dt

    def change(t):
        snippet = lambda vid: rows.find(t["video_responses"], vid)["response"]["items"][0]["snippet"]
        snippet("v2")["publishedAt"] = "2026-11-02T09:00:00Z"   # the fetch day: age 0
        snippet("v3")["publishedAt"] = "2026-11-05T00:00:00Z"   # after the fetch: age -3
    lnd = landing(spark, tmp_path, rows.variant(change))
    got = [(r.rank, r.video_id, r.age_days, r.views_per_day)
           for r in metrics.rising_videos(lnd).where("channel_id = 'chA'").orderBy("rank").collect()]
    v1_age = (dt.date(2026, 11, 2) - dt.date(2023, 1, 5)).days
    assert got == [(1, "v3", -3, 400.0), (2, "v2", 0, 16.0), (3, "v1", v1_age, 1000 / v1_age)]


def test_duration_bands_edges_and_missing_duration(spark, tmp_path):
    def change(t):
        item = lambda vid: rows.find(t["video_responses"], vid)["response"]["items"][0]
        item("v1")["contentDetails"]["duration"] = "PT20M1S"    # 1201 s
        item("v2")["contentDetails"]["duration"] = "PT4M"       # 240 s
        item("v3")["contentDetails"]["duration"] = "PT20M"      # 1200 s
        del item("v6")["contentDetails"]["duration"]
    lnd = landing(spark, tmp_path, rows.variant(change))
    got = {(r.channel_id, r.band): (r.videos, r.total_views,
                                    None if r.engagement_rate is None else round(r.engagement_rate, 12))
           for r in metrics.duration_band_engagement(lnd).collect()}
    assert {k: v for k, v in got.items() if k[0] != "chC"} == {
        ("chA", "over_20_min"): (1, 1000, 0.11),
        ("chA", "4_to_20_min"): (2, 416, round(0.569 / 2, 12)),
        ("chB", "over_20_min"): (2, 3000000050, round(0.111 / 2, 12)),
        ("chB", None): (1, 0, None)}


def test_publish_weekday_uses_iso_day_numbers(spark, tmp_path):
    import datetime as dt

    got = {r.weekday: (r.videos, r.total_views, r.engagement_rate)
           for r in metrics.publish_weekday_engagement(landing(spark, tmp_path))
           .where("channel_id = 'chA'").collect()}
    want = {dt.date(2023, 1, 5).isoweekday(): (1, 1000, 0.11),
            dt.date(2023, 1, 31).isoweekday(): (1, 16, 0.062),
            dt.date(2023, 2, 1).isoweekday(): (1, 400, 0.507)}
    assert got == want


@pytest.mark.parametrize("inner_id", ["unlisted", "v2"])
def test_details_count_for_the_video_asked_for(spark, tmp_path, inner_id):
    """An answer whose item names another video neither loses nor doubles a pair."""
    def rename(tables):
        rows.find(tables["video_responses"], "v1")["response"]["items"][0]["id"] = inner_id

    lnd = landing(spark, tmp_path, rows.variant(rename))
    assert report_rows(metrics.monthly_metrics(lnd)) == expected(GOLDEN_REPORT)
    pairs = [(r.channel_id, r.video_id) for r in videos.channel_video_detail(lnd).collect()]
    assert sorted(pairs) == [("chA", "v1"), ("chA", "v2"), ("chA", "v3"), ("chB", "v5"), ("chB", "v6"),
                             ("chB", "v8"), ("chC", "v7")]
    stored = pipeline.run(spark, lnd, str(tmp_path / "out"))
    assert report_rows(stored) == expected(GOLDEN_REPORT)


def test_new_channels_per_month(spark, tmp_path):
    found = metrics.monthly_new_channels(landing(spark, tmp_path)).collect()
    assert [tuple(r) for r in found] == [(2023, 1, 2), (2022, 12, 1)]


def test_upload_gaps(spark, tmp_path):
    found = {r.channel_id: r for r in metrics.upload_gaps(landing(spark, tmp_path)).collect()}
    beta, single = found["chB"], found["chC"]
    assert (beta.upload_days, beta.mean_gap_days, beta.longest_gap_days) == (3, 10.0, 10)
    assert str(beta.longest_gap_start) == "2022-12-31"
    assert (single.mean_gap_days, single.longest_gap_days, single.longest_gap_start) == (None, None, None)


@pytest.mark.parametrize("inner_id", ["other", "chB"])
def test_channels_count_under_the_id_asked_for(spark, tmp_path, inner_id):
    """A channel answer whose item names another channel loses no month and no gap."""
    def rename(tables):
        rows.find(tables["channel_responses"], "chA")["response"]["items"][0]["id"] = inner_id

    lnd = landing(spark, tmp_path, rows.variant(rename))
    assert report_rows(metrics.monthly_metrics(lnd)) == expected(GOLDEN_REPORT)
    assert report_rows(pipeline.run(spark, lnd, str(tmp_path / "out"))) == expected(GOLDEN_REPORT)
    assert {r.channel_id: r.name for r in metrics.upload_gaps(lnd).collect()} == {
        "chA": "Alpha", "chB": "Beta", "chC": "Alpha"}
    assert {r.channel_id: r.found for r in quality.video_count_reconciliation(lnd).collect()} == {
        "chA": 3, "chB": 3, "chC": 1}
