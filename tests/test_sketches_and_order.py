"""Approximate measures within their bounds, and page order against a plain walk."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests import landing_rows as rows
from tubelens.operators import playlists, sketches, videos
from tubelens.sources.landing import read_landing


def test_quantiles_within_rank_error(spark, sf001):
    from tubelens.sources.landing import read_landing as rl
    lnd = rl(spark, sf001)
    values = {}
    for r in videos.channel_video_detail(lnd).where(F.col("view_count").isNotNull()).select(
            "channel_id", "view_count").collect():
        values.setdefault(r.channel_id, []).append(r.view_count)
    for r in sketches.view_count_quantiles(lnd).collect():
        vals = sorted(values[r.channel_id])
        n = len(vals)
        assert r.videos == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = next(i for i, v in enumerate(vals, 1) if i >= q * n)
            ranks = [i for i, v in enumerate(vals, 1) if v == got]
            assert ranks, "estimate must be one of the channel's values"
            assert min(abs(i - exact_rank) for i in ranks) <= 0.01 * n + 1


def _staged_tags(spark, lnd):
    tags = videos.staged_answers(lnd).select("video_id", F.explode(F.array_distinct("tags")).alias("tag"))
    return tags.where(F.col("tag").isNotNull())


def test_approx_distinct_tags_within_five_percent(spark, sf001):
    lnd = read_landing(spark, sf001)
    pairs = videos.channel_to_video(lnd).join(_staged_tags(spark, lnd), "video_id")
    exact = {r.channel_id: r.n for r in pairs.groupBy("channel_id").agg(F.countDistinct("tag").alias("n")).collect()}
    staged = videos.channel_to_video(lnd).join(videos.staged_answers(lnd).select("video_id"), "video_id")
    video_counts = {r.channel_id: r["count"] for r in staged.groupBy("channel_id").count().collect()}
    got = sketches.approx_distinct_tags(lnd).collect()
    assert {r.channel_id for r in got} == set(video_counts)
    for r in got:
        assert r.videos == video_counts[r.channel_id]
        true = exact.get(r.channel_id, 0)
        if true == 0:
            assert r.distinct_tags == 0
        else:
            assert abs(r.distinct_tags - true) <= 0.05 * true


def test_heavy_tags_are_exact(spark, sf001):
    lnd = read_landing(spark, sf001)
    n = videos.staged_answers(lnd).count()
    exact = {r.tag: r["count"] for r in _staged_tags(spark, lnd).groupBy("tag").count().collect()}
    got = {r.tag: r.videos for r in sketches.heavy_tags(lnd).collect()}
    assert got and got == {tag: count for tag, count in exact.items() if count >= 0.01 * n}


def walk(pages):
    """Plain sequential walk of each playlist from its first page."""
    out = {}
    by_key = {(p["request_id"], p.get("page_token")): p for p in pages}
    for (pl, token), page in by_key.items():
        if token is not None:
            continue
        seen, before, n = set(), 0, 1
        while page is not None and (pl, page.get("page_token")) not in seen:
            seen.add((pl, page.get("page_token")))
            out[(pl, page.get("page_token"))] = (n, before)
            before += len(page["response"].get("items") or [])
            nxt = page["response"].get("nextPageToken")
            page = by_key.get((pl, nxt)) if nxt else None
            n += 1
    return out


def test_page_order_matches_a_walk(spark, tmp_path):
    # Made-up playlists: a long chain, a loop back to an earlier page, a branch
    # into a page nobody reaches, and a chain that stops at a missing page.
    def page(pl, token, nxt, n_items):
        return {"request_id": pl, "page_token": token, "fetched_at": rows.FETCHED, "landed_at": rows.LANDED,
                "response": {"nextPageToken": nxt,
                             "items": [{"contentDetails": {"videoId": f"{pl}-{token}-{i}"}} for i in range(n_items)]}}

    pages = []
    chain = [None] + [f"c{i}" for i in range(1, 40)]
    for i, token in enumerate(chain):
        pages.append(page("plA", token, chain[i + 1] if i + 1 < len(chain) else None, (i % 5) + 1))
    pages += [page("plB", None, "b1", 2), page("plB", "b1", "b2", 3), page("plB", "b2", "b1", 4),
              page("plB", "bx", "b2", 1)]
    pages += [page("plC", None, "gone", 2)]
    tables = rows.golden()
    for ch, pl in (("chA", "plA"), ("chB", "plB"), ("chC", "plC")):
        rows.find(tables["channel_responses"], ch)["response"]["items"][0]["contentDetails"]["relatedPlaylists"]["uploads"] = pl
    tables["playlist_pages"] = pages
    lnd = read_landing(spark, rows.write(str(tmp_path / "l"), tables), fmt="json")
    got = {(r.playlist_id, r.page_token): (r.page_no, r.items_before)
           for r in playlists.playlist_page_order(lnd).collect()}
    assert got == walk(pages)
    assert math.isclose(len(got), 40 + 3 + 1)
