"""Incremental merges equal a full build for any cutoff; streams survive a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalised_rows
from tubelens.operators import history, metrics
from tubelens.plans import merge
from tubelens.sources.landing import read_landing
from tubelens.streaming.hour_counts import hour_counts, start_hour_counts
from tubelens.streaming.upsert import start_video_upsert
from tubelens.sinks.upsert import read_standing


def fresh(prefix="run-"):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def cutoffs(df):
    row = df.agg(F.min("landed_at").alias("a"), F.max("landed_at").alias("b")).first()
    span = row.b - row.a
    return [row.a - span, row.a + span * 0.3, row.a + span * 0.9, row.b]


@pytest.mark.parametrize("which", [0, 1, 2, 3])
def test_video_merge_equals_full_build(spark, sf0001, which):
    lnd = read_landing(spark, sf0001)
    cut = cutoffs(lnd.video_responses)[which]
    got = merge.video_data_merge(lnd, cut, fresh() + "/t")
    full = merge.video_updates(lnd.video_responses)
    from tubelens.functions.current import latest_per_key
    want = latest_per_key(full, ["id"])
    assert normalised_rows(got.select(*want.columns).collect()) == normalised_rows(want.collect())


@pytest.mark.parametrize("which", [1, 2])
def test_monthly_merge_equals_full_report(spark, sf0001, which):
    lnd = read_landing(spark, sf0001)
    cut = cutoffs(lnd.video_responses)[which]
    got = merge.monthly_metrics_merge(lnd, cut, fresh())
    want = metrics.monthly_metrics(lnd)
    assert normalised_rows(got.collect()) == normalised_rows(want.collect())


def test_channel_history_append_equals_full(spark, sf001):
    lnd = read_landing(spark, sf001)
    cut = cutoffs(lnd.channel_responses)[2]
    stored = history.channel_history(lnd.landed_until(cut))
    got = history.append_channel_history(stored, lnd.landed_after(cut).channel_responses)
    assert normalised_rows(got.collect()) == normalised_rows(history.channel_history(lnd).collect())


def split_video_answers(spark, source, folder, parts, present):
    """Write the detail lines as ``parts`` files in landing order; the first ``present`` land now.

    Returns the lines and a function that lands the remaining files.
    """
    from pyspark.sql import Window
    lines = spark.read.parquet(f"{source}/video_responses.parquet")
    ordered = lines.withColumn("slice", F.ntile(parts).over(Window.orderBy("landed_at")))
    table = f"{folder}/video_responses.parquet"
    os.makedirs(table, exist_ok=True)
    staged = []
    for i in range(1, parts + 1):
        (ordered.where(F.col("slice") == i).drop("slice").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/slice-{i}"))
        produced = [f for f in os.listdir(f"{folder}/slice-{i}") if f.endswith(".parquet")][0]
        staged.append((f"{folder}/slice-{i}/{produced}", f"{table}/part-{i:03d}.parquet"))
    for src, dst in staged[:present]:
        os.rename(src, dst)

    def land_rest():
        for src, dst in staged[present:]:
            os.rename(src, dst)
    return lines, land_rest


def test_video_stream_restart(spark, sf0001):
    work = fresh()
    lines, land_rest = split_video_answers(spark, sf0001, work + "/landing", 4, present=2)
    table, checkpoint = work + "/table", work + "/checkpoint"
    first = start_video_upsert(spark, work + "/landing", table, checkpoint, max_files_per_trigger=1)
    first.awaitTermination()
    land_rest()
    again = start_video_upsert(spark, work + "/landing", table, checkpoint, max_files_per_trigger=1)
    again.awaitTermination()
    from tubelens.functions.current import latest_per_key
    want = latest_per_key(merge.video_updates(lines), ["id"])
    got = read_standing(spark, table)
    assert normalised_rows(got.select(*want.columns).collect()) == normalised_rows(want.collect())


def test_hour_counts_stream_restart(spark, sf0001):
    work = fresh()
    lines, land_rest = split_video_answers(spark, sf0001, work + "/landing", 3, present=1)
    table, checkpoint = work + "/table", work + "/checkpoint"
    q = start_hour_counts(spark, work + "/landing", table, checkpoint, max_files_per_trigger=1)
    q.awaitTermination()
    land_rest()
    q = start_hour_counts(spark, work + "/landing", table, checkpoint, max_files_per_trigger=1)
    q.awaitTermination()
    got = spark.read.parquet(table)
    assert normalised_rows(got.collect()) == normalised_rows(hour_counts(lines).collect())


def test_monthly_merge_follows_item_ids_across_channels(spark, tmp_path):
    """A late status line makes v4 processed for chA; v4's details name item v7, listed by chC.

    Details count for the video asked for, so the new month is chA's.
    """
    import copy

    from tests import landing_rows as rows

    def change(t):
        late = copy.deepcopy(rows.find(t["status_responses"], "v4"))
        late["fetched_at"], late["landed_at"] = "2026-11-03T10:00:00Z", "2026-11-03T10:00:05Z"
        late["response"]["items"][0]["status"]["uploadStatus"] = "processed"
        t["status_responses"].append(late)
        detail = rows._video("v4", "Four", "2023-03-02T10:00:00Z", "70", "7", "0", "PT1M")
        detail["response"]["items"][0]["id"] = "v7"
        t["video_responses"].append(detail)

    folder = rows.write(str(tmp_path / "landing"), rows.variant(change))
    lnd = read_landing(spark, folder, fmt="json")
    got = merge.monthly_metrics_merge(lnd, "2026-11-02T12:00:00Z", fresh())
    want = metrics.monthly_metrics(lnd)
    assert ("Alpha", 2023, 3) in {(r.name, r.year, r.month) for r in want.collect()}
    assert normalised_rows(got.collect()) == normalised_rows(want.collect())
