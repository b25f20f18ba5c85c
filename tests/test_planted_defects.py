"""Checks of the landing find defects planted in the small invented landing, and only those."""

from __future__ import annotations

import os
import pathlib

import pytest


from tests import landing_rows as rows
from tests.test_plans import plan_text
from tubelens import jobs
from tubelens.operators import channels, quality
from tubelens.plans import merge, pipeline
from tubelens.plans.quarantine import quarantine
from tubelens.operators.parts import select_parts
from tubelens.operators.videos import video_data
from tubelens.sinks.partitioned import write_by_month
from tubelens.sinks.snapshots import MOST_BATCHES, Store
from tubelens.sinks.tables import read_table, replace_tables
from tubelens.sinks.upsert import read_standing, upsert_latest
from tubelens.sources.landing import read_landing


def landing(spark, folder, change=lambda tables: None):
    return read_landing(spark, rows.write(str(folder), rows.variant(change)), fmt="json")


def without(table, request_id):
    def change(tables):
        tables[table].remove(rows.find(tables[table], request_id))
    return change


def test_missing_lookups_are_listed_and_stop_the_run(spark, tmp_path):
    for kind, table, gone in [("channel", "channel_responses", "chX"), ("status", "status_responses", "v2"),
                              ("detail", "video_responses", "v5")]:
        lnd = landing(spark, tmp_path / kind, without(table, gone))
        assert [tuple(r) for r in quality.unlanded_requests(lnd).collect()] == [(kind, gone)]
        target = str(tmp_path / f"out-{kind}")
        assert pipeline.run(spark, lnd, target).count() == 0
        assert not os.path.exists(target)


def test_impossible_date_is_listed(spark, tmp_path):
    def change(tables):
        item = rows.find(tables["video_responses"], "v1")["response"]["items"][0]
        item["snippet"]["publishedAt"] = "2023-13-05T10:00:00Z"  # made up: there is no month 13

    found = quality.invalid_timestamps(landing(spark, tmp_path / "l", change)).collect()
    assert [(r.id, r.value) for r in found] == [("v1", "2023-13-05T10:00:00Z")]


def test_request_that_differs_by_case_and_space_is_paired(spark, tmp_path):
    def change(tables):
        tables["channel_requests"].append({"channel_id": " CHA", "requested_at": rows.FETCHED})

    found = channels.near_miss_requests(landing(spark, tmp_path / "l", change)).collect()
    assert [tuple(r) for r in found] == [(" CHA", "chA")]


def malformed_views(tables):
    """A made-up answer whose view count is no number."""
    rows.find(tables["video_responses"], "v1")["response"]["items"][0]["statistics"]["viewCount"] = "12x"


def test_malformed_answer_is_set_aside(spark, tmp_path):
    def bad(name, change):
        found = quarantine(landing(spark, tmp_path / name, change), str(tmp_path / f"{name}-out"))
        return {(r.source, r.request_id) for r in found.collect()}

    assert bad("b", malformed_views) - bad("a", lambda tables: None) == {("video", "v1")}
    kept = spark.read.parquet(str(tmp_path / "b-out" / "clean" / "video_responses.parquet"))
    assert "v1" not in {r.request_id for r in kept.collect()}


def test_replaced_malformed_answer_does_no_harm(spark, tmp_path):
    def change(tables):
        newer = dict(rows.variant(lambda t: None)["video_responses"][0], fetched_at="2026-11-03T10:00:00Z")
        malformed_views(tables)
        tables["video_responses"].append(newer)

    lnd = landing(spark, tmp_path / "l", change)
    got = {r.id: r.view_count for r in merge.video_updates(lnd.video_responses).collect()}
    assert got["v1"] == 1000 and len(got) == 7


def test_no_details_give_empty_tables(spark, tmp_path):
    def change(tables):
        for line in tables["video_responses"][1:]:
            line["response"]["items"] = []
        tables["video_responses"][0]["request_id"] = "elsewhere"
        tables["video_responses"][0]["response"]["items"][0]["id"] = "elsewhere"

    lnd = landing(spark, tmp_path / "l", change)
    assert write_by_month(video_data(lnd), str(tmp_path / "months")).collect() == []


def test_sections_not_asked_for_are_not_read(spark, sf0001):
    answers = read_landing(spark, sf0001).video_responses
    assert "description" not in plan_text(select_parts(answers, "statistics"))
    assert jobs.select_parts(spark, sf0001).count() > 0


def test_upserts_leave_stored_files_alone(spark, tmp_path):
    path = str(tmp_path / "table")
    upsert_latest(spark.range(0).selectExpr("id", "1 AS fetched_at"), path, "id")
    assert read_standing(spark, path) is None
    upsert_latest(spark.range(200).selectExpr("id", "1 AS fetched_at"), path, "id")
    before = stored_files(path)
    upsert_latest(spark.range(100, 300).selectExpr("id", "2 AS fetched_at"), path, "id")
    assert before.items() <= stored_files(path).items()
    stored = {r.id: r.fetched_at for r in read_standing(spark, path).collect()}
    assert read_standing(spark, path).count() == 300
    assert stored == {i: 1 if i < 100 else 2 for i in range(300)}


def stored_files(path):
    return {str(file): file.stat().st_mtime_ns for file in pathlib.Path(path).rglob("*.parquet")}


def test_many_upserts_are_put_together(spark, tmp_path):
    path = str(tmp_path / "table")
    for batch in range(MOST_BATCHES + 3):
        rows = spark.createDataFrame([(None, batch), ("same", -batch), (f"new {batch}", 0)], "key string, version int")
        upsert_latest(rows, path, "key", "version")
    assert len(Store(spark, path).tables["rows"]) == 2
    stored = {r.key: r.version for r in read_standing(spark, path).collect()}
    assert stored == {None: MOST_BATCHES + 2, "same": 0} | {f"new {b}": 0 for b in range(MOST_BATCHES + 3)}


def test_tables_are_replaced_together_or_not_at_all(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "out")
    replace_tables({name: spark.createDataFrame([(1,)], "x int") for name in "abc"}, target)
    write = Store.write

    def fails_on_the_second(store, rows):
        if "y" not in rows.columns:
            raise OSError("disk full")
        return write(store, rows)

    monkeypatch.setattr(Store, "write", fails_on_the_second)
    with pytest.raises(OSError):
        replace_tables({"a": spark.range(3).toDF("y"), "b": spark.range(3)}, target)
    assert [[r.x for r in read_table(spark, target, name).collect()] for name in "abc"] == [[1]] * 3
