"""Periodic runs of made-up texts against a search through every period and place."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tubelens.llm import periodic


def plain(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(12, 2 * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_transform_and_back():
    rows = np.random.default_rng(0).integers(0, periodic.PRIME, size=(3, 64)).astype(np.uint64)
    assert (periodic.back(periodic.transform(rows)) == rows).all()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=30), st.integers(1, 12)), max_size=5))
def test_runs_match_a_plain_search(parts):
    words = [word for part, times in parts for word in part * times]
    numbers = np.array(words, dtype=np.int64)
    assert periodic.find_runs(numbers) == plain(words)


def test_long_texts_with_runs_on_many_scales():
    pick = random.Random(4)
    words = list(range(3000))
    for period in (1, 2, 11, 23, 46, 95, 300):
        part = [pick.randint(0, 9000) for _ in range(period)]
        words += (part * 12)[:max(12, 3 * period + 1)] + [pick.randint(10_000, 20_000) for _ in range(5)]
    assert periodic.find_runs(np.array(words)) == plain(words)
    assert periodic.find_runs(np.zeros(200_000, dtype=np.int64)) == [(0, 200_000, 1)]


def test_texts_and_odd_rows(spark):
    loop = "go round and " * 5
    texts = ["start here " + loop + "stop", "no loop at all", "", None, loop, "é\u00a0ü\n" * 12]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periodic.periodic_runs(docs).collect()}
    assert [tuple(r) for r in found[0].runs] == [(2, 15, 3)] and found[0].collapsed == "start here go round and stop"
    assert found[3].n_words == 0 and found[5].collapsed == "é\u00a0ü"
    kept = periodic.collapse_runs(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {
        0: "start here go round and stop", 1: texts[1], 2: "", 3: None, 4: "go round and", 5: "é\u00a0ü"}
    report = {r.doc_id: r for r in periodic.run_report(docs).collect()}
    assert tuple(report[0])[1:6] == (1, 2, 15, 3, 5000) and tuple(report[1])[1:6] == (0, None, None, None, None)
    assert report[2].runs_sha256 == report[3].collapsed_sha256
    assert periodic.run_report(docs.where("doc_id < 0")).count() == 0
