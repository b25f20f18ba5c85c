"""Keeping named resource sections: exact round trip, narrowing and unknown names."""

from __future__ import annotations

import copy

import pytest
from pyspark.sql import functions as F

from tests import landing_rows as rows
from tubelens.operators.parts import select_parts
from tubelens.sources.landing import read_landing


def golden_with_empty_answer(spark, tmp_path):
    tables = copy.deepcopy(rows.golden())
    # A made-up detail answer with no items, and one whose items array is absent.
    tables["video_responses"] += [rows._line("v9", {"items": []}), rows._line("v10", {})]
    return read_landing(spark, rows.write(str(tmp_path / "landing"), tables), fmt="json")


def test_all_sections_give_back_the_items(spark, tmp_path):
    answers = golden_with_empty_answer(spark, tmp_path).video_responses
    sections = answers.schema["response"].dataType["items"].dataType.elementType.fieldNames()
    kept = select_parts(answers, ",".join(sections))
    got = {r.request_id: r.items for r in kept.select("request_id", F.to_json("items").alias("items")).collect()}
    want = {r.request_id: r.items for r in
            answers.select("request_id", F.to_json("response.items").alias("items")).collect()}
    assert got == want


def test_named_sections_only(spark, tmp_path):
    answers = golden_with_empty_answer(spark, tmp_path).video_responses
    kept = {r.request_id: r.items for r in select_parts(answers, " statistics , snippet").collect()}
    first = kept["v1"][0]
    assert first.asDict(recursive=False).keys() == {"id", "statistics", "snippet"}
    assert first.id == "v1" and first.statistics.viewCount == "1000"
    assert first.snippet.publishedAt == "2023-01-05T10:00:00Z"
    assert kept["v9"] == [] and kept["v10"] is None
    assert len(kept) == 9


def test_unknown_section_raises(spark, tmp_path):
    answers = golden_with_empty_answer(spark, tmp_path).video_responses
    with pytest.raises(ValueError, match="unknown resource parts"):
        select_parts(answers, "snippet,fileDetails")
