"""The corpus pipeline over small made-up tables: what every stage removes and what stays."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_text_operators import sentence

COLUMNS = "doc_id long, text string, source string, n_chars long, repetition string"


def write_tables(spark, folder, texts):
    """"grumblefoe" stands in for an insult."""
    rows = [(i, text, None if i % 5 == 0 else "ab"[i % 2], -1, "own") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("grumblefoe" in (text or ""))) for i, text in enumerate(texts[:200])]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, sentence(900, 15)), (2, None)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return str(folder)


def test_every_stage_takes_effect(spark, tmp_path):
    texts = [sentence(i) + (" grumblefoe" if i % 4 == 0 else "") for i in range(200)]
    long = sentence(500, 120)
    texts += [None, "", long, long + " end", sentence(901) + " " + sentence(900, 15), sentence(902) + "\n" + texts[1]]
    folder = write_tables(spark, tmp_path, texts)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = set(range(len(texts))) - set(range(0, 200, 4))
    assert set(kept["toxicity"]) == set(kept["line_dedup"]) == clean
    # The second long text is one near-repeated line; the last text's second line is the whole text 1.
    assert kept["line_dedup"][203] == "" and kept["line_dedup"][205] == sentence(902)
    assert set(kept["near_copies"]) == clean - {201, 203}  # texts without words are copies of the null text
    assert set(kept["decontamination"]) == clean - {201, 203, 204}
    assert set(kept["source_mix"]) <= clean - {200, 201, 203, 204} and len(kept["source_mix"]) > 100
    assert docs.where(F.length("text") != F.col("n_chars")).count() == 0
    assert {r.repetition for r in docs.select("repetition").distinct().collect()} == {"own"}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_nothing_to_mix(spark, tmp_path, texts):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, texts)).count() == 0
