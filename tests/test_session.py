"""Rows stored on the way to a result do not outlive it."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from tubelens.llm import lines, near_copies, repeats
from tubelens.session import checkpoint_root, stored, stored_result


def folders(spark) -> set[str]:
    root = checkpoint_root(spark).removeprefix("file:")
    return {name for name in os.listdir(root) if name.startswith("rows-")}


def test_only_the_result_stays_stored(spark):
    @stored_result
    def doubled(rows):
        return stored(rows.withColumn("twice", F.col("id") * 2))

    @stored_result
    def summed(rows):
        first = doubled(rows)
        return first.join(stored(first.groupBy((F.col("id") % 3).alias("id")).agg(F.sum("twice").alias("sum"))), "id")

    before = folders(spark)
    result = summed(spark.range(10))
    assert len(folders(spark) - before) == 1
    assert sorted(tuple(r) for r in result.collect()) == [(0, 0, 36), (1, 2, 24), (2, 4, 30)]
    kept = stored(spark.range(3))
    assert len(folders(spark) - before) == 2 and kept.count() == 3


def test_a_failed_build_removes_nothing_of_others(spark):
    kept = stored(spark.range(3))

    @stored_result
    def fails():
        raise ValueError("stopped")

    with pytest.raises(ValueError):
        fails()
    assert kept.count() == 3 and stored(spark.range(2)).count() == 2


def test_shuffle_files_go_with_the_query_that_wrote_them(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        files = blocks.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    there = shuffle_files()
    assert stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()).count() == 7
    # Files are removed in the background; the last count may leave one of its own.
    until = time.monotonic() + 20
    while len(left := [name for name in shuffle_files() - there if name.endswith(".data")]) > 1 and time.monotonic() < until:
        time.sleep(0.2)
    assert len(left) <= 1
    assert spark.conf.get(setting, None) == before


@pytest.mark.parametrize("operator", [near_copies.near_copies, lines.drop_repeated_lines, repeats.remove_repeats])
def test_text_operators_leave_one_stored_table(spark, operator):
    # Made-up texts: two copies, one with a word changed, one of its own.
    text = " ".join(f"word{n}" for n in range(60))
    docs = spark.createDataFrame(enumerate([text, text, text.replace("word59", "end"), "something else"]), "doc_id long, text string")
    before = folders(spark)
    assert operator(docs).count() == 4
    assert len(folders(spark) - before) == 1
