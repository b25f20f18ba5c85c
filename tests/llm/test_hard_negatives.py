"""Hard negatives of made-up vectors against all scores computed one by one."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tubelens.llm import hard_negatives


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 65, 131), (130, 64, 33)])
@pytest.mark.parametrize("largest", [300, 2**28])
def test_strassen_is_exact(shape, largest):
    made = np.random.default_rng(1)
    a = made.integers(-largest, largest, size=shape[:2])
    b = made.integers(-largest, largest, size=shape[1:])
    assert (hard_negatives.strassen(a, b) == a @ b).all()


def plain(rows, anchor):
    scaled = {i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows}
    found = []
    for own, (label, vector) in scaled.items():
        if not anchor(own):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, other)
                        for i, (other, v) in scaled.items() if i != own)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            inside = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:10]
            found += [(own, positive, at + 1, i, -score, -s) for at, (s, i, _) in enumerate(inside)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [20_000, 90])
def test_negatives_match_all_scores(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "PART_ROWS", block_rows // 4)
    pick = random.Random(3)
    centres = [[pick.gauss(0, 1) for _ in range(5)] for _ in range(4)]
    rows = []
    for i in range(300):
        label = pick.randrange(4)
        rows.append((i, [round(c + pick.gauss(0, 0.8), 1) for c in centres[label]], label))
    rows += [(300 + i, rows[4][1], i % 4) for i in range(40)]  # ties
    odd = [(400, None, 1), (401, rows[0][1], None), (402, [float("nan")] * 5, 1), (403, [1e30] * 5, 1),
           (404, [None] * 5, 2), (405, [1.0], 2), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("row", F.lit(1))
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i % 10 == 0)


def test_tables_without_results(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], 1), (1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(table, F.col("vec_id") >= 0).count() == 0
    assert hard_negatives.hard_negatives(table.where("vec_id < 0"), F.col("vec_id") >= 0).count() == 0
