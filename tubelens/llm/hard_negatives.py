"""Hard negatives for contrastive training: rows of another label that score nearly like a true match.

Vectors become whole numbers, so every score is an exact integer and ties are
real ties.  Spark deals anchors and candidates into tiles; a tile's scores come
from Strassen's recursive multiplication.  A first pass keeps the best positives
of each anchor, a second one the best negatives inside the score window of each
positive.  Both keep short lists of the best entries, which merge in any order:
inside a task tile by tile, then across tasks.

Rows with a null label, a null vector, another length than most, or a component
that is null, not finite or beyond ``LARGEST`` after scaling take no part.  Of
several rows with one ``vec_id`` the smallest (by label, then vector) counts.
Ties go to the smaller ``vec_id``.  A table without usable rows gives an empty
result; an anchor without positives or negatives gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
LARGEST = 2**24
POSITIVES, NEGATIVES = 5, 10
WINDOW = (30, 90)  # per cent of the positive's score

SMALL = 32
BLOCK_ROWS, PART_ROWS = 20_000, 2_000
TILE_ROWS, TILE_COLUMNS = 512, 4_096
NONE = np.iinfo(np.int64).min


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The int64 matrix product; in floating point where that is proven to be exact."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if most < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64)
    return left @ right


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by seven products of half the size each, down to ``SMALL``."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= SMALL:
        return product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def best(entries: pd.DataFrame, keys: list[str], most: int) -> pd.DataFrame:
    """The ``most`` best entries per key by score, then id.  Lists cut this way merge without loss."""
    ordered = entries.sort_values([*keys, "score", "vec_id"], ascending=[True] * len(keys) + [False, True])
    return ordered[ordered.groupby(keys).cumcount() < most]


def highest(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every allowed entry that is among the ``most`` highest of its row, with all ties."""
    held = np.where(allowed, scores, NONE)
    if held.shape[1] > most:
        allowed = allowed & (held >= np.partition(held, -most, axis=1)[:, -most, None])
    return np.nonzero(allowed)


def positives_in(scores: np.ndarray, anchors: pd.DataFrame, ids: np.ndarray, labels: np.ndarray) -> pd.DataFrame:
    own = anchors["anchor_id"].to_numpy()
    same = (anchors["label"].to_numpy()[:, None] == labels) & (own[:, None] != ids)
    row, column = highest(scores, same, POSITIVES)
    return pd.DataFrame({"anchor_id": own[row], "vec_id": ids[column], "score": scores[row, column]})


def negatives_in(scores: np.ndarray, anchors: pd.DataFrame, ids: np.ndarray, labels: np.ndarray) -> pd.DataFrame:
    own, wanted = anchors["anchor_id"].to_numpy(), anchors["positive_score"].to_numpy()
    low, high = -(-WINDOW[0] * wanted // 100), WINDOW[1] * wanted // 100
    inside = (anchors["label"].to_numpy()[:, None] != labels) & (scores >= low[:, None]) & (scores <= high[:, None])
    row, column = highest(scores, inside, NEGATIVES)
    return pd.DataFrame({"anchor_id": own[row], "positive_id": anchors["positive_id"].to_numpy()[row],
                         "positive_score": wanted[row], "vec_id": ids[column], "score": scores[row, column]})


def in_tiles(rows: DataFrame, anchors: DataFrame, blocks: int, parts: int, pick: Callable, keys: list[str],
             most: int) -> DataFrame:
    """What ``pick`` finds in the scores of all ``anchors`` against all ``rows``: the ``most`` best per key.

    Every task multiplies one block of rows with one part of the anchors.
    """
    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(key: str, n: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    def search(candidates: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame({name: np.array([], dtype=np.int64) for name in [*keys, "vec_id", "score"]})
        for at in range(0, len(asking), TILE_ROWS):
            some = asking.iloc[at:at + TILE_ROWS]
            left = np.stack(some["vector"].to_numpy()).astype(np.int64)
            for start in range(0, len(candidates), TILE_COLUMNS):
                tile = candidates.iloc[start:start + TILE_COLUMNS]
                right = np.stack(tile["vector"].to_numpy()).astype(np.int64).T
                new = pick(strassen(left, right), some, tile["vec_id"].to_numpy(), tile["label"].to_numpy())
                found = best(pd.concat([found, new]), keys, most)
        return found

    sides = (rows.withColumns({"block": dealt("vec_id", blocks), "part": everywhere(parts)}),
             anchors.withColumns({"part": dealt("anchor_id", parts), "block": everywhere(blocks)}))
    lists = sides[0].groupBy("block", "part").cogroup(sides[1].groupBy("block", "part")).applyInPandas(
        search, ", ".join(f"{name} long" for name in [*keys, "vec_id", "score"]))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    return lists.withColumn("rank", rank).where(F.col("rank") <= most)


def usable_rows(vectors: DataFrame) -> DataFrame:
    """vec_id, label and the scaled vector of every row that takes part."""
    scaled = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * SCALE < LARGEST))
    rows = (vectors.where(F.col("label").isNotNull() & fits)
            .select("vec_id", F.struct(F.col("label").cast("long").alias("label"), scaled.cast("array<int>").alias("vector"))
                    .alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*").checkpoint())
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (usual["size"] if usual else 0))


def hard_negatives(vectors: DataFrame, anchors: Column) -> DataFrame:
    """Per row of ``vectors`` (vec_id, label, embedding) that ``anchors`` selects, its positives and their negatives.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    rows = usable_rows(vectors)
    asked = rows.where(anchors).toDF("anchor_id", "label", "vector")
    blocks, parts = max(1, -(-rows.count() // BLOCK_ROWS)), max(1, -(-asked.count() // PART_ROWS))
    positives = in_tiles(rows, asked, blocks, parts, positives_in, ["anchor_id"], POSITIVES).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    negatives = in_tiles(rows, asked.join(positives, "anchor_id"), blocks, parts, negatives_in,
                         ["anchor_id", "positive_id", "positive_score"], NEGATIVES)
    return negatives.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                            "positive_score", F.col("score").alias("negative_score"))
