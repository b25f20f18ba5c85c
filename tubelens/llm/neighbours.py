"""Approximate nearest neighbours by inner product, over stable low-dimensional projections.

One more coordinate gives all vectors the same length, so the largest inner
product is the smallest distance.  Gaussian projections keep distances up to a
chi-square factor.  Spark deals the vectors into blocks; each block builds a
kd-tree over its projections, and a query reads the leaves in the order of
their projected distance and verifies what it finds on the original vectors.
It stops when a chi-square test says that a nearer vector would by now have
turned up with probability ``CERTAINTY``.

Vectors that are null, zero, of another length than most, or that hold null,
NaN or infinite components take no part.  Equal vectors are searched as one
and listed by id; a table without valid vectors gives an empty result.
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 8
CERTAINTY = 0.95
LEAF = 256
BLOCK_ROWS = 20_000
QUERY_ROWS = 5_000
SLACK = 4  # spare candidates for rounding in the search


def chi_square(x: np.ndarray, degrees: int = DIMENSIONS) -> np.ndarray:
    """Distribution function for an even number of degrees of freedom."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half**i / factorial(i) for i in range(degrees // 2))


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the kd-tree's leaves: halves along the widest dimension, down to ``LEAF`` rows."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        widest = np.ptp(points[rows], axis=0).argmax()
        rows = rows[np.argpartition(points[rows, widest], len(rows) // 2)]
        todo += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
    return done


def search(vectors: np.ndarray, queries: np.ndarray, longest: float, k: int) -> list[np.ndarray]:
    """Per query the row numbers of its ``k`` best vectors found."""
    extra = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    axes = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, DIMENSIONS))
    points, centres = np.column_stack([vectors, extra]) @ axes, queries @ axes[:-1]
    tree = leaves(points)
    low, high = (np.array([f(points[rows], axis=0) for rows in tree]) for f in (np.min, np.max))
    away = np.stack([(np.maximum(0, np.maximum(low - c, c - high))**2).sum(axis=1) for c in centres])
    order = away.argsort(axis=1, kind="stable")
    scores = np.full((len(queries), k), -np.inf)
    best = np.full((len(queries), k), -1)
    lengths = (queries**2).sum(axis=1) + longest**2
    active = np.arange(len(queries))
    for step in range(len(tree)):
        nearest = np.maximum(lengths[active] - 2 * scores[active, -1], 1e-12)
        test = np.where(np.isfinite(nearest), chi_square(away[active, order[active, step]] / nearest), 0)
        active = active[test < CERTAINTY]
        if not len(active):
            break
        at = order[active, step]
        for leaf in np.unique(at):
            asked, rows = active[at == leaf], tree[leaf]
            all_scores = np.hstack([scores[asked], queries[asked] @ vectors[rows].T])
            all_rows = np.hstack([best[asked], np.broadcast_to(rows, (len(asked), len(rows)))])
            top = np.argsort(-all_scores, axis=1, kind="stable")[:, :k]
            scores[asked], best[asked] = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_rows, top, 1)
    return [rows[rows >= 0] for rows in best]


def valid(vector: Column) -> Column:
    """Whether a vector has only finite components and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of each row of ``vectors`` (vec_id, embedding) that ``queries`` selects.

    Returns query_id, rank, vec_id and score, the inner product in double precision.
    """
    rows = vectors.where(valid(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), queries.alias("asked"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("rows"), F.count_if("asked").alias("asked"), F.max(squares).alias("square"))
    usual = sizes.orderBy(F.desc("rows"), "size").first()
    size, count, asked, square = usual or (0, 0, 0, 0.0)
    rows = rows.where(F.size("vector") == size)
    longest = float(square) ** 0.5
    blocks, parts = -(-count // BLOCK_ROWS) or 1, -(-asked // QUERY_ROWS) or 1

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Equal vectors share a block.
    data = rows.select("vec_id", "vector", F.pmod(F.xxhash64("vector"), F.lit(blocks)).cast("int").alias("block"),
                       everywhere(parts).alias("part"))
    wanted = rows.where("asked").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
                                        everywhere(blocks).alias("block"),
                                        F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"))
    # Of equal vectors only the first k + 1 ids can be among a query's k nearest.
    first = Window.partitionBy("block", "part", "vector").orderBy("vec_id")
    data = data.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1).drop("nth")

    def block(found: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(asking):
            ids, table = found["vec_id"].to_numpy(), np.stack(found["vector"].to_numpy())
            distinct, group = np.unique(table, axis=0, return_inverse=True)
            by_group = np.argsort(group.ravel(), kind="stable")
            bounds = np.searchsorted(group.ravel()[by_group], np.arange(len(distinct) + 1))
            centres = np.stack(asking["query"].to_numpy())
            for query, centre, best in zip(asking["query_id"], centres,
                                           search(distinct, centres, longest, k + 1 + SLACK)):
                members = np.concatenate([by_group[bounds[g]:bounds[g + 1]] for g in best])
                members = members[ids[members] != query]
                # Summed row by row, so that equal vectors get equal scores in every block.
                scores = (table[members] * centre).sum(axis=1)
                top = np.lexsort((ids[members], -scores))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[members][top], "score": scores[top]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = data.groupBy("block", "part").cogroup(wanted.groupBy("block", "part")).applyInPandas(
        block, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
