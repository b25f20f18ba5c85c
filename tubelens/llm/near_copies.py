"""Near copies: join texts whose five-word shingles have a Jaccard similarity of 0.8 or more.

Texts with the same set of shingles form one node.  Two similar sets must share
one of their rarest shingles, so every node is looked up by a prefix: its rarest
fifth.  Nodes that meet in a rare shingle are proposed as pairs.  A pair is
compared by more and more MinHash values and dropped once the posterior
probability that it reaches the threshold falls below a tolerance; the others
are verified on their shingles.

Common shingles would propose the same pairs again and again.  Nodes with
common shingles in their prefix form families instead, and each family is cut
into parts of limited size; every two parts meet once and are compared in full.
Groups are the connected components of the verified links.

A text of fewer than five words is one shingle; texts without words (null and
empty ones too) have none and count as copies of each other.  ``doc_id``
identifies a row; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubelens.llm.text import let, small_side, words
from tubelens.session import stored, stored_result

SHINGLE = 5
SIMILARITY = 0.8
HASHES = 125
STEP = 25
TOLERANCE = 1e-4

# One node in SAMPLED tells how common shingles are; from COMMON sampled nodes
# on, a shingle joins families instead of pairs.
SAMPLED = 8
COMMON = 8
RANKED_SHINGLES = 500_000
PART_NODES, PART_SHINGLES = 2_000, 1_000_000
COLUMNS = 4_096

SEEDS = np.random.default_rng(11).integers(1, 2**63, size=(2, HASHES), dtype=np.uint64) | np.uint64(1)


def shingles(text: Column, size: int = SHINGLE) -> Column:
    """Distinct hashes of every ``size`` consecutive words, in order of appearance."""
    hashed = F.transform(words(F.lower(text)), lambda word: F.xxhash64(word))
    return F.array_distinct(let(hashed, lambda h: F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(h) - (size - 1))),
                    lambda i: F.xxhash64(F.slice(h, i, F.lit(size)))))))


def min_hashes(values: np.ndarray) -> np.ndarray:
    """The ``HASHES`` MinHash values of a non-empty set of 64-bit hashes."""
    lowest = np.full(HASHES, 2**32 - 1, dtype=np.uint64)
    for at in range(0, len(values), 4096):
        part = values[at:at + 4096, None] * SEEDS[0] + SEEDS[1]
        lowest = np.minimum(lowest, (part >> np.uint64(32)).min(axis=0))
    return lowest


def name_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A digest of each set of shingles."""
    for batch in batches:
        sets = [hashlib.md5(np.sort(np.asarray(found, dtype=np.int64)).tobytes()).digest() for found in batch["shingles"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "set_id": sets})


def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds the MinHash values of non-empty sets."""
    for batch in batches:
        yield batch.assign(min_hashes=[min_hashes(np.asarray(found, dtype=np.int64).view(np.uint64))
                                       .astype(np.uint16).tobytes() for found in batch["shingles"]])


def fewest_matches(similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After each step of compared values, the fewest matches with which a pair goes on.

    With a uniform prior, the similarity after ``m`` matches in ``n`` values is
    Beta(m + 1, n - m + 1) distributed; its upper tail is a binomial sum.
    """
    fewest = {}
    for n in range(STEP, HASHES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * similarity**m * (1 - similarity)**(n + 1 - m)
        fewest[n] = m
    return fewest


def promising(pairs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (first, second, left, right: MinHash values) that survive the step-by-step comparison."""
    fewest = fewest_matches(similarity)

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[side]), dtype=np.uint16).reshape(-1, HASHES)
                           for side in ("left", "right"))
            alive, matches = np.arange(len(batch)), np.zeros(len(batch), dtype=int)
            for n, least in fewest.items():
                matches[alive] += (left[alive, n - STEP:n] == right[alive, n - STEP:n]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            yield batch.iloc[alive][["first", "second"]]

    return pairs.mapInPandas(keep, "first long, second long")


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (first, second): node and the smallest node it reaches.

    Every round takes the smallest label among the neighbours and then the
    label of that label, so long chains shrink by more than half.
    """
    edges = links.select("first", "second").union(links.select("second", "first")).toDF("node", "next").checkpoint()
    labels = edges.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("label")).checkpoint()
    while True:
        near = (edges.join(labels.toDF("next", "label"), "next").select("node", "label").union(labels)
                .groupBy("node").agg(F.min("label").alias("label")))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        new = near.join(jump, "label", "left").select(
            "node", F.least("label", F.coalesce("further", "label")).alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where("label <> old").limit(1).count()
        labels = new
        if not changed:
            return labels


def shingle_ranks(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles of a sample of ``texts``, sorted, and the number of sampled texts with each."""
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
    counts = (sample.select(F.explode(shingles(F.col("text"))).alias("shingle")).groupBy("shingle").count()
              .where("count > 1").orderBy(F.desc("count"), "shingle").limit(RANKED_SHINGLES).toPandas())
    counts = counts.sort_values("shingle")
    return counts["shingle"].to_numpy(np.int64), counts["count"].to_numpy(np.int64)


def prefixes(texts: DataFrame, similarity: float) -> DataFrame:
    """Per node its rarest shingles, of which every similar node has one among its own: ``rare`` and ``common``.

    Any order of shingles that is the same for all nodes finds all pairs; a
    good one only keeps the number of proposals low.
    """
    ranked, counts = shingle_ranks(texts)

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rare, common = [], []
            for found in batch["shingles"]:
                found = np.asarray(found, dtype=np.int64)
                seen = np.zeros(len(found), dtype=np.int64)
                if len(ranked):
                    at = np.minimum(np.searchsorted(ranked, found), len(ranked) - 1)
                    seen = np.where(ranked[at] == found, counts[at], 0)
                # Less a trifle, as the product may be rounded up.
                shared = ceil(similarity * len(found) - 1e-6)
                first = np.lexsort((found, seen))[:len(found) - shared + 1]
                rare.append(found[first[seen[first] < COMMON]])
                common.append(found[first[seen[first] >= COMMON]])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "rare": rare, "common": common})

    return texts.select("doc_id", shingles(F.col("text")).alias("shingles")).mapInPandas(
        rarest, "doc_id long, rare array<long>, common array<long>")


def families(prefix: DataFrame) -> DataFrame:
    """Nodes (doc_id) with common shingles and their ``family``; nodes that share such a shingle have the same one."""
    first = F.col("common")[0]
    together = prefix.where("size(common) > 0").select(first.alias("first"), F.explode("common").alias("second"))
    labels = components(together.distinct())
    return (prefix.where("size(common) > 0").select("doc_id", first.alias("node"))
            .join(labels, "node").select("doc_id", F.col("label").alias("family")))


def similar(shared, total, similarity: float):
    """Whether sets of ``total`` shingles together, ``shared`` of them in both, reach the similarity."""
    return shared >= similarity * (total - shared)


def compare_parts(similarity: float):
    """A function that compares the nodes of two parts of a family, or those of one part with each other."""

    def shared_shingles(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        _, place, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, place = owner[seen[place] > 1], (np.cumsum(seen > 1) - 1)[place[seen[place] > 1]]
        order = np.argsort(place, kind="stable")
        owner, place = owner[order], place[order]
        shared = np.zeros((len(rows), len(columns)), dtype=np.float32)
        for start in range(0, int(place[-1]) + 1 if len(place) else 0, COLUMNS):
            low, high = np.searchsorted(place, (start, start + COLUMNS))
            held = np.zeros((len(sets), COLUMNS), dtype=np.float32)
            held[owner[low:high], place[low:high] - start] = 1
            shared += held[rows] @ held[columns].T
        return shared.astype(np.int64)

    def compare(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        ids, part = members["doc_id"].to_numpy(), members["part"].to_numpy()
        sets = [np.asarray(found, dtype=np.int64) for found in members["shingles"]]
        sizes = np.array([len(found) for found in sets])
        rows, columns = np.flatnonzero(part == low), np.flatnonzero(part == high)
        if not len(rows) or not len(columns):
            return pd.DataFrame({"node": [], "reached": [], "n_links": []}, dtype="int64")
        linked = similar(shared_shingles(sets, rows, columns), sizes[rows][:, None] + sizes[columns], similarity)
        linked &= ids[rows][:, None] != ids[columns]
        # The smallest id that each node reaches through links between these parts.
        reached, before = ids.copy(), None
        most = np.iinfo(np.int64).max
        while before is None or (before != reached).any():
            before = reached.copy()
            reached[rows] = np.minimum(reached[rows], np.where(linked, reached[columns], most).min(axis=1))
            reached[columns] = np.minimum(reached[columns], np.where(linked, reached[rows][:, None], most).min(axis=0))
        n_links = np.zeros(len(ids), dtype=np.int64)
        n_links[rows] = linked.sum(axis=1)
        if low != high:
            n_links[columns] = linked.sum(axis=0)
        return pd.DataFrame({"node": ids, "reached": reached, "n_links": n_links})[n_links > 0]

    return compare


def links_in_families(sets: DataFrame, similarity: float) -> DataFrame:
    """Links between nodes (doc_id, family, shingles) of the same family: node, reached, n_links."""
    members = sets.where("family is not null").select("doc_id", "family", "shingles")
    parts = members.groupBy("family").agg(F.ceil(F.greatest(
        F.count("*") / PART_NODES, F.sum(F.size("shingles")) / PART_SHINGLES)).cast("int").alias("parts"))
    dealt = members.join(F.broadcast(parts), "family").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "doc_id", "family", "shingles", "part", F.least("part", "other").alias("low"),
        F.greatest("part", "other").alias("high"))
    return met.groupBy("family", "low", "high").applyInPandas(
        compare_parts(similarity), "node long, reached long, n_links long")


def links_of_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links among ``pairs`` (first, second) that are not of one family: node, reached, n_links."""
    values = sets.select("doc_id", "min_hashes", "family", F.size("shingles").alias("size"))
    compared = (pairs.join(values.toDF("first", "left", "left_family", "left_size"), "first")
                .join(values.toDF("second", "right", "right_family", "right_size"), "second")
                .where(~F.coalesce(F.col("left_family") == F.col("right_family"), F.lit(False)))
                .where(similar(F.least("left_size", "right_size"), F.col("left_size") + F.col("right_size"), similarity)))
    left = stored(promising(compared, similarity))
    # Only what is left to verify needs its shingles shuffled.
    wanted = left.select(F.explode(F.array("first", "second")).alias("doc_id")).distinct()
    found = sets.join(small_side(wanted), "doc_id", "left_semi").select("doc_id", "shingles")
    both = left.join(found.toDF("first", "a"), "first").join(found.toDF("second", "b"), "second")
    links = both.where(similar(F.size(F.array_intersect("a", "b")), F.size("a") + F.size("b"), similarity))
    ends = F.array(F.struct(F.col("first").alias("node"), F.col("second").alias("reached")),
                   F.struct(F.col("second").alias("node"), F.col("first").alias("reached")))
    return links.select(F.inline(ends)).withColumn("n_links", F.lit(1).cast("long"))


def similar_nodes(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Verified links between ``texts`` (doc_id, text) of different shingles: node, reached, n_links.

    A node has one row or more; their ``n_links`` add up to the number of nodes
    similar to it, and the rows of all nodes connect what the links connect.
    """
    prefix = stored(prefixes(texts, similarity))
    met = (prefix.select("doc_id", F.explode("rare").alias("shingle")).repartition("shingle")
           .groupBy("shingle").agg(F.sort_array(F.collect_list("doc_id")).alias("nodes")).where("size(nodes) > 1"))
    pairs = stored(met.select("nodes", F.posexplode("nodes").alias("at", "first"))
                   .select("first", F.explode(F.slice("nodes", F.col("at") + 2, F.size("nodes"))).alias("second"))
                   .distinct())
    family = families(prefix)
    wanted = stored(pairs.select(F.explode(F.array("first", "second")).alias("doc_id")).distinct().join(
        family, "doc_id", "full"))
    found = texts.join(small_side(wanted), "doc_id").select("doc_id", "family", shingles(F.col("text")).alias("shingles"))
    sets = stored(found.mapInPandas(sketch, "doc_id long, family long, shingles array<long>, min_hashes binary"))
    return links_of_pairs(pairs, sets, similarity).union(links_in_families(sets, similarity))


@stored_result
def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per document (doc_id, text): class_id, n_links and n_copies.

    ``class_id`` is the smallest doc_id of its group, ``n_links`` the number of
    different sets of shingles similar to its own, ``n_copies`` the number of
    documents with the same shingles, itself included.
    """
    named = stored(docs.select("doc_id", shingles(F.col("text")).alias("shingles")).mapInPandas(
        name_sets, "doc_id long, set_id binary"))
    sets = named.groupBy("set_id").agg(F.min("doc_id").alias("node"), F.count("*").alias("n_copies"))
    later = stored(named.join(sets, "set_id").where("doc_id <> node").select("doc_id"))
    texts = docs.select("doc_id", "text").join(small_side(later), "doc_id", "left_anti")
    links = stored(similar_nodes(texts, similarity))
    found = components(links.select(F.col("node").alias("first"), F.col("reached").alias("second"))).join(
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node")
    classes = sets.join(found, "node", "left").select(
        "set_id", F.coalesce("label", "node").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "n_copies")
    return named.select("doc_id", "set_id").join(classes, "set_id").drop("set_id")


def keep_first_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id."""
    later = near_copies(docs, similarity).where("doc_id <> class_id").select("doc_id")
    return docs.join(small_side(later), "doc_id", "left_anti").select(*docs.columns)
