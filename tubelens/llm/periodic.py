"""Periodic runs: stretches of words that repeat with a period, such as looping text.

A run is a stretch of consecutive words whose smallest period is ``period``, at
least ``LEAST`` words and two periods long, that no neighbouring word extends
keeping that period.

The search goes through dyadic scales.  At scale ``block`` a text falls into
blocks of that many words, and every run with a period from ``2 * block - 1`` to
``4 * block - 2`` holds a whole block that occurs again one period later.  A
number-theoretic transform gives the sum of squared differences between a block
and each place of the words after it; where the sum is zero, the distance is a
seed.  Sums are exact modulo a prime; comparing the words themselves at that
distance gives the whole run and removes any chance hit.  Blocks with a word that
does not come again soon enough are left out before the transform.

Texts are split at ASCII white space; null and empty texts have no words and no
runs.  Every row counts for itself, repeated ones too; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST = 12
FIRST_BLOCK = 3  # so that runs of LEAST words are found with every period from 1 on
PRIME, GENERATOR = 998_244_353, 3  # 2**23 divides PRIME - 1
ROWS = 2**19  # numbers transformed at a time


@cache
def roots(size: int) -> np.ndarray:
    """The powers of a primitive root of unity of order ``size``, up to half of them."""
    powers = np.ones(max(1, size // 2), dtype=np.uint64)
    root, done = pow(GENERATOR, (PRIME - 1) // size, PRIME), 1
    while done < len(powers):
        powers[done:2 * done] = powers[:done] * np.uint64(pow(root, done, PRIME)) % np.uint64(PRIME)
        done *= 2
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row (a power of two long), in bit-reversed order."""
    count, size = rows.shape
    prime, powers, step = np.uint64(PRIME), roots(size), 1
    while size > 1:
        halves = rows.reshape(count, -1, 2, size // 2)
        low, high = halves[:, :, 0], halves[:, :, 1]
        rows = np.stack([(low + high) % prime, (low + prime - high) * powers[::step] % prime], axis=2)
        size, step = size // 2, step * 2
    return rows.reshape(count, -1)


def back(rows: np.ndarray) -> np.ndarray:
    """The rows whose ``transform`` is given."""
    count, whole = rows.shape
    prime, powers, size = np.uint64(PRIME), roots(whole), 2
    # The inverse root's powers are the negated ones in reverse order.
    inverse = np.concatenate([powers[:1], prime - powers[:0:-1]])
    while size <= whole:
        halves = rows.reshape(count, -1, 2, size // 2)
        low, high = halves[:, :, 0], halves[:, :, 1] * inverse[::whole // size] % prime
        rows = np.stack([(low + high) % prime, (low + prime - high) % prime], axis=2)
        size *= 2
    return rows.reshape(count, -1) * np.uint64(pow(whole, -1, PRIME)) % prime


def seeds(words: np.ndarray, starts: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks (their starts) and the distances at which they occur again, as far as their scale goes."""
    reach = 4 * block - 2
    size = 1 << (5 * block - 3).bit_length()
    padded = np.concatenate([words, np.full(reach + block, -1)])
    found, distances = [], []
    for at in range(0, len(starts), max(1, ROWS // size)):
        some = starts[at:at + max(1, ROWS // size)]
        after = padded[some[:, None] + np.arange(reach + block)] + 1
        here = after[:, :block]
        total = np.concatenate([np.zeros((len(some), 1), dtype=np.int64), (after**2 % PRIME).cumsum(axis=1)], axis=1)
        squares = total[:, block:] - total[:, :-block] + total[:, block:block + 1]
        both = np.zeros((2, len(some), size), dtype=np.uint64)
        both[0, :, :reach + block] = after
        both[1, :, 0] = here[:, 0]
        both[1, :, size - block + 1:] = here[:, :0:-1]  # reversed: a product of transforms then slides the block
        left, right = transform(both.reshape(-1, size)).reshape(2, len(some), size)
        products = back(left * right % np.uint64(PRIME))[:, :reach + 1].astype(np.int64)
        row, distance = np.nonzero((squares - 2 * products) % PRIME == 0)
        again = distance > 0
        found.append(some[row[again]])
        distances.append(distance[again])
    return np.concatenate(found), np.concatenate(distances)


def next_places(words: np.ndarray) -> np.ndarray:
    """How far away each word comes again; longer than the text where it does not."""
    order = np.argsort(words, kind="stable")
    away = np.full(len(words), len(words) + 1)
    same = words[order[1:]] == words[order[:-1]]
    away[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return away


def extended(words: np.ndarray, starts: np.ndarray, distance: int) -> list[tuple[int, int, int]]:
    """The whole stretches with period ``distance`` around the given places: start, length, period."""
    differ = np.concatenate([[-1], np.flatnonzero(words[distance:] != words[:-distance]), [len(words) - distance]])
    at = np.unique(np.searchsorted(differ, starts))
    first, last = differ[at - 1] + 1, differ[at]
    length = last - first + distance
    whole = length >= max(LEAST, 2 * distance)
    return [(int(s), int(n), distance) for s, n in zip(first[whole], length[whole])]


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a text whose words are given as numbers from 0: start, length and period, by start, then period."""
    found: dict[tuple[int, int], int] = {}
    if len(words) < LEAST:
        return []
    block, away = FIRST_BLOCK, next_places(words)
    # The furthest end of the runs found so far that cover a place, and that run's period.
    until, period = np.zeros(len(words), dtype=np.int64), np.ones(len(words), dtype=np.int64)
    widest = away[:len(words) // block * block].reshape(-1, block).max(axis=1)
    while 2 * (2 * block - 1) <= len(words):
        starts = np.flatnonzero(widest <= 4 * block - 2) * block
        # Inside a run of short period a block occurs at multiples of that period only.
        inside = (until[starts] >= np.minimum(starts + 5 * block - 2, len(words))) & (period[starts] <= block)
        starts = starts[~inside]
        if len(starts):
            starts, distances = seeds(words, starts, block)
            for distance in np.unique(distances).tolist():
                here = starts[distances == distance]
                # Multiples of a known run's period lead to the same run.
                here = here[(until[here] < here + distance + block) | (distance % period[here] != 0)]
                for start, length, _ in extended(words, here, distance) if len(here) else ():
                    if (start, length) not in found:
                        found[start, length] = distance
                        run = slice(start, start + length)
                        period[run] = np.where(until[run] < start + length, distance, period[run])
                        until[run] = np.maximum(until[run], start + length)
        block *= 2
        widest = widest[:len(widest) // 2 * 2].reshape(-1, 2).max(axis=1)
    runs = [(start, length, distance) for (start, length), distance in found.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def dropped(runs: list[tuple[int, int, int]], n_words: int) -> np.ndarray:
    """Which words a run holds after its first period."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return change.cumsum()[:n_words] > 0


def numbered(words: list[bytes]) -> np.ndarray:
    """Every word as a number, equal words alike."""
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), dtype=np.int64, count=len(words))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, runs, and collapsed: its words with every run cut to one period.

    ``runs`` lists start (number of the first word, from 0), length and period, by
    start, then period.  ``collapsed`` joins the words by single spaces.
    """
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = (text or "").encode("utf-8", "replace").split()
                runs = find_runs(numbered(words))
                gone = dropped(runs, len(words)) if runs else ()
                kept = [word for word, cut in zip(words, gone) if not cut] if runs else words
                rows.append((len(words), runs, b" ".join(kept).decode()))
            yield pd.concat([batch["doc_id"], pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])], axis=1)

    return docs.select("doc_id", "text").mapInPandas(
        each, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
        "runs array<struct<start: long, length: long, period: long>>, collapsed string")


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the texts that hold runs collapsed; ``doc_id`` identifies a row."""
    cut = periodic_runs(docs).where("size(runs) > 0").select(
        F.col("doc_id").alias("_of"), F.col("collapsed").alias("_collapsed"))
    joined = docs.join(cut, F.col("doc_id") == F.col("_of"), "left")
    return joined.select(*[F.coalesce("_collapsed", "text").alias("text") if name == "text" else F.col(name)
                           for name in docs.columns])


def longest_run() -> Column:
    """Of a row's ``runs`` the longest one; of equally long ones the first."""
    return F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("back"), (-run["period"]).alias("shorter"))))


def run_report(docs: DataFrame) -> DataFrame:
    """One compact row per document: its number of runs, the longest run, and digests of all runs and of the rest."""
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]),
                                                     F.lit("\n")))
    longest = F.col("longest")
    return periodic_runs(docs).withColumn("longest", longest_run()).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-longest["back"]).alias("start"),
        longest["length"].alias("length"), (-longest["shorter"]).alias("period"),
        F.floor(1000 * longest["length"] / -longest["shorter"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
