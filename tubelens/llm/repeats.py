"""Repeated passages: remove bytes covered by a 100-byte string that starts earlier too.

Every string of ``LENGTH`` bytes is keyed by the smallest hash of its
``GRAM``-byte grams.  Neighbouring strings mostly share that key, so a text
falls into a few dozen stretches per thousand bytes, and equal strings always
meet under one key.  Only stretches whose key occurs again are cut out and
brought together; equal stretches count as one, and inside the rest the strings are
told apart by 64-bit fingerprints.  The earliest occurrence (by doc_id,
then start) stays, all others are covered.

Texts count as UTF-8 bytes, null as empty; strings never cross documents.
``doc_id`` identifies a row; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelens.session import stored, stored_result

LENGTH, GRAM = 100, 32
STRETCHES_PER_TASK = 20_000
# Keys with more different stretches than this are compared string by string, over all tasks.
CROWDED = 5_000

BASE = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(3).integers(1, 2**63, size=256, dtype=np.uint64)


def fingerprints(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive bytes."""
    power, size, done = BYTES[data], 1, None
    covered = 0
    while True:
        if length & size:
            if done is None:
                done = power
            else:
                tail = power[covered:]
                done = done[:len(tail)] * np.uint64(pow(BASE, size, 2**64)) + tail
            covered += size
        if size * 2 > length:
            break
        power = power[:-size] * np.uint64(pow(BASE, size, 2**64)) + power[size:]
        size *= 2
    done = done[:max(0, len(data) - length + 1)]
    done = (done ^ (done >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return done ^ (done >> np.uint64(29))


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each run of strings with one key: key, first start, number of starts, whether the key's gram recurs."""
    grams, width = fingerprints(data, GRAM), LENGTH - GRAM + 1
    lowest = sliding(grams, width, np.minimum)
    at = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    around = np.zeros(width - 1, dtype=np.uint64)
    chosen = grams[grams == sliding(np.concatenate([around, lowest, around]), width, np.maximum)]
    values, times = np.unique(chosen, return_counts=True)
    return (lowest[at].view(np.int64), at, np.diff(np.append(at, len(lowest))),
            np.isin(lowest[at], values[times > 1]))


def digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of the ranges [start, end), from one running sum over the bytes."""
    powers = np.full(len(data), BASE, dtype=np.uint64).cumprod()
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), (BYTES[data] * powers).cumsum()])
    back = np.full(len(data) + 1, pow(BASE, -1, 2**64), dtype=np.uint64).cumprod()
    return ((sums[ends] - sums[starts]) * back[starts]).view(np.int64)


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def together(docs: list, columns: dict[str, list]) -> pd.DataFrame:
    """One table from the arrays that each of ``docs`` gave for every column."""
    counts = [len(part) for part in next(iter(columns.values()))]
    return pd.DataFrame({"doc_id": np.repeat(np.array(docs), counts)}
                        | {name: np.concatenate(parts) for name, parts in columns.items()})


def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        docs, found = [], {name: [] for name in ("key", "start", "starts", "recurs", "digest")}
        for doc, text in zip(batch["doc_id"], batch["text"]):
            data = np.frombuffer(as_bytes(text), dtype=np.uint8)
            if len(data) >= LENGTH:
                keys, starts, counts, recurs = stretches(data)
                docs.append(doc)
                for name, part in zip(found, (keys, starts, counts, recurs,
                                              digests(data, starts, starts + counts + LENGTH - 1))):
                    found[name].append(part)
        if docs:
            yield together(docs, found)


def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if not len(batch):
            continue
        pieces = []
        for text, starts, counts in zip(batch["text"], batch["start"], batch["starts"]):
            data = as_bytes(text)
            pieces += [data[at:at + count + LENGTH - 1] for at, count in zip(starts.tolist(), counts.tolist())]
        rows = together(list(batch["doc_id"]), {name: list(batch[name]) for name in ("start", "key", "crowded")})
        yield rows.assign(content=pieces)


def later_strings(stretch: pd.DataFrame) -> pd.DataFrame:
    """Ranges of bytes in the given stretches (doc_id, start, content) whose strings occur earlier."""
    hashes = [fingerprints(np.frombuffer(c, dtype=np.uint8), LENGTH) for c in stretch["content"]]
    counts = np.array([len(h) for h in hashes])
    row = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + stretch["start"].to_numpy()[row]
    doc, hashed = stretch["doc_id"].to_numpy()[row], np.concatenate(hashes)
    order = np.lexsort((at, doc, hashed))
    later = np.zeros(len(row), dtype=bool)
    later[order[1:]] = hashed[order[1:]] == hashed[order[:-1]]
    hit = np.flatnonzero(later)
    if not len(hit):
        return pd.DataFrame({"doc_id": [], "start": [], "end": []})
    new = np.concatenate([[True], (np.diff(hit) != 1) | (np.diff(row[hit]) != 0)])
    first = hit[new]
    last = hit[np.append(np.flatnonzero(new)[1:] - 1, len(hit) - 1)]
    return pd.DataFrame({"doc_id": doc[first], "start": at[first], "end": at[last] + LENGTH})


def each_string(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc, start, content in zip(batch["doc_id"], batch["start"], batch["content"]):
            hashes = fingerprints(np.frombuffer(content, dtype=np.uint8), LENGTH).view(np.int64)
            yield pd.DataFrame({"doc_id": doc, "start": np.arange(start, start + len(hashes)), "string": hashes})


def later_strings_of_crowds(pieces: DataFrame) -> DataFrame:
    """The same as ``later_strings`` for keys with very many stretches: no task holds all of one key."""
    strings = stored(pieces.mapInPandas(each_string, "doc_id long, start int, string long"))
    place = F.struct("doc_id", "start")
    firsts = strings.groupBy("string").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return strings.join(firsts, "string").where(place != F.col("first")).select(
        "doc_id", "start", (F.col("start") + LENGTH).alias("end"))


@stored_result
def recurring_stretches(texts: DataFrame) -> DataFrame:
    """The stretches that may hold a repeated string.

    Most keys occur once, with a gram that does not recur: no string with them is repeated.
    """
    every = stored(texts.mapInPandas(
        keyed, "doc_id long, key long, start int, starts int, recurs boolean, digest long"))
    keys = every.groupBy("key").agg(F.count("*").alias("n"), F.max("recurs").alias("recurs")).where("n > 1 or recurs")
    return every.join(stored(keys.select("key")), "key", "left_semi")


@stored_result
def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges [start, end) covered by repeated strings: doc_id, start, end; they may overlap."""
    texts = docs.select("doc_id", "text")
    found = recurring_stretches(texts)
    place = F.struct("doc_id", "start")
    distinct = stored(found.groupBy("key", "digest", "starts").agg(
        F.min(place).alias("first"), F.count("*").alias("n"), F.max("recurs").alias("recurs")))
    copied = distinct.where("n > 1").select("key", "digest", "starts", "first")
    copies = found.join(copied, ["key", "digest", "starts"]).where(place != F.col("first")).select(
        "doc_id", "start", (F.col("start") + F.col("starts") + LENGTH - 1).alias("end"))

    # Stretches that differ may still share strings; one whose key's gram recurs may repeat itself.
    again = distinct.groupBy("key").agg(F.count("*").alias("n"), F.max("recurs").alias("recurs")).where("n > 1 or recurs")
    listed = (distinct.drop("n", "recurs").join(again.select("key", (F.col("n") > CROWDED).alias("crowded")), "key")
              .select("first.*", "key", "starts", "crowded").groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "starts", "key", "crowded")).alias("found")))
    # Plain arrays reach Python faster than an array of rows.
    asked = texts.join(listed, "doc_id").select(
        "doc_id", "text", *[F.col(f"found.{name}").alias(name) for name in ("start", "starts", "key", "crowded")])
    pieces = stored(asked.mapInPandas(
        cut_out, "doc_id long, start int, key long, crowded boolean, content binary"))
    few = pieces.where("not crowded").drop("crowded")
    tasks = few.count() // STRETCHES_PER_TASK + 1
    inside = (few.groupBy(F.pmod("key", F.lit(tasks)))
              .applyInPandas(lambda rows: later_strings(rows), "doc_id long, start int, end int"))
    return copies.union(inside).union(later_strings_of_crowds(pieces.where("crowded")))


def kept_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, starts, ends in zip(batch["doc_id"], batch["text"], batch["start"], batch["end"]):
            data, kept, at, spans = as_bytes(text), [], 0, 0
            for start, end in sorted(zip(starts.tolist(), ends.tolist())) if starts is not None else ():
                if start > at or not spans:
                    kept.append(data[at:start])
                    spans += 1
                at = max(at, end)
            kept.append(data[at:])
            rows.append((doc, len(data), b"".join(kept), spans))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "kept", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, kept (the bytes that stay) and n_spans (removed runs)."""
    ranges = repeated_ranges(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return docs.select("doc_id", "text").join(ranges, "doc_id", "left").select(
        "doc_id", "text", F.col("ranges.start").alias("start"), F.col("ranges.end").alias("end")).mapInPandas(
        kept_parts, "doc_id long, n_bytes long, kept binary, n_spans long")
