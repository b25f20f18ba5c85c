"""Line dedup: remove lines that nearly repeat an earlier line anywhere in the corpus.

An exact set-similarity join over the lines' distinct words.  Words are ordered
by rarity, so that two lines with a Jaccard similarity of 0.8 share a word in
their short prefixes of rare words.  A frequent word would bring very many lines
together; with one more word in the prefix similar lines share two, so frequent
words count in pairs only.  Length, positional and parity filters cut the
candidates, and the words of the remaining ones are compared.  Words stand as
32-bit hashes throughout; tasks cut the texts into words with numpy, everything
else is joins and groups.

Lines with the same words are one node, which stands where it occurs first.
Where many nodes share a prefix word, they first meet the earliest of them, which
settles most members of large groups; only the rest meets all earlier nodes.

A line is removed if any earlier line (by doc_id and position) matches it,
whether that one stays or not; of lines with the same words the first one
counts.  Lines without words always stay.  Null texts stay null, a text may
become empty; ``doc_id`` identifies a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import pairwise
from math import log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubelens.llm.text import small_side
from tubelens.session import stored, stored_result

SIMILARITY = 0.8
# Words are counted by so many hash buckets, as logarithms that fit a byte each.
BUCKETS = 2**19
FREQUENT = 512
# Lines of more words carry more parity bits; prefix words of more lines have a head.
LONG = 100
CROWD = 64
# The search goes through its keys in so many shares, one after another.
SHARES = 4
# Texts are cut into words by so many bytes at a time.
PIECE = 2**19
# An odd number with well spread bits.
BASE = 0x9E3779B97F4A7C15
# Digits, letters and every byte of a character outside ASCII belong to words.
WORD_BYTES = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
PLACE = ["doc_id", "line"]
WIDE = ["a", "b", "c", "d"]


@lru_cache(maxsize=4)
def powers(base: int, length: int) -> np.ndarray:
    factors = np.full(length, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Number of the line and 32-bit hash of every word of a text.

    A word's hash is a polynomial in its bytes, taken from running sums, so that
    all words are hashed in a few passes over the text.
    """
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, np.bool_)
    np.take(WORD_BYTES, data, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    known = 2 ** max(len(data).bit_length(), 19)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers(BASE, known)[:len(data)], out=sums[1:])
    found = (sums[ends] - sums[starts]) * powers(pow(BASE, -1, 2**64), known)[starts]
    first = np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
    line = np.repeat(np.arange(len(first) + 1), np.diff(first, prepend=0, append=len(starts)))
    return line, mixed(found) >> np.uint64(32)


def mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return numbers ^ (numbers >> np.uint64(32))


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, bytes]]:
    """Whole documents of about ``PIECE`` bytes together: their ids, their first lines and their joined texts."""
    for batch in batches:
        texts = pc.fill_null(pc.utf8_lower(batch["text"]), "")
        part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // PIECE
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for start, end in pairwise(cuts.tolist()):
            some = texts.slice(start, end - start)
            lines = pc.count_substring(some, "\n").to_numpy(zero_copy_only=False).astype(np.int64) + 1
            yield batch["doc_id"].slice(start, end - start), np.cumsum(lines) - lines, "\n".join(some.to_pylist()).encode()


def word_frequencies(docs: DataFrame) -> np.ndarray:
    """How often the words of each hash bucket occur in all texts, as a logarithm in one byte a bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for _, _, text in pieces(batches):
            counts += np.bincount(hashed_words(text)[1].astype(np.int64) % BUCKETS, minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])

    level = F.least(F.lit(255), F.floor(6 * F.log2(F.sum("n")))).cast("int").alias("level")
    levels = np.zeros(BUCKETS, np.uint8)
    found = docs.select("doc_id", "text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(level).toPandas()
    levels[found["bucket"].to_numpy(np.int64)] = found["level"].to_numpy(np.uint8)
    return levels


def needed(a: Column, b: Column, similarity: float) -> Column:
    """Words that sets of sizes a and b must share to be similar enough."""
    return F.ceil((a + b) * F.lit(similarity / (1 + similarity)) - 1e-9)


def word_sets(line: np.ndarray, word: np.ndarray, levels: np.ndarray, similarity: float) -> tuple[np.ndarray, dict]:
    """The lines that have words, and what the join needs to know of each.

    Words are numbers, rare ones first: the upper half is the word's frequency,
    the lower half its hash.  ``parity`` holds 64 bits, each the parity of how many
    words of the set fall on it; for long lines ``wide`` holds 256 such bits.  Where
    two sets' parities differ, at least one word is in only one of them.
    """
    level = levels[word.astype(np.int64) % BUCKETS].astype(np.uint64)
    every = np.sort(line.astype(np.uint64) << np.uint64(40) | level << np.uint64(32) | word)
    every = every[np.diff(every, prepend=~every[:1]) != 0]
    line, number = (every >> np.uint64(40)).astype(np.int64), every & np.uint64(2**40 - 1)
    word = number & np.uint64(2**32 - 1)
    starts = np.flatnonzero(np.diff(line, prepend=-1))
    size = np.diff(starts, append=len(line))
    length = size - np.ceil(size * similarity - 1e-9).astype(np.int64) + 1
    prefix = np.arange(len(line)) - np.repeat(starts, size) <= np.repeat(length, size)
    bit, part = np.uint64(1) << (word >> np.uint64(17) & np.uint64(63)), word & np.uint64(3)
    bits = [np.bitwise_xor.reduceat(np.where(part == np.uint64(n), bit, np.uint64(0)), starts) for n in range(4)]
    return line[starts], {
        "set": np.add.reduceat(mixed(word + np.uint64(BASE)), starts).view(np.int64),
        "size": size.astype(np.int32),
        "parity": np.bitwise_xor.reduce(bits).view(np.int64),
        "length": length.astype(np.int32),
        "prefix": lists(number[prefix].view(np.int64), np.minimum(length + 1, size)),
        "wide": pa.StructArray.from_arrays([pa.array(some.view(np.int64)) for some in bits], WIDE, mask=pa.array(size <= LONG)),
        "words": lists(word.astype(np.uint32).view(np.int32), size),
    }


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def described_lines(docs: DataFrame, similarity: float) -> DataFrame:
    """Every line with words: its place, its set of words and what the filters need of it.

    ``prefix`` holds the rarest words and ``rare`` tells how many of them count alone.
    """
    levels = word_frequencies(docs)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, first_lines, text in pieces(batches):
            line, word = hashed_words(text)
            if len(line):
                line, columns = word_sets(line, word, levels, similarity)
                row = np.searchsorted(first_lines, line, side="right") - 1
                place = {"doc_id": doc_ids.take(pa.array(row)), "line": (line - first_lines[row]).astype(np.int32)}
                yield pa.RecordBatch.from_pydict(place | columns)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    frequent = min(255, int(6 * log2(FREQUENT))) * 2**32
    return docs.select("doc_id", "text").mapInArrow(
        described, f"doc_id {doc_id}, line int, set long, size int, parity long, length int, "
        f"prefix array<long>, wide struct<{' long, '.join(WIDE)} long>, words array<int>").withColumn(
        "rare", F.least("length", F.size(F.filter("prefix", lambda word: word < frequent))))


def differing() -> Column:
    """Least number of words that only one of two sets has, by their parities."""
    wide = sum(F.bit_count(F.col(f"wide.{part}").bitwiseXOR(F.col(f"wide0.{part}"))) for part in WIDE)
    return F.coalesce(wide, F.bit_count(F.col("parity").bitwiseXOR(F.col("parity0"))))


def could_match(similarity: float) -> Column:
    """Order, length, positional and parity filters for an entry and an earlier one (columns ending in 0).

    They drop no pair that is similar enough.  Settled nodes (negative size) are
    met by others but look for no match themselves.
    """
    earlier = (F.col("doc_id0") < F.col("doc_id")) | ((F.col("doc_id0") == F.col("doc_id")) & (F.col("line0") < F.col("line")))
    size, size0 = F.col("size"), F.abs("size0")
    rest = F.least(size - F.col("at"), size0 - F.col("at0"))
    least = needed(size, size0, similarity)
    return F.when(size > 0, earlier & (F.least(size, size0) >= F.greatest(size, size0) * similarity - 1e-9)
                  & (F.least("at", "at0") + rest >= least) & (differing() <= size + size0 - 2 * least))


def entries(nodes: DataFrame, keys: Column) -> DataFrame:
    """A row for each of the ``keys`` (at, key) of every node, with what the filters need."""
    return nodes.select(*PLACE, "size", "parity", "wide", F.inline(keys))


def candidates(asking: DataFrame, met: DataFrame, similarity: float) -> DataFrame:
    """Pairs of entries with one key that could match; columns of ``met`` end in 0.

    Renamed only after the join, so that a table joined with itself is shuffled once.
    """
    both = asking.alias("a").join(met.alias("b"), F.col("a.key") == F.col("b.key"))
    names = (*PLACE, "size", "parity", "wide", "at")
    return both.select(*[F.col(f"a.{name}") for name in names],
                       *[F.col(f"b.{name}").alias(f"{name}0") for name in names]).where(could_match(similarity))


def last_two() -> Column:
    """The last two words of the prefix alone: a copy's own changes mostly come before them."""
    before = F.greatest(F.col("length") - 2, F.lit(0))
    return F.transform(F.slice("prefix", before + 1, F.least("length", F.lit(2))),
                       lambda word, at: F.struct((before + at).alias("at"), word.alias("key")))


def all_keys(share: int) -> Column:
    """Rare words of the prefix alone, frequent ones in pairs; those whose (first) word falls to the share."""
    def ours(word: Column) -> Column:
        return word % SHARES == share

    alone = F.filter(F.transform(F.slice("prefix", F.lit(1), F.col("rare")),
                                 lambda word, at: F.struct(at.alias("at"), word.alias("key"))), lambda entry: ours(entry.key))
    frequent = F.slice("prefix", F.col("rare") + 1, F.size("prefix"))
    pairs = F.transform(frequent, lambda word, at: F.transform(
        F.slice(frequent, at + 2, F.when(ours(word), F.size("prefix")).otherwise(0)),
        lambda other: F.struct((F.col("rare") + at).alias("at"), F.xxhash64(word, other).alias("key"))))
    # Where all the prefix is rare, its last word is the one added for pairs.
    return F.when(F.size(frequent) < 2, alone).otherwise(F.concat(alone, F.flatten(pairs)))


def matched(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Places among ``pairs`` (of places, the earlier one ending in 0) whose words are similar enough."""
    pairs = stored(pairs.select(*PLACE, "doc_id0", "line0").distinct())
    wanted = pairs.select(*PLACE).union(pairs.select("doc_id0", "line0")).distinct()
    sets = lines.select(*PLACE, "words").join(small_side(wanted), PLACE, "left_semi")
    both = pairs.join(sets, PLACE).join(sets.toDF("doc_id0", "line0", "words0"), ["doc_id0", "line0"])
    shared = F.size(F.array_intersect("words", "words0"))
    return stored(both.where(shared >= needed(F.size("words"), F.size("words0"), similarity)).select(*PLACE).distinct())


def settled_by_heads(nodes: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Places of nodes that match an early node with one of their last two prefix words, if many have it.

    Each round tries the earliest node left of every crowded word, as long as
    that settles an eighth of the rest; the search finds what rounds leave.
    """
    left, settled = entries(nodes, last_two()), nodes.select(*PLACE).limit(0)
    while True:
        heads = left.groupBy("key").agg(
            F.min(F.struct(*PLACE, "size", "parity", "wide", "at")).alias("head"), F.count("*").alias("n"))
        heads = stored(heads.where(F.col("n") > CROWD).select("key", "head.*"))
        if heads.isEmpty():
            return settled
        left = stored(left.join(small_side(heads.select("key")), "key", "left_semi"))
        found = matched(candidates(left, small_side(heads), similarity), lines, similarity)
        settled = settled.union(found)
        if found.count() * 8 < left.select(*PLACE).distinct().count():
            return settled
        left = left.join(small_side(found), PLACE, "left_anti").join(
            small_side(heads.select("key", *PLACE)), ["key", *PLACE], "left_anti")


def searched(find: Callable[[int], DataFrame]) -> DataFrame:
    """What ``find`` returns for all shares of the keys; the shuffle files of one share go before the next starts."""
    return reduce(DataFrame.union, [stored(find(share)) for share in range(SHARES)])


def settled_by_search(nodes: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Places of nodes that match any earlier node.

    Every node first tries its likeliest candidate, so a large group costs a row
    per node; only those that fail with it and have others try them all.
    """
    place = F.struct("doc_id0", "line0")

    def likeliest_of(share: int) -> DataFrame:
        every = entries(nodes, all_keys(share))
        return candidates(every, every, similarity).groupBy(*PLACE).agg(
            F.min(F.struct(differing().alias("differ"), "doc_id0", "line0")).alias("best"),
            F.min(place).alias("first"), F.max(place).alias("last"))

    likeliest = stored(searched(likeliest_of).groupBy(*PLACE).agg(
        F.min("best").alias("best"), (F.min("first") != F.max("last")).alias("others")).select(
        *PLACE, "best.doc_id0", "best.line0", "others"))
    found = matched(likeliest, lines, similarity)
    left = stored(likeliest.where("others").select(*PLACE).join(small_side(found), PLACE, "left_anti"))
    asking = stored(nodes.join(small_side(left), PLACE, "left_semi"))

    def pairs_of(share: int) -> DataFrame:
        keys = all_keys(share)
        return candidates(small_side(entries(asking, keys)), entries(nodes, keys), similarity).select(
            *PLACE, "doc_id0", "line0").distinct()

    return found.union(matched(searched(pairs_of), lines, similarity))


@stored_result
def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The lines to remove: doc_id and line (from 0)."""
    docs = docs.select("doc_id", "text")
    lines = stored(described_lines(docs, similarity))
    groups = lines.groupBy("set").agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = stored(lines.select(*PLACE, "set").join(small_side(groups), "set")
                    .where(F.struct(*PLACE) != F.col("first")).select(*PLACE))
    nodes = lines.join(small_side(copies), PLACE, "left_anti")
    settled = settled_by_heads(nodes, lines, similarity)
    marked = nodes.join(small_side(settled.withColumn("settled", F.lit(True))), PLACE, "left").withColumn(
        "size", F.when(F.col("settled"), -F.col("size")).otherwise(F.col("size")))
    late = settled_by_search(marked, lines, similarity)

    near = lines.select(*PLACE, "set").join(small_side(settled.union(late)), PLACE, "left_semi").select("set").distinct()
    return lines.select(*PLACE, "set").join(small_side(near), "set", "left_semi").select(*PLACE).union(copies).distinct()


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with the repeated lines cut out of ``text``; every row and column stays."""
    gone = (repeated_lines(docs, similarity).groupBy(F.col("doc_id").alias("_of"))
            .agg(F.collect_set("line").alias("_gone")))
    every = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("_gone"))
    kept = F.array_join(F.transform(left, lambda at: F.get(F.col("_lines"), at)), "\n")
    joined = docs.join(gone, F.col("doc_id") == F.col("_of"), "left").withColumn(
        "_lines", F.when(F.col("_gone").isNotNull(), every))
    return joined.select(*[F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept).alias("text")
                           if name == "text" else F.col(name) for name in docs.columns])
