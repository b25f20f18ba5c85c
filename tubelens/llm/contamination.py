"""Benchmark decontamination: find test passages in training documents.

Test items become windows of ten consecutive words (an item of fewer words is
one window).  The windows' hashes form a set that every task holds while it
scans the documents' own windows; a hash that is found is verified word by
word.  All words inside a verified window are hit.

Rows: a null text has no words and is never contaminated; an item without
words has no window; an item listed twice counts once; repeated documents each
get their row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubelens.llm.text import WORD_GAP, let, lower_ascii, text_key, words

WINDOW = 10
STRETCH = 64

# Windows up to this number go to every task (some 300 bytes each); a larger
# set is joined by shuffling.
BROADCAST_WINDOWS = 1_000_000


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of ``items`` (item_id, text): hash, passage (its words), length, items (ids)."""
    listed = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                          words(F.col("text")).alias("w"))
    listed = listed.where(F.size("w") > 0).withColumn("length", F.least(F.size("w"), F.lit(window)))
    starts = listed.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("length") + 1)))
    cut = starts.select("item", "length", F.slice("w", F.col("start"), F.col("length")).alias("w"))
    return (cut.groupBy(F.xxhash64(word_hashes("w")).alias("hash"), passage("w").alias("passage"), "length")
            .agg(F.sort_array(F.collect_set("item")).alias("items")))


def word_hashes(found: str) -> Column:
    """Hashes that ignore case; they may take accented capitals as equal, ``passage`` does not."""
    return F.transform(found, lambda word: F.xxhash64(F.lower(word)))


def passage(found: str | Column) -> Column:
    return lower_ascii(F.array_join(found, " "))


def find_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per contaminated text: its key, the hit ranges [start, end) in words, and the item ids.

    Ranges are sorted and may overlap.  Texts are scanned in stretches of
    ``STRETCH`` words, so that a row per window carries few words along, and a
    hash that is found is verified on the spot.
    """
    found = benchmark_windows(items, window).checkpoint()
    lengths = [row[0] for row in found.select("length").distinct().orderBy("length").collect()] or [window]
    if found.count() <= BROADCAST_WINDOWS:
        found = F.broadcast(found)
    texts = docs.select(text_key(F.col("text")).alias("key"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    cut = let(F.col("w"), lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 1, F.lit(STRETCH)), lambda at: F.struct(
        at.alias("at"), F.slice(w, at + 1, F.lit(STRETCH + window - 1)).alias("w"))))
    stretches = texts.select("key", F.explode(cut).alias("s"))
    hashed = stretches.select("key", "s.at", "s.w", word_hashes("s.w").alias("hashes"))
    starts = hashed.select("*", F.explode(F.sequence(F.lit(1), F.least(F.size("w"), F.lit(STRETCH)))).alias("i"))
    windows = starts.withColumn("n", F.explode(F.array(*map(F.lit, lengths))) if len(lengths) > 1 else F.lit(lengths[0]))
    windows = windows.where(F.col("i") + F.col("n") - 1 <= F.size("w")).select(
        "key", "at", "w", "i", F.xxhash64(F.slice("hashes", F.col("i"), F.col("n"))).alias("hash"))
    hits = windows.join(found, "hash").where(
        passage(F.slice("w", F.col("i"), F.col("length"))) == F.col("passage"))
    start = F.col("at") + F.col("i") - 1
    return hits.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct(start.alias("start"), (start + F.col("length")).alias("end")))).alias("ranges"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def covered_words(ranges: Column) -> Column:
    """Number of words inside any of the sorted ranges."""
    zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.coalesce(F.aggregate(ranges, zero, lambda a, r: F.struct(
        (a["words"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["start"], a["end"]))).alias("words"),
        F.greatest(a["end"], r["end"]).alias("end")), lambda a: a["words"]), F.lit(0))


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items (sorted ids), contaminated."""
    listed = docs.select("doc_id", text_key(F.col("text")).alias("key"),
                         F.size(words(F.col("text"))).cast("long").alias("n_words"))
    joined = listed.join(find_hits(docs, items, window), "key", "left")
    return joined.select(
        "doc_id", "n_words", covered_words(F.col("ranges")).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("ranges").isNotNull().alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; columns stay as they are."""
    hits = find_hits(docs, items, window).select(F.col("key").alias("_hit_key"))
    return docs.join(hits, text_key(docs["text"]) == F.col("_hit_key"), "left_anti").select(*docs.columns)


def cut_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the hit words cut out of ``text``, each with the characters up to the next word."""
    hits = find_hits(docs, items, window).select(F.col("key").alias("_hit_key"), F.col("ranges").alias("_ranges"))
    joined = docs.join(hits, text_key(docs["text"]) == F.col("_hit_key"), "left")
    gap = WORD_GAP[:-1] + "*"
    word = WORD_GAP.replace("[", "[^", 1)
    pieces = F.regexp_extract_all(F.col("text"), F.lit(word + gap), F.lit(0))
    kept = F.filter(pieces, lambda piece, i: ~F.exists(
        "_ranges", lambda r: (r["start"] <= i) & (i < r["end"])))
    lead = F.regexp_extract("text", "^" + gap, 0)
    cut = F.when(F.col("_ranges").isNull(), F.col("text")).otherwise(F.concat(lead, F.array_join(kept, "")))
    return joined.withColumn("text", cut).drop("_hit_key", "_ranges")
