"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on words that mark toxic texts and
one on ordinary text.  Every word window of a text is compressed with both; a
window that the toxic dictionary shortens more speaks for toxicity.  The
largest saving in a text, in bytes, is turned into a probability by a monotone
table calibrated on labelled rows.

A labelled sample of at most ``SAMPLE_ROWS`` documents fits the model; scoring
covers every window of every text.

Rows: null and empty texts have no window and get the score of a saving of 0;
labels other than 0 and 1 are not learned from; without toxic examples
every score is 0; repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelens.llm.text import small_side
from tubelens.session import stored

SAMPLE_ROWS = 16_000
ORDINARY_WINDOWS = 20_000
ORDINARY_BYTES = 8 * 1024
THRESHOLD = 0.7

# zstandard stores blocks raw that do not shrink and looks for no match in the
# last eight bytes.  A lead-in that both dictionaries hold, and a fixed tail,
# make even short windows comparable.
LEAD, TAIL = b"0123456789abcdefghijklmnopqrstuvwxyz.", b"~~~~~~~~~"
PUNCTUATION = "!?.,;:*%$&#|()[]{}'\"-_~<>/\\=+"
# Words looked up so far; a text has hundreds of new ones, so their number is bounded.
KNOWN_WORDS = 300_000


def compressor(content: bytes, table_log: int) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0,
        strategy=zstandard.STRATEGY_BTOPT, min_match=3, search_log=5, target_length=64,
        hash_log=table_log, chain_log=table_log, window_log=17)
    words = zstandard.ZstdCompressionDict(content + LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    scores: list[float] = field(default_factory=lambda: [0.0])
    least: int = 2  # smaller savings are noise and count as 0

    def savings(self, texts: Iterator[str | None]) -> Iterator[int]:
        """Per text, the most bytes the toxic dictionary saves over the ordinary one in a window."""
        if not self.toxic:
            yield from (0 for _ in texts)
            return
        toxic, ordinary = compressor(self.toxic, 11), compressor(self.ordinary, 13)
        known: set[str] = set()
        marked: dict[str, int] = {}
        for text in texts:
            found = set((text or "").lower().split())
            if len(known) > KNOWN_WORDS:
                known.clear()
            for word in found - known:
                known.add(word)
                window = LEAD + b" " + word.strip(PUNCTUATION).encode("utf-8", "replace") + b" " + TAIL
                short = len(toxic.compress(window))
                # The lead-in costs at least 4 bytes; no window can save more than its own length.
                if len(window) - len(LEAD) + 8 - short >= self.least:
                    saved = len(ordinary.compress(window)) - short
                    if saved >= self.least:
                        marked[word] = saved
            yield max((marked[word] for word in found & marked.keys()), default=0)

    def score(self, saved: int) -> float:
        return self.scores[min(saved, len(self.scores) - 1)]


def marking_words(sample: DataFrame) -> list[str]:
    """Words that occur in toxic texts far more often than chance allows, the most telling last."""
    counts = sample.groupBy("toxic").count().collect()
    rows = {row["toxic"]: row["count"] for row in counts}
    if not rows.get(1) or not rows.get(0):
        return []
    share = rows[1] / (rows[0] + rows[1])
    seen = (sample.select("toxic", F.explode(F.array_distinct("words")).alias("word"))
            .groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    both = F.col("bad") + F.col("good")
    # Log-likelihood gain of knowing that the word is there.
    gain = (F.col("bad") * F.log(F.col("bad") / both / share)
            + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / both / (1 - share))).otherwise(0))
    telling = seen.where((F.col("bad") > 0) & (F.col("bad") / both > 0.8)).withColumn("gain", gain)
    best = telling.where((F.col("gain") > 15) & (F.length("word") > 1)).orderBy(F.desc("gain"), "word").limit(2000)
    return [row["word"] for row in best.collect()][::-1]


def ordinary_content(sample: DataFrame) -> bytes:
    """A dictionary trained on windows of twelve words from ordinary texts."""
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(12))
    windows = (sample.where((F.col("toxic") == 0) & (F.size("words") > 0))
               .select("words", F.explode(starts).alias("at"))
               .select(F.array_join(F.slice("words", F.col("at"), F.lit(12)), " ").alias("window"))
               .orderBy(F.xxhash64("window")).limit(ORDINARY_WINDOWS))
    texts = [row["window"][:2000].encode("utf-8", "replace") for row in windows.collect()]
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from
        return b" ".join(texts)[-ORDINARY_BYTES:]


def monotone_scores(counts: dict[int, tuple[int, int]]) -> list[float]:
    """Share of toxic texts by saving (saving: (ordinary, toxic)), made non-decreasing by pooling."""
    pools: list[list[float]] = []
    for saved in range(max(counts, default=0) + 1):
        good, bad = counts.get(saved, (0, 0))
        pools.append([bad, good + bad, 1])
        while len(pools) > 1 and (pools[-1][1] == 0 or
                                  pools[-2][0] * pools[-1][1] >= pools[-1][0] * max(pools[-2][1], 1e-9)):
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return [bad / rows if rows else 0.0 for bad, rows, width in pools for _ in range(int(width))]


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0/1).

    The sample takes labelled documents in hash order.  Of near copies, which
    share their smallest hash of four consecutive words, it keeps one.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    listed = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("words", words)
    fours = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - 3)),
                        lambda i: F.xxhash64(F.slice("words", i, F.lit(4))))
    sample = listed.withColumn("copy", F.array_min(fours)).dropDuplicates(["copy"]).checkpoint()
    marks = marking_words(sample)
    if not marks:
        return ToxicityModel(b"", b"")
    model = ToxicityModel(b"".join(f" {word} ".encode() for word in marks), ordinary_content(sample))
    counted = (with_savings(sample.select("toxic", "text"), model, "toxic int").groupBy("saved")
               .agg(F.sum(1 - F.col("toxic")).alias("good"), F.sum("toxic").alias("bad")))
    model.scores = monotone_scores({row["saved"]: (row["good"], row["bad"]) for row in counted.collect()})
    return model


def with_savings(texts: DataFrame, model: ToxicityModel, kept: str) -> DataFrame:
    """The columns named in ``kept`` (a schema string) and the ``saved`` bytes of each row's ``text``."""
    types = dict(part.split() for part in kept.split(","))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def each() -> Iterator[str | None]:
            for batch in batches:
                held.append(batch)
                yield from (text.as_py() for text in batch["text"])

        saved = model.savings(each())
        for first in saved:
            batch = held.pop()
            values = pa.array([first, *islice(saved, batch.num_rows - 1)], pa.int32())
            yield pa.RecordBatch.from_arrays([*[batch[name] for name in types], values], [*types, "saved"])

    return texts.select(*[F.col(name).cast(kind) for name, kind in types.items()], "text").mapInArrow(
        rows, f"{kept}, saved int")


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: doc_id, score (0 to 1) and the saved bytes that it rests on."""
    scores = F.array(*[F.lit(float(s)) for s in model.scores])
    return with_savings(docs, model, "doc_id long").select(
        "doc_id", F.get(scores, F.least("saved", F.lit(len(model.scores) - 1))).alias("score"), "saved")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents scored at ``threshold`` or above; columns stay as they are."""
    toxic = stored(score_documents(docs, model).where(F.col("score") >= threshold).select("doc_id").distinct())
    return docs.join(small_side(toxic), "doc_id", "left_anti").select(*docs.columns)
