"""Personal data: rules find the certain spans, boosted trees add likely ones.

Fixed rules mark e-mail addresses, IP addresses, payment cards and phone
numbers.  Wider generators propose overlapping candidates around them: numbers
without a valid check digit, phone numbers without a plus sign, addresses
spelled with "at" and "dot".  Gradient-boosted trees learn from the format and
the surroundings of the candidates which of them look like the certain ones,
and candidates above a calibrated threshold are added.

Offsets count code points, ends are exclusive.  Rows: null and empty texts have
no spans; every repeated row gets its own result; without certain spans to
learn from nothing is added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.95

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind only saves time: a match never starts inside a run of digits.
DOTTED = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

NUMBER_LIKE = re.compile(r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}")
SPELLED_AT = re.compile(r"[(\[ ]at[)\] ]")
SPELLED_HOST = re.compile(r" ?[\w-]+ ?(?:[(\[ ]dot[)\] ]|\.) ?[a-z]{2,}(?!\w)")
HINTS = re.compile(r"(?i)\b(?:mail|tel|phone|call|fax|card|visa|iban|account|ip|host|server|contact)\b")

SPAN = "struct<kind:string,start:int,end:int>"
FOUND = f"array<{SPAN}>"
PROPOSED = "array<struct<kind:string,start:int,end:int,certain:boolean,features:array<double>>>"


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that the rules accept, by start and then kind."""
    spans = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        host = DOMAIN.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            spans.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for m in DOTTED.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append(("ip", m.start(), m.end()))
    for m in DIGITS.finditer(text):
        if len(m[0]) >= 14 and 14 <= len(digits := only_digits(m[0])) <= 19 and luhn(digits):
            spans.append(("card", m.start(), m.end()))
    for m in DIALLED.finditer(text):
        if 10 <= len(only_digits(m[0])) <= 15:
            spans.append(("phone", m.start(), m.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Wide guesses; one stretch may be proposed as several kinds."""
    for m in NUMBER_LIKE.finditer(text):
        count = len(only_digits(m[0]))
        if m[0].count(".") >= 3 and count <= 12:
            yield "ip", m.start(), m.end()
        if 12 <= count <= 19:
            yield "card", m.start(), m.end()
        if 7 <= count <= 15:
            yield "phone", m.start(), m.end()
    for m in SPELLED_AT.finditer(text):
        host = SPELLED_HOST.match(text, m.end())
        start = m.start()
        while start > 0 and text[start - 1] in LOCAL_PART:
            start -= 1
        if host and start < m.start():
            yield "email", start, host.end()


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of the span and its surroundings, without any check digit."""
    span, before, after = text[start:end], text[max(0, start - 40):start], text[end:end + 40]
    digits = len(only_digits(span))
    around = before + after
    return [float(x) for x in (
        KINDS.index(kind), len(span), digits, len(re.findall("[0-9]+", span)), span.count("."), span.count("-"),
        span.count(" "), "(" in span, span.startswith("+"), "at" in span, "dot" in span,
        before[-1:].isalnum(), after[:1].isalnum(), bool(HINTS.search(before)),
        len(only_digits(around)) / max(1, len(around)), sum(c.isupper() for c in around) / max(1, len(around)),
        before.endswith(("=", '"', "= ")), after[:1] in ('"', "%"))]


def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found, proposed = [], []
        for text in batch["text"]:
            spans = certain_spans(text or "")
            guesses = dict.fromkeys([*spans, *proposals(text or "")])
            sure = set(spans)
            found.append([{"kind": k, "start": s, "end": e} for k, s, e in spans])
            proposed.append([{"kind": k, "start": s, "end": e, "certain": (k, s, e) in sure,
                              "features": features(text, k, s, e)} for k, s, e in guesses])
        yield pd.DataFrame({"doc_id": batch["doc_id"], "found": found, "proposed": proposed})


def likely_spans(scanned: DataFrame) -> DataFrame:
    """Per row id, the proposals that the boosted trees accept (none if there is nothing to learn)."""
    listed = scanned.select("row", F.explode("proposed").alias("p")).select("row", "p.*")
    # Three quarters of all candidates are learned from, the others set the threshold.
    known = listed.select(F.col("certain").cast("double").alias("label"), array_to_vector("features").alias("features"),
                          (F.pmod(F.xxhash64("row"), F.lit(4)) == 0).alias("held_out"))
    sizes = {(r["label"], r["held_out"]): r["count"] for r in known.groupBy("label", "held_out").count().collect()}
    empty = listed.where(F.lit(False)).select("row", "kind", "start", "end", F.lit(0.0).alias("chance"))
    if min(sizes.get((label, False), 0) for label in (0.0, 1.0)) < 10:
        return empty
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=5).fit(known.where(~F.col("held_out")))
    chance = vector_to_array("probability")[1]
    tried = model.transform(known.where("held_out")).groupBy(F.floor(chance * 50).alias("band")).agg(
        F.sum("label").alias("right"), F.count("*").alias("rows")).orderBy(F.desc("band")).collect()
    threshold, right, rows = None, 0.0, 0
    for band in tried:
        right, rows = right + band["right"], rows + band["rows"]
        if right >= PRECISION * rows:
            threshold = band["band"] / 50
    if threshold is None:
        return empty
    unsure = listed.where(~F.col("certain")).withColumn("features", array_to_vector("features"))
    return (model.transform(unsure).withColumn("chance", chance).where(F.col("chance") >= max(threshold, 0.5))
            .select("row", "kind", "start", "end", "chance"))


def overlaps(a, b) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): ``found`` (certain spans) and ``spans`` (with the likely ones)."""
    scanned = (docs.select("doc_id", "text").mapInPandas(scan, f"doc_id long, found {FOUND}, proposed {PROPOSED}")
               .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    likely = (likely_spans(scanned).groupBy("row")
              .agg(F.sort_array(F.collect_list(F.struct("chance", "kind", "start", "end")), asc=False).alias("likely")))
    joined = scanned.drop("proposed").join(likely, "row", "left")
    as_span = F.transform(F.coalesce("likely", F.array()), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    # The most likely first; a span that overlaps one already taken is left out.
    spans = F.aggregate(as_span.cast(FOUND), F.col("found"), lambda taken, s: F.when(
        F.exists(taken, lambda t: overlaps(t, s)), taken).otherwise(F.array_append(taken, s)))
    order = F.transform(spans, lambda s: F.struct(
        s["start"].alias("at"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("k"), s.alias("span")))
    return joined.select("doc_id", "found", F.transform(F.array_sort(order), lambda o: o["span"]).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    done = F.aggregate(spans, start, lambda a, s: F.when(s["start"] < a["at"], a).otherwise(F.struct(
        F.concat(a["text"], F.substring(text, a["at"] + 1, s["start"] - a["at"]),
                 F.lit("["), s["kind"], F.lit("]")).alias("text"), s["end"].alias("at"))))
    return F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))


def spelled(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
