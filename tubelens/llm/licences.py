"""Licence scan: look up the digest of a canonical text among known licences.

A text is made canonical (lower case, one spelling of equivalent words, no
copyright lines, no punctuation) and hashed; the digest is looked up among
those of the known licences.  The same is done with every line, which finds
licence notices inside longer texts.

Rows: null and empty texts, and texts of copyright lines only, match nothing;
repeated rows are scanned alike; an empty table gives an empty table.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KNOWN = Path(__file__).with_name("licences")

# Spellings that mean the same in a licence.
EQUIVALENT = [("licence", "license"), ("sub-license", "sublicense"), ("non-commercial", "noncommercial"),
              ("copyright holder", "copyright owner"), ("organisation", "organization"), ("favour", "favor"),
              ("http://", "https://"), ("&", "and"), ("version ", ""), ("the ", "")]
# Lines that name an owner: "copyright", a sign, years or a short name, but no sentence about copyright.
COPYRIGHT = (r"(?m)^\W*(?:copyright|\(c\)|©)\s*(?:\(c\)|©)?\s*(?:[0-9<\[{].*|(?:by )?[^\s.;:]+(?: [^\s;:]+){0,5})?$"
             r"|^\W*all rights reserved\W*$")
# A first line that only names the licence.
TITLE = r"^\s*(?:the )?[\w.,() -]{2,60} license(?: \([\w. -]+\))?\W*\n"


def canonical(text: Column) -> Column:
    """The text's canonical lines; empty ones are left out."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT, "")
    for spelling, usual in EQUIVALENT:
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    plain = F.regexp_replace(F.regexp_replace(plain, r"\A\s+", ""), r"\A" + TITLE[1:], "")
    lines = F.split(F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " "), "\n")
    return F.array_remove(F.transform(lines, lambda line: F.trim(line)), "")


def digest(canonical_text: Column) -> Column:
    return F.when(canonical_text != "", F.sha2(canonical_text, 256))


def known_licences(spark: SparkSession) -> DataFrame:
    """The licences that come with the library: license_id and text.

    ``licences`` holds whole texts, named by SPDX identifier, and in
    ``notices.tsv`` the short notices that point to a licence.
    """
    texts = [(path.stem, path.read_text("utf-8")) for path in sorted(KNOWN.glob("*.txt"))]
    notices = [tuple(line.split("\t", 1)) for line in (KNOWN / "notices.tsv").read_text("utf-8").splitlines()]
    return spark.createDataFrame(texts + notices, "license_id string, text string")


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Per document: doc_id, digest, license_id (of the entire text, or null), notices (ids of single lines)."""
    known = (licences.select(digest(F.array_join(canonical(F.col("text")), " ")).alias("digest"), "license_id")
             .where("digest is not null").groupBy("digest").agg(F.min("license_id").alias("license_id")))
    lines = canonical(F.col("text"))
    whole = docs.select("doc_id", digest(F.array_join(lines, " ")).alias("digest"))
    notices = (docs.select("doc_id", F.explode(F.array_distinct(lines)).alias("line"))
               .select("doc_id", digest(F.col("line")).alias("digest")).join(known, "digest")
               .groupBy("doc_id").agg(F.sort_array(F.collect_set("license_id")).alias("notices")))
    return (whole.join(known, "digest", "left").join(notices, "doc_id", "left")
            .select("doc_id", "digest", "license_id",
                    F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
