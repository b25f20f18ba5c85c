"""Runnable queries over a folder of tables, one per operator.

Each takes ``(spark, folder)``, applies its operator to the whole table and
returns one compact row per document, page or hit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelens.llm import contamination, licences, lines, mixing, neighbours, quality, repeats, toxicity
from tubelens.llm import main_text as pages
from tubelens.llm import near_copies as copies
from tubelens.llm import personal_data as personal
from tubelens.llm.text import read_table


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    found = personal.personal_data(read_table(spark, folder, "documents"))
    counts = [F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal.spelled(F.col("found")), 256).alias("base_sha256"),
                        personal.spelled(F.col("spans")).alias("spans"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    report = contamination.contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return report.select("doc_id", "n_words", "n_hit", "n_items",
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def held_out_rows(doc_id: str = "doc_id"):
    """A third of all ids, kept away from fitting."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit(docs, read_table(spark, folder, "labels").where(~held_out_rows()))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out_rows().alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    mixed = mixing.mix(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                        F.col("_target").alias("target"), F.col("_taken").alias("taken"), "source")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every twentieth id asks for its 20 nearest other vectors."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    return pages.main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    return copies.near_copies(read_table(spark, folder, "documents"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    return licences.scan_licences(read_table(spark, folder, "documents"), licences.known_licences(spark))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return lines.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    kept = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of every document, with the verdicts of the base and the standard policy."""
    rules = quality.ledger(read_table(spark, folder, "documents"))
    return rules.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        quality.fails(quality.BASE).alias("base_failed"),
                        (~quality.fails(quality.STANDARD)).alias("kept"), "failures")
