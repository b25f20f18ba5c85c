"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``folder`` holds
the tables ``labels`` and ``benchmark``.  Stages are written as Parquet and read
again before the next one starts, so a lost executor costs one stage at most.

Documents with a null or empty text pass the filters; the mix takes words, so it
leaves them out.  An empty table gives an empty one at every stage.  Columns
beside ``doc_id`` and ``text`` are carried along; ``n_chars``, where there is
one, follows the text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelens.llm import contamination, lines, mixing, near_copies, toxicity
from tubelens.llm.queries import held_out_rows
from tubelens.llm.text import read_table
from tubelens.session import output_root


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if they have it, counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    model = toxicity.fit(read_table(spark, folder, "documents"),
                         read_table(spark, folder, "labels").where(~held_out_rows()))
    return toxicity.drop_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that nearly repeat an earlier one are cut; every document stays."""
    return measured(lines.drop_repeated_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return near_copies.keep_first_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go."""
    return contamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources are repeated or thinned to their target weights; one row per copy taken."""
    return measured(mixing.repeated_documents(mixing.mix(docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each result is stored below the session's output folder."""
    docs = read_table(spark, folder, "documents")
    target = f"{output_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
